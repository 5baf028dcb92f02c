"""Features, Naive Bayes, ROC areas and metrics against brute-force Python."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bugsift.operators import evaluation as E
from bugsift.operators import features as FE
from bugsift.operators import naive_bayes as NB
from bugsift.plans import model_jobs, stages


def brute_auc(pos, neg):
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_golden_case(spark):
    df = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], "s double, label int")
    row = E.roc_auc(df, "s").first()
    assert row["auc"] == pytest.approx(0.875)
    assert (row["n_pos"], row["n_neg"]) == (2, 2)


def test_auc_matches_pairwise_count_with_ties_and_groups(spark):
    rng = random.Random(7)
    rows = [(g, round(rng.gauss(0, 1), 1), int(rng.random() < 0.4)) for g in range(3)
            for _ in range(400)]
    rows += [(0, float("-inf"), 1), (0, float("-inf"), 0)]
    df = spark.createDataFrame(rows, "g int, s double, label int")
    got = {r["g"]: r["auc"] for r in E.roc_auc(df, "s", group_cols=("g",), n_buckets=7).collect()}
    for g in range(3):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        assert got[g] == pytest.approx(brute_auc(pos, neg), abs=1e-12)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.2, 1)], "s double, label int")
    assert E.roc_auc(df, "s").first()["auc"] is None
    assert E.roc_auc_binned(df, "s").first()["auc"] is None


def test_binned_auc_exact_for_few_levels_and_close_for_many(spark):
    rng = random.Random(3)
    few = [(float(rng.randint(0, 50)), int(rng.random() < 0.5)) for _ in range(2000)]
    df = spark.createDataFrame(few, "s double, label int")
    assert E.roc_auc_binned(df, "s").first()["auc"] == pytest.approx(
        E.roc_auc(df, "s").first()["auc"], abs=1e-12)
    many = [(rng.gauss(y * 0.8, 1.0), y) for y in (int(rng.random() < 0.3) for _ in range(20000))]
    df = spark.createDataFrame(many, "s double, label int")
    exact = E.roc_auc(df, "s").first()["auc"]
    assert E.roc_auc_binned(df, "s").first()["auc"] == pytest.approx(exact, rel=0.01)


def test_metrics_golden_and_zero_denominators(spark):
    counts = spark.createDataFrame([(3, 4, 1, 2), (0, 0, 0, 0)], "tp long, tn long, fp long, fn long")
    rows = E.with_metrics(counts).collect()
    assert [rows[0][c] for c in ("precision", "recall", "f1", "accuracy")] == pytest.approx(
        [0.75, 0.6, 2 / 3, 0.7])
    assert [rows[1][c] for c in ("precision", "recall", "f1", "accuracy")] == [0.0] * 4


def test_vocabulary_min_df_and_order(spark):
    docs = spark.createDataFrame([("p q q z r r r".split(),), ("p q z".split(),), ("p k".split(),)],
                                 "words_stem array<string>")
    vocab = FE.fit_vocabulary(docs).orderBy("term_index").collect()
    assert [(r["term"], r["term_index"], r["term_count"], r["doc_freq"]) for r in vocab] == [
        ("p", 0, 3, 3), ("q", 1, 3, 2), ("z", 2, 2, 2)]


def test_l1_keeps_zero_vectors_empty(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "b", "b"]), (2, ["zz"]), (3, [])],
                                 "doc_id long, words_stem array<string>")
    vocab = spark.createDataFrame([("a", 0), ("b", 1)], "term string, term_index int")
    rows = FE.vectorize(docs, vocab, keep=("doc_id",)).collect()
    got = sorted((r["doc_id"], r["term"], r["tf"], r["tf_norm"]) for r in rows)
    assert got == [(1, "a", 1, 0.25), (1, "b", 3, 0.75)]
    assert FE.vectorize(docs, vocab.limit(0), keep=("doc_id",)).count() == 0


def test_naive_bayes_golden_case(spark):
    docs = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "doc_id long, label int")
    feats = spark.createDataFrame(
        [(1, 1, 0, 2.0), (1, 1, 1, 1.0), (2, 1, 0, 1.0), (3, 0, 1, 1.0), (3, 0, 2, 3.0)],
        "doc_id long, label int, term_index int, tf double")
    vocab = spark.createDataFrame([("t0", 0), ("t1", 1), ("t2", 2)], "term string, term_index int")
    model = NB.fit(docs, feats, vocab, "tf", 1.0)
    theta = {(r["label"], r["term_index"]): r for r in model.collect()}
    assert math.exp(theta[(1, 0)]["log_prior"]) == pytest.approx(0.6)
    assert math.exp(theta[(0, 0)]["log_prior"]) == pytest.approx(0.4)
    assert [math.exp(theta[(1, t)]["log_theta"]) for t in range(3)] == pytest.approx([4 / 7, 2 / 7, 1 / 7])
    scored = NB.score(docs, feats, model).where("doc_id = 1").first()
    assert scored["probability1"] == pytest.approx(0.96, abs=0.005)
    assert scored["prediction"] == 1


def test_naive_bayes_matches_python_on_tables(spark, data_root):
    cf = stages.build_features(spark, os.path.join(data_root, "sf0.01"), "complete")
    docs = cf.docs.select("doc_id", "split", "label", "words_stem").collect()
    vocab = {r["term"]: r["term_index"] for r in cf.vocabulary.collect()}
    train = [d for d in docs if d["split"] == "train"]
    n = Counter(d["label"] for d in train)
    counts = {c: Counter() for c in (0, 1)}
    for d in train:
        counts[d["label"]].update(t for t in d["words_stem"] if t in vocab)
    v = len(vocab)
    prior = {c: math.log((n[c] + 1) / (len(train) + 2)) for c in (0, 1)}
    theta = {c: {t: math.log((counts[c][t] + 1) / (sum(counts[c].values()) + v)) for t in vocab}
             for c in (0, 1)}
    want = {}
    for d in docs:
        if d["split"] == "test":
            tf = Counter(t for t in d["words_stem"] if t in vocab)
            want[d["doc_id"]] = tuple(prior[c] + sum(k * theta[c][t] for t, k in tf.items())
                                      for c in (0, 1))
    got = {r["doc_id"]: (r["score0"], r["score1"])
           for r in model_jobs.score_test(cf, "raw", model_jobs.fit_model(cf, "raw")).collect()}
    assert set(got) == set(want)
    for doc_id, (s0, s1) in want.items():
        assert got[doc_id] == pytest.approx((s0, s1), abs=1e-9)


def test_cross_validated_folds_match_separate_fits(spark, data_root):
    cf = stages.build_features(spark, os.path.join(data_root, "sf0.01"), "complete")
    folds = FE.assign_folds(cf.docs.where(F.col("split") == "train"))
    tune = folds.where(F.col("role") == "tune")
    feats = cf.features.where(F.col("split") == "train")
    per_fold = {(r["smoothing"], r["fold"]): r["auc"] for r in
                NB.cross_validated_auc(tune, feats, cf.vocabulary, (0.5, 1.0)).collect()}
    for lam in (0.5, 1.0):
        for fold in range(3):
            train_docs = tune.where(F.col("fold") != fold)
            test_docs = tune.where(F.col("fold") == fold)
            model = NB.fit(train_docs, feats.join(train_docs.select("doc_id"), "doc_id", "left_semi"),
                           cf.vocabulary, "tf", lam)
            scored = NB.score(test_docs, feats.join(test_docs.select("doc_id"), "doc_id", "left_semi"),
                              model)
            want = E.roc_auc(scored, "score1").first()["auc"]
            assert per_fold[(lam, fold)] == pytest.approx(want, abs=1e-12)


def test_split_is_partition_independent_and_complete(spark, data_root):
    corpus = stages.read_corpus(spark, os.path.join(data_root, "sf0.01"))
    a = FE.assign_split(corpus, 1234).select("issue_key", "summary", "split").collect()
    b = FE.assign_split(corpus.repartition(7), 1234).select("issue_key", "summary", "split").collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    sides = {}
    for key, _, side in a:
        sides.setdefault(key, set()).add(side)
    assert all(len(s) == 1 for s in sides.values())
    assert len(a) == corpus.count()


def test_test_rows_never_change_the_vocabulary(spark, data_root):
    docs = stages.prepared_documents(spark, os.path.join(data_root, "sf0.01"))
    split = FE.assign_split(docs, 1234)
    train = split.where(F.col("split") == "train")
    vocab = FE.fit_vocabulary(train).collect()
    altered = train.unionByName(split.where(F.col("split") == "test").withColumn("split", F.lit("x")))
    again = FE.fit_vocabulary(altered.where(F.col("split") == "train")).collect()
    assert vocab == again
