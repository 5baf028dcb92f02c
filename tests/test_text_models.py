"""Stored models, and models without one group against models fitted on the other rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bugsift.operators import text_models as TM
from bugsift.operators.features import term_occurrences
from bugsift.plans import labelling_jobs as J


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up prepared reports of three groups; the last group is all there is of one word.
    rows = [("A", 1, ["crash", "null", "crash"]), ("A", 0, ["docs", "typo"]), ("A", 1, ["null"]),
            ("B", 1, ["crash", "leak"]), ("B", 0, ["docs", "docs", "null"]), ("B", 0, []),
            ("C", 1, ["leak", "rare"]), ("C", 0, ["rare", "typo", "docs"]), ("C", 0, ["crash"])]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "doc_id long, model string, label int, words_stem array<string>")


@pytest.mark.parametrize("max_terms", [2, 3, 100])
def test_subtracted_counts_equal_a_fit_on_the_other_groups(docs, max_terms):
    got = TM.score_models(docs, TM.models_without_group(docs, "model", max_terms=max_terms))
    assert got.count() == docs.count()
    for group in "ABC":
        train = docs.where(F.col("model") != group).drop("model").withColumn("models", F.array(F.lit(group)))
        fitted = TM.fit_models(train, [group], max_terms=max_terms)
        want = TM.score_models(docs.where(F.col("model") == group), fitted)
        columns = ["doc_id", "margin", F.round("score1", 9), "prediction"]
        assert sorted(map(tuple, got.where(F.col("model") == group).select(*columns).collect())) == sorted(
            map(tuple, want.select(*columns).collect()))


def test_a_single_group_and_an_empty_model_are_scored_by_priors(docs):
    one = docs.withColumn("model", F.lit("all"))
    models = TM.models_without_group(one, "model")
    row = TM.evaluate_models(TM.score_models(one, models), models).first()
    assert (row["n_train"], row["tn"], row["fn"], row["auc"]) == (0, 5, 4, 0.5)
    none = TM.fit_models(docs.limit(0).drop("model").withColumn("models", F.array(F.lit("x"))), ["x"])
    assert {r["margin"] for r in TM.score_models(docs.drop("model"), none).collect()} == {0.0}
    assert TM.evaluate_models(TM.score_models(docs.drop("model").limit(0), none), none).first()["tp"] == 0


def test_a_stored_model_predicts_in_another_session(spark, data_root, scratch_dir):
    tables_dir = os.path.join(data_root, "sf0.001")
    J.classify_unlabelled_issues(spark, tables_dir, f"{scratch_dir}/out")
    other = spark.newSession()
    models = TM.load_models(other, f"{scratch_dir}/out/model")
    reports = other.read.parquet(f"{scratch_dir}/out/predictions")
    again = J.predict_reports(reports.select("issue_key", "summary"), models)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, reports.collect()))
    # Made-up reports that differ in case only.
    pair = other.createDataFrame([("N-1", "Crash on Startup"), ("N-2", "CRASH on startup")],
                                 "issue_key string, summary string")
    assert len({r["probability1"] for r in J.predict_reports(pair, models).collect()}) == 1


def test_the_chosen_model_is_stored(spark, data_root, scratch_dir):
    rows = J.retrain_with_new_labels(spark, os.path.join(data_root, "sf0.001"), f"{scratch_dir}/new").collect()
    (chosen,) = [r["trained_on"] for r in rows if r["chosen"]]
    stored = TM.load_models(spark, f"{scratch_dir}/new/model")
    assert [r["model"] for r in stored.priors.collect()] == [chosen] and stored.terms.count() > 0


def test_terms_are_counted_in_long_and_empty_texts(spark):
    rows = [(1, ["b", "a", "b"]), (2, []), (3, None), (4, ["x"] * 200_000 + ["y"])]
    got = term_occurrences(spark.createDataFrame(rows, "doc_id int, words_stem array<string>")).collect()
    assert sorted(map(tuple, got)) == [(1, "a", 1), (1, "b", 2), (4, "x", 200_000), (4, "y", 1)]
