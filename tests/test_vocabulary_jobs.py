"""Vocabulary, term-count and corpus-report jobs against plain Python over the
prepared terms, on the sample tables."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict

import pytest

from bugsift.plans import corpus_jobs, model_jobs, stages
from tests.compare import rows_multiset


def u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def vocabulary(docs, min_df=2, cap=262_144):
    df, tc = Counter(), Counter()
    for words in docs:
        df.update(set(words))
        tc.update(words)
    terms = sorted((t for t in df if df[t] >= min_df), key=lambda t: (-tc[t], t))[:cap]
    return {t: (i, tc[t], df[t]) for i, t in enumerate(terms)}


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = [(r["issue_key"], r["classified"], r["batch"], list(r["words_stem"]))
            for r in stages.read_prepared(spark, tables_dir).collect()]
    return tables_dir, rows


def corpus_rows(rows, corpus):
    seed = 1234 if corpus == "complete" else 4567
    chosen = rows if corpus == "complete" else [r for r in rows if r[2] == "old"]
    return [(r, "train" if u(seed, r[0]) < 0.8 else "test") for r in chosen]


@pytest.mark.parametrize("corpus", ["complete", "old"])
def test_fit_vocabulary(spark, prepared, corpus):
    tables_dir, rows = prepared
    want = vocabulary([r[3] for r, side in corpus_rows(rows, corpus) if side == "train"])
    got = {r["term"]: (r["term_index"], r["term_count"], r["doc_freq"])
           for r in model_jobs.fit_vocabulary(spark, tables_dir, corpus).collect()}
    assert got == want


def test_term_counts_and_l1(spark, prepared):
    tables_dir, rows = prepared
    split = corpus_rows(rows, "complete")
    vocab = vocabulary([r[3] for r, side in split if side == "train"])
    want_tf, want_l1 = Counter(), Counter()
    for r, side in split:
        tf = Counter(t for t in r[3] if t in vocab)
        total = sum(tf.values())
        for t, n in tf.items():
            want_tf[(side, r[0], t, vocab[t][0], n)] += 1
            want_l1[(side, r[0], t, vocab[t][0], round(n / total, 6))] += 1
    assert rows_multiset(model_jobs.term_counts(spark, tables_dir).collect()) == want_tf
    assert rows_multiset(model_jobs.l1_normalize(spark, tables_dir).collect()) == want_l1


def test_vocabulary_growth_unseen_and_dropped_terms(spark, prepared):
    tables_dir, rows = prepared
    complete = corpus_rows(rows, "complete")
    old_v = vocabulary([r[3] for r, side in corpus_rows(rows, "old") if side == "train"])
    new_v = vocabulary([r[3] for r, side in complete if side == "train"])
    want = Counter()
    for t in set(old_v) ^ set(new_v):
        added = t in new_v
        want[(t, "added" if added else "dropped", None if added else old_v[t][0],
              new_v[t][0] if added else None, (new_v if added else old_v)[t][2])] += 1
    assert rows_multiset(model_jobs.vocabulary_growth(spark, tables_dir).collect()) == want

    test_v = vocabulary([r[3] for r, side in complete if side == "test"])
    unseen = {t: v for t, v in test_v.items() if t not in new_v}
    got = {r["term"]: (r["test_doc_freq"], r["test_count"])
           for r in model_jobs.unseen_test_terms(spark, tables_dir).collect()}
    assert got == {t: (v[2], v[1]) for t, v in unseen.items()}

    want_kept = Counter((r[0], tuple(r[3]), tuple(t for t in r[3] if t not in unseen))
                        for r, side in complete if side == "test")
    assert rows_multiset(model_jobs.drop_unseen_tokens(spark, tables_dir).collect()) == want_kept


def test_term_document_frequency_and_top_terms(spark, prepared):
    tables_dir, rows = prepared
    df, tc = Counter(), Counter()
    for _, classified, _, words in rows:
        label = int(classified == "BUG")
        df.update((t, label) for t in set(words))
        tc.update((t, label) for t in words)
    want = Counter((t, lab, df[(t, lab)], tc[(t, lab)]) for (t, lab) in df)
    assert rows_multiset(corpus_jobs.term_document_frequency(spark, tables_dir).collect()) == want
    top = Counter()
    for lab in (0, 1):
        ranked = sorted((k for k in df if k[1] == lab), key=lambda k: (-df[k], k[0]))[:20]
        for i, k in enumerate(ranked, 1):
            top[(lab, i, k[0], df[k], tc[k])] += 1
    assert rows_multiset(corpus_jobs.top_terms_per_class(spark, tables_dir).collect()) == top


def test_class_counts_and_token_profile(spark, prepared):
    tables_dir, rows = prepared
    groups = defaultdict(list)
    for _, classified, batch, words in rows:
        groups[(batch, classified)].append(len(words))
    want = Counter((b, c, len(v), sum(1 for n in v if n == 0)) for (b, c), v in groups.items())
    assert rows_multiset(corpus_jobs.class_counts(spark, tables_dir).collect()) == want
    prof = Counter((b, c, len(v), sum(1 for n in v if n == 0), round(sum(v) / len(v), 6), max(v), sum(v))
                   for (b, c), v in groups.items())
    assert rows_multiset(corpus_jobs.token_length_profile(spark, tables_dir).collect()) == prof


def test_approximate_reports_within_bounds(spark, prepared):
    tables_dir, rows = prepared
    exact = {"all": len({t for r in rows for t in r[3]})}
    for b in ("old", "new"):
        exact[b] = len({t for r in rows if r[2] == b for t in r[3]})
    got = {r["batch"]: r["terms"] for r in corpus_jobs.approx_vocabulary_size(spark, tables_dir).collect()}
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n
    lengths = {"all": [len(r[3]) for r in rows]}
    for b in ("old", "new"):
        lengths[b] = [len(r[3]) for r in rows if r[2] == b]
    for r in corpus_jobs.approx_token_quantiles(spark, tables_dir).collect():
        values = lengths[r["batch"]]
        below = sum(1 for v in values if v < r["tokens"]) / len(values)
        at_or_below = sum(1 for v in values if v <= r["tokens"]) / len(values)
        assert r["tokens"] in values
        assert below <= r["q"] + 0.01 and at_or_below >= r["q"] - 0.01


def test_discriminative_terms(spark, prepared):
    tables_dir, rows = prepared
    split = corpus_rows(rows, "complete")
    train = [r for r, side in split if side == "train"]
    vocab = vocabulary([r[3] for r in train])
    counts = {c: Counter() for c in (0, 1)}
    for r in train:
        counts[int(r[1] == "BUG")].update(t for t in r[3] if t in vocab)
    theta = {c: {t: math.log((counts[c][t] + 1) / (sum(counts[c].values()) + len(vocab)))
                 for t in vocab} for c in (0, 1)}
    odds = {t: theta[1][t] - theta[0][t] for t in vocab}
    got = {(r["direction"], r["rank"]): (r["term"], r["log_odds"])
           for r in model_jobs.discriminative_terms(spark, tables_dir).collect()}
    for direction, key in (("bug", lambda t: (-round(odds[t], 9), t)),
                           ("not_bug", lambda t: (round(odds[t], 9), t))):
        for i, t in enumerate(sorted(vocab, key=key)[:20], 1):
            assert got[(direction, i)][0] == t
            assert got[(direction, i)][1] == pytest.approx(odds[t], abs=1e-9)
