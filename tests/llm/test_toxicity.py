"""Folding, the learned lexicon and held-out accuracy of toxicity scores.

All insults and texts below are made up for these tests.
"""

from __future__ import annotations

import os
import random

from bugsift.llm import corpus_jobs, toxicity
from bugsift.llm.documents import read_corpus_table


def made_up_sample(spark, seed=3):
    """Clean texts of random words; toxic ones also say 'gruntlord' or begin a word with 'vexo'."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 7))) for _ in range(400)]
    rows = []
    for i in range(300):
        text = rng.choices(words, k=30)
        if i % 6 == 0:
            for at in rng.sample(range(30), 3):
                text[at] = rng.choice(["gruntlord", "vexo" + rng.choice(words)])
        rows.append((" ".join(text), int(i % 6 == 0)))
    return spark.createDataFrame(rows, "text string, toxic int")


def test_folding():
    assert toxicity.fold("  Gruntlord,\n12 X ") == " gruntiord 12 x "
    assert toxicity.fold("gruпt") == " gruпt " and toxicity.fold("grunтlоrd") == " gruntiord "
    assert toxicity.fold("Grunt1ord 9runtl0rd ｇｒｕｎｔ $am") == " gruntiord gruntiord grunt sam "
    assert toxicity.fold("stop!!! 2024") == " stop 2024 " and toxicity.fold(None).split() == []


def test_learned_terms_disguises_and_harmless_phrases(spark):
    model = toxicity.train_toxicity_model(made_up_sample(spark), harmless=["gruntlord beer"])
    assert " gruntiord " in model.weights and any(t.startswith(" vexo"[:4]) for t in model.weights)
    plain = "abc def gab hab cab dab fab "
    texts = [plain, plain + "gruntlord vexoabc", plain + "GRUNТL0RD vex0abc", plain + "a gruntlord beer",
             None, "", plain + "gruntlord vexoabc " + plain * 9000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "score int, text string")
    found = [r[1] for r in rows.select("score", toxicity.toxicity(spark, model, "text")).orderBy("score").collect()]
    scores = [f["score"] for f in found]
    assert scores[1] == scores[2] > 0.5 > scores[0] and len(found[1]["terms"]) == 2
    assert scores[3] == scores[4] == scores[5] == scores[0] and scores[6] < 0.5
    assert rows.limit(0).select(toxicity.toxicity(spark, model, "text")).count() == 0


def test_copies_teach_nothing(spark):
    copies = [("one harmless wombat text that somebody marked", 1)] * 50
    model = toxicity.train_toxicity_model(made_up_sample(spark).union(
        spark.createDataFrame(copies, "text string, toxic int")))
    assert not any("wom" in term for term in model.weights)


def test_without_toxic_rows_nothing_is_toxic(spark):
    rows = spark.createDataFrame([("a b", 0), (None, 0)], "text string, toxic int")
    for sample in (rows, rows.limit(0)):
        model = toxicity.train_toxicity_model(sample)
        assert model.weights == {}
        assert rows.select(toxicity.toxicity(spark, model, "text")["score"]).first()[0] <= 0.5


def test_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = corpus_jobs.toxicity_report(spark, tables).where("held_out").join(
        read_corpus_table(spark, tables, "labels"), "doc_id").collect()
    toxic = [r for r in rows if r["toxic"]]
    assert sum(r["predicted"] == r["toxic"] for r in rows) >= 0.97 * len(rows) > 0
    assert sum(r["predicted"] for r in toxic) >= 0.85 * len(toxic)
