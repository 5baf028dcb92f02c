"""Manifest roots and proofs against a tree built level by level in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from bugsift.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root of (name, digest) leaves, with the siblings on every leaf's path."""
    nodes = [(d, [name]) for name, d in leaves]
    siblings = {name: [] for name, _ in leaves}
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for k, (_, names) in enumerate(run):
                for name in names:
                    siblings[name] += [d for j, (d, _) in enumerate(run) if j != k]
            above.append((digest(*[d for d, _ in run]), [n for _, names in run for n in names]))
        nodes = above
    return nodes[0][0], siblings


@pytest.mark.parametrize("height", [1, 2, 10])
def test_proofs_match_a_plain_tree(spark, height):
    langs = [None] * 3 + ["é"] + ["en"] * 13 + ["de"] * 8 + ["Z"] * 5
    # Made-up rows, with columns named like ones that the manifest uses or adds.
    rows = [(i * 7 % 31, lang, digest(str(i)), i, "x") for i, lang in enumerate(langs)]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, n int, root string")
    leaves = leaves.withColumn("claimed", F.when(F.col("n") % 4 == 0, F.sha2("leaf", 256)).otherwise(
        F.col("leaf")))
    built = manifest.build_manifest(leaves, "leaf", height=height)
    groups = sorted(set(langs), key=lambda x: (x is not None, (x or "").encode()))
    trees = {g: tree(sorted((r[0], r[2]) for r in rows if r[1] == g)) for g in groups}
    root, above = tree([(g, trees[g][0]) for g in groups])
    found = built.audit("claimed").collect()
    assert len(found) == len(rows) and built.root == root
    for r in found:
        path = trees[r["lang"]][1][r["doc_id"]] + above[r["lang"]]
        assert (r["subroot"], r["root"], r["proof_sha256"]) == (trees[r["lang"]][0], root, digest(*path))
        assert r["verified"] == (r["n"] % 4 != 0) == (r["folded_root"] == root)
    for r in built.paths().collect():
        steps = [(s["sibling"], s["left"]) for s in r["path"]]
        assert manifest.fold(r["leaf"], steps) == root
        assert [s for s, _ in steps if s] == trees[r["lang"]][1][r["doc_id"]] + above[r["lang"]]


def test_leaf_digest_tells_nulls_and_borders_apart(spark):
    rows = [(1, "ab", "c"), (1, "a", "bc"), (None, None, ""), (None, "", None), (2, "é", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "n long, a string, b string").select(
        manifest.leaf_digest("n", "a", "b")).collect()]
    assert got == [digest("1:1", "2:ab", "1:c"), digest("1:1", "1:a", "2:bc"), digest("-", "-", "0:"),
                   digest("-", "0:", "-"), digest("1:2", "2:é", "-")]


def test_repeated_and_missing_ids_single_and_no_rows(spark):
    schema = "doc_id long, lang string, digest string"
    rows = [(1, "en", digest("a")), (1, "en", digest("a")), (1, "en", digest("b")), (None, "en", digest("c"))]
    found = manifest.build_manifest(spark.createDataFrame(rows, schema)).audit("digest").collect()
    assert len(found) == 4 and all(r["verified"] for r in found)
    one = manifest.build_manifest(spark.createDataFrame(rows[:1], schema))
    assert one.root == digest("a") and one.audit("digest").first()["proof_sha256"] == digest()
    none = manifest.build_manifest(spark.createDataFrame([], schema))
    assert none.root is None and none.audit("digest").count() == none.paths().count() == 0
