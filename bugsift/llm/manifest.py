"""A Merkle manifest of a dataset, with an inclusion proof for every row.

Rows are leaves. The leaves of each group, in order, are hashed in twos, level
by level, to the group's root; the roots of all groups, in order, give the
dataset's root the same way. The last node of a level may be alone; it is then
hashed by itself.

Only every tenth level is stored (``height``), as runs of at most 1,024 nodes. A
proof needs the nodes between: each run is hashed again from its stored nodes,
the siblings on all its paths are taken, and the other nodes are dropped. So a
lost executor costs single runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugsift.operators.ordering import with_global_index
from bugsift.session import materialize

HEIGHT = 10                 # levels from one stored level to the next
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A step from a node to its parent: the sibling, '' for a node that is alone,
# and whether the sibling stands on the left.
Path = list[tuple[str, bool]]

# Types of what proofs return, for Arrow and for Spark.
PATH_TYPE = (pa.list_(pa.struct([("sibling", pa.string()), ("left", pa.bool_())])),
             "array<struct<sibling: string, left: boolean>>")
AUDIT_TYPE = (pa.struct([("proof_sha256", pa.string()), ("folded_root", pa.string())]),
              "struct<proof_sha256: string, folded_root: string>")


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields, each as its length in bytes, ':' and its value; null as '-'."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
        for v in values]), 256)


def digest_of(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_above(nodes: list[str], whole: bool, height: int = HEIGHT) -> list[list[str]]:
    """The nodes of a run and the levels above them, up to the next stored one.

    A run that is the ``whole`` level of its tree ends at the tree's root.
    """
    found = [nodes]
    while len(found) <= height and not (whole and len(found[-1]) == 1):
        below = found[-1]
        found.append([digest_of(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return found


def path_to_top(levels: list[list[str]], place: int) -> Path:
    """The steps from the node at ``place`` of the lowest level to the highest one."""
    path = []
    for nodes in levels[:-1]:
        other = place ^ 1
        path.append((nodes[other] if other < len(nodes) else "", other < place))
        place >>= 1
    return path


def fold(digest: str, path: Path) -> str:
    """The root that a leaf and its path lead to."""
    for sibling, left in path:
        digest = digest_of(sibling, digest) if left else digest_of(digest, sibling)
    return digest


def _top(height: int) -> Column:
    """The highest node above each run."""
    @F.arrow_udf(T.StringType())
    def top(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for runs, whole in batches:
            yield pa.array([levels_above(nodes.as_py(), one.as_py(), height)[-1][0]
                            for nodes, one in zip(runs, whole)], pa.string())

    return top("nodes.digest", "whole")


def _stored_levels(nodes: DataFrame, largest: int, height: int) -> list[DataFrame]:
    """The stored levels of some trees as runs (tree, run, n, whole, nodes), lowest first.

    ``nodes`` has tree, place, n (nodes on the tree's level) and node, a struct
    with the digest. Every tree has one run on the last level.
    """
    found = []
    while True:
        found.append(materialize(
            nodes.groupBy("tree", F.shiftright("place", height).alias("run"), "n")
            .agg(F.array_sort(F.collect_list(F.struct("place", "node"))).alias("nodes"))
            .select("tree", "run", "n", (F.col("n") <= 1 << height).alias("whole"),
                    F.col("nodes.node").alias("nodes")), "manifest-level"))
        if largest <= 1 << height:
            return found
        largest = -(-largest >> height)
        nodes = found[-1].select(
            "tree", F.col("run").alias("place"),
            F.ceil(F.col("n") / (1 << height)).cast("long").alias("n"),
            F.struct(_top(height).alias("digest")).alias("node"))


def _roots(levels: list[DataFrame], height: int) -> DataFrame:
    """(tree, digest) of every tree."""
    return levels[-1].select("tree", _top(height).alias("digest"))


def _each_node(runs: DataFrame, describe: Callable[[dict, Path], Any],
               kind: tuple[pa.DataType, str], height: int) -> DataFrame:
    """Explode runs into (tree, place, node, found); ``describe`` gets a node and its path.

    ``runs`` also has ``above``, the path from the run's top on. Runs come one by
    one, so a task holds the interior nodes of a single run.
    """
    schema = T.StructType.fromDDL(f"tree long, place long, found {kind[1]}").add(
        "node", runs.schema["nodes"].dataType.elementType)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree, run, whole, nodes, above = (batch[c][i] for c in (
                    "tree", "run", "whole", "nodes", "above"))
                nodes = nodes.values
                rows = nodes.to_pylist()
                levels = levels_above([row["digest"] for row in rows], whole.as_py(), height)
                rest = [(step["sibling"], step["left"]) for step in above.as_py()]
                first = run.as_py() << height
                found = [describe(row, path_to_top(levels, at) + rest) for at, row in enumerate(rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree.as_py()] * len(rows), pa.int64()),
                     pa.array(range(first, first + len(rows)), pa.int64()),
                     pa.array(found, kind[0]), nodes], ["tree", "place", "found", "node"])

    return runs.select("tree", "run", "whole", "nodes", "above").mapInArrow(explode, schema)


def _steps(path: Path) -> list[dict]:
    return [{"sibling": sibling, "left": left} for sibling, left in path]


def _with_paths_above(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest runs with the path of their top; ``above`` has that of every tree's root."""
    tops = above.select("tree", F.lit(0).cast("long").alias("run"), "above")
    for runs in levels[:0:-1]:
        tops = _each_node(runs.join(tops, ["tree", "run"]), lambda _, path: _steps(path), PATH_TYPE,
                          height).select("tree", F.col("place").alias("run"), F.col("found").alias("above"))
    return levels[0].join(tops, ["tree", "run"])


@dataclass
class Manifest:
    """The dataset's root and the stored levels below it."""

    root: str | None            # None for an empty dataset
    _runs: DataFrame            # lowest runs with the paths of their tops
    _subroots: DataFrame        # (tree, subroot)
    _height: int

    def _rows(self, describe: Callable[[dict, Path], Any], kind: tuple[pa.DataType, str]
              ) -> DataFrame:
        return _each_node(self._runs, describe, kind, self._height).join(self._subroots, "tree").select(
            "node.*", "subroot", F.lit(self.root).alias("root"), F.col("found"))

    def paths(self) -> DataFrame:
        """Every row with its subroot, the root and its ``path`` of siblings."""
        return self._rows(lambda _, path: _steps(path), PATH_TYPE).withColumnRenamed("found", "path")

    def audit(self, claimed_col: str) -> DataFrame:
        """Fold every row's ``claimed_col``, a leaf digest, along the row's path.

        Adds subroot, root, proof_sha256 (of the siblings), folded_root and
        verified: whether the claimed leaf leads to the root.
        """
        def check(row: dict, path: Path) -> dict:
            return {"proof_sha256": digest_of(*[sibling for sibling, _ in path]),
                    "folded_root": fold(row[claimed_col], path)}

        found = self._rows(check, AUDIT_TYPE)
        return found.select(*[c for c in found.columns if c != "found"], "found.*").withColumn(
            "verified", F.col("folded_root") == F.col("root"))


def build_manifest(leaves: DataFrame, digest_col: str = "digest", group_col: str = "lang",
                   id_col: str = "doc_id", height: int = HEIGHT) -> Manifest:
    """Build the trees over ``leaves``, whose columns all come back with the proofs.

    Groups are ordered by ``group_col``, null first; the leaves of each by
    ``id_col``, null first, then by digest, so that repeated ids have a place.
    Give few and short columns: texts belong into the digest. A column that is
    named like an added one is kept out.
    """
    own = {"subroot", "root", "path", "found", "proof_sha256", "folded_root", "verified"}
    kept = [F.col(f"`{c}`") for c in leaves.columns if c not in own and c != "digest"]
    order = [F.col(c).asc_nulls_first() for c in ("_group", "_id", "_digest")]
    leaves = materialize(leaves.select(
        F.struct(*kept, F.col(f"`{digest_col}`").alias("digest")).alias("node"),
        F.col(f"`{group_col}`").alias("_group"), F.col(f"`{id_col}`").alias("_id"),
        F.col(f"`{digest_col}`").alias("_digest")), "leaves")
    placed = with_global_index(leaves, order, "_place")
    # A tree is known by the place of its first leaf.
    groups = materialize(placed.groupBy("_group").agg(
        F.min("_place").alias("tree"), F.count(F.lit(1)).alias("n")), "groups")
    trees, largest = groups.agg(F.count(F.lit(1)), F.max("n")).first()
    of_group = groups.withColumnRenamed("_group", "_of")
    levels = _stored_levels(
        placed.join(of_group, F.col("_group").eqNullSafe(F.col("_of")))
        .select("tree", (F.col("_place") - F.col("tree")).alias("place"), "n", "node"), largest or 0, height)

    subroots = materialize(_roots(levels, height), "subroots")
    above = _stored_levels(
        with_global_index(subroots, [F.col("tree").asc()], "place").select(
            F.lit(0).cast("long").alias("tree"), "place", F.lit(trees).cast("long").alias("n"),
            F.struct("digest", F.col("tree").alias("of")).alias("node")), trees, height)
    root = _roots(above, height).first()
    no_path = F.array().cast(PATH_TYPE[1])
    top = _each_node(
        _with_paths_above(above, above[-1].select("tree", no_path.alias("above")), height),
        lambda _, path: _steps(path), PATH_TYPE, height)
    top = materialize(top.select(F.col("node.of").alias("tree"), F.col("found").alias("above")), "tops")
    return Manifest(root and root["digest"], _with_paths_above(levels, top, height),
                    subroots.select("tree", F.col("digest").alias("subroot")), height)
