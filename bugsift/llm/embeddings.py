"""Near-duplicate embeddings by NN-descent.

A first neighbour graph comes from sorting the vectors by random hyperplanes and
comparing short runs. Each round then compares the neighbours of every vector
with each other, since neighbours of a neighbour are likely neighbours. A list
that is full of links is too short to tell, so it may grow, round by round.
Links join vectors to components; inside each component all links are counted
in blocks, so a dense group needs no list of its pairs. An audit of some
vectors against all others decides whether more rounds are needed. Those start
with new random sorts, since no neighbour leads to a pair far from all others.
If the audit keeps failing, all vectors are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsift.llm.components import connected_components
from bugsift.session import materialize

NEIGHBOURS = 8          # length of a neighbour list that is not full of links
SORTS = 8               # random sorts for the first graph, and after each failed audit
RUN = 64                # vectors compared with each other after a sort
PROPOSALS = 3           # neighbours proposed to each member of a local join
ROUNDS = 3              # rounds before the first audit
MOST_ROUNDS = 9
AUDITED = 4096          # vectors compared with all others at a time to measure recall
MOST_AUDITS = 16
ENOUGH_LINKED = 100     # audited vectors with links that settle the recall
ENOUGH_RECALL = 0.98
BLOCK = 1024            # vectors on either side of one comparison


def _matrix(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Unit vectors as rows. ``vectors`` holds lists of one length, none null or zero."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)       # squares stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _same_length(vectors: pa.Array, kind: type = np.float64
                 ) -> Iterator[tuple[slice, np.ndarray]]:
    """Places and unit vectors of each stretch of at most ``BLOCK`` vectors of one length."""
    lengths = np.diff(vectors.offsets.to_numpy())
    new = np.diff(lengths, prepend=-1) != 0
    new[::BLOCK] = True
    cuts = [*np.flatnonzero(new), len(vectors)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield slice(a, b), _matrix(vectors.slice(a, b - a), kind)


def _run_edges(nodes: np.ndarray, unit: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Each vector's nearest others within runs of ``RUN`` rows."""
    for at in range(0, len(nodes), RUN):
        own, rows = nodes[at:at + RUN], unit[at:at + RUN]
        if len(own) < 2:
            continue
        cosine = rows @ rows.T
        np.fill_diagonal(cosine, -2)
        near = np.argsort(-cosine, axis=1)[:, :min(most, len(own) - 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(own, near.shape[1])), pa.array(own[near].ravel()),
             pa.array(np.take_along_axis(cosine, near, 1).ravel().astype(np.float32))],
            ["u", "v", "cosine"])


def _sorted_graph(vectors: DataFrame, seeds: range) -> DataFrame:
    """Neighbours found side by side after sorting by the signs of random projections."""
    def signs(seed: int) -> Column:
        @F.arrow_udf("bigint")
        def code(batch: pa.Array) -> pa.Array:
            codes = np.zeros(len(batch), np.int64)
            for own, unit in _same_length(batch):
                planes = np.random.default_rng(seed).standard_normal((unit.shape[1], 62))
                codes[own] = (unit @ planes > 0) @ (1 << np.arange(61, -1, -1))
            return pa.array(codes)

        return code("vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for own, unit in _same_length(batch["vector"], np.float32):
                yield from _run_edges(nodes[own], unit, NEIGHBOURS // 2)

    graph = None
    for seed in seeds:
        ordered = vectors.withColumn("code", signs(seed)).orderBy(F.size("vector"), "code", "node")
        edges = ordered.select("node", "vector").mapInArrow(compare, "u long, v long, cosine float")
        graph = edges if graph is None else graph.unionByName(edges)
    return graph


def _nearest(edges: DataFrame, threshold: float, round_no: int) -> DataFrame:
    """Shorten the lists: the nearest few, and links as far as the list has grown."""
    place = F.row_number().over(Window.partitionBy("u").orderBy(F.desc("cosine"), "v"))
    room = NEIGHBOURS * 2 ** round_no
    return (edges.distinct().withColumn("place", place).where(F.col("place") <= room)
            .where((F.col("place") <= NEIGHBOURS) | (F.col("cosine") >= threshold))
            .select("u", "v", "cosine"))


def _local_join(groups: pa.Array) -> pa.Array:
    """Compare the members of each neighbourhood; propose to each its nearest others."""
    kind = pa.struct([("u", pa.int64()), ("v", pa.int64()), ("cosine", pa.float32())])
    members = groups.flatten()
    nodes, vectors = members.field("v").to_numpy(), members.field("vector")
    values = np.concatenate([np.zeros(0, np.float32), *(
        unit.ravel() for _, unit in _same_length(vectors, np.float32))])
    places = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    sizes, us, vs, cosines = [0], [], [], []
    ends = groups.offsets.to_numpy() - groups.offsets[0].as_py()
    for a, b in zip(ends[:-1], ends[1:]):
        most = min(PROPOSALS, b - a - 1)
        if most < 1:
            sizes.append(sizes[-1])
            continue
        unit = values[places[a]:places[b]].reshape(b - a, -1)
        cosine = unit @ unit.T
        np.fill_diagonal(cosine, -2)
        near = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
        us.append(np.repeat(nodes[a:b], most))
        vs.append(nodes[a:b][near].ravel())
        cosines.append(np.take_along_axis(cosine, near, 1).ravel())
        sizes.append(sizes[-1] + (b - a) * most)
    none = [np.zeros(0, np.int64)]
    rows = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(us or none)), pa.array(np.concatenate(vs or none)),
         pa.array(np.concatenate(cosines or none).astype(np.float32))], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), rows)


def _refine(graph: DataFrame, vectors: DataFrame, threshold: float, round_no: int) -> DataFrame:
    """One round: compare the neighbours, in either direction, of every vector."""
    back = graph.select(F.col("v").alias("u"), F.col("u").alias("v"), "cosine")
    around = _nearest(graph.unionByName(back), threshold, round_no)
    near = around.join(vectors.select(F.col("node").alias("v"), "vector"), "v")
    groups = near.groupBy("u").agg(F.collect_list(F.struct("v", "vector")).alias("members"))
    local_join = F.arrow_udf(_local_join, "array<struct<u bigint, v bigint, cosine float>>")
    found = groups.select(F.explode(local_join("members")).alias("edge")).select("edge.*")
    return materialize(_nearest(around.unionByName(found), threshold, round_no), "neighbours")


def _centres(members: DataFrame) -> DataFrame:
    """(component, centre): the direction of the sum of each component's unit vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = batch["component"].to_numpy()
            for own, unit in _same_length(batch["vector"]):
                found, place = np.unique(components[own], return_inverse=True)
                total = np.zeros((len(found), unit.shape[1]))
                np.add.at(total, place, unit)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(list(total))],
                                                 ["component", "total"])

    def centre(parts: pa.Table) -> pa.Table:
        totals = parts["total"].combine_chunks()
        total = totals.flatten().to_numpy().reshape(len(totals), -1).sum(axis=0)
        return pa.table({"component": parts["component"][:1], "centre": pa.array([total])})

    return (members.select("component", "vector")
            .mapInArrow(add, "component long, total array<double>")
            .groupBy("component").applyInArrow(centre, "component long, centre array<double>"))


def _cosine(one: str, other: str) -> Column:
    """Cosine of two columns of vectors; those of a row have one length."""
    @F.arrow_udf("double")
    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = [np.einsum("ij,ij->i", x, y)
                 for (_, x), (_, y) in zip(_same_length(a), _same_length(b))]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return cosine(one, other)


def _cells(members: DataFrame) -> DataFrame:
    """Send every vector to the cells that compare its block with each other block.

    ``members`` has n_outer, the number of outer blocks of the vector's group, and
    n_core, that of its core blocks. Two core blocks are never compared.
    """
    drawn = F.xxhash64(F.lit(1), "node")
    block = F.when(F.col("core"), F.col("n_outer") + F.pmod(drawn, F.col("n_core"))).otherwise(
        F.pmod(drawn, F.col("n_outer"))).cast("int")
    n_others = F.col("n_outer") + F.when(F.col("core"), 0).otherwise(F.col("n_core"))
    return (members.withColumn("block", block).where(n_others > 0)
            .withColumn("other", F.explode(F.sequence(F.lit(0), (n_others - 1).cast("int"))))
            .withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other")))


def _linked_in_cell(cell: pa.Table, threshold: float) -> np.ndarray:
    """Which vectors of a cell are linked; two different blocks only with each other."""
    unit = _matrix(cell["vector"].chunk(0))
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    if cell["low"][0] != cell["high"][0]:
        side = cell["block"].to_numpy()
        linked &= side[:, None] != side[None, :]
    return linked


def _n_blocks(vectors: Column) -> Column:
    return F.ceil(F.count(vectors) / F.lit(BLOCK)).alias("n")


def _count_links(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """(node, n_links) counted exactly inside each component, in pairs of blocks.

    Vectors within half the threshold's angle of one centre are all linked. In a
    component of several blocks they form a core, whose links are counted without
    comparing, so a large group of near copies costs no more than its size.
    """
    large = components.groupBy("component").count().where(F.col("count") > BLOCK).select("component")
    members = vectors.select("node", "copies", "vector").join(
        components.join(large.withColumn("large", F.lit(True)), "component", "left"), "node")
    members = materialize(members, "members")
    central = F.lit(float(np.cos(np.arccos(threshold) / 2)) + 1e-9)
    spread = members.where("large").join(_centres(members.where("large")), "component")
    placed = materialize(
        members.where("large is null").withColumn("core", F.lit(False)).unionByName(
            spread.withColumn("core", _cosine("vector", "centre") >= central).drop("centre")),
        "members")
    core, outer = F.when(F.col("core"), 1), F.when(~F.col("core"), 1)
    blocks = placed.groupBy("component").agg(
        _n_blocks(core).alias("n_core"), _n_blocks(outer).alias("n_outer"),
        F.sum(core * F.col("copies")).alias("core_copies"))
    placed = placed.join(blocks, "component")

    def count(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        return pa.table({"node": cell["node"],
                         "n_links": _linked_in_cell(cell, threshold) @ cell["copies"].to_numpy()})

    compared = _cells(placed).select("component", "low", "high", "block", "node", "copies", "vector")
    counted = compared.groupBy("component", "low", "high").applyInArrow(
        count, "node long, n_links long")
    in_core = placed.where("core").select("node", (F.col("core_copies") - F.col("copies")).alias("n_links"))
    return counted.unionByName(in_core).groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _links_between(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """Edges (u, v) between components that hold linked vectors, from comparing all vectors.

    Every pair of blocks of one length is compared, so no link is missed.
    """
    named = vectors.select("node", "vector", F.size("vector").alias("length")).join(
        components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    blocks = named.groupBy("length").agg(_n_blocks(F.col("node")).alias("n_outer"))
    cells = _cells(named.join(blocks, "length").withColumn("core", F.lit(False))
                   .withColumn("n_core", F.lit(0)))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        component = cell["component"].to_numpy()
        u, v = (component[ends] for ends in np.nonzero(_linked_in_cell(cell, threshold)))
        pairs = np.unique(np.stack([u, v])[:, u < v], axis=1)
        return pa.table({"u": pairs[0], "v": pairs[1]})

    return cells.select("length", "low", "high", "block", "component", "vector").groupBy(
        "length", "low", "high").applyInArrow(compare, "u long, v long").distinct()


def _recall(vectors: DataFrame, counts: DataFrame, threshold: float) -> float:
    """Share of a vector's links that were counted, on average over audited vectors.

    They are compared with all others. Every vector with links weighs the same, so a
    dense group does not hide missed pairs. ``AUDITED`` vectors are asked at a time,
    until ``ENOUGH_LINKED`` of them had links, all were asked, or ``MOST_AUDITS`` passed;
    by then fewer than one vector in 600 has a link.
    """
    n_parts = -(-vectors.count() // AUDITED)
    shares, n_linked = 0.0, 0
    for part in range(min(n_parts, MOST_AUDITS)):
        drawn = F.pmod(F.xxhash64(F.lit(2), "node"), F.lit(n_parts)) == part
        asked = vectors.where(drawn).orderBy(F.size("vector")).select("node", "vector").toArrow()
        nodes = asked["node"].to_numpy()
        units = [(nodes[own], unit) for own, unit in _same_length(asked["vector"].combine_chunks())
                 ] if len(nodes) else []

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros(len(own), np.int64) for own, _ in units]
            for batch in batches:
                others, copies = batch["node"].to_numpy(), batch["copies"].to_numpy()
                for place, rows in _same_length(batch["vector"]):
                    for total, (own, unit) in zip(totals, units):
                        if unit.shape[1] == rows.shape[1]:
                            linked = unit @ rows.T >= threshold
                            linked &= own[:, None] != others[place][None, :]
                            total += linked @ copies[place]
            for total, (own, _) in zip(totals, units):
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total)], ["node", "n"])

        truth = vectors.select("node", "vector", "copies").mapInArrow(count, "node long, n long")
        share, n = (truth.groupBy("node").agg(F.sum("n").alias("n")).where("n > 0")
                    .join(counts, "node", "left")
                    .agg(F.sum(F.coalesce("n_links", F.lit(0)) / F.col("n")), F.count("*")).first())
        shares, n_linked = shares + (share or 0.0), n_linked + n
        if n_linked >= ENOUGH_LINKED:
            break
    return shares / n_linked if n_linked else 1.0


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``threshold`` or more.

    Returns one row per input row: the id, n_links (other rows linked directly,
    copies included), component_id (smallest id reachable by links) and kept
    (whether that is the row's own id). Vectors that are null, zero, or that hold
    null or non-finite values link with nothing; others only with vectors of
    their own length. Copies of a vector are compared once. Repeated ids keep their
    own rows; other columns are ignored.
    """
    value = F.col("vector")
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).withColumn(
        "usable", F.coalesce(
            F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(value, lambda x: x != 0), F.lit(False)))
    keyed = materialize(rows.select("id", F.when(F.col("usable"), value).alias("vector"),
                                    F.when(F.col("usable"), F.xxhash64(value)).alias("node")), "vectors")
    vectors = materialize(keyed.where("node is not null").groupBy("node", "vector").agg(
        F.min("id").alias("low_id"), F.count("*").alias("copies")), "vectors")
    components, counts = _linked(vectors, threshold)
    named = vectors.select("node", "low_id", "copies").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("low_id").alias("component_id"))
    per_node = named.join(lowest, "component").join(counts, "node", "left").select(
        "node", "component_id",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    grouped = keyed.join(per_node, "node", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
        .alias("component_id"))
    return grouped.select(F.col("id").alias(id_col), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _linked(vectors: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Components and link counts of the nodes that have links, refined until an audit passes.

    If none does within ``MOST_ROUNDS``, comparing all vectors finds the links still missing.
    """
    def grouped(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        components = materialize(connected_components(links), "components")
        return components, materialize(_count_links(vectors, components, threshold), "links")

    graph = materialize(_nearest(_sorted_graph(vectors, range(SORTS)), threshold, 0), "neighbours")
    for round_no in range(1, MOST_ROUNDS + 1):
        if round_no > ROUNDS:
            seeds = range(round_no * SORTS, (round_no + 1) * SORTS)
            graph = graph.unionByName(_sorted_graph(vectors, seeds))
        graph = _refine(graph, vectors, threshold, round_no)
        if round_no < ROUNDS:
            continue
        links = _exact_links(graph, vectors, threshold)
        components, counts = grouped(links)
        if _recall(vectors, counts, threshold) >= ENOUGH_RECALL:
            return components, counts
    return grouped(links.unionByName(_links_between(vectors, components, threshold)))


def _exact_links(graph: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Edges (u, v) of the graph whose cosine in double precision reaches the threshold."""
    close = graph.where(F.col("cosine") >= threshold - 1e-4).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    ends = close.join(vectors.select(F.col("node").alias("u"), F.col("vector").alias("a")), "u")
    ends = ends.join(vectors.select(F.col("node").alias("v"), F.col("vector").alias("b")), "v")
    return ends.where(_cosine("a", "b") >= threshold).select("u", "v")
