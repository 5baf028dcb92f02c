"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints at most r bits apart have a value in common that is at most
r / 2 bits from each. Every distinct fingerprint therefore emits all values
within r / 2 bits, and a shuffle on those values brings each close pair
together. A value meets at most as many fingerprints as the ball has members
(65 for r = 2), so no group grows with the number of copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsift.llm.components import connected_components
from bugsift.session import materialize

BITS = 64
HASH_SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_words = re.compile(rb"[^\x20\x09-\x0D]+").findall


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is 1 if over half the shingles' hashes have it.

    Shingles count as often as they occur. A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    words = _words(text.encode().translate(_LOWER)) if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    k = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - k].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], HASH_SEED)
                       for a, b in zip(starts, ends[k - 1:].tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def simhash_column(text: Column | str, shingle_words: int) -> Column:
    """The fingerprint of a text as a signed 64-bit integer; null counts as empty."""
    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([simhash(text.as_py(), shingle_words) for text in batch], pa.int64())

    return fingerprint(text)


def _ball_masks(radius: int) -> list[int]:
    """All 64-bit patterns with at most ``radius`` ones, as signed integers."""
    masks = (sum(1 << bit for bit in bits)
             for size in range(radius + 1) for bits in combinations(range(BITS), size))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Edges (u, v) that join all distinct fingerprints within ``max_distance`` bits.

    ``max_distance`` is even. All fingerprints that meet at one value are within
    the distance of each other, so a chain through them loses no connection.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    masks = F.array(*[F.lit(m) for m in _ball_masks(max_distance // 2)])
    met = (fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
           .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("met")))
    before = F.lag("fingerprint").over(Window.partitionBy("met").orderBy("fingerprint"))
    return (met.select(F.col("fingerprint").alias("u"), before.alias("v"))
            .where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_distance)
            .distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of few bits.

    Returns one row per input row: the id column, ``fingerprint`` (signed) and
    ``component_id``, the smallest id in the group. Null and empty texts have
    fingerprint 0 and are grouped like any others. Rows with a null or repeated
    id keep their own output row; a group without any id has a null
    component_id. Other columns are ignored, whatever their names.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias(id_col),
                    simhash_column(text_col, shingle_words).alias("fingerprint")), "fingerprints")
    return prints.join(_groups(prints, id_col, max_distance), "fingerprint", "left").select(
        id_col, "fingerprint", "component_id")


def _groups(prints: DataFrame, id_col: str, max_distance: int) -> DataFrame:
    """(fingerprint, component, component_id) for every distinct fingerprint."""
    distinct = materialize(prints.groupBy("fingerprint").agg(
        F.min(id_col).alias("low_id")), "fingerprints")
    linked = connected_components(close_fingerprints(distinct, max_distance))
    named = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "low_id", F.coalesce("component", "fingerprint").alias("component"))
    named = materialize(named, "fingerprints")
    smallest = named.groupBy("component").agg(F.min("low_id").alias("component_id"))
    return named.join(smallest, "component").select("fingerprint", "component", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``docs`` with one row of each near-duplicate group, all columns unchanged.

    The row with the smallest id stays, one without an id only if no other has
    one. Of rows that agree in id and text, one stays.
    """
    key = F.xxhash64(id_col, text_col)
    prints = materialize(
        docs.select(F.col(id_col).alias("id"), key.alias("doc_key"),
                    simhash_column(text_col, shingle_words).alias("fingerprint")), "fingerprints")
    groups = _groups(prints, "id", max_distance)
    kept = (prints.join(groups, "fingerprint").groupBy("component")
            .agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "doc_key")).alias("kept"))
            .select("kept.doc_key"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    same = Window.partitionBy("doc_key").orderBy("doc_key")
    return (docs.select(row, key.alias("doc_key")).join(kept, "doc_key", "left_semi")
            .withColumn("copy", F.row_number().over(same)).where("copy = 1")
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))
