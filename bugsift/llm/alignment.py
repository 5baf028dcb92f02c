"""Align the tokens that two tokenizers give the same text.

Tokens are byte intervals. All intervals of both sides are sorted by their start
and the running maximum of their ends is taken; where a start reaches it, no
token of either side spans the place, so a new group begins. Inside a group
every token meets the tokens of the other side that it overlaps.

The first tokenizer is a byte-level BPE, given as a JSON file, the second a
sentence-piece model with byte fallback. Both see the text behind one space.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bugsift.session import materialize

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
CHUNK_BYTES = 1 << 19       # texts aligned together hold about so many bytes
# The faster encoder overflows its stack on longer runs of white space.
LONG_SPACE = re.compile(r"\s{100000}")

GROUPS_TYPE = "array<struct<a: array<int>, b: array<int>>>"
ALIGNED_TYPE = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
                "links binary")
COUNTED_TYPE = "n_best bigint, count_sum bigint"


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_ranks(tokenizer_file: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file, whose ids follow the merge order."""
    found, of = json.loads(tokenizer_file), byte_characters()
    special = {token["id"] for token in found["added_tokens"] if token["special"]}
    return {bytes(of[c] for c in token): i for token, i in found["model"]["vocab"].items()
            if i not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for in a text."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(model.vocab_size()) for piece in [model.id_to_piece(i)]]


@dataclass
class Alignment:
    """Tokens of a few texts, end to end, with their groups and overlaps.

    a and b hold ids; a_group and b_group the group of each token, rising from 0
    over all texts; a_text and b_text the text. overlap_a[i] and overlap_b[i]
    are places of two tokens that share a byte; ends_together tells whether
    both end at the same byte.
    """

    a: np.ndarray
    b: np.ndarray
    a_text: np.ndarray
    b_text: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    overlap_a: np.ndarray
    overlap_b: np.ndarray
    ends_together: np.ndarray


def align_intervals(a_ends: np.ndarray, b_ends: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group of every interval, and the overlapping pairs, of two gapless sequences.

    Each sequence is given by its rising ends and starts at 0.
    """
    a_starts, b_starts = (np.concatenate([[0], ends[:-1]])[:len(ends)] for ends in (a_ends, b_ends))
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks) - 1
    first = np.searchsorted(b_ends, a_starts, "right")
    count = np.searchsorted(b_starts, a_ends, "left") - first
    overlap_a = np.repeat(np.arange(len(a_ends)), count)
    within = np.arange(len(overlap_a)) - np.repeat(np.cumsum(count) - count, count)
    return group[:len(a_ends)], group[len(a_ends):], overlap_a, np.repeat(first, count) + within


class Aligner:
    """Both tokenizers and the pairs of tokens that can end together.

    If two tokens end at the same byte, one's bytes end the other's. So ``pairs``,
    all such pairs of the vocabularies, is a table whose size no corpus changes.
    """

    def __init__(self, byte_file: bytes, piece_file: bytes):
        ranks = byte_ranks(byte_file)
        self._bytes = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={})
        self._byte_file = byte_file
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        self._piece_bytes = piece_bytes(self._pieces)
        self._a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self._a_size[i] = len(token)
        self._b_size = np.array([len(piece) for piece in self._piece_bytes])

        of_piece: dict[bytes, list[int]] = {}
        for i, piece in enumerate(self._piece_bytes):
            of_piece.setdefault(piece, []).append(i)
        found = {a << 32 | b for token, a in ranks.items() for at in range(len(token))
                 for b in of_piece.get(token[at:], ())}
        found |= {ranks[piece[at:]] << 32 | b for b, piece in enumerate(self._piece_bytes)
                  for at in range(len(piece)) if piece[at:] in ranks}
        self.pairs = np.array(sorted(found), np.int64)

        def with_marks(n: int, inner: str, last: str) -> np.ndarray:
            return np.array([f"{i}{mark}" for i in range(n) for mark in (inner, last)], object)

        self._a_text, self._b_text = (with_marks(len(self._a_size), ",", "|"),
                                      with_marks(len(self._b_size), ",", ";"))

    def _byte_ids(self, text: str) -> list[int]:
        if len(text) > 100_000 and LONG_SPACE.search(text):
            slower = Tokenizer.from_str(self._byte_file.decode())
            slower.encode_special_tokens = True
            return slower.encode(text, add_special_tokens=False).ids
        return self._bytes.encode_ordinary(text)

    def align(self, texts: list[str | None]) -> Alignment:
        """Align some texts. Those that a tokenizer does not give back whole have no tokens."""
        a_ids, b_ids = [], []
        for text, pieces in zip(texts, self._pieces.encode([t or "" for t in texts], num_threads=1)):
            ids = []
            if text:
                data = f" {text}".encode()
                ids = self._byte_ids(f" {text}")
                if (b"".join(map(self._piece_bytes.__getitem__, pieces)) != data
                        or self._bytes.decode_bytes(ids) != data):
                    ids, pieces = [], []
            a_ids.append(ids)
            b_ids.append(pieces)
        numbers = np.arange(len(texts))
        a, b = (np.array([i for ids in side for i in ids], np.int64) for side in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self._a_size[a]), np.cumsum(self._b_size[b])
        a_group, b_group, overlap_a, overlap_b = align_intervals(a_ends, b_ends)
        return Alignment(a, b, np.repeat(numbers, list(map(len, a_ids))),
                         np.repeat(numbers, list(map(len, b_ids))), a_group, b_group, overlap_a,
                         overlap_b, a_ends[overlap_a] == b_ends[overlap_b])

    def group_texts(self, found: Alignment, texts: int) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        def strings(table: np.ndarray, ids: np.ndarray, group: np.ndarray) -> np.ndarray:
            return table[2 * ids + np.diff(group, append=-1).astype(bool)]

        place = np.concatenate([2 * found.a_group, 2 * found.b_group + 1])
        order = np.argsort(place, kind="stable")
        marked = np.concatenate([strings(self._a_text, found.a, found.a_group),
                                 strings(self._b_text, found.b, found.b_group)])[order].tolist()
        sizes = np.bincount(found.a_text, minlength=texts) + np.bincount(found.b_text, minlength=texts)
        ends = np.cumsum(sizes).tolist()
        return ["".join(marked[start:end])[:-1] for start, end in zip([0, *ends], ends)]

    def links(self, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
        """Text and place in ``pairs`` of every two tokens that end together."""
        a, b = found.overlap_a[found.ends_together], found.overlap_b[found.ends_together]
        return found.a_text[a], np.searchsorted(self.pairs, found.a[a] << 32 | found.b[b])


@lru_cache(maxsize=1)
def _aligner(byte_file: bytes, piece_file: bytes) -> Aligner:
    return Aligner(byte_file, piece_file)


def _shared_files(spark: SparkSession, folder: str | None):
    """Both tokenizer files, a few megabytes, read by the driver and sent to the executors."""
    found = []
    for name in (BYTE_FILE, PIECE_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            found.append(file.read())
    return spark.sparkContext.broadcast(tuple(found))


def _few_texts(batch: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a batch, some at a time; a long one comes alone."""
    few, size = [], 0
    for value in batch:
        text = value.as_py()
        if few and size + len(text or "") > CHUNK_BYTES:
            yield few
            few, size = [], 0
        few.append(text)
        size += len(text or "")
    if few:
        yield few


def token_groups(spark: SparkSession, text: Column | str, folder: str | None = None) -> Column:
    """The groups of a text, in order: the ids that either tokenizer has for the same bytes.

    A null or empty text has none, and neither has one that a tokenizer changes,
    such as a text with the character U+2581. Text of any length is aligned whole.
    """
    files = _shared_files(spark, folder)

    @F.arrow_udf(GROUPS_TYPE)
    def groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(*files.value)

        def side(ids: np.ndarray, group: np.ndarray, n: int) -> pa.ListArray:
            starts = np.searchsorted(group, np.arange(n + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(starts), pa.array(ids.astype(np.int32)))

        for batch in batches:
            parts = [pa.array([], pa.list_(pa.struct([("a", pa.list_(pa.int32())),
                                                      ("b", pa.list_(pa.int32()))])))]
            for texts in _few_texts(batch):
                found = aligner.align(texts)
                n = int(found.a_group[-1]) + 1 if len(found.a) else 0
                rows = pa.StructArray.from_arrays(
                    [side(found.a, found.a_group, n), side(found.b, found.b_group, n)], ["a", "b"])
                first = np.searchsorted(found.a_text, np.arange(len(texts) + 1))
                starts = np.append(found.a_group, n)[first].astype(np.int32)
                parts.append(pa.ListArray.from_arrays(pa.array(starts), rows))
            yield pa.concat_arrays([part.cast(parts[0].type) for part in parts])

    return groups(text)


def _aligned(files) -> Column:
    @F.arrow_udf(ALIGNED_TYPE)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(*files.value)
        for batch in batches:
            rows = []
            for texts in _few_texts(batch):
                found, n = aligner.align(texts), len(texts)
                link_text, link = aligner.links(found)
                n_links = np.bincount(link_text, minlength=n)
                ends = np.cumsum(n_links)
                groups = np.bincount(found.a_text[np.flatnonzero(np.diff(found.a_group, prepend=-1))],
                                     minlength=n)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else ""
                           for g in aligner.group_texts(found, n)]
                link = link.astype("<u4")
                rows += zip(np.bincount(found.a_text, minlength=n).tolist(),
                            np.bincount(found.b_text, minlength=n).tolist(), groups.tolist(),
                            n_links.tolist(), digests,
                            [link[end - k:end].tobytes() for k, end in zip(n_links, ends)])
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.StructArray.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds)],
                ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return aligned


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for links in batch[0]:
            counted = np.bincount(np.frombuffer(links.as_buffer(), "<u4"), minlength=len(total))
            counted[:len(total)] += total
            total = counted
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "n"])


def linked_tokens(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Align every text and weigh its links by how common they are in all texts.

    A link is a token of either side that end at the same byte. Adds ``alignment``
    to the rows, replacing a column of that name: n_a, n_b, n_groups, n_links;
    groups_sha256 over the groups as ``a1,a2|b1;a3|b2,b3``, '' without tokens;
    n_best, the links whose pair of ids is the most common one of its second id;
    count_sum, the sum of the pairs' counts. Texts without tokens (see
    ``token_groups``) have zeros. Repeated rows count each time.
    """
    spark = docs.sparkSession
    files = _shared_files(spark, folder)
    others = [c for c in docs.columns if c != "alignment"]
    rows = materialize(docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
                                   _aligned(files)(F.col(f"`{text_col}`")).alias("found")),
                       "alignments")
    # One row for each pair of ids that can end together, at most; see Aligner.
    counted = rows.select("found.links").mapInArrow(_count_links, "pair long, n long").groupBy(
        "pair").agg(F.sum("n").alias("n")).toArrow()
    counts = spark.sparkContext.broadcast((counted["pair"].to_numpy(), counted["n"].to_numpy()))

    @F.arrow_udf(COUNTED_TYPE)
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _aligner(*files.value).pairs
        count = np.zeros(len(pairs), np.int64)
        count[counts.value[0]] = counts.value[1]
        second = pairs & 0xFFFFFFFF
        best = np.zeros(int(second.max(initial=0)) + 1, np.int64)
        np.maximum.at(best, second, count)
        is_best = count == best[second]
        for batch in batches:
            links = [np.frombuffer(value.as_buffer(), "<u4") for value in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([int(is_best[x].sum()) for x in links], pa.int64()),
                 pa.array([int(count[x].sum()) for x in links], pa.int64())],
                ["n_best", "count_sum"])

    found, more = F.col("found"), F.col("more")
    return rows.select("row", "found", weighed("found.links").alias("more")).select(
        *[F.col("row")[c].alias(c) for c in others],
        F.struct(*[found[c].alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")],
                 more["n_best"].alias("n_best"), more["count_sum"].alias("count_sum"),
                 found["groups_sha256"].alias("groups_sha256")).alias("alignment"))
