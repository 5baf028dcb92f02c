"""Remove lines that repeat an earlier line, exactly or nearly.

Two lines are alike if their sets of words have a Jaccard similarity of 0.8 or
more. The search is an exact set-similarity join: with words ordered by rarity,
two such lines share one of their first few words. Only lines that do so, at
places and with sizes that allow the similarity, are compared in full.

The steps over all lines carry a few words per line, never its text. Words and
sets are known by 64-bit hashes. A sketch of each set, of 64 or 128 bits, tells most unlike
lines apart before their sets are fetched; it never rules out alike ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bugsift.llm.contamination import gram_hashes
from bugsift.llm.word_arrays import lines_with_words, split_words, text_chunks, text_lines
from bugsift.session import materialize

SIMILARITY = 0.8
COUNT_BITS = 22         # words are counted for 2**22 hash values
BLOCK = 4096            # counts sent together
HEAD = 4096             # earliest lines with a word that all others with it are compared with first
MOST_FOUND = 4          # of these, how many likely matches are looked at first
BUFFER = 100_000        # rows compared together
FILTER_BITS = 26        # size of the bit filter for lines to compare in full: 8 MB
SHORT = 64              # lines of up to so many words have a sketch of 64 bits
MOST_WORDS = 0xFFFF     # longer lines are matched by their size as if they had so many words

FIRST_WORDS_DDL = ("array<struct<line int, set_id bigint, size int, sketch0 bigint, sketch1 bigint, "
                   "words array<int>>>")
FIRST_WORDS_TYPE = pa.struct([("line", pa.int32()), ("set_id", pa.int64()), ("size", pa.int32()),
                              ("sketch0", pa.int64()), ("sketch1", pa.int64()),
                              ("words", pa.list_(pa.int32()))])
WHOLE_SETS_DDL = "array<struct<set_id bigint, words array<bigint>>>"
WHOLE_SETS_TYPE = pa.struct([("set_id", pa.int64()), ("words", pa.list_(pa.int64()))])


@dataclass
class LineSets:
    """The lines with words of a few texts, and their words, rarest first.

    words[starts[i]:starts[i + 1]] belong to line i. Bit b of the first half of its
    sketch tells whether an odd number of its words have the hash value b, of 64. The
    second half counts only half of the words so; it is 0 for short lines.
    """

    doc: np.ndarray
    line: np.ndarray
    set_id: np.ndarray
    sketch: tuple[np.ndarray, np.ndarray]
    starts: np.ndarray
    words: np.ndarray


def line_words(data: np.ndarray, bounds: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and line number of every line with words; hash and line index of every word.

    ``data`` and ``bounds`` are a chunk of texts.
    """
    starts, hashes = split_words(data, bounds)
    docs, numbers, size = lines_with_words(data, bounds, starts)
    # Hashes of short words differ in few bits until they are mixed.
    return (docs, numbers.astype(np.int32), gram_hashes(hashes, 1),
            np.repeat(np.arange(len(size)), size))


def _count_place(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64)


def word_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How common the words of each hash value are in all documents, as a power of two.

    Only words seen once have rarity 1.

    A table of fixed size; the driver gets no more than that.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            for data, bounds in text_chunks(batch[0]):
                np.add.at(total, _count_place(gram_hashes(split_words(data, bounds)[1], 1)),
                          np.uint32(1))     # a plain 1 takes ten times as long
        total = total.reshape(-1, BLOCK)
        used = np.flatnonzero(total.any(axis=1))
        # Most counts are 0, so blocks shrink to a small part of their size.
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([pa.compress(total[i].tobytes(), "zstd", asbytes=True) for i in used],
                                      pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(column.to_pylist() for column in batch.columns)):
                counts = np.frombuffer(pa.decompress(counts, 4 * BLOCK, "zstd"), np.uint32)
                total[block] = total.get(block, 0) + counts.astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()),
             pa.array([np.ceil(np.log2(n + 1)).astype(np.uint8).tobytes() for n in total.values()],
                      pa.binary())], ["block", "rarity"])

    blocks = docs.select(text_col).mapInArrow(count, "block long, counts binary").repartition(
        "block").mapInArrow(add, "block long, rarity binary").toArrow()
    rarity = np.zeros(((1 << COUNT_BITS) // BLOCK, BLOCK), np.uint8)
    for block, values in zip(*(column.to_pylist() for column in blocks.columns)):
        rarity[block] = np.frombuffer(values, np.uint8)
    return rarity.reshape(-1)


def line_sets(data: np.ndarray, bounds: np.ndarray, rarity: np.ndarray) -> LineSets:
    """Describe the lines of a chunk of texts; words sort by rarity, then by hash."""
    doc, number, words, line = line_words(data, bounds)
    ranked = rarity[_count_place(words)].astype(np.uint64) << np.uint64(58) | words >> np.uint64(6)
    # One number sorts by line, then rank; it keeps over 30 bits of a hash.
    bits = len(doc).bit_length()
    order = np.argsort(line.astype(np.uint64) << np.uint64(64 - bits) | ranked >> np.uint64(bits)
                       if bits else ranked)
    ranked, line = ranked[order].view(np.int64), line[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (ranked[1:] != ranked[:-1])
    ranked, line = ranked[new], line[new]
    starts = np.searchsorted(line, np.arange(len(doc) + 1))
    mixed = ranked.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    bit = np.uint64(1) << (mixed & np.uint64(63))
    high = bit * (mixed >> np.uint64(6) & np.uint64(1))
    set_id, sketch, half = ((how.reduceat(values, starts[:-1]) if len(doc) else mixed).view(np.int64)
                         for how, values in ((np.add, mixed), (np.bitwise_xor, bit),
                                             (np.bitwise_xor, high)))
    half = np.where(np.diff(starts) > SHORT, half, 0)
    return LineSets(doc, number, set_id, (sketch, half), starts, ranked)


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)


def _first_of_each(values: np.ndarray) -> np.ndarray:
    first = np.zeros(len(values), bool)
    first[np.unique(values, return_index=True)[1]] = True
    return first


def _per_text(columns: list[pa.Array], kind: pa.StructType, docs: np.ndarray, n_texts: int
              ) -> pa.ListArray:
    """Lines as one list per text; ``docs`` is the text of each line."""
    return _lists(pa.StructArray.from_arrays(columns, fields=list(kind)),
                  np.bincount(docs, minlength=n_texts))


def _first_words(rarity, similarity: float) -> Column:
    """UDF: number, set, size, sketch and first words of each line with words.

    Any alike line has one of these words among its own first ones. Each is 32 bits
    of the word's hash; 0 stands for a word that occurs once in the corpus. A line
    whose set was just described has none.
    """
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for_batch = [pa.array([], pa.list_(FIRST_WORDS_TYPE))]
            for data, bounds in text_chunks(batch):
                found = line_sets(data, bounds, rarity.value)
                size = np.diff(found.starts)
                keep = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
                keep *= _first_of_each(found.set_id)
                ends = np.cumsum(keep)
                words = found.words[np.arange(keep.sum()) + np.repeat(found.starts[:-1] - ends + keep, keep)]
                words = words.view(np.uint64)
                short = np.maximum((words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32), np.uint64(1))
                short[words >> np.uint64(58) <= 1] = 0
                for_batch.append(_per_text(
                    [pa.array(found.line), pa.array(found.set_id), pa.array(size.astype(np.int32)),
                     *map(pa.array, found.sketch),
                     _lists(pa.array(short.astype(np.uint32).view(np.int32)), keep)],
                    FIRST_WORDS_TYPE, found.doc, len(bounds) - 1))
            yield pa.concat_arrays(for_batch)

    return F.arrow_udf(describe, FIRST_WORDS_DDL)


def _line_key(doc_key, line):
    """Number of a line for the bit filter, from Spark columns or arrays of 64-bit numbers."""
    if isinstance(doc_key, Column):
        return doc_key.bitwiseXOR(F.shiftleft(line.cast("long"), 40))
    return doc_key ^ line << 40


def _whole_sets(rarity, held) -> Column:
    """UDF: the sets, with all words, of the lines whose place in the bit filter ``held`` is set.

    Takes texts and document keys. Only these lines are split into words.
    """
    def describe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            for_batch, keys = [pa.array([], pa.list_(WHOLE_SETS_TYPE))], keys.to_numpy()
            for data, bounds in text_chunks(texts):
                text, number, begins = text_lines(data, bounds)
                wanted = _is_held(held.value, _line_key(keys[text], number))
                keys = keys[len(bounds) - 1:]
                size = np.diff(begins, append=len(data))
                found = line_sets(data[np.repeat(wanted, size)],
                                  np.concatenate([[0], np.cumsum(size[wanted])]), rarity.value)
                for_batch.append(_per_text(
                    [pa.array(found.set_id), _lists(pa.array(found.words), np.diff(found.starts))],
                    WHOLE_SETS_TYPE, text[wanted][found.doc], len(bounds) - 1))
            yield pa.concat_arrays(for_batch)

    return F.arrow_udf(describe, WHOLE_SETS_DDL)


def _bit_filter(hashes: DataFrame):
    """Broadcast bit filter of fixed size over the 64-bit hashes in the only column."""
    place = F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts:
        start = (row["part"] - 1) * 4096
        bits[start:start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bits)


def _is_held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _full_sets(docs: DataFrame, doc_key: Column, wanted: DataFrame, sets: DataFrame, rarity,
               text_col: str) -> DataFrame:
    """(set_id, words) of the wanted sets, read again from the lines where they stand first.

    A bit filter of these lines keeps nearly all others from being split and shuffled.
    """
    places = sets.select("set_id", "first").join(wanted, "set_id", "left_semi").select(
        _line_key(F.col("first.doc_key"), F.col("first.line")).alias("place"))
    whole_sets = _whole_sets(rarity, _bit_filter(places))
    lines = docs.select(F.explode(whole_sets(text_col, doc_key)).alias("l"))
    return (lines.select("l.set_id", "l.words").join(wanted, "set_id", "left_semi")
            .dropDuplicates(["set_id"]))


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """set_id of the later lines in ``pairs(set_id, earlier_id)`` that are alike."""
    # Both sides read ``sets`` alike, so Spark shuffles them once.
    later, earlier = sets.alias("later"), sets.alias("earlier")
    both = F.size(F.array_intersect("later.words", "earlier.words"))
    either = F.size("later.words") + F.size("earlier.words") - both
    pairs = pairs.distinct().select(F.col("set_id").alias("later_id"), "earlier_id")
    return (pairs.join(later, F.col("later_id") == F.col("later.set_id"))
            .join(earlier, F.col("earlier_id") == F.col("earlier.set_id"))
            .where(both >= similarity * either - 1e-9)
            .select(F.col("later_id").alias("set_id")).distinct())


def _buffered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The columns of several batches at a time, as the columns of one array."""
    held, size = [], 0
    for batch in batches:
        held.append(np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns]))
        size += len(batch)
        if size >= BUFFER:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _likely_pairs(similarity: float, head: int, most: int):
    """Compare each line with the ``head`` earliest ones that share one of its first words.

    For rows (posting, set_id, sketch0, sketch1), sorted by word, then by order of
    the lines. Gives pairs (set_id, earlier_id) that pass the length, position and
    sketch filters. A line stops after ``most`` of them; its row (set_id, word),
    and that of a line behind the head, tells that other lines may be alike too.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros((0, 4), np.int64)
        for new in _buffered(batches):
            before = len(first) if len(first) and first[0, 0] >> 32 == new[0, 0] >> 32 else 0
            rows = np.concatenate([first[:before], new])
            posting, set_id, sketch, half = np.ascontiguousarray(rows.T)
            word, size = posting >> 32, posting >> 16 & 0xFFFF
            rest = size - (posting & 0xFFFF)
            may_differ = size * ((1 - similarity) / (1 + similarity)) + 1e-9
            begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            start = np.repeat(begins, np.diff(begins, append=len(rows)))
            found, later, earlier = np.zeros(len(rows), np.int64), [set_id[:0]], [set_id[:0]]
            # Lines with most others before them come first, so those still to compare are one slice.
            own = before + np.argsort((start - np.arange(len(rows)))[before:], kind="stable")
            for i in range(head):
                if i & (i - 1) == 0:        # ever more rarely, leave out lines that have enough
                    own = own[found[own] < most]
                    begin, own_sketch, own_half = start[own], sketch[own], half[own]
                    ahead = begin - own
                    # An alike line has at most size / similarity words.
                    limit = size[own] * ((1 - similarity) / similarity) + 1e-6
                    limit = np.minimum(limit, 128).astype(np.uint8)
                n = np.searchsorted(ahead, -i)
                if not n:
                    break
                other = begin[:n] + i
                # The first half of the sketch rules out most lines, the second most long ones.
                differ = own_sketch[:n] ^ sketch[other]
                near = np.flatnonzero(np.bitwise_count(differ.view(np.uint64)) <= limit[:n])
                a, b = own_half[near], half[other[near]]
                second = np.where((a != 0) & (b != 0), a ^ b, 0).view(np.uint64)
                near = near[np.bitwise_count(differ[near].view(np.uint64) ^ second)
                            + np.bitwise_count(second) <= limit[near]]
                a, b = own[near], other[near]
                alike = ((np.minimum(size[a], size[b]) >= similarity * np.maximum(size[a], size[b]) - 1e-9)
                         & (found[a] < most))
                a, b = a[alike], b[alike]
                second = np.where(np.minimum(size[a], size[b]) > SHORT, half[a] ^ half[b], 0).view(np.uint64)
                differ = (np.bitwise_count((sketch[a] ^ sketch[b]).view(np.uint64) ^ second)
                          + np.bitwise_count(second))
                alike = ((differ <= may_differ[a] + may_differ[b])
                         & (np.minimum(rest[a], rest[b])
                            >= (size[a] + size[b]) * (similarity / (1 + similarity)) - 1e-9))
                a, b = a[alike], b[alike]
                found[a] += 1
                later.append(set_id[a])
                earlier.append(set_id[b])
            pairs = np.unique(np.column_stack([np.concatenate(later), np.concatenate(earlier)]), axis=0)
            more = np.arange(before, len(rows))
            more = more[(more - start[more] >= head) | (found[more] >= most)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([pairs[:, 0], set_id[more]])),
                 pa.concat_arrays([pa.array(pairs[:, 1]), pa.nulls(len(more), pa.int64())]),
                 pa.concat_arrays([pa.nulls(len(pairs), pa.int32()), pa.array(word[more].astype(np.int32))])],
                ["set_id", "earlier_id", "word"])
            first = rows[start[-1]:][:head]

    return compare


def _remaining_pairs(postings: DataFrame, crowded: DataFrame, similarity: float) -> DataFrame:
    """All likely pairs of the ``crowded`` lines and words with earlier lines."""
    word = F.shiftright("posting", 32).cast("int")
    order = F.struct("id", "line", "set_id").alias("order")
    line = F.struct(order, "set_id", F.shiftright("posting", 16).bitwiseAND(0xFFFF).alias("size"),
                    F.col("posting").bitwiseAND(0xFFFF).alias("place"), "sketch0", "sketch1")
    row = postings.withColumn("word", word)
    later = row.join(crowded, ["word", "set_id"], "left_semi").select("word", line.alias("a"))
    earlier = row.join(crowded.select("word").distinct(), "word", "left_semi").select(
        "word", line.alias("b"))
    sizes = F.col("a.size") + F.col("b.size")
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    second = F.when(F.least("a.size", "b.size") > SHORT,
                    F.col("a.sketch1").bitwiseXOR(F.col("b.sketch1"))).otherwise(F.lit(0).cast("long"))
    return later.join(earlier, "word").where(
        (F.col("b.order") < F.col("a.order"))
        & (rest >= sizes * (similarity / (1 + similarity)) - 1e-9)
        & (F.least("a.size", "b.size") >= similarity * F.greatest("a.size", "b.size") - 1e-9)
        & (F.bit_count(F.col("a.sketch0").bitwiseXOR(F.col("b.sketch0")).bitwiseXOR(second))
           + F.bit_count(second)
           <= sizes * ((1 - similarity) / (1 + similarity)) + 1e-9)
    ).select("a.set_id", F.col("b.set_id").alias("earlier_id")).distinct()


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                   text_col: str = "text", head: int = HEAD, most: int = MOST_FOUND
                   ) -> DataFrame:
    """(doc_key, removed): line numbers of each document that repeat an earlier line.

    Lines are ordered by document id, then by number, then by a hash of id and
    text (doc_key). A line goes if any earlier line is alike. Lines without a
    word stay. Rows with the same id and text count as one document.
    """
    key = F.xxhash64(id_col, text_col)
    rarity = docs.sparkSession.sparkContext.broadcast(word_rarity(docs, text_col))
    lines = materialize(
        docs.select(F.col(id_col).alias("id"), key.alias("doc_key"),
                    F.explode(_first_words(rarity, similarity)(text_col)).alias("l"))
        .select(F.struct("id", "l.line", "doc_key").alias("at"), "l.set_id", "l.size", "l.sketch0",
                "l.sketch1", "l.words"), "lines")
    sets = materialize(lines.groupBy("set_id").agg(
        F.min("at").alias("first"), F.max("size").alias("size"), F.max("sketch0").alias("sketch0"),
        F.max("sketch1").alias("sketch1"), F.max("words").alias("words")), "first-lines")

    # Every set under each of its first words; earlier lines come first. One number holds
    # the word, the size of the set and the word's place in it.
    long_line = F.col("size") > MOST_WORDS
    postings = sets.select("*", F.posexplode("words").alias("place", "word")).where("word <> 0").select(
        F.shiftleft(F.col("word").cast("long"), 32)
        .bitwiseOR(F.shiftleft(F.when(long_line, MOST_WORDS).otherwise(F.col("size")).cast("long"), 16))
        .bitwiseOR(F.when(long_line, 0).otherwise(F.col("place")).cast("long")).alias("posting"),
        "first.id", "first.line", "set_id", "sketch0", "sketch1")
    # Word and id, where it is a number, sort as one number first: comparing rows takes much longer.
    word, number = F.shiftright("posting", 32), F.lit(0).cast("long")
    if isinstance(docs.schema[id_col].dataType, IntegralType):
        number = F.least(F.greatest(F.col("id").cast("long"), number), F.lit(0xFFFFFFFF))
    found = materialize(
        postings.repartition(word)
        .sortWithinPartitions(F.shiftleft(word, 32).bitwiseOR(number), "id", "line", "set_id")
        .select("posting", "set_id", "sketch0", "sketch1")
        .mapInArrow(_likely_pairs(similarity, head, most), "set_id long, earlier_id long, word int"),
        "likely-pairs")

    def alike(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("set_id", "earlier_id")).alias("set_id")).distinct()
        whole = materialize(_full_sets(docs, key, wanted, sets, rarity, text_col), "line-sets")
        return materialize(_alike(pairs, whole, similarity), "alike-lines")

    matched = alike(found.where("earlier_id is not null").select("set_id", "earlier_id").distinct())
    # Most lines with many likely matches have a real one by now; the others look at the rest.
    crowded = materialize(found.where("earlier_id is null").select("set_id", "word").distinct().join(
        matched, "set_id", "left_anti"), "crowded-lines")
    if not crowded.isEmpty():
        matched = matched.union(alike(materialize(_remaining_pairs(postings, crowded, similarity),
                                                  "remaining-pairs"))).distinct()

    first = sets.select("set_id", F.col("first.doc_key").alias("first_key"),
                        F.col("first.line").alias("first_line"))
    later = lines.select("at.doc_key", "at.line", "set_id").join(first, "set_id").join(
        matched.withColumn("alike", F.lit(True)), "set_id", "left")
    return (later.where("alike or doc_key <> first_key or line <> first_line")
            .groupBy("doc_key").agg(F.collect_set("line").alias("removed")))


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY,
                          id_col: str = "doc_id", text_col: str = "text",
                          head: int = HEAD, most: int = MOST_FOUND) -> DataFrame:
    """Return ``docs`` without repeated lines, with a count ``n_removed_lines``.

    A document whose text has only removed lines keeps an empty text. Null texts
    stay null. All rows and columns stay; an existing n_removed_lines is replaced.
    """
    @F.arrow_udf("string")
    def kept_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, numbers in zip(texts.to_pylist(), removed.to_pylist()):
            if numbers and text is not None:
                gone = set(numbers)
                text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
            out.append(text)
        return pa.array(out, pa.string())

    # Otherwise a filter on the text would make Spark cut every text twice, in two workers.
    kept_lines = kept_lines.asNondeterministic()
    removed = materialize(repeated_lines(docs, similarity, id_col, text_col, head, most),
                          "removed-lines")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    joined = docs.select(row, F.xxhash64(id_col, text_col).alias("doc_key")).join(
        removed, "doc_key", "left")
    return joined.select(
        *[kept_lines(F.col("row")[c], "removed").alias(c) if c == text_col else F.col("row")[c].alias(c)
          for c in docs.columns if c != "n_removed_lines"],
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).alias("n_removed_lines"))
