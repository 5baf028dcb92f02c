"""Find benchmark passages in documents by winnowing.

Every text is cut into overlapping grams of a few words. Of the grams in each
window only the one with the smallest hash is kept, so two texts that share a
whole window keep the same gram of it. Documents and benchmark are joined on
the kept grams, and each hit is extended window by window to the whole shared
passage. No passage as long as the window is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugsift.llm.documents import word_bytes
from bugsift.llm.word_arrays import split_words
from bugsift.session import materialize

WINDOW_WORDS = 10       # a shared passage has at least so many words
GRAM_WORDS = 5

FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                        ("item_ids", pa.list_(pa.string()))])


def word_hashes(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]))[1]


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words; runs of other lengths hash differently."""
    count = len(words) - length + 1
    grams = np.full(max(0, count), length, np.uint64)
    for i in range(length if count > 0 else 0):
        grams = (grams ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return grams


def winnow(words: np.ndarray, gram_words: int, window_words: int) -> np.ndarray:
    """The smallest gram hash of every run of ``window_words`` words, each once.

    A shorter text keeps nothing.
    """
    grams, width = gram_hashes(words, gram_words), window_words - gram_words + 1
    if len(grams) < width:
        return grams[:0]
    return np.unique(np.lib.stride_tricks.sliding_window_view(grams, width).min(axis=1))


def _kept_grams(text: Column | str, short: list[int] | None, window_words: int,
                gram_words: int) -> Column:
    """Array of kept grams.

    ``short`` lists the lengths below the window for which all grams are kept.
    With None, a text shorter than the window is one gram itself.
    """
    @F.arrow_udf("array<bigint>")
    def kept(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, grams = [0], [np.zeros(0, np.uint64)]
            for text in batch:
                words = word_hashes(text.as_py())
                whole = [len(words)] if 0 < len(words) < window_words else []
                found = [winnow(words, gram_words, window_words)]
                found += [np.unique(gram_hashes(words, length))
                          for length in (whole if short is None else short)]
                grams += found
                sizes.append(sizes[-1] + sum(map(len, found)))
            yield pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                           pa.array(np.concatenate(grams).view(np.int64)))

    return kept(text)


def shared_words(words: np.ndarray, items: list[np.ndarray], window_words: int
                 ) -> tuple[np.ndarray, list[int]]:
    """Which words lie in a window that an item holds too, and the places of those items.

    A window has ``window_words`` words, or all words of a shorter item. Windows that
    follow each other extend a hit to the whole shared passage. Time grows with the
    number of words, however often they repeat.
    """
    inside, found = np.zeros(len(words), bool), []
    by_size: dict[int, list[int]] = {}
    for place, item in enumerate(items):
        if len(item):
            by_size.setdefault(min(window_words, len(item)), []).append(place)
    for size, places in by_size.items():
        own = gram_hashes(words, size)
        theirs = [gram_hashes(items[place], size) for place in places]
        owner = np.repeat(places, list(map(len, theirs)))
        theirs = np.concatenate(theirs)
        found += np.unique(owner[np.isin(theirs, own)]).tolist()
        edges = np.zeros(len(words) + 1, np.int64)
        starts = np.flatnonzero(np.isin(own, theirs))
        edges[starts] += 1
        edges[starts + size] -= 1
        inside |= np.cumsum(edges)[:-1] > 0
    return inside, found


def _extended(text: Column | str, items: Column | str, window_words: int) -> Column:
    """Struct of n_words, n_hit and the ids of the items found, for one document."""
    @F.arrow_udf("n_words bigint, n_hit bigint, item_ids array<string>")
    def extend(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, candidates in batches:
            out = []
            for text, items in zip(texts, candidates):
                if not items.is_valid:
                    out.append((len(word_bytes(text.as_py())), 0, []))
                    continue
                items = items.as_py()
                hit, places = shared_words(word_hashes(text.as_py()),
                                           [word_hashes(item["text"]) for item in items],
                                           window_words)
                out.append((len(hit), int(hit.sum()),
                            sorted({name for place in places for name in items[place]["ids"]})))
            yield pa.array([dict(zip(("n_words", "n_hit", "item_ids"), x)) for x in out],
                           FOUND_TYPE)

    return extend(text, items)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            window_words: int = WINDOW_WORDS, gram_words: int = GRAM_WORDS,
                            text_col: str = "text", item_id_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """Add a struct column ``passages`` (n_words, n_hit, item_ids) to ``docs``.

    n_hit counts the document's words inside any run of ``window_words`` words
    that a benchmark item holds too; an item with fewer words must occur whole.
    item_ids are those items, sorted as strings. Null and empty texts have no
    words. All rows and columns of ``docs`` stay, repeated rows included, but an
    existing column ``passages`` is replaced. Items without an id add hits but no
    item_ids entry; items with the same text are searched once.
    """
    items = materialize(
        benchmark.select(F.col(item_text_col).alias("text"),
                         F.col(item_id_col).cast("string").alias("id"))
        .where(F.col("text").isNotNull()).groupBy("text").agg(F.collect_set("id").alias("ids"))
        .withColumn("item", F.xxhash64("text")), "benchmark")
    item_grams = materialize(
        items.select("item", F.explode(_kept_grams("text", None, window_words, gram_words))
                     .alias("gram")), "benchmark-grams")
    plain = F.trim(F.regexp_replace("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    short = sorted(r[0] for r in items.where(plain != "")
                   .select(F.size(F.split(plain, " ")).alias("n"))
                   .where(F.col("n") < window_words).distinct().collect())

    # Copies of a text share one key, so their hits are found and kept once.
    grams = (docs.select(F.xxhash64(text_col).alias("text_key"),
                         F.explode(_kept_grams(text_col, short, window_words, gram_words))
                         .alias("gram")))
    hits = grams.join(item_grams, "gram").select("text_key", "item").distinct()
    found = materialize(
        hits.join(items, "item").groupBy("text_key")
        .agg(F.collect_list(F.struct("text", "ids")).alias("items")), "passages")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.xxhash64(text_col).alias("text_key"))
    return (keyed.join(found, "text_key", "left")
            .withColumn("passages", _extended(F.col("row")[text_col], F.col("items"),
                                              window_words))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "passages"],
                    "passages"))
