"""Splits, folds, vocabulary and term-count features.

Documents are rows of the prepared corpus; repeated rows are separate
documents. A document is identified by ``doc_id``, assigned once and then kept
by materialising the table, so every later join sees the same ids.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsift.functions import labels as L
from bugsift.functions.hashing import seeded_uniform
from bugsift.session import materialize

COMPLETE_SEED = 1234
OLD_SEED = 4567
SECOND_SPLIT_SEED = 4444
TRAIN_FRACTION = 0.8
MIN_DF = 2
MAX_TERMS = 262_144
N_FOLDS = 3

CORPUS_SEEDS = {"complete": COMPLETE_SEED, "old": OLD_SEED}


def with_doc_ids(prepared: DataFrame) -> DataFrame:
    """Give each row a unique ``doc_id`` and cut lineage so ids never change."""
    return materialize(prepared.withColumn("doc_id", F.monotonically_increasing_id()))


def select_corpus(prepared: DataFrame, corpus: str) -> DataFrame:
    """'complete' is every row; 'old' is the rows with batch 'old'."""
    if corpus == "complete":
        return prepared
    if corpus == "old":
        return prepared.where(F.col("batch") == "old")
    raise ValueError(f"unknown corpus {corpus!r}")


def assign_split(docs: DataFrame, seed: int, key_col: str = "issue_key",
                 train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``u`` and ``split``: 'train' when u < train_fraction, else 'test'.

    u is a seeded hash of the key, so every repeat of a key lands on one side
    and the split never depends on partitioning.
    """
    u = seeded_uniform(key_col, str(seed))
    return (docs.withColumn("u", u)
            .withColumn("split", F.when(F.col("u") < train_fraction, "train")
                        .otherwise("test")))


def fold_number(seed: int = SECOND_SPLIT_SEED, key_col: str = "issue_key",
                n_folds: int = N_FOLDS) -> Column:
    """A fold from 0 to ``n_folds`` - 1 from a seeded hash of the key."""
    return F.floor(seeded_uniform(key_col, f"{seed}:fold") * n_folds).cast("int")


def assign_folds(train_docs: DataFrame, seed: int = SECOND_SPLIT_SEED,
                 key_col: str = "issue_key", tune_fraction: float = TRAIN_FRACTION,
                 n_folds: int = N_FOLDS) -> DataFrame:
    """Split training rows into 'tune' and 'holdout'; tune rows get a fold."""
    u2 = seeded_uniform(key_col, str(seed))
    role = F.when(u2 < tune_fraction, "tune").otherwise("holdout")
    return (train_docs.withColumn("role", role)
            .withColumn("fold", F.when(role == "tune", fold_number(seed, key_col, n_folds))))


def term_occurrences(docs: DataFrame, words_col: str = "words_stem",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per (document, distinct term) with the term's count ``tf``.

    Counting happens inside the row, so no shuffle is needed: the sorted words
    are cut where the term changes, in time that hardly grows faster than the text.
    """
    ordered = docs.select(*keep, F.sort_array(words_col).alias("_words"))
    words = F.col("_words")
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1),
                      lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
    cut = ordered.where(F.size(words) > 0).select(*keep, "_words", starts.alias("_starts"))
    pairs = F.transform("_starts", lambda start, i: F.struct(
        F.get(words, start).alias("term"),
        (F.coalesce(F.get("_starts", i + 1), F.size(words)) - start).cast("long").alias("tf")))
    return cut.select(*keep, F.inline(pairs))


def term_statistics(docs: DataFrame, words_col: str = "words_stem") -> DataFrame:
    """(term, doc_freq, term_count) over the documents, with map-side combine."""
    return (term_occurrences(docs, words_col, keep=())
            .groupBy("term")
            .agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("term_count")))


def fit_vocabulary(train_docs: DataFrame, words_col: str = "words_stem",
                   min_df: int = MIN_DF, max_terms: int = MAX_TERMS) -> DataFrame:
    """Terms in at least ``min_df`` documents, most frequent first, capped.

    Ordered by term_count descending, then term in byte order; ``term_index``
    is the 0-based position. The cap bounds the table, so numbering it in one
    task and broadcasting it later are safe.
    """
    order = [F.col("term_count").desc(), F.col("term").asc()]
    top = (term_statistics(train_docs, words_col)
           .where(F.col("doc_freq") >= min_df)
           .orderBy(*order)
           .limit(max_terms))
    return (top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1)
                           .cast("int"))
            .select("term", "term_index", "term_count", "doc_freq"))


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """Terms in index order; the fit bounds how many a vocabulary has."""
    return [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]


def vectorize(docs: DataFrame, vocabulary: DataFrame, words_col: str = "words_stem",
              keep: tuple[str, ...] = ("doc_id", "split", "issue_key", "label")) -> DataFrame:
    """One row per (document, vocabulary term it holds) with ``tf`` and ``tf_norm``.

    ``tf_norm`` is tf over the document's total tf of vocabulary terms. Terms are
    counted and summed inside the row, as a sparse vector, so nothing is shuffled;
    the capped vocabulary is broadcast.
    """
    # A counter needs a term; '' then stands for an empty vocabulary and joins nothing.
    counter = CountVectorizerModel.from_vocabulary(
        vocabulary_terms(vocabulary) or [""], inputCol=words_col, outputCol="_vector")
    counted = counter.transform(docs.select(*keep, words_col)).select(
        *keep, F.unwrap_udt("_vector").alias("_counts"))
    total = F.aggregate("_counts.values", F.lit(0.0), lambda a, b: a + b)
    pairs = F.transform("_counts.indices", lambda term, i: F.struct(
        term.alias("term_index"), F.get("_counts.values", i).alias("_tf")))
    rows = counted.select(*keep, total.alias("_total"), F.inline(pairs))
    return rows.join(F.broadcast(vocabulary.select("term", "term_index")), "term_index").select(
        *keep, "term", "term_index", F.col("_tf").cast("long").alias("tf"),
        (F.col("_tf") / F.col("_total")).alias("tf_norm"))


def unseen_terms(test_vocabulary: DataFrame, train_vocabulary: DataFrame) -> DataFrame:
    """Terms of the test side's vocabulary that the training vocabulary lacks."""
    return test_vocabulary.join(train_vocabulary.select("term"), on="term", how="left_anti")


def drop_terms(docs: DataFrame, terms: DataFrame, words_col: str = "words_stem",
               out_col: str = "kept", doc_col: str = "doc_id") -> DataFrame:
    """Remove every occurrence of the listed terms from each document's array.

    Occurrences are exploded with their positions, anti-joined to the term
    list and regrouped in position order; documents that lose every term keep
    an empty array. The term list comes from a capped vocabulary, so it is
    broadcast; each regrouped list holds one document's own terms.
    """
    occ = docs.select(doc_col, F.posexplode(words_col).alias("pos", "term"))
    kept = (occ.join(F.broadcast(terms.select("term")), on="term", how="left_anti")
            .groupBy(doc_col)
            .agg(F.sort_array(F.collect_list(F.struct("pos", "term"))).alias("pairs"))
            .select(doc_col, F.transform("pairs", lambda p: p["term"]).alias(out_col)))
    return (docs.join(kept, on=doc_col, how="left")
            .withColumn(out_col, F.coalesce(F.col(out_col), F.array().cast("array<string>"))))


def with_label(docs: DataFrame, classified_col: str = "classified") -> DataFrame:
    return docs.withColumn("label", L.encode(classified_col))
