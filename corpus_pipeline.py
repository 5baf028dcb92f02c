"""Clean a text corpus for training and encode it, stage by stage.

Each stage takes the documents that the stage before it kept and returns the
documents it keeps, with the same columns; the last returns tokens. Every
stage's result is written as Parquet, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm import byte_bpe, contamination, language, line_dedup, simhash
from bugsift.llm.documents import read_corpus_table, send_few_texts
from bugsift.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those unlike any labelled language.

    Without labelled documents nothing can be judged and all stay.
    """
    send_few_texts(spark)
    model = language.train_language_model(docs)
    if not model.languages:
        return docs
    judged = docs.select(F.struct("*").alias("row"),
                         language.predicted_language(model, "text").alias("found"))
    return judged.where((F.col("found.lang") != language.UNDETERMINED)
                        & (F.col("found.score") > 0)).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line; documents with nothing else go.

    n_chars follows the text where lines were cut.
    """
    cleaned = line_dedup.remove_repeated_lines(docs)
    cut = F.col("n_removed_lines") > 0
    return cleaned.where(~cut | (F.trim(F.coalesce("text", F.lit(""))) != "")).withColumn(
        "n_chars", F.when(cut, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    ).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contamination.find_benchmark_passages(
        docs, read_corpus_table(spark, tables_dir, "benchmark"))
    return found.where("passages.n_hit = 0").drop("passages")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian 32-bit) and whether they decode to the text."""
    rows = docs.select("doc_id", "text", byte_bpe.encoded(spark, "text").alias("e"))
    return rows.select("doc_id", "e.n_tokens", "e.ids",
                       (F.col("e.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
                       .alias("decodes"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
