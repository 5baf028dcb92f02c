"""Jobs that validate raw tables and write the corpus, prepared text and features.

Each writes its tables as Parquet under an output folder (by default a fresh
folder under the session's checkpoint folder) and returns the rows it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugsift.functions import labels as L
from bugsift.operators import corpus as C
from bugsift.operators import features as FE
from bugsift.operators.prepare import prepare_text, rows_per_batch_and_label
from bugsift.operators.store import BatchStore
from bugsift.plans import stages
from bugsift.session import work_path
from bugsift.sources import tables

CORPUS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in C.CORPUS_COLUMNS])


def validate_labels(labels: DataFrame) -> DataFrame:
    """One row per distinct (key, label, type) triple with ``copies`` and ``reason``.

    reason is null for an accepted triple, else the first of 'bad_key',
    'bad_label' and 'conflict' (another distinct valid triple has the key).
    """
    triples = labels.groupBy("issue_key", "classified", "tracker_type").agg(
        F.count(F.lit(1)).alias("copies"))
    checked = triples.withColumn(
        "check", F.when(~L.is_valid_key("issue_key"), "bad_key")
        .when(~F.coalesce(F.col("classified").isin(*L.HAND_LABELS), F.lit(False)), "bad_label"))
    valid_per_key = (checked.where(F.col("check").isNull()).groupBy("issue_key")
                     .agg(F.count(F.lit(1)).alias("n_valid")))
    return (checked.join(valid_per_key, on="issue_key", how="left")
            .withColumn("reason", F.coalesce(
                F.col("check"), F.when(F.col("n_valid") > 1, F.lit("conflict"))))
            .select("issue_key", "classified", "tracker_type", "copies", "reason"))


def ingest_issue_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Validate hand labels; write the clean table and the quarantine table."""
    out = out_dir or work_path(spark, "issue-labels")
    checked = validate_labels(tables.issue_labels(spark, tables_dir))
    checked.write.parquet(f"{out}/checked")
    result = spark.read.parquet(f"{out}/checked")
    result.where(F.col("reason").isNull()).select("issue_key", "classified", "tracker_type") \
        .write.parquet(f"{out}/clean")
    result.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return result


def validate_reports(relabelled: DataFrame) -> DataFrame:
    """Each row with ``reason``: 'incomplete', 'bad_label' or null (accepted)."""
    incomplete = (F.col("issue_key").isNull() | F.col("summary").isNull()
                  | F.col("classified").isNull())
    reason = (F.when(incomplete, "incomplete")
              .when(~F.col("classified").isin(*L.VERDICTS), "bad_label"))
    return relabelled.select("row_index", "issue_key", "summary", "classified",
                             reason.alias("reason"))


def ingest_relabelled_issues(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Validate newly labelled reports; write accepted and quarantined rows."""
    out = out_dir or work_path(spark, "relabelled-issues")
    validate_reports(tables.relabelled_issues(spark, tables_dir)).write.parquet(f"{out}/checked")
    result = spark.read.parquet(f"{out}/checked")
    result.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/accepted")
    result.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return result


def build_issue_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Write the corpus with its batch column, and its counts per batch and label."""
    out = out_dir or work_path(spark, "corpus")
    stages.read_corpus(spark, tables_dir).write.parquet(f"{out}/corpus")
    corpus = spark.read.parquet(f"{out}/corpus")
    (corpus.groupBy("batch", "classified").agg(F.count(F.lit(1)).alias("n_rows"))
     .write.parquet(f"{out}/counts"))
    return corpus


def prepare_issue_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Write the prepared table and its counts per batch and label."""
    out = out_dir or work_path(spark, "prepared")
    (prepare_text(stages.read_corpus(spark, tables_dir))
     .select("issue_key", "summary", "words_stem", "classified", "batch")
     .write.parquet(f"{out}/prepared"))
    prepared = spark.read.parquet(f"{out}/prepared")
    rows_per_batch_and_label(prepared).write.parquet(f"{out}/counts")
    return prepared


def vectorize_issue_corpus(spark: SparkSession, tables_dir: str, corpus: str = "complete",
                           min_df: int = FE.MIN_DF, out_dir: str | None = None) -> DataFrame:
    """Write the training vocabulary and both sides' features; return the features."""
    out = out_dir or work_path(spark, f"features-{corpus}")
    docs = stages.split_documents(stages.prepared_documents(spark, tables_dir), corpus)
    FE.fit_vocabulary(docs.where(F.col("split") == "train"), min_df=min_df).write.parquet(
        f"{out}/vocabulary")
    rows = FE.vectorize(docs, spark.read.parquet(f"{out}/vocabulary"))
    rows.write.partitionBy("split").parquet(f"{out}/features")
    feats = spark.read.schema(rows.schema).parquet(f"{out}/features")
    return feats.select(F.lit(corpus).alias("corpus"), "split", "issue_key", "label", "term",
                        "term_index", F.col("tf").cast("double").alias("tf"), "tf_norm")


def corpus_store(spark: SparkSession, path: str) -> BatchStore:
    return BatchStore(spark, path, CORPUS_SCHEMA)


def append_labelled_batch(spark: SparkSession, tables_dir: str, store_dir: str,
                          batch_id: str = "relabelled_issues") -> DataFrame:
    """Seed the stored corpus with the old rows, append the newly labelled batch.

    Both steps are recorded batches, so rerunning the job, or restarting it
    after a stop, adds nothing twice. Returns the stored corpus.
    """
    store = corpus_store(spark, store_dir)
    store.append("old", C.old_rows(tables.issue_labels(spark, tables_dir),
                                   tables.issue_summaries(spark, tables_dir)))
    store.append(batch_id, C.new_rows(tables.relabelled_issues(spark, tables_dir)))
    return store.read()
