"""Jobs over the label, summary and newly labelled tables and the corpus.

They cover label handling, the label-summary join, corpus profiles and the
stand-in predictions that use the tracker's own issue type as a classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugsift.functions import labels as L
from bugsift.operators import corpus as C
from bugsift.operators import evaluation as E
from bugsift.operators import features as FE
from bugsift.operators.prepare import rows_per_batch_and_label
from bugsift.plans import stages
from bugsift.sources import tables

BATCHES = ("old", "new", "all")
QUANTILES = (0.5, 0.9, 0.99)
TOP_TERMS = 20


def relabelled_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly labelled reports with no null field once the index is dropped."""
    return C.complete_reports(tables.relabelled_issues(spark, tables_dir))


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hand label beside its BUG/NUG verdict."""
    return tables.issue_labels(spark, tables_dir).select(
        "issue_key", "classified", L.binarize("classified").alias("verdict"))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly labelled verdicts as 1 (exactly BUG) or 0."""
    return tables.relabelled_issues(spark, tables_dir).select(
        "row_index", "issue_key", "classified", L.encode("classified").alias("label"))


def label_summary_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand labels joined to harvested summaries on the exact key."""
    return C.join_labels_to_summaries(tables.issue_labels(spark, tables_dir),
                                      tables.issue_summaries(spark, tables_dir))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows per batch and label, and how many end without terms."""
    return rows_per_batch_and_label(stages.read_prepared(spark, tables_dir))


def corpus_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` corpus rows in key, summary, label, batch order."""
    order = [F.col(c).asc_nulls_first() for c in ("issue_key", "summary", "classified", "batch")]
    return (stages.read_corpus(spark, tables_dir).orderBy(*order).limit(n)
            .select("issue_key", "classified", "summary", "batch"))


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, distinct keys and null keys of the four input tables."""
    specs = (("issue_labels", "issue_key"), ("issue_summaries", "issue_key"),
             ("relabelled_issues", "issue_key"), ("issue_pages", "url"))
    parts = []
    for name, key in specs:
        df = tables.read_table(spark, tables_dir, name)
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.lit(key).alias("key_column"),
            F.count_distinct(key).alias("n_distinct_keys"),
            F.count_if(F.col(key).isNull()).alias("n_null_keys")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def label_type_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand label against the tracker's type, with each pair's share of the label."""
    counts = (tables.issue_labels(spark, tables_dir)
              .groupBy("classified", "tracker_type").agg(F.count(F.lit(1)).alias("n_rows")))
    per_label = F.sum("n_rows").over(Window.partitionBy("classified"))
    return counts.withColumn("share", F.col("n_rows") / per_label)


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose hand verdict and newly labelled verdicts disagree."""
    hand = tables.issue_labels(spark, tables_dir).select(
        "issue_key", L.binarize("classified").alias("verdict"))
    new = (tables.relabelled_issues(spark, tables_dir)
           .where(F.col("issue_key").isNotNull() & F.col("classified").isNotNull())
           .select("issue_key", F.col("classified").alias("verdict")))
    return (hand.unionByName(new).groupBy("issue_key")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("verdict")).alias("verdicts"))
            .where(F.size("verdicts") >= 2))


def duplicate_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary texts, trimmed of ASCII spaces, held by two or more keys."""
    def texts(df: DataFrame) -> DataFrame:
        return (df.where(F.col("summary").isNotNull() & F.col("issue_key").isNotNull())
                .select(F.trim("summary").alias("summary_text"), "issue_key"))
    both = texts(tables.issue_summaries(spark, tables_dir)).unionByName(
        texts(tables.relabelled_issues(spark, tables_dir)))
    return (both.where(F.col("summary_text") != "").distinct()
            .groupBy("summary_text")
            .agg(F.count(F.lit(1)).alias("n_keys"),
                 F.array_sort(F.collect_list("issue_key")).alias("issue_keys"))
            .where(F.col("n_keys") >= 2))


def summary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: labelled keys with, without or lacking summaries, and
    summaries without a label."""
    labelled = (tables.issue_labels(spark, tables_dir).select("issue_key").distinct()
                .withColumn("is_labelled", F.lit(True)))
    summarised = (tables.issue_summaries(spark, tables_dir).groupBy("issue_key")
                  .agg(F.max(F.col("summary").isNotNull()).alias("has_text")))
    keys = labelled.join(summarised, on="issue_key", how="full")
    lab = F.col("is_labelled").isNotNull()
    return (keys.groupBy(L.project_of("issue_key").alias("project"))
            .agg(F.count_if(lab).alias("labelled"),
                 F.count_if(lab & F.col("has_text")).alias("with_summary"),
                 F.count_if(lab & ~F.col("has_text")).alias("null_only"),
                 F.count_if(lab & F.col("has_text").isNull()).alias("no_row"),
                 F.count_if(~lab).alias("unlabelled")))


def _type_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.issue_labels(spark, tables_dir).select(
        "issue_key", "classified", "tracker_type",
        L.encode("classified").alias("label"), L.encode("tracker_type").alias("prediction"))


def tracker_type_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the tracker's type as a predictor of the hand label BUG."""
    return E.confusion_counts(_type_predictions(spark, tables_dir))


def misclassified_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The false positive and false negative rows of that stand-in predictor."""
    return (_type_predictions(spark, tables_dir)
            .withColumn("outcome", E.outcome())
            .where(F.col("outcome").isin("FP", "FN"))
            .select("issue_key", "classified", "tracker_type", "outcome"))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of the stand-in predictor."""
    return E.with_metrics(E.confusion_counts(_type_predictions(spark, tables_dir)))


def metrics_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-in predictor's counts and metrics per project."""
    preds = _type_predictions(spark, tables_dir).withColumn("project", L.project_of("issue_key"))
    return E.with_metrics(E.confusion_counts(preds, group_cols=("project",)))


def token_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared terms per document, per batch and label."""
    n = F.size("words_stem")
    return (stages.read_prepared(spark, tables_dir).groupBy("batch", "classified")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.count_if(n == 0).alias("n_empty"),
                 F.avg(n).alias("mean_tokens"), F.max(n).cast("int").alias("max_tokens"),
                 F.sum(n).cast("long").alias("total_tokens")))


def _batch_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(b,) for b in BATCHES], "batch string")


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct prepared terms per batch and overall."""
    terms = stages.read_prepared(spark, tables_dir).select(
        "batch", F.explode("words_stem").alias("term"))
    est = F.approx_count_distinct("term", rsd=0.01).cast("double").alias("terms")
    per_batch = terms.groupBy("batch").agg(est)
    overall = terms.agg(F.lit("all").alias("batch"), est)
    found = per_batch.unionByName(overall)
    return (_batch_names(spark).join(found, on="batch", how="left")
            .select("batch", F.coalesce("terms", F.lit(0.0)).alias("terms")))


def approx_token_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of terms per document.

    Every batch ('old', 'new', 'all') and quantile gets a row; a batch without
    documents has a null length.
    """
    lengths = stages.read_prepared(spark, tables_dir).select(
        "batch", F.size("words_stem").alias("n"))
    qs = F.percentile_approx("n", list(QUANTILES), 10_000).alias("values")
    per_batch = lengths.groupBy("batch").agg(qs)
    overall = lengths.agg(F.lit("all").alias("batch"), qs)
    found = (per_batch.unionByName(overall)
             .select("batch", F.posexplode("values").alias("i", "tokens")))
    grid = (_batch_names(spark)
            .select("batch", F.posexplode(F.array(*[F.lit(q) for q in QUANTILES])).alias("i", "q")))
    return (grid.join(found, on=["batch", "i"], how="left")
            .select("batch", "q", F.col("tokens").cast("double").alias("tokens")))


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents containing and occurrences of each term, per binary label."""
    docs = FE.with_label(stages.read_prepared(spark, tables_dir))
    return (FE.term_occurrences(docs, keep=("label",))
            .groupBy("term", "label")
            .agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("term_count")))


def top_terms_per_class(spark: SparkSession, tables_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms in most documents per label.

    ``row_number() <= k`` lets Spark keep only each task's top rows per label
    before the shuffle, so no task ever holds a label's whole term list.
    """
    tdf = term_document_frequency(spark, tables_dir)
    rank = F.row_number().over(Window.partitionBy("label")
                               .orderBy(F.col("doc_freq").desc(), F.col("term").asc()))
    return (tdf.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int").alias("rank"), "term", "doc_freq",
                    "term_count"))


def label_agreement_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracker type, how often the hand verdict (BUG/NUG) and a newly
    labelled verdict for the same key agree, to measure label noise.

    Every pair of a hand-label row and a complete newly labelled row with the
    same exact key counts once; repeats multiply.
    """
    hand = (tables.issue_labels(spark, tables_dir)
            .groupBy("issue_key", "tracker_type", L.binarize("classified").alias("hand_verdict"))
            .agg(F.count(F.lit(1)).alias("n_hand")))
    new = (C.complete_reports(tables.relabelled_issues(spark, tables_dir))
           .groupBy("issue_key", F.col("classified").alias("new_verdict"))
           .agg(F.count(F.lit(1)).alias("n_new")))
    pairs = hand.join(new, on="issue_key", how="inner")
    agree = F.col("hand_verdict") == F.col("new_verdict")
    n_pairs = F.col("n_hand") * F.col("n_new")
    return (pairs.groupBy("tracker_type")
            .agg(F.sum(n_pairs).alias("pairs"),
                 F.sum(F.when(agree, n_pairs).otherwise(0)).alias("agree"),
                 F.sum(F.when(agree, 0).otherwise(n_pairs)).alias("disagree"))
            .withColumn("agreement", F.col("agree") / F.col("pairs")))

