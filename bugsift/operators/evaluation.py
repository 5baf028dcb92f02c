"""Confusion counts, ratio metrics and ROC areas as DataFrame jobs.

ROC areas are computed without moving all scores into one task: scores are
grouped into distinct levels, the levels are cut into about a thousand
score-ordered buckets, running sums are taken inside each bucket, and a small
table of bucket totals supplies each bucket's offset.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsift.session import materialize

SCORE_DECIMALS = 9
MAX_BINS = 1000
_BUCKETS = 1000


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction",
                     group_cols: tuple[str, ...] = ()) -> DataFrame:
    """tp, tn, fp, fn with label 1 as positive, in one pass."""
    label = F.col(label_col)
    pred = F.col(prediction_col)
    aggs = [
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
    ]
    return df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall, f1 and accuracy, each 0 on a zero denominator."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return (counts
            .withColumn("precision", safe_ratio(tp, tp + fp))
            .withColumn("recall", safe_ratio(tp, tp + fn))
            .withColumn("f1", safe_ratio(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))
            .withColumn("accuracy", safe_ratio(tp + tn, tp + tn + fp + fn)))


def outcome(label_col: str = "label", prediction_col: str = "prediction") -> Column:
    """'TP', 'TN', 'FP' or 'FN' for a row."""
    label, pred = F.col(label_col), F.col(prediction_col)
    return (F.when((label == 1) & (pred == 1), "TP")
            .when((label == 0) & (pred == 0), "TN")
            .when((label == 0) & (pred == 1), "FP")
            .otherwise("FN"))


def _score_levels(scored: DataFrame, score_col: str, label_col: str,
                  group_cols: tuple[str, ...], decimals: int | None) -> DataFrame:
    score = F.col(score_col).cast("double")
    if decimals is not None:
        score = F.round(score, decimals)
    label = F.col(label_col)
    return (scored.select(*group_cols, score.alias("s"), label.alias("y"))
            .groupBy(*group_cols, "s")
            .agg(F.count_if(F.col("y") == 1).alias("pos"),
                 F.count_if(F.col("y") != 1).alias("neg")))


def _bucket_levels(levels: DataFrame, quantile_source: DataFrame, n_buckets: int) -> DataFrame:
    """Add a score-ordered ``bucket`` to the levels.

    Boundaries are approximate quantiles of ``quantile_source.s``; only that
    bounded list of boundaries reaches the driver.
    """
    finite = quantile_source.select("s").where(~F.isnan("s") & (F.abs("s") != float("inf")))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = finite.stat.approxQuantile("s", probs, 1.0 / (4 * n_buckets)) if probs else []
    cuts = sorted({c for c in cuts if c is not None and math.isfinite(c)})
    if not cuts:
        return levels.withColumn("bucket", F.lit(0.0))
    splits = [float("-inf")] + cuts + [float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="s", outputCol="bucket", handleInvalid="keep")
    return bucketizer.transform(levels)


def roc_auc(scored: DataFrame, score_col: str, label_col: str = "label",
            group_cols: tuple[str, ...] = (), decimals: int | None = SCORE_DECIMALS,
            n_buckets: int = _BUCKETS) -> DataFrame:
    """Exact ROC area per group: sum over distinct scores s of
    pos(s) * (neg(below s) + neg(s) / 2) / (P * N); null when P or N is 0.

    Returns group columns, ``auc``, ``n_pos`` and ``n_neg``.
    """
    levels = materialize(_score_levels(scored, score_col, label_col, tuple(group_cols), decimals))
    return auc_from_levels(levels, group_cols, n_buckets)


def auc_from_levels(levels: DataFrame, group_cols: tuple[str, ...] = (),
                    n_buckets: int = _BUCKETS) -> DataFrame:
    """ROC area from (group..., s, pos, neg) rows, one per distinct score."""
    g = list(group_cols)
    levels = _bucket_levels(levels, levels, n_buckets)
    totals = levels.groupBy(*g, "bucket").agg(F.sum("neg").alias("bucket_neg"))
    offsets = totals.withColumn(
        "offset",
        F.coalesce(F.sum("bucket_neg").over(
            Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    inside = Window.partitionBy(*g, "bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (levels.withColumn("before", F.coalesce(F.sum("neg").over(inside), F.lit(0)))
              .join(offsets.select(*g, "bucket", "offset"), on=[*g, "bucket"], how="inner"))
    pairs = F.col("pos") * (F.col("offset") + F.col("before") + F.col("neg") / 2.0)
    agg = [F.sum(pairs).alias("pairs"), F.coalesce(F.sum("pos"), F.lit(0)).alias("n_pos"),
           F.coalesce(F.sum("neg"), F.lit(0)).alias("n_neg")]
    summed = ranked.groupBy(*g).agg(*agg) if g else ranked.agg(*agg)
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("pairs") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return summed.select(*g, auc.alias("auc"), F.col("n_pos").cast("long").alias("n_pos"),
                         F.col("n_neg").cast("long").alias("n_neg"))


def evaluate(scored: DataFrame, score_col: str, group_cols: tuple[str, ...],
             label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Confusion counts, the four ratios and the exact ROC area per group.

    One pass over the scored rows makes a small table of (score level,
    prediction) counts; both the confusion counts and the ROC area come from it.
    """
    g = list(group_cols)
    if not g:       # one row even without scored rows: zero counts and no area
        tagged = evaluate(scored.withColumn("_all", F.lit(0)), score_col, ("_all",),
                          label_col, prediction_col)
        one = scored.sparkSession.range(1).select(F.lit(0).alias("_all"))
        counts = one.join(tagged, "_all", "left").fillna(
            0, subset=[c for c in tagged.columns if c != "auc"])
        return counts.drop("_all")
    score = F.round(F.col(score_col).cast("double"), SCORE_DECIMALS)
    label = F.col(label_col)
    levels = materialize(
        scored.groupBy(*g, score.alias("s"), F.col(prediction_col).alias("p"))
        .agg(F.count_if(label == 1).alias("pos"), F.count_if(label != 1).alias("neg")))
    counts = with_metrics(levels.groupBy(*g).agg(
        F.sum(F.when(F.col("p") == 1, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("p") == 0, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(F.col("p") == 1, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("p") == 0, F.col("pos")).otherwise(0)).alias("fn")))
    by_score = levels.groupBy(*g, "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    auc = auc_from_levels(by_score, tuple(g)).select(*g, "auc")
    return counts.join(auc, on=g, how="left")


def roc_auc_binned(scored: DataFrame, score_col: str, label_col: str = "label",
                   max_bins: int = MAX_BINS, decimals: int | None = SCORE_DECIMALS) -> DataFrame:
    """ROC area from at most ``max_bins`` score-ordered bins of about equal rows.

    The ROC curve through the bin boundaries is integrated by trapezoids. With
    no more distinct scores than bins, every score is its own bin and the area
    is exact.
    """
    levels = materialize(_score_levels(scored, score_col, label_col, (), decimals))
    n_levels = levels.count()
    if n_levels <= max_bins:
        binned = levels.withColumn("bucket", F.col("s"))
    else:
        rows = scored.select(F.col(score_col).cast("double").alias("s"))
        binned = _bucket_levels(levels, rows, max_bins)
    bins = binned.groupBy("bucket").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    above = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    area = (bins.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
            .agg(F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("pairs"),
                 F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")))
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("pairs") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return area.select(auc.alias("auc"), F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
                       F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"))
