"""Multinomial Naive Bayes as Spark aggregations over long-form features.

With smoothing λ, vocabulary size V, N training documents of which N(c) have
label c, and n(c,t) the summed weight of term t over class-c documents:

    log_prior(c)   = ln((N(c) + λ) / (N + 2λ))
    log_theta(c,t) = ln((n(c,t) + λ) / (Σ_t n(c,t) + λV))
    score(d,c)     = log_prior(c) + Σ_t x(d,t) · log_theta(c,t)

Fitting is a map-side-combined aggregation; the model has 2V rows and V is
capped by the vocabulary, so scoring broadcasts it and joins it to each
document's terms. Sufficient statistics add up over folds, so every
(smoothing, fold) model of a cross-validation comes out of one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsift.operators.evaluation import roc_auc

LABELS = (0, 1)
DEFAULT_SMOOTHING = 1.0
SMOOTHING_GRID = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def safe_ln(x: Column) -> Column:
    """ln(x) with ln(0) = -inf and ln(negative) = NaN, as in IEEE arithmetic."""
    return (F.when(x > 0, F.log(x)).when(x == 0, F.lit(float("-inf")))
            .otherwise(F.lit(float("nan"))))


def _labels(spark) -> DataFrame:
    return spark.range(len(LABELS)).select(F.col("id").cast("int").alias("label"))


def fit(train_docs: DataFrame, train_features: DataFrame, vocabulary: DataFrame,
        weight_col: str = "tf", smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
    """The model as (label, term, term_index, log_prior, log_theta), 2V rows.

    ``train_docs`` has one row per training document with ``label``; documents
    without vocabulary terms count in N. ``train_features`` has ``label``,
    ``term_index`` and the weight column. The whole fit is one lazy plan: the
    per-class statistics are two-row tables joined by label.
    """
    lam = float(smoothing)
    labels = _labels(train_docs.sparkSession)
    class_terms = (train_features.groupBy("label", "term_index")
                   .agg(F.sum(weight_col).cast("double").alias("n_ct")))
    grid = (vocabulary.select("term", "term_index",
                              F.explode(F.array(*[F.lit(c) for c in LABELS])).alias("label"))
            .join(class_terms, on=["label", "term_index"], how="left")
            .withColumn("n_ct", F.coalesce(F.col("n_ct"), F.lit(0.0))))
    every = Window.partitionBy()
    class_stats = (labels
                   .join(grid.groupBy("label").agg(F.count(F.lit(1)).alias("v"),
                                                   F.sum("n_ct").alias("n_c")),
                         on="label", how="left")
                   .join(train_docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs")),
                         on="label", how="left")
                   .select("label", F.coalesce("v", F.lit(0)).alias("v"),
                           F.coalesce("n_c", F.lit(0.0)).alias("n_c"),
                           F.coalesce("n_docs", F.lit(0)).alias("n_docs"))
                   .withColumn("v", F.max("v").over(every))
                   .withColumn("log_prior",
                               safe_ln(F.col("n_docs") + lam)
                               - safe_ln(F.sum("n_docs").over(every) + 2 * lam))
                   .withColumn("log_denominator", safe_ln(F.col("n_c") + lam * F.col("v"))))
    model = grid.join(F.broadcast(class_stats.select("label", "log_prior", "log_denominator")),
                      on="label", how="inner")
    return model.select(F.col("label").cast("int").alias("label"), "term",
                        F.col("term_index").cast("int").alias("term_index"), "log_prior",
                        (safe_ln(F.col("n_ct") + lam) - F.col("log_denominator")).alias("log_theta"))


PRIOR_TERM = -1   # a bias term every document holds once; its weights are the log priors


def _by_class(col: str, label: int) -> Column:
    return F.max(F.when(F.col("label") == label, F.col(col)))


def _wide(model: DataFrame) -> DataFrame:
    """(term_index, lt0, lt1), plus the prior term holding both log priors."""
    by_class = _by_class
    terms = model.groupBy("term_index").agg(by_class("log_theta", 0).alias("lt0"),
                                            by_class("log_theta", 1).alias("lt1"))
    prior = model.groupBy().agg(F.lit(PRIOR_TERM).alias("term_index"),
                                by_class("log_prior", 0).alias("lt0"),
                                by_class("log_prior", 1).alias("lt1"))
    return terms.unionByName(prior)


def score(docs: DataFrame, features: DataFrame, model: DataFrame, weight_col: str = "tf",
          doc_col: str = "doc_id") -> DataFrame:
    """Add score0, score1, probability1 and prediction to every document.

    Each document's terms meet the broadcast model (2V + 2 values, bounded by
    the vocabulary cap); the log prior enters as a term every document holds
    once, so a document without vocabulary terms scores its log priors. A tie
    goes to 0.
    """
    weights = (features.select(doc_col, "term_index", F.col(weight_col).cast("double").alias("w"))
               .unionByName(docs.select(doc_col, F.lit(PRIOR_TERM).alias("term_index"),
                                        F.lit(1.0).alias("w"))))
    sums = (weights.join(F.broadcast(_wide(model)), on="term_index", how="inner")
            .groupBy(doc_col)
            .agg(F.sum(F.col("w") * F.col("lt0")).alias("score0"),
                 F.sum(F.col("w") * F.col("lt1")).alias("score1")))
    return (docs.join(sums, on=doc_col, how="inner")
            .withColumn("probability1", 1.0 / (1.0 + F.exp(F.col("score0") - F.col("score1"))))
            .withColumn("prediction", F.when(F.col("score1") > F.col("score0"), 1).otherwise(0)))


def cross_validated_auc(tune_docs: DataFrame, tune_features: DataFrame, vocabulary: DataFrame,
                        smoothings: Sequence[float] = SMOOTHING_GRID, n_folds: int = 3,
                        weight_col: str = "tf", doc_col: str = "doc_id") -> DataFrame:
    """ROC area of score1 for every (smoothing, fold), from one pass of counts.

    ``tune_docs`` has doc_id, label and fold; ``tune_features`` has doc_id,
    term_index and the weight. The model for fold f is fitted on the other
    folds: its counts are the totals minus fold f's counts. Returns smoothing,
    fold, auc, n_pos, n_neg and has_nan (some score is NaN).
    """
    lams = [float(x) for x in smoothings]
    v = vocabulary.count()
    docs = tune_docs.select(doc_col, "label", "fold")
    feats = tune_features.select(doc_col, "term_index", F.col(weight_col).cast("double").alias("w")) \
        .join(docs, on=doc_col, how="inner")

    fold_terms = feats.groupBy("fold", "label", "term_index").agg(F.sum("w").alias("n_f"))
    all_terms = fold_terms.groupBy("label", "term_index").agg(F.sum("n_f").alias("n_all"))
    grid = vocabulary.select(
        "term_index",
        F.explode(F.array(*[F.lit(c) for c in LABELS])).alias("label")).select(
        "term_index", "label",
        F.explode(F.array(*[F.lit(f) for f in range(n_folds)])).alias("fold"))
    train_n = (grid.join(all_terms, on=["label", "term_index"], how="left")
               .join(fold_terms, on=["fold", "label", "term_index"], how="left")
               .select("fold", "label", "term_index",
                       (F.coalesce(F.col("n_all"), F.lit(0.0))
                        - F.coalesce(F.col("n_f"), F.lit(0.0))).alias("n")))
    train_tot = train_n.groupBy("fold", "label").agg(F.sum("n").alias("tot"))

    lam_col = F.explode(F.array(*[F.lit(x) for x in lams])).alias("smoothing")
    thetas = (train_n.join(F.broadcast(train_tot), on=["fold", "label"], how="inner")
              .select("fold", "label", "term_index", "n", "tot", lam_col)
              .withColumn("lt", safe_ln(F.col("n") + F.col("smoothing"))
                          - safe_ln(F.col("tot") + F.col("smoothing") * v)))
    wide = (thetas.groupBy("fold", "term_index", "smoothing")
            .agg(F.max(F.when(F.col("label") == 0, F.col("lt"))).alias("lt0"),
                 F.max(F.when(F.col("label") == 1, F.col("lt"))).alias("lt1")))

    sums = (feats.select(doc_col, "fold", "term_index", "w")
            .join(wide, on=["fold", "term_index"], how="inner")
            .groupBy(doc_col, "smoothing")
            .agg(F.sum(F.col("w") * F.col("lt0")).alias("s0"),
                 F.sum(F.col("w") * F.col("lt1")).alias("s1")))

    fold_sizes = docs.groupBy("fold").agg(F.count_if(F.col("label") == 0).alias("f0"),
                                          F.count_if(F.col("label") == 1).alias("f1"))
    every_fold = Window.partitionBy()
    priors = (fold_sizes
              .withColumn("a0", F.sum("f0").over(every_fold))
              .withColumn("a1", F.sum("f1").over(every_fold))
              .select("fold", (F.col("a0") - F.col("f0")).alias("n0"),
                      (F.col("a1") - F.col("f1")).alias("n1"), lam_col)
              .withColumn("p0", safe_ln(F.col("n0") + F.col("smoothing"))
                          - safe_ln(F.col("n0") + F.col("n1") + 2 * F.col("smoothing")))
              .withColumn("p1", safe_ln(F.col("n1") + F.col("smoothing"))
                          - safe_ln(F.col("n0") + F.col("n1") + 2 * F.col("smoothing")))
              .select("fold", "smoothing", "p0", "p1"))

    scored = (docs.select(doc_col, "label", "fold", lam_col)
              .join(sums, on=[doc_col, "smoothing"], how="left")
              .join(F.broadcast(priors), on=["fold", "smoothing"], how="inner")
              .withColumn("score0", F.col("p0") + F.coalesce(F.col("s0"), F.lit(0.0)))
              .withColumn("score1", F.col("p1") + F.coalesce(F.col("s1"), F.lit(0.0))))
    nan_flags = scored.groupBy("smoothing", "fold").agg(
        F.max(F.isnan("score1").cast("int")).cast("boolean").alias("has_nan"))
    aucs = roc_auc(scored, "score1", "label", group_cols=("smoothing", "fold"))
    return aucs.join(nan_flags, on=["smoothing", "fold"], how="inner")
