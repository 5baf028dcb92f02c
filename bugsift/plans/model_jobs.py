"""Feature, Naive Bayes and evaluation jobs over the prepared corpus.

Corpora: 'complete' (every prepared row, split with seed 1234) and 'old' (the
rows of batch 'old', split with seed 4567). Each corpus has its own train/test
split and its own vocabulary fitted on train rows only, with minDF 2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugsift.functions import labels as L
from bugsift.operators import evaluation as E
from bugsift.operators import features as FE
from bugsift.operators import naive_bayes as NB
from bugsift.plans import stages
from bugsift.session import materialize, work_path

WEIGHTS = {"raw": "tf", "l1": "tf_norm"}
TOP_TERMS = 20


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of both corpora with its hash ``u`` and its side."""
    prepared = stages.read_corpus(spark, tables_dir)
    parts = [stages.split_documents(prepared, corpus)
             .select(F.lit(corpus).alias("corpus"), "issue_key", "classified", "u", "split")
             for corpus in ("complete", "old")]
    return parts[0].unionByName(parts[1])


def cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows of the complete corpus as 'tune' (with a fold) or 'holdout'."""
    split = stages.split_documents(stages.read_corpus(spark, tables_dir), "complete")
    return (FE.assign_folds(split.where(F.col("split") == "train"))
            .select("issue_key", "classified", "role", "fold"))


def _train_vocabulary(prepared: DataFrame, corpus: str, side: str = "train",
                      min_df: int = FE.MIN_DF) -> DataFrame:
    split = stages.split_documents(prepared, corpus)
    return FE.fit_vocabulary(split.where(F.col("split") == side), min_df=min_df)


def fit_vocabulary(spark: SparkSession, tables_dir: str, corpus: str = "complete",
                   min_df: int = FE.MIN_DF) -> DataFrame:
    """The corpus's training vocabulary with index, count and document frequency."""
    vocab = _train_vocabulary(stages.read_prepared(spark, tables_dir), corpus, min_df=min_df)
    return vocab.select(F.lit(corpus).alias("corpus"), "term", "term_index", "term_count",
                        "doc_freq")


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in every complete-corpus document."""
    cf = stages.build_features(spark, tables_dir, "complete")
    return cf.features.select("split", "issue_key", "term", "term_index", "tf")


def l1_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's term counts divided by their sum."""
    cf = stages.build_features(spark, tables_dir, "complete")
    return cf.features.select("split", "issue_key", "term", "term_index", "tf_norm")


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms only in the old or only in the complete corpus's vocabulary."""
    prepared = stages.read_prepared(spark, tables_dir)
    old = _train_vocabulary(prepared, "old").select(
        "term", F.col("term_index").alias("old_index"), F.col("doc_freq").alias("old_df"))
    new = _train_vocabulary(prepared, "complete").select(
        "term", F.col("term_index").alias("complete_index"), F.col("doc_freq").alias("new_df"))
    both = old.join(new, on="term", how="full")
    return (both.where(F.col("old_index").isNull() | F.col("complete_index").isNull())
            .select("term",
                    F.when(F.col("old_index").isNull(), "added").otherwise("dropped").alias("status"),
                    "old_index", "complete_index",
                    F.coalesce("new_df", "old_df").alias("doc_freq")))


def unseen_test_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of the test side's own vocabulary that the training side lacks."""
    prepared = stages.read_prepared(spark, tables_dir)
    train = _train_vocabulary(prepared, "complete", "train")
    test = _train_vocabulary(prepared, "complete", "test")
    return FE.unseen_terms(test, train).select(
        "term", F.col("doc_freq").alias("test_doc_freq"), F.col("term_count").alias("test_count"))


def drop_unseen_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test documents without the terms that only the test vocabulary has."""
    docs = stages.split_documents(stages.prepared_documents(spark, tables_dir), "complete")
    train = FE.fit_vocabulary(docs.where(F.col("split") == "train"))
    test_docs = docs.where(F.col("split") == "test")
    unseen = FE.unseen_terms(FE.fit_vocabulary(test_docs), train)
    return FE.drop_terms(test_docs, unseen).select("issue_key", "words_stem", "kept")


def fit_model(cf: stages.CorpusFeatures, features: str, smoothing: float = NB.DEFAULT_SMOOTHING
           ) -> DataFrame:
    docs, feats = cf.side("train")
    return NB.fit(docs, feats, cf.vocabulary, WEIGHTS[features], smoothing)


def score_test(cf: stages.CorpusFeatures, features: str, model: DataFrame) -> DataFrame:
    docs, feats = cf.side("test")
    return NB.score(docs, feats, model, WEIGHTS[features])


def naive_bayes_model(spark: SparkSession, tables_dir: str, corpus: str = "complete",
                      features: str = "raw", smoothing: float = NB.DEFAULT_SMOOTHING
                      ) -> DataFrame:
    """Log priors and per-term log likelihoods of both classes."""
    cf = stages.build_features(spark, tables_dir, corpus)
    return fit_model(cf, features, smoothing).select(
        F.lit(corpus).alias("corpus"), F.lit(features).alias("features"), "label", "term",
        "term_index", "log_prior", "log_theta")


def document_scores(spark: SparkSession, tables_dir: str, corpus: str = "complete",
                    features: str = "raw", smoothing: float = NB.DEFAULT_SMOOTHING
                    ) -> DataFrame:
    cf = stages.build_features(spark, tables_dir, corpus)
    return score_test(cf, features, fit_model(cf, features, smoothing))


def naive_bayes_document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both class scores, the class-1 probability and the prediction per test row."""
    return document_scores(spark, tables_dir).select(
        "issue_key", "label", "score0", "score1", "probability1", "prediction")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the Naive Bayes class-1 score on the test rows."""
    return E.roc_auc(document_scores(spark, tables_dir), "score1", "label")


def naive_bayes_margin_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the log-odds margin, beside the class-1 score's."""
    scored = materialize(
        document_scores(spark, tables_dir)
        .withColumn("margin", F.col("score1") - F.col("score0"))
        .withColumn("tag", F.lit(0)))
    margin = E.roc_auc(scored, "margin", "label", group_cols=("tag",))
    class1 = E.roc_auc(scored, "score1", "label", group_cols=("tag",)).select(
        "tag", F.col("auc").alias("reference_auc"))
    return margin.join(class1, on="tag").select("auc", "reference_auc", "n_pos", "n_neg")


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the class-1 score from at most 1,000 bins."""
    return E.roc_auc_binned(document_scores(spark, tables_dir), "score1", "label")


def evaluate(scored: DataFrame, tags: dict[str, str], score_col: str = "score1") -> DataFrame:
    """One row: tags, confusion counts, the four ratios and the exact ROC area."""
    tagged = scored
    for name, value in tags.items():
        tagged = tagged.withColumn(name, F.lit(value))
    return E.evaluate(tagged, score_col, tuple(tags))


METRIC_COLUMNS = ("tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy", "auc")


def tagged_scores(scored: DataFrame, tags: dict[str, str], score_col: str) -> DataFrame:
    """(tags..., label, prediction, score) rows, ready to be evaluated together."""
    return scored.select(*[F.lit(v).alias(k) for k, v in tags.items()], "label", "prediction",
                         F.col(score_col).cast("double").alias("score"))


def naive_bayes_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes (smoothing 1) on raw and L1 features of both corpora.

    The four settings' test predictions are tagged and evaluated in one pass.
    """
    docs = stages.prepared_documents(spark, tables_dir)
    parts = []
    for corpus in ("complete", "old"):
        cf = stages.corpus_features(docs, corpus)
        for features in ("raw", "l1"):
            scored = score_test(cf, features, fit_model(cf, features))
            parts.append(tagged_scores(scored, {"model": "naive_bayes", "features": features,
                                                "corpus": corpus}, "score1"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    tags = ["model", "features", "corpus"]
    settings = spark.createDataFrame([("naive_bayes", features, corpus) for features in ("raw", "l1")
                                      for corpus in ("complete", "old")], "model string, features "
                                     "string, corpus string")
    # A setting without test rows keeps its row, with zeros and no area.
    return settings.join(E.evaluate(every, "score", tuple(tags)), tags, "left").fillna(
        0, [c for c in METRIC_COLUMNS if c != "auc"]).select(*tags, *METRIC_COLUMNS)


def discriminative_terms(spark: SparkSession, tables_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms that most favour each class, with their log-odds."""
    model = naive_bayes_model(spark, tables_dir)
    odds = (model.groupBy("term")
            .agg((F.max(F.when(F.col("label") == 1, F.col("log_theta")))
                  - F.max(F.when(F.col("label") == 0, F.col("log_theta")))).alias("log_odds")))
    # Rank on log-odds rounded to 9 places, so that mathematically equal odds
    # (counts 1:0 and 3:1, say) tie and fall back to the term order.
    ranked = F.round("log_odds", 9)
    parts = []
    for direction, order in (("bug", ranked.desc()), ("not_bug", ranked.asc())):
        rank = F.row_number().over(Window.orderBy(order, F.col("term").asc()))
        parts.append(odds.withColumn("rank", rank).where(F.col("rank") <= k)
                     .select(F.lit(direction).alias("direction"),
                             F.col("rank").cast("int").alias("rank"), "term", "log_odds"))
    return parts[0].unionByName(parts[1])


def tune_naive_bayes(spark: SparkSession, tables_dir: str,
                     smoothings: Sequence[float] = NB.SMOOTHING_GRID) -> DataFrame:
    """Smoothing chosen by 3-fold ROC area on tuning rows, scored on the holdout."""
    return search_smoothing(stages.build_features(spark, tables_dir, "complete"), smoothings)


def search_smoothing(cf: stages.CorpusFeatures, smoothings: Sequence[float] = NB.SMOOTHING_GRID
                     ) -> DataFrame:
    """smoothing, mean_auc, is_best and the best one's holdout_auc.

    Areas are compared to nine places, so that equal ones tie; the smaller
    smoothing then wins.
    """
    spark = cf.docs.sparkSession
    folds = FE.assign_folds(cf.docs.where(F.col("split") == "train"))
    tune = folds.where(F.col("role") == "tune")
    holdout = folds.where(F.col("role") == "holdout")
    feats = cf.features.where(F.col("split") == "train")
    per_fold = materialize(NB.cross_validated_auc(tune, feats, cf.vocabulary, smoothings))
    summary = (per_fold.groupBy("smoothing")
               .agg(F.avg("auc").alias("mean_auc"), F.max("has_nan").alias("has_nan"))
               .withColumn("mean_auc", F.when(F.col("has_nan"), F.lit(None).cast("double"))
                           .otherwise(F.col("mean_auc"))))
    lams = spark.createDataFrame([(float(x),) for x in smoothings], "smoothing double")
    summary = lams.join(summary, on="smoothing", how="left")
    best = (summary.where(F.col("mean_auc").isNotNull())
            .orderBy(F.round("mean_auc", E.SCORE_DECIMALS).desc(), F.col("smoothing").asc()).first())
    if best is None:
        return summary.select("smoothing", "mean_auc", F.lit(False).alias("is_best"),
                              F.lit(None).cast("double").alias("holdout_auc"))
    best_lam = float(best["smoothing"])
    tune_ids = tune.select("doc_id")
    model = NB.fit(tune, feats.join(tune_ids, on="doc_id", how="left_semi"), cf.vocabulary,
                   "tf", best_lam)
    hold_feats = feats.join(holdout.select("doc_id"), on="doc_id", how="left_semi")
    scored = NB.score(holdout, hold_feats, model, "tf").withColumn("smoothing", F.lit(best_lam))
    hold_auc = E.roc_auc(scored, "score1", "label", group_cols=("smoothing",)).select(
        "smoothing", F.col("auc").alias("holdout_auc"))
    return (summary.join(hold_auc, on="smoothing", how="left")
            .select("smoothing", "mean_auc", (F.col("smoothing") == best_lam).alias("is_best"),
                    "holdout_auc"))


def bug_report_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """From the raw tables: corpus, prepared text, features, Naive Bayes
    predictions, and one row of holdout counts, ratios and ROC area.

    Writes the corpus, prepared text, vocabulary, features and test
    predictions as Parquet tables under ``out_dir`` (by default a fresh folder
    under the session's checkpoint folder).
    """
    out = out_dir or work_path(spark, "bug-report-classifier")
    docs = stages.prepared_documents(spark, tables_dir)
    docs.select("issue_key", "classified", "summary", "batch").write.parquet(f"{out}/corpus")
    docs.write.parquet(f"{out}/prepared")
    cf = stages.corpus_features(docs, "complete")
    cf.vocabulary.write.parquet(f"{out}/vocabulary")
    cf.features.write.parquet(f"{out}/features")
    scored = score_test(cf, "raw", fit_model(cf, "raw"))
    scored.select("doc_id", "issue_key", "label", "score0", "score1", "probability1",
                  "prediction").write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    return evaluate(predictions, {"model": "naive_bayes"}).select(*METRIC_COLUMNS)


def naive_bayes_metrics_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout counts, ratios and ROC area of the Naive Bayes classifier per
    project, to see whether one tracker drags the overall score down."""
    scored = document_scores(spark, tables_dir).withColumn("project", L.project_of("issue_key"))
    return E.evaluate(scored, "score1", ("project",)).select("project", *METRIC_COLUMNS)

