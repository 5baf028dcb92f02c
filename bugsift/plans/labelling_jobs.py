"""Jobs that put the classifier to work: label new reports, check old labels, retrain.

All use Naive Bayes with smoothing 1 on raw term counts. A report is predicted
to be a bug when the rounded log odds of that exceed 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.functions.labels import project_of
from bugsift.operators import features as FE
from bugsift.operators import text_models as TM
from bugsift.operators.prepare import prepare_text
from bugsift.plans import stages
from bugsift.plans.model_jobs import METRIC_COLUMNS
from bugsift.session import materialize, work_path
from bugsift.sources import tables

CURVE_STEPS = 10


def unlabelled_reports(labels: DataFrame, summaries: DataFrame, relabelled: DataFrame) -> DataFrame:
    """Distinct (issue_key, summary) pairs of issues that nobody has labelled."""
    reports = summaries.select("issue_key", "summary").unionByName(
        relabelled.select("issue_key", "summary")).dropna().distinct()
    labelled = labels.select("issue_key").unionByName(
        relabelled.where(F.col("classified").isNotNull()).select("issue_key")).distinct()
    return reports.join(labelled, "issue_key", "left_anti")


def train_stored_model(spark: SparkSession, tables_dir: str, model_dir: str) -> TM.TextModels:
    """Train one model on every labelled report and store it under a fresh folder."""
    docs = stages.prepared_documents(spark, tables_dir).withColumn("models", F.array(F.lit("all")))
    return TM.fit_models(docs, ["all"]).save(model_dir)


def predict_reports(reports: DataFrame, models: TM.TextModels) -> DataFrame:
    """Add probability1 and prediction to reports with a ``summary``."""
    docs = FE.with_doc_ids(prepare_text(reports))
    return TM.score_models(docs, models).select(*reports.columns, "probability1", "prediction")


def classify_unlabelled_issues(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                               ) -> DataFrame:
    """Predict which unlabelled reports are bugs.

    Writes the model (``model``) and then, from the stored model, the
    predictions (``predictions``), so that later reports need no training.
    """
    out = out_dir or work_path(spark, "classify-unlabelled")
    train_stored_model(spark, tables_dir, f"{out}/model")
    reports = unlabelled_reports(tables.issue_labels(spark, tables_dir),
                                 tables.issue_summaries(spark, tables_dir),
                                 tables.relabelled_issues(spark, tables_dir))
    predict_reports(reports, TM.load_models(spark, f"{out}/model")).write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def _fold_name(fold: Column) -> Column:
    return F.concat(F.lit("fold"), fold.cast("string"))


def suspect_labels(spark: SparkSession, tables_dir: str, n_folds: int = FE.N_FOLDS) -> DataFrame:
    """Labelled reports whose label a model contradicts that never saw their fold.

    All reports of an issue are in one fold. Each fold's model, vocabulary
    included, comes from the other folds.
    """
    docs = stages.prepared_documents(spark, tables_dir).withColumn(
        "fold", FE.fold_number(FE.COMPLETE_SEED, n_folds=n_folds))
    names = F.array(*[_fold_name(F.lit(i)) for i in range(n_folds)])
    docs = docs.withColumn("model", _fold_name(F.col("fold"))).withColumn(
        "models", F.array_remove(names, F.col("model")))
    models = TM.fit_models(docs, [f"fold{i}" for i in range(n_folds)])
    return TM.score_models(docs, models).where(F.col("prediction") != F.col("label")).select(
        "issue_key", "summary", "classified", "batch", "probability1")


def unseen_project_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, how a model trained on all other projects judges its reports."""
    docs = stages.prepared_documents(spark, tables_dir).withColumn("model", project_of("issue_key"))
    models = TM.models_without_group(docs, "model")
    return TM.evaluate_models(TM.score_models(docs, models), models).select(
        F.col("model").alias("project"), "n_train", *METRIC_COLUMNS)


def retrain_with_new_labels(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Compare a model of the old reports with one of all reports, and store the better.

    Both are tested on the same held-out reports, old and new. The new model is
    chosen only if it is more accurate. The chosen one is stored under ``model``.
    """
    out = out_dir or work_path(spark, "retrained")
    docs = stages.split_documents(stages.prepared_documents(spark, tables_dir), "complete").withColumn(
        "models", F.when(F.col("batch") == "old", F.array(F.lit("old"), F.lit("complete")))
        .otherwise(F.array(F.lit("complete"))))
    models = TM.fit_models(docs.where(F.col("split") == "train"), ["old", "complete"])
    scored = materialize(TM.score_models(docs.where(F.col("split") == "test"), models).select(
        "doc_id", "model", "label", "score1", "prediction"), "compared")

    right = F.col("prediction") == F.col("label")
    alone = scored.where(right).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("model").alias("model")).where("n = 1").groupBy("model").agg(
        F.count(F.lit(1)).alias("only_correct"))
    found = materialize(TM.evaluate_models(scored, models).join(alone, "model", "left").fillna(
        0, ["only_correct"]), "comparison")
    accuracy = {row["model"]: row["accuracy"] for row in found.select("model", "accuracy").collect()}
    chosen = "complete" if accuracy["complete"] > accuracy["old"] else "old"
    models.only(chosen).save(f"{out}/model")
    return found.select(F.col("model").alias("trained_on"), *METRIC_COLUMNS, "only_correct",
                        (F.col("model") == chosen).alias("chosen"))


def labelling_learning_curve(spark: SparkSession, tables_dir: str, steps: int = CURVE_STEPS
                             ) -> DataFrame:
    """How the classifier improves with more training reports, in steps that add to each other."""
    docs = stages.split_documents(stages.prepared_documents(spark, tables_dir), "complete")
    width = FE.TRAIN_FRACTION / steps
    numbers = F.array(*[F.struct((F.lit(width * k)).alias("below"), F.lit(str(k)).alias("name"))
                        for k in range(1, steps + 1)])
    train = docs.where(F.col("split") == "train").withColumn("models", F.transform(
        F.filter(numbers, lambda s: F.col("u") < s["below"]), lambda s: s["name"]))
    models = TM.fit_models(train, [str(k) for k in range(1, steps + 1)])
    scored = TM.score_models(docs.where(F.col("split") == "test"), models)
    return TM.evaluate_models(scored, models).select(
        F.col("model").cast("int").alias("step"), "n_train", "n_terms", *METRIC_COLUMNS)
