"""Several Naive Bayes models at once, kept as tables that later jobs can apply.

A training row names the models that it trains. Rows with the same list are
counted together, so any number of overlapping training sets costs one pass
over the texts. Each model has its own vocabulary.

To leave out one group at a time, of any number, each group's counts are
subtracted from the totals instead. Only terms that a group holds differ
between its model and the totals, and no other term is needed to score it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugsift.operators.evaluation import SCORE_DECIMALS, evaluate
from bugsift.operators.features import MAX_TERMS, MIN_DF, term_occurrences
from bugsift.session import materialize

SMOOTHING = 1.0


@dataclass
class TextModels:
    """priors: (model, n_train, n_terms, log_prior0, log_prior1), a row for every model.

    terms: (model, term, term_index, log_theta0, log_theta1), the vocabulary and weights.
    """

    priors: DataFrame
    terms: DataFrame

    def save(self, path: str) -> TextModels:
        """Write both tables under a fresh folder and read them back."""
        self.terms.write.parquet(f"{path}/terms")
        self.priors.write.parquet(f"{path}/priors")
        return load_models(self.priors.sparkSession, path)

    def only(self, model: str) -> TextModels:
        return TextModels(*[t.where(F.col("model") == model) for t in (self.priors, self.terms)])


def load_models(spark: SparkSession, path: str) -> TextModels:
    """The models that ``TextModels.save`` wrote, in this session or another."""
    return TextModels(spark.read.parquet(f"{path}/priors"), spark.read.parquet(f"{path}/terms"))


def _of_label(column: str, label: int) -> Column:
    return F.sum(F.when(F.col("label") == label, F.col(column)).otherwise(0))


def _log_prior(label: int) -> Column:
    return (F.log(F.col(f"docs{label}") + SMOOTHING)
            - F.log(F.col("docs0") + F.col("docs1") + 2 * SMOOTHING)).alias(f"log_prior{label}")


def _log_theta(label: int) -> Column:
    return (F.log(F.col(f"n{label}") + SMOOTHING)
            - F.log(F.col(f"all{label}") + SMOOTHING * F.col("n_terms"))).alias(f"log_theta{label}")


def fit_models(docs: DataFrame, names: Sequence[str], models_col: str = "models",
               words_col: str = "words_stem", min_df: int = MIN_DF, max_terms: int = MAX_TERMS
               ) -> TextModels:
    """Fit the named models on ``docs`` with label, words and the models each row trains.

    A model without training rows has equal priors and no terms. The rows' lists
    of models should have few distinct values.
    """
    spark = docs.sparkSession
    model = F.explode(models_col).alias("model")
    counted = (term_occurrences(docs, words_col, keep=(models_col, "label"))
               .groupBy(models_col, "term")
               .agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("tf"), _of_label("tf", 0).alias("n0"),
                    _of_label("tf", 1).alias("n1"))
               .select(model, "term", "df", "tf", "n0", "n1").groupBy("model", "term")
               .agg(*[F.sum(c).alias(c) for c in ("df", "tf", "n0", "n1")]))
    place = F.row_number().over(
        Window.partitionBy("model").orderBy(F.col("tf").desc(), F.col("term").asc()))
    vocabulary = materialize(counted.where(F.col("df") >= min_df).withColumn("place", place)
                             .where(F.col("place") <= max_terms), "model-terms")
    every = spark.createDataFrame([(name,) for name in names], "model string")
    sizes = docs.groupBy(models_col).agg(
        F.count_if(F.col("label") == 0).alias("docs0"), F.count_if(F.col("label") == 1).alias("docs1")
    ).select(model, "docs0", "docs1").groupBy("model").agg(
        F.sum("docs0").alias("docs0"), F.sum("docs1").alias("docs1"))
    totals = materialize(
        every.join(sizes, "model", "left").join(
            vocabulary.groupBy("model").agg(F.count(F.lit(1)).alias("n_terms"),
                                            F.sum("n0").alias("all0"), F.sum("n1").alias("all1")),
            "model", "left").fillna(0), "model-totals")
    return TextModels(
        totals.select("model", (F.col("docs0") + F.col("docs1")).alias("n_train"), "n_terms",
                      _log_prior(0), _log_prior(1)),
        vocabulary.join(F.broadcast(totals), "model").select(        # one row a model
            "model", "term", (F.col("place") - 1).alias("term_index"), _log_theta(0), _log_theta(1)))


def models_without_group(docs: DataFrame, group_col: str, words_col: str = "words_stem",
                         min_df: int = MIN_DF, max_terms: int = MAX_TERMS) -> TextModels:
    """For every group the model trained on all other rows, named like the group.

    Its terms are those of the vocabulary that the group's own rows hold, without
    a term_index: enough to score these rows.
    """
    of_group = F.col(group_col).alias("model")
    own = materialize(
        term_occurrences(docs.withColumn("model", of_group), words_col, keep=("model", "label"))
        .groupBy("model", "term")
        .agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("tf"), _of_label("tf", 0).alias("n0"),
             _of_label("tf", 1).alias("n1")), "group-terms")
    counts = ("df", "tf", "n0", "n1")
    every = materialize(own.groupBy("term").agg(*[F.sum(c).alias(f"every_{c}") for c in counts])
                        .where(F.col("every_df") >= min_df), "all-terms")
    others = own.join(every, "term").select(
        "model", "term", *[(F.col(f"every_{c}") - F.col(c)).alias(c) for c in counts],
        *[f"every_{c}" for c in counts])
    sizes = materialize(docs.groupBy(of_group).agg(
        F.count_if(F.col("label") == 0).alias("own0"), F.count_if(F.col("label") == 1).alias("own1")),
        "group-sizes")

    kept = F.col("df") >= min_df
    whole = every.agg(F.count(F.lit(1)).alias("v"), F.sum("every_n0").alias("v0"),
                      F.sum("every_n1").alias("v1")).first()
    if whole["v"] <= max_terms:
        # What leaves the totals: whole terms that become too rare, else the group's own counts.
        lost = [F.sum(F.when(kept, F.col(f"every_n{i}") - F.col(f"n{i}")).otherwise(
            F.col(f"every_n{i}"))).alias(f"lost{i}") for i in (0, 1)]
        totals = sizes.join(others.groupBy("model").agg(F.count_if(~kept).alias("lost"), *lost),
                            "model", "left").fillna(0, ["lost", "lost0", "lost1"]).select(
            "model", "own0", "own1", (F.lit(whole["v"]) - F.col("lost")).alias("n_terms"),
            *[(F.lit(whole[f"v{i}"] or 0) - F.col(f"lost{i}")).alias(f"all{i}") for i in (0, 1)])
        terms = others.where(kept)
    else:
        # More terms than a vocabulary may have: rank those of every group's model.
        left = every.crossJoin(F.broadcast(sizes.select("model"))).join(
            own, ["model", "term"], "left").fillna(0, list(counts)).select(
            "model", "term", (F.col("df") > 0).alias("held"),
            *[(F.col(f"every_{c}") - F.col(c)).alias(c) for c in counts]).where(kept)
        place = F.row_number().over(
            Window.partitionBy("model").orderBy(F.col("tf").desc(), F.col("term").asc()))
        ranked = materialize(left.withColumn("place", place).where(F.col("place") <= max_terms),
                             "ranked-terms")
        totals = sizes.join(ranked.groupBy("model").agg(
            F.count(F.lit(1)).alias("n_terms"), F.sum("n0").alias("all0"), F.sum("n1").alias("all1")),
            "model", "left").fillna(0, ["n_terms", "all0", "all1"])
        terms = ranked.where("held")

    docs0, docs1 = sizes.agg(F.sum("own0"), F.sum("own1")).first()
    totals = materialize(totals.withColumn("docs0", F.lit(docs0 or 0) - F.col("own0"))
                         .withColumn("docs1", F.lit(docs1 or 0) - F.col("own1")), "group-totals")
    return TextModels(
        totals.select("model", (F.col("docs0") + F.col("docs1")).alias("n_train"), "n_terms",
                      _log_prior(0), _log_prior(1)),
        terms.join(totals.select("model", "n_terms", "all0", "all1"), "model").select(
            "model", "term", F.lit(None).cast("int").alias("term_index"), _log_theta(0), _log_theta(1)))


def score_models(docs: DataFrame, models: TextModels, words_col: str = "words_stem",
                 doc_col: str = "doc_id") -> DataFrame:
    """Add model, score1, margin, probability1 and prediction to every row.

    Rows that name a ``model`` are scored by that one, others by each model in
    turn. Words outside the vocabulary are ignored; a row without any other is
    scored by the priors. ``margin``, the log odds of label 1, is rounded, and the
    prediction is 1 if it exceeds 0.
    """
    own = ["model"] if "model" in docs.columns else []
    sums = (term_occurrences(docs, words_col, keep=(doc_col, *own))
            .join(models.terms, [*own, "term"]).groupBy(doc_col, "model")
            .agg(F.sum(F.col("tf") * F.col("log_theta1")).alias("sum1"),
                 F.sum(F.col("tf") * (F.col("log_theta1") - F.col("log_theta0"))).alias("odds")))
    named = docs.join(models.priors, "model") if own else docs.crossJoin(F.broadcast(models.priors))
    margin = F.col("log_prior1") - F.col("log_prior0") + F.coalesce("odds", F.lit(0.0))
    return (named.join(sums, [doc_col, "model"], "left")
            .withColumn("score1", F.col("log_prior1") + F.coalesce("sum1", F.lit(0.0)))
            .withColumn("probability1", 1 / (1 + F.exp(-margin)))
            .withColumn("margin", F.round(margin, SCORE_DECIMALS))
            .withColumn("prediction", (F.col("margin") > 0).cast("int"))
            .drop("log_prior0", "log_prior1", "sum1", "odds", "n_train", "n_terms"))


def evaluate_models(scored: DataFrame, models: TextModels) -> DataFrame:
    """model, n_train, n_terms, confusion counts, ratios and ROC area, a row for every model."""
    found = evaluate(scored, "score1", ("model",))
    measures = [c for c in found.columns if c not in ("model", "auc")]
    return models.priors.select("model", "n_train", "n_terms").join(found, "model", "left").fillna(
        0, measures)
