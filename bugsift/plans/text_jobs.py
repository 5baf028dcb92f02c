"""Jobs that show each text-preparation step on the harvested summaries.

Each returns one row per ``issue_summaries`` row, repeats included, with the
input of the step beside its output, so a reader can audit the step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.functions import porter
from bugsift.functions import text as T
from bugsift.operators.prepare import stem_dictionary as _stem_dictionary
from bugsift.sources import tables


def _summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.issue_summaries(spark, tables_dir)


def _step(spark: SparkSession, tables_dir: str, fn: Callable[[Column], Column]) -> DataFrame:
    return _summaries(spark, tables_dir).select(
        "row_index", "issue_key", "summary", fn(F.col("summary")).alias("cleaned"))


def strip_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each CR and LF of a summary becomes a space."""
    return _step(spark, tables_dir, T.strip_newlines)


def strip_brackets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, the first '[' through the last ']' becomes one space."""
    return _step(spark, tables_dir, T.strip_brackets)


def lowercase_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries under the Unicode default lower-case mapping."""
    return _step(spark, tables_dir, T.lowercase)


def strip_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight double quotes deleted."""
    return _step(spark, tables_dir, T.strip_quotes)


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 22 listed ASCII marks become spaces."""
    return _step(spark, tables_dir, T.strip_punctuation)


def strip_hyphens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASCII hyphens become spaces."""
    return _step(spark, tables_dir, T.strip_hyphens)


def strip_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of ASCII digits becomes one space."""
    return _step(spark, tables_dir, T.strip_digits)


def strip_key_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags such as '[ build ]' are deleted."""
    return _step(spark, tables_dir, T.strip_key_tags)


def strip_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal phrase 'asf jira' is deleted."""
    return _step(spark, tables_dir, T.strip_boilerplate)


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace runs become one space, untrimmed."""
    return _step(spark, tables_dir, T.collapse_whitespace)


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ten cleaning steps, in order."""
    return _step(spark, tables_dir, T.clean_text)


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_step(spark, tables_dir, T.clean_text)
            .withColumn("tokens", T.tokenize(F.col("cleaned"))))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned summaries split at each whitespace character."""
    return _tokens(spark, tables_dir).select("row_index", "issue_key", "cleaned", "tokens")


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tokens(spark, tables_dir).withColumn("kept", T.remove_stopwords("tokens"))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without the 63 stop words; order and repeats kept."""
    return _kept(spark, tables_dir).select("row_index", "issue_key", "tokens", "kept")


def stem_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct kept token with its Porter stem."""
    return _stem_dictionary(_kept(spark, tables_dir), "kept")


def _stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir).withColumn("stems", porter.stem_array("kept"))


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept token replaced by its stem, in place."""
    return _stems(spark, tables_dir).select("row_index", "issue_key", "kept", "stems")


def drop_short_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems of at least three characters, measured after stemming."""
    return (_stems(spark, tables_dir)
            .withColumn("words_stem", T.drop_short_tokens("stems"))
            .select("row_index", "issue_key", "stems", "words_stem"))
