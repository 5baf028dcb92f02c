"""Assemble the labelled corpus from the three issue tables.

*Old* rows pair each hand label with each harvested summary of the same key,
with the label reduced to BUG/NUG. *New* rows are the complete newly labelled
reports, whose verdicts are taken as given. The complete corpus is both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsift.functions import labels as L

CORPUS_COLUMNS = ("issue_key", "classified", "summary", "batch")
REPORT_FIELDS = ("issue_key", "summary", "classified")


def complete_reports(relabelled: DataFrame) -> DataFrame:
    """Newly labelled reports without the index and with no null field.

    Blank strings are not null and stay; repeated rows stay repeated.
    """
    return relabelled.select(*REPORT_FIELDS).dropna(how="any")


def join_labels_to_summaries(labels: DataFrame, summaries: DataFrame) -> DataFrame:
    """Inner equi-join on the exact issue key; repeated keys multiply.

    AQE splits a skewed key's partitions at run time, and turns the join into
    a broadcast when the measured size of one side allows it.
    """
    return (labels.join(summaries.drop("row_index"), on="issue_key", how="inner")
            .select("issue_key", "classified", "tracker_type", "summary"))


def old_rows(labels: DataFrame, summaries: DataFrame, positive: str = L.POSITIVE_LABEL,
             negative: str = L.NEGATIVE_LABEL) -> DataFrame:
    """Labelled summaries with binary labels, tagged batch 'old'."""
    return (join_labels_to_summaries(labels, summaries)
            .select("issue_key", L.binarize("classified", positive, negative).alias("classified"),
                    "summary", F.lit("old").alias("batch")))


def new_rows(relabelled: DataFrame) -> DataFrame:
    """Complete newly labelled reports, labels as given, tagged batch 'new'."""
    return (complete_reports(relabelled)
            .select("issue_key", "classified", "summary", F.lit("new").alias("batch")))


def build_corpus(labels: DataFrame, summaries: DataFrame, relabelled: DataFrame,
                 positive: str = L.POSITIVE_LABEL, negative: str = L.NEGATIVE_LABEL
                 ) -> DataFrame:
    """(issue_key, classified, summary, batch) for old and new rows."""
    return old_rows(labels, summaries, positive, negative).unionByName(new_rows(relabelled))


def old_corpus(corpus: DataFrame) -> DataFrame:
    return corpus.where(F.col("batch") == "old")
