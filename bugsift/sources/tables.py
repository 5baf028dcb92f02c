"""Declared schemas and readers for the four issue tables.

Every reader takes the folder that holds the tables as an argument and reads
``<folder>/<name>.parquet`` with a declared schema, so that a drifted file
fails loudly instead of changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ISSUE_LABELS_SCHEMA = T.StructType([
    T.StructField("issue_key", T.StringType()),
    T.StructField("classified", T.StringType()),
    T.StructField("tracker_type", T.StringType()),
])

ISSUE_SUMMARIES_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("issue_key", T.StringType()),
    T.StructField("summary", T.StringType()),
])

RELABELLED_ISSUES_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("issue_key", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("classified", T.StringType()),
])

ISSUE_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS = {
    "issue_labels": ISSUE_LABELS_SCHEMA,
    "issue_summaries": ISSUE_SUMMARIES_SCHEMA,
    "relabelled_issues": RELABELLED_ISSUES_SCHEMA,
    "issue_pages": ISSUE_PAGES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the four issue tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def issue_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "issue_labels")


def issue_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "issue_summaries")


def relabelled_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "relabelled_issues")


def issue_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "issue_pages")
