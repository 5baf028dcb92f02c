"""CSV round trips, validation, the batch store and streaming restarts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from bugsift.plans import ingest_jobs
from bugsift.sources import csv_io
from tests.compare import rows_multiset


def test_csv_round_trip_keeps_padding_quotes_and_line_breaks(spark, scratch_dir):
    # Invented summaries for the test, with padding, quotes and line breaks.
    rows = [("K-2", ' pad, "quoted"\r\nnext '), ("K-1", "tab\there"), ("K-3", ""),
            ("K-4", None), ("K-0", "plain")]
    df = spark.createDataFrame(rows, "issue_key string, summary string")
    path = os.path.join(scratch_dir, "out")
    csv_io.write_csv(df, path, index_order=[F.col("issue_key").asc()])
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path))
                   if f.endswith(".csv")][0], newline="").readline()
    assert header.rstrip("\n") == ",issue_key,summary"
    back = {r["issue_key"]: (r["_c0"], r["summary"])
            for r in csv_io.read_csv(spark, path, ("_c0", "issue_key", "summary")).collect()}
    assert back == {"K-0": ("0", "plain"), "K-1": ("1", "tab\there"),
                    "K-2": ("2", ' pad, "quoted"\r\nnext '), "K-3": ("3", None), "K-4": ("4", None)}


def test_label_validation_reasons(spark):
    # Invented hand labels for the test, some deliberately malformed.
    rows = [("Q-1", "BUG", "BUG"), ("Q-1", "BUG", "BUG"), ("q-2", "BUG", None),
            ("Q-3", "bug", "BUG"), ("Q-4", "RFE", None), ("Q-4", "BUG", None),
            ("Q-5", None, "TASK"), ("Q-05", "TEST", None), ("Q-6 ", "TEST", None)]
    df = spark.createDataFrame(rows, "issue_key string, classified string, tracker_type string")
    got = {(r["issue_key"], r["classified"]): (r["copies"], r["reason"])
           for r in ingest_jobs.validate_labels(df).collect()}
    assert got == {("Q-1", "BUG"): (2, None), ("q-2", "BUG"): (1, "bad_key"),
                   ("Q-3", "bug"): (1, "bad_label"), ("Q-4", "RFE"): (1, "conflict"),
                   ("Q-4", "BUG"): (1, "conflict"), ("Q-5", None): (1, "bad_label"),
                   ("Q-05", "TEST"): (1, "bad_key"), ("Q-6 ", "TEST"): (1, "bad_key")}


def test_report_validation_reasons(spark):
    # Invented newly labelled reports for the test, some deliberately incomplete.
    rows = [(0, "Q-1", " a ", "BUG"), (1, None, "b", "NUG"), (2, "Q-2", "", "NUG"),
            (3, "Q-3", "c", "Nug "), (4, "Q-4", None, "BUG")]
    df = spark.createDataFrame(rows, "row_index long, issue_key string, summary string, classified string")
    got = [r["reason"] for r in ingest_jobs.validate_reports(df).orderBy("row_index").collect()]
    assert got == [None, "incomplete", None, "bad_label", "incomplete"]


def test_batch_store_adds_a_batch_once_even_after_a_stop(spark, data_root, scratch_dir):
    tables_dir = os.path.join(data_root, "sf0.001")
    store_dir = os.path.join(scratch_dir, "store")
    store = ingest_jobs.corpus_store(spark, store_dir)
    # A stopped run, made up for the test: an invented row was written but
    # never recorded.
    batch = spark.createDataFrame([("Z-1", "BUG", "x", "new")], store.schema)
    batch.write.parquet(os.path.join(store_dir, "data", "batch_id=relabelled_issues"))
    first = ingest_jobs.append_labelled_batch(spark, tables_dir, store_dir)
    second = ingest_jobs.append_labelled_batch(spark, tables_dir, store_dir)
    from bugsift.plans import stages
    want = rows_multiset(stages.read_corpus(spark, tables_dir).collect())
    assert rows_multiset(first.collect()) == want
    assert rows_multiset(second.collect()) == want


def _split_into_files(spark, df, path, parts):
    shuffled = df.withColumn("_part", (F.abs(F.xxhash64(*df.columns)) % parts).cast("int"))
    order = list(range(parts))
    random.Random(5).shuffle(order)
    for i in order:
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(path)
