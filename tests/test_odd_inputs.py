"""Awkward inputs that plain tables seldom hold; all rows are made up here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bugsift.functions import labels, porter
from bugsift.operators import evaluation
from bugsift.operators.ordering import with_global_index


def test_key_with_line_break_is_no_key(spark):
    rows = spark.createDataFrame([("Q-1",), ("Q-1\n",)], "k string").select(
        F.col("k").rlike(labels.ISSUE_KEY_PATTERN).alias("ok")).collect()
    assert [r["ok"] for r in rows] == [True, False]


def test_stemming_two_tables_with_equal_column_names(spark):
    a = spark.createDataFrame([(["running"],)], "kept array<string>")
    b = spark.createDataFrame([(["jumps"],)], "kept array<string>")
    assert a.select(porter.stem_array(a["kept"]).alias("s")).first()["s"] == ["run"]
    assert b.select(porter.stem_array(b["kept"]).alias("s")).first()["s"] == ["jump"]


@pytest.mark.parametrize("rows, area", [
    ([], None), ([(1.0, 1, 1)], None), ([(float("-inf"), 1, 0), (float("-inf"), 0, 0)], 0.5)])
def test_roc_area_of_odd_scores(spark, rows, area):
    scored = spark.createDataFrame(rows, "score double, label int, prediction int")
    (got,) = evaluation.roc_auc(scored, "score").collect()
    assert got["auc"] == area and got["n_pos"] == sum(r[1] for r in rows)
    (report,) = evaluation.evaluate(scored, "score", ()).collect()
    assert report["auc"] == area
    assert sum(report[c] for c in ("tp", "tn", "fp", "fn")) == len(rows)


def test_equal_rows_get_distinct_indexes(spark):
    rows = with_global_index(spark.range(50).select(F.lit("x").alias("k")), [F.col("k")])
    assert sorted(r["row_index"] for r in rows.collect()) == list(range(50))
