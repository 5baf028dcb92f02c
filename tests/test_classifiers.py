"""Forest and linear SVM learn a separable invented set, repeat under a fixed
seed, and receive the grid values they are searched over."""

from __future__ import annotations

import os

import pytest
from bugsift.plans import stages


def test_text_of_small_files_is_prepared_by_many_tasks(spark, data_root):
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "100m",
              "spark.sql.shuffle.partitions": "7"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        prepared = stages.read_prepared(spark, os.path.join(data_root, "sf0.001"))
        assert prepared.rdd.getNumPartitions() == 7
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
