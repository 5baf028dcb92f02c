"""An append-only corpus table whose batches are applied at most once.

Each attempt to add a batch writes a fresh folder, then records the batch id
and that folder in a small ledger table. Readers see only recorded folders, so
an attempt that stopped half-way is invisible and the batch is simply written
again on restart; a recorded batch is never written twice. Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()),
                               T.StructField("path", T.StringType())])


class BatchStore:
    """Batches of rows under ``root``: ``data/<batch>/<attempt>`` plus a ledger.

    Spark skips folders whose names begin with an underscore, so the ledger does
    not get in the way of reading ``root`` as plain Parquet.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _ledger(self, name: str = "_ledger") -> DataFrame:
        try:
            return self.spark.read.schema(_LEDGER_SCHEMA).parquet(os.path.join(self.root, name))
        except AnalysisException:
            return self.spark.createDataFrame([], _LEDGER_SCHEMA)

    def applied(self) -> DataFrame:
        """(batch_id, path) of every recorded batch, one folder per batch."""
        ledger = self._ledger().union(self._ledger("ledger"))    # the name in older stores
        return ledger.groupBy("batch_id").agg(F.min("path").alias("path"))

    def is_applied(self, batch_id: str) -> bool:
        return self.applied().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def append(self, batch_id: str, rows: DataFrame) -> bool:
        """Write the batch unless it is recorded; return True if it was written."""
        if self.is_applied(batch_id):
            return False
        path = os.path.join(self.root, "data", f"batch_id={batch_id}",
                            f"attempt={uuid.uuid4().hex}")
        rows.select(*[f.name for f in self.schema.fields]).write.parquet(path)
        self.spark.createDataFrame([(batch_id, path)], _LEDGER_SCHEMA).write.mode("append") \
            .parquet(os.path.join(self.root, "_ledger"))
        return True

    def read(self, batch_id: str | None = None) -> DataFrame:
        """All rows of recorded batches, or of one.

        The ledger has one row per batch, so its list of folders is small.
        """
        batches = self.applied()
        if batch_id is not None:
            batches = batches.where(F.col("batch_id") == batch_id)
        paths = [r["path"] for r in batches.collect()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
