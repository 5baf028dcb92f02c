"""Header CSV import and export for issue tables.

Files carry a header line and, optionally, a leading unnamed 0-based index
column. Fields with commas, quotes or line breaks are quoted with quotes
doubled; padding is kept both ways. On reading, every column is a nullable
string, records may span lines, and both an empty field and '""' read as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from bugsift.operators.ordering import with_global_index

INDEX_HEADER = ""   # the unnamed index column; it reads back as _c0

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def string_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv(spark: SparkSession, paths: str | Sequence[str],
             columns: Sequence[str] | None = None) -> DataFrame:
    """Read header CSV files with every column as a nullable string.

    With ``columns``, the schema is declared (in file order) instead of taken
    from the header; an unnamed index column should be listed as '_c0'.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if columns is not None:
        reader = reader.schema(string_schema(columns)).option("enforceSchema", "true")
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def write_csv(df: DataFrame, path: str, index_order: list[Column] | None = None) -> None:
    """Write ``df`` as header CSV under ``path``.

    With ``index_order``, a leading unnamed column holds each row's 0-based
    position in that order, and the files follow it.
    """
    out = df
    if index_order is not None:
        indexed = with_global_index(df, index_order, "_index")
        out = (indexed.orderBy("_index")
               .select(indexed["_index"].cast("string").alias(INDEX_HEADER),
                       *[indexed[c] for c in df.columns]))
    out.write.options(**_WRITE_OPTIONS).csv(path)
