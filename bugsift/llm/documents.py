"""Readers of the corpus tables, and the word rules that several jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugsift.sources.tables import table_path

# Lower-cases A-Z and turns every ASCII byte that is neither a letter nor a
# digit into a space; bytes of non-ASCII characters stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90
    else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
    else 32
    for b in range(256))


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the schema it was written with."""
    return spark.read.parquet(table_path(tables_dir, name))


def send_few_texts(spark: SparkSession, most: int = 1000) -> None:
    """Let Python workers get at most so many rows at a time, as texts can be long.

    Lowers the session's own setting, and never raises it.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    if now <= 0 or now > most:
        spark.conf.set(key, most)


def word_bytes(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of letters, digits and non-ASCII characters.

    Only A-Z are lower-cased. A null text has no words.
    """
    return text.encode().translate(WORD_BYTES).split() if text else []
