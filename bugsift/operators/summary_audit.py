"""Follow issue summaries over time, and check stored ones against the pages.

An address may have been fetched over and over. Its fetches are therefore cut
into hours, or reduced to their different texts, before one task sees them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsift.functions import html as H
from bugsift.session import materialize

EDGE_SPACE = " \t\r\n"      # ignored at both ends when texts are compared


def page_summaries(pages: DataFrame) -> DataFrame:
    """(url, fetched_at, page_id, summary) of every usable fetch; null without a title."""
    return pages.where(H.is_usable("status_code", "html")).select(
        "url", "fetched_at", "page_id", H.title_summary(H.first_title("html")).alias("summary"))


def summary_versions(fetches: DataFrame) -> DataFrame:
    """The versions that each address's summary went through, and when each one held.

    ``fetches`` has url, fetched_at, page_id and summary. Fetches in a row with the
    same summary are one version; nulls are alike. Runs of equal summaries are found
    within each hour, then joined where one goes on in the next hour that has fetches.
    """
    hour = F.floor(F.unix_micros("fetched_at") / 3_600_000_000)
    in_hour = Window.partitionBy("url", "hour").orderBy("fetched_at", "page_id")
    before = F.lag(F.struct("summary")).over(in_hour)
    new = before.isNull() | ~before["summary"].eqNullSafe(F.col("summary"))
    runs = materialize(
        fetches.withColumn("hour", hour).withColumn("new", new)
        .withColumn("run", F.sum(F.col("new").cast("int")).over(in_hour))
        .groupBy("url", "hour", "run").agg(
            F.first("summary").alias("summary"), F.min("fetched_at").alias("valid_from"),
            F.count(F.lit(1)).alias("n_fetches")), "summary-runs")

    hours = runs.groupBy("url", "hour").agg(
        F.max("run").alias("n_runs"), F.min_by(F.struct("summary"), "run").alias("first"),
        F.max_by(F.struct("summary"), "run").alias("last"))
    by_hour = Window.partitionBy("url").orderBy("hour")
    hours = hours.withColumn("earlier", F.lag("last").over(by_hour)).withColumn(
        "goes_on", (F.col("earlier").isNotNull()
                    & F.col("earlier.summary").eqNullSafe(F.col("first.summary"))).cast("int"))
    ended = F.sum(F.col("n_runs") - F.col("goes_on")).over(by_hour) - F.col("n_runs")
    numbered = runs.join(hours.select("url", "hour", ended.alias("ended")), ["url", "hour"])
    versions = numbered.groupBy("url", (F.col("ended") + F.col("run")).cast("int").alias("version")).agg(
        F.first("summary").alias("summary"), F.min("valid_from").alias("valid_from"),
        F.sum("n_fetches").alias("n_fetches"))
    versions = materialize(versions, "summary-versions")
    ends = versions.select("url", (F.col("version") - 1).alias("version"),
                           F.col("valid_from").alias("valid_to"))
    return versions.join(ends, ["url", "version"], "left").select(
        "url", "version", "summary", "valid_from", "valid_to", "n_fetches")


def _other_holder(texts: DataFrame) -> DataFrame:
    """(text, lowest, second): the two smallest issue keys whose pages had a text."""
    lowest = texts.groupBy("text").agg(F.min("issue_key").alias("lowest"))
    second = texts.join(lowest, "text").where("issue_key <> lowest").groupBy("text").agg(
        F.min("issue_key").alias("second"))
    return lowest.join(second, "text", "left")


def audit_summaries(stored: DataFrame, pages: DataFrame, url_base: str = H.DEFAULT_URL_BASE
                    ) -> DataFrame:
    """Compare each stored (issue_key, summary) with the summaries of the issue's pages.

    status is the first that holds: ``empty``; ``current``, as on the latest page;
    ``outdated``, as on another page of the issue; ``cut``, a page's summary without its
    last character; ``misplaced``, the summary of another stored issue, the first of
    which is ``found_under``; ``no_page``; ``different``. Space at the ends is ignored.
    """
    def clean(text: Column | str) -> Column:
        return F.btrim(text, F.lit(EDGE_SPACE))

    rows = stored.groupBy("issue_key", "summary").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "text", clean("summary"))
    keys = rows.select("issue_key").distinct()
    start = url_base + "/"
    seen = page_summaries(pages).where(F.startswith("url", F.lit(start))).groupBy(
        F.substring("url", len(start) + 1, 2**31 - 1).alias("issue_key"), clean("summary").alias("text")
    ).agg(F.max(F.struct("fetched_at", "page_id")).alias("last_seen"))
    seen = materialize(seen.join(keys, "issue_key", "left_semi"), "page-texts")
    latest = seen.groupBy("issue_key").agg(F.max("last_seen").alias("latest"))

    texts = seen.where("text is not null").join(latest, "issue_key")
    same = texts.select("issue_key", "text", F.when(F.col("last_seen") == F.col("latest"), 0)
                        .otherwise(1).alias("likeness"))
    cut = texts.where("text <> ''").select(
        "issue_key", clean(F.expr("left(text, length(text) - 1)")).alias("text"), F.lit(2).alias("likeness"))
    likeness = same.unionByName(cut).groupBy("issue_key", "text").agg(F.min("likeness").alias("likeness"))
    other = F.when(F.col("lowest") != F.col("issue_key"), F.col("lowest")).otherwise(F.col("second"))
    status = (F.when(F.coalesce("text", F.lit("")) == "", "empty")
              .when(F.col("likeness") == 0, "current").when(F.col("likeness") == 1, "outdated")
              .when(F.col("likeness") == 2, "cut").when(other.isNotNull(), "misplaced")
              .when(F.col("latest").isNull(), "no_page").otherwise("different"))
    return (rows.join(likeness, ["issue_key", "text"], "left").join(latest, "issue_key", "left")
            .join(_other_holder(texts.select("issue_key", "text")), "text", "left")
            .withColumn("status", status)
            .select("issue_key", "summary", "copies", "status",
                    F.when(F.col("status") == "misplaced", other).alias("found_under")))
