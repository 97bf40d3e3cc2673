"""Feed checksum checks and the load log: change detection, history, merges and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlake.sources.tables import read_table


def latest_checks(checks: DataFrame) -> DataFrame:
    """Per feed URL (exact text), its latest check by time, ties broken by the greater check id."""
    order = Window.partitionBy("file_url").orderBy(F.col("checked_at").desc(), F.col("check_id").desc())
    return checks.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r")


def utc_wall_clock(ts: Column) -> Column:
    """A zoned timestamp as the UTC wall-clock time without zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def detect_changed_sources(spark: SparkSession, tables_dir: str, check: bool = True, download: bool = True,
                           force: bool = False) -> DataFrame:
    """Whether each feed is due for download, from its published checksum, the load log and run flags.

    ``changed`` compares the published checksum with the logged one as exact text, NULL equal to
    NULL; with several logged rows at the latest time it is true when any of them differs.
    """
    manifest = latest_checks(read_table(spark, tables_dir, "feed_checks"))
    log = read_table(spark, tables_dir, "download_log")
    newest = Window.partitionBy("file_url")
    logged = (log.withColumn("_top", F.max("date_T_download").over(newest))
              .where(F.col("date_T_download") == F.col("_top"))
              .select("file_url", F.col("file_md5").alias("logged_md5"), F.lit(1).alias("_hit")))
    differs = F.when(F.col("_hit").isNotNull(), (~F.col("published_md5").eqNullSafe(F.col("logged_md5"))).cast("int"))
    per_url = (manifest.join(logged, "file_url", "left")
               .groupBy("file_url", "check_id", "published_md5", "is_cached")
               .agg(F.max("logged_md5").alias("logged_md5"), F.max("_hit").alias("_hit"),
                    F.max(differs).alias("_differs")))
    changed = F.lit(check) & (F.col("_hit").isNull() | (F.col("_differs") == 1))
    due = F.lit(force) | (F.lit(download) & (F.col("changed") | ~F.col("is_cached")))
    return (per_url.withColumn("changed", F.coalesce(changed, F.lit(False)))
            .withColumn("due", F.coalesce(due, F.lit(False)))
            .select("file_url", "published_md5", "logged_md5", "is_cached", "changed", "due"))


def feed_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: checks, distinct checksums, how often the checksum changed, first and last check."""
    checks = read_table(spark, tables_dir, "feed_checks")
    order = Window.partitionBy("file_url").orderBy("checked_at", "check_id").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("published_md5", ignorenulls=True).over(order)
    flagged = checks.withColumn("_change", F.when(F.col("published_md5").isNotNull() & previous.isNotNull()
                                                  & (F.col("published_md5") != previous), 1).otherwise(0))
    return (flagged.groupBy("file_url")
            .agg(F.count(F.lit(1)).alias("checks"),
                 F.count_distinct("published_md5").alias("distinct_checksums"),
                 F.sum("_change").cast("bigint").alias("changes"),
                 F.min("checked_at").alias("first_check"),
                 F.max("checked_at").alias("last_check")))


def feed_change_events(checks: DataFrame) -> DataFrame:
    """One event per check whose non-NULL checksum differs from the previous non-NULL one of its feed."""
    order = Window.partitionBy("file_url").orderBy("checked_at", "check_id").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("published_md5", ignorenulls=True).over(order)
    return (checks.where(F.col("published_md5").isNotNull())
            .withColumn("previous_md5", previous)
            .where(F.col("previous_md5").isNotNull() & (F.col("previous_md5") != F.col("published_md5")))
            .select("file_url", "check_id", "checked_at", "previous_md5",
                    F.col("published_md5").alias("new_md5")))


def download_log_updates(checks: DataFrame) -> DataFrame:
    """The latest checksum of every checked feed, shaped as load-log rows."""
    return latest_checks(checks).select("file_url", F.col("published_md5").alias("file_md5"),
                                        utc_wall_clock(F.col("checked_at")).alias("date_T_download"))


def merge_download_log(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge on URL: matched log rows take the update's values, unmatched updates are added."""
    u = updates.select(F.col("file_url").alias("_url"), F.col("file_md5").alias("_md5"),
                       F.col("date_T_download").alias("_at"))
    matched = log.join(u, log.file_url == u._url, "left")
    kept = matched.select("file_url",
                          F.when(F.col("_url").isNotNull(), F.col("_md5")).otherwise(F.col("file_md5")).alias("file_md5"),
                          F.when(F.col("_url").isNotNull(), F.col("_at")).otherwise(F.col("date_T_download"))
                          .alias("date_T_download"))
    added = updates.join(log.select("file_url").distinct(), "file_url", "left_anti")
    return kept.unionByName(added.select("file_url", "file_md5", "date_T_download"))


def lookup_download_log(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """The load-log rows of one feed URL (exact text). Without ``url``, the log's first URL in text order."""
    log = read_table(spark, tables_dir, "download_log")
    if url is None:
        target = log.agg(F.min("file_url")).scalar()
        return log.where(F.col("file_url") == target).select("file_url", "file_md5", "date_T_download")
    return log.where(F.col("file_url") == F.lit(url)).select("file_url", "file_md5", "date_T_download")


def overdue_alarms(checks: DataFrame, clock: dt.datetime, max_silence: dt.timedelta) -> DataFrame:
    """``checks`` (file_url, checked_at, alarmed) with the next check of the feed, and whether they are ``overdue`` at ``clock``.

    A check is overdue when the feed has no other one for ``max_silence`` after it and that time is over.
    """
    following = F.lead("checked_at").over(Window.partitionBy("file_url").orderBy("checked_at"))
    overdue_at = F.col("checked_at") + F.lit(max_silence)
    return (checks.groupBy("file_url", "checked_at").agg(F.bool_or("alarmed").alias("alarmed"))
            .withColumn("next_check", following).withColumn("overdue_at", overdue_at)
            .withColumn("overdue", (F.lit(clock) > F.col("overdue_at"))
                        & (F.col("next_check").isNull() | (F.col("next_check") > F.col("overdue_at")))))
