"""Access to the landed tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed tables: five tables of archive members (archive, member, content, landed_at),
# the CSV deliveries, the feed checksum checks and the load log.
ARCHIVE_TABLES = ("ballot_files", "amendment_files", "meeting_files", "register_files", "catalog_files")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
