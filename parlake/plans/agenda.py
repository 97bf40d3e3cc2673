"""The public-sitting agenda and the member list, delivered as CSV files.

Each agenda delivery replaces the rows of the (Date, Heure) keys it carries: target rows with such
a key are deleted, then all the delivery's records are appended. Applying a batch of deliveries at
once gives the same table as applying them one by one in (landed_at, path) order: a record
survives unless a later delivery carries its key, and a record with a NULL key part never matches.
Deliveries may arrive late or again: the table names each row's delivery, so the order stays known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlake.operators.tables import ManagedTable
from parlake.plans import models
from parlake.session import work_dir
from parlake.sources.csv_text import (AGENDA_COLUMNS, AGENDA_REQUIRED, MEMBER_COLUMNS, MEMBER_REQUIRED,
                                      parse_csv_files)
from parlake.sources.tables import read_table

AGENDA_KEY = ("Date", "Heure")
AGENDA_OUTPUT = list(AGENDA_COLUMNS) + ["filename", "date_T_insert"]


def agenda_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_files").where(F.col("path").startswith("agenda/"))


def delivery_records(files: DataFrame) -> DataFrame:
    """Agenda records stamped with their own delivery's landing time."""
    rows = parse_csv_files(files, AGENDA_COLUMNS, AGENDA_REQUIRED)
    return rows.select(*AGENDA_COLUMNS, F.col("path").alias("filename"), F.col("landed_at").alias("date_T_insert"))


def _has_key():
    return F.col("Date").isNotNull() & F.col("Heure").isNotNull()


def apply_deliveries(target: DataFrame | None, records: DataFrame) -> DataFrame:
    """The agenda after applying a batch of deliveries (``records``) to ``target``, in order.

    Records of a delivery that ``target`` already holds rows of are not added again.
    """
    if target is not None:
        delivery = ["filename", "date_T_insert"]
        fresh = records.join(target.select(*delivery).distinct(), delivery, "left_anti")
        records = target.select(*AGENDA_OUTPUT).unionByName(fresh.select(*AGENDA_OUTPUT))
    # Rows without a whole key need no partner, so a hash of the row spreads them over the tasks.
    spread = F.when(~_has_key(), F.xxhash64(*AGENDA_OUTPUT))
    last = F.max(F.struct("date_T_insert", "filename")).over(Window.partitionBy(*AGENDA_KEY, spread))
    return (records.withColumn("_last", last)
            .where(~_has_key() | (F.struct("date_T_insert", "filename") == F.col("_last")))
            .select(*AGENDA_OUTPUT))


def agenda_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agenda after all landed deliveries, computed in one pass (no write)."""
    return apply_deliveries(None, delivery_records(agenda_files(spark, tables_dir)))


def apply_agenda(spark: SparkSession, tables_dir: str, target: str) -> ManagedTable:
    """Apply all landed agenda deliveries to the agenda table at ``target`` and commit it.

    The new table is written beside the old one and swapped in by a manifest commit, so a failed
    delivery leaves the previous agenda readable.
    """
    table = ManagedTable(spark, target)
    records = delivery_records(agenda_files(spark, tables_dir))
    current = table.read() if table.exists() else None
    table.overwrite(apply_deliveries(current, records), "agenda")
    return table


def agenda(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep the public-sitting agenda current from its CSV deliveries; returns the table after the last one."""
    return apply_agenda(spark, tables_dir, target or work_dir(spark, "agenda")).read()


def latest_member_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the latest published member list (greatest landed_at, then path)."""
    files = read_table(spark, tables_dir, "csv_files").where(F.col("path").startswith("deputes/"))
    newest = files.orderBy(F.col("landed_at").desc(), F.col("path").desc()).limit(1)
    return parse_csv_files(newest, MEMBER_COLUMNS, MEMBER_REQUIRED)


def member_list_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is on the latest member list but not in the person register, and the reverse."""
    listed = (latest_member_list(spark, tables_dir).where(F.col("identifiant").isNotNull())
              .select(F.concat(F.lit("PA"), F.col("identifiant")).alias("acteurRef")).distinct()
              .withColumn("in_list", F.lit(True)))
    registered = (models.actors(spark, tables_dir).where(F.col("uid").isNotNull())
                  .select(F.col("uid").alias("acteurRef")).distinct().withColumn("in_register", F.lit(True)))
    return (listed.join(registered, "acteurRef", "full")
            .select("acteurRef", F.coalesce("in_list", F.lit(False)).alias("in_list"),
                    F.coalesce("in_register", F.lit(False)).alias("in_register")))
