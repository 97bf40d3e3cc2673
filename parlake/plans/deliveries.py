"""Load delivered ZIP archives into the raw document tables.

Of each archive path the latest intact delivery counts, so a broken newest delivery leaves the one
before it in use. Archives are opened twice: once to find the intact ones, of which only flags leave
the task, and once, for the chosen ones alone, to read their documents.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.functions.json import with_validity
from parlake.operators.tables import ManagedTable
from parlake.plans.flatten import stamp
from parlake.session import work_dir
from parlake.sources.archives import check_archives, json_members
from parlake.sources.landed import strip_bom
from parlake.sources.tables import read_table

log = logging.getLogger(__name__)

# Archive name, member folder, and the dataset that its documents belong to.
DELIVERED = (("votes_scrutins.zip", "json/", "scrutins"), ("amendements.zip", "json/", "amendements"),
             ("reunions.zip", "json/reunion/", "reunions"), ("registre_divise.zip", "acteur/", "acteurs"),
             ("registre_divise.zip", "deport/", "deports"), ("registre_divise.zip", "organe/", "organes"),
             ("registre_divise.zip", "pays/", "pays"))
RAW = T.StructType([T.StructField(name, T.StringType()) for name in ("archive", "json", "filename")]
                   + [T.StructField("date_T_insert", T.TimestampType())])
QUARANTINE = T.StructType([T.StructField(name, T.StringType()) for name in ("archive", "filename", "reason")]
                          + [T.StructField("date_T_insert", T.TimestampType())])


def dataset_of(archive, member):
    """The dataset of a member, NULL where no dataset takes it."""
    return F.coalesce(*[F.when((F.element_at(F.split(archive, "/"), -1) == name) & member.startswith(folder), F.lit(dataset))
                        for name, folder, dataset in DELIVERED])


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_deliveries").select(
        F.col("path").alias("archive"), "landed_at", F.col("content").alias("bytes"))


def delivered_documents(deliveries: DataFrame) -> DataFrame:
    """The members of intact deliveries that a dataset takes, with ``valid`` and the ``reason`` for invalid ones."""
    members = json_members(deliveries).withColumn("dataset", dataset_of(F.col("archive"), F.col("member")))
    return with_validity(members.where(F.col("dataset").isNotNull()).withColumn("content", strip_bom(F.col("content"))))


def load_archive_deliveries(spark: SparkSession, tables_dir: str, load_time=None,
                            target_root: str | None = None) -> DataFrame:
    """Load the latest intact delivery of every archive into seven raw tables and return their rows.

    Below ``target_root``: ``raw_<dataset>``, ``quarantine_<dataset>`` for members that are not one
    JSON object in UTF-8, and ``delivery_checks``, which tells the broken deliveries.
    """
    root = target_root or work_dir(spark, "deliveries")
    deliveries = read_deliveries(spark, tables_dir)
    checks = ManagedTable(spark, f"{root}/delivery_checks")
    checks.overwrite(check_archives(deliveries).distinct(), "check")
    newest = checks.read().where("intact").groupBy("archive").agg(F.max("landed_at").alias("landed_at"))
    chosen = deliveries.join(newest, ["archive", "landed_at"]).dropDuplicates(["archive", "landed_at"])

    rows = delivered_documents(chosen).select("archive", F.col("content").alias("json"), F.col("member").alias("filename"),
                                              "reason", stamp(load_time), "dataset", "valid")
    staging = f"{root}/staging/{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy("dataset", "valid").parquet(staging)
    written = spark.read.schema(rows.schema).parquet(staging)
    counts = {(r["dataset"], r["valid"]): r["count"] for r in written.groupBy("dataset", "valid").count().collect()}

    loaded = []
    for _, _, dataset in DELIVERED:
        for table, valid, schema in (("quarantine", False, QUARANTINE), ("raw", True, RAW)):
            target, n = ManagedTable(spark, f"{root}/{table}_{dataset}"), counts.get((dataset, valid), 0)
            target.commit_parts([{"name": "load", "path": f"{staging}/dataset={dataset}/valid={str(valid).lower()}",
                                  "rows": n, "absolute": True}], schema, replace=True)
            log.info("%s_%s: %d rows inserted, %d rows in the table", table, dataset, n, target.row_count())
        loaded.append(target.read().select(F.lit(dataset).alias("dataset"), *RAW.fieldNames()))
    out = loaded[0]
    for rows in loaded[1:]:
        out = out.unionByName(rows)
    return out


def document_periods(members: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The versions of every document and when each was in force.

    ``deliveries``: the intact ones, archive and landed_at. ``members``: what they hold, with ``valid``. A
    member keeps its version for as long as it is delivered without a gap, unless a valid text with another JSON value
    replaces it; an invalid text leaves the version in force.
    """
    of_archive = Window.partitionBy("archive").orderBy("landed_at")
    numbered = deliveries.select("archive", "landed_at", F.row_number().over(of_archive).alias("number"),
                                 F.lead("landed_at").over(of_archive).alias("next_at"))
    of_member = Window.partitionBy("archive", "member")
    present = (members.join(numbered, ["archive", "landed_at"])
               .withColumn("run", F.col("number") - F.row_number().over(of_member.orderBy("number"))))
    of_run = Window.partitionBy("archive", "member", "run")
    # VARIANT text has sorted keys and no white space; it can't hold an object that repeats a key.
    value = F.sha2(F.coalesce(F.to_json(F.try_parse_json("content")), F.col("content")), 256)
    in_run = of_run.orderBy("number")
    opened = (present.withColumn("gone_at", F.max_by("next_at", "number").over(of_run)).where("valid")
              .withColumn("value", value).withColumn("before", F.lag("value").over(in_run))
              .where(F.col("before").isNull() | (F.col("before") != F.col("value"))))
    return opened.select("dataset", "archive", F.col("member").alias("filename"), F.col("content").alias("json"),
                         F.col("landed_at").alias("valid_from"),
                         F.coalesce(F.lead("landed_at").over(in_run), "gone_at").alias("valid_to"))


def archive_document_history(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Keep every version of every delivered document with its period of validity, and return them.

    Below ``target_root``: ``history``; ``quarantine`` with the members that are not one JSON object in UTF-8;
    ``delivery_checks``, which tells the broken deliveries. The history appears last and whole.
    """
    root = target_root or work_dir(spark, "document-history")
    deliveries = read_deliveries(spark, tables_dir)
    checks, quarantine, history = (ManagedTable(spark, f"{root}/{name}") for name in ("delivery_checks", "quarantine", "history"))
    checks.overwrite(check_archives(deliveries).distinct(), "check")
    intact = checks.read().where("intact").select("archive", "landed_at")
    opened = deliveries.join(intact, ["archive", "landed_at"]).dropDuplicates(["archive", "landed_at"])
    staging = f"{root}/staging/{uuid.uuid4().hex[:12]}"
    delivered_documents(opened).write.parquet(staging)
    members = spark.read.parquet(staging)
    quarantine.overwrite(members.where("NOT valid").select("archive", "landed_at", F.col("member").alias("filename"), "reason"), "check")
    history.overwrite(document_periods(members, intact), "history")
    return history.read()
