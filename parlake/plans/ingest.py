"""Raw loads: landed documents and CSV files into raw tables with lineage and one load time.

A JSON load keeps, per member path of the dataset's folder, the latest landing; valid JSON objects
become raw rows (``json`` as delivered minus a byte-order mark, ``filename`` the member path,
``date_T_insert`` the load time) and invalid ones go to a quarantine with a reason. Both outputs
come from one pass: the validated documents are written once, split into two folders by validity,
and each folder is committed to its table. The raw table is replaced only after the new load is
complete, so readers see the old or the new table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.functions.json import with_validity
from parlake.operators.tables import ManagedTable
from parlake.plans import agenda as agenda_plan
from parlake.plans import feeds
from parlake.plans.flatten import DEFAULT_LOAD_TIME, stamp
from parlake.plans.models import DOCUMENT_SOURCES, documents
from parlake.plans.runs import DEFAULT_CUTOFFS
from parlake.session import work_dir
from parlake.sources.csv_text import AGENDA_REQUIRED, MEMBER_COLUMNS, MEMBER_REQUIRED, parse_csv_files
from parlake.sources.files import scan_json_documents
from parlake.sources.landed import strip_bom
from parlake.sources.tables import read_table

log = logging.getLogger(__name__)

RAW_COLUMNS = ["json", "filename", "date_T_insert"]
QUARANTINE_COLUMNS = ["filename", "landed_at", "reason", "date_T_insert"]


def raw_rows(docs: DataFrame, load_time=None) -> DataFrame:
    """Validated documents shaped for the raw and quarantine tables, with ``valid_doc``."""
    checked = with_validity(docs)
    return checked.select(F.col("content").alias("json"), F.col("member").alias("filename"), "landed_at",
                          "reason", stamp(load_time), F.col("valid").alias("valid_doc"))


def load_json_dataset(spark: SparkSession, docs: DataFrame, raw: ManagedTable, quarantine: ManagedTable,
                      load_time=None, staging_root: str | None = None, load_id: str | None = None) -> dict:
    """Validate ``docs`` once, then commit valid rows as the raw table and invalid ones as its quarantine.

    With a ``load_id``, a load already committed under that id is not repeated, so restarting an
    interrupted job gives exactly the table of one uninterrupted run.
    """
    if load_id is not None and [p["name"] for p in raw.parts()] == [load_id]:
        return {"rows_inserted": raw.row_count(), "rows_quarantined": quarantine.row_count(),
                "rows_total": raw.row_count(), "skipped": True}
    staging = f"{staging_root or raw.location + '/staging'}/{uuid.uuid4().hex[:12]}"
    rows = raw_rows(docs, load_time)
    rows.write.partitionBy("valid_doc").parquet(staging)
    written = spark.read.schema(rows.schema).parquet(staging)
    counts = {str(r["valid_doc"]).lower(): r["n"]
              for r in written.groupBy("valid_doc").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_valid, n_bad = int(counts.get("true", 0)), int(counts.get("false", 0))
    raw_schema = T.StructType([T.StructField("json", T.StringType()), T.StructField("filename", T.StringType()),
                               T.StructField("date_T_insert", T.TimestampType())])
    q_schema = T.StructType([T.StructField("filename", T.StringType()), T.StructField("landed_at", T.TimestampType()),
                             T.StructField("reason", T.StringType()), T.StructField("date_T_insert", T.TimestampType())])
    name = f"load-{uuid.uuid4().hex[:8]}" if load_id is None else load_id
    # The raw table tells whether a load is done, so it is committed last.
    quarantine.commit_parts([{"name": name, "path": f"{staging}/valid_doc=false", "rows": n_bad, "absolute": True}],
                            q_schema, replace=True)
    raw.commit_parts([{"name": name, "path": f"{staging}/valid_doc=true", "rows": n_valid, "absolute": True}],
                     raw_schema, replace=True)
    return {"rows_inserted": n_valid, "rows_quarantined": n_bad, "rows_total": raw.row_count()}


def ingest_dataset(spark: SparkSession, tables_dir: str, dataset: str, load_time=None,
                   target_root: str | None = None) -> tuple[ManagedTable, dict]:
    """Load one JSON dataset into ``raw_<dataset>`` (and ``quarantine_<dataset>``) under ``target_root``."""
    root = target_root or work_dir(spark, "raw")
    raw = ManagedTable(spark, f"{root}/raw_{dataset}")
    quarantine = ManagedTable(spark, f"{root}/quarantine_{dataset}")
    stats = load_json_dataset(spark, documents(spark, tables_dir, dataset), raw, quarantine, load_time,
                              f"{root}/staging")
    log.info("loaded %s: %s", dataset, stats)
    return raw, stats


def _ingest_job(dataset: str, what: str):
    def job(spark: SparkSession, tables_dir: str, load_time=None, target_root: str | None = None) -> DataFrame:
        raw, _ = ingest_dataset(spark, tables_dir, dataset, load_time, target_root)
        return raw.read()
    table, prefix = DOCUMENT_SOURCES[dataset]
    job.__doc__ = (f"Load every {what} document landed in {table} under '{prefix}' into raw_{dataset}, "
                   "with file lineage and one load time; invalid members are quarantined.")
    return job


ingest_ballot_files = _ingest_job("scrutins", "ballot")
ingest_meeting_files = _ingest_job("reunions", "meeting")
ingest_amendment_files = _ingest_job("amendements", "amendment")
ingest_actor_files = _ingest_job("acteurs", "person")
ingest_recusal_files = _ingest_job("deports", "recusal")
ingest_body_files = _ingest_job("organes", "body")
ingest_country_files = _ingest_job("pays", "country")


def load_json_folder(spark: SparkSession, folder: str, sub_folder: str = "json", load_time=None,
                     target_root: str | None = None) -> DataFrame:
    """Load a folder tree that holds one JSON document per file into the table ``raw_folder``.

    Every '.json' file below ``sub_folder`` gives a row with its path relative to ``folder``; empty and
    invalid ones go to ``quarantine_folder`` with a reason. The number of rows loaded is logged.
    """
    root = target_root or work_dir(spark, "raw")
    raw = ManagedTable(spark, f"{root}/raw_folder")
    files = scan_json_documents(spark, folder, sub_folder)
    stats = load_json_dataset(spark, files.withColumn("content", strip_bom(F.col("content"))), raw,
                              ManagedTable(spark, f"{root}/quarantine_folder"), load_time, f"{root}/staging")
    log.info("loaded %s/%s: %s", folder, sub_folder, stats)
    return raw.read()


def load_csv_dataset(spark: SparkSession, files: DataFrame, raw: ManagedTable, columns: Sequence[str],
                     required: Sequence[str], load_time=None) -> dict:
    """Parse CSV files by header name and replace the raw table; a file missing a required column fails it."""
    rows = parse_csv_files(files, columns, required).select(*columns, F.col("path").alias("filename"),
                                                            stamp(load_time))
    part = raw.overwrite(rows, "load")
    return {"rows_inserted": int(part["rows"]), "rows_quarantined": 0, "rows_total": raw.row_count()}


# The nine raw datasets of a full ingestion run, in load order.
JSON_DATASETS = ("scrutins", "reunions", "amendements", "acteurs", "deports", "organes", "pays")
CSV_DATASETS = {"agenda": ("agenda/", agenda_plan.AGENDA_COLUMNS, AGENDA_REQUIRED),
                "deputes": ("deputes/", MEMBER_COLUMNS, MEMBER_REQUIRED)}


def ingest_csv(spark: SparkSession, tables_dir: str, dataset: str, load_time=None,
               target_root: str | None = None) -> tuple[ManagedTable, dict]:
    """Load one CSV dataset into ``raw_<dataset>`` under ``target_root``."""
    raw = ManagedTable(spark, f"{target_root or work_dir(spark, 'raw')}/raw_{dataset}")
    prefix, columns, required = CSV_DATASETS[dataset]
    files = read_table(spark, tables_dir, "csv_files").where(F.col("path").startswith(prefix))
    return raw, load_csv_dataset(spark, files, raw, columns, required, load_time)


def ingest_agenda_csv(spark: SparkSession, tables_dir: str, load_time=None, target_root: str | None = None) -> DataFrame:
    """Load every sitting-agenda CSV file into raw_agenda: one row per record, with lineage."""
    return ingest_csv(spark, tables_dir, "agenda", load_time, target_root)[0].read()


def ingest_member_csv(spark: SparkSession, tables_dir: str, load_time=None, target_root: str | None = None) -> DataFrame:
    """Load every published member list into raw_deputes: one row per record, with lineage."""
    return ingest_csv(spark, tables_dir, "deputes", load_time, target_root)[0].read()


def refresh_all_raw_tables(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None,
                           target_root: str | None = None) -> DataFrame:
    """Load all nine raw tables with one load time, quarantine bad members, then update the load log.

    A dataset whose load fails keeps its previous raw table and is reported with its old row count;
    the load log is merged only after every load succeeded.
    """
    root = target_root or work_dir(spark, "raw")
    load_time = load_time or DEFAULT_LOAD_TIME
    report, failures = [], []
    for dataset in JSON_DATASETS + tuple(CSV_DATASETS):
        raw = ManagedTable(spark, f"{root}/raw_{dataset}")
        try:
            if dataset in CSV_DATASETS:
                _, stats = ingest_csv(spark, tables_dir, dataset, load_time, root)
            else:
                _, stats = ingest_dataset(spark, tables_dir, dataset, load_time, root)
        except Exception as exc:  # keep the previous table and report the failure
            log.error("load of %s failed, previous raw table kept: %s", dataset, exc)
            failures.append(dataset)
            stats = {"rows_quarantined": 0, "rows_total": raw.row_count() if raw.exists() else 0}
        report.append((dataset, f"raw_{dataset}", int(stats["rows_total"]), int(stats["rows_quarantined"]), load_time))
    if not failures:
        load_log = ManagedTable(spark, f"{root}/load_log")
        current = load_log.read() if load_log.exists() else read_table(spark, tables_dir, "download_log")
        updates = feeds.download_log_updates(read_table(spark, tables_dir, "feed_checks"))
        load_log.overwrite(feeds.merge_download_log(current, updates), "log")
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("raw_table", T.StringType()),
                           T.StructField("rows_loaded", T.LongType()), T.StructField("rows_quarantined", T.LongType()),
                           T.StructField("load_time", T.TimestampType())])
    return spark.createDataFrame(report, schema)


def upsert_download_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the latest checksum of every checked feed into the load log and swap the new log in."""
    table = ManagedTable(spark, target or work_dir(spark, "load_log"))
    current = table.read() if table.exists() else read_table(spark, tables_dir, "download_log")
    updates = feeds.download_log_updates(read_table(spark, tables_dir, "feed_checks"))
    table.overwrite(feeds.merge_download_log(current, updates), "log")
    return table.read()


def raw_append_runs(spark: SparkSession, tables_dir: str, cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS,
                    target: str | None = None) -> tuple[ManagedTable, list[tuple]]:
    """Append the ballot documents each cut-off run sees to the raw ballot table, without dropping it."""
    table = ManagedTable(spark, target or work_dir(spark, "raw_scrutins_append"))
    report = []
    for run_no, cutoff in enumerate(cutoffs, start=1):
        rows = raw_rows(documents(spark, tables_dir, "scrutins", cutoff), cutoff)
        batch = rows.where(F.col("valid_doc")).select(*RAW_COLUMNS)
        part = table.append(batch, f"run-{run_no:04d}")
        report.append((run_no, cutoff, int(part["rows"]), int(table.row_count())))
    return table, report


def append_raw_load(spark: SparkSession, tables_dir: str, cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS,
                    target: str | None = None) -> DataFrame:
    """The raw ballot table after one append run per cut-off, every earlier row kept."""
    table, _ = raw_append_runs(spark, tables_dir, cutoffs, target)
    return table.read()


def count_loaded_rows(spark: SparkSession, tables_dir: str, cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS,
                      target: str | None = None) -> DataFrame:
    """Rows inserted by each append run of the raw ballot load and rows in the table afterwards."""
    _, report = raw_append_runs(spark, tables_dir, cutoffs, target)
    schema = T.StructType([T.StructField("run_no", T.IntegerType()), T.StructField("load_time", T.TimestampType()),
                           T.StructField("rows_inserted", T.LongType()), T.StructField("rows_total", T.LongType())])
    return spark.createDataFrame(report, schema)


def load_amendments_once(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None,
                         target_root: str | None = None) -> DataFrame:
    """Load the amendments of one load time into raw_amendements; a restart finishes or skips the load.

    The load writes into a fresh staging folder and becomes visible only through one manifest
    commit named after the load time. A load stopped before that commit leaves the previous table
    in place and is redone; a load stopped after it is recognised and not repeated. Either way the
    result equals one uninterrupted run.
    """
    root = target_root or work_dir(spark, "raw")
    load_time = load_time or DEFAULT_LOAD_TIME
    load_id = f"load-{load_time.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S}"
    raw = ManagedTable(spark, f"{root}/raw_amendements")
    quarantine = ManagedTable(spark, f"{root}/quarantine_amendements")
    stats = load_json_dataset(spark, documents(spark, tables_dir, "amendements"), raw, quarantine, load_time,
                              f"{root}/staging", load_id)
    log.info("amendment load %s: %s", load_id, stats)
    return raw.read()
