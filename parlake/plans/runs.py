"""Incremental runs of the model tables across landed snapshots, and full refreshes.

A run at cut-off ``c`` sees, per member path, the latest landing at or before ``c``, keeps valid
JSON objects, flattens them with ``date_T_insert = c`` and applies each model's incremental rule.
Targets are ``ManagedTable`` folders; each run's append is a part named after the run, so a
restarted run neither loses nor duplicates rows. A run counts for all its models at once, when it
enters the list of finished runs: ``read_model`` shows no part of a run that stopped midway.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.operators.incremental import append_new_keys, append_new_parents, replace_table
from parlake.operators.tables import ManagedTable
from parlake.plans import agenda as agenda_plan
from parlake.plans import flatten as fl
from parlake.plans import models
from parlake.session import work_dir

UTC = dt.timezone.utc
# Snapshot cut-offs of the incremental runs, a few days after each full delivery.
DEFAULT_CUTOFFS = (dt.datetime(2024, 11, 8, tzinfo=UTC), dt.datetime(2025, 3, 7, tzinfo=UTC),
                   dt.datetime(2025, 7, 4, tzinfo=UTC))


@dataclass(frozen=True)
class IncrementalModel:
    name: str
    dataset: str
    flatten: Callable[..., DataFrame]
    key: str
    by_parent: bool = False


# The nine incrementally kept models, in the order a run applies them.
INCREMENTAL_MODELS = (
    IncrementalModel("actors", "acteurs", fl.flatten_actors, "uid"),
    IncrementalModel("mandates", "acteurs", fl.flatten_mandates, "uid"),
    IncrementalModel("bodies", "organes", fl.flatten_bodies, "uid"),
    IncrementalModel("countries", "pays", fl.flatten_countries, "uid"),
    IncrementalModel("meetings", "reunions", fl.flatten_meetings, "uid"),
    IncrementalModel("ballots", "scrutins", fl.flatten_ballots, "uid"),
    IncrementalModel("amendments", "amendements", fl.flatten_amendments, "uid"),
    IncrementalModel("ballot_votes", "scrutins", fl.flatten_ballot_votes, "uid", by_parent=True),
    IncrementalModel("amendment_cosigners", "amendements", fl.flatten_amendment_cosigners, "uid", by_parent=True),
)
MODELS_BY_NAME = {m.name: m for m in INCREMENTAL_MODELS}

REPORT_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("run_no", T.IntegerType()),
                              T.StructField("rows_added", T.LongType()), T.StructField("rows_total", T.LongType())])


def finished_runs(spark: SparkSession, root: str) -> ManagedTable:
    """The list of finished runs below ``root``: one part name ``<run>/<model>`` per model, no rows."""
    return ManagedTable(spark, f"{root}/finished_runs")


def read_model(spark: SparkSession, root: str, model: str) -> DataFrame:
    """A model's table below ``root`` as its last finished run left it."""
    done = [p["name"].split("/") for p in finished_runs(spark, root).parts()]
    return ManagedTable(spark, f"{root}/{model}").read({run for run, name in done if name == model})


def rows_at_each(spark: SparkSession, tables_dir: str, model_names: Sequence[str],
                 cutoffs: Sequence[dt.datetime]) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """By model, the rows of all documents that a run at one of ``cutoffs`` sees; ``current`` tells which runs do.

    Each dataset is read once, and a text that several runs see is parsed once. What several models or runs take
    from is persisted, and spills to disk when it outgrows memory. Also returns the documents that models share.
    """
    rows, shared = {}, []
    wanted = sorted((MODELS_BY_NAME[name] for name in model_names), key=lambda m: m.dataset)
    for dataset, group in groupby(wanted, lambda m: m.dataset):
        docs, group = models.documents(spark, tables_dir, dataset, cutoffs), list(group)
        if len(group) > 1:
            shared.append(docs.persist(StorageLevel.MEMORY_AND_DISK))
        for m in group:
            found = m.flatten(docs, cutoffs[0], keep=["current"])
            rows[m.name] = found.persist(StorageLevel.MEMORY_AND_DISK) if len(cutoffs) > 1 else found
    return rows, shared


def run_incremental(spark: SparkSession, tables_dir: str, model_names: Sequence[str],
                    cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS, target_root: str | None = None) -> tuple[
                        dict[str, ManagedTable], list[tuple]]:
    """Apply the incremental rules of ``model_names`` for each cut-off in order.

    Returns the target tables and report rows ``(model, run_no, rows_added, rows_total)``.
    """
    root = target_root or work_dir(spark, "models")
    targets = {name: ManagedTable(spark, f"{root}/{name}") for name in model_names}
    finished, report = finished_runs(spark, root), []
    runs = {f"run-{run_no:04d}": cutoff for run_no, cutoff in enumerate(cutoffs, start=1)}
    written = {name: {p["name"] for p in table.parts()} for name, table in targets.items()}
    # A restarted job only looks at what its unfinished runs see.
    left = [run for run in runs if any(run not in done for done in written.values())]
    unfinished = [name for name in model_names if not written[name].issuperset(left)]
    rows, shared = rows_at_each(spark, tables_dir, unfinished, [runs[run] for run in left])
    for run_no, (run, cutoff) in enumerate(runs.items(), start=1):
        for name in model_names:
            m = MODELS_BY_NAME[name]
            if run in written[name]:
                part = next(p for p in targets[name].parts() if p["name"] == run)
            else:
                at = left.index(run)
                batch = rows[name].where(F.col("current")[at])
                if at > 0 and left[at - 1] not in written[name]:
                    # The run before has added all keys that it saw. Rows without a key are added by every run.
                    batch = batch.where(~F.col("current")[at - 1] | F.col(m.key).isNull())
                batch = batch.drop("current").withColumn("date_T_insert", fl.stamp(cutoff))
                apply = append_new_parents if m.by_parent else append_new_keys
                part = apply(targets[name], batch, m.key, run)
            report.append((name, run_no, int(part["rows"]), int(targets[name].row_count())))
        known = {p["name"] for p in finished.parts()}
        entries = [f"{run}/{name}" for name in model_names]
        finished.commit_parts([{"name": e, "path": "", "rows": 0} for e in entries if e not in known],
                              REPORT_SCHEMA, replace=False)
        # From here on the runs have the models' rows.
        for docs in shared:
            docs.unpersist()
    for found in rows.values():
        found.unpersist()
    return targets, report


def _incremental_target(model: str):
    def job(spark: SparkSession, tables_dir: str, cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS,
            target_root: str | None = None) -> DataFrame:
        root = target_root or work_dir(spark, "models")
        run_incremental(spark, tables_dir, [model], cutoffs, root)
        return read_model(spark, root, model)
    job.__name__ = f"append_new_{model}"
    job.__doc__ = (f"The {model} table kept incrementally across the cut-off runs (first version wins); "
                   "returns the target after the last run.")
    return job


append_new_actors = _incremental_target("actors")
append_new_mandates = _incremental_target("mandates")
append_new_bodies = _incremental_target("bodies")
append_new_countries = _incremental_target("countries")
append_new_meetings = _incremental_target("meetings")
append_new_ballots = _incremental_target("ballots")
append_new_amendments = _incremental_target("amendments")
append_new_vote_parents = _incremental_target("ballot_votes")
append_new_cosigner_parents = _incremental_target("amendment_cosigners")


def transform_all_models(spark: SparkSession, tables_dir: str, cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS,
                         target_root: str | None = None) -> DataFrame:
    """Run all nine incremental model loads per cut-off and report rows added and total per model and run."""
    _, report = run_incremental(spark, tables_dir, [m.name for m in INCREMENTAL_MODELS], cutoffs, target_root)
    return spark.createDataFrame(report, REPORT_SCHEMA)


# Audited targets and their source labels.
AUDITED = (("acteurs", "actors"), ("organes", "bodies"), ("pays", "countries"), ("reunions", "meetings"),
           ("scrutins", "ballots"), ("amendements", "amendments"))


def load_audit(spark: SparkSession, tables_dir: str, cutoffs: Sequence[dt.datetime] = DEFAULT_CUTOFFS,
               target_root: str | None = None) -> DataFrame:
    """Distinct load times of seven model tables after their incremental loads, labelled by source."""
    root = target_root or work_dir(spark, "audit")
    run_incremental(spark, tables_dir, [name for _, name in AUDITED], cutoffs, root)
    agenda_table = agenda_plan.apply_agenda(spark, tables_dir, f"{root}/agenda")
    parts = [read_model(spark, root, name).select(F.lit(label).alias("source"), "date_T_insert")
             for label, name in AUDITED]
    parts.append(agenda_table.read().select(F.lit("agenda").alias("source"), "date_T_insert"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# Full-refresh models: name -> (dataset, flatten function).
FULL_REFRESH = (("actors", "acteurs", fl.flatten_actors), ("mandates", "acteurs", fl.flatten_mandates),
                ("bodies", "organes", fl.flatten_bodies), ("countries", "pays", fl.flatten_countries),
                ("meetings", "reunions", fl.flatten_meetings), ("ballots", "scrutins", fl.flatten_ballots),
                ("ballot_votes", "scrutins", fl.flatten_ballot_votes),
                ("amendments", "amendements", fl.flatten_amendments),
                ("amendment_cosigners", "amendements", fl.flatten_amendment_cosigners))


def full_refresh_models(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None,
                        target_root: str | None = None) -> DataFrame:
    """Rebuild all ten model tables from the current documents; one row per model with its row count."""
    root = target_root or work_dir(spark, "refresh")
    load_time = load_time or fl.DEFAULT_LOAD_TIME
    report = []
    for dataset, rebuilt in groupby(FULL_REFRESH, lambda model: model[1]):
        # Models of one dataset share its documents; the persisted rows spill to disk when they outgrow memory.
        docs = models.documents(spark, tables_dir, dataset).persist(StorageLevel.MEMORY_AND_DISK)
        for name, _, flatten in rebuilt:
            part = replace_table(ManagedTable(spark, f"{root}/{name}"), flatten(docs, load_time))
            report.append((name, int(part["rows"])))
        docs.unpersist()
    agenda_table = ManagedTable(spark, f"{root}/agenda")
    part = replace_table(agenda_table, agenda_plan.agenda_current(spark, tables_dir))
    report.append(("agenda", int(part["rows"])))
    schema = T.StructType([T.StructField("model", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(report, schema)


# The declared key of each model table.
MODEL_KEYS = ({name: ("uid",) for name, _, _ in FULL_REFRESH}
              | {"ballot_votes": ("uid", "acteurRef"), "amendment_cosigners": ("uid", "acteurRef"),
                 "agenda": agenda_plan.AGENDA_KEY})


def key_check(rows: DataFrame, model: str, key: Sequence[str]) -> DataFrame:
    """One row: how many rows ``rows`` has, how many lack a part of ``key``, how many whole keys repeat."""
    whole = F.lit(True)
    for column in key:
        whole = whole & F.col(column).isNotNull()
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).select("n", whole.alias("whole"))
    return (counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                       F.coalesce(F.sum(F.when(~F.col("whole"), F.col("n"))), F.lit(0)).alias("null_keys"),
                       F.count(F.when(F.col("whole") & (F.col("n") > 1), 1)).alias("repeated_keys"))
            .select(F.lit(model).alias("model"), "*",
                    ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passed")))


def check_model_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the declared key of each of the ten model tables is filled and unique."""
    tables = {name: flatten(models.documents(spark, tables_dir, dataset)) for name, dataset, flatten in FULL_REFRESH}
    tables["agenda"] = agenda_plan.agenda_current(spark, tables_dir)
    return reduce(DataFrame.unionByName, [key_check(rows, name, MODEL_KEYS[name]) for name, rows in tables.items()])
