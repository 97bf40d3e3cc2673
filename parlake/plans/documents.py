"""Reports about the landed documents themselves: validity, versions, node shapes and routing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.functions.json import (at_path, checked_parse, parse_valid, struct_from_paths, variant_kind,
                                    with_validity)
from parlake.operators.tables import ManagedTable
from parlake.session import work_dir
from parlake.sources.landed import latest_landings, strip_bom
from parlake.sources.tables import ARCHIVE_TABLES, read_table


def document_validity(spark: SparkSession, tables_dir: str, tables=ARCHIVE_TABLES) -> DataFrame:
    """Per table and '.json' member, whether its latest landing is exactly one JSON object, and why not."""
    parts = []
    for table in tables:
        latest = latest_landings(read_table(spark, tables_dir, table), prefix="", suffix=".json")
        parts.append(with_validity(latest).select(F.lit(table).alias("source_table"), "member", "landed_at",
                                                  "valid", "reason"))
    return reduce(DataFrame.unionByName, parts)


def validate_documents(spark: SparkSession, tables_dir: str, target_root: str | None = None,
                       tables=ARCHIVE_TABLES) -> DataFrame:
    """Check every landed JSON member and write the invalid ones to a quarantine table.

    The check runs once and is committed as a table; the quarantine is then taken from it.
    Returns the check of every member.
    """
    root = target_root or work_dir(spark, "validation")
    checked = ManagedTable(spark, f"{root}/document_validity")
    checked.overwrite(document_validity(spark, tables_dir, tables), "check")
    quarantine = ManagedTable(spark, f"{root}/quarantine")
    quarantine.overwrite(checked.read().where(~F.col("valid")), "check")
    return checked.read()


def document_versions(spark: SparkSession, tables_dir: str, tables=ARCHIVE_TABLES) -> DataFrame:
    """How each landed document changed across deliveries.

    Two contents are one version when both are JSON and equal as values (key order, white space
    and escapes ignored), or else when their texts are identical. JSON values are compared in a
    canonical form: parsed to VARIANT, whose text has sorted keys and no white space.
    """
    parts = []
    for table in tables:
        files = read_table(spark, tables_dir, table).where(F.col("member").endswith(".json"))
        content = strip_bom(F.col("content"))
        # In an array with a closing element, since trailing text after a value would pass unnoticed.
        closed = F.try_parse_json(F.concat(F.lit("["), content, F.lit(",0]")))
        canonical = F.when(F.try_variant_get(closed, "$[2]", "variant").isNull(), F.to_json(closed))
        version = F.when(canonical.isNotNull(), F.concat(F.lit("j:"), canonical)) \
                   .otherwise(F.concat(F.lit("t:"), F.col("content")))
        parts.append(files.select(F.lit(table).alias("source_table"), "member", "landed_at",
                                  F.sha2(version, 256).alias("version")))
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("source_table", "member")
            .agg(F.count_distinct("landed_at").alias("landings"),
                 F.count_distinct("version").alias("versions"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"))
            .withColumn("changed", F.col("versions") > 1))


# Repeated nodes the models flatten, and the table whose documents hold each.
SHAPE_NODES = [
    ("scrutin.ventilationVotes.organe.groupes.groupe", "ballot_files", ""),
    ("amendement.signataires.cosignataires.acteurRef", "amendment_files", ""),
    ("acteur.mandats.mandat", "register_files", "acteur/"),
    ("reunion.ODJ.convocationODJ.item", "meeting_files", ""),
]


def node_kinds(docs: DataFrame, dotted_path: str, keep=()) -> DataFrame:
    """Kind of one node of each valid document: array, object, string, number, boolean, null or missing."""
    path = tuple(dotted_path.split("."))
    schema = struct_from_paths([path], {path: T.VariantType()})
    parsed = parse_valid(docs, schema, keep=list(keep))
    return parsed.select(*keep, variant_kind(at_path(F.col("doc"), path)).alias("kind"))


def json_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each flattened repeated node, how many documents hold it as a list, a lone value, null or nothing."""
    parts = []
    for dotted, table, prefix in SHAPE_NODES:
        docs = latest_landings(read_table(spark, tables_dir, table), prefix=prefix, suffix=".json")
        parts.append(node_kinds(docs, dotted).select(F.lit(dotted).alias("path"), "kind"))
    return reduce(DataFrame.unionByName, parts).groupBy("path", "kind").agg(F.count(F.lit(1)).alias("documents"))


COSIGNERS = ("amendement", "signataires", "cosignataires")


def cosigner_node_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per amendment document: whether its co-signer node exists (even as null) and its kind."""
    docs = latest_landings(read_table(spark, tables_dir, "amendment_files"), prefix="json/", suffix=".json")
    schema = struct_from_paths([("amendement", "uid"), COSIGNERS], {COSIGNERS: T.VariantType()})
    parsed = parse_valid(docs, schema, keep=[])
    node = F.variant_get(at_path(F.col("doc"), COSIGNERS), "$.acteurRef", "variant")
    node = F.when(F.call_function("schema_of_variant", at_path(F.col("doc"), COSIGNERS)).startswith("OBJECT"), node)
    kind = variant_kind(node)
    return parsed.select(F.col("doc.amendement.uid").alias("uid"), (kind != "missing").alias("present"),
                         kind.alias("kind"))


# Member folders of the shared register and catalog archives, and the raw dataset each feeds.
ROUTES = [("acteur/", "raw_acteurs"), ("deport/", "raw_deports"), ("organe/", "raw_organes"), ("pays/", "raw_pays")]


def route_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each member of the shared archives to its raw dataset by folder and extension.

    The route list is a handful of literal prefixes, so routing is one CASE expression evaluated
    in the scan's stage: no join and no shuffle.
    """
    files = read_table(spark, tables_dir, "register_files").unionByName(read_table(spark, tables_dir, "catalog_files"))
    dataset = None
    for prefix, name in ROUTES:
        cond = F.col("member").startswith(prefix)
        dataset = F.when(cond, F.lit(name)) if dataset is None else dataset.when(cond, F.lit(name))
    return (files.where(F.col("member").endswith(".json"))
            .select("archive", "member", "landed_at", dataset.alias("dataset"))
            .where(F.col("dataset").isNotNull()))
