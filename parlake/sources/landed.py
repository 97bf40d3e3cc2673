"""Pick the documents a load sees from a table of landed archive members.

Every delivery of an archive lands all its members again, so one member path appears once per
snapshot, sometimes changed, sometimes re-landed late, sometimes as an exact copy. A load sees,
per member path, the content of its latest landing (optionally only landings up to a cut-off).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOM = "﻿"


def strip_bom(content: Column) -> Column:
    """Drop one leading byte-order mark, keep everything else as delivered."""
    return F.when(content.startswith(BOM), F.substr(content, F.lit(2))).otherwise(content)


def member_filter(prefix: str = "", suffix: str = ".json") -> Column:
    """Member paths under ``prefix`` (case-sensitive, the trailing '/' included) ending in ``suffix``."""
    cond = F.col("member").endswith(suffix)
    if prefix:
        cond = F.col("member").startswith(prefix) & cond
    return cond


def latest_landings(files: DataFrame, prefix: str = "", suffix: str = ".json",
                    cutoff: dt.datetime | Column | Sequence[dt.datetime] | None = None) -> DataFrame:
    """One row per member path: its latest landing (at or before ``cutoff`` when given).

    Returns ``archive, member, landed_at, content`` with the byte-order mark removed. Landings
    that tie on time are copies of one file; the greatest archive name wins. The ranking runs as a window with a group limit, which Spark
    applies before the shuffle, so only one landing per member and input split is moved.

    Several cut-offs are answered in one pass, see ``landings_at_each``.
    """
    df = files.where(member_filter(prefix, suffix))
    if isinstance(cutoff, Sequence):
        return landings_at_each(df, cutoff)
    if cutoff is not None:
        df = df.where(F.col("landed_at") <= (cutoff if isinstance(cutoff, Column) else F.lit(cutoff)))
    order = Window.partitionBy("member").orderBy(F.col("landed_at").desc(), F.col("archive").desc())
    return (df.withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") == 1)
              .select("archive", "member", "landed_at", strip_bom(F.col("content")).alias("content")))


def landings_at_each(files: DataFrame, cutoffs: Sequence[dt.datetime]) -> DataFrame:
    """One row per member path and text that is the member's latest landing at any of ``cutoffs``.

    Returns ``member``, ``landed_at`` (the first of these landings), ``content`` and ``current``: for each cut-off, in
    order, whether this text was the latest then. A text that later deliveries repeat stays one row. Members whose
    latest landing has no text have no row for it. Of the landings between two cut-offs, each input split passes on
    one per member.
    """
    days = sorted(set(cutoffs))
    landing = F.struct("landed_at", strip_bom(F.col("content")).alias("content"))
    after = [F.lit(True), *[F.col("landed_at") > F.lit(day) for day in days]]
    between = [F.max_by(landing, F.when(after[i] & (F.col("landed_at") <= F.lit(day)), F.struct("landed_at", "archive"))).alias(f"between_{i}")
               for i, day in enumerate(days)]
    members = files.where(F.col("landed_at") <= F.lit(days[-1])).groupBy("member").agg(*between)
    # The latest landing at a cut-off is the last one before it, from whichever interval.
    latest = [F.coalesce(*[F.col(f"between_{i}") for i in range(days.index(cutoff), -1, -1)]) for cutoff in cutoffs]
    members = members.select("member", F.array(*latest).alias("latest"))
    texts = members.select("*", F.explode(F.array_distinct("latest.content")).alias("content")).where("content IS NOT NULL")
    current = [F.col("latest")[i]["content"].eqNullSafe(F.col("content")) for i in range(len(cutoffs))]
    landed = F.array_min(F.array(*[F.when(same, F.col("latest")[i]["landed_at"]) for i, same in enumerate(current)]))
    return texts.select("member", landed.alias("landed_at"), "content", F.array(*current).alias("current"))


def all_landings(files: DataFrame, prefix: str = "", suffix: str = ".json") -> DataFrame:
    """Every landing of the matching members, repeated rows included, BOM removed."""
    return (files.where(member_filter(prefix, suffix))
                 .select("archive", "member", "landed_at", strip_bom(F.col("content")).alias("content")))
