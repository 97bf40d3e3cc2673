"""The model tables, each computed from the current landing of every document.

Every job reads one landed table, keeps per member path its latest landing that lies under the
dataset's folder and ends in '.json', keeps valid JSON objects and flattens them. ``load_time`` is
stamped on every row as ``date_T_insert``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parlake.plans import flatten as fl
from parlake.sources.landed import latest_landings
from parlake.sources.tables import read_table

# Dataset name -> (landed table, member folder). Register and catalog archives hold several
# datasets each, told apart by their top folder.
DOCUMENT_SOURCES = {
    "scrutins": ("ballot_files", "json/"),
    "reunions": ("meeting_files", "json/reunion/"),
    "amendements": ("amendment_files", "json/"),
    "acteurs": ("register_files", "acteur/"),
    "deports": ("register_files", "deport/"),
    "organes": ("catalog_files", "organe/"),
    "pays": ("catalog_files", "pays/"),
}


def documents(spark: SparkSession, tables_dir: str, dataset: str,
              cutoff: dt.datetime | Sequence[dt.datetime] | None = None) -> DataFrame:
    """The documents a load of ``dataset`` sees: per member, its latest landing (up to ``cutoff``, or at each of several)."""
    table, prefix = DOCUMENT_SOURCES[dataset]
    return latest_landings(read_table(spark, tables_dir, table), prefix, ".json", cutoff)


def actors(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """One flat row per person: identity, birth, death, profession and public-interest link."""
    return fl.flatten_actors(documents(spark, tables_dir, "acteurs"), load_time)


def actors_nil_aware(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """As ``actors``, with XML nil markers turned into NULL instead of their JSON text."""
    return fl.flatten_actors(documents(spark, tables_dir, "acteurs"), load_time, nil_aware=True)


def mandates(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """One row per mandate nested in a person document, with its body reference and quality."""
    return fl.flatten_mandates(documents(spark, tables_dir, "acteurs"), load_time)


def mandate_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per mandate and each body it refers to."""
    return fl.flatten_mandate_bodies(documents(spark, tables_dir, "acteurs"))


def bodies(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """One flat row per body: type, labels, validity dates and parent body."""
    return fl.flatten_bodies(documents(spark, tables_dir, "organes"), load_time)


def countries(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """One flat row per country: codes (leading zeros kept) and labels."""
    return fl.flatten_countries(documents(spark, tables_dir, "pays"), load_time)


def meetings(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """One flat row per meeting: time, place, state, convening body, agenda as text, identifiers."""
    return fl.flatten_meetings(documents(spark, tables_dir, "reunions"), load_time)


def meeting_agenda_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The convened agenda items of each meeting, one row per item."""
    return fl.flatten_meeting_agenda_items(documents(spark, tables_dir, "reunions"))


def recusals(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """One flat row per recusal: who steps aside, from what, since when."""
    return fl.flatten_recusals(documents(spark, tables_dir, "deports"), load_time)


def ballots(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """One flat row per roll-call ballot: number, body, date, title, outcome, published totals."""
    return fl.flatten_ballots(documents(spark, tables_dir, "scrutins"), load_time)


def ballot_votes(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """One row per ballot, political group, vote position and named voter, whatever the nesting."""
    return fl.flatten_ballot_votes(documents(spark, tables_dir, "scrutins"), load_time)


def ballot_group_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ballot's published per-group tallies and majority position."""
    return fl.flatten_ballot_group_summaries(documents(spark, tables_dir, "scrutins"))


def amendments(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """One flat row per amendment: author, life cycle, state and path identifiers."""
    return fl.flatten_amendments(documents(spark, tables_dir, "amendements"), load_time)


def amendment_cosigners(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """One row per amendment and co-signer, whether co-signers come as a list or a lone value."""
    return fl.flatten_amendment_cosigners(documents(spark, tables_dir, "amendements"), load_time)
