"""Reports over people, mandates, bodies and meetings, and cross-table reference checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlake.functions.json import parse_valid, struct_from_paths
from parlake.plans import models
from parlake.plans.flatten import dated_votes, flatten_group_terms, flatten_terms
from parlake.session import work_dir

DEFAULT_ON_DATE = "2025-01-15"


def in_force(on_date: str | Column):
    """Mandates in force on ``on_date`` ('YYYY-MM-DD', or a column of such), comparing the first 10 characters as text."""
    start = F.substring("dateDebut", 1, 10)
    end = F.substring("dateFin", 1, 10)
    return (F.col("dateDebut").isNotNull() & (start <= F.lit(on_date))
            & (F.col("dateFin").isNull() | (end >= F.lit(on_date))))


def active_mandates_on_date(spark: SparkSession, tables_dir: str, on_date: str = DEFAULT_ON_DATE) -> DataFrame:
    """The mandates in force on a given day."""
    return (models.mandates(spark, tables_dir).where(in_force(on_date))
            .select("uid", "acteurRef", "typeOrgane", "organeRef", "dateDebut", "dateFin"))


def current_group_membership(spark: SparkSession, tables_dir: str, on_date: str = DEFAULT_ON_DATE) -> DataFrame:
    """Each person's political group on a given day (latest starting group mandate), with its label."""
    people = models.actors(spark, tables_dir).select("uid", "prenom", "nom")
    gp = (models.mandates(spark, tables_dir)
          .where(in_force(on_date) & (F.col("typeOrgane") == "GP") & F.col("acteurRef").isNotNull())
          .groupBy("acteurRef")
          .agg(F.max_by("organeRef", F.struct("dateDebut", "organeRef")).alias("groupe_organe")))
    labels = (models.bodies(spark, tables_dir).where(F.col("uid").isNotNull())
              .groupBy(F.col("uid").alias("_body")).agg(F.max("libelle").alias("groupe_libelle")))
    out = people.join(gp, people.uid == gp.acteurRef, "left")
    out = out.join(labels, out.groupe_organe == labels._body, "left")
    return out.select(F.col("uid").alias("acteurRef"), "prenom", "nom", "groupe_organe", "groupe_libelle")


def meetings_per_body_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings per convening body and month of their start, with cancelled and confirmed counts."""
    m = models.meetings(spark, tables_dir)
    month = F.when(F.col("timeStampDebut").isNotNull(), F.substring("timeStampDebut", 1, 7))
    return (m.groupBy("organeReuniRef", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("meetings"),
                 F.count(F.when(F.col("cycleDeVieEtat") == "Annulé", 1)).alias("cancelled"),
                 F.count(F.when(F.col("cycleDeVieEtat") == "Confirmé", 1)).alias("confirmed")))


def references(rows: DataFrame, source: str, links: Sequence[tuple[str, str, str]]) -> DataFrame:
    """The non-NULL references of ``rows``; ``links`` lists (kind, referring column, kind of target)."""
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(target).alias("target"),
                               F.col(column).alias("missing_ref")) for kind, column, target in links])
    return rows.select(F.col(source).alias("source_uid"), F.inline(found)).where(F.col("missing_ref").isNotNull())


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References between flattened records that point at no loaded record.

    Each table gives all its references in one pass; one anti-join then holds them against the
    keys of people, bodies and amendments.
    """
    bodies, amendments = models.bodies(spark, tables_dir), models.amendments(spark, tables_dir)
    refs = reduce(DataFrame.unionByName, [
        references(models.ballot_votes(spark, tables_dir), "uid",
                   [("vote_actor", "acteurRef", "person"), ("vote_group", "groupe_organe", "body")]),
        references(models.mandate_bodies(spark, tables_dir), "mandate_uid", [("mandate_body", "organeRef", "body")]),
        references(bodies, "uid", [("body_parent", "organeParent", "body")]),
        references(amendments, "uid", [("amendment_author", "refAuteur", "person"),
                                       ("amendment_parent", "amendementParentRef", "amendment")]),
        references(models.amendment_cosigners(spark, tables_dir), "uid", [("cosigner_actor", "acteurRef", "person")]),
    ])
    keys = reduce(DataFrame.unionByName, [
        rows.select(F.lit(target).alias("target"), F.col("uid").alias("missing_ref"))
        for target, rows in (("person", models.actors(spark, tables_dir)), ("body", bodies), ("amendment", amendments))])
    return (refs.distinct().join(keys, ["target", "missing_ref"], "left_anti")
            .select("kind", "source_uid", "missing_ref"))


def votes_outside_own_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named votes published under a group that the register does not give the deputy on the ballot's day.

    A deputy's group terms travel as one short array, so every vote meets them in a single join.
    """
    terms = (flatten_group_terms(models.documents(spark, tables_dir, "acteurs"))
             .where(F.col("acteurRef").isNotNull() & F.col("organeRef").isNotNull() & F.col("dateDebut").isNotNull())
             .groupBy("acteurRef")
             .agg(F.collect_set(F.struct("organeRef", F.substring("dateDebut", 1, 10).alias("first_day"),
                                         F.substring("dateFin", 1, 10).alias("last_day"))).alias("terms")))
    votes = (dated_votes(models.documents(spark, tables_dir, "scrutins"))
             .where(F.col("acteurRef").isNotNull() & F.col("groupe_organe").isNotNull()
                    & F.col("date_scrutin").isNotNull()))
    day = F.substring("date_scrutin", 1, 10)
    current = F.filter("terms", lambda t: (t.first_day <= day) & (t.last_day.isNull() | (t.last_day >= day)))
    own = F.transform(current, lambda t: t.organeRef)
    return (votes.join(terms, "acteurRef", "left").withColumn("own", own)
            .where(~F.coalesce(F.array_contains("own", F.col("groupe_organe")), F.lit(False)))
            .select("uid", "date_scrutin", "acteurRef", "groupe_organe", "type_vote",
                    F.array_max("own").alias("own_group")))


MEETING_TIMES = struct_from_paths([("reunion", *path) for path in (
    ("uid",), ("organeReuniRef",), ("timeStampDebut",), ("timeStampFin",), ("cycleDeVie", "etat"))])
CALLED_OFF = ("Annulé", "Supprimé")
INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)$"


def instant(text: Column) -> Column:
    """The time that a text with a date, a time and an offset from UTC tells, else NULL."""
    return F.when(text.rlike(INSTANT), text.try_cast("timestamp"))


def held_meetings(docs: DataFrame) -> DataFrame:
    """One row per meeting that was not called off: uid, organeReuniRef, day as written, starts_at, ends_at.

    A meeting covers the time up to but not including ``ends_at``; one without a valid end covers the moment it starts.
    """
    one = (parse_valid(docs, MEETING_TIMES, keep=["member"]).where("doc.reunion.uid IS NOT NULL")
           .groupBy("doc.reunion.uid").agg(F.max_by("doc.reunion", "member").alias("m")))
    starts, ends = instant(F.col("m.timeStampDebut")), instant(F.col("m.timeStampFin"))
    moment = F.expr("INTERVAL 1 MICROSECOND")
    state = F.coalesce("m.cycleDeVie.etat", F.lit(""))
    return (one.where(~state.isin(*CALLED_OFF) & starts.isNotNull())
            .select("uid", "m.organeReuniRef", F.substring("m.timeStampDebut", 1, 10).alias("day"), starts.alias("starts_at"),
                    F.when(ends > starts, ends).otherwise(starts + moment).alias("ends_at")))


def sessions(meetings: DataFrame) -> DataFrame:
    """Each meeting with its ``session``: the body's meetings of one day that overlap, directly or through others, share one."""
    order = Window.partitionBy("organeReuniRef", "day").orderBy("starts_at", "uid")
    earlier_end = F.max("ends_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(earlier_end <= F.col("starts_at"), F.lit(True)).cast("int")
    return (meetings.withColumn("begins", begins)
            .withColumn("session", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("begins"))


def like_deputies(terms: DataFrame) -> DataFrame:
    """Deputies with equal ``terms`` as one row: their number ``deputies`` and the least of them as ``like``."""
    term = F.struct("organeRef", F.substring("dateDebut", 1, 10).alias("dateDebut"), F.substring("dateFin", 1, 10).alias("dateFin"))
    return (terms.groupBy("acteurRef").agg(F.array_sort(F.collect_set(term)).alias("terms"))
            .groupBy("terms").agg(F.min("acteurRef").alias("like"), F.count("*").alias("deputies")))


def meeting_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every meeting, how many deputies were convened to it, and how many of them to another one at the same time.

    Overlapping meetings of one body and day clash for everyone convened, so they are one session. Each
    deputy's sessions are swept once in the order of their start: one clashes if an earlier one ends after it
    starts, or if the next one starts before it ends. Deputies with equal terms are swept as one. So deputies
    meet the sessions that fit in a calendar, not every meeting, and no pairs of meetings are made.
    """
    home = work_dir(spark, "meeting-clashes")
    sessions(held_meetings(models.documents(spark, tables_dir, "reunions"))).write.parquet(f"{home}/meetings")
    meetings = spark.read.parquet(f"{home}/meetings")
    session = ["organeReuniRef", "day", "session"]
    held = meetings.groupBy(*session).agg(F.min("starts_at").alias("starts_at"), F.max("ends_at").alias("ends_at"), F.count("*").alias("meetings"))

    terms = flatten_terms(models.documents(spark, tables_dir, "acteurs")).where("acteurRef IS NOT NULL AND organeRef IS NOT NULL")
    # A number of its own, as few bytes of terms can meet very many sessions.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    people = like_deputies(terms).repartition(tasks, "like").select("like", "deputies", F.inline("terms"))
    convened = (people.join(held, F.col("organeReuniRef") == F.col("organeRef")).where(in_force(F.col("day")))
                .select("like", "deputies", *session, "starts_at", "ends_at", "meetings").distinct())
    order = Window.partitionBy("like").orderBy("starts_at", *session)
    earlier_end = F.max("ends_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    clash = (F.col("meetings") > 1) | (earlier_end > F.col("starts_at")) | (F.lead("starts_at").over(order) < F.col("ends_at"))
    counts = (convened.select(*session, "deputies", F.coalesce(clash, F.lit(False)).alias("clash")).groupBy(*session)
              .agg(F.sum("deputies").alias("convened"), F.sum(F.when(F.col("clash"), F.col("deputies"))).alias("double_booked")))
    none = F.lit(0).cast("bigint")
    return (meetings.join(counts, session, "left")
            .select("uid", "organeReuniRef", "starts_at", F.coalesce("convened", none).alias("convened"),
                    F.coalesce("double_booked", none).alias("double_booked")))
