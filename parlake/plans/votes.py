"""Reports over roll-call ballots and their named votes.

All of them start from the current ballot documents (latest valid landing per member) and the
named-vote rows the ``ballot_votes`` model gives. Counting is done with Spark aggregates that
combine map-side before the shuffle, so a ballot where everyone votes or a very large group costs
no more than its share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.functions.json import parse_valid, struct_from_paths
from parlake.plans import flatten as fl
from parlake.plans import models
from parlake.sources.landed import all_landings
from parlake.sources.tables import read_table

CAST_POSITIONS = ("pour", "contre", "abstention")


def is_cast(type_vote: Column | None = None) -> Column:
    """Cast votes: for, against or abstaining (not the non-voting bucket)."""
    return (F.col("type_vote") if type_vote is None else type_vote).isin(*CAST_POSITIONS)


def _votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.ballot_votes(spark, tables_dir)


def group_position_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How did each group vote on each ballot: vote rows per ballot, group and position."""
    return (_votes(spark, tables_dir)
            .groupBy("uid", "groupe_organe", "type_vote")
            .agg(F.count(F.lit(1)).alias("votes")))


def ballot_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published totals of each ballot next to the totals counted from its named votes."""
    ballots = models.ballots(spark, tables_dir)
    counted = (_votes(spark, tables_dir).where(is_cast())
               .groupBy("uid")
               .agg(F.count(F.lit(1)).alias("counted_votants"),
                    F.count(F.when(F.col("type_vote").isin("pour", "contre"), 1)).alias("counted_exprimes")))

    def as_count(text: Column) -> Column:
        return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))

    out = (ballots.join(counted, "uid", "left")
           .select("uid",
                   as_count(F.col("nb_votants")).alias("published_votants"),
                   F.coalesce("counted_votants", F.lit(0)).alias("counted_votants"),
                   as_count(F.col("suffrages_exprimes")).alias("published_exprimes"),
                   F.coalesce("counted_exprimes", F.lit(0)).alias("counted_exprimes")))
    matches = (F.col("published_votants").isNotNull() & F.col("published_exprimes").isNotNull()
               & (F.col("published_votants") == F.col("counted_votants"))
               & (F.col("published_exprimes") == F.col("counted_exprimes")))
    return out.withColumn("matches", F.coalesce(matches, F.lit(False)))


def deputy_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On how many of all ballots each deputy cast a vote."""
    total = models.ballots(spark, tables_dir).agg(F.count_distinct("uid")).scalar()
    per_deputy = (_votes(spark, tables_dir).where(F.col("acteurRef").isNotNull())
                  .groupBy("acteurRef")
                  .agg(F.count_distinct("uid").alias("ballots_named"),
                       F.count_distinct(F.when(is_cast(), F.col("uid"))).alias("ballots_cast")))
    return per_deputy.withColumn("participation", F.col("ballots_cast") / total.cast("double"))


def group_cohesion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement index |for - against| / (for + against) of each group on each ballot."""
    counts = (_votes(spark, tables_dir)
              .groupBy("uid", "groupe_organe")
              .agg(F.count(F.when(F.col("type_vote") == "pour", 1)).alias("pour"),
                   F.count(F.when(F.col("type_vote") == "contre", 1)).alias("contre"),
                   F.count(F.when(F.col("type_vote") == "abstention", 1)).alias("abstention")))
    decided = F.col("pour") + F.col("contre")
    return counts.withColumn("cohesion", F.when(decided > 0, F.abs(F.col("pour") - F.col("contre")) / decided))


def deputy_dissent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each deputy's cast vote differs from the majority position their group published."""
    docs = models.documents(spark, tables_dir, "scrutins")
    groups = fl.ballot_groups(fl.parse_ballots(docs, keep=["member"]), keep=["member"])
    # The published position of a (ballot, group) is the one of its first entry in document order.
    first_entry = F.struct("member", "group_no")
    published = (groups.where(F.col("uid").isNotNull() & F.col("g.organeRef").isNotNull())
                 .groupBy("uid", F.col("g.organeRef").alias("groupe_organe"))
                 .agg(F.min_by(F.col("g.vote.positionMajoritaire"), first_entry).alias("position")))
    votes = _votes(spark, tables_dir).where(is_cast() & F.col("acteurRef").isNotNull())
    counted = votes.join(published, ["uid", "groupe_organe"]).where(F.col("position").isin(*CAST_POSITIONS))
    return (counted.groupBy("acteurRef")
            .agg(F.count(F.lit(1)).alias("counted"),
                 F.count(F.when(F.col("type_vote") != F.col("position"), 1)).alias("dissents"))
            .withColumn("dissent_rate", F.col("dissents") / F.col("counted")))


def delegation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the share of cast votes made by delegation."""
    return (_votes(spark, tables_dir).where(is_cast())
            .groupBy("groupe_organe")
            .agg(F.count(F.lit(1)).alias("cast"),
                 F.count(F.when(F.col("parDelegation") == "true", 1)).alias("delegated"))
            .withColumn("share", F.col("delegated") / F.col("cast")))


def votes_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each named vote with the deputy's name and the group's label (left joins, so no vote is lost).

    People and bodies are small reference tables; adaptive execution broadcasts them when their
    measured size is under the broadcast threshold and falls back to a shuffled join otherwise.
    """
    votes = _votes(spark, tables_dir).select("uid", "acteurRef", "groupe_organe", "type_vote")
    people = models.actors(spark, tables_dir).select(F.col("uid").alias("_person"), "prenom", "nom")
    groups = models.bodies(spark, tables_dir).select(F.col("uid").alias("_body"),
                                                      F.col("libelle").alias("groupe_libelle"))
    return (votes.join(people, votes.acteurRef == people._person, "left")
            .join(groups, votes.groupe_organe == groups._body, "left")
            .select("uid", "acteurRef", "groupe_organe", "type_vote", "prenom", "nom", "groupe_libelle"))


def ballots_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ballots per calendar month of their date, with how many were adopted or rejected."""
    b = models.ballots(spark, tables_dir)
    month = F.when(F.col("date_scrutin").isNotNull(), F.substring("date_scrutin", 1, 7))
    return (b.groupBy(month.alias("month"))
            .agg(F.count_distinct("uid").alias("ballots"),
                 F.count_distinct(F.when(F.col("resultat_code") == "adopté", F.col("uid"))).alias("adopted"),
                 F.count_distinct(F.when(F.col("resultat_code") == "rejeté", F.col("uid"))).alias("rejected")))


def approx_distinct_voters_per_group(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct deputies casting votes per group (HyperLogLog++, relative error ``rsd``)."""
    return (_votes(spark, tables_dir).where(is_cast())
            .groupBy("groupe_organe")
            .agg(F.approx_count_distinct("acteurRef", rsd).alias("voters")))


def approx_votes_per_ballot_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of named votes per ballot (ballots without votes count 0)."""
    ballot_ids = models.ballots(spark, tables_dir).where(F.col("uid").isNotNull()).select("uid").distinct()
    per_ballot = _votes(spark, tables_dir).groupBy("uid").agg(F.count(F.lit(1)).alias("n"))
    n = ballot_ids.join(per_ballot, "uid", "left").select(F.coalesce("n", F.lit(0)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return n.agg(q.alias("q")).select(*[F.col("q")[i].cast("bigint").alias(name)
                                        for i, name in enumerate(("p50", "p90", "p99"))])


LATE_SCHEMA = struct_from_paths([("scrutin", "uid"), ("scrutin", "dateScrutin")])


def late_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after its date each ballot was first delivered, in whole days."""
    landings = all_landings(read_table(spark, tables_dir, "ballot_files"), prefix="", suffix=".json")
    parsed = parse_valid(landings, LATE_SCHEMA, keep=["member", "landed_at"]).select(
        F.col("doc.scrutin.uid").alias("uid"), F.col("doc.scrutin.dateScrutin").alias("date_scrutin"),
        "member", "landed_at").where(F.col("uid").isNotNull())
    first = (parsed.groupBy("uid")
             .agg(F.min("landed_at").alias("first_landed"),
                  F.min_by("date_scrutin", F.struct("landed_at", "member")).alias("date_scrutin")))
    day = F.when(F.col("date_scrutin").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_timestamp(F.col("date_scrutin"), F.lit("yyyy-MM-dd")))
    day = F.to_date(day)
    lag = F.floor((F.unix_seconds("first_landed") - F.unix_date(day).cast("bigint") * 86400) / 86400)
    return first.select("uid", "date_scrutin", "first_landed", lag.cast("bigint").alias("lag_days"))
