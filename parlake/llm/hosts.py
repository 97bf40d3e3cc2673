"""Host reputation by empirical Bayes: few labelled pages say little about a host, so it leans on its relatives.

The share of bad pages is estimated from the top down: all pages, public suffix, registered domain,
host. Each level is the beta prior of the next one. How strongly it pulls is estimated from how much
the shares below it differ beyond chance (a moment estimate for the beta-binomial). A page is blocked
if even the lower bound of its host's posterior is above a limit; path rules come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlake.llm.text import quoted
from parlake.session import work_dir

#: Suffixes of two labels below which domains are registered; others have one.
TWO_PART_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "gov.uk", "org.uk")
#: Block where the bad share is above this with the confidence that BOUND standard deviations give.
MOST_BAD = 0.5
BOUND = 1.64
LEVELS = ("suffix", "domain", "host")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty if it is null or has no ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as struct (rule, verdict), null if none fits.

    A rule such as ``example.net/en/`` fits its host and all subdomains where the path starts with its path.
    """
    def fits(rule):
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    chosen = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits(rule), value) if chosen is None else chosen.when(fits(rule), value)
    return chosen if chosen is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def parents(host: Column) -> tuple[Column, Column]:
    """Public suffix and registered domain of a host."""
    suffix = F.when(F.substring_index(host, ".", -2).isin(*TWO_PART_SUFFIXES), F.substring_index(host, ".", -2)) \
              .otherwise(F.substring_index(host, ".", -1))
    labels = F.size(F.split(suffix, r"\."))
    return suffix, F.when(labels == 2, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of the bad share for every ``host`` in ``outcomes`` (host, bad: 1, 0 or null if not labelled).

    Returns host, n (labelled pages), bad_share (posterior mean) and lower_bound.
    """
    spark = outcomes.sparkSession
    suffix, domain = parents(F.col("host"))
    path = work_dir(spark, "host-outcomes")
    (outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
     .select(suffix.alias("suffix"), domain.alias("domain"), "host", "n", "k").write.parquet(path))
    hosts = spark.read.parquet(path)
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    overall = ((total["k"] or 0) + 0.5) / ((total["n"] or 0) + 1)
    above = None
    for i, level in enumerate(LEVELS):
        keys = LEVELS[:i + 1]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        groups = groups.withColumn("prior", F.lit(overall)) if above is None else groups.join(above, list(keys[:-1]))
        n, k, m = F.col("n"), F.col("k"), F.col("prior")
        noise = m * (1 - m)
        spread = groups.agg(F.sum((k - n * m) ** 2 - n * noise).alias("more"), F.sum(n * (n - 1) * noise).alias("pairs")).first()
        alike = min(0.5, max(0.001, (spread["more"] or 0) / (spread["pairs"] or 1)))
        strength = 1 / alike - 1
        groups = groups.withColumn("mean", (m * strength + k) / (strength + n))
        if level != LEVELS[-1]:
            above = groups.select(*keys, F.col("mean").alias("prior"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (strength + F.col("n") + 1))
    return groups.select("host", "n", F.col("mean").alias("bad_share"), (F.col("mean") - BOUND * deviation).alias("lower_bound"))


def judge_pages(pages: DataFrame, id_column: str, url_column: str, outcomes: DataFrame, rules: Sequence[tuple[str, str]],
                most_bad: float = MOST_BAD) -> DataFrame:
    """Allow or block every page by the longest fitting rule, else by its host's reputation.

    ``outcomes`` has the columns ``id`` (a page's) and ``bad`` (0 or 1); an id that repeats is bad if
    any of its rows is. ``rules`` are pairs (verdict, host and path). One row comes back per page:
    the id, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``lower_bound``. Null and
    malformed URLs share the empty host; null ids have no outcome. Without outcomes nothing is blocked
    but by rules.
    """
    host, path = split_url(quoted(url_column))
    named = pages.select(quoted(id_column).alias(id_column), host.alias("host"), path.alias("path"))
    known = outcomes.groupBy("id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    scored = reputation(named.select(F.col(id_column).alias("id"), "host").join(known, "id", "left").select("host", "bad"))
    chosen = named.withColumn("by_rule", rule_for(F.col("host"), F.col("path"), rules)).join(scored, "host", "left")
    by_host = F.when(F.col("lower_bound") > most_bad, F.lit("block")).otherwise(F.lit("allow"))
    return chosen.select(id_column, "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", by_host).alias("verdict"),
                         "bad_share", "lower_bound")
