"""Mix sources to target weights by repeating and thinning out their documents.

Sizes are added up per source, targets are set from weights, and target / size is the source's
repetition rate. Each document is taken floor(rate) times, and once more with the rate's fraction as
probability. The draws depend on ids alone. They are spread evenly over sizes within blocks of a
source, so that few large documents can't move a source far from its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlake.llm.text import quoted, uniform, whole_row
from parlake.session import work_dir

WEIGHTS = (5, 2, 1)
#: What the mix takes of all sizes together, and at most of any source.
TOTAL_SHARE = 1.5
MOST_REPEATED = 2.0
#: Documents of a source that are drawn together, about.
BLOCK_ROWS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_repeated: float = MOST_REPEATED) -> DataFrame:
    """Targets for a table of ``source`` and ``size``: source, source_size, n_rows, target, position.

    Sources in code-point order, null last, take the weights in turn. A target above ``most_repeated``
    times its source stops there, and the excess goes to the others by weight, until none is above.
    """
    spark, path = sizes.sparkSession, work_dir(sizes.sparkSession, "source-sizes")
    # Each part of the sorted table knows its rows' places; the parts' row counts give where each begins.
    (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
     .orderBy(F.col("source").asc_nulls_last())
     .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
     .write.parquet(path))
    sources = spark.read.parquet(path)
    begins, at = [], 0
    for r in sources.groupBy("part").count().orderBy("part").collect():
        begins += [F.lit(r["part"]), F.lit(at)]
        at += r["count"]
    place = F.col("place") + (F.create_map(*begins)[F.col("part")] if begins else F.lit(0))
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    sources = sources.select("source", "source_size", "n_rows", place.alias("position"), turn.alias("weight"))
    most = F.col("source_size") * most_repeated
    whole = float(sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, full = 0.0, -1
    while True:
        stopped = most <= F.col("weight") * level
        r = sources.agg(F.count_if(stopped).alias("full"), F.coalesce(F.sum(F.when(stopped, most)), F.lit(0.0)).alias("taken"),
                        F.coalesce(F.sum(F.when(~stopped, F.col("weight"))), F.lit(0.0)).alias("weight")).first()
        if r["full"] == full or not r["weight"]:
            break
        full, level = r["full"], max(level, (whole - r["taken"]) / r["weight"])
    return sources.select("source", "source_size", "n_rows", "position", F.least(most, F.col("weight") * level).alias("target"))


def mix(rows: DataFrame, id_column: str, source_column: str, size: Column) -> DataFrame:
    """How often the mix takes each row: ``kept`` (the whole row), size, source_size, target, copies.

    ``size`` is an expression over ``rows``. Rows of size 0 and sources without words are taken as the
    rate says, or not at all where it is undefined. Repeated rows are drawn one by one; a null id is
    drawn like any other. The same table gives the same mix every time.
    """
    sized = rows.select(whole_row(rows).alias("kept"), quoted(id_column).alias("id"), quoted(source_column).alias("source"),
                        size.alias("size"))
    path = work_dir(rows.sparkSession, "source-targets")
    source_targets(sized.select("source", "size")).write.parquet(path)
    targets = rows.sparkSession.read.parquet(path).withColumnRenamed("source", "of")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.ceil(F.col("n_rows") / BLOCK_ROWS)))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    place = F.row_number().over(Window.partitionBy("position", "block").orderBy("size", F.xxhash64("id"), "id"))
    part = F.col("rate") - F.floor("rate")
    start = uniform(F.col("position"), F.col("block"))
    extra = F.floor(F.col("place") * part + start) - F.floor((F.col("place") - 1) * part + start)
    return (joined.withColumn("rate", rate).withColumn("place", place)
            .select("kept", "size", "source_size", "target", (F.floor("rate") + extra).alias("copies")))


def mixed(rows: DataFrame, id_column: str, source_column: str, size: Column) -> DataFrame:
    """The mix itself: each row, unchanged, as often as it is taken."""
    taken = mix(rows, id_column, source_column, size).where(F.col("copies") > 0)
    return taken.select("kept", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))).select("kept.*")
