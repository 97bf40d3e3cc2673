"""Iterative graph walks over edge DataFrames, one join per step.

Each step is a distributed join; the loop stops when a step changes nothing. What a step finds is
written to the shared folder of the session, so long walks neither grow their plans nor lose work
with an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlake.session import work_dir


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ancestors(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Every (uid, ancestor, depth) reachable by following child -> parent edges.

    A walk never returns to its start and each ancestor keeps its shortest depth, which is the
    same as following every chain until it would revisit a body already on it. Parents without
    an edge of their own end their chain.
    """
    home = work_dir(edges.sparkSession, "ancestors")
    e = _kept(edges.where(F.col(child).isNotNull() & F.col(parent).isNotNull())
              .select(F.col(child).alias("_c"), F.col(parent).alias("_p")).distinct(), f"{home}/edges")
    frontier = (e.where(F.col("_c") != F.col("_p"))
                .select(F.col("_c").alias("uid"), F.col("_p").alias("ancestor"), F.lit(1).alias("depth")))
    frontier = _kept(frontier, f"{home}/depth=1")
    steps = [f"{home}/depth=1"]
    while not frontier.isEmpty():
        found = e.sparkSession.read.schema(frontier.schema).parquet(*steps)
        step = (frontier.join(e, frontier.ancestor == e._c)
                .select("uid", F.col("_p").alias("ancestor"), (F.col("depth") + 1).alias("depth"))
                .where(F.col("uid") != F.col("ancestor"))
                .distinct())
        steps.append(f"{home}/depth={len(steps) + 1}")
        frontier = _kept(step.join(found.select("uid", "ancestor"), ["uid", "ancestor"], "left_anti"), steps[-1])
    return e.sparkSession.read.schema(frontier.schema).parquet(*steps)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every ``node`` on an edge with the least node of its connected component (``label``).

    Every node links its larger neighbours to the least one it knows (large star), then its smaller
    ones (small star), in turn. The number of steps grows with the logarithm of a component's size,
    not with its longest path, and the links never become more than the edges. No step broadcasts a
    table, as the broadcasts of many steps would add up in the driver's memory.
    """
    spark, home = edges.sparkSession, work_dir(edges.sparkSession, "components")
    # Nodes and links both come from what is written here, as the edges may be costly to find.
    e = _kept(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
              .select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct(), f"{home}/links-0")
    nodes = e.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = e.where(F.col("a") != F.col("b"))

    def least_known(rows):
        """Each row (a, b) with the least of a and all b that a is linked to."""
        return rows.join(rows.groupBy("a").agg(F.min("b").alias("m")).hint("merge"), "a").withColumn("m", F.least("a", "m"))

    def fingerprint(rows):
        return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    step, state = 0, fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = least_known(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        found = least_known(_kept(large, f"{home}/large-{step}"))
        small = (found.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(found.select("a", F.col("m").alias("b"))).distinct())
        step += 1
        links = _kept(small, f"{home}/links-{step}")
        before, state = state, fingerprint(links)
        if state == before:
            break
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.join(labels.hint("merge"), "node", "left").select("node", F.coalesce("label", "node").alias("label"))
