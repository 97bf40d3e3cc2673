"""Nearest neighbours by cosine with multi-index hashing of learned binary codes.

Vectors are centred and rotated so that the signs of their components lose as little as possible
(iterative quantization); several such rotations give one long code. Codes are cut into substrings,
and each substring has an index. Two codes at distance r or less have a substring that differs in
r / (number of substrings) bits or less, so looking up near substrings finds every code within the
radius. What passes the full distance is ranked by the original vectors.

Vectors and queries meet in blocks of bounded size, each pair of blocks in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.llm.text import quoted
from parlake.session import work_dir

#: Vectors that the rotations and the radius are learned from.
SAMPLE_ROWS = 4000
ROTATIONS = 4
SUBSTRING_BITS = 16
#: The radius covers this share of the true neighbours of sampled vectors; more data only brings neighbours closer.
COVERED = 0.985
BLOCK_ROWS = 1024


class Codes:
    """Rotations learned from a sample, and the search radius."""

    def __init__(self, sample: np.ndarray, nearest: int, seed: int = 5):
        random = np.random.default_rng(seed)
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.centre = unit.mean(axis=0)
        dims = unit.shape[1]
        self.rotations = []
        for _ in range(ROTATIONS):
            turn = np.linalg.qr(random.normal(size=(dims, dims)))[0]
            for _ in range(20):
                turned = (unit - self.centre) @ turn
                u, _, v = np.linalg.svd((unit - self.centre).T @ np.where(turned > 0, 1.0, -1.0))
                turn = u @ v
            self.rotations.append(turn)
        asked = unit[:400]
        likeness = asked @ unit.T
        likeness[np.arange(len(asked)), np.arange(len(asked))] = -2
        near = np.argsort(-likeness, axis=1)[:, :min(nearest, len(unit) - 1)]
        code = self.of(sample)
        apart = np.bitwise_count(code[:len(asked), None, :] ^ code[near]).sum(axis=2)
        self.radius = int(np.quantile(apart, COVERED)) + 1 if apart.size else code.shape[1] * SUBSTRING_BITS

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        centred = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - self.centre
        bits = np.concatenate([centred @ turn > 0 for turn in self.rotations], axis=1)
        spare = -bits.shape[1] % SUBSTRING_BITS
        return np.packbits(np.pad(bits, ((0, 0), (0, spare))), axis=1).view(np.uint16)


def within_radius(asked: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, code) of all pairs at most ``radius`` bits apart."""
    substrings = codes.shape[1]
    candidate = np.zeros((len(asked), len(codes)), bool)
    for s in range(substrings):
        values, member = np.unique(codes[:, s], return_inverse=True)
        candidate |= (np.bitwise_count(asked[:, s, None] ^ values) <= radius // substrings)[:, member]
    query, row = np.nonzero(candidate)
    apart = np.zeros(len(query), np.int64)
    for s in range(substrings):
        apart += np.bitwise_count(asked[query, s] ^ codes[row, s])
    close = apart <= radius
    return query[close], row[close]


def usable(vector: Column) -> Column:
    """Whether a vector is there, finite throughout and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, id_column: str, vector_column: str, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of each query, nearest first: query_id, rank, ``id_column``, score (cosine).

    ``is_query`` is a test on the column ``id``. Every usable vector is searched but those with the query's
    own id, among vectors of its length; null, zero and non-finite vectors and null ids take no part. Equal scores
    go to the smaller id; of rows that share an id, the one with the least vector counts. Queries that find fewer than ``k`` within the
    radius are searched again without one.
    """
    spark, home = vectors.sparkSession, work_dir(vectors.sparkSession, "neighbours")
    rows = (vectors.select(quoted(id_column).alias("id"), quoted(vector_column).cast("array<double>").alias("vector"))
            .where(usable(F.col("vector")) & F.col("id").isNotNull()))
    schema = T.StructType([T.StructField("query_id", rows.schema["id"].dataType), T.StructField("id", rows.schema["id"].dataType),
                           T.StructField("score", T.DoubleType())])
    rows = rows.withColumn("length", F.size("vector"))
    found = rows.groupBy("length").agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries")).where("queries > 0").collect()
    sizes, asked_sizes = {r["length"]: r["n"] for r in found}, {r["length"]: r["queries"] for r in found}
    if not sizes:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), F.col("id").alias(id_column), "score")

    def by_length(values):
        """The value for a row's length, null if there is none."""
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("length")]

    rows = rows.where(by_length(sizes).isNotNull())
    sample = {}
    taken = rows.where(F.rand(3) < by_length({length: SAMPLE_ROWS / n for length, n in sizes.items()})).select("length", "vector").toArrow()
    for length, vector in zip(taken["length"].to_pylist(), taken["vector"].to_pylist(), strict=True):
        sample.setdefault(length, []).append(vector)
    codes = spark.sparkContext.broadcast({length: Codes(np.array(some), k) for length, some in sample.items()})

    def count(values):
        """Number of blocks for a row's length."""
        return by_length({length: math.ceil(n / BLOCK_ROWS) for length, n in values.items()}).cast("long")

    def blocks(column, values):
        return F.pmod(F.xxhash64(column), count(values))

    def every(values):
        return F.explode(F.sequence(F.lit(0).cast("long"), count(values) - 1))

    def search(queries, asked, whole):
        """``asked``: number of queries by length; ``whole``: without a radius."""
        def matrix(table):
            return np.array(table["vector"].combine_chunks().flatten()).reshape(table.num_rows, -1)

        def run(left, right):
            if not left.num_rows or not right.num_rows:
                return schema_table([], [], [])
            ask, have = matrix(left), matrix(right)
            ask_id, have_id = left["id"].to_numpy(), right["id"].to_numpy()
            model = codes.value[ask.shape[1]]
            radius = ROTATIONS * ask.shape[1] + SUBSTRING_BITS if whole else model.radius
            query, row = within_radius(model.of(ask), model.of(have), radius)
            other = ask_id[query] != have_id[row]
            query, row = query[other], row[other]
            lengths = np.linalg.norm(ask, axis=1), np.linalg.norm(have, axis=1)
            score = np.empty(len(query))
            for a in range(0, len(query), 1 << 16):
                q, x = query[a:a + (1 << 16)], row[a:a + (1 << 16)]
                score[a:a + (1 << 16)] = (ask[q] * have[x]).sum(axis=1) / (lengths[0][q] * lengths[1][x])
            order = np.lexsort([have_id[row], -score, query])
            query, row, score = query[order], row[order], score[order]
            begins = np.flatnonzero(np.concatenate([[True], query[1:] != query[:-1]])) if len(query) else np.zeros(0, int)
            place = np.arange(len(query)) - np.repeat(begins, np.diff(np.append(begins, len(query))))
            best = place < k
            return schema_table(ask_id[query[best]], have_id[row[best]], score[best])

        def schema_table(query, row, score):
            return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(row, pa.int64()),
                             "score": pa.array(score, pa.float64())})

        left = queries.select("*", blocks("id", asked).alias("asked"), every(sizes).alias("block"))
        right = rows.where(by_length(asked).isNotNull()).select("*", every(asked).alias("asked"), blocks("id", sizes).alias("block"))
        pair = ["length", "asked", "block"]
        found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(run, schema)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    rows = rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    queries = rows.where(is_query)
    search(queries, asked_sizes, False).write.parquet(f"{home}/near")
    near = spark.read.parquet(f"{home}/near")
    served = near.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    queries.join(served, "id", "left_anti").write.parquet(f"{home}/again")
    again = spark.read.parquet(f"{home}/again")
    left_over = {r["length"]: r["count"] for r in again.groupBy("length").count().collect()}
    if left_over:
        search(again, left_over, True).write.parquet(f"{home}/far")
        near = near.join(again.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(
            spark.read.parquet(f"{home}/far"))
    return near.select("query_id", "rank", F.col("id").alias(id_column), "score")
