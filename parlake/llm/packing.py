"""Pack texts into training sequences of fixed length with as little waste as possible.

Only how many pieces there are of each length matters for a good packing, so the problem has the
same size for any corpus. A configuration is a set of lengths that fits into one sequence. The linear
program that covers all pieces with the fewest configurations is solved approximately with
multiplicative weights: a knapsack finds the configuration worth most at the present prices of the
lengths, then what it covers gets cheaper. The solution is rounded down, and best fit packs the rest,
equal sequences at a time. Pieces then find their places by length and rank.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.llm.text import quoted, slices
from parlake.llm.tokens import Chunks, packed_ids
from parlake.session import work_dir

SEQUENCE_LENGTH = 2048
END_ID = 0
#: Prices are updated so many times.
PRICINGS = 400
STEP = 0.5

Configuration = tuple[tuple[int, ...], int]  # lengths in one sequence, number of such sequences


def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> list[int]:
    """The lengths, repeats allowed, that are worth most among those that fit."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        k = fitting[room]
        worth = best[room - lengths[:k]] + prices[:k]
        at = int(worth.argmax())
        best[room], choice[room] = worth[at], at
    found, room = [], capacity
    while room >= lengths[0] and choice[room] >= 0:
        found.append(int(choice[room]))
        room -= int(lengths[choice[room]])
    return found


def fractional_cover(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Configurations (as positions in ``lengths``) with weights that cover about all ``counts``."""
    prices, weights, covered = lengths / capacity, {}, np.zeros(len(lengths))
    for _ in range(min(PRICINGS, 2 * len(lengths))):
        found = knapsack(lengths, prices, capacity)
        kinds, times = np.unique(found, return_counts=True)
        amount = float((counts[kinds] / times).min())
        key = tuple(sorted(found, reverse=True))
        weights[key] = weights.get(key, 0.0) + amount
        covered[kinds] += times * amount
        prices[kinds] *= np.exp(-STEP * times * amount / counts[kinds])
    scale = max(1.0, float((covered * lengths).sum() / (counts * lengths).sum()))
    return {k: w / scale for k, w in weights.items()}


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Configuration]:
    """Best fit for falling lengths, on groups of sequences that hold the same lengths."""
    open_: dict[int, list[list]] = {}
    free = np.zeros(capacity + 1, bool)
    for length, left in sorted(zip(lengths.tolist(), counts.tolist(), strict=True), reverse=True):
        while left:
            room = length + int(free[length:].argmax())
            if free[room]:
                held, n = open_[room].pop()
                if not open_[room]:
                    free[room] = False
            else:
                room, held = capacity, ()
                per = min(capacity // length, left)
                n = left // per
                open_.setdefault(capacity - per * length, []).append([(length,) * per, n])
                free[capacity - per * length] = True
                left -= per * n
                continue
            used = min(n, left)
            if n > used:
                open_.setdefault(room, []).append([held, n - used])
                free[room] = True
            open_.setdefault(room - length, []).append([(*held, length), used])
            free[room - length] = True
            left -= used
    return [(tuple(held), n) for groups in open_.values() for held, n in groups]


def plan(histogram: dict[int, int], capacity: int) -> list[Configuration]:
    """Configurations that hold exactly the pieces counted in ``histogram`` (length -> pieces)."""
    lengths = np.array(sorted(k for k, n in histogram.items() if n), np.int64)
    if not len(lengths):
        return []
    counts = np.array([histogram[int(k)] for k in lengths], np.int64)
    left, chosen = counts.copy(), []
    for held, weight in sorted(fractional_cover(lengths, counts, capacity).items(), key=lambda x: (-x[1], x[0])):
        kinds, times = np.unique(held, return_counts=True)
        n = min(int(weight), int((left[kinds] // times).min()))
        if n:
            left[kinds] -= n * times
            chosen.append((tuple(int(lengths[k]) for k in held), n))
    mixed = chosen + best_fit(lengths[left > 0], left[left > 0], capacity)
    plain = best_fit(lengths, counts, capacity)
    return min(mixed, plain, key=lambda x: sum(n for _, n in x))


def places(configurations: list[Configuration]) -> tuple[np.ndarray, ...]:
    """Where pieces of a length go by rank: length, first rank, first sequence, offset; sorted."""
    rows, ranks, sequence = [], {}, 0
    for held, n in configurations:
        offset = 0
        for length in held:
            first = ranks.get(length, 0)
            rows.append((length, first, sequence, offset))
            ranks[length] = first + n
            offset += length
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3]


def cut(rows: DataFrame, id_column: str, text_column: str, tokenizer_path: str, capacity: int) -> DataFrame:
    """Pieces of all texts: id, piece, start, length, ids_crc32, and the writing task's rank of it by length."""
    source = rows.select(quoted(id_column).alias("id"), F.coalesce(F.make_valid_utf8(quoted(text_column).cast("string")), F.lit("")).alias("text"))
    long = lambda name: T.StructField(name, T.LongType())
    schema = T.StructType([source.schema["id"], T.StructField("piece", T.IntegerType()), long("start"), long("length"),
                           long("ids_crc32"), long("task"), long("place")])
    end = packed_ids([END_ID])

    def run(batches):
        chunks, task, seen = Chunks(tokenizer_path, packed_ids, {}), TaskContext.get().partitionId(), {}
        for batch in batches:
            for part in slices(batch):
                at, out = [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    ids = b"".join(chunks.of(text)) + end
                    total = len(ids) // 4
                    start, piece = 0, 0
                    while start < total:
                        length = total % capacity or capacity if not piece else capacity
                        place = seen.get(length, 0)
                        seen[length] = place + 1
                        at.append(row)
                        out.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), task, place))
                        start += length
                        piece += 1
                columns = [pa.array(x, T_ARROW[i]) for i, x in enumerate(zip(*out, strict=True))]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at, pa.int64())), *columns], names=schema.names)

    return source.mapInArrow(run, schema)


T_ARROW = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]


def pack(rows: DataFrame, id_column: str, text_column: str, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece of every text its place: id, piece, start, length, ids_crc32, sequence_id, offset.

    A text's tokens and an end token (id 0) stay together unless there are more than ``capacity``;
    then all pieces but the first are full. A null text is an empty one: it has its end token only.
    Repeated rows are packed each, null ids like others. Sequences are filled from 0 without gaps.
    """
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "pieces")
    cut(rows, id_column, text_column, tokenizer_path, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    found = plan({k: n for k, n in histogram.items() if k < capacity}, capacity)
    length, first, sequence, offset = places(found)
    full_from = sum(n for _, n in found)
    ranked = pieces.join(begins, ["length", "task"]).select(
        quoted("id"), "piece", "start", "length", "ids_crc32", (F.col("begin") + F.col("place")).alias("rank"))
    schema = T.StructType([*ranked.schema.fields[:-1], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    keys = (length << 44) + first  # lengths and ranks in one sorted number

    def run(batches):
        for batch in batches:
            own, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            full = own == capacity
            at = np.searchsorted(keys, (own << 44) + rank, "right") - 1
            if len(keys):
                to = np.where(full, full_from + rank, sequence[at] + rank - first[at])
                place = np.where(full, 0, offset[at])
            else:
                to, place = full_from + rank, np.zeros(len(rank), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(to), pa.array(place)], names=schema.names)

    return ranked.mapInArrow(run, schema).withColumnRenamed("id", id_column)
