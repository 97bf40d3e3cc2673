"""Prediction by partial matching: how many digits a byte model learnt from the corpus needs for a text.

The model is a trie of byte contexts. A byte is predicted from the longest context (up to ``ORDER``
bytes) that occurred in training. If the byte never followed that context, the model pays for an escape,
leaves out the bytes that the longer context could have predicted, and tries the next shorter one.
Escapes are estimated by discounting: of a context's N successors, every distinct one gives up
``DISCOUNT`` occurrences, so a context with many different successors escapes more often.

Counting runs as one pass over the texts and a shuffled sum. The model grows with the corpus and stays
in Spark as a whole. What a byte costs depends on it and its ``ORDER`` predecessors only, so every task
holds the costs of the most frequent such strings, and all others are looked up with a join. Their costs
come from parts of the trie: contexts that end in the same ``SHARED`` bytes have all that their
predictions need in one part, but for strings so short that every part can have them.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.llm.text import least_class, quoted, size_class, slices
from parlake.session import work_dir

ORDER = 5
DISCOUNT = 0.5
#: Never part of UTF-8: stands before and after every text.
END = 0xFF
#: Contexts that end in the same bytes, this many, are in the same part of the trie.
SHARED = 3
#: Byte strings in a part of the trie, on average.
PART_STRINGS = 1 << 18
#: Byte strings with costs that each worker holds, at most half of the slots; others are looked up with a join.
FREQUENT_STRINGS = 1 << 21
#: Words with counts that each worker holds; rarer ones are looked up with a join.
FREQUENT_WORDS = 1 << 18
#: Bytes that are coded at a time; longer texts are coded window by window.
WINDOW = 1 << 20
#: Distinct words or byte strings that a counting task gathers before it passes them on.
HELD_COUNTS = 1 << 18


# ------------------------------------------------------------------ byte streams
def lay_out(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts in one byte array with ``order`` end marks around each: bytes, first positions, is-coded mask."""
    mark = bytes([END]) * order
    stream = np.frombuffer(mark + mark.join(texts) + mark, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = order + np.concatenate([[0], np.cumsum(lengths + order)[:-1]]).astype(np.int64)
    coded = np.ones(len(stream), bool)
    coded[:order] = False
    coded[((starts + lengths)[:, None] + np.arange(1, order)).ravel()] = False  # the first mark after a text is its end
    return stream, starts, coded


def grams(texts: list[bytes], order: int = ORDER, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Every coded byte with its ``order`` predecessors, packed into one integer, with counts."""
    stream, _, coded = lay_out(texts, order)
    parts = []
    for a in range(order, len(stream), window):
        b = min(a + window, len(stream))
        packed = np.zeros(b - a, np.int64)
        for k in range(order, -1, -1):
            packed = (packed << 8) | stream[a - k:b - k]
        parts.append(np.unique(packed[coded[a:b]], return_counts=True))
    return merged(parts) if len(parts) > 1 else parts[0]


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def by_size(texts: list[bytes], most: int = WINDOW):
    """Consecutive runs of texts of about ``most`` bytes; a longer text is a run of its own."""
    run, size = [], 0
    for x in texts:
        if run and size + len(x) > most:
            yield run
            run, size = [], 0
        run.append(x)
        size += len(x)
    if run:
        yield run


# ------------------------------------------------------------------ the trie
def packed(stream: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Every byte with its ``order`` predecessors in one integer, as if end marks stood before the stream."""
    padded = np.concatenate([np.full(order, END, np.uint8), stream])
    keys = np.zeros(len(stream), np.int64)
    for k in range(order + 1):
        keys <<= 8
        keys |= padded[k:k + len(stream)]
    return keys


def log(x: np.ndarray) -> np.ndarray:
    return np.where(x > 1e-9, np.log10(np.maximum(x, 1e-9)), 0.0)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.searchsorted(keys, wanted).clip(0, len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Contexts:
    """Contexts of one length with log10 values; strings are their successors, contexts included."""

    strings: np.ndarray       # sorted strings: a context and its successor
    log_weight: np.ndarray    # string -> discounted count
    keys: np.ndarray          # sorted contexts
    log_total: np.ndarray     # context -> count of its successors
    escape: np.ndarray        # context -> probability of an escape when tried first
    after_total: np.ndarray   # context -> total of the next shorter one without its own bytes
    after_escape: np.ndarray  # context -> probability of an escape from that shorter one


@dataclass
class Trie:
    """Contexts by length, and the log10 probability of a byte that no context knows."""

    levels: list[Contexts]
    floor: float

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each string after the bytes before it."""
        cost, at = np.zeros(len(keys)), np.arange(len(keys))
        # What the next shorter context weighs without the bytes of the last one, and an escape from it.
        spent, entered, total, escape = np.zeros(len(keys)), np.zeros(len(keys), bool), np.zeros(len(keys)), np.zeros(len(keys))
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            string, hit = find(level.strings, keys & ((1 << 8 * (k + 1)) - 1))
            context, known = find(level.keys, (keys >> 8) & ((1 << 8 * k) - 1))
            if len(level.keys):
                cost[at[hit]] = (spent + level.log_weight[string] - np.where(entered, total, level.log_total[context]))[hit]
                spent = spent + np.where(known, np.where(entered, escape, level.escape[context]), 0)
                total = np.where(known, level.after_total[context], total)
                escape = np.where(known, level.after_escape[context], escape)
            left = ~hit
            at, keys, spent, entered, total, escape = (x[left] for x in (at, keys, spent, entered | known, total, escape))
        cost[at] = spent + self.floor
        return cost


def build_trie(nodes: dict[int, tuple[np.ndarray, np.ndarray]],
               contexts: dict[int, tuple[np.ndarray, np.ndarray]], order: int = ORDER) -> Trie:
    """``nodes``: by length, sorted strings and counts; ``contexts``: by length, strings and their successors' total.

    Without its last or first byte, every string must be there as a context or shorter string.
    """
    levels, none = [], (np.zeros(0, np.int64), np.zeros(0, np.int64))
    weights = totals = owns = None
    for k in range(order + 1):
        (string, count), (key, total) = nodes.get(k + 1, none), contexts.get(k, none)
        weight, parent = count - DISCOUNT, np.searchsorted(key, string >> 8)
        own = np.bincount(parent, weights=weight, minlength=len(key))
        if k and len(key):
            shorter = levels[-1]
            same = np.searchsorted(shorter.strings, string & ((1 << 8 * k) - 1))
            above = np.searchsorted(shorter.keys, key & ((1 << 8 * (k - 1)) - 1))
            left = totals[above] - np.bincount(parent, weights=weights[same], minlength=len(key))
            after_total, after_escape = log(left), log(totals[above] - owns[above]) - log(left)
        else:
            after_total = after_escape = np.zeros(len(key))
        levels.append(Contexts(string, log(weight), key, log(total), log(total - own) - log(total), after_total, after_escape))
        weights, totals, owns = weight, total, own
    return Trie(levels, -math.log10(max(1, 256 - len(levels[0].strings))))


class FrequentStrings:
    """Costs of the most frequent strings, each in the slot that its hash gives; of two for one slot, the rarer is left out."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, costs: np.ndarray):
        self.bits = max(1, (2 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits)
        order = np.argsort(counts, kind="stable")
        slots = self._slots(keys[order])
        last = len(slots) - 1 - np.unique(slots[::-1], return_index=True)[1]
        self.keys[slots[last]], self.values[slots[last]] = keys[order][last], costs[order][last]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def costs(self, keys: np.ndarray) -> np.ndarray:
        """As those of the trie, NaN for strings that are not held."""
        slots = self._slots(keys)
        return np.where(self.keys[slots] == keys, self.values[slots], np.nan)


def byte_costs(model: Trie | FrequentStrings, stream: np.ndarray, order: int = ORDER) -> np.ndarray:
    """log10 probability of each byte of ``stream`` after the bytes before it."""
    return model.costs(packed(stream, order))


def text_costs(model: Trie | FrequentStrings, texts: list[bytes], order: int = ORDER, window: int = WINDOW,
               missing: list[tuple[np.ndarray, np.ndarray]] | None = None) -> np.ndarray:
    """log10 probability of each whole text, its end included.

    Strings that the model doesn't hold add nothing; they go to ``missing``, with the positions of their texts.
    """
    out = np.zeros(len(texts))
    done = 0
    for run in by_size(texts, window):
        stream, starts, coded = lay_out(run, order)
        for a in range(order, len(stream), window):
            at = a + np.flatnonzero(coded[a:a + window])
            keys = packed(stream[a - order:a + window], order)[at - a + order]
            cost = model.costs(keys)
            text = done + np.searchsorted(starts, at, "right") - 1
            unknown = np.isnan(cost)
            if unknown.any():
                missing.append((text[unknown], keys[unknown]))
                cost[unknown] = 0
            out += np.bincount(text, weights=cost, minlength=len(texts))
        done += len(run)
    return out


# ------------------------------------------------------------------ learning from the corpus
@dataclass
class CorpusModel:
    """What the scoring tasks share: frequent byte strings, and frequent words with the log10 of their share."""

    strings: FrequentStrings
    words: dict[bytes, float]


def count_corpus(texts: DataFrame) -> DataFrame:
    """Counts ``n`` of every lower-case ``word`` (the empty word is a text's end) and every byte string ``gram``.

    Each task adds up its own texts and passes on at most ``HELD_COUNTS`` distinct keys at a time.
    """
    schema = T.StructType([T.StructField("word", T.BinaryType()), T.StructField("gram", T.LongType()),
                           T.StructField("n", T.LongType())])

    def word_rows(words):
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()), pa.nulls(len(words), pa.int64()),
                                           pa.array(words.values(), pa.int64())], names=schema.names)

    def gram_rows(found):
        return pa.RecordBatch.from_arrays([pa.nulls(len(found[0]), pa.binary()), pa.array(found[0]),
                                           pa.array(found[1].astype(np.int64))], names=schema.names)

    def run(batches):
        words, parts, held = Counter(), [], 0
        for batch in batches:
            for part in slices(batch):
                lower = [(x or b"").lower() for x in part.column(0).to_pylist()]
                for x in lower:
                    words.update(x.split())
                words[b""] += len(lower)
                for some in by_size(lower):
                    parts.append(grams(some))
                    held += len(parts[-1][0])
                    if held > 8 * HELD_COUNTS:
                        parts = [merged(parts)]
                        held = len(parts[0][0])
                        if held > 4 * HELD_COUNTS:
                            yield gram_rows(parts[0])
                            parts, held = [], 0
                if len(words) > HELD_COUNTS:
                    yield word_rows(words)
                    words = Counter()
        if words:
            yield word_rows(words)
        if parts:
            yield gram_rows(merged(parts))

    return texts.mapInArrow(run, schema).groupBy("word", "gram").agg(F.sum("n").alias("n"))


def learn(texts: DataFrame) -> tuple[CorpusModel, DataFrame, DataFrame, int, int]:
    """Learn from the texts in the one (binary) column of ``texts``.

    Returns the shared model, the table of words too rare for it with their counts, the counts of all
    byte strings, the number of tokens and the number of distinct tokens.
    """
    spark, home = texts.sparkSession, work_dir(texts.sparkSession, "byte-model")
    count_corpus(texts).write.parquet(f"{home}/counts")
    counts = spark.read.parquet(f"{home}/counts")
    words = counts.where(F.col("word").isNotNull()).select("word", "n", size_class().alias("size"))
    spread = words.groupBy("size").agg(F.count("*").alias("rows"), F.sum("n").alias("tokens")).collect()
    tokens, distinct = sum(r.tokens for r in spread), sum(r.rows for r in spread)
    least = least_class({r["size"]: r["rows"] for r in spread}, FREQUENT_WORDS)
    frequent = words.where(F.col("size") >= least).select("word", "n").toArrow()
    share = np.log10((frequent["n"].to_numpy() + 1) / (tokens + distinct + 1)) if len(frequent) else []

    strings = counts.where(F.col("gram").isNotNull()).select("gram", "n")
    spread = {r["size"]: r["count"] for r in strings.groupBy(size_class().alias("size")).count().collect()}
    total = F.sum("n").over(Window.partitionBy(F.shiftright("gram", 8)))
    held = (strings.withColumn("total", total).where(size_class() >= least_class(spread, FREQUENT_STRINGS))
            .select("gram", "n", (F.log10(F.col("n") - DISCOUNT) - F.log10("total")).alias("cost")).toArrow())
    model = CorpusModel(FrequentStrings(*(held[c].to_numpy() for c in ("gram", "n", "cost"))),
                        dict(zip(frequent["word"].to_pylist(), map(float, share), strict=True)))
    return model, words.where(F.col("size") < least).select("word", "n"), strings, tokens, distinct


def string_costs(asked: DataFrame, strings: DataFrame) -> DataFrame:
    """The ``cost`` of each distinct ``gram`` in ``asked`` under the whole model; ``strings``: all with their counts ``n``."""
    low = (1 << 8 * SHARED) - 1
    # Strings of up to SHARED bytes, of which there are few, go to every part.
    short = strings.groupBy(F.col("gram").bitwiseAND(F.lit(low)).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    shared = asked.sparkSession.sparkContext.broadcast((short["gram"].to_numpy(), short["n"].to_numpy()))
    parts = math.ceil((strings.count() + 1) / PART_STRINGS)
    part = F.pmod(F.xxhash64(F.shiftright("gram", 8).bitwiseAND(F.lit(low))), F.lit(parts)).alias("part")

    def run(left, right):
        wanted = left["gram"].to_numpy()
        if not len(wanted):
            return pa.table({"gram": pa.array([], pa.int64()), "cost": pa.array([], pa.float64())})
        nodes, contexts = {}, {}
        for k in range(1, ORDER + 2):
            key, n = shared.value if k <= SHARED else (right["gram"].to_numpy(), right["n"].to_numpy())
            if len(key):
                nodes[k] = merged([(key & ((1 << 8 * k) - 1), n)])
                contexts[k - 1] = merged([(nodes[k][0] >> 8, nodes[k][1])])
        return pa.table({"gram": wanted, "cost": build_trie(nodes, contexts).costs(wanted)})

    return (asked.select("gram").distinct().select("gram", part).groupBy("part")
            .cogroup(strings.select("gram", "n", part).groupBy("part")).applyInArrow(run, "gram long, cost double"))


def score_texts(rows: DataFrame, id_column: str, text_column: str, train: Column) -> DataFrame:
    """Score every whole text with the byte model and with word frequencies, both learnt where ``train`` holds.

    A-Z count as a-z; a null text is an empty one. One row comes back per row, in any order:
    ``id_column``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 of add-one-smoothed word frequencies) and ``score``
    (log10 probability of the text's bytes and end). Repeated rows are scored and returned each;
    a null id stays null. Without training rows, every byte is equally likely. An empty table gives none.
    """
    spark = rows.sparkSession
    text = F.coalesce(quoted(text_column).cast("string"), F.lit("")).cast("binary").alias("text")
    model, rare, strings, tokens, distinct = learn(rows.where(train).select(text))
    shared = spark.sparkContext.broadcast(model)
    source = rows.select(F.monotonically_increasing_id().alias("row"), quoted(id_column).alias("id"), text)
    id_type = source.schema["id"].dataType
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField("id", id_type), T.StructField("word", T.BinaryType()),
        T.StructField("gram", T.LongType()), T.StructField("n", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])

    def run(batches):
        known_words, known_strings = shared.value.words, shared.value.strings
        for batch in batches:
            for part in slices(batch, 500):
                row, texts = part.column(0).to_pylist(), [x.lower() for x in part.column(2).to_pylist()]
                missing = []
                scores = text_costs(known_strings, texts, missing=missing)
                n_tokens, n_known, base, from_row, words, n = [], [], [], [], [], []
                for r, x in zip(row, texts, strict=True):
                    found = x.split()
                    found.append(b"")
                    total, known = 0.0, 0
                    for word, k in Counter(found).items():
                        share = known_words.get(word)
                        if share is None:
                            from_row.append(r)
                            words.append(word)
                            n.append(k)
                        else:
                            total += k * share
                            known += k
                    n_tokens.append(len(found))
                    n_known.append(known)
                    base.append(total)
                # No word holds a space: these keys meet no word and spread evenly.
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([b" %d" % r for r in row], pa.binary()),
                     pa.nulls(len(row), pa.int64()), pa.nulls(len(row), pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()),
                     pa.array(base, pa.float64()), pa.array(scores)], names=schema.names)
                if words:
                    yield partly(part, row=pa.array(from_row, pa.int64()), word=pa.array(words, pa.binary()), n=pa.array(n, pa.int64()))
                numbers = part.column(0).to_numpy()
                for text, unknown in missing:
                    yield partly(part, row=pa.array(numbers[text]), gram=pa.array(unknown))

    def partly(part, **columns):
        """Rows with these columns only."""
        size, kinds = len(columns["row"]), {"id": part.column(1).type, "word": pa.binary(), "base_score": pa.float64(), "score": pa.float64()}
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(size, kinds.get(c, pa.int64()))) for c in schema.names],
                                          names=schema.names)

    home = work_dir(spark, "byte-scores")
    source.mapInArrow(run, schema).write.parquet(f"{home}/parts")
    parts = spark.read.schema(schema).parquet(f"{home}/parts")
    asked = parts.where(F.col("gram").isNotNull()).select("row", "gram")
    more = asked.join(string_costs(asked, strings), "gram").select("row", F.col("cost").alias("more"))
    seen = F.coalesce(F.col("seen"), F.lit(0))
    looked_up = (parts.where(F.col("gram").isNull()).drop("gram").join(rare.withColumnRenamed("n", "seen"), "word", "left")
                 .unionByName(more, allowMissingColumns=True))
    return (looked_up.groupBy("row").agg(
                F.max("id").alias(id_column), F.max("n_tokens").alias("n_tokens"),
                (F.max("n_known") + F.sum(F.when(seen > 0, F.col("n")).otherwise(0))).alias("n_known"),
                F.lit(tokens).cast("long").alias("train_tokens"),
                (F.max("base_score") + F.coalesce(F.sum(F.col("n") * F.log10((seen + 1) / F.lit(float(tokens + distinct + 1)))),
                                                  F.lit(0.0))).alias("base_score"),
                (F.max("score") + F.coalesce(F.sum("more"), F.lit(0.0))).alias("score"))
            .drop("row"))
