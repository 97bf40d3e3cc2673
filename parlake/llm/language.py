"""Language identification: known words first, then ever shorter pieces of unknown words.

A word seen in training adds its log frequency in each language. An unseen word is cut into
character n-grams (with marks for its ends), longest first; the first length at which any are known
decides, and their mean counts for the word. The language with the largest sum wins.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.llm.text import annotate, decoded, least_class, quoted, size_class, slices
from parlake.session import work_dir

#: Features, the most frequent ones, that every worker holds; the others are joined.
FREQUENT_FEATURES = 1 << 19
#: Words that a task counts before it passes their counts on.
HELD_COUNTS = 1 << 18
#: Weight of the mean of all languages in the frequencies of each.
COMMON = 0.05
LONGEST = 5
UNKNOWN = "und"
#: Words that a worker remembers beside those of the model.
REMEMBERED = 1 << 18
#: A text is in a language if it has this share of the known words that the language's own texts usually have.
LEAST_KNOWN = 0.6
#: With such a lead of the first language, its share of the posterior is 1 in double precision.
CERTAIN = 50
LETTERS = re.compile(r"[^\W\d_]+")


def pieces(word: str, length: int) -> list[str]:
    """The n-grams of a word with ``<`` and ``>`` at its ends; no word is like one, as letters only make words."""
    marked = f"<{word}>"
    if length == 1:
        return [f"{c}=" for c in word]
    return [f"{marked[i:i + length]}=" for i in range(len(marked) - length + 1)]


@dataclass
class Model:
    """Languages, the frequent features' rows in the tables, and by language their log frequency and number of occurrences.

    ``totals`` has the occurrences of all features by language. The tables in ``folder`` have all words and
    all features; ``whole`` tells whether the frequent features are all there are.
    """

    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    folder: str
    whole: bool


def count_words(rows: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """How often each language has each ``word`` (``n``), in how many texts (``texts``), and the last of these (``row``).

    One more row per text, without a word, has its number of words.
    """
    labelled = rows.select(quoted(language_column).cast("string").alias("language"), quoted(text_column).cast("string").cast("binary").alias("text"),
                           F.monotonically_increasing_id().alias("row")).dropna()
    schema = "language string, word string, n long, texts long, row long"

    def batch_of(language, words, n, texts, row):
        return pa.RecordBatch.from_arrays([pa.array(language, pa.string()), pa.array(words, pa.string()), pa.array(n, pa.int64()),
                                           pa.array(texts, pa.int64()), pa.array(row, pa.int64())], names=["language", "word", "n", "texts", "row"])

    def run(batches):
        held: dict[str, tuple[Counter, Counter, dict]] = {}

        def counted():
            for language, (n, texts, last) in held.items():
                yield batch_of([language] * len(n), n.keys(), n.values(), map(texts.__getitem__, n), map(last.__getitem__, n))
            held.clear()

        for batch in batches:
            for part in slices(batch):
                languages, numbers, sizes = part.column(0).to_pylist(), part.column(2).to_pylist(), []
                for language, text, row in zip(languages, part.column(1).to_pylist(), numbers, strict=True):
                    words = LETTERS.findall(decoded(text).lower())
                    n, texts, last = held.setdefault(language, (Counter(), Counter(), {}))
                    n.update(words)
                    own = dict.fromkeys(words, row)
                    texts.update(own.keys())
                    last.update(own)
                    sizes.append(len(words))
                yield batch_of(languages, [None] * len(sizes), sizes, [1] * len(sizes), numbers)
                if sum(len(n) for n, _, _ in held.values()) > HELD_COUNTS:
                    yield from counted()
        yield from counted()

    text = F.when(F.col("word").isNull(), F.col("row")).alias("text")
    return labelled.mapInArrow(run, schema).groupBy("language", "word", text).agg(
        F.sum("n").alias("n"), F.sum("texts").alias("texts"), F.max("row").alias("row")).drop("text")


def count_features(words: DataFrame, languages: list[str]) -> DataFrame:
    """Each ``feature``, a word or a piece of words, with its occurrences in all languages (``n``) and in each (``n0``, ``n1``, ...)."""
    def run(batches):
        held: dict[str, Counter] = {}

        def counted():
            for language, features in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(features), pa.string()), pa.array(features.keys(), pa.string()),
                                                  pa.array(features.values(), pa.int64())], names=["language", "feature", "n"])
            held.clear()

        for batch in batches:
            for part in slices(batch):
                for language, word, n in zip(*(column.to_pylist() for column in part.columns), strict=True):
                    features = held.setdefault(language, Counter())
                    features[word] += n
                    for length in range(1, LONGEST + 1):
                        for piece in pieces(word, length):
                            features[piece] += n
                if sum(map(len, held.values())) > HELD_COUNTS:
                    yield from counted()
        yield from counted()

    found = words.select("language", "word", "n").mapInArrow(run, "language string, feature string, n long")
    of_each = [F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0)).alias(f"n{i}") for i, k in enumerate(languages)]
    return found.groupBy("feature").agg(F.sum("n").alias("n"), *of_each)


def fit(rows: DataFrame, text_column: str, language_column: str) -> Model:
    """Fit on all texts with a language. Rows with a null language or text teach nothing.

    There is one column per language in the model, so labels must be a set of languages, not free text.
    """
    spark, home = rows.sparkSession, work_dir(rows.sparkSession, "languages")
    count_words(rows, text_column, language_column).write.parquet(f"{home}/words")
    words = spark.read.parquet(f"{home}/words")
    languages = sorted(r["language"] for r in words.select("language").distinct().collect())
    if not languages:
        return Model([], {}, np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), home, True)
    count_features(words.where("word IS NOT NULL"), languages).write.parquet(f"{home}/features")
    features, columns = spark.read.parquet(f"{home}/features"), [f"n{i}" for i in range(len(languages))]
    spread = features.groupBy(size_class().alias("class")).agg(F.count("*").alias("rows"), *[F.sum(c).alias(c) for c in columns]).collect()
    totals = np.array([[r[c] for c in columns] for r in spread], float).reshape(-1, len(languages)).sum(axis=0)
    least = least_class({r["class"]: r["rows"] for r in spread}, FREQUENT_FEATURES)
    table = features.where(size_class() >= least).select("feature", *columns).toArrow()
    n = np.column_stack([table[c].to_numpy() for c in columns])
    share = n / np.maximum(totals, 1)
    # Part of each frequency is the mean of all languages, so that what a language lacks costs the same in all
    # of them, however little text it was learnt from.
    scores = np.log((1 - COMMON) * share + COMMON * share.mean(axis=1, keepdims=True))
    return Model(languages, {w: i for i, w in enumerate(table["feature"].to_pylist())}, scores, n, totals, home,
                 len(n) == sum(r["rows"] for r in spread))


def usual_shares(spark: SparkSession, model: Model) -> dict[str, float]:
    """By language, the median share of known words in the texts it was learnt from, each compared with all others."""
    if not model.languages:
        return {}
    words = spark.read.parquet(f"{model.folder}/words")
    # What no other text of the language has is unknown to the others.
    own = words.where("word IS NOT NULL AND texts = 1").groupBy("row").agg(F.sum("n").alias("own"))
    share = 1 - F.coalesce("own", F.lit(0)) / F.greatest("n", F.lit(1))
    found = words.where("word IS NULL").join(own, "row", "left").select("language", F.when(F.col("n") > 0, share).otherwise(0.0).alias("share"))
    return {r["language"]: r["usual"] for r in found.groupBy("language").agg(F.percentile_approx("share", 0.5).alias("usual")).collect()}


class Scores(dict):
    """Word -> row of ``table``; unseen words get a row from their longest known pieces.

    ``known`` tells for each row which languages have the word, and last whether it must be looked up in the whole model.
    """

    def __init__(self, model: Model):
        self.model, self.used = model, 0
        self.table, self.known = np.zeros((1024, len(model.languages))), np.zeros((1024, len(model.languages) + 1), bool)

    def __missing__(self, word: str) -> int:
        rows, scores = self.model.rows, self.model.scores
        if self.used == len(self.table):
            self.table, self.known = (np.concatenate([x, np.zeros_like(x)]) for x in (self.table, self.known))
        row, value, known = rows.get(word), 0.0, False
        if row is not None:
            value, known = scores[row], self.model.counts[row] > 0
        elif self.model.whole:
            for length in range(LONGEST, 0, -1):
                found = [rows[p] for p in pieces(word, length) if p in rows]
                if found:
                    value = scores[found].mean(axis=0)
                    break
        self.table[self.used] = value
        self.known[self.used, :-1] = known
        self.known[self.used, -1] = row is None and not self.model.whole
        self[word] = self.used
        self.used += 1
        return self.used - 1

    def forget(self):
        """Between texts: start again when too many words are held."""
        if self.used > REMEMBERED:
            self.clear()
            self.used = 0


def look_up(words: DataFrame, model: Model) -> DataFrame:
    """What the whole model says of each distinct ``word``: ``scores`` and, as 0 or 1, ``known`` by language.

    Words of which it knows no piece are left out, as they tell nothing.
    """
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = [(word, length, piece) for word in part.column(0).to_pylist()
                         for length in range(1, LONGEST + 2) for piece in (pieces(word, length) if length <= LONGEST else [word])]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], names=["word", "length", "feature"])

    features, of_each = words.sparkSession.read.parquet(f"{model.folder}/features"), range(len(model.languages))
    shares = [F.col(f"n{i}") / float(max(model.totals[i], 1)) for i in of_each]
    mean = sum(shares, F.lit(0.0)) / len(shares)
    scores = [F.avg(F.log((1 - COMMON) * share + COMMON * mean)) for share in shares]
    known = [F.max(((F.col("length") > LONGEST) & (F.col(f"n{i}") > 0)).cast("long")) for i in of_each]
    of_length = (words.distinct().mapInArrow(run, "word string, length long, feature string").join(features, "feature")
                 .groupBy("word", "length").agg(F.array(*scores).alias("scores"), F.array(*known).alias("known")))
    return of_length.groupBy("word").agg(F.max_by(F.struct("scores", "known"), "length").alias("best")).select("word", "best.*")


def identify(rows: DataFrame, text_column: str, model: Model, keep: list[str], least: dict[str, float] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of the posterior, 0 to 1) to each row.

    The columns in ``keep`` come back in the struct ``kept``. A null text, a text without a letter
    and any text when the model knows no language get ``und`` and 0; with ``least``, so do texts with a smaller
    share of known words than it has for their language. Equal sums go to the first language in
    alphabetical order. Nothing but the text is read.

    Words that are not among the frequent features are looked up with a join, but only for texts whose result they can change.
    """
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(model)
    limits = [(least or {}).get(k, 0.0) for k in model.languages]
    # No word tells two languages apart by more than this.
    most = float(np.log((1 - COMMON) * len(limits) / COMMON + 1))
    results = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("scores", T.ArrayType(T.DoubleType())),
                            T.StructField("known", T.ArrayType(T.LongType())), T.StructField("missing", T.ArrayType(T.StringType()))])

    def start():
        scores = Scores(shared.value)

        def judge(text):
            words = LETTERS.findall(decoded(text).lower())
            if not limits or not any(c.isalpha() for w in words for c in w):
                return 0, None, None, None
            scores.forget()
            at = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
            total, known = scores.table[at].sum(axis=0), scores.known[at].sum(axis=0)
            missing = int(known[-1])
            if missing:
                best, needed = int(total.argmax()), limits[int(total.argmax())] * len(words)
                lead = total[best] - np.delete(total, best).max(initial=-np.inf)
                if lead > CERTAIN + most * missing and not known[best] < needed <= known[best] + missing:
                    missing = 0
            return len(words), total, known[:-1], [words[i] for i in np.flatnonzero(scores.known[at, -1])] if missing else None

        def compute(texts):
            return [pa.array(values, kind) for values, kind in zip(
                zip(*map(judge, texts)), (pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64()), pa.list_(pa.string())), strict=True)]

        return compute

    source = rows.select(F.struct(*[quoted(c) for c in keep]).alias("kept"), quoted(text_column).alias("text"), F.monotonically_increasing_id().alias("row"))
    found = annotate(source, "text", ["kept", "row"], results, start).select("kept.*", *results.names)
    if not model.whole:
        home = work_dir(spark, "language-scores")
        found.write.parquet(f"{home}/found")
        found = spark.read.schema(found.schema).parquet(f"{home}/found")
        asked = found.where("missing IS NOT NULL").select("row", F.explode("missing").alias("word"))
        more = asked.join(look_up(asked.select("word"), model), "word").groupBy("row").agg(
            *[F.array(*[F.sum(F.get(c, F.lit(i))) for i in range(len(limits))]).alias(f"more_{c}") for c in ("scores", "known")])
        added = [F.when(F.col(f"more_{c}").isNull(), F.col(c)).otherwise(F.zip_with(c, f"more_{c}", lambda x, y: x + y)).alias(c)
                 for c in ("scores", "known")]
        open_ones = found.where("missing IS NOT NULL").join(more, "row", "left").select("kept", "n_words", *added)
        found = found.where("missing IS NULL").select("kept", "n_words", "scores", "known").unionByName(open_ones)

    top = F.array_max("scores")
    best = (F.array_position("scores", top) - 1).cast("int")
    certain = 1 / F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max("scores")))
    names, needed = (F.array(*map(F.lit, x)) if x else F.array().cast(kind) for x, kind in ((model.languages, "array<string>"), (limits, "array<double>")))
    fits = (F.col("n_words") > 0) & (F.get("known", best) >= F.get(needed, best) * F.col("n_words"))
    return found.select("kept", F.when(fits, F.get(names, best)).otherwise(UNKNOWN).alias("lang_pred"), F.when(fits, certain).otherwise(0.0).alias("score"))


def known_language(rows: DataFrame, text_column: str, language_column: str, certainty: float = 0.5) -> DataFrame:
    """The rows, unchanged, whose text is in a language that the labelled rows teach, with at least this certainty.

    Certainty only compares the languages with each other. So that texts in none of them are dropped too, a
    text must also have ``LEAST_KNOWN`` of the share of known words that is usual in its language.
    """
    model = fit(rows, text_column, language_column)
    least = {k: LEAST_KNOWN * x for k, x in usual_shares(rows.sparkSession, model).items()}
    found = identify(rows, text_column, model, rows.columns, least)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= certainty)).select("kept.*")
