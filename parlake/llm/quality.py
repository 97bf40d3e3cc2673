"""Text quality rules as a cascade that stops at the first rule a text breaks.

The result does not depend on the order of the rules, but the work does. So each rule is timed on a
small sample, and the rules are put in order of texts rejected per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlake.llm.text import SEPARATORS, quoted, words_of
from parlake.session import work_dir

#: Rows that costs and rejections are estimated on.
SAMPLE_ROWS = 1000

Measures = Mapping[str, Column]


def bound_to(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in the text."""
    def hashed(i):
        return F.xxhash64(*[F.get(words, i + k) for k in range(width)])

    def covered(ordered):
        twin = lambda e, j: F.coalesce(F.get(ordered, j)["h"] == e["h"], F.lit(False))
        repeated = F.filter(ordered, lambda e, j: twin(e, j - 1) | twin(e, j + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda e: F.array(*[e["i"] + k for k in range(width)])))))

    def counted(hashes):
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bound_to(places, covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width), hashed)
    return F.when(F.size(words) < width, F.lit(0)).otherwise(bound_to(windows, counted)).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    return bound_to(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def lines_of(text: Column) -> Column:
    """The lines of a text that hold a word, without white space around them."""
    return F.filter(F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SEPARATORS))), lambda x: x != "")


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, as expressions over a text and its words; only those that a rule uses are computed."""
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_window_words(words),
        "n_lines": F.size(lines_of(text)).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_letter_words": F.size(F.filter(words, lambda w: w.rlike(r"\p{L}"))).cast("long"),
        "n_bullet_lines": F.size(F.filter(lines_of(text), lambda x: x.rlike(r"^[-*\u2022\u2023\u25CF]"))).cast("long"),
        "n_cut_lines": F.size(F.filter(lines_of(text), lambda x: x.endswith("...") | x.endswith("\u2026"))).cast("long"),
        "n_fillers": F.regexp_count(text, F.lit(r"(?i)lorem ipsum")).cast("long"),
    }


#: Measures that are reported for every text. Rules that need no others cost nothing there.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What a text must not be: name -> test that is true for a text that breaks the rule.
REPORTED_RULES: dict[str, Callable[[Measures], Column]] = {
    "too short": lambda m: m["n_words"] < 50,
    "repeats itself": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols instead of words": lambda m: 4 * m["n_symbols"] > m["n_words"],
    "words too short or too long": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
}
FURTHER_RULES: dict[str, Callable[[Measures], Column]] = {
    "shouts": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "repeats lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "words without letters": lambda m: 5 * m["n_letter_words"] < 4 * m["n_words"],
    "only bullet points": lambda m: 10 * m["n_bullet_lines"] > 9 * m["n_lines"],
    "lines cut off": lambda m: 10 * m["n_cut_lines"] > 3 * m["n_lines"],
    "placeholder text": lambda m: m["n_fillers"] > 0,
}
RULES = REPORTED_RULES | FURTHER_RULES


def with_measures(text: Column, test: Callable[[Measures], Column]) -> Column:
    """``test`` on the measures of a text, which is split into words once; only what the test needs is measured."""
    return bound_to(words_of(text), lambda words: test(measures(text, words)))


def order_rules(rows: DataFrame, text_column: str, rules: Mapping[str, Callable[[Measures], Column]]) -> list[str]:
    """Names of the rules, the one that rejects most texts per second first, estimated on ``SAMPLE_ROWS`` rows."""
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "quality-sample")
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    rows.select(F.coalesce(quoted(text_column), F.lit("")).alias("text")).sample(share, seed=7).write.parquet(path)
    sample = spark.read.parquet(path)
    worth = {}
    for name, rule in rules.items():
        test = sample.agg(F.count_if(with_measures(F.col("text"), rule)).alias("n"))
        taken = []
        for _ in range(2):  # the first run also compiles
            began = time.perf_counter()
            rejected = test.first()["n"]
            taken.append(time.perf_counter() - began)
        worth[name] = (-rejected / min(taken), min(taken))
    return sorted(worth, key=worth.get)


def passes(rules: list[Callable[[Measures], Column]], found: Measures) -> Column:
    """False at the first rule that is broken; later ones are then not evaluated."""
    chain = None
    for rule in rules:
        chain = F.when(rule(found), F.lit(False)) if chain is None else chain.when(rule(found), F.lit(False))
    return F.lit(True) if chain is None else chain.otherwise(F.lit(True))


def measure_quality(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every row's id, its ``REPORTED`` measures and ``kept``: whether its text breaks none of ``RULES``.

    Rules on the reported measures come first. The others look at the text again, in order of texts rejected per second, and
    only at texts that no rule has rejected yet. A null text is an empty one, which is too short. Repeated rows come
    back each; null ids stay null.
    """
    order = [*REPORTED_RULES, *order_rules(rows, text_column, FURTHER_RULES)]
    # Exploded, so that a filter on the result can't make the optimizer split the text anew for every word.
    texts = rows.select(quoted(id_column).alias(id_column), F.coalesce(quoted(text_column), F.lit("")).alias("text")) \
                .select("*", F.explode(F.array(words_of(F.col("text")))).alias("words"))
    found = measures(F.col("text"), F.col("words"))
    measured = texts.select("*", *[found[k].alias(k) for k in REPORTED])
    kept = passes([RULES[k] for k in order], found | {k: F.col(k) for k in REPORTED})
    return measured.select(id_column, *REPORTED, kept.alias("kept"))


def well_written(rows: DataFrame, text_column: str) -> DataFrame:
    """The rows, unchanged, whose text breaks none of ``RULES``; each is measured only as far as needed."""
    order = order_rules(rows, text_column, RULES)
    text = F.coalesce(quoted(text_column), F.lit(""))
    return rows.where(with_measures(text, lambda found: passes([RULES[k] for k in order], found)))
