"""Which tokens of two tokenizers stand for the same part of a text, and how usual each such pair is.

Neither tokenizer joins a space with what stands before it, unless that is white space too. So texts are cut
into parts there, mostly of one word. The tokens of a part and how they align depend on nothing but
the part, so that each worker works them out once per part and remembers them.
"""

from __future__ import annotations

import re
from array import array
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from parlake.llm.text import annotate, decoded, least_class, quoted, size_class
from parlake.llm.tokens import PRE_TOKENS, merge_ranks
from parlake.session import work_dir

#: Parts of texts that a worker remembers before it starts again; it also does so after 16 times as many links.
REMEMBERED = 1 << 19
#: Longer parts are aligned each time.
LONGEST_REMEMBERED = 64
PARTS = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: Pairs, the most frequent ones, whose counts go to all workers (about 50 MB); the others are joined.
FREQUENT_PAIRS = 1 << 19

TOTALS = ("n_a", "n_b", "n_groups", "n_links")
RESULTS = T.StructType([*[T.StructField(name, T.LongType()) for name in TOTALS], T.StructField("groups_sha256", T.StringType()),
                        T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))])


class Aligner(dict):
    """Part of a text -> number of its alignment between a byte-level BPE tokenizer (a) and a piece tokenizer with
    byte fallback (b), worked out when first asked for; None if the tokens of b don't spell the part."""

    def __init__(self, byte_bpe_path: str, pieces_path: str):
        super().__init__()
        ranks = merge_ranks(Tokenizer.from_file(byte_bpe_path))
        self.a = tiktoken.Encoding("a", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.length_a = {i: len(token) for token, i in ranks.items()}
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(self.b.id_to_piece(list(range(self.b.vocab_size()))))]
        self.forget()

    def forget(self) -> None:
        self.clear()
        #: By number: groups as text; tokens of a, of b, and groups; where links start.
        self.groups, self.totals, self.starts, self.links = [], array("q"), array("q", [0]), array("q")

    def __missing__(self, part: str) -> int | None:
        number = self.learn(part)
        if len(part) <= LONGEST_REMEMBERED:
            self[part] = number
        return number

    def learn(self, part: str) -> int | None:
        """Tokenise a part, which begins with a space, by both and cut it wherever both have an end."""
        # The second tokenizer puts the first space there itself.
        a, b = self.a.encode_ordinary(part), self.b.encode(part[1:])
        parts_b = [self.bytes_b[i] for i in b]
        if b"".join(parts_b) != part.encode():
            return None
        ends_a, ends_b = list(accumulate([self.length_a[i] for i in a])), list(accumulate(map(len, parts_b)))
        groups, links, i, j, first_a, first_b = [], [], 0, 0, 0, 0
        while i < len(a):
            # Links are ids of a and b in one number.
            links.append((a[i] << 32) + b[j])
            ahead = ends_a[i] - ends_b[j]
            if ahead <= 0:
                i += 1
            if ahead >= 0:
                j += 1
            if not ahead:
                single = i - first_a == 1 == j - first_b
                groups.append(f"{a[first_a]}|{b[first_b]}" if single else f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
                first_a, first_b = i, j
        self.links.extend(links)
        self.starts.append(len(self.links))
        self.totals.extend((len(a), len(b), len(groups)))
        self.groups.append(";".join(groups))
        return len(self.groups) - 1

    def align(self, text: bytes) -> tuple:
        """One value for each of ``RESULTS``."""
        if max(len(self), len(self.groups), len(self.links) // 16) > REMEMBERED:
            self.forget()
        spelt = decoded(b" " + text)
        # The tokens of a always spell what they are made from, which only differs from invalid UTF-8.
        valid = text and spelt.encode() == b" " + text
        found = list(map(self.__getitem__, PARTS.split(spelt))) if valid else [None]
        if None in found:
            return 0, 0, 0, 0, "", [], []
        digest = sha256(";".join(map(self.groups.__getitem__, found)).encode()).hexdigest()
        numbers, times = np.unique(found, return_counts=True)
        starts = np.frombuffer(self.starts, np.int64)
        n_links = starts[numbers + 1] - starts[numbers]
        places = np.repeat(starts[numbers] - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())
        pairs, of = np.unique(np.frombuffer(self.links, np.int64)[places], return_inverse=True)
        n_pairs = np.bincount(of, np.repeat(times, n_links)).astype(np.int64)
        return *(times @ np.frombuffer(self.totals, np.int64).reshape(-1, 3)[numbers]), n_pairs.sum(), digest, pairs, n_pairs


@cache
def aligner(byte_bpe_path: str, pieces_path: str) -> Aligner:
    """One for all tasks of a worker process, which keeps what it remembers."""
    return Aligner(byte_bpe_path, pieces_path)


def align_tokens(rows: DataFrame, id_column: str, text_column: str, byte_bpe_path: str, pieces_path: str,
                 frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align the tokens of every whole text and compare each link with how usual it is in all of ``rows``.

    Both files must be readable on every worker; a text is tokenised with a space before it, special
    strings in it are plain text. One row comes back per row: ``id``, the numbers of tokens ``n_a`` and
    ``n_b``, of groups (the shortest runs of both that stand for the same bytes) and of links (tokens that
    share a byte), ``groups_sha256``, ``n_best`` (links that are the most usual one of their token of a)
    and ``count_sum`` (the sum, over links, of the texts that have this pair). Null and empty texts, and those
    that either tokenizer can't spell, such as invalid UTF-8, have no tokens: 0 and an empty digest.
    Repeated rows count each. An empty table gives no rows.
    """
    spark, home = rows.sparkSession, work_dir(rows.sparkSession, "alignment")

    def start():
        align = aligner(byte_bpe_path, pieces_path).align

        def compute(texts):
            columns = zip(*map(align, texts))
            return [pa.array(values, kind) for values, kind in zip(columns, (*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 2))]
        return compute

    source = rows.select(quoted(id_column).alias("id"), quoted(text_column).alias("text"), F.monotonically_increasing_id().alias("row"))
    annotate(source, "text", ["id", "row"], RESULTS, start).select("kept.*", *RESULTS.names).write.parquet(f"{home}/aligned")
    aligned = spark.read.parquet(f"{home}/aligned")

    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counted.withColumn("a", F.shiftright("pair", 32)).write.parquet(f"{home}/counts")
    counts = spark.read.parquet(f"{home}/counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    (counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"), size_class().alias("class"))
     .write.parquet(f"{home}/judged"))
    judged = spark.read.parquet(f"{home}/judged")
    spread = {r["class"]: r["count"] for r in judged.groupBy("class").count().collect()}
    frequent = F.col("class") >= least_class(spread, frequent_pairs)

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*").withColumnRenamed("pairs", "pair")
    shared = F.broadcast(judged.where(frequent).drop("class"))
    rare = judged.where(~frequent).drop("class")
    known = links.join(shared, "pair")
    if not rare.isEmpty():
        known = known.unionByName(links.join(shared, "pair", "left_anti").join(rare, "pair").select(*known.columns))
    sums = known.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.select("row", "id", *TOTALS, "groups_sha256").join(sums, "row", "left").select(
        "id", *TOTALS, *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")], "groups_sha256")
