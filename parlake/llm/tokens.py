"""Token counts of whole texts by a public tokenizer, with two tables of known chunks.

A byte-level BPE tokenizer never joins what stands before white space with what follows it, so texts
are cut there and the tokens of each chunk are looked up. The first table holds the chunks most
frequent in a sample and goes to every worker; the second one is the worker's own and remembers what
it had to encode. No chunk is ever shuffled, and results don't depend on what the tables hold.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from parlake.llm.text import annotate, decoded, quoted, slices

SAMPLE_ROWS = 2000
FREQUENT_CHUNKS = 1 << 16
#: Chunks that a worker remembers; when it has missed four times as many, it starts again from the frequent ones.
REMEMBERED = 1 << 19
#: Longer chunks are encoded each time.
LONGEST_REMEMBERED = 64
WHITE = r" \t-\r\x85\xa0  -     　"
CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: A Latin word with one mark after it: two pre-tokens, whose tokens add up.
MARKED = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?|])")
#: How byte-level BPE tokenizers of this family split texts before they merge bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(tokenizer) -> dict[bytes, int]:
    """The vocabulary as bytes with ids, which are merged in that order.

    In the file, printable bytes stand for themselves, and U+0100 and on for the others.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    return {bytes(letters[c] for c in token): i for token, i in tokenizer.get_vocab().items() if token not in special}


class Chunks(dict):
    """Chunk -> value of its ids, encoded when first asked for. Values of two parts must add up to that of both."""

    def __init__(self, path: str, value: Callable[[list[int]], object], frequent: dict):
        self.tokenizer, self.value, self.frequent, self.missed = Tokenizer.from_file(path), value, frequent, 0
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The same merges as the tokenizer's own, in a fraction of its time for a short chunk.
        self.merge = tiktoken.Encoding("chunks", pat_str=PRE_TOKENS, mergeable_ranks=merge_ranks(self.tokenizer),
                                       special_tokens={}).encode_ordinary
        # Strings that the tokenizer cuts out before anything else; they may span chunks.
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        super().__init__(frequent)

    def __missing__(self, chunk: str):
        marked = chunk[-1] in ".,;:!?|" and MARKED.fullmatch(chunk)
        if marked:
            return self[marked[1]] + self[marked[2]]
        found = self.value(self.merge(chunk))
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) < REMEMBERED:
                self[chunk] = found
            else:
                self.missed += 1
                if self.missed > 4 * REMEMBERED:  # the texts have changed
                    self.missed = 0
                    self.clear()
                    self.update(self.frequent)
        return found

    def of(self, text: str):
        """Values of the text's chunks, in order."""
        if self.special and self.special.search(text):
            return [self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)]
        return map(self.__getitem__, CHUNK.findall(text))


def packed_ids(ids: list[int]) -> bytes:
    """Ids as unsigned 32-bit numbers, little-endian on all platforms that Spark runs on."""
    return array("I", ids).tobytes()


def frequent_chunks(rows: DataFrame, text_column: str) -> list[str]:
    """The most frequent chunks of about ``SAMPLE_ROWS`` texts, counted in one task."""
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    sample = rows.select(F.make_valid_utf8(quoted(text_column).cast("string")).alias("text")).dropna().sample(share, seed=11).repartition(1)

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for part in slices(batch, 100):
                for text in part.column(0).to_pylist():
                    found.update(x for x in CHUNK.findall(text) if len(x) <= LONGEST_REMEMBERED)
                if len(found) > 8 * FREQUENT_CHUNKS:
                    found = Counter(dict(found.most_common(4 * FREQUENT_CHUNKS)))
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([x for x, _ in found.most_common(FREQUENT_CHUNKS)], pa.string())})

    return sample.mapInArrow(count, "chunk string").toArrow()["chunk"].to_pylist()


def count_tokens(rows: DataFrame, text_column: str, tokenizer_path: str, keep: list[str]) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text; ``keep`` comes back in the struct ``kept``.

    Counts are those of the tokenizer itself without begin and end tokens, truncation or padding;
    the file must hold a byte-level BPE tokenizer and be readable on every worker. Null and empty
    texts have 0 of both.
    """
    texts = frequent_chunks(rows, text_column)
    lengths = Chunks(tokenizer_path, len, {})
    shared = rows.sparkSession.sparkContext.broadcast({x: lengths[x] for x in texts})
    results = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def start():
        chunks = Chunks(tokenizer_path, len, shared.value)
        return lambda texts: [pa.array(map(len, texts), pa.int64()),
                              pa.array([sum(chunks.of(decoded(x))) for x in texts], pa.int64())]

    return annotate(rows, text_column, keep, results, start)
