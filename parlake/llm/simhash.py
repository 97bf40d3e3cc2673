"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits are linked, however many there are.

Fingerprints are compared, not texts, and equal ones count once. Two steps find all links at up to
three bits without listing all pairs of a group:

1. Each fingerprint is filed under itself and its 64 neighbours at one bit. All that share an entry
   differ in two bits at most, and an entry has room for 65 of them, so it is one row with a bit mask.
2. The rest is found between the groups of step 1 by the pigeonring principle: with the bits in a ring
   of four segments, two fingerprints at distance d <= 3 have a segment from which on every chain of
   k segments differs in at most k * 3 / 4 bits: none in the first, one in the first two, two in the
   first three. Entries are made for the first two segments, with every bit that is set in the second one
   cleared in turn, as of two fingerprints that differ in a bit, one has it set; the longer chain is checked
   before the full distance.

Tables of fingerprints grow with the texts, so their joins are merge joins: none is broadcast through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.llm.text import annotate, quoted, whole_row
from parlake.operators.graph import connected_components
from parlake.session import work_dir

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
SEGMENTS, SEGMENT_BITS = 4, 16


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Bits set in more than half of the hashes of all word shingles, repeats included; 0 without a word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends - 1)[min(width, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        some = hashes[at:at + (1 << 14)]
        counts += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(rows: DataFrame, text_column: str, keep: list[str], width: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``bits``, the fingerprint as a signed 64-bit number; ``keep`` comes back in the struct ``kept``."""
    def start():
        return lambda texts: [pa.array(np.array([fingerprint(x, width) for x in texts], np.uint64).view(np.int64))]

    return annotate(rows, text_column, keep, T.StructType([T.StructField("bits", T.LongType())]), start)


def close_links(prints: DataFrame) -> DataFrame:
    """Links (src, dst) between fingerprints at two bits or less, enough of them to connect all such pairs."""
    entries = prints.select("bits", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("k")).select(
        F.when(F.col("k") < 0, F.col("bits")).otherwise(F.col("bits").bitwiseXOR(_bit(F.col("k")))).alias("entry"),
        F.when(F.col("k") < 0, F.lit(0)).otherwise(_bit(F.col("k"))).cast("long").alias("mask"), (F.col("k") < 0).alias("own"))
    shared = entries.groupBy("entry").agg(F.bit_or("mask").alias("mask"), F.max("own").alias("own")).where(
        F.bit_count("mask") + F.col("own").cast("int") > 1)
    changed = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda k: F.col("mask").bitwiseAND(_bit(k)) != 0)
    members = F.concat(F.when(F.col("own"), F.array("entry")).otherwise(F.array().cast("array<bigint>")),
                       F.transform(changed, lambda k: F.col("entry").bitwiseXOR(_bit(k))))
    return shared.select(F.explode(members).alias("src"), F.get(members, F.lit(0)).alias("dst")).where("src != dst")


def _bit(k: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), k)


def far_links(prints: DataFrame) -> DataFrame:
    """Pairs (src, dst) of groups that hold fingerprints at three bits or less; ``prints``: bits, label of its group."""
    def segment(bits, i):
        return F.shiftrightunsigned(bits, SEGMENT_BITS * (i % SEGMENTS)).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))

    def entry(i, cleared):
        second = segment(F.col("bits"), i + 1)
        changed = F.when(cleared < 0, second).when(second.bitwiseAND(_bit(cleared)) != 0, second.bitwiseXOR(_bit(cleared)))
        return F.struct(F.lit(i).alias("i"), F.shiftleft(segment(F.col("bits"), i), SEGMENT_BITS).bitwiseOR(changed).alias("entry"))

    index = prints.select("bits", "label", F.inline(F.array(*[entry(i, F.lit(-1)) for i in range(SEGMENTS)])))
    probes = prints.select("bits", "label", F.explode(F.sequence(F.lit(-1), F.lit(SEGMENT_BITS - 1))).alias("k")).select(
        F.col("bits").alias("other"), F.col("label").alias("other_label"),
        F.inline(F.array(*[entry(i, F.col("k")) for i in range(SEGMENTS)]))).where("entry IS NOT NULL")
    apart = F.col("bits").bitwiseXOR(F.col("other"))
    third = F.get(F.array(*[segment(apart, i + 1) + F.shiftleft(segment(apart, i + 2), SEGMENT_BITS) for i in range(SEGMENTS)]), F.col("i"))
    # Fingerprints with the same second segment find each other, others are found from one side only.
    once = (F.col("bits") < F.col("other")) | (third.bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)) != 0)
    pairs = index.join(probes.hint("merge"), ["i", "entry"]).where(
        once & (F.col("label") != F.col("other_label"))
        & (F.bit_count(third) <= 2) & (F.bit_count(apart) <= MOST_BITS))
    return pairs.select(F.col("label").alias("src"), F.col("other_label").alias("dst")).distinct()


def _grouped(rows: DataFrame, text_column: str, key: Column) -> tuple[DataFrame, DataFrame]:
    """Each row's ``id`` (its ``key``, made from the struct ``kept``) and ``bits``; and the groups of all fingerprints.

    The groups are rows of ``bits``, the least ``id`` with these bits, and the group's ``label``.
    """
    spark, home = rows.sparkSession, work_dir(rows.sparkSession, "near-copies")
    fingerprints(rows, text_column, [c for c in rows.columns if c != text_column]).select(key.alias("id"), "bits").write.parquet(f"{home}/bits")
    found = spark.read.parquet(f"{home}/bits")
    found.groupBy("bits").agg(F.min("id").alias("id")).write.parquet(f"{home}/prints")
    prints = spark.read.parquet(f"{home}/prints")
    near = connected_components(close_links(prints.select("bits")))
    (prints.join(near.withColumnRenamed("node", "bits").hint("merge"), "bits", "left")
     .select("bits", "id", F.coalesce("label", "bits").alias("label")).write.parquet(f"{home}/groups"))
    groups = spark.read.parquet(f"{home}/groups")
    wider = connected_components(far_links(groups.select("bits", "label"))).toDF("label", "wider")
    return found, groups.join(wider.hint("merge"), "label", "left").select("bits", "id", F.coalesce("wider", "label").alias("label"))


def near_copies(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each row's id, ``bits`` and ``component_id``: the least id that links of three bits or less lead to.

    Texts without words, null ones included, have fingerprint 0 and are linked like others. Rows that
    share an id count as they are; null ids get their group's least id, which is null if it has no other.
    """
    found, joined = _grouped(rows.select(quoted(id_column).alias("id"), quoted(text_column).alias("text")), "text", F.col("kept.id"))
    least = joined.groupBy("label").agg(F.min("id").alias("component_id"))
    of = joined.select("bits", "label").join(least.hint("merge"), "label").select("bits", "component_id")
    return found.join(of.hint("merge"), "bits").select(F.col("id").alias(id_column), "bits", "component_id")


def one_of_each(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows, unchanged, without near copies: of each group, one row with the least id stays.

    Rows are judged by their texts, also when they share an id or have none; a null id comes after all others.
    """
    spark, home = rows.sparkSession, work_dir(rows.sparkSession, "one-of-each")
    # Written, so that a row has the same number whenever it is read.
    rows.select(whole_row(rows).alias("whole"), F.monotonically_increasing_id().alias("row")).write.parquet(f"{home}/rows")
    numbered = spark.read.parquet(f"{home}/rows")
    whole, kept = F.col("whole"), F.col("kept")
    key = F.struct(kept["id"].isNull().alias("none"), kept["id"].alias("id"), kept["row"].alias("row"))
    _, groups = _grouped(numbered.select(whole[id_column].alias("id"), "row", whole[text_column].alias("text")), "text", key)
    stay = groups.groupBy("label").agg(F.min("id").alias("first")).select("first.row")
    return numbered.join(stay.hint("merge"), "row", "left_semi").select("whole.*")
