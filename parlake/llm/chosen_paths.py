"""Near copies by shared word shingles: a set similarity join over chosen paths.

Documents with one set of shingles count once. A set is known by a sketch of minwise tokens, one for
each of ``SKETCH`` hash functions. All sets start at the root of a tree; each node picks one of the
functions, at times two, and sends every set on to the child of its token there, so that two sets
stay together about as likely as they are similar. Nodes of one set are dropped, small ones are
compared exhaustively, large ones branch again. Several trees make up for pairs that one of them parts.

A large family of very close copies does not fall apart that way. When nearly all sets of a large node prove
similar to one of them, the node is cut into parts, each with all of the others: pairs of the former
are linked already, all other pairs still meet.

Sketches only propose. Nodes first give the most similar pairs that hold their sets together, which are
confirmed on full sets. Sets of a node that likely pairs hold together are a family. If one of its links does
not hold, every likely pair of the family that is still unconnected is checked on full sets. Most
families meet in several trees, but are checked once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.llm.text import annotate, quoted, uniform
from parlake.operators.graph import connected_components
from parlake.session import work_dir

SHINGLE_WORDS = 5
#: Shared shingles of two linked documents, in percent of all that either has.
PERCENT = 85
SKETCH = 128
#: Equal minwise tokens from which on a pair is checked: 3.5 standard deviations below what links have on average.
LIKELY = int(SKETCH * PERCENT / 100 - 3.5 * (SKETCH * PERCENT / 100 * (1 - PERCENT / 100)) ** 0.5)
#: Trees after which a pair at the limit that needs six levels is missed once in a thousand times.
TREES = 10
#: Sets that a node may hold to be compared exhaustively.
SMALL = 2048
#: Rows of one or two numbers that may be sent to all workers (16 MB).
BROADCAST_ROWS = 1 << 20

ODD = np.random.default_rng(7).integers(0, 1 << 63, SKETCH + 64, np.uint64) * np.uint64(2) + np.uint64(1)
LINKS = "a long, b long"
FAMILIES = f"family long, {LINKS}"


# ------------------------------------------------------------------ sets and sketches
def shingles(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``width`` words; of all words, if there are fewer. A-Z count as a-z."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    runs = len(words) - width + 1
    total = sum((hashes[k:k + runs] * ODD[SKETCH + k] for k in range(width)), np.zeros(runs, np.uint64))
    return np.unique(total ^ (total >> np.uint64(32)))


def sketch(found: np.ndarray) -> bytes:
    """Per hash function, 32 bits of the token that it puts first: one byte of each, then the other three of each.

    The first ``SKETCH`` bytes are enough to compare sets, as other tokens agree in them once in 256 times.
    """
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 1024):
        np.minimum(least, (found[at:at + 1024, None] * ODD[:SKETCH]).min(axis=0), out=least)
    of_token = least.astype(">u4").view(np.uint8).reshape(SKETCH, 4)
    return of_token[:, 0].tobytes() + of_token[:, 1:].tobytes()


def describe(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each row's ``id``, ``text_hash``, ``n_shingles``, and its set's ``digest`` and ``sketch`` (null without words)."""
    def start():
        def compute(texts):
            sets = [shingles(x) for x in texts]
            return [pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([sketch(s) if len(s) else None for s in sets], pa.binary())]
        return compute

    source = rows.select(quoted(id_column).alias("id"), quoted(text_column).alias("text"), F.xxhash64(quoted(text_column)).alias("text_hash"))
    results = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()), T.StructField("sketch", T.BinaryType())])
    return annotate(source, "text", ["id", "text_hash"], results, start).select("kept.*", "n_shingles", "digest", "sketch")


def bounded(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, sent to all workers if there are at most ``most`` of them."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def full_sets(wanted: DataFrame, sets: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The ``shingles`` of each ``set`` on a pair (a, b) of ``wanted``; ``texts``: text, text_hash."""
    (wanted.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets, "set")
     .select("set", "text_hash").write.parquet(f"{folder}/asked"))
    asked = wanted.sparkSession.read.parquet(f"{folder}/asked")
    one_each = texts.join(bounded(asked.select("text_hash")), "text_hash", "left_semi").groupBy("text_hash").agg(F.any_value("text").alias("text"))

    def start():
        return lambda found: [pa.array([shingles(x).view(np.int64) for x in found], pa.list_(pa.int64()))]

    hashes = T.StructType([T.StructField("shingles", T.ArrayType(T.LongType()))])
    (annotate(one_each, "text", ["text_hash"], hashes, start).select("kept.text_hash", "shingles")
     .join(asked, "text_hash").select("set", "shingles").write.parquet(f"{folder}/sets"))
    return wanted.sparkSession.read.parquet(f"{folder}/sets")


def confirm(pairs: DataFrame, full: DataFrame, folder: str) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``full`` sets share enough shingles."""
    both = (pairs.join(full.toDF("a", "of_a"), "a").join(full.toDF("b", "of_b"), "b")
            .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes")))
    both.where(100 * F.col("common") >= PERCENT * (F.col("sizes") - F.col("common"))).select("a", "b").write.parquet(folder)
    return pairs.sparkSession.read.schema(LINKS).parquet(folder)


# ------------------------------------------------------------------ trees
def brief(rows: DataFrame) -> DataFrame:
    """``rows`` with only that part of each ``sketch`` that sets are compared by."""
    return rows.withColumn("sketch", F.substr("sketch", F.lit(1), F.lit(SKETCH)))


def branch(rows: DataFrame) -> DataFrame:
    """The children (node) that the sets of each node go on to; ``rows`` and result: node, set, sketch."""
    def pick(k: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(k)), F.lit(SKETCH)).cast("int")

    second = F.when(uniform(F.col("node"), F.lit(2)) < 100 / PERCENT - 1, pick(1))
    picked = rows.select("node", "set", "sketch", F.explode(F.array_compact(F.array_distinct(F.array(pick(0), second)))).alias("pick"))
    token = F.substr("sketch", F.col("pick") + 1, F.lit(1)), F.substr("sketch", SKETCH + 3 * F.col("pick") + 1, F.lit(3))
    return picked.select(F.xxhash64("node", "pick", *token).alias("node"), "set", "sketch")


def same_tokens(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one == other).sum(axis=1)


def sketches(column: pa.Array) -> np.ndarray:
    """The bytes that sets are compared by, a row for each sketch, be it whole or brief."""
    return np.frombuffer(b"".join(x[:SKETCH] for x in column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def near_first(rows: DataFrame) -> DataFrame:
    """Of ``rows`` (node, set, sketch): node, set, the ``first`` one of the node, and whether the two look ``near`` enough.

    Which set is first depends on the node, so that a family spread over many nodes tries many of its sets.
    """
    def run(batches):
        for batch in batches:
            near = same_tokens(sketches(batch["sketch"]), sketches(batch["of_first"])) * 100 >= PERCENT * SKETCH
            yield pa.RecordBatch.from_arrays([batch["node"], batch["set"], batch["first"], pa.array(near)], names=["node", "set", "first", "near"])

    order = F.xxhash64("set", "node")
    first = rows.groupBy("node").agg(F.min_by("set", order).alias("first"), F.min_by("sketch", order).alias("of_first"))
    return rows.join(first, "node").mapInArrow(run, "node long, set long, first long, near boolean")


def cut(known: DataFrame, small: int) -> tuple[DataFrame, DataFrame]:
    """Parts (node, set) of the nodes where at most ``small`` sets are not ``near`` the first, and those nodes."""
    of_node = known.groupBy("node").agg(F.count_if("near").alias("n_near"), F.count_if(~F.col("near")).alias("others"))
    dense = of_node.where(F.col("others") <= small).select("node", F.ceil(F.col("n_near") / small).alias("parts"))
    part = F.when(F.col("near"), F.array(F.pmod(F.xxhash64("set"), "parts"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    parts = known.join(dense, "node").select("node", "set", F.explode(part).alias("part"))
    return parts.select(F.xxhash64("node", "part").alias("node"), "set"), dense.select("node")


def grow(sets: DataFrame, texts: DataFrame, home: str, small: int = SMALL, trees: int = TREES) -> tuple[DataFrame, DataFrame]:
    """Nodes (node, set) of at most about two times ``small`` sets, and links (a, b) found on the way."""
    spark = sets.sparkSession
    rows = sets.select(F.explode(F.sequence(F.lit(1).cast("long"), F.lit(trees).cast("long"))).alias("node"), "set", "sketch")
    done, links, level = [], [], 0
    while True:
        at = f"{home}/level-{level}"
        branch(rows).select("node", "set").write.parquet(f"{at}/children")
        children = spark.read.parquet(f"{at}/children")
        children.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").write.parquet(f"{at}/sizes")
        sizes = spark.read.parquet(f"{at}/sizes").select("node", "n")
        large = bounded(sizes.where(F.col("n") > small).select("node"))
        children.join(large, "node", "left_anti").join(sizes, "node").select("node", "set").write.parquet(f"{at}/small")
        done.append(f"{at}/small")
        if large.isEmpty():
            break
        # Branching again costs less than to send the sketches of all sets to those that go on.
        branch(rows).join(large, "node").write.parquet(f"{at}/large")
        rows = spark.read.parquet(f"{at}/large")

        near_first(brief(rows)).write.parquet(f"{at}/looks")
        looks = spark.read.parquet(f"{at}/looks")
        dense = cut(looks, small)[1]
        if not dense.isEmpty():
            pairs = looks.join(dense, "node", "left_semi").where("near AND set != first").select(F.col("first").alias("a"), F.col("set").alias("b")).distinct()
            near = confirm(pairs, full_sets(pairs, sets, texts, f"{at}/full"), f"{at}/links").select(
                F.col("a").alias("first"), F.col("b").alias("set"), F.lit(True).alias("linked"))
            parts, dense = cut(looks.join(near, ["first", "set"], "left").withColumn("near", F.coalesce("linked", F.lit(False))), small)
            parts.write.parquet(f"{at}/parts")
            dense.write.parquet(f"{at}/dense")
            links.append(f"{at}/links")
            done.append(f"{at}/parts")
            rows = rows.join(bounded(spark.read.parquet(f"{at}/dense")), "node", "left_anti")
        level += 1
    found = spark.read.schema(LINKS).parquet(*links) if links else spark.createDataFrame([], LINKS)
    return spark.read.schema("node long, set long").parquet(*done), found


# ------------------------------------------------------------------ pairs inside small nodes
def whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of rows sorted by ``node``, cut between nodes."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        node = table["node"].to_numpy()
        last = int(np.searchsorted(node, node[-1])) if len(node) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def likely_pairs(node: np.ndarray, group: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (i, j) of all pairs of a node whose sketches are alike and whose ``group`` differs, with their equal tokens."""
    found = [np.zeros((3, 0), np.int64)]
    step, at = 1, np.arange(len(node))
    while True:
        at = at[at + step < len(node)]
        at = at[node[at] == node[at + step]]
        if not len(at):
            return tuple(np.concatenate(found, axis=1))
        apart = at[group[at] != group[at + step]]
        for some in np.array_split(apart, len(apart) // 4096 + 1):
            equal = same_tokens(tokens[some], tokens[some + step])
            keep = equal >= LIKELY
            found.append(np.stack([some[keep], some[keep] + step, equal[keep]]))
        step += 1


def top(parent: dict[int, int], x: int) -> int:
    """What stands for all that ``x`` is connected with."""
    while (up := parent.get(x, x)) != x:
        parent[x] = x = parent.get(up, up)
    return x


def spanning(pairs: np.ndarray, parent: dict[int, int], holds: Callable[[int], bool] = lambda at: True) -> np.ndarray:
    """Of ``pairs``, in order, those that connect what is not connected in ``parent`` yet and that hold, by their place."""
    found = []
    for at, (a, b) in enumerate(pairs.tolist()):
        x, y = top(parent, a), top(parent, b)
        if x != y and holds(at):
            parent[x] = y
            found.append((a, b))
    return np.array(found, np.int64).reshape(-1, 2)


def by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node")


def likely(part: pa.Table, group: np.ndarray) -> np.ndarray:
    """The likely pairs of whole nodes, as places (i, j), the most similar ones first."""
    sets = part["set"].to_numpy()
    i, j, equal = likely_pairs(part["node"].to_numpy(), group, sketches(part["sketch"].combine_chunks()))
    order = np.lexsort((np.maximum(sets[i], sets[j]), np.minimum(sets[i], sets[j]), -equal))
    return np.stack([i, j], axis=1)[order]


def families(sets: np.ndarray, parent: dict[int, int]) -> np.ndarray:
    """For each of ``sets``, a number that depends on nothing but the sets whose places are connected with its own."""
    label = np.fromiter((top(parent, k) for k in range(len(sets))), np.int64, len(sets))
    mixed = sets.astype(np.uint64) * ODD[0]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * ODD[1]
    total = np.zeros(len(sets), np.uint64)
    np.add.at(total, label, mixed ^ (mixed >> np.uint64(32)))
    return total[label].view(np.int64)


def propose(nodes: DataFrame) -> DataFrame:
    """The most similar likely pairs (a, b) that connect the sets of each node (node, set, sketch) as all of them would.

    Pairs that hang together are of one ``family``, which is the same wherever the same sets meet.
    """
    def run(batches):
        for part in whole_nodes(batches):
            sets, parent = part["set"].to_numpy(), {}
            links = spanning(likely(part, sets), parent)
            pairs = np.sort(sets[links], axis=1)
            columns = families(sets, parent)[links[:, 0]], pairs[:, 0], pairs[:, 1]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["family", "a", "b"])

    return by_node(nodes.select("node", "set", "sketch")).mapInArrow(run, FAMILIES).distinct()


def unsettled(proposed: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets (node, set, group) of each family of ``proposed`` that ``groups`` (set, label) don't put into one group.

    Families of two are settled: their only pair was proposed, so it is known not to hold.
    """
    members = (proposed.select(F.col("family").alias("node"), F.explode(F.array("a", "b")).alias("set")).distinct()
               .join(groups, "set", "left").select("node", "set", F.coalesce("label", "set").alias("group")))
    apart = members.groupBy("node").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("n")).where("least != most AND n > 2")
    return members.join(apart.select("node"), "node")


def join_groups(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect different groups; ``nodes``: node, set, sketch, group, shingles.

    Every likely pair of a node is checked on its full sets, unless links found before connect its groups.
    """
    def run(batches):
        for part in whole_nodes(batches):
            full, group = part["shingles"].combine_chunks(), part["group"].to_numpy()
            starts, values = full.offsets.to_numpy(), full.values.to_numpy()
            places = likely(part, group)

            def linked(pair: tuple[int, int]) -> bool:
                one, other = (values[starts[k]:starts[k + 1]] for k in pair)
                if 100 * min(len(one), len(other)) < PERCENT * max(len(one), len(other)):
                    return False
                common = len(np.intersect1d(one, other, assume_unique=True))
                return 100 * common >= PERCENT * (len(one) + len(other) - common)

            found = spanning(group[places], {}, lambda at: linked(places[at].tolist()))
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return by_node(nodes.select("node", "set", "sketch", "group", "shingles")).mapInArrow(run, LINKS)


def near_copies(rows: DataFrame, id_column: str, text_column: str, small: int = SMALL, trees: int = TREES) -> DataFrame:
    """Each row's ``id``, ``n_shingles`` and ``component_id``: the least id that links lead to.

    Two texts are linked if they share at least 85 % of the distinct shingles of five words that either
    has. A text of fewer words has one shingle; one without words, null included, has none and is
    linked with nothing. Rows that share an id count as they are. A null id gets its group's least id,
    which is null if the group has no other. An empty table gives no rows.
    """
    spark, home = rows.sparkSession, work_dir(rows.sparkSession, "shingle-copies")
    describe(rows, id_column, text_column).write.parquet(f"{home}/found")
    found = spark.read.parquet(f"{home}/found")
    (found.where("n_shingles > 0").groupBy("digest")
     .agg(F.min("id").alias("least"), F.min("text_hash").alias("text_hash"), F.any_value("sketch").alias("sketch"))
     .withColumn("set", F.monotonically_increasing_id()).write.parquet(f"{home}/sets"))
    sets = spark.read.parquet(f"{home}/sets")
    texts = rows.select(quoted(text_column).alias("text"), F.xxhash64(quoted(text_column)).alias("text_hash"))

    nodes, links = grow(sets, texts, home, small, trees)
    sketches_of = brief(sets.select("set", "sketch"))
    propose(nodes.join(sketches_of, "set")).write.parquet(f"{home}/first")
    proposed = spark.read.schema(FAMILIES).parquet(f"{home}/first")
    first = proposed.select("a", "b").distinct()
    full = full_sets(first, sets, texts, f"{home}/full")
    groups = connected_components(links.unionByName(confirm(first, full, f"{home}/first-links")), "a", "b").toDF("set", "label")
    unsettled(proposed, groups).write.parquet(f"{home}/unsettled")
    # Every set that is on a likely pair at all has its full set by now.
    open_families = spark.read.schema("node long, set long, group long").parquet(f"{home}/unsettled")
    join_groups(open_families.join(sketches_of, "set").join(full, "set")).distinct().write.parquet(f"{home}/more-links")
    more = spark.read.schema(LINKS).parquet(f"{home}/more-links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionByName(more), "a", "b").toDF("set", "label")

    of_set = sets.select("digest", "set", "least").join(groups, "set", "left").withColumn("label", F.coalesce("label", "set"))
    least = of_set.groupBy("label").agg(F.min("least").alias("component_id"))
    of_digest = of_set.join(least, "label").select("digest", "component_id")
    worded = found.where("n_shingles > 0").join(of_digest, "digest").select("id", "n_shingles", "component_id")
    return worded.unionByName(found.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id")))
