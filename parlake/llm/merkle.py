"""A Merkle manifest of a table: one hash for all rows, and for every row the proof that it belongs to it.

The rows of each source are the leaves of a tree, and the tops of these trees are the leaves of a last
one. The trees are built in blocks: a task takes a run of neighbouring nodes that fill whole subtrees and
returns their top, and the tops are the nodes of the next round. No task sees more than one block,
however large a source is.

Trees are never changed. A leaf whose content differs from the manifest starts a new version of the
tree, which owns copies of the leaf's ancestors and shares all other nodes with the manifest. Ancestors
inside the block are copied there. Above it, each block is sent what its versions share there, so that
versions go on to their own roots where their leaves are and never meet in one place.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlake.llm.text import quoted
from parlake.session import work_dir

#: Nodes that are hashed into one.
RUN = 3
#: A block is this many levels high and holds up to RUN ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 8
#: The tree whose leaves are the tops of the others. Names of sources get a prefix, so none is equal to it.
TOP = "top"

NODE = "tree string, position long, size long, digest string"
#: A node's ``path``: per level up to the root of all, the digests before and after it and its ancestors in their runs.
PATH = "tree string, position long, path array<string>, subroot string, root string"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256, in hex, of a row: ``-`` for each null, else the value's length in bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest_of(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


# ------------------------------------------------------------------ inside a block
def subtree(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """``nodes`` and the levels above them, up to the top of a block, or of the tree if that has just this block."""
    levels = [nodes]
    while len(levels[-1]) > 1 or (size > RUN ** height and len(levels) <= height):
        below = levels[-1]
        levels.append([digest_of(below[i:i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def shared_nodes(levels: list[list[str]], at: int) -> list[str]:
    """What a new version of node ``at`` shares beside its ancestors: per level, the run's digests before and after."""
    shared = []
    for level in levels[:-1]:
        first = at - at % RUN
        shared += ["".join(level[first:at]), "".join(level[at + 1:first + RUN])]
        at //= RUN
    return shared


def new_version(leaf: str, shared: Sequence[str]) -> list[str]:
    """The nodes that a version owns: its leaf, then a copy of each ancestor, the root last."""
    own = [leaf]
    for before, after in zip(shared[::2], shared[1::2]):
        own.append(digest_of((before, own[-1], after)))
    return own


# ------------------------------------------------------------------ blocks of all trees
def numbered(rows: DataFrame, tree: str, order: Sequence[str], folder: str) -> DataFrame:
    """``rows`` with their ``position`` in their tree, from 0, and the tree's ``size``; they are written in order."""
    (rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    written = rows.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("row", 33))
    parts = written.groupBy(tree, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    of_tree = Window.partitionBy(tree)
    earlier = F.sum("n").over(of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shift = F.coalesce(earlier, F.lit(0)) - F.col("first")
    starts = parts.select(tree, "part", shift.alias("shift"), F.sum("n").over(of_tree).alias("size"))
    return (written.join(starts, [tree, "part"]).withColumn("position", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift"))


def blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"position div {RUN ** height}"))


def in_order(nodes: pa.Table, height: int) -> tuple[pa.Table, list[list[str]]]:
    """The nodes of a block by position, and its levels."""
    nodes = nodes.sort_by("position")
    return nodes, subtree(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), height)


def climb(nodes: DataFrame, height: int, folder: str) -> list[DataFrame]:
    """``nodes``, then the tops of their blocks, the tops of those tops' blocks and so on, until each tree has one."""
    def top(group: pa.Table) -> pa.Table:
        group, levels = in_order(group, height)
        size, position = group["size"][0].as_py(), group["position"][0].as_py()
        return pa.table({"tree": group["tree"][:1], "position": [position // RUN ** height],
                         "size": [-(-size // RUN ** height)], "digest": levels[-1]})

    rounds = [nodes]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        at = f"{folder}-{len(rounds)}"
        blocks(rounds[-1].select("tree", "position", "size", "digest"), height).applyInArrow(top, NODE).write.parquet(at)
        rounds.append(nodes.sparkSession.read.schema(NODE).parquet(at))
    return rounds


def descend(rounds: list[DataFrame], paths: DataFrame, height: int) -> DataFrame:
    """The paths of the first of ``rounds``, from those of the last."""
    def of_block(group: pa.Table, above: pa.Table) -> pa.Table:
        group, levels = in_order(group, height)
        upper, subroot, root = (above[c][0].as_py() for c in ("path", "subroot", "root"))
        return pa.table({"tree": group["tree"], "position": group["position"],
                         "path": [shared_nodes(levels, at) + upper for at in range(group.num_rows)],
                         "subroot": [subroot] * group.num_rows, "root": [root] * group.num_rows})

    for nodes in rounds[-2::-1]:
        paths = (blocks(nodes.select("tree", "position", "size", "digest"), height)
                 .cogroup(paths.groupBy("tree", "position")).applyInArrow(of_block, PATH))
    return paths


def check_rows(rows: DataFrame, id_column: str, source_column: str, recorded: Column, found: Column,
               block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` from their ``recorded`` digests and check the digests ``found`` against it.

    One row comes back per row: ``id``, ``leaf`` (the digest recorded), ``subroot`` of its source and
    ``root`` of all, ``proof_sha256`` (the digest of all nodes that the row's versions share beside its
    path, from the leaf up), ``folded_root`` (the root of the version with the digest found) and
    ``verified`` (whether that is the manifest's root). Leaves stand in the order of ids, a null id first;
    rows that share an id, in that of their digests. Sources stand in byte order, null first. An empty
    table gives no rows.
    """
    home = work_dir(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), quoted(source_column).cast("string")), F.lit(""))
    leaves = numbered(rows.select(quoted(id_column).alias("id"), tree.alias("tree"), recorded.alias("digest"), found.alias("found")),
                      "tree", ["id", "digest", "found"], f"{home}/leaves")
    trees = climb(leaves, block_levels, f"{home}/nodes")
    subroots = numbered(trees[-1].select(F.lit(TOP).alias("tree"), F.col("tree").alias("of"), "digest"), "tree", ["of"], f"{home}/subroots")
    top = climb(subroots, block_levels, f"{home}/top")

    none = F.array().cast("array<string>")
    root = top[-1].select("tree", "position", none.alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    to_root = descend(top, root, block_levels).select("position", "path", "root")
    paths = subroots.join(to_root, "position").select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), "path",
                                                      F.col("digest").alias("subroot"), "root")
    if len(trees) > 1:
        paths = descend(trees[1:], paths, block_levels)

    def check(group: pa.Table, above: pa.Table) -> pa.Table:
        group, levels = in_order(group, block_levels)
        upper, subroot, root = (above[c][0].as_py() for c in ("path", "subroot", "root"))
        proofs, roots = [], []
        for at, digest in enumerate(group["found"].to_pylist()):
            shared = shared_nodes(levels, at) + upper
            proofs.append(digest_of(shared))
            roots.append(new_version(digest, shared)[-1])
        n = group.num_rows
        return pa.table({"id": group["id"], "leaf": group["digest"], "subroot": [subroot] * n, "root": [root] * n,
                         "proof_sha256": proofs, "folded_root": roots, "verified": [r == root for r in roots]})

    text = [T.StructField(name, T.StringType()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
    schema = T.StructType([leaves.schema["id"], *text, T.StructField("verified", T.BooleanType())])
    return blocks(leaves, block_levels).cogroup(paths.groupBy("tree", "position")).applyInArrow(check, schema)
