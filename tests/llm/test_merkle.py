"""The manifest of small tables made up for these tests, against a plain-Python version of it."""

import hashlib

import pytest
from pyspark.sql import functions as F

from parlake.llm import merkle

SCHEMA = "doc_id long, source string, text string, tree string, digest string"


def h(x):
    return hashlib.sha256(x.encode()).hexdigest()


def leaf(*values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def folded(levels, at, digest):
    """The root of a tree whose leaf ``at`` has another digest, and the nodes beside its path."""
    beside = []
    for level in levels[:-1]:
        run = level[at - at % 3:at - at % 3 + 3]
        beside += run[:at % 3] + run[at % 3 + 1:]
        digest = h("".join(run[:at % 3] + [digest] + run[at % 3 + 1:]))
        at //= 3
    return digest, beside


def grown(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([h("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def slow_manifest(rows, tampered):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))) for s in sources}
    levels = {s: grown([leaf(*r) for r in trees[s]]) for s in sources}
    top = grown([levels[s][-1][0] for s in sources])
    found = []
    for i, s in enumerate(sources):
        for at, r in enumerate(trees[s]):
            subroot, beside = folded(levels[s], at, leaf(*tampered(r)))
            root, more = folded(top, i, subroot)
            found.append((r[0], leaf(*r), levels[s][-1][0], top[-1][0], h("".join(beside + more)), root, root == top[-1][0]))
    return found


def check(spark, rows, levels):
    docs = spark.createDataFrame([(*r, "t", "d") for r in rows], SCHEMA).repartition(5)
    fields = [F.col("doc_id"), F.col("source")]
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = merkle.check_rows(docs, "doc_id", "source", merkle.row_digest([*fields, F.col("text")]),
                            merkle.row_digest([*fields, changed]), levels)
    return sorted(map(tuple, got.collect()), key=str)


def tampered(row):
    doc_id, source, text = row
    return (doc_id, source, text.replace("\n", "") if text and doc_id is not None and doc_id % 2 == 0 else text)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_plain_python(spark, levels):
    rows = [(i * 7 % 101, f"s{i % 3}" if i % 5 else None, f"é{i}\n\n{i}" if i % 4 else "plain") for i in range(101)]
    rows += [(500, "", None), (None, "=odd", ""), (None, "=odd", "x\n"), (600, "lone", "one\n" * 5000), (601, "ß", "a\nb"), (602, "Z", " ")]
    rows += [(700, "twice", "same\n"), (700, "twice", "same\n"), (700, "twice", "other")]
    got = check(spark, rows, levels)
    assert got == sorted(slow_manifest(rows, tampered), key=str)
    assert {r[-1] for r in got} == {True, False}


def test_one_row_and_none(spark):
    assert check(spark, [(4, None, "a\nb")], 8) == slow_manifest([(4, None, "a\nb")], tampered)
    assert check(spark, [], 8) == []


def test_versions_share_all_but_their_ancestors():
    levels = merkle.subtree([str(i) for i in range(20)], 20, 8)
    shared = merkle.shared_nodes(levels, 13)
    own = merkle.new_version("13", shared)
    assert own == [levels[k][13 // 3 ** k] for k in range(len(levels))]
    changed = merkle.new_version("x", shared)
    assert len(changed) == len(levels) and not set(changed) & set(own)
