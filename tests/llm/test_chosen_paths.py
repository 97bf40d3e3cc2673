"""Near copies by shared shingles on texts made up for these tests, against a comparison of all pairs."""

import random

import pytest

from parlake.llm import chosen_paths

SCHEMA = "doc_id long, text string, set long, node string"


def slow_set(text):
    words = (text or "").encode().lower().split()  # only A-Z are changed
    return {b" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def slow_groups(texts):
    sets, group = {i: slow_set(t) for i, t in texts}, {i: i for i, _ in texts}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def made_up_texts(family=40):
    rng = random.Random(5)
    texts = []
    for size in (2, 3, 5, family):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(60, 400))]
        texts += [" ".join(edited(rng, base, rng.randrange(5))) for _ in range(size)]
    common = [f"c{k}" for k in range(40)]
    texts += [" ".join([f"w{rng.randrange(3000)}" for _ in range(60)] + common) for _ in range(60)]
    texts += ["", None, " \n", "one two", "ONE  two", "one two three", "É é", "é é", "long word " * 9000, texts[0], texts[0].upper()]
    texts = list(enumerate(texts))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("small", [256, 12])
def test_groups_equal_all_pairs(spark, small):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "n") for i, t in texts], SCHEMA).repartition(3)
    got = {r.id: (r.n_shingles, r.component_id) for r in chosen_paths.near_copies(docs, "doc_id", "text", small, 16).collect()}
    assert got == slow_groups(texts)


def test_odd_ids_and_no_rows(spark):
    rows = [(None, "a b c", 1, "n"), (None, "d", 1, "n"), (None, None, 1, "n"), (3, "a b c", 1, "n"), (3, "other", 1, "n"), (2, "other", 1, "n")]
    got = chosen_paths.near_copies(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 1, 3), (None, 1, None), (None, 0, None), (3, 1, 3), (3, 1, 2), (2, 1, 2)], key=str)
    assert chosen_paths.near_copies(spark.createDataFrame([], SCHEMA), "doc_id", "text").count() == 0


def test_sets_that_meet_in_many_nodes_are_checked_once(spark):
    alike = chosen_paths.sketch(chosen_paths.shingles(b"a b c d e f g"))
    nodes = spark.createDataFrame([(node, k, alike) for node in range(5) for k in (1, 2, 3)], "node long, set long, sketch binary")
    proposed = chosen_paths.propose(nodes)
    assert proposed.count() == 2

    def left(*groups):
        rows = chosen_paths.unsettled(proposed, spark.createDataFrame(groups, "set long, label long")).collect()
        return sorted((r.set, r.group) for r in rows)

    assert left((1, 1), (2, 1)) == [(1, 1), (2, 1), (3, 3)]
    assert left((1, 1), (2, 1), (3, 1)) == []


def test_a_pair_that_does_not_hold_is_not_checked_again(spark):
    alike = chosen_paths.sketch(chosen_paths.shingles(b"a b c d e f g"))
    proposed = chosen_paths.propose(spark.createDataFrame([(1, 1, alike), (1, 2, alike)], "node long, set long, sketch binary"))
    assert proposed.count() == 1
    assert chosen_paths.unsettled(proposed, spark.createDataFrame([(1, 1), (2, 2)], "set long, label long")).count() == 0


def test_a_quarter_of_each_sketch_is_enough_to_compare_sets(spark):
    texts = [f"word{k}" for k in range(600)] + ["a b c d e f g"] * 2
    rows = [(1, k, chosen_paths.sketch(chosen_paths.shingles(t.encode()))) for k, t in enumerate(texts)]
    nodes = chosen_paths.brief(spark.createDataFrame(rows, "node long, set long, sketch binary"))
    assert {len(r.sketch) for r in nodes.collect()} == {chosen_paths.SKETCH}
    assert [(r.a, r.b) for r in chosen_paths.propose(nodes).collect()] == [(600, 601)]
