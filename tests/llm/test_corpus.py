"""Corpus operators on small rows made up for these tests, against plain-Python versions of what they compute."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from parlake.llm import compression, hosts, language, licenses, mixing, neighbours, packing, quality, simhash, tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")
SCHEMA = "doc_id long, text string, lang string, source string, size int, kept string, id string"


def made_up_texts():
    """Random sentences of two invented languages, copies, and odd texts."""
    rng = random.Random(4)
    north, south = ["the", "and", "wind", "storm", "ice", "frost"], ["el", "sol", "mar", "arena", "calor", "dia"]
    texts = [(" ".join(rng.choices(words, k=rng.randint(3, 90))), name) for words, name in ((north, "no"), (south, "su")) * 30]
    texts += [texts[0]] * 3 + [(texts[2][0] + " ice", "no")]
    texts += [("", None), (None, None), (" \n\t ", "no"), ("123 456", None), ("ÀB ça\u00a0va\x1f ok", "su"), ("long " * 9000, "no"),
              ("MIT License mit license", None), ("a <|endoftext|> b", "no"), ("x\n\ny\nx\ny\n \n", None)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, lang, f"s{i % 4}" if i % 9 else None, 7, "k", "i") for i, (t, lang) in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


# ------------------------------------------------------------------ byte model
def slow_cost(train, text, order):
    """log10 probability of ``text``, byte by byte from counts in dictionaries."""
    counts = {}
    for t in train:
        stream = b"\xff" + t + b"\xff"
        for at in range(1, len(stream)):
            for k in range(min(order, at) + 1):
                counts.setdefault(stream[at - k:at], Counter())[stream[at]] += 1
    total, stream = 0.0, b"\xff" + text + b"\xff"
    for at in range(1, len(stream)):
        excluded = set()
        for k in range(min(order, at), -1, -1):
            seen = counts.get(stream[at - k:at])
            if not seen:
                continue
            left = sum(seen.values()) - sum(seen[b] - compression.DISCOUNT for b in excluded)
            if stream[at] in seen:
                total += math.log10((seen[stream[at]] - compression.DISCOUNT) / left)
                break
            escape = sum(compression.DISCOUNT for _ in seen)
            total += math.log10(escape / left)
            excluded = set(seen)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_scores_equal_a_model_made_of_dictionaries(spark, docs):
    train = F.col("doc_id") % 5 != 0
    got = {r.doc_id: r for r in compression.score_texts(docs, "doc_id", "text", train).collect()}
    texts = {k: t.encode().lower() for k, t in texts_of(docs).items()}
    assert got.keys() == texts.keys()
    learnt = [t for k, t in texts.items() if k % 5]
    counts = Counter(w for t in learnt for w in [*t.split(), b""])
    total = sum(counts.values())
    for k, text in texts.items():
        tokens_ = [*text.split(), b""]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens_)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(tokens_), sum(w in counts for w in tokens_), total)
        assert got[k].base_score == pytest.approx(base)
    for k in [0, 5, 10, *range(64, 73)]:
        if len(texts[k]) < 2000:
            assert got[k].score == pytest.approx(slow_cost(learnt, texts[k], compression.ORDER)), texts[k]


def test_scores_do_not_depend_on_what_workers_hold(docs, monkeypatch):
    def scores():
        return {r.doc_id: r.score for r in compression.score_texts(docs, "doc_id", "text", F.col("doc_id") % 5 != 0).collect()}

    whole = scores()
    monkeypatch.setattr(compression, "FREQUENT_STRINGS", 40)
    monkeypatch.setattr(compression, "PART_STRINGS", 100)
    assert scores() == pytest.approx(whole)
    texts = {k: t.encode().lower() for k, t in texts_of(docs).items()}
    for k in (5, 10, 65, 70):
        assert whole[k] == pytest.approx(slow_cost([t for i, t in texts.items() if i % 5], texts[k], compression.ORDER))


def test_byte_probabilities_add_up_and_windows_do_not_matter():
    texts = [(t or "").encode() for t, _ in made_up_texts()]
    found = compression.merged([compression.grams(texts)])
    assert all(np.array_equal(a, b) for a, b in zip(found, compression.grams(texts, window=50), strict=True))
    nodes, contexts = {}, {}
    for k in range(1, compression.ORDER + 2):
        nodes[k] = compression.merged([(found[0] & ((1 << 8 * k) - 1), found[1])])
        contexts[k - 1] = compression.merged([(nodes[k][0] >> 8, nodes[k][1])])
    trie = compression.build_trie(nodes, contexts)
    for before in (b"\xff", b"the wi", b"zzzzz", b"ol mar"):
        shares = [10 ** compression.byte_costs(trie, np.frombuffer(before + bytes([b]), np.uint8))[-1] for b in range(256)]
        assert sum(shares) == pytest.approx(1)
    assert compression.text_costs(trie, texts, window=64) == pytest.approx(compression.text_costs(trie, texts))


# ------------------------------------------------------------------ languages
def test_languages_of_held_out_texts(docs):
    model = language.fit(docs.where("doc_id % 3 != 0"), "text", "lang")
    got = {r.doc_id: r for r in language.identify(docs, "text", model, ["doc_id"]).select("kept.doc_id", "lang_pred", "score").collect()}
    for k, (text, lang) in enumerate(made_up_texts()):
        if not any(c.isalpha() for c in text or ""):
            assert (got[k].lang_pred, got[k].score) == ("und", 0)
        elif k < 60:
            assert got[k].lang_pred == lang and 0.5 <= got[k].score <= 1
    kept = language.known_language(docs, "text", "lang")
    assert kept.columns == docs.columns and kept.where("doc_id < 64").count() == 64 and kept.where("doc_id = 67").count() == 0


@pytest.mark.parametrize("rare", ["ice talo", "talo on " * 30])
def test_a_rare_language_takes_no_other_texts(spark, rare):
    # One text of an invented third language, which shares a word with the first.
    rng = random.Random(8)
    north, south = [f"n{c}rd{d}" for c in "aeiou" for d in "klmnst"] + ["ice"], [f"s{c}l{d}" for c in "aeiou" for d in "pqrstv"]
    texts = [(i, " ".join(rng.choices((north, south)[i % 2], k=rng.randint(2, 80))), ("no", "su")[i % 2]) for i in range(400)]
    rows = spark.createDataFrame([*texts, (400, rare, "fi")], "doc_id long, text string, lang string")
    found = language.identify(rows, "text", language.fit(rows, "text", "lang"), ["doc_id"])
    assert {r.doc_id: r.lang_pred for r in found.select("kept.doc_id", "lang_pred").collect()} == {i: lang for i, _, lang in [*texts, (400, rare, "fi")]}


def test_texts_in_no_learnt_language_are_dropped(spark, docs):
    # Words of a third language that no label teaches, and random letters; both are made up for this test.
    rng = random.Random(8)
    other = [" ".join(rng.choices(["tuuli", "myrsky", "jää", "meri", "hiekka", "the"], k=40)) for _ in range(5)]
    other += [" ".join("".join(rng.choices("adeilnorst", k=6)) for _ in range(40)) for _ in range(5)]
    added = spark.createDataFrame([(100 + i, t, None, None, 7, "k", "i") for i, t in enumerate(other)], SCHEMA)
    kept = language.known_language(docs.where("doc_id < 64").union(added), "text", "lang")
    assert {r.doc_id for r in kept.collect()} == set(range(64))


def test_every_labelled_text_teaches_its_language(spark):
    # Invented words, each in one text only.
    words = ["".join("abcdefghij"[int(d)] for d in str(i)) for i in range(10000, 14500)]
    rows = spark.createDataFrame([(w + " storm", "no") for w in words], "text string, lang string")
    model = language.fit(rows, "text", "lang")
    assert set(words) <= model.rows.keys() and model.counts[model.rows["storm"]].tolist() == [4500]
    assert language.usual_shares(spark, model) == {"no": 0.5}


def test_languages_do_not_depend_on_what_workers_hold(docs, monkeypatch):
    def found():
        model = language.fit(docs.where("doc_id % 3 != 0"), "text", "lang")
        rows = language.identify(docs, "text", model, ["doc_id"], {"no": 0.6, "su": 0.6})
        return {r.doc_id: (r.lang_pred, pytest.approx(r.score)) for r in rows.select("kept.doc_id", "lang_pred", "score").collect()}, model.whole

    (all_held, whole), kept = found(), {r.doc_id for r in language.known_language(docs, "text", "lang").collect()}
    monkeypatch.setattr(language, "FREQUENT_FEATURES", 30)
    monkeypatch.setattr(language, "HELD_COUNTS", 10)
    assert whole and found() == (all_held, False)
    assert {r.doc_id for r in language.known_language(docs, "text", "lang").collect()} == kept


def test_unknown_words_fall_back_to_pieces(docs):
    scores = language.Scores(language.fit(docs, "text", "lang"))
    north, south = (scores.table[scores[w]] for w in ("storms", "arenas"))
    assert north.argmax() == 0 and south.argmax() == 1


# ------------------------------------------------------------------ hosts
def test_rules_and_reputation(spark):
    urls = ["https://a.example.net/en/1?q", "HTTP://EXAMPLE.net", "http://x.example.com/de/", "http://b.fr.org/fr/#x", None,
            "no scheme", "http://good.org/1", "http://bad.org/1", "x://bad.org", "http://anet/", "http://new.bad.org/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(100 + i, "http://bad.org/x", "h") for i in range(60)]
                                  + [(200 + i, "http://good.org/x", "h") for i in range(60)] + [(None, "http://good.org/", "h")],
                                  "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(100 + i, int(i > 2)) for i in range(60)] + [(200 + i, int(i < 2)) for i in range(60)]
                                     + [(200, 1), (None, 1)], "id long, bad int")
    rules = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
    rows = hosts.judge_pages(pages, "page_id", "url", outcomes, rules).collect()
    assert len(rows) == pages.count()
    got = {r.page_id: r for r in rows}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(10)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "", None, "allow"),
        ("x.example.com", "/de/", "example.com/de/", "block"), ("b.fr.org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("good.org", "/1", None, "allow"), ("bad.org", "/1", None, "block"), ("bad.org", "", None, "block"),
        ("anet", "/", None, "allow")]
    assert got[6].bad_share < got[7].bad_share < 57 / 60
    assert hosts.judge_pages(pages, "page_id", "url", outcomes.limit(0), ()).where("verdict = 'block'").count() == 0
    assert hosts.judge_pages(pages.limit(0), "page_id", "url", outcomes, rules).count() == 0


# ------------------------------------------------------------------ quality
def test_measures_equal_plain_python(docs):
    for r in quality.measure_quality(docs, "doc_id", "text").collect():
        text = made_up_texts()[r.doc_id][0] or ""
        found = words(text)
        windows = Counter(zip(found, found[1:], found[2:]))
        repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert not (r.kept and (r.n_words < 50 or 2 * len(repeated) > r.n_words))


def test_the_filter_keeps_what_the_measures_keep(docs):
    kept = {r.doc_id for r in quality.measure_quality(docs, "doc_id", "text").where("kept").collect()}
    filtered = quality.well_written(docs, "text")
    assert filtered.columns == docs.columns and {r.doc_id for r in filtered.collect()} == kept


def test_rules_beyond_the_reported_measures(spark):
    # Texts made up to break one rule each.
    fine = [" ".join(word + end for word in "Line tells of wind number and the sea near town".split()) for end in "abcdefghij"]
    broken = {
        "shouts": [x.upper() for x in fine],
        "repeats lines": fine[:6] + ["again", "so", "it"] * 6,
        "words without letters": [x + f" {k}1 {k}2 {k}3 {k}4" for k, x in enumerate(fine)],
        "only bullet points": ["- " + x for x in fine],
        "lines cut off": [x + "..." if k < 4 else x for k, x in enumerate(fine)],
        "placeholder text": fine + ["Lorem ipsum dolor"],
    }
    table = spark.createDataFrame([("fine", "\n".join(fine)), *[(k, "\n".join(x)) for k, x in broken.items()]], "doc_id string, text string")
    for name, rule in quality.RULES.items():
        hit = table.where(quality.with_measures(F.col("text"), rule)).collect()
        assert [r.doc_id for r in hit] == [name] * (name in broken)
    assert [r.doc_id for r in quality.measure_quality(table, "doc_id", "text").where("kept").collect()] == ["fine"]


def test_order_changes_the_work_not_the_result(spark):
    """A rule that fails on every text it sees does no harm behind one that rejects them all."""
    table = spark.createDataFrame([("a b",), ("",), ("x " * 60,)], "text string")
    reject, fail = lambda m: m["n_words"] >= 0, lambda m: F.raise_error(F.lit("evaluated")).cast("boolean")
    run = lambda rules: table.where(quality.with_measures(F.col("text"), lambda found: quality.passes(rules, found))).count()
    assert run([reject, fail]) == 0
    with pytest.raises(Exception, match="evaluated"):
        run([fail, reject])
    rules = list(quality.RULES.values())
    assert run(rules) == run(rules[::-1])


# ------------------------------------------------------------------ near copies
def test_groups_equal_all_pairs(spark, docs):
    rng = random.Random(8)
    chain = [rng.getrandbits(63)]
    for _ in range(300):  # each at 1 to 4 bits from an earlier one
        bits = rng.choice(chain)
        for k in rng.sample(range(63), rng.randint(1, 4)):
            bits ^= 1 << k
        chain.append(bits)
    labels = list(range(len(chain)))
    for i, a in enumerate(chain):
        for j in range(i):
            if (a ^ chain[j]).bit_count() <= 3 and labels[i] != labels[j]:
                labels = [labels[j] if x == labels[i] else x for x in labels]
    prints = spark.createDataFrame([(x,) for x in set(chain)], "bits long")
    from parlake.operators.graph import connected_components
    near = connected_components(simhash.close_links(prints)).toDF("bits", "label")
    groups = prints.join(near, "bits", "left").select("bits", F.coalesce("label", "bits").alias("label"))
    wider = connected_components(simhash.far_links(groups)).toDF("label", "wider")
    got = {r.bits: r.g for r in groups.join(wider, "label", "left").select("bits", F.coalesce("wider", "label").alias("g")).collect()}
    want = {x: labels[chain.index(x)] for x in set(chain)}
    assert len(set(zip(map(got.get, want), want.values(), strict=True))) == len(set(got.values())) == len(set(want.values()))


def test_far_links_look_each_pair_up_from_one_side(spark):
    # Three bits apart, in each segment of the ring in turn; the lesser one has the bit of a segment set or not.
    pairs = [(x, x ^ (1 << 16 * i | 1 << (16 * i + 18) % 64 | 1 << (16 * i + 21) % 64)) for i in range(4) for x in (i + 1 << 40, 0x0FFF << 4 * i)]
    signed = [tuple(x - (1 << 64) if x >> 63 else x for x in pair) for pair in pairs]
    prints = spark.createDataFrame([(x, x) for pair in signed for x in pair], "bits long, label long")
    links = {frozenset(r) for r in simhash.far_links(prints).collect()}
    every = [x for pair in signed for x in pair]
    assert links == {frozenset((a, b)) for a in every for b in every if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_fingerprints_and_one_of_each(docs):
    rows = {r.doc_id: r for r in simhash.near_copies(docs, "doc_id", "text").collect()}
    for k, text in texts_of(docs).items():
        found = text.encode().lower().split()
        shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        assert rows[k].bits % (1 << 64) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert rows[60].component_id == rows[61].component_id == rows[62].component_id == 0
    assert rows[64].component_id == rows[65].component_id == rows[66].component_id == 64
    left = simhash.one_of_each(docs, "doc_id", "text")
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {r.component_id for r in rows.values()}


def test_near_copies_send_no_table_through_the_driver(docs):
    for found in (simhash.near_copies(docs, "doc_id", "text"), simhash.one_of_each(docs, "doc_id", "text")):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_one_of_each_text_stays_whatever_its_id(spark):
    one, two, three = ("north wind and storm over the ice " * 5, "el sol y el mar en la arena " * 5, "a quite different third text " * 5)
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, one)]
    left = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, one), (2, two), (None, three)], key=str)


# ------------------------------------------------------------------ tokens and packing
@needs_tokenizer
def test_token_counts_are_the_tokenizers(docs):
    own = tokens.Tokenizer.from_file(TOKENIZER)
    texts = texts_of(docs)
    for r in tokens.count_tokens(docs, "text", TOKENIZER, ["doc_id"]).select("kept.doc_id", "n_bytes", "n_tokens").collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(own.encode(text, add_special_tokens=False).ids))


@needs_tokenizer
def test_chunks_of_odd_texts():
    rng, own, chunks = random.Random(1), tokens.Tokenizer.from_file(TOKENIZER), tokens.Chunks(TOKENIZER, tokens.packed_ids, {})
    parts = [" ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000", "\u200b", "a", "word", "É", "1", ".", "'s", "'ll",
             "!", "漢", "²", "<|endoftext|>", "_", "\x00", "\u0301", "😀", "|"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert b"".join(chunks.of(text)) == tokens.packed_ids(own.encode(text, add_special_tokens=False).ids), repr(text)


@needs_tokenizer
def test_packed_pieces_restore_all_tokens(docs):
    own, texts, capacity = tokens.Tokenizer.from_file(TOKENIZER), texts_of(docs), 128
    rows = packing.pack(docs, "doc_id", "text", TOKENIZER, capacity).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == texts.keys()
    for k, pieces in by_doc.items():
        ids, at = [*own.encode(texts[k], add_special_tokens=False).ids, 0], 0
        for i, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, at) and (r.length == capacity or i == 0)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for held in by_sequence.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= 1.05 * total / capacity + 1


def test_plans_hold_exactly_the_pieces():
    rng = random.Random(2)
    for capacity, kinds, most in ((10, 4, 3), (100, 60, 50), (512, 300, 2000)):
        histogram = {rng.randrange(1, capacity): rng.randint(1, most) for _ in range(kinds)}
        held, sequences = Counter(), 0
        for configuration, n in packing.plan(histogram, capacity):
            assert sum(configuration) <= capacity and n > 0
            sequences += n
            for length in configuration:
                held[length] += n
        assert held == histogram
        assert sequences <= 11 / 9 * max(sum(k * n for k, n in histogram.items()) / capacity, sum(n for k, n in histogram.items() if 2 * k > capacity)) + 1
    assert packing.plan({}, 8) == []


# ------------------------------------------------------------------ mixing
def test_sources_reach_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * int(rng.expovariate(0.02))), rng.choice(["a"] * 9 + ["b", "c", "d", None])) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9000, None, "z"), (None, "x y", "a")], "doc_id long, text string, source string")
    got = mixing.mix(docs, "doc_id", "source", mixing.word_count(F.col("text"))).select("kept.*", "size", "source_size", "target", "copies").collect()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r.size == len(words(r.text or "")) and 0 <= r.copies <= 2
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    order = ["a", "b", "c", "d", "z", None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, free = {}, set(order)
    while True:
        level = (1.5 * sum(size.values()) - sum(want.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * size[s]}
        if not full:
            break
        want |= {s: 2 * size[s] for s in full}
        free -= full
    want |= {s: weight[s] * level for s in free}
    for s in order:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 0.02 * target[s] + 400
    again = mixing.mix(docs.repartition(7), "doc_id", "source", mixing.word_count(F.col("text")))
    assert {(r.id, r.copies) for r in again.select("kept.doc_id", "copies").toDF("id", "copies").collect()} == {(r.doc_id, r.copies) for r in got}
    assert mixing.mixed(docs, "doc_id", "source", mixing.word_count(F.col("text"))).count() == sum(r.copies for r in got)


# ------------------------------------------------------------------ neighbours
def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[7] = vectors[50]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(3050, None, 1), (3100, [0.0] * 24, 1), (3150, [float("nan")] * 24, 1), (3200, [None] * 24, 1), (3250, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id int")
    got = {}
    for r in neighbours.nearest(table, "vec_id", "embedding", F.col("id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = 0
    assert got.keys() == set(range(0, 3000, 50)) and got[50][0][0] == 7
    for q, near in got.items():
        likeness = unit @ unit[q]
        likeness[q] = -2
        assert len(near) == 5 and all(s == pytest.approx(likeness[k], abs=1e-12) for k, s in near)
        found += len({k for k, _ in near} & set(np.argsort(-likeness)[:5].tolist()))
    assert found >= 0.9 * 5 * len(got)
    # Vectors of other lengths find each other and leave the rest alone.
    longer = spark.createDataFrame([(3300, [1.0] * 30, 1), (3301, [1.0] * 29 + [2.0], 1), (3350, [1.0] * 40, 1)], table.schema)
    mixed = neighbours.nearest(table.where("vec_id < 300").union(longer), "vec_id", "embedding", F.col("id") % 50 == 0).collect()
    assert Counter(r.query_id for r in mixed) == {q: 5 for q in range(0, 300, 50)} | {3300: 1}
    assert all((r.query_id < 300) == (r.vec_id < 300) for r in mixed)
    # Of two vectors with one id the same one counts, however the table is dealt.
    twins = table.where("vec_id < 100").union(spark.createDataFrame([(k, [float(k % 3 - 1)] * 23 + [2.0], 1) for k in range(100)], table.schema))
    one, two = [neighbours.nearest(twins.repartition(n, "id", "embedding"), "vec_id", "embedding", F.col("id") % 50 == 0) for n in (1, 7)]
    assert sorted(r.vec_id for r in one.collect()) == sorted(r.vec_id for r in two.collect())
    few = neighbours.nearest(table.where("vec_id in (0, 3, 4)"), "vec_id", "embedding", F.col("id") % 50 == 0)
    assert few.count() == 2
    assert neighbours.nearest(table.limit(0), "vec_id", "embedding", F.col("id") % 50 == 0).count() == 0


# ------------------------------------------------------------------ licences
MIT_REST = """ without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
   the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission."""


def test_whole_notices_and_licence_variants(spark):
    # The changed conditions are made up for this test.
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction, including" + MIT_REST)
    wanted = {
        mit: "mit-notice", mit.replace("and/or sell", "but not sell"): "", mit[:200]: "",
        BSD.format(""): "bsd-2-clause", BSD.format(ENDORSEMENT): "bsd-3-clause",
        BSD.format("3. Redistributions must be free of charge."): "",
        "Licensed under CC BY 3.0": "cc-by,cc-by-3.0", "Licensed under CC BY-SA 3.0": "cc-by,cc-by-sa-3.0",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa-4.0", "Licensed under CC BY-ND 2.0": "cc-by,cc-by-nd-2.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
        "Licensed under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": "cc-by-nc-nd-3.0",
    }
    rows = licenses.find_licenses(spark.createDataFrame([(t,) for t in wanted], "text string"), "text", ["text"]).collect()
    assert {r.kept.text: r.labels for r in rows} == wanted


def test_phrases_and_templates(spark):
    # Notices with changed wording are made up for this test.
    texts = ["Released under the MIT License.", "Released under an MIT licence", "mit license MIT-License", None, "",
             "Copyright 2020 Some One. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, including" + MIT_REST,
             "Permission is hereby granted, free of charge, to no person obtaining a copy of this software and associated documentation "
             "files (the Software), to deal in the Software without restriction", "Licensed under CC BY-NC 4.0.", "émit license",
             "This work is licensed under a Creative Commons Attribution (CC BY 4.0) license"]
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "text", ["doc_id"]).collect()
    got = {r.kept.doc_id: tuple(r)[1:] for r in rows}
    assert got[0] == (5, 1, 3, 3, "mit", "mit,mit-release", 1.0)
    assert got[1][1:] == (0, None, None, "", "", 0.0)
    assert got[2] == (4, 2, 0, 2, "mit", "mit", 0.5)
    assert got[3] == got[4] == (0, 0, None, None, "", "", 0.0)
    assert got[5][5] == "mit-notice" and got[6][5] == ""
    assert got[7][5] == "cc-by,cc-by-nc-4.0" and got[8][1] == 0 and got[9][5] == "cc-by,cc-by-4.0"


# ------------------------------------------------------------------ empty tables
def test_empty_tables(empty):
    assert compression.score_texts(empty, "doc_id", "text", F.lit(True)).count() == 0
    assert language.known_language(empty, "text", "lang").count() == 0
    assert quality.well_written(empty, "text").count() == 0
    assert simhash.one_of_each(empty, "doc_id", "text").count() == 0
    assert mixing.mixed(empty, "doc_id", "source", mixing.word_count(F.col("text"))).count() == 0
    assert licenses.find_licenses(empty, "text", ["doc_id"]).count() == 0
    if os.path.exists(TOKENIZER):
        assert packing.pack(empty, "doc_id", "text", TOKENIZER).count() == 0
        assert tokens.count_tokens(empty, "text", TOKENIZER, ["doc_id"]).count() == 0


def test_places_of_phrases_in_a_repetitive_text():
    # Counting from the start of the text at every place would take minutes.
    text = b"cc by x mit license " * 50000 + b"cc"
    assert sorted(licenses.phrase_places(licenses.words_of(text))) == sorted(
        [(5 * i, "cc-by") for i in range(50000)] + [(5 * i + 3, "mit") for i in range(50000)])
