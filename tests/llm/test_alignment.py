"""Token alignment of texts made up for these tests, against tokenizers' own offsets and a comparison of all token pairs."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from parlake.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(B), reason="TOKENIZER_DIR names no tokenizers")
SCHEMA = "doc_id long, text string, row long, pairs string"
TEXTS = ["the wind and the storms", "The  storm,\n\tunbelievable windstorms ", "été à la plage, naïveté \U0001F600!", "", None, " ", "\n", "a▁b",
         "x <|endoftext|> <s> y", "the wind and the storms", "日本語 テキスト the", "a" * 3000, "wind storm " * 4000, "é   it's 12345"]


def slow_tokens(text):
    """Ids and byte spans by both tokenizers, or None where their tokens don't spell the text."""
    tokenizer = Tokenizer.from_file(A)
    tokenizer.encode_special_tokens = True
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letter = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    a = tokenizer.encode(" " + text, add_special_tokens=False)
    pieces = sentencepiece.SentencePieceProcessor(model_file=B)
    b = pieces.encode(text)
    bytes_a = [bytes(letter[c] for c in t) for t in a.tokens]
    bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces.id_to_piece(b))]
    if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {b" " + text.encode()}:
        return None
    spans = []
    for ids, parts in ((a.ids, bytes_a), (b, bytes_b)):
        at, found = 0, []
        for i, part in zip(ids, parts):
            found.append((i, at, at := at + len(part)))
        spans.append(found)
    return spans


def slow_alignment(texts):
    rows = []
    for text in texts:
        spans = slow_tokens(text or "")
        if spans is None:
            rows.append((0, 0, [], ""))
            continue
        a, b = spans
        ends, links, j = sorted({t[2] for t in a} & {t[2] for t in b}), [], 0
        for i, start, end in a:
            while b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        groups, first = [], 0
        of = [{}, {}]
        for side, tokens in enumerate(spans):
            at = 0
            for i, _, end in tokens:
                while end > ends[at]:
                    at += 1
                of[side].setdefault(at, []).append(str(i))
        groups = ";".join(f"{','.join(of[0][g])}|{','.join(of[1][g])}" for g in range(len(ends)))
        rows.append((len(a), len(b), links, groups))
    count = Counter(pair for r in rows for pair in set(r[2]))
    best = Counter()
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, groups.count(";") + 1 if groups else 0, len(links), sum(count[p] == best[p[0]] for p in links),
             sum(count[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, links, groups in rows]


@pytest.mark.parametrize("frequent", [1 << 19, 20])
def test_alignment_equals_all_pairs(spark, frequent):
    docs = spark.createDataFrame([(i, t, 1, "p") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    got = alignment.align_tokens(docs, "doc_id", "text", A, B, frequent).collect()
    assert {r.id: tuple(r)[1:] for r in got} == dict(enumerate(slow_alignment(TEXTS)))


def test_no_rows_and_invalid_text(spark):
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), "doc_id", "text", A, B).count() == 0
    odd = spark.sql("SELECT cast(NULL AS bigint) doc_id, cast(X'61FF62' AS string) text")
    assert [tuple(r) for r in alignment.align_tokens(odd, "doc_id", "text", A, B).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")]


def test_each_part_is_worked_out_once(monkeypatch):
    aligner, learnt = alignment.Aligner(A, B), []
    learn = aligner.learn
    monkeypatch.setattr(aligner, "learn", lambda part: learnt.append(part) or learn(part))
    first, second = aligner.align(b"the wind and the  storm"), aligner.align(b"wind the and  storm the")
    assert learnt == [" the", " wind", " and", "  storm"]
    assert first[:4] == second[:4] and first[4] != second[4]
    monkeypatch.setattr(alignment, "REMEMBERED", 3)
    assert aligner.align(b"the wind and the  storm")[:5] == first[:5]
    assert learnt[4:] == learnt[:4]
