"""Alignment of two tokenizers against plain cuts at common bytes, on made-up texts."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from qalake.llm.alignment import BYTE_FILE, PIECE_FILE, Tokenizers, align_documents, alignment_report, coalesce

TEXTS = ["Tokenizers cut words apart.", "Tokenizers cut words apart.", "", None, "  two  spaces\n\n\ttab", "naïve 東京 🙂 Ünïcödé", " ", "a▁b",
         "<|endoftext|> and <s> are text", "x" * 5000, "ab " * 4000, "far" + " " * 20_000 + "apart", "1234567 http://a.b/c?d=e&f", "\x00\x01 control \x7f"]


@pytest.fixture(scope="module")
def own():
    files = [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in (BYTE_FILE, PIECE_FILE)]
    return Tokenizers(*files)


def cut(a, b):
    """Groups of (A tokens, B tokens), given as (id, bytes), found by reading byte by byte."""
    groups, behind = [([], [])], 0
    a, b = list(a), list(b)
    while a or b:
        if a and (behind <= 0 or not b):
            groups[-1][0].append(a[0][0])
            behind += len(a.pop(0)[1])
        else:
            groups[-1][1].append(b[0][0])
            behind -= len(b.pop(0)[1])
        if behind == 0:
            groups.append(([], []))
    return groups[:-1]


def test_report_matches_plain_cuts(spark, own):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, a_ids int")
    tokens = {i: next(own.encode([t])) for i, t in enumerate(TEXTS)}
    groups = {i: cut([(t, own.a_bytes[t]) for t in a], [(t, own.b_bytes[t]) for t in b]) for i, (a, b) in tokens.items()}
    assert [i for i, g in groups.items() if not g] == [2, 3, 7]
    counts = collections.Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    top = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    expected = {}
    for i, g in groups.items():
        links = [(a[-1], b[-1]) for a, b in g]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        expected[i] = (*map(len, tokens[i]), len(g), len(g), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links),
                       hashlib.sha256(written.encode()).hexdigest() if g else "")
    assert {r.doc_id: tuple(r)[1:] for r in alignment_report(docs).collect()} == expected
    for r in align_documents(docs).collect():
        assert (r.a_ids, r.b_ids) == tokens[r.doc_id]
        assert [(len(a), len(b)) for a, b in groups[r.doc_id]] == list(zip(r.a_sizes, r.b_sizes, strict=True))


def test_quick_encoder_gives_the_same_tokens(own):
    rng = random.Random(6)
    letters = [chr(c) for c in [*range(128), 0x85, 0xA0, 0x180E, 0x200B, 0x2028, 0x3000, 0xB2, 0x2160, 0x300, 0x1F600, 0x4E00, 0x10FFFF]]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 12)))
        assert own.quick(text) == own.a.encode(text, add_special_tokens=False).ids


def test_tokens_give_the_text_back(own):
    for text, (a, b) in zip(TEXTS, own.encode(TEXTS), strict=True):
        for ids, table in ((a, own.a_bytes), (b, own.b_bytes)):
            assert not ids or b"".join(table[i] for i in ids).decode() == f" {text}"


def test_overlaps_extend_a_group():
    a, b = coalesce(np.array([2, 2, 3, 1]), np.array([3, 1, 4]))
    assert (a.tolist(), b.tolist()) == ([0, 0, 1, 1], [0, 0, 1])


def test_no_documents(spark):
    assert alignment_report(spark.createDataFrame([], "doc_id string, text string")).count() == 0
