"""Alignment of two tokenizers against a plain version; all texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest
from tokenizers.pre_tokenizers import ByteLevel

from paddock.llm import alignment
from paddock.llm.tokens import BYTE_NAMES, tokenizer_json

PARTS = ["a", "Ünï", " ", "  ", "\n", "\n ", "\t", "\xa0", "\x1c", "漢字", "12", "'s", ";\r\n", "}\r", "<|endoftext|>", "<s>", "don't", "<0x41>", "x,", "longword", "▁", "😀", "ｱ"]


@pytest.fixture(scope="module")
def own():
    return alignment.Aligner(tokenizer_json(), alignment.piece_model())


def plain(own, text):
    """Token ids of both tokenizers with their byte ranges, or None."""
    if not text:
        return None
    byte = {c: b for b in range(256) for c in (chr(BYTE_NAMES.get(b, 266 if b == 10 else b)),)}
    assert set(byte) == set(ByteLevel.alphabet())
    a = [(i, bytes(byte[c] for c in own.a.tokenizer.id_to_token(i))) for i in own.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, own.bytes_b[i]) for i in own.b.encode(text)]
    if any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
        return None
    out = []
    for side in (a, b):
        at, placed = 0, []
        for i, x in side:
            placed.append((i, at, at + len(x)))
            at += len(x)
        out.append(placed)
    return out


def expected(own, texts):
    links, rows = [], []
    for text in texts:
        a, b = plain(own, text) or ([], [])
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if start <= s < end) for side in (a, b)) for start, end in zip([0, *ends], ends))
        rows.append((len(a), len(b), len(ends), groups))
    counts = Counter(p for own_links in links for p in set(own_links))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    return [(k, na, nb, ng, len(l), sum(counts[p] == best[p[0]] for p in l), sum(counts[p] for p in l), hashlib.sha256(g.encode()).hexdigest() if g else "")
            for k, ((na, nb, ng, g), l) in enumerate(zip(rows, links))]


def odd_texts(n, most=14):
    draw = random.Random(4)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, most))) for _ in range(n)] + [None, "", " ", "a ", " a", "\n", "x" * 300]


@pytest.mark.parametrize(("stretch", "pairs"), [(1 << 16, 1 << 20), (7, 60)])
def test_alignment_equals_the_plain_version(spark, own, stretch, pairs):
    texts = odd_texts(150)
    texts += texts[:9]
    table = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, codes int")
    rows = alignment.align(table, tokenizer_json(), alignment.piece_model(), stretch, pairs).collect()
    assert sorted(tuple(r) for r in rows) == expected(own, texts)


def test_composing_is_associative(own):
    for text in ["".join(random.Random(k).choice(PARTS[:-3]) for _ in range(30)) for k in range(60)]:
        x, y, z = (own.fragment(t) for t in (f" {text[:9]}", text[9:30], text[30:]))
        left, right = own.compose(own.compose(x, y), z), own.compose(x, own.compose(y, z))
        whole = own.measure([text])[0]
        assert own.finish(left).groups == own.finish(right).groups == whole.groups
        assert own.finish(left).times.sum() == own.finish(right).times.sum() == whole.n_links


def test_repeated_rows_and_no_rows(spark):
    schema, text = "doc_id long, text string", "some words, then more " * 3
    rows = alignment.align(spark.createDataFrame([(1, text), (1, text), (None, "a b")], schema), tokenizer_json(), alignment.piece_model(), 20).collect()
    assert len(rows) == 3 and rows.count(next(r for r in rows if r.doc_id == 1)) == 2
    assert alignment.align(spark.createDataFrame([], schema), tokenizer_json(), alignment.piece_model()).count() == 0
