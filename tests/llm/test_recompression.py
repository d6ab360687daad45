"""Removal of repeated passages against brute force; all texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from paddock.llm import recompression

SCHEMA = "doc_id long, text string, symbol string, passage int"


def expected(rows):
    """(doc_id, words, removed, hash) of each row, from every window of every text."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    order = [float("inf") if i is None else i for i, _ in rows]
    first = {}
    for at, (_, words) in zip(order, split):
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            first[window] = min(first.get(window, at), at)
    out = []
    for at, (i, words) in zip(order, split):
        gone, seen = set(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if first[window] < at or window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    return sorted((tuple(r) for r in recompression.remove_repeats(table).collect()), key=str)


@pytest.mark.parametrize("portion", [1 << 21, 700])
def test_removal_equals_brute_force(spark, monkeypatch, portion):
    monkeypatch.setattr(recompression, "PORTION", portion)
    draw = random.Random(6)
    vocabulary = ["w%d" % k for k in range(40)] + ["Zoë", "漢字", "x\xa0y"]
    passages = [[draw.choice(vocabulary) for _ in range(draw.choice((19, 20, 21, 25, 60)))] for _ in range(25)]
    passages += [["ha"] * 45, ["ho"] * 20, ["a", "b"] * 30, ["a", "b", "b"] * 14, ["ha"] * 31 + ["he"] * 25]
    texts = []
    for _ in range(130):
        words = []
        for _ in range(draw.randint(0, 5)):
            words += draw.choice(passages) if draw.random() < 0.6 else [draw.choice(vocabulary) for _ in range(draw.randint(1, 30))]
            if words and draw.random() < 0.3:
                words[draw.randrange(len(words))] = "changed"
        texts.append("".join(w + draw.choice((" ", "  ", "\n", "\t\r\n")) for w in words))
    rows = [(3 * k % 131, t) for k, t in enumerate(texts)] + [(500, None), (501, ""), (502, " \n"), (None, texts[5]), (None, texts[5]), (7, texts[9]), (7, texts[9])]
    own = found(spark, rows)
    assert sum(r[2] > 0 for r in own) > 40
    assert own == expected(rows)


def test_kept_words_and_no_rows(spark):
    passage = " ".join(f"p{k}" for k in range(22))
    table = spark.createDataFrame([(2, f"before {passage}\nafter"), (1, passage)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in recompression.remove_repeats(table, with_text=True).collect()} == {1: passage, 2: "before after"}
    assert found(spark, []) == []
