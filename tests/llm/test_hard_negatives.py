"""Hard negatives against brute force; vectors are made up for the tests."""

import numpy as np

from paddock.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, v int"


def expected(rows, every):
    whole = {i: (np.floor(256 * np.array(v, dtype=float)).astype(int), label) for i, v, label in rows
             if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a, (x, own) in whole.items():
        if a % every:
            continue
        scored = sorted((-int(x @ y), i, label) for i, (y, label) in whole.items() if i != a and len(x) == len(y))
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fit = [s for s in scored if s[2] != own and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(fit)}
    return out


def found(spark, rows, every=10):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, "x", 1) for i, v, label in rows], SCHEMA)
    return [tuple(r) for r in negatives.hard_negatives(table, every).collect()]


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 20)
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((600, 16)) / 4 + np.repeat(draw.standard_normal((6, 16)) / 4, 100, axis=0)).astype(np.float32).tolist()
    labels = [None if i == 9 else 7 if i < 200 else i // 100 for i in range(600)]
    vectors[10], vectors[11], vectors[12], vectors[13], vectors[14] = None, [], [float("nan")] * 16, [None] * 16, [0.0] * 16
    vectors[31:40] = [vectors[30]] * 9
    vectors[330:335] = [vectors[30]] * 5
    rows = list(zip(range(600), vectors, labels)) + [(None, vectors[1], 1)]
    rows += rows[20:60]
    own = found(spark, rows)
    assert len(own) > 300 and len(own) == len(set(own))
    assert set(own) == expected(rows, 10)


def test_few_or_no_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.7, 0.0], 2), (3, [-1.0, 0.0], 2)]
    assert found(spark, rows) == [(0, 1, 1, 2, 65536, 45824)]
    assert found(spark, rows[:1]) == found(spark, []) == []
    assert found(spark, [(0, [-1.0], 1), (1, [1.0], 1), (2, [1.0], 2)]) == []
