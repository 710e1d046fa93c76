"""Hard negatives against brute force."""

import math
import random

import numpy as np
import pytest

from meterwise.llm import hard_negatives


def _brute_force(rows, is_anchor, positives=5, negatives=5):
    whole = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows
             if v and label is not None and i is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for i, label, v in whole:
        if is_anchor(i):
            scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other == label) for j, other, w in whole if j != i and len(w) == len(v))
            for p, j, _ in [s for s in scored if s[2]][:positives]:
                fit = [s for s in scored if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p]
                out |= {(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [37, 10_000])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", block // 5)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", block)
    rng = random.Random(block)
    base = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), [round(x + rng.gauss(0, 0.3), 2) for x in rng.choice(base)]) for i in range(400)]
    rows += [(i, rng.choice([1, 2]), rows[0][2]) for i in range(400, 440)]  # ties
    rows += [(440, None, rows[0][2]), (441, 1, None), (442, 1, []), (443, 1, [1.0, None] * 3), (444, 1, [float("nan")] * 6),
             (445, 1, [0.5, 0.5]), (446, 2, [0.5, 0.4]), (447, 1, [0.5, 0.6]), (None, 1, rows[0][2]), (450, 9, rows[1][2]),
             (448, 1, [3e5, -1.0, 0.0, 0.0, 0.0, 7e6]), (449, 2, [3e5, -1.0, 0.0, 0.0, 0.0, 6.9e6]), (455, 1, [2.9e5, 5.0, 0.0, 0.0, 0.0, 7e6])]
    rows += [rows[0]] * 30 + [rows[7]] * 3
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, id int").repartition(6)
    out = [tuple(r) for r in hard_negatives.mine(df, df.where("vec_id % 5 = 0")).collect()]
    assert len(out) == len(set(out)) > 100
    assert set(out) == _brute_force(rows, lambda i: i % 5 == 0)
    assert hard_negatives.mine(df, df.limit(0)).count() == hard_negatives.mine(df.limit(0), df).count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(5)
    for size in (1, 300, 1 << 17, 1 << 40):
        for n in (1, 64, 1000):
            a, b = (np.floor(rng.uniform(-size, size, (rows, n))) for rows in (3, 17))
            b[3] = rng.integers(-9, 9, n)
            wanted = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
            limit = (1 << 63) - 1
            assert hard_negatives.products(a, b).tolist() == [[max(-limit, min(limit, s)) for s in row] for row in wanted]
