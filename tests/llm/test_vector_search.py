"""Vector searches against brute force."""

import numpy as np
import pytest

from meterwise.llm import bit_sliced, neighbours, queries
from meterwise.sources.lake import read_table
from tests.conftest import tables_dir

ODD = [(900, None), (901, []), (902, [1.0, None] + [0.0] * 10), (903, [float("nan")] * 12), (904, [0.0] * 12), (905, [0.5, 0.5])]


def _vectors(spark, n=700, copies=60):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(n, 12)).astype(np.float32)
    v[:copies] = v[0]  # many equal vectors: ties
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    return v.astype(float), spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>").repartition(4)


def test_highest_products(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", 150)
    v, df = _vectors(spark)
    q = np.floor(64 * v).astype(int)
    found = {}
    for r in bit_sliced.top_k(df, df.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert 900 not in found and found.pop(905, []) == []
    zero = dict([(904, found.pop(904))]) if 904 in found else {}
    assert all(s == 0 for hits in zero.values() for s, _ in hits)
    # the zero vector is a candidate too
    q = np.vstack([q, np.zeros((1, 12), int)])
    ids = np.append(np.arange(700), 904)
    for i, hits in found.items():
        s = q @ q[i]
        other = ids != i
        order = np.lexsort((ids[other], -s[other]))[:20]
        assert hits == list(zip(s[other][order], ids[other][order]))
    assert len(found) == 35


def test_nearest_neighbours(spark):
    v, df = _vectors(spark)
    out = neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=5, probed=0.5).collect()
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    hits = total = 0
    for i in range(0, 700, 50):
        s = unit @ unit[i]
        s[i] = -2
        own = sorted((r for r in out if r.query_id == i), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert [r.score for r in own] == pytest.approx([s[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(700), -s.round(12)))[:5]))
        total += 5
    assert hits >= 0.9 * total
    assert [r.vec_id for r in sorted(out, key=lambda r: r.rank) if r.query_id == 0] == [1, 2, 3, 4, 5]
    assert {r.query_id for r in out} == set(range(0, 700, 50))


def test_blocks_of_queries_are_not_broadcast(spark, monkeypatch):
    searches = []
    monkeypatch.setattr(neighbours, "checkpointed", lambda df: searches.append(df) or df)
    _, df = _vectors(spark)
    neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=5)
    assert searches[0].count() and searches[0].collect()
    plan = searches[0]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_large_components_and_repeated_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(60)] + [(60, [1e7, 0, 3, 1, 2, 2]), (61, [-4e6, 5, 3, 0, 0, 0]), (62, [1e30] * 6)]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows + [rows[3]] * 25], "vec_id long, embedding array<double>")
    whole = {i: [int(64 * x) for x in v] for i, v in rows}
    limit = (1 << 63) - 1
    for q in (4, 60, 62):
        scores = {i: max(2 - limit, min(limit, sum(a * b for a, b in zip(v, whole[q])))) for i, v in whole.items() if i != q}
        out = bit_sliced.top_k(df, df.where(f"vec_id = {q}"), k=20).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in out] == sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:20]


@pytest.mark.parametrize("n", [3, 8])
def test_small_tables_give_all_neighbours(spark, n):
    v = np.random.default_rng(n).normal(size=(n, 64))
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(df, df, k=5).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = (unit @ unit.T - 9 * np.eye(n)).argsort(axis=1)[:, ::-1][:, : min(5, n - 1)]
    assert len(found) == n * min(5, n - 1)
    assert len(found & {(i, int(j)) for i, own in enumerate(near) for j in own}) >= 0.8 * len(found)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_recall_of_nearest_embeddings(spark, folder):
    out = queries.nearest_embeddings(spark, tables_dir(folder)).collect()
    rows = read_table(spark, tables_dir(folder), "embeddings").where("embedding IS NOT NULL").collect()
    rows = [r for r in rows if all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    ids, v = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    wanted = {(int(q), int(i)) for q in ids[ids % 50 == 0] for i in ids[ids != q][(-(unit[ids != q] @ unit[ids == q][0])).argsort()[:5]]}
    assert len(out) == len(wanted)
    assert len(wanted & {(r.query_id, r.vec_id) for r in out}) >= 0.9 * len(wanted)


def test_searches_of_nothing(spark):
    _, df = _vectors(spark)
    none = df.limit(0)
    for search in (bit_sliced.top_k, neighbours.nearest):
        assert search(df, none).count() == search(none, df).count() == 0
