"""Segments of meters by the shape of their load."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.plans import featurize, segments
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segments_of_real_meters(spark, folder):
    shapes = segments.load_shapes(featurize.interval_slot_totals(spark, tables_dir(folder), "usage_replica"))
    shape = {r.dataid: np.array(r["shape"]) for r in shapes.collect()}
    found = segments.load_shape_segments(spark, tables_dir(folder)).collect()
    assert sorted(r.dataid for r in found) == sorted(shape)
    assert all(abs(s.sum() - 1) < 1e-9 for s in shape.values())
    members = {}
    for r in found:
        members.setdefault(r.segment, []).append(shape[r.dataid])
    assert sorted(members) == list(range(min(segments.SEGMENTS, len({tuple(s) for s in shape.values()}))))
    centres = {s: np.mean(m, axis=0) for s, m in members.items()}
    for r in found:
        own = np.linalg.norm(shape[r.dataid] - centres[r.segment])
        assert r.distance == pytest.approx(own, abs=1e-9)
        assert own <= 1.01 * min(np.linalg.norm(shape[r.dataid] - c) for c in centres.values()) + 1e-12


def test_few_shapes_and_clear_groups(spark):
    def meters(n, spread):
        rng = np.random.default_rng(1)
        rows = []
        for i in range(n):
            s = np.ones(24) + spread * rng.random(24)
            s[i % 8 * 3] += 50
            rows.append((str(i), (s / s.sum()).tolist()))
        return spark.createDataFrame(rows, "dataid string, shape array<double>")

    for n, spread, groups in ((5, 0, 5), (16, 0, 8), (200, 0.1, 8)):
        found = {r.dataid: r.segment for r in segments.segments(meters(n, spread)).collect()}
        assert len(found) == n
        assert len({(int(d) % 8, s) for d, s in found.items()}) == groups == len(set(found.values()))
    assert segments.segments(meters(5, 0).limit(0)).count() == 0


def test_tasks_grow_with_meters_only(spark, monkeypatch):
    shapes = spark.range(100).select(F.col("id").cast("string").alias("dataid"), F.array(F.lit(1.0)).alias("shape")).repartition(40)
    for meters, tasks in ((1000, 1), (30, 4)):
        monkeypatch.setattr(segments, "TASK_METERS", meters)
        found = segments.points(shapes)
        assert (found.rdd.getNumPartitions(), found.count()) == (tasks, 100)
