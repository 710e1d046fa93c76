"""Approximate nearest neighbours by cross-polytope hashing.

A unit vector is turned by fast pseudo-random rotations (random signs and a
Hadamard transform, three times) and belongs to the nearest signed axis.  Vectors
at a small angle often share it.  Each of several tables has a rotation of its
own; a query looks into its nearest axes in every table (multiprobe), and what it
meets there is ranked exactly by cosine in double precision.

Every vector is in every table.  Vectors travel in blocks that share an axis, so
a crowded axis is many blocks, compared one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.session import checkpointed

from .vectors import by_dimension, complete, ranked

TABLES = 3
#: Share of a table's axes that a query looks into.  High-dimensional vectors
#: without clusters have neighbours nearly as far as anything else, and need it.
PROBED = 3 / 8
ROTATIONS = 3
#: Rows that are hashed together, and so may share a block.
BLOCK_ROWS, QUERY_ROWS = 10_000, 2_000


def _rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Coordinates along the axes of a table, padded to a power of two."""
    n = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (ROTATIONS, n))
    for s in signs:
        x = x * s
        half = 1
        while half < n:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(-1, n)
            half *= 2
        x = x / n**0.5
    return np.concatenate([x, -x], axis=1)


def axes(vectors: np.ndarray, table: int, probes: int = 1) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector in a table."""
    along = _rotate(vectors, table)
    if probes == 1:
        return along.argmax(axis=1)[:, None]
    return np.argpartition(-along, probes - 1, axis=1)[:, :probes]


def _blocks(batches: Iterator[pa.RecordBatch], probed: float, tables: int) -> Iterator[pa.RecordBatch]:
    """Vectors in blocks that share a table and an axis: their nearest one, or the
    nearest ones that make up the share ``probed`` of all axes."""
    for batch in batches:
        for ids, vectors in by_dimension(batch.column(0), batch.column(1)):
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order].astype(np.int64), vectors[order]
            count = 2 << max(0, vectors.shape[1] - 1).bit_length()
            scaled = vectors.astype(np.float64)
            scaled = scaled / np.abs(scaled).max(axis=1, keepdims=True)  # no overflow in the rotations
            buckets, own_ids, own_vectors = [], [], []
            for table in range(tables):
                near = axes(scaled, table, max(1, round(count * probed)))
                row, axis = np.repeat(np.arange(len(ids)), near.shape[1]), near.ravel()
                order = np.argsort(axis, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(axis[order])) + 1):
                    buckets.append((vectors.shape[1] * TABLES + table) * count + int(axis[own[0]]))
                    own_ids.append(ids[row[own]].tobytes())
                    own_vectors.append(vectors[row[own]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.int64()), pa.array(own_ids, pa.binary()), pa.array(own_vectors, pa.binary())],
                names=["bucket", "ids", "vectors"])


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` with the same row of ``b``."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1)) / np.sqrt((b * b).sum(axis=1))


def _compare(asked: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest rows of ``v`` for each row of ``q``, of equally near ones
    those with the smallest ids; ``ids`` ascend."""
    # rounded, as a product of matrices may give equal rows slightly different results
    near = np.round((q @ v.T) / np.linalg.norm(q, axis=1)[:, None] / np.linalg.norm(v, axis=1), 12)
    near[asked[:, None] == ids] = -np.inf
    last = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k, None] if len(ids) > k else -np.inf
    nearer, level = near > last, near == last
    room = k - nearer.sum(axis=1, keepdims=True)
    row, column = np.nonzero((nearer | (level & (level.cumsum(axis=1) <= room))) & (near > -np.inf))
    return asked[row], ids[column], cosine(q[row], v[column])


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each query in (query, id, score) arrays; a pair counts once."""
    query, ids, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
    query, ids, score = query[new], ids[new], score[new]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[top], ids[top], score[top]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            probed: float = PROBED) -> DataFrame:
    """For each of ``queries`` the ``k`` nearest rows of ``vectors`` that the tables
    find, or all others if there are fewer.

    Both have an integer ``key`` and a ``vector`` column of the same type.  Rows
    with the query's own key are no candidates; ties go to the smaller key.
    Vectors that are null, empty, zero or hold anything but finite numbers take no
    part, and vectors of different lengths never meet.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double precision.
    """
    double = "double" in vectors.schema[vector].dataType.simpleString()
    number = np.float64 if double else np.float32

    usable = complete(F.col(f"`{vector}`")) & F.exists(f"`{vector}`", lambda x: x != 0) & F.col(f"`{key}`").isNotNull()

    def blocks(df: DataFrame, probed: float, rows: int, tables: int) -> DataFrame:
        return (df.where(usable)
                .select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast(f"array<{'double' if double else 'float'}>").alias("v"))
                .repartition(1 + df.count() // rows)
                .mapInArrow(lambda b: _blocks(b, probed, tables), "bucket long, ids binary, vectors binary"))

    def search(queries: DataFrame, probed: float, tables: int) -> DataFrame:
        asked = blocks(queries, probed, QUERY_ROWS, tables).withColumnsRenamed({"ids": "asked", "vectors": "queries"})
        # a query stands on many axes, so its blocks take far more than the vectors that Spark judges their size
        # by; without the hint it would collect and broadcast them
        meeting = blocks(vectors, 0, BLOCK_ROWS, tables).join(asked.hint("merge"), "bucket").select("asked", "queries", "ids", "vectors")
        return ranked(meeting.mapInArrow(compare, "query_id long, vec_id long, score double"), k)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for asked, queries, ids, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                asked, ids = np.frombuffer(asked, np.int64), np.frombuffer(ids, np.int64)
                q, v = (np.frombuffer(x, number).reshape(len(i), -1).astype(np.float64) for x, i in ((queries, asked), (vectors, ids)))
                found.append(_compare(asked, q, ids, v, k))
            # only the best so far stay, however many blocks a query meets
            found = [_best(found, k)] if found else []
        for best in found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], names=["query_id", "vec_id", "score"])

    found = checkpointed(search(queries, probed, TABLES))
    # whoever met too few looks into every axis, for which one table will do
    short = queries.where(usable).join(found.where(F.col("rank") == k).select(F.col("query_id").alias(key)), key, "left_anti")
    if short.isEmpty():
        return found
    whole = search(short, 1, 1)
    return found.join(short.select(F.col(key).alias("query_id")), "query_id", "left_anti").select(*whole.columns).union(whole)
