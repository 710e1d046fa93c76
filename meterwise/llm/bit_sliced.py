"""Exact top-k search by inner product on a bit-sliced index.

The index keeps quantised vectors as bitmaps: one for each bit of each
component, with a bit for each row of a block.  A query's score is a weighted sum
of components, so the bitmaps are added with carries, as in binary arithmetic on
paper, for all rows of the block at once; that gives the scores as bitmaps too.
The best rows are then picked from the most significant slice down: rows with the
bit set go first as long as no more than k remain, and rows that agree in all
slices are told apart by their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.session import checkpointed

from .hard_negatives import products
from .vectors import best, by_dimension, complete, ranked

#: Rows of a block of the index.
BLOCK_ROWS = 5000
#: Queries that meet a block in one task.
QUERY_ROWS = 1 << 13
#: Queries whose scores are added up together.
TOGETHER = 16
#: Tasks that share the blocks for each set of queries.
SHARDS = 16
#: Components from here on are multiplied apart from the bitmaps.
LARGE = 1 << 24

#: Stands for the score of a row that isn't there.
_NONE = np.iinfo(np.int64).min + 1


@dataclass
class Block:
    """Bit-sliced rows, ordered by id.

    ``slices`` holds a bitmap for each bit of each component less its minimum
    ``low``, then the opposite bitmaps, which stand for the components' negatives,
    and an empty one at the end.
    """

    ids: np.ndarray
    low: np.ndarray
    bits: int
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Block:
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        low = values.min(axis=0)
        above = np.zeros((values.shape[1], -(-len(ids) // 64) * 64), np.int32)
        above[:, : len(ids)] = (values - low).T
        bits = max(1, int(above.max()).bit_length())
        ones = np.stack([np.packbits((above >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(bits)], axis=1)
        ones = ones.reshape(above.shape[0] * bits, -1).view(np.uint64)
        return cls(ids, low, bits, np.concatenate([ones, ~ones, ones[:1] & 0]))

    def scores(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slices of all rows' inner products with each query, least significant
        first, and the number to add to what they say."""
        size = np.abs(queries)
        constant = queries @ self.low + np.minimum(queries, 0).sum(axis=1) * ((1 << self.bits) - 1)
        component = np.arange(queries.shape[1]) * self.bits + np.where(queries < 0, queries.shape[1] * self.bits, 0)
        out: list[np.ndarray] = []
        carried: list[np.ndarray] = []
        place, top = 0, int(size.max()).bit_length() + self.bits - 1
        while place < top or carried:
            terms = carried
            shifts = range(max(0, place - self.bits + 1), min(place, top - self.bits) + 1)
            if shifts:
                used = np.concatenate([size >> x & 1 for x in shifts], axis=1) == 1
                which = np.concatenate([component + place - x for x in shifts], axis=1)
                which = np.where(used, which, len(self.slices) - 1)
                # each query's own terms first; those with fewer get the empty bitmap
                order = np.argsort(~used, axis=1, kind="stable")[:, : max(1, int(used.sum(axis=1).max()))]
                terms = [*terms, self.slices[np.take_along_axis(which, order, 1).T]]
            total, carried = _add(np.concatenate(terms))
            out.append(total)
            place += 1
        return np.array(out), constant


def _add(x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sum of one-bit numbers (along the first axis) in each bit position: its
    last bit, and the carries for the next place.  Full adders turn three numbers
    into one and a carry."""
    carries = []
    while len(x) > 2:
        n = len(x) // 3
        a, b, c = x[:n], x[n: 2 * n], x[2 * n: 3 * n]
        differ = a ^ b
        carry = a & b
        carry |= differ & c
        carries.append(carry)
        differ ^= c
        x = np.concatenate([differ, x[3 * n:]])
    if len(x) == 2:
        carries.append((x[0] & x[1])[None])
        return x[0] ^ x[1], carries
    return x[0], carries


def top_rows(slices: np.ndarray, rows: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the positions of the ``k`` highest numbers among ``rows`` (a
    bitmap for each query); of equal ones the first."""
    sure, open_ = np.zeros_like(rows), rows
    for s in slices[::-1]:
        more = sure | (open_ & s)
        many = np.bitwise_count(more).sum(axis=1, keepdims=True) > k
        open_ = open_ & np.where(many, s, ~s)
        sure = np.where(many, sure, more)
    out = []
    for a, b in zip(sure, open_):
        found = _positions(a)
        out.append(np.concatenate([found, _positions(b)[: k - len(found)]]) if len(found) < k else found)
    return out


def _positions(bitmap: np.ndarray) -> np.ndarray:
    filled = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[filled].view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(bits)
    return filled[word] * 64 + bit


def _search(block: Block, queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best rows in the block; missing ones score the least."""
    scores = np.full((len(queries), k), _NONE)
    ids = np.zeros((len(queries), k), np.int64)
    full = np.packbits(np.arange(block.slices.shape[1] * 64) < len(block.ids), bitorder="little").view(np.uint64)
    for first in range(0, len(queries), TOGETHER):
        asked = queries[first: first + TOGETHER]
        slices, constant = block.scores(vectors[first: first + TOGETHER])
        rows = np.tile(full, (len(asked), 1))
        begin, end = (np.searchsorted(block.ids, asked, side) for side in ("left", "right"))
        for i in np.flatnonzero(begin < end):  # the query's own row isn't a candidate
            for at in range(begin[i], end[i]):
                rows[i, at >> 6] &= ~(np.uint64(1) << np.uint64(at & 63))
        for i, top in enumerate(top_rows(slices, rows, k)):
            bits = slices[:, i, top >> 6] >> (top & 63).astype(np.uint64) & np.uint64(1)
            scores[first + i, : len(top)] = (bits.astype(np.int64) << np.arange(len(slices))[:, None]).sum(axis=0) + constant[i]
            ids[first + i, : len(top)] = block.ids[top]
    return scores, ids


def _search_large(ids: np.ndarray, values: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_search`` for numbers of any size, without an index."""
    scores = np.maximum(products(vectors.astype(np.float64), values.astype(np.float64)), _NONE + 1)
    scores[queries[:, None] == ids] = _NONE
    scores, found = best(scores, np.broadcast_to(ids, scores.shape), k)
    missing = ((0, 0), (0, k - scores.shape[1]))
    return np.pad(scores, missing, constant_values=_NONE), np.pad(found, missing)


def _unpacked(vectors: bytes, n: int, rows: int) -> np.ndarray:
    """Vectors of ``n`` components; those with large ones are stored as doubles."""
    return np.frombuffer(vectors, np.int32 if len(vectors) == 4 * n * rows else np.float64).reshape(-1, n)


def _pack(batches: Iterator[pa.RecordBatch], rows: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Sets of quantised vectors of one length, as bytes."""
    names = ["dimension", "ids", "vectors"]
    for batch in batches:
        for first in range(0, len(batch), rows):
            part = batch.slice(first, rows)
            for ids, vectors in by_dimension(part.column(0), part.column(1)):
                values = np.floor(vectors.astype(np.float64) * scale)
                large = np.abs(values).max(axis=1) >= LARGE
                for own, kind in ((~large, np.int32), (large, np.float64)):
                    if own.any():
                        yield pa.RecordBatch.from_arrays([
                            pa.array([vectors.shape[1]], pa.int32()), pa.array([ids[own].astype(np.int64).tobytes()]),
                            pa.array([values[own].astype(kind).tobytes()])], names=names)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
          key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each of ``queries`` its ``k`` rows of ``vectors`` with the highest inner product.

    Both have an integer ``key`` and a ``vector``, whose components x count as
    floor(``scale`` * x).  Rows with the query's own key are no candidates; ties go
    to the smaller key.  Repeated rows count once, and a score beyond 64 bits is the
    last one before.  Vectors that are null, empty or hold anything but finite
    numbers take no part, and vectors of different lengths never meet.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    def packed(df: DataFrame, rows: int) -> DataFrame:
        return (df.where(complete(F.col(f"`{vector}`")) & F.col(f"`{key}`").isNotNull())
                .select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("v"))
                .repartition(1 + df.count() // rows)
                .mapInArrow(lambda b: _pack(b, rows, scale), "dimension int, ids binary, vectors binary"))

    # every set of queries meets every block once, dealt over several tasks
    sets = checkpointed(packed(queries, QUERY_ROWS).select(
        "dimension", F.xxhash64("ids").alias("set"), F.col("ids").alias("queries"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1))).alias("shard")))
    names = sets.where("shard = 0").groupBy("dimension").agg(F.collect_list("set").alias("sets"))
    blocks = (packed(vectors, BLOCK_ROWS).join(names, "dimension")
              .select("dimension", F.explode("sets").alias("set"),
                      F.pmod(F.xxhash64("ids"), F.lit(SHARDS)).cast("int").alias("shard"), "ids", "vectors"))
    tasks = max(SHARDS, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    meeting = (blocks.join(sets, ["dimension", "set", "shard"])
               .select("set", "dimension", "queries", "query_vectors", "ids", "vectors")
               .repartition(tasks, "set", F.xxhash64("ids")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple] = {}
        for batch in batches:
            for name, n, queries, query_vectors, ids, values in zip(*(c.to_pylist() for c in batch.columns)):
                asked, ids = np.frombuffer(queries, np.int64), np.frombuffer(ids, np.int64)
                wanted, values = _unpacked(query_vectors, n, len(asked)), _unpacked(values, n, len(ids))
                if wanted.dtype == values.dtype == np.int32:
                    new = _search(Block.of(ids, values.astype(np.int64)), asked, wanted.astype(np.int64), k)
                else:
                    new = _search_large(ids, values, asked, wanted, k)
                if name in found:
                    new = best(*(np.concatenate(x, axis=1) for x in zip(found[name][1:], new)), k)
                found[name] = asked, *new
        for asked, scores, ids in found.values():
            there = scores > _NONE
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(asked, there.sum(axis=1)), "vec_id": ids[there], "score": scores[there]})

    return ranked(meeting.mapInArrow(search, "query_id long, vec_id long, score long"), k)
