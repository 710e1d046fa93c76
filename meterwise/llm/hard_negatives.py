"""Mine hard negatives with Kronecker-packed products.

A hard negative of an anchor has another label, yet scores nearly as high as one of
the anchor's positives.  Scores are inner products of vectors of whole numbers and
must be exact.  The components of several candidates, shifted so that none is
negative, are packed into separate fields of one wide number, so that a
multiplication by an anchor's component serves all of them; the fields are as wide
as the largest possible sum, so none runs over into the next.  Up to 53 bits the wide
numbers are doubles, which hold them exactly and multiply fastest; beyond that they
are Python's integers, which have no limit.

Anchors and candidates meet in blocks of bounded size: each anchor first those of its
own label, then, with its positives' scores known, all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.session import checkpointed

from .vectors import complete

#: Anchors and candidates that meet in one task.
ANCHOR_ROWS, CANDIDATE_ROWS = 10_000, 10_000
SALTS = 64
#: Scores computed at a time.
SCORES_AT_ONCE = 4_000_000
#: Components below this are packed into doubles.
PLAIN = 1 << 16
#: Bits of a double's whole numbers, and the width of Python's integers used here.
DOUBLE_BITS, WIDE_BITS = 53, 2048

_LOWEST, _HIGHEST = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max
#: Stands for the score of a row that isn't there.
_NONE = np.iinfo(np.int64).min


def _packed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    low_a, low_b, n = int(a.min()), int(b.min()), a.shape[1]
    size = [max(int(x.max()), -int(x.min())) for x in (a, b)]
    exact = 4 * n * size[0] * size[1] < 1 << DOUBLE_BITS
    if not exact:
        a, b = (np.frompyfunc(int, 1, 1)(x) for x in (a, b))
    a, b = a - low_a, b - low_b
    sums_a, sums_b = a.sum(axis=1), b.sum(axis=1)
    width = max(1, int(sums_a.max() * b.max()).bit_length())
    fields = max(1, (DOUBLE_BITS if exact else WIDE_BITS) // width)

    apart = np.zeros((fields, -(-len(b) // fields), n), b.dtype)
    apart.reshape(-1, n)[: len(b)] = b
    places = [1 << i * width for i in range(fields)]
    wide = sum(x * (float(p) if exact else p) for x, p in zip(apart, places))
    found = a @ wide.T
    if exact:
        found, sums_a, sums_b = (x.astype(np.int64) for x in (found, sums_a, sums_b))
    found = np.concatenate([found >> i * width & (1 << width) - 1 for i in range(fields)], axis=1)[:, : len(b)]
    found = found + (low_b * sums_a[:, None] + low_a * sums_b + n * low_a * low_b)  # as if nothing had been shifted
    return found if exact else np.clip(found, _LOWEST, _HIGHEST).astype(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``a`` with each of ``b``, which hold whole
    numbers as doubles.  A score beyond 64 bits is the last one before."""
    out = np.empty((len(a), len(b)), np.int64)
    # rows with large numbers go apart, so that they don't slow down the others
    plain_a, plain_b = (np.abs(x).max(axis=1) < PLAIN for x in (a, b))
    for i in (np.flatnonzero(plain_a), np.flatnonzero(~plain_a)):
        for j in (np.flatnonzero(plain_b), np.flatnonzero(~plain_b)):
            if len(i) and len(j):
                out[np.ix_(i, j)] = _packed(a[i], b[j])
    return out


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The columns of each row's ``k`` highest scores, of equal ones the first."""
    if scores.shape[1] <= k:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    last = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
    above, level = scores > last, scores == last
    chosen = above | level & (level.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    return np.nonzero(chosen)[1].reshape(len(scores), k)


class _Block:
    """Anchors that meet candidates in order of their keys.

    Each anchor has ranges of scores, and for each of these the ``k`` best
    candidates so far.
    """

    def __init__(self, k: int, same_label: bool) -> None:
        self.k, self.same_label = k, same_label
        self.parts: list[list[np.ndarray]] = []
        self.ids = np.zeros(0, np.int64)

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        if self.parts:
            self.ids, self.prints, self.labels, self.vectors, self.ranges = map(np.concatenate, zip(*self.parts))
            self.parts = []
            shape = (len(self.ids), self.ranges.shape[1], self.k)
            self.scores, self.found = np.full(shape, _NONE), np.zeros(shape, np.int64)
        step = max(1, SCORES_AT_ONCE // len(ids))
        for at in range(0, len(self.ids), step):
            own = slice(at, at + step)
            scores = products(self.vectors[own], vectors)
            scores[((self.labels[own, None] == labels) != self.same_label) | (self.ids[own, None] == ids)] = _NONE
            for i in range(self.ranges.shape[1]):
                low, high = self.ranges[own, i, :1], self.ranges[own, i, 1:]
                fits = np.where((scores >= low) & (scores <= high), scores, _NONE)
                column = _highest(fits, self.k)
                # earlier ones have smaller keys, so they stay in front of equal ones
                fits = np.concatenate([self.scores[own, i], np.take_along_axis(fits, column, 1)], axis=1)
                found = np.concatenate([self.found[own, i], ids[column]], axis=1)
                best = np.argsort(~fits, axis=1, kind="stable")[:, : self.k]
                self.scores[own, i], self.found[own, i] = (np.take_along_axis(x, best, 1) for x in (fits, found))

    def results(self) -> Iterator[pa.RecordBatch]:
        if len(self.ids):  # else nobody met
            anchor, place, at = np.nonzero(self.scores > _NONE)
            yield pa.RecordBatch.from_pydict({
                "anchor_id": self.ids[anchor], "print": self.prints[anchor], "place": place.astype(np.int32),
                "vec_id": self.found[anchor, place, at], "score": self.scores[anchor, place, at]})


def _search(batches: Iterator[pa.RecordBatch], k: int, same_label: bool, scale: int) -> Iterator[pa.RecordBatch]:
    """Let the anchors and candidates of each cell meet; a cell's anchors come first."""
    cell, block, before = None, None, None
    for batch in batches:
        cells, asks, ids, prints, labels = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:5])
        edges = np.flatnonzero((cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])) + 1
        for first, last in zip([0, *edges], [*edges, len(batch)]):
            own = slice(first, last)
            if block is None or cells[first] != cell:
                if block:
                    yield from block.results()
                cell, block, before = cells[first], _Block(k, same_label), None
            vectors = batch.column(5)[own].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            vectors = np.floor(vectors.reshape(last - first, -1) * scale)
            if asks[first]:
                ranges = batch.column(6)[own].flatten()
                ranges = np.stack([ranges.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1)
                block.parts.append([ids[own], prints[own], labels[own], vectors, ranges.reshape(last - first, -1, 2)])
                continue
            new = np.ones(last - first, bool)  # a repeated row counts once
            new[1:] = (ids[first + 1: last] != ids[first: last - 1]) | (prints[first + 1: last] != prints[first: last - 1])
            new[0] = (ids[first], prints[first]) != before
            before = ids[last - 1], prints[last - 1]
            if new.any():
                block.meet(ids[own][new], labels[own][new], vectors[new])
    if block:
        yield from block.results()


def _best(anchors: DataFrame, candidates: DataFrame, group: list[str], k: int, same_label: bool, scale: int) -> DataFrame:
    """The ``k`` best candidates for each anchor and range (``place``), with their rank.

    Only rows with equal values in ``group`` meet, in cells of bounded size.
    """
    def size(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy(*group).agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    # the grid's sizes are looked up in several tasks for each group, which may hold all rows
    grid = (size(anchors, ANCHOR_ROWS, "down").join(size(candidates, CANDIDATE_ROWS, "across"), group)
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))

    def dealt(rows: DataFrame, asks: bool) -> DataFrame:
        own, all_of = ("down", "across") if asks else ("across", "down")
        placed = rows.withColumn("salt", F.pmod(F.xxhash64("print"), F.lit(SALTS)).cast("int")).join(grid, [*group, "salt"]).select(
            "*", F.pmod(F.xxhash64("id"), own).alias("own part"), F.explode(F.sequence(F.lit(0), F.col(all_of) - 1)).alias("other part"))
        cell = ("own part", "other part") if asks else ("other part", "own part")
        return placed.select(F.xxhash64(*group, *[F.col(c).cast("long") for c in cell]).alias("cell"), F.lit(asks).alias("asks"),
                             "id", "print", "label", "vector", "ranges")

    met = (dealt(anchors, True).union(dealt(candidates.withColumn("ranges", F.lit(None)), False))
           .repartition("cell").sortWithinPartitions("cell", F.desc("asks"), "id", "print")
           .mapInArrow(lambda b: _search(b, k, same_label, scale), "anchor_id long, print long, place int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "print", "place").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: str = "0.8", scale: int = 256,
         key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vectors`` and ``anchors`` have an integer ``key``, a ``vector``, whose
    components x count as floor(``scale`` * x), and a ``label``.  An anchor's
    positives are the rows of its label with the highest inner products, and a
    positive's negatives the best rows of other labels that score no higher than it
    and at least the share ``least`` of its score.  Ties go to the smaller key.

    Rows with the anchor's own key don't count for it, and repeated rows count once.
    Rows with a null key or label, or a vector that is null, empty or holds anything
    but finite numbers, take no part; vectors of different lengths never meet.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (of the negative, from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        v, name = F.col(f"`{vector}`"), F.col(f"`{label}`")
        return (rows.where(complete(v) & (F.size(v) > 0) & F.col(f"`{key}`").isNotNull() & name.isNotNull())
                .select(F.col(f"`{key}`").cast("long").alias("id"), F.xxhash64(name, v).alias("print"), F.xxhash64(name).alias("label"),
                        F.size(v).alias("dimension"), v.alias("vector")))

    rows, asking = prepared(vectors), prepared(anchors).dropDuplicates(["id", "print"])
    anything = F.array(F.struct(F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high")))
    close = checkpointed(_best(asking.withColumn("ranges", anything), rows, ["dimension", "label"], positives, True, scale)
                         .select("anchor_id", "print", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                                 F.col("score").alias("positive_score")))

    # fewer positives leave ranges that nothing can be in
    lowest = F.ceil(F.col("positive_score").cast("decimal(20,0)") * F.lit(Decimal(least))).cast("long")
    found = close.groupBy(F.col("anchor_id").alias("id"), "print").agg(F.map_from_entries(F.collect_list(
        F.struct("place", F.struct(lowest.alias("low"), F.col("positive_score").alias("high"))))).alias("found"))
    nothing = F.struct(F.lit(1).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
    ranges = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.try_element_at("found", i), nothing))
    hard = _best(asking.join(found, ["id", "print"]).withColumn("ranges", ranges), rows, ["dimension"], negatives, False, scale)
    return (hard.join(close, ["anchor_id", "print", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
