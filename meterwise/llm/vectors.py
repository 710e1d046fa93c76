"""Read embedding columns and spread a set of queries over blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    x = vector.cast("array<double>")
    return vector.isNotNull() & F.coalesce(F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False))


def by_dimension(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors (rows of a matrix) of an Arrow batch, for each length of vector.

    Of rows repeated in the batch one stays, so that they don't take the places of
    others among a block's best."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    ids = ids.to_numpy(zero_copy_only=False)
    for n in np.unique(lengths[lengths > 0]):
        own = lengths == n
        flat = vectors.filter(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(-1, int(n))
        row = np.concatenate([np.ascontiguousarray(x).view(np.uint8).reshape(len(flat), -1) for x in (ids[own], flat)], axis=1)
        first = np.sort(np.unique(row.view(f"V{row.shape[1]}").ravel(), return_index=True)[1])
        yield ids[own][first], flat[first]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` highest scores with their ids, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their rank, from partial results
    (query_id, vec_id, score) in which a vector may occur more than once."""
    top = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("down"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(top.alias("top"))
            .select("query_id", F.posexplode("top").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.down")).alias("score")))
