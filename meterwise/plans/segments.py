"""Group meters by the shape of their daily load."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..profiles import WINDOW_SLOTS
from ..session import checkpointed, use_utc
from .featurize import interval_slot_totals

SEGMENTS = 8
#: Starting points tried; the segments with the smallest squared distances stay.
STARTS = 10
ROUNDS = 300
#: Meters in a task of k-means.  Every task reports to the driver in every round, so
#: many small ones cost more than the distances that they compute.
TASK_METERS = 100_000


def load_shapes(slots: DataFrame) -> DataFrame:
    """Each meter's mean load in every UTC hour, as ``shape``, which sums up to 1.

    Meters with fewer slots than a full window or an infinite total are left out."""
    hours = slots.groupBy("dataid", F.hour("local_15min").alias("hour")).agg(F.avg("total").alias("mean"), F.count("*").alias("slots"))
    means = [F.coalesce(F.max(F.when(F.col("hour") == h, F.col("mean"))), F.lit(0.0)) for h in range(24)]
    meters = (hours.groupBy("dataid").agg(F.sum("slots").alias("slots"), F.sum("mean").alias("all"), F.array(*means).alias("means"))
              .where((F.col("slots") >= WINDOW_SLOTS) & (F.col("all") < float("inf"))))
    return meters.select("dataid", F.transform("means", lambda m: m / F.col("all")).alias("shape"))


def points(shapes: DataFrame) -> DataFrame:
    """Stored ``shapes`` as vectors, in as few parts as ``TASK_METERS`` allows."""
    vectors = shapes.select("dataid", "shape", array_to_vector("shape").alias("features"))
    return checkpointed(vectors.coalesce(1 + shapes.count() // TASK_METERS))


def segments(shapes: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Divide meters into ``k`` segments of similar ``shape``, or one for each shape if
    there are fewer, by k-means.  Returns ``dataid``, ``segment`` and the ``distance`` to
    the segment's centre, which is the mean of its meters' shapes."""
    shapes = checkpointed(shapes)
    if shapes.select("shape").distinct().limit(k + 1).count() <= k:
        number = shapes.select("shape").distinct().coalesce(1).select("shape", F.monotonically_increasing_id().cast("int").alias("segment"))
        return shapes.join(F.broadcast(number), "shape").select("dataid", "segment", F.lit(0.0).alias("distance"))
    vectors = points(shapes)
    fits = [KMeans(k=k, seed=seed, maxIter=ROUNDS, tol=0.0, predictionCol="segment").fit(vectors) for seed in range(STARTS)]
    # a start may leave segments empty
    best = min(fits, key=lambda f: (-sum(n > 0 for n in f.summary.clusterSizes), f.summary.trainingCost))
    assigned = checkpointed(best.transform(vectors).select("dataid", "segment", "shape"))
    centres = assigned.groupBy("segment").agg(F.array(*[F.avg(F.col("shape")[h]) for h in range(24)]).alias("centre"))
    squares = F.aggregate(F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    return assigned.join(F.broadcast(centres), "segment").select("dataid", "segment", F.sqrt(squares).alias("distance"))


def load_shape_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of the interval replica's meters."""
    use_utc(spark)
    return segments(load_shapes(interval_slot_totals(spark, tables_dir, "usage_replica")))
