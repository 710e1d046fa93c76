"""Compare two models on the same windows before a new one goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import models
from ..operators import scoring as sc
from ..operators.quantiles import value_at_rank
from ..profiles import APPLIANCES
from ..session import checkpointed, scratch_dir, use_utc
from .featurize import REPLICA_SLOT_TOTALS_SQL, interval_latest_windows
from .score import write_model


def model_change(windows: DataFrame, current: bytes, new: bytes, current_loader=models.linear_loader,
                 new_loader=models.linear_loader, profile="interval") -> DataFrame:
    """How far each reported appliance's estimates move from one model to another.

    Returns the number of ``estimates``, their mean under both models, and
    ``p95_change``: the smallest absolute change that 95 % of them don't exceed, exactly.
    A change that is not a number is greater than all others.
    """
    first = sc.add_predictions(sc.scorable(windows).select("feature_vector"), current, current_loader).withColumnRenamed(sc.PREDICTIONS, "current")
    both = checkpointed(sc.add_predictions(first, new, new_loader, keep_features=False).withColumnRenamed(sc.PREDICTIONS, "new"))
    steps = both.select(F.explode(F.arrays_zip("current", "new")).alias("step")).select("step.*")

    def usage(model: str, i: int):
        return sc.clamp_usage(F.get(model, F.lit(i))).alias(model)

    each = F.explode(F.array(*[F.struct(F.lit(APPLIANCES[i]).alias("appliance_name"), usage("current", i), usage("new", i))
                               for i in sc.kept_appliance_ids(profile)]))
    pairs = steps.select(each.alias("of")).select("of.*", F.abs(F.col("of.current") - F.col("of.new")).alias("change"))
    means = pairs.groupBy("appliance_name").agg(
        F.count("*").alias("estimates"), F.avg("current").alias("mean_current"), F.avg("new").alias("mean_new"))
    p95 = value_at_rank(pairs, ["appliance_name"], "change", 0.95, lambda n: [F.ceil(n * 95 / 100)])
    return means.join(p95.select("appliance_name", F.col("result").alias("p95_change")), "appliance_name")


def model_change_report(spark: SparkSession, tables_dir: str, current: str | None = None, new: str | None = None,
                        loader=models.linear_loader) -> DataFrame:
    """Compare two stored models on the latest windows of the interval replica.

    ``current`` and ``new`` are their paths; without them two fixed models stand in."""
    use_utc(spark)
    current = current or write_model(spark, models.share_model(), scratch_dir(spark, "model"))
    new = new or write_model(spark, models.smoothed_share_model(), scratch_dir(spark, "model"))
    windows = interval_latest_windows(spark, tables_dir, "usage_replica")
    return model_change(windows, sc.read_model(spark, current), sc.read_model(spark, new), loader, loader)


# DuckDB statement of the result for the two fixed models.
MODEL_CHANGE_SQL = f"""
WITH slots AS (SELECT *, COALESCE(LAG(total) OVER (PARTITION BY dataid ORDER BY local_15min), total) AS previous FROM (
  SELECT * FROM ({REPLICA_SLOT_TOTALS_SQL}) QUALIFY ROW_NUMBER() OVER (PARTITION BY dataid ORDER BY local_15min DESC) <= 96
    AND COUNT(*) OVER (PARTITION BY dataid) >= 96)),
pairs AS (SELECT appliance_name, CAST(CAST(total::DOUBLE * (a + 1) / 64 AS FLOAT) AS DOUBLE) AS old,
                 CAST(CAST((total::DOUBLE + previous::DOUBLE) * (a + 2) / 160 AS FLOAT) AS DOUBLE) AS new
          FROM slots, (SELECT unnest(range({len(APPLIANCES)})) AS a, unnest({list(APPLIANCES)}) AS appliance_name)
          WHERE appliance_name <> 'pool_pump')
SELECT appliance_name, COUNT(*) AS estimates, AVG(old) AS mean_current, AVG(new) AS mean_new,
       QUANTILE_DISC(abs(old - new), 0.95) AS p95_change FROM pairs GROUP BY appliance_name"""
