"""Distributed window scoring and reshaping of predictions into usage rows.

Inference runs in ``mapInArrow``: each task decodes the broadcast model once,
then scores whole Arrow batches of windows as one ``(B, 96, 9)`` array, so
there is no per-row Python work and no per-window model load.  Everything
after inference (explode, times, names, clamp, filter) is native Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from ..functions.appliances import appliance_name
from ..profiles import APPLIANCES, FEATURES, WINDOW_SLOTS, resolve_profile

PREDICTIONS = "appliance_predictions"


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read one model artifact from storage (any Hadoop-visible path)."""
    rows = spark.read.format("binaryFile").load(path).select("content").take(2)
    if len(rows) != 1:
        raise ValueError(f"expected exactly one model file at {path}, found {len(rows)}")
    return bytes(rows[0][0])


def scorable(windows: DataFrame, timesteps: int = WINDOW_SLOTS, n_features: int = len(FEATURES)) -> DataFrame:
    """Keep windows whose matrix has the model's input shape (filter before scoring).

    Each window is fixed in a row of its own first.  A check of a window that is still
    to be cut would cut it once more for every test, out of all slots of its meter.
    """
    fv = F.col("feature_vector")
    return windows.withColumn("feature_vector", F.explode(F.array(fv))).filter((F.size(fv) == timesteps)
                          & F.forall(fv, lambda r: F.size(r) == n_features))


def _predict_batches(model_bc, loader, timesteps, n_features, n_out, keep):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        predict = None
        for batch in batches:
            if predict is None:
                predict = loader(model_bc.value)
            n = batch.num_rows
            fv = batch.column(batch.schema.get_field_index("feature_vector"))
            rows = fv.flatten()
            vals = rows.flatten()
            if len(rows) != n * timesteps or len(vals) != n * timesteps * n_features:
                raise ValueError("feature windows must be %d x %d" % (timesteps, n_features))
            x = vals.to_numpy(zero_copy_only=False).astype(np.float32, copy=False)
            x = x.reshape(n, timesteps, n_features)
            y = np.asarray(predict(x))
            if y.shape[0] != n or y.ndim != 3:
                raise ValueError(f"model returned shape {y.shape} for {n} windows")
            t_out, a_out = y.shape[1], y.shape[2]
            if (t_out, a_out) != (timesteps, n_out):
                raise ValueError(
                    f"model returned {t_out} x {a_out} predictions; expected {timesteps} x {n_out}")
            flat = pa.array(y.astype(np.float32).reshape(-1), type=pa.float32())
            inner = pa.ListArray.from_arrays(
                pa.array(np.arange(0, n * t_out * a_out + 1, a_out, dtype=np.int32)), flat)
            outer = pa.ListArray.from_arrays(
                pa.array(np.arange(0, n * t_out + 1, t_out, dtype=np.int32)), inner)
            cols = [batch.column(batch.schema.get_field_index(c)) for c in keep] + [outer]
            yield pa.RecordBatch.from_arrays(cols, names=list(keep) + [PREDICTIONS])
    return run


def add_predictions(windows: DataFrame, model: bytes, loader, timesteps: int = WINDOW_SLOTS,
                    n_appliances: int = len(APPLIANCES), partitions: int | None = None,
                    keep_features: bool = True) -> DataFrame:
    """Add ``appliance_predictions`` (``timesteps`` x ``n_appliances`` floats).

    The model bytes are broadcast once; ``partitions`` spreads the windows
    over that many tasks first, since Spark cannot see the cost of inference.
    Windows of the wrong shape must be filtered out first (``scorable``);
    a model output of the wrong shape fails the job.  Without
    ``keep_features`` the feature matrix is not sent back from the workers.
    """
    spark = windows.sparkSession
    bc = spark.sparkContext.broadcast(bytes(model))
    if partitions:
        windows = windows.repartition(int(partitions))
    keep = [f for f in windows.schema.fields if keep_features or f.name != "feature_vector"]
    out_schema = StructType(keep + [StructField(PREDICTIONS, ArrayType(ArrayType(FloatType())))])
    fn = _predict_batches(bc, loader, timesteps, len(FEATURES), n_appliances,
                          [f.name for f in keep])
    return windows.mapInArrow(fn, out_schema)


def explode_predictions(scored: DataFrame) -> DataFrame:
    """One row per window, zero-based timestep and appliance index.

    Null or empty matrices and inner arrays give no rows.  The feature matrix
    is dropped before exploding.
    """
    keep = [c for c in ("dataid", "local_15min", "sliding_window", "city", "state") if c in scored.columns]
    step = scored.select(*keep, F.posexplode(PREDICTIONS).alias("timestep", "_row"))
    return step.select(*keep, "timestep", F.posexplode("_row").alias("appliance_id", "usage"))


def prediction_time(start: str = "local_15min", timestep: str = "timestep",
                    step_minutes: str = "sliding_window"):
    """Window start in whole seconds plus ``timestep`` steps of ``step`` minutes."""
    secs = F.unix_seconds(F.col(start)) + F.lit(60) * F.col(timestep) * F.col(step_minutes)
    return F.timestamp_seconds(secs)


def clamp_usage(usage: "str | Column" = "usage"):
    """Widen to double; null or negative becomes 0.0, NaN stays NaN."""
    u = (F.col(usage) if isinstance(usage, str) else usage).cast("double")
    return F.when(u.isNull() | (u < 0), F.lit(0.0)).otherwise(u)


def kept_appliance_ids(profile) -> list[int]:
    prof = resolve_profile(profile)
    kept = set(prof.reported_appliances())
    return [i for i, name in enumerate(APPLIANCES) if name in kept]


def usage_rows(scored: DataFrame, profile="interval", keep_window_start: bool = False) -> DataFrame:
    """Per-meter, per-time, per-appliance usage from scored windows.

    Appliances the profile does not report are dropped by index before the
    names are attached.  With ``keep_window_start`` each row also carries the
    window label, so overlapping windows' estimates stay distinguishable.
    """
    prof = resolve_profile(profile)
    ex = explode_predictions(scored).filter(F.col("appliance_id").isin(kept_appliance_ids(prof)))
    cols = ["dataid"]
    if keep_window_start:
        cols.append(F.col("local_15min").alias("window_start"))
    return ex.select(*cols, prediction_time().alias("time"),
                     appliance_name("appliance_id").alias("appliance_name"),
                     clamp_usage().alias("usage"), "city", "state")


def slot_estimates(scored: DataFrame) -> DataFrame:
    """Every slot's estimates for all appliances, once, at the slot's own time, from
    scored windows with ``slot_times`` and ``counted`` (see ``covering_windows``)."""
    step = scored.select("dataid", "slot_times", "counted", F.posexplode(PREDICTIONS).alias("timestep", "estimates"))
    return (step.filter(F.col("timestep") >= F.size("slot_times") - F.col("counted"))
            .select("dataid", F.get("slot_times", F.col("timestep")).alias("local_15min"), "estimates"))
