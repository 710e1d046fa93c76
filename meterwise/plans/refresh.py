"""Keep stored feature windows up to date with a replica that changes.

The window table is a log of runs: each run adds a folder with the windows that
are new or have changed, and with a row for each meter that has lost its window.  A
meter's row of the newest run counts, so the windows of all other meters stay as
they were written.  A run featurizes only meters with rows loaded since the last
one.  It counts once its folder is complete; what a failed run leaves is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from ..operators import enrich
from ..operators import windows as win
from ..operators.readings import interval_readings
from ..operators.slots import slot_totals
from ..profiles import FEATURES
from ..session import use_utc
from ..sources.lake import matching_paths
from ..sources.schemas import FEATURE_WINDOW
from ..sources.sinks import raw_path

NEW, CHANGED, WITHDRAWN = "new", "changed", "withdrawn"
CHANGE_COLUMNS = ("dataid", "status", *win.WINDOW_COLUMNS[1:])
_TOTAL = FEATURES.index("total")
_LOG = StructType([*FEATURE_WINDOW, StructField("slot_times", ArrayType(TimestampType())), StructField("status", StringType()),
                   StructField("loaded_until", TimestampType())])


def _run_number(path: str) -> int:
    return int(path.rsplit("run=", 1)[1].split("/")[0])


def _log(spark: SparkSession, out: str) -> DataFrame | None:
    """All rows that complete runs have written, with the number of their ``run``."""
    done = [p.rsplit("/", 1)[0] for p in matching_paths(spark, f"{raw_path(out)}/run=*/_SUCCESS")]
    return spark.read.schema(_LOG).option("basePath", raw_path(out)).parquet(*done) if done else None


def _newest(log: DataFrame) -> DataFrame:
    """Each meter's newest row, unless that says it has no window any more."""
    runs = log.groupBy("dataid").agg(F.max("run").alias("run"))
    return log.join(runs, ["dataid", "run"], "left_semi").where(F.col("status") != WITHDRAWN)


def stored_windows(spark: SparkSession, out: str) -> DataFrame:
    """The latest window of every meter as of the last run."""
    log = _log(spark, out)
    return spark.createDataFrame([], FEATURE_WINDOW) if log is None else _newest(log).select(*win.WINDOW_COLUMNS)


def refresh_windows(spark: SparkSession, replica: DataFrame, holidays: DataFrame, metadata: DataFrame,
                    out: str, profile="interval") -> DataFrame:
    """Bring the windows in ``out`` up to date with ``replica``; return what changed.

    The first run stores every meter's latest window.  Later ones look only at meters
    with rows loaded since, and of these keep the ones whose window differs in a
    slot's time or total.  ``status`` is ``new``, ``changed`` or ``withdrawn``; a
    withdrawn window has nulls.  The replica must hold the load time of the latest
    version of each row, as upserts leave it, and lose no rows.
    """
    use_utc(spark)
    log = _log(spark, out)
    # before anything is read: what is loaded from now on belongs to the next run, too
    until = replica.agg(F.max("loaded_at")).first()[0]
    if log is not None:
        since = log.agg(F.max("loaded_until")).first()[0]
        touched = (replica if since is None else replica.where(F.col("loaded_at") >= F.lit(since))).select("dataid").distinct()
        replica = replica.join(touched, "dataid", "left_semi")
        old = _newest(log).join(touched, "dataid", "left_semi")
    else:
        old = spark.createDataFrame([], _LOG)
    rows = enrich.feature_columns(slot_totals(interval_readings(replica)), holidays, profile)
    fresh = win.latest_windows(rows.select("dataid", "local_15min", *FEATURES), with_times=True)

    def totals(vectors):
        return F.transform(vectors, lambda slot: slot[_TOTAL])

    same = (F.col("slot_times") == F.col("old_times")) & (totals("feature_vector") == F.col("old_totals"))
    status = F.when(F.col("old_times").isNull(), NEW).when(F.col("slot_times").isNull(), WITHDRAWN).when(~same, CHANGED)
    changes = (old.select("dataid", F.col("slot_times").alias("old_times"), totals("feature_vector").alias("old_totals"))
               .join(fresh, "dataid", "full").withColumn("status", status).where("status IS NOT NULL"))
    located = enrich.attach_location(changes, enrich.metadata_dedup(metadata))
    for c in ("city", "state"):
        located = located.withColumn(c, F.when(F.col("status") != WITHDRAWN, F.col(c)))
    number = 1 + max(map(_run_number, matching_paths(spark, f"{raw_path(out)}/run=*")), default=0)
    path = f"{raw_path(out)}/run={number}"
    (located.select(*win.WINDOW_COLUMNS, "slot_times", "status", F.lit(until).cast("timestamp").alias("loaded_until"))
     .write.parquet(path))
    return spark.read.parquet(path).select(*CHANGE_COLUMNS)
