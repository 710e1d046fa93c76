"""Session helpers shared by every job.

Meter timestamps are UTC instants, and calendar features, day partitions and
offset text are all defined in UTC, so every job runs with a UTC session zone.
Jobs that need scratch space (page snapshots, stream checkpoints, staged
tables) take it from ``spark.checkpoint.dir`` so that on a cluster it lives on
shared storage.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC_CONF = "spark.sql.session.timeZone"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Run the session in UTC; all date and time logic of the jobs assumes it."""
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The session's own setting is read, never changed.  Only a local-mode
    session without one gets a fresh temporary folder; a cluster session must
    name shared storage itself, because a machine-local folder is not visible
    to every executor.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_CONF, None) or current
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write "
                "snapshots and checkpoints there")
        root = tempfile.mkdtemp(prefix="meterwise-")
    if not current:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so later
    steps neither recompute it nor depend on the executors that made it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stored_copy(df: DataFrame, label: str, partition: str | None = None):
    """``df`` written once to a new scratch folder, which is removed at the end of
    the ``with`` block: all steps in it see the same rows, even if the source changes."""
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    writer = df.hint("rebalance", partition).write.partitionBy(partition) if partition else df.write
    writer.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def local_session(app: str = "meterwise", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session configured as the jobs expect (for tests and trials)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark
