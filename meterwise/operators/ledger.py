"""The ingest ledger: one row per loaded page.

``batchId`` numbers pages from 1; ``startingOffset`` is the cursor the page
started from (``earliest`` for a load from the beginning) and
``endingOffset`` the greatest offset it held, both as
``yyyy-MM-dd HH:mm:ss.S`` text; ``count`` is the page's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import parse_offset_text
from ..sources.lake import table_exists
from ..sources.schemas import LEDGER

EARLIEST = "earliest"
LATEST = "latest"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; a missing ledger reads as empty."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def resume_point(ledger: DataFrame, start: str = EARLIEST) -> DataFrame:
    """One row: the highest batchId (0 when empty) and the offset text to
    resume from (its endingOffset; the configured start when empty).

    If rows of the top batch disagree, the greatest ending offset wins.
    """
    top = (ledger.groupBy("batchId")
           .agg(F.max_by("endingOffset", parse_offset_text(F.col("endingOffset"))).alias("end"))
           .agg(F.max_by("end", "batchId").alias("end"), F.max("batchId").alias("last")))
    return top.select(F.coalesce(F.col("last"), F.lit(0)).cast("long").alias("last_batch_id"),
                      F.coalesce(F.col("end"), F.lit(start)).alias("resume_offset"))


def audit(ledger: DataFrame) -> DataFrame:
    """One row per batch with typed offsets, rows loaded and how many times
    the batch was recorded (2 or more means a replayed page)."""
    return ledger.groupBy(F.col("batchId").alias("batch_id")).agg(
        F.max(parse_offset_text(F.col("startingOffset"))).alias("starting_offset"),
        F.max(parse_offset_text(F.col("endingOffset"))).alias("ending_offset"),
        F.max("count").alias("rows_loaded"),
        F.count("*").alias("times_recorded"))


def ledger_row(spark: SparkSession, batch_id: int, starting: str, ending: str, count: int) -> DataFrame:
    return spark.createDataFrame([(int(batch_id), starting, ending, int(count))], LEDGER)


def append(spark: SparkSession, path: str, batch_id: int, starting: str, ending: str, count: int) -> DataFrame:
    return append_rows(spark, path, [(batch_id, starting, ending, count)])


def append_rows(spark: SparkSession, path: str, rows) -> DataFrame:
    """Append ledger rows ``(batchId, startingOffset, endingOffset, count)``."""
    df = spark.createDataFrame([(int(b), s, e, int(c)) for b, s, e, c in rows], LEDGER)
    df.coalesce(1).write.mode("append").parquet(path)
    return df
