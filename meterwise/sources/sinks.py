"""Window and usage tables.

Feature windows go to ``<out>/raw`` as Parquet (nested float arrays survive
exactly).  Streams, which write every window, store consecutive ones as runs that
share their slots; ``read_windows`` gives one row per window either way.  Appliance usage goes to ``<out>/raw`` as CSV with a header.  Batch
and stream sinks must never share an output folder: a file-stream sink keeps
a metadata log that hides files written by batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.windows import cut_windows
from .schemas import APPLIANCE_USAGE, WINDOW_RUN

RAW = "raw"
CHECKPOINT = "_checkpoint"
# CSV text for timestamps: whole seconds, explicit UTC offset.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def raw_path(out: str) -> str:
    return f"{out.rstrip('/')}/{RAW}"


def checkpoint_path(out: str) -> str:
    return f"{out.rstrip('/')}/{CHECKPOINT}"


def write_windows(windows: DataFrame, out: str, mode: str = "append", fmt: str = "parquet") -> str:
    path = raw_path(out)
    windows.write.format(fmt).mode(mode).save(path)
    return path


def read_windows(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    windows = spark.read.format(fmt).schema(WINDOW_RUN).load(raw_path(out))
    return cut_windows(windows.where("feature_vector IS NOT NULL"))


def read_late_readings(spark: SparkSession, out: str) -> DataFrame:
    """Readings that a stream set aside, summed per micro-batch, meter and slot."""
    schema = "dataid string, local_15min timestamp, late_grid double, late_readings long, late_reason string"
    rows = spark.read.schema(schema).parquet(raw_path(out)).where("late_readings IS NOT NULL")
    return rows.selectExpr("dataid", "local_15min", "late_grid AS grid", "late_readings AS readings", "late_reason AS reason")


def _csv_options(reading: bool = False) -> dict[str, str]:
    """Options under which text survives unchanged: spaces at either end, quotes,
    backslashes, line breaks, and empty text apart from null."""
    return {"header": "true", "timestampFormat": CSV_TIME_FORMAT, "nanValue": "NaN",
            "encoding": "UTF-8",
            # null is nothing at all, empty text two quote marks; a reader must name null otherwise
            "nullValue": "\0" if reading else "", "emptyValue": "" if reading else "\"\"",
            "quote": "\"", "escape": "\"", "multiLine": "true", "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_usage_csv(usage: DataFrame, out: str, mode: str) -> str:
    """Write usage rows as CSV with a header; the save mode is explicit."""
    if mode not in ("append", "overwrite", "error", "errorifexists", "ignore"):
        raise ValueError(f"unsupported save mode {mode!r}")
    path = raw_path(out)
    usage.write.mode(mode).options(**_csv_options()).csv(path)
    return path


def read_usage_csv(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(APPLIANCE_USAGE).options(**_csv_options(reading=True)).csv(raw_path(out))


def usage_csv_stream(usage: DataFrame, out: str, trigger_once: bool = True, query_name=None):
    """Append usage rows to a CSV stream sink with its checkpoint under ``out``."""
    w = (usage.writeStream.format("csv").outputMode("append")
         .options(**_csv_options())
         .option("checkpointLocation", checkpoint_path(out)))
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if trigger_once else w
    return w.start(raw_path(out))


def windows_stream(windows: DataFrame, out: str, trigger_once: bool = True, fmt: str = "parquet"):
    """Append feature windows to a file stream sink, checkpointed under ``out``."""
    w = (windows.writeStream.format(fmt).outputMode("append")
         .option("checkpointLocation", checkpoint_path(out)))
    w = w.trigger(availableNow=True) if trigger_once else w
    return w.start(raw_path(out))
