"""Continuous replication on a processing-time trigger.

A ``rate-micro-batch`` stream emits one tick per trigger interval; each
tick runs one replication step in ``foreachBatch``: load the next page
(upsert, then ledger append) or, on an idle poll, write nothing.  A started
query resumes from the ledger, so it can be stopped and restarted at any
trigger without changing the final replica, and a page replayed after a
crash between upsert and ledger append leaves the replica unchanged.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession

from ..operators import ledger as led
from ..operators.upsert import KEYS, read_replica
from ..plans import replicate as rp
from ..session import scratch_dir, use_utc
from ..sources.lake import read_table


def start_continuous(spark: SparkSession, source: DataFrame, replica_path: str, ledger_path: str,
                     checkpoint: str, page_size: int = 1000, interval_ms: int = 1000,
                     start: str = led.EARLIEST, keys=KEYS, on_step=None, days_per_commit: int | None = 32):
    """Start polling; returns the ``StreamingQuery``.  ``on_step(rows)`` is
    called with the ledger rows after each commit, and without rows when idle.

    The first tick catches up with the source in whole days, as a replica that
    is far behind would take long page by page; later ticks load one page each.
    Without ``days_per_commit`` all of them do."""
    use_utc(spark)
    ticks = (spark.readStream.format("rate-micro-batch")
             .option("rowsPerBatch", 1).option("numPartitions", 1).load())

    # The resume point is read from the ledger when the query (re)starts and
    # then carried from tick to tick; the query is the ledger's only writer.
    position = {}

    def step(_tick: DataFrame, _epoch: int) -> None:
        started = not position
        if started:
            position["cursor"], position["batch"] = rp.resume(spark, ledger_path, start)
        at = (spark, source, replica_path, ledger_path, position["cursor"], position["batch"], page_size)
        if started and days_per_commit and position["cursor"] != led.LATEST:
            commits = rp.catch_up(*at, days_per_commit, keys)
        else:
            done = rp.load_page(*at, keys)
            commits = [[(position["batch"], position["cursor"], *done)]] if done else []
        idle = True
        for rows in commits:
            idle = False
            position["cursor"], position["batch"] = rows[-1][2], rows[-1][0] + 1
            if on_step is not None:
                on_step(rows)
        if idle and on_step is not None:
            on_step([])

    return (ticks.writeStream.foreachBatch(step)
            .trigger(processingTime=f"{int(interval_ms)} milliseconds")
            .option("checkpointLocation", checkpoint).start())


def continuous_replicate(spark: SparkSession, tables_dir: str, page_size: int = 1000,
                         interval_ms: int = 1000, idle_polls: int = 1,
                         timeout_s: float | None = None) -> DataFrame:
    """Replicate ``interval_usage`` continuously until the source is drained
    (``idle_polls`` idle ticks in a row), then stop and read the replica.

    With ``timeout_s``, a source that isn't drained by then raises
    ``TimeoutError`` with the last loaded offset; what was loaded stays, and a
    restarted stream goes on from there."""
    base = scratch_dir(spark, "continuous")
    source = read_table(spark, tables_dir, "interval_usage")
    idle = {"n": 0}
    loaded = {"offset": "none"}
    done = threading.Event()

    def on_step(rows):
        idle["n"] = 0 if rows else idle["n"] + 1
        if rows:
            loaded["offset"] = rows[-1][2]
        if idle["n"] >= idle_polls:
            done.set()

    q = start_continuous(spark, source, f"{base}/usage_replica", f"{base}/ingest_ledger",
                         f"{base}/_checkpoint", page_size, interval_ms, on_step=on_step)
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while not done.wait(0.2) and q.isActive:
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"the source isn't drained after {timeout_s} s; last loaded offset: {loaded['offset']}")
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return read_replica(spark, f"{base}/usage_replica").drop("day_id")
