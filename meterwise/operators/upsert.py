"""Keyed upsert into a day-partitioned Parquet replica.

A page row whose key matches a replica row replaces every non-key value of
that row, nulls included; other page rows are inserted; nothing is deleted.
Keys match on ``=`` of every key column, so rows with a null key part are
rejected before the merge.

Only the day partitions the page touches are read and rewritten (the
partition is derived from the key's timestamp, so a key lives in exactly one
day).  The merged partitions are written with dynamic partition overwrite,
which writes every task's output to a job staging folder and swaps whole
partitions in only when the job commits, so lost tasks or executors are
simply retried and a replayed page changes nothing (the upsert is
idempotent).  Plain Parquet has no atomic multi-partition commit and allows
one writer at a time: a driver that dies in the middle of the final swap can
leave a day without its files.  A table format with MERGE support removes
both limits and takes the same merge logic.

Schema evolution is additive: a page column the replica lacks is added (null
on rows the page does not touch), and a replica column the page lacks keeps
its stored value on matched rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date
from ..session import checkpointed
from ..sources.lake import table_exists
from .keys import non_null_keys

KEYS = ("dataid", "local_15min")
PARTITION = "day_id"
# Pages up to this many rows (a count known from the page snapshot) are
# broadcast into the merge, so the replica's partitions are never shuffled.
BROADCAST_PAGE_ROWS = 1_000_000


def with_partition(df: DataFrame, ts: str = "local_15min") -> DataFrame:
    return df.withColumn(PARTITION, utc_date(ts))


def merge_rows(old: DataFrame, page: DataFrame, keys=KEYS, small_page: bool = False) -> DataFrame:
    """Upsert semantics on two DataFrames (``old`` keyed uniquely).

    With ``small_page`` the page is broadcast: replica rows stream through a
    hash join without a shuffle, and the keys the page shares with the
    replica (at most the page's size) decide which page rows are inserts.
    Otherwise one full join by key gives both.
    """
    keys = list(keys)
    page_cols = [c for c in page.columns if c not in keys and c != PARTITION]
    old_cols = [c for c in old.columns if c not in keys and c != PARTITION]
    hit = F.col("_hit").isNotNull()
    p = page.select(*keys, *[F.col(c).alias(f"_p_{c}") for c in page_cols], F.lit(True).alias("_hit"))
    j = old.join(F.broadcast(p), keys, "left") if small_page else old.join(p, keys, "full")
    merged = j.select(
        *keys,
        *[F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c) if c in page_cols else F.col(c)
          for c in old_cols],
        *[F.when(hit, F.col(f"_p_{c}")).alias(c) for c in page_cols if c not in old_cols])
    if small_page:
        shared = old.select(*keys).join(F.broadcast(page.select(*keys)), keys, "left_semi")
        inserted = page.select(*keys, *page_cols).join(F.broadcast(shared), keys, "left_anti")
        merged = merged.unionByName(inserted, allowMissingColumns=True)
    return with_partition(merged)


def read_replica(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_days(spark: SparkSession, path: str, days) -> DataFrame | None:
    """The replica's rows in the given day partitions only.

    Only those partitions are listed and only their footers are merged into
    the schema, so the cost follows the page, not the replica's size.
    """
    fs_days = [d for d in days if _partition_exists(spark, path, d)]
    if not fs_days:
        return None
    paths = [f"{path.rstrip('/')}/{PARTITION}={d.isoformat()}" for d in fs_days]
    return (spark.read.option("basePath", path).option("mergeSchema", "true")
            .parquet(*paths))


def _partition_exists(spark: SparkSession, path: str, day) -> bool:
    return table_exists(spark, f"{path.rstrip('/')}/{PARTITION}={day.isoformat()}")


def _touched_days(page: DataFrame) -> list:
    # A page spans a bounded number of calendar days; the list drives
    # partition pruning on the replica scan.
    return [r[0] for r in page.select(PARTITION).distinct().collect()]


def create_replica(page: DataFrame, path: str, keys=KEYS) -> None:
    """Create the replica from its first page, partitioned by UTC day."""
    rows = with_partition(non_null_keys(page, keys))
    (rows.hint("rebalance", PARTITION).write.mode("errorifexists")
     .partitionBy(PARTITION).parquet(path))


def upsert(spark: SparkSession, page: DataFrame, path: str, keys=KEYS,
           new_keys_path: str | None = None, page_rows: int | None = None,
           days: list | None = None) -> dict:
    """Upsert a page (one row per key) into the replica at ``path``.

    Creates the replica on first write.  With ``new_keys_path``, keys that
    are neither in the replica nor already in that side table are appended
    to it first, so streams can tail inserts without seeing corrections and
    a replayed page adds nothing twice.  ``page_rows``, when the caller
    knows the page's row count, enables the broadcast merge for small pages;
    ``days``, when known, lists the UTC days the page touches.  Returns the
    touched days.  Without ``days`` the page is computed once and kept in the
    shared checkpoint folder; a caller that names them passes a stored page.
    """
    keys = list(keys)
    page = with_partition(non_null_keys(page, keys))
    if days is None:
        # one copy for all steps: the source may change while they run
        page = checkpointed(page)
        touched = page.groupBy(PARTITION).count().collect()
        days, page_rows = [r[0] for r in touched], sum(r[1] for r in touched)
    exists = table_exists(spark, path)
    if new_keys_path is not None:
        append_new_keys(spark, page, path if exists else None, new_keys_path, keys, days)
    if not exists:
        create_replica(page, path, keys)
        return {"created": True, "days": None}
    if not days:
        return {"created": False, "days": []}
    small = page_rows is not None and page_rows <= BROADCAST_PAGE_ROWS
    old = read_days(spark, path, days)
    if old is None:
        merged = with_partition(page.drop(PARTITION))
    else:
        merged = merge_rows(old, page, keys, small_page=small)
    if not small:
        merged = merged.hint("rebalance", PARTITION)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))
    return {"created": False, "days": days}


def new_keys(page: DataFrame, replica: DataFrame | None, side: DataFrame | None, keys=KEYS) -> DataFrame:
    """Page rows whose key is in neither the replica nor the side table."""
    out = page
    for other in (replica, side):
        if other is not None:
            out = out.join(other.select(*keys), list(keys), "left_anti")
    return out


def append_new_keys(spark: SparkSession, page: DataFrame, replica_path: str | None,
                    side_path: str, keys=KEYS, days: list | None = None) -> None:
    """Append the page's first-time keys to the side table.

    The side table is partitioned by day like the replica, so both are read
    only in the days the page touches; its cost follows the page, not the
    number of keys ever inserted."""
    page = with_partition(page)
    days = _touched_days(page) if days is None else days
    replica = read_days(spark, replica_path, days) if replica_path is not None else None
    side = read_days(spark, side_path, days) if table_exists(spark, side_path) else None
    fresh = new_keys(page, replica, side, keys)
    fresh.write.mode("append").partitionBy(PARTITION).parquet(side_path)
