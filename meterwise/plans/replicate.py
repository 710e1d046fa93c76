"""Replicate a source reading table into a keyed lake replica, page by page.

A run resumes from the ledger, then reads each page as one snapshot,
upserts it by key into the day-partitioned replica and only then appends the
page's ledger row.  Delivery is at least once: a step that fails after the
upsert but before the ledger append is replayed from the same cursor, and
the upsert is idempotent.

Pages are tie-safe: the page end H is the greatest offset among the next
``page_size`` rows strictly after the cursor (ties broken by key), and the
page holds every row from the cursor through H, so a page always advances
however many rows share an offset; ``page_size`` is a soft limit.  Rows at
the cursor are read again (the boundary re-read), which the upsert absorbs.
Rows that arrive later with an offset behind the cursor are not seen by
incremental runs; ``repair`` brings a replica fully up to date.

The source is any DataFrame: a Parquet table, or a database table read with
``sources.jdbc`` (filters on the offset column reach the database).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import offset_text, utc_date
from ..operators import keys as kops
from ..operators import ledger as led
from ..operators import paging
from ..operators.upsert import KEYS, PARTITION, read_replica, upsert, with_partition
from ..session import scratch_dir, stored_copy, use_utc
from ..sources.lake import read_table, table_path

OFFSET = "local_15min"
VALUES = ("loaded_at", "grid", "grid_l1", "grid_l2")


def dedup_page(page: DataFrame, keys=KEYS, order=VALUES) -> DataFrame:
    """One row per key: the latest-loaded occurrence (ties by values)."""
    return kops.latest_per_key(kops.non_null_keys(page, keys), keys, order)


def _next_page(source: DataFrame, cursor: str, page_size: int, keys, offset) -> DataFrame | None:
    """The page of a step that starts at ``cursor`` text; None if nothing follows it."""
    if cursor == led.LATEST:
        return paging.page_latest(kops.non_null_keys(source, keys), page_size, offset)
    lower = None if cursor == led.EARLIEST else cursor
    end = paging.page_end(source, lower, page_size, keys, offset)
    return None if end is None else paging.page_between(source, lower, end, keys, offset)


def resume(spark: SparkSession, ledger_path: str, start: str = led.EARLIEST):
    """(cursor text, next batch id) from the ledger, or the configured start."""
    point = led.resume_point(led.read_ledger(spark, ledger_path), start).first()
    return point["resume_offset"], point["last_batch_id"] + 1


def load_page(spark: SparkSession, source: DataFrame, replica_path: str, ledger_path: str,
              cursor: str, batch_id: int, page_size: int = 1000, keys=KEYS,
              offset: str = OFFSET, new_keys_path: str | None = None):
    """Load the page after ``cursor`` as batch ``batch_id``: store a copy, upsert
    it, then append its ledger row.  Returns ``(ending offset text, count)``, or
    None when nothing follows the cursor (nothing is written then)."""
    page = _next_page(source, cursor, page_size, keys, offset)
    if page is None:
        return None
    with stored_copy(page, "page") as rows:
        stats = rows.agg(F.count("*").alias("n"), offset_text(F.max(offset)).alias("end"),
                         F.collect_set(utc_date(F.col(offset))).alias("days")).first()
        if not stats["n"]:
            return None
        upsert(spark, dedup_page(rows, keys), replica_path, keys, new_keys_path=new_keys_path,
               page_rows=stats["n"], days=list(stats["days"]))
    led.append(spark, ledger_path, batch_id, cursor, stats["end"], stats["n"])
    return stats["end"], stats["n"]


def catch_up(spark: SparkSession, source: DataFrame, replica_path: str, ledger_path: str,
             cursor: str, batch_id: int, page_size: int = 1000, days_per_commit: int = 32,
             keys=KEYS, offset: str = OFFSET, new_keys_path: str | None = None):
    """Load everything after ``cursor`` in whole days; yields each commit's ledger rows.

    The source is read once, into a copy partitioned by day, and every day of the
    replica is written once.  The ledger gets the same pages as ``load_page``
    would make one at a time, from the number of rows per offset.  A page that
    ends in a later commit is recorded with that one."""
    lower = None if cursor == led.EARLIEST else cursor
    if paging.page_end(source, lower, 1, keys, offset) is None:
        return
    rows = kops.non_null_keys(source, keys)
    after = F.lit(True)
    if lower is not None:
        rows = rows.where(F.col(offset) >= paging.cursor_value(lower))
        after = F.col(offset) > paging.cursor_value(lower)
    with stored_copy(with_partition(rows, offset), "backlog", PARTITION) as backlog:
        days = sorted(map(tuple, backlog.groupBy(PARTITION).count().collect()))
        at_start = in_page = 0  # rows at the page's starting offset, and after it
        end = None
        for i in range(0, len(days), days_per_commit):
            group = dict(days[i:i + days_per_commit])
            part = backlog.where(F.col(PARTITION).isin(list(group)))
            upsert(spark, dedup_page(part, keys), replica_path, keys, new_keys_path=new_keys_path,
                   page_rows=sum(group.values()), days=list(group))
            pages = []
            offsets = part.groupBy(offset).count().orderBy(offset).select(offset_text(offset), after, "count")
            for text, follows, n in offsets.toLocalIterator():
                if not follows:
                    at_start = n
                    continue
                in_page, end = in_page + n, text
                if in_page >= page_size:
                    pages.append((batch_id, cursor, end, at_start + in_page))
                    cursor, batch_id, at_start, in_page = end, batch_id + 1, n, 0
            if in_page and i + days_per_commit >= len(days):
                pages.append((batch_id, cursor, end, at_start + in_page))
            if pages:
                led.append_rows(spark, ledger_path, pages)
                yield pages


def replicate_step(spark: SparkSession, source: DataFrame, replica_path: str, ledger_path: str,
                   page_size: int = 1000, start: str = led.EARLIEST, keys=KEYS,
                   offset: str = OFFSET, new_keys_path: str | None = None):
    """Load one page after the ledger's resume point.  Returns the ledger
    row written, or None on an idle poll (nothing is written then)."""
    use_utc(spark)
    cursor, batch_id = resume(spark, ledger_path, start)
    done = load_page(spark, source, replica_path, ledger_path, cursor, batch_id, page_size,
                     keys, offset, new_keys_path)
    if done is None:
        return None
    return led.ledger_row(spark, batch_id, cursor, done[0], done[1])


def quarantine_null_keys(spark: SparkSession, source: DataFrame, path: str, keys=KEYS) -> None:
    """Set aside source rows that can never be loaded (null key or offset)."""
    kops.null_key_rows(source, keys).write.mode("overwrite").parquet(path)


def replicate(spark: SparkSession, source: DataFrame, replica_path: str, ledger_path: str,
              page_size: int = 1000, start: str = led.EARLIEST, keys=KEYS, offset: str = OFFSET,
              max_pages: int | None = None, quarantine_path: str | None = None,
              new_keys_path: str | None = None, days_per_commit: int | None = None) -> int:
    """Drain the source into the replica; returns the number of pages loaded.

    The cursor is read from the ledger once, at the start, and then carried
    from page to page; this job is the ledger's only writer.  With
    ``days_per_commit`` a replica that is far behind catches up in whole days
    first (see ``catch_up``), with the same replica and ledger as page by page;
    it can't be combined with ``max_pages``."""
    if days_per_commit and max_pages is not None:
        raise ValueError("max_pages counts single pages; leave out days_per_commit")
    use_utc(spark)
    if quarantine_path is not None:
        quarantine_null_keys(spark, source, quarantine_path, keys)
    cursor, batch_id = resume(spark, ledger_path, start)
    pages = 0
    while max_pages is None or pages < max_pages:
        if days_per_commit and cursor != led.LATEST:
            for rows in catch_up(spark, source, replica_path, ledger_path, cursor, batch_id, page_size,
                                 days_per_commit, keys, offset, new_keys_path):
                cursor, batch_id, pages = rows[-1][2], rows[-1][0] + 1, pages + len(rows)
        done = load_page(spark, source, replica_path, ledger_path, cursor, batch_id, page_size,
                         keys, offset, new_keys_path)
        if done is None:
            break
        cursor, batch_id, pages = done[0], batch_id + 1, pages + 1
    return pages


def repair(spark: SparkSession, source: DataFrame, replica_path: str, keys=KEYS,
           new_keys_path: str | None = None) -> None:
    """Upsert every eligible source row (latest per key) into the replica."""
    upsert(spark, dedup_page(source, keys), replica_path, keys, new_keys_path=new_keys_path)


# --------------------------------------------------------------------------
# Jobs over a lake folder; the source table is ``interval_usage``


def _source(spark, tables_dir, table="interval_usage"):
    use_utc(spark)
    return read_table(spark, tables_dir, table)


def page_earliest(spark: SparkSession, tables_dir: str, page_size: int = 1000) -> DataFrame:
    return paging.page_earliest(_source(spark, tables_dir), page_size)


def page_latest(spark: SparkSession, tables_dir: str, page_size: int = 1000) -> DataFrame:
    return paging.page_latest(_source(spark, tables_dir), page_size)


def page_from_cursor(spark: SparkSession, tables_dir: str, cursor: str = "2023-07-15 12:00:00",
                     page_size: int = 1000) -> DataFrame:
    return paging.page_from_cursor(_source(spark, tables_dir), cursor, page_size)


def page_tie_safe(spark: SparkSession, tables_dir: str, cursor: str = "2023-07-15 12:00:00",
                  page_size: int = 1000) -> DataFrame:
    return paging.page_tie_safe(_source(spark, tables_dir), cursor, page_size)


def resume_offset(spark: SparkSession, tables_dir: str, table: str = "ingest_ledger") -> DataFrame:
    return led.resume_point(led.read_ledger(spark, table_path(tables_dir, table)))


def ingest_ledger_audit(spark: SparkSession, tables_dir: str, table: str = "ingest_ledger") -> DataFrame:
    use_utc(spark)
    return led.audit(read_table(spark, tables_dir, table))


def source_key_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kops.key_validation(_source(spark, tables_dir))


def create_on_first_write(spark: SparkSession, tables_dir: str, cursor: str = "2023-07-15 12:00:00",
                          page_size: int = 1000) -> DataFrame:
    """Create a new replica from one tie-safe page and read it back."""
    source = _source(spark, tables_dir)
    page = paging.page_tie_safe(source, cursor, page_size)
    path = f"{scratch_dir(spark, 'replica')}/usage_replica"
    upsert(spark, dedup_page(page), path)
    return read_replica(spark, path)


def replicate_page_step(spark: SparkSession, tables_dir: str, cursor: str = "2023-07-01 00:00:00",
                        page_size: int = 1000, batch_id: int = 1) -> DataFrame:
    """Load one page after ``cursor`` into a new replica; return its ledger row."""
    source = _source(spark, tables_dir)
    base = scratch_dir(spark, "page-step")
    start_text = spark.range(1).select(offset_text(paging.cursor_value(cursor))).first()[0]
    load_page(spark, source, f"{base}/usage_replica", f"{base}/ingest_ledger", start_text, batch_id, page_size)
    return led.read_ledger(spark, f"{base}/ingest_ledger")


def replicate_usage(spark: SparkSession, tables_dir: str, page_size: int = 1000,
                    start: str = led.EARLIEST, days_per_commit: int = 32) -> DataFrame:
    """Drain the source into a new replica; read it back."""
    source = _source(spark, tables_dir)
    base = scratch_dir(spark, "replicate")
    replicate(spark, source, f"{base}/usage_replica", f"{base}/ingest_ledger", page_size, start,
              quarantine_path=f"{base}/quarantine", days_per_commit=days_per_commit)
    return read_replica(spark, f"{base}/usage_replica").drop("day_id")


def loaded_since(source: DataFrame, since: str, keys=KEYS) -> DataFrame:
    """A page of recently loaded rows: ``loaded_at >= since``, one per key."""
    recent = source.filter(F.col("loaded_at") >= paging.cursor_value(since))
    return dedup_page(recent, keys)


def feed_bulk_load(spark: SparkSession, tables_dir: str, target: str | None = None,
                   table: str = "feed_lines") -> DataFrame:
    """Parse the raw feed, set bad lines aside, and bulk-write the good rows
    to the source table at ``target`` (Parquet); read the loaded rows back.
    Use ``sources.jdbc.bulk_write`` to load a database table instead."""
    from ..operators import feed
    use_utc(spark)
    lines = read_table(spark, tables_dir, table)
    base = target or f"{scratch_dir(spark, 'feed')}/interval_usage"
    feed.feed_rejects(lines).write.mode("append").parquet(f"{base}_rejects")
    feed.parse_feed(lines).write.mode("append").parquet(base)
    return spark.read.parquet(base)


# --------------------------------------------------------------------------
# DuckDB statements of the results above, over views named like the tables.

_TIEBREAK = ("dataid ASC NULLS FIRST, loaded_at ASC NULLS FIRST, grid ASC NULLS FIRST, "
             "grid_l1 ASC NULLS FIRST, grid_l2 ASC NULLS FIRST")
_SIX = "dataid, local_15min, loaded_at, grid, grid_l1, grid_l2"

PAGE_EARLIEST_SQL = f"""
SELECT {_SIX} FROM interval_usage WHERE local_15min IS NOT NULL
ORDER BY local_15min ASC, {_TIEBREAK} LIMIT 1000"""

PAGE_LATEST_SQL = f"""
SELECT {_SIX} FROM interval_usage WHERE local_15min IS NOT NULL
ORDER BY local_15min DESC, {_TIEBREAK} LIMIT 1000"""

PAGE_FROM_CURSOR_SQL = f"""
SELECT {_SIX} FROM interval_usage WHERE local_15min >= TIMESTAMPTZ '2023-07-15 12:00:00+00'
ORDER BY local_15min ASC, {_TIEBREAK} LIMIT 1000"""


def _page_end_sql(cursor: str) -> str:
    return (f"SELECT MAX(local_15min) AS h FROM (SELECT local_15min FROM interval_usage "
            f"WHERE dataid IS NOT NULL AND local_15min > TIMESTAMPTZ '{cursor}+00' "
            f"ORDER BY local_15min, dataid LIMIT 1000)")


TIE_SAFE_PAGE_SQL = f"""
SELECT {_SIX} FROM interval_usage, ({_page_end_sql('2023-07-15 12:00:00')}) e
WHERE dataid IS NOT NULL AND local_15min >= TIMESTAMPTZ '2023-07-15 12:00:00+00'
  AND local_15min <= e.h"""

_LEDGER_TS = "TRY_CAST({c} || '+00' AS TIMESTAMPTZ)"

RESUME_POINT_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM ingest_ledger),
     top AS (SELECT MAX(batchId) AS b FROM l)
SELECT COALESCE((SELECT b FROM top), 0) AS last_batch_id,
       COALESCE((SELECT endingOffset FROM l WHERE batchId = (SELECT b FROM top)
                 ORDER BY {_LEDGER_TS.format(c='endingOffset')} DESC NULLS LAST LIMIT 1),
                'earliest') AS resume_offset"""

LEDGER_AUDIT_SQL = f"""
SELECT batchId AS batch_id,
       MAX(CASE WHEN regexp_full_match(startingOffset, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
           THEN {_LEDGER_TS.format(c='startingOffset')} END) AS starting_offset,
       MAX(CASE WHEN regexp_full_match(endingOffset, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
           THEN {_LEDGER_TS.format(c='endingOffset')} END) AS ending_offset,
       MAX(count) AS rows_loaded, COUNT(*) AS times_recorded
FROM ingest_ledger GROUP BY batchId"""

KEY_VALIDATION_SQL = """
SELECT 'null_key' AS kind, dataid, local_15min, CAST(1 AS BIGINT) AS n_rows FROM interval_usage
WHERE dataid IS NULL OR local_15min IS NULL
UNION ALL
SELECT 'repeated_key', dataid, local_15min, COUNT(*) FROM interval_usage
WHERE dataid IS NOT NULL AND local_15min IS NOT NULL GROUP BY dataid, local_15min HAVING COUNT(*) >= 2"""

_LATEST = """ROW_NUMBER() OVER (PARTITION BY dataid, local_15min ORDER BY loaded_at DESC NULLS LAST,
    grid DESC NULLS LAST, grid_l1 DESC NULLS LAST, grid_l2 DESC NULLS LAST)"""

LATEST_PER_KEY_SQL = f"""
SELECT {_SIX} FROM (SELECT *, {_LATEST} AS rn FROM interval_usage
  WHERE dataid IS NOT NULL AND local_15min IS NOT NULL) WHERE rn = 1"""

FIRST_WRITE_SQL = f"""
SELECT {_SIX}, CAST(local_15min AT TIME ZONE 'UTC' AS DATE) AS day_id FROM (
  SELECT *, {_LATEST} AS rn FROM ({TIE_SAFE_PAGE_SQL})) WHERE rn = 1"""

PAGE_STEP_SQL = """
WITH e AS (SELECT MAX(local_15min) AS h FROM (SELECT local_15min FROM interval_usage
             WHERE dataid IS NOT NULL AND local_15min > TIMESTAMPTZ '2023-07-01 00:00:00+00'
             ORDER BY local_15min, dataid LIMIT 1000)),
     p AS (SELECT COUNT(*) AS n FROM interval_usage, e WHERE dataid IS NOT NULL
             AND local_15min >= TIMESTAMPTZ '2023-07-01 00:00:00+00' AND local_15min <= e.h)
SELECT CAST(1 AS BIGINT) AS batchId, '2023-07-01 00:00:00.0' AS startingOffset,
       strftime(e.h AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.' ||
       COALESCE(NULLIF(regexp_replace(lpad(CAST(microsecond(e.h) % 1000000 AS VARCHAR), 6, '0'), '0+$', ''), ''), '0')
         AS endingOffset,
       p.n AS count
FROM e, p WHERE e.h IS NOT NULL"""

FEED_ROWS_SQL = """
WITH t AS (SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM feed_lines),
     m AS (SELECT line_no,
             regexp_extract(s, '^\\(''([^''"]+)'', *''([^'']*)'', *(-?\\d+(?:\\.\\d+)?)\\)$', 1) AS id,
             regexp_extract(s, '^\\(''([^''"]+)'', *''([^'']*)'', *(-?\\d+(?:\\.\\d+)?)\\)$', 2) AS ts,
             regexp_extract(s, '^\\(''([^''"]+)'', *''([^'']*)'', *(-?\\d+(?:\\.\\d+)?)\\)$', 3) AS v
           FROM t WHERE regexp_full_match(s, '\\(''([^''"]+)'', *''([^'']*)'', *(-?\\d+(?:\\.\\d+)?)\\)'))
SELECT line_no, id AS data_id, TRY_CAST(ts || '+00' AS TIMESTAMPTZ) AS local_15min, CAST(v AS DOUBLE) AS grid
FROM m WHERE regexp_full_match(ts, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  AND TRY_CAST(ts || '+00' AS TIMESTAMPTZ) IS NOT NULL"""
