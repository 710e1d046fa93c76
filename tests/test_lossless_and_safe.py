"""Rows survive storage unchanged, and jobs fail loudly rather than lose any."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterwise.operators import windows as win
from meterwise.operators.upsert import read_replica, upsert
from meterwise.plans import replicate as rp
from meterwise.plans import score
from meterwise.profiles import FEATURES
from meterwise.session import scratch_dir
from meterwise.sources import sinks
from meterwise.sources.schemas import APPLIANCE_USAGE
from meterwise.streaming.replicate import continuous_replicate

from .conftest import tables_dir

# Made-up city names that are hard to store as CSV.
HARD = [" leading", "trailing ", "", None, 'a "quoted" one', "back\\slash", '\\"', "two\nlines", "a,b", "\t", "Zürich"]


def _usage(spark):
    time = dt.datetime(2023, 6, 1)
    return spark.createDataFrame([(str(i), time, "oven", 0.5, c, c) for i, c in enumerate(HARD)],
                                 "dataid string, time timestamp, appliance_name string, usage double, city string, state string"
                                 ).select(*APPLIANCE_USAGE.names)


def test_usage_csv_keeps_every_text(spark):
    out = scratch_dir(spark, "csv")
    sinks.write_usage_csv(_usage(spark), out, "overwrite")
    back = {r.dataid: (r.city, r.state) for r in sinks.read_usage_csv(spark, out).collect()}
    assert back == {str(i): (c, c) for i, c in enumerate(HARD)}


def test_usage_csv_stream_keeps_every_text(spark):
    base = scratch_dir(spark, "csv-stream")
    _usage(spark).write.parquet(f"{base}/in")
    stream = spark.readStream.schema(_usage(spark).schema).parquet(f"{base}/in")
    sinks.usage_csv_stream(stream, f"{base}/out").awaitTermination()
    assert sorted(r.city or "-" for r in sinks.read_usage_csv(spark, f"{base}/out").collect()) == sorted(c or "-" for c in HARD)


def test_continuous_replication_never_returns_a_part(spark):
    with pytest.raises(TimeoutError, match="last loaded offset"):
        continuous_replicate(spark, tables_dir("sf0.01"), page_size=10, timeout_s=5)


def test_resume_without_a_ledger(spark):
    row = rp.resume_offset(spark, scratch_dir(spark, "nothing")).first()
    assert (row.last_batch_id, row.resume_offset) == (0, "earliest")


def test_upsert_computes_its_page_once(spark):
    """A source that gives another answer each time it is read loses no stored row."""
    path = scratch_dir(spark, "replica")
    rows = [("m", dt.datetime(2023, 6, d, h), 1.0) for d in (1, 2) for h in range(24)]
    upsert(spark, spark.createDataFrame(rows, "dataid string, local_15min timestamp, grid double"), path)
    reads = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def read(x):
        reads.add(1)
        return 2.0

    page = spark.createDataFrame([r for r in rows if r[1].hour == 0], "dataid string, local_15min timestamp, grid double")
    upsert(spark, page.repartition(1).withColumn("grid", read.asNondeterministic()("grid")), path)
    assert reads.value == 2
    assert read_replica(spark, path).groupBy("grid").count().orderBy("grid").collect() == [(1.0, 46), (2.0, 2)]


def test_sliding_windows_scan_their_input_once(spark):
    path = scratch_dir(spark, "rows")
    (spark.range(300).select(F.lit("m").alias("dataid"), F.timestamp_seconds(F.col("id") * 900).alias("local_15min"),
                             *[F.col("id").cast("float").alias(f) for f in FEATURES]).write.parquet(path))
    out = win.sliding_windows(spark.read.parquet(path), chunk=100)
    assert out.count() == 205
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
