"""Mix sources to target weights with balanced sampling (the cube method).

Each source has a target number of words, so each of its documents is wanted
``target / source size`` times: a whole number of copies and a fractional
inclusion probability.  The cube method turns the fractions into 0 or 1 while the
chosen documents and their words keep matching the expected totals: it takes
three documents at a time, moves their probabilities along the direction that
changes neither total, and stops when one of them reaches 0 or 1.  Only two
documents per stream stay undecided.  They go through the same steps once more
per source.  What the last two leave over is made up for by changing the few
decisions that bring the words nearest to the expected total.

Very long documents come first, as short ones can't balance them: what their
source then has too much or too little is spread over its other documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwise.session import checkpointed

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Streams that a source's documents are dealt into, each balanced on its own.
STREAMS = 256
#: Share of a source's words beyond which a document is decided first.
LONG = 0.001


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Split ``share`` times all words over the sources by weight.

    ``sizes`` has columns ``source`` and ``size``.  Sources in code point order,
    null last, take ``weights`` in turn.  A target stops at ``most`` times its
    source's size; what is left over goes to the others by weight.  Returns
    ``source``, ``source_size`` and ``target``, a row for each source.

    Sources reach their limit in the order of limit / weight, so running totals
    in that order tell which do and what each unit of weight gets in the end.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn").cast("int"))
    level = (share * F.col("all_words") - F.col("limits_before")) / F.col("weights_left")
    return (
        sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
        .withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights) + 1)
        .select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("limit"))
        .withColumns({
            "all_words": F.sum("source_size").over(everything),
            "limits_before": F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"),
            "weights_left": F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
        })
        .withColumn("level", F.when(level < F.col("limit") / F.col("weight"), level))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size",
                F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Decide how often each document is taken.

    Returns ``key``, ``source``, ``size`` (words of the text; null has none),
    ``source_size``, ``target`` and ``copies``, one row for each document.  A
    repeated row is a document of its own, and a null source a source.  A source
    without words has target 0 and none of its documents is taken.  The same rows
    always give the same result, however they are partitioned.
    """
    sizes = checkpointed(documents.select(
        F.col(f"`{key}`").alias("id"), F.col(f"`{source}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes, weights, share, most)
    wanted = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    units = (
        sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("id", "s.source", "size", "source_size", "target", F.floor(wanted).alias("copies"),
                (wanted - F.floor(wanted)).alias("chance"), (wanted > F.floor(wanted)).alias("fraction"),
                F.xxhash64(F.lit("stream"), F.col("id")).alias("draw"))
        .withColumn("stream", F.pmod("draw", F.lit(STREAMS)).cast("int"))
    )
    is_long = F.col("size") > LONG * F.col("source_size")
    long = checkpointed(_balance(units.where(is_long).withColumn("stream", F.lit(0)), settle=True))
    excess = long.groupBy("source").agg(
        F.sum(F.col("size") * (F.col("chance") - wanted + F.floor(wanted))).alias("excess"), F.sum("size").alias("long_words"))
    moved = F.col("chance") - F.coalesce(F.try_divide("excess", F.col("source_size") - F.col("long_words")), F.lit(0.0))
    short = (units.where(~is_long).alias("u").join(excess.alias("e"), F.col("u.source").eqNullSafe(F.col("e.source")), "left")
             .select("u.*", F.least(F.greatest(moved, F.lit(0.0)), F.lit(1.0)).alias("moved"))
             .withColumn("chance", F.when(F.col("chance") > 0, F.col("moved")).otherwise(0.0)).drop("moved"))
    first = checkpointed(_balance(short, settle=False))
    open_ = F.col("chance").between(1e-9, 1 - 1e-9)
    rest = _balance(first.where(open_).withColumn("stream", F.lit(0)), settle=True)
    return first.where(~open_).unionByName(rest).unionByName(long).select(
        F.col("id").alias(key), F.col("source").alias(source), "size", "source_size", "target",
        (F.col("copies") + F.round("chance").cast("long")).alias("copies"))


def _balance(units: DataFrame, settle: bool) -> DataFrame:
    """``units`` with ``chance`` moved to 0 or 1 but for two of each source and
    stream, or, with ``settle``, for all; then a stream must fit in memory.

    Large documents come first, so the undecided ones at the end are small.
    """
    schema: StructType = units.schema
    return (units.repartition("source", "stream").sortWithinPartitions("source", "stream", F.desc("size"), "id", "draw")
            .mapInArrow(lambda batches: _flights(batches, settle), schema))


def _flights(batches: Iterator[pa.RecordBatch], settle: bool) -> Iterator[pa.RecordBatch]:
    """Decide sorted units as they come, holding back undecided ones only, or, to
    settle them, those of one stream."""
    for (_, _), stream in groupby(_rows(batches), lambda x: (x[0]["source"], x[0]["stream"])):
        held: list[dict] = []
        done: list[dict] = []
        expected = 0.0
        for unit, schema in stream:
            expected += unit["size"] * unit["chance"]
            (held if 0 < unit["chance"] < 1 else done).append(unit)
            if len(held) == 3:
                a, b, c = (x["size"] for x in held)
                _move(held, (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0))
                done += [x for x in held if x["chance"] in (0.0, 1.0)]
                held = [x for x in held if x["chance"] not in (0.0, 1.0)]
            if not settle and len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done = []
        done += held
        if settle:
            _settle(done, held, expected)
        yield pa.RecordBatch.from_pylist(done, schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Schema]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row, batch.schema


def _move(units: list[dict], direction: Sequence[float]) -> None:
    """Move the chances along ``direction``, forth or back, until one is 0 or 1.

    The nearer end is the likelier one, so each document's chance keeps its mean.
    """
    ends = []
    for sign in (1, -1):
        ends.append(min((((1 - x["chance"]) if sign * d > 0 else x["chance"]) / abs(d), i)
                        for i, (x, d) in enumerate(zip(units, direction)) if d))
    (forth, _), (back, _) = ends
    draw = (sum(x["draw"] * k for x, k in zip(units, (1, 3, 7))) * 0x9E3779B97F4A7C15 % 2**64) / 2**64
    sign, (step, stopped) = (1, ends[0]) if draw * (forth + back) < back else (-1, ends[1])
    for i, (x, d) in enumerate(zip(units, direction)):
        moved = x["chance"] + sign * step * d
        x["chance"] = float(round(moved)) if i == stopped or not 1e-9 < moved < 1 - 1e-9 else moved


def _settle(units: list[dict], held: list[dict], expected: float) -> None:
    """Decide the ``held`` units by a draw, then change decisions among all units
    as long as that brings their words nearer to what was ``expected``."""
    for x in held:
        x["chance"] = float(x["draw"] * 0xD6E8FEB86659FD93 % 2**64 / 2**64 < x["chance"])
    free = [x for x in units if x["fraction"]]
    excess = sum(x["size"] * x["chance"] for x in units) - expected
    while free:
        best = min(free, key=lambda x: abs(excess + x["size"] * (1 - 2 * x["chance"])))
        after = excess + best["size"] * (1 - 2 * best["chance"])
        if abs(after) >= abs(excess):
            break
        best["chance"], excess = 1 - best["chance"], after
