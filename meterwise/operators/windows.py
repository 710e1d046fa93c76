"""Count-based feature windows per meter.

A window is 96 consecutive slot rows of one meter in time order (stride one
row, full windows only), labelled by its first row.  Windows count rows, not
time: gaps in a meter's series are ignored unless contiguity is requested.

Slot rows are already aggregated, so a meter contributes at most one row per
quarter hour (96 per day) whatever its raw sample volume, and sliding windows
additionally cut each meter's slots into overlapping chunks of bounded length
built in separate tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..profiles import FEATURES, SLOT_SECONDS, STEP_MINUTES, WINDOW_SLOTS

WINDOW_COLUMNS = ("dataid", "local_15min", "sliding_window", "city", "state", "feature_vector")


def _vector(features=FEATURES):
    return F.array(*[F.col(f).cast("float") for f in features])


def _location(rows: DataFrame) -> list[str]:
    """City and state travel with the window when the rows carry them; jobs
    that attach location per meter do it after windowing instead."""
    return [c for c in ("city", "state") if c in rows.columns]


def _spread(rows: DataFrame) -> DataFrame:
    """Hash-partition slot rows by meter into the session's shuffle width.

    Windows multiply the data by ``size``, but the slot rows that are
    shuffled are small, so adaptive execution would otherwise coalesce the
    window stage into very few tasks.  An explicit partition count is kept,
    and the window reuses this partitioning (no second exchange).
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "dataid")


def _by_meter():
    return Window.partitionBy("dataid").orderBy("local_15min")


# Slots per chunk when one meter's windows are spread over several tasks.
CHUNK_SLOTS = 4096


def chunk_slots(slots: DataFrame, size: int = WINDOW_SLOTS, chunk: int = CHUNK_SLOTS) -> DataFrame:
    """Slots dealt out by meter and chunk, as :func:`sliding_windows` cuts them.

    A meter's slots are numbered in time order and cut into chunks (``_chunk``) of
    ``chunk`` slots; each chunk also receives the first ``size - 1`` slots of the
    next one.  ``_gaps`` counts the gaps up to a slot.  All columns are shuffled
    twice, so what follows from a slot's meter and time is best added after.
    """
    if chunk < size:
        raise ValueError("chunk must hold at least one window")
    step = F.unix_micros("local_15min") - F.lag(F.unix_micros("local_15min")).over(_by_meter())
    numbered = (_spread(slots)
                .withColumn("_rn", F.row_number().over(_by_meter()) - 1)
                .withColumn("_gap", (step != SLOT_SECONDS * 1_000_000).cast("int"))
                .withColumn("_gaps", F.sum("_gap").over(_by_meter())).drop("_gap"))
    own = F.floor(F.col("_rn") / chunk)
    overlap = (F.col("_rn") >= chunk) & (F.col("_rn") % chunk < size - 1)
    n = int(slots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (numbered.withColumn("_chunk", F.explode(F.when(overlap, F.array(own, own - 1)).otherwise(F.array(own))))
            .drop("_rn").repartition(n, "dataid", "_chunk"))


def sliding_windows(rows: DataFrame, size: int = WINDOW_SLOTS,
                    require_contiguous: bool = False, chunk: int | None = CHUNK_SLOTS) -> DataFrame:
    """Every full window of ``size`` rows per meter, labelled by its first row.

    With ``require_contiguous`` only windows whose successive times all
    differ by exactly one slot (900 seconds) are kept.

    With ``chunk``, a meter's slots are cut into chunks that overlap, so every
    window starting in a chunk is complete there (``rows`` may come from
    :func:`chunk_slots` with the same sizes).  A chunk's slots are collected once
    and every window is a slice of them: a meter with a long history is spread over
    several tasks instead of one, and no slot is gathered again for each of its
    windows.  ``chunk=None`` builds all of a meter's windows in one task.
    """
    if chunk is None:
        ahead = _by_meter().rowsBetween(0, size - 1)
        out = _spread(rows).withColumn("feature_vector", F.collect_list(_vector()).over(ahead)).filter(F.size("feature_vector") == size)
        if require_contiguous:
            step = F.unix_micros("local_15min") - F.lag(F.unix_micros("local_15min")).over(_by_meter())
            out = out.withColumn("_gap", (step != SLOT_SECONDS * 1_000_000).cast("int"))
            out = out.withColumn("_gaps", F.sum("_gap").over(_by_meter().rowsBetween(1, size - 1)))
            out = out.filter(F.col("_gaps") == 0)
    else:
        chunks = rows if "_chunk" in rows.columns else chunk_slots(rows, size, chunk)
        kept = ["local_15min", *_location(rows), *(["_gaps"] if require_contiguous else [])]
        slot = F.struct(*kept, _vector().alias("_vector"))
        parts = (chunks.select("dataid", "_chunk", slot.alias("_slot"))
                 .groupBy("dataid", "_chunk").agg(F.sort_array(F.collect_list("_slot")).alias("_slots"))
                 .filter(F.size("_slots") >= size))
        # one array per column, so that a window is a single slice
        columns = parts.select("dataid", *[F.col(f"_slots.{c}").alias(c) for c in (*kept, "_vector")])
        count = F.least(F.lit(chunk), F.size("_vector") - (size - 1))
        out = columns.withColumn("_i", F.explode(F.sequence(F.lit(1), count)))
        if require_contiguous:
            # a null stands before a meter's first gap
            gaps = [F.coalesce(F.element_at("_gaps", i), F.lit(0)) for i in (F.col("_i"), F.col("_i") + (size - 1))]
            out = out.filter(gaps[0] == gaps[1])
        out = out.select("dataid", *[F.element_at(c, F.col("_i")).alias(c) for c in kept if c != "_gaps"],
                         F.slice("_vector", F.col("_i"), size).alias("feature_vector"))
    return out.select("dataid", "local_15min", F.lit(STEP_MINUTES).alias("sliding_window"), *_location(rows), "feature_vector")


def cut_windows(runs: DataFrame) -> DataFrame:
    """One row per window from rows that may hold several.

    Windows that follow each other share nearly all of their slots.  A run of them is
    one row: ``window_starts`` has a label for each, ``feature_vector`` every slot
    once, so each window is a slice of it.  A row without ``window_starts`` is a
    single window."""
    starts = F.coalesce("window_starts", F.array("local_15min"))
    cut = runs.select("*", F.size("feature_vector").alias("_n"), F.size(starts).alias("_of"), F.posexplode(starts).alias("_i", "_start"))
    window = F.slice("feature_vector", F.col("_i") + 1, F.col("_n") - F.col("_of") + 1)
    return cut.withColumns({"local_15min": F.col("_start"), "feature_vector": window}).drop("window_starts", "_n", "_of", "_i", "_start")


def newest_slots(rows: DataFrame, size: int = WINDOW_SLOTS) -> DataFrame:
    """Each meter's newest ``size`` rows (a per-group limit ahead of the shuffle)."""
    newest = Window.partitionBy("dataid").orderBy(F.col("local_15min").desc())
    return rows.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= size).drop("_rn")


def latest_windows(rows: DataFrame, size: int = WINDOW_SLOTS, with_times: bool = False) -> DataFrame:
    """Each meter's most recent full window; meters with fewer rows emit none.

    Only the newest ``size`` rows of each meter are kept, so the grouped array
    is bounded by ``size`` however long a meter's history is.  ``with_times`` adds
    ``slot_times``, each slot's own time.
    """
    loc = _location(rows)
    item = F.struct(F.col("local_15min").alias("ts"), *[F.col(c).alias(c) for c in loc],
                    _vector().alias("vec"))
    grouped = (newest_slots(rows, size).groupBy("dataid")
               .agg(F.sort_array(F.collect_list(item)).alias("_w"))
               .filter(F.size("_w") == size))
    first = F.col("_w")[0]
    return grouped.select(
        "dataid", first["ts"].alias("local_15min"), F.lit(STEP_MINUTES).alias("sliding_window"),
        *[first[c].alias(c) for c in loc],
        F.transform("_w", lambda x: x["vec"]).alias("feature_vector"),
        *([F.transform("_w", lambda x: x["ts"]).alias("slot_times")] if with_times else []))


def covering_windows(rows: DataFrame, size: int = WINDOW_SLOTS) -> DataFrame:
    """Windows that together hold every slot of a meter, for meters with at least
    ``size`` slots.

    They follow each other from the oldest slot on.  The last one reaches back as far
    as it needs to be full, so only its last ``counted`` slots are new.  Returns
    ``dataid``, ``slot_times`` (each slot's own time), ``feature_vector`` and
    ``counted``.
    """
    number = F.row_number().over(_by_meter()) - 1
    rest = F.col("_n") % size
    whole = F.when(F.col("_i") < F.col("_n") - rest, F.floor(F.col("_i") / size))
    last = F.when((rest > 0) & (F.col("_i") >= F.col("_n") - size), F.lit(-1).cast("long"))
    item = F.struct(F.col("local_15min").alias("ts"), _vector().alias("vec"))
    grouped = (_spread(rows).withColumns({"_i": number, "_n": F.count("*").over(Window.partitionBy("dataid"))})
               .withColumn("_part", F.explode(F.array_compact(F.array(whole, last))))
               .groupBy("dataid", "_part", "_n").agg(F.sort_array(F.collect_list(item)).alias("_w"))
               .filter(F.size("_w") == size))
    return grouped.select(
        "dataid", F.transform("_w", lambda x: x["ts"]).alias("slot_times"), F.transform("_w", lambda x: x["vec"]).alias("feature_vector"),
        F.when(F.col("_part") < 0, rest).otherwise(size).cast("int").alias("counted"))


def window_coverage(slots: DataFrame, size: int = WINDOW_SLOTS) -> DataFrame:
    """Per meter: slot count, window count, first and last slot, and gaps
    (consecutive slot pairs not exactly one slot apart)."""
    prev = F.lag(F.unix_micros("local_15min")).over(_by_meter())
    gap = (F.unix_micros("local_15min") - prev != SLOT_SECONDS * 1_000_000).cast("long")
    marked = slots.select("dataid", "local_15min", gap.alias("_gap"))
    return marked.groupBy("dataid").agg(
        F.count("*").alias("slots"),
        F.greatest(F.count("*") - (size - 1), F.lit(0)).cast("long").alias("windows"),
        F.min("local_15min").alias("first_slot"),
        F.max("local_15min").alias("last_slot"),
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("long").alias("gaps"))
