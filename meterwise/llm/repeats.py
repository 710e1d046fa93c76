"""Remove passages that occur more than once in a corpus, by seed and extend.

Every passage of ``LEAST`` words is a window.  Winnowing chooses an anchor in it,
the run of ``SEED`` words with the lowest hash, so equal windows have equal
anchors, and neighbouring windows mostly share theirs.  Only places whose anchor
occurs elsewhere are looked at further.  From there a match is extended both ways:
at once over all windows around the anchor where another place agrees in all of
them, else window by window.  What the matches of a document cover together are
its maximal repeats.

No two places are compared directly: extensions are counted by their hash, so a
passage in a million documents costs a row for each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterwise.session import checkpointed

from .annotate import annotate
from .words import NOT_BLANK, batches_of_texts, find_words, run_hasher

#: Words of the shortest repeat.
LEAST = 35
#: Words of an anchor.
SEED = 8


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the first lowest among each ``width`` values in a row."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        right = values[step:] < values[:-step]
        at = np.where(right, at[step:], at[:-step])
        values = np.where(right, values[step:], values[:-step])
        covered += step
    return at


def _anchored(texts: pa.Array, least: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Groups of neighbouring windows with the same anchor: each one's text, first
    word, number of windows, anchor and a hash of all its words."""
    words = find_words(texts, NOT_BLANK)
    hashed = run_hasher(words.hashes())
    n = len(words.start)
    seed = min(SEED, least)
    starts = np.arange(max(n - least + 1, 0))
    owner = words.text[: len(starts)]
    within = starts + least <= words.first[owner + 1]
    starts, owner = starts[within], owner[within]
    if not len(starts):
        return starts, [starts] * 4
    seeds = hashed(np.arange(n - seed + 1), np.arange(seed, n + 1))
    anchor = _lowest(seeds, least - seed + 1)[starts]
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], len(starts)) - 1
    extent = hashed(starts[first], starts[last] + least)
    return owner[first], [(starts - words.first[owner])[first], last - first + 1,
                          seeds[anchor[first]].view(np.int64), extent.view(np.int64)]


def _windows(texts: pa.Array, groups: pa.Array, least: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The windows of some groups: each one's text, first word, anchor, hash, and
    the places where its group occurs."""
    words = find_words(texts, NOT_BLANK)
    hashed = run_hasher(words.hashes())
    owner = np.repeat(np.arange(len(texts)), groups.value_lengths().to_numpy(zero_copy_only=False))
    at, n, anchor, places = (x.to_numpy(zero_copy_only=False) for x in groups.flatten().flatten())
    owner, anchor, places, shift = (np.repeat(x, n) for x in (owner, anchor, places, at - np.cumsum(n) + n))
    at = np.arange(len(shift)) + shift
    starts = words.first[owner] + at
    return owner, [at, anchor, hashed(starts, starts + least).view(np.int64), places]


def _for_each_text(documents: DataFrame, compute: Callable[..., tuple[np.ndarray, list[np.ndarray]]], columns: str) -> DataFrame:
    """New rows with the hashes a and b of the document that each comes from.

    ``compute`` takes the text and any further columns, and returns each new row's
    place among them and its values for ``columns``.
    """
    schema = to_arrow_schema(StructType.fromDDL(f"a long, b long, {columns}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in batches_of_texts(batch.column(2)):
                part = batch.slice(begin, end - begin)
                owner, found = compute(*part.columns[2:])
                hashes = [part.column(i).take(pa.array(owner, pa.int64())) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*hashes, *(pa.array(x, f.type) for x, f in zip(found, list(schema)[2:]))], schema=schema)

    return documents.mapInArrow(run, f"a long, b long, {columns}")


def _repeated(documents: DataFrame, least: int) -> DataFrame:
    """Matches (a, b, first, last), as ranges of word positions."""
    documents = documents.select("a", "b", "text")
    seeds = _for_each_text(documents, lambda texts: _anchored(texts, least), "at int, n int, anchor long, extent long")
    shared = (seeds.groupBy("anchor").agg(F.count("*").alias("places"), F.min("extent").alias("low"), F.max("extent").alias("high"))
              .where("places > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ")))
    found = checkpointed(seeds.join(shared, "anchor"))

    differ = found.where("differ")
    kinds = checkpointed(differ.groupBy("anchor", "extent").agg(
        F.count("*").alias("places"), F.min(F.struct("a", "b", "at", "n")).alias("one")))
    whole = found.where("NOT differ").select("a", "b", "at", "n").union(
        differ.join(kinds.where("places > 1").select("anchor", "extent"), ["anchor", "extent"], "left_semi").select("a", "b", "at", "n"))

    # where the places of an anchor differ, one of each kind shows its windows
    groups = kinds.groupBy("one.a", "one.b").agg(F.collect_list(F.struct("one.at", "one.n", "anchor", "places")).alias("groups"))
    windows = _for_each_text(documents.join(groups, ["a", "b"]), lambda texts, groups: _windows(texts, groups, least),
                             "at int, anchor long, window long, places long")
    again = windows.groupBy("anchor", "window").agg(F.sum("places").alias("all")).where("all > 1").select("anchor", "window")
    part = windows.where("places = 1").join(again, ["anchor", "window"], "left_semi").select("a", "b", "at", F.lit(1).alias("n"))
    return whole.union(part).select("a", "b", F.col("at").alias("first"), (F.col("at") + F.col("n") + (least - 1)).alias("last"))


def _cut(texts: pa.Array, matches: pa.Array) -> list[pa.Array]:
    """Number of words and of removed ones, the text left and the repeats."""
    words = find_words(texts, NOT_BLANK)
    change = np.zeros(len(words.start) + 1, np.int64)
    ranges = matches.flatten()
    if len(ranges):
        counts = matches.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        begin = np.repeat(words.first[:-1], counts)
        np.add.at(change, begin + ranges.field(0).to_numpy(zero_copy_only=False), 1)
        np.add.at(change, begin + ranges.field(1).to_numpy(zero_copy_only=False), -1)
    covered = np.cumsum(change)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(covered)])
    removed = before[words.first[1:]] - before[words.first[:-1]]

    # kept words, each but a text's last one with the blank behind it
    owner, kept = words.text, np.flatnonzero(~covered)
    follows = np.zeros(len(kept), bool)
    follows[:-1] = owner[kept[1:]] == owner[kept[:-1]]
    edge = np.zeros(len(words.data) + 2, np.int8)
    edge[words.start[kept]] += 1
    edge[words.end[kept] + follows] -= 1  # no word begins there: at least one blank lies between two
    stays = np.cumsum(edge[:-2], dtype=np.int8) > 0
    data = np.where(NOT_BLANK[words.data], words.data, 0x20).astype(np.uint8)[stays]
    offsets = np.concatenate([[0], np.cumsum(stays)])[words.offsets]
    text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())

    # stretches of covered words end with their text
    begins, ends = covered.copy(), covered.copy()
    inner = np.flatnonzero(covered[1:] & covered[:-1] & (owner[1:] == owner[:-1]))
    begins[inner + 1], ends[inner] = False, False
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    own = words.first[owner[first]]
    repeats = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(first, words.first).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array((x - own).astype(np.int32)) for x in (first, last)], names=["start", "end"]))
    return [pa.array(np.diff(words.first)), pa.array(removed), text, repeats]


def _cut_all(texts: pa.Array, matches: pa.Array) -> list[pa.Array]:
    parts = [_cut(texts.slice(a, b - a), matches.slice(a, b - a)) for a, b in batches_of_texts(texts)]
    return [pa.concat_arrays(c) for c in zip(*(parts or [_cut(texts, matches)]))]


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """Remove every word inside a passage of ``least`` words that also begins
    elsewhere, in another document or in the same one.

    Words are what stands between ASCII blanks, as they are.  Returns a row for each
    row of ``documents``: ``key``, ``n_words``, ``n_removed``, ``kept`` (the words
    left, with one space between them) and ``repeats`` (the stretches removed, as
    positions of words).  Repeated rows are repeats of each other, so nothing stays of them if
    they are long enough; keep one of each first.  A null text has no words.  A null
    ``key`` is a value like any other.
    """
    named = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    # equal rows fare alike, so two hashes of its values name a row
    named = named.withColumns({"a": F.xxhash64("text"), "b": F.xxhash64("key", "text")})
    matches = (_repeated(named, least).groupBy("a", "b")
               .agg(F.collect_set(F.struct("first", "last")).alias("matches")))
    joined = named.join(matches, ["a", "b"], "left")
    return annotate(joined, ["text", "matches"],
                    "n_words long, n_removed long, kept string, repeats array<struct<start:int,end:int>>",
                    _cut_all, keep=["key"]).withColumnRenamed("key", key)
