"""Near-duplicate documents by DartMinHash signatures.

A document is a weighted set: its runs of five words, weighing as often as they
occur.  Darts are thrown at each unit of an element's weight, at times and at
signature coordinates that follow from a hash of the unit; each coordinate keeps
its earliest dart.  Two documents agree in a coordinate with a probability equal
to their weighted Jaccard similarity.  The time limit is set so that a document
gets about the same number of darts whatever its length, and a long document's
elements are mostly passed over with one comparison.

Documents that agree in a whole band of coordinates meet in a bucket.  Connected
documents form a class, so two members of a bucket are compared unless they are
connected already: each meets the bucket's leaders first, the documents that
resembled no earlier one, and large groups of copies cost a comparison for each
member rather than for each pair.  A large bucket is split into parts; once these
are connected as far as their leaders resemble each other, the members outside its
largest class are compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.session import checkpointed

from .words import batches_of_texts, find_words, mix, utf8

#: Words in a run.
RUN = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 6
#: Coordinates of a signature; those beyond the bands sharpen the estimate.
COORDINATES = 256
#: Members of a bucket that one task compares with each other, about.
BUCKET_ROWS = 2000
#: The estimate that counts as ``SIMILARITY``: one and a half standard errors less,
#: so that nine of ten pairs at the very limit are found.
ESTIMATE = SIMILARITY - 1.5 * (SIMILARITY * (1 - SIMILARITY) / COORDINATES) ** 0.5
#: Texts signed together, at most; short ones get many darts for each word.
TEXTS_AT_ONCE = 32

_DARTS = COORDINATES * (np.log(COORDINATES) + 3)
_TEXT_BITS = np.uint64(16)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _elements(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Units of weight: for each the text it belongs to and a hash of its run of
    words and of how many equal runs come before.

    A text of fewer than five words is one run, and one without any word stands
    for itself as it is.
    """
    words = find_words(texts)
    h, count = words.hashes(), np.diff(words.first)
    run, ahead = np.zeros(len(h), np.uint64), np.append(h, np.zeros(RUN, np.uint64))
    for i in range(RUN):
        run = (run + ahead[i: i + len(h)]) * _GOLDEN
    whole = np.flatnonzero((np.arange(len(h)) + RUN <= np.repeat(words.first[1:], count)))
    owner, run = [words.text[whole]], [run[whole]]
    short = np.flatnonzero(count < RUN)
    raw, offsets = utf8(texts)
    for i in short:
        own = h[words.first[i]: words.first[i + 1]]
        source = own.tobytes() if len(own) else b"as it is" + raw[offsets[i]: offsets[i + 1]].tobytes()
        padded = np.frombuffer(source + b"\0" * (-len(source) % 8), np.uint64)
        weights = np.cumprod(np.full(len(padded) + 1, _GOLDEN))[::-1]
        run.append(np.atleast_1d((np.append(padded, np.uint64(len(source))) * weights).sum(dtype=np.uint64)))
        owner.append(np.atleast_1d(i))
    owner, run = np.concatenate(owner).astype(np.uint64), mix(np.concatenate(run))
    keys = np.sort((owner << (np.uint64(64) - _TEXT_BITS)) | (run >> _TEXT_BITS))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    place = np.arange(len(keys))
    before = place - np.maximum.accumulate(np.where(new, place, 0))
    return (keys >> (np.uint64(64) - _TEXT_BITS)).astype(np.int64), mix((keys << _TEXT_BITS) + before.astype(np.uint64))


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the time of each coordinate's earliest dart, and two sums of
    element hashes, which are equal for equal weighted sets."""
    owner, element = _elements(texts)
    n = len(texts)
    starts = np.searchsorted(owner, np.arange(n))
    prints = np.stack([np.add.reduceat(mix(element + np.uint64(i)), starts) for i in (11, 12)], axis=1)
    earliest = np.full((n, COORDINATES), np.inf)
    limit = _DARTS / np.bincount(owner, minlength=n)
    todo = np.ones(n, bool)
    while todo.any():
        # the darts of each unit of weight and of time are a chain of their own
        units = np.arange(len(owner)) if todo.all() else np.flatnonzero(todo[owner])
        spans = np.ceil(limit).astype(np.int64)[owner[units]]
        alive = np.repeat(units, spans)
        begin = np.arange(len(alive)) - np.repeat(np.cumsum(spans) - spans, spans)
        last = np.minimum(limit[owner[alive]], begin + 1)
        chain = mix(element[alive] + begin.astype(np.uint64) * _GOLDEN)
        time = begin.astype(np.float64)
        while len(alive):
            time = time - np.log(((chain >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            hit = time < last
            alive, time, last, chain = alive[hit], time[hit], last[hit], chain[hit]
            coordinate = ((mix(chain + np.uint64(1)) >> np.uint64(32)) * np.uint64(COORDINATES) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(earliest.reshape(-1), owner[alive] * COORDINATES + coordinate, time)
            chain = mix(chain + _GOLDEN)
        todo = np.isinf(earliest).any(axis=1)
        limit = limit * 2
    return earliest, prints


def _sign(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        for first, last in batches_of_texts(texts):
            for at in range(first, last, TEXTS_AT_ONCE):
                part = texts.slice(at, min(last, at + TEXTS_AT_ONCE) - at)
                times, prints = signatures(part)
                # without the last bits, in which logarithms may differ between processors
                bits = (times.view(np.uint64) + np.uint64(1 << 11)) >> np.uint64(12)
                bands = np.zeros((len(part), BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    bands = (bands + bits[:, i: BANDS * BAND_ROWS: BAND_ROWS]) * _GOLDEN
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                # eight bits tell two darts apart but for one pair in 256
                short = (mix(bits) >> np.uint64(56)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(part)),
                    pa.array(prints[:, 0].view(np.int64)), pa.array(prints[:, 1].view(np.int64)),
                    pa.array([x.tobytes() for x in short], pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                    names=[key, "print_a", "print_b", "signature", "bands"])


def _alike(known: np.ndarray, rows: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Those of ``rows`` whose signatures in ``known`` resemble ``own``."""
    least = ESTIMATE + (1 - ESTIMATE) / 256  # with the chance matches
    return rows[(known[rows] == own).mean(axis=1) >= least] if len(rows) else rows


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each part of a bucket, which come sorted.

    A member that resembles no earlier one becomes a leader and is linked to itself,
    with its signature.  Others are linked to one of each group of connected members
    that they resemble.
    """
    bucket, members, known = None, [], np.zeros((16, COORDINATES), np.uint8)
    group = np.zeros(16, np.int64)  # of each member, the same for connected ones
    leads = np.zeros(16, bool)
    for batch in batches:
        out: list[tuple] = []
        for b, part, member, signature in zip(*(c.to_pylist() for c in batch.columns)):
            if (b, part) != bucket:
                bucket, members = (b, part), []
            n = len(members)
            if n == len(known):
                known, group, leads = (np.concatenate([x, np.zeros_like(x)]) for x in (known, group, leads))
            own = np.frombuffer(signature, np.uint8)
            alike = _alike(known, np.flatnonzero(leads[:n]), own)
            # then those that the leaders found don't connect already
            others = np.flatnonzero(~leads[:n] & ~np.isin(group[:n], group[alike]))
            alike = np.concatenate([alike, _alike(known, others, own)])
            groups, one_of_each = np.unique(group[alike], return_index=True)
            out += [(b, member, members[i], None) for i in alike[one_of_each]]
            if len(groups) > 1:
                group[:n][np.isin(group[:n], groups)] = groups[0]
            known[n], group[n], leads[n] = own, groups[0] if len(groups) else n, not len(groups)
            members.append(member)
            if leads[n]:
                out.append((b, member, member, signature))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], batch.schema.field(2).type),
             pa.array(columns[2], batch.schema.field(2).type), pa.array(columns[3], pa.binary())],
            names=["bucket", "member", "leader", "signature"])


def _links(members: DataFrame) -> DataFrame:
    """Links within the buckets of ``members`` (bucket, part, member, signature)."""
    kind = members.schema["member"].dataType.simpleString()
    return (members.select("bucket", "part", "member", "signature").repartition("bucket", "part")
            .sortWithinPartitions("bucket", "part", F.xxhash64("bucket", "member"), "member")
            .mapInArrow(_link, f"bucket long, member {kind}, leader {kind}, signature binary"))


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the classes of members that resemble each other.

    In each meeting the members that ``stay`` come first; all that follow are
    compared with those of other classes, unless these are connected by then.
    """
    meeting, known, roots = None, [], []
    for batch in batches:
        out: list[tuple] = []
        for *here, stays, root, signature in zip(*(c.to_pylist() for c in batch.columns)):
            if here != meeting:
                meeting, known, roots = here, [], []
            own = np.frombuffer(signature, np.uint8)
            if stays:
                known.append(own)
                roots.append(root)
                continue
            if isinstance(known, list):
                number = {r: i for i, r in enumerate(dict.fromkeys(roots))}
                known, place = np.array(known), np.array([number[r] for r in roots], np.int64)
                group = np.arange(len(number))  # of each class, the same for connected ones
            mine = number.setdefault(root, len(number))
            if mine == len(group):
                group = np.append(group, mine)
            for i in _alike(known, np.flatnonzero(group[place] != group[mine]), own):
                if group[place[i]] != group[mine]:
                    out.append((root, roots[i]))
                    group[group == group[place[i]]] = group[mine]
        yield pa.RecordBatch.from_arrays([pa.array(c, batch.schema.field("root").type) for c in list(zip(*out)) or [()] * 2],
                                         names=["member", "leader"])


def _links_across(members: DataFrame) -> DataFrame:
    """Links between the classes that members of a bucket have so far, from
    ``members`` (bucket, root, member, signature).

    Whoever is outside the bucket's largest class meets all its members, in blocks
    of bounded size.
    """
    kind = members.schema["root"].dataType.simpleString()
    largest = (members.groupBy("bucket", "root").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.sum("n").alias("members"),
                                      (F.sum("n") - F.max("n")).alias("outside")).where("outside > 0"))
    parts, blocks = (F.ceil(F.col(c) / BUCKET_ROWS) for c in ("members", "outside"))
    draw = F.xxhash64("member")
    known = members.join(largest, "bucket")

    def all_of(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    staying = known.where("root != largest").select(
        "bucket", all_of(parts).alias("part"), F.pmod(draw, blocks).alias("block"), F.lit(True).alias("stays"), "root", "signature")
    coming = known.select(
        "bucket", F.pmod(draw, parts).alias("part"), all_of(blocks).alias("block"), F.lit(False).alias("stays"), "root", "signature")
    return (staying.union(coming).repartition("bucket", "part", "block")
            .sortWithinPartitions("bucket", "part", "block", F.desc("stays"))
            .mapInArrow(_connect, f"member {kind}, leader {kind}"))


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each one's connected component, as ``member`` and ``root``.

    ``links`` has columns ``member`` and ``leader``.  Every round hangs each
    member's larger and then its smaller neighbours on the smallest one, until
    all hang on their root; the number of rounds grows with the logarithm of the
    longest chain.
    """
    edges = checkpointed(_downward(links.select(F.col("member").alias("a"), F.col("leader").alias("b"))))
    state = _summary(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        edges = _downward(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = checkpointed(_downward(edges.join(low, "a").select("b", "low").union(low)))
        before, state = state, _summary(edges)
        if state == before:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("root"))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _downward(pairs: DataFrame) -> DataFrame:
    """Each pair of different members once, the larger one first."""
    a, b = pairs.columns
    return pairs.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def find_classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose runs of five words have a similarity of 0.8 or more.

    Returns ``key``, ``class_id`` (the smallest key of the class) and
    ``class_size``, a row for each row of ``documents``.  Letter case and
    punctuation don't count.  Texts without any word are alike if they are equal,
    such as two empty ones.  A document with a null text is a class of its own, and
    one with a null key has a null class of size 1.  The similarity is estimated
    from 256 coordinates, with a standard error of 0.025.
    """
    named = documents.select(F.col(f"`{key}`").alias("member"), F.col(f"`{text}`").alias("text"))
    kind = named.schema["member"].dataType.simpleString()
    signed = checkpointed(named.where("member IS NOT NULL AND text IS NOT NULL").mapInArrow(
        lambda batches: _sign(batches, "member"),
        f"member {kind}, print_a long, print_b long, signature binary, bands array<long>"))

    # equal weighted sets first: one member stands for all
    sets = signed.groupBy("print_a", "print_b").agg(F.min("member").alias("first"))
    copies = checkpointed(signed.select("member", "print_a", "print_b").join(sets, ["print_a", "print_b"]).select("member", "first"))
    firsts = signed.join(copies.where("member = first").select("member").distinct(), "member", "left_semi")

    banded = firsts.select("member", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    meeting = checkpointed(banded.join(shared, "bucket").select(
        "bucket", "member", F.pmod(F.xxhash64("member"), F.ceil(F.col("members") / BUCKET_ROWS)).alias("part")))
    members = meeting.join(firsts.select("member", "signature"), "member")
    within = checkpointed(_links(members))
    # the leaders of a large bucket's parts meet once more
    split = meeting.where("part > 0").select("bucket").distinct()
    across = _links(within.where("signature IS NOT NULL").join(split, "bucket", "left_semi").withColumn("part", F.lit(0)))
    links = within.select("member", "leader").union(across.select("member", "leader"))

    roots = components(links)
    if not split.isEmpty():
        known = (members.join(split, "bucket", "left_semi").join(roots, "member", "left")
                 .select("bucket", "member", "signature", F.coalesce("root", "member").alias("root")))
        higher = components(_links_across(checkpointed(known)))
        # only roots are linked, and they have no row in roots
        roots = (roots.join(higher.select(F.col("member").alias("root"), F.col("root").alias("higher")), "root", "left")
                 .select("member", F.coalesce("higher", "root").alias("root")).union(higher))
    classes = checkpointed(
        copies.join(roots.withColumnRenamed("member", "first"), "first", "left")
        .select("member", F.coalesce("root", "first").alias("class_id")))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    alone = named.where("member IS NULL OR text IS NULL").select(
        "member", F.col("member").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return (classes.join(sizes, "class_id").select("member", "class_id", "class_size").union(alone)
            .withColumnRenamed("member", key))
