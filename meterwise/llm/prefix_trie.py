"""The trie of conversation prefixes, which shows what a prefix cache can save.

Conversations that begin with the same turns share a path from the root.  Each task
builds a z-fast trie of the conversations it holds.  A path without a fork is one
compacted node, filed under the digest of its prefix at its handle: of the depths
that the node spans, the one that the highest power of two divides.  A conversation
finds the node in which it leaves the trie by a binary search over such depths, with
as many lookups as its length has binary digits, and forks the node there.

A task hands on its trie with the edges expanded, a row for each prefix, and Spark
adds up the rows of all tasks.  So a conversation that occurs a million times, or a
first turn that starts most of them, is one row from each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterwise.session import checkpointed

#: Bytes of a prefix's digest.
DIGEST = 16
#: Turns of the conversations that one trie holds; then a task begins another one.
TURNS_AT_ONCE = 200_000
#: Conversation keys that are joined to one text before it is hashed.
KEYS_AT_ONCE = 10_000

_EMPTY = bytes(DIGEST)


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


def prefix(path: bytes, depth: int) -> bytes:
    """The digest of the first ``depth`` turns of a path."""
    return path[DIGEST * (depth - 1): DIGEST * depth] if depth else _EMPTY


class Node:
    """Prefixes with more than ``above`` and up to ``depth`` turns, without a fork
    or the end of a conversation before the last of them."""

    __slots__ = ("path", "above", "depth", "children", "members", "smallest", "sums")

    def __init__(self, path: bytes, above: int, depth: int) -> None:
        self.path, self.above, self.depth = path, above, depth
        self.children: dict[bytes, Node] = {}
        self.clear()

    def clear(self) -> None:
        """No conversation ends here."""
        self.members, self.smallest, self.sums = 0, None, None

    def add(self, members: int, smallest: object, sums: np.ndarray) -> None:
        self.members += members
        self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)
        self.sums = sums if self.sums is None else self.sums + sums


class ZFastTrie:
    """A z-fast trie of paths; a path is the joined digests of all of a conversation's prefixes."""

    def __init__(self) -> None:
        self.root = Node(b"", -1, 0)
        self.nodes = [self.root]
        self.by_handle: dict[bytes, Node] = {}

    def exit_node(self, path: bytes) -> Node:
        """The node in which a path ends or leaves the trie."""
        length = len(path) // DIGEST
        node, low, high = self.root, 0, length
        while low < high:
            middle = two_fattest(low, high)
            found = self.by_handle.get(prefix(path, middle))
            if found is None:
                high = middle - 1
            elif found.depth > length or prefix(found.path, found.depth) != prefix(path, found.depth):
                return found
            else:
                node, low = found, found.depth
        return node.children.get(prefix(path, node.depth + 1), node) if node.depth < length else node

    def insert(self, path: bytes, conversation: object, sums: np.ndarray) -> None:
        """Add a conversation.  ``sums`` has a column for every depth from 0, whose
        numbers are added up over the conversations that share a prefix."""
        node, length = self.exit_node(path), len(path) // DIGEST
        low, high = node.above, min(length, node.depth)
        while low < high:  # the last prefix that both share
            middle = (low + high + 1) // 2
            low, high = (middle, high) if prefix(path, middle) == prefix(node.path, middle) else (low, middle - 1)
        if low < node.depth:
            self._fork(node, low)
        if low < length:
            node = self._append(node, Node(path, low, length))
        node.add(1, conversation, sums)

    def _fork(self, node: Node, depth: int) -> None:
        """Let ``node`` end at ``depth``, with the rest of it as its child."""
        rest = Node(node.path, depth, node.depth)
        rest.children, node.children, node.depth = node.children, {}, depth
        rest.members, rest.smallest, rest.sums = node.members, node.smallest, node.sums
        node.clear()
        self._append(node, rest)
        self._file(node)

    def _append(self, node: Node, child: Node) -> Node:
        node.children[prefix(child.path, child.above + 1)] = child
        self.nodes.append(child)
        self._file(child)
        return child

    def _file(self, node: Node) -> None:
        self.by_handle[prefix(node.path, two_fattest(node.above, node.depth))] = node

    def expand(self) -> Iterator[tuple]:
        """Every prefix: its digest, its parent's, depth, conversations, the smallest
        of them, and the sums over them.  The trie can't be used afterwards."""
        for node in sorted(self.nodes, key=lambda n: -n.depth):
            for child in node.children.values():
                node.add(child.members, child.smallest, child.sums[:, : node.depth + 1])
            for depth in range(node.above + 1, node.depth + 1 if node.members else 0):
                yield (prefix(node.path, depth), prefix(node.path, depth - 1) if depth else None, depth,
                       node.members, node.smallest, *node.sums[:, depth].tolist())


def _batches(rows: Iterator[tuple], schema: pa.Schema, at_once: int = 10_000) -> Iterator[pa.RecordBatch]:
    ready: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)

    for row in rows:
        ready.append(row)
        if len(ready) == at_once:
            yield batch()
            ready = []
    if ready:
        yield batch()


def _each(run: Callable[[Iterator[tuple]], Iterator[tuple]], df: DataFrame, fields: str) -> DataFrame:
    """Pass the rows of each partition through ``run``, in order."""
    schema = to_arrow_schema(StructType.fromDDL(fields))
    return df.mapInArrow(
        lambda batches: _batches(run(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), schema), fields)


def _paths(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Each conversation's path and the bytes of its texts, from its turns in order."""
    for conversation, own in groupby(turns, lambda r: r[0]):
        path, sizes, digest = [], [], _EMPTY
        for _, is_turn, _, role, text in own:
            if is_turn:
                role, text = role.encode(), text.encode()
                digest = blake2b(b"%s%d:%s%s" % (digest, len(role), role, text), digest_size=DIGEST).digest()
                path.append(digest)
                sizes.append(len(text))
        yield conversation, b"".join(path), digest, sizes


def _prefixes(conversations: Iterator[tuple]) -> Iterator[tuple]:
    """Prefixes of a task's conversations, from (conversation, path, sums) rows."""
    trie, turns = ZFastTrie(), 0
    for conversation, path, sums in conversations:
        trie.insert(path, conversation, sums)
        turns += len(path) // DIGEST + 1
        if turns >= TURNS_AT_ONCE:
            yield from trie.expand()
            trie, turns = ZFastTrie(), 0
    yield from trie.expand()


def _count(rows: Iterator[tuple]) -> Iterator[tuple]:
    return _prefixes((c, path, np.zeros((0, len(path) // DIGEST + 1), np.int64)) for c, path in rows)


def _sum_up(rows: Iterator[tuple]) -> Iterator[tuple]:
    """For each prefix, leaves and saved bytes in the subtree below it, as far as
    they belong to conversations of this task."""
    def sums(sizes: list[int], own: list[dict]) -> np.ndarray:
        values = np.zeros((2, len(sizes) + 1), np.int64)
        for node in own:
            depth = node["depth"]
            values[:, depth] = node["leaf"], (node["n_convs"] - 1) * sizes[depth - 1] if depth else 0
        return values[:, ::-1].cumsum(axis=1)[:, ::-1]

    found = _prefixes((c, path, sums(sizes, own)) for c, path, sizes, own in rows)
    return ((p, leaves, saved) for p, _, _, _, _, leaves, saved in found)


def _joined_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
    for end, own in groupby(rows, lambda r: r[0]):
        while keys := [k for _, k in islice(own, KEYS_AT_ONCE)]:
            yield end, keys[0], ",".join(map(str, keys))


def _hashed_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
    for end, own in groupby(rows, lambda r: r[0]):
        digest = sha256()
        for i, (_, _, keys) in enumerate(own):
            digest.update(f",{keys}".encode() if i else keys.encode())
        yield end, digest.hexdigest()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """Every distinct prefix of the conversations, as a node of their trie.

    The rows of ``turns`` with one ``key`` are a conversation, ordered by ``turn``,
    null first, then by role and text; repeated rows are turns of their own.  Null
    roles and texts are empty.  ``conversations`` may name further keys, of
    conversations without turns.  Rows without a key are left out.

    Returns for each node ``key`` (the smallest of its members, the conversations
    that begin with it), ``depth`` (its turns; 0 for the root, which is there if any
    conversation is), ``parent`` (its parent's ``key``), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree),
    ``saved_tokens`` (bytes of text in its subtree that a cache of prefixes needn't
    read again) and ``ends_sha256`` (a digest of the members that end here).  A
    conversation takes 24 bytes of memory a turn; its texts are read one at a time.
    """
    rows = turns.select(F.col(f"`{key}`").alias("key"), F.lit(True).alias("is turn"), F.col(f"`{turn}`").alias("turn"),
                        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(f"`{key}`").alias("key"), F.lit(False).alias("is turn")),
                                allowMissingColumns=True)
    rows = rows.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "turn", "role", "text")
    kind = rows.schema["key"].dataType.simpleString()
    paths = checkpointed(_each(_paths, rows, f"key {kind}, path binary, end binary, sizes array<long>"))

    found = (_each(_count, paths.select("key", "path"), f"node binary, above binary, depth long, n_convs long, key {kind}")
             .groupBy("node").agg(F.first("above").alias("above"), F.first("depth").alias("depth"),
                                  F.sum("n_convs").alias("n_convs"), F.min("key").alias("key")))
    found = checkpointed(found)
    children = found.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = checkpointed(found.join(children, "node", "left").fillna(0, "n_children"))

    # each node belongs to its smallest member, which brings it to all nodes above
    own = nodes.groupBy("key").agg(F.collect_list(F.struct(
        "depth", "n_convs", (F.col("n_children") == 0).cast("int").alias("leaf"))).alias("own"))
    below = (_each(_sum_up, paths.join(own, "key").select("key", "path", "sizes", "own"), "node binary, n_leaves long, saved_tokens long")
             .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))

    # keys in order, however many conversations end alike
    keys = _each(_joined_keys, paths.select("end", "key").repartitionByRange("end", "key").sortWithinPartitions("end", "key"),
                 f"node binary, first {kind}, keys string")
    ends = _each(_hashed_keys, keys.repartition("node").sortWithinPartitions("node", "first"), "node binary, ends_sha256 string")

    parents = nodes.select(F.col("node").alias("above"), F.col("key").alias("parent"))
    return (nodes.join(below, "node").join(ends, "node", "left").join(parents, "above", "left")
            .select(F.col("key").alias(key), "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
