"""The trie of conversation prefixes against brute force, with made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from meterwise.llm import prefix_trie


def _brute_force(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for p, own in members.items():
        below = [q for q in members if q[: len(p)] == p]
        childless = [q for q in below if not any(len(r) == len(q) + 1 and r[: len(q)] == q for r in below)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(p))
        out.add((min(own), len(p), min(members[p[:-1]]) if p else None, len(own),
                 sum(len(q) == len(p) + 1 for q in below), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("at_once", [7, 200_000])
def test_trie_matches_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(prefix_trie, "TURNS_AT_ONCE", at_once)
    monkeypatch.setattr(prefix_trie, "KEYS_AT_ONCE", 3)
    rng = random.Random(at_once)
    conversations = {i: [] for i in (5, 500)}
    for i in [*range(-3, 5), *range(6, 200)]:
        base = conversations[rng.choice([*conversations])]  # continue a part of an earlier one
        conversations[i] = base[: rng.randrange(len(base) + 1)] + [
            (rng.choice(["user", ""]), rng.choice(["é", "b", ""])) for _ in range(rng.choice([0, 1, 1, 2, 20]))]
    turns = [(c, n, r or None, t or None, "x") for c, own in conversations.items() for n, (r, t) in enumerate(own)]
    turns += [(None, 0, "user", "no key", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = [tuple(r) for r in prefix_trie.prefix_trie(df, ids).collect()]
    assert len(out) == len(set(out))
    assert set(out) == _brute_force(conversations)


def test_order_of_turns_and_nothing(spark):
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, -5, None, "a"), (2, None, "user", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = prefix_trie.prefix_trie(df).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in out) == [(0, 1, 2), (1, 1, 2), (2, 1, 1), (2, 2, 1), (3, 1, 1)]
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0


def test_search_meets_every_exit():
    """All paths over two turns, found where a plain walk down the trie finds them."""
    rng = random.Random(3)
    for _ in range(300):
        trie, known = prefix_trie.ZFastTrie(), set()
        for _ in range(rng.randrange(1, 12)):
            turns = rng.choices("ab", [5, 1], k=rng.randrange(12))
            path, digest = b"", b""
            for t in turns:
                digest = hashlib.blake2b(digest + t.encode(), digest_size=16).digest()
                path += digest
            node = trie.root
            while node.depth < len(turns):
                child = node.children.get(prefix_trie.prefix(path, node.depth + 1))
                if child is None:
                    break
                node = child
                if node.depth > len(turns) or prefix_trie.prefix(node.path, node.depth) != prefix_trie.prefix(path, node.depth):
                    break
            assert trie.exit_node(path) is node
            trie.insert(path, 0, prefix_trie.np.zeros((0, len(turns) + 1)))
            known |= {prefix_trie.prefix(path, d) for d in range(len(turns) + 1)}
        assert {row[0] for row in trie.expand()} == known
