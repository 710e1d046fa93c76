"""Removal of repeated passages against brute force."""

import random
import re
from collections import Counter

import pytest

from meterwise.llm import queries, repeats
from tests.conftest import assert_same_rows, tables_dir


def _brute_force(texts, least):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    passages = Counter(tuple(w[i: i + least]) for w in words for i in range(len(w) - least + 1))
    out = []
    for w in words:
        covered = [False] * len(w)
        for i in range(len(w) - least + 1):
            if passages[tuple(w[i: i + least])] > 1:
                covered[i: i + least] = [True] * least
        out.append((len(w), sum(covered), " ".join(x for x, gone in zip(w, covered) if not gone)))
    return out


@pytest.mark.parametrize("least", [5, 10, 35])
def test_repeats_match_brute_force(spark, least):
    rng = random.Random(least)

    def text(n):
        return [f"w{rng.randrange(400)}" for _ in range(n)]

    shared = [text(rng.randrange(least - 2, least + 60)) for _ in range(6)]
    texts = [None, "", " \t ", "a " * 200, "a b " * 100, "\x1cx\x0b\x0cé b " * 60, "x" * 50_000, "one " * (least - 1)]
    for _ in range(150):
        own = text(rng.randrange(1, 200))
        for _ in range(rng.randrange(3)):  # passages that start and end anywhere
            passage, at = rng.choice(shared), rng.randrange(len(own))
            own[at:at] = passage[rng.randrange(len(passage) // 2):]
        texts.append("  ".join(own) + rng.choice(["", " ", "\n"]))
    texts += texts[8:12]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(5)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, least=least).collect()}
    assert [(found[i].n_words, found[i].n_removed, found[i].kept) for i in range(len(texts))] == _brute_force(texts, least)
    for r in found.values():
        assert sum(x.end - x.start for x in r.repeats) == r.n_removed


def test_repeated_rows_and_null_keys(spark):
    """Equal rows repeat each other; rows that share a key only don't."""
    long, other = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(None, long), (None, other), (1, other + " end"), (2, "short"), (2, "short")]
    out = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_removed) for r in out.collect()) == [(0, 0), (0, 40), (1, 40), (2, 0), (2, 0)]
    out = repeats.remove_repeats(spark.createDataFrame([(None, long)] * 3, "doc_id long, text string"))
    assert [r.n_removed for r in out.collect()] == [40] * 3
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeated_passages_match_sql(spark, folder):
    out = queries.repeated_passages(spark, tables_dir(folder)).drop("repeats")
    assert_same_rows(out, tables_dir(folder), queries.REPEATED_PASSAGES_SQL)
