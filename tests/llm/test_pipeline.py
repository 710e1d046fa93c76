"""The corpus pipeline's stages, and the whole run, on small made-up documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from meterwise.llm import mixing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], COLUMNS)


def _text(rng, n=60):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def _odd_rows():
    """Null and repeated ids, null, empty and short texts, and repeated rows."""
    rng = random.Random(1)
    same_id = [(7, _text(rng), "a"), (7, _text(rng), "a"), (None, _text(rng), None), (None, _text(rng), "b")]
    short = [(100, "hello world", "a"), (101, "one", "b"), (102, "a b c", None), (103, "", "a"), (104, None, "a"), (None, None, "a")]
    return [*same_id, *short, same_id[0], same_id[2], *((i, _text(rng), "ab"[i % 2]) for i in range(200, 260))]


def test_every_different_document_stays(spark):
    rows = _odd_rows()
    out = corpus_pipeline.one_of_each(spark, _documents(spark, rows), "")
    assert sorted(map(str, ((r.doc_id, r.text, r.source) for r in out.collect()))) == sorted(map(str, set(rows)))


def test_one_near_duplicate_of_each_stays(spark):
    rng = random.Random(2)
    base = _text(rng, 300)
    rows = [(i, base + f" end{i}", "a") for i in range(20)] + [(1, _text(rng), "a"), (None, base, "b")]
    out = corpus_pipeline.one_of_each(spark, _documents(spark, rows), "").collect()
    assert len(out) == 2 and sum(r.text.startswith(base) for r in out) == 1


def test_mixed_documents_meet_their_targets(spark):
    rng = random.Random(3)
    rows = [(None, _text(rng, 20), "a") for _ in range(200)] + [(i, _text(rng, 20), "b") for i in range(200)]
    rows += [(5, "again " * 20, "b")] * 50 + _odd_rows()
    docs = _documents(spark, rows)
    wanted = Counter()
    for r in mixing.mix(docs).collect():
        wanted[r.source] = r.target
    taken = Counter()
    for r in corpus_pipeline.mixed_sources(spark, docs, "").collect():
        taken[r.source] += len((r.text or "").split())
    for source, target in wanted.items():
        assert taken[source] == pytest.approx(target, abs=60)


def test_clean_documents_pass_the_filters(spark, monkeypatch, tmp_path):
    docs = _documents(spark, _odd_rows())
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    with_letters = docs.where("text RLIKE '[a-z]'").count()
    assert corpus_pipeline.known_language(spark, docs, str(tmp_path)).count() == with_letters
    assert corpus_pipeline.not_toxic(spark, docs, str(tmp_path)).count() == docs.count()


@pytest.mark.parametrize("rows", [_odd_rows(), []])
def test_whole_run(spark, tmp_path, rows):
    _documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(pieces) == bool(rows)
    assert {p.doc_id for p in pieces} <= {i for i, t, _ in rows if t}
