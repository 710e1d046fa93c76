"""Language, toxicity and quality on small made-up texts."""

import random

import pytest

import corpus_pipeline
from meterwise.llm import language, quality, toxicity

ODD = [(900, None), (901, ""), (902, " \n "), (903, "12345 !!"), (904, "word " * 30_000), (905, "ß"), (905, "ß")]
WORDS = {"en": "the of and to in is was for that with on".split(), "de": "der die und das nicht mit ist ein auf für".split()}


def _texts(spark, n=120):
    """Made-up sentences; every tenth document has one insulting sentence."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        lang = ("en", "de")[i % 2]
        sentences = [" ".join(rng.choices(WORDS[lang], k=8)) for _ in range(6)]
        if i % 10 < 2:
            sentences[rng.randrange(6)] = "you are a total blockhead " + rng.choice(WORDS[lang])
        rows.append((i, ". ".join(sentences) + ".", lang, int(i % 10 < 2), "kept"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, score string")


def _odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def test_languages(spark):
    docs = _texts(spark)
    model = language.fit(docs.where("doc_id >= 40"))
    out = language.identify(docs.where("doc_id < 40"), model)
    assert out.columns == [*docs.columns, "lang_pred", "lang_score"]
    assert all(r.lang == r.lang_pred and r.score == "kept" for r in out.collect())


def test_rare_languages_are_learned(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('text ', id) AS text", "concat('language ', id) AS lang")
    assert len(language.fit(docs).languages) == 300


def test_texts_without_a_letter_have_no_language(spark):
    out = language.identify(_odd(spark), language.fit(_texts(spark))).collect()
    assert [r.lang_pred == "und" for r in sorted(out, key=lambda r: r.doc_id)] == [True] * 4 + [False] * 3
    empty = language.fit(_texts(spark).limit(0))
    assert {r.lang_pred for r in language.identify(_odd(spark), empty).collect()} == {"und"}


def test_corpus_without_language_labels_keeps_its_texts(spark):
    docs = _odd(spark).selectExpr("*", "CAST(NULL AS string) AS lang")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [904, 905, 905]


def test_toxic_sentences_are_found_from_document_labels(spark):
    docs = _texts(spark)
    model = toxicity.fit(docs, docs.where("doc_id >= 40"))
    for r in toxicity.detect(docs.where("doc_id < 40"), model).collect():
        assert (r.toxicity >= 0.5) == bool(r.toxic)
        assert len(r.offending) == r.toxic
        for s in r.offending:
            assert r.text[s.start: s.end].startswith("you are a total blockhead")


def test_toxicity_of_odd_texts_and_without_labels(spark):
    docs = _texts(spark)
    for labels in (docs, docs.where("toxic = 0"), docs.limit(0)):
        out = toxicity.detect(_odd(spark), toxicity.fit(docs, labels)).collect()
        assert len(out) == len(ODD) and all(0 <= r.toxicity < 0.5 for r in out)


def test_quality_from_positive_and_unlabelled_texts(spark):
    rng = random.Random(5)
    good = [(i, ". ".join(" ".join(rng.choices(WORDS["en"], k=8)) for _ in range(5)), 1) for i in range(300)]
    bad = [(1000 + i, " ".join(f"{w.upper()}!!" for w in rng.choices(WORDS["en"], k=40)), 0) for i in range(100)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit(docs, docs.where("quality = 1 AND doc_id % 3 = 0"), prior=0.75)
    out = quality.rate(docs.where("doc_id % 3 != 0"), model, keep=["doc_id", "quality"])
    assert out.columns == ["doc_id", "quality"]  # an earlier column of this name is replaced
    assert all((r.quality >= 0.7) == (r.doc_id < 1000) for r in out.collect())
    assert all(0 <= r.quality <= 1 for r in quality.rate(_odd(spark), model).collect())
    assert {r.quality for r in quality.rate(_odd(spark), quality.fit(docs, docs.limit(0), 0.5)).collect()} == {0.5}


@pytest.mark.parametrize("measure", [lambda t: quality.shape(t)])
def test_measures_of_no_text(measure):
    import pyarrow as pa
    assert measure(pa.array([], pa.string())).shape == (0, len(quality.MARKS) + 7)
