"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept and is written and
read again in between, so a later failure doesn't repeat earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm import language, mixing, near_duplicates, queries, toxicity
from meterwise.session import checkpointed, scratch_dir
from meterwise.sources.lake import read_table


def _with_text(docs: DataFrame) -> DataFrame:
    """Each document as one value, so that new columns can't clash with its own, and its text."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: no text, or no letter in it."""
    model = queries.language_model(docs)
    if not model.languages:  # nothing to learn from, and every text would be undetermined
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(_with_text(docs), model, keep=["document"])
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("document.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.detect(_with_text(docs), model, keep=["document"]).where("toxicity < 0.5").select("document.*")


def _named(docs: DataFrame) -> DataFrame:
    """Each document with a number that follows from its id and text.  Ids may be
    missing or repeated; rows with the same number are the same document."""
    return _with_text(docs).withColumn("row", F.xxhash64("document.doc_id", "text"))


def _once(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``rows`` with one row for each number; ``counts`` tells which are repeated."""
    return rows if counts.where("n > 1").isEmpty() else rows.dropDuplicates(["row"])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near duplicates, and of repeated rows one."""
    rows = _named(docs)
    classes = near_duplicates.find_classes(rows, key="row").where("class_id = row")
    kept = checkpointed(classes.groupBy("row").agg(F.count("*").alias("n")))
    return _once(rows.join(kept, "row", "left_semi"), kept).select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources have their target shares."""
    rows = _named(docs)
    mix = mixing.mix(rows.select("row", "text", "document.source"), key="row")
    copies = checkpointed(mix.groupBy("row").agg(F.sum("copies").cast("int").alias("copies"), F.count("*").alias("n")))
    return (_once(rows, copies).join(copies.where("copies > 0"), "row")
            .select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; intermediate results go to
    the shared checkpoint folder."""
    result = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_dir(spark, f"corpus-stage-{i}")
        stage(spark, result, sf_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
