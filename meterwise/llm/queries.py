"""Jobs over the tables of a lake folder, each with production settings.

Every job takes the session and the folder.  Classifiers learn from some folds of
the rows only, so that the others tell how good they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.sources.lake import read_table

from . import (bit_sliced, chat_template, language, licenses, mixing, near_duplicates, neighbours, packing, quality,
               repeats, toxicity)
from .sampling import fold


def highest_products(spark: SparkSession, tables: str) -> DataFrame:
    """For every 20th embedding the 20 others with the highest inner product."""
    vectors = read_table(spark, tables, "embeddings")
    return bit_sliced.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return (mixing.mix(read_table(spark, tables, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from four of five folds of the labelled documents."""
    return toxicity.fit(documents, labels.where(fold(F.col("doc_id"), 5) != 0))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, with its offending sentences."""
    documents = read_table(spark, tables, "documents")
    model = toxicity_model(documents, read_table(spark, tables, "labels"))
    return toxicity.detect(documents, model, keep=["doc_id"]).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "offending")


def language_model(documents: DataFrame) -> language.LanguageModel:
    """Learn from four of five folds of the documents."""
    return language.fit(documents.where(fold(F.col("doc_id"), 5) != 0))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's most probable language."""
    documents = read_table(spark, tables, "documents")
    return language.identify(documents, language_model(documents), keep=["doc_id"]).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality, learned from good examples in three of four folds.

    The class prior is the share of good documents among the labelled ones.
    """
    documents = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").where((fold(F.col("doc_id"), 4) != 2) & F.col("quality").isNotNull())
    prior = labels.agg(F.avg("quality")).first()[0]
    model = quality.fit(documents, labels.where("quality = 1"), prior) if prior is not None else None
    return quality.rate(documents, model, keep=["doc_id"]).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the result."""
    return chat_template.read_back(chat_template.format_conversations(conversations))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 ids.

    The tokenizer file is looked for in the folder that TOKENIZER_DIR names.
    """
    return pack_documents(read_table(spark, tables, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    return packing.pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return near_duplicates.find_classes(read_table(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For every 50th embedding the five nearest others."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def license_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every license text or notice in the documents."""
    return licenses.scan_licenses(read_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return repeats.remove_repeats(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "repeats")


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), []) AS words FROM documents),
starts AS (SELECT doc_id, i, md5(array_to_string(words[i:i + 34], ' ')) AS passage
           FROM texts, unnest(range(1, len(words) - 33)) AS t(i)),
again AS (SELECT passage FROM starts GROUP BY passage HAVING count(*) > 1),
covered AS (SELECT DISTINCT doc_id, i + k AS i FROM starts JOIN again USING (passage), range(35) AS t(k)),
kept AS (SELECT doc_id, string_agg(words[i], ' ' ORDER BY i) AS text, count(*) AS n
         FROM (SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS i FROM texts) ANTI JOIN covered USING (doc_id, i)
         GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, CAST(len(words) - coalesce(n, 0) AS BIGINT) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""
