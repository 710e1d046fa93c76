"""Toxicity by multiple-instance learning.

Labels mark whole documents, but a document is toxic because of single
sentences.  Each sentence gets a probability from its words; a document is toxic
unless all its sentences are harmless (noisy-or).  Fitting the document labels
through that rule teaches the sentence scores, which then point out the
offending sentences.

Features are hashed words and word beginnings (for inflected and compound
words).  Only those that toxic documents hold significantly more often are kept,
so rare words of single documents teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.session import checkpointed

from .annotate import annotate
from .sampling import ROWS_PER_CLASS, class_sample
from .words import Words, batches_of_texts, find_words, mix

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
#: Bytes of a word's beginning that make a feature of their own.
PREFIX = 5
#: Standard errors by which a feature's share of toxic documents must exceed its
#: share of harmless ones; chance alone would pass fewer than one feature.
SIGNIFICANCE = 5.0
STEPS = 150
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class ToxicityModel:
    """A weight for each hashed feature, and what every sentence starts from."""

    weights: np.ndarray
    bias: float


@dataclass
class Sentences:
    """Sentences of several texts in order: each one's text, first word and summed weight."""

    text: np.ndarray
    first_word: np.ndarray
    logit: np.ndarray


def _features(words: Words) -> list[np.ndarray]:
    shift = np.uint64(64 - FEATURE_BITS)
    return [(h >> shift).astype(np.int64) for h in (words.hashes(), mix(words.hashes(PREFIX) + np.uint64(1)))]


def _sentence_starts(words: Words) -> np.ndarray:
    """The index of each sentence's first word."""
    ends = np.cumsum(_SENTENCE_ENDS[words.data])
    number = ends[words.start] if len(words.start) else np.zeros(0, np.int64)
    new = np.ones(len(number), bool)
    new[1:] = number[1:] != number[:-1]
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    return np.flatnonzero(new)


def _sentences(words: Words, model: ToxicityModel) -> Sentences:
    starts = _sentence_starts(words)
    if not len(starts):
        return Sentences(starts, starts, np.zeros(0))
    weight = sum(model.weights[f] for f in _features(words))
    return Sentences(np.searchsorted(words.first, starts, "right") - 1, starts,
                     np.add.reduceat(weight, starts, dtype=np.float64) + model.bias)


def _document_probability(logit: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One minus the product of (1 - sentence probability), in logarithms."""
    return -np.expm1(-np.bincount(owner, np.logaddexp(0, logit), n))


def fit(texts: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Learn sentence scores from ``labels``, which marks texts by ``key`` with 0 or 1.

    At most about ``per_class`` texts of each class are read, whole.  Null labels
    and texts are left out.  If a class is missing the model finds nothing toxic.
    """
    sample = class_sample(labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label"))
                          .where("label IN (0, 1)").distinct(), "label", "key", per_class)
    sample = checkpointed(
        texts.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
        .join(F.broadcast(sample), "key").select("text", "label").repartition(8))

    documents, holding = np.zeros(2), np.zeros((2, FEATURES))
    for r in sample.mapInArrow(_document_counts, "label int, documents long, counts binary").toLocalIterator():
        documents[r["label"]] += r["documents"]
        holding[r["label"]] += np.frombuffer(r["counts"], np.int32)
    harmless = ToxicityModel(np.zeros(FEATURES, np.float32), -20.0)
    if not documents.all():
        return harmless
    share = holding.sum(axis=0) / documents.sum()
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / documents).sum())
    telling = ((holding[1] / documents[1] - holding[0] / documents[0]) / error > SIGNIFICANCE) & (holding[1] >= 3)
    if not telling.any():
        return harmless

    shared = sample.sparkSession.sparkContext.broadcast(telling)
    bags = sample.mapInArrow(lambda batches: _telling_features(batches, shared.value),
                             "label int, sentences long, sentence binary, feature binary").collect()
    return _learn(bags, telling)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each class, its documents and how many of them hold each feature."""
    documents, holding = np.zeros(2, np.int64), np.zeros((2, FEATURES), np.int32)
    for batch in batches:
        labels = batch.column("label").to_numpy()
        documents += np.bincount(labels, minlength=2)
        for first, last in batches_of_texts(batch.column("text")):
            words = find_words(batch.column("text").slice(first, last - first))
            for features in _features(words):
                pairs = np.unique((words.text << FEATURE_BITS) | features)
                toxic = labels[first + (pairs >> FEATURE_BITS)] == 1
                for label in (0, 1):
                    holding[label] += np.bincount(pairs[toxic == label] & (FEATURES - 1), minlength=FEATURES).astype(np.int32)
    yield pa.RecordBatch.from_pydict({
        "label": pa.array([0, 1], pa.int32()), "documents": documents, "counts": [x.tobytes() for x in holding]})


def _telling_features(batches: Iterator[pa.RecordBatch], telling: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of sentences, and the telling features with their sentences."""
    for batch in batches:
        out: list[tuple[int, bytes, bytes]] = []
        for first, last in batches_of_texts(batch.column("text")):
            words = find_words(batch.column("text").slice(first, last - first))
            starts = _sentence_starts(words)
            sentence = np.searchsorted(starts, np.arange(len(words.start)), "right") - 1
            features = np.concatenate(_features(words))
            at = np.flatnonzero(telling[features])
            word = at % max(len(words.start), 1)
            owner = words.text[word]
            counts = np.diff(np.searchsorted(starts, words.first))
            before = np.searchsorted(starts, words.first[:-1])
            for i in range(last - first):
                own = owner == i
                out.append((int(counts[i]), (sentence[word[own]] - before[i]).astype(np.int32).tobytes(),
                            features[at[own]].astype(np.int32).tobytes()))
        sentences, sentence, feature = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(sentences, pa.int64()), pa.array(sentence, pa.binary()), pa.array(feature, pa.binary())],
            names=["label", "sentences", "sentence", "feature"])


def _learn(bags: list, telling: np.ndarray) -> ToxicityModel:
    """Gradient descent on the log loss of the noisy-or, both classes weighing alike."""
    column = np.cumsum(telling) - 1
    y = np.array([r["label"] for r in bags])
    plain = np.array([r["sentences"] for r in bags], float)  # sentences without a telling feature
    sentence, feature, owner = [], [], []
    total = 0
    for i, r in enumerate(bags):
        own, back = np.unique(np.frombuffer(r["sentence"], np.int32), return_inverse=True)
        plain[i] -= len(own)
        owner.append(np.full(len(own), i))
        sentence.append(back + total)
        feature.append(column[np.frombuffer(r["feature"], np.int32)])
        total += len(own)
    sentence, feature, owner = (np.concatenate(x).astype(np.int64) for x in (sentence, feature, owner))
    size = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1))
    w = np.concatenate([np.zeros(telling.sum()), [-4.0]])
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        z = np.bincount(sentence, w[feature], total) + w[-1]
        harmless = np.exp(-np.bincount(owner, np.logaddexp(0, z), len(y)) - plain * np.logaddexp(0, w[-1]))
        slope = size * np.where(y == 1, -harmless / np.maximum(1 - harmless, 1e-9), 1.0)
        dz = slope[owner] / (1 + np.exp(-z))
        g = np.append(np.bincount(feature, dz[sentence], len(w) - 1),
                      dz.sum() + (slope * plain).sum() / (1 + np.exp(-w[-1]))) + 1e-5 * w
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g**2
        w = w - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    weights = np.zeros(FEATURES, np.float32)
    weights[telling] = w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def detect(rows: DataFrame, model: ToxicityModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``offending`` to the columns in ``keep`` (all, if None).

    ``offending`` lists the sentences more likely toxic than not, as character
    positions in the text with their own probability.  Null texts and texts
    without words get 0 and no sentence.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        probability, offending = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for first, last in batches_of_texts(texts):
            words = find_words(texts.slice(first, last - first))
            found = _sentences(words, shared.value)
            probability[first:last] = _document_probability(found.logit, found.text, last - first)
            toxic = np.flatnonzero(found.logit > 0)
            if len(toxic):
                chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                last_word = np.append(found.first_word[1:], len(words.start)) - 1
                for i in toxic:
                    start = chars[words.offsets[found.text[i]]]
                    offending[first + found.text[i]].append({
                        "start": int(chars[words.start[found.first_word[i]]] - start),
                        "end": int(chars[words.end[last_word[i]]] - start),
                        "score": float(1 / (1 + np.exp(-found.logit[i])))})
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return [pa.array(probability), pa.array(offending, spans)]

    return annotate(rows, [text], "toxicity double, offending array<struct<start:int,end:int,score:double>>", score, keep)
