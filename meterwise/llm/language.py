"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased; every run of one to three characters is hashed into a
fixed number of buckets.  Fitting counts buckets per language over a bounded
sample of labelled texts; scoring adds up the log-probabilities of a text's
buckets, from a matrix that is broadcast (its size depends on the number of
languages, not on the data).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .annotate import annotate
from .sampling import ROWS_PER_CLASS, class_sample
from .words import batches_of_texts

#: Predicted for a text that is null or has no letter.
UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
#: Added to each bucket's count, so that unseen n-grams keep a probability.
SMOOTHING = 0.1

_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@dataclass
class LanguageModel:
    """``log_probs`` has a row per language and a last column of zeros."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """The probability of each language (columns) for each text (rows)."""
        out = np.tile(self.log_priors, (len(texts), 1))
        for first, last in batches_of_texts(texts):
            grams, starts, filled = _buckets(texts.slice(first, last - first))
            if filled.any():
                for k, row in enumerate(self.log_probs):
                    out[first:last, k][filled] += sum(
                        np.add.reduceat(row[g], starts[filled], dtype=np.float64) for g in grams)
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def _buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each order the bucket of the n-gram at each character, or ``BUCKETS``
    where it would run into the next text; each text's first character; and
    which texts have any."""
    texts = pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), "")
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(lengths, dtype=np.int64)
    grams, mixed = [], np.zeros(len(chars), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        mixed[: len(chars) - n + 1] += chars[n - 1:] * _FACTORS[n - 1]
        if n in ORDERS:
            # the top bits depend on every character of the n-gram
            hashed = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822507 + 2 * n)) >> np.uint32(32 - BUCKET_BITS)
            hashed = hashed.astype(np.int64)
            for back in range(1, n):
                hashed[(ends - back)[lengths >= back]] = BUCKETS
            grams.append(hashed)
    return grams, ends - lengths, lengths > 0


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
        per_language: int = ROWS_PER_CLASS) -> LanguageModel:
    """Learn the languages that ``label`` names.

    At most about ``per_language`` whole texts are read for each language.  Rows
    with a null text or label teach nothing; without any row the model is empty
    and every text is undetermined.
    """
    sample = class_sample(labelled.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                                          F.col(f"`{label}`").alias("label")), "label", "key", per_language)
    totals: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    counts = sample.where("text IS NOT NULL").select("text", "label").repartition(8).mapInArrow(
        _count, "label string, texts long, buckets binary, counts binary")
    for r in counts.toLocalIterator():
        into = totals.setdefault(r["label"], np.zeros(BUCKETS + 1))
        into[np.frombuffer(r["buckets"], np.int32)] += np.frombuffer(r["counts"], np.int64)
        rows[r["label"]] = rows.get(r["label"], 0) + r["texts"]
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS + 1), np.float32), np.zeros(0))
    table = np.stack([totals[x] for x in languages])
    table[:, BUCKETS] = 0
    log_probs = np.log(table + SMOOTHING) - np.log(table.sum(axis=1, keepdims=True) + SMOOTHING * BUCKETS)
    log_probs[:, BUCKETS] = 0
    seen = np.array([rows[x] for x in languages], float)
    return LanguageModel(languages, log_probs.astype(np.float32), np.log(seen / seen.sum()))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    rows: dict[str, int] = {}
    for batch in batches:
        labels = batch.column("label")
        for name in pc.unique(labels).to_pylist():
            texts = batch.column("text").filter(pc.equal(labels, name))
            into = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
            rows[name] = rows.get(name, 0) + len(texts)
            for first, last in batches_of_texts(texts):
                for g in _buckets(texts.slice(first, last - first))[0]:
                    into += np.bincount(g, minlength=BUCKETS + 1)
    for name, into in totals.items():
        used = np.flatnonzero(into)
        yield pa.RecordBatch.from_pydict({
            "label": [name], "texts": [rows[name]],
            "buckets": [used.astype(np.int32).tobytes()], "counts": [into[used].tobytes()]})


def identify(rows: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add each row's most probable language, ``lang_pred``, and that
    probability, ``lang_score``, to the columns in ``keep`` (all, if None).

    A text that is null, empty or has no letter gets ``und`` with score 0, as
    does every text if the model knows no language.  Ties go to the language
    that sorts first.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array, has_letter: pa.Array) -> list[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        known = has_letter.to_numpy(zero_copy_only=False) & bool(model.languages)
        best, probability = np.full(len(known), len(model.languages)), np.zeros(len(known))
        if known.any():
            p = model.posteriors(texts.filter(pa.array(known)))
            best[known], probability[known] = p.argmax(axis=1), p.max(axis=1)
        return [pa.array(names[best], pa.string()), pa.array(probability)]

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return annotate(rows, [text, has_letter], "lang_pred string, lang_score double", predict, keep)
