"""Text quality from positive and unlabelled examples.

Trusted good texts are scarce and trusted bad ones scarcer, while unlabelled web
text is plentiful.  The classifier, a small neural network over measures of a
text's shape (punctuation, upper case, digits, repeated words), minimises the
non-negative unbiased risk: the share of bad texts among the unlabelled ones
follows from the class prior, and their estimated loss is kept from falling
below zero, which would mean overfitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .annotate import annotate
from .sampling import ROWS_PER_CLASS, row_sample
from .words import batches_of_texts, find_words, utf8

#: Printable ASCII characters that are neither letters nor spaces.
MARKS = [b for b in range(33, 127) if not chr(b).isalpha()]
HIDDEN = 16
STEPS = 1500
BATCH = 512
LEARNING_RATE = 0.005


def shape(texts: pa.Array) -> np.ndarray:
    """A row of measures for each text: marks, capitals and line breaks per word,
    mean word length, and how many words are new or repeat the one before."""
    parts = [_shape(texts.slice(a, b - a)) for a, b in batches_of_texts(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, len(MARKS) + 7))


def _shape(texts: pa.Array) -> np.ndarray:
    n = len(texts)
    raw, offsets = utf8(texts)
    owner = np.repeat(np.arange(n, dtype=np.int64) << 8, np.diff(offsets))
    chars = np.bincount(owner + raw, minlength=n << 8).reshape(n, 256)
    words = find_words(texts)
    text, h = words.text, words.hashes()
    count = np.diff(words.first)
    per_word = 1 / np.maximum(count, 1)
    again = (h[1:] == h[:-1]) & (text[1:] == text[:-1])
    letters = chars[:, 65:91].sum(1) + chars[:, 97:123].sum(1) + chars[:, 128:].sum(1)
    return np.column_stack([
        np.sqrt(chars[:, MARKS] * per_word[:, None]),
        chars[:, 65:91].sum(1) / np.maximum(letters, 1),
        np.sqrt(chars[:, 10] * per_word),
        np.bincount(text, (words.end - words.start), n) * per_word / 10,
        np.bincount(text[1:][again], minlength=n) * per_word,
        _distinct(text, h, n) * per_word,
        np.log1p(count) / 10,
        count == 0,
    ])


def _distinct(text: np.ndarray, h: np.ndarray, n: int) -> np.ndarray:
    """The number of different words in each text."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (h >> np.uint64(24)))
    new = np.diff(keys, prepend=~keys[:1]) != 0
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n)


@dataclass
class QualityModel:
    """A network with one hidden layer over scaled measures of shape."""

    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        _, z = _forward(self.weights, np.clip((measures - self.center) / self.scale, -8, 8))
        return _sigmoid(z)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(z / 2)


def _forward(w: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ w[0] + w[1])
    return hidden, hidden @ w[2] + w[3]


def _gradient(w: list[np.ndarray], x: np.ndarray, hidden: np.ndarray, dz: np.ndarray) -> list[np.ndarray]:
    dh = np.outer(dz, w[2]) * (1 - hidden**2)
    return [x.T @ dh, dh.sum(axis=0), hidden.T @ dz, dz.sum()]


def learn(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 1) -> QualityModel:
    """Minimise the non-negative risk over the shapes of good and of unlabelled texts.

    ``prior`` is the share of good texts among the unlabelled ones.  Where the
    estimated loss on bad texts is negative, the step raises it instead.
    """
    center, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.05
    good, web = (np.clip((x - center) / scale, -8, 8) for x in (positive, unlabelled))
    rng = np.random.default_rng(seed)
    inputs = good.shape[1]
    w = [rng.normal(0, inputs**-0.5, (inputs, HIDDEN)), np.zeros(HIDDEN),
         rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    mean, spread = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for step in range(1, STEPS + 1):
        p, u = good[rng.integers(0, len(good), BATCH)], web[rng.integers(0, len(web), BATCH)]
        (hidden_p, zp), (hidden_u, zu) = _forward(w, p), _forward(w, u)
        loss_on_bad = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        if loss_on_bad >= 0:
            dp, du = -prior * np.ones(BATCH), _sigmoid(zu)  # d(log loss of z) - d(log loss of -z) = -1
        else:
            dp, du = prior * _sigmoid(zp), -_sigmoid(zu)
        slopes = [a + b for a, b in zip(_gradient(w, p, hidden_p, dp / BATCH), _gradient(w, u, hidden_u, du / BATCH))]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-4 * w[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            spread[i] = 0.999 * spread[i] + 0.001 * slope**2
            w[i] = w[i] - LEARNING_RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(center, scale, w)


def fit(texts: DataFrame, good: DataFrame, prior: float, text: str = "text", key: str = "doc_id",
        rows: int = ROWS_PER_CLASS) -> QualityModel | None:
    """Learn from ``texts`` which of them resemble those whose keys ``good`` lists.

    At most about ``rows`` trusted texts and twice as many unlabelled ones are
    measured; only their measures reach the driver.  Without any of either
    there is no model.
    """
    texts = texts.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    trusted = row_sample(good.select(F.col(f"`{key}`").alias("key")).distinct(), "key", rows)
    web = row_sample(texts, "key", 2 * rows)
    positive, unlabelled = (
        np.array([np.frombuffer(r.shape) for r in annotate(x, ["text"], "shape binary", _packed_shape, keep=[]).collect()])
        for x in (texts.join(F.broadcast(trusted), "key", "left_semi"), web))
    return learn(positive, unlabelled, prior) if len(positive) and len(unlabelled) else None


def _packed_shape(texts: pa.Array) -> list[pa.Array]:
    return [pa.array([x.tobytes() for x in shape(texts)], pa.binary())]


def rate(rows: DataFrame, model: QualityModel | None, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``quality``, the probability that the text is good, to the columns in
    ``keep`` (all, if None).

    A null text counts as empty.  Without a model every text gets 0.5.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        if shared.value is None:
            return [pa.array(np.full(len(texts), 0.5))]
        return [pa.array(shared.value.scores(shape(texts)))]

    return annotate(rows, [text], "quality double", score, keep)
