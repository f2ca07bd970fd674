"""Quality classifier: logistic regression over hashed word n-grams, fitted with FTRL.

The words of a text and its runs of punctuation are tokens; a token that repeats the one before
it is replaced by a repetition mark, so that stuttering looks alike whatever the word. Single
tokens and pairs of neighbours are hashed into a fixed number of weights. The score of a text is
the sparse dot product of its n-gram shares with those weights.

Follow-the-regularised-leader updates (McMahan et al. 2013) keep a learning rate per weight and
set weights to exactly zero unless they earn their place.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spokewise.llm.encoding import CACHED_LENGTH, CACHED_WORDS
from spokewise.llm.labelled import training_texts

BUCKETS = 1 << 18
THRESHOLD = 0.3
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_AGAIN = np.uint64(0x9E3779B97F4A7C15)  # hash of the repetition mark
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class TokenHashes(dict):
    """64-bit hashes of tokens, remembered per worker."""

    def __missing__(self, token: str) -> int:
        data = token.encode()
        number = zlib.crc32(data) << 32 | zlib.crc32(data, 1)
        if len(self) < CACHED_WORDS and len(token) <= CACHED_LENGTH:
            self[token] = number
        return number


class NgramFeatures:
    """Turns texts into buckets of n-grams and the weight of one occurrence."""

    def __init__(self):
        self.hashes = TokenHashes()

    def __call__(self, text: str | None) -> tuple[np.ndarray, float]:
        tokens = _TOKEN.findall((text or "").lower())
        if not tokens:
            return np.empty(0, np.int64), 0.0
        each = np.fromiter(map(self.hashes.__getitem__, tokens), np.uint64, len(tokens))
        each[1:][each[1:] == each[:-1]] = _AGAIN
        pairs = each[:-1] * _MIX + (each[1:] >> np.uint64(7))
        grams = np.concatenate([each, pairs]) * _MIX >> np.uint64(64 - 18)
        return grams.astype(np.int64), 10 / len(tokens)


def fit(texts: Sequence[str], labels: Sequence[int], passes: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.1, seed: int = 3) -> np.ndarray:
    """Weights per bucket, the last one being the intercept, after a few passes in random order.

    Classes weigh as in the sample. Without training texts all weights are zero (score 0.5).
    """
    features = NgramFeatures()
    rows = []
    for text, label in zip(texts, labels, strict=True):
        grams, share = features(text)
        buckets, counts = np.unique(grams, return_counts=True)
        rows.append((np.append(buckets, BUCKETS), np.append(counts * share, 1.0), label))
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        earned = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -earned / ((beta + np.sqrt(n[at])) / alpha + l2)

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for row in random.permutation(len(rows)):
            at, value, label = rows[row]
            weight = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(weight @ value, -30, 30))) - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * weight
            n[at] += slope**2
    return weights(slice(None))


def fit_on_labels(documents: DataFrame, labels: DataFrame, held_out: Column) -> np.ndarray:
    """Fit on a bounded sample of the rows that ``labels.quality`` marks and ``held_out`` doesn't."""
    return fit(*training_texts(documents, labels, "quality", held_out))


def score_text(weights: np.ndarray, features: NgramFeatures, text: str | None) -> float:
    """Probability of good quality; a text without any token gets the intercept's."""
    grams, share = features(text)
    return float(1 / (1 + np.exp(-np.clip(weights[grams].sum() * share + weights[BUCKETS], -30, 30))))


def quality(weights: np.ndarray, text: Column) -> Column:
    """Probability that ``text`` is of good quality."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = NgramFeatures()
        for batch in batches:
            yield pd.Series([score_text(weights, features, each) for each in batch], dtype="float64")

    return score(text)
