"""Toxicity classifier over subword embeddings.

A word is the average of the embeddings of its character n-grams, a passage the average of its
words, and a linear softmax over that average tells toxic from clean. Embeddings and softmax are
fitted jointly. Misspelt or inflected words that were never seen share n-grams, and so vectors,
with those that were. A document is as toxic as its worst passage; otherwise a few words would
drown in a long text.

With two classes the softmax looks at the embeddings along one direction only. Scoring therefore
needs one number per n-gram, and a worker remembers one number per word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spokewise.llm.encoding import CACHED_LENGTH, CACHED_WORDS
from spokewise.llm.labelled import training_texts

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = range(3, 7)
PASSAGE_WORDS = 12
# N-grams of fewer training texts say nothing about others and stay at zero.
MIN_TEXTS = 5
THRESHOLD = 0.7
# Longer runs of letters, such as text without spaces, count as consecutive words of this length.
_WORD = re.compile(r"[^\W\d_]{1,40}")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def subwords(word: str) -> list[int]:
    """Buckets of the character n-grams of a word between boundary marks."""
    marked = f"<{word}>"
    return [zlib.crc32(marked[i : i + n].encode()) % BUCKETS for n in NGRAMS for i in range(max(1, len(marked) - n + 1))]


def passage_starts(n_words: int) -> np.ndarray:
    """Starts of the passages of a text; a short rest belongs to the last full passage."""
    return np.arange(max(1, n_words // PASSAGE_WORDS)) * PASSAGE_WORDS


@dataclass
class ToxicityModel:
    """``ngram``: each bucket's embedding along the softmax direction; the rest maps a passage to odds."""

    ngram: np.ndarray
    scale: float
    bias: float

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer(dict):
    """Scores of words, remembered per worker."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        score = float(self.model.ngram[subwords(word)].mean())
        if len(self) < CACHED_WORDS and len(word) <= CACHED_LENGTH:
            self[word] = score
        return score

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; 0 for one without words."""
        found = words(text)
        if not found:
            return 0.0
        each = np.fromiter(map(self.__getitem__, found), np.float64, len(found))
        starts = passage_starts(len(found))
        worst = (np.add.reduceat(each, starts) / np.diff(starts, append=len(found))).max()
        return float(1 / (1 + np.exp(-np.clip(self.model.scale * worst + self.model.bias, -40, 40))))


def fit(texts: Sequence[str], labels: Sequence[int], steps: int = 80, rate: float = 0.2, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax by gradient descent with momentum on all given texts at once.

    At first all passages of a text share its label; the weights then move to its worst ones.
    Steps are scaled by the steepest slope, not per n-gram: what many texts have in common is
    learnt first, and n-grams of a single text hardly move.
    """
    types: dict[str, int] = {}
    tokens, labelled = [], []
    for text, label in zip(texts, labels, strict=True):
        if found := words(text):
            tokens.append(np.fromiter((types.setdefault(word, len(types)) for word in found), np.int32, len(found)))
            labelled.append(label)
    truth = np.array(labelled, float)
    if len(set(labelled)) < 2:  # nothing to tell apart: call everything clean
        return ToxicityModel(np.zeros(BUCKETS), 1.0, -5.0)
    gram = np.fromiter(chain.from_iterable(map(subwords, types)), np.int32)
    per_type = np.fromiter((len(subwords(word)) for word in types), np.int32, len(types))
    type_start = np.cumsum(per_type) - per_type
    lengths = np.array([len(found) for found in tokens])
    token = np.concatenate(tokens)
    starts = [passage_starts(n) for n in lengths]
    passage = np.concatenate([s + at for s, at in zip(starts, np.cumsum(lengths) - lengths, strict=True)])
    size = np.diff(passage, append=len(token))
    per_text = np.array([len(s) for s in starts])
    text_start = np.cumsum(per_text) - per_text
    weight = np.where(truth == 1, 0.5 / truth.sum(), 0.5 / (len(truth) - truth.sum()))

    pairs = np.unique(np.repeat(np.arange(len(tokens)), lengths) * len(types) + token) % len(types)
    texts_with = np.bincount(gram, np.repeat(np.bincount(pairs, minlength=len(types)), per_type), BUCKETS)
    common = texts_with >= MIN_TEXTS

    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.01, (BUCKETS, DIMENSIONS)) * common[:, None]
    softmax = random.normal(0, 1, DIMENSIONS)
    bias = np.zeros(1)
    momenta = [np.zeros_like(p) for p in (embedding, softmax, bias)]
    for step in range(1, steps + 1):
        word_score = np.add.reduceat((embedding @ softmax)[gram], type_start) / per_type
        logit = np.add.reduceat(word_score[token], passage) / size
        top = np.maximum.reduceat(logit, text_start)
        share = np.exp((1 + 20 * step / steps) * (logit - np.repeat(top, per_text)))
        share /= np.repeat(np.add.reduceat(share, text_start), per_text)
        odds = np.add.reduceat(share * logit, text_start) * 4 + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -40, 40))) - truth) * weight
        on_passage = np.repeat(error, per_text) * share * 4 / size
        on_type = np.bincount(token, np.repeat(on_passage, size), len(types)) / per_type
        on_gram = np.bincount(gram, np.repeat(on_type, per_type), BUCKETS) * common
        slopes = (np.outer(on_gram, softmax), on_gram @ embedding, np.array([error.sum()]))
        for parameter, slope, momentum in zip((embedding, softmax, bias), slopes, momenta, strict=True):
            momentum += 0.2 * (slope - momentum)
            parameter -= rate * momentum / (np.abs(momentum).max() + 1e-12)
    scores = embedding @ softmax
    worst = np.maximum.reduceat(np.add.reduceat((np.add.reduceat(scores[gram], type_start) / per_type)[token], passage) / size, text_start)
    return ToxicityModel(scores, *_calibrate(worst, truth))


def _calibrate(value: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, with the damped targets that keep it finite."""
    ones, n = truth.sum(), len(truth)
    target = np.where(truth == 1, (ones + 1) / (ones + 2), 1 / (n - ones + 2))
    middle, spread = value.mean(), value.std() + 1e-9
    x = np.stack([(value - middle) / spread, np.ones(n)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * beta)
    return float(beta[0] / spread), float(beta[1] - beta[0] * middle / spread)


def fit_on_labels(documents: DataFrame, labels: DataFrame, held_out: Column) -> ToxicityModel:
    """Fit on a bounded sample of the rows that ``labels.toxic`` marks and ``held_out`` doesn't."""
    return fit(*training_texts(documents, labels, "toxic", held_out))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability that ``text`` is toxic."""

    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for batch in batches:
            yield pd.Series([scorer.score(each) for each in batch], dtype="float64")

    return score(text)
