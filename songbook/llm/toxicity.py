"""A toxicity classifier learned from confirmed toxic texts and unlabelled text.

Only positive labels are used.  Unlabelled text is a mixture that holds toxic
documents in the share of the class prior; subtracting that share from the risk
of calling unlabelled text clean gives an unbiased risk, and keeping the result
non-negative stops the model from memorising the unlabelled toxic documents
(Kiryo et al., 2017).

A text is described by which words and word beginnings occur in it.  The model
is a table of weights of at most ``MAX_FEATURES`` entries, so every task scores
whole texts with its own copy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = range(3, 9)
#: Documents learned from, at most: confirmed toxic ones and unlabelled ones.
MAX_POSITIVE, MAX_UNLABELLED = 4096, 8192
MAX_FEATURES = 1 << 16
#: Least standard deviations by which a feature must be more common in toxic text.
EVIDENCE = 4.0
THRESHOLD = 0.3
_CACHED_WORDS = 500_000
_NONE: list[str] = []


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def word_features(word: str) -> list[str]:
    """A lower-case word, marked by its end, and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def hashed_features(words: Iterable[str]) -> np.ndarray:
    """Sorted 32-bit hashes of the distinct features of some words."""
    found = {f for word in words for f in word_features(word)}
    return np.unique(np.fromiter(map(xxhash.xxh32_intdigest, found), np.uint32, len(found)))


@dataclass(frozen=True)
class Model:
    """Weights by feature, and the score of a text without any of them."""

    weights: dict[str, float]
    bias: float


def _loss_slope(scores: np.ndarray, label: int) -> np.ndarray:
    """The slope of the logistic loss ``log(1 + exp(-label * score))``."""
    return -label / (1 + np.exp(np.clip(label * scores, -50, 50)))


def _distinct(texts: list[np.ndarray]) -> list[np.ndarray]:
    return list({t.tobytes(): t for t in texts}.values())


def fit(toxic: list[str], unlabelled: list[np.ndarray], prior: float,
        steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Minimises the non-negative positive-unlabelled risk with Adam.

    ``toxic`` holds the distinct words of each confirmed text, joined by spaces, and
    ``unlabelled`` the hashed features of others; copies count once.  Only features
    that are clearly more common in toxic text get a weight.
    """
    positive, unlabelled = _distinct([hashed_features(words.split()) for words in toxic]), _distinct(unlabelled)
    if not positive or not unlabelled:
        return Model({}, float(np.log(prior / (1 - prior))))
    names, counts = np.unique(np.concatenate(positive), return_counts=True)
    names, counts = names[counts >= 3], counts[counts >= 3]

    def columns(text: np.ndarray) -> np.ndarray:
        """The places in ``names`` of a text's features."""
        place = np.searchsorted(names, text)
        place[place == len(names)] = 0
        return place[names[place] == text] if len(names) else place[:0]

    usual = np.zeros(len(names))
    for text in unlabelled:
        usual[columns(text)] += 1
    expected = (usual + 1) / (len(unlabelled) + 1) * len(positive)
    evidence = (counts - expected) / np.sqrt(expected)
    chosen = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
    names = np.sort(names[chosen[evidence[chosen] >= EVIDENCE]])

    def rows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = [columns(text) for text in texts]
        return np.repeat(np.arange(len(texts)), [len(f) for f in found]), np.concatenate(found)

    (p_row, p_col), (u_row, u_col) = rows(positive), rows(unlabelled)
    n, m, k = len(positive), len(unlabelled), len(names)
    theta = np.zeros(k + 1)
    theta[k] = np.log(prior / (1 - prior))
    mean, square = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, steps + 1):
        p = np.bincount(p_row, theta[p_col], n) + theta[k]
        u = np.bincount(u_row, theta[u_col], m) + theta[k]
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        p_clean = -prior / n * _loss_slope(p, -1)
        u_clean = _loss_slope(u, -1) / m
        if clean_risk >= 0:
            p_slope, u_slope = prior / n * _loss_slope(p, 1) + p_clean, u_clean
        else:  # the clean part is overfitted: step back on it alone
            p_slope, u_slope = -p_clean, -u_clean
        slope = np.append(np.bincount(p_col, p_slope[p_row], k) + np.bincount(u_col, u_slope[u_row], k),
                          p_slope.sum() + u_slope.sum())
        slope[:k] += decay * theta[:k]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    weights = dict(zip(names.tolist(), theta[:k].tolist()))
    # a text without evidence is no likelier toxic than any text
    bias = min(float(theta[k]), float(np.log(prior / (1 - prior))))
    return Model({f: weights[h] for words in toxic for word in words.split() for f in word_features(word)
                  if (h := xxhash.xxh32_intdigest(f)) in weights}, bias)


class Scorer:
    """Scores texts; remembers the features that each word brings, as most words recur."""

    def __init__(self, model: Model):
        self.model = model
        self.roots = {f[:BEGINNINGS[0]] for f in model.weights}
        self.words: dict[str, list[str]] = {}

    def score(self, text: str | None) -> float:
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        found: set[str] = set()
        known, weights, roots = self.words, self.model.weights, self.roots
        for word in distinct_words(text):
            features = known.get(word)
            if features is None:
                short = len(word) < BEGINNINGS[0]
                features = known[word] = ([f for f in word_features(word) if f in weights]
                                          if short or word[:BEGINNINGS[0]] in roots else _NONE)
            if features:
                found.update(features)
        total = self.model.bias + sum(weights[f] for f in sorted(found))
        return 1 / (1 + exp(-min(max(total, -50), 50)))


def _sample(docs: DataFrame, ids: DataFrame, most: int, describe: Callable[[str], bytes]) -> list[bytes]:
    """Descriptions of ``most`` documents at most, chosen by a hash of their id."""
    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([describe(t.as_py()) for t in batch.column("text")], pa.binary())],
                                             ["found"])

    texts = docs.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(run, "found binary")
    return [bytes(r.found) for r in texts.collect()]


def train(docs: DataFrame, labels: DataFrame, usable) -> Model:
    """Learns from the documents for whose ``doc_id`` the condition ``usable`` holds.

    ``labels(doc_id, toxic)`` marks confirmed toxic documents with 1; the share of
    1 among usable labels is the class prior.  At most ``MAX_POSITIVE`` confirmed
    and ``MAX_UNLABELLED`` other texts are read, whatever the corpus holds.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null").where(usable)
    labels = labels.select(F.col("doc_id").cast("bigint"), "toxic").where("toxic is not null").where(usable)
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    toxic = labels.where("toxic = 1").select("doc_id").join(docs.select("doc_id"), "doc_id", "left_semi")
    confirmed = _sample(docs, toxic, MAX_POSITIVE, lambda text: " ".join(sorted(distinct_words(text))).encode())
    others = _sample(docs, docs.select("doc_id"), MAX_UNLABELLED, lambda text: hashed_features(distinct_words(text)).tobytes())
    return fit([words.decode() for words in confirmed], [np.frombuffer(f, np.uint32) for f in others],
               min(max(prior or 0.0, 1e-3), 0.9))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    A null text scores as an empty one.  Input columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield texts.map(scorer.score)

    return (docs.withColumn("score", of_text(F.coalesce(F.col("text").cast("string"), F.lit(""))))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
