"""Toxicity scores from positive-unlabelled learning.

Only some toxic texts are confirmed; the rest of the corpus is unlabelled and holds toxic texts
too. A linear classifier on words and beginnings of words is fitted to the confirmed texts and a
sample of unlabelled ones. Its risk estimate subtracts, with the known share of toxic texts, what
the hidden toxic ones add to the loss on the unlabelled sample, and is kept from going negative,
which would be overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlake.llm.words import LOWER, TextWindow, hash_spans, mix64, split_words, text_windows

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = tuple(b for b in range(128) if not chr(b).isalnum())
#: Beginnings of longer words, in bytes, which are features besides the words.
BEGINNINGS = (4, 5, 6)
#: Texts of either kind that the classifier is fitted to. How common words are is counted in all.
SAMPLE_ROWS = 8_000
#: A feature is in so many confirmed texts at least. There it is so many times as common as in
#: unlabelled ones, as a share of how many times it would be if no other text had it.
LEAST_TEXTS = 3
LEAST_RATIO = 0.5
#: Features that would pass by chance, on average, if words had nothing to do with toxicity.
CHANCE_FEATURES = 1


def text_features(window: TextWindow) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit feature of every word and beginning of a word, in lower case."""
    data = LOWER[window.data]
    starts, ends, rows = split_words(window, SEPARATORS)
    found = [hash_spans(data, starts, ends)]
    where = [rows]
    for size in BEGINNINGS:
        longer = ends - starts > size
        first = starts[longer]
        found.append(mix64(hash_spans(data, first, first + size) + np.uint64(size)))
        where.append(rows[longer])
    return np.concatenate(where), np.concatenate(found)


@dataclass
class ToxicityModel:
    """``features`` are ascending hashes with a weight each."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, window: TextWindow) -> tuple[np.ndarray, np.ndarray]:
        """Row and index of each of the model's features that a text has."""
        if not len(self.features):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        rows, found = text_features(window)
        index = np.searchsorted(self.features, found).clip(max=len(self.features) - 1)
        known = self.features[index] == found
        pairs = np.unique(rows[known] * len(self.features) + index[known])
        return pairs // len(self.features), pairs % len(self.features)

    def score(self, window: TextWindow) -> np.ndarray:
        """For each text a value from 0 to 1; higher means toxic more likely."""
        rows, index = self.present(window)
        sums = np.bincount(rows, weights=self.weights[index], minlength=window.rows)
        return 1 / (1 + np.exp(-(sums + self.bias)))


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a 0-1 matrix, with a column of ones added, and the share of each."""
    _, first, counts = np.unique(np.packbits(matrix, axis=1), axis=0, return_index=True, return_counts=True)
    rows = np.hstack([matrix[first], np.ones((len(first), 1))]).astype(np.float32)
    return rows, (counts / len(matrix)).astype(np.float32)


def nonnegative_pu_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 500,
                       rate: float = 0.03, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier by the non-negative risk estimator with sigmoid
    loss. Rows are texts and columns features; ``prior`` is the share of positive texts."""
    weights = np.zeros(positive.shape[1] + 1, np.float32)
    weights[-1] = -1.0
    # Most texts have few of the features or none: equal rows are worked on once.
    (positive, share_p), (unlabelled, share_u) = map(_distinct_rows, (positive, unlabelled))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-(x @ weights))) for x in (positive, unlabelled))
        # The loss of calling a text positive is 1 - p if it is one, and p if it isn't.
        rise_p = positive.T @ (share_p * p * (1 - p))
        rise_u = unlabelled.T @ (share_u * u * (1 - u))
        negative_risk = share_u @ u - prior * (share_p @ p)
        slope = rise_u - prior * rise_p
        slope = -prior * rise_p + slope if negative_risk >= 0 else -slope
        slope[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _common_features(confirmed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The features that several confirmed texts have, ascending, and how many have each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window in text_windows(batch.column(0)):
                rows, found = text_features(window)
                cuts = np.searchsorted(np.sort(rows), np.arange(window.rows + 1))
                found = found[np.argsort(rows, kind="stable")]
                own = [np.unique(found[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                distinct, counts = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts)],
                                                 ["feature", "texts"])

    counts = (confirmed.select("text").mapInArrow(count, "feature long, texts long")
              .groupBy("feature").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).toArrow())
    order = np.argsort(counts.column("feature").to_numpy().view(np.uint64))
    return counts.column("feature").to_numpy().view(np.uint64)[order], counts.column("texts").to_numpy()[order]


def _vectors(texts: DataFrame, features: np.ndarray) -> np.ndarray:
    """A row for each text: which of ``features`` it has."""
    model = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window in text_windows(batch.column(0)):
                rows, index = model.present(window)
                cuts = np.searchsorted(rows, np.arange(window.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(cuts), pa.array(index.astype(np.int32)))], ["index"])

    index = texts.select("text").mapInArrow(vectors, "index array<int>").toArrow().column("index").combine_chunks()
    matrix = np.zeros((len(index), len(features)), bool)
    matrix[np.repeat(np.arange(len(index)), np.diff(index.offsets.to_numpy())), index.flatten().to_numpy()] = 1
    return matrix


def _count_texts(texts: DataFrame, features: np.ndarray) -> tuple[int, np.ndarray]:
    """How many texts there are, and how many have each of ``features``."""
    model = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(features), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for window in text_windows(batch.column(0)):
                total += np.bincount(model.present(window)[1], minlength=len(features))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.flatnonzero(total), -1)), pa.array(np.append(total[total > 0], rows))],
            ["index", "texts"])

    sums = (texts.select("text").mapInArrow(count, "index long, texts long")
            .groupBy("index").agg(F.sum("texts").alias("texts")).collect())
    found = {r["index"]: r["texts"] for r in sums}
    return found.pop(-1, 0), np.array([found.get(i, 0) for i in range(len(features))])


def _beyond_chance(own: np.ndarray, others: np.ndarray, share: float) -> np.ndarray:
    """Which features are in more confirmed texts (``own``) than chance explains, if confirmed texts
    are this ``share`` of all: Chernoff's bound for a Poisson count, over all features at once."""
    expected = (own + others) * share
    return own * np.log(own / expected) - own + expected >= np.log(len(own) / CHANCE_FEATURES)


def fit_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, id_col: str = "doc_id",
                 text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit to the texts whose ids are in ``confirmed`` and to other texts of ``docs``, of which
    ``prior`` is the share of toxic ones.

    Features are all words and beginnings of words that are telling: much more common in confirmed
    texts than in all others. The weights are fitted to at most about ``sample_rows`` texts of either
    kind, chosen by a hash of their ids. With no confirmed text, or none that has a telling word,
    every text scores alike and low. Repeated rows count as often as they come.
    """
    order = F.xxhash64(F.col(id_col), F.lit("fit"))
    ids = confirmed.select(id_col).distinct().orderBy(order).limit(sample_rows)
    ids = F.broadcast(ids)  # sample_rows at most
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    toxic = texts.join(ids, id_col)
    others = texts.join(ids, id_col, "left_anti")
    none = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -3.0)
    features, own = _common_features(toxic)
    if not len(features):
        return none
    size, seen = _count_texts(others, features)
    positives = toxic.count()
    ratio = (own / positives) / ((seen + 1) / max(size, 1))
    # Even a word of toxic texts alone is in unlabelled ones, as a share of them is toxic.
    telling = np.flatnonzero((ratio >= LEAST_RATIO / max(prior, 0.01)) & _beyond_chance(own, seen, positives / (positives + size)))
    if not len(telling) or not size:
        return none
    features = features[telling]
    sample = others.where(F.pmod(order, F.lit(1_000_000)) < int(min(1.0, sample_rows / size) * 1_000_000))
    weights, bias = nonnegative_pu_fit(_vectors(toxic, features), _vectors(sample, features), prior)
    return ToxicityModel(features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on) for each row of ``docs``. Null and
    empty texts have no words and score what the model gives a text without any sign."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window in text_windows(batch.column(1)):
                score = model.score(window)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(window.first, window.rows), pa.array(score),
                     pa.array((score >= 0.5).astype(np.int32))], [id_col, "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scored, f"`{id_col}` {kind}, score double, predicted int")


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, whole, whose text scores below 0.5."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window in text_windows(batch.column(text_col)):
                yield batch.slice(window.first, window.rows).filter(pa.array(model.score(window) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
