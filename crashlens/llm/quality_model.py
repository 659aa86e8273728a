"""Scores texts for quality with a generalised additive model that has pairwise interactions.

The score of a text is a sum of looked-up numbers: one for each feature's bin, and one for the bins of a few pairs of
features. Tables are learned by cyclic boosting: one feature after the other gets a small tree fitted to what the
others leave unexplained, many times over, and a tree on one feature is just an addition to its table. So the
model can be read off its tables, and scoring is vectorised additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.chunks import distinct_chunks, slices, text_bytes
from crashlens.llm.tables import read_table

FEATURES = ("log_bytes", "upper", "digits", "symbols", "punctuation", "exclamations", "other_bytes", "word_bytes", "short_words", "distinct_words", "same_as_last", "line_words", "lone_signs")


def _class_of_bytes() -> np.ndarray:
    """Numbers each byte: 0 other ASCII, 1 upper, 2 lower, 3 digit, 4 symbol, 5 punctuation, 6 exclamation mark, 7 beyond ASCII."""
    table = np.zeros(256, np.uint8)
    for number, characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#$%&*+/<=>@\\^_`{|}~", b"\"'(),-.:;?[]", b"!"), 1):
        table[list(characters)] = number
    table[128:] = 7
    return table


BYTE_CLASS = _class_of_bytes()


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of `FEATURES` for each text; shares are of its bytes or words. An empty text has zeros."""
    data, offsets = text_bytes(texts)
    n, size = len(texts), np.diff(offsets)
    of = np.repeat(np.arange(n), size)
    kinds = np.bincount(of * 8 + BYTE_CLASS[data], minlength=8 * n).reshape(n, 8) / np.maximum(size, 1)[:, None]
    lines = np.bincount(of[data == 0x0A], minlength=n) + 1
    chunks, codes, cuts = distinct_chunks(data, offsets, lambda x: (x == 0x20) | (x == 0x0A))
    words = np.diff(cuts)
    text = np.repeat(np.arange(n), words)
    length = np.fromiter((len(x.strip().encode()) for x in chunks.to_pylist()), np.int64, len(chunks))[codes]

    def share(marks: np.ndarray) -> np.ndarray:
        return np.bincount(text[marks], minlength=n) / np.maximum(words, 1)

    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    distinct = np.bincount(np.unique(text * np.int64(len(chunks) + 1) + codes) // (len(chunks) + 1), minlength=n) / np.maximum(words, 1)
    return np.column_stack(
        [np.log1p(size), kinds[:, 1], kinds[:, 3], kinds[:, 4], kinds[:, 5], kinds[:, 6], kinds[:, 7], np.bincount(text, length, n) / np.maximum(words, 1), share(length <= 3), distinct, share(same), words / lines, share(length == 1)]
    )


class AdditiveModel:
    """Tables over feature bins and over pairs of coarser bins, for the log-odds of label 1."""

    def __init__(self, bins: int = 32, pair_bins: int = 8, pairs: int = 6, rounds: int = 120, rate: float = 0.2) -> None:
        self.bins, self.pair_bins, self.n_pairs, self.rounds, self.rate = bins, pair_bins, pairs, rounds, rate

    def _binned(self, x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(edges)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows of features and labels 0 or 1. Without both labels every score is their smoothed mean."""
        mean = (y.sum() + 1) / (len(y) + 2)
        self.base = np.log(mean / (1 - mean))
        self.edges, self.pair_edges = _edges(x, self.bins), _edges(x, self.pair_bins)
        self.tables = [np.zeros(self.bins) for _ in self.edges]
        self.pairs: list[tuple[int, int]] = []
        self.pair_tables: list[np.ndarray] = []
        if not 0 < y.sum() < len(y):
            return self
        fine, coarse = self._binned(x, self.edges), self._binned(x, self.pair_edges)
        odds = np.full(len(y), self.base)
        for _ in range(self.rounds):
            for k, table in enumerate(self.tables):
                step = self.rate * _tree(*_sums(fine[:, k], y, odds, self.bins))
                table += step
                odds += step[fine[:, k]]
        cell = {p: coarse[:, p[0]] * self.pair_bins + coarse[:, p[1]] for p in combinations(range(x.shape[1]), 2)}
        gain = {p: _cross(*_sums(c, y, odds, self.pair_bins**2), self.pair_bins)[1] for p, c in cell.items()}
        self.pairs = sorted(gain, key=gain.get, reverse=True)[: self.n_pairs]
        self.pair_tables = [np.zeros(self.pair_bins**2) for _ in self.pairs]
        for _ in range(self.rounds // 2):
            for p, table in zip(self.pairs, self.pair_tables, strict=True):
                step = self.rate * _cross(*_sums(cell[p], y, odds, self.pair_bins**2), self.pair_bins)[0]
                table += step
                odds += step[cell[p]]
        return self

    def scores(self, x: np.ndarray) -> np.ndarray:
        fine, coarse = self._binned(x, self.edges), self._binned(x, self.pair_edges)
        odds = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            odds += table[fine[:, k]]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            odds += table[coarse[:, a] * self.pair_bins + coarse[:, b]]
        return 1 / (1 + np.exp(-odds))


def _edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    """Inner edges of bins that hold about as many rows each."""
    return [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]


def _sums(cells: np.ndarray, y: np.ndarray, odds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log-likelihood in each cell."""
    p = 1 / (1 + np.exp(-odds))
    return np.bincount(cells, y - p, n), np.bincount(cells, p * (1 - p), n)


#: Added to the curvature, so that cells with few rows move little.
CALM = 5.0


def _tree(gradient: np.ndarray, curvature: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values of a tree of `depth` over ordered bins."""
    whole = gradient.sum() / (curvature.sum() + CALM)
    if not depth or len(gradient) < 2:
        return np.full(len(gradient), whole)
    g, h = np.cumsum(gradient)[:-1], np.cumsum(curvature)[:-1]
    gain = g**2 / (h + CALM) + (gradient.sum() - g) ** 2 / (curvature.sum() - h + CALM)
    cut = int(gain.argmax()) + 1
    return np.concatenate([_tree(gradient[:cut], curvature[:cut], depth - 1), _tree(gradient[cut:], curvature[cut:], depth - 1)])


def _cross(gradient: np.ndarray, curvature: np.ndarray, side: int) -> tuple[np.ndarray, float]:
    """Values and gain of the best tree with one cut on each axis of a square of cells."""

    def quarters(x: np.ndarray) -> np.ndarray:
        c = x.reshape(side, side).cumsum(0).cumsum(1)
        a, right, below, total = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        return np.stack([a, right - a, below - a, total - right - below + a])

    g, h = quarters(gradient), quarters(curvature)
    gain = (g**2 / (h + CALM)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = g[:, i, j] / (h[:, i, j] + CALM)
    rows, columns = np.arange(side)[:, None] > i, np.arange(side)[None, :] > j
    return value[rows * 2 + columns].reshape(-1), float(gain[i, j])


def _features_of(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` and the features of the text as an array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = text_features(batch.column("text"))
            ends = pa.array(np.arange(len(found) + 1) * len(FEATURES), pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.ListArray.from_arrays(ends, pa.array(found.reshape(-1)))], [*columns, "features"])

    rows = docs.select(*columns, "text")
    return rows.mapInArrow(run, T.StructType([*(rows.schema[c] for c in columns), T.StructField("features", T.ArrayType(T.DoubleType()))]))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 50_000) -> AdditiveModel:
    """A model from the documents that `labels` (doc_id, label 0 or 1) names.

    At most `most_rows` labels are used, picked by a hash of the id; their features, not their texts, come to the
    driver. NULL labels and labels without a document are left out.
    """
    picked = labels.where("label is not null").select("doc_id", F.col("label").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(most_rows)
    rows = _features_of(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), ["label"]).toPandas()
    return AdditiveModel().fit(np.array(rows["features"].tolist()).reshape(-1, len(FEATURES)), rows["label"].to_numpy(float))


def score_texts(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score, from 0 to 1: how likely label 1 is. NULL and empty texts are scored too, other columns are
    ignored, repeated rows are scored each, and no rows give no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(text_features(batch.column("text"))))], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scores = score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
