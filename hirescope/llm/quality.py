"""A quality score for texts from an additive model with pairwise interactions.

The score is a sum of lookup tables, one per feature and one per chosen pair of
features, so what it says about a text can be read off bin by bin. The tables
are learned by cyclic boosting: each turn fits one shallow tree to one
feature's bins and adds a small step of it; pairs follow once the single
features are done. Scoring bins the features and adds table entries.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The model is fitted on at most this many labelled documents.
FIT_ROWS = 12_000
ROUNDS = 150
PACE = 0.15
BINS = 32
PAIR_BINS = 8
PAIRS = 6
LEAST_WEIGHT = 5.0

FEATURES = ("log_words", "word_length", "capitals", "digits", "stops", "symbols", "wide",
            "distinct_words", "commonest_word", "symbol_words", "capital_words", "short_words",
            "repeated_lines", "line_words", "packed_size")

# Classes of bytes: lower case, capital, digit, white space, sentence marks, other signs, non-ASCII.
_CLASSES = np.full(256, 5, dtype=np.uint8)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58], _CLASSES[128:] = 0, 1, 2, 6
_CLASSES[[32, *range(9, 14)]] = 3
_CLASSES[[ord(c) for c in ".,;:'\"?!-()"]] = 4


def text_features(text: str | None) -> list[float]:
    """``FEATURES`` of a whole text; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    kinds = np.bincount(_CLASSES[np.frombuffer(data, np.uint8)], minlength=7)
    count, lines = len(words), [line for line in data.split(b"\n") if line.strip()]
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    letters = len(data) - kinds[3]
    lone = {word: n for word, n in seen.items() if not word[-1:].isalnum() and word[-1] < 128}
    return [np.log1p(count), letters / count, kinds[1] / letters, kinds[2] / letters,
            kinds[4] / letters, kinds[5] / letters, kinds[6] / letters,
            len(seen) / count ** 0.8, max(seen.values()) / count,
            sum(lone.values()) / count,
            sum(n for word, n in seen.items() if word.isupper()) / count,
            sum(n for word, n in seen.items() if len(word) < 4) / count,
            1 - len(set(lines)) / len(lines), np.log1p(count / len(lines)),
            len(zlib.compress(data, 1)) / len(data)]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; their sum is the log-odds of label 1."""

    edges: list[np.ndarray]
    start: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="right")
                         for edges, column in zip(self.edges, features.T)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.binned(features)
        total = np.full(len(bins), self.start)
        for table, own in zip(self.tables, bins.T):
            total += table[own]
        coarse = bins * PAIR_BINS // BINS
        for a, b, table in self.pairs:
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _step(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return pull / (weight + 1.0)


def _line_tree(pull: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values of a shallow tree over ordered bins, each split the best one."""
    left_pull, left_weight = np.cumsum(pull)[:-1], np.cumsum(weight)[:-1]
    right_pull, right_weight = pull.sum() - left_pull, weight.sum() - left_weight
    gain = left_pull * _step(left_pull, left_weight) + right_pull * _step(right_pull, right_weight)
    gain[(left_weight < LEAST_WEIGHT) | (right_weight < LEAST_WEIGHT)] = -1
    if not depth or not len(gain) or gain.max() <= pull.sum() * _step(pull.sum(), weight.sum()):
        return np.full(len(pull), _step(pull.sum(), weight.sum()))
    cut = int(gain.argmax()) + 1
    return np.concatenate([_line_tree(pull[:cut], weight[:cut], depth - 1),
                           _line_tree(pull[cut:], weight[cut:], depth - 1)])


def _plane_tree(pull: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a grid into four quarters."""
    best = (0.0, np.zeros_like(pull))
    for i in range(1, len(pull)):
        for j in range(1, pull.shape[1]):
            gain, values = 0.0, np.empty_like(pull)
            for rows in (slice(None, i), slice(i, None)):
                for columns in (slice(None, j), slice(j, None)):
                    own = pull[rows, columns].sum()
                    values[rows, columns] = _step(own, weight[rows, columns].sum())
                    gain += own * values[rows, columns][0, 0]
            if gain > best[0]:
                best = (gain, values)
    return best


def fit_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables; without rows of both labels the score is their rate."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(features) else np.empty(0)
             for column in features.T]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(rate / (1 - rate))),
                          [np.zeros(BINS) for _ in edges])
    if not 0 < labels.sum() < len(labels):
        return model
    bins = model.binned(features)
    total = np.full(len(labels), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for table, own in zip(model.tables, bins.T):
            pull, weight = slopes()
            step = PACE * _line_tree(np.bincount(own, pull, BINS), np.bincount(own, weight, BINS))
            table += step
            total += step[own]

    cells = {(a, b): (bins[:, a] * PAIR_BINS // BINS) * PAIR_BINS + bins[:, b] * PAIR_BINS // BINS
             for a, b in combinations(range(len(edges)), 2)}

    def grid(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        pull, weight = slopes()
        return _plane_tree(*(np.bincount(cells[pair], part, PAIR_BINS ** 2)
                             .reshape(PAIR_BINS, PAIR_BINS) for part in (pull, weight)))

    chosen = sorted(cells, key=lambda pair: -grid(pair)[0])[:PAIRS]
    model.pairs = [(a, b, np.zeros((PAIR_BINS, PAIR_BINS))) for a, b in chosen]
    for _ in range(ROUNDS // 5):
        for a, b, table in model.pairs:
            step = PACE * grid((a, b))[1]
            table += step
            total += step.ravel()[cells[a, b]]
    return model


def _features_of(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(text) for text in texts]).reshape(-1, len(FEATURES))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def learn_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> AdditiveModel:
    """A model of ``labels.quality`` from the texts of ``docs``.

    Learns from at most ``FIT_ROWS`` labelled documents outside the held-out
    fold, drawn by hash. Null labels and ids are left out.
    """
    drawn = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_label"))
             .orderBy(F.xxhash64("_id", F.lit(seed))).limit(FIT_ROWS))

    def measure(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"],
                                "features": list(_features_of(batch["text"]))})

    # Never more than FIT_ROWS rows of two numbers, so always small enough to broadcast.
    # Documents that repeat an id are limited again once they are numbers.
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
            .select(F.col("_label").alias("label"), "text")
            .mapInPandas(measure, "label double, features array<double>")
            .limit(FIT_ROWS).toPandas())
    features = np.array(rows["features"].tolist()).reshape(-1, len(FEATURES))
    return fit_model(features, rows["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The score, 0 to 1, of every whole text; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_features_of(texts)))

    return score(text)


def quality_report(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """Score and predicted label of every stored document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
