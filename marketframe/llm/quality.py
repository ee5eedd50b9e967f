"""Quality scores of documents from statistics of their texts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.staging import Staging

STATISTICS = (
    "words", "word_length", "length_spread", "distinct", "commonest", "repeats", "pairs", "capitals", "digits",
    "marks", "symbols", "tight_marks", "line_words", "same_lines", "worst_symbols", "worst_capitals", "worst_repeats",
)
FEATURES, RIDGE = 400, 1e-3
TRAINING_ROWS = 40_000
MARKS, SYMBOLS = b".,;:!?'\"()-", b"#$%&*|<>=+@^~_\\/{}[]"


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


CLASSES = [_table(bytes(range(65, 91))), _table(bytes(range(48, 58))), _table(MARKS), _table(SYMBOLS)]


def text_statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS``; all zero for a text without words."""
    data = (text or "").encode("utf-8")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, digits, marks, symbols = (counts[c].sum() / len(data) for c in CLASSES)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    different, total = Counter(words), len(words)
    pairs = len(set(zip(words, words[1:]))) / max(1, total - 1)
    lines = [line for line in data.split(b"\n") if line]
    worst = [0.0, 0.0, 0.0]
    for line in lines:
        own = line.split()
        if len(own) >= 5:
            letters = np.bincount(np.frombuffer(line, np.uint8), minlength=256)
            found = (letters[CLASSES[3]].sum() / len(line), letters[CLASSES[0]].sum() / len(line), 1 - len(set(own)) / len(own) ** 0.9)
            worst = [max(a, b) for a, b in zip(worst, found, strict=True)]
    same = sum(a == b for a, b in zip(words, words[1:])) / total
    tight = sum(w[-1] in b"!#$%&*|" for w in words) / total
    return [
        math.log(total), lengths.mean(), lengths.std(), len(different) / total**0.9, max(different.values()) / total, same, pairs,
        capitals, digits, marks, symbols, tight, math.log(total / max(1, len(lines))), 1 - len(set(lines)) / max(1, len(lines)), *worst,
    ]


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop(columns="text").assign(statistics=[text_statistics(t) for t in batch["text"]])


class KernelFeatures:
    """Random Fourier features: their inner products approximate a Gaussian kernel."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.centre, self.spread = centre, np.where(spread > 1e-9, spread, 1.0)
        self.directions = draw.normal(size=(len(centre), FEATURES)) / math.sqrt(len(centre))
        self.phases = draw.uniform(0, 2 * math.pi, FEATURES)

    def __call__(self, statistics: Sequence) -> np.ndarray:
        rows = np.clip((np.stack(list(statistics)) - self.centre) / self.spread, -8, 8)
        waves = np.cos(rows @ self.directions + self.phases) * math.sqrt(2 / FEATURES)
        return np.hstack((waves, rows / 10, np.ones((len(rows), 1))))


def fit_ridge(labelled: DataFrame, features: KernelFeatures) -> np.ndarray:
    """Ridge weights from normal equations, summed within each partition and then over the few of them."""

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = 0.0, 0.0
        for batch in batches:
            if len(batch):
                rows = features(batch["statistics"])
                left, right = left + rows.T @ rows, right + rows.T @ (batch["label"].to_numpy(float) - 0.5)
        if not np.isscalar(left):
            yield pd.DataFrame({"left": [left.ravel()], "right": [right]})

    sums = labelled.coalesce(8).mapInPandas(equations, "left array<double>, right array<double>").collect()
    right = sum(np.array(r["right"]) for r in sums)
    left = sum(np.array(r["left"]) for r in sums).reshape(len(right), -1)
    return np.linalg.solve(left + RIDGE * max(1.0, left[-1, -1]) * np.eye(len(right)), right)


class QualityScorer:
    """Scores texts by what :func:`fit_quality` learned; without weights all texts get one ``share``."""

    def __init__(self, share: float, features: KernelFeatures | None = None, weights: np.ndarray | None = None):
        self.share, self.features, self.weights = share, features, weights
        self.at, self.value = np.array([-0.5, 0.5]), np.array([0.0, 1.0])

    def raw(self, statistics: Sequence) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        if self.weights is None or not texts:
            return np.full(len(texts), self.share)
        raw = self.raw([text_statistics(t) for t in texts])
        # A small share of the raw score keeps order within a step of the isotonic fit.
        return 0.98 * np.interp(raw, self.at, self.value) + 0.02 / (1 + np.exp(-4 * raw))


def fit_quality(
    spark: SparkSession, documents: DataFrame, labels: DataFrame, learn: Column | None = None, training_rows: int = TRAINING_ROWS
) -> QualityScorer:
    """Learn to score texts from labelled documents.

    ``labels`` has doc_id and label (0 or 1); ``learn`` picks the rows to learn from, at most
    ``training_rows`` of them, drawn by a hash of the id.  Ridge regression over random Fourier features of
    text statistics gives raw scores, and isotonic regression on a third of the rows, which the ridge fit
    does not see, turns them into probabilities.  Only statistics of the text enter a score.
    """
    chosen = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & (learn if learn is not None else F.lit(True)))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).select("doc_id", "label")
    # At most ``training_rows`` ids and labels are broadcast, so no text is shuffled.
    labelled = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    label_type = labels.schema["label"].dataType.simpleString()
    measured = labelled.mapInPandas(_measure, f"doc_id long, label {label_type}, statistics array<double>")
    training = Staging(spark, "quality").save(measured, "training")
    each = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    facts = training.agg(F.count("*"), F.avg("label"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not facts[0] or facts[1] in (0, 1):
        return QualityScorer(float(facts[1]) if facts[0] else 0.5)
    numbers = np.array(facts[2:], dtype=float)
    features = KernelFeatures(numbers[: len(each)], numbers[len(each) :])
    third = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(3)) == 0
    scorer = QualityScorer(float(facts[1]), features, fit_ridge(training.where(~third), features))

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[["label"]].assign(raw=scorer.raw(batch["statistics"]))

    held = training.where(third).select("label", "statistics").mapInPandas(raw, "label double, raw double")
    held = held.select("label", array_to_vector(F.array("raw")).alias("features"))
    if held.head(1):
        steps = IsotonicRegression().fit(held)
        scorer.at, scorer.value = steps.boundaries.toArray(), steps.predictions.toArray()
    return scorer


def score_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, learn: Column | None = None, **options) -> DataFrame:
    """Score every document between 0 and 1; higher means that a label 1 is likelier: doc_id and score.

    See :func:`fit_quality`.  NULL, empty and blank texts share one score; repeated rows are equal; with no labels to
    learn from, or labels of one kind only, every score is that label's share (0.5 without labels).
    """
    scorer = fit_quality(spark, documents, labels, learn, **options)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id"]].assign(score=scorer(batch["text"].tolist()))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, "doc_id long, score double")


def without_low_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, chosen in the pass that reads them; all columns stay as they are."""
    scorer = fit_quality(spark, documents, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch["text"].to_pylist()) >= least))

    return documents.mapInArrow(keep, documents.schema)
