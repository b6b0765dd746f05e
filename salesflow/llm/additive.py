"""A quality classifier that adds up lookup tables: one for each feature and for some pairs.

A text becomes a few numbers, each number a bin. Learning goes round the features many
times; each turn fits a shallow tree over one feature's bins to what the model still gets
wrong and adds a part of it to that feature's table. Then the pairs of features whose
joint bins explain most of what is left get tables of their own in the same way. A score
is the sum of one entry from each table, so every table can be read as the say of its
feature.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesflow.llm.text import read_documents
from salesflow.sources.tables import read_table

# Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000
BINS = 32
PAIRS = 6

# Byte classes: which of the 256 byte values count for each share of a text.
CLASSES = {
    "upper": bytes(range(65, 91)), "digits": b"0123456789", "symbols": b"#*$%&|<>", "stops": b".,;:", "calls": b"!?",
    "spaces": b" \t\r\n\x0b\x0c", "lines": b"\n", "signs": b"\"'()+-/=@[\\]^_`{}~", "wide": bytes(range(128, 256)),
}
FEATURES = [*CLASSES, "words", "word_length", "longest_word", "distinct_words", "commonest_word", "repeated_lines", "packed",
            "mixed_words", "odd_third"]
MEMBERS = np.array([[b in members for b in range(256)] for members in CLASSES.values()], float)


def text_features(text: str | None) -> list[float]:
    """The features of a whole text, in the order of ``FEATURES``; all 0 without words."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    codes = np.frombuffer(raw, np.uint8)
    shares = MEMBERS @ np.bincount(codes, minlength=256) / len(raw)
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    # The share of signs and capitals in the third of the text that has most: junk may stand between clean passages.
    odd = (MEMBERS[0] + MEMBERS[2] + MEMBERS[4])[codes]
    third = len(codes) // 3 + 1
    return [*shares.tolist(), float(np.log(len(words))), sum(map(len, words)) / len(words), float(np.log(max(map(len, words)))),
            len(counts) / len(words) ** 0.8, max(counts.values()) / len(words), 1 - len(set(lines)) / len(lines),
            len(zlib.compress(raw, 1)) / len(raw), sum(not w.isalpha() for w in words) / len(words),
            max(float(odd[k:k + third].mean()) for k in range(0, len(codes), third))]


def _halves(sums: np.ndarray, penalty: float, least: float) -> tuple[float, int]:
    """The best cut of bins with summed slopes, curvatures and rows, and what it gains."""
    left = np.cumsum(sums, axis=0)[:-1]
    right = sums.sum(0) - left
    gain = left[:, 0] ** 2 / (left[:, 1] + penalty) + right[:, 0] ** 2 / (right[:, 1] + penalty)
    gain[np.minimum(left[:, 2], right[:, 2]) < least] = -1.0
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(sums: np.ndarray, depth: int, penalty: float, least: float) -> np.ndarray:
    """The value of each bin by a tree of at most ``depth`` cuts in a row."""
    slope, curve, _ = sums.sum(0)
    if depth and len(sums) > 1:
        gain, at = _halves(sums, penalty, least)
        if gain > slope ** 2 / (curve + penalty):
            return np.concatenate([_tree(part, depth - 1, penalty, least) for part in (sums[:at], sums[at:])])
    return np.full(len(sums), slope / (curve + penalty))


def _plane(sums: np.ndarray, penalty: float, least: float) -> tuple[float, np.ndarray]:
    """What the best cut across both features gains, and the value of each pair of bins.

    ``sums`` is indexed by both bins. Each side of a cut of one feature is cut by the other.
    """
    best, table = 0.0, np.zeros(sums.shape[:2])
    for axis in (0, 1):
        turned = sums if axis == 0 else sums.transpose(1, 0, 2)
        running = np.cumsum(turned, axis=0)
        for at in range(3, len(turned), 4):
            parts = running[at - 1], running[-1] - running[at - 1]
            if min(p[:, 2].sum() for p in parts) < least:
                continue
            found = [_halves(p, penalty, least) for p in parts]
            gain = sum(g for g, _ in found)
            if gain > best:
                values = np.stack([_tree(p, 1, penalty, least) for p in parts])
                table = np.repeat(values, [at, len(turned) - at], axis=0)
                best, table = gain, table if axis == 0 else table.T
    return best, table


@dataclass
class AdditiveModel:
    """``cuts`` bound the bins of each feature; ``tables`` hold its say by bin, ``pairs`` that of two features together."""

    cuts: list[np.ndarray]
    constant: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, features[:, k], side="right") for k, c in enumerate(self.cuts)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = self.bins(features)
        total = self.constant + self.tables[np.arange(len(self.cuts)), bins].sum(1)
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def fit_additive(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pair_rounds: int = 60, pairs: int = PAIRS,
                 rate: float = 0.1, penalty: float = 1.0, least: float = 5.0) -> AdditiveModel:
    """Boosts one table for each column of ``features``, then one for each of the most telling pairs.

    With labels of one kind only, or none, every text gets the share of label 1, smoothed.
    """
    n, width = features.shape
    share = (labels.sum() + 0.5) / (n + 1)
    cuts = [np.unique(np.quantile(features[:, k], np.arange(1, BINS) / BINS)) if n else np.zeros(0) for k in range(width)]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), np.zeros((width, BINS)), {})
    if not 0 < labels.sum() < n:
        return model
    bins, total = model.bins(features), np.full(n, model.constant)

    def summed(place: np.ndarray, size: int) -> np.ndarray:
        p = 1 / (1 + np.exp(-total))
        return np.column_stack([np.bincount(place, w, size) for w in (labels - p, p * (1 - p), np.ones(n))])

    for _ in range(rounds):
        for k in range(width):
            step = rate * _tree(summed(bins[:, k], BINS), 2, penalty, least)
            model.tables[k] += step
            total += step[bins[:, k]]

    def joint(a: int, b: int) -> tuple[float, np.ndarray]:
        return _plane(summed(bins[:, a] * BINS + bins[:, b], BINS * BINS).reshape(BINS, BINS, 3), penalty, least)

    ranked = sorted(combinations(range(width), 2), key=lambda p: -joint(*p)[0])
    model.pairs = {p: np.zeros((BINS, BINS)) for p in ranked[:pairs]}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * joint(a, b)[1]
            table += step
            total += step[bins[:, a], bins[:, b]]
    return model


def _matrix(texts: Iterator[str | None]) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(-1, len(FEATURES))


def describe(df: DataFrame, label_col: str, text_col: str = "text") -> DataFrame:
    """``label`` and the features of every row."""
    rows = df.select(F.col(f"`{label_col}`").cast("double").alias("label"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], names=["label", *FEATURES])
    return rows.mapInArrow(each, StructType([StructField(c, DoubleType()) for c in ("label", *FEATURES)]))


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                  most: int = TRAINING_DOCUMENTS) -> AdditiveModel:
    """A model of ``label_col``, fitted on at most ``most`` labelled documents, picked by a hash of their ids.

    Rows without a label or an id are left out; of several labels of an id the largest
    counts. Only features and labels come to the driver, never texts.
    """
    picked = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label")).orderBy(F.xxhash64("id"), "id").limit(most))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).join(F.broadcast(picked), "id")
    table = describe(rows, "label").toArrow()
    found = np.column_stack([table[c].to_numpy() for c in ("label", *FEATURES)]).reshape(-1, len(FEATURES) + 1)
    # Sorted, so that the order in which tasks finish does not change a bit of the model.
    found = found[np.lexsort(found.T)]
    return fit_additive(found[:, 1:], found[:, 0])


def score_quality(df: DataFrame, model: AdditiveModel, text_col: str = "text", score_col: str = "quality", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``df`` (default: all) with ``score_col``, the probability of label 1.

    Whole texts are scored. A null text, or one without words, scores 0. A column of ``df`` named like ``score_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in (df.columns if keep is None else keep) if c != score_col]
    rows = df.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text_col}`").cast("string").alias("_text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _matrix(t.as_py() for t in batch.column(len(rest)))
            scores = np.where(features.any(1), shared.value.score(features), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*rest, score_col])
    return rows.mapInArrow(each, StructType([*rows.schema.fields[:-1], StructField(score_col, DoubleType())]))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never sees a third of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(docs, model, score_col="score", keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
