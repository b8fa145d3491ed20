"""Quality rules: fixed limits on document statistics, and boosted trees over them.

The trees are trained here, then flattened into arrays: one pass over the levels
moves all rows of a batch from node to node.  On chosen statistics (symbols,
repeated lines, repeated words) a rise can only lower the score, however few
examples a region of the data has.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import log1p

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.llm.arrow import read_table, with_columns
from tallystar.llm.labelled import quality_sample, quality_share

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 5000
TREES = 60
DEPTH = 3
BINS = 32
SHRINK = 0.2
PENALTY = 5.0
ACCEPT = 0.3

FEATURES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share",
            "upper_share", "mark_share", "distinct_share", "words_per_line")
# -1: the score must not rise with the feature; 0: free.
MONOTONE = np.array([0, 0, -1, -1, -1, 0, 0, 0, 0])

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\f"
_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(65, 91))


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    starts = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for offset in range(3):
        covered[offset:len(starts) + offset] |= starts
    return int(covered.sum())


def statistics(text: bytes | None) -> tuple:
    """Word, character, symbol and repetition counts of a text, and the model's features."""
    text = text or b""
    words = text.split()
    chars = len(text.translate(None, _SPACES + _CONTINUATION))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    dup_lines = len(lines) - len(set(lines))
    repeated = _repeated_words(words)
    n, some = len(words), max(len(words), 1)
    features = (log1p(n), chars / some, symbols / some, dup_lines / max(len(lines), 1), repeated / some,
                (len(text) - len(text.translate(None, _UPPER))) / max(chars, 1),
                (text.count(b"!") + text.count(b"?")) / some, len(set(words)) / some, n / max(len(lines), 1))
    return n, chars, symbols, dup_lines, repeated, features


@dataclass
class Forest:
    """All trees' nodes in arrays; a leaf is its own child."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for rows of features."""
        total = np.full(len(rows), self.base)
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(DEPTH):
                below = rows[np.arange(len(rows)), self.feature[node]] <= self.limit[node]
                node = np.where(below, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_split(binned: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, low: float, high: float):
    """The most useful (gain, feature, bin, left value, right value) that keeps to the constraints."""
    whole = gradient.sum()**2 / (curvature.sum() + PENALTY)
    best = (1e-6, -1, 0, 0.0, 0.0)
    for feature in range(binned.shape[1]):
        g = np.cumsum(np.bincount(binned[:, feature], gradient, BINS))[:-1]
        h = np.cumsum(np.bincount(binned[:, feature], curvature, BINS))[:-1]
        g_right, h_right = gradient.sum() - g, curvature.sum() - h
        left = np.clip(-g / (h + PENALTY), low, high)
        right = np.clip(-g_right / (h_right + PENALTY), low, high)
        gain = g * g / (h + PENALTY) + g_right**2 / (h_right + PENALTY) - whole
        gain[(h < 1e-3) | (h_right < 1e-3) | ((right - left) * MONOTONE[feature] < 0)] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (float(gain[at]), feature, at, float(left[at]), float(right[at]))
    return best


def train(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Forest:
    """Boost trees on the logistic loss, with the monotone constraints of `MONOTONE`."""
    limits = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(limits[:, f], rows[:, f]) for f in range(rows.shape[1])], 1)
    share = np.average(labels, weights=weights)
    base = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    nodes: list[list[float]] = []  # feature, limit, left, right, value
    roots, total = [], np.full(len(rows), base)

    def grow(members: np.ndarray, value: float, depth: int, low: float, high: float) -> int:
        number = len(nodes)
        nodes.append([0, 0.0, number, number, SHRINK * value])
        split = _best_split(binned[members], gradient[members], curvature[members], low, high) if depth else (0, -1)
        if split[1] < 0:
            total[members] += SHRINK * value
            return number
        _, feature, at, left, right = split
        below = binned[members, feature] <= at
        middle, sign = (left + right) / 2, MONOTONE[feature]
        # Below a constrained split, no value may cross the middle of the two.
        first = (max(low, middle), high) if sign < 0 else (low, min(high, middle)) if sign > 0 else (low, high)
        second = (low, min(high, middle)) if sign < 0 else (max(low, middle), high) if sign > 0 else (low, high)
        nodes[number][:2] = [feature, limits[at, feature]]
        nodes[number][2] = grow(members[below], left, depth - 1, *first)
        nodes[number][3] = grow(members[~below], right, depth - 1, *second)
        return number

    for _ in range(TREES):
        guess = 1 / (1 + np.exp(-total))
        gradient, curvature = weights * (guess - labels), weights * guess * (1 - guess)
        roots.append(grow(np.arange(len(rows)), 0.0, DEPTH, -np.inf, np.inf))
    feature, limit, left, right, value = map(np.array, zip(*nodes, strict=True))
    return Forest(feature.astype(int), limit, left.astype(int), right.astype(int), value, np.array(roots), base)


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_STATISTICS = T.StructType([*(T.StructField(name, T.LongType()) for name in _COUNTS),
                            T.StructField("score", T.DoubleType())])
_FEATURES = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])


def learn_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest | None:
    """Trees fitted to `labels.quality` on at most `sample_rows` documents of each class; None without two classes."""
    sample = with_columns(quality_sample(docs, labels, sample_rows), _FEATURES, "text",
                          lambda texts: [[list(statistics(text)[5]) for text in texts]]) \
        .select("doc_id", "label", "features").toPandas().sort_values("doc_id", kind="stable")
    target = sample.label.to_numpy(float)
    if len(set(target.tolist())) < 2:
        return None
    share = quality_share(labels)
    weights = np.where(target == 1, share / target.mean(), (1 - share) / (1 - target.mean()))
    return train(np.stack(sample.features.to_numpy()), target, weights)


def apply_rules(docs: DataFrame, forest: Forest | None) -> DataFrame:
    """Documents with their statistics, the trees' `score`, `base_failed` and `kept`.

    A document is kept if it has enough words, not too many of them repeated,
    and a score of `ACCEPT` or more.  Null and empty texts have no words and so
    fail.  Without trees the score is 1 and the fixed limits decide alone.
    """
    def compute(texts: list[bytes | None]) -> list[list]:
        *counts, features = zip(*map(statistics, texts), strict=True)
        scores = np.ones(len(texts)) if forest is None else forest.score(np.array(features))
        return [*counts, scores.tolist()]

    repeated = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return with_columns(docs, _STATISTICS, "text", compute) \
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= ACCEPT))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    forest = learn_rules(docs, read_table(spark, folder, "labels"))
    return apply_rules(docs, forest).select("doc_id", *_COUNTS, "base_failed", "kept", "score")
