"""A quality classifier: a convolutional network over the bytes of a document.

Learned filters of four bytes run over the whole text.  Their strongest
responses within overlapping chunks feed a small layer for each chunk; the
largest and the mean outputs over all chunks are combined into one probability.

A filter's response is the sum of two table lookups by byte pair, so scoring
costs a few array operations for each filter, whatever the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.llm.arrow import as_bytes, read_table, with_columns
from tallystar.llm.labelled import quality_sample, quality_share
from tallystar.llm.words import hash_part

WIDTH = 4
STEP = 128  # a chunk spans two steps and begins at each step
FILTERS = 12
UNITS = 6
SAMPLE_ROWS = 2000
EPOCHS = 8
BATCH = 64
RATE = 0.01
ACCEPT = 0.3
SCORE_DIGITS = 9  # further ones depend on the order in which sums are taken


@dataclass
class Network:
    """Weights: filters by position and byte, the chunk layer, and the output layer."""

    filters: np.ndarray  # WIDTH x 256 x FILTERS
    chunk: np.ndarray  # FILTERS x UNITS
    chunk_bias: np.ndarray
    out: np.ndarray  # 2 * UNITS
    out_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.chunk, self.chunk_bias, self.out, self.out_bias]

    def pair_tables(self) -> np.ndarray:
        """Responses of each filter to all byte pairs at its first and its last two positions."""
        w = self.filters
        tables = np.stack([w[0][:, None] + w[1][None], w[2][:, None] + w[3][None]])
        return np.ascontiguousarray(tables.reshape(2, 65536, -1).transpose(2, 0, 1), np.float32)


def _new_network(rng: np.random.Generator) -> Network:
    return Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), rng.normal(0, 0.4, (FILTERS, UNITS)),
                   np.zeros(UNITS), rng.normal(0, 0.4, 2 * UNITS), np.zeros(1))


def _layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, each filled up with zero bytes to whole steps; the steps of each.

    A text begins with zero bytes too, so that no filter sees two texts at once.
    """
    lead = bytes(WIDTH - 1)
    steps = np.array([-(-(len(t) + len(lead)) // STEP) for t in texts])
    joined = b"".join((lead + t).ljust(n * STEP, b"\0") for t, n in zip(texts, steps.tolist(), strict=True))
    return np.frombuffer(joined + bytes(WIDTH), np.uint8), steps


def _pooled(data: np.ndarray, tables: np.ndarray, places: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """The strongest response of each filter within each step, and where it is."""
    pairs = data[:-1].astype(np.intp) << 8 | data[1:]
    first, last = pairs[:-WIDTH + 1], pairs[2:-WIDTH + 3]
    tops = np.empty((len(first) // STEP, len(tables)), np.float32)
    at = np.empty(tops.shape, np.int64) if places else None
    for number, (low, high) in enumerate(tables):
        response = (low.take(first) + high.take(last)).reshape(-1, STEP)
        if places:
            at[:, number] = response.argmax(1)
            tops[:, number] = np.take_along_axis(response, at[:, number, None], 1)[:, 0]
        else:
            response.max(1, out=tops[:, number])
    if places:
        at += np.arange(len(at))[:, None] * STEP
    return tops, at


def _chunks(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next step of each step's chunk (itself at the end of a text), and each text's first step."""
    starts = np.concatenate(([0], np.cumsum(steps)[:-1]))
    following = np.arange(steps.sum()) + 1
    following[starts + steps - 1] -= 1
    return following, starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _head(net: Network, tops: np.ndarray, steps: np.ndarray):
    """Output of the layers above the filters, with what training needs of them."""
    following, starts = _chunks(steps)
    second = tops[following] > tops
    pooled = np.where(second, tops[following], tops)
    units = np.tanh(pooled @ net.chunk + net.chunk_bias)
    summary = np.hstack([np.maximum.reduceat(units, starts), np.add.reduceat(units, starts) / steps[:, None]])
    return _sigmoid(summary @ net.out + net.out_bias[0]), (following, starts, second, pooled, units, summary)


def score_texts(net: Network, tables: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The probability of good quality for each text."""
    if not texts:
        return np.zeros(0)
    data, steps = _layout(texts)
    part = STEP * 2048
    tops = np.concatenate([_pooled(data[i:i + part + WIDTH], tables, False)[0]
                           for i in range(0, len(data) - WIDTH, part)])
    return _head(net, tops, steps)[0]


def _gradients(net: Network, texts: list[bytes], target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    data, steps = _layout(texts)
    tops, at = _pooled(data, net.pair_tables(), True)
    guess, (following, starts, second, pooled, units, summary) = _head(net, tops, steps)
    d_logit = (guess - target) * weight / len(texts)
    d_summary = d_logit[:, None] * net.out
    owner = np.repeat(np.arange(len(texts)), steps)
    largest = units == summary[owner, :UNITS]
    d_units = d_summary[owner, :UNITS] * largest + (d_summary[:, UNITS:] / steps[:, None])[owner]
    d_units *= 1 - units**2
    d_pooled = d_units @ net.chunk.T
    where = np.where(second, at[following], at)
    d_filters = np.zeros_like(net.filters)
    for number in range(FILTERS):
        for offset in range(WIDTH):
            d_filters[offset, :, number] = np.bincount(data[where[:, number] + offset], d_pooled[:, number], 256)
    return [d_filters, pooled.T @ d_units, d_units.sum(0), summary.T @ d_logit, d_logit.sum(keepdims=True)]


def train(texts: list[bytes], labels: np.ndarray, share: float, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit a network by Adam; `share` is the share of label 1 that scores shall reflect."""
    rng = np.random.default_rng(seed)
    net = _new_network(rng)
    weight = np.where(labels == 1, share / max(labels.mean(), 1e-9), (1 - share) / max(1 - labels.mean(), 1e-9))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    count, batches = 0, -(-len(texts) // BATCH)
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(texts)), batches):
            count += 1
            rate = RATE * (1 - (epoch / epochs) ** 2)
            for w, g, (m, v) in zip(net.weights(), _gradients(net, [texts[i] for i in rows], labels[rows],
                                                              weight[rows]), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**count)) / (np.sqrt(v / (1 - 0.999**count)) + 1e-8)
    return net


_SCORE = T.StructType([T.StructField("score", T.DoubleType())])


def score_quality(docs: DataFrame, training_docs: DataFrame, labels: DataFrame,
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Documents with a quality `score` from 0 to 1, learned from `labels.quality`.

    The network is trained on at most `sample_rows` documents of each class.
    Null and empty texts are scored like a text of zero bytes.  If the labels
    know fewer than two classes, every score is the share of label 1, or 1
    without any label.  Repeated documents get equal scores.
    """
    sample = quality_sample(training_docs, labels, sample_rows).orderBy("doc_id", "text").toArrow()
    texts = [text or b"" for text in as_bytes(sample.column("text").combine_chunks())]
    target = np.array(sample.column("label").to_pylist(), float)
    shares = quality_share(labels)
    if len(set(target.tolist())) < 2:
        return docs.withColumn("score", F.lit(1.0 if shares is None else float(shares)))
    net = train(texts, target, shares)
    tables = net.pair_tables()
    return with_columns(docs, _SCORE, "text", lambda rows: [
        score_texts(net, tables, [text or b"" for text in rows]).astype(float).round(SCORE_DIGITS).tolist()])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and the decision by it, with the rows held out of training marked."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, docs, read_table(spark, folder, "labels"))
    return scored.select("doc_id", (hash_part(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
