"""Resampling documents towards the word statistics of a target collection.

A table of 256 bytes lower-cases text and blanks its separators, so splitting the
UTF-8 bytes yields the words.  The CRC-32 of a run of words is chained from
that of the run before its last word, and puts it into one of a fixed number of buckets.
A document's weight is its mean gain: how much more frequent its buckets are in the
target than in the corpus, as a logarithm.  Adding noise from a Gumbel
distribution and taking the highest scores draws documents without
replacement, each with a chance in proportion to its weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.llm.arrow import as_bytes, map_batches, read_table, slices, with_columns, without
from tallystar.llm.words import folded_words
from tallystar.operators.ids import global_positions
from tallystar.session import new_run_root

WORDS = 1
BUCKETS = 10_000
SHARE = 0.1
MIN_WORDS = 20
SEED = 2024
BAND = 100  # scores are counted in bands of this width to find those that can be drawn

_SCORED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_features", T.LongType()),
                        T.StructField("weight", T.LongType())])


def feature_codes(words: list[bytes], longest: int = WORDS) -> Counter:
    """How often each CRC-32 of 1 to `longest` consecutive words, joined by a space, occurs."""
    codes = list(map(crc32, words))
    found = Counter(codes)
    for length in range(2, longest + 1):
        codes = [crc32(b" " + word, code) for code, word in zip(codes, words[length - 1:], strict=False)]
        found.update(codes)
    return found


def _in_buckets(texts: list[bytes | None], longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text its number of words, and the buckets of its features with their counts."""
    for text in texts:
        words = folded_words(text or b"")
        found = feature_codes(words, longest)
        yield (len(words), np.fromiter(found, np.int64, len(found)) % buckets,
               np.fromiter(found.values(), np.int64, len(found)))


def bucket_counts(texts: DataFrame, longest: int = WORDS, buckets: int = BUCKETS) -> dict[int, int]:
    """The number of features of the whole `text` column in each bucket; at most `buckets` numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for _, bucket, count in _in_buckets(as_bytes(part.column("text")), longest, buckets):
                    np.add.at(sums, bucket, count)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["bucket", "count"])

    counted = map_batches(texts.select("text"), run, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("n"))
    return {row.bucket: row.n for row in counted.collect()}


def gains(corpus: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, rounded down.

    Every bucket counts one feature more than it has.
    """
    own, wanted = (float(sum(counts.values()) + buckets) for counts in (corpus, target))
    return np.array([math.floor(1000 * math.log((target.get(k, 0) + 1.0) * own / ((corpus.get(k, 0) + 1.0) * wanted)))
                     for k in range(buckets)], np.int64)


def _noise(seed: int) -> F.Column:
    """Thousandths of Gumbel noise, rounded down, fixed by the document's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 2.0**32)))


def score_documents(docs: DataFrame, target: DataFrame, longest: int = WORDS, buckets: int = BUCKETS,
                    seed: int = SEED) -> DataFrame:
    """Documents with `n_words`, `n_features`, `weight` and `score`.

    `docs` has `doc_id` and `text`, `target` has `text`.  Null and empty texts have
    no features and the weight 0.  All rows count towards the corpus, repeated ones too.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets), buckets)

    def weigh(texts: list[bytes | None]) -> list[list]:
        rows = []
        for n_words, bucket, count in _in_buckets(texts, longest, buckets):
            n = int(count.sum())
            rows.append((n_words, n, int(gain[bucket] @ count) // n if n else 0))
        return [list(column) for column in zip(*rows, strict=True)]

    return with_columns(without(docs, ["score"]), _SCORED, "text", weigh).withColumn("score", F.col("weight") + _noise(seed))


def draw(scored: DataFrame, share: float = SHARE, min_words: int = MIN_WORDS) -> DataFrame:
    """Scored documents with their `rank` among those drawn: 1 for the highest score, null if not drawn.

    The `share` is of the documents with at least `min_words` words; only these
    are drawn.  Among equal scores the smaller `doc_id` comes first, null last.
    Each repeated row takes a place of its own.
    """
    spark = scored.sparkSession
    scored = without(scored, ["rank"])
    path = new_run_root(spark, "scored-documents")
    scored.write.parquet(path)
    stored = spark.read.parquet(path)
    fits = F.col("n_words") >= min_words
    # A few hundred rows: scores are logarithms.
    bands = stored.where(fits).groupBy(F.floor(F.col("score") / BAND).alias("band")).count().collect()
    wanted = math.floor(share * sum(row["count"] for row in bands) + 1e-9)
    reached, lowest = 0, None
    for band, count in sorted(map(tuple, bands), reverse=True):
        if reached >= wanted:
            break
        reached, lowest = reached + count, band
    no_rank = F.lit(None).cast("long").alias("rank")
    if lowest is None:
        return stored.select("*", no_rank)
    # Only documents from the lowest band drawn upwards need an order.
    high = fits & (F.col("score") >= int(lowest) * BAND)
    ranked = global_positions(stored.where(high), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.select(*stored.columns, "rank").unionAll(stored.where(~high).select("*", no_rank))


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE) -> DataFrame:
    """The documents drawn to resemble the target collection, in the columns they came with."""
    return draw(score_documents(docs, target), share).where("rank is not null").select(*docs.columns)


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank if it is drawn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, folder, "benchmark"))
    return draw(scored.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
