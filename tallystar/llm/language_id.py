"""Language identification by rank-order profiles.

A language's profile is the ranked list of its most frequent letter n-grams.
A document is compared with each profile by the out-of-place distance: how far
apart the two rank each of the document's own most frequent n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.llm.arrow import as_bytes, read_table, with_columns
from tallystar.llm.labelled import sample_per_class
from tallystar.llm.words import hash_part

PROFILE = 400
SAMPLE_ROWS = 400
UNKNOWN = "und"

# An n-gram of one to three characters is a number of 21 bits a character.
_BITS = 21
_LETTERS = None


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space for anything that is no letter."""
    global _LETTERS
    if _LETTERS is None:
        table = np.full(0x110000, 32, np.int64)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                lower = char.lower()
                table[code] = ord(lower) if len(lower) == 1 else code
        _LETTERS = table
    return _LETTERS


def ranked_ngrams(text: bytes, limit: int = PROFILE) -> np.ndarray:
    """The text's most frequent n-grams in order of rank; empty if it has no letter."""
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    return top_ngrams(*count_ngrams(codes), limit)


def count_ngrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of letters and word edges, and their counts."""
    chars = np.concatenate(([32], _letters()[codes], [32]))
    chars = chars[(chars != 32) | (np.roll(chars, 1) != 32)]  # one space between words
    if not (chars != 32).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    two = chars[:-1] << _BITS | chars[1:]
    three = two[:-1] << _BITS | chars[2:]
    return np.unique(np.concatenate([chars[chars != 32], two, three]), return_counts=True)


def top_ngrams(grams: np.ndarray, counts: np.ndarray, limit: int) -> np.ndarray:
    """By falling count; equal counts by rising n-gram."""
    return grams[np.argsort(-counts, kind="stable")[:limit]]


class Profiles:
    """Ranks of all profiled n-grams, by language."""

    def __init__(self, ranked: dict[str, list[int]], limit: int = PROFILE):
        self.languages = sorted(ranked)
        self.limit = limit
        self.grams = np.unique(np.concatenate([np.array(ranked[k], np.int64) for k in self.languages]))
        # The last row stands for n-grams that no profile has.
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for number, language in enumerate(self.languages):
            rows = np.searchsorted(self.grams, ranked[language])
            self.ranks[rows, number] = np.arange(len(rows))

    def nearest(self, text: bytes | None) -> tuple[str, float]:
        """The language at the least distance, and 1 less that distance as a share of the largest one."""
        found = ranked_ngrams(text, self.limit) if text else ()
        if not len(found):
            return UNKNOWN, 0.0
        rows = np.searchsorted(self.grams, found)
        rows[rows == len(self.grams)] = 0
        ranks = self.ranks[np.where(self.grams[rows] == found, rows, len(self.grams))]
        apart = np.where(ranks < 0, self.limit, np.abs(ranks - np.arange(len(found))[:, None])).sum(0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (self.limit * len(found))


_COUNTS = "lang string, gram bigint, n bigint"


def learn_profiles(sample: DataFrame, limit: int = PROFILE) -> dict[str, list[int]]:
    """The ranked n-grams of each `label` in a sample of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column("label").to_pylist(), as_bytes(batch.column("text")), strict=True):
                codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
                grams, counts = count_ngrams(codes)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(counts)], names=["lang", "gram", "n"])

    counted = sample.select("label", "text").mapInArrow(run, _COUNTS).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= limit)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


_FOUND = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def identify(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS,
             profile: int = PROFILE) -> DataFrame:
    """Documents with their language, `lang_pred`, and its `score` from 0 to 1.

    Profiles are learned from at most `sample_rows` rows of `labelled` for each
    `lang`.  A null text or one without any letter is `und` with score 0, and
    so is every text if no row is labelled.  Equal distances go to the
    alphabetically first language.
    """
    sample = sample_per_class(labelled.select("doc_id", F.col("lang").alias("label")), labelled, sample_rows)
    ranked = learn_profiles(sample, profile)
    if not ranked:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    profiles = Profiles(ranked, profile)
    return with_columns(docs, _FOUND, "text", lambda texts: list(zip(*map(profiles.nearest, texts), strict=True)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by its text, with the rows held out of the profiles marked."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = hash_part(F.col("doc_id"), 4) == 2
    found = identify(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
