"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.words import hash_part

# Texts longer than this are not learned from, which bounds the sample in bytes.
SAMPLE_BYTES = 32 << 10


def sample_per_class(labelled: DataFrame, docs: DataFrame, rows: int) -> DataFrame:
    """Up to `rows` documents of each class, with `doc_id`, `label` and `text`.

    `labelled` has `doc_id` and `label`, either of which may be null or repeat.
    The sample goes by a hash of the id, so a rerun learns from the same rows.
    """
    known = labelled.where("doc_id is not null and label is not null").select("doc_id", "label")
    # Only ids whose hash is low enough for the class's size take part in the
    # ranking, so a task ranks few rows more than `rows`, however large the class.
    sizes = known.groupBy("label").agg(F.count("*").alias("size"))
    low = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5 <= (rows + 8 * rows**0.5) / F.col("size")
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.join(F.broadcast(sizes), "label").where(low) \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows).drop("place") \
        .groupBy("doc_id").agg(F.min("label").alias("label"))
    # At most `rows` ids for each of a few classes.
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")


def _learned(labels: DataFrame, parts: int) -> DataFrame:
    """Labels without those whose hash part is 0, which are held out."""
    return labels.where(hash_part(F.col("doc_id"), parts) != 0)


def quality_share(labels: DataFrame, parts: int = 5) -> float | None:
    """The share of label 1 among the quality labels to learn from; null without any."""
    return _learned(labels, parts).agg(F.avg("quality")).first()[0]


def quality_sample(docs: DataFrame, labels: DataFrame, rows: int, parts: int = 5) -> DataFrame:
    """Documents with quality labels, without those that are held out."""
    known = _learned(labels, parts) \
        .select("doc_id", F.col("quality").cast("int").alias("label"))
    return sample_per_class(known, docs, rows)
