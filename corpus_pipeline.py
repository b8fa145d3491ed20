"""From raw documents to a training schedule, in five stages.

Each stage takes the documents that the one before has kept and returns them in
the same columns; the last adds their places in the schedule.  `run` writes each
stage's result to the shared folder and reads it again, so a lost executor
costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.arrow import column, read_table
from tallystar.llm.decontaminate import remove_passages
from tallystar.llm.quality_cnn import ACCEPT, score_quality
from tallystar.llm.simhash import drop_near_duplicates
from tallystar.llm.source_mix import mix_sources
from tallystar.llm.suffix_dedup import remove_repeats
from tallystar.session import new_run_root

# Repeated passages of over 50 words are cut: about 99 of 100 runs of 51 words in
# English, German, French and Spanish text have at least so many bytes.
PASSAGE_BYTES = 250


def _bundled(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and all other columns as one, so that none clashes with what a stage adds."""
    return docs.select("doc_id", "text", F.struct(*(column(c) for c in docs.columns if c != "text")).alias("others"))


def _unbundled(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*("text" if c == "text" else F.col("others").getField(c).alias(c) for c in columns))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = score_quality(_bundled(docs), docs, read_table(spark, folder, "labels"))
    return _unbundled(scored.where(F.col("score") >= ACCEPT), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def own_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that occur elsewhere in the corpus."""
    found = remove_repeats(_bundled(docs), PASSAGE_BYTES)
    left = _unbundled(found, docs.columns)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out benchmark passages, and drop documents that mostly consist of them."""
    return remove_passages(docs, read_table(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Schedule the documents so that sources have their target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", own_text),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = new_run_root(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
