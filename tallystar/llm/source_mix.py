"""Mixing document sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent, normalised.
An exponent under 1 lifts small sources.  It is bisected to the largest lift that
keeps two limits: the entropy of the weights, and how often the documents of
any one source are repeated.

The weights become a schedule.  Each source's documents are dealt into blocks;
a pass over the source takes its blocks in a new random order, and the last
pass takes only as many as the source's token budget asks for.  All sources
advance evenly, so every part of the schedule has the target mixture.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.arrow import read_table, without, written
from tallystar.operators.ids import global_positions

TARGET_ENTROPY = 0.95
MAX_REPEATS = 4.0
BLOCK_TOKENS = 250_000
MIN_BLOCKS = 32
SECTIONS = 16


def token_count(text: F.Column) -> F.Column:
    """Tokens of a text, taken as a quarter of its bytes and at least one."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)).cast("long")


def _limits(totals: DataFrame, exponents: list[float], budget: int | None) -> list[tuple[float, float]]:
    """For each exponent the entropy of the weights, as a share of the largest one, and the most repeats."""
    share = F.col("tokens") / F.col("all_tokens")
    columns = []
    for number, exponent in enumerate(exponents):
        power = F.pow(share, F.lit(exponent))
        columns += [F.sum(power).alias(f"z{number}"), F.sum(power * F.log(share)).alias(f"s{number}"),
                    F.max(power / share).alias(f"high{number}"), F.min(power / share).alias(f"low{number}")]
    row = totals.agg(F.count("*").alias("sources"), F.max("all_tokens").alias("all"),
                     F.log(F.count("*").cast("double")).alias("largest"), *columns).first()
    found = []
    for number, exponent in enumerate(exponents):
        z = row[f"z{number}"]
        entropy = float(log(z) - exponent * row[f"s{number}"] / z) / row.largest if row.sources > 1 else 1.0
        least = row[f"low{number}"] if budget is None else z * row["all"] / budget
        found.append((entropy, row[f"high{number}"] / least))
    return found


def find_exponent(totals: DataFrame, target_entropy: float = TARGET_ENTROPY, max_repeats: float = MAX_REPEATS,
                  budget: int | None = None) -> float:
    """The smallest exponent from 0 to 1 that keeps both limits; 1 if none does.

    Entropy and repeats both fall as the exponent rises.  Each round tries
    several exponents in one aggregation and goes on between two of them.
    """
    low, high = 0.0, 1.0
    for _ in range(4):
        tried = [low + (high - low) * k / SECTIONS for k in range(SECTIONS)]
        kept = [entropy <= target_entropy and repeats <= max_repeats
                for entropy, repeats in _limits(totals, tried, budget)]
        first = kept.index(True) if True in kept else SECTIONS
        if first == 0:
            return tried[0]
        low, high = tried[first - 1], low + (high - low) * first / SECTIONS
    return high


def plan_blocks(docs: DataFrame, target_entropy: float, max_repeats: float, budget: int | None,
                block_tokens: int, seed: int) -> DataFrame:
    """For each block of each source: the source's weight, and where in the schedule the block is shown."""
    totals = docs.groupBy("source").agg(F.sum(token_count(F.col("text"))).alias("tokens"))
    totals = written(totals, "source-totals")
    everything = F.broadcast(totals.agg(F.sum("tokens").alias("all_tokens")))  # one row
    totals = totals.join(everything)
    exponent = find_exponent(totals, target_entropy, max_repeats, budget) if totals.take(1) else 1.0
    power = F.pow(F.col("tokens") / F.col("all_tokens"), F.lit(exponent))
    sums = totals.agg(F.sum(power).alias("z"), F.max(F.col("tokens") / power).alias("whole"))
    weighted = totals.join(F.broadcast(sums)).withColumn("weight", power / F.col("z"))
    # Without a budget, the least repeated source is shown once.
    tokens = F.col("whole") * F.col("z") if budget is None else F.lit(float(budget))
    passes = weighted.withColumn("passes", F.round(F.col("weight") * tokens / F.col("tokens"), 6))
    count = F.greatest(F.lit(MIN_BLOCKS), F.ceil(F.col("tokens") / block_tokens)).cast("int")
    blocks = passes.withColumn("n_blocks", count).withColumn("block", F.explode(F.sequence(F.lit(0), count - 1))) \
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil("passes").cast("int") - 1))))
    # Numbered over all sources at once, as one source may have most of the blocks.
    order = ["source", "turn", F.xxhash64(F.lit(seed), "source", "turn", "block"), "block"]
    numbered = global_positions(blocks, order, "position")
    starts = numbered.groupBy(F.col("source").alias("_source"), F.col("turn").alias("_turn")).agg(F.min("position").alias("start"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("turn") == F.col("_turn"))
    place = F.col("turn") + (F.col("position") - F.col("start")) / F.col("n_blocks")
    shown = numbered.join(starts, same).withColumn("place", place).where(F.col("place") < F.col("passes"))
    return shown.groupBy("source", "block", "n_blocks", "weight") \
        .agg(F.array_sort(F.collect_list(F.col("place") / F.col("passes"))).alias("shown_at"))


def mix_sources(docs: DataFrame, target_entropy: float = TARGET_ENTROPY, max_repeats: float = MAX_REPEATS,
                budget: int | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 11) -> DataFrame:
    """Documents with their place in the training schedule.

    Adds `weight` (of the document's source), `block`, `repeats` and `shown_at`:
    for each time the document is shown, how far the schedule is by then, from
    0 to 1.  Without a `budget` in tokens every document is shown at least
    once; with one, documents beyond their source's budget are shown no time.
    Documents without a source form a source of their own.  Empty and null
    texts count as one token.  Repeated rows are documents of their own.
    """
    docs = without(docs, ["weight", "block", "repeats", "shown_at"])
    plan = written(plan_blocks(docs, target_entropy, max_repeats, budget, block_tokens, seed), "source-plan")
    sizes = written(plan.groupBy("source").agg(F.max("n_blocks").alias("_n")), "source-blocks") \
        .withColumnRenamed("source", "_source")
    own = docs.join(sizes, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source") \
        .withColumn("_block", F.pmod(F.xxhash64("text", *(["doc_id"] if "doc_id" in docs.columns else [])),
                                     F.coalesce("_n", F.lit(1))).cast("int"))
    plan = plan.drop("n_blocks").withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("block"))
    return own.join(plan, same, "left").drop("_source", "block", "_n").withColumnRenamed("_block", "block") \
        .withColumn("shown_at", F.coalesce("shown_at", F.array().cast("array<double>"))) \
        .withColumn("repeats", F.size("shown_at"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training schedule of all documents, without their texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
