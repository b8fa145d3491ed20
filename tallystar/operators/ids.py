"""Gap-free positions and ranks in a total order, without a global window.

A window with no partition (or with a few huge partitions, such as one per
city) runs in a single task.  Here the rows are range-partitioned on the
order instead, so sampling spreads a hot group over many tasks.  Each
partition numbers its own rows, the per-partition counts (one row per
partition) become offsets, and a broadcast join adds them back.  The ranked
rows are checkpointed first so both passes see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _ordered(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "_pos",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... along ``order`` (which must be a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = _ordered(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stable = ranged.checkpoint(eager=True)
    finally:
        ranged.unpersist()
    stable = stable.select("*", F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
                           F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"))
    counts = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so one task and a broadcast are fine.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (stable.join(F.broadcast(offsets), "_part")
                  .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
                  .drop("_mid", "_part", "_local", "_offset"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def rank_within(df: DataFrame, groups: Sequence[str], value: str, tiebreak: Sequence[str],
                name: str = "rank", descending: bool = True) -> DataFrame:
    """SQL ``rank()`` of ``value`` within ``groups`` (NULL groups included).

    Equal values share a rank and the next rank skips (1, 1, 3).
    """
    direction = F.desc_nulls_last(value) if descending else F.asc_nulls_first(value)
    order = [F.asc_nulls_first(g) for g in groups] + [direction] + \
        [F.asc_nulls_first(t) for t in tiebreak]
    pos = global_positions(df, order)
    group_start = pos.groupBy(*groups).agg(F.min("_pos").alias("_gstart"))
    tie_start = pos.groupBy(*groups, value).agg(F.min("_pos").alias("_tstart"))
    out = _null_safe_join(_null_safe_join(pos, group_start, list(groups)), tie_start,
                          [*groups, value])
    return out.withColumn(name, (F.col("_tstart") - F.col("_gstart") + 1).cast("int")) \
        .drop("_pos", "_gstart", "_tstart")
