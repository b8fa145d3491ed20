"""Keyed, idempotent writes expressed as DataFrame transforms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.session import CODEC, new_run_root

SENT_KEYS = 4_000_000


def above_watermark(df: DataFrame, watermark: int, key: str = "tx_id") -> DataFrame:
    """Rows whose key is strictly above a watermark read earlier as a literal."""
    return df.where(F.col(key) > F.lit(watermark))


def within_range(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` between the smallest and the largest key of ``batch``.

    The bounds reach the Parquet scan, whose min/max statistics then skip the
    files and row groups of older loads.
    """
    low, high = batch.agg(F.min(key), F.max(key)).first()
    return target.where(F.lit(False) if low is None else F.col(key).between(F.lit(low), F.lit(high)))


def insert_if_absent(batch: DataFrame, target: DataFrame, keys: Sequence[str],
                     range_key: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target`` (first write wins).

    The keys are looked up first, once and without the other columns, and stored apart by whether
    the target has them.  Where one kind is few, the rows themselves needn't be shuffled.  With
    ``range_key`` (an orderable key column) only the batch's range of
    it is looked up.  The batch is read more than once: filter staged rows before costly steps.
    """
    keys = list(keys)
    if target.isEmpty():
        return batch
    probe = target.select(*keys)
    if range_key is not None:
        probe = within_range(probe, batch, range_key)
    batch_keys = batch.select(*keys).dropna()
    both = batch_keys.withColumn("_new", F.lit(True)).unionByName(probe.withColumn("_new", F.lit(False)))
    looked_up = both.groupBy(*keys).agg(F.bool_or("_new").alias("_asked"), (~F.bool_and("_new")).alias("present"))
    spark, path = batch.sparkSession, new_run_root(batch.sparkSession, "looked-up-keys")
    looked_up.where("_asked").drop("_asked").write.option("compression", CODEC).partitionBy("present").parquet(path)
    schema = batch_keys.schema
    counts = dict(spark.read.schema(T.StructType([*schema.fields, T.StructField("present", T.BooleanType())]))
                  .parquet(path).groupBy("present").count().collect())
    found, absent = counts.get(True, 0), counts.get(False, 0)
    if not found:
        return batch
    if found > absent:  # as after a load that was stopped
        without_key = batch.where(reduce(Column.__or__, (F.col(key).isNull() for key in keys)))
        if not absent:
            return without_key
        return batch.join(spark.read.schema(schema).parquet(f"{path}/present=false"), keys, "left_semi") \
            .unionByName(without_key)
    return batch.join(spark.read.schema(schema).parquet(f"{path}/present=true"), keys, "left_anti")


def fingerprint(*columns: str | Column) -> Column:
    """A 64-bit hash of several values, to compare rows without moving them; NULL counts as a value."""
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(*(part for value in values for part in (value, value.isNull())))


def sendable(keys: DataFrame) -> tuple[DataFrame, bool]:
    """Stored keys, marked to be sent to every task where they are few enough, and whether they are.

    The rows they are joined to then stay in the files' order.
    """
    few = keys.count() <= SENT_KEYS
    return (F.broadcast(keys) if few else keys), few
