"""Reproducible synthetic payments at any scale.

Rows come from ``spark.range`` and every random draw is a hash of (seed,
column, row id), so the same arguments give the same rows whatever the
partitioning, and generation runs on the executors with no driver loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar import schemas

# Payment mix: currency (RUB 60%, USD 20%, EUR 20%) and status (3% declined).
CURRENCY_WEIGHTS = (("RUB", 0.6), ("USD", 0.2), ("EUR", 0.2))
DECLINE_PROBABILITY = 0.03

_SCALE = float(2 ** 53)


def uniform(seed: int, column: str, row_id: Column) -> Column:
    """A uniform draw in [0, 1) from a hash of (seed, column, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(column), row_id)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_SCALE)


def uniform_int(seed: int, column: str, row_id: Column, low: int, high: int) -> Column:
    """An integer in [low, high], both ends included."""
    return (F.lit(low) + F.floor(uniform(seed, column, row_id) * (high - low + 1))).cast("long")


def pick(values: Sequence[str], index: Column) -> Column:
    """The value at a 1-based index of a literal array."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def weighted(seed: int, column: str, row_id: Column, choices) -> Column:
    u = uniform(seed, column, row_id)
    result, edge = None, 0.0
    for value, weight in choices:
        edge += weight
        cond = u < F.lit(edge)
        result = F.when(cond, F.lit(value)) if result is None else result.when(cond, F.lit(value))
    return result.otherwise(F.lit(choices[-1][0]))


def id_series(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Ids ``first`` to ``last``, both included, as column ``id``."""
    return spark.range(first, last + 1)




def gen_transactions(spark: SparkSession, n: int, run_ts: datetime, first_id: int = 1,
                     clients: int = 10_000, merchants: int = 500, seed: int = 1) -> DataFrame:
    """One batch of staged payments with ids ``first_id`` .. ``first_id + n - 1``.

    Amounts 10.00 to 10,000.00, times up to 59 minutes before ``run_ts``.
    """
    rid = F.col("id")
    minutes = uniform_int(seed, "tx_ts", rid, 0, 59).cast("int")
    return spark.range(first_id, first_id + n).select(
        rid.alias("tx_id"),
        uniform_int(seed, "client_id", rid, 1, clients).alias("client_id"),
        uniform_int(seed, "merchant_id", rid, 1, merchants).alias("merchant_id"),
        (uniform_int(seed, "amount", rid, 1000, 1_000_000).cast(T.DecimalType(12, 0)) / 100)
        .cast(T.DecimalType(12, 2)).alias("amount"),
        weighted(seed, "currency", rid, CURRENCY_WEIGHTS).alias("currency"),
        F.when(uniform(seed, "status", rid) < DECLINE_PROBABILITY, F.lit("declined"))
        .otherwise(F.lit("success")).alias("status"),
        (schemas.ts_literal(run_ts) - F.make_dt_interval(mins=minutes)).alias("tx_ts"),
        schemas.ts_literal(run_ts).alias("loaded_at"),
    )
