"""Data-quality checks as report DataFrames.

Each check returns the offending rows with ``ok`` = false (an empty report
means the check holds), or a one-row comparison with an ``ok`` column.
:func:`require` turns a report into an exception naming the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.storage import CheckFailed


def key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Key values held by more than one row, plus keys with a NULL part.

    One hash aggregate with map-side combining, so a hot key costs no more
    than any other.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
              .where((F.col(count_name) > 1) | any_null)
              .withColumn("ok", F.lit(False)))


def key_check(keys: Sequence[str]):
    """A publish check: the key is non-NULL and unique."""
    def check(df: DataFrame) -> DataFrame:
        return key_violations(df, keys)
    return check



def comparison(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    """A one-row report of already computed scalars plus ``ok`` (all equal)."""
    items = list(values.values())
    ok = all(v == items[0] for v in items[1:]) if items else True
    return spark.createDataFrame([(*items, ok)], schema + ", ok boolean")


def require(report: DataFrame, what: str) -> None:
    """Raise :class:`CheckFailed` when any report row has ``ok`` false."""
    bad = report.where(~F.col("ok"))
    found = bad.count()
    if found:
        raise CheckFailed(f"{what}: {found} rows fail, such as {bad.first().asDict()}")
