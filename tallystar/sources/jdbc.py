"""Exporting the serving table into an external database over JDBC.

The store's own watermark (its largest tx_id, 0 when empty) is read first
with a pushed-down aggregate; only facts above it are sent, in batches, and
nothing is sent when no row is new.  Address and credentials are options
supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def store_watermark(spark: SparkSession, url: str, table: str, options: Mapping[str, str],
                    key: str = "tx_id") -> int:
    """Largest key in the store's table (0 when empty), computed by the store."""
    query = f"(SELECT COALESCE(MAX({key}), 0) AS w FROM {table}) watermark"
    value = spark.read.jdbc(url, query, properties=dict(options)).first()[0]
    return int(value or 0)


def export_rows(rows: DataFrame, url: str, table: str, options: Mapping[str, str],
                batch_size: int = 10_000) -> int:
    """Append ``rows`` to the store's table in JDBC batches; returns the rows sent."""
    if not rows.take(1):
        return 0
    obs = Observation("exported")
    props = {**options, "batchsize": str(batch_size)}
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.jdbc(url, table, mode="append",
                                                                  properties=props)
    return int(obs.get["rows"])


def export_increment(spark: SparkSession, wide_rows: DataFrame, url: str, table: str,
                     options: Mapping[str, str]) -> int:
    """Send the serving rows above the store's watermark; returns the count sent."""
    watermark = store_watermark(spark, url, table, options)
    return export_rows(wide_rows.where(F.col("tx_id") > F.lit(watermark)), url, table, options)
