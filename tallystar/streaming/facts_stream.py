"""Staging files to the fact table as a stream (each file processed once).

Unlike the hourly id watermark, the stream tracks files: every batch inserts
the payments not yet in the fact table, so late low ids are loaded too.  A
replayed batch finds its ids present and inserts nothing; orphans go to the
quarantine.  ``loaded_at`` is the batch's processing time.  Staging files
arrive in load order, so the first version of a payment the stream sees is
its earliest-loaded row; within a batch the earliest-loaded row is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.plans.facts import _warehouse_with_dimensions, load_facts
from tallystar.storage import Warehouse
from tallystar.streaming.sources import landed_stream, run_available


def load_batch(wh: Warehouse, batch: DataFrame) -> None:
    load_facts(wh, batch, wh.read("dim_client"), wh.read("dim_merchant"),
               F.localtimestamp(), use_watermark=False)


def stream_staging_to_facts(wh: Warehouse, staged_stream: DataFrame) -> None:
    run_available(staged_stream.writeStream.foreachBatch(lambda df, _id: load_batch(wh, df)),
                  f"{wh.root}/_checkpoints/staging_to_facts")


def stream_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed staging files into an empty fact table and read it back."""
    wh = _warehouse_with_dimensions(spark, source_dir, "stream-facts")
    stream_staging_to_facts(wh, landed_stream(spark, source_dir, "transactions_raw"))
    return wh.read("fact_transactions")
