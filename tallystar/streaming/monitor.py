"""Per-partition monitoring of the payments topic as a streaming aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.functions.calendar import micros_between, seconds_between
from tallystar.functions.payload import read_tx_ts
from tallystar.session import new_run_root
from tallystar.storage import Warehouse
from tallystar.streaming.messages import message_stream
from tallystar.streaming.sources import run_available

PARTITION_LAG = schemas.ddl_schema(
    "topic string, msg_partition int, messages bigint, first_offset bigint, last_offset bigint, "
    "missing_offsets bigint, late_messages bigint, max_lag_seconds bigint")


def partition_lag(messages: DataFrame) -> DataFrame:
    """Counts, offset range, gaps and late arrivals per topic partition.

    State is one row per partition, so a complete-mode aggregate is cheap.
    """
    tx_ts = F.get_json_object("payload", "$.tx_ts")
    ts = read_tx_ts(tx_ts)
    late = micros_between(F.col("broker_ts"), ts) > F.lit(3600 * 1_000_000)
    groups = messages.groupBy("topic", "msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_messages"),
        F.max(seconds_between(F.col("broker_ts"), ts)).alias("max_lag_seconds"))
    return groups.select(
        "topic", "msg_partition", "messages", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "late_messages", "max_lag_seconds")


def stream_partition_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the topic and keep the per-partition monitor as a published snapshot."""
    wh = Warehouse(spark, new_run_root(spark, "partition-lag"))

    def write(batch: DataFrame, batch_id: int) -> None:
        wh.publish("partition_lag", batch, schema=PARTITION_LAG)

    run_available(partition_lag(message_stream(spark, source_dir))
                  .writeStream.outputMode("complete").foreachBatch(write),
                  f"{wh.root}/_checkpoints/partition_lag")
    return wh.read_published("partition_lag", PARTITION_LAG)
