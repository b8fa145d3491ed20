"""Sessions of a client's streamed payments, which end after a time without one.

Each micro-batch appends the pieces of sessions that it holds: its payments summed by client and
clock interval as long as the allowed pause, so that all payments of a piece
belong together.  Joining pieces whose pause is short enough gives the sessions, whatever batches the
pieces come from and however late.  A snapshot of joined sessions is published
from time to time, and readers add only the pieces that came after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar import schemas
from tallystar.functions.money import to_roubles
from tallystar.plans.marts import is_declined, is_success
from tallystar.storage import Warehouse
from tallystar.streaming.aggregates import staging_stream
from tallystar.streaming.messages import staged_from_topic
from tallystar.streaming.sources import run_available

IDLE_MINUTES = 30
SESSIONS = schemas.ddl_schema("client_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
                              "payments bigint, declined bigint, success_rub decimal(38,2)")
PIECES = T.StructType([*SESSIONS.fields, T.StructField("_batch", T.LongType())])


def session_pieces(staged: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Payments summed by client and clock interval; those without a client or time are left out.

    The sums are partly made before the shuffle, so a busy client costs no more than others.
    """
    dated = staged.where(F.col("client_id").isNotNull() & F.col("tx_ts").isNotNull())
    pieces = dated.groupBy("client_id", F.window("tx_ts", f"{idle_minutes} minutes")).agg(
        F.min("tx_ts").alias("session_start"), F.max("tx_ts").alias("session_end"),
        F.count(F.lit(1)).alias("payments"), F.count_if(is_declined()).alias("declined"),
        F.coalesce(F.sum(F.when(is_success(), to_roubles("amount", "currency"))), F.lit(0)).alias("success_rub"))
    return schemas.conform(pieces, SESSIONS)


def joined_sessions(pieces: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Sessions from pieces: one goes on if it starts less than the pause after all earlier ones of its client end."""
    in_order = Window.partitionBy("client_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") >= reached + F.make_dt_interval(mins=F.lit(idle_minutes)), F.lit(True))
    numbered = pieces.withColumn("_apart", apart.cast("int")).withColumn("_session", F.sum("_apart").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sessions = numbered.groupBy("client_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in ("payments", "declined", "success_rub")))
    return schemas.conform(sessions, SESSIONS)


def run_sessions(wh: Warehouse, max_files: int | None = None) -> None:
    """Append the pieces of newly staged payments (restartable)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        wh.append("session_pieces", session_pieces(batch).withColumn("_batch", F.lit(batch_id).cast("long")),
                  partition_by=("_batch",))

    run_available(staging_stream(wh, max_files).writeStream.foreachBatch(write), f"{wh.root}/_checkpoints/sessions")


def current_sessions(wh: Warehouse) -> DataFrame:
    """All sessions as of the last batch, those still open included.

    A batch that was replayed after a failure has written the same pieces twice; they count once.
    """
    pieces = wh.read("session_pieces", PIECES)
    snapshot = wh.current_version("payment_sessions")
    if snapshot is not None:
        pieces = pieces.where(F.col("_batch") >= snapshot)
    new = pieces.dropDuplicates(["_batch", "client_id", "session_start"]).drop("_batch")
    return joined_sessions(new.unionByName(wh.read_published("payment_sessions", SESSIONS)))


def publish_sessions(wh: Warehouse) -> None:
    """Publish a snapshot, numbered by the batches in it, so that readers needn't join their pieces again."""
    last = wh.read("session_pieces", PIECES).agg(F.max("_batch")).first()[0]
    if last is not None and last + 1 != wh.current_version("payment_sessions"):
        wh.publish("payment_sessions", current_sessions(wh), schema=SESSIONS, version=last + 1)


def stream_payment_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's sessions after the whole payments topic has streamed."""
    wh = staged_from_topic(spark, source_dir)
    run_sessions(wh)
    return current_sessions(wh)
