"""Streams give the same result however messages are split, and resume after a stop."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.sources import landed
from tallystar.session import new_run_root
from tallystar.storage import Warehouse


def _split_topic(spark, source_dir: str, parts: int) -> str:
    """The topic rewritten as ``parts`` files in broker order (one per trigger)."""
    folder = tempfile.mkdtemp(prefix="tallystar-topic-")
    msgs = landed.payment_messages(spark, source_dir)
    # one window over the whole (small) test topic, only to cut it into slices
    msgs.withColumn("_slice", F.ntile(parts).over(
        Window.orderBy("broker_ts", "msg_partition", "msg_offset"))) \
        .write.partitionBy("_slice").parquet(f"{folder}/parts")
    for i in range(1, parts + 1):
        spark.read.parquet(f"{folder}/parts/_slice={i}").coalesce(1) \
            .write.parquet(f"{folder}/landing/batch-{i:03d}")
    return folder


def test_replayed_fact_batch_inserts_nothing(spark, small_dir):
    from tallystar.plans import facts
    from tallystar.streaming.facts_stream import load_batch

    wh = facts._warehouse_with_dimensions(spark, small_dir, "test-fact-replay")
    batch = landed.staged_payments(spark, small_dir)
    load_batch(wh, batch)
    loaded = wh.read("fact_transactions").count()
    quarantined = wh.read("fact_quarantine").count()
    load_batch(wh, batch)
    assert loaded > 0
    assert (wh.read("fact_transactions").count(), wh.read("fact_quarantine").count()) == (loaded, quarantined)


def test_hourly_windows_are_clock_hours_and_survive_restarts_and_replays(spark):
    from datetime import datetime
    from decimal import Decimal as D

    from tallystar.streaming import aggregates

    wh = Warehouse(spark, new_run_root(spark, "test-hours"))
    shops = spark.createDataFrame([(1, "a")], "merchant_id long, category string")

    def stage(*payments):
        # made up for the test
        rows = [(k, 1, 1, D(amount), "RUB", "success", datetime(2026, 10, 1, *at), datetime(2026, 10, 2))
                for k, amount, at in payments]
        wh.append("transactions_raw", spark.createDataFrame(rows, schemas.TRANSACTIONS_RAW).coalesce(1))
        aggregates.run_hourly_spend(wh, shops)

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        stage((1, "1.00", (9, 5)), (2, "2.00", (9, 59, 59, 999999)), (3, "4.00", (10, 0)))
        stage((4, "8.00", (14, 45)))
        stage((5, "16.00", (9, 30)), (6, "32.00", (14, 10)))  # the first is behind the watermark
        log = spark.read.parquet(wh.path("hourly_closed"))
        wh.append("hourly_closed", spark.createDataFrame(log.collect(), log.schema))  # replayed batches
        got = {(r.window_start.hour, r.window_start.minute): (r.tx_success, r.sum_rub)
               for r in aggregates.current_hourly_spend(wh, shops).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {(9, 0): (2, D("3.00")), (10, 0): (1, D("4.00")), (14, 0): (2, D("40.00"))}
