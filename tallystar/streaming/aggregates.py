"""Streams over the staging table: enrichment, running totals, windowed spend.

Each reads the staging table as a file stream (one row per payment), joins
the static dimensions where needed, and keeps its aggregation state in the
state store, checkpointed with the query.  Running totals are written as a
change log (the changed keys of every micro-batch); the latest row per key
is the current value.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar import schemas
from tallystar.functions.money import exact_mean, percent, to_roubles
from tallystar.operators.dedup import first_per_key
from tallystar.plans.dimensions import client_dimension_rows, merchant_dimension_rows
from tallystar.plans.marts import is_declined, is_success
from tallystar.sources import landed
from tallystar.storage import Warehouse
from tallystar.streaming.messages import staged_from_topic
from tallystar.streaming.sources import file_stream, run_available


def staging_stream(wh: Warehouse, max_files: int | None = None) -> DataFrame:
    return file_stream(wh.spark, wh.path("transactions_raw"), schemas.TRANSACTIONS_RAW,
                       max_files_per_trigger=max_files)


def enrich_stream(staged: DataFrame, dim_client: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Stream-static inner joins to both dimensions, plus the rouble amount."""
    joined = staged.join(dim_client.select("client_id", "city", "segment"), "client_id") \
        .join(dim_merchant.select("merchant_id", "category"), "merchant_id")
    return joined.select("tx_id", "tx_ts", "client_id", "city", "segment", "merchant_id",
                         "category", to_roubles("amount", "currency").alias("amount_rub"), "status")


def _dimensions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (client_dimension_rows(landed.client_export(spark, source_dir)),
            merchant_dimension_rows(landed.merchant_export(spark, source_dir)))


def _append_changes(wh: Warehouse, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        wh.append(table, batch.withColumn("_batch", F.lit(batch_id).cast("long")))
    return write


def latest_changes(wh: Warehouse, table: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current value per key from a change log (the row of the latest batch)."""
    log = wh.read(table, T.StructType([*schema.fields, T.StructField("_batch", T.LongType())]))
    return first_per_key(log, keys, [F.desc("_batch")]).drop("_batch")


def stream_enriched_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed payments with city, segment, category and rouble amount.

    Appended by the exactly-once file sink; progress is checkpointed.
    """
    wh = staged_from_topic(spark, source_dir)
    dim_client, dim_merchant = _dimensions(spark, source_dir)
    out = f"{wh.root}/stream/enriched_payments"
    run_available(enrich_stream(staging_stream(wh), dim_client, dim_merchant)
                  .writeStream.format("parquet").option("path", out).outputMode("append"),
                  f"{wh.root}/_checkpoints/enriched_payments")
    schema = schemas.ddl_schema(
        "tx_id bigint, tx_ts timestamp_ntz, client_id bigint, city string, segment string, "
        "merchant_id bigint, category string, amount_rub decimal(14,2), status string")
    return spark.read.schema(schema).parquet(out)


CLIENT_TOTALS = schemas.ddl_schema(
    "client_id bigint, payments bigint, success_rub decimal(38,2), last_tx_ts timestamp_ntz")


def run_client_totals(wh: Warehouse, max_files: int | None = None) -> None:
    """Keep per-client running totals from the staging stream (restartable).

    The aggregation state lives in the state store under the warehouse's
    checkpoint; each micro-batch appends the clients it changed.
    """
    staged = staging_stream(wh, max_files).where(F.col("client_id").isNotNull())
    rub = to_roubles("amount", "currency")
    totals = staged.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(F.when(is_success(), rub)), F.lit(0)).cast(schemas.MONEY_38).alias("success_rub"),
        F.max("tx_ts").alias("last_tx_ts"))
    run_available(totals.writeStream.outputMode("update")
                  .foreachBatch(_append_changes(wh, "client_totals_log")),
                  f"{wh.root}/_checkpoints/client_totals")


def current_client_totals(wh: Warehouse) -> DataFrame:
    return latest_changes(wh, "client_totals_log", ["client_id"], CLIENT_TOTALS)


def stream_client_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-client totals over the payment stream (final state)."""
    wh = staged_from_topic(spark, source_dir)
    run_client_totals(wh)
    return current_client_totals(wh)


def run_daily_mart(wh: Warehouse, dim_client: DataFrame, dim_merchant: DataFrame,
                   max_files: int | None = None) -> None:
    """Maintain the daily city and category mart from the staging stream (restartable).

    Partial measures per (date, city, category) live in the state store; each
    micro-batch appends the groups it changed, finished with exact averages
    and shares and stamped with the batch's time.
    """
    enriched = enrich_stream(staging_stream(wh, max_files), dim_client, dim_merchant)
    success_rub = F.when(is_success(), F.col("amount_rub"))
    groups = enriched.groupBy(F.to_date("tx_ts").alias("report_date"), "city", "category").agg(
        F.count(F.lit(1)).alias("tx_total"),
        F.count_if(is_success()).alias("tx_success"),
        F.count_if(is_declined()).alias("tx_declined"),
        F.sum(success_rub).alias("_success_sum"),
        F.count(success_rub).alias("_success_n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        finished = batch.select(
            "report_date", "city", "category",
            F.col("tx_total").cast("bigint").alias("tx_total"),
            F.col("tx_success").cast("bigint").alias("tx_success"),
            F.col("tx_declined").cast("bigint").alias("tx_declined"),
            F.coalesce(F.col("_success_sum"), F.lit(0)).cast(schemas.MONEY_16).alias("sum_rub"),
            exact_mean("_success_sum", "_success_n").alias("avg_check_rub"),
            percent("tx_declined", "tx_total").alias("declined_share"),
            F.localtimestamp().alias("updated_at"))
        wh.append("daily_stream_log", finished.withColumn("_batch", F.lit(batch_id).cast("long")))

    run_available(groups.writeStream.outputMode("update").foreachBatch(write),
                  f"{wh.root}/_checkpoints/daily_city_category")


def current_daily_mart(wh: Warehouse) -> DataFrame:
    return latest_changes(wh, "daily_stream_log", ["report_date", "city", "category"],
                          schemas.DAILY_CITY_CATEGORY)


def stream_daily_city_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily city and category mart maintained from the stream."""
    wh = staged_from_topic(spark, source_dir)
    dim_client, dim_merchant = _dimensions(spark, source_dir)
    run_daily_mart(wh, dim_client, dim_merchant)
    return current_daily_mart(wh)


HOURLY = schemas.ddl_schema(
    "window_start timestamp_ntz, category string, tx_success bigint, sum_rub decimal(38,2)")


def _hourly_windows(events: DataFrame) -> DataFrame:
    return events.where(is_success()).groupBy(F.window("event_ts", "1 hour"), "category").agg(
        F.count(F.lit(1)).alias("tx_success"),
        F.sum("amount_rub").cast(schemas.MONEY_38).alias("sum_rub"))


def _hourly_events(staged: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Payments with their category and an instant that reads like ``tx_ts`` in UTC.

    Watermarks need an instant.  It is put together from the wall-clock time, so
    that windows are whole clock hours in every session zone.
    """
    seconds = ((F.unix_date(F.to_date("tx_ts")).cast("long") * 24 + F.hour("tx_ts")) * 60
               + F.minute("tx_ts")) * 60 + F.extract(F.lit("SECOND"), F.col("tx_ts"))
    joined = staged.join(dim_merchant.select("merchant_id", "category"), "merchant_id")
    return joined.select(F.timestamp_micros((seconds * 1_000_000).cast("long")).alias("event_ts"), "category",
                         "status", to_roubles("amount", "currency").alias("amount_rub"))


def _window_rows(windows: DataFrame) -> DataFrame:
    start = schemas.ts_literal(datetime(1970, 1, 1)) + F.make_dt_interval(secs=F.unix_seconds("window.start"))
    return windows.select(start.alias("window_start"), "category", "tx_success", "sum_rub")


def run_hourly_spend(wh: Warehouse, dim_merchant: DataFrame, allowance: str = "2 hours",
                     max_files: int | None = None) -> None:
    """Write closed hourly windows from the staging stream (restartable).

    A window is written once, when the watermark (latest event time seen minus
    ``allowance``) passes its end; payments behind the watermark are dropped.
    """
    events = _hourly_events(staging_stream(wh, max_files), dim_merchant).withWatermark("event_ts", allowance)
    run_available(_window_rows(_hourly_windows(events)).writeStream.outputMode("append")
                  .foreachBatch(_append_changes(wh, "hourly_closed")),
                  f"{wh.root}/_checkpoints/hourly_category_spend")


def current_hourly_spend(wh: Warehouse, dim_merchant: DataFrame) -> DataFrame:
    """Closed windows, each once also where a batch was replayed, and the windows still open.

    Windows after the last closed one are open; they come from one aggregate
    over the staged rows of those hours.  Earlier windows that were never
    written held only payments behind the watermark.
    """
    closed = latest_changes(wh, "hourly_closed", ["window_start", "category"], HOURLY)
    last = closed.agg(F.max("window_start")).first()[0]
    staged = wh.read("transactions_raw")
    if last is not None:
        staged = staged.where(F.col("tx_ts") >= schemas.ts_literal(last + timedelta(hours=1)))
    return closed.unionByName(_window_rows(_hourly_windows(_hourly_events(staged, dim_merchant))))


def stream_hourly_category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event-time hourly successful spend per category after the whole topic."""
    wh = staged_from_topic(spark, source_dir)
    _, dim_merchant = _dimensions(spark, source_dir)
    run_hourly_spend(wh, dim_merchant)
    return current_hourly_spend(wh, dim_merchant)
