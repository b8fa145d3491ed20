"""Where payments stop, how late rows move the daily mart, and how long pending payments wait."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.functions.money import percent
from tallystar.operators.ids import global_positions
from tallystar.plans import settings
from tallystar.plans.facts import as_fact_rows, derive_facts, flag_orphans
from tallystar.plans.marts import is_success, window_start
from tallystar.plans.dimensions import client_dimension_rows, merchant_dimension_rows
from tallystar.session import new_run_root
from tallystar.sources import landed
from tallystar.storage import Warehouse


def _success_rub():
    return F.coalesce(F.sum(F.when(is_success(), F.col("amount_rub"))), F.lit(0)).cast(schemas.MONEY_38)


def account_for_payments(spark: SparkSession, source: str | Warehouse, as_of: date = settings.AS_OF,
                         days: int = settings.WINDOW_DAYS) -> DataFrame:
    """How far each staged payment gets, by its earliest row: one row per outcome.

    An ``orphan`` waits in the quarantine.  Without a client or merchant
    (``null_client``, ``null_merchant``) a payment is a fact but not served.  The
    others are served; those ``outside_window`` are too old for the daily mart's
    window, ``complete`` ones are in it.
    """
    if isinstance(source, Warehouse):
        staged, *dims = (source.read(name) for name in ("transactions_raw", "dim_client", "dim_merchant"))
    else:
        staged = landed.staged_payments(spark, source)
        dims = (client_dimension_rows(landed.client_export(spark, source)),
                merchant_dimension_rows(landed.merchant_export(spark, source)))
    # The smallest struct is the earliest row, chosen before the shuffle as far as possible.
    rest = [name for name in staged.columns if name not in ("tx_id", "loaded_at")]
    first = staged.groupBy("tx_id").agg(F.min(F.struct("loaded_at", *rest)).alias("row"), F.count(F.lit(1)).alias("n")) \
        .select("tx_id", "row.*", "n")
    traced = flag_orphans(as_fact_rows(first, settings.RUN_TS, keep=("n",)), *dims)
    outcome = (F.when(F.col("missing").isNotNull(), "orphan").when(F.col("client_id").isNull(), "null_client")
               .when(F.col("merchant_id").isNull(), "null_merchant")
               .when(F.col("tx_date") >= schemas.date_literal(window_start(as_of, days)), "complete")
               .otherwise("outside_window"))
    return traced.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("n").alias("staged_rows"), _success_rub().alias("success_rub"))


def late_row_mart_drift(spark: SparkSession, source_dir: str, days: int = settings.WINDOW_DAYS) -> DataFrame:
    """What rows staged after their payment's day add to that day, and whether the mart's window still reaches it.

    One row per report date and load date: the refresh of the load date brings
    these payments into the mart, or misses them where ``in_window`` is false.
    """
    facts = derive_facts(spark, source_dir, keep_staged_at=True).enriched \
        .withColumn("refresh_date", F.to_date("staged_at")).where(F.col("refresh_date") > F.col("tx_date"))
    return facts.groupBy(F.col("tx_date").alias("report_date"), "refresh_date").agg(
        F.count_distinct(F.struct("city", "category")).alias("late_groups"), F.count(F.lit(1)).alias("late_tx"),
        _success_rub().alias("late_sum_rub")) \
        .select("report_date", "refresh_date", (F.col("report_date") >= F.date_sub("refresh_date", days)).alias("in_window"),
                "late_groups", "late_tx", "late_sum_rub")


def pending_waits(staged: DataFrame) -> DataFrame:
    """Each pending payment's ``started`` and ``ended``: when it was first staged as pending, and then with a final status.

    ``ended`` is NULL while none came later.  Statuses are compared exactly.
    """
    started = staged.where("status = 'pending'").groupBy("tx_id").agg(F.min("loaded_at").alias("started"))
    final = staged.where("status in ('success', 'declined')").select("tx_id", "loaded_at")
    ended = final.join(started, "tx_id").where(F.col("loaded_at") > F.col("started")) \
        .groupBy("tx_id").agg(F.min("loaded_at").alias("ended"))
    return started.join(ended, "tx_id", "left")


def pending_resolution_times(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Per day: pending payments, the share never resolved, and how long the others waited.

    Medians are exact: waits are put in one distributed order, and each day takes the middle of its stretch.
    """
    staged = source.read("transactions_raw") if isinstance(source, Warehouse) else landed.staged_payments(spark, source)
    path = new_run_root(spark, "pending-waits")
    pending_waits(staged).select("tx_id", F.to_date("started").alias("pending_date"), F.expr(
        "timestampdiff(MICROSECOND, started, ended)").alias("micros")).write.parquet(path)
    waits = spark.read.parquet(path)
    million = F.lit(1e6)
    by_day = waits.groupBy("pending_date").agg(
        F.count(F.lit(1)).alias("pending_tx"), F.count("micros").alias("resolved_tx"),
        (F.sum(F.col("micros").cast("decimal(38,0)")).cast("double") / F.nullif(F.count("micros"), F.lit(0)) / million)
        .alias("avg_seconds"), (F.max("micros") / million).alias("max_seconds"))
    placed = global_positions(waits.where("micros is not null"), ["pending_date", "micros", "tx_id"])
    stretch = placed.groupBy("pending_date").agg((F.min("_pos") + F.max("_pos")).alias("_twice"))
    middle = placed.join(stretch, "pending_date").where(F.abs(2 * F.col("_pos") - F.col("_twice")) <= 1) \
        .groupBy("pending_date").agg((F.avg("micros") / million).alias("median_seconds"))
    never = by_day.withColumn("never", F.col("pending_tx") - F.col("resolved_tx"))
    return never.join(middle, "pending_date", "left").select(
        "pending_date", "pending_tx", "resolved_tx", percent("never", "pending_tx").alias("never_resolved_share"),
        "median_seconds", "avg_seconds", "max_seconds")
