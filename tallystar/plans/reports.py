"""Analytical reports over the facts, dimensions and the daily mart.

Every report is one declarative plan: aggregate first (map-side partial
aggregation absorbs hot clients and merchants), then join or window over the
reduced rows only.  A report takes a stored warehouse, or a folder of landed
inputs, from which its tables are derived first.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar import schemas
from tallystar.functions.calendar import iso_weekday, micros_between, month_key
from tallystar.functions.money import percent
from tallystar.operators.ids import global_positions
from tallystar.plans import settings
from tallystar.plans.facts import tables_of
from tallystar.plans.marts import daily_full_rows, is_declined, is_success
from tallystar.storage import Warehouse


def _success_rub(zero_if_none: bool = True):
    s = F.sum(F.when(is_success(), F.col("amount_rub")))
    if zero_if_none:
        s = F.coalesce(s, F.lit(0))
    return s.cast(schemas.MONEY_38)


def currency_mix_daily(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Per day and currency as sent: payments and successful spend, original and roubles."""
    facts = tables_of(spark, source).facts
    return facts.groupBy("tx_date", "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum(F.when(is_success(), F.col("amount"))), F.lit(0))
        .cast(schemas.MONEY_38).alias("success_amount"),
        _success_rub().alias("success_rub"))


def merchant_decline_rates(spark: SparkSession, source: str | Warehouse, min_payments: int = 100) -> DataFrame:
    """Declined share of merchants with at least ``min_payments`` facts."""
    facts = tables_of(spark, source).facts
    per = facts.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("tx_total"), F.count_if(is_declined()).alias("tx_declined"))
    return per.where(F.col("tx_total") >= min_payments).select(
        "merchant_id", "tx_total", "tx_declined",
        percent("tx_declined", "tx_total").alias("declined_share"))


def hourly_volume_profile(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Payments and successful spend by weekday (1 = Monday) and hour of day."""
    facts = tables_of(spark, source).facts.where(F.col("tx_ts").isNotNull())
    return facts.groupBy(iso_weekday("tx_ts").alias("weekday"),
                         F.hour("tx_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("payments"), _success_rub().alias("success_rub"))


def dormant_clients(spark: SparkSession, source: str | Warehouse, as_of: date = settings.AS_OF,
                    idle_days: int = 30) -> DataFrame:
    """Dimension clients with payments, none in the ``idle_days`` up to ``as_of``."""
    build = tables_of(spark, source)
    cutoff = as_of - timedelta(days=idle_days - 1)
    last = build.facts.where(F.col("client_id").isNotNull() & F.col("tx_ts").isNotNull()) \
        .groupBy("client_id").agg(F.max("tx_ts").alias("last_tx_ts"))
    return last.join(build.dim_client.select("client_id"), "client_id", "left_semi") \
        .where(F.col("last_tx_ts") < schemas.ts_literal(datetime.combine(cutoff, time())))\
        .select("client_id", "last_tx_ts",
                F.datediff(schemas.date_literal(as_of), F.to_date("last_tx_ts"))
                .cast("int").alias("days_idle"))


def client_monthly_spend(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Per client and calendar month: payments and successful rouble spend."""
    facts = tables_of(spark, source).facts.where(F.col("client_id").isNotNull())
    return facts.groupBy("client_id", month_key("tx_date").alias("tx_month")).agg(
        F.count(F.lit(1)).alias("payments"), _success_rub().alias("success_rub"))


def running_client_spend(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Each client's successful spend per day and cumulative to that day.

    Aggregated to one row per client and day before the running-sum window,
    so a client's window holds at most one row per calendar day.
    """
    facts = tables_of(spark, source).facts.where(
        is_success() & F.col("client_id").isNotNull() & F.col("tx_date").isNotNull())
    daily = facts.groupBy("client_id", "tx_date").agg(
        F.coalesce(F.sum("amount_rub"), F.lit(0)).cast(schemas.MONEY_38).alias("day_rub"))
    w = Window.partitionBy("client_id").orderBy("tx_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_rub", F.sum("day_rub").over(w).cast(schemas.MONEY_38))


def cohort_activity(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Registration-month cohorts: size, and per payment month active clients and spend."""
    build = tables_of(spark, source)
    clients = build.dim_client.select("client_id", month_key("registered_at").alias("cohort_month"))
    sizes = clients.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # Reduce facts to (client, month) before the join: one row per active client-month.
    per_client_month = build.facts.where(is_success() & F.col("client_id").isNotNull()) \
        .groupBy("client_id", month_key("tx_date").alias("tx_month")) \
        .agg(F.sum("amount_rub").alias("_rub"))
    active = per_client_month.join(clients, "client_id") \
        .groupBy("cohort_month", "tx_month").agg(
            F.count(F.lit(1)).alias("active_clients"),
            F.sum("_rub").cast(schemas.MONEY_38).alias("success_rub"))
    sized = active.join(sizes.withColumnRenamed("cohort_month", "_cm"),
                        F.col("cohort_month").eqNullSafe(F.col("_cm")))
    return sized.select("cohort_month", "tx_month", F.col("cohort_size").cast("bigint"),
                        F.col("active_clients").cast("bigint"), "success_rub")


def spend_anomaly_days(spark: SparkSession, source: str | Warehouse,
                       first_day: date = date(2026, 8, 29), last_day: date = settings.AS_OF,
                       lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """City and category days whose spend is ``threshold`` deviations off the prior weeks.

    Missing days count as 0: every (city, category) pair gets a dense calendar
    (one exploded sequence per pair), then a ``lookback``-row window gives the
    baseline.  The window sums whole kopecks and their squares exactly, so the
    mean and sample deviation are each one correctly rounded division (and
    square root) of exact integers: the same doubles on any engine and any
    partitioning, and an exact test of a zero deviation.
    """
    daily = daily_full_rows(spark, source).select("report_date", "city", "category", "sum_rub")
    pairs = daily.select("city", "category").distinct()
    start = first_day - timedelta(days=lookback)
    calendar = pairs.select(
        "city", "category",
        F.explode(F.sequence(schemas.date_literal(start), schemas.date_literal(last_day)))
        .alias("report_date"))
    whole = T.DecimalType(38, 0)
    sums = daily.select(F.col("report_date").alias("_d"), F.col("city").alias("_c"),
                        F.col("category").alias("_g"), (F.col("sum_rub") * 100).cast(whole).alias("_k"))
    dense = calendar.join(sums, (F.col("report_date") == F.col("_d"))
                          & F.col("city").eqNullSafe(F.col("_c"))
                          & F.col("category").eqNullSafe(F.col("_g")), "left") \
        .select("city", "category", "report_date",
                F.coalesce("_k", F.lit(0).cast(whole)).alias("k"))
    w = Window.partitionBy("city", "category").orderBy("report_date").rowsBetween(-lookback, -1)
    moments = dense.select(
        "city", "category", "report_date", "k",
        F.sum("k").over(w).alias("s1"),
        F.sum((F.col("k") * F.col("k")).cast(whole)).over(w).alias("s2"),
        F.count(F.lit(1)).over(w).alias("_n"))
    spread = (F.lit(lookback).cast(whole) * F.col("s2") - F.col("s1") * F.col("s1")).cast(whole)
    mean = F.col("s1").cast("double") / F.lit(lookback * 100.0)
    std = F.sqrt(spread.cast("double") / F.lit(lookback * (lookback - 1) * 10_000.0))
    x = F.col("k").cast("double") / F.lit(100.0)
    scored = moments.where((F.col("report_date") >= schemas.date_literal(first_day))
                           & (F.col("_n") == lookback) & (spread > 0)) \
        .select("city", "category", "report_date", x.alias("sum_rub"),
                mean.alias("baseline_mean"), std.alias("baseline_std"))
    z = (F.col("sum_rub") - F.col("baseline_mean")) / F.col("baseline_std")
    return scored.withColumn("z", z).where(F.abs(F.col("z")) >= threshold)


def suspected_double_charges(spark: SparkSession, source: str | Warehouse, within_seconds: int = 60) -> DataFrame:
    """Pairs of equal successful payments (client, merchant, amount, currency) close in time.

    A band join: each payment is keyed by its minute bucket, the other side
    by its own and both neighbouring buckets, so only pairs that can be
    within the limit meet, and each pair meets exactly once.
    """
    width = within_seconds * 1_000_000
    keys = ["client_id", "merchant_id", "amount", "currency"]
    facts = tables_of(spark, source).facts.where(is_success())
    for k in keys + ["tx_ts"]:
        facts = facts.where(F.col(k).isNotNull())
    base = facts.select("tx_id", *keys, "tx_ts",
                        F.floor(F.unix_micros(F.col("tx_ts").cast(T.TimestampType())) / width)
                        .cast("long").alias("_bucket"))
    left = base.select(*[F.col(c).alias(f"a_{c}") for c in base.columns])
    right = base.select("*", F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"),
                                                F.col("_bucket") + 1)).alias("_probe"))
    cond = [F.col(f"a_{k}") == F.col(k) for k in keys] + [F.col("a__bucket") == F.col("_probe"),
                                                          F.col("a_tx_id") < F.col("tx_id")]
    pairs = left.join(right, cond)
    gap = F.abs(micros_between(F.col("tx_ts"), F.col("a_tx_ts")))
    return pairs.where(gap <= F.lit(width)).select(
        F.col("a_tx_id").alias("first_tx_id"), F.col("tx_id").alias("second_tx_id"),
        "client_id", "merchant_id", "amount",
        F.floor(gap / 1_000_000).cast("long").alias("gap_seconds"))


# -- approximate aggregates ------------------------------------------------------

def approx_distinct_clients_daily(spark: SparkSession, source: str | Warehouse,
                                  relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying clients per day (1% standard error)."""
    facts = tables_of(spark, source).facts
    return facts.groupBy("tx_date").agg(
        F.approx_count_distinct("client_id", rsd=relative_sd).cast("bigint").alias("approx_clients"))


def approx_amount_quantiles(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Median, 90th and 99th percentile of successful rouble amounts per category.

    Amounts are numbered in one distributed sort by category and amount; a
    category's answers are the amounts at the nearest ranks, so a large
    category is spread over tasks and every answer is an observed value.
    """
    build = tables_of(spark, source)
    rows = build.facts.where(is_success() & F.col("amount_rub").isNotNull()) \
        .select("tx_id", "merchant_id", "amount_rub") \
        .join(build.dim_merchant.select("merchant_id", "category"), "merchant_id") \
        .select("category", "amount_rub", "tx_id")
    placed = global_positions(rows, [F.asc_nulls_first("category"), "amount_rub", "tx_id"])
    groups = placed.groupBy(F.col("category").alias("_cat")) \
        .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("n"))
    ranked = placed.join(groups, F.col("category").eqNullSafe(F.col("_cat"))) \
        .withColumn("_rank", F.col("_pos") - F.col("_first") + 1)

    def nearest(level: float, name: str):
        target = F.greatest(F.lit(1), F.least(F.col("n"), F.floor(F.col("n") * level + 0.5)))
        return F.max(F.when(F.col("_rank") == target, F.col("amount_rub"))).cast(schemas.MONEY_14).alias(name)

    return ranked.groupBy("category").agg(F.first("n").cast("bigint").alias("n"), nearest(0.5, "p50"),
                                          nearest(0.9, "p90"), nearest(0.99, "p99"))



def approx_heavy_merchants(spark: SparkSession, source: str | Warehouse, share: float = 0.01) -> DataFrame:
    """Merchants receiving at least ``share`` of all successful payments.

    Counts come from a distributed hash aggregate (exact, so well within any
    error bound); the total is one scalar aggregate.
    """
    facts = tables_of(spark, source).facts.where(
        is_success() & F.col("merchant_id").isNotNull()).select("merchant_id")
    counts = facts.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("est_payments"))
    total = counts.agg(F.coalesce(F.sum("est_payments"), F.lit(0))).first()[0]
    return counts.where(F.col("est_payments") >= F.lit(share * float(total))) \
        .select("merchant_id", F.col("est_payments").cast("bigint"))


def stale_pending_payments(spark: SparkSession, source_dir: str,
                           as_of: datetime = settings.RUN_TS, older_than_hours: int = 24) -> DataFrame:
    """Payments still 'pending' in their latest staged version long after they happened.

    One row per tx_id whose latest-loaded staged row has status exactly
    'pending' and whose tx_ts is more than ``older_than_hours`` before
    ``as_of``; ``hours_pending`` is the whole hours from tx_ts to as_of.
    Such payments never got a final status and need chasing.
    """
    from tallystar.functions.calendar import seconds_between
    from tallystar.plans.facts import latest_staged
    from tallystar.sources import landed

    latest = latest_staged(landed.staged_payments(spark, source_dir))
    cutoff = schemas.ts_literal(as_of - timedelta(hours=older_than_hours))
    pending = latest.where((F.col("status") == F.lit("pending")) & (F.col("tx_ts") < cutoff))
    hours = F.floor(seconds_between(schemas.ts_literal(as_of), F.col("tx_ts")) / 3600).cast("long")
    return pending.select("tx_id", "client_id", "merchant_id", "amount", "currency", "tx_ts",
                          F.col("loaded_at").alias("last_loaded_at"), hours.alias("hours_pending"))

def declined_payment_recovery(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Per merchant category: declined payments, those that the client made good within a day, and the spend lost.

    A declined payment is recovered by a later success of the same client at
    the same merchant, at most 24 hours after it.  Such a success is the last one of the same
    day or the first one of the next, so successes are reduced to those two before the join.  A payment
    without a client or a time is never recovered.
    """
    tables = tables_of(spark, source)
    columns = ("client_id", "merchant_id", "tx_date")
    days = tables.facts.where(is_success()).groupBy(*columns).agg(F.min("tx_ts").alias("first"), F.max("tx_ts").alias("last"))
    both = days.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1))))
    later = both.groupBy("client_id", "merchant_id", F.date_sub("tx_date", F.col("ahead")).alias("tx_date")).agg(
        F.max(F.when(F.col("ahead") == 0, F.col("last"))).alias("same_day"),
        F.min(F.when(F.col("ahead") == 1, F.col("first"))).alias("next_day"))
    recovered = F.coalesce(F.col("same_day") > F.col("tx_ts"), F.lit(False)) | F.coalesce(
        F.col("next_day") <= F.col("tx_ts") + F.make_dt_interval(hours=F.lit(24)), F.lit(False))
    declined = tables.facts.where(is_declined()).join(tables.dim_merchant.select("merchant_id", "category"), "merchant_id")
    return declined.join(later, [*columns], "left").withColumn("recovered", recovered).groupBy("category").agg(
        F.count(F.lit(1)).alias("declined_tx"), F.count_if("recovered").alias("recovered_tx"),
        F.coalesce(F.sum(F.when(~F.col("recovered"), F.col("amount_rub"))), F.lit(0)).cast(schemas.MONEY_38).alias("lost_rub"))
