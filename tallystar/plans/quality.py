"""Warehouse checks: keys, foreign keys, staging rules and reconciliations.

Each job returns a report DataFrame; :func:`require_ok` turns it into an
exception that names the values.  An hourly run has checks of its own, which can
stop it (:mod:`tallystar.plans.hourly`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.operators.checks import comparison, key_violations, require
from tallystar.plans import settings
from tallystar.plans.facts import as_fact_rows, derive_facts, earliest_staged, flag_orphans
from tallystar.plans.dimensions import client_dimension_rows, merchant_dimension_rows
from tallystar.session import new_run_root
from tallystar.sources import landed
from tallystar.storage import Warehouse

# Accepted codes of a staged payment, compared exactly.
CURRENCIES = ("RUB", "USD", "EUR")
STATUSES = ("success", "declined", "pending")


def staging_rules():
    """Domain rules of a staged payment, in report order: (rule, broken-when)."""
    return (
        ("null_client", F.col("client_id").isNull()),
        ("null_merchant", F.col("merchant_id").isNull()),
        ("null_amount", F.col("amount").isNull()),
        ("bad_currency", ~F.coalesce(F.col("currency").isin(*CURRENCIES), F.lit(False))),
        ("bad_status", ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))),
        ("bad_time", F.col("tx_ts").isNull() | (F.col("tx_ts") > F.col("loaded_at"))),
    )


def staging_rule_breaks(staged: DataFrame) -> DataFrame:
    """One row per staged row and rule it breaks: tx_id, loaded_at, rule."""
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in staging_rules()]))
    return staged.select("tx_id", "loaded_at", F.explode(broken).alias("rule"))


def clean_staged(staged: DataFrame) -> DataFrame:
    """Staged rows that break no rule."""
    any_break = F.lit(False)
    for _, cond in staging_rules():
        any_break = any_break | F.coalesce(cond, F.lit(True))
    return staged.where(~any_break)


def split_staged(wh: Warehouse, staged: DataFrame) -> tuple[int, int]:
    """Write clean rows to one table and rule breaks to another; returns the rows of each."""
    return (wh.append("staging_clean", clean_staged(staged)),
            wh.append("staging_quarantine", staging_rule_breaks(staged)))


def duplicate_ids(staged: DataFrame) -> DataFrame:
    """tx_id values staged more than once (and NULL ids), with their row counts."""
    return key_violations(staged, ["tx_id"]).select("tx_id", "n_rows")


def orphan_report(batch: DataFrame, dim_client: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Batch rows whose non-NULL client or merchant key is not in its dimension."""
    return flag_orphans(batch.select("tx_id", "client_id", "merchant_id"), dim_client, dim_merchant) \
        .where(F.col("missing").isNotNull())


# -- query jobs ----------------------------------------------------------------

def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging ids that are NULL or staged more than once."""
    return duplicate_ids(landed.staged_payments(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphaned keys of the first fact batch, reported before any write."""
    staged = landed.staged_payments(spark, source_dir)
    batch = earliest_staged(staged)
    dim_client = client_dimension_rows(landed.client_export(spark, source_dir))
    dim_merchant = merchant_dimension_rows(landed.merchant_export(spark, source_dir))
    return orphan_report(batch, dim_client, dim_merchant)


def validate_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the landed payments; returns the quarantine, one row per staged row and rule it breaks."""
    wh = Warehouse(spark, new_run_root(spark, "validate"))
    split_staged(wh, landed.staged_payments(spark, source_dir))
    return wh.read("staging_quarantine")


def _column_profile(staged: DataFrame, name: str) -> DataFrame:
    values = staged.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total, nulls = F.sum("n"), F.sum(F.when(F.col("value").isNull(), F.col("n")))
    return values.agg(*(F.coalesce(v, F.lit(0)).cast("bigint").alias(label) for v, label in (
        (total, "row_count"), (nulls, "nulls"), (F.count("value"), "distinct_values")))) \
        .select(F.lit(name).alias("column_name"), "*")


def staging_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, NULL count and distinct non-NULL values of every staging column.

    Each column is counted by itself, so that a task holds the values of one column only.
    """
    staged = landed.staged_payments(spark, source_dir)
    return reduce(DataFrame.unionByName, (_column_profile(staged, name) for name in staged.columns))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load date: staged rows, rows staged over a day late, longest delay."""
    from tallystar.functions.calendar import micros_between, seconds_between

    staged = landed.staged_payments(spark, source_dir)
    late = micros_between("loaded_at", "tx_ts") > F.lit(24 * 3600 * 1_000_000)
    return staged.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.max(seconds_between("loaded_at", "tx_ts")).alias("max_delay_seconds"),
    )


def _totals(parts: dict[str, DataFrame]) -> dict:
    """Several one-value aggregates computed in one job (a union of tiny rows).

    The parts share the fact derivation, so Spark reuses its shuffle output
    instead of recomputing it per value.
    """
    frames = [df.select(F.lit(name).alias("name"), F.col("v").cast("string").alias("v"))
              for name, df in parts.items()]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return {r["name"]: r["v"] for r in union.collect()}


def reconcile_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact row count against the serving table's row count after the export."""
    from tallystar.plans.serving import wide_rows

    build = derive_facts(spark, source_dir)
    wide = wide_rows(build.enriched, None, None, settings.RUN_TS)
    got = _totals({"fact_rows": build.facts.agg(F.count(F.lit(1)).alias("v")),
                   "wide_rows": wide.agg(F.count(F.lit(1)).alias("v"))})
    return comparison(spark, {k: int(got[k]) for k in ("fact_rows", "wide_rows")},
                      "fact_rows bigint, wide_rows bigint")


def reconcile_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful totals of facts, the windowed daily mart and the client mart."""
    from decimal import Decimal

    from tallystar.plans.marts import client_rows, daily_rows, window_start

    build = derive_facts(spark, source_dir)
    money = schemas.MONEY_38

    def total(df, column):
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast(money).alias("v"))

    success = build.facts.where(F.col("status") == "success")
    daily = daily_rows(build.enriched, None, None, settings.RUN_TS, window_start(settings.AS_OF, settings.WINDOW_DAYS))
    clients = client_rows(build.facts, build.dim_client, settings.RUN_TS)
    got = _totals({"fact_total": total(success, "amount_rub"),
                   "daily_total": total(daily, "sum_rub"),
                   "client_total": total(clients, "total_rub")})
    return comparison(spark, {k: Decimal(got[k]) for k in ("fact_total", "daily_total", "client_total")},
                      "fact_total decimal(38,2), daily_total decimal(38,2), client_total decimal(38,2)")


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct staged ids against fact rows after the two watermark loads."""
    from tallystar.plans.facts import _two_watermark_runs

    wh, staged, _, _ = _two_watermark_runs(spark, source_dir, "reconcile-counts")
    staged_ids = staged.agg(F.count_distinct("tx_id")).first()[0]
    fact_rows = wh.read("fact_transactions").count()
    return comparison(spark, {"staged_ids": staged_ids, "fact_rows": fact_rows},
                      "staged_ids bigint, fact_rows bigint")


def require_ok(report: DataFrame, what: str) -> None:
    """Raise when a check's report is not ok, naming the values.

    In a report of violations only, without a column ``ok``, every row is one.
    """
    require(report if "ok" in report.columns else report.withColumn("ok", F.lit(False)), what)


__all__ = [
    "as_fact_rows", "check_foreign_keys", "check_primary_key", "clean_staged",
    "late_arrival_report", "reconcile_counts", "reconcile_export", "reconcile_sums",
    "require_ok", "staging_profile", "staging_rule_breaks", "validate_staging",
]
