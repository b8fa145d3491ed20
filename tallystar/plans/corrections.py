"""Carrying later versions of payments from the fact table into the marts and the serving table.

A merge replaces dates of the fact table, and each replacement is a numbered generation of
that table.  The marts remember up to which one they are corrected, so a
correction looks at the dates changed since then only, and one that was
stopped is made up for by the next.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.operators.checks import key_check
from tallystar.plans import settings
from tallystar.plans.facts import _warehouse_with_dimensions, load_facts, merge_into_facts
from tallystar.plans.marts import (DAILY_KEY, daily_rows, latest_daily_rows, refresh_client_stats,
                                   refresh_daily_window)
from tallystar.plans.serving import export_increment, refresh_months
from tallystar.sources import landed
from tallystar.storage import Warehouse

MEASURES = ("tx_total", "tx_success", "tx_declined", "sum_rub")


def _dated(column: str, dates: Collection[str]) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("null")).isin(*sorted(dates))


def _both(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of two daily marts side by side, as `b` and `a`; NULL equals NULL."""
    b, a = (rows.select(F.struct(*DAILY_KEY).alias(f"{side}_key"), F.struct(*rows.columns).alias(side))
            for rows, side in ((before, "b"), (after, "a")))
    return b.join(a, F.col("b_key").eqNullSafe(F.col("a_key")), "full")


def _changed() -> Column:
    """A group's counts or rouble sum differ; a missing group counts as 0."""
    values = [[F.coalesce(F.col(f"{side}.{name}").cast(schemas.MONEY_38), F.lit(0)) for name in MEASURES] for side in "ba"]
    return ~F.struct(*values[0]).eqNullSafe(F.struct(*values[1]))


def daily_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of the daily mart whose counts or rouble sum differ, with both values."""
    key = F.coalesce("b_key", "a_key")
    values = [F.coalesce(F.col(f"{side}.{name}"), F.lit(0)).cast(schemas.MONEY_38 if name == "sum_rub" else "bigint")
              .alias(f"{name}_{label}") for name in MEASURES for side, label in (("b", "before"), ("a", "after"))]
    return _both(before, after).where(_changed()).select(*(key[name].alias(name) for name in DAILY_KEY), *values)


def correct_daily(wh: Warehouse, dates: Collection[str], run_ts: datetime) -> None:
    """A new version of the daily mart with these dates recomputed; groups that come out the same keep their row."""
    facts = wh.read("fact_transactions").where(_dated("tx_date", dates))
    mart = latest_daily_rows(wh)
    fresh = daily_rows(facts, wh.read("dim_client"), wh.read("dim_merchant"), run_ts)
    both = _both(mart.where(_dated("report_date", dates)), fresh)
    row = F.when(_changed() | F.col("b").isNull(), F.col("a")).otherwise(F.col("b"))
    corrected = both.select(row.alias("row")).where(F.col("row").isNotNull()).select("row.*")
    wh.publish("daily_city_category", mart.where(~_dated("report_date", dates)).unionByName(corrected),
               checks=[key_check(DAILY_KEY)], strict=False)


def correct_marts(wh: Warehouse, run_ts: datetime) -> DataFrame | None:
    """Bring both marts and the serving table up to date with replaced facts.

    Returns the daily groups that changed, or None if no facts were replaced
    since the last correction.  Dates and months without such facts stay as they are.
    """
    log, now = f"{wh.root}/_corrections", wh.generation("fact_transactions")
    done = max((int(name) for name in wh.fs.list_names(log) if name.isdigit()), default=0)
    dates = wh.partitions_since("fact_transactions", done)
    if not dates:
        return None
    before = latest_daily_rows(wh)
    correct_daily(wh, dates, run_ts)
    facts, dims = wh.read("fact_transactions"), (wh.read("dim_client"), wh.read("dim_merchant"))
    refresh_client_stats(wh, facts, dims[0], run_ts, strict=False)
    refresh_months(wh, facts, *dims, dates, run_ts)
    wh.fs.write_text(f"{log}/{now:06d}", "\n".join(sorted(dates)))
    return daily_changes(before, latest_daily_rows(wh))


def correct_marts_after_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all payments, then bring their later versions into every layer; the daily groups that change."""
    wh = _warehouse_with_dimensions(spark, source_dir, "corrections")
    staged = landed.staged_payments(spark, source_dir)
    dims = wh.read("dim_client"), wh.read("dim_merchant")
    load_facts(wh, staged, *dims, settings.RUN_TS)
    facts = wh.read("fact_transactions")
    refresh_daily_window(wh, facts, *dims, settings.AS_OF, settings.RUN_TS, days=None, strict=False)
    refresh_client_stats(wh, facts, dims[0], settings.RUN_TS, strict=False)
    export_increment(wh, facts, *dims, settings.RUN_TS)
    merge_into_facts(wh, staged, *dims, settings.RERUN_TS)
    changes = correct_marts(wh, settings.RERUN_TS)
    return daily_changes(latest_daily_rows(wh), latest_daily_rows(wh)) if changes is None else changes
