"""A warehouse over several runs: new files, streamed rows, held-back marts, backfills, full failure reports."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallystar import schemas
from tallystar.plans import (facts, hourly, marts, quality, reports, settings,
                             )
from tallystar.session import new_run_root
from tallystar.sources import landed
from tallystar.storage import CheckFailed, Warehouse

from tests.fixtures import CITY_A, PAYMENTS, write_inputs


def _land(spark, folder, payments):
    """Add a part file to the landed payments."""
    spark.createDataFrame(payments, schemas.TRANSACTIONS_RAW).coalesce(1) \
        .write.mode("append").parquet(f"{folder}/transactions_raw.parquet")


def test_all_orphans_are_reported(spark):
    orphans = [(100 + k, 900 + k, 1, D("5.00"), "RUB", "success", datetime(2026, 10, 10, 13),
                datetime(2026, 10, 10, 14)) for k in range(25)]
    folder = write_inputs(spark, payments=PAYMENTS + orphans)
    wh = facts._warehouse_with_dimensions(spark, folder, "test-orphans")
    staged = spark.read.parquet(f"{folder}/transactions_raw.parquet")
    with pytest.raises(CheckFailed, match="25 payments") as failure:
        facts.load_facts(wh, staged, wh.read("dim_client"), wh.read("dim_merchant"), settings.RUN_TS,
                         quarantine_orphans=False)
    report = spark.read.parquet(str(failure.value).rsplit(" ", 1)[1])
    assert {r.tx_id for r in report.collect()} == set(range(100, 125))
    assert wh.read("fact_transactions").count() == 0


def _days(frame):
    return sorted({r.report_date.isoformat() for r in frame.collect()})


def test_refreshes_build_on_versions_that_were_held_back(spark):
    folder = write_inputs(spark)
    build = facts.derive_facts(spark, folder)
    wh = Warehouse(spark, new_run_root(spark, "test-held-back"))
    no_city = build.dim_client.selectExpr("client_id", "CAST(NULL AS STRING) city")
    held = marts.refresh_daily_window(wh, build.facts, no_city, build.dim_merchant, date(2026, 10, 5),
                                      settings.RUN_TS, strict=False)
    assert not held.published and held.failures > 0
    later = marts.refresh_daily_window(wh, build.facts, build.dim_client, build.dim_merchant, date(2026, 10, 17),
                                       settings.RERUN_TS, strict=False)
    assert not later.published and _days(wh.read_published("daily_city_category")) == []
    old, new = (sorted(map(str, rows.where("report_date < '2026-10-10'").collect()))
                for rows in (wh.read_path(held.path, schemas.DAILY_CITY_CATEGORY), marts.latest_daily_rows(wh)))
    assert old == new and len(old) == 3
    fresh = marts.latest_daily_rows(wh).where("report_date >= '2026-10-10'").collect()
    assert fresh and all(r.city and r.updated_at == settings.RERUN_TS for r in fresh)
    marts.refresh_daily_window(wh, build.facts, build.dim_client, build.dim_merchant, date(2026, 10, 17), settings.RERUN_TS,
                               days=None)
    assert _days(wh.read_published("daily_city_category")) == \
        ["2026-09-30", "2026-10-02", "2026-10-03", "2026-10-10", "2026-10-11"]


def test_backfill_into_a_mart_with_versions(spark):
    folder = write_inputs(spark)
    build = facts.derive_facts(spark, folder, keep_staged_at=True)
    wh = Warehouse(spark, new_run_root(spark, "test-backfill"))
    for _ in range(2):
        marts.refresh_daily_window(wh, build.facts.drop("staged_at"), build.dim_client, build.dim_merchant,
                                   date(2026, 10, 1), settings.RUN_TS)
    period = (date(2026, 10, 2), date(2026, 10, 3))
    assert marts.backfill_daily(wh, build.facts, build.dim_client, build.dim_merchant, *period) == 4
    assert marts.backfill_daily(wh, build.facts, build.dim_client, build.dim_merchant, *period) == 4
    rows = {(r.report_date.isoformat(), r.city): (r.tx_total, r.sum_rub)
            for r in wh.read_published("daily_city_category").collect()}
    # By hand: run 3 October sees what was staged that day; its four payments are in roubles at 90 and 100.
    assert rows == {("2026-09-30", CITY_A): (1, D("100.00")), ("2026-10-02", CITY_A): (1, D("900.90")),
                    ("2026-10-03", CITY_A): (3, D("20.01"))}


def test_a_window_refresh_reads_only_its_dates(spark):
    folder = write_inputs(spark)
    wh = Warehouse(spark, new_run_root(spark, "test-dates"))
    hourly.run_hourly(wh, folder)
    rows = marts.daily_rows(wh.read("fact_transactions"), wh.read("dim_client"), wh.read("dim_merchant"),
                            settings.RUN_TS, date(2026, 10, 3))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tx_date" in plan


# made up for the test: an unknown client, a merchant left out, and a payment staged twice
AT = datetime(2026, 10, 10, 13)
UNKNOWN = (21, 99, 1, D("5.00"), "RUB", "success", AT, AT)
NO_MERCHANT = (22, 1, None, D("5.00"), "RUB", "success", AT, AT)


@pytest.mark.parametrize("name, extra, reached", [
    ("foreign_keys", UNKNOWN, (0, 0)), ("fact_counts", UNKNOWN, (10, 0)), ("mart_sums", NO_MERCHANT, (11, 0)),
    ("export_counts", NO_MERCHANT, (11, 10))])
def test_a_failed_check_stops_the_run(spark, name, extra, reached):
    wh = Warehouse(spark, new_run_root(spark, "test-stop"))
    with pytest.raises(CheckFailed, match=name):
        hourly.run_hourly(wh, write_inputs(spark, payments=PAYMENTS + [extra]), stop_on=[name])
    assert (wh.read("fact_transactions").count(), wh.read("transactions_wide").count()) == reached


def test_failed_reports_raise(spark):
    folder = write_inputs(spark, payments=PAYMENTS + [PAYMENTS[0], UNKNOWN, NO_MERCHANT])
    for report, named in ((quality.check_primary_key, "'n_rows': 2"), (quality.reconcile_counts, "'staged_ids': 12"),
                          (quality.reconcile_sums, "fact_total"), (quality.reconcile_export, "'wide_rows': 10")):
        with pytest.raises(CheckFailed, match=named):
            quality.require_ok(report(spark, folder), report.__name__)
    quality.require_ok(quality.reconcile_export(spark, write_inputs(spark)), "export")


def test_staged_rows_are_split(spark):
    wh = Warehouse(spark, new_run_root(spark, "test-split"))
    staged = spark.createDataFrame(PAYMENTS + [NO_MERCHANT], schemas.TRANSACTIONS_RAW)
    assert quality.split_staged(wh, staged) == (5, 6)
    assert {r.tx_id for r in wh.read("staging_clean").collect()} == {3, 5, 6, 8, 9}
    assert {(r.tx_id, r.rule) for r in wh.read("staging_quarantine").collect()} == \
        {(1, "bad_time"), (2, "bad_time"), (4, "bad_time"), (7, "bad_currency"), (10, "bad_currency"),
         (22, "null_merchant")}
