"""Replays, late rows, orphans and failed refreshes on the small warehouse."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from tallystar import schemas
from tallystar.operators.checks import key_check
from tallystar.plans import facts, marts, settings
from tallystar.session import new_run_root
from tallystar.storage import CheckFailed, Warehouse

from tests.fixtures import CLIENTS, PAYMENTS, write_inputs


def _warehouse(spark, folder):
    return facts._warehouse_with_dimensions(spark, folder, "test-scenario")


def test_batches_equal_one_load_and_replay_adds_nothing(spark):
    folder = write_inputs(spark)
    wh = _warehouse(spark, folder)
    staged = spark.read.parquet(f"{folder}/transactions_raw.parquet")
    dims = wh.read("dim_client"), wh.read("dim_merchant")
    first = facts.load_facts(wh, staged.where("tx_id <= 5"), *dims, settings.RUN_TS)
    second = facts.load_facts(wh, staged, *dims, settings.RUN_TS)
    third = facts.load_facts(wh, staged, *dims, settings.RUN_TS)
    assert (first.appended, second.appended, third.appended) == (5, 5, 0)
    assert second.watermark == 5


def test_late_low_id_is_skipped_then_caught_up(spark):
    late = [p for p in PAYMENTS if p[0] != 4]
    folder = write_inputs(spark, payments=late)
    wh = _warehouse(spark, folder)
    dims = wh.read("dim_client"), wh.read("dim_merchant")
    facts.load_facts(wh, spark.read.parquet(f"{folder}/transactions_raw.parquet"), *dims, settings.RUN_TS)
    row4 = [p for p in PAYMENTS if p[0] == 4]
    staged = spark.createDataFrame(late + row4, schemas.TRANSACTIONS_RAW)
    assert facts.load_facts(wh, staged, *dims, settings.RUN_TS).appended == 0
    assert facts.load_facts(wh, staged, *dims, settings.RERUN_TS, use_watermark=False).appended == 1
    assert wh.read("fact_transactions").count() == 10


def test_orphan_aborts_strict_load_and_is_quarantined_otherwise(spark):
    orphan = (11, 99, 1, D("5.00"), "RUB", "success", datetime(2026, 10, 10, 13), datetime(2026, 10, 10, 14))
    folder = write_inputs(spark, payments=PAYMENTS + [orphan])
    wh = _warehouse(spark, folder)
    staged = spark.read.parquet(f"{folder}/transactions_raw.parquet")
    dims = wh.read("dim_client"), wh.read("dim_merchant")
    with pytest.raises(CheckFailed):
        facts.load_facts(wh, staged, *dims, settings.RUN_TS, quarantine_orphans=False)
    assert wh.read("fact_transactions").count() == 0
    result = facts.load_facts(wh, staged, *dims, settings.RUN_TS)
    assert (result.appended, result.quarantined) == (10, 1)
    assert wh.read("fact_quarantine").first().missing == "client"


def test_first_exported_version_wins(spark):
    moved = CLIENTS + [(1, "Клиент 1", "Москва", "mass", CLIENTS[0][4], datetime(2026, 9, 5))]
    folder = write_inputs(spark, clients=moved)
    wh = _warehouse(spark, folder)
    assert wh.read("dim_client").where("client_id = 1").first().city == "Казань"


def test_failed_check_keeps_previous_version(spark):
    wh = Warehouse(spark, new_run_root(spark, "test-publish"))
    good = spark.createDataFrame([(1, "a")], "client_id long, full_name string")
    schema = schemas.ddl_schema("client_id bigint, full_name string")
    wh.publish("people", good, checks=[key_check(["client_id"])], schema=schema)
    bad = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "client_id long, full_name string")
    with pytest.raises(CheckFailed):
        wh.publish("people", bad, checks=[key_check(["client_id"])], schema=schema)
    assert [tuple(r) for r in wh.read_published("people", schema).collect()] == [(1, "a")]


def test_stale_window_row_is_removed_older_rows_stay(spark):
    folder = write_inputs(spark)
    build = facts.derive_facts(spark, folder)
    wh = Warehouse(spark, new_run_root(spark, "test-window"))
    stale = spark.createDataFrame(
        [(datetime(2026, 10, 5).date(), "Казань", "Кафе", 1, 1, 0, D("1.00"), D("1.00"), D("0.00"),
          datetime(2026, 10, 6)),
         (datetime(2026, 10, 2).date(), "Казань", "Кафе", 9, 9, 0, D("9.00"), D("1.00"), D("0.00"),
          datetime(2026, 10, 3))], schemas.DAILY_CITY_CATEGORY)
    wh.publish("daily_city_category", stale)
    marts.refresh_daily_window(wh, build.facts, build.dim_client, build.dim_merchant,
                               settings.AS_OF, settings.RUN_TS)
    rows = {(r.report_date.isoformat(), r.tx_total) for r in wh.read_published("daily_city_category").collect()}
    assert ("2026-10-05", 1) not in rows and ("2026-10-02", 9) in rows


def test_merchant_directory_is_broadcast(spark):
    folder = write_inputs(spark)
    plan = facts.derive_facts(spark, folder).facts._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_null_merchant_breaks_export_and_sum_reconciliation(spark):
    from tallystar.plans import quality

    extra = (11, 1, None, D("5.00"), "RUB", "success", datetime(2026, 10, 9, 8), datetime(2026, 10, 9, 9))
    folder = write_inputs(spark, payments=PAYMENTS + [extra])
    export = quality.reconcile_export(spark, folder).first()
    assert (export.fact_rows, export.wide_rows, export.ok) == (11, 10, False)
    sums = quality.reconcile_sums(spark, folder).first()
    assert (sums.fact_total, sums.client_total, sums.daily_total) == (D("3120.91"), D("3120.91"), D("2115.01"))
    assert sums.ok is False


def test_double_charge_pairs_against_brute_force(spark):
    from itertools import combinations

    from tallystar.plans import reports

    t0 = datetime(2026, 10, 9, 12, 0, 0)

    def sec(seconds):
        return t0 + timedelta(seconds=seconds)

    # made-up payments: three within a minute, one exactly 60 s after another,
    # one in another currency, one without an amount and one declined
    extra = [
        (21, 1, 1, D("10.00"), "RUB", "success", sec(0), sec(100)),
        (22, 1, 1, D("10.00"), "RUB", "success", sec(20), sec(100)),
        (23, 1, 1, D("10.00"), "RUB", "success", sec(50.5), sec(100)),
        (24, 1, 1, D("10.00"), "RUB", "success", sec(110.5), sec(200)),
        (25, 1, 1, D("10.00"), "USD", "success", sec(10), sec(100)),
        (26, 1, 1, None, "RUB", "success", sec(5), sec(100)),
        (27, 1, 1, D("10.00"), "RUB", "declined", sec(7), sec(100)),
    ]
    folder = write_inputs(spark, payments=PAYMENTS + extra)
    got = {(r.first_tx_id, r.second_tx_id, r.gap_seconds)
           for r in reports.suspected_double_charges(spark, folder).collect()}
    ok = [p for p in PAYMENTS + extra if p[5] == "success" and None not in (p[1], p[2], p[3], p[4], p[6])]
    want = set()
    for a, b in combinations(sorted(ok), 2):
        if a[1:5] == b[1:5] and abs((b[6] - a[6]).total_seconds()) <= 60:
            want.add((a[0], b[0], int(abs((b[6] - a[6]).total_seconds()) // 1)))
    assert got == want
    assert {(21, 22), (21, 23), (22, 23), (23, 24)} == {(a, b) for a, b, _ in got}
