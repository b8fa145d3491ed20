"""Upkeep of a lasting warehouse: resumed passes, released payments, corrections, repairs, compaction."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal as D

from tallystar import schemas
from tallystar.plans import corrections, facts, hourly, repairs
from tallystar.session import new_run_root
from tallystar.storage import Warehouse

from tests.fixtures import CITY_A, EXPORTED, PAYMENTS, write_inputs

TABLES = ("transactions_raw", "dim_client", "dim_merchant", "fact_transactions", "transactions_wide")
AT = datetime(2026, 10, 11, 10)


def _rows(frame):
    return sorted(map(str, frame.collect()))


def _add(spark, folder, name, rows, schema):
    """Land a part file with rows made up for the test."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_pass_stopped_in_every_step_equals_one_never_stopped(spark):
    folder = write_inputs(spark)
    whole = Warehouse(spark, new_run_root(spark, "test-whole"))
    verdicts = hourly.run_hourly(whole, folder)
    wh, seen = Warehouse(spark, new_run_root(spark, "test-stopped")), set()

    def stop(step):
        if step not in seen:
            seen.add(step)
            raise hourly.Stopped(step)

    for _ in hourly.STEPS:
        try:
            hourly.run_hourly(wh, folder, on_written=stop)
        except hourly.Stopped:
            pass
    assert hourly.run_hourly(wh, folder, on_written=stop) == verdicts == hourly.run_hourly(wh, folder)
    for table in TABLES:
        assert _rows(wh.read(table)) == _rows(whole.read(table)), table
    for mart in schemas.LAYERS["mart"]:
        assert _rows(wh.read_published(mart)) == _rows(whole.read_published(mart)), mart


def test_late_and_released_payments_are_loaded_once(spark):
    # made up for the test: payment 30 names a client who is exported later, payment 31 one who never is
    orphans = [(30, 70, 1, D("3.00"), "RUB", "success", AT, AT), (31, 71, 1, D("3.00"), "RUB", "success", AT, AT)]
    folder = write_inputs(spark, payments=PAYMENTS + orphans)
    wh = Warehouse(spark, new_run_root(spark, "test-released"))
    hourly.run_hourly(wh, folder)
    assert {r.tx_id for r in facts.waiting_payments(wh).collect()} == {30, 31}
    _add(spark, folder, "client_export", [(70, "Клиент 70", CITY_A, "mass", date(2026, 10, 11), EXPORTED)], schemas.CLIENT_EXPORT)
    _add(spark, folder, "transactions_raw", [(-5, 1, 1, D("4.00"), "RUB", "success", AT, AT), (30, 1, 1, D("9.00"), "RUB", "success", AT, AT)],
         schemas.TRANSACTIONS_RAW)
    for hour in (12, 13, 14):
        checks = {name: (ok, detail) for name, ok, detail in
                  hourly.run_hourly(wh, folder, date(2026, 10, 11), datetime(2026, 10, 11, hour))}
        for table in ("fact_transactions", "transactions_wide"):
            new = {r.tx_id: (r.amount, r.loaded_at.hour) for r in wh.read(table).where("tx_id not between 1 and 10").collect()}
            assert new == {-5: (D("4.00"), 12), 30: (D("3.00"), 12)}, table
            assert wh.read(table).count() == 12
        assert checks["fact_counts"] == (False, "staged ids 13, fact rows 12") and not checks["foreign_keys"][0]
        assert checks["export_counts"][0]
        assert [r.tx_id for r in facts.waiting_payments(wh).collect()] == [31]


def test_codes_are_repaired_once(spark):
    # made up for the test: codes in odd case, with white space, and unknown ones
    odd = [(40, 1, 1, D("2.00"), "usd", " Success\n", AT, AT), (41, 1, 1, D("2.00"), "us d", None, AT, AT),
           (42, 1, 1, D("2.00"), "", "DECLINED", None, AT)]
    wh = Warehouse(spark, new_run_root(spark, "test-repairs"))
    hourly.run_hourly(wh, write_inputs(spark, payments=PAYMENTS + odd))
    before = {r.tx_id: r for r in wh.read("fact_transactions").collect()}
    changed = {r.tx_id: tuple(r)[1:] for r in repairs.repair_codes(wh).collect()}
    assert changed == {40: ("usd", "USD", " Success\n", "success", D("2.00"), D("180.00")),
                       42: ("", "", "DECLINED", "declined", D("2.00"), D("2.00"))}
    after = {r.tx_id: r for r in wh.read("fact_transactions").collect()}
    assert {k: r for k, r in after.items() if k not in changed} == {k: r for k, r in before.items() if k not in changed}
    assert (after[40].amount_rub, after[42].status) == (D("180.00"), "declined")
    assert repairs.repair_codes(wh).count() == 0
