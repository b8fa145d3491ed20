"""The marts and reports on the hand-checked ten-payment warehouse."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallystar.plans import facts, marts, quality

from tests.fixtures import CAFE, CITY_A, CITY_B, PHARMACY, write_inputs


@pytest.fixture(scope="module")
def golden(spark):
    return write_inputs(spark)


def test_fact_amounts(spark, golden):
    rows = {r.tx_id: r.amount_rub for r in facts.load_fact_quarantine(spark, golden).collect()}
    assert rows == {1: D("100.00"), 2: D("900.90"), 3: D("10.00"), 4: D("10.01"), 5: D("5000.00"),
                    6: D("2050.00"), 7: D("30.00"), 8: D("40.00"), 9: D("8999.10"), 10: D("15.00")}


FULL = {
    (date(2026, 9, 30), CITY_A, CAFE): (1, 1, 0, D("100.00"), D("100.00"), D("0.00")),
    (date(2026, 10, 2), CITY_A, CAFE): (1, 1, 0, D("900.90"), D("900.90"), D("0.00")),
    (date(2026, 10, 3), CITY_A, CAFE): (3, 2, 1, D("20.01"), D("10.01"), D("33.33")),
    (date(2026, 10, 10), CITY_B, PHARMACY): (3, 2, 0, D("2080.00"), D("1040.00"), D("0.00")),
    (date(2026, 10, 10), CITY_B, CAFE): (1, 0, 1, D("0.00"), None, D("100.00")),
    (date(2026, 10, 11), CITY_B, CAFE): (1, 1, 0, D("15.00"), D("15.00"), D("0.00")),
}


def _mart(df):
    return {(r.report_date, r.city, r.category):
            (r.tx_total, r.tx_success, r.tx_declined, r.sum_rub, r.avg_check_rub, r.declined_share)
            for r in df.collect()}


def test_daily_full(spark, golden):
    assert _mart(marts.daily_city_category_full(spark, golden)) == FULL


def test_daily_window_keeps_last_four_rows(spark, golden):
    got = _mart(marts.daily_city_category(spark, golden))
    assert got == {k: v for k, v in FULL.items() if k[0] >= date(2026, 10, 3)}


def test_client_stats(spark, golden):
    got = {r.client_id: (r.tx_count, r.total_rub, r.avg_check_rub, r.declined_share, r.last_tx_ts)
           for r in marts.client_stats(spark, golden).collect()}
    assert got == {
        1: (5, D("1020.91"), D("255.23"), D("20.00"), datetime(2026, 10, 3, 18, 0)),
        2: (4, D("2095.00"), D("698.33"), D("0.00"), datetime(2026, 10, 11, 0, 5)),
        3: (0, D("0.00"), None, None, None),
        4: (1, D("0.00"), None, D("100.00"), datetime(2026, 10, 10, 12, 0)),
    }


def test_top_clients_order(spark, golden):
    assert [r.client_id for r in marts.top_clients(spark, golden).collect()] == [2, 1, 3, 4]


def test_control_totals(spark, golden):
    report = quality.reconcile_sums(spark, golden).first()
    assert report.fact_total == D("3115.91") and report.client_total == D("3115.91")
    assert report.daily_total == D("2115.01") and report.ok is False
