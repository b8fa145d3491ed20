"""Streams read a landed table that is a folder of several files, as they do a single file."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal as D

import pytest

from tallystar import schemas
from tallystar.streaming import aggregates, facts_stream, sessions

from tests.fixtures import CAFE, CITY_A, CITY_B, PHARMACY, write_inputs

NINE, LATER = datetime(2026, 10, 1, 9, 5), datetime(2026, 10, 1, 9, 20)


@pytest.fixture(scope="module")
def landing(spark) -> str:
    """Inputs whose topic came in two files; the payments are made up for the tests."""
    folder = write_inputs(spark)
    payments = [(101, 1, 1, 10, "success", NINE), (102, 1, 1, 20, "declined", LATER), (103, 2, 2, 30, "success", LATER)]
    for k, (tx, client, shop, amount, status, at) in enumerate(payments):
        text = json.dumps({"v": 1, "tx_id": tx, "client_id": client, "merchant_id": shop, "amount": amount,
                           "currency": "RUB", "status": status, "tx_ts": str(at)})
        spark.createDataFrame([("payments", 0, k, str(client), text, at)], schemas.PAYMENT_MESSAGES).coalesce(1) \
            .write.mode("append").parquet(f"{folder}/payment_messages.parquet")
    return folder


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_client_totals(spark, landing):
    assert _rows(aggregates.stream_client_totals(spark, landing), "client_id", "payments", "success_rub", "last_tx_ts") == [
        (1, 2, D("10.00"), LATER), (2, 1, D("30.00"), LATER)]


def test_staging_files_reach_the_facts(spark, landing):
    assert facts_stream.stream_increment(spark, landing).count() == 10


def test_daily_mart(spark, landing):
    assert _rows(aggregates.stream_daily_city_category(spark, landing), "report_date", "city", "category", "tx_total", "sum_rub") == [
        (NINE.date(), CITY_A, CAFE, 2, D("10.00")), (NINE.date(), CITY_B, PHARMACY, 1, D("30.00"))]


def test_enriched_payments(spark, landing):
    assert _rows(aggregates.stream_enriched_payments(spark, landing), "tx_id", "city", "category", "amount_rub") == [
        (101, CITY_A, CAFE, D("10.00")), (102, CITY_A, CAFE, D("20.00")), (103, CITY_B, PHARMACY, D("30.00"))]


def test_hourly_spend(spark, landing):
    assert _rows(aggregates.stream_hourly_category_spend(spark, landing), "window_start", "category", "tx_success", "sum_rub") == [
        (NINE.replace(minute=0), PHARMACY, 1, D("30.00")), (NINE.replace(minute=0), CAFE, 1, D("10.00"))]


def test_sessions(spark, landing):
    assert _rows(sessions.stream_payment_sessions(spark, landing), "client_id", "session_start", "session_end", "payments") == [
        (1, NINE, LATER, 2), (2, LATER, LATER, 1)]
