"""The synthetic generator: ranges, mix, determinism across partitionings."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F
from tallystar.sources.synthetic import gen_transactions

RUN = datetime(2026, 10, 10, 12, 0)


def test_transactions_ranges_and_mix(spark):
    tx = gen_transactions(spark, 20_000, RUN, first_id=101)
    row = tx.agg(F.min("tx_id"), F.max("tx_id"), F.min("amount"), F.max("amount"),
                 F.min("client_id"), F.max("client_id"), F.min("tx_ts"), F.max("tx_ts"),
                 F.avg((F.col("currency") == "RUB").cast("double")),
                 F.avg((F.col("status") == "declined").cast("double"))).first()
    assert (row[0], row[1]) == (101, 20_100)
    assert D("10.00") <= row[2] and row[3] <= D("10000.00")
    assert 1 <= row[4] and row[5] <= 10_000
    assert row[6] >= datetime(2026, 10, 10, 11, 1) and row[7] <= RUN
    assert 0.57 < row[8] < 0.63 and 0.02 < row[9] < 0.04


def test_same_rows_for_any_partitioning(spark):
    a = gen_transactions(spark, 3000, RUN).collect()
    b = gen_transactions(spark, 3000, RUN).repartition(7).orderBy("tx_id").collect()
    assert sorted(a) == b
