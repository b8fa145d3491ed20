"""Exact rounding of means and shares, half away from zero."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from tallystar.functions.money import exact_mean, percent, round_ratio, to_roubles


def test_mean_of_many_small_values_rounds_once(spark):
    # 10,001 values: one 50.00 and the rest 0.00 -> 0.004999..., so 0.00 (not 0.01)
    df = spark.range(10_001).select(F.when(F.col("id") == 0, F.lit(D("50.00")))
                                    .otherwise(F.lit(D("0.00"))).cast("decimal(14,2)").alias("x"))
    got = df.agg(exact_mean(F.sum("x"), F.count("x")).alias("m")).first().m
    assert got == D("0.00")


def test_half_away_from_zero_and_negative(spark):
    rows = spark.createDataFrame([(D("20.01"), 2), (D("-20.01"), 2), (D("0.05"), 10), (D("10"), 3)],
                                 "s decimal(24,2), n long")
    got = [r.m for r in rows.select(exact_mean("s", "n").alias("m")).collect()]
    assert got == [D("10.01"), D("-10.01"), D("0.01"), D("3.33")]


def test_percent_and_zero_denominator(spark):
    rows = spark.createDataFrame([(1, 3), (2, 3), (0, 0), (5, 5)], "a long, b long")
    got = [r.p for r in rows.select(percent("a", "b").alias("p")).collect()]
    assert got == [D("33.33"), D("66.67"), None, D("100.00")]


def test_large_counts_stay_exact(spark):
    # a / b just below a rounding boundary with b > 10**6 (a double or a
    # scale-6 decimal would round it up)
    b = 3_000_001
    a = b // 2  # a / b = 0.4999998... in units of the last place
    row = spark.createDataFrame([(a, b)], "a long, b long") \
        .select(round_ratio(F.col("a").cast("decimal(20,2)") / 100, "b", 2, "decimal(20,2)")).first()[0]
    assert row == D("0.00")


def test_rates_are_exact_codes_only(spark):
    rows = spark.createDataFrame(
        [(D("10.01"), "USD"), (D("20.50"), "EUR"), (D("5.00"), "usd"), (D("7.00"), None),
         (None, "USD"), (D("3.00"), " EUR")], "amount decimal(12,2), currency string")
    got = [r.r for r in rows.select(to_roubles().alias("r")).collect()]
    assert got == [D("900.90"), D("2050.00"), D("5.00"), D("7.00"), None, D("3.00")]
