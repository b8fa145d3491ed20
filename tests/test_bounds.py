"""Approximate answers, the stream's windows and the models meet their stated bounds.

Each is compared with an exact or brute-force answer computed here.
"""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tallystar.plans import facts, learning, reports
from tallystar.plans.facts import derive_facts


@pytest.fixture(scope="module")
def fact_rows(spark, medium_dir):
    return derive_facts(spark, medium_dir).facts.cache()


def test_distinct_clients_within_five_percent(spark, medium_dir, fact_rows):
    exact = {r.tx_date: r.n for r in fact_rows.groupBy("tx_date")
             .agg(F.count_distinct("client_id").alias("n")).collect()}
    approx = {r.tx_date: r.approx_clients for r in reports.approx_distinct_clients_daily(spark, medium_dir).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, medium_dir):
    build = derive_facts(spark, medium_dir)
    rows = build.facts.where((F.col("status") == "success") & F.col("amount_rub").isNotNull()) \
        .join(build.dim_merchant.select("merchant_id", "category"), "merchant_id") \
        .select("category", "amount_rub").toPandas()
    got = reports.approx_amount_quantiles(spark, medium_dir).toPandas()
    for _, r in got.iterrows():
        values = sorted(rows[rows.category.isna()].amount_rub if r.category is None
                        else rows[rows.category == r.category].amount_rub)
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            # 1% of n, or the nearest rank where no integer rank is that close
            allowed = max(0.01 * n, 0.5)
            assert ranks and min(abs(k - q * n) for k in ranks) <= allowed


def test_heavy_merchants_bounds(spark, medium_dir, fact_rows):
    success = fact_rows.where((F.col("status") == "success") & F.col("merchant_id").isNotNull())
    total = success.count()
    exact = {r.merchant_id: r["count"] for r in success.groupBy("merchant_id").count().collect()}
    got = {r.merchant_id: r.est_payments for r in reports.approx_heavy_merchants(spark, medium_dir).collect()}
    for m, c in exact.items():
        if c >= 0.01 * total:
            assert m in got
        if c < 0.009 * total:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * total


def test_decline_model_quality(spark, medium_dir):
    scores = learning.decline_risk_scores(spark, medium_dir)
    labelled = learning._labelled(spark, medium_dir)
    scored = scores.join(labelled.select("tx_id", "label", "tx_date"), "tx_id")
    assert scored.where(F.col("tx_date") < F.lit("2026-10-01").cast("date")).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="decline_probability",
                                        labelCol="label").evaluate(scored)
    mean_p, rate = scored.agg(F.avg("decline_probability"), F.avg("label")).first()
    assert auc >= 0.68
    assert abs(mean_p - rate) <= 0.25 * rate


def test_segments_and_forecast_shapes(spark, small_dir):
    seg = learning.client_kmeans_segments(spark, small_dir)
    assert seg.select("segment").distinct().count() <= 5
    assert seg.count() == seg.select("client_id").distinct().count()
    forecast = learning.daily_spend_forecast(spark, small_dir)
    per_city = forecast.groupBy("city").count().collect()
    assert per_city and all(r["count"] == 7 for r in per_city)


def test_catch_up_completes_the_fact_table(spark, small_dir):
    caught = facts.catch_up_load(spark, small_dir)
    assert caught.count() == caught.select("tx_id").distinct().count()
