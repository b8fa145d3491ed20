"""Models trained and applied with Spark ML: decline risk, client segments, forecasts.

Features are built with DataFrame expressions and small per-merchant
aggregates; training and scoring run distributed (logistic regression and
k-means fit by tree aggregation), so neither the rows nor the model pass
through the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar import schemas
from tallystar.functions.calendar import iso_weekday
from tallystar.plans import settings
from tallystar.plans.facts import derive_facts
from tallystar.plans.marts import client_rows, daily_full_rows
from tallystar.session import new_run_root, stored

TRAIN_UNTIL = date(2026, 9, 30)
SCORE_FROM = date(2026, 10, 1)


def decline_features(rows: DataFrame, merchant_stats: DataFrame) -> DataFrame:
    """Model inputs of a payment (never its status, id or load time).

    Currency codes are normalised (case, spaces) for the model only; the
    merchant's training-period volume comes from ``merchant_stats``.  A
    per-merchant decline rate was left out on purpose: with few payments per
    merchant it overfits and lowers the ranking quality on later months.
    """
    code = F.upper(F.trim(F.col("currency")))
    amount = F.coalesce(F.col("amount_rub").cast("double"), F.lit(0.0))
    hour = F.coalesce(F.hour("tx_ts"), F.lit(12))
    return rows.join(merchant_stats, "merchant_id", "left").select(
        "*",
        F.when(code.isin("USD", "EUR"), 1.0).otherwise(0.0).alias("f_foreign"),
        F.when(code == "RUB", 1.0).otherwise(0.0).alias("f_rub"),
        F.log1p(F.abs(amount)).alias("f_log_amount"),
        F.when(amount > 50_000, 1.0).otherwise(0.0).alias("f_large"),
        F.when(hour < 6, 1.0).otherwise(0.0).alias("f_night"),
        hour.cast("double").alias("f_hour"),
        F.coalesce(F.col("merchant_id").cast("double") / 2000.0, F.lit(0.0)).alias("f_merchant_id"),
        F.log1p(F.coalesce(F.col("m_volume"), F.lit(0)).cast("double")).alias("f_merchant_volume"),
    ).withColumn("f_foreign_amount", F.col("f_foreign") * F.col("f_log_amount")) \
        .withColumn("f_log_amount_sq", F.col("f_log_amount") * F.col("f_log_amount")) \
        .withColumn("f_merchant_id_sq", F.col("f_merchant_id") * F.col("f_merchant_id"))


def merchant_statistics(train: DataFrame) -> DataFrame:
    """Per merchant: number of training-period payments (one row per merchant)."""
    return train.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("m_volume"))


def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    facts = derive_facts(spark, source_dir).facts
    return facts.where(F.col("status").isin("success", "declined")).select(
        "tx_id", "merchant_id", "tx_ts", "tx_date", "amount_rub", "currency",
        F.when(F.col("status") == "declined", 1.0).otherwise(0.0).alias("label"))


FEATURES = ["f_foreign", "f_rub", "f_log_amount", "f_large", "f_night", "f_merchant_id",
            "f_merchant_volume", "f_foreign_amount", "f_log_amount_sq", "f_merchant_id_sq"]


def decline_pipeline() -> Pipeline:
    hour = OneHotEncoder(inputCols=["f_hour"], outputCols=["f_hour_vec"], dropLast=True)
    assemble = VectorAssembler(inputCols=[*FEATURES, "f_hour_vec"], outputCol="features",
                               handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[hour, assemble, model])


def train_decline_model(labelled: DataFrame, train_until: date = TRAIN_UNTIL):
    """Fit on payments dated up to ``train_until``; returns (model, merchant stats)."""
    train = labelled.where(F.col("tx_date") <= schemas.date_literal(train_until))
    stats = merchant_statistics(train)
    return decline_pipeline().fit(decline_features(train, stats)), stats


def score_declines(model: PipelineModel, stats: DataFrame, rows: DataFrame) -> DataFrame:
    features = decline_features(rows, stats)
    return model.transform(features).select(
        "tx_id", vector_to_array("probability")[1].alias("decline_probability"))


def decline_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on September and earlier, save the model, score October payments."""
    labelled = stored(_labelled(spark, source_dir), "labelled-payments")  # training reads them many times
    model, stats = train_decline_model(labelled)
    root = new_run_root(spark, "decline-model")
    model.write().save(f"{root}/model")
    stats.write.parquet(f"{root}/merchant_stats")
    loaded = PipelineModel.load(f"{root}/model")
    scored_rows = labelled.where(F.col("tx_date") >= schemas.date_literal(SCORE_FROM))
    return score_declines(loaded, spark.read.parquet(f"{root}/merchant_stats"), scored_rows)


def client_features(spark: SparkSession, source_dir: str, as_of: date = settings.AS_OF) -> DataFrame:
    """Behaviour of each client with payments: frequency, spend, check, declines, recency."""
    build = derive_facts(spark, source_dir)
    stats = client_rows(build.facts, build.dim_client, settings.RUN_TS).where(F.col("tx_count") > 0)
    return stats.select(
        "client_id", "tx_count", "total_rub", "avg_check_rub", "declined_share",
        F.datediff(schemas.date_literal(as_of), F.to_date("last_tx_ts")).alias("days_since_last"),
        F.log1p(F.col("tx_count").cast("double")).alias("x_frequency"),
        F.log1p(F.greatest(F.col("total_rub").cast("double"), F.lit(0.0))).alias("x_total"),
        F.log1p(F.greatest(F.coalesce(F.col("avg_check_rub").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("x_check"),
        F.coalesce(F.col("declined_share").cast("double"), F.lit(0.0)).alias("x_declines"),
        F.log1p(F.greatest(F.datediff(schemas.date_literal(as_of), F.to_date("last_tx_ts")), F.lit(0))
                .cast("double")).alias("x_recency"))


def client_kmeans_segments(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Behavioural segments of paying clients by k-means on scaled features."""
    features = stored(client_features(spark, source_dir), "client-features")  # training reads them many times
    assemble = VectorAssembler(inputCols=["x_frequency", "x_total", "x_check", "x_declines",
                                          "x_recency"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    cluster = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assemble, scale, cluster]).fit(features)
    return model.transform(features).select(
        "client_id", F.col("segment").cast("int"), "tx_count", "total_rub", "avg_check_rub",
        "declined_share", F.col("days_since_last").cast("int"))


def daily_spend_forecast(spark: SparkSession, source_dir: str, as_of: date = settings.AS_OF,
                         horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Next ``horizon`` days of successful spend per city from the daily mart.

    Seasonal by weekday: the forecast for a day is the mean spend of the same
    weekday over the last ``weeks`` weeks up to ``as_of`` (missing days
    count as 0), computed per city with one aggregate.
    """
    daily = daily_full_rows(spark, source_dir).groupBy("city", "report_date") \
        .agg(F.sum("sum_rub").alias("spend"))
    start = as_of - timedelta(days=7 * weeks - 1)
    cities = daily.select("city").distinct()
    calendar = cities.select("city", F.explode(F.sequence(
        schemas.date_literal(start), schemas.date_literal(as_of))).alias("report_date"))
    history = calendar.join(daily.withColumnRenamed("city", "_c").withColumnRenamed("report_date", "_d"),
                            F.col("city").eqNullSafe(F.col("_c")) & (F.col("report_date") == F.col("_d")),
                            "left") \
        .select("city", iso_weekday("report_date").alias("weekday"),
                F.coalesce(F.col("spend"), F.lit(0)).alias("spend"))
    profile = history.groupBy("city", "weekday").agg(
        F.avg("spend").alias("mean_spend"), F.count(F.lit(1)).alias("basis_days"))
    future = cities.select("city", F.explode(F.sequence(
        schemas.date_literal(as_of + timedelta(days=1)),
        schemas.date_literal(as_of + timedelta(days=horizon)))).alias("forecast_date"))
    return future.withColumn("weekday", iso_weekday("forecast_date")) \
        .join(profile.withColumnRenamed("city", "_pc").withColumnRenamed("weekday", "_pw"),
              F.col("city").eqNullSafe(F.col("_pc")) & (F.col("weekday") == F.col("_pw"))) \
        .select("city", "forecast_date",
                F.round(F.col("mean_spend"), 2).cast(T.DecimalType(16, 2)).alias("forecast_rub"),
                F.col("basis_days").cast("int"))
