"""Merchants that a client hasn't paid yet, ranked by what all clients paid before.

A merchant scores by its reach, the number of clients who paid there, weighted by how much the
client favours its category.  The model is a table of ranked lists: one of all
merchants and one for each category.  As a list has the same order for all clients, a client's best new merchants
are found from the places of those already paid, without scoring every merchant for every client.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.plans.facts import derive_facts
from tallystar.plans.learning import TRAIN_UNTIL
from tallystar.plans.marts import is_success
from tallystar.session import new_run_root


def visits(enriched: DataFrame, until: date) -> DataFrame:
    """Successful payments up to a day, counted by client and merchant."""
    paid = enriched.where(is_success() & (F.col("tx_date") <= schemas.date_literal(until)))
    return paid.groupBy("client_id", "merchant_id", "category").agg(F.count(F.lit(1)).alias("payments"))


def ranked_lists(visited: DataFrame) -> DataFrame:
    """The model: each merchant's place in the list of its category and in that of all merchants.

    ``share`` is the category's part of all payments, NULL in the list of all
    merchants.  A NULL category is a list of its own.
    """
    merchants = visited.groupBy("merchant_id", "category").agg(
        F.count(F.lit(1)).alias("reach"), F.sum("payments").alias("payments"))
    both = merchants.withColumn("by_category", F.explode(F.array(F.lit(True), F.lit(False)))) \
        .withColumn("category", F.when(F.col("by_category"), F.col("category")))
    total = Window.partitionBy("by_category")
    members = Window.partitionBy("by_category", "category")
    return both.select(
        F.struct("by_category", "category").alias("list"), "merchant_id", "reach",
        F.row_number().over(members.orderBy(F.desc("reach"), "merchant_id")).alias("place"),
        F.count(F.lit(1)).over(members).cast("int").alias("places"),
        F.when(F.col("by_category"), F.sum("payments").over(members) / F.sum("payments").over(total)).alias("share"))


def recommend(visited: DataFrame, lists: DataFrame, count: int = 10, prior: float = 200.0) -> DataFrame:
    """Each client's ``count`` best merchants without a visit, or all of them if there are fewer.

    A category weighs ``prior`` plus the client's payments there over its share
    of all payments, so few payments change little.  The best of each category that the client has paid in and the best
    of all merchants are enough: in a category without payments nothing beats the latter.
    """
    known = visited.select("client_id", "merchant_id", "payments").join(lists, "merchant_id") \
        .groupBy("client_id", "list").agg(
            F.collect_set("place").alias("taken"), F.sum("payments").alias("payments"),
            F.first("places").alias("places"), F.first("share").alias("share"))
    open_places = F.array_except(F.sequence(F.lit(1), F.least(F.size("taken") + count, "places")), "taken")
    weight = F.lit(prior) + F.coalesce(F.col("payments") / F.col("share"), F.lit(0.0))
    candidates = known.select("client_id", F.col("list").alias("_list"), weight.alias("weight"),
                              F.explode(F.slice(open_places, 1, count)).alias("_place"))
    scored = candidates.join(lists, F.col("_list").eqNullSafe(F.col("list")) & (F.col("_place") == F.col("place"))) \
        .groupBy("client_id", "merchant_id").agg(F.max(F.col("weight") * F.col("reach")).alias("score"))
    best = Window.partitionBy("client_id").orderBy(F.desc("score"), "merchant_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count) \
        .select("client_id", "rank", "merchant_id", "score")


def merchant_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on payments up to the end of September, save the lists, and recommend ten merchants to each client."""
    root = new_run_root(spark, "recommendations")
    visits(derive_facts(spark, source_dir).enriched, TRAIN_UNTIL).write.parquet(f"{root}/visits")
    visited = spark.read.parquet(f"{root}/visits")
    ranked_lists(visited).write.parquet(f"{root}/lists")
    return recommend(visited, spark.read.parquet(f"{root}/lists"))
