"""Client attribute history from the CRM exports (type 2 validity ranges).

The dimension keeps each client's first exported version; this history keeps
every change: one row per version with ``valid_from`` / ``valid_to``.  A new
export only appends versions and closes current ones, because recomputing
over the stored versions plus the new rows finds the same change points as
recomputing over every export ever read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.operators.ids import global_positions
from tallystar.plans.facts import derive_facts
from tallystar.session import new_run_root
from tallystar.sources import landed
from tallystar.storage import Warehouse

ATTRIBUTES = ("full_name", "city", "segment", "registered_at")


def versions_from_rows(rows: DataFrame) -> DataFrame:
    """Validity ranges from export rows (client_id, attributes, exported_at).

    A row starts a version when it is the client's first or any attribute
    differs from the previous row's (NULL equal to NULL, text exact).

    Rows are numbered along (client, exported_at, attributes) by range
    partitioning, and each row meets its predecessor through an equi-join on
    position - 1 (unique keys), so one client with a large share of the rows
    is spread over many tasks instead of filling one window partition.  The
    next version's start is found the same way among the starts.
    """
    order = [F.asc_nulls_first("client_id"), F.col("exported_at").asc_nulls_last()] + \
        [F.col(a).asc_nulls_first() for a in ATTRIBUTES]
    attrs = F.struct(*[F.col(a) for a in ATTRIBUTES])
    numbered = global_positions(rows.where(F.col("client_id").isNotNull())
                                .select("client_id", *ATTRIBUTES, "exported_at"), order)
    previous = numbered.select((F.col("_pos") + 1).alias("_pos"),
                               F.col("client_id").alias("_prev_client"), attrs.alias("_prev"))
    starts = numbered.join(previous, "_pos", "left").where(
        F.col("_prev_client").isNull() | (F.col("_prev_client") != F.col("client_id"))
        | ~F.col("_prev").eqNullSafe(attrs)) \
        .select("client_id", *ATTRIBUTES, F.col("exported_at").alias("valid_from"))
    starts_numbered = global_positions(
        starts, [F.asc_nulls_first("client_id"), F.col("valid_from").asc_nulls_last()]
        + [F.col(a).asc_nulls_first() for a in ATTRIBUTES])
    following = starts_numbered.select((F.col("_pos") - 1).alias("_pos"),
                                       F.col("client_id").alias("_next_client"),
                                       F.col("valid_from").alias("_next_from"))
    linked = starts_numbered.join(following, "_pos", "left")
    valid_to = F.when(F.col("_next_client") == F.col("client_id"), F.col("_next_from"))
    return linked.select("client_id", *ATTRIBUTES, "valid_from", valid_to.alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())


def apply_export(wh: Warehouse, export: DataFrame) -> int:
    """Merge an export into the stored history and publish the new version.

    Returns the number of history rows published.
    """
    stored = wh.read_published("client_history")
    as_rows = stored.select("client_id", *ATTRIBUTES, F.col("valid_from").alias("exported_at"))
    current_from = stored.groupBy("client_id").agg(F.max("valid_from").alias("_since"))
    fresh = export.select("client_id", *ATTRIBUTES, "exported_at") \
        .join(current_from, "client_id", "left") \
        .where(F.col("_since").isNull() | (F.col("exported_at") > F.col("_since"))) \
        .drop("_since")
    result = wh.publish("client_history", versions_from_rows(as_rows.unionByName(fresh)),
                        schema=schemas.CLIENT_HISTORY)
    return result.rows


def scd2_client_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of every client from the CRM exports, one row per version.

    The export is applied in two steps: the older half, then all of it.
    """
    wh = Warehouse(spark, new_run_root(spark, "client-history"))
    export = landed.client_export(spark, source_dir)
    midpoint = export.agg(F.percentile_approx(F.unix_micros(
        F.col("exported_at").cast("timestamp")), 0.5)).first()[0]
    if midpoint is not None:
        older = export.where(F.unix_micros(F.col("exported_at").cast("timestamp")) <= F.lit(midpoint))
        apply_export(wh, older)
    apply_export(wh, export)
    return wh.read_published("client_history")


def client_history_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client history as a plan over the whole export (no write)."""
    export = landed.client_export(spark, source_dir)
    return versions_from_rows(export.select("client_id", *ATTRIBUTES, "exported_at"))


def attach_client_version(facts: DataFrame, history: DataFrame) -> DataFrame:
    """City and segment of the client version in force at each payment's time.

    An equi-join on client_id with the validity range as a join condition;
    versions never overlap, so each payment matches at most one.
    """
    h = history.select(F.col("client_id").alias("_hc"), "valid_from", "valid_to",
                       F.col("city").alias("_city"), F.col("segment").alias("_segment"))
    cond = ((F.col("client_id") == F.col("_hc"))
            & (F.col("valid_from") <= F.col("tx_ts"))
            & (F.col("valid_to").isNull() | (F.col("tx_ts") < F.col("valid_to"))))
    return facts.join(h, cond, "left").select(
        "tx_id", "client_id", "tx_ts", F.col("_city").alias("city"),
        F.col("_segment").alias("segment"))


def fact_client_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment with its client's city and segment as of the payment."""
    facts = derive_facts(spark, source_dir).facts.where(F.col("client_id").isNotNull()) \
        .select("tx_id", "client_id", "tx_ts")
    return attach_client_version(facts, client_history_rows(spark, source_dir))


def dim_client_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients whose exports disagree on (city, segment), with first and latest city."""
    export = landed.client_export(spark, source_dir).where(F.col("client_id").isNotNull())
    # Rows tied on exported_at are told apart by city, so the pick is repeatable.
    order = F.struct("exported_at", F.coalesce(F.col("city"), F.lit("")))
    per = export.groupBy("client_id").agg(
        F.count_distinct(F.struct("city", "segment")).alias("n_variants"),
        F.min_by("city", order).alias("first_city"),
        F.max_by("city", order).alias("latest_city"))
    return per.where(F.col("n_variants") > 1).select(
        "client_id", F.col("n_variants").cast("bigint"), "first_city", "latest_city")
