"""The two marts: daily per city and category, and per client.

Both are aggregates over the fact table.  The daily mart is refreshed over a
trailing window (rows before the window keep their earlier values); the
client mart is rebuilt over all history.  Each refresh is written as a new
version and published only after its key check passes.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar import schemas
from tallystar.functions.money import exact_mean, percent
from tallystar.operators.checks import key_check
from tallystar.plans import settings
from tallystar.plans.facts import derive_facts, enrich, tables_of
from tallystar.session import new_run_root
from tallystar.storage import Published, Warehouse

DAILY_KEY = ("report_date", "city", "category")


def is_success():
    """Status exactly 'success' (case and spaces matter)."""
    return F.col("status") == F.lit("success")


def is_declined():
    """Status exactly 'declined'."""
    return F.col("status") == F.lit("declined")


def payment_measures() -> list[Column]:
    """Partial sums every mart measure is derived from (one pass, mergeable)."""
    success_rub = F.when(is_success(), F.col("amount_rub"))
    return [
        F.count(F.lit(1)).alias("tx_total"),
        F.count_if(is_success()).alias("tx_success"),
        F.count_if(is_declined()).alias("tx_declined"),
        F.sum(success_rub).alias("_success_sum"),
        F.count(success_rub).alias("_success_n"),
    ]


def finish_daily(groups: DataFrame, run_ts: datetime | Column, keep=()) -> DataFrame:
    """Mart columns from the partial sums; ``keep`` names extra leading columns."""
    updated = run_ts if isinstance(run_ts, Column) else schemas.ts_literal(run_ts)
    return groups.select(
        *keep, "report_date", "city", "category",
        F.col("tx_total").cast("bigint").alias("tx_total"),
        F.col("tx_success").cast("bigint").alias("tx_success"),
        F.col("tx_declined").cast("bigint").alias("tx_declined"),
        F.coalesce(F.col("_success_sum"), F.lit(0)).cast(schemas.MONEY_16).alias("sum_rub"),
        exact_mean("_success_sum", "_success_n").alias("avg_check_rub"),
        percent("tx_declined", "tx_total").alias("declined_share"),
        updated.alias("updated_at"),
    )


def daily_rows(facts: DataFrame, dim_client: DataFrame | None, dim_merchant: DataFrame | None,
               run_ts: datetime, since: date | None = None) -> DataFrame:
    """Daily mart rows for dates on or after ``since`` (all dates when None).

    With ``dim_client`` None, the facts carry their city and category already.
    """
    if since is not None:
        facts = facts.where(F.col("tx_date") >= schemas.date_literal(since))
    if dim_client is not None:
        facts = enrich(facts.select("tx_date", "client_id", "merchant_id", "status", "amount_rub"),
                       dim_client, dim_merchant)
    return daily_groups(facts, run_ts)


def daily_groups(enriched: DataFrame, run_ts: datetime) -> DataFrame:
    """Daily mart rows from facts already carrying city and category."""
    groups = enriched.groupBy(F.col("tx_date").alias("report_date"), "city", "category") \
        .agg(*payment_measures())
    return finish_daily(groups, run_ts)


def window_start(as_of: date, days: int) -> date:
    return as_of - timedelta(days=days)


def refresh_daily_window(wh: Warehouse, facts: DataFrame, dim_client: DataFrame | None,
                         dim_merchant: DataFrame | None, as_of: date, run_ts: datetime,
                         days: int | None = settings.WINDOW_DAYS, strict: bool = True,
                         previous: DataFrame | None = None,
                         version: int | None = None) -> Published:
    """Replace the mart's rows dated ``as_of - days`` or later, keep older ones.

    ``days=None`` rebuilds every date (a backfill).  The new version is the
    kept old rows (of ``previous``, by default the newest version written, published
    or held back) plus the recomputed window, published atomically after the key check; the
    version that readers see stays current if anything fails.
    """
    since = None if days is None else window_start(as_of, days)
    fresh = daily_rows(facts, dim_client, dim_merchant, run_ts, since)
    base = previous if previous is not None else latest_daily_rows(wh)
    if since is None or base is None:
        new_version = fresh
    else:
        kept = base.where(F.col("report_date") < schemas.date_literal(since))
        new_version = kept.unionByName(fresh)
    return wh.publish("daily_city_category", new_version, checks=[key_check(DAILY_KEY)],
                      strict=strict, version=version)


def latest_daily_rows(wh: Warehouse) -> DataFrame | None:
    """Rows of the newest written daily-mart version, published or held back."""
    written = wh.latest_written("daily_city_category")
    return None if written is None else wh.read_path(written[1], schemas.DAILY_CITY_CATEGORY)


def client_rows(facts: DataFrame, dim_client: DataFrame, run_ts: datetime) -> DataFrame:
    """Client mart rows: every dimension client, with or without payments.

    Facts are aggregated per client before the join (map-side partial
    aggregation absorbs a hot client), then joined to the dimension.
    """
    per_client = facts.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(is_declined()).alias("tx_declined"),
        F.sum(F.when(is_success(), F.col("amount_rub"))).alias("_success_sum"),
        F.count(F.when(is_success(), F.col("amount_rub"))).alias("_success_n"),
        F.max("tx_ts").alias("last_tx_ts"),
    )
    joined = dim_client.select("client_id", "full_name", "city", "segment") \
        .join(per_client, "client_id", "left") \
        .withColumn("tx_count", F.coalesce(F.col("tx_count"), F.lit(0)).cast("bigint")) \
        .withColumn("tx_declined", F.coalesce(F.col("tx_declined"), F.lit(0)))
    return joined.select(
        "client_id", "full_name", "city", "segment", "tx_count",
        F.coalesce(F.col("_success_sum"), F.lit(0)).cast(schemas.MONEY_16).alias("total_rub"),
        exact_mean("_success_sum", "_success_n").alias("avg_check_rub"),
        percent("tx_declined", "tx_count").alias("declined_share"),
        "last_tx_ts",
        schemas.ts_literal(run_ts).alias("updated_at"),
    )


def refresh_client_stats(wh: Warehouse, facts: DataFrame, dim_client: DataFrame,
                         run_ts: datetime, strict: bool = True) -> Published:
    """Replace the whole client mart as one published version."""
    return wh.publish("client_stats", client_rows(facts, dim_client, run_ts),
                      checks=[key_check(("client_id",))], strict=strict)


def _version_of(wh: Warehouse, result: Published) -> DataFrame:
    """The rows a refresh wrote, whether or not its checks let it be published."""
    return wh.read_path(result.path, wh.schema_of(result.table))


def daily_city_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Windowed refresh (as of the period's last day) of an empty daily mart.

    Returns the refreshed version; it is published only if its key holds.
    """
    build = derive_facts(spark, source_dir)
    wh = Warehouse(spark, new_run_root(spark, "daily-mart"))
    result = refresh_daily_window(wh, build.enriched, None, None,
                                  settings.AS_OF, settings.RUN_TS, strict=False)
    return _version_of(wh, result)


def daily_city_category_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild of the daily mart from all history (for backfills)."""
    build = derive_facts(spark, source_dir)
    wh = Warehouse(spark, new_run_root(spark, "daily-full"))
    result = refresh_daily_window(wh, build.enriched, None, None,
                                  settings.AS_OF, settings.RUN_TS, days=None, strict=False)
    return _version_of(wh, result)


def client_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the client mart over all history."""
    build = derive_facts(spark, source_dir)
    wh = Warehouse(spark, new_run_root(spark, "client-mart"))
    result = refresh_client_stats(wh, build.facts, build.dim_client, settings.RUN_TS, strict=False)
    return _version_of(wh, result)


def client_stats_rows(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """The published client mart, or for a landing folder its rows as a plan (no write)."""
    if isinstance(source, Warehouse):
        return source.read_published("client_stats")
    build = derive_facts(spark, source)
    return client_rows(build.facts, build.dim_client, settings.RUN_TS)


def daily_full_rows(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """The fully rebuilt daily mart as a plan (no write)."""
    return daily_groups(tables_of(spark, source).enriched, settings.RUN_TS)


def refresh_daily_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two windowed refreshes: as of 2026-10-05 on what was staged by then,
    then as of the period's last day on everything.  Rows before the second
    window keep the first run's values."""
    wh = Warehouse(spark, new_run_root(spark, "daily-twice"))
    first_as_of, first_run = date(2026, 10, 5), datetime(2026, 10, 6, 6, 0)
    early = derive_facts(spark, source_dir, first_run, staged_before=datetime(2026, 10, 6))
    first = refresh_daily_window(wh, early.enriched, None, None,
                                 first_as_of, first_run, strict=False)
    late = derive_facts(spark, source_dir)
    result = refresh_daily_window(wh, late.enriched, None, None,
                                  settings.AS_OF, settings.RUN_TS, strict=False,
                                  previous=_version_of(wh, first))
    return _version_of(wh, result)


def backfill_versions(facts: DataFrame, dim_client: DataFrame, dim_merchant: DataFrame,
                      first_day: date, last_day: date, days: int = settings.WINDOW_DAYS,
                      run_hour: int = 6) -> DataFrame:
    """Every daily run's mart version at once, with a ``run`` column.

    Run D (first_day <= D <= last_day) sees facts first staged before D + 1
    day and rewrites dates from D - days on, so in version D a date d holds
    what run R = min(D, d + days) computed, and is present once some run has
    reached it (R >= first_day).  Facts are pre-aggregated to one row per
    (date, city, category, staging day) -- a size set by the calendar, not by
    the payment count -- and each such row is expanded to the versions that
    include it.
    """
    enriched = enrich(facts.select("tx_date", "client_id", "merchant_id", "status", "amount_rub",
                                   "staged_at"), dim_client, dim_merchant)
    success_rub = F.when(is_success(), F.col("amount_rub"))
    partial = enriched.groupBy("tx_date", "city", "category",
                               F.to_date("staged_at").alias("staged_day")).agg(
        F.count(F.lit(1)).alias("tx_total"),
        F.count_if(is_success()).alias("tx_success"),
        F.count_if(is_declined()).alias("tx_declined"),
        F.sum(success_rub).alias("_success_sum"),
        F.count(success_rub).alias("_success_n"))
    first, last = schemas.date_literal(first_day), schemas.date_literal(last_day)
    reach = F.date_add("tx_date", days)
    usable = partial.where((F.col("staged_day") <= reach) & (reach >= first)
                           & (F.col("staged_day") <= last))
    one_day = F.make_dt_interval(F.lit(1))
    expanded = usable.select(
        "*", F.explode(F.sequence(F.greatest(first, F.col("staged_day")), last, one_day)).alias("run"))
    versions = expanded.groupBy("run", F.col("tx_date").alias("report_date"), "city", "category").agg(
        F.sum("tx_total").alias("tx_total"), F.sum("tx_success").alias("tx_success"),
        F.sum("tx_declined").alias("tx_declined"), F.sum("_success_sum").alias("_success_sum"),
        F.sum("_success_n").alias("_success_n"))
    writer_run = F.least(F.col("run"), F.date_add("report_date", days))
    updated = F.make_timestamp_ntz(F.year(F.date_add(writer_run, 1)), F.month(F.date_add(writer_run, 1)),
                                   F.dayofmonth(F.date_add(writer_run, 1)), F.lit(run_hour),
                                   F.lit(0), F.lit(0))
    return finish_daily(versions, updated, keep=("run",))


def _last_backfilled(wh: Warehouse, first_day: date, last_day: date) -> date | None:
    """The last day of a period for which a backfill has written a version."""
    table = "daily_city_category"
    days = []
    for name in wh.fs.list_names(f"{wh.path(table)}/_written"):
        folder = wh.fs.read_text(f"{wh.path(table)}/_written/{name}") or ""
        if "run=" in folder:
            days.append(date.fromisoformat(folder.partition("run=")[2].strip()))
    return max((day for day in days if first_day <= day <= last_day), default=None)


def backfill_daily(wh: Warehouse, facts: DataFrame, dim_client: DataFrame, dim_merchant: DataFrame,
                   first_day: date, last_day: date, days: int = settings.WINDOW_DAYS,
                   run_hour: int = 6) -> int:
    """Replay the windowed refresh once per day, as after an outage.

    ``facts`` must carry ``staged_at`` (when each payment was first staged).
    All runs not yet written are computed in one job (:func:`backfill_versions`)
    and written as one folder per run; then, in run order, each version whose
    key check passes is published by its marker file.  A stopped backfill
    resumes from the first run without a written version.  Returns the number
    of the last run written.
    """
    table = "daily_city_category"
    version = max(wh.current_version(table) or 0, (wh.latest_written(table) or (0,))[0])
    done = _last_backfilled(wh, first_day, last_day)
    resume_from = done + timedelta(days=1) if done else first_day
    if resume_from > last_day:
        return version
    versions = backfill_versions(facts, dim_client, dim_merchant, first_day, last_day, days,
                                 run_hour).where(F.col("run") >= schemas.date_literal(resume_from))
    batch = f"backfill-{uuid.uuid4().hex[:8]}"
    n = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    versions.repartitionByRange(n, "run").write.mode("errorifexists").partitionBy("run") \
        .parquet(f"{wh.path(table)}/{batch}")
    written = wh.spark.read.parquet(f"{wh.path(table)}/{batch}")
    bad_runs = {r["run"] for r in written.where(
        F.col("report_date").isNull() | F.col("city").isNull() | F.col("category").isNull())
        .select("run").distinct().collect()}
    duplicate_runs = {r["run"] for r in written.groupBy("run", *DAILY_KEY).count()
                      .where(F.col("count") > 1).select("run").distinct().collect()}
    index = version
    day = resume_from
    while day <= last_day:
        index += 1
        folder = f"{batch}/run={day.isoformat()}"
        wh.fs.write_text(f"{wh.path(table)}/_written/{index:06d}", folder)
        if day not in bad_runs and day not in duplicate_runs:
            wh.fs.write_text(f"{wh.path(table)}/_published/{index:06d}", folder)
        day += timedelta(days=1)
    return index


def backfill_daily_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily windowed refreshes for every day of the period, from an empty mart.

    Returns the mart after the last run.
    """
    build = derive_facts(spark, source_dir, keep_staged_at=True)
    wh = Warehouse(spark, new_run_root(spark, "daily-backfill"))
    backfill_daily(wh, build.facts, build.dim_client, build.dim_merchant,
                   settings.PERIOD_START, settings.AS_OF)
    return latest_daily_rows(wh)


def check_mart_key(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Groups of the fully rebuilt daily mart whose date, city or category is NULL."""
    rows = daily_full_rows(spark, source)
    any_null = F.col("report_date").isNull() | F.col("city").isNull() | F.col("category").isNull()
    return rows.where(any_null).select("report_date", "city", "category", "tx_total")


def top_clients(spark: SparkSession, source: str | Warehouse, k: int = 10) -> DataFrame:
    """The k clients with the largest successful spend (ties: smaller id)."""
    stats = client_stats_rows(spark, source)
    return stats.orderBy(F.desc("total_rub"), F.asc("client_id")).limit(k) \
        .select("client_id", "full_name", "city", "segment", "tx_count", "total_rub")


def client_rank_in_city(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Rank of every client within its city by successful spend (1, 1, 3 on ties).

    Ranked by range partitioning rather than a window per city, so one large
    city is spread over many tasks.
    """
    from tallystar.operators.ids import rank_within

    stats = client_stats_rows(spark, source).select("client_id", "city", "total_rub")
    ranked = rank_within(stats, ["city"], "total_rub", ["client_id"], name="city_rank")
    return ranked.select("client_id", "city", "total_rub",
                         F.col("city_rank").cast(T.IntegerType()).alias("city_rank"))
