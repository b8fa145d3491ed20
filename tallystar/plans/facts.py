"""The fact table: staged payments with their date and rouble amount.

A load takes staged rows (one per ``tx_id``, its earliest-loaded row), adds
``tx_date`` and ``amount_rub``, checks both foreign keys, and appends.  Rows
whose non-NULL client or merchant key is missing from its dimension are
orphans: the strict load writes nothing when any exist, the quarantine load
diverts them and writes the rest.  NULL keys are not orphans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.functions.money import DEFAULT_RATES, to_roubles
from tallystar.operators.dedup import first_per_key
from tallystar.operators.keyed import above_watermark, fingerprint, insert_if_absent, sendable, within_range
from tallystar.plans import settings
from tallystar.plans.dimensions import load_client_dimension, load_merchant_dimension
from tallystar.session import new_run_root, stored
from tallystar.sources import landed
from tallystar.storage import CheckFailed, Warehouse


def _one_per_payment(staged: DataFrame, order: Column) -> DataFrame:
    """The first staged row of each tx_id; ids with several rows are found first, so that others needn't be shuffled."""
    several = stored(staged.groupBy(F.col("tx_id").alias("_several")).count().where(F.col("count") > 1).select("_several"),
                     "repeated-payments")
    repeated = staged["tx_id"].eqNullSafe(several["_several"])
    return staged.join(several, repeated, "left_anti").unionByName(
        first_per_key(staged.join(several, repeated, "left_semi"), ["tx_id"], [order]))


def earliest_staged(staged: DataFrame) -> DataFrame:
    """One staged row per tx_id: the one with the earliest ``loaded_at``."""
    return _one_per_payment(staged, F.col("loaded_at").asc_nulls_last())


def latest_staged(staged: DataFrame) -> DataFrame:
    """One staged row per tx_id: the one with the latest ``loaded_at``."""
    return _one_per_payment(staged, F.col("loaded_at").desc_nulls_last())


def as_fact_rows(batch: DataFrame, run_ts, rates=DEFAULT_RATES, keep=()) -> DataFrame:
    """Staged columns plus ``tx_date`` and ``amount_rub``; ``loaded_at`` = run time.

    ``run_ts`` is a datetime or a timestamp column (a stream's batch time);
    ``keep`` names extra columns to carry along.
    """
    loaded = run_ts if not isinstance(run_ts, datetime) else schemas.ts_literal(run_ts)
    return batch.select(
        "tx_id", "client_id", "merchant_id", "tx_ts",
        F.to_date("tx_ts").alias("tx_date"),
        "amount", "currency",
        to_roubles("amount", "currency", rates).alias("amount_rub"),
        "status",
        loaded.alias("loaded_at"),
        *schemas.later_columns(batch), *keep,
    )


def flag_orphans(batch: DataFrame, dim_client: DataFrame, dim_merchant: DataFrame,
                 client_cols=(), merchant_cols=()) -> DataFrame:
    """Add ``missing``: 'client', 'merchant', 'both' or NULL for a clean row.

    ``client_cols`` and ``merchant_cols`` name dimension attributes to add in
    the same joins.

    No join hints: Spark broadcasts a dimension only when its size check
    (the planner's estimate, then adaptive execution's measured shuffle
    size) puts it under the broadcast threshold, and otherwise shuffles,
    splitting a hot client's partition when it is skewed.
    """
    clients = dim_client.select("client_id", *client_cols, F.lit(True).alias("_client_known"))
    merchants = dim_merchant.select("merchant_id", *merchant_cols, F.lit(True).alias("_merchant_known"))
    joined = batch.join(clients, "client_id", "left").join(merchants, "merchant_id", "left")
    no_client = F.col("client_id").isNotNull() & F.col("_client_known").isNull()
    no_merchant = F.col("merchant_id").isNotNull() & F.col("_merchant_known").isNull()
    missing = (F.when(no_client & no_merchant, F.lit("both"))
               .when(no_client, F.lit("client"))
               .when(no_merchant, F.lit("merchant")))
    return joined.withColumn("missing", missing).drop("_client_known", "_merchant_known") \
        .select(*batch.columns, *client_cols, *merchant_cols, "missing")


def unknown_keys(rows: DataFrame, dim_client: DataFrame, dim_merchant: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Client and merchant ids of the rows that are missing from their dimension."""
    return tuple(stored(rows.select(key).dropna().distinct().join(dim.select(key), key, "left_anti"), "unknown-keys")
                 for key, dim in (("client_id", dim_client), ("merchant_id", dim_merchant)))


def flag_unknown(batch: DataFrame, unknown: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Add ``missing`` as :func:`flag_orphans` does, from the unknown keys.

    These are few where the dimensions are complete, so that large dimensions
    don't make the payments move.
    """
    clients, merchants = (ids.withColumn(f"_no_{name}", F.lit(True)) for ids, name in zip(unknown, ("client", "merchant")))
    joined = batch.join(clients, "client_id", "left").join(merchants, "merchant_id", "left")
    missing = (F.when(F.col("_no_client") & F.col("_no_merchant"), F.lit("both"))
               .when(F.col("_no_client"), F.lit("client"))
               .when(F.col("_no_merchant"), F.lit("merchant")))
    return joined.select(*batch.columns, missing.alias("missing"))


@dataclass
class FactBuild:
    """Facts with the dimensions they were checked against.

    ``enriched`` holds the facts that match both dimensions, with the client's
    city and segment and the merchant's category.
    """

    facts: DataFrame
    enriched: DataFrame
    dim_client: DataFrame
    dim_merchant: DataFrame


def enrich(facts: DataFrame, dim_client: DataFrame, dim_merchant: DataFrame,
           client_cols=("city",), merchant_cols=("category",)) -> DataFrame:
    """Inner-join facts to both dimensions (NULL or unknown keys drop out)."""
    clients = dim_client.select("client_id", *client_cols)
    merchants = dim_merchant.select("merchant_id", *merchant_cols)
    return facts.join(clients, "client_id").join(merchants, "merchant_id")


def tables_of(spark: SparkSession, source: str | Warehouse) -> FactBuild:
    """The stored tables of a warehouse or, for a landing folder, what a load from it would store."""
    if not isinstance(source, Warehouse):
        return derive_facts(spark, source)
    facts, dim_client, dim_merchant = (source.read(t) for t in ("fact_transactions", "dim_client", "dim_merchant"))
    return FactBuild(facts, enrich(facts, dim_client, dim_merchant, ("city", "segment")), dim_client, dim_merchant)


def derive_facts(spark: SparkSession, source_dir: str, run_ts: datetime = settings.RUN_TS,
                 staged_before: datetime | None = None, keep_staged_at: bool = False) -> FactBuild:
    """The facts a quarantine load into an empty table would write, as a plan.

    ``staged_before`` limits the staged rows to those loaded before a time,
    which is what an earlier hourly run had seen; ``keep_staged_at`` adds
    when each payment was first staged.  The dimensions are stored first: a
    join to a stored table can be split where one client holds many payments.
    Keys are checked apart, so that facts alone need no join to a large dimension.
    """
    staged = landed.staged_payments(spark, source_dir)
    if staged_before is not None:
        staged = staged.where(F.col("loaded_at") < schemas.ts_literal(staged_before))
    wh = _warehouse_with_dimensions(spark, source_dir, "dimensions")
    dim_client, dim_merchant = wh.read("dim_client"), wh.read("dim_merchant")
    first = earliest_staged(staged).withColumn("staged_at", F.col("loaded_at"))
    keep = ("staged_at",) if keep_staged_at else ()
    rows = as_fact_rows(first, run_ts, keep=keep)
    known = flag_unknown(rows, unknown_keys(staged, dim_client, dim_merchant)) \
        .where(F.col("missing").isNull()).drop("missing")
    enriched = enrich(rows, dim_client, dim_merchant, ("city", "segment"), ("category",)) \
        .select(*rows.columns, "city", "segment", "category")
    return FactBuild(known, enriched, dim_client, dim_merchant)



# -- writers -----------------------------------------------------------------

@dataclass
class LoadResult:
    batch: DataFrame
    appended: int
    quarantined: int
    watermark: int


def by_date_ranges(df: DataFrame) -> DataFrame:
    """Range-partition on (tx_date, tx_id) before a date-partitioned write.

    Each task then holds a contiguous slice of dates, so a date folder gets a
    few large files instead of one small file per task, and a busy date is
    still split over several tasks.  Without a fixed number of partitions, adaptive
    execution merges small ones, so an hour's rows make few files.
    """
    return df.repartitionByRange("tx_date", "tx_id")


def _write_split(wh: Warehouse, flagged: DataFrame, quarantine_orphans: bool) -> tuple[int, int]:
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        orphans = flagged.where(F.col("missing").isNotNull())
        if not quarantine_orphans:
            found, report = wh.store_failures(
                orphans.select("tx_id", "client_id", "merchant_id", "missing", F.lit(False).alias("ok")), "orphans")
            if found:
                raise CheckFailed(f"{found} payments with orphaned keys, nothing loaded; see {report}")
            quarantined = 0
        else:
            fresh = insert_if_absent(orphans, wh.read("fact_quarantine"), ["tx_id"])
            quarantined = wh.append("fact_quarantine", fresh)
        clean = flagged.where(F.col("missing").isNull()).drop("missing")
        appended = wh.append("fact_transactions", clean, partition_by=("tx_date",),
                             prepare=by_date_ranges)
        return appended, quarantined
    finally:
        flagged.unpersist()


def load_facts(wh: Warehouse, staged: DataFrame, dim_client: DataFrame, dim_merchant: DataFrame,
               run_ts: datetime, quarantine_orphans: bool = True,
               use_watermark: bool = True, rates=DEFAULT_RATES) -> LoadResult:
    """One hourly fact load.

    With ``use_watermark`` the target's largest tx_id is read once and only
    higher ids are taken (late low ids are skipped); without it every id not
    yet in the fact table is inserted (catch-up).  Each id comes from its
    earliest-loaded staged row.  Orphans are quarantined, or abort the whole
    load when ``quarantine_orphans`` is false.
    """
    target = wh.read("fact_transactions")
    watermark = wh.watermark("fact_transactions") if use_watermark else 0
    fresh = above_watermark(staged, watermark) if use_watermark \
        else insert_if_absent(staged, target, ["tx_id"], range_key="tx_id")
    batch = as_fact_rows(earliest_staged(fresh), run_ts, rates)
    flagged = flag_unknown(batch, unknown_keys(fresh, dim_client, dim_merchant))
    appended, quarantined = _write_split(wh, flagged, quarantine_orphans)
    return LoadResult(batch, appended, quarantined, watermark)


def waiting_payments(wh: Warehouse) -> DataFrame:
    """Quarantined payments that are not in the fact table, each by its earliest row."""
    rows = wh.read("fact_quarantine").join(wh.read("quarantine_released"), "tx_id", "left_anti")
    added = [F.col(name).desc_nulls_last() for name in schemas.later_columns(rows)]  # filled in by later rows
    return first_per_key(rows, ["tx_id"], [F.col("loaded_at").asc_nulls_last(), *added])


def release(wh: Warehouse, payments: DataFrame, run_ts: datetime) -> int:
    """Note that quarantined payments no longer wait; returns how many did."""
    ids = payments.select("tx_id", schemas.ts_literal(run_ts).alias("released_at")).distinct()
    return wh.append("quarantine_released", insert_if_absent(ids, wh.read("quarantine_released"), ["tx_id"]))


@dataclass
class Arrivals:
    """Outcome of a load: facts added, payments that wait for a key, and staged ids that are in neither place."""

    appended: int
    waiting: int
    lost: int


def load_arrivals(wh: Warehouse, staged: DataFrame, dim_client: DataFrame, dim_merchant: DataFrame, run_ts: datetime,
                  check_orphans: Callable[[int], None] = lambda found: None) -> Arrivals:
    """Load newly staged rows, whatever their ids, and waiting payments whose keys are known by now.

    Each payment comes once, from its earliest row.  Rows of payments that are
    facts already change nothing, so a load can be repeated after a failure.  `check_orphans`
    gets the number of payments with unknown keys before anything is written.
    """
    staged = staged.where(F.col("tx_id").isNotNull())
    waited = stored(waiting_payments(wh).drop("missing").withColumn("loaded_at", schemas.ts_literal(run_ts)), "waiting")
    new = insert_if_absent(staged, wh.read("fact_transactions"), ["tx_id"], range_key="tx_id")
    keys = new.select("client_id", "merchant_id").unionByName(waited.select("client_id", "merchant_id"))
    fresh = as_fact_rows(earliest_staged(new).join(waited.select("tx_id"), "tx_id", "left_anti"), run_ts)
    both = fresh.withColumn("waited", F.lit(False)).unionByName(
        waited.withColumn("waited", F.lit(True)), allowMissingColumns=True)
    flagged = flag_unknown(both, unknown_keys(keys, dim_client, dim_merchant)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        orphans = flagged.where(F.col("missing").isNotNull())
        waiting = orphans.count()
        check_orphans(waiting)
        wh.append("fact_quarantine", insert_if_absent(orphans.where(~F.col("waited")).drop("waited"),
                                                      wh.read("fact_quarantine"), ["tx_id"]))
        clean = flagged.where(F.col("missing").isNull()).drop("missing")
        released = clean.where("waited").drop("waited")
        # Few, but their ids may be old: they are looked up apart from the new ones.
        loaded = clean.where(~F.col("waited")).drop("waited").unionByName(
            insert_if_absent(released, wh.read("fact_transactions"), ["tx_id"], range_key="tx_id"))
        appended = wh.append("fact_transactions", loaded, partition_by=("tx_date",), prepare=by_date_ranges)
        release(wh, released, run_ts)
    finally:
        flagged.unpersist()
    loaded = within_range(wh.read("fact_transactions").select("tx_id"), staged, "tx_id")
    lost = staged.select("tx_id").distinct().join(loaded, "tx_id", "left_anti") \
        .join(wh.read("fact_quarantine"), "tx_id", "left_anti").count()
    return Arrivals(appended, waiting, lost)


def _warehouse_with_dimensions(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    wh = Warehouse(spark, new_run_root(spark, label))
    load_client_dimension(wh, landed.client_export(spark, source_dir))
    load_merchant_dimension(wh, landed.merchant_export(spark, source_dir))
    return wh



def load_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict load into an empty fact table: all rows or, with any orphan, none.

    Returns the batch as it is (or would be) appended; the write happens only
    when the foreign-key check passes.
    """
    wh = _warehouse_with_dimensions(spark, source_dir, "load-fact")
    staged = landed.staged_payments(spark, source_dir)
    try:
        result = load_facts(wh, staged, wh.read("dim_client"), wh.read("dim_merchant"),
                            settings.RUN_TS, quarantine_orphans=False)
        return result.batch
    except CheckFailed:
        watermark = wh.watermark("fact_transactions")
        return as_fact_rows(earliest_staged(above_watermark(staged, watermark)), settings.RUN_TS)


def load_fact_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine load of all staged payments into an empty fact table."""
    wh = _warehouse_with_dimensions(spark, source_dir, "load-fact-q")
    staged = landed.staged_payments(spark, source_dir)
    dims = wh.read("dim_client"), wh.read("dim_merchant")
    load_facts(wh, staged, *dims, settings.RUN_TS)
    return wh.read("fact_transactions")


def _two_watermark_runs(spark: SparkSession, source_dir: str, label: str):
    """An empty fact table loaded by the earlier hourly run, then the closing one."""
    wh = _warehouse_with_dimensions(spark, source_dir, label)
    staged = landed.staged_payments(spark, source_dir)
    dims = wh.read("dim_client"), wh.read("dim_merchant")
    early = staged.where(F.col("loaded_at") < schemas.ts_literal(settings.FIRST_RUN_CUTOFF))
    load_facts(wh, early, *dims, settings.FIRST_RUN_CUTOFF)
    second = load_facts(wh, staged, *dims, settings.RUN_TS)
    return wh, staged, dims, second


def load_fact_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two hourly watermark loads; returns what the second one appended."""
    wh, _, _, second = _two_watermark_runs(spark, source_dir, "fact-increment")
    return wh.read("fact_transactions").where(F.col("tx_id") > F.lit(second.watermark))


def catch_up_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """After two watermark runs, insert every staged id still missing.

    Ignores the watermark, so late low ids land.
    Returns the rows this run inserted.
    """
    wh, staged, dims, _ = _two_watermark_runs(spark, source_dir, "catch-up")
    load_facts(wh, staged, *dims, settings.RERUN_TS, use_watermark=False)
    return wh.read("fact_transactions").where(
        F.col("loaded_at") == schemas.ts_literal(settings.RERUN_TS))



# -- merging later versions ------------------------------------------------------

SOURCE_COLUMNS = ("client_id", "merchant_id", "tx_ts", "amount", "currency", "status")


def merge_into_facts(wh: Warehouse, staged: DataFrame, dim_client: DataFrame,
                     dim_merchant: DataFrame, run_ts: datetime) -> list[str]:
    """Give each staged payment in the fact table its latest staged version.

    A payment whose latest row differs from its fact takes that row (date and
    roubles recomputed, ``loaded_at`` = the merge's run time); an unchanged
    payment keeps its fact; a new clean payment is inserted; a latest row with an
    orphaned key goes to the quarantine and leaves the payment as it was (or out).
    Only the dates that lose or change a fact are rewritten.  Returns all dates whose
    facts differ now ('null' for none), so that marts can be refreshed from the first of them on.
    """
    latest = flag_unknown(as_fact_rows(latest_staged(staged.where(F.col("tx_id").isNotNull())), run_ts),
                          unknown_keys(staged, dim_client, dim_merchant)).persist(StorageLevel.MEMORY_AND_DISK)
    current = wh.read("fact_transactions").select(
        "tx_id", F.coalesce(F.col("tx_date").cast("string"), F.lit("null")).alias("_old_date"),
        fingerprint(*SOURCE_COLUMNS).alias("_old"))
    clean = latest.where(F.col("missing").isNull()).drop("missing")
    # Ids and fingerprints find the changed payments, so that the others needn't move.
    differing = clean.select("tx_id", fingerprint(*SOURCE_COLUMNS).alias("_new")).join(current, "tx_id", "left") \
        .where(F.col("_old_date").isNull() | (F.col("_old") != F.col("_new"))).select("tx_id", "_old_date")
    ids, few = sendable(stored(differing, "changed-payments"))
    changed = clean.join(ids, "tx_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        orphans = latest.where(F.col("missing").isNotNull())
        wh.append("fact_quarantine",
                  insert_if_absent(orphans, wh.read("fact_quarantine"), ["tx_id", "loaded_at"]))
        # The payment itself is in the fact table and doesn't wait.
        release(wh, orphans.join(current, "tx_id", "left_semi"), run_ts)
        if changed.isEmpty():
            return []
        # At most one value for each day of the calendar.
        dates = [r[0] for r in changed.select("_old_date").where(F.col("_old_date").isNotNull()).distinct().collect()]
        kept = wh.read_partitions("fact_transactions", dates).join(ids, "tx_id", "left_anti")
        new = changed.drop("_old_date")
        # Kept rows that were not shuffled are in order of their dates already.
        merged = wh.conform("fact_transactions", kept.unionByName(by_date_ranges(new) if few else new, allowMissingColumns=True))
        wh.replace_partitions("fact_transactions", merged, dates, (lambda rows: rows) if few else by_date_ranges)
        reached = changed.select(F.coalesce(F.col("tx_date").cast("string"), F.lit("null"))).distinct().collect()
        return sorted({*dates, *(r[0] for r in reached)})
    finally:
        changed.unpersist()
        latest.unpersist()


def merge_status_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine load, then a merge of every staged version into the fact table."""
    wh = _warehouse_with_dimensions(spark, source_dir, "merge-updates")
    staged = landed.staged_payments(spark, source_dir)
    dims = wh.read("dim_client"), wh.read("dim_merchant")
    load_facts(wh, staged, *dims, settings.RUN_TS)
    merge_into_facts(wh, staged, *dims, settings.RERUN_TS)
    return wh.read("fact_transactions")
