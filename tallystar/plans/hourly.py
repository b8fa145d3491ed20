"""One full hourly pass of the warehouse, and mart publication with checks.

Stages run in order from staging to the serving table.  Every check returns
a verdict, or stops the run where the caller asks for that, and each mart is published only when
its own key check passes, so readers never see a mart that failed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.plans import settings
from tallystar.plans.dimensions import load_client_dimension, load_merchant_dimension
from tallystar.plans.facts import load_arrivals
from tallystar.plans.marts import latest_daily_rows, refresh_client_stats, refresh_daily_window
from tallystar.plans.passlog import PassLog
from tallystar.plans.serving import export_loaded
from tallystar.plans.staging import stage_files
from tallystar.session import new_run_root
from tallystar.sources import landed
from tallystar.storage import CheckFailed, Warehouse
from tallystar.streaming.messages import stream_messages

STEPS = {  # with the table that each fills
    "stage_transactions": "transactions_raw", "load_dim_client": "dim_client", "load_dim_merchant": "dim_merchant",
    "load_fact_quarantine": "fact_transactions", "daily_city_category": "daily_city_category",
    "client_stats": "client_stats", "load_wide": "transactions_wide"}
CHECKS_SCHEMA = "check_name string, ok boolean, detail string"


def run_hourly(wh: Warehouse, source_dir: str, as_of: date = settings.AS_OF,
               run_ts: datetime = settings.RUN_TS, stop_on: Collection[str] = (), messages: DataFrame | None = None,
               on_written: Callable[[str], None] = lambda step: None) -> list[tuple[str, bool, str]]:
    """Stage, load dimensions and facts, refresh both marts, export; return verdicts.

    A scheduler passes the current date and time as ``as_of`` and ``run_ts``;
    later passes have later times.  Finished steps and their verdicts are logged: a pass that
    is started again with the same ``run_ts`` goes on from its first
    unfinished step, which may have written its rows and doesn't repeat them.
    ``stop_on`` names checks that end the run with an error when they fail, so
    that the steps after them don't start.  ``messages`` is a stream of broker messages to stage
    as well.  ``on_written`` is called when a step has written its rows, before it is logged.
    """
    spark = wh.spark
    log = PassLog(wh, run_ts)
    log.begin()
    verdicts = []

    def check(name: str, ok: bool, detail: str) -> None:
        verdicts.append((name, ok, detail))
        if not ok and name in stop_on:
            raise CheckFailed(f"{name}: {detail}")

    def total(rows: DataFrame, column: str):
        return rows.agg(F.coalesce(F.sum(column), F.lit(0)).cast(schemas.MONEY_38)).first()[0]

    def dims() -> tuple[DataFrame, DataFrame]:
        return wh.read("dim_client"), wh.read("dim_merchant")

    def stage() -> None:
        stage_files(wh, [landed.input_path(source_dir, "transactions_raw")])
        if messages is not None:
            stream_messages(wh, messages)

    def load() -> dict:
        # Only files staged since the last pass are read.
        taken = {name for _, record in log.passes("load_fact_quarantine") for name in record["files"]}
        files = [name for name in wh.stored_files("transactions_raw") if name not in taken]
        columns = wh.schema_of("transactions_raw")
        staged = spark.read.schema(columns).parquet(*files) if files else wh.empty(columns)
        found = load_arrivals(wh, staged, *dims(), run_ts, lambda orphans: check(
            "foreign_keys", orphans == 0, f"{orphans} staged payments with orphaned keys"))
        fact_rows = wh.read("fact_transactions").count()
        staged_ids = fact_rows + found.waiting + found.lost
        check("fact_counts", staged_ids == fact_rows, f"staged ids {staged_ids}, fact rows {fact_rows}")
        return {"files": files}

    def refresh_daily() -> None:
        refresh_daily_window(wh, wh.read("fact_transactions"), *dims(), as_of, run_ts, strict=False)

    def refresh_clients() -> None:
        facts = wh.read("fact_transactions")
        clients = refresh_client_stats(wh, facts, wh.read("dim_client"), run_ts, strict=False)
        daily_rows = latest_daily_rows(wh)
        fact_total = total(facts.where(F.col("status") == "success"), "amount_rub")
        daily_total = total(daily_rows, "sum_rub")
        client_total = total(wh.read_path(clients.path, schemas.CLIENT_STATS), "total_rub")
        check("mart_sums", fact_total == daily_total == client_total,
              f"fact {fact_total}, daily {daily_total}, clients {client_total}")
        null_groups = daily_rows.where(F.col("report_date").isNull() | F.col("city").isNull()
                                       | F.col("category").isNull()).count()
        published = wh.current_version("daily_city_category") == wh.latest_written("daily_city_category")[0]
        check("mart_key", null_groups == 0, f"{null_groups} daily groups with a NULL key part; "
              f"daily mart {'published' if published else 'held back'}")

    def export() -> None:
        facts = wh.read("fact_transactions")
        exports = [at for at, _ in log.passes("load_wide")]
        export_loaded(wh, facts, *dims(), run_ts, exports[-1] if exports else None)
        fact_rows, wide_rows = facts.count(), wh.read("transactions_wide").count()
        check("export_counts", fact_rows == wide_rows, f"fact rows {fact_rows}, wide rows {wide_rows}")

    steps = (stage, lambda: load_client_dimension(wh, landed.client_export(spark, source_dir)),
             lambda: load_merchant_dimension(wh, landed.merchant_export(spark, source_dir)),
             load, refresh_daily, refresh_clients, export)
    for name, step in zip(STEPS, steps, strict=True):
        done = log.read(name)
        if done is not None:
            verdicts += [tuple(found) for found in done["checks"]]
            continue
        earlier = len(verdicts)
        record = step()
        on_written(name)
        log.finish(name, {**(record if isinstance(record, dict) else {}), "checks": verdicts[earlier:]})
    return verdicts


def warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """One full pass from empty targets; one verdict row per check."""
    wh = Warehouse(spark, new_run_root(spark, "hourly"))
    return spark.createDataFrame(run_hourly(wh, source_dir), CHECKS_SCHEMA)


class Stopped(Exception):
    """A pass was stopped on purpose."""


def resume_stopped_pass(spark: SparkSession, source_dir: str) -> DataFrame:
    """A rehearsal of failures: a pass that is stopped in each step, after its rows are written, and resumed.

    One row per step: the attempt that finished it, and what its table holds in the end.
    """
    wh = Warehouse(spark, new_run_root(spark, "resumed"))
    written, finished, attempt = set(), {}, 0

    def stop(step: str) -> None:
        if step not in written:
            written.add(step)
            raise Stopped(step)
        finished[step] = attempt

    while len(finished) < len(STEPS):
        attempt += 1
        try:
            run_hourly(wh, source_dir, on_written=stop)
        except Stopped:
            continue
    rows = []
    sums = {"load_fact_quarantine": "amount_rub", "load_wide": "amount_rub", "daily_city_category": "sum_rub",
            "client_stats": "total_rub"}
    for step, table in STEPS.items():
        in_mart = table in schemas.LAYERS["mart"]
        stored = wh.read_path(wh.latest_written(table)[1], wh.schema_of(table)) if in_mart else wh.read(table)
        amount = F.lit(None)
        if step in sums:
            counted = F.lit(True) if in_mart else F.col("status") == "success"
            amount = F.coalesce(F.sum(F.when(counted, F.col(sums[step]))), F.lit(0))
        rows.append((step, finished[step], *stored.agg(F.count(F.lit(1)), amount.cast(schemas.MONEY_38)).first()))
    return spark.createDataFrame(rows, "stage string, finished_in int, n_rows bigint, success_rub decimal(38,2)")


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh and publish both marts; report what readers see afterwards.

    The client mart is published after its key check.  The daily mart is
    published only when no group has a NULL key part; otherwise it is held
    back and readers keep the previous (here: empty) version.
    """
    from tallystar.plans.facts import derive_facts

    build = derive_facts(spark, source_dir)
    wh = Warehouse(spark, new_run_root(spark, "publish"))
    outcomes = [
        refresh_client_stats(wh, build.facts, build.dim_client, settings.RUN_TS, strict=False),
        refresh_daily_window(wh, build.facts, build.dim_client, build.dim_merchant,
                             settings.AS_OF, settings.RUN_TS, strict=False),
    ]
    rows = []
    for o in outcomes:
        visible = wh.read_published(o.table).count()
        rows.append((o.table, o.version, o.published, o.rows, visible,
                     f"{o.failures} rows fail the key check" if o.failures else ""))
    return spark.createDataFrame(
        rows, "mart string, version int, published boolean, written_rows bigint, "
              "visible_rows bigint, failures string")
