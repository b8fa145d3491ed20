"""Erasing clients who asked to be forgotten.

Rows of a client lie in many files, replaced ones and older versions among them.  So an erasure
writes the warehouse anew, under another root, from the current rows of all
other clients.  Passes go on there, and whoever owns the old root removes it.  The new
warehouse remembers the ids, and leaves out such rows whatever is loaded later.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import schemas
from tallystar.operators.checks import key_check
from tallystar.plans import settings
from tallystar.plans.facts import _warehouse_with_dimensions, load_facts
from tallystar.plans.history import apply_export
from tallystar.plans.marts import refresh_client_stats, refresh_daily_window
from tallystar.plans.serving import clustered, export_increment
from tallystar.plans.staging import stage_files
from tallystar.session import new_run_root
from tallystar.sources import landed
from tallystar.storage import Warehouse

# Tables copied row by row, with their partition column and order; staging keeps a list of its files.
# Facts are read from files of single dates, and so come to few files without being dealt anew.
COPIED = {
    "dim_client": ((), None), "dim_merchant": ((), None),
    "fact_transactions": (("tx_date",), None), "transactions_wide": (("tx_month",), clustered),
    "fact_quarantine": ((), None), "staging_clean": ((), None),
    "message_quarantine": ((), None), "messages_replayed": ((), None),
}
# Tables that name payments only, with the table that tells whose they are.
BY_PAYMENT = {"quarantine_released": "fact_quarantine", "staging_quarantine": "transactions_raw"}
REPORTED = {"transactions_raw": None, "dim_client": None, "fact_transactions": "amount_rub", "fact_quarantine": None,
            "transactions_wide": "amount_rub", "client_stats": "total_rub", "daily_city_category": "sum_rub"}


def newest(wh: Warehouse, table: str) -> DataFrame:
    """The current rows of any table; of a mart or the history the newest version, published or not."""
    written = wh.latest_written(table)
    return wh.read(table) if written is None else wh.read_path(written[1], wh.schema_of(table))


def erase(wh: Warehouse, client_ids: Collection[int], root: str, run_ts: datetime) -> Warehouse:
    """A new warehouse under ``root``, a folder not yet in use, without any row of these clients.

    Other rows stay as they are, and the daily mart is computed anew from the
    facts left.  Clients erased earlier stay erased.  The old warehouse isn't touched: after a stop, start again
    with another root.  Streams begin anew in the new warehouse, whose
    tables take no payment twice.
    """
    new = Warehouse(wh.spark, root)
    if new.fs.exists(root):
        raise FileExistsError(root)
    ids = wh.spark.createDataFrame([(int(c),) for c in client_ids], schemas.SIDE_TABLES["erased_clients"])
    for table in ("transactions_raw", *COPIED):
        if wh.added_columns(table):
            new.add_columns(table, wh.added_columns(table))
    new.append("erased_clients", ids.unionByName(wh.read("erased_clients")).distinct())
    staged_files = {name for load in wh.loads("transactions_raw")
                    for name in (wh.fs.read_text(f"{load}/_files") or "").split("\n") if name}
    if wh.has_data("transactions_raw"):
        new.append("transactions_raw", wh.read("transactions_raw"), folder="load=kept")
        new.fs.write_text(f"{new.path('transactions_raw')}/load=kept/_files", "\n".join(sorted(staged_files)))
    for table, (partition, prepare) in COPIED.items():
        if wh.has_data(table):
            new.append(table, wh.read(table), partition_by=partition, prepare=prepare)
    for table, payments in BY_PAYMENT.items():
        if wh.has_data(table):
            new.append(table, wh.read(table).join(new.read(payments).select("tx_id"), "tx_id", "left_semi"))
    if wh.latest_written("client_history"):
        new.publish("client_history", newest(wh, "client_history"))
    if wh.latest_written("client_stats"):
        new.publish("client_stats", newest(wh, "client_stats"), checks=[key_check(("client_id",))], strict=False)
    if wh.latest_written("daily_city_category"):
        refresh_daily_window(new, new.read("fact_transactions"), new.read("dim_client"), new.read("dim_merchant"),
                             run_ts.date(), run_ts, days=None, strict=False)
    return new


def erasure_report(before: Warehouse, after: Warehouse) -> DataFrame:
    """Rows of each table before and after an erasure, and the successful roubles left."""
    report = None
    for table, money in REPORTED.items():
        counted = F.col("status") == "success" if money == "amount_rub" else F.lit(True)
        left = F.lit(None) if money is None else F.coalesce(F.sum(F.when(counted, F.col(money))), F.lit(0))
        count = F.count(F.lit(1))
        row = newest(before, table).agg(count.alias("rows_before")).join(
            newest(after, table).agg(count.alias("rows_after"), left.cast(schemas.MONEY_38).alias("success_rub_after")))
        row = row.select(F.lit("quarantine" if table == "fact_quarantine" else table).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def erase_clients(spark: SparkSession, source_dir: str, client_ids: Collection[int] = (1, 2, 3)) -> DataFrame:
    """Fill a warehouse, erase some clients from all of it, and report what is left in each table."""
    wh = _warehouse_with_dimensions(spark, source_dir, "before-erasure")
    stage_files(wh, [landed.input_path(source_dir, "transactions_raw")])
    apply_export(wh, landed.client_export(spark, source_dir))
    dims = wh.read("dim_client"), wh.read("dim_merchant")
    load_facts(wh, wh.read("transactions_raw"), *dims, settings.RUN_TS)
    facts = wh.read("fact_transactions")
    export_increment(wh, facts, *dims, settings.RUN_TS)
    refresh_client_stats(wh, facts, dims[0], settings.RUN_TS, strict=False)
    refresh_daily_window(wh, facts, *dims, settings.AS_OF, settings.RUN_TS, days=None, strict=False)
    return erasure_report(wh, erase(wh, client_ids, new_run_root(spark, "erased"), settings.RERUN_TS))
