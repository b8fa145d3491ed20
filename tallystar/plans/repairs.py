"""Repairing stored data: payment codes in the fact table, and broker messages that could not be staged."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import DEFAULT_RATES, to_roubles
from tallystar.functions.payload import parse_messages, staged_columns
from tallystar.operators.keyed import insert_if_absent
from tallystar.plans import settings
from tallystar.plans.facts import _warehouse_with_dimensions, by_date_ranges, load_facts
from tallystar.session import new_run_root
from tallystar.sources import landed
from tallystar.storage import STREAM_LOAD, Warehouse
from tallystar.streaming.messages import MESSAGE_KEY, kept_messages, staged_from_topic

CURRENCIES = ("RUB", "USD", "EUR")
STATUSES = ("success", "declined", "pending")
REPAIRED = ("currency", "status", "amount_rub")


def known_code(column: str, codes: Sequence[str]) -> Column:
    """The known code that a value is but for ASCII case and surrounding white space, else the value itself."""
    value = F.col(column)
    bare = F.translate(F.btrim(value, F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)
    result = value
    for code in codes:
        result = F.when(bare == code.lower(), F.lit(code)).otherwise(result)
    return result


def _repaired(facts: DataFrame, rates) -> DataFrame:
    """Facts with known codes, the values before as `<name>_before`, and whether a code changed as `broken`."""
    fixed = {"currency": known_code("currency", CURRENCIES), "status": known_code("status", STATUSES)}
    marked = facts.withColumns({f"{name}_before": F.col(name) for name in REPAIRED}).withColumns(fixed)
    broken = ~F.struct("currency", "status").eqNullSafe(F.struct("currency_before", "status_before"))
    return marked.withColumn("broken", broken).withColumn("amount_rub", F.when(
        F.col("broken"), to_roubles("amount", "currency", rates)).otherwise(F.col("amount_rub")))


def repair_codes(wh: Warehouse, rates=DEFAULT_RATES) -> DataFrame:
    """Repair the facts' currencies and statuses and value those payments anew; returns what changed.

    Only dates with such payments are rewritten, all at once.  A correction of the
    marts takes it from there.
    """
    path = new_run_root(wh.spark, "repaired-codes")
    both = [column for name in REPAIRED for column in (F.col(f"{name}_before"), F.col(name).alias(f"{name}_after"))]
    _repaired(wh.read("fact_transactions"), rates).where("broken").select("tx_id", "tx_date", *both).write.parquet(path)
    changes = wh.spark.read.parquet(path)
    # At most one value for each day of the calendar.
    dates = [r[0] for r in changes.select(F.coalesce(F.col("tx_date").cast("string"), F.lit("null"))).distinct().collect()]
    if dates:
        rows = _repaired(wh.read_partitions("fact_transactions", dates), rates)
        wh.replace_partitions("fact_transactions", wh.conform("fact_transactions", rows), dates, by_date_ranges)
    return changes.drop("tx_date")


def repair_payment_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all payments, then repair their codes; the payments that changed, before and after."""
    wh = _warehouse_with_dimensions(spark, source_dir, "repair-codes")
    load_facts(wh, landed.staged_payments(spark, source_dir), wh.read("dim_client"), wh.read("dim_merchant"), settings.RUN_TS)
    return repair_codes(wh)


def waiting_messages(wh: Warehouse) -> DataFrame:
    """Quarantined messages that no replay has staged."""
    return wh.read("message_quarantine").join(wh.read("messages_replayed"), MESSAGE_KEY, "left_anti")


def replay_decimal_commas(wh: Warehouse) -> DataFrame:
    """Stage quarantined messages whose only fault is a decimal comma in the amount; returns the rows added.

    Replayed messages are noted and don't wait any more; all others stay in the
    quarantine.  A payment that is staged already isn't added again.
    """
    amount = F.regexp_replace("payload", r'("amount"\s*:\s*"\d+),(\d{1,2}")', "$1.$2")
    commas = waiting_messages(wh).where(F.col("reason") == "bad_amount").where(amount != F.col("payload"))
    path = new_run_root(wh.spark, "replayed-messages")
    parse_messages(commas.withColumn("payload", amount)).where(F.col("reason").isNull()).write.parquet(path)
    valid = wh.spark.read.parquet(path)
    fresh = insert_if_absent(staged_columns(kept_messages(valid)), wh.read("transactions_raw"), ["tx_id"], range_key="tx_id")
    added = new_run_root(wh.spark, "replayed-payments")
    wh.conform("transactions_raw", fresh).write.parquet(added)
    rows = wh.read_path(added, wh.schema_of("transactions_raw"))
    wh.append("transactions_raw", rows, folder=STREAM_LOAD)
    wh.append("messages_replayed", valid.select(*MESSAGE_KEY))
    return rows


def replay_quarantined_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the payments topic, then replay what its quarantine can give back; the rows added."""
    return replay_decimal_commas(staged_from_topic(spark, source_dir))
