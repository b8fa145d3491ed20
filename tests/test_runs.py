"""Jobs whose output has no fixed form, checked against batch builds or by rule."""

from __future__ import annotations

import pytest

from tallystar.plans import facts, hourly, layout
from tallystar.plans.sql import reference_sql
from tallystar.streaming import aggregates, facts_stream

from tests.fixtures import write_inputs
from tests.reference import duck, rows_of, sql_rows


def test_streamed_fact_load_equals_batch_load(spark, small_dir):
    streamed = facts_stream.stream_increment(spark, small_dir)
    batch = facts.load_fact_quarantine(spark, small_dir)
    assert rows_of(streamed, drop=("loaded_at",)) == rows_of(batch, drop=("loaded_at",))


def test_client_totals_final_state_does_not_depend_on_batches(spark, small_dir):
    got = rows_of(aggregates.stream_client_totals(spark, small_dir))
    assert got == sql_rows(duck(small_dir), reference_sql("stream_client_totals"))


def test_hourly_run_verdicts_on_clean_fixture(spark):
    folder = write_inputs(spark)
    verdicts = {r.check_name: r.ok for r in hourly.warehouse_run(spark, folder).collect()}
    assert verdicts == {"foreign_keys": True, "fact_counts": True, "mart_sums": False,
                        "export_counts": True, "mart_key": True}


def test_publish_marts_on_clean_fixture(spark):
    folder = write_inputs(spark)
    rows = {r.mart: (r.published, r.written_rows, r.visible_rows)
            for r in hourly.publish_marts(spark, folder).collect()}
    assert rows == {"client_stats": (True, 4, 4), "daily_city_category": (True, 4, 4)}


def test_ensure_tables_is_idempotent(spark, small_dir):
    rows = layout.ensure_tables(spark, small_dir).collect()
    assert len(rows) == 7 and not any(r.created for r in rows)
    staged = {r.table_name: r.row_count for r in rows}["transactions_raw"]
    assert staged == spark.read.parquet(f"{small_dir}/transactions_raw.parquet").count()
