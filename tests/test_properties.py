"""Properties: batch splits equal one load; results ignore the partition count."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.plans import facts, marts
from tallystar.plans import settings as run_settings

from tests.fixtures import write_inputs
from tests.reference import rows_of


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(1, 9), min_size=1, max_size=3, unique=True))
def test_id_ordered_batches_equal_one_load(spark, cuts):
    folder = write_inputs(spark)
    staged = spark.read.parquet(f"{folder}/transactions_raw.parquet")
    split_wh = facts._warehouse_with_dimensions(spark, folder, "test-split")
    dims = split_wh.read("dim_client"), split_wh.read("dim_merchant")
    for cut in sorted(cuts):
        facts.load_facts(split_wh, staged.where(f"tx_id <= {cut}"), *dims, run_settings.RUN_TS)
    facts.load_facts(split_wh, staged, *dims, run_settings.RUN_TS)
    once_wh = facts._warehouse_with_dimensions(spark, folder, "test-once")
    facts.load_facts(once_wh, staged, *dims, run_settings.RUN_TS)
    assert rows_of(split_wh.read("fact_transactions")) == rows_of(once_wh.read("fact_transactions"))


def test_marts_ignore_partition_count(spark, small_dir):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(marts.daily_full_rows(spark, small_dir)), rows_of(marts.client_stats_rows(spark, small_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows_of(marts.daily_full_rows(spark, small_dir)), rows_of(marts.client_stats_rows(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert one == seven
