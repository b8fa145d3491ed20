"""Loads look up keys first and move few payments between tasks; the rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from pyspark.sql import functions as F
from tallystar.operators.keyed import fingerprint, insert_if_absent
from tallystar.plans import facts
from tallystar.plans.facts import earliest_staged, flag_unknown, latest_staged, unknown_keys
from tallystar.session import checkpoint_root, stored
from tallystar.storage import FileSystem

from tests.fixtures import PAYMENTS, write_inputs
from tests.test_landed_streams import _rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("known, left", [((), [1, 1, 2, 3, 4]), ((9,), [1, 1, 2, 3, 4]), ((2,), [1, 1, 3, 4]),
                                         ((1, 2, 3), [4]), ((1, 2, 3, 4), [])])
def test_insert_if_absent_keeps_new_and_keyless_rows_without_a_shuffle(spark, known, left):
    batch = stored(spark.createDataFrame([(k,) for k in (1, 1, 2, 3, 4, None)], "k long"), "test-batch")
    target = spark.createDataFrame([(k,) for k in known], "k long")
    found = insert_if_absent(batch, target, ["k"], range_key="k")
    assert "hashpartitioning" not in _plan(found)
    assert sorted((r.k for r in found.collect()), key=lambda k: (k is None, k)) == [*left, None]


def test_keys_are_looked_up_once(spark):
    files, root = FileSystem(spark), checkpoint_root(spark)
    batch, target = (stored(spark.range(n).toDF("k"), "test-keys") for n in (5, 4))
    before = set(files.list_names(root))
    assert _rows(insert_if_absent(batch, target, ["k"]), "k") == [(4,)]
    assert len(set(files.list_names(root)) - before) == 1


def _dealt(monkeypatch, module, name) -> list[int]:
    """The numbers of rows that a function which shuffles them gets from now on."""
    counts, deal = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda rows: counts.append(rows.count()) or deal(rows))
    return counts


def test_null_counts_in_fingerprints(spark):
    rows = spark.createDataFrame([(None, 5), (5, None), (5, 5), (None, None)], "a long, b long")
    assert rows.select(fingerprint("a", "b")).distinct().count() == 4


def test_only_repeated_payments_are_compared(spark):
    day = [datetime(2026, 10, n) for n in range(1, 5)]
    rows = [(1, 5, day[1]), (1, 6, day[0]), (2, 7, day[2]), (None, 8, day[3]), (None, 9, day[2])]
    staged = stored(spark.createDataFrame(rows, "tx_id long, client_id long, loaded_at timestamp_ntz"), "test-staged")
    assert {r.client_id for r in earliest_staged(staged).collect()} == {6, 7, 9}
    assert {r.client_id for r in latest_staged(staged).collect()} == {5, 7, 8}


def test_large_dimensions_do_not_move_payments(spark):
    payments = stored(spark.createDataFrame([(1, 1, 1), (2, 8, 1), (3, 1, 8), (4, 8, 8), (5, None, 8)],
                                            "tx_id long, client_id long, merchant_id long"), "test-payments")
    clients, merchants = (spark.range(1, 5).toDF(key) for key in ("client_id", "merchant_id"))
    flagged = flag_unknown(payments, unknown_keys(payments, clients, merchants))
    assert "hashpartitioning" not in _plan(flagged)
    assert {r.tx_id: r.missing for r in flagged.collect()} == {1: None, 2: "client", 3: "merchant", 4: "both", 5: "merchant"}


def test_staging_profile_counts_each_column_by_itself(spark):
    from tallystar.plans.quality import staging_profile

    from tests.fixtures import PAYMENTS

    profile = staging_profile(spark, write_inputs(spark))
    assert "Expand" not in _plan(profile)
    assert ("currency", len(PAYMENTS), 1, 4) in _rows(profile, "column_name", "row_count", "nulls", "distinct_values")
