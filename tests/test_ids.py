"""Positions and ranks by range partitioning equal a brute-force ranking."""

from __future__ import annotations

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.operators.ids import global_positions, rank_within


def test_positions_are_gap_free_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("id", "(id * 7919) % 5000 AS k")
    got = global_positions(df, ["k", "id"], num_partitions=5).orderBy("k", "id").collect()
    assert [r._pos for r in got] == list(range(1, 5001))


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 1000, 1, 3).selectExpr("id", "id % 17 AS k")
    a = {(r.k, r.id): r._pos for r in global_positions(df, ["k", "id"], num_partitions=2).collect()}
    b = {(r.k, r.id): r._pos for r in global_positions(df.repartition(9), ["k", "id"],
                                                       num_partitions=6).collect()}
    assert a == b


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5)),
                min_size=1, max_size=60))
def test_rank_within_matches_pandas(spark, rows):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, grp string, v long")
    got = {r.id: r.rank for r in rank_within(df, ["grp"], "v", ["id"]).collect()}
    pdf = pd.DataFrame(data, columns=["id", "grp", "v"])
    pdf["grp"] = pdf["grp"].fillna("<null>")
    pdf["r"] = pdf.groupby("grp")["v"].rank(method="min", ascending=False).astype(int)
    assert got == dict(zip(pdf["id"], pdf["r"]))


def test_one_hot_group_is_spread(spark):
    # a third of the rows share one group; ranks stay right
    random.seed(3)
    data = [(i, "hot" if i % 3 == 0 else f"g{i % 11}", random.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(data, "id long, grp string, v long")
    got = {r.id: r.rank for r in rank_within(df, ["grp"], "v", ["id"]).collect()}
    pdf = pd.DataFrame(data, columns=["id", "grp", "v"])
    pdf["r"] = pdf.groupby("grp")["v"].rank(method="min", ascending=False).astype(int)
    assert got == dict(zip(pdf["id"], pdf["r"]))
