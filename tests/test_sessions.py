"""Payment sessions: however payments are split into batches, and however late they come, the sessions are the same."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal as D

from tallystar import schemas
from tallystar.session import new_run_root
from tallystar.storage import STREAM_LOAD, Warehouse
from tallystar.streaming.sessions import current_sessions, publish_sessions, run_sessions, session_pieces

START = datetime(2026, 10, 1)
PAUSE = timedelta(minutes=30)


def _sessions(payments):
    """One payment after the other, in order of time."""
    found = []
    for _, client, _, amount, currency, status, at, _ in sorted(payments, key=lambda p: (p[1] or 0, p[6])):
        if client is None:
            continue
        if not found or found[-1][0] != client or at - found[-1][2] >= PAUSE:
            found.append([client, at, at, 0, 0, D("0.00")])
        last = found[-1]
        last[2], last[3], last[4] = at, last[3] + 1, last[4] + (status == "declined")
        last[5] += amount * {"USD": 90, "EUR": 100}.get(currency, 1) if status == "success" else 0
    return sorted(map(tuple, found))


def _current(wh):
    return sorted(map(tuple, current_sessions(wh).collect()))


def test_sessions_do_not_depend_on_batches(spark):
    # made up for the test: random payments of three clients, and pauses of exactly and just under 30 minutes
    pick = random.Random(5)
    payments = [(k, pick.choice([1, 1, 2, None]), 1, D(pick.randint(1, 999)), pick.choice(["RUB", "USD", None]),
                 pick.choice(["success", "declined", "pending"]), START + timedelta(seconds=pick.randint(0, 200_000)), START)
                for k in range(240)]
    edges = [START, START + PAUSE, START + 2 * PAUSE - timedelta(microseconds=1), START + 3 * PAUSE]
    payments += [(900 + k, 3, 1, D(1), "RUB", "success", at, START) for k, at in enumerate(edges)]
    pick.shuffle(payments)
    wh = Warehouse(spark, new_run_root(spark, "test-sessions"))
    for part in range(3):
        rows = spark.createDataFrame(payments[part::3], schemas.TRANSACTIONS_RAW).repartition(2)
        wh.append("transactions_raw", rows, folder=STREAM_LOAD)
        run_sessions(wh, max_files=1)
        if part < 2:
            publish_sessions(wh)
        staged = [p for k in range(part + 1) for p in payments[k::3]]
        assert _current(wh) == _sessions(staged)
    publish_sessions(wh)
    publish_sessions(wh)
    assert _current(wh) == _sessions(payments)


def test_a_replayed_batch_counts_once(spark):
    wh = Warehouse(spark, new_run_root(spark, "test-sessions"))
    assert _current(wh) == []
    batch = spark.createDataFrame([(1, 1, 1, D(5), "RUB", "success", START, START)], schemas.TRANSACTIONS_RAW)
    for _ in range(2):
        wh.append("session_pieces", session_pieces(batch).withColumn("_batch", schemas.F.lit(0).cast("long")), partition_by=("_batch",))
    assert _current(wh) == [(1, START, START, 1, 0, D("5.00"))]
