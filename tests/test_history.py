"""Client history versions against a brute-force walk, including a hot client."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tallystar.plans.history import versions_from_rows


def _brute(rows):
    out = []
    by_client = {}
    for r in rows:
        by_client.setdefault(r[0], []).append(r)
    for client, items in by_client.items():
        items.sort(key=lambda r: (r[5], tuple((v is not None, v or "") for v in r[1:4])))
        starts = []
        prev = None
        for r in items:
            attrs = r[1:5]
            if prev is None or attrs != prev:
                starts.append(r)
            prev = attrs
        for i, r in enumerate(starts):
            nxt = starts[i + 1][5] if i + 1 < len(starts) else None
            out.append((client, *r[1:5], r[5], nxt, nxt is None))
    return sorted(out, key=str)


def test_versions_match_brute_force_with_hot_client(spark):
    random.seed(11)
    base = datetime(2026, 7, 31, 3)
    rows = []
    # made-up export rows: client 1 holds most rows, with repeats and NULLs
    for i in range(600):
        client = 1 if i % 3 else random.randint(2, 40)
        city = random.choice(["A", "B", None])
        segment = random.choice(["mass", "vip"])
        stamp = base + timedelta(hours=i)
        rows.append((client, f"name {client}", city, segment, None, stamp))
        if i % 7 == 0:
            rows.append((client, f"name {client}", city, segment, None, stamp + timedelta(minutes=1)))
    df = spark.createDataFrame(rows, "client_id long, full_name string, city string, segment string, "
                                     "registered_at date, exported_at timestamp_ntz")
    got = sorted((tuple(r) for r in versions_from_rows(df).collect()), key=str)
    assert got == _brute(rows)
