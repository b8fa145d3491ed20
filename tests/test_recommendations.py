"""Recommended merchants are the best among all that a client hasn't paid, as scoring every pair finds them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tallystar.plans.recommendations import ranked_lists, recommend


@pytest.mark.parametrize("merchants", [6, 40])
def test_equals_scores_of_all_pairs(spark, merchants):
    # made up for the test: clients with few and many merchants, one with all, and a category without a name
    pick = random.Random(merchants)
    category = {m: pick.choice(["food", "travel", "books", None]) for m in range(merchants)}
    rows = [(client, m, category[m], pick.randint(1, 30)) for client in range(25)
            for m in pick.sample(range(merchants), merchants if client == 0 else pick.randint(1, merchants // 2))]
    visited = spark.createDataFrame(rows, "client_id bigint, merchant_id bigint, category string, payments bigint")
    found = defaultdict(list)
    for r in recommend(visited, ranked_lists(visited), count=4, prior=20.0).orderBy("client_id", "rank").collect():
        assert r["rank"] == len(found[r.client_id]) + 1
        found[r.client_id].append((r.merchant_id, round(r.score, 6)))

    reach, paid, by_client = Counter(r[1] for r in rows), Counter(), Counter()
    for client, _, name, n in rows:
        paid[name] += n
        by_client[client, name] += n
    total, own = sum(paid.values()), defaultdict(set)
    for client, m, _, _ in rows:
        own[client].add(m)
    for client, known in own.items():
        scores = {m: round(reach[m] * (20 + by_client[client, category[m]] * total / paid[category[m]]), 6)
                  for m in reach if m not in known}
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:4]
        assert found.get(client, []) == best
