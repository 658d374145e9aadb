"""Tables kept by merging micro-batches: no order of lines, cut into batches or repeated batch may change them."""

import random

import numpy as np
from pyspark.sql import functions as F
from streamwright.operators.aggregates import exact_percentiles
from streamwright.operators.influence import hand_on, influence
from streamwright.plans.feed_tables import post_changes, post_store
from streamwright.session import run_folder


def test_deletions_hold_in_any_order(spark):
    # Made-up feed lines: post 2 is deleted, post 3 delivered twice, and a notice names a post that never comes.
    lines = ['{"data":{"id":"1","text":"a"}}', '{"data":{"id":"2","text":"b"}}', '{"delete":{"status":{"id":"2"}}}', '{"data":{"id":"3","text":"c"}}',
             '{"data":{"id":"3","text":"late"}}', '{"delete":{"status":{"id":"9"}}}', '{"delete":{"status":{"id":3}}}', '{"data":{"id":"2","text":"b"}}']
    rows = [("f", i, value) for i, value in enumerate(lines)]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        store = post_store(spark, run_folder(spark, "test_deletions"))
        cut = seed + 2
        for batch_id, part in enumerate([rows[:cut], rows[cut:]]):
            feed = spark.createDataFrame(part, "file_name string, line_no int, value string").withColumn("arrival_ts", F.timestamp_seconds("line_no"))
            store.write(post_changes(feed), batch_id)
        found = store.read().collect()
        assert {r.post_id: r.line.text for r in found if not r.deleted} == {"1": "a", "3": "c"}
        assert all(r.line is None for r in found if r.deleted)


def test_influence_is_near_the_exact_solution(spark):
    rng = random.Random(4)
    links = [(rng.randrange(30), rng.choice([0, 1, 2, rng.randrange(40)]), rng.randint(1, 3)) for _ in range(120)]
    links = [link for link in links if link[0] != link[1]]
    members = sorted({m for a, b, _ in links for m in (a, b)})
    hand_on = np.zeros((len(members), len(members)))
    for a, b, weight in links:
        hand_on[members.index(b), members.index(a)] += weight
    hand_on[:, hand_on.sum(0) == 0] = 1
    hand_on /= hand_on.sum(0)
    exact = np.linalg.solve(np.eye(len(members)) - 0.85 * hand_on, np.full(len(members), 0.15 / len(members)))
    found = {r.member: r.influence for r in influence(spark.createDataFrame(links, "member long, source long, weight long")).collect()}
    assert sorted(found) == members
    assert max(abs(found[m] / x - 1) for m, x in zip(members, exact, strict=True)) < 0.001
    assert influence(spark.createDataFrame([], "member long, source long, weight long")).count() == 0


def test_percentiles_equal_a_full_sort(spark):
    rng = random.Random(5)
    values = {"few": [7], "wide": [rng.randint(-10**13, 10**13) for _ in range(999)], "same": [rng.choice([-5, 3, 2_000_000]) for _ in range(2000)]}
    rows = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v long")
    for row in exact_percentiles(rows, "g", "v", {"p50": 500, "p99": 990, "p999": 999}).collect():
        ordered = sorted(values[row.g])
        assert list(row)[1:] == [ordered[-(-len(ordered) * share // 1000) - 1] for share in (500, 990, 999)]


def test_influence_is_handed_on_without_broadcasts(spark):
    links = spark.createDataFrame([(1, 2, 0.85)], "member long, source long, share double")
    after = hand_on(spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 1.0)], "member long, gain double, total double"), links)
    assert {tuple(r) for r in after.collect()} == {(1, 0.0, 1.0), (2, 0.85, 1.85)}
    assert "Broadcast" not in after._jdf.queryExecution().executedPlan().toString()
