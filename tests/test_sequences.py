import datetime as dt
import random

import pandas as pd

from streamwright.operators.sequences import gaps_to_previous, rank_within_groups, rolling_mean_last_n

BASE = dt.datetime(2026, 3, 2)


def clicks(spark, n_rows=3000, seed=7):
    """Clicks where one session holds about a third of all rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n_rows):
        session = "hot" if rnd.random() < 0.34 else f"s{rnd.randint(0, 40)}"
        ts = BASE + dt.timedelta(milliseconds=rnd.randint(0, 10_000_000))
        rows.append((session, 0, i, ts, rnd.randint(0, 5000)))
    return spark.createDataFrame(rows, "session_id string, partition int, offset bigint, timestamp timestamp, "
                                       "click_interval bigint")


ORDER = ["timestamp", "partition", "offset"]


def brute_force(pdf, n):
    out = {}
    for _, g in pdf.sort_values(ORDER).groupby("session_id"):
        vals = g["click_interval"].tolist()
        for i, off in enumerate(g["offset"].tolist()):
            if i + 1 >= n:
                out[off] = sum(vals[i + 1 - n:i + 1]) / n
    return out


def test_positions_and_running_sums_match_a_brute_force(spark):
    df = clicks(spark)
    got = {r.offset: (r._pos, r._cum_click_interval)
           for r in rank_within_groups(df, ["session_id"], ORDER, ["click_interval"], slices=6).collect()}
    pdf = df.toPandas().sort_values(ORDER)
    pdf["pos"] = pdf.groupby("session_id").cumcount() + 1
    pdf["cum"] = pdf.groupby("session_id")["click_interval"].cumsum()
    want = {r.offset: (r.pos, r.cum) for r in pdf.itertuples()}
    assert got == want


def test_rolling_mean_with_a_hot_session(spark):
    df = clicks(spark)
    got = {r.offset: r.avg_value for r in rolling_mean_last_n(df, ["session_id"], ORDER, "click_interval", 10).collect()}
    want = brute_force(df.toPandas(), 10)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_rolling_mean_worked_example(spark):
    rows = [("s", 0, i, BASE + dt.timedelta(seconds=i), v) for i, v in enumerate([100, 200, 300, 400, 500, 600])]
    df = spark.createDataFrame(rows, "session_id string, partition int, offset bigint, timestamp timestamp, "
                                     "click_interval bigint")
    got = [r.avg_value for r in rolling_mean_last_n(df, ["session_id"], ORDER, "click_interval", 3)
           .orderBy("offset").collect()]
    assert got == [200.0, 300.0, 400.0, 500.0]


def test_gaps_between_consecutive_clicks(spark):
    df = clicks(spark, 500)
    got = {r.offset: r.gap_ms for r in gaps_to_previous(df, ["session_id"], ORDER, "timestamp").collect()}
    pdf = df.toPandas().sort_values(ORDER)
    pdf["prev"] = pdf.groupby("session_id")["timestamp"].shift(1)
    pdf = pdf[pdf["prev"].notna()]
    want = {r.offset: int((r.timestamp - r.prev) / pd.Timedelta(milliseconds=1)) for r in pdf.itertuples()}
    assert got == want


def test_a_hot_session_is_split_across_slices(spark):
    from streamwright.operators.sequences import cut_slices
    sliced = cut_slices(clicks(spark), ["session_id"], ORDER, 6)
    per_slice = {r._slice: r.n for r in sliced.where("session_id = 'hot'").groupBy("_slice").count()
                 .withColumnRenamed("count", "n").collect()}
    assert len(per_slice) >= 5
    assert max(per_slice.values()) < 0.3 * sum(per_slice.values())


def test_looking_back_over_slices_with_few_rows(spark):
    """Six rows of a session lie in slices of their own, so a mean of four reaches back over several."""
    rows = [("s", i, 10 * i) for i in range(6)]
    df = spark.createDataFrame(rows, "k string, at int, v bigint")
    got = rolling_mean_last_n(df, ["k"], ["at"], "v", 4).orderBy("at").collect()
    assert [(r.at, r.avg_value) for r in got] == [(3, 15.0), (4, 25.0), (5, 35.0)]
