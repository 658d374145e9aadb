import datetime as dt
import os
import random
import time

from pyspark.sql import functions as F

from streamwright.operators.windows import mark_late, pane_sums, window_agg, watermark_per_batch

EPOCH = dt.datetime(1970, 1, 1)


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path

# Made-up arrivals: event seconds and colours per micro-batch, and the (window start, colour) pairs that a
# watermark of two seconds lets through and closes.
SEQUENCES = [
    ([[(3, "teal"), (6, "plum")], [(1, "gold")], [(7, "teal")], [(12, "rose"), (4, "plum")], [(10, "gold"), (6, "rose")],
      [(20, "plum")]],
     {(2, "teal"), (4, "plum"), (6, "plum"), (6, "teal"), (10, "gold"), (12, "rose")}),
    ([[(2, "gold"), (3, "rose"), (2, "teal")], [(9, "plum"), (0, "gold")], [(5, "teal"), (8, "rose")], [(16, "gold")]],
     {(0, "gold"), (2, "gold"), (2, "rose"), (2, "teal"), (8, "plum"), (8, "rose")}),
    ([[(13, "teal")], [(5, "plum"), (12, "gold")], [(6, "rose"), (25, "teal")], [(23, "gold")], [(41, "rose"), (22, "plum")]],
     {(12, "teal"), (12, "gold"), (22, "gold"), (22, "plum"), (24, "teal")}),
]


def events(spark, batches):
    arrival = dt.datetime(2026, 3, 2)
    rows = [(arrival + dt.timedelta(seconds=b), EPOCH + dt.timedelta(seconds=t), c)
            for b, batch in enumerate(batches) for t, c in batch]
    return spark.createDataFrame(rows, "arrival_ts timestamp, created timestamp, color string")


def test_watermark_replay_matches_the_late_data_sequences(spark):
    for batches, emitted in SEQUENCES:
        ev = events(spark, batches)
        flagged = mark_late(ev, "created", "arrival_ts", 1, 2, 2)
        final = ev.agg(F.max("created")).first()[0] - dt.timedelta(seconds=2)
        kept = flagged.where(~F.col("late") & (F.col("window_end") <= F.lit(final)))
        got = {(int((r.window_start - EPOCH).total_seconds()), r.color) for r in kept.collect()}
        assert got == emitted


def test_late_audit_counts_dropped_rows_per_batch(spark):
    batches, _ = SEQUENCES[2]
    ev = events(spark, batches)
    per_batch = watermark_per_batch(ev, "created", "arrival_ts", 1, 2).orderBy("batch_start").collect()
    assert per_batch[0].watermark is None
    assert [int((r.watermark - EPOCH).total_seconds()) for r in per_batch[1:]] == [11, 11, 23, 23]
    late = mark_late(ev, "created", "arrival_ts", 1, 2, 2).groupBy("batch_start") \
        .agg(F.sum(F.col("late").cast("int")).alias("n")).orderBy("batch_start").collect()
    assert [r.n for r in late] == [0, 1, 1, 0, 0]


def test_pane_sums_equal_direct_sliding_windows(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 2)
    rows = [(base + dt.timedelta(milliseconds=rnd.randint(0, 600_000)), rnd.choice("abc"), rnd.randint(0, 9))
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "ts timestamp, k string, v int")
    for length, slide in [(60, 30), (30, 10), (3600, 30), (10, 10)]:
        panes = pane_sums(df, "ts", length, slide, ["k"], {"n": F.lit(1), "total": F.col("v")})
        direct = window_agg(df, "ts", length, slide, ["k"], [F.count(F.lit(1)).alias("n"), F.sum("v").alias("total")])
        assert sorted(map(tuple, panes.collect())) == sorted(map(tuple, direct.collect()))


def test_aggregated_watermark_replay_matches_the_sequences(spark):
    from streamwright.operators.windows import late_counts
    for batches, emitted in SEQUENCES:
        ev = events(spark, batches)
        flagged, per_batch = late_counts(ev, "created", "arrival_ts", 1, 2, 2, ["color"])
        final = per_batch.agg(F.max("max_created")).first()[0] - dt.timedelta(seconds=2)
        kept = flagged.where(~F.col("late") & (F.col("window_end") <= F.lit(final)))
        got = {(int((r.window_start - EPOCH).total_seconds()), r.color) for r in kept.collect()}
        assert got == emitted


def test_zero_fill_adds_the_empty_windows(spark):
    from streamwright.operators.windows import zero_fill
    base = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([(base, 5), (base + dt.timedelta(seconds=3), 2)], "batch_start timestamp, total int")
    got = sorted((r.batch_start, r.total) for r in zero_fill(df, "batch_start", 1, {"total": 0}).collect())
    assert got == [(base, 5), (base + dt.timedelta(seconds=1), 0), (base + dt.timedelta(seconds=2), 0),
                   (base + dt.timedelta(seconds=3), 2)]
    assert zero_fill(df.limit(0), "batch_start", 1, {"total": 0}).count() == 0


def test_windows_can_be_aligned_to_a_stream_start(spark):
    from streamwright.operators.windows import window_rows
    t = dt.datetime(2026, 3, 2, 0, 0, 12)
    df = spark.createDataFrame([(t,)], "ts timestamp")
    got = {(r.window_start.second, r.window_end.second) for r in window_rows(df, "ts", 10, 5, offset_s=3).collect()}
    assert got == {(3, 13), (8, 18)}
