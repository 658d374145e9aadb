import time

from pyspark.sql import functions as F

from streamwright.operators.records import decode_cars
from streamwright.plans.players import join_players_bands
from streamwright.plans.socket_text import upper_lines_continuous
from streamwright.session import run_folder
from streamwright.sources.replay import Replay
from streamwright.sources.files import under
from streamwright.streaming import runner, sinks
from streamwright.tables import read_table
from tests.test_joins import small_tables


def test_continuous_map_runs_on_a_continuous_source(spark):
    run = run_folder(spark, "test_continuous")
    rate = spark.readStream.format("rate").option("rowsPerSecond", 20).option("numPartitions", 1).load()
    lines = rate.select(F.col("value").alias("line_id"), F.concat(F.lit("naïve line "), F.col("value")).alias("value"))
    q = upper_lines_continuous(lines, f"{run}/ck", "memory", query_name="upper_lines_test",
                               checkpoint_interval="1 second")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("upper_lines_test").count() < 5:
            time.sleep(1)
    finally:
        q.stop()
    rows = spark.table("upper_lines_test").collect()
    assert len(rows) >= 5
    assert all(r.value == f"NAÏVE LINE {r.line_id}" for r in rows)


def test_topic_publishing_resumes_without_resending(spark, sf001):
    cars = under(read_table(spark, sf001, "landed_files"), "cars/")
    want = sorted((r.Name.upper(), r.Name) for r in decode_cars(cars, "drop").rows.collect())
    run = run_folder(spark, "test_topic_resume")

    def publish():
        msgs = decode_cars(arriving.rows(), "drop").rows.select(F.upper("Name").alias("key"), F.col("Name").alias("value"))
        runner.run(msgs, f"{run}/checkpoint", for_each_batch=sinks.topic_writer("cars", f"{run}/topics"))

    landings, arriving = 0, Replay(cars, "line_no", f"{run}/source", 2)
    while arriving.release():
        publish()
        publish()
        landings += 1
    assert landings == 2
    got = sinks.read_topic_folder(spark, f"{run}/topics", "cars", "key string, value string").collect()
    assert sorted(map(tuple, got)) == want


def test_stream_static_semi_and_anti_joins(spark):
    players, bands, _ = small_tables(spark)
    semi = {r.player_id for r in join_players_bands(players, bands, "left_semi").collect()}
    anti = {r.player_id for r in join_players_bands(players, bands, "left_anti").collect()}
    assert semi == {101, 102, 104} and anti == {103}


def test_live_window_ranking_ranks_the_complete_result(spark):
    import datetime as dt
    import random

    from streamwright.plans.posts import rank_tags, rank_windows_live
    from streamwright.operators.windows import window_agg
    rnd = random.Random(4)
    base = dt.datetime(2026, 3, 2)
    rows = [(base + dt.timedelta(seconds=rnd.randint(0, 300)), rnd.choice(["#a", "#b", "#B", "#c", "#"]))
            for _ in range(400)]
    tags = spark.createDataFrame(rows, "arrival_ts timestamp, tag string")
    run = run_folder(spark, "test_live_rank")
    spark.createDataFrame(rows[:200], tags.schema).write.parquet(f"{run}/in")
    spark.createDataFrame(rows[200:], tags.schema).write.mode("append").parquet(f"{run}/in")
    src = spark.readStream.schema(tags.schema).option("maxFilesPerTrigger", 4).parquet(f"{run}/in")
    q = rank_windows_live(src, f"{run}/ck", f"{run}/out", k=2, trigger={"availableNow": True})
    q.awaitTermination()
    got = sorted(map(tuple, sinks.read_latest_batch(
        spark, f"{run}/out", "window_start timestamp, window_end timestamp, tag string, tag_count bigint, rank int")
        .collect()))
    direct = rank_tags(window_agg(tags, "arrival_ts", 60, 10, ["tag"], [F.count(F.lit(1)).alias("tag_count")]))
    want = sorted(map(tuple, direct.where("rank <= 2").select("window_start", "window_end", "tag", "tag_count", "rank")
                      .collect()))
    assert got == want


def test_live_tag_counts_emit_closed_windows_once_with_bounded_state(spark):
    import datetime as dt

    from streamwright.plans.posts import tag_counts_live
    from streamwright.operators.windows import window_agg
    base = dt.datetime(2026, 3, 2)
    # made-up tag arrivals: two batches, then one far later to close every earlier window
    first = [(base + dt.timedelta(seconds=s), t) for s, t in [(1, "#a"), (5, "#a"), (15, "#b"), (70, "#a")]]
    second = [(base + dt.timedelta(seconds=s), t) for s, t in [(130, "#b"), (135, "#a")]]
    closing = [(base + dt.timedelta(seconds=600), "#z")]
    schema = "arrival_ts timestamp, tag string"
    run = run_folder(spark, "test_live_tags")
    spark.createDataFrame(first, schema).write.parquet(f"{run}/in")
    src = spark.readStream.schema(schema).parquet(f"{run}/in")
    seen = []
    q = runner.start(tag_counts_live(src, delay="30 seconds"), f"{run}/ck", mode="append",
                     for_each_batch=lambda b, i: seen.extend(map(tuple, b.collect())),
                     trigger={"processingTime": "1 second"})
    try:
        q.processAllAvailable()
        for rows in (second, closing):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{run}/in")
            q.processAllAvailable()
        for _ in range(3):
            time.sleep(0.5)
            q.processAllAvailable()
    finally:
        q.stop()
    everything = spark.createDataFrame(first + second, schema)
    want = {tuple(r) for r in window_agg(everything, "arrival_ts", 60, 10, ["tag"],
                                         [F.count(F.lit(1)).alias("tag_count")]).collect()}
    assert set(seen) == want and len(seen) == len(want)
