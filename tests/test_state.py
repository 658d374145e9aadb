import datetime as dt
import random

from pyspark.sql import functions as F

from streamwright.operators.sequences import rolling_mean_last_n
from streamwright.session import run_folder
from streamwright.sources.replay import chunk_rows, stream_chunks, write_chunks
from streamwright.streaming import runner, sinks
from streamwright.streaming.rolling import RollingMean

ORDER = ["timestamp", "partition", "offset"]
OUT = "session_id string, partition int, offset bigint, avg_interval double"


def clicks(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 2)
    rows = [(rnd.choice(["a", "a", "a", "b", "c"]), 0, i, base + dt.timedelta(seconds=i), rnd.randint(0, 900))
            for i in range(400)]
    return spark.createDataFrame(rows, "session_id string, partition int, offset bigint, timestamp timestamp, "
                                       "click_interval bigint")


def run_state(spark, run, schema, n):
    src = stream_chunks(spark, f"{run}/source", schema).drop("chunk")
    means = RollingMean(src, f"{run}/latest", ["session_id"], ORDER, "click_interval", n, "avg_interval")

    def write(batch, batch_id):
        for _ in range(1 + batch_id % 2):  # every other batch runs twice
            means.add(batch, batch_id).select(*[f.split()[0] for f in OUT.split(", ")]).write.mode("overwrite").parquet(f"{run}/out/batch_id={batch_id}")

    runner.run(src, f"{run}/checkpoint", for_each_batch=write)


def test_stream_state_equals_table_form_across_batches_and_a_restart(spark):
    df = clicks(spark)
    want = {r.offset: r.avg_value for r in rolling_mean_last_n(df, ["session_id"], ORDER, "click_interval", 10).collect()}
    run = run_folder(spark, "test_rolling_state")
    chunked = chunk_rows(df, ORDER, 37)
    write_chunks(chunked.where(F.col("chunk") < 5), ORDER, f"{run}/source")
    run_state(spark, run, df.schema, 10)
    write_chunks(chunked.where(F.col("chunk") >= 5), ORDER, f"{run}/source", mode="append")
    run_state(spark, run, df.schema, 10)
    got = {r.offset: r.avg_interval for r in sinks.read_batch_folders(spark, f"{run}/out", OUT).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def _storage_updates(spark):
    rnd = random.Random(9)
    base = dt.datetime(2026, 3, 2)
    kinds = ["text", "text", "text", "image", "video", "audio"]
    rows = [(i, base + dt.timedelta(seconds=i), rnd.choice(kinds), rnd.randint(0, 11), rnd.randint(0, 3_000_000_000))
            for i in range(300)]
    rows.append((300, base + dt.timedelta(seconds=300), "empty", 0, 0))
    return spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, post_type string, post_count int, "
                                       "storage_used bigint")
