"""Records read from message topics: text lines and click intervals.

Click sessions are skewed (one session may hold a large share of all clicks), so the
sliced sequence operators order each session rather than one window per session; the stream
form keeps the last intervals of each session from batch to batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import exact_percentiles
from ..operators.records import decode_clicks, decode_topic_text
from ..operators.sequences import gaps_to_previous, rank_by_number, rank_within_groups, rolling_mean_last_n
from ..operators.windows import floor_time
from ..session import run_folder
from ..sources.replay import Replay
from ..sources.topics import on_topic
from ..streaming import runner, sinks
from ..streaming.rolling import RollingMean
from .common import run_to_batches, stream, table

CLICK_ORDER = ["timestamp", "partition", "offset"]


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks of the 'science' topic (malformed records skipped)."""
    return decode_clicks(on_topic(table(spark, folder, "topic_records"), "science"), "drop").rows


def click_log(spark: SparkSession, folder: str, show_batches: bool = True) -> DataFrame:
    """Subscribe to the click topic and decode ``sessionId,interval`` records.

    Malformed records are quarantined with their position; each decoded batch is also
    shown on the console.
    """
    run = run_folder(spark, "click_log")
    src = on_topic(stream(spark, folder, "topic_records"), "science")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            d = decode_clicks(batch, "quarantine")
            d.rows.write.mode("overwrite").parquet(f"{run}/rows/batch_id={batch_id}")
            d.rejects.write.mode("overwrite").parquet(f"{run}/quarantine/batch_id={batch_id}")
            if show_batches:
                d.rows.show(20, truncate=False)
        finally:
            batch.unpersist()

    runner.run(src, f"{run}/checkpoint", for_each_batch=write)
    schema = decode_clicks(on_topic(table(spark, folder, "topic_records"), "science"), "quarantine").rows.schema
    return sinks.read_batch_folders(spark, f"{run}/rows", schema)


def click_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Milliseconds since the previous click of the same session."""
    return gaps_to_previous(clicks(spark, folder), ["session_id"], CLICK_ORDER, "timestamp") \
        .select("session_id", "partition", "offset", "gap_ms")


def click_rolling_average_batch(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Mean of each click's interval and its ``n - 1`` predecessors, from the ``n``-th click on."""
    return rolling_mean_last_n(clicks(spark, folder), ["session_id"], CLICK_ORDER, "click_interval", n,
                               "avg_interval").select("session_id", "partition", "offset", "avg_interval")


def click_rolling_average_stream(spark: SparkSession, folder: str, n: int = 10,
                                 batches: int = 4) -> DataFrame:
    """Rolling last-``n`` mean per session over the click stream.

    The topic is replayed in record order as several micro-batches. Each session's last ``n - 1`` intervals are kept from
    batch to batch, and rows are appended.
    """
    run = run_folder(spark, "click_rolling_average_stream")
    records = on_topic(table(spark, folder, "topic_records"), "science")
    out_schema = "session_id string, partition int, offset bigint, avg_interval double"
    arriving = Replay(records, "timestamp", f"{run}/source", batches)
    clicked = decode_clicks(arriving.rows(), "drop").rows
    means = RollingMean(clicked, f"{run}/latest", ["session_id"], CLICK_ORDER, "click_interval", n, "avg_interval")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = means.add(batch, batch_id).select("session_id", "partition", "offset", "avg_interval")
            rows.write.mode("overwrite").parquet(f"{run}/out/batch_id={batch_id}")
        finally:
            batch.unpersist()

    runner.run_in_turn(clicked, f"{run}/checkpoint", [arriving], for_each_batch=write)
    return sinks.read_batch_folders(spark, f"{run}/out", out_schema)


def click_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per click session: clicks, mean and longest interval, first and last click time.

    A plain aggregate, so each task pre-aggregates its share of a hot session before the
    shuffle and no session is gathered in one place.
    """
    return (clicks(spark, folder).groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("clicks"), F.avg("click_interval").alias("avg_interval"),
                 F.max("click_interval").alias("max_interval"), F.min("timestamp").alias("first_click"),
                 F.max("timestamp").alias("last_click")))


def topic_decode_kv(spark: SparkSession, folder: str, topic: str = "lines") -> DataFrame:
    """Key and value of every record of ``topic`` as text, with its position."""
    records = decode_topic_text(on_topic(stream(spark, folder, "topic_records"), topic))
    return run_to_batches(spark, records.select("key", "value", "topic", "partition", "offset"),
                          "topic_decode_kv")


def lines_upper_to_topic(spark: SparkSession, folder: str, source_topic: str = "lines") -> DataFrame:
    """Forward every non-null record upper-cased and without a key, one producer per task."""
    run = run_folder(spark, "lines_upper_to_topic")
    records = decode_topic_text(on_topic(stream(spark, folder, "topic_records"), source_topic))
    msgs = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.lit(None).cast("string").alias("key"), F.upper("value").alias("value"))
    endpoint = sinks.FileEndpoint(f"{run}/topic")
    fields = ["partition", "offset", "key", "value"]
    runner.run(msgs, f"{run}/checkpoint", for_each_batch=sinks.partition_push(lambda: endpoint, fields))
    received = spark.read.schema("partition int, offset bigint, key string, value string").json(f"{run}/topic")
    return received.dropDuplicates(["partition", "offset"]).select("partition", "offset", "value")


def session_click_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every session of each hour of broker time, ranked by its clicks.

    Clicks are counted before they move, and sessions with as many clicks are placed by ranges of their ids, so neither a
    session nor an hour gathers in one task.
    """
    path = run_folder(spark, "session_click_rank")
    (clicks(spark, folder).groupBy(floor_time("timestamp", 3600).alias("window_start"), "session_id")
     .agg(F.count(F.lit(1)).alias("clicks")).write.parquet(path))
    return rank_by_number(spark.read.parquet(path), ["window_start"], "clicks", "session_id").select("window_start", "session_id", "clicks", "rank")


def click_practice_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The median interval of all sessions' first clicks, of their second clicks, and so on: do people get faster?

    Long sessions are numbered slice by slice. Equal intervals of a click number are counted before they move.
    """
    path = run_folder(spark, "click_practice_curve")
    (rank_within_groups(clicks(spark, folder), ["session_id"], CLICK_ORDER).groupBy(F.col("_pos").cast("bigint").alias("click_no"), "click_interval")
     .agg(F.count(F.lit(1)).alias("n")).write.parquet(path))
    counted = spark.read.parquet(path)
    medians = exact_percentiles(counted, "click_no", "click_interval", {"median_interval": 500}, "n")
    return (counted.groupBy("click_no").agg(F.sum("n").alias("sessions")).join(medians, "click_no")
            .select("click_no", "sessions", "median_interval"))


# --- SQL stating the results (DuckDB, same tables) ------------------------------------------------

CLICKS_SQL = """
WITH r AS (
  SELECT partition, "offset", timestamp, decode(value) AS v FROM topic_records WHERE topic = 'science'
), s AS (SELECT *, string_split(v, ',') AS f FROM r WHERE v IS NOT NULL),
clicks AS (
  SELECT f[1] AS session_id, CAST(f[2] AS BIGINT) AS click_interval, partition, "offset", timestamp FROM s
  WHERE len(f) = 2 AND length(f[1]) > 0 AND regexp_full_match(f[2], '[+-]?[0-9]+')
)
"""
CLICK_LOG_SQL = CLICKS_SQL + 'SELECT session_id, click_interval, partition, "offset", timestamp FROM clicks'
CLICK_INTERVALS_SQL = CLICKS_SQL + """
SELECT session_id, partition, "offset", gap_ms FROM (
  SELECT session_id, partition, "offset",
         (epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER w) // 1000 AS gap_ms
  FROM clicks WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, partition, "offset")
) WHERE gap_ms IS NOT NULL"""
CLICK_ROLLING_AVERAGE_SQL = CLICKS_SQL + """
SELECT session_id, partition, "offset", avg_interval FROM (
  SELECT session_id, partition, "offset", row_number() OVER w AS rn,
         avg(click_interval) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_interval
  FROM clicks WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, partition, "offset")
) WHERE rn >= 10"""
CLICK_SESSION_SUMMARY_SQL = CLICKS_SQL + """
SELECT session_id, count(*) AS clicks, avg(click_interval) AS avg_interval, max(click_interval) AS max_interval,
       min(timestamp) AS first_click, max(timestamp) AS last_click
FROM clicks GROUP BY session_id"""
TOPIC_DECODE_KV_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset" FROM topic_records WHERE topic = 'lines'"""
LINES_UPPER_TO_TOPIC_SQL = """
SELECT partition, "offset", upper(decode(value)) AS value FROM topic_records WHERE topic = 'lines' AND value IS NOT NULL"""
SESSION_CLICK_RANK_SQL = CLICKS_SQL + """
SELECT window_start, session_id, clicks, CAST(row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, session_id) AS INTEGER) AS rank
FROM (SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS window_start, session_id, count(*) AS clicks FROM clicks GROUP BY 1, 2)"""
CLICK_PRACTICE_CURVE_SQL = CLICKS_SQL + """
SELECT click_no, count(*) AS sessions, quantile_disc(click_interval, 0.5) AS median_interval
FROM (SELECT click_interval, row_number() OVER (PARTITION BY session_id ORDER BY timestamp, partition, "offset") AS click_no FROM clicks) GROUP BY 1"""
