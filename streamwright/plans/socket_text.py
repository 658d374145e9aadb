"""Free text received on a socket (port 12345): filters, tokens, running aggregates and
arrival-time windows.

A socket delivers lines in micro-batches of its batch interval; here a batch is the
epoch-aligned interval of ``arrival_ts`` and a window of batches is a window over
``arrival_ts`` whose end is the emitting batch's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import code_points, lenient_int, split_words
from ..operators.aggregates import aggregate_with
from ..operators.windows import batch_start, pane_sums, window_agg, window_rows
from ..session import run_folder
from ..sources.custom import LineTableSource
from ..sources.replay import Replay
from ..sources.sockets import on_port
from ..streaming import runner, sinks
from ..tables import table_path
from .common import run_complete, run_to_batches, run_update, stream, table

PORT = 12345


def text_lines(spark: SparkSession, folder: str, port: int = PORT) -> DataFrame:
    return on_port(table(spark, folder, "socket_lines"), port)


def text_stream(spark: SparkSession, folder: str, port: int = PORT) -> DataFrame:
    return on_port(stream(spark, folder, "socket_lines"), port)


def tokens(lines: DataFrame) -> DataFrame:
    """(line_id, arrival_ts, position, word) for every space-separated token."""
    return lines.select("line_id", "arrival_ts", F.posexplode(split_words("value")).alias("position", "word"))


# --- stateless -----------------------------------------------------------------------------------

def short_lines(spark: SparkSession, folder: str, max_chars: int = 5) -> DataFrame:
    """Lines of at most ``max_chars`` code points, empty lines included."""
    return text_lines(spark, folder).where(code_points("value") <= max_chars).select("line_id", "value")


def line_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated token of every text line, with its position in the line."""
    return tokens(text_lines(spark, folder)).select("line_id", F.col("position").cast("int"), "word")


# --- running aggregates over the stream ---------------------------------------------------------

def running_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of all text lines, rewritten whole after each batch."""
    agg = text_stream(spark, folder).agg(F.count(F.lit(1)).alias("line_count"))
    return run_complete(spark, agg, "running_line_count")


def running_number_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of lines that read as whole numbers; other lines are skipped."""
    agg = text_stream(spark, folder).agg(F.sum(lenient_int("value")).cast("bigint").alias("total"))
    return run_complete(spark, agg, "running_number_sum")


def running_number_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running mean, sum, min, max and sample standard deviation of the numeric lines."""
    numbers = text_stream(spark, folder).select(lenient_int("value").alias("n"))
    agg = aggregate_with(numbers, "n", {
        "avg_value": F.avg, "sum_value": lambda c: F.sum(c).cast("bigint"), "min_value": F.min,
        "max_value": F.max, "stddev_value": F.stddev_samp})
    return run_complete(spark, agg, "running_number_stats")


def running_name_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per lower-cased line (spaces kept).

    One row per distinct line can be a large state, so the stream runs in update mode:
    each batch writes only the names it changed, and the latest row per name is the result.
    """
    agg = (text_stream(spark, folder).groupBy(F.lower("value").alias("name"))
           .agg(F.count(F.lit(1)).alias("name_count")))
    return run_update(spark, agg, "running_name_count", ["name"])


def running_count_modes(spark: SparkSession, folder: str) -> DataFrame:
    """The per-name running count reported in complete mode and in update mode.

    Complete mode rewrites every name after each batch; update mode emits only the names a
    batch changed, and the latest emitted row per name gives the same final counts.
    """
    def agg():
        return (text_stream(spark, folder).groupBy(F.lower("value").alias("name"))
                .agg(F.count(F.lit(1)).alias("name_count")))
    complete = run_complete(spark, agg(), "running_count_modes_complete")
    update = run_update(spark, agg(), "running_count_modes_update", ["name"])
    return (complete.select(F.lit("complete").alias("output_mode"), "name", "name_count")
            .unionByName(update.select(F.lit("update").alias("output_mode"), "name", "name_count")))


# --- per batch and per window ------------------------------------------------------------------

def chars_per_batch(spark: SparkSession, folder: str, interval_s: int = 1) -> DataFrame:
    """Total code points of the lines arriving in each batch."""
    return (text_lines(spark, folder)
            .groupBy(batch_start("arrival_ts", interval_s).alias("batch_start"))
            .agg(F.sum(code_points("value")).cast("bigint").alias("total_chars")))


def chars_per_arrival_window(spark: SparkSession, folder: str, clock: str = "arrival_ts",
                             length_s: int = 10) -> DataFrame:
    """Characters received per tumbling window of a clock column (receive time here)."""
    out = window_agg(text_lines(spark, folder), clock, length_s, None, [],
                     [F.sum(code_points("value")).cast("bigint").alias("char_count")])
    return out.select(F.col("window_start").alias("start"), F.col("window_end").alias("end"), "char_count")


def trailing_window_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line in each 10 s window sliding by 1 s (ten rows per line)."""
    return window_rows(text_lines(spark, folder), "arrival_ts", 10, 1) \
        .select("window_start", "window_end", "line_id", "value")


def sliding_window_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line in each 10 s window sliding by 5 s (two rows per line)."""
    return window_rows(text_lines(spark, folder), "arrival_ts", 10, 5) \
        .select("window_start", "window_end", "line_id", "value")


def tumbling_window_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line in its disjoint 10 s arrival window."""
    return window_rows(text_lines(spark, folder), "arrival_ts", 10) \
        .select("window_start", "window_end", "line_id", "value")


def line_count_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in the last hour, every 30 s: counted per 30 s pane, then panes summed."""
    return pane_sums(text_lines(spark, folder), "arrival_ts", 3600, 30, [],
                     {"line_count": F.lit(1)}).withColumn("line_count", F.col("line_count").cast("bigint"))


def active_batches_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty 1 s batches per 10 s window sliding by 5 s."""
    batches = text_lines(spark, folder).select(batch_start("arrival_ts", 1).alias("batch")).distinct()
    return pane_sums(batches, "batch", 10, 5, [], {"active_batches": F.lit(1)}) \
        .withColumn("active_batches", F.col("active_batches").cast("bigint"))


def chars_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Total code points per 10 s window sliding by 5 s."""
    return pane_sums(text_lines(spark, folder), "arrival_ts", 10, 5, [],
                     {"total_chars": code_points("value")}) \
        .withColumn("total_chars", F.col("total_chars").cast("bigint"))


def word_count_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Token frequencies per 60 s window sliding by 30 s."""
    return pane_sums(tokens(text_lines(spark, folder)), "arrival_ts", 60, 30, ["word"],
                     {"word_count": F.lit(1)}) \
        .withColumn("word_count", F.col("word_count").cast("bigint"))


def _long_word_value(word) -> F.Column:
    return F.when(code_points(word) >= 10, F.lit(2)).otherwise(F.lit(0))


def word_value_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Two points per token of 10+ code points, totalled per 30 s window every 10 s."""
    return pane_sums(tokens(text_lines(spark, folder)), "arrival_ts", 30, 10, [],
                     {"total_value": _long_word_value(F.col("word"))}) \
        .withColumn("total_value", F.col("total_value").cast("bigint"))


def _long_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tokens(text_lines(spark, folder)).where(code_points("word") >= 10)


def word_value_prefiltered(spark: SparkSession, folder: str) -> DataFrame:
    """The long-word score with short tokens dropped first: windows without one give no row."""
    return pane_sums(_long_tokens(spark, folder), "arrival_ts", 30, 10, [],
                     {"total_value": F.lit(2)}) \
        .withColumn("total_value", F.col("total_value").cast("bigint"))


def word_value_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The long-word score as twice the count of long tokens per window."""
    counted = pane_sums(_long_tokens(spark, folder), "arrival_ts", 30, 10, [], {"long_words": F.lit(1)})
    return counted.select("window_start", "window_end", F.col("long_words").cast("bigint"),
                          (F.col("long_words") * 2).cast("bigint").alias("total_value"))


def word_value_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """The long-word score keyed by a label: long tokens are ('expensive', 2)."""
    labelled = _long_tokens(spark, folder).withColumn("label", F.lit("expensive"))
    return pane_sums(labelled, "arrival_ts", 30, 10, ["label"], {"total_value": F.lit(2)}) \
        .withColumn("total_value", F.col("total_value").cast("bigint"))


# --- delivery, restarts and custom sources --------------------------------------------------

def word_batches_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each micro-batch written as text into a folder per batch id."""
    run = run_folder(spark, "word_batches_to_text")
    words = text_stream(spark, folder).select(F.explode(split_words("value")).alias("word"))
    runner.run(words, f"{run}/checkpoint", for_each_batch=sinks.batch_folders(f"{run}/text", fmt="text"))
    return sinks.read_batch_folders(spark, f"{run}/text", "value string", fmt="text") \
        .select(F.col("value").alias("word"))


def word_count_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Running word count that is stopped part-way and resumed from its checkpoint.

    The lines are replayed in arrival order; the first run sees only the first half,
    more land while the query is stopped, and the second run picks up from the checkpoint.
    Batches write only the words they changed (update mode); the latest row per word is
    the result, equal to one uninterrupted run.
    """
    run = run_folder(spark, "word_count_resume")
    lines = text_lines(spark, folder).select("line_id", "value")
    arriving = Replay(lines, "line_id", f"{run}/source", 2)
    while arriving.release():
        words = arriving.rows().select(F.explode(split_words("value")).alias("word"))
        runner.run(words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count")), f"{run}/checkpoint", mode="update",
                   for_each_batch=sinks.update_log(f"{run}/out"))
    return sinks.read_update_log(spark, f"{run}/out", "word string, word_count bigint", ["word"])


def continuous_upper_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased lines from a map-only query (no aggregation, join or sort).

    The same plan runs under a continuous trigger on sources that support it (Kafka,
    sockets); see :func:`upper_lines_continuous`. Over a landed table it runs in
    micro-batches.
    """
    upper = upper_lines(text_stream(spark, folder).select("line_id", "value"))
    return run_to_batches(spark, upper, "continuous_upper_lines").dropDuplicates(["line_id"])


def upper_lines(lines: DataFrame) -> DataFrame:
    """Map-only: every line upper-cased with full Unicode rules, other columns kept."""
    return lines.select(*[c for c in lines.columns if c != "value"], F.upper("value").alias("value"))


def upper_lines_continuous(lines: DataFrame, checkpoint: str, sink_format: str, sink_options: dict | None = None,
                           checkpoint_interval: str = "2 seconds", query_name: str | None = None):
    """Start the upper-casing map as a continuous query; the interval sets checkpoint frequency."""
    return runner.start(upper_lines(lines), checkpoint, sink_format=sink_format, sink_options=sink_options,
                        trigger={"continuous": checkpoint_interval}, query_name=query_name)


def custom_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Socket lines served by the partitioned, replayable ``line_table`` source.

    The query first sees the lines that had arrived by the middle line id, stops, and is
    restarted from its checkpoint once the rest has arrived; no line is lost or repeated.
    """
    spark.dataSource.register(LineTableSource)
    run = run_folder(spark, "custom_source_lines")
    path = table_path(folder, "socket_lines")
    middle = table(spark, folder, "socket_lines").agg(F.percentile_approx("line_id", 0.5)).first()[0]

    def lines(visible):
        r = spark.readStream.format("line_table").option("path", path)
        if visible is not None:
            r = r.option("visibleUpTo", visible)
        return r.load()

    for visible in (middle, None):
        q = runner.start(lines(visible), f"{run}/checkpoint",
                         for_each_batch=sinks.batch_folders(f"{run}/out"),
                         trigger={"processingTime": "1 second"})
        try:
            q.processAllAvailable()
        finally:
            q.stop()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
    return sinks.read_batch_folders(spark, f"{run}/out", "line_id bigint, port int, value string")


# --- SQL stating the results (DuckDB, same tables) ------------------------------------------------

LINES_SQL = "WITH lines AS (SELECT line_id, arrival_ts, value FROM socket_lines WHERE port = 12345)"
TOKENS_SQL = LINES_SQL + """,
split AS (
  SELECT line_id, arrival_ts,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM lines
), tokens AS (
  SELECT line_id, arrival_ts, unnest(toks) AS word, unnest(range(0, len(toks))) AS position FROM split
)"""


def _sliding(length_s: int, slide_s: int, ts: str = "arrival_ts") -> str:
    """Window start k of a row in a sliding window (used with a range of k)."""
    return f"make_timestamp((epoch_us({ts}) // {slide_s * 1_000_000} - k) * {slide_s * 1_000_000})"


SHORT_LINES_SQL = LINES_SQL + " SELECT line_id, value FROM lines WHERE length(value) <= 5"
LINE_WORDS_SQL = TOKENS_SQL + " SELECT line_id, CAST(position AS INTEGER) AS position, word FROM tokens"
RUNNING_LINE_COUNT_SQL = LINES_SQL + " SELECT count(*) AS line_count FROM lines"
NUMBERS_SQL = LINES_SQL + """,
t AS (SELECT regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS v FROM lines),
numbers AS (
  SELECT TRY_CAST(regexp_extract(v, '^([+-]?[0-9]+)([.][0-9]+)?$', 1) AS INTEGER) AS n FROM t
  WHERE regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?')
)"""
RUNNING_NUMBER_SUM_SQL = NUMBERS_SQL + " SELECT CAST(sum(n) AS BIGINT) AS total FROM numbers"
RUNNING_NUMBER_STATS_SQL = NUMBERS_SQL + """
SELECT avg(n) AS avg_value, CAST(sum(n) AS BIGINT) AS sum_value, min(n) AS min_value, max(n) AS max_value,
       stddev_samp(n) AS stddev_value FROM numbers"""
RUNNING_NAME_COUNT_SQL = LINES_SQL + " SELECT lower(value) AS name, count(*) AS name_count FROM lines GROUP BY 1"
CHARS_PER_BATCH_SQL = LINES_SQL + """
SELECT time_bucket(INTERVAL 1 SECOND, arrival_ts) AS batch_start, CAST(sum(length(value)) AS BIGINT) AS total_chars
FROM lines GROUP BY 1"""
CHARS_PER_ARRIVAL_WINDOW_SQL = LINES_SQL + """
SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts) AS start,
       time_bucket(INTERVAL 10 SECOND, arrival_ts) + INTERVAL 10 SECOND AS "end",
       CAST(sum(length(value)) AS BIGINT) AS char_count
FROM lines GROUP BY 1, 2"""
TRAILING_WINDOW_LINES_SQL = LINES_SQL + f"""
SELECT {_sliding(10, 1)} AS window_start, {_sliding(10, 1)} + INTERVAL 10 SECOND AS window_end, line_id, value
FROM lines CROSS JOIN range(0, 10) r(k)"""
SLIDING_WINDOW_LINES_SQL = LINES_SQL + f"""
SELECT {_sliding(10, 5)} AS window_start, {_sliding(10, 5)} + INTERVAL 10 SECOND AS window_end, line_id, value
FROM lines CROSS JOIN range(0, 2) r(k)"""
TUMBLING_WINDOW_LINES_SQL = LINES_SQL + """
SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, arrival_ts) + INTERVAL 10 SECOND AS window_end, line_id, value FROM lines"""
LINE_COUNT_BY_WINDOW_SQL = LINES_SQL + f"""
SELECT {_sliding(3600, 30)} AS window_start, {_sliding(3600, 30)} + INTERVAL 1 HOUR AS window_end,
       count(*) AS line_count
FROM lines CROSS JOIN range(0, 120) r(k) GROUP BY 1, 2"""
ACTIVE_BATCHES_BY_WINDOW_SQL = LINES_SQL + f""",
batches AS (SELECT DISTINCT time_bucket(INTERVAL 1 SECOND, arrival_ts) AS batch FROM lines)
SELECT {_sliding(10, 5, "batch")} AS window_start, {_sliding(10, 5, "batch")} + INTERVAL 10 SECOND AS window_end,
       count(*) AS active_batches
FROM batches CROSS JOIN range(0, 2) r(k) GROUP BY 1, 2"""
CHARS_BY_WINDOW_SQL = LINES_SQL + f"""
SELECT {_sliding(10, 5)} AS window_start, {_sliding(10, 5)} + INTERVAL 10 SECOND AS window_end,
       CAST(sum(length(value)) AS BIGINT) AS total_chars
FROM lines CROSS JOIN range(0, 2) r(k) GROUP BY 1, 2"""
WORD_COUNT_BY_WINDOW_SQL = TOKENS_SQL + f"""
SELECT {_sliding(60, 30)} AS window_start, {_sliding(60, 30)} + INTERVAL 60 SECOND AS window_end, word,
       count(*) AS word_count
FROM tokens CROSS JOIN range(0, 2) r(k) GROUP BY 1, 2, 3"""
WORD_VALUE_BY_WINDOW_SQL = TOKENS_SQL + f"""
SELECT {_sliding(30, 10)} AS window_start, {_sliding(30, 10)} + INTERVAL 30 SECOND AS window_end,
       CAST(sum(CASE WHEN length(word) >= 10 THEN 2 ELSE 0 END) AS BIGINT) AS total_value
FROM tokens CROSS JOIN range(0, 3) r(k) GROUP BY 1, 2"""
WORD_VALUE_PREFILTERED_SQL = TOKENS_SQL + f"""
SELECT {_sliding(30, 10)} AS window_start, {_sliding(30, 10)} + INTERVAL 30 SECOND AS window_end,
       CAST(2 * count(*) AS BIGINT) AS total_value
FROM tokens CROSS JOIN range(0, 3) r(k) WHERE length(word) >= 10 GROUP BY 1, 2"""
WORD_VALUE_BY_COUNT_SQL = TOKENS_SQL + f"""
SELECT {_sliding(30, 10)} AS window_start, {_sliding(30, 10)} + INTERVAL 30 SECOND AS window_end,
       count(*) AS long_words, CAST(2 * count(*) AS BIGINT) AS total_value
FROM tokens CROSS JOIN range(0, 3) r(k) WHERE length(word) >= 10 GROUP BY 1, 2"""
WORD_VALUE_BY_LABEL_SQL = TOKENS_SQL + f"""
SELECT {_sliding(30, 10)} AS window_start, {_sliding(30, 10)} + INTERVAL 30 SECOND AS window_end,
       'expensive' AS label, CAST(2 * count(*) AS BIGINT) AS total_value
FROM tokens CROSS JOIN range(0, 3) r(k) WHERE length(word) >= 10 GROUP BY 1, 2"""
WORD_BATCHES_TO_TEXT_SQL = TOKENS_SQL + " SELECT word FROM tokens"
WORD_COUNT_RESUME_SQL = TOKENS_SQL + " SELECT word, count(*) AS word_count FROM tokens GROUP BY 1"
CONTINUOUS_UPPER_LINES_SQL = LINES_SQL + " SELECT line_id, upper(value) AS value FROM lines"
CUSTOM_SOURCE_LINES_SQL = "SELECT line_id, port, value FROM socket_lines"
