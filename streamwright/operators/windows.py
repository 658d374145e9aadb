"""Time windows over event time or arrival time.

Windows are epoch-aligned and half-open ``[start, end)``. Sliding windows whose length is
a multiple of the slide are computed through panes: rows are first reduced into tumbling
panes of one slide, then each pane (not each row) is expanded into the windows that
contain it. That keeps the expansion proportional to the number of panes instead of
rows times length/slide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seconds(n: int) -> str:
    return f"{int(n)} seconds"


def floor_time(ts: Column | str, interval_s: int) -> Column:
    """Start of the epoch-aligned interval of ``interval_s`` seconds holding ``ts``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = F.lit(int(interval_s) * 1_000_000).cast("bigint")
    return F.timestamp_micros(us - F.pmod(us, step))


def batch_start(ts: Column | str, interval_s: int = 1) -> Column:
    """Start of the epoch-aligned arrival batch of length ``interval_s`` holding ``ts``."""
    return floor_time(ts, interval_s)


def window_rows(df: DataFrame, ts: str, length_s: int, slide_s: int | None = None,
                offset_s: int = 0) -> DataFrame:
    """Every row once per window containing it, with ``window_start`` and ``window_end``.

    Windows start at the epoch plus ``offset_s`` plus multiples of the slide, so a job can
    align them to when a stream started instead of to the epoch.
    """
    w = F.window(ts, seconds(length_s), seconds(slide_s or length_s), seconds(offset_s))
    return df.select(w.start.alias("window_start"), w.end.alias("window_end"), "*")


def window_agg(df: DataFrame, ts: str, length_s: int, slide_s: int | None, keys: list,
               aggs: list[Column], offset_s: int = 0) -> DataFrame:
    """Aggregate per window (and keys) directly with ``window``; aggregates must be aliased.

    ``offset_s`` shifts window alignment away from the epoch, as in :func:`window_rows`.
    """
    w = F.window(ts, seconds(length_s), seconds(slide_s or length_s), seconds(offset_s)).alias("_w")
    out = df.groupBy(w, *keys).agg(*aggs)
    return out.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *[c for c in out.columns if c != "_w"])


def pane_sums(df: DataFrame, ts: str, length_s: int, slide_s: int, keys: list[str],
              measures: dict[str, Column]) -> DataFrame:
    """Additive measures per sliding window (and keys), through panes.

    ``measures`` maps an output name to a per-row numeric column; each window's value is
    the sum over its rows. Windows without rows give no row. Needs ``length_s`` to be a
    multiple of ``slide_s``.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    k = length_s // slide_s
    pane = floor_time(ts, slide_s).alias("_pane")
    panes = (df.groupBy(pane, *keys)
             .agg(*[F.sum(c).alias(name) for name, c in measures.items()]))
    step_us = slide_s * 1_000_000
    starts = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                         lambda j: F.timestamp_micros(F.unix_micros("_pane") - j.cast("bigint") * step_us))
    expanded = panes.select(F.explode(starts).alias("window_start"), *keys, *measures.keys())
    return (expanded.groupBy("window_start", *keys)
            .agg(*[F.sum(name).alias(name) for name in measures])
            .select("window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + length_s * 1_000_000).alias("window_end"),
                    *keys, *measures.keys()))


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
                          coarse_s: int = 3600) -> DataFrame:
    """Add the maximum of ``value_col`` over all rows strictly before each row's ``order_col``.

    ``df`` has one row per distinct ``order_col`` (for example one row per batch). The
    scan is two-level: a running maximum over coarse buckets of ``coarse_s`` seconds
    (one row per bucket) and one inside each bucket, so no single task sees every row.
    """
    coarse = floor_time(order_col, coarse_s)
    staged = df.withColumn("_coarse", coarse)
    per_coarse = staged.groupBy("_coarse").agg(F.max(value_col).alias("_cmax"))
    before = Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_coarse.select("_coarse", F.max("_cmax").over(before).alias("_cprev"))
    inside = Window.partitionBy("_coarse").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (staged.withColumn("_iprev", F.max(value_col).over(inside))
            .join(prefix, "_coarse", "left")
            .withColumn(out_col, F.greatest("_cprev", "_iprev"))
            .drop("_coarse", "_cprev", "_iprev"))


def watermark_per_batch(events: DataFrame, event_ts: str, arrival_ts: str, batch_s: int,
                        delay_s: int) -> DataFrame:
    """Per arrival batch: events, min/max event time and the watermark in force.

    The watermark before a batch is the greatest event time of all earlier batches minus
    ``delay_s``; the first batch has none.
    """
    per_batch = (events.groupBy(batch_start(arrival_ts, batch_s).alias("batch_start"))
                 .agg(F.count(F.lit(1)).alias("events"), F.min(event_ts).alias("min_created"),
                      F.max(event_ts).alias("max_created")))
    with_prev = exclusive_running_max(per_batch, "batch_start", "max_created", "_prev_max")
    return with_prev.select("batch_start", "events", "min_created", "max_created",
                            (F.col("_prev_max") - F.expr(f"INTERVAL {int(delay_s)} SECONDS")).alias("watermark"))


def mark_late(events: DataFrame, event_ts: str, arrival_ts: str, batch_s: int, delay_s: int,
              window_s: int, batches: DataFrame | None = None) -> DataFrame:
    """Flag each event that a watermarked window aggregation would drop.

    An event is late when the end of its window is at or before the watermark in force
    for its arrival batch. Adds ``batch_start``, ``window_start``, ``window_end``, ``late``.
    """
    batches = batches if batches is not None else watermark_per_batch(events, event_ts, arrival_ts, batch_s, delay_s)
    start = floor_time(event_ts, window_s)
    end = F.timestamp_micros(F.unix_micros(start) + int(window_s) * 1_000_000)
    staged = events.select("*", batch_start(arrival_ts, batch_s).alias("batch_start"),
                           start.alias("window_start"), end.alias("window_end"))
    return (staged.join(batches.select("batch_start", "watermark"), "batch_start", "left")
            .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))))


def late_counts(events: DataFrame, event_ts: str, arrival_ts: str, batch_s: int, delay_s: int,
                window_s: int, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Watermark replay on aggregates: one pass over the events.

    Events are first counted per (arrival batch, event window, keys) with their event-time
    range; per-batch statistics and watermarks come from that table, and the late test
    (window end at or before the batch's watermark) is applied to its rows, so the join
    with the watermarks never touches individual events. Returns ``(flagged, batches)``:
    ``flagged`` has batch_start, window_start, window_end, keys, ``n`` and ``late``;
    ``batches`` is :func:`watermark_per_batch`'s table.
    """
    start = floor_time(event_ts, window_s)
    fine = (events.groupBy(batch_start(arrival_ts, batch_s).alias("batch_start"), start.alias("window_start"), *keys)
            .agg(F.count(F.lit(1)).alias("n"), F.min(event_ts).alias("_min"), F.max(event_ts).alias("_max")))
    per_batch = fine.groupBy("batch_start").agg(
        F.sum("n").alias("events"), F.min("_min").alias("min_created"), F.max("_max").alias("max_created"))
    with_prev = exclusive_running_max(per_batch, "batch_start", "max_created", "_prev_max")
    batches = with_prev.select("batch_start", "events", "min_created", "max_created",
                               (F.col("_prev_max") - F.expr(f"INTERVAL {int(delay_s)} SECONDS")).alias("watermark"))
    end = F.timestamp_micros(F.unix_micros("window_start") + int(window_s) * 1_000_000)
    flagged = (fine.join(batches.select("batch_start", "watermark"), "batch_start", "left")
               .select("batch_start", "window_start", end.alias("window_end"), *keys, "n",
                       F.coalesce(end <= F.col("watermark"), F.lit(False)).alias("late")))
    return flagged, batches


def zero_fill(df: DataFrame, start_col: str, step_s: int, fill: dict) -> DataFrame:
    """Add a row for every empty window between the first and the last one.

    Windows are ``step_s`` apart starting at epoch-aligned ``start_col`` values; missing ones
    get the values in ``fill`` (for example ``{"total_chars": 0}``) and nulls elsewhere. The
    generated range grows with the time span covered, not with the data.
    """
    spark = df.sparkSession
    bounds = df.agg(F.min(F.unix_micros(start_col)).alias("lo"), F.max(F.unix_micros(start_col)).alias("hi")).first()
    if bounds.lo is None:
        return df
    step = int(step_s) * 1_000_000
    starts = (spark.range(0, (bounds.hi - bounds.lo) // step + 1)
              .select(F.timestamp_micros(F.lit(bounds.lo) + F.col("id") * step).alias(start_col)))
    filled = starts.join(df, start_col, "left")
    for col, value in fill.items():
        filled = filled.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return filled.select(*df.columns)
