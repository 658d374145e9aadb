"""Start a streaming query, wait for it, and surface its failure.

Every query gets its own checkpoint folder. ``available_now`` processes what is there and
stops, which is how scheduled jobs and tests drive a stream; a long-running job passes a
processing-time trigger instead.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame


def start(df: DataFrame, checkpoint: str, *, mode: str = "append",
          for_each_batch: Callable | None = None, sink_format: str | None = None,
          sink_options: dict | None = None, trigger: dict | None = None,
          query_name: str | None = None, writer=None):
    """Start ``df`` writing to a batch callback, a row writer or a sink format."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if for_each_batch is not None:
        w = w.foreachBatch(for_each_batch)
    elif writer is not None:
        w = w.foreach(writer)
    else:
        w = w.format(sink_format or "parquet")
        for k, v in (sink_options or {}).items():
            w = w.option(k, v)
    return w.start()


def run(df: DataFrame, checkpoint: str, *, timeout_s: float | None = None, **kwargs) -> None:
    """Run a query to completion (``availableNow`` by default) and raise if it failed."""
    q = start(df, checkpoint, **kwargs)
    try:
        if timeout_s is None:
            q.awaitTermination()
        elif not q.awaitTermination(timeout_s):
            q.processAllAvailable()
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def run_in_turn(df: DataFrame, checkpoint: str, replays: list, *, trigger: dict | None = None, **kwargs) -> None:
    """Run one query over replayed sources: it handles each range of them before the next is released.

    ``trigger`` is a processing-time trigger; without one, micro-batches follow each other at once.
    """
    q = start(df, checkpoint, trigger=trigger or {"processingTime": "0 seconds"}, **kwargs)
    try:
        while any([replay.release() for replay in replays]):
            q.processAllAvailable()
    finally:
        q.stop()


def console(df: DataFrame, checkpoint: str, *, mode: str = "append", rows: int = 20,
            trigger: dict | None = None):
    """Start ``df`` printing the head of every micro-batch to the driver's console."""
    return start(df, checkpoint, mode=mode, sink_format="console",
                 sink_options={"numRows": rows, "truncate": False}, trigger=trigger)
