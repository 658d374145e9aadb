"""Shared plumbing for jobs: input tables and streaming runs into per-batch folders."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators.records import Decoded
from ..session import configure, run_folder
from ..streaming import runner, sinks
from ..tables import read_table, stream_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, name)


#: Files per micro-batch when a landing folder holds a backlog; ``availableNow`` runs honour
#: it, so a large backlog is processed as a sequence of bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return stream_table(spark, folder, name, MAX_FILES_PER_TRIGGER)


def decode_stream_to_folders(spark: SparkSession, source: DataFrame, job: str,
                             decode: Callable[[DataFrame], Decoded], rows_schema) -> DataFrame:
    """Decode a stream batch by batch into ``rows/`` and ``quarantine/`` folders.

    Each batch is cached once so decoding for rows and for rejects reads it once. Both
    outputs are replaced on a retried batch. Returns the decoded rows read back.
    """
    run = run_folder(spark, job)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            d = decode(batch)
            d.rows.write.mode("overwrite").parquet(f"{run}/rows/batch_id={batch_id}")
            d.rejects.write.mode("overwrite").parquet(f"{run}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    runner.run(source, f"{run}/checkpoint", for_each_batch=write)
    return sinks.read_batch_folders(spark, f"{run}/rows", rows_schema)


def run_to_batches(spark: SparkSession, df: DataFrame, job: str, mode: str = "append") -> DataFrame:
    """Run a stream, writing each batch to its own folder; read back the union."""
    run = run_folder(spark, job)
    runner.run(df, f"{run}/checkpoint", mode=mode, for_each_batch=sinks.batch_folders(f"{run}/out"))
    return sinks.read_batch_folders(spark, f"{run}/out", df.schema)


def run_complete(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Run an aggregate stream in complete mode; read back the result of the last batch."""
    run = run_folder(spark, job)
    runner.run(df, f"{run}/checkpoint", mode="complete", for_each_batch=sinks.batch_folders(f"{run}/out"))
    return sinks.read_latest_batch(spark, f"{run}/out", df.schema)


def run_update(spark: SparkSession, df: DataFrame, job: str, keys: list[str]) -> DataFrame:
    """Run an aggregate stream in update mode; read back the latest row of every key."""
    run = run_folder(spark, job)
    runner.run(df, f"{run}/checkpoint", mode="update", for_each_batch=sinks.update_log(f"{run}/out"))
    return sinks.read_update_log(spark, f"{run}/out", df.schema, keys)


def with_quarantine(spark: SparkSession, decoded: Decoded, job: str) -> DataFrame:
    """Write a batch decode's rejects to the job's quarantine folder and return its rows."""
    run = run_folder(spark, job)
    decoded.rejects.write.mode("overwrite").parquet(f"{run}/quarantine")
    return decoded.rows
