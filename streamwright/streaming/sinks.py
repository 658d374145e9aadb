"""Micro-batch sinks.

Batch callbacks deliver at least once: a batch may be handed over again after a failure.
Every sink here is therefore idempotent by batch id (a retried batch replaces its own
output) or by key (an upsert). Readers turn the written output back into a table.
"""

from __future__ import annotations

import json
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ..functions.files import jvm_path, open_for_write


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


# --- per-batch folders -------------------------------------------------------------------------

def batch_folders(folder: str, fmt: str = "parquet", skip_empty: bool = False,
                  transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable:
    """Write each micro-batch into ``<folder>/batch_id=<id>``, replacing it on retry.

    In text files only a line feed ends a row, so carriage returns stay part of the text.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").format(fmt).options(**_line_ends(fmt)).save(_batch_path(folder, batch_id))
    return write


def _line_ends(fmt: str) -> dict[str, str]:
    return {"lineSep": "\n"} if fmt == "text" else {}


def read_batch_folders(spark: SparkSession, folder: str, schema: StructType | str,
                       fmt: str = "parquet") -> DataFrame:
    """Union of every batch folder (without the batch id), or an empty table."""
    if not _exists(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.format(fmt).options(**_line_ends(fmt)).schema(with_batch_id(spark, schema)).load(folder)
    return df.drop("batch_id")


def read_latest_batch(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The newest batch folder, as written by a complete-mode query."""
    ids = batch_ids(spark, folder)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_batch_path(folder, max(ids)))


# --- update logs resolved by key -------------------------------------------------------------

def update_log(folder: str) -> Callable:
    """Append each update-mode batch (changed rows only) as its own folder."""
    return batch_folders(folder)


def read_update_log(spark: SparkSession, folder: str, schema: StructType | str,
                    keys: list[str]) -> DataFrame:
    """The latest row of every key across all logged batches."""
    df = spark.read.schema(with_batch_id(spark, schema)).parquet(folder) if _exists(spark, folder) \
        else spark.createDataFrame([], with_batch_id(spark, schema))
    others = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


# --- keyed upsert ----------------------------------------------------------------------------------

def keyed_upsert(folder: str, keys: list[str], order: list[str]) -> Callable:
    """Upsert each batch into a keyed store kept as a log of per-batch latest rows.

    Within a batch only each key's latest row (by ``order``) is written; readers keep the
    latest per key across batches, so the result does not depend on batch boundaries.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = _latest_by(batch, keys, order)
        latest.write.mode("overwrite").parquet(_batch_path(folder, batch_id))
    return write


def read_keyed_store(spark: SparkSession, folder: str, schema: StructType | str,
                     keys: list[str], order: list[str]) -> DataFrame:
    if not _exists(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(with_batch_id(spark, schema)).parquet(folder).drop("batch_id")
    return _latest_by(df, keys, order)


def _latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


# --- relational table ------------------------------------------------------------------------------

def table_writer(table: str, mode: str) -> Callable:
    """Write each batch into a catalog table partitioned by ``batch_id``, with an explicit mode.

    ``"overwrite"`` replaces the whole table with every non-empty batch, so only the last
    one survives. ``"append"`` keeps every batch; a retried batch overwrites only its own
    partition, so it is never added twice.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")

    def write(batch: DataFrame, batch_id: int) -> None:
        if mode == "overwrite" and batch.isEmpty():
            return
        conf = batch.sparkSession.conf
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = conf.get(key)
        conf.set(key, "dynamic" if mode == "append" else "static")
        try:
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.insertInto(table, overwrite=True)
        finally:
            conf.set(key, previous)
    return write


def jdbc_writer(url: str, table: str, mode: str, properties: dict | None = None) -> Callable:
    """Write each batch to a relational database over JDBC with an explicit mode.

    The JDBC source appends rows; pair ``"append"`` with a table whose key makes a
    replayed batch collide rather than duplicate, or use :func:`table_writer`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(url, table, mode=mode, properties=properties or {})
    return write


# --- topics ------------------------------------------------------------------------------------------

def topic_writer(topic: str, folder: str | None = None, kafka_options: dict | None = None) -> Callable:
    """Publish ``key``/``value`` rows to a topic.

    With ``kafka_options`` (bootstrap servers and so on) each batch goes to Kafka;
    otherwise the topic is a folder of per-batch files, which makes local runs and
    tests replayable. Extra columns are kept in the folder form for auditing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if kafka_options:
            (batch.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
             .write.format("kafka").options(**kafka_options).option("topic", topic).save())
        else:
            batch.write.mode("overwrite").parquet(_batch_path(f"{folder}/{topic}", batch_id))
    return write


def read_topic_folder(spark: SparkSession, folder: str, topic: str, schema: StructType | str) -> DataFrame:
    return read_batch_folders(spark, f"{folder}/{topic}", schema)


# --- per-partition clients -------------------------------------------------------------------------

class FileEndpoint:
    """A receiving endpoint backed by a folder: one file per batch and partition.

    Stands in for a remote receiver in local runs. A retried partition rewrites its own
    file, so the endpoint's content is the same after a retry.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def connect(self, batch_id: int, partition_id: int) -> "FileEndpointClient":
        return FileEndpointClient(self.folder, batch_id, partition_id)


class FileEndpointClient:
    def __init__(self, folder: str, batch_id: int, partition_id: int):
        self._fh = open_for_write(folder, f"b{batch_id}-p{partition_id}.jsonl")

    def send(self, message: dict) -> None:
        self._fh.write((json.dumps(message, ensure_ascii=False, default=str) + "\n").encode("utf-8"))

    def close(self) -> None:
        self._fh.close()


def partition_push(endpoint_factory: Callable, fields: list[str]) -> Callable:
    """Batch callback that sends every row through one client per partition.

    ``endpoint_factory()`` is called on the executor and must return an object with
    ``connect(batch_id, partition_id)``; the client is closed even when sending fails.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        def send_partition(rows) -> None:
            from pyspark import TaskContext
            client = endpoint_factory().connect(batch_id, TaskContext.get().partitionId())
            try:
                for row in rows:
                    client.send({f: row[f] for f in fields})
            finally:
                client.close()
        batch.select(*fields).foreachPartition(send_partition)
    return write


class KeyedStoreWriter:
    """Row-at-a-time writer into a keyed store: one connection per partition and epoch.

    ``connect(partition_id, epoch_id)`` returns a connection with ``insert(values)`` and
    ``close()``. Values are handed over as bound parameters, never spliced into text.
    """

    def __init__(self, connect: Callable, fields: list[str]):
        self.connect = connect
        self.fields = fields
        self.conn = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.conn = self.connect(partition_id, epoch_id)
        return True

    def process(self, row) -> None:
        self.conn.insert(tuple(row[f] for f in self.fields))

    def close(self, error) -> None:
        if self.conn is not None:
            self.conn.close()
            self.conn = None


class FileKeyedStore:
    """A keyed store kept as insert logs in a folder, one file per partition and epoch.

    An insert replaces an earlier insert of the same key; :func:`read_file_keyed_store`
    resolves the latest insert per key by the rows' order columns.
    """

    def __init__(self, folder: str, fields: list[str]):
        self.folder = folder
        self.fields = fields

    def __call__(self, partition_id: int, epoch_id: int) -> "FileKeyedStoreConnection":
        return FileKeyedStoreConnection(self.folder, self.fields, partition_id, epoch_id)


class FileKeyedStoreConnection:
    def __init__(self, folder: str, fields: list[str], partition_id: int, epoch_id: int):
        self.fields = fields
        self._fh = open_for_write(folder, f"e{epoch_id}-p{partition_id}.jsonl")

    def insert(self, values: tuple) -> None:
        record = json.dumps(dict(zip(self.fields, values)), ensure_ascii=False, default=str)
        self._fh.write((record + "\n").encode("utf-8"))

    def close(self) -> None:
        self._fh.close()


# --- helpers -----------------------------------------------------------------------------------------

def _exists(spark: SparkSession, folder: str) -> bool:
    fs, path = jvm_path(spark, folder)
    return fs.exists(path)


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids that have a folder under ``folder``."""
    if not _exists(spark, folder):
        return []
    fs, path = jvm_path(spark, folder)
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def with_batch_id(spark: SparkSession, schema: StructType | str) -> StructType:
    st = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema
    return StructType(list(st.fields)).add("batch_id", LongType())
