"""Replaying a table as an ordered sequence of micro-batches.

:class:`Replay` hands range after range to a running query. Where batches must hold an exact
number of rows, :func:`chunk_rows` cuts the table into chunks, written in parallel as one file each. File
modification times are then set to follow the chunk number, so a file stream reading one file
per trigger delivers chunk ``c`` as micro-batch ``c``; the file system must keep such times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ..functions.files import jvm_path
from ..operators.sequences import cut_slices, numeric_key, rank_within_groups

_EPOCH_MS = 1_000_000_000_000  # modification time of chunk 0, in epoch milliseconds


def chunk_rows(df: DataFrame, order: list[str], rows_per_chunk: int) -> DataFrame:
    """Add ``chunk``: consecutive chunks of exactly ``rows_per_chunk`` rows in ``order``.

    Each chunk ends up in one partition.
    """
    ranked = rank_within_groups(df, [], order)
    return (ranked.withColumn("chunk", F.floor((F.col("_pos") - 1) / rows_per_chunk).cast("bigint"))
            .drop("_pos").repartition("chunk"))


class Replay:
    """A table that arrives on a stream as consecutive ranges of the time or number ``by``.

    All ranges are written in one pass, each into a folder of its own. :meth:`release` moves the next folder to where the stream
    reads, so all its files arrive at once and become one micro-batch. There are about ``turns`` ranges, or more if one would hold over
    ``most_rows``. Rows with equal ``by`` arrive together, those without it first. ``last`` rows, if given, arrive after all others.
    """

    def __init__(self, df: DataFrame, by: str, folder: str, turns: int = 4, most_rows: int = 10_000_000, last: DataFrame | None = None):
        self._spark, self._schema, self._folder = df.sparkSession, df.schema, folder
        self._fs, root = jvm_path(self._spark, folder)
        shares = [i / turns for i in range(1, turns)]
        rows, cuts = df.agg(F.count(F.lit(1)), F.percentile_approx(numeric_key(df, by), shares or [0.5])).first()
        if rows > turns * most_rows:
            turns, cuts = -(-rows // most_rows), None
        elif not shares:
            cuts = []
        cut_slices(df, [], [by], turns, cuts if rows else []).withColumnRenamed("_slice", "turn").write.partitionBy("turn").parquet(f"{folder}/waiting")
        waiting = [s.getPath().getName() for s in self._fs.listStatus(jvm_path(self._spark, f"{folder}/waiting")[1])]
        self._turns = sorted((name for name in waiting if name.startswith("turn=")), key=lambda name: int(name.split("=")[1]))
        if last is not None:
            last.write.parquet(f"{folder}/waiting/last")
            self._turns.append("last")
        self._fs.mkdirs(jvm_path(self._spark, f"{folder}/released")[1])

    def rows(self) -> DataFrame:
        """The released rows as a stream."""
        return self._spark.readStream.schema(self._schema).option("recursiveFileLookup", "true").parquet(f"{self._folder}/released")

    def release(self) -> bool:
        """Let the next range arrive; False if there is none left."""
        if not self._turns:
            return False
        turn = self._turns.pop(0)
        source, target = (jvm_path(self._spark, f"{self._folder}/{state}/{turn}")[1] for state in ("waiting", "released"))
        if not self._fs.rename(source, target):
            raise OSError(f"cannot move {source} to {target}")
        return True


def write_chunks(chunked: DataFrame, order: list[str], folder: str, mode: str = "errorifexists") -> int:
    """Write chunked rows (each chunk in one partition) as one file per chunk under
    ``folder``; returns the chunk count.

    ``mode="append"`` adds later chunks to a replay that is already being read, as new
    input landing while a query is stopped.
    """
    spark = chunked.sparkSession
    (chunked.sortWithinPartitions(*order)
     .write.mode(mode).partitionBy("chunk").parquet(folder))
    return _order_files(spark, folder)


def _order_files(spark: SparkSession, folder: str) -> int:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chunks = 0
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("chunk=")):
            continue
        c = int(name.split("=", 1)[1])
        chunks = max(chunks, c + 1)
        for f in fs.listStatus(status.getPath()):
            if f.getPath().getName().endswith(".parquet"):
                fs.setTimes(f.getPath(), _EPOCH_MS + c * 1000, -1)
    return chunks


def stream_chunks(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Stream the chunks back, one chunk file per micro-batch, in chunk order."""
    st = schema if not isinstance(schema, str) else spark.createDataFrame([], schema).schema
    st = StructType(list(st.fields)).add("chunk", LongType())
    return (spark.readStream.schema(st).option("maxFilesPerTrigger", 1).parquet(folder))
