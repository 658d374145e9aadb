"""Exact de-duplication through an extendible-hash index kept in the shared folder.

The index has three parts. *Entries* hold every document with the hash of its normalised text.
The *directory* maps leading hash bits to buckets: a bucket with too many keys is split by one
more bit until it fits. *Chains* hold the texts of keys that occur more than once. They are grouped by
their bytes, so two texts that merely share a hash stay apart; buckets label chains but do not place them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamwright.session import run_folder

#: The directory can double this many times; it has at most 2**DIRECTORY_BITS rows.
DIRECTORY_BITS = 14
#: Keys that a bucket holds before it is split.
BUCKET_KEYS = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Texts of single bytes take the faster built-in."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _LOWER)))


def _normal(text: str) -> Column:
    return lower_ascii(F.coalesce(F.col(text), F.lit("")))


def build_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Map each cell (the leading DIRECTORY_BITS of ``key``) to its ``bucket``.

    ``keys`` has one row per distinct key. A bucket is the shortest run of leading bits that at most
    ``bucket_keys`` keys share; only overfull buckets are split further.
    """
    cells = keys.groupBy(_cell("key").alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    tried = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth"))
    tried = tried.withColumn("prefix", F.floor(F.col("cell") / F.pow(F.lit(2.0), DIRECTORY_BITS - F.col("depth"))))
    filled = (tried.withColumn("filled", F.sum("n").over(Window.partitionBy("depth", "prefix")))
              .where((F.col("filled") <= bucket_keys) | (F.col("depth") == DIRECTORY_BITS)))
    return (filled.groupBy("cell").agg(F.min(F.struct("depth", "prefix")).alias("b"))
            .select("cell", F.struct("b.depth", "b.prefix").alias("bucket")))


def _cell(key: str) -> Column:
    return F.shiftrightunsigned(F.col(key), 64 - DIRECTORY_BITS)


def group_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Find documents whose texts are equal after lower-casing A-Z.

    Reads ``doc_id`` and ``text`` and carries every column of ``docs`` along in the struct ``doc``.
    Returns ``doc``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Of equal texts the row with
    the largest ``doc_id`` stays (null ids come last; of repeated ids exactly one row stays). A null
    text counts as empty; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "exact_dedup")
    normal = _normal("text")
    (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                 F.xxhash64(normal).alias("key"), F.sha2(normal, 256).alias("text_sha256"),
                 F.monotonically_increasing_id().alias("row"))
     .write.option("compression", "zstd").parquet(f"{path}/entries"))
    entries = spark.read.parquet(f"{path}/entries")

    keys = entries.groupBy("key").agg(F.count(F.lit(1)).alias("entries"))
    directory = build_directory(keys, bucket_keys)
    shared = (keys.where("entries > 1").withColumn("cell", _cell("key"))
              .join(F.broadcast(directory), "cell")  # at most 2**DIRECTORY_BITS rows
              .select("key", "bucket"))
    chains = (entries.join(shared, "key")
              .groupBy("bucket", "key", _normal("doc.text").alias("bytes"))
              .agg(F.count(F.lit(1)).alias("group_size"),
                   F.max(F.struct(F.col("doc.doc_id").alias("id"), "row")).alias("last")))
    groups = chains.select("key", F.sha2("bytes", 256).alias("text_sha256"), "group_size", "last")
    return (entries.join(groups, ["key", "text_sha256"], "left")
            .select("doc",
                    F.when(F.col("last").isNull(), F.col("doc.doc_id")).otherwise(F.col("last.id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that :func:`group_copies` keeps, with their own columns."""
    return group_copies(docs).where("kept").select("doc.*")
