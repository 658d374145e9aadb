"""A reproducible shuffle of documents into shards of equal row counts.

Every row gets a global number, and a Feistel permutation with cycle walking turns the number
into a position. Shard and slot follow from the position alone, so any row's place can be
computed, and checked, without looking at other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered inside this many hash cells; the table of cell offsets is broadcast.
CELLS = 4096
ROUNDS = 4
#: Positions outside the table are fewer than the square root of its rows, so a walk of more
#: steps than this has a chance below 1e-40 on large tables and cannot happen on small ones.
WALK_STEPS = 40


def _permute_once(x: Column, left_size: Column, right_size: Column, seed: int) -> Column:
    """One Feistel pass over the grid ``left_size * right_size``, a bijection on its cells."""
    start = F.struct((x % left_size).alias("l"), ((x - x % left_size) / left_size).cast("long").alias("r"))

    def one_round(s: Column, j: Column) -> Column:
        left = F.pmod(s["l"] + F.pmod(F.xxhash64(F.lit(seed), j, s["r"]), left_size), left_size)
        right = F.pmod(s["r"] + F.pmod(F.xxhash64(F.lit(seed), j, s["l"]), right_size), right_size)
        return (F.when(j % 2 == 1, F.struct(left.alias("l"), s["r"].alias("r")))
                .otherwise(F.struct(s["l"].alias("l"), right.alias("r"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round,
                       lambda s: s["r"] * left_size + s["l"])


def permuted_position(number: Column, rows: Column, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to ``rows`` - 1) in a seeded permutation of all rows."""
    left_size = F.ceil(F.sqrt(rows))
    right_size = F.ceil(rows / left_size)
    first = _permute_once(number, left_size, right_size, seed)
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK_STEPS)), first,
        lambda at, _: F.when(at < rows, at).otherwise(_permute_once(at, left_size, right_size, seed)))
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("cycle walk too long")).cast("long"))


def number_rows(rows: DataFrame) -> DataFrame:
    """Add ``row_number`` (gapless from 0) and ``total_rows``, whatever the layout of the input.

    Rows are numbered by hash cell and by value inside a cell. Repeated rows are counted before
    the shuffle and take consecutive numbers, so a large group of them is never sorted. Expects
    no input columns named ``_cell``, ``_copies``, ``_before``, ``_offset``.
    """
    columns = rows.columns
    distinct = (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_cell", F.pmod(F.xxhash64(*columns), F.lit(CELLS))))
    by_cell = Window.orderBy("_cell")
    offsets = (distinct.groupBy("_cell").agg(F.sum("_copies").alias("_n"))
               .select("_cell", (F.sum("_n").over(by_cell) - F.col("_n")).alias("_offset"),
                       F.sum("_n").over(Window.partitionBy()).alias("total_rows")))
    inside = Window.partitionBy("_cell").orderBy(*columns)
    first = F.col("_offset") + F.col("_before") - F.col("_copies")
    return (distinct.withColumn("_before", F.sum("_copies").over(inside))
            .join(F.broadcast(offsets), "_cell")  # at most CELLS rows
            .select(*columns, "total_rows",
                    F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias("row_number")))


def shard_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Spread documents over ``shards`` whose row counts differ by at most one.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``size`` (UTF-8
    bytes of the text plus 8), ``text_crc32``, ``row_number``, ``position``, ``shard`` and ``slot``
    (gapless from 0 in each shard). A null text counts as no bytes; rows with null ids and repeated
    rows each get their own slot; an empty table gives an empty result. The same rows get the
    same places however the input is stored.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = (number_rows(rows)
              .withColumn("position", permuted_position(F.col("row_number"), F.col("total_rows"), seed)))
    return placed.select("doc_id", "size", "text_crc32", "row_number", "position",
                         (F.col("position") % shards).cast("int").alias("shard"),
                         ((F.col("position") - F.col("position") % shards) / shards).cast("long").alias("slot"))
