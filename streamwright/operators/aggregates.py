"""Aggregates that need more than a one-liner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_string_agg(df: DataFrame, col: str, sep: str = ", ", out_col: str = "names",
                       tiebreak: list[str] = (), slices: int | None = None) -> DataFrame:
    """All values of ``col`` sorted by code point and joined with ``sep``, in one row.

    The sort is distributed: rows are range-partitioned on (value, ``tiebreak``) into
    ordered slices, so even one value repeated across a large share of the rows spreads
    over several slices; each slice is joined into one partial string and only the
    partial strings (one per slice) are combined at the end. An empty input gives ''.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(F.col(col).alias("v"), *[F.col(c) for c in tiebreak]).alias("_k")
    values = df.where(F.col(col).isNotNull()).select(key)
    parts = (values.repartitionByRange(n, "_k").withColumn("_slice", F.spark_partition_id())
             .groupBy("_slice")
             .agg(F.min("_k").alias("_first"),
                  F.array_join(F.transform(F.array_sort(F.collect_list("_k")), lambda k: k["v"]), sep).alias("_part")))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("_first", "_part"))), lambda x: x["_part"])
    return parts.agg(F.coalesce(F.array_join(ordered, sep), F.lit("")).alias(out_col))


def aggregate_with(df: DataFrame, column, functions: dict) -> DataFrame:
    """One row aggregating ``column`` with caller-chosen aggregates, named by the dict keys.

    Each value maps a column to an aggregate column, for example ``F.avg`` or
    ``lambda c: F.sum(c).cast("bigint")``. Works as a running aggregate on a stream.
    """
    c = F.col(column) if isinstance(column, str) else column
    return df.agg(*[fn(c).alias(name) for name, fn in functions.items()])


def inspect(df: DataFrame, sample_rows: int = 5) -> DataFrame:
    """Print the schema and a few rows, and return the row count as a one-row table."""
    df.printSchema()
    df.show(sample_rows, truncate=False)
    return df.agg(F.count(F.lit(1)).alias("row_count"))


#: Values per bucket when percentiles are looked for.
_BUCKET = 1 << 20


def exact_percentiles(df: DataFrame, group: str, value: str, per_mille: dict[str, int], weight: str | None = None) -> DataFrame:
    """Per group: for each name, the least of its whole-number values that at least so many thousandths of its rows don't exceed.

    A row counts ``weight`` times if given. Rows are counted by value, so equal values don't move one by one. Of these counts, sums by bucket of neighbouring values show
    which bucket holds each percentile, and only that one is put in order.
    """
    counts = df.groupBy(group, value).agg(F.sum(weight or F.lit(1)).alias("_n")).withColumn("_bucket", F.floor(F.col(value) / _BUCKET))
    in_order = Window.partitionBy(group).orderBy("_bucket")
    buckets = (counts.groupBy(group, "_bucket").agg(F.sum("_n").alias("_n")).withColumn("_until", F.sum("_n").over(in_order))
               .withColumn("_all", F.sum("_n").over(Window.partitionBy(group))))
    asked = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(share).alias("share")) for name, share in per_mille.items()]))
    reached = 1000 * F.col("_until") >= F.col("_p.share") * F.col("_all")
    found = (buckets.select("*", asked.alias("_p")).where(reached & (1000 * (F.col("_until") - F.col("_n")) < F.col("_p.share") * F.col("_all")))
             .select(group, "_bucket", "_p", "_all", (F.col("_until") - F.col("_n")).alias("_before")))
    inside = Window.partitionBy(group, "_p").orderBy(value)
    values = (counts.join(found, [group, "_bucket"]).withColumn("_until", F.col("_before") + F.sum("_n").over(inside)).where(reached))
    return values.groupBy(group).agg(*[F.min(F.when(F.col("_p.name") == name, F.col(value))).alias(name) for name in per_mille])
