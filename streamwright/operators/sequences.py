"""Ordered sequences inside groups: positions, running sums, rolling means and gaps.

A group (for example one click session) may hold a large share of all rows, so nothing
here puts a whole group in one task. Rows are cut into consecutive ranges of the ordering
(slices), which splits a hot group; positions and running sums are computed inside each
(group, slice) and shifted by the totals of the group's earlier slices (a table of at most
one row per group and slice). To look back a fixed number of rows, each slice is handed only
the last rows of its group's earlier slices; the rest is a row frame inside the slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root


def numeric_key(df: DataFrame, col: str):
    """``col`` as a double when it is numeric or a timestamp, else None."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col)).cast("double")
    if isinstance(dtype, T.NumericType):
        return F.col(col).cast("double")
    return None


def cut_slices(df: DataFrame, group: list[str], order: list[str], n: int, cuts: list[float] | None = None) -> DataFrame:
    """Add ``_slice``: consecutive ranges of the ordering, stable if tasks are re-run.

    With a numeric or time first ordering column the ranges are cut at its approximate
    quantiles (one pass over that column, saved if ``cuts`` are known) and assigned by binary search; otherwise the
    rows are range-partitioned and checkpointed so the slice numbers cannot change.
    """
    key = numeric_key(df, order[0])
    if key is None:
        checkpoint_root(df.sparkSession)
        return (df.repartitionByRange(n, *[F.col(c) for c in group + order])
                .withColumn("_slice", F.spark_partition_id())
                .checkpoint(eager=True))
    from pyspark.ml.feature import Bucketizer
    keyed = df.withColumn("_key", F.coalesce(key, F.lit(float("-inf"))))
    if cuts is None:
        cuts = keyed.approxQuantile("_key", [i / n for i in range(1, n)], 0.001) if n > 1 else []
    splits = sorted({-float("inf"), *cuts, float("inf")})
    if len(splits) < 3:
        return keyed.withColumn("_slice", F.lit(0)).drop("_key")
    bucketizer = Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket", handleInvalid="keep")
    return bucketizer.transform(keyed).withColumn("_slice", F.col("_bucket").cast("int")).drop("_key", "_bucket")


def rank_within_groups(df: DataFrame, group: list[str], order: list[str], sums: list[str] = (),
                       slices: int | None = None, maxima: list[str] = ()) -> DataFrame:
    """Add ``_pos`` (1-based position in the group by ``order``), ``_cum_<c>`` running sums and ``_max_<c>`` running maxima.

    ``order`` must make rows unique within a group. Rows are cut into consecutive slices of
    the ordering (see :func:`cut_slices`), so a group holding a large share of the rows spans
    several slices and no task holds it whole.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = cut_slices(df, group, order, n)
    local_w = Window.partitionBy(*group, "_slice").orderBy(*order)
    run_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumn("_lpos", F.row_number().over(local_w))
    for c in sums:
        local = local.withColumn(f"_lcum_{c}", F.sum(c).over(run_w))
    for c in maxima:
        local = local.withColumn(f"_lmax_{c}", F.max(c).over(run_w))
    totals = sliced.groupBy(*group, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sums],
        *[F.max(c).alias(f"_m_{c}") for c in maxima])
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_slice",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off_n"),
                            *[F.coalesce(F.sum(f"_s_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}")
                              for c in sums],
                            *[F.max(f"_m_{c}").over(earlier).alias(f"_top_{c}") for c in maxima])
    out = local.join(offsets, [*group, "_slice"], "inner")
    out = out.withColumn("_pos", F.col("_off_n") + F.col("_lpos"))
    for c in sums:
        out = out.withColumn(f"_cum_{c}", F.col(f"_off_{c}") + F.col(f"_lcum_{c}"))
    for c in maxima:
        out = out.withColumn(f"_max_{c}", F.greatest(f"_top_{c}", f"_lmax_{c}")).drop(f"_top_{c}", f"_lmax_{c}")
    drop = ["_slice", "_lpos", "_off_n"] + [f"_lcum_{c}" for c in sums] + [f"_off_{c}" for c in sums]
    return out.drop(*drop)


def rank_by_number(df: DataFrame, group: list[str], number: str, name: str) -> DataFrame:
    """Add ``rank``: the 1-based position in the group by ``number`` descending, then ``name`` ascending.

    Many rows of a group may share a number. Each is placed among its equals by ranges of the names, and shifted by how many
    rows have a greater number, counted per distinct number.
    """
    placed = rank_within_groups(df, [*group, number], [name])
    greater = Window.partitionBy(*group).orderBy(F.desc(number)).rowsBetween(Window.unboundedPreceding, -1)
    ahead = (df.groupBy(*group, number).agg(F.count(F.lit(1)).alias("_n"))
             .select(*group, number, F.coalesce(F.sum("_n").over(greater), F.lit(0)).alias("_ahead")))
    return placed.join(ahead, [*group, number]).withColumn("rank", (F.col("_ahead") + F.col("_pos")).cast("int")).drop("_ahead", "_pos")


def _with_rows_before(df: DataFrame, group: list[str], order: list[str], value: Column, n: int, cuts: list[float] | None = None) -> DataFrame:
    """Cut ``df`` into slices; add ``_v`` (``value``) and ``_before``, the group's last ``n`` values before the slice.

    Each slice that has the group holds a row of it at least, so its ``n`` slices before suffice.
    """
    sliced = cut_slices(df, group, order, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), cuts).withColumn("_v", value)
    key = [*group, "_slice"]
    from_end = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in order])
    last = (sliced.select(*dict.fromkeys([*key, *order, "_v"])).withColumn("_back", F.row_number().over(from_end))
            .where(F.col("_back") <= n).groupBy(*key)
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("_back")).alias("at"), "_v"))).getField("_v").alias("_last")))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(-n, -1)
    before = last.select(*key, F.flatten(F.collect_list("_last").over(earlier)).alias("_before"))
    return sliced.join(before, key)


def rolling_mean_last_n(df: DataFrame, group: list[str], order: list[str], value: str, n: int,
                        out_col: str = "avg_value", cuts: list[float] | None = None) -> DataFrame:
    """Mean of ``value`` over each row and the ``n - 1`` rows before it in its group.

    Rows with fewer than ``n - 1`` predecessors give no row; a null value counts as 0. ``cuts`` are for :func:`cut_slices`.
    """
    rows = _with_rows_before(df, group, order, F.coalesce(value, F.lit(0)), max(1, n - 1), cuts)
    frame = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(1 - n, 0)
    rows = (rows.withColumn("_sum", F.sum("_v").over(frame)).withColumn("_missing", F.lit(n) - F.count(F.lit(1)).over(frame))
            .where(F.size("_before") >= F.col("_missing")))
    kind = rows.schema["_sum"].dataType
    carried = F.slice("_before", (F.size("_before") - F.col("_missing") + 1).cast("int"), F.col("_missing").cast("int"))
    total = F.aggregate(carried, F.col("_sum"), lambda acc, v: (acc + v).cast(kind))
    return rows.withColumn(out_col, total / F.lit(float(n))).drop("_slice", "_v", "_before", "_sum", "_missing")


def with_previous(df: DataFrame, group: list[str], order: list[str], value: Column, out_col: str) -> DataFrame:
    """Add ``value`` of the row before each row in its group; the first row of a group gives no row."""
    inside = Window.partitionBy(*group, "_slice").orderBy(*order)
    rows = (_with_rows_before(df, group, order, value, 1)
            .withColumn("_first", F.row_number().over(inside) == 1).withColumn("_previous", F.lag("_v").over(inside))
            .where(~F.col("_first") | (F.size("_before") > 0)))
    previous = F.when(F.col("_first"), F.get("_before", F.lit(0))).otherwise(F.col("_previous"))
    return rows.withColumn(out_col, previous).drop("_slice", "_v", "_before", "_first", "_previous")


def gaps_to_previous(df: DataFrame, group: list[str], order: list[str], ts: str,
                     out_col: str = "gap_ms") -> DataFrame:
    """Whole milliseconds between each row's ``ts`` and the previous row's in its group.

    The first row of a group gives no row.
    """
    rows = with_previous(df, group, order, F.unix_micros(ts), "_previous_ts")
    return rows.withColumn(out_col, F.floor((F.unix_micros(ts) - F.col("_previous_ts")) / 1000).cast("bigint")).drop("_previous_ts")
