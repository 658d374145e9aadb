"""Joins: equi-joins with disambiguated names, array membership, stream/table and
stream/stream joins (optionally bounded by watermarks)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def renamed(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns: ``{old: new}``."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              how: str = "inner") -> DataFrame:
    """Join on ``left[left_key] == right[right_key]``; column names must already differ."""
    return left.join(right, left[left_key] == right[right_key], how)


def array_membership_join(left: DataFrame, array_col: str, right: DataFrame, right_key: str,
                          element_name: str = "_element") -> DataFrame:
    """Pairs where ``right[right_key]`` is an element of ``left[array_col]``.

    Expressed as explode plus equi-join instead of a nested loop: each distinct non-null
    element is joined once, so a repeated element yields one pair and null or empty arrays
    yield none.
    """
    exploded = (left.select("*", F.explode(F.array_distinct(array_col)).alias(element_name))
                .where(F.col(element_name).isNotNull()))
    return exploded.join(right, exploded[element_name] == right[right_key], "inner")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, bound: str, how: str = "left",
                  watermark_delay: str | None = None) -> DataFrame:
    """Equi-join whose matches must lie within ``bound`` of each other in event time.

    On streams, both sides get a watermark of ``watermark_delay`` so the join can drop
    state older than the bound and emit unmatched outer rows once the watermark passes.
    """
    if watermark_delay:
        left = left.withWatermark(left_time, watermark_delay)
        right = right.withWatermark(right_time, watermark_delay)
    cond = ((left[left_key] == right[right_key])
            & (right[right_time] >= left[left_time] - F.expr(f"INTERVAL {bound}"))
            & (right[right_time] <= left[left_time] + F.expr(f"INTERVAL {bound}")))
    return left.join(right, cond, how)
