"""Keeping one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_earliest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that is least by ``order``.

    Runs as an aggregate with ``min_by``, so repeats collapse map-side before the shuffle
    and a key that repeats very often never gathers its rows in one place.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*others)
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, F.struct(*order)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]))
