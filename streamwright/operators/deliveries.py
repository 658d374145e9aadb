"""Records that are delivered more than once, on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_deliveries(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Each key's rows as one row, least by ``order``, marked ``is_new`` if no earlier micro-batch had the key.

    For update mode. Every micro-batch has a time of its own, kept in the checkpoint for retries; a key is new while all its rows
    bear the same one. The state is Spark's own aggregate state, so no row leaves the JVM.
    """
    others = [c for c in rows.columns if c not in keys]
    first = F.min_by(F.struct(*others), F.struct(*order))
    return (rows.withColumn("_batch", F.current_timestamp()).groupBy(*keys)
            .agg(first.alias("_row"), (F.min("_batch") == F.max("_batch")).alias("is_new")).select(*keys, "_row.*", "is_new"))
