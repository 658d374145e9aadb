"""Rolling means over a stream, however many of a key's rows one micro-batch brings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sequences import numeric_key, rolling_mean_last_n
from .merge_store import MergeStore


class RollingMean:
    """The mean of ``value`` over each row and the ``n - 1`` before it of its key; the first ``n - 1`` rows of a key give none.

    Only the last ``n - 1`` rows of every key are kept. A micro-batch puts them before its own rows and goes on as a table would, so a
    key with a large share of the rows is spread over many tasks. Micro-batches must come in ``order``; one that runs again gives the
    same rows. ``rows`` tells the types of the columns.
    """

    def __init__(self, rows: DataFrame, folder: str, keys: list[str], order: list[str], value: str, n: int, out_col: str):
        self._keys, self._order, self._value, self._n, self._out_col = keys, order, value, n, out_col
        self._columns = list(dict.fromkeys([*order, value]))
        kinds = {c: rows.schema[c].dataType.simpleString() for c in [*keys, *self._columns]}
        row = ", ".join(f"{c}: {kinds[c]}" for c in self._columns)
        latest = F.slice(F.sort_array(F.flatten(F.collect_list("latest")), asc=False), 1, n - 1)
        self._store = MergeStore(rows.sparkSession, folder, ", ".join([*[f"{k} {kinds[k]}" for k in keys], f"latest array<struct<{row}>>"]), keys,
                                 {"latest": latest})

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The means of a micro-batch's rows, with key, order and value."""
        rows = batch.select(*self._keys, *self._columns)
        before = self._store.read(before=batch_id, only=rows.select(*self._keys)).select(*self._keys, F.inline("latest"))
        newest = Window.partitionBy(*self._keys).orderBy(*[F.desc(c) for c in self._order])
        last = rows.withColumn("_back", F.row_number().over(newest)).where(F.col("_back") < self._n)
        self._store.write(last.select(*self._keys, F.array(F.struct(*self._columns)).alias("latest")), batch_id)
        # n - 1 rows have too few before them to give a mean, so kept rows never give one again.
        return rolling_mean_last_n(before.unionByName(rows), self._keys, self._order, self._value, self._n, self._out_col, self._cuts(rows))

    def _cuts(self, rows: DataFrame) -> list[float] | None:
        """Where to cut the batch into slices of about as many rows."""
        slices, first = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), numeric_key(rows, self._order[0])
        if first is None or slices < 2:
            return None
        return rows.agg(F.percentile_approx(first, [i / slices for i in range(1, slices)])).first()[0] or []
