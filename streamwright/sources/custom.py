"""A user-defined stream source over a landed line table.

Serves ``(line_id, port, value)`` rows in ``line_id`` order. Offsets are line ids, so a
restarted query resumes after the last committed line. Each micro-batch takes the Parquet row groups
that may hold its lines, in order of their least line id, and splits them into partitions of about
``linesPerPartition`` lines. So a row group is read by one task only, however far apart line ids are.
Executors read in parallel and hand rows on in Arrow batches, so a task needs no more memory for a
longer backlog.

Register with ``spark.dataSource.register(LineTableSource)`` and read with
``spark.readStream.format("line_table").option("path", ...)``. Options:

* ``path``: Parquet file or folder of the line table;
* ``linesPerPartition``: lines in one partition, rounded up to whole row groups (default 1,000,000);
* ``visibleUpTo``: the largest line id that has arrived (default: all), for replays that
  let the table grow between runs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class RowGroup(NamedTuple):
    """One row group of a Parquet file with its least and largest line id."""

    first: int
    last: int
    path: str
    number: int
    lines: int


class LineRange(InputPartition):
    """The lines with ids above ``lo`` up to ``hi`` in some row groups."""

    def __init__(self, lo: int, hi: int, groups: list[RowGroup]):
        self.lo = lo
        self.hi = hi
        self.groups = groups


class LineTableSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "line_table"

    def schema(self) -> str:
        return "line_id bigint, port int, value string"

    def streamReader(self, schema):
        return LineTableReader(self.options)


def _dataset(path: str):
    import pyarrow.dataset as ds

    from ..functions.files import resolve
    filesystem, base = resolve(path)
    return ds.dataset(base, format="parquet", filesystem=filesystem)


def _row_groups(fragment) -> list[RowGroup]:
    """The row groups of one Parquet file that hold line ids: by footer statistics, or by the column if they are missing."""
    import pyarrow.compute as pc
    meta = fragment.metadata
    col = meta.schema.names.index("line_id")
    found = []
    for number in range(meta.num_row_groups):
        group = meta.row_group(number)
        stats = group.column(col).statistics
        if stats is not None and stats.has_min_max:
            first, last = stats.min, stats.max
        else:
            first, last = pc.min_max(fragment.subset(row_group_ids=[number]).to_table(columns=["line_id"])["line_id"]).as_py().values()
        if last is not None:
            found.append(RowGroup(first, last, fragment.path, number, group.num_rows))
    return found


class LineTableReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.lines_per_partition = int(options.get("linesPerPartition", 1_000_000))
        self.visible = int(options["visibleUpTo"]) if "visibleUpTo" in options else None
        self._files: dict[str, list[RowGroup]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_files": {}}  # tasks are told their row groups

    def _groups(self) -> list[RowGroup]:
        """All row groups that have landed; each file's footer is read once."""
        for fragment in _dataset(self.path).get_fragments():
            if fragment.path not in self._files:
                self._files[fragment.path] = _row_groups(fragment)
        return [group for groups in self._files.values() for group in groups]

    def initialOffset(self) -> dict:
        return {"line_id": -1}

    def latestOffset(self) -> dict:
        top = max((group.last for group in self._groups()), default=-1)
        return {"line_id": top if self.visible is None else min(top, self.visible)}

    def partitions(self, start: dict, end: dict):
        lo, hi = start["line_id"], end["line_id"]
        parts, lines = [], self.lines_per_partition
        for group in sorted(g for g in self._groups() if g.last > lo and g.first <= hi):
            if lines >= self.lines_per_partition:
                parts.append(LineRange(lo, hi, []))
                lines = 0
            parts[-1].groups.append(group)
            lines += group.lines
        return parts

    def read(self, partition: LineRange):
        import pyarrow as pa
        import pyarrow.dataset as ds

        from ..functions.files import resolve
        filesystem, _ = resolve(self.path)
        schema = pa.schema([("line_id", pa.int64()), ("port", pa.int32()), ("value", pa.string())])
        wanted = (ds.field("line_id") > partition.lo) & (ds.field("line_id") <= partition.hi)
        for group in partition.groups:
            lines = ds.ParquetFileFormat().make_fragment(group.path, filesystem, row_groups=[group.number])
            for batch in lines.to_batches(columns=schema.names, filter=wanted, batch_size=10_000, batch_readahead=1):
                if batch.num_rows:
                    yield batch.cast(schema)

    def commit(self, end: dict) -> None:
        pass
