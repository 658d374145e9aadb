import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from streamwright.functions.files import open_for_write
from streamwright.operators.records import CAR_SCHEMA_DDL
from streamwright.session import run_folder
from streamwright.sources.custom import LineTableReader
from streamwright.sources.files import csv_file_stream, json_file_stream, json_table, text_file_stream
from streamwright.streaming import runner, sinks


def write_file(folder, name, text):
    with open_for_write(folder, name) as fh:
        fh.write(text.encode("utf-8"))


def drain(spark, df, run):
    runner.run(df, f"{run}/ck", for_each_batch=sinks.batch_folders(f"{run}/out"))
    return sinks.read_batch_folders(spark, f"{run}/out", df.schema).collect()


def test_json_folder_stream_keeps_broken_lines_for_quarantine(spark):
    run = run_folder(spark, "test_json_stream")
    # made-up car file with one deliberately truncated line
    write_file(f"{run}/in", "a.json", '{"Name":"x","Horsepower":130}\n{"Name":"y","Horsepower":\n'
                                      '{"Name":"z","Origin":"Japan"}\n')
    rows = drain(spark, json_file_stream(spark, f"{run}/in", CAR_SCHEMA_DDL), run)
    good = sorted(r.Name for r in rows if r._corrupt_record is None)
    bad = [r._corrupt_record for r in rows if r._corrupt_record is not None]
    assert good == ["x", "z"] and bad == ['{"Name":"y","Horsepower":']
    assert all(r.path.endswith("a.json") for r in rows)
    assert sorted(r.Name for r in json_table(spark, f"{run}/in", CAR_SCHEMA_DDL).collect() if r.Name) == ["x", "z"]


def test_csv_folder_stream_reads_month_name_dates(spark):
    run = run_folder(spark, "test_csv_stream")
    write_file(f"{run}/in", "AAA.csv", "AAA,Jan 1 2000,10.5\nAAA,Feb 12 2000,11\n")
    rows = drain(spark, csv_file_stream(spark, f"{run}/in", "company string, date date, value double"), run)
    assert sorted((r.date, r.value) for r in rows) == [(dt.date(2000, 1, 1), 10.5), (dt.date(2000, 2, 12), 11.0)]


def test_text_folder_stream_skips_files_older_than_since(spark):
    run = run_folder(spark, "test_text_stream")
    write_file(f"{run}/in", "old.txt", "old line\n")
    write_file(f"{run}/in", "new.txt", "new line\n\n")
    old = f"{run}/in/old.txt".replace("file:", "")
    os.utime(old, (946684800, 946684800))
    rows = drain(spark, text_file_stream(spark, f"{run}/in", since="2001-01-01 00:00:00"), run)
    assert sorted(r.value for r in rows) == ["", "new line"]


def test_line_table_reads_each_row_group_once_however_far_apart_line_ids_are(tmp_path):
    ids = [1, 2, 3, 10**15, 10**15 + 1, 10**15 + 2]
    rows = {"line_id": pa.array(ids), "port": pa.array([7] * 6, pa.int32()), "value": [f"v{i}" for i in ids]}
    pq.write_table(pa.table(rows), f"{tmp_path}/lines.parquet", row_group_size=2)
    reader = LineTableReader({"path": str(tmp_path), "linesPerPartition": "2"})
    assert reader.latestOffset() == {"line_id": 10**15 + 2}

    def lines(start, end):
        parts = reader.partitions({"line_id": start}, {"line_id": end})
        return [[i for batch in reader.read(part) for i in batch["line_id"].to_pylist()] for part in parts]

    assert lines(-1, 10**15 + 2) == [[1, 2], [3, 10**15], [10**15 + 1, 10**15 + 2]]
    assert lines(-1, 3) == [[1, 2], [3]] and lines(3, 10**15 + 1) == [[10**15], [10**15 + 1]]
    assert lines(10**15 + 2, 10**15 + 2) == []
