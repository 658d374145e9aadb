from streamwright.session import run_folder
from streamwright.streaming import sinks


def test_batch_folders_replace_a_retried_batch(spark):
    run = run_folder(spark, "test_sinks")
    write = sinks.batch_folders(f"{run}/out")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(df, 0)
    write(df, 1)
    write(df, 1)
    got = sinks.read_batch_folders(spark, f"{run}/out", "k int, v string").collect()
    assert sorted(map(tuple, got)) == [(1, "a"), (1, "a"), (2, "b"), (2, "b")]


def test_keyed_upsert_keeps_the_latest_row_whatever_the_batching(spark):
    rows = [("x", 1, 10), ("y", 2, 11), ("x", 3, 12), ("x", None, 13), ("y", 5, 9)]
    schema = "name string, hp int, ord int"
    for split in ([rows], [rows[:2], rows[2:]], [[r] for r in reversed(rows)]):
        run = run_folder(spark, "test_upsert")
        write = sinks.keyed_upsert(f"{run}/store", ["name"], ["ord"])
        for i, part in enumerate(split):
            write(spark.createDataFrame(part, schema), i)
        got = {r.name: r.hp for r in sinks.read_keyed_store(spark, f"{run}/store", schema, ["name"], ["ord"]).collect()}
        assert got == {"x": None, "y": 2}


def test_table_writer_append_is_idempotent_per_batch(spark):
    run = run_folder(spark, "test_table")
    name = "t_" + run.rsplit("/", 1)[-1]
    spark.sql(f"CREATE TABLE {name} (k int, batch_id bigint) USING parquet PARTITIONED BY (batch_id) "
              f"LOCATION '{run}/t'")
    write = sinks.table_writer(name, "append")
    df = spark.createDataFrame([(1,), (2,)], "k int")
    write(df, 0)
    write(df, 1)
    write(df, 1)
    assert spark.table(name).count() == 4


def test_table_writer_overwrite_keeps_the_last_non_empty_batch(spark):
    run = run_folder(spark, "test_table_overwrite")
    name = "t_" + run.rsplit("/", 1)[-1]
    spark.sql(f"CREATE TABLE {name} (k int, batch_id bigint) USING parquet PARTITIONED BY (batch_id) "
              f"LOCATION '{run}/t'")
    write = sinks.table_writer(name, "overwrite")
    write(spark.createDataFrame([(1,), (2,)], "k int"), 0)
    write(spark.createDataFrame([(3,)], "k int"), 1)
    write(spark.createDataFrame([], "k int"), 2)
    assert [r.k for r in spark.table(name).collect()] == [3]


def test_empty_batches_write_no_folder_when_skipped(spark):
    run = run_folder(spark, "test_skip_empty")
    write = sinks.batch_folders(f"{run}/json", fmt="json", skip_empty=True)
    write(spark.createDataFrame([], "k int"), 0)
    write(spark.createDataFrame([(7,)], "k int"), 1)
    assert sinks.batch_ids(spark, f"{run}/json") == [1]
    assert [r.k for r in sinks.read_batch_folders(spark, f"{run}/json", "k int", fmt="json").collect()] == [7]


def test_text_batches_keep_carriage_returns(spark):
    run = run_folder(spark, "test_text")
    sinks.batch_folders(f"{run}/out", fmt="text")(spark.createDataFrame([("a\rb",), ("c",)], "value string"), 0)
    got = sinks.read_batch_folders(spark, f"{run}/out", "value string", fmt="text").collect()
    assert sorted(r.value for r in got) == ["a\rb", "c"]
