import datetime as dt
import os

from streamwright.operators.joins import array_membership_join
from streamwright.plans.players import join_players_bands, watermarked_player_band_outer_join
from streamwright.session import run_folder
from streamwright.streaming import runner

T = dt.datetime(2026, 3, 2)


def small_tables(spark):
    """Players, bands and guitars made up for the tests."""
    bands = spark.createDataFrame([(11, "Copper Lanterns", "Graz", 1994, T), (12, "Night Ferry", "Porto", 2003, T),
                                   (15, "Paper Comets", None, 2011, T), (18, "Slow Orbit", "Leeds", None, T)],
                                  "id bigint, name string, hometown string, year bigint, arrival_ts timestamp")
    players = spark.createDataFrame([(101, "Mira Holt", 12, [31], T), (102, "Teo Brandt", 11, [33, 36], T),
                                     (103, "Ansel Ruiz", 14, [33], T), (104, "Ines Volk", 15, [38], T)],
                                    "id bigint, name string, band bigint, guitars array<bigint>, arrival_ts timestamp")
    guitars = spark.createDataFrame([(31, "Finch", "Arlo", "Electric"), (33, "Heron", "Arlo", "Acoustic"),
                                     (36, "Nova", "Brightwood", None), (38, "Drift", "Cask", "Electric")],
                                    "id bigint, model string, make string, guitarType string")
    return players, bands, guitars


def test_player_band_join_names_columns_apart(spark):
    players, bands, _ = small_tables(spark)
    got = join_players_bands(players, bands).collect()
    assert sorted(r.player_id for r in got) == [101, 102, 104]
    assert {r.player_name: r.band_name for r in got}["Mira Holt"] == "Night Ferry"
    left = join_players_bands(players, bands, "left").collect()
    assert {r.player_id: r.band_id for r in left}[103] == 14 and {r.player_id: r.band_name for r in left}[103] is None


def test_array_membership_join_counts_each_element_once(spark):
    players, _, guitars = small_tables(spark)
    extra = spark.createDataFrame([(9, "Dup", None, [33, 33, None], T), (10, "Empty", None, [], T),
                                   (11, "Null", None, None, T)], players.schema)
    got = array_membership_join(players.unionByName(extra), "guitars", guitars, "id", "guitar_id").collect()
    pairs = sorted((r.id, r.guitar_id) for r in got)
    assert pairs == [(9, 33), (101, 31), (102, 33), (102, 36), (103, 33), (104, 38)]


def test_stream_stream_join_matches_rows_arriving_apart(spark):
    players, bands, _ = small_tables(spark)
    run = run_folder(spark, "test_stream_join")
    for sub in ("players", "bands"):
        os.makedirs(f"{run}/{sub}".replace("file:", ""), exist_ok=True)
    p_schema, b_schema = players.schema, bands.schema
    p_stream = spark.readStream.schema(p_schema).parquet(f"{run}/players")
    b_stream = spark.readStream.schema(b_schema).parquet(f"{run}/bands")
    out = []
    q = runner.start(join_players_bands(p_stream, b_stream), f"{run}/ck",
                     for_each_batch=lambda b, i: out.extend(b.collect()), trigger={"processingTime": "1 second"})
    try:
        players.write.mode("append").parquet(f"{run}/players")
        q.processAllAvailable()
        bands.write.mode("append").parquet(f"{run}/bands")
        q.processAllAvailable()
    finally:
        q.stop()
    assert sorted(r.player_id for r in out) == [101, 102, 104]


def test_watermarked_outer_join_bounds_matches_in_time(spark):
    players, bands, _ = small_tables(spark)
    late_band = spark.createDataFrame([(15, "Late", None, None, T + dt.timedelta(days=3))], bands.schema)
    bands2 = bands.where("id != 15").unionByName(late_band)
    got = {r.player_id: r.band_name for r in watermarked_player_band_outer_join(players, bands2).collect()}
    assert got == {101: "Night Ferry", 102: "Copper Lanterns", 103: None, 104: None}
