"""Guitar players joined with bands and guitars, as tables and as streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import array_membership_join, interval_join, renamed
from ..session import run_folder
from ..sources.replay import Replay, chunk_rows, stream_chunks, write_chunks
from ..streaming import runner, sinks
from .common import table

ORDER = ["arrival_ts", "id"]
OUTPUT = ["player_id", "player_name", "band_id", "band_name", "hometown", "year"]


def _players(df: DataFrame) -> DataFrame:
    return renamed(df, {"id": "player_id", "name": "player_name", "band": "band", "arrival_ts": "player_ts"})


def _bands(df: DataFrame) -> DataFrame:
    return renamed(df, {"id": "band_key", "name": "band_name", "hometown": "hometown", "year": "year",
                        "arrival_ts": "band_ts"})


def join_players_bands(players: DataFrame, bands: DataFrame, how: str = "inner") -> DataFrame:
    """Players matched to the band whose id they name; works for tables and streams.

    ``band_id`` is the band's id for inner joins and the player's band value otherwise.
    ``left_semi`` and ``left_anti`` keep the players with (or without) a band, with player
    columns only. With a stream on the left and a table on the right, Spark accepts the
    joins that preserve the stream side: inner, left, left_semi and left_anti.
    """
    p, b = _players(players), _bands(bands)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return p.join(b, p["band"] == b["band_key"], how).select("player_id", "player_name", F.col("band").alias("band_id"))
    joined = p.join(b, p["band"] == b["band_key"], how)
    band_id = F.col("band_key") if how == "inner" else F.col("band")
    return joined.select("player_id", "player_name", band_id.alias("band_id"), "band_name", "hometown", "year")


def player_band_join(spark: SparkSession, folder: str) -> DataFrame:
    """Players matched to the band they name; the band table is broadcast when small."""
    bands = table(spark, folder, "bands")
    return join_players_bands(table(spark, folder, "guitar_players"), bands)


def player_guitar_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each player paired with every guitar whose id is in the player's guitar list."""
    guitars = table(spark, folder, "guitars")
    players = table(spark, folder, "guitar_players").select(F.col("id").alias("player_id"), "guitars")
    return (array_membership_join(players, "guitars", guitars, "id", "guitar_id")
            .select("player_id", "guitar_id", "make", "model", "guitarType"))


def _join_arriving_players(spark: SparkSession, folder: str, name: str, how: str, batches: int) -> DataFrame:
    """Players in order of arrival, each micro-batch joined with the band table."""
    run, players = run_folder(spark, name), table(spark, folder, "guitar_players")
    arriving = Replay(players, "arrival_ts", f"{run}/players", batches)
    joined = join_players_bands(arriving.rows(), table(spark, folder, "bands"), how)
    runner.run_in_turn(joined, f"{run}/checkpoint", [arriving], for_each_batch=sinks.batch_folders(f"{run}/out"))
    return sinks.read_batch_folders(spark, f"{run}/out", joined.schema)


def player_stream_band_join(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Arriving players joined batch by batch with the static band table (no state)."""
    return _join_arriving_players(spark, folder, "player_stream_band_join", "inner", batches)


def player_stream_band_outer_join(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Every arriving player, with band fields when the static table has its band."""
    return _join_arriving_players(spark, folder, "player_stream_band_outer_join", "left", batches)


def player_band_stream_join(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Two streams joined: a player matches its band whichever arrives first.

    Both sides are kept as join state, so rows that arrive in different batches match.
    """
    run = run_folder(spark, "player_band_stream_join")
    players, bands = table(spark, folder, "guitar_players"), table(spark, folder, "bands")
    sources = [Replay(players, "arrival_ts", f"{run}/players", batches), Replay(bands, "arrival_ts", f"{run}/bands", batches)]
    joined = join_players_bands(sources[0].rows(), sources[1].rows())
    runner.run_in_turn(joined, f"{run}/checkpoint", sources, for_each_batch=sinks.batch_folders(f"{run}/out"))
    return sinks.read_batch_folders(spark, f"{run}/out", joined.schema)


def watermarked_player_band_outer_join(players: DataFrame, bands: DataFrame, bound: str = "1 day",
                                       delay: str = "1 hour") -> DataFrame:
    """Left outer join of players with bands arriving within ``bound`` of each other.

    On streams both sides carry a watermark of ``delay``; join state older than the bound
    is dropped and unmatched players are emitted once the watermark passes them.
    """
    p, b = _players(players), _bands(bands)
    joined = interval_join(p, b, "band", "band_key", "player_ts", "band_ts", bound, "left",
                           delay if players.isStreaming else None)
    return joined.select("player_id", "player_name", F.col("band").alias("band_id"), "band_name",
                         "hometown", "year")


def player_band_watermarked_outer_join(spark: SparkSession, folder: str, bound_days: int = 1,
                                       delay_hours: int = 1, batches: int = 4) -> DataFrame:
    """Players joined with bands arriving within a day of them, as two watermarked streams.

    Both arrive in time order, so no row is behind the watermark that earlier ones have set. Join state older than the bound
    is dropped. After all data, a closing row on each side moves both watermarks past it, which releases the players that
    found no band; it is left out of the result.
    """
    run = run_folder(spark, "player_band_watermarked_outer_join")
    players, bands = table(spark, folder, "guitar_players"), table(spark, folder, "bands")
    last = players.select("arrival_ts").union(bands.select("arrival_ts")).agg(F.max("arrival_ts")).first()[0]
    if last is None:
        return watermarked_player_band_outer_join(players, bands)
    close_at = last + dt.timedelta(days=2 * bound_days + 1, hours=2 * delay_hours)
    # Bands without a key are filtered out before the watermark, so the closing one has a key of its own.
    sources = [Replay(rows, "arrival_ts", f"{run}/{name}", batches, last=spark.createDataFrame([{"id": key, "arrival_ts": close_at}], rows.schema))
               for name, rows, key in (("players", players, None), ("bands", bands, -1))]
    joined = watermarked_player_band_outer_join(sources[0].rows(), sources[1].rows(), f"{bound_days} day", f"{delay_hours} hour")
    runner.run_in_turn(joined, f"{run}/checkpoint", sources, for_each_batch=sinks.batch_folders(f"{run}/out"))
    return sinks.read_batch_folders(spark, f"{run}/out", joined.schema).where("player_id is not null")


def player_table_replay(spark: SparkSession, folder: str, rows_per_chunk: int = 1000) -> DataFrame:
    """Replay the player table in (arrival_ts, id) order, one chunk per micro-batch."""
    run = run_folder(spark, "player_table_replay")
    players = table(spark, folder, "guitar_players")
    write_chunks(chunk_rows(players, ORDER, rows_per_chunk), ORDER, f"{run}/source")
    replay = stream_chunks(spark, f"{run}/source", players.schema).drop("chunk")
    runner.run(replay, f"{run}/checkpoint", for_each_batch=sinks.batch_folders(f"{run}/out"))
    schema = replay.schema
    out = spark.read.schema(sinks.with_batch_id(spark, schema)).parquet(f"{run}/out")
    return out.select(F.col("batch_id").alias("batch"), "id", "name", "band", "guitars", "arrival_ts")


# --- SQL stating the results (DuckDB, same tables) ------------------------------------------------

PLAYER_BAND_JOIN_SQL = """
SELECT p.id AS player_id, p.name AS player_name, b.id AS band_id, b.name AS band_name, b.hometown, b.year
FROM guitar_players p JOIN bands b ON p.band = b.id"""
PLAYER_STREAM_BAND_OUTER_JOIN_SQL = """
SELECT p.id AS player_id, p.name AS player_name, p.band AS band_id, b.name AS band_name, b.hometown, b.year
FROM guitar_players p LEFT JOIN bands b ON p.band = b.id"""
PLAYER_GUITAR_JOIN_SQL = """
WITH e AS (SELECT DISTINCT id AS player_id, unnest(guitars) AS guitar_id FROM guitar_players)
SELECT e.player_id, e.guitar_id, g.make, g.model, g.guitarType FROM e JOIN guitars g ON g.id = e.guitar_id"""
PLAYER_BAND_WATERMARKED_OUTER_JOIN_SQL = """
SELECT p.id AS player_id, p.name AS player_name, p.band AS band_id, b.name AS band_name, b.hometown, b.year
FROM guitar_players p LEFT JOIN bands b
  ON p.band = b.id AND b.arrival_ts BETWEEN p.arrival_ts - INTERVAL 1 DAY AND p.arrival_ts + INTERVAL 1 DAY"""
PLAYER_TABLE_REPLAY_SQL = """
SELECT (row_number() OVER (ORDER BY arrival_ts, id) - 1) // 1000 AS batch, id, name, band, guitars, arrival_ts
FROM guitar_players"""
