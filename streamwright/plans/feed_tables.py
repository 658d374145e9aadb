"""Tables kept up to date from the social feed: the posts that are still there, the people seen, and when they post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.deliveries import first_deliveries
from ..operators.posts import LINE_ORDER, decode_envelopes, decode_feed_people
from ..session import run_folder
from ..sources.replay import Replay
from ..streaming import runner
from ..streaming.merge_store import MergeStore
from .common import stream, table
from .posts import POSTS_SQL

_POST = ["author_id", "created_at", "lang", "text"]


def post_store(spark: SparkSession, folder: str) -> MergeStore:
    """Posts by id with a mark for deleted ones, whose content is dropped.

    A post that comes after the notice that deletes it finds the mark, so the order of arrival doesn't matter.
    """
    line = ("struct<arrival_ts: timestamp, file_name: string, line_no: int, author_id: string, created_at: timestamp, "
            "lang: string, text: string>")
    return MergeStore(spark, folder, f"post_id string, deleted boolean, line {line}", ["post_id"],
                      {"deleted": F.max("deleted"), "line": F.when(~F.max("deleted"), F.min("line"))})


def post_changes(lines: DataFrame) -> DataFrame:
    """What feed lines do to the store: each post or deletion notice as a row of it."""
    decoded = decode_envelopes(lines).where("is_post or deletes_post is not null")
    return decoded.select(F.when(F.col("is_post"), F.col("post_id")).otherwise(F.col("deletes_post")).alias("post_id"), (~F.col("is_post")).alias("deleted"),
                          F.when(F.col("is_post"), F.struct(*LINE_ORDER, *_POST)).alias("line"))


def posts_after_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's posts without those that a notice deletes, whichever of the two arrives first."""
    run = run_folder(spark, "posts_after_deletions")
    store = post_store(spark, f"{run}/store")
    runner.run(stream(spark, folder, "post_envelopes"), f"{run}/checkpoint",
               for_each_batch=lambda batch, batch_id: store.write(post_changes(batch), batch_id))
    return store.read().where("not deleted").select("post_id", *[f"line.{c}" for c in (*_POST, "arrival_ts")])


def profile_store(spark: SparkSession, folder: str) -> MergeStore:
    """Profiles by user id. ``seen`` and ``counted`` start with the place on the feed, so the latest one is the greatest."""
    at = "arrival_ts: timestamp, file_name: string, line_no: int, place: int"
    return MergeStore(
        spark, folder,
        f"user_id string, seen struct<{at}, username: string, name: string>, counted struct<{at}, followers: bigint>, "
        "first_seen timestamp, last_seen timestamp, posts bigint, appearances bigint", ["user_id"],
        {"seen": F.max("seen"), "counted": F.max("counted"), "first_seen": F.min("first_seen"), "last_seen": F.max("last_seen"),
         "posts": F.sum("posts"), "appearances": F.sum("appearances")})


def profile_changes(posts: DataFrame) -> DataFrame:
    """Each sighting of a user as a row of the profile table; a post counts once for a user, however often it lists them."""
    at = [*LINE_ORDER, F.col("p.place").alias("place")]
    first = ~F.exists("people", lambda other: (other["user_id"] == F.col("p.user_id")) & (other["place"] < F.col("p.place")))
    sighting = posts.select("author_id", "people", *LINE_ORDER, F.explode("people").alias("p"))
    own = F.col("p.user_id").eqNullSafe(F.col("author_id"))
    return sighting.select(
        "p.user_id", F.struct(*at, "p.username", "p.name").alias("seen"),
        F.when(F.col("p.followers").isNotNull(), F.struct(*at, "p.followers")).alias("counted"),
        F.col("arrival_ts").alias("first_seen"), F.col("arrival_ts").alias("last_seen"),
        (first & own).cast("bigint").alias("posts"), (first & ~own).cast("bigint").alias("appearances"))


def author_profiles(spark: SparkSession, folder: str, runs: int = 2) -> DataFrame:
    """One current profile per person on the feed: names, followers, first and last sighting, posts and appearances.

    The feed arrives in time order, and the query is stopped and resumed from its checkpoint between ``runs``. A redelivered post
    changes nothing, in the same micro-batch or later.
    """
    run = run_folder(spark, "author_profiles")
    store = profile_store(spark, f"{run}/profiles")
    arriving = Replay(table(spark, folder, "post_envelopes"), "arrival_ts", f"{run}/source", runs)
    while arriving.release():
        posts = decode_feed_people(arriving.rows()).drop("text", "created_at")
        runner.run(first_deliveries(posts, ["post_id"], LINE_ORDER), f"{run}/checkpoint", mode="update",
                   for_each_batch=lambda batch, batch_id: store.write(profile_changes(batch.where("is_new")), batch_id))
    return store.read().select("user_id", "seen.username", "seen.name", "counted.followers", "first_seen", "last_seen", "posts", "appearances")


class PostingSpells:
    """Spells in which an author never pauses for more than ``gap_seconds``, kept as mergeable pieces.

    Time is cut into slots as long as the gap, so what an author posts in one slot is always part of one spell. A slot's first and last
    post and their number say all about it. A late post changes one slot, which joins the spells around it when the table is read. An
    account that never rests has one row a slot, however much it posts.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int):
        self._gap = gap_seconds * 1_000_000
        self._slots = MergeStore(spark, folder, "author_id string, slot long, first timestamp, last timestamp, posts long", ["author_id", "slot"],
                                 {"first": F.min("first"), "last": F.max("last"), "posts": F.sum("posts")})

    def write(self, posts: DataFrame, batch_id: int) -> None:
        """Add posts with ``author_id`` and ``created_at``; those without either don't count."""
        at = F.col("created_at")
        self._slots.write(posts.where("author_id is not null and created_at is not null").select(
            "author_id", F.floor((F.unix_micros(at) - F.pmod(F.unix_micros(at), F.lit(self._gap))) / self._gap).alias("slot"),
            at.alias("first"), at.alias("last"), F.lit(1).cast("long").alias("posts")), batch_id)

    def read(self) -> DataFrame:
        """One row per spell: ``author_id``, ``session_start``, ``session_end`` and ``posts``."""
        in_order = Window.partitionBy("author_id").orderBy("slot")
        pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
        return (self._slots.read().withColumn("starts", F.coalesce(pause > self._gap, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("starts").over(in_order)).groupBy("author_id", "session")
                .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("posts").alias("posts")).drop("session"))


def author_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800, batches: int = 2) -> DataFrame:
    """The spells in which each author posts without a long break; accounts that never rest stand out.

    The feed arrives in time order, and a post counts once however often it is delivered. Its creation may lie far back.
    """
    run = run_folder(spark, "author_sessions")
    spells = PostingSpells(spark, f"{run}/slots", gap_seconds)
    arriving = Replay(table(spark, folder, "post_envelopes"), "arrival_ts", f"{run}/source", batches)
    posts = decode_feed_people(arriving.rows()).select("post_id", "author_id", "created_at", *LINE_ORDER)
    runner.run_in_turn(first_deliveries(posts, ["post_id"], LINE_ORDER), f"{run}/checkpoint", [arriving], mode="update",
                       for_each_batch=lambda batch, batch_id: spells.write(batch.where("is_new"), batch_id))
    return spells.read()


# --- SQL stating the results (DuckDB, same tables) ------------------------------------------------

POSTS_AFTER_DELETIONS_SQL = POSTS_SQL + """
SELECT post_id, author_id, created_at, lang, text, arrival_ts FROM feed
WHERE post_id NOT IN (
  SELECT json_extract_string(value, '$.delete.status.id') FROM l
  WHERE json_type(value, '$.delete.status.id') = 'VARCHAR'
    AND NOT coalesce(json_type(value, '$.data.id') = 'VARCHAR' AND json_type(value, '$.data.text') = 'VARCHAR', false)
)"""
PEOPLE_SQL = POSTS_SQL + """,
listed AS (
  SELECT post_id, CASE WHEN json_type(author) = 'VARCHAR' THEN author_id END AS author_id, arrival_ts, file_name, line_no, unnest(users) AS u,
         generate_subscripts(users, 1) AS place
  FROM (SELECT posts.*, json_extract(value, '$.data.author_id') AS author FROM posts JOIN l USING (file_name, line_no, arrival_ts))
), people AS (
  SELECT *, json_extract_string(u, '$.id') AS user_id, json_extract_string(u, '$.username') AS username, json_extract_string(u, '$.name') AS name,
         CASE WHEN json_type(u, '$.followers_count') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(u, '$.followers_count') AS BIGINT) END AS followers
  FROM listed WHERE json_type(u, '$.id') = 'VARCHAR'
)"""
AUTHOR_PROFILES_SQL = PEOPLE_SQL + """
SELECT user_id, arg_max_null(username, (arrival_ts, file_name, line_no, place)) AS username,
       arg_max_null(name, (arrival_ts, file_name, line_no, place)) AS name,
       arg_max(followers, (arrival_ts, file_name, line_no, place)) AS followers, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen,
       count(DISTINCT post_id) FILTER (user_id IS NOT DISTINCT FROM author_id) AS posts,
       count(DISTINCT post_id) FILTER (user_id IS DISTINCT FROM author_id) AS appearances
FROM people GROUP BY user_id"""
AUTHOR_SESSIONS_SQL = POSTS_SQL + """,
timed AS (
  SELECT posts.author_id, posts.created_at FROM posts JOIN l USING (file_name, line_no, arrival_ts)
  WHERE json_type(value, '$.data.author_id') = 'VARCHAR' AND posts.created_at IS NOT NULL
), marked AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at) > INTERVAL 30 MINUTE, true) AS starts FROM timed
), numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY author_id ORDER BY created_at) AS session FROM marked
)
SELECT author_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS posts FROM numbered GROUP BY author_id, session"""
