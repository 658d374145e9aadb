"""Rankings over the social feed: influential people, surging hashtags, and hashtags that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import split_words
from ..operators.dedupe import keep_earliest
from ..operators.influence import influence
from ..operators.posts import LINE_ORDER, decode_feed_people
from ..operators.sequences import rank_by_number
from ..operators.windows import floor_time
from ..session import run_folder
from .common import table
from .feed_tables import PEOPLE_SQL
from .posts import HASHTAGS_SQL, english_posts, hashtags


def reposts(posts: DataFrame) -> DataFrame:
    """(post_id, author_id, source_id) of posts that repeat somebody else's, by ``RT @username:`` naming a listed user."""
    named = F.filter("people", lambda p: F.startswith(F.col("text"), F.concat(F.lit("RT @"), p["username"], F.lit(":"))))
    return (posts.select("post_id", "author_id", F.get(named, F.lit(0))["user_id"].alias("source_id"))
            .where("author_id <> source_id"))


def repost_influence(spark: SparkSession, folder: str) -> DataFrame:
    """People by influence: being reposted counts for more when the reposter is influential too."""
    posts = keep_earliest(decode_feed_people(table(spark, folder, "post_envelopes")).drop("created_at"), ["post_id"], LINE_ORDER)
    path = run_folder(spark, "repost_influence")
    (reposts(posts).groupBy(F.col("author_id").alias("member"), F.col("source_id").alias("source")).agg(F.count(F.lit(1)).alias("weight"))
     .write.parquet(path))
    links = spark.read.parquet(path)
    counted = links.groupBy(F.col("source").alias("member")).agg(F.sum("weight").alias("reposted"))
    return (influence(links).join(counted, "member", "left")
            .select(F.col("member").alias("user_id"), F.coalesce("reposted", F.lit(0)).cast("bigint").alias("reposted"), "influence"))


def hashtag_trends(spark: SparkSession, folder: str, back_hours: int = 24) -> DataFrame:
    """Each hour's hashtags by how far their use exceeds the hourly mean of the day before.

    Tags are counted per hour first, so looking back a day takes at most one row for each hour and tag. Ranks compare whole
    numbers: ``back_hours`` times the excess.
    """
    used = hashtags(english_posts(spark, folder, ["arrival_ts", "text"]))
    hours = used.groupBy("tag", floor_time("arrival_ts", 3600).alias("window_start")).agg(F.count(F.lit(1)).alias("tag_count"))
    before = Window.partitionBy("tag").orderBy(F.expr("unix_micros(window_start) div 3600000000")).rangeBetween(-back_hours, -1)
    path = run_folder(spark, "hashtag_trends")
    (hours.withColumn("day_count", F.coalesce(F.sum("tag_count").over(before), F.lit(0)))
     .withColumn("surge", F.lit(back_hours) * F.col("tag_count") - F.col("day_count")).write.parquet(path))
    return rank_by_number(spark.read.parquet(path), ["window_start"], "surge", "tag").select(
        "window_start", "tag", "tag_count", "day_count", (F.col("tag_count") - F.col("day_count") / F.lit(back_hours)).alias("excess"), "rank")


def related_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of hashtags that share a post, with how much oftener than by chance they do (``lift``).

    A post hands out its pairs tag by tag, and they are counted before they move. Each tag's own count joins the counted pairs, not the posts.
    """
    tags = F.array_sort(F.array_distinct(F.filter(split_words("text"), lambda word: word.startswith("#"))))
    path = run_folder(spark, "related_hashtags")
    english_posts(spark, folder, ["text"]).select(tags.alias("tags")).write.parquet(path)
    posts = spark.read.parquet(path)
    used = posts.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (posts.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "tag_a"))
             .select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts_both")))
    by_chance = F.col("posts_a").cast("double") * F.col("posts_b") / F.lit(float(posts.count()))
    return (pairs.join(used.select(F.col("tag").alias("tag_a"), F.col("n").alias("posts_a")), "tag_a")
            .join(used.select(F.col("tag").alias("tag_b"), F.col("n").alias("posts_b")), "tag_b")
            .select("tag_a", "tag_b", "posts_a", "posts_b", "posts_both", (F.col("posts_both") / by_chance).alias("lift")))


# --- SQL stating the results (DuckDB, same tables) ------------------------------------------------

#: Reposts counted per source; the influence itself is a fixed point.
REPOSTED_SQL = PEOPLE_SQL + """,
reposts AS (
  SELECT author_id, arg_min(user_id, place) AS source_id FROM people JOIN (SELECT post_id, text FROM posts) USING (post_id)
  WHERE starts_with(text, 'RT @' || username || ':') GROUP BY post_id, author_id
), links AS (SELECT * FROM reposts WHERE author_id <> source_id)
SELECT user_id, count(source_id) AS reposted
FROM (SELECT author_id AS user_id FROM links UNION SELECT source_id FROM links) LEFT JOIN links ON user_id = source_id GROUP BY 1"""
HASHTAG_TRENDS_SQL = HASHTAGS_SQL + """,
hours AS (SELECT time_bucket(INTERVAL 1 HOUR, arrival_ts) AS window_start, tag, count(*) AS tag_count FROM tags GROUP BY 1, 2),
looked AS (
  SELECT *, CAST(coalesce((SELECT sum(b.tag_count) FROM hours b WHERE b.tag = h.tag AND b.window_start < h.window_start
                           AND b.window_start >= h.window_start - INTERVAL 24 HOUR), 0) AS BIGINT) AS day_count
  FROM hours h
)
SELECT window_start, tag, tag_count, day_count, tag_count - day_count / 24 AS excess,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY 24 * tag_count - day_count DESC, tag) AS INTEGER) AS rank
FROM looked"""
RELATED_HASHTAGS_SQL = HASHTAGS_SQL + """,
used AS (SELECT DISTINCT post_id, tag FROM tags),
n AS (SELECT tag, count(*) AS posts FROM used GROUP BY 1),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts_both FROM used a JOIN used b ON a.post_id = b.post_id AND a.tag < b.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, a.posts AS posts_a, b.posts AS posts_b, posts_both,
       posts_both * (SELECT count(*) FROM english) / (a.posts * b.posts) AS lift
FROM pairs JOIN n a ON a.tag = tag_a JOIN n b ON b.tag = tag_b"""
