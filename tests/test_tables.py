"""Jobs on tables stored as folders of part files, and on made-up lines that the usual tables lack."""

import datetime as dt
import json

from streamwright.plans import players, posts
from streamwright.session import run_folder
from streamwright.tables import read_table

T = dt.datetime(2026, 3, 2)


def rows(df):
    return sorted(map(str, df.collect()))


def socket_table(spark, lines):
    folder = run_folder(spark, "test_socket_lines")
    (spark.createDataFrame([(i, 12348, T, v) for i, v in lines], "line_id bigint, port int, arrival_ts timestamp, value string")
     .coalesce(1).write.parquet(f"{folder}/socket_lines.parquet"))
    return folder


def purchase(i, quantity):
    return json.dumps({"id": i, "time": "2026-03-02T10:30:00.000Z", "item": "lamp", "quantity": quantity})


def envelope(post_id, lang, author="7"):
    users = [{"id": "7", "name": "Ida", "username": "ida", "created_at": "2020-01-01T00:00:00.000Z", "followers_count": 2}]
    return json.dumps({"data": {"author_id": author, "created_at": "2026-03-02T00:00:00.000Z", "edit_history_tweet_ids": [post_id],
                                "id": post_id, "text": "hello there", "lang": lang}, "includes": {"users": users}})


def test_labelled_posts_follow_their_earliest_line(spark, sf001):
    # Made-up posts, delivered twice with other languages or authors; each line is a batch of its own or shares one.
    folder = run_folder(spark, "test_posts")
    lines = [(1, envelope("1", "en")), (2, envelope("2", "fr")), (3, envelope("3", "en", "8")),
             (4, envelope("2", "en")), (5, envelope("3", "en")), (6, envelope("1", "fr"))]
    (spark.createDataFrame([("f", n, T, v) for n, v in lines], "file_name string, line_no int, arrival_ts timestamp, value string")
     .repartition(3).write.parquet(f"{folder}/post_envelopes.parquet"))
    read_table(spark, sf001, "sentiment_words").write.parquet(f"{folder}/sentiment_words.parquet")
    assert [r.post_id for r in posts.post_sentiment_stream(spark, folder).collect()] == ["1"]


def test_watermarked_outer_join_runs_on_streams(spark, sf001):
    streamed = players.player_band_watermarked_outer_join(spark, sf001)
    tables = players.watermarked_player_band_outer_join(read_table(spark, sf001, "guitar_players"), read_table(spark, sf001, "bands"))
    assert rows(streamed) == rows(tables)
