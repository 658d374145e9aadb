"""Social-feed envelopes: decoding, author lookup, de-duplication and rendering.

A landed line is a post when it is a JSON object whose ``data`` member is an object with a
string ``id`` and a string ``text``. Deletion and limit notices are recognised as notices;
anything else is junk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P
from .dedupe import keep_earliest
from .records import Decoded, split_by_validity, with_value_once

USERS_TYPE = ("array<struct<id:string,name:string,username:string,"
              "followers_count:bigint,created_at:string>>")
LINE_ORDER = ["arrival_ts", "file_name", "line_no"]


def decode_envelopes(lines: DataFrame) -> DataFrame:
    """Classify and decode feed lines (file_name, line_no, arrival_ts, value).

    Adds ``is_post``, ``is_notice``, the post fields, and ``deletes_post``: the id that a deletion notice names. The author is the element of
    ``includes.users`` whose id equals ``data.author_id``.
    """
    staged = with_value_once(lines.select("file_name", "line_no", "arrival_ts", "value"), "_v",
                             P.parse_json(F.col("value")))
    v = F.col("_v")
    is_obj = P.parsed_object(F.col("value"), v)

    def d(path):
        return P.member(v, f"$.data.{path}")

    users = F.try_variant_get(v, "$.includes.users", USERS_TYPE)
    # A path below a non-object finds nothing, so string id and text imply an object ``data``.
    is_post = is_obj & P.is_string(d("id")) & P.is_string(d("text"))
    is_notice = is_obj & (P.has_member(v, "$.delete") | P.has_member(v, "$.limit"))
    author_id = P.as_type(d("author_id"), "string")
    deleted = P.member(v, "$.delete.status.id")
    decoded = staged.select(
        "file_name", "line_no", "arrival_ts", "value",
        is_post.alias("is_post"), is_notice.alias("is_notice"),
        (is_obj & P.has_member(v, "$.data")).alias("has_data"),
        P.is_string(d("text")).alias("text_is_string"),
        P.as_type(d("id"), "string").alias("post_id"),
        author_id.alias("author_id"),
        P.as_type(d("created_at"), "string").try_cast("timestamp").alias("created_at"),
        F.when(P.is_string(d("lang")), P.as_type(d("lang"), "string")).alias("lang"),
        F.when(P.is_string(d("text")), P.as_type(d("text"), "string")).alias("text"),
        F.when(is_notice & P.is_string(deleted), P.as_type(deleted, "string")).alias("deletes_post"), users.alias("_users"))
    author = F.get(F.filter("_users", lambda u: u["id"] == F.col("author_id")), 0)
    others = F.size(F.filter("_users", lambda u: ~u["id"].eqNullSafe(F.col("author_id"))))
    return decoded.select(
        "*", author["name"].alias("author_name"), author["username"].alias("author_username"),
        author["followers_count"].alias("followers"), author.isNotNull().alias("has_author"),
        F.when(F.col("_users").isNull(), F.lit(0)).otherwise(others).cast("int").alias("mentioned_users"),
    ).drop("_users")


def decode_feed_people(lines: DataFrame) -> DataFrame:
    """Who wrote each post line and who is listed in it.

    Gives ``post_id``, the line's position and ``arrival_ts``, ``created_at``, ``author_id`` if it is a string, ``text``, and ``people``: the listed users with a string id,
    in order, with ``followers`` only where it is a JSON integer.
    """
    staged = with_value_once(lines.select("file_name", "line_no", "arrival_ts", "value"), "_v", P.parse_json(F.col("value")))
    v = F.col("_v")

    def text_at(value: Column, path: str) -> Column:
        found = P.member(value, path)
        return F.when(P.is_string(found), P.as_type(found, "string"))

    def person(user: Column, place: Column) -> Column:
        followers = P.member(user, "$.followers_count")
        return F.struct(text_at(user, "$.id").alias("user_id"), place.alias("place"),
                        *[P.as_type(P.member(user, f"$.{name}"), "string").alias(name) for name in ("username", "name")],
                        F.when(P.is_integer(followers), P.as_type(followers, "bigint")).alias("followers"))

    people = F.transform(F.try_variant_get(v, "$.includes.users", "array<variant>"), person)
    return staged.where(P.parsed_object(F.col("value"), v)).select(
        text_at(v, "$.data.id").alias("post_id"), *LINE_ORDER, P.as_type(P.member(v, "$.data.created_at"), "string").try_cast("timestamp").alias("created_at"),
        text_at(v, "$.data.author_id").alias("author_id"), text_at(v, "$.data.text").alias("text"),
        F.coalesce(F.filter(people, lambda p: p["user_id"].isNotNull()), F.array()).alias("people")).where("post_id is not null and text is not null")


POST_COLUMNS = ["post_id", "author_id", "created_at", "lang", "text", "author_name",
                "author_username", "followers", "has_author", "mentioned_users", "arrival_ts",
                "file_name", "line_no"]


def post_lines(envelopes: DataFrame) -> Decoded:
    """Post rows, with lines that are neither posts nor notices as rejects."""
    bad = ~(F.col("is_post") | F.col("is_notice"))
    posts = envelopes.where("is_post").select(*POST_COLUMNS)
    rejects = envelopes.where(bad).select("file_name", "line_no", "value")
    return Decoded(posts, rejects)


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id, from its earliest line by (arrival_ts, file_name, line_no)."""
    return keep_earliest(posts, ["post_id"], LINE_ORDER)


def english(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose ``lang`` is exactly ``lang``; a missing lang is not a match."""
    return posts.where(F.col("lang") == F.lit(lang))


def extract_text(envelopes: DataFrame, policy: str = "fail") -> Decoded:
    """Text of every line that has a ``data`` member.

    A data line whose ``text`` is missing or not a JSON string is an error: under
    ``fail`` the job stops, under ``quarantine`` the line goes to ``rejects``. Lines
    without a data member are not errors and are skipped.
    """
    data_lines = envelopes.where(F.col("has_data"))
    return split_by_validity(data_lines.withColumn("_ok", F.col("text_is_string")), "_ok",
                  ["file_name", "line_no", "text"], ["file_name", "line_no", "value"],
                  policy, "post line")


def render_post(user: Column, followers: Column, text: Column, label: Column | None = None) -> Column:
    """``User <name> (<n> followers) says: '<text>'``, optionally with a sentiment label."""
    says = F.lit(" followers) says: ") if label is None else F.concat(F.lit(" followers) says "), label, F.lit(": "))
    return F.concat(F.lit("User "), user, F.lit(" ("), F.coalesce(followers, F.lit(0)).cast("string"),
                    says, F.lit("'"), text, F.lit("'"))
