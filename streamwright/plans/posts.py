"""Social-feed jobs: decoding landed envelopes, English feed, rendering, lexicon
sentiment, and hashtag counts, ranks and sentiment over arrival windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import code_points, split_words
from ..operators.dedupe import keep_earliest
from ..operators.posts import (LINE_ORDER, decode_envelopes, distinct_posts, english,
                               extract_text, post_lines, render_post)
from ..operators.sentiment import (apply_sentence_model, classify, label, scores_from_classes, sentences,
                                   train_sentence_model)
from ..operators.windows import floor_time, pane_sums, window_agg
from ..session import run_folder
from ..streaming import runner, sinks
from .common import stream, table, with_quarantine



def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return decode_envelopes(table(spark, folder, "post_envelopes"))


def all_posts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct posts of every language, each from its earliest line.

    With ``columns``, only those fields (plus the id and line order) are decoded and
    shuffled; fields nobody reads are never extracted.
    """
    rows = post_lines(envelopes(spark, folder)).rows
    if columns is not None:
        rows = rows.select(*dict.fromkeys(["post_id", *columns, *LINE_ORDER]))
    return distinct_posts(rows)


def english_posts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct English posts (``lang`` exactly 'en'), each from its earliest line."""
    return english(all_posts(spark, folder, None if columns is None else [*columns, "lang"]))


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "sentiment_words")


def _stream_posts(spark: SparkSession, folder: str, job: str) -> tuple[str, DataFrame]:
    """Decode the landed feed as a stream; posts and quarantined lines go to folders."""
    run = run_folder(spark, job)
    src = stream(spark, folder, "post_envelopes")

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_envelopes(batch).persist()
        try:
            d = post_lines(decoded)
            d.rows.write.mode("overwrite").parquet(f"{run}/posts/batch_id={batch_id}")
            d.rejects.write.mode("overwrite").parquet(f"{run}/quarantine/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    runner.run(src, f"{run}/checkpoint", for_each_batch=write)
    schema = post_lines(envelopes(spark, folder)).rows.schema
    return run, distinct_posts(sinks.read_batch_folders(spark, f"{run}/posts", schema))


def post_feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every post decoded from the landed feed into a typed post table, one row per post id."""
    _, posts = _stream_posts(spark, folder, "post_feed_json")
    return posts.select("post_id", "author_id", "created_at", "lang", "text", "author_name",
                        "author_username", "mentioned_users", "arrival_ts")


def post_feed_english(spark: SparkSession, folder: str) -> DataFrame:
    """English posts from the landed feed with author name, follower count and text."""
    _, posts = _stream_posts(spark, folder, "post_feed_english")
    return english(posts).select("post_id", "created_at", F.col("author_name").alias("user_name"),
                                 "followers", "text")


def post_text_extract(spark: SparkSession, folder: str, policy: str = "quarantine") -> DataFrame:
    """Text of every line with a data member; data lines without string text are errors."""
    return with_quarantine(spark, extract_text(envelopes(spark, folder), policy), "post_text_extract")


def post_format(spark: SparkSession, folder: str) -> DataFrame:
    """Each post with a known author rendered as one readable line."""
    posts = all_posts(spark, folder).where("has_author")
    return posts.select("post_id", render_post(F.col("author_name"), F.col("followers"), F.col("text")).alias("line"))


# --- sentiment -------------------------------------------------------------------------------------

def sentence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each sentence of each post with its lexicon class 0..4."""
    classes = classify(all_posts(spark, folder, ["text"]), lexicon(spark, folder))
    return classes.where(F.col("sentence_no").isNotNull()) \
        .select("post_id", F.col("sentence_no").cast("int"), "sentence_class")


def post_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every post sentence by a neural network trained on sentences that people labelled.

    All labelled sentences teach, except a tenth that is kept out with all its repeats. How many of those the model gets right is
    written to the run's ``accuracy`` table.
    """
    labels = table(spark, folder, "sentiment_labels").where(F.col("sentiment").between(0, 4)).select(
        F.col("sentence_id").alias("post_id"), F.lit(0).alias("sentence_no"), "sentence", F.col("sentiment").alias("sentence_class"))
    kept_out = F.pmod(F.xxhash64("sentence"), F.lit(10)) == 0
    model = train_sentence_model(labels.where(~kept_out))
    checked = apply_sentence_model(model, labels.where(kept_out)).withColumnRenamed("sentence_class", "predicted").join(labels.drop("sentence_no"), "post_id")
    (checked.agg(F.count(F.lit(1)).alias("sentences"), F.avg((F.col("predicted") == F.col("sentence_class")).cast("int")).alias("accuracy"))
     .write.parquet(f"{run_folder(spark, 'post_sentiment_model')}/accuracy"))
    return apply_sentence_model(model, sentences(all_posts(spark, folder, ["text"])))


def _scores(spark: SparkSession, posts: DataFrame, folder: str) -> DataFrame:
    return scores_from_classes(classify(posts, lexicon(spark, folder)))


def post_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """One sentiment score per post: the mean sentence class, or -1 without sentences."""
    return _scores(spark, all_posts(spark, folder, ["text"]), folder)


def sentiment_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's score with its six-way label."""
    return post_sentiment(spark, folder).withColumn("label", label(F.col("score")))


def post_sentiment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Label each English post on the feed and render it with user and follower count.

    Each micro-batch is scored with the lexicon broadcast to the tasks. A post delivered more than once
    counts by its earliest line, so a later English line never stands in for an earlier other one.
    """
    run = run_folder(spark, "post_sentiment_stream")
    lex = lexicon(spark, folder)
    src = stream(spark, folder, "post_envelopes")

    def write(batch: DataFrame, batch_id: int) -> None:
        posts = keep_earliest(post_lines(decode_envelopes(batch)).rows, ["post_id"], LINE_ORDER).persist()
        shown = english(posts).where("has_author")
        try:
            scores = scores_from_classes(classify(shown, lex))
            labelled = shown.join(scores, "post_id").withColumn("label", label(F.col("score"))).select(
                "post_id", "label",
                render_post(F.col("author_name"), F.col("followers"), F.col("text"), F.col("label")).alias("line"))
            out = posts.select("post_id", *LINE_ORDER).join(labelled, "post_id", "left").select(
                "post_id", "label", "line", *LINE_ORDER)
            out.write.mode("overwrite").parquet(f"{run}/out/batch_id={batch_id}")
        finally:
            posts.unpersist()

    runner.run(src, f"{run}/checkpoint", for_each_batch=write)
    schema = "post_id string, label string, line string, arrival_ts timestamp, file_name string, line_no int"
    out = sinks.read_batch_folders(spark, f"{run}/out", schema)
    return keep_earliest(out, ["post_id"], LINE_ORDER).where("line is not null").select("post_id", "label", "line")


# --- hashtags and windows --------------------------------------------------------------------------

def hashtags(posts: DataFrame) -> DataFrame:
    """(post_id, arrival_ts, tag) for every space-separated token starting with '#'."""
    return (posts.select("post_id", "arrival_ts", F.explode(split_words("text")).alias("tag"))
            .where(F.col("tag").startswith("#")))


def hashtag_count_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences in English posts per 60 s window sliding by 10 s."""
    return pane_sums(hashtags(english_posts(spark, folder, ["arrival_ts", "text"])), "arrival_ts", 60, 10, ["tag"],
                     {"tag_count": F.lit(1)}).withColumn("tag_count", F.col("tag_count").cast("bigint"))


def rank_tags(counts: DataFrame) -> DataFrame:
    """Rank tags within each window by count (descending), then tag by code point."""
    w = Window.partitionBy("window_start").orderBy(F.desc("tag_count"), F.asc("tag"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def hashtag_rank_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every window's hashtags ranked by count, ties by tag, over the complete result."""
    return rank_tags(hashtag_count_by_window(spark, folder)) \
        .select("window_start", "window_end", "tag", "tag_count", "rank")


def top_hashtags_by_window(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags of each window (the rank filter is applied per
    window before the shuffle, so only ``k`` rows per window and task move)."""
    return (rank_tags(hashtag_count_by_window(spark, folder)).where(F.col("rank") <= k)
            .select("window_start", "window_end", "rank", "tag", "tag_count"))


def rank_windows_live(tags: DataFrame, checkpoint: str, out: str, length_s: int = 60, slide_s: int = 10,
                      k: int | None = None, trigger: dict | None = None):
    """Live form of the window ranking over a stream of (arrival_ts, tag) rows.

    Counts run in complete mode, so every micro-batch hands the whole result to the
    callback, which ranks it (optionally keeping the top ``k``) and writes it to a folder per
    batch id. Ranking the complete result, never only the rows a batch changed, keeps ranks
    right. Returns the started query.
    """
    counts = window_agg(tags, "arrival_ts", length_s, slide_s, ["tag"], [F.count(F.lit(1)).alias("tag_count")])

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = rank_tags(batch)
        if k is not None:
            ranked = ranked.where(F.col("rank") <= k)
        ranked.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return runner.start(counts, checkpoint, mode="complete", for_each_batch=write, trigger=trigger)


def tag_counts_live(tags: DataFrame, delay: str = "1 minute", length_s: int = 60,
                    slide_s: int = 10) -> DataFrame:
    """Live form of the window counts with bounded state, for append mode.

    With a watermark of ``delay`` on ``arrival_ts``, each (window, tag) count is emitted
    once, when the watermark passes the window's end, and its state is dropped then; tags
    arriving after their window has closed are not counted.
    """
    w = F.window("arrival_ts", f"{int(length_s)} seconds", f"{int(slide_s)} seconds").alias("_w")
    return (tags.withWatermark("arrival_ts", delay).groupBy(w, "tag")
            .agg(F.count(F.lit(1)).alias("tag_count"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "tag", "tag_count"))


def hashtag_sentiment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and hashtag: posts using the tag and their mean sentiment (unscored posts excluded).

    Each post carries its arrival hour and distinct tags through scoring, so the feed is
    decoded once; the tags are exploded only after each post has one score.
    """
    tags = F.array_distinct(F.filter(split_words("text"), lambda t: t.startswith("#")))
    posts = english_posts(spark, folder, ["arrival_ts", "text"]).select(
        "post_id", "text", floor_time("arrival_ts", 3600).alias("window_start"), tags.alias("tags"))
    classes = classify(posts, lexicon(spark, folder),
                       carry=["window_start", "tags"])
    scored = scores_from_classes(classes, carry=["window_start", "tags"])
    return (scored.select("window_start", F.explode("tags").alias("tag"), "score")
            .groupBy("window_start", "tag")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg(F.when(F.col("score") != -1.0, F.col("score"))).alias("avg_score")))


def post_avg_length_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Mean text length (code points) of English posts per 5 s tumbling arrival window."""
    return window_agg(english_posts(spark, folder, ["arrival_ts", "text"]), "arrival_ts", 5, None, [],
                      [F.count(F.lit(1)).alias("posts"), F.avg(code_points("text")).alias("avg_length")])


# --- SQL stating the results (DuckDB, same tables) ------------------------------------------------

POSTS_SQL = """
WITH l AS (
  SELECT file_name, line_no, arrival_ts, value FROM post_envelopes
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), p AS (
  SELECT file_name, line_no, arrival_ts,
    json_extract_string(value, '$.data.id') AS post_id,
    json_extract_string(value, '$.data.author_id') AS author_id,
    TRY_CAST(json_extract_string(value, '$.data.created_at') AS TIMESTAMPTZ) AS created_at,
    CASE WHEN json_type(value, '$.data.lang') = 'VARCHAR' THEN json_extract_string(value, '$.data.lang') END AS lang,
    json_extract_string(value, '$.data.text') AS text,
    CASE WHEN json_type(value, '$.includes.users') = 'ARRAY'
         THEN CAST(json_extract(value, '$.includes.users') AS JSON[]) END AS users
  FROM l
  WHERE json_type(value, '$.data') = 'OBJECT' AND json_type(value, '$.data.id') = 'VARCHAR'
    AND json_type(value, '$.data.text') = 'VARCHAR'
), posts AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrival_ts, file_name, line_no) = 1
), authored AS (
  SELECT *, list_filter(users, lambda u: json_extract_string(u, '$.id') = author_id)[1] AS author,
         coalesce(len(list_filter(users, lambda u: json_extract_string(u, '$.id') IS DISTINCT FROM author_id)), 0) AS others
  FROM posts
), feed AS (
  SELECT post_id, author_id, created_at, lang, text, arrival_ts,
         json_extract_string(author, '$.name') AS author_name,
         json_extract_string(author, '$.username') AS author_username,
         TRY_CAST(json_extract(author, '$.followers_count') AS BIGINT) AS followers,
         author IS NOT NULL AS has_author, CAST(others AS INTEGER) AS mentioned_users
  FROM authored
), english AS (SELECT * FROM feed WHERE lang = 'en')
"""
SENTENCES_SQL = POSTS_SQL + """,
pieces AS (
  SELECT post_id, list_filter(
           list_transform(regexp_split_to_array(text, '[.!?](\\s|$)|\\n'), lambda s: regexp_replace(s, '^\\s+|\\s+$', '', 'g')),
           lambda s: regexp_matches(s, '[\\p{L}\\p{N}]')) AS sents
  FROM feed
), sents AS (
  SELECT post_id, unnest(sents) AS sentence, unnest(range(0, len(sents))) AS sentence_no FROM pieces
), words AS (
  SELECT post_id, sentence_no,
         regexp_replace(unnest(regexp_split_to_array(lower(sentence), '\\s+')), '^[^\\p{L}\\p{N}]+|[^\\p{L}\\p{N}]+$', '', 'g') AS word
  FROM sents
), hits AS (
  SELECT post_id, sentence_no, sum(polarity) AS p FROM words JOIN sentiment_words USING (word) GROUP BY 1, 2
), classes AS (
  SELECT s.post_id, CAST(s.sentence_no AS INTEGER) AS sentence_no,
         CAST(least(greatest(2 + coalesce(h.p, 0), 0), 4) AS INTEGER) AS sentence_class
  FROM sents s LEFT JOIN hits h USING (post_id, sentence_no)
), scores AS (
  SELECT f.post_id, coalesce(avg(c.sentence_class), -1.0) AS score
  FROM feed f LEFT JOIN classes c USING (post_id) GROUP BY f.post_id
)
"""
POST_FEED_JSON_SQL = POSTS_SQL + """
SELECT post_id, author_id, created_at, lang, text, author_name, author_username, mentioned_users, arrival_ts FROM feed"""
POST_FEED_ENGLISH_SQL = POSTS_SQL + "SELECT post_id, created_at, author_name AS user_name, followers, text FROM english"
POST_FORMAT_SQL = POSTS_SQL + """
SELECT post_id, 'User ' || author_name || ' (' || CAST(coalesce(followers, 0) AS VARCHAR) || ' followers) says: '''
       || text || '''' AS line
FROM feed WHERE has_author"""
SENTENCE_SCORES_SQL = SENTENCES_SQL + "SELECT post_id, sentence_no, sentence_class FROM classes"
POST_SENTIMENT_SQL = SENTENCES_SQL + "SELECT post_id, score FROM scores"
SENTIMENT_LABEL_SQL = SENTENCES_SQL + """
SELECT post_id, score,
       CASE WHEN score >= 0 AND score < 1 THEN 'VERY_NEGATIVE' WHEN score >= 1 AND score < 2 THEN 'NEGATIVE'
            WHEN score >= 2 AND score < 3 THEN 'NEUTRAL' WHEN score >= 3 AND score < 4 THEN 'POSITIVE'
            WHEN score >= 4 AND score < 5 THEN 'VERY_POSITIVE' ELSE 'NOT_UNDERSTOOD' END AS label
FROM scores"""
POST_SENTIMENT_STREAM_SQL = SENTENCES_SQL + """,
labelled AS (
  SELECT post_id, CASE WHEN score >= 0 AND score < 1 THEN 'VERY_NEGATIVE' WHEN score >= 1 AND score < 2 THEN 'NEGATIVE'
            WHEN score >= 2 AND score < 3 THEN 'NEUTRAL' WHEN score >= 3 AND score < 4 THEN 'POSITIVE'
            WHEN score >= 4 AND score < 5 THEN 'VERY_POSITIVE' ELSE 'NOT_UNDERSTOOD' END AS label
  FROM scores
)
SELECT e.post_id, l.label,
       'User ' || e.author_name || ' (' || CAST(coalesce(e.followers, 0) AS VARCHAR) || ' followers) says '
       || l.label || ': ''' || e.text || '''' AS line
FROM english e JOIN labelled l USING (post_id) WHERE e.has_author"""
HASHTAGS_SQL = POSTS_SQL + """,
split AS (
  SELECT post_id, arrival_ts,
         CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM english
), tags AS (
  SELECT post_id, arrival_ts, tag FROM (SELECT post_id, arrival_ts, unnest(toks) AS tag FROM split)
  WHERE starts_with(tag, '#')
), counts AS (
  SELECT make_timestamp((epoch_us(arrival_ts) // 10000000 - k) * 10000000) AS window_start,
         make_timestamp((epoch_us(arrival_ts) // 10000000 - k) * 10000000) + INTERVAL 60 SECOND AS window_end,
         tag, count(*) AS tag_count
  FROM tags CROSS JOIN range(0, 6) r(k) GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY tag_count DESC, tag) AS INTEGER) AS rank
  FROM counts
)
"""
HASHTAG_COUNT_BY_WINDOW_SQL = HASHTAGS_SQL + "SELECT window_start, window_end, tag, tag_count FROM counts"
HASHTAG_RANK_BY_WINDOW_SQL = HASHTAGS_SQL + "SELECT window_start, window_end, tag, tag_count, rank FROM ranked"
TOP_HASHTAGS_BY_WINDOW_SQL = HASHTAGS_SQL + """
SELECT window_start, window_end, rank, tag, tag_count FROM ranked WHERE rank <= 10"""
POST_AVG_LENGTH_BY_WINDOW_SQL = POSTS_SQL + """
SELECT time_bucket(INTERVAL 5 SECOND, arrival_ts) AS window_start,
       time_bucket(INTERVAL 5 SECOND, arrival_ts) + INTERVAL 5 SECOND AS window_end,
       count(*) AS posts, avg(length(text)) AS avg_length
FROM english GROUP BY 1, 2"""
HASHTAG_SENTIMENT_BY_HOUR_SQL = SENTENCES_SQL + """,
split AS (
  SELECT post_id, arrival_ts,
         CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM english
), tags AS (
  SELECT post_id, arrival_ts, tag FROM (SELECT post_id, arrival_ts, unnest(toks) AS tag FROM split)
  WHERE starts_with(tag, '#')
), used AS (SELECT DISTINCT post_id, time_bucket(INTERVAL 1 HOUR, arrival_ts) AS window_start, tag FROM tags)
SELECT window_start, tag, count(*) AS posts, avg(CASE WHEN score <> -1 THEN score END) AS avg_score
FROM used JOIN scores USING (post_id) GROUP BY 1, 2"""
POST_TEXT_EXTRACT_SQL = """
SELECT file_name, line_no, json_extract_string(value, '$.data.text') AS text FROM post_envelopes
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') IS NOT NULL
  AND json_type(value, '$.data.text') = 'VARCHAR'"""
