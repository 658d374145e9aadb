"""Plan shapes that keep jobs fast on large inputs."""

import contextlib
import io

from streamwright.plans import cars, posts, socket_text


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_each_car_line_is_parsed_once_and_the_folder_filter_reaches_the_scan(spark, sf001):
    p = plan(cars.car_names(spark, sf001))
    assert p.count("parseJson(") == 1
    assert "StringStartsWith(path,cars/)" in p


def test_feed_lines_are_parsed_once(spark, sf001):
    assert plan(posts.all_posts(spark, sf001)).count("parseJson(") == 1


def test_hour_windows_expand_panes_not_rows(spark, sf001):
    p = plan(socket_text.line_count_by_window(spark, sf001))
    assert "Expand" not in p
    assert p.index("Generate") < p.rindex("HashAggregate")
    assert "PushedFilters: [IsNotNull(port), EqualTo(port,12345)]" in p


def test_lexicon_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(posts.post_sentiment(spark, sf001))


def test_no_window_holds_a_whole_click_session(spark, sf001):
    import re

    from streamwright.plans import topics
    p = plan(topics.click_rolling_average_batch(spark, sf001))
    specs = re.findall(r"windowspecdefinition\(session_id#\d+, (\w+)", p)
    assert specs and all(s == "_slice" for s in specs)


def test_top_tags_are_cut_per_task_before_the_shuffle(spark, sf001):
    p = plan(posts.top_hashtags_by_window(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p[p.index("WindowGroupLimit"):]
