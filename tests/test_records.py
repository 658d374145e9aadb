import datetime as dt

import pytest

from streamwright.operators.posts import decode_envelopes, distinct_posts, extract_text, post_lines
from streamwright.operators.records import (decode_cars, decode_clicks, decode_colour_events, decode_people,
                                            decode_purchases, decode_stocks, decode_storage_updates)

TS = dt.datetime(2026, 3, 5, 3, 0, 0)


def lines(spark, values, prefix="cars/x.json"):
    return spark.createDataFrame([(prefix, i + 1, TS, v) for i, v in enumerate(values)],
                                 "path string, line_no int, modified_ts timestamp, value string")


def test_car_lines_are_checked_against_the_declared_types(spark):
    # made-up car lines for the test, broken ones on purpose
    values = ['{"Name":"a","Horsepower":130,"Year":"1970-01-01","Origin":"USA"}',
              '{"Name":"b","Horsepower":null,"Miles_per_Gallon":18}',
              '{"Name":"c","Horsepower":"fast"}', '{"Name":12}', '{"Name":null}', '', 'null', '[]',
              '{"Name":"d","Horsepower":', '{"Name":"it\'s \\"quoted\\""}']
    d = decode_cars(lines(spark, values), "quarantine")
    rows = {r.line_no: r for r in d.rows.collect()}
    assert sorted(rows) == [1, 2, 10]
    assert rows[1].Horsepower == 130 and rows[1].Origin == "USA"
    assert rows[2].Horsepower is None and rows[2].Miles_per_Gallon == 18.0
    assert rows[10].Name == 'it\'s "quoted"'
    assert sorted(r.line_no for r in d.rejects.collect()) == [3, 4, 5, 6, 7, 8, 9]


def test_fail_policy_stops_on_the_first_bad_line(spark):
    # a made-up good line and a deliberately broken one
    d = decode_cars(lines(spark, ['{"Name":"a"}', "junk"]), "fail")
    with pytest.raises(Exception, match="malformed car line"):
        d.rows.collect()


def test_people_lines(spark):
    # made-up people (names, birth dates, ssn, salaries are invented), some lines corrupted on purpose
    values = ["1:Ann::Lee:F:2000-02-29:123-45-6789:50000", "2:Bo:X:Yu:M:1999-02-30:1:2",
              "3:Cy:Z:Q:M:1980-01-01:1:n/a", "", "4:Di:Z:Q", "5:Ed:Z:Q:M:1980-01-01:1:2:extra",
              "1:Ann::Lee:F:2000-02-29:123-45-6789:50000"]
    d = decode_people(lines(spark, values, "people/p.txt"), "quarantine")
    rows = d.rows.collect()
    assert [r.line_no for r in rows] == [1, 7]
    assert rows[0].middleName == "" and rows[0].birthDate == dt.date(2000, 2, 29) and rows[0].salary == 50000
    assert sorted(r.line_no for r in d.rejects.collect()) == [2, 3, 4, 5, 6]


def test_stock_lines(spark):
    # made-up prices, some lines malformed on purpose
    values = ["AAA,Jan 1 2000,10.5", "AAA,Jan 01 2000,11", "AAA,Sept 1 2000,1", "AAA,2000-01-01,1",
              "AAA,Feb 1 2000,", ",Feb 1 2000,3", "AAA,Feb 1 2000,3,4"]
    d = decode_stocks(lines(spark, values, "stocks/AAA.csv"), "quarantine")
    assert [(r.line_no, r.value) for r in d.rows.collect()] == [(1, 10.5), (2, 11.0)]


def sockets(spark, values):
    base = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(i, 1, base + dt.timedelta(seconds=i), v) for i, v in enumerate(values)],
                                 "line_id bigint, port int, arrival_ts timestamp, value string")


def test_colour_storage_and_purchase_lines(spark):
    # made-up socket lines, some malformed on purpose
    colours = decode_colour_events(sockets(spark, ["1000,blue", "2000,Blue", "x,red", "3000,", "4000,a,b"]),
                                   "quarantine")
    assert [(r.line_id, r.color) for r in colours.rows.collect()] == [(0, "blue"), (1, "Blue")]
    assert colours.rows.collect()[0].created == dt.datetime(1970, 1, 1, 0, 0, 1)
    storage = decode_storage_updates(sockets(spark, ["text,5,4509", " image , 3 , 9999999999", "video,,1",
                                                     "audio,1", "", "text,x,1"]), "drop")
    assert [(r.post_type, r.post_count, r.storage_used) for r in storage.rows.collect()] == \
        [("text", 5, 4509), ("image", 3, 9999999999)]
    purchases = decode_purchases(sockets(spark, [
        '{"id":"p1","time":"2026-03-02T00:10:38.399Z","item":"sku","quantity":9}',
        '{"id":"p2","time":"2026-03-02T00:10:38Z","quantity":"3"}',
        '{"id":"p3","time":"soon","quantity":1}', '{"id":"p4","time":"2026-03-02T00:10:38Z"',
        '{"id":"p5","time":"2026-03-02T00:10:38Z","item":null,"quantity":2.5}']), "drop")
    got = [(r.id, r.item, r.quantity) for r in purchases.rows.collect()]
    assert got == [("p1", "sku", 9), ("p2", None, None), ("p5", None, None)]


def test_click_records(spark):
    # made-up click records, some malformed on purpose
    values = [b"s1,100", b"s1,n/a", b",512", b"s2", None, b"s2,1,2", b"s2,0"]
    df = spark.createDataFrame([(None, v, "science", 0, i, TS, 0) for i, v in enumerate(values)],
                               "key binary, value binary, topic string, partition int, offset bigint, "
                               "timestamp timestamp, timestampType int")
    d = decode_clicks(df, "quarantine")
    assert [(r.session_id, r.click_interval) for r in d.rows.collect()] == [("s1", 100), ("s2", 0)]
    assert sorted(r.offset for r in d.rejects.collect()) == [1, 2, 3, 4, 5]


def test_envelopes_find_the_author_and_skip_notices(spark):
    # made-up feed lines for the test
    values = [
        '{"data":{"id":"1","author_id":"7","text":"Hi there.","lang":"en"},'
        '"includes":{"users":[{"id":"8","name":"Quoted"},{"id":"7","name":"Ann ","followers_count":5}]}}',
        '{"data":{"id":"1","author_id":"7","text":"Hi there.","lang":"en"},"includes":{"users":[]}}',
        '{"delete":{"status":{"id":"1","user_id":"7"}}}', '{"limit":{"track":3}}',
        '{"data":{"id":"2","author_id":"9","text":42}}', '<html>', '{"data":{"id":"3","text":"no author"}}']
    env = spark.createDataFrame([(f"f{i}", 1, TS + dt.timedelta(seconds=i), v) for i, v in enumerate(values)],
                                "file_name string, line_no int, arrival_ts timestamp, value string")
    decoded = decode_envelopes(env)
    d = post_lines(decoded)
    posts = {r.post_id: r for r in distinct_posts(d.rows).collect()}
    assert sorted(posts) == ["1", "3"]
    assert posts["1"].author_name == "Ann " and posts["1"].followers == 5 and posts["1"].mentioned_users == 1
    assert posts["1"].file_name == "f0"
    assert posts["3"].author_name is None and posts["3"].lang is None
    assert sorted(r.file_name for r in d.rejects.collect()) == ["f4", "f5"]
    text = extract_text(decoded, "quarantine")
    assert sorted(r.file_name for r in text.rows.collect()) == ["f0", "f1", "f6"]
    assert [r.file_name for r in text.rejects.collect()] == ["f4"]
    with pytest.raises(Exception):
        extract_text(decoded, "fail").rows.collect()
