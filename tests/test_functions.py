import datetime as dt

from pyspark.sql import functions as F

from streamwright.functions import parsing as P
from streamwright.functions.text import code_points, lenient_int, split_words, utf16_units
from streamwright.functions.time import completed_years
from streamwright.operators.sentiment import label


def test_split_words_follows_line_tokenizer_rules(spark):
    rows = ["", "   ", "a b  ", " 42", "a  b", "x", "tab\there", "new\nline"]
    df = spark.createDataFrame([(v,) for v in rows], "value string")
    got = [r[0] for r in df.select(split_words("value")).collect()]
    assert got == [[""], [], ["a", "b"], ["", "42"], ["a", "", "b"], ["x"], ["tab\there"], ["new\nline"]]


def test_lenient_int(spark):
    cases = {" 42": 42, "3.7": 3, "-3.7": -3, "+5": 5, "12 ": 12, "1e3": None, "99999999999": None,
             "abc": None, "": None, "2147483647": 2147483647, "2147483648": None, "3.": None, ".5": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = dict(df.select("v", lenient_int("v")).collect())
    assert got == cases


def test_code_points_count_each_code_point(spark):
    df = spark.createDataFrame([("☕️",), ("naïve",), ("",), ("😢",)], "v string")
    assert [r[0] for r in df.select(code_points("v")).collect()] == [2, 5, 0, 1]
    assert [r[0] for r in df.select(utf16_units("v")).collect()] == [2, 5, 0, 2]


def test_completed_years_around_birthdays(spark):
    cases = [("2000-02-29", "2001-02-28", 0), ("2000-02-29", "2001-03-01", 1), ("2000-02-29", "2004-02-29", 4),
             ("1990-03-09", "2026-03-09", 36), ("1990-03-10", "2026-03-09", 35)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "b string, a string")
    got = [r[0] for r in df.select(completed_years(F.to_date("b"), F.to_date("a"))).collect()]
    assert got == [c for _, _, c in cases]


def test_date_and_number_text(spark):
    dates = ["Jan 1 2000", "Jan 01 2000", "Sept 1 2000", "2000-01-01", "JAN 1 2000", "Feb 30 2000", "Feb 29 2004"]
    df = spark.createDataFrame([(d,) for d in dates], "v string")
    got = [r[0] for r in df.select(P.month_day_year(F.col("v"))).collect()]
    assert got == [dt.date(2000, 1, 1), dt.date(2000, 1, 1), None, None, None, None, dt.date(2004, 2, 29)]
    ints = spark.createDataFrame([("12",), ("-3",), ("1.0",), (" 4",), ("99999999999999999999",)], "v string")
    assert [r[0] for r in ints.select(P.strict_int(F.col("v"))).collect()] == [12, -3, None, None, None]
    iso = spark.createDataFrame([("2026-03-02T00:10:38.399Z",), ("2026-03-02",), ("yesterday",)], "v string")
    got = [r[0] for r in iso.select(P.iso_instant(F.col("v"))).collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 0, 10, 38, 399000) and got[1:] == [None, None]


def test_sentiment_labels_at_boundaries(spark):
    scores = [-1.0, 0.0, 1.99, 2.0, 3.5, 4.0, 5.0, None]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [r[0] for r in df.select(label(F.col("s"))).collect()]
    assert got == ["NOT_UNDERSTOOD", "VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE",
                   "NOT_UNDERSTOOD", "NOT_UNDERSTOOD"]


def test_ordered_string_agg_splits_a_hot_value(spark):
    from streamwright.operators.aggregates import ordered_string_agg
    rows = [("b", i) for i in range(300)] + [("a", 1000), ("c", 1001), ("É", 1002), ("Z", 1003)]
    df = spark.createDataFrame(rows, "name string, pos int")
    got = ordered_string_agg(df, "name", ", ", "names", tiebreak=["pos"], slices=6).first()[0]
    assert got == ", ".join(["Z", "a"] + ["b"] * 300 + ["c", "É"])
    empty = ordered_string_agg(df.limit(0), "name", ", ", "names").first()[0]
    assert empty == ""
