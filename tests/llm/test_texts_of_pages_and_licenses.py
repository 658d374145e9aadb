"""The pages and texts in here are made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from streamwright.llm.licenses import FULL_TEXTS, canonical, known_digests, scan_licenses
from streamwright.llm.main_text import main_text

ARTICLE = "<p>" + "</p><p>".join(f"This is sentence {i} of a long enough article, with commas, and all." for i in range(8)) + "</p>"


@pytest.mark.parametrize("before", ["<svg-icon></svg-icon>", "<svg class='i'/>", "<p title=it's>Early words.</p>", "<a href=x title='a > b'>Early words.</a>"])
def test_odd_tags_swallow_nothing(before):
    text = main_text(f"<html><body><article>{before}{ARTICLE}</article></body></html>")
    assert all(f"sentence {i} of" in text for i in range(8))


def test_an_article_keeps_its_header_and_the_page_loses_its_own():
    text = main_text(f"<body><header><h1>Site name</h1></header><article><header><h1>Title of it</h1></header>{ARTICLE}</article></body>")
    assert text.startswith("Title of it\nThis is sentence 0") and "Site name" not in text


@pytest.mark.parametrize("tag", ['<a b="x', "<a ", "</ ", "<svg ", "<p title='a>"])
def test_broken_tags_take_time_in_proportion(tag):
    start = time.perf_counter()
    main_text(tag * 50_000)
    assert time.perf_counter() - start < 10


def test_a_licence_behind_an_article_is_no_whole_text(spark):
    name, text = FULL_TEXTS[0]
    article = "Это строка статьи о погоде и природе.\n" * 50
    rows = [(1, f"{article}Copyright (c) 2020 Someone\n\n{text}"), (2, f"{name} License\n\nCopyright (c) 2020 Someone\n\n{text}"), (3, text), (4, None), (5, "")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known_digests(spark)).where("whole_text").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(2, name), (3, name)]
    start = time.perf_counter()
    spark.createDataFrame([("привет мир это текст\n" * 50_000,)], "text string").select(F.length(canonical(F.col("text")))).collect()
    assert time.perf_counter() - start < 15
