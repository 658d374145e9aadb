import random
import re

from streamwright.llm.url_rules import judge_urls

RULES = "host string, path string, verdict string"


def judged(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fitting = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fitting, default=(0, 0, None, "allow"))[2:])


def test_longest_rule_decides(spark):
    rng = random.Random(1)
    hosts = ["com", "a.com", "b.a.com", "é.org", "org", "x.y.z", ""]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts for p in ("", "/", "/a", "/a/b/", "/é") if rng.random() < 0.6]
    urls = [None, "", "a.com/x", "http://", "http://A.com", "HTTP://w.B.a.com/a/b/c?q=://u", "s://org?x", "s://org#/a", "s://org/a\nb?", "a\nb://org/a",
            "s://É.org/", "s://.com/", "s://com./", "s://com:80/", "s://org/" + "a" * 100_000]
    urls += [f"http://{rng.choice(['', 'w.', 'b.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/a', '/a/b/c', '/é/1'])}{rng.choice(['', '?a', '#/a'])}"
             for _ in range(300)]
    pages = spark.createDataFrame([(i, url, "mine", "h") for i, url in enumerate(urls)] * 2, "page_id long, url string, verdict string, host string")
    for file_entries in (1_000_000, 4):
        found = judge_urls(pages, spark.createDataFrame(rules, RULES), file_entries=file_entries).collect()
        assert len(found) == 2 * len(urls)
        for row in found:
            assert (row.host, row.path, row.rule, row.verdict) == judged(urls[row.page_id], rules)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], RULES)
    assert [tuple(r) for r in judge_urls(pages, none, default="block").collect()] == [(1, "http://a.com/", "a.com", "/", None, "block")]
    assert judge_urls(pages.limit(0), none).count() == 0
