import random
import re

from pyspark.sql import functions as F

from shopflow.llm.url_filters import RULES, trained, verdicts

# All addresses are made up for the tests.
ODD = [None, "", "no scheme", "http://", "://x", "HTTP://WWW.Example.COM/en/1?a=://b.com/", "http://example.com", "http://example.com?x#y",
       "http://myexample.com/en/1", "http://a.b.example.com/en/1#top", "http://www.example.com/en", "http://x.NET/es/", "http://net/fr/2",
       "http://x.net/de/", "ftp://user@ex-ample.org:80/a//b", "http://é.com/ü", "http://a.com/line\nbreak", "http://x.org/" + "a%20" * 50_000]


def plain_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [(len(r), r, v) for v, r in RULES
           if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, *(max(fit)[1:] if fit else (None, None))


def made_up_urls(n, seed):
    """(url, blocked): blocked ones are long, full of digits and parameters, or on a bad site."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9)))
        bad = rng.random() < 0.4
        host = f"{word()}.{'trap' if bad and rng.random() < 0.5 else 'site'}.org"
        tail = "&".join(f"{word()}={rng.randrange(10**8)}" for _ in range(rng.randrange(3, 7))) if bad else f"id={rng.randrange(99)}"
        rows.append((f"https://{host}/{word()}/{word()}?{tail}", bad))
    return rows


def test_rules_decide_first(spark):
    rows = [(i, u, "x", "y", 1.0) for i, u in enumerate(ODD * 2 + [f"http://s{i}.com/{lang}/{i}" for i in range(30) for lang in ("en", "fr")])]
    got = verdicts(spark.createDataFrame(rows, "page_id long, url string, host string, verdict string, features double"))
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    found = {r.page_id: r for r in got.collect()}
    assert len(found) == len(rows)
    for i, url, *_ in rows:
        host, path, rule, verdict = plain_rule(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or (verdict is None and found[i].verdict in ("allow", "block"))


def test_held_out_addresses(spark):
    schema = "url string, blocked boolean"
    judge = trained(spark.createDataFrame(made_up_urls(1500, 1), schema), rows=1000)
    held_out = judge(spark.createDataFrame(made_up_urls(1000, 2), schema))
    right = held_out.where((F.col("guess") == "block") == F.col("blocked")).count()
    assert right >= 950


def test_one_kind_of_label_and_none(spark):
    urls = spark.createDataFrame([(1, "http://a.org/"), (2, None)], "page_id long, url string")
    labels = lambda *rows: spark.createDataFrame(rows, "url string, blocked boolean")
    assert {r.verdict for r in verdicts(urls, labelled=labels(("http://b.org/", True))).collect()} == {"block"}
    assert {r.verdict for r in verdicts(urls, labelled=labels(("http://b.org/", None))).collect()} == {"allow"}
    assert verdicts(urls.limit(0)).count() == 0
