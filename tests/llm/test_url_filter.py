import math
import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from eventlens.llm.url_filter import BACKING, ORDER, judge_urls, url_parts, url_scores


def test_host_and_path(spark):
    urls = ["http://A.Example.ORG/x/Y?z#t", "https://a?b/c", "a://b://c/d", "no scheme/x", "", None, "x://", "http://ÄB.org:80/é\nf#/"]
    host, path = url_parts(F.col("u"))
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, u string").select("i", host, path).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == [
        ("a.example.org", "/x/Y"), ("a", ""), ("b:", "//c/d"), ("", ""), ("", ""), ("", ""), ("", ""), ("Äb.org:80", "/é\nf")]


def test_rules_and_model(spark):
    rng = random.Random(4)
    name = lambda letters: "".join(rng.choice(letters) for _ in range(12))
    # Made-up sites: what allowed and blocked ones look like carries over to .net.
    urls = [f"http://{name('abcd')}.org/en/{name('abcd')}" for _ in range(200)]
    urls += [f"http://{name('wxyz')}.com/de/{name('wxyz')}" for _ in range(200)]
    urls += [f"http://{name(s)}.net/fr/{name(s)}" for s in ("abcd", "wxyz") for _ in range(50)]
    urls += ["http://x.example.org/es/1", "http://example.org/en/12", "http://notexample.org/es/1", "http://org", None, None]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    right = [rows[i].verdict == ("allow" if i < 450 else "block") for i in range(400, 500)]
    assert sum(right) >= 97 and all(rows[i].rule is None for i in range(400, 500))
    assert [(rows[i].rule, rows[i].verdict) for i in (0, 200, 500, 501, 502)] == [
        ("org/", "allow"), ("com/de/", "block"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow")]
    assert rows[503].rule is None and rows[504].host == "" and rows[504].verdict in ("allow", "block")


def test_without_ruled_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, None)], "page_id long, url string")
    assert judge_urls(pages).count() == 2 and judge_urls(pages.limit(0)).count() == 0


def test_scores_equal_exact_counts(spark):
    rng = random.Random(9)
    urls = [("http://" + "".join(rng.choice("abcdé/%0123") for _ in range(rng.randint(0, 30))), rng.choice(["allow", "block", None])) for _ in range(300)]
    urls += [("", "allow"), (None, "block"), ("x", None), ("x", "allow")]
    seen = {(verdict, half): (Counter(), Counter()) for verdict in ("allow", "block") for half in (0, 1)}
    steps = lambda url: [(k, tuple(chars[i - k:i]), chars[i]) for chars in [[None] * ORDER + list(url.encode()) + ["end"]]
                         for i in range(ORDER, len(chars)) for k in range(ORDER + 1)]
    for url, verdict in urls:
        if url and verdict:
            before, here = seen[verdict, zlib.crc32(url.encode()) % 2]
            for k, context, char in steps(url):
                before[context] += 1
                here[context, char] += 1

    def score(url, halves):
        total = 0
        for verdict, sign in (("allow", 1), ("block", -1)):
            for k, context, char in steps(url):
                chance = 1 / 257 if k == 0 else chance
                counts = [seen[verdict, half] for half in halves]
                chance = (sum(h[context, char] for _, h in counts) + BACKING * chance) / (sum(b[context] for b, _ in counts) + BACKING)
                total += sign * math.log(chance) if k == ORDER else 0
        return total / (len(url.encode()) + 1)

    frame = spark.createDataFrame([(i, u, v) for i, (u, v) in enumerate(urls)], "id long, url string, verdict string").repartition(3)
    found = {r.id: (r.score, r.cross_score) for r in url_scores(frame).collect()}
    want = {i: (score(u, (0, 1)), score(u, (1 - zlib.crc32(u.encode()) % 2,))) for i, (u, _) in enumerate(urls) if u}
    assert found.keys() == want.keys() and all(math.isclose(a, b, abs_tol=1e-9) for i in want for a, b in zip(found[i], want[i]))
