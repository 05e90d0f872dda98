"""Long rule lists, public suffixes, and toxic segments against their plain definition."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from caseflow.llm.toxicity import ToxicityModel, train, with_toxicity
from caseflow.llm.url_filter import RULES, judged_pages, longest_rules, rule_table


def first_fitting(host: str, path: str, rules) -> tuple[str | None, str | None]:
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), r), default=None)
    return (best[0] + best[1], best[2]) if best else (None, None)


def test_rules_found_by_lookup_equal_those_found_by_trying_each(spark):
    rng = random.Random(3)
    labels, starts = ["a", "b", "www", "com", "net", ""], ["", "/", "/a", "/a/", "/é/", "/a/b"]
    host = lambda: ".".join(rng.choices(labels, k=rng.randrange(1, 4)))
    rules = [*RULES, *((host(), rng.choice(starts), rng.choice(["allow", "block"])) for _ in range(60))]
    urls = {(host(), rng.choice(starts) + rng.choice(["", "x", "b/c"])) for _ in range(400)}
    found = {(r.host, r.path): (r.rule, r.ruled) for r in longest_rules(
        spark.createDataFrame(sorted(urls), "host string, path string"), rule_table(spark, rules)).collect()}
    assert {u: found.get(u, (None, None)) for u in urls} == {u: first_fitting(*u, rules) for u in urls}


def test_a_hundred_thousand_rules(spark):
    rules = [(f"site{i}.com", f"/{i % 7}/", "block" if i % 2 else "allow") for i in range(100_000)]
    pages = spark.createDataFrame([(i, f"http://www.site{i * 1000 + 1}.com/{(i * 1000 + 1) % 7}/x", None) for i in range(50)],
                                  "page_id long, url string, html string")
    found = judged_pages(pages, rules).collect()
    assert len(found) == 50 and all(r.verdict == "block" and r.rule for r in found)


def test_distrust_does_not_pass_through_public_suffixes(spark):
    urls = ["http://bad.co.uk/", "http://good.co.uk/", "http://shop.bad.co.uk/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("html", F.lit(""))
    found = {r.page_id: r.verdict for r in judged_pages(pages, [("bad.co.uk", "/x", "block"), ("bad.co.uk", "/", "block")]).collect()}
    assert found == {0: "block", 1: "allow", 2: "block"}


def test_no_pages(spark):
    assert judged_pages(spark.createDataFrame([], "page_id long, url string, html string, host string")).collect() == []


def best_segments(scores: list[float], start: int = 0) -> list[tuple[int, int]]:
    """By definition: the segment with the highest sum (the shortest of equals), then the same on both sides of it."""
    spans = [(sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    top = max(spans, default=(0,))
    if top[0] <= 0:
        return []
    a, b = top[3:]
    return [*best_segments(scores[:a], start), (start + a, start + b), *best_segments(scores[b:], start + b)]


def test_segments_are_those_of_the_definition():
    rng = np.random.default_rng(4)
    for _ in range(200):
        weights = rng.normal(-0.2, 1, 25).astype(np.float32)
        found = ToxicityModel(weights, 1.0, 0.1).segments(np.arange(25))
        assert [f[:2] for f in found] == best_segments(weights.astype(float).tolist())


def test_the_scan_of_a_very_long_text_takes_linear_time():
    # Each toxic word is followed by so many others that no segment can grow and all stay open.
    model = ToxicityModel(np.array([1.0, -1.5], np.float32), 1.0, 0.1)
    started = time.perf_counter()
    assert len(model.segments(np.tile([0, 1], 300_000))) == 300_000
    assert time.perf_counter() - started < 20


def test_a_column_with_the_name_of_the_result_is_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6), (2, None, 5, 6)], "doc_id long, text string, toxicity int, `x.y` int")
    model = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scored = with_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "x.y", "toxicity"]
    assert [r.starts for r in scored.select("toxicity.starts").collect()] == [[], []]
