"""URL judging and vector search on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from claimlake.llm.url_filter import HELD_OUT, Rule, judge_urls
from claimlake.llm.vector_search import top_inner_products


def test_urls(spark):
    fine = [f"https://news{i}.example.org/fr/{i}" for i in range(30)]
    spam = [f"http://casino-win.example.com/de/{i}" for i in range(30)]
    odd = [None, "", "no scheme", "HTTP://WWW.Example.ORG/es/x?y#z", "x://a.org", "x://example.org/en/12", "http://" + "a" * 20_000 + ".net/"]
    urls = [*fine, *spam, *odd, "http://casino-win.example.com/es/9", "https://news5.example.net/fr/8"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).orderBy("page_id").collect()]
    assert found[0] == ("news0.example.org", "/fr/0", "org/", "allow") and found[30][2:] == ("com/de/", "block")
    assert [f[:3] for f in found[60:63]] == [("", "", None)] * 3
    assert found[63] == ("www.example.org", "/es/x", "example.org/es/", "block")
    assert found[64][:3] == ("a.org", "", None) and found[65][2:] == ("example.org/en/1", "block")
    assert [f[3] for f in found[67:]] == ["block", "allow"]
    assert judge_urls(pages.where("false")).count() == 0


def test_urls_without_a_rule_follow_the_examples(spark):
    """Made-up sites: those in one style are allowed by rule, those in another blocked; ordinary names are left alone."""
    rng = random.Random(4)
    words = "garden music road lead up down load race track alphabet beta city river recipe school report travel history".split()
    fine = lambda: "-".join(rng.choices(words, k=2))
    spam = lambda: "".join(rng.choices("xzqkw0", k=12))
    hosts = [f"{fine()}.org" for _ in range(600)] + [f"{spam()}.com" for _ in range(600)]
    named = ["downloads", "uploads", "leads", "racetrack", "alphabets", "roads-and-rails"]
    hosts += [f"{n}.net" for n in named] + [f"{fine()}.net" for _ in range(200)] + [f"{spam()}.net" for _ in range(200)]
    pages = spark.createDataFrame([(i, f"https://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    rules = (Rule("org", "/", True), Rule("com", "/", False))
    found = [r.verdict for r in judge_urls(pages, rules=rules).orderBy("page_id").collect()]
    assert found[1200:1206] == ["allow"] * 6
    assert found[1206:1406].count("allow") >= 190 and found[1406:].count("block") >= 190


def test_url_scores_use_every_context(spark):
    rng = random.Random(2)
    hosts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40)) for _ in range(3000)]
    hosts = [h + (".org", ".com", ".net")[i % 3] for i, h in enumerate(hosts)]
    rules = (Rule("org", "/", True), Rule("com", "/", False))
    pages = spark.createDataFrame([(i, f"x://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    counts, inside = Counter(), Counter()
    for i, h in enumerate(hosts):
        if i % 3 < 2 and zlib.crc32(f"{h[:-3]}/".encode()) % HELD_OUT:
            side = i % 3 == 0
            for at in range(len(h) - 2):
                for k in range(5):
                    counts[side, (h[:-3] + "/")[max(at - k, 0) : at + 1]] += 1
    for (side, text), n in counts.items():
        inside[side, len(text), text[:-1]] += n

    def share(side, text):
        below = share(side, text[1:]) if len(text) > 1 else 1 / 64
        return (counts[side, text] + 2 * below) / (inside[side, len(text), text[:-1]] + 2)

    for r in judge_urls(pages, rules=rules).where("page_id % 50 = 2").collect():
        url, total = hosts[r.page_id][:-3] + "/", 0
        for at in range(len(url)):
            texts = [url[k : at + 1] for k in range(max(at - 4, 0), at + 1)]
            text = next(t for t in texts if counts[True, t] or counts[False, t])
            total += math.log(share(True, text) / share(False, text))
        assert abs(r.score - total / len(url)) < 1e-5


def test_repeated_ids_have_one_result_of_different_neighbours(spark):
    rng = np.random.default_rng(6)
    ids = [*range(200), *range(0, 200, 20), *range(0, 200, 20), *range(1, 60)]
    vectors = rng.normal(size=(len(ids), 6)).round(2)
    vectors[200:210] = vectors[:200:20]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    whole = np.floor(64 * vectors).astype(int)
    scores = {}
    for (a, x), (b, y) in product(zip(ids, whole), repeat=2):
        if a % 20 == 0 and a != b:
            scores.setdefault(a, {})[b] = max(int(x @ y), scores.get(a, {}).get(b, -(10**9)))
    expected = {(a, rank, b, s) for a, found in scores.items() for rank, (b, s) in enumerate(sorted(found.items(), key=lambda f: (-f[1], f[0]))[:20], 1)}
    for shard_rows in (20_000, 60):
        found = top_inner_products(table, F.col("vec_id") % 20 == 0, shard_rows=shard_rows).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(3000, 8)).round(2)]
    vectors[100:900] = [vectors[20]] * 800
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(4000, None), (4020, [None] * 8), (4040, [float("nan")] * 8), (4060, []), (4080, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(table, F.col("vec_id") % 20 == 0, k=20, shard_rows=700, block_queries=60)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(64 * np.array(vectors)).astype(int)
    for q in range(0, 3000, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        assert got.pop(q) == [(i, scores[i]) for i in best]
    assert not got
    assert top_inner_products(table.where("false"), F.col("vec_id") % 20 == 0).count() == 0
