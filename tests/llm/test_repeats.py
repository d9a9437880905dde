"""Periodic runs against a search of every period, on small made-up texts."""

from __future__ import annotations

import random

from claimlake.llm.repeats import find_runs


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """For every period, the longest stretches that keep it; of equal stretches the smallest period counts."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(6, 4 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t", "a a a a a", "a a a a a a", "x " + "a b " * 4, "é é " * 7, "b\x0bb\x0cb b\rb b"]
    for _ in range(400):
        words = [str(rng.randrange(rng.choice([1, 2, 3]))) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            period = rng.randint(1, len(words))
            words = [words[i % period] for i in range(len(words))]
            words[rng.randrange(len(words))] = "z"
        texts.append("  ".join(words))
    texts += ["a b c " * 7000, *texts[:20]]
    rows = [(None if i % 50 == 0 else i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    for batch_words in (500_000, 100):
        found = sorted((r.collapsed, [tuple(x) for x in r.runs], r.doc_id or -1) for r in find_runs(docs, batch_words=batch_words).collect())
        expected = []
        for i, t, _ in rows:
            words = [w.decode() for w in (t or "").encode().split()]
            runs = brute_runs(words) if len(words) < 1000 else [(0, 21_000, 3)]
            dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
            expected.append((" ".join(w for at, w in enumerate(words) if at not in dropped), runs, i or -1))
        assert found == sorted(expected)
    assert find_runs(docs.where("false")).count() == 0
