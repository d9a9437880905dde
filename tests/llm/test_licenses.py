"""License notices: whole, changed, repeated and partial ones."""

from __future__ import annotations

from claimlake.llm.licenses import CATALOGUE, TEMPLATES, find_licenses

SCHEMA = "doc_id long, text string, license string, row int"


def test_notices_are_found_with_their_positions(spark):
    notice = TEMPLATES["GPL-3.0"]
    changed = notice.replace("work", "program").upper()
    texts = ["intro\n" + notice + " end", "é " + changed, notice + "\n\n" + notice, "a public license", None, "", notice]
    docs = spark.createDataFrame([(i, text, "x", 0) for i, text in enumerate(texts)] + [(6, notice, "x", 0), (None, notice, "x", 0)], SCHEMA)
    found = sorted((tuple(r) for r in find_licenses(docs).collect()), key=str)
    n, words = len(notice), len(notice.split())
    assert found == sorted(
        [
            (0, "GPL-3.0", 6, 6 + n, 1.0),
            (1, "GPL-3.0", 2, 2 + len(changed), (words - 1) / words),
            (2, "GPL-3.0", 0, n, 1.0),
            (2, "GPL-3.0", n + 2, 2 * n + 2, 1.0),
            (6, "GPL-3.0", 0, n, 1.0),
            (6, "GPL-3.0", 0, n, 1.0),
            (None, "GPL-3.0", 0, n, 1.0),
        ],
        key=str,
    )


def test_repeated_words_count_once(spark):
    text = "one two three four " + "five " * 9
    docs = spark.createDataFrame([(1, text, "x", 0)], SCHEMA)
    templates = {"made up": "one two three four five six seven eight"}
    assert find_licenses(docs, templates).count() == 0
    assert find_licenses(docs, templates, coverage=0.6).first()["coverage"] == 5 / 8


def test_a_notice_in_a_very_long_text(spark):
    text = "word " * 300_000 + TEMPLATES["MIT"]
    found = find_licenses(spark.createDataFrame([(1, text, "x", 0)], SCHEMA)).collect()
    assert [(r["start"], r["end"]) for r in found] == [(1_500_000, len(text))]


def test_every_wording_names_its_license(spark):
    wordings = [(name, text) for name, texts in CATALOGUE.items() for text in texts]
    texts = [f"some words\n# {text.rstrip('.')}\n\nmore of them" for _, text in wordings]
    found = {}
    for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, []).append((r.license, r.coverage))
    assert {i: [(name, 1.0)] for i, (name, _) in enumerate(wordings)} == found


def test_full_texts_with_changes_and_copies(spark):
    text = CATALOGUE["BSD-3-Clause"][-1]
    changed = text.replace("copyright", "(c)").replace("\n", "\n * ")
    texts = [f"{changed}\n\n{changed}", "Released under the MIT License", "all rights reserved", "under the Foo License", "released under the Foo License"]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "BSD-3-Clause")] * 2 + [(1, "MIT"), (2, "reserved")]


def test_long_texts_may_lack_words_and_notices_may_repeat(spark):
    words = CATALOGUE["GPL-3.0"][-1].split()
    changed = ["other" if k % 8 == 4 else w for k, w in enumerate(words)]
    half = " ".join(words[: len(words) // 2])
    texts = ["before " + " ".join(changed) + " after", half, "All rights reserved. " * 20_000]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    whole = [r for r in found if r.doc_id == 0]
    assert [(r.license, r.start, r.end) for r in whole] == [("GPL-3.0", 7, len(texts[0]) - 6)]
    assert 0.87 < whole[0].coverage < 0.89
    assert not any(r.license == "GPL-3.0" and r.end - r.start > 1000 for r in found if r.doc_id == 1)
    assert sorted(r.start for r in found if r.doc_id == 2) == list(range(0, 21 * 20_000, 21))


def test_an_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_notices_with_changes_and_odd_rows(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    texts = [f"é {notice}.", "licensed under the new Apache License, version 2.0", "the license of apache", None, "", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license, r.start, r.end) for r in find_licenses(docs).collect()}
    assert found == {(0, "Apache-2.0", 2, 3 + len(notice)), (1, "Apache-2.0", 0, len(texts[1]))}
    assert find_licenses(docs.where("false")).count() == 0
