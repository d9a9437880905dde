"""Document operators against plain restatements, on small rows with odd ones among them.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm.corpus_rules import judge_texts
from claimlake.llm.mixing import mix_sources, repeated
from claimlake.llm.packing import pack_documents
from claimlake.llm.parity_join import near_duplicates, one_per_component
from claimlake.llm.personal_data import KINDS, find_personal_data
from claimlake.llm.quality import score, train
from claimlake.llm.secrets import find_secrets, redact_secrets

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(n: int = 60, seed: int = 3) -> list[str | None]:
    """Texts with exact and near copies, NULL, empty, white and very long ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 120))) for _ in range(n)]
    near = [t.replace(t.split()[0], "Changed", 1) for t in texts[:10]]
    return [*texts, *near, *texts[:6], texts[0].upper(), None, "", " \t\n", "one two", "One  two", "x" * 40_000, " ".join(words * 60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "other", 1) for i, t in enumerate(made_up())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates_equal_brute_force(docs, none):
    sets = [shingles(t) for t in made_up()]
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert {r.doc_id for r in one_per_component(docs).collect()} == set(root)
    assert near_duplicates(none).count() == 0


def test_packing_holds_every_token_once(docs, none):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs, RANKS).orderBy("doc_id", "start").collect()
    ids = {}
    for piece in pieces:
        assert len(piece.token_ids) == 4 * piece.length and piece.start == len(ids.get(piece.doc_id, b"")) // 4
        ids[piece.doc_id] = ids.get(piece.doc_id, b"") + piece.token_ids
    texts = made_up()
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    end = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == end.get(piece.sequence_id, 0)
        end[piece.sequence_id] = piece.offset + piece.length
    assert max(end.values()) <= 2048 and sum(end.values()) > 0.9 * 2048 * (len(end) - 1)
    assert pack_documents(none, RANKS).count() == 0
    text = "one <|endoftext|> two<|endoftext|>"
    piece = pack_documents(none.sparkSession.createDataFrame([(1, text)], "doc_id long, text string"), RANKS).first()
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(piece.token_ids, "<u4").tolist() == [*expected, 1] and expected.count(50256) == 2


def test_secrets(spark, none):
    key = "Zx81Kq0vT7mWb3RyLp92sHdE5uNc"
    digest = "d41d8cd98f00b204e9800998ecf8427e"
    texts = [f'API_KEY: "{key}" end', f"é {digest} and AKIA{'Q7' * 8}", "a token = abc, secretary: internationalization", f"see {key}", None, ""]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in find_secrets(docs, RANKS).collect()}
    assert found == {0: [(0, 0, 38), (10, 3, 38)], 1: [(2, 2, 34), (39, 1, 59)], 2: [], 3: [(4, 3, 32)], 4: [], 5: []}
    masked = {r.doc_id: (r.text, r.secrets) for r in redact_secrets(docs, RANKS).collect()}
    assert masked[0] == ('[secret]" end', "kept") and masked[1][0] == "é [secret] and [secret]"
    assert [masked[i][0] for i in (2, 4, 5)] == [texts[2], None, ""]
    assert find_secrets(none, RANKS).count() == 0


def test_random_keys_of_letters_only(spark):
    rng = random.Random(8)
    keys = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=32)) for _ in range(20)]
    texts = [*keys, "getElementsByClassName", "internationalization", "usr/share/documentation/licenses", "-" * 40]
    docs = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in find_secrets(docs, RANKS).collect()}
    assert found == {i: [(4, 3, 36)] if i < 20 else [] for i in range(len(texts))}


def test_ordinary_strings_are_no_secrets(spark):
    rng = random.Random(9)
    digest = "".join(rng.choices("0123456789abcdef", k=64))
    ordinary = [
        "/2023/05/12/how-to-bake-sourdough-bread", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "".join(rng.choices("ACGT", k=60)), f"sha256={digest}", f"commit_{digest[:40]}", "123e4567-e89b-12d3-a456-426614174000",
        "2023-01-02_03-04-05-000001", "internationalization_of_user_interfaces", "=" * 40,
    ]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=40)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate([*ordinary, *keys])), "doc_id long, text string")
    random_kind = lambda r: [s for s in r.secrets if s.kind == 3]
    found = [bool(random_kind(r)) for r in find_secrets(docs, RANKS).orderBy("doc_id").collect()]
    assert not any(found[: len(ordinary)]) and sum(found[len(ordinary) :]) >= 195


def test_long_identifiers_and_context_words(spark):
    word = "member" * 20
    texts = [f"x {word} +49 30 {i:07d}" for i in range(1000000, 1000006)] + [f"and {word}  {'A1-' * 30}77"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    last = find_personal_data(docs).where("doc_id = 6").first().spans
    assert [texts[6][s.start : s.end] for s in last] == ["A1-" * 30 + "77"]


def test_personal_data(spark, none):
    seeds = [f"write to reader{i}@mail.example now, member 1.2.3.{i} and member AB-{i}1734-X" for i in range(8)]
    texts = [*seeds, "card 4111 1111 1111 1111, 999.1.1.1, +1 (555) 010-9999", "a@b.c.d_e@f.g", None, "", "9" * 30_000, "a" * 200_000, "a@b" + ".c" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(KINDS[s.kind], texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found[3] == [("email", "reader3@mail.example"), ("ip", "1.2.3.3"), ("context", "AB-31734-X")]
    assert found[8] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert found[9] == [("email", "a@b.c.d"), ("email", "_e@f.g")]
    assert [found[i] for i in (10, 11, 12, 13)] == [[]] * 4 and found[14][0][1] == texts[14]
    assert find_personal_data(none).count() == 0


def test_new_contexts_come_from_identifiers_found_before(spark):
    texts = [f"member 1.2.3.{i} and member AB-{i}1734-X" for i in range(8)]
    texts += [f"passport{gap}AB-{i}1734-X" for i, gap in enumerate(["  ", "\n    ", " " * 90, "\t", " ", " "])]
    texts += ["passport \n ZZ-99887-Q", "x" * 70 + "  ZZ-99887-Q"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if KINDS[s.kind] == "context"] for r in find_personal_data(docs).collect()}
    assert [found[i] for i in range(8, 14)] == [[f"AB-{i}1734-X"] for i in range(6)]
    assert found[14] == ["ZZ-99887-Q"] and found[15] == []


def test_rules_count_words_and_repeats(docs, none):
    for r in judge_texts(docs, docs.where("doc_id < 50")).collect():
        text = made_up()[r.doc_id] or ""
        words = WORD.findall(text)
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        again = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)
    lines = none.sparkSession.createDataFrame([(1, "a #\n\nb\na #\na #\n \n")], "doc_id long, text string")
    row = judge_texts(lines, none).first()
    assert (row.n_dup_lines, row.n_symbols, row.kept) == (2, 3, False)
    assert judge_texts(none, none).count() == 0


def test_word_order_counts(spark):
    rng = random.Random(4)
    ring = [f"word{i}" for i in range(60)]
    prose = [" ".join((ring * 2)[i % 60 : i % 60 + 40]) for i in range(120)]
    shuffled = [" ".join(rng.sample(t.split(), 40)) for t in prose]
    docs = spark.createDataFrame(list(enumerate(prose + shuffled)), "doc_id long, text string")
    found = {r.doc_id: r for r in judge_texts(docs, docs.where("doc_id < 100")).collect()}
    assert all(found[i].likeness > found[i + 120].likeness + 0.2 for i in range(120))


def test_mix_meets_targets(spark, docs, none):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 9), rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(4000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(many)
    sources = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("repeats")).alias("taken")).collect()
    total = sum(s["size"] for s in sources)
    assert sum(s.target for s in sources) == pytest.approx(1.5 * total)
    assert all(abs(s.taken - s.target) <= 9 and s.target <= 2 * s["size"] + 1e-6 for s in sources)
    again = mix_sources(many.repartition(7)).select("doc_id", "repeats")
    assert mixed.select("doc_id", "repeats").exceptAll(again).count() == 0
    assert repeated(many).count() == mixed.agg(F.sum("repeats")).first()[0]
    assert mix_sources(docs).count() == docs.count() and mix_sources(none).count() == 0


def test_rows_are_kept_whatever_their_ids(spark):
    texts = [f"text {i} " + " ".join(f"w{i}x{k}" for k in range(30)) for i in range(40)]
    rows = [(None if i % 4 == 0 else i // 4, text, "a" if i % 2 else None, i) for i, text in enumerate(texts)]
    rows += [(None, texts[1] + " end", "a", 40), (7, None, "a", 41), (7, None, "a", 42), (None, texts[4], None, 43)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, number int")
    single = {r.number for r in one_per_component(table).collect()}
    assert single - {4, 43} == {*range(43)} - {4, 40} and len(single & {4, 43}) == 1
    taken = Counter(r.number for r in repeated(table, share=2.0).collect())
    assert taken == {r[3]: 2 for r in rows}
    one = repeated(table, share=1.2)
    expected = mix_sources(table, share=1.2).where("repeats > 0").select("doc_id", "source", F.explode(F.expr("sequence(1, int(repeats))")))
    assert one.select("doc_id", "source").exceptAll(expected.select("doc_id", "source")).count() == 0 and one.count() == expected.count()


def test_quality_on_held_out_texts(spark, docs, none):
    rng = random.Random(9)
    good = [" ".join(rng.choices(["the", "sea", "was", "calm", "and", "wide"], k=40)) + "." for _ in range(150)]
    bad = [" ".join(w + "%%" for w in text.split()) for text in good]
    rows = [(i, t, len(t), i % 2) for i, t in enumerate(x for pair in zip(bad, good) for x in pair)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    model = train(table, table.where("doc_id < 200"), updates=200)
    scores = score(table.where("doc_id >= 200"), model).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scores)
    odd = score(docs.withColumn("n_chars", F.lit(None).cast("long")), model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in score(docs, train(docs, table.where("false"))).collect()} == {0.5}
    assert score(none, model).count() == 0
