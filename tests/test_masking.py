"""Copies with stand-ins: equal values agree everywhere, no real one is left, nothing else changes."""

from __future__ import annotations

import json
from collections import Counter

from conftest import data
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.operators.deliveries import claim_history, readable_records
from claimlake.operators.masking import COLUMN_KINDS, mask_columns, mask_documents, stand_in
from claimlake.plans import catalog as K
from claimlake.plans.masked_copy import copy_masked

TABLES = ["bronze_lines", "silver_header", "silver_item", "member_keys"]
KEY = "made up for the test"


def stand_ins(spark, tables) -> dict[tuple[str, str], str]:
    """The stand-in of every value of the tables, by kind."""
    found = {}
    for rows in tables:
        for name, kind in COLUMN_KINDS.items():
            if name in rows.columns:
                for value, other in rows.select(name, stand_in(F.col(name), kind, KEY)).distinct().collect():
                    found[kind, value] = other
    return found


def test_copy_changes_identities_only(spark, tmp_path):
    inp = K.Inputs(spark, data("odd"))
    originals = {t: getattr(inp, t) for t in TABLES}
    copy_masked({**originals, "outbox": inp.table("outbox")}, str(tmp_path), KEY)
    names = stand_ins(spark, originals.values())
    for kind in set(COLUMN_KINDS.values()):
        real = {v for k, v in names if k == kind and v and not (kind == "card" and len(v) <= 4)}
        masked = [names[kind, v] for v in real]
        assert real and len(set(masked)) == len(real) and not real & set(masked)
    assert all(v == w for (kind, v), w in names.items() if not v or kind == "card" and len(v) <= 4)
    assert all(w[:4] == v[:4] for (kind, v), w in names.items() if kind == "card" and v)
    copy = K.Inputs(spark, str(tmp_path))
    for table, rows in originals.items():
        kinds = [COLUMN_KINDS.get(c) for c in rows.columns]
        expected = Counter(tuple(names[k, v] if k else v for k, v in zip(kinds, r)) for r in rows.collect())
        assert Counter(tuple(r) for r in getattr(copy, table).collect()) == expected
    matches = [i.bronze_lines.join(i.member_keys, S.MEMBER_CARD).count() for i in (inp, copy)]
    assert matches[0] == matches[1] > 0


def test_sent_documents_keep_all_but_the_card(spark, tmp_path):
    outbox = K.Inputs(spark, data("odd")).table("outbox")
    masked = mask_documents(outbox, KEY)
    assert masked.schema == outbox.schema
    history = claim_history(outbox)
    assert masked.count() == history.agg(F.sum("deliveries")).first()[0] < outbox.count()

    def content(rows) -> Counter:
        found = Counter()
        for r in rows.collect():
            document = json.loads(r.jsonObject)
            card = document["ExplanationOfBenefit"]["patient"]["identifier"][0]["value"].pop("value")
            found[r.messageId, r.dateCreated, json.dumps(document, sort_keys=True), (card or "")[:4]] += 1
        return found

    assert content(masked) == content(readable_records(outbox))


def test_masking_documents_equals_documents_of_masked_claims(spark):
    inp = K.Inputs(spark, data("odd"))
    codes = inp.codes()
    parsed = lambda documents: Counter(json.dumps(json.loads(r[0]), sort_keys=True) for r in documents.select("jsonObject").collect())
    documents = lambda headers: K.D.claim_documents(headers, inp.silver_item, codes, K.DOCS).select(F.col("document").alias("jsonObject"))
    headers = K.current_headers(inp.silver_header)
    assert parsed(mask_documents(documents(headers), KEY)) == parsed(documents(mask_columns(headers, KEY)))


def test_odd_documents(spark):
    """Documents of other shapes, made up for the test."""
    claim = lambda **fields: json.dumps({"ExplanationOfBenefit": {"identifier": [{"value": {"value": "k"}}], **fields}, "other": 1.5})
    texts = [claim(), claim(patient=None), claim(patient={"identifier": []}), claim(patient="09170000"), claim(careTeam=[{"sequence": 1}, None])]
    rows = spark.createDataFrame([(t,) for t in [*texts, None, "", "{", texts[0] + "1"]], "jsonObject string")
    assert [json.loads(r[0]) for r in mask_documents(rows, KEY).collect()] == [json.loads(t) for t in texts]
    cards = claim(patient={"identifier": [{"value": {"value": v}} for v in ("09170000001", 9170000001, "0917", "", None)]})
    [row] = mask_documents(spark.createDataFrame([(cards,)], "jsonObject string"), KEY).collect()
    found = [i["value"]["value"] for i in json.loads(row[0])["ExplanationOfBenefit"]["patient"]["identifier"]]
    assert found[2:] == ["0917", "", None] and found[0][:4] == "0917" and found[1][:4] == "9170" and len(found[0]) == len(found[1]) == 36
