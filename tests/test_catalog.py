"""Catalogue queries without reference SQL, checked against brute-force statements."""

from __future__ import annotations

import json

import pytest
from conftest import data
from test_documents import RUN, _python_documents, ordered

from claimlake.plans import catalog as K

SECTIONS = {
    "doc_identifier": "identifier",
    "doc_patient": "patient",
    "doc_type": "type",
    "doc_care_team": "careTeam",
    "doc_insurer": "insurer",
    "doc_insurance": "insurance",
    "doc_supporting_info": "supportingInfo",
    "doc_diagnosis": "diagnosis",
    "doc_provider": "providerOrganization",
    "doc_accident": "accident",
}


@pytest.fixture(scope="module")
def expected(spark):
    return _python_documents(spark, data("odd"))


@pytest.mark.parametrize("query", sorted(SECTIONS))
def test_section_queries_match_documents(spark, expected, query):
    rows = getattr(K, query)(spark, data("odd")).collect()
    assert {r["CHAVE_NOTA"] for r in rows} == set(expected)
    key = SECTIONS[query]
    for r in rows:
        want = expected[r["CHAVE_NOTA"]]["ExplanationOfBenefit"].get(key)
        got = None if r["section"] is None else ordered(r["section"])
        assert got == (None if want is None else ordered(json.dumps(want))), r["CHAVE_NOTA"]


def test_strict_documents(spark):
    path = data("odd")
    inp = K.Inputs(spark, path)
    strict = _python_documents(spark, path, strict=True)
    councils = {r["code"] for r in inp.code_tables.where("domain = 'SG_CONSELHO_PROFISSIONAL_EXECUTANTE'").collect()}
    items = {}
    for r in inp.silver_item.collect():
        items.setdefault(r["CHAVE_NOTA"], []).append(r["DT_ATENDIMENTO"])
    import re

    whole = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    got = {r["CHAVE_NOTA"]: r for r in K.claim_document_strict(spark, path).collect()}
    assert set(got) == set(strict)
    for key, doc in strict.items():
        eob = doc["ExplanationOfBenefit"]
        requester = eob["careTeam"][1]["providerPractitioner"]["identifier"][1]["type"]["coding"][0]["code"]
        bad_time = any(t is None or not whole.match(t) for t in items.get(key, []))
        failed = requester not in councils or bad_time
        assert got[key]["failed"] == failed, key
        if not failed:
            assert ordered(got[key]["document"]) == ordered(json.dumps(doc)), key
        else:
            assert got[key]["document"] is None


def test_member_documents_are_the_members_claims(spark, expected):
    path = data("odd")
    cards = {r["COD_BENEFICIARIO"] for r in K.Inputs(spark, path).member_keys.collect()}
    got = {r["CHAVE_NOTA"]: ordered(r["document"]) for r in K.member_documents(spark, path).collect()}
    want = {
        k: ordered(json.dumps(d))
        for k, d in expected.items()
        if d["ExplanationOfBenefit"]["patient"]["identifier"][0]["value"]["value"] in cards
    }
    assert got == want


def test_views_and_layers(spark):
    path = data("odd")
    bronze = K.Inputs(spark, path).bronze_lines.count()
    assert {r["view_name"]: r["row_count"] for r in K.register_views(spark, path).collect()} == {
        "header_view": bronze, "item_view": bronze}
    created = {r["table_name"]: r["row_count"] for r in K.create_layers(spark, path).collect()}
    assert created["bronze_lines"] == bronze and created["quarantine"] == 0
    dropped = K.drop_layers(spark, path).collect()
    assert all(r["existed"] for r in dropped) and not any(r["exists_now"] for r in dropped)


def test_export_summary_counts_the_outcomes(spark):
    path = data("odd")
    preview = K.export_preview(spark, path).collect()
    summary = {r["outcome"]: r for r in K.export_summary_q(spark, path).collect()}
    processed = sorted(r["CHAVE_NOTA"] for r in preview if not r["failed"])
    failed = sorted(r["CHAVE_NOTA"] for r in preview if r["failed"])
    assert summary["Processed"]["claim_count"] == len(processed) and summary["Processed"]["claim_keys"] == processed
    assert summary["Failed"]["claim_count"] == len(failed) and summary["Failed"]["claim_keys"] == failed


def test_queue_envelopes(spark):
    path = data("odd")
    first = K.queue_envelope_q(spark, path).collect()
    second = K.queue_envelope_q(spark, path).collect()
    assert len({r["batchId"] for r in first}) == 1
    assert len({r["messageId"] for r in first}) == len(first)
    assert {r["messageId"] for r in first} == {r["messageId"] for r in second}
    r = first[0]
    assert (r["fileName"], r["createdSource"], r["retries"], r["status"]) == ("temporary", "exchange", 0, "PENDING")
    assert r["additionalInfo"]["resourceType"] == "ExplanationOfBenefit"
    assert r["dateCreated"].replace(tzinfo=None) == RUN.replace(tzinfo=None)


def test_export_documents_and_failures(spark):
    import docref
    from datetime import datetime

    path = data("odd")
    inp = K.Inputs(spark, path)
    codes = {(r["domain"], r["code"]): r["display"] for r in inp.code_tables.collect()}

    def as_pending(d):
        d = dict(d)
        if d["processStatus"] == "Processing":
            d["processStatus"] = "Pending"
        return d

    def stamp(text):
        if not text or not docref.CLOCK.match(text):
            return (False, datetime.min, 0)
        head, _, frac = text.partition(".")
        return (True, datetime.strptime(head, "%Y-%m-%d %H:%M:%S"), int(frac.ljust(6, "0") or 0))

    current = {}
    for r in inp.silver_header.collect():
        d = as_pending(r.asDict())
        if d["CHAVE_NOTA"] is None:
            continue
        rank = (stamp(r["lastUpdated"]), tuple((d[c] is not None, d[c] or "") for c in d if c != "reopenedAt"))
        if d["processStatus"] != "Pending":
            continue  # a claim with any pending header is sent, from these headers alone
        if d["CHAVE_NOTA"] not in current or rank > current[d["CHAVE_NOTA"]][0]:
            current[d["CHAVE_NOTA"]] = (rank, d)
    claimed = {k: h for k, (_, h) in current.items()}
    items = {}
    for r in inp.silver_item.collect():
        d = as_pending(r.asDict())
        if d["CHAVE_NOTA"] in claimed and d["processStatus"] == "Pending":
            items.setdefault(d["CHAVE_NOTA"], []).append(d)

    def bad(t):
        return t is None or not docref.CLOCK.match(t) or docref.served(t) is None

    failed = {k for k in claimed if any(bad(i["DT_ATENDIMENTO"]) for i in items.get(k, []))}
    preview = {r["CHAVE_NOTA"]: r for r in K.export_preview(spark, path).collect()}
    assert set(preview) == set(claimed)
    assert {k for k, r in preview.items() if r["failed"]} == failed
    outbox = K.export_to_queue_q(spark, path).collect()
    by_claim = {json.loads(r["jsonObject"])["ExplanationOfBenefit"]["identifier"][0]["value"]["value"]: r for r in outbox}
    assert set(by_claim) == set(claimed) - failed
    for key, rec in by_claim.items():
        # Claimed items as the tables hold them after the claim; their status and update
        # time only order ties, and the document is the same as from their earlier state.
        claimed_items = [dict(i, processStatus="Processing", lastUpdated="2024-02-01 12:00:00") for i in items.get(key, [])]
        want = docref.document(claimed[key], claimed_items, codes, RUN, "Example")
        assert ordered(rec["jsonObject"]) == ordered(json.dumps(want)), key


def test_promotion_preview_equals_promotion(spark):
    from compare import spark_rows

    path = data("odd")
    preview = K.promotion_preview(spark, path)
    inp = K.Inputs(spark, path)
    layers = inp.layers("preview", "bronze_lines", "silver_header", "silver_item")
    K.promote_to_silver(layers, K.RUN_TS)
    assert spark_rows(preview)[1] == spark_rows(layers.read("silver_item"))[1]
