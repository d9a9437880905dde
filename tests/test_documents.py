"""Claim documents: a hand-derived golden claim, edge cases, and whole tables checked
against a plain-Python statement of the document."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import docref
import pytest
from conftest import data

from claimlake import schema as S
from claimlake.operators.codes import CodeIndex
from claimlake.operators.documents import DocumentSettings, claim_documents
from claimlake.operators.reduce import current_headers
from claimlake.plans import catalog as K

RUN = datetime(2024, 2, 1, 12, 0, 0, tzinfo=timezone.utc)

# Seed labels, made up for the test.
SEED = [
    ("TIPO_PRESTADOR", "01", "Doctor"), ("TIPO_PRESTADOR", "02", "Hospital"),
    ("TIPO_CONSULTA", "1", "First visit"), ("TIPO_CONSULTA", "2", "Follow-up"),
    ("TIPO_ACIDENTE", "1", "Road accident"), ("TIPO_ACIDENTE", "9", "Not an accident"),
    ("TIPO_PACIENTE", "1", "General care"), ("TIPO_PACIENTE", "9", "Workplace care"),
    ("FG_RECEM_NATO", "Y", "Yes"), ("FG_RECEM_NATO", "N", "No"),
    ("CD_TECNICA_UTILIZADA", "1", "Standard"), ("CD_TECNICA_UTILIZADA", "2", "Video-assisted"),
    ("CD_CARATER_ATENDIMENTO", "1", "Planned"), ("CD_CARATER_ATENDIMENTO", "2", "Urgent"),
    ("TIPO_ENCERRAMENTO", "11", "Discharged, cured"),
    ("TIPO_INTERNACAO", "1", "Medical stay"), ("TIPO_INTERNACAO", "2", "Surgical stay"),
    ("TIPO_REGIME_INTERNACAO", "1", "Inpatient"), ("TIPO_REGIME_INTERNACAO", "3", "At home"),
    ("TIPO_ATENDIMENTO", "05", "Outpatient exam"), ("TIPO_ATENDIMENTO", "23", "Exam"),
    ("TIPO_PARTICIPACAO", "00", "Lead surgeon"), ("TIPO_PARTICIPACAO", "12", "Attending clinician"),
    ("CD_CBO_PROFISSIONAL", "225124", "Pediatra"), ("CD_CBO_PROFISSIONAL", "225125", "Clínico"),
    ("SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "CRM", "Medical council"),
    ("FG_RECURSO_PROPRIO", "S", "Owned"), ("FG_RECURSO_PROPRIO", "N", "Contracted"),
    ("TIPO_TABELA", "22", "Procedures"),
]

# A made-up claim (key, member card, practitioners) for the test.
GOLDEN_HEADER = {
    "CHAVE_NOTA": "CLM-A", "COD_BENEFICIARIO": "09010000000000007", "CD_UNIMED_ORIGEM": "101",
    "CD_UNIMED_DESTINO": "901", "TP_GUIA": "2", "CD_CID": "J10", "TIPO_ACIDENTE": "9",
    "FG_RECEM_NATO": " n ", "TIPO_PRESTADOR": "1", "CD_TECNICA_UTILIZADA": "1", "TIPO_PACIENTE": "1",
    "TIPO_PARTICIPACAO": "00",
    "NOME_PROFISSIONAL_EXECUTANTE": "Performer 1", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE": "CRM",
    "NR_CONSELHO_PROFISSIONAL_EXECUTANTE": "E1", "SG_UF_PROFISSIONAL_EXECUTANTE": "11",
    "CD_CBO_PROFISSIONAL_EXECUTANTE": "225125",
    "SG_CONSELHO_PROFISSIONAL_SOLICITANTE": "CRM", "NR_CONSELHO_PROFISSIONAL_SOLICITANTE": "R1",
    "processStatus": "Pending", "dateCreated": "2024-01-01 00:00:00", "lastUpdated": "2024-01-01 00:00:00",
}
GOLDEN_ITEMS = [
    {"CHAVE_NOTA": "CLM-A", "NR_SEQ_ITEM": 10, "CD_SERVICO": "00000002", "CNPJ_CONTRATADO_EXECUTANTE": None,
     "DT_ATENDIMENTO": "2023-03-05 09:00:00", "TIPO_ATENDIMENTO": " 05"},
    {"CHAVE_NOTA": "CLM-A", "NR_SEQ_ITEM": 2, "CD_SERVICO": "00000001", "CNPJ_CONTRATADO_EXECUTANTE": "1000001",
     "DT_ATENDIMENTO": "2023-03-04 08:30:00", "TIPO_ATENDIMENTO": "05"},
]
GOLDEN = {"ExplanationOfBenefit": {
    "resourceType": "ExplanationOfBenefit", "created": "2024-02-01 12:00:00",
    "identifier": [{"type": {"coding": [{"system": "Example", "code": "uc", "display": "Claim Id"}]},
                    "value": {"value": "CLM-A"}}],
    "status": "active", "use": "claim", "outcome": "complete",
    "type": {"coding": [{"code": "2", "display": "2"}]},
    "patient": {"identifier": [{"value": {"value": "09010000000000007"}}]},
    "insurer": {"identifier": [{"value": {"value": "901"}}]},
    "insurance": [{"focal": True, "coverage": {
        "status": "active", "identifier": [{"value": {"value": "09010000000000007"}}],
        "beneficiary": {"identifier": [{"value": {"value": "09010000000000007"}}]},
        "payorOrganization": [{"identifier": [{"value": {"value": "0901"}}]}]}}],
    "careTeam": [
        {"sequence": 1,
         "providerPractitioner": {"resourceType": "Practitioner",
                                  "identifier": [{"system": "11", "value": {"value": "E1"},
                                                  "type": {"coding": [{"code": "CRM", "display": "Medical council"}]}}],
                                  "active": True, "name": [{"family": "", "given": ["Performer 1"]}],
                                  "qualification": [{"code": {"coding": [{"code": "225125", "display": "Clínico"}], "text": "Clínico"}}]},
         "role": {"coding": [{"code": "00", "display": "Lead surgeon"}], "text": "Lead surgeon"}},
        {"sequence": 2,
         "providerPractitioner": {"resourceType": "Practitioner",
                                  "identifier": [{"system": None, "value": {"value": "R1"}},
                                                 {"type": {"coding": [{"code": "CRM", "display": "Medical council"}]}}],
                                  "active": True, "name": [{"family": "", "given": [None]}],
                                  "qualification": [{"code": {"coding": [{"code": None, "display": ""}], "text": ""}}]}}],
    "item": [
        {"sequence": 1, "productOrService": {"coding": [{"code": "00000001"}]},
         "servicedDate": "04-03-2023 08:30:00", "locationAddress": {"line": "1000001"},
         "category": {"coding": [{"code": "05", "display": "Outpatient exam"}]}},
        {"sequence": 2, "productOrService": {"coding": [{"code": "00000002"}]},
         "servicedDate": "05-03-2023 09:00:00", "locationAddress": {"line": None},
         "category": {"coding": [{"code": " 05", "display": ""}]}}],
    "supportingInfo": [
        {"sequence": 1, "code": {"coding": [{"code": " n ", "display": "No"}]},
         "category": {"coding": [{"code": "New Born Indicator", "display": "New Born Indicator"}]}},
        {"sequence": 5, "code": {"coding": [{"code": "1", "display": "Standard", "system": ""}]},
         "category": {"coding": [{"code": "Technique used", "display": "Technique used"}]}},
        {"sequence": 11,
         "category": {"coding": [{"code": "Provider TISS Guide Number", "display": "Provider TISS Guide Number"}]},
         "valueString": None},
        {"sequence": 12, "code": {"coding": [{"code": "1", "display": "General care"}]},
         "category": {"coding": [{"code": "Patient Type", "display": "Patient Type"}]}}],
    "accident": {"date": "01-02-2024 12:00:00", "type": {"coding": [{"code": "9", "display": "Not an accident"}]}},
    "diagnosis": [{"diagnosisCodeableConcept": {"coding": [{"code": "J10"}]}, "sequence": 1}],
    "providerOrganization": {"identifier": [{"system": "", "value": {"value": "101"}}]}}}


def frames(spark, headers: list[dict], items: list[dict]):
    h = spark.createDataFrame([tuple(r.get(c) for c in S.HEADER_COLUMNS) for r in headers], S.header_schema())
    i = spark.createDataFrame([tuple(r.get(c) for c in S.ITEM_COLUMNS) for r in items], S.item_schema())
    codes = spark.createDataFrame(SEED, "domain string, code string, display string")
    return h, i, CodeIndex(codes)


def build(spark, headers, items, strict=False):
    h, i, index = frames(spark, headers, items)
    rows = claim_documents(current_headers(h), i, index, DocumentSettings(RUN, "Example", strict)).collect()
    return {r["CHAVE_NOTA"]: r for r in rows}


def ordered(text: str):
    """Parsed JSON that keeps key order, so order differences show."""
    return json.loads(text, object_pairs_hook=lambda pairs: [(k, v) for k, v in pairs])


def test_golden_claim(spark):
    doc = build(spark, [GOLDEN_HEADER], GOLDEN_ITEMS)["CLM-A"]["document"]
    assert ordered(doc) == ordered(json.dumps(GOLDEN))


def test_golden_claim_strict_drops_patient_type(spark):
    row = build(spark, [GOLDEN_HEADER], GOLDEN_ITEMS, strict=True)["CLM-A"]
    assert not row["failed"]
    info = json.loads(row["document"])["ExplanationOfBenefit"]["supportingInfo"]
    assert [e["sequence"] for e in info] == [1, 5, 11]


def test_edge_cases(spark):
    base = dict(GOLDEN_HEADER)
    cases = [
        dict(base, CHAVE_NOTA="NOCID", CD_CID=None, TIPO_PARTICIPACAO=None),
        dict(base, CHAVE_NOTA="EMPTYCID", CD_CID="", TIPO_PARTICIPACAO="77"),
        dict(base, CHAVE_NOTA="CARD2", COD_BENEFICIARIO="09"),
        dict(base, CHAVE_NOTA="NOCARD", COD_BENEFICIARIO=None, FG_RECEM_NATO="S", NR_GUIATISSPRESTADOR="G-1"),
        {"CHAVE_NOTA": "BARE", "processStatus": "Pending", "dateCreated": "2024-01-01 00:00:00", "lastUpdated": "2024-01-01 00:00:00"},
    ]
    docs = {k: json.loads(r["document"])["ExplanationOfBenefit"] for k, r in build(spark, cases, []).items()}
    assert "diagnosis" not in docs["NOCID"] and "role" not in docs["NOCID"]["careTeam"][0]
    assert docs["EMPTYCID"]["diagnosis"][0]["diagnosisCodeableConcept"]["coding"][0]["code"] == ""
    assert docs["EMPTYCID"]["careTeam"][0]["role"] == {"coding": [{"code": "77", "display": ""}], "text": ""}
    assert docs["CARD2"]["insurance"][0]["coverage"]["payorOrganization"][0]["identifier"][0]["value"]["value"] == "09"
    nocard = docs["NOCARD"]
    assert nocard["patient"]["identifier"][0]["value"]["value"] is None
    assert nocard["insurance"][0]["coverage"]["payorOrganization"][0]["identifier"][0]["value"]["value"] == ""
    assert [e["sequence"] for e in nocard["supportingInfo"]] == [5, 11, 12]
    assert docs["BARE"]["supportingInfo"] == [
        {"sequence": 11, "category": {"coding": [{"code": "Provider TISS Guide Number", "display": "Provider TISS Guide Number"}]},
         "valueString": None}
    ]
    assert all(d["item"] == [] for d in docs.values())


def test_strict_failures(spark):
    base = dict(GOLDEN_HEADER)
    headers = [
        dict(base, CHAVE_NOTA="OK"),
        dict(base, CHAVE_NOTA="COUNCIL", SG_CONSELHO_PROFISSIONAL_SOLICITANTE="crm"),
        dict(base, CHAVE_NOTA="FRACTION"),
        dict(base, CHAVE_NOTA="MISSING"),
    ]
    items = [
        {"CHAVE_NOTA": "OK", "NR_SEQ_ITEM": 1, "DT_ATENDIMENTO": "2023-03-04 08:30:00"},
        {"CHAVE_NOTA": "FRACTION", "NR_SEQ_ITEM": 1, "DT_ATENDIMENTO": "2023-03-04 08:30:00.5"},
        {"CHAVE_NOTA": "MISSING", "NR_SEQ_ITEM": 1, "DT_ATENDIMENTO": None},
    ]
    strict = build(spark, headers, items, strict=True)
    assert {k: r["failed"] for k, r in strict.items()} == {"OK": False, "COUNCIL": True, "FRACTION": True, "MISSING": True}
    assert strict["COUNCIL"]["document"] is None
    lenient = build(spark, headers, items)
    assert not any(r["failed"] for r in lenient.values())
    fraction = json.loads(lenient["FRACTION"]["document"])["ExplanationOfBenefit"]["item"][0]
    assert fraction["servicedDate"] == "04-03-2023 08:30:00"
    assert json.loads(lenient["MISSING"]["document"])["ExplanationOfBenefit"]["item"][0]["servicedDate"] is None


def _python_documents(spark, folder, strict=False):
    inp = K.Inputs(spark, folder)
    codes = {}
    for r in inp.code_tables.collect():
        codes[(r["domain"], r["code"])] = r["display"]
    pick = {}
    for r in inp.silver_header.collect():
        d = r.asDict()
        if d["CHAVE_NOTA"] is None:
            continue
        stamp = docref.CLOCK.match(d["lastUpdated"] or "") and d["lastUpdated"]
        parsed = None
        if stamp:
            parsed = datetime.strptime(stamp.split(".")[0], "%Y-%m-%d %H:%M:%S"), int((stamp.split(".") + ["0"])[1].ljust(6, "0"))
        row_key = tuple((d[c] is not None, d[c] if d[c] is not None else "") for c in S.HEADER_COLUMNS if c != S.REOPENED)
        key = (parsed is not None, parsed or (datetime.min, 0), row_key)
        if d["CHAVE_NOTA"] not in pick or key > pick[d["CHAVE_NOTA"]][0]:
            pick[d["CHAVE_NOTA"]] = (key, d)
    items = {}
    for r in inp.silver_item.collect():
        d = r.asDict()
        if d["CHAVE_NOTA"] is not None:
            items.setdefault(d["CHAVE_NOTA"], []).append(d)
    return {k: docref.document(h, items.get(k, []), codes, RUN, "Example", strict) for k, (_, h) in pick.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_documents_match_plain_python(spark, folder):
    path = data(folder)
    expected = _python_documents(spark, path)
    got = {r["CHAVE_NOTA"]: ordered(r["document"]) for r in K.claim_document(spark, path).collect()}
    assert set(got) == set(expected)
    wrong = [k for k in expected if got[k] != ordered(json.dumps(expected[k]))]
    assert not wrong, (wrong[:3], got[wrong[0]] if wrong else None)
