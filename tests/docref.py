"""A plain-Python statement of the claim document, row by row, used to check the Spark build.

It follows the document layout directly, with dictionaries and lists, so it shares no
code with the library.
"""

from __future__ import annotations

import re
from datetime import datetime

CLOCK = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")

LOOKUPS = {
    "FG_RECEM_NATO": ("FG_RECEM_NATO", "strip_upper"),
    "TIPO_PRESTADOR": ("TIPO_PRESTADOR", "strip"),
    "TIPO_CONSULTA": ("TIPO_CONSULTA", "strip"),
    "TIPO_ACIDENTE": ("TIPO_ACIDENTE", "strip"),
    "TIPO_PACIENTE": ("TIPO_PACIENTE", "strip"),
    "CD_TECNICA_UTILIZADA": ("CD_TECNICA_UTILIZADA", "strip"),
    "CD_CARATER_ATENDIMENTO": ("CD_CARATER_ATENDIMENTO", "strip"),
    "TIPO_ENCERRAMENTO": ("TIPO_ENCERRAMENTO", "strip"),
    "TIPO_INTERNACAO": ("TIPO_INTERNACAO", "strip"),
    "TIPO_REGIME_INTERNACAO": ("TIPO_REGIME_INTERNACAO", "strip"),
    "TIPO_PARTICIPACAO": ("TIPO_PARTICIPACAO", "strip"),
    "FG_RECURSO_PROPRIO": ("FG_RECURSO_PROPRIO", "strip"),
    "TIPO_TABELA": ("TIPO_TABELA", "strip"),
    "CD_CBO_PROFISSIONAL_EXECUTANTE": ("CD_CBO_PROFISSIONAL", "strip"),
    "CD_CBO_PROFISSIONAL_SOLICITANTE": ("CD_CBO_PROFISSIONAL", "strip"),
    "SG_CONSELHO_PROFISSIONAL_EXECUTANTE": ("SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "none"),
    "SG_CONSELHO_PROFISSIONAL_SOLICITANTE": ("SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "none"),
    "TIPO_ATENDIMENTO": ("TIPO_ATENDIMENTO", "none"),
}
SLOTS = [
    (1, "FG_RECEM_NATO", "New Born Indicator", False),
    (2, "TIPO_PRESTADOR", "Provider Type", False),
    (3, "FG_RECURSO_PROPRIO", "Owned or Contracted", False),
    (4, "TIPO_CONSULTA", "Query Type", False),
    (5, "CD_TECNICA_UTILIZADA", "Technique used", True),
    (6, "CD_CARATER_ATENDIMENTO", "Character Type", True),
    (7, "TIPO_ENCERRAMENTO", "Closing Type", False),
    (8, "TIPO_TABELA", "Table Type", False),
    (9, "TIPO_INTERNACAO", "hospitalization Type", False),
    (10, "TIPO_REGIME_INTERNACAO", "hospital Regime", True),
    (12, "TIPO_PACIENTE", "Patient Type", False),
]


def lookup(codes: dict, column: str, raw):
    """The label of a raw value, or None when unknown or NULL."""
    if raw is None:
        return None
    domain, rule = LOOKUPS[column]
    key = raw
    if rule in ("strip", "strip_upper"):
        key = key.strip()
    if rule == "strip_upper":
        key = key.upper()
    return codes.get((domain, key))


def label(codes, column, raw) -> str:
    found = lookup(codes, column, raw)
    return "" if found is None else found


def ident(x):
    return {"value": {"value": x}}


def practitioner(h, codes, suffix, performer):
    council = {"coding": [{"code": h[f"SG_CONSELHO_PROFISSIONAL_{suffix}"],
                           "display": label(codes, f"SG_CONSELHO_PROFISSIONAL_{suffix}", h[f"SG_CONSELHO_PROFISSIONAL_{suffix}"])}]}
    reg = {"system": h[f"SG_UF_PROFISSIONAL_{suffix}"], "value": {"value": h[f"NR_CONSELHO_PROFISSIONAL_{suffix}"]}}
    identifier = [dict(reg, type=council)] if performer else [reg, {"type": council}]
    occ = label(codes, f"CD_CBO_PROFISSIONAL_{suffix}", h[f"CD_CBO_PROFISSIONAL_{suffix}"])
    return {
        "resourceType": "Practitioner",
        "identifier": identifier,
        "active": True,
        "name": [{"family": "", "given": [h[f"NOME_PROFISSIONAL_{suffix}"]]}],
        "qualification": [{"code": {"coding": [{"code": h[f"CD_CBO_PROFISSIONAL_{suffix}"], "display": occ}], "text": occ}}],
    }


def served(raw):
    if raw is None or not CLOCK.match(raw):
        return None
    try:
        t = datetime.strptime(raw.split(".")[0], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.strftime("%d-%m-%Y %H:%M:%S")


def item_key(it):
    def nl(v):
        return (v is None, v if v is not None else "")
    return (
        (it["NR_SEQ_ITEM"] is None, it["NR_SEQ_ITEM"] if it["NR_SEQ_ITEM"] is not None else 0),
        nl(it.get("processStatus")), nl(it.get("dateCreated")), nl(it.get("lastUpdated")),
        nl(it.get("NOME_CONTRATADO_EXECUTANTE")), nl(it.get("CD_SERVICO")), nl(it.get("CNPJ_CONTRATADO_EXECUTANTE")),
        nl(it.get("DT_ATENDIMENTO")), nl(it.get("TIPO_ATENDIMENTO")),
    )


def document(h: dict, items: list[dict], codes: dict, run_ts: datetime, system: str, strict: bool = False) -> dict:
    card = h["COD_BENEFICIARIO"]
    role_code = h["TIPO_PARTICIPACAO"]
    first = {"sequence": 1, "providerPractitioner": practitioner(h, codes, "EXECUTANTE", True)}
    if role_code is not None:
        r = label(codes, "TIPO_PARTICIPACAO", role_code)
        first["role"] = {"coding": [{"code": role_code, "display": r}], "text": r}
    info = []
    for n, column, name, system_field in SLOTS:
        if strict and n in (3, 9, 12):
            continue
        found = lookup(codes, column, h[column])
        if found is None:
            continue
        coding = {"code": h[column], "display": found}
        if system_field:
            coding["system"] = ""
        info.append({"sequence": n, "code": {"coding": [coding]}, "category": {"coding": [{"code": name, "display": name}]}})
    info.append({"sequence": 11, "category": {"coding": [{"code": "Provider TISS Guide Number", "display": "Provider TISS Guide Number"}]},
                 "valueString": h["NR_GUIATISSPRESTADOR"]})
    info.sort(key=lambda e: e["sequence"])
    unique = {tuple(sorted(it.items(), key=lambda kv: kv[0])) for it in items}
    rows = sorted((dict(t) for t in unique), key=item_key)
    item_list = [
        {
            "sequence": i + 1,
            "productOrService": {"coding": [{"code": it["CD_SERVICO"]}]},
            "servicedDate": served(it["DT_ATENDIMENTO"]),
            "locationAddress": {"line": it["CNPJ_CONTRATADO_EXECUTANTE"]},
            "category": {"coding": [{"code": it["TIPO_ATENDIMENTO"], "display": label(codes, "TIPO_ATENDIMENTO", it["TIPO_ATENDIMENTO"])}]},
        }
        for i, it in enumerate(rows)
    ]
    eob = {
        "resourceType": "ExplanationOfBenefit",
        "created": run_ts.strftime("%Y-%m-%d %H:%M:%S"),
        "identifier": [{"type": {"coding": [{"system": system, "code": "uc", "display": "Claim Id"}]}, "value": {"value": h["CHAVE_NOTA"]}}],
        "status": "active",
        "use": "claim",
        "outcome": "complete",
        "type": {"coding": [{"code": h["TP_GUIA"], "display": h["TP_GUIA"]}]},
        "patient": {"identifier": [ident(card)]},
        "insurer": {"identifier": [ident(h["CD_UNIMED_DESTINO"])]},
        "insurance": [{"focal": True, "coverage": {
            "status": "active", "identifier": [ident(card)], "beneficiary": {"identifier": [ident(card)]},
            "payorOrganization": [{"identifier": [ident("" if card is None else card[:4])]}]}}],
        "careTeam": [first, {"sequence": 2, "providerPractitioner": practitioner(h, codes, "SOLICITANTE", False)}],
        "item": item_list,
        "supportingInfo": info,
        "accident": {"date": run_ts.strftime("%d-%m-%Y %H:%M:%S"),
                     "type": {"coding": [{"code": h["TIPO_ACIDENTE"], "display": label(codes, "TIPO_ACIDENTE", h["TIPO_ACIDENTE"])}]}},
    }
    if h["CD_CID"] is not None:
        eob["diagnosis"] = [{"diagnosisCodeableConcept": {"coding": [{"code": h["CD_CID"]}]}, "sequence": 1}]
    eob["providerOrganization"] = {"identifier": [{"system": "", "value": {"value": h["CD_UNIMED_ORIGEM"]}}]}
    return {"ExplanationOfBenefit": eob}
