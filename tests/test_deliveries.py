"""Reading sent documents back; the documents here are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

from claimlake.operators.deliveries import claim_history, load_sent_documents


def record(day: int, key: str | None, created: str = "x", **fields) -> tuple:
    claim = {"created": created, "identifier": [{"value": {"value": key}}], **fields}
    return (datetime(2024, 1, day), json.dumps({"ExplanationOfBenefit": claim}))


def test_versions_and_flat_rows(spark):
    item = {"sequence": 1, "servicedDate": "31-12-2023 10:00:00", "productOrService": {"coding": [{"code": " 7"}]}}
    records = [
        record(1, "a", "1", accident={"date": "1"}, item=[item]),
        record(2, "a", "2", accident={"date": "2"}, item=[item]),
        record(2, "a", "2", accident={"date": "2"}, item=[item]),
        record(3, "a", item=[]),
        record(4, "a", "4", accident={"date": "4"}, item=[item, {"sequence": 2, "servicedDate": "soon"}]),
        record(1, "b "),
        record(1, None),
        (datetime(2024, 1, 5), record(5, "a")[1] + " {}"),
        (datetime(2024, 1, 5), record(5, "a")[1] + ", 1"),
        (datetime(2024, 1, 5), record(5, "a")[1][:-1]),
    ]
    outbox = spark.createDataFrame(records, "dateCreated timestamp, jsonObject string")
    versions = {(r.CHAVE_NOTA, r.version): (r.first_sent.day, r.last_sent.day, r.deliveries) for r in claim_history(outbox).collect()}
    assert versions == {("a", 1): (1, 2, 3), ("a", 2): (3, 3, 1), ("a", 3): (4, 4, 1), ("b ", 1): (1, 1, 1)}
    flat = {(r.CHAVE_NOTA, r.sequence, r.CD_SERVICO, r.DT_ATENDIMENTO) for r in load_sent_documents(outbox).collect()}
    assert flat == {("a", 1, " 7", datetime(2023, 12, 31, 10)), ("a", 2, None, None), ("b ", None, None, None)}
