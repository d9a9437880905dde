"""Tables rebuilt after a reset, and claims sent again after a correction of labels."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

from conftest import data
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.operators.deliveries import load_sent_documents
from claimlake.operators.outbox import append_records
from claimlake.plans import catalog as K
from claimlake.plans.export import export_to_queue
from claimlake.plans.ingest import ingest_incremental
from claimlake.plans.rebuild import rebuild_layers
from claimlake.plans.relabel import resend_relabelled_claims, without_stray_spaces

FACTS = [S.MEMBER_CARD, "TP_GUIA", "CD_CID"]
ITEM_FACTS = ["CD_SERVICO", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_ATENDIMENTO"]


def test_a_rebuild_knows_what_consumers_hold(spark):
    inp = K.Inputs(spark, data("sf0.001"))
    layers = inp.layers("rebuilt")
    append_records(inp.table("outbox"), layers.outbox_path)
    rebuild_layers(layers, inp.claim_lines, K.INGEST)

    sent, held = defaultdict(Counter), defaultdict(Counter)
    for r in load_sent_documents(inp.table("outbox")).collect():
        time = r.DT_ATENDIMENTO and r.DT_ATENDIMENTO.strftime("%Y-%m-%d %H:%M:%S")
        sent[r.CHAVE_NOTA][(*[r[c] for c in FACTS + ITEM_FACTS], time)] += r.sequence is not None
    headers = {r.CHAVE_NOTA: r for r in layers.read("silver_header").collect()}
    for r in layers.read("silver_item").collect():
        facts = [headers[r.CHAVE_NOTA][c] for c in FACTS] + [r[c] for c in ITEM_FACTS]
        held[r.CHAVE_NOTA][(*facts, r.DT_ATENDIMENTO and r.DT_ATENDIMENTO[:19])] += 1
    delivered = {key for key in headers if held[key] and held[key] == sent.get(key)}
    assert delivered and {key for key, r in headers.items() if r.processStatus == "Processed"} == delivered

    report = export_to_queue(layers, inp.code_tables, K.EXPORT)
    exported = {r[0] for r in spark.read.parquet(report.outcomes_path).select(S.CLAIM_KEY).collect()}
    assert exported == set(headers) - delivered
    later = ingest_incremental(layers, inp.claim_lines, replace(K.INGEST, run_ts=K.RUN_TS + timedelta(days=1)))
    assert later.lo == K.RUN_TS


def test_corrected_labels_reopen_the_claims_that_show_them(spark):
    inp = K.Inputs(spark, data("sf0.001"))
    layers = inp.layers("relabelled", "silver_header", "silver_item")
    corrected = without_stray_spaces(inp.code_tables)
    padded = {r.display for r in inp.code_tables.collect()} - {r.display for r in corrected.collect()}
    current = K.current_headers(inp.silver_header).where("processStatus = 'Processed'").select(S.CLAIM_KEY)
    documents = {r[0]: r[1] for r in K.claim_document(spark, data("sf0.001")).join(current, S.CLAIM_KEY, "left_semi").collect()}
    wanted = {key: text for key, text in documents.items() if any(json.dumps(label, ensure_ascii=False) in text for label in padded)}

    found = resend_relabelled_claims(layers, inp.code_tables, corrected, f"{layers.root}/codes-1", K.EXPORT)
    found = {r.CHAVE_NOTA: r.document for r in found.collect()}
    assert found.keys() == wanted.keys() and found
    assert not any(json.dumps(label, ensure_ascii=False) in text for text in found.values() for label in padded)
    for table in ("silver_header", "silver_item"):
        before, after = getattr(inp, table), layers.read(table)
        reopened = F.col(S.CLAIM_KEY).isin(list(found))
        assert {r[0] for r in after.where(reopened).select(S.STATUS).collect()} == {"Pending"}
        others = F.coalesce(~reopened, F.lit(True))
        assert after.where(others).exceptAll(before.where(others)).isEmpty()

    written = spark.read.parquet(f"{layers.root}/codes-1")
    again = resend_relabelled_claims(layers, written, without_stray_spaces(written), f"{layers.root}/codes-2", K.EXPORT)
    assert again.isEmpty()


def test_rebuilt_tables_get_buckets_for_the_source(spark, monkeypatch):
    """Tables that start empty are as large as the source after a rebuild."""
    made = []
    monkeypatch.setattr(K, "rebuild_layers", lambda layers, source, settings: made.append(layers.buckets))
    monkeypatch.setattr(K, "bucket_count", lambda *tables: sum(table.count() for table in tables[:1]) and 17)
    K.rebuild_after_reset(spark, data("sf0.001"))
    assert made == [17]
