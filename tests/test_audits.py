"""Audits and follow-up jobs against plain Python statements of what they return."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

from compare import spark_rows
from conftest import data
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.operators.deliveries import claim_history, sent_documents
from claimlake.operators.merge import upsert_landing
from claimlake.operators.outbox import read_outbox
from claimlake.operators.reduce import current_headers, latest_line_versions
from claimlake.plans import catalog as K
from claimlake.plans.daily import run_chain

ODD = "odd"


def test_duplicate_billing(spark):
    billed = defaultdict(list)
    for r in latest_line_versions(K.Inputs(spark, data(ODD)).claim_lines).collect():
        service = (r.COD_BENEFICIARIO, r.CNPJ_CONTRATADO_EXECUTANTE, r.CD_SERVICO, r.DT_ATENDIMENTO and r.DT_ATENDIMENTO.date())
        if None not in service:
            billed[service].append(r.CHAVE_NOTA)
    expected = {(*s, len(keys), tuple(sorted(set(keys)))) for s, keys in billed.items() if len(set(keys)) > 1}
    found = K.duplicate_billing(spark, data(ODD)).collect()
    assert {(*tuple(r)[:5], tuple(r.claim_keys)) for r in found} == expected and len(found) == len(expected)


def test_ingest_window_audit(spark):
    inp = K.Inputs(spark, data(ODD))
    second = lambda name: F.unix_micros(name).alias(name)
    log = inp.ingest_log.where("mode IN ('incremental', 'backfill') AND outcome IN ('ok', 'empty')").select(
        "mode", second("queryStartDate"), second("queryEndDate"), "data_count"
    ).dropna(subset=["queryStartDate", "queryEndDate"]).collect()
    loads = F.unix_micros(F.try_to_timestamp(S.LOAD_TIME, F.lit("yyyy-MM-dd HH:mm:ss")))
    times = inp.claim_lines.select(loads.alias("incremental"), F.unix_micros(S.CHANGE_TIME).alias("backfill")).collect()
    expected = Counter()
    for mode, start, end, count in log:
        covered = [t[mode] for t in times if t[mode] is not None and start <= t[mode] < end]
        readers = lambda t: sum(m == mode and a <= t < b for m, a, b, _ in log)
        shared = sum(readers(t) > 1 for t in covered)
        finding = "unknown" if count is None else ("lost", "equal", "extra")[(count >= len(covered)) + (count > len(covered))]
        expected[mode, start, end, count, len(covered), shared, finding] += 1
    found = K.ingest_window_audit(spark, data(ODD)).withColumns({c: F.unix_micros(c) for c in ("queryStartDate", "queryEndDate")})
    columns = ["mode", "queryStartDate", "queryEndDate", "data_count", "source_lines", "shared_lines", "finding"]
    assert Counter(map(tuple, found.select(columns).collect())) == expected


def test_delivery_audit(spark):
    inp = K.Inputs(spark, data(ODD))
    status = {r.CHAVE_NOTA: r.processStatus for r in current_headers(inp.silver_header).collect()}
    sent = {r[0] for r in sent_documents(inp.table("outbox")).select(S.CLAIM_KEY).collect()}
    found = {r.CHAVE_NOTA: r for r in K.delivery_audit(spark, data(ODD)).collect()}
    of = lambda kind: {key for key, r in found.items() if r.finding == kind}
    assert of("no header") == sent - set(status)
    assert of("never sent") == {key for key, s in status.items() if s == S.PROCESSED} - sent
    assert all(r.sent_items < r.silver_items and r.status == S.PROCESSED for r in found.values() if r.finding == "items missing")
    deliveries = claim_history(inp.table("outbox")).groupBy(S.CLAIM_KEY).agg(F.sum("deliveries")).collect()
    assert all(found[key].deliveries == n for key, n in deliveries if key in found)


def test_next_day_sends_changed_claims_once(spark):
    inp = K.Inputs(spark, data(ODD))
    layers, second = K.two_days(inp)
    outbox = read_outbox(spark, layers.outbox_path)
    sent = Counter(r[0] for r in sent_documents(outbox.where(F.col("batchId") == second.batch_id)).select(S.CLAIM_KEY).collect())
    later = {r[0] for r in inp.claim_lines_later.select(S.CLAIM_KEY).collect()}
    assert sent and set(sent.values()) == {1} and set(sent) <= later
    next_day = K.RUN_TS + timedelta(days=1)
    source = inp.claim_lines.unionByName(inp.claim_lines_later)
    third = run_chain(layers, source, inp.code_tables, replace(K.INGEST, run_ts=next_day), replace(K.EXPORT, run_ts=next_day))
    assert third.processed == third.failed == 0


def test_reprocessed_quarantine(spark):
    inp = K.Inputs(spark, data(ODD))
    waiting = {r.CD_ITEM_UNICO for r in inp.claim_lines.collect() if r.CHAVE_NOTA is None or r.NR_SEQ_ITEM is None}
    repaired = inp.claim_lines_later.where(F.col("CD_ITEM_UNICO").isin([w for w in waiting if w is not None]))
    expected = upsert_landing(inp.bronze_lines, repaired)
    assert spark_rows(K.reprocess_quarantine_q(spark, data(ODD)))[1] == spark_rows(expected)[1]
    assert not repaired.isEmpty()
