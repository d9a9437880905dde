"""Whole jobs: reruns change nothing, restarts deliver once, windows partition the source."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

from compare import spark_rows
from conftest import data
import pytest
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import instant
from claimlake.operators import status as ST
from claimlake.operators.merge import upsert_landing
from claimlake.operators.outbox import read_outbox
from claimlake.plans import catalog as K
from claimlake.plans import export
from claimlake.plans.export import export_to_queue
from claimlake.plans.ingest import IngestSettings, backfill_catch_up, ingest_incremental
from claimlake.plans.promote import promote_to_silver
from claimlake.sources import extract as X

ODD = "odd"


def rows(df) -> Counter:
    return spark_rows(df)[1]


def test_upsert_twice_equals_once(spark):
    inp = K.Inputs(spark, data(ODD))
    once = upsert_landing(inp.bronze_lines, inp.claim_lines)
    twice = upsert_landing(once, inp.claim_lines)
    assert rows(once) == rows(twice)
    keyed = once.where("CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL")
    batch_keys = inp.claim_lines.where("CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL").select(*S.LINE_KEY).distinct()
    assert keyed.join(batch_keys, S.LINE_KEY, "left_semi").groupBy(*S.LINE_KEY).count().where("count > 1").count() == 0


def test_upsert_ignores_order_and_partitioning(spark):
    inp = K.Inputs(spark, data(ODD))
    a = upsert_landing(inp.bronze_lines, inp.claim_lines)
    b = upsert_landing(inp.bronze_lines.repartition(7), inp.claim_lines.orderBy(F.rand(3)).repartition(5))
    assert rows(a) == rows(b)


def test_adjacent_windows_partition_the_source(spark):
    lines = K.Inputs(spark, data(ODD)).claim_lines
    a, b, c = (datetime(2022, 1, 1, tzinfo=timezone.utc), datetime(2023, 3, 1, 7, 30, tzinfo=timezone.utc),
               datetime(2024, 2, 1, 12, tzinfo=timezone.utc))
    whole = rows(X.extract_incremental(lines, a, c))
    parts = rows(X.extract_incremental(lines, a, b)) + rows(X.extract_incremental(lines, b, c))
    assert whole == parts
    whole = rows(X.extract_changed(lines, a, c))
    assert whole == rows(X.extract_changed(lines, a, b)) + rows(X.extract_changed(lines, b, c))


def test_ordered_extract_numbers_without_gaps(spark):
    out = K.ordered_extract(spark, data(ODD))
    positions = sorted(r["position"] for r in out.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))


def test_second_ingest_changes_nothing(spark):
    inp = K.Inputs(spark, data(ODD))
    layers = inp.layers("twice", "bronze_lines", "ingest_log")
    first = ingest_incremental(layers, inp.claim_lines, K.INGEST)
    after_first = rows(layers.read("bronze_lines"))
    second = ingest_incremental(layers, inp.claim_lines, K.INGEST)
    assert first.outcome == "ok" and first.count > 0
    assert second.outcome == "empty" and second.count == 0
    assert rows(layers.read("bronze_lines")) == after_first
    second_row = layers.read("ingest_log").where(
        (F.col("mode") == "incremental") & (F.col("queryStartDate") == instant(K.RUN_TS))
    ).collect()
    assert [(r["outcome"], r["data_count"]) for r in second_row] == [("empty", 0)]


def test_failed_run_is_logged_and_mark_stays(spark):
    inp = K.Inputs(spark, data(ODD))
    layers = inp.layers("fail", "bronze_lines", "ingest_log")
    mark_before = K.L.mark_of(layers.read("ingest_log"), "incremental")
    # A made-up source that fails at read time with a quote in its message.
    broken = inp.claim_lines.withColumn(S.LOAD_TIME, F.raise_error(F.lit("source said 'no'")).cast("string"))
    try:
        ingest_incremental(layers, broken, K.INGEST)
    except Exception:
        pass
    last = layers.read("ingest_log").where(F.col("outcome") == "error").collect()
    assert any("source said 'no'" in (r["exception"] or "") for r in last)
    assert K.L.mark_of(layers.read("ingest_log"), "incremental") == mark_before


def test_backfill_resumes_by_passes(spark):
    inp = K.Inputs(spark, data(ODD))
    run_ts = datetime(2022, 3, 1, tzinfo=timezone.utc)
    start = datetime(2022, 1, 1, tzinfo=timezone.utc)
    whole = inp.layers("bf1", "bronze_lines")
    backfill_catch_up(whole, inp.claim_lines, IngestSettings(run_ts=run_ts, initial_date=start))
    stepped = inp.layers("bf2", "bronze_lines")
    reports = backfill_catch_up(stepped, inp.claim_lines, IngestSettings(run_ts=run_ts, initial_date=start, slices_per_pass=40))
    assert len(reports) > 1
    assert rows(whole.read("bronze_lines")) == rows(stepped.read("bronze_lines"))
    log = stepped.read("ingest_log").where("mode = 'backfill'").orderBy("queryStartDate").collect()
    assert log[0]["queryStartDate"].replace(tzinfo=timezone.utc) == start
    assert all(a["queryEndDate"] == b["queryStartDate"] for a, b in zip(log, log[1:]))
    assert all(r["queryEndDate"] - r["queryStartDate"] <= timedelta(hours=8) for r in log)
    assert sum(r["data_count"] for r in log) == X.extract_changed(inp.claim_lines, start, run_ts).count()


def test_promotion_replay_changes_nothing(spark):
    inp = K.Inputs(spark, data(ODD))
    layers = inp.layers("promote", "bronze_lines", "silver_header", "silver_item")
    promote_to_silver(layers, K.RUN_TS)
    h, i = rows(layers.read("silver_header")), rows(layers.read("silver_item"))
    assert promote_to_silver(layers, K.RUN_TS) == 0
    assert rows(layers.read("silver_header")) == h and rows(layers.read("silver_item")) == i


def test_export_settles_and_rerun_delivers_nothing_new(spark):
    inp = K.Inputs(spark, data(ODD))
    layers = inp.layers("export", "silver_header", "silver_item")
    report = export_to_queue(layers, inp.code_tables, K.EXPORT)
    outbox = read_outbox(spark, layers.outbox_path)
    assert outbox.count() == report.processed
    assert outbox.select("messageId").distinct().count() == report.processed
    statuses = {r[0] for r in layers.read("silver_header").select(S.STATUS).distinct().collect()}
    assert S.PROCESSING not in statuses
    again = export_to_queue(layers, inp.code_tables, K.EXPORT)
    assert again.processed + again.failed == 0
    assert read_outbox(spark, layers.outbox_path).count() == report.processed
    for r in outbox.limit(5).collect():
        assert json.loads(r["jsonObject"])["ExplanationOfBenefit"]["resourceType"] == "ExplanationOfBenefit"


def test_restart_after_stop_delivers_each_claim_once(spark):
    inp = K.Inputs(spark, data(ODD))
    clean = inp.layers("clean", "silver_header", "silver_item")
    export_to_queue(clean, inp.code_tables, K.EXPORT)
    expected = {r["messageId"] for r in read_outbox(spark, clean.outbox_path).collect()}

    stopped = inp.layers("stopped", "silver_header", "silver_item")
    keys = inp.silver_header.where("processStatus = 'Pending'").select(S.CLAIM_KEY).distinct().where(F.hash(S.CLAIM_KEY) % 5 == 0)
    stopped.change({"status_log": ST.claim_entries(keys, K.RUN_TS)})
    export_to_queue(stopped, inp.code_tables, K.EXPORT)
    delivered = [r["messageId"] for r in read_outbox(spark, stopped.outbox_path).collect()]
    assert len(delivered) == len(set(delivered))
    assert set(delivered) == expected


def test_end_to_end_rerun_writes_nothing(spark):
    inp = K.Inputs(spark, data(ODD))
    layers = inp.layers("e2e", "bronze_lines", "ingest_log", "silver_header", "silver_item")
    ingest_incremental(layers, inp.claim_lines, K.INGEST)
    promote_to_silver(layers, K.RUN_TS)
    export_to_queue(layers, inp.code_tables, K.EXPORT)
    before = {t: rows(layers.read(t)) for t in ("bronze_lines", "silver_header", "silver_item")}
    sent = read_outbox(spark, layers.outbox_path).count()
    ingest_incremental(layers, inp.claim_lines, K.INGEST)
    promote_to_silver(layers, K.RUN_TS)
    export_to_queue(layers, inp.code_tables, K.EXPORT)
    assert read_outbox(spark, layers.outbox_path).count() == sent
    assert {t: rows(layers.read(t)) for t in before} == before


def test_promotion_stopped_between_its_tables_equals_a_clean_one(spark, monkeypatch):
    inp = K.Inputs(spark, data(ODD))
    clean = inp.layers("clean_promotion", "bronze_lines", "silver_header", "silver_item")
    promote_to_silver(clean, K.RUN_TS)
    layers = inp.layers("stopped_promotion", "bronze_lines", "silver_header", "silver_item")
    switch = layers.switch

    def stop(table, folder):
        if table == "silver_item":
            raise InterruptedError
        switch(table, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(layers, "switch", stop)
        promote_to_silver(layers, K.RUN_TS)
    promote_to_silver(layers, K.RUN_TS)
    for table in ("silver_header", "silver_item"):
        assert rows(layers.read(table)) == rows(clean.read(table))


@pytest.mark.parametrize("folder", ["sf0.1", ODD])
def test_export_stopped_before_settling_sends_each_claim_once(spark, monkeypatch, folder):
    inp = K.Inputs(spark, data(folder))
    clean = inp.layers("clean_export", "silver_header", "silver_item")
    export_to_queue(clean, inp.code_tables, K.EXPORT)
    layers = inp.layers("stopped_export", "silver_header", "silver_item")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export, "settle_entries", stop)
        export_to_queue(layers, inp.code_tables, K.EXPORT)
    export_to_queue(layers, inp.code_tables, K.EXPORT)
    sent = lambda x: Counter(r[0] for r in read_outbox(spark, x.outbox_path).select("jsonObject").collect())
    assert sent(layers) == sent(clean)
    for table in ("silver_header", "silver_item"):
        assert rows(layers.read(table)) == rows(clean.read(table))


def test_export_takes_a_claim_with_an_older_pending_header(spark):
    inp = K.Inputs(spark, data(ODD))
    taken = {r[0] for r in K.export_preview(spark, data(ODD)).select(S.CLAIM_KEY).collect()}
    waiting = inp.silver_header.where("processStatus IN ('Pending', 'Processing') AND CHAVE_NOTA IS NOT NULL")
    assert "NT0000000000044" in taken
    assert taken == {r[0] for r in waiting.select(S.CLAIM_KEY).distinct().collect()}


def test_repeated_ingest_quarantines_lines_once(spark):
    inp = K.Inputs(spark, data(ODD))
    layers = inp.layers("quarantined_once", "bronze_lines")
    for _ in range(2):
        K.ingest_keys(layers, inp.claim_lines, inp.claim_lines.select(S.MEMBER_CARD))
    assert rows(layers.read("quarantine")) == rows(
        K.quarantine_null_keys(inp.claim_lines.where("COD_BENEFICIARIO IS NOT NULL"))
    )
