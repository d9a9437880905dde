"""Jobs write what they change; old files go, and only those; members are erased from every table."""

from __future__ import annotations

import pytest
from compare import spark_rows
from conftest import data
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.operators.outbox import append_records, read_outbox
from claimlake.operators.status import status_history
from claimlake.plans import catalog as K
from claimlake.plans.erase import erase_members
from claimlake.plans.export import export_to_queue
from claimlake.plans.ingest import ingest_by_mode, merge_batch, repair_bronze
from claimlake.plans.promote import promote_to_silver

MERGED = ("bronze_lines", "silver_header", "silver_item")


def rows(df):
    return spark_rows(df)[1]


def stored(layers, table) -> int:
    return layers.spark.table(layers.name(table)).count()


def test_rows_written_follow_the_batch(spark):
    inp = K.Inputs(spark, data("odd"))
    layers = inp.layers("written", *MERGED)
    before = {t: stored(layers, t) for t in MERGED}
    changed = inp.claim_lines.where("CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL").limit(3)
    merge_batch(layers, changed)
    assert stored(layers, "bronze_lines") - before["bronze_lines"] == changed.select(*S.LINE_KEY).distinct().count()
    promote_to_silver(layers, K.RUN_TS)
    after = {t: stored(layers, t) for t in MERGED}
    report = export_to_queue(layers, inp.code_tables, K.EXPORT)
    assert report.processed and {t: stored(layers, t) for t in MERGED} == after


def test_compacting_changes_no_row(spark):
    inp = K.Inputs(spark, data("odd"))
    layers = inp.layers("compacted", *MERGED)
    merge_batch(layers, inp.claim_lines)
    promote_to_silver(layers, K.RUN_TS)
    export_to_queue(layers, inp.code_tables, K.EXPORT)
    before = {t: rows(layers.read(t)) for t in MERGED}
    layers.compact()
    assert {t: rows(layers.read(t)) for t in MERGED} == before
    assert all(len(layers.changes(t)) == 1 and stored(layers, t) == sum(before[t].values()) for t in MERGED)
    assert export_to_queue(layers, inp.code_tables, K.EXPORT).processed == 0
    assert {t: rows(layers.read(t)) for t in MERGED} == before


def test_clearing_keeps_what_tables_and_stopped_jobs_need(spark, monkeypatch, tmp_path):
    inp = K.Inputs(spark, data("odd"))
    clean = inp.layers("clean", *MERGED)
    promote_to_silver(clean, K.RUN_TS)
    layers = inp.layers("cleared", *MERGED)
    foreign = f"{layers.table_folder('bronze_lines')}/notes.parquet"
    spark.range(1).write.parquet(foreign)
    merge_batch(layers, inp.bronze_lines.limit(50))
    layers.compact("bronze_lines")
    layers.replace({"bronze_lines": inp.bronze_lines})
    switch = layers.switch

    def stop(table, step):
        if table == "silver_item":
            raise InterruptedError
        switch(table, step)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(layers, "switch", stop)
        promote_to_silver(layers, K.RUN_TS)
    before = rows(layers.read("bronze_lines"))
    assert layers.clear_old_versions() and not layers.clear_old_versions()
    assert rows(layers.read("bronze_lines")) == before and spark.read.parquet(foreign).count() == 1
    promote_to_silver(layers, K.RUN_TS)
    for table in MERGED:
        assert rows(layers.read(table)) == rows(clean.read(table))


def test_clear_old_versions_query(spark):
    found = K.clear_old_versions(spark, data("odd")).collect()
    assert [r.table_name for r in found] == [*MERGED, "ingest_log", "outbox"]
    assert all(r.rows_before == r.rows_after > 0 and r.files_left_over == 0 for r in found)
    assert all(r.files_deleted > 0 for r in found[:3])


def test_lines_without_a_key_are_set_aside(spark):
    inp = K.Inputs(spark, data("odd"))
    layers = inp.layers("aside", "bronze_lines")
    whole = "CHAVE_NOTA IS NOT NULL AND NR_SEQ_ITEM IS NOT NULL"
    loose = inp.bronze_lines.where(f"NOT ({whole})")
    repair_bronze(layers)
    assert layers.read("bronze_lines").where(f"NOT ({whole})").isEmpty()
    assert rows(layers.read("quarantine").drop("reason")) == rows(loose) and not loose.isEmpty()
    merge_batch(layers, inp.claim_lines)
    assert layers.read("quarantine").count() == loose.count() + inp.claim_lines.where(f"NOT ({whole})").count()


def test_ingest_modes(spark):
    expected = K.ingest_by_mode_q(spark, data("odd")).collect()
    assert [(r.call, r["mode"]) for r in expected] == [(1, "keys"), (2, "keys"), (3, "backfill"), (4, "incremental")]
    assert expected[1].inserted == 0 and expected[1].replaced == expected[0].inserted + expected[0].replaced
    assert [r.data_count for r in expected] == [
        q(spark, data("odd")).count() for q in (K.extract_by_keys, K.extract_by_keys, K.extract_backfill, K.extract_incremental)
    ]
    inp = K.Inputs(spark, data("odd"))
    typed = inp.claim_lines.withColumn(S.LOAD_TIME, F.try_to_timestamp(S.LOAD_TIME, F.lit("yyyy-MM-dd HH:mm:ss")))
    layers = inp.layers("typed", "bronze_lines", "ingest_log")
    for r, (keys, backfill) in zip(expected, [(inp.member_keys, True), (inp.member_keys, False), (None, True), (None, False)]):
        report = ingest_by_mode(layers, typed, K.INGEST, keys, backfill)
        assert (report.mode, report.count, report.inserted, report.replaced) == (r["mode"], r.data_count, r.inserted, r.replaced)
    assert ingest_by_mode(layers, typed, K.INGEST).outcome == "empty"


def test_typed_load_window_reaches_the_scan(spark, tmp_path):
    typed = K.Inputs(spark, data("odd")).claim_lines.withColumn(S.LOAD_TIME, F.current_timestamp())
    typed.write.parquet(str(tmp_path / "typed"))
    window = K.X.extract_incremental(spark.read.parquet(str(tmp_path / "typed")), K.INITIAL_DATE, K.RUN_TS)
    pushed = window._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(DT_CARGA," in pushed and "LessThan(DT_CARGA," in pushed


def test_status_history_is_a_chain_and_reruns_add_nothing(spark):
    inp = K.Inputs(spark, data("odd"))
    layers = inp.layers("history", *MERGED)
    for _ in range(2):
        promote_to_silver(layers, K.RUN_TS)
        export_to_queue(layers, inp.code_tables, K.EXPORT)
        history = status_history(spark.table(layers.name("status_log"))).orderBy(S.CLAIM_KEY, "change_no").collect()
        assert {tuple(r) for r in history} == {tuple(r) for r in K.status_history(spark, data("odd")).collect()}
    last = {}
    for r in history:
        before = last.get(r.CHAVE_NOTA)
        assert r.change_no == (before.change_no + 1 if before else 1)
        assert before is None or before.to_status == r.from_status
        assert (r.cause is not None) == (r.to_status == S.FAILED)
        last[r.CHAVE_NOTA] = r
    final = {r[0]: r[1] for r in layers.read("silver_header").select(S.CLAIM_KEY, S.STATUS).collect()}
    reopened = {r[0] for r in layers.read("silver_header").where(F.col(S.REOPENED) == K.RUN_TS).select(S.CLAIM_KEY).collect()}
    assert all(final[key] == last[key].to_status for key in reopened)


def test_erasing_members(spark):
    inp = K.Inputs(spark, data("odd"))
    layers = inp.layers("erased", *MERGED)
    append_records(inp.table("outbox"), layers.outbox_path)
    before = {t: rows(layers.read(t)) for t in MERGED}
    sent = read_outbox(spark, layers.outbox_path).count()
    found = {r.table_name: (r.rows_removed, r.rows_kept) for r in erase_members(layers, inp.member_keys).collect()}
    after = {t: rows(layers.read(t)) for t in MERGED}
    cards = {r[0] for r in inp.member_keys.select(S.MEMBER_CARD).collect()}
    for table in MERGED:
        assert found[table] == (sum(before[table].values()) - sum(after[table].values()), sum(after[table].values()))
        assert found[table][0] > 0 and not after[table] - before[table]
        if table != "silver_item":
            assert not cards & {r[0] for r in layers.read(table).select(S.MEMBER_CARD).collect()}
    left = read_outbox(spark, layers.outbox_path)
    assert found["outbox"] == (sent - left.count(), left.count()) and found["outbox"][0] > 0
    again = erase_members(layers, inp.member_keys).collect()
    assert all(r.rows_removed == 0 and r.rows_kept == found[r.table_name][1] for r in again)


def test_claims_without_line_numbers_are_reconciled(spark):
    inp = K.Inputs(spark, data("odd"))
    line = inp.bronze_lines.limit(1).withColumns({S.CLAIM_KEY: F.lit("only"), S.LINE_NUMBER: F.lit(None).cast("bigint")})
    found = K.R.reconcile_layers(line, inp.silver_header, inp.silver_item.where("false")).where("CHAVE_NOTA = 'only'").collect()
    assert [tuple(r) for r in found] == [("only", 0, 0, False)]
