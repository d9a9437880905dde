"""Physical plans: JVM-only expressions, no cartesian products, filters and column
pruning pushed into the scans."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import data

from claimlake import schema as S
from claimlake.operators.projections import header_view, item_view, split_views, view_lines
from claimlake.plans import catalog as K

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [
    "claim_document", "claim_document_strict", "doc_items", "decode_codes", "upsert_landing", "upsert_headers",
    "upsert_items", "reopen_changed_claims", "header_conflicts", "landing_change_summary", "late_line_sweep",
    "reconcile_layers", "extract_by_keys", "extract_incremental", "member_documents", "quarantine_failures",
    "export_preview", "unknown_code_report", "keep_known_codes", "line_version_history",
]


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_pairs(spark, name):
    text = plan(getattr(K, name)(spark, data("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in text], text
    assert not [n for n in PAIR_NODES if n in text], text


def test_incremental_window_reaches_the_scan(spark):
    text = plan(K.extract_incremental(spark, data("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(DT_CARGA), GreaterThanOrEqual(DT_CARGA," in scan
    assert "LessThanOrEqual(DT_CARGA," in scan


def test_backfill_window_reaches_the_scan(spark):
    text = plan(K.extract_backfill(spark, data("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(DT_ALTERACAO," in scan and "LessThan(DT_ALTERACAO," in scan


def test_projection_reads_only_its_columns(spark):
    text = plan(K.project_items_q(spark, data("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    assert schema.count(":") == 7, schema


def test_all_codes_are_decoded_by_one_broadcast_join_per_table(spark):
    text = plan(K.claim_document(spark, data("sf0.001")))
    assert text.count("BroadcastHashJoin") == 2
    assert text.count("SortMergeJoin") <= 1  # headers with their items


def _shuffles(df) -> int:
    """Shuffles of claim tables; the code tables, made unique by (domain, code), don't count."""
    text = plan(df).replace("Exchange hashpartitioning(domain", "")
    return sum(text.count(f"Exchange {kind}") for kind in ("hashpartitioning", "rangepartitioning", "SinglePartition"))


def test_bucketed_layers_avoid_shuffles(spark):
    from claimlake.operators.merge import reopen_changed_claims
    from claimlake.plans.export import claim_outcomes

    inp = K.Inputs(spark, data("sf0.001"))
    layers = inp.layers("plans", "bronze_lines", "silver_header", "silver_item")
    headers, items, bronze = layers.read("silver_header"), layers.read("silver_item"), layers.read("bronze_lines")
    assert _shuffles(claim_outcomes(headers, items, inp.codes(), K.EXPORT)) <= 1
    assert _shuffles(reopen_changed_claims(header_view(bronze), item_view(bronze), headers, items)) <= 2
    plain = claim_outcomes(inp.silver_header, inp.silver_item, inp.codes(), K.EXPORT)
    assert _shuffles(plain) > 1


def test_late_lines_are_joined_without_sorting_them(spark):
    """Long source lines would spill when sorted; bronze's keys are hashed instead."""
    key, limit = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(key, "-1")
    try:
        text = plan(K.late_line_sweep(spark, data("sf0.001")))
    finally:
        spark.conf.set(key, limit)
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_newest_rows_are_picked_before_the_shuffle(spark):
    """One row per key and task crosses the network, and no row is copied into a struct to compare it."""
    text = plan(K.latest_per_key(spark, data("sf0.001")))
    assert text.count("WindowGroupLimit") == 2 and "SortAggregate" not in text, text


def test_export_reads_items_once(spark):
    text = plan(K.export_preview(spark, data("sf0.001")))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert sum("silver_item.parquet" in line for line in scans) == 1, text
    assert sum("silver_header.parquet" in line for line in scans) == 2, text


def test_both_views_come_from_one_scan_of_bronze(spark, tmp_path):
    """Made-up lines: several versions, equal times, repeats and NULL keys."""
    day = lambda n: n and datetime(2024, 1, n)
    rows = [
        ("a", 1, 2, 3, "x"), ("a", 1, 2, 3, "y"), ("a", 1, 3, None, "z"), ("a", 2, 3, 1, "w"), ("a", 2, 3, 1, "w"),
        ("a", None, 9, 9, "n"), ("b", 7, None, 4, "p"), ("b", 7, None, None, "q"), ("c", None, 1, 1, "r"), (None, 1, 5, 5, "s"),
    ]
    names = [*S.LINE_KEY, S.CHANGE_TIME, S.LOAD_TIME, "CD_CID"]
    lines = [dict.fromkeys(S.LINE_NAMES) | dict(zip(names, (k, n, day(c), day(l), t))) | {"CD_SERVICO": t} for k, n, c, l, t in rows]
    spark.createDataFrame([tuple(line[c] for c in S.LINE_NAMES) for line in lines], S.line_schema()).write.parquet(f"{tmp_path}/bronze")
    bronze = spark.read.parquet(f"{tmp_path}/bronze")
    both = view_lines(bronze)
    assert plan(both).count("FileScan parquet") == 1
    for found, wanted in zip(split_views(both), (header_view(bronze), item_view(bronze))):
        assert found.columns == wanted.columns
        assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect()))
