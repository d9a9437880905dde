"""Hot keys: one claim or one card holding a large share of the rows still gives exact
results, and the per-key work is not gathered into one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.operators.documents import item_sequence
from claimlake.operators.merge import upsert_landing
from claimlake.operators.reduce import latest_line_versions
from claimlake.sources.extract import number_within


def hot_items(spark, hot_rows=6000):
    # Made-up items: one claim holds most rows, a few small claims hold the rest.
    hot = spark.range(hot_rows).select(
        F.lit("HOT").alias(S.CLAIM_KEY),
        F.lit("Pending").alias(S.STATUS),
        F.lit("2024-01-01 00:00:00").alias(S.CREATED),
        F.lit("2024-01-01 00:00:00").alias(S.UPDATED),
        F.lit("Facility").alias("NOME_CONTRATADO_EXECUTANTE"),
        (F.col("id") % 97).cast("string").alias("CD_SERVICO"),
        F.lit("1").alias("CNPJ_CONTRATADO_EXECUTANTE"),
        F.lit("2023-01-01 10:00:00").alias(S.SERVICE_TIME),
        F.lit("05").alias("TIPO_ATENDIMENTO"),
        F.when(F.col("id") % 500 == 0, F.lit(None)).otherwise(F.floor(F.col("id") / 3)).alias(S.LINE_NUMBER),
    )
    small = hot.limit(40).withColumn(S.CLAIM_KEY, F.concat(F.lit("C"), (F.col("CD_SERVICO") % 4).cast("string")))
    return hot.unionByName(small)


def test_item_sequence_on_a_hot_claim(spark):
    items = hot_items(spark).repartition(8)
    got = item_sequence(items).collect()
    rows = items.dropDuplicates().collect()
    expected = {}
    for key in {r[S.CLAIM_KEY] for r in rows}:
        mine = [r for r in rows if r[S.CLAIM_KEY] == key]
        mine.sort(key=lambda r: ((r[S.LINE_NUMBER] is None, r[S.LINE_NUMBER] or 0), r["CD_SERVICO"]))
        expected[key] = [(r[S.LINE_NUMBER], r["CD_SERVICO"]) for r in mine]
    by_key = {}
    for r in got:
        by_key.setdefault(r[S.CLAIM_KEY], []).append(r)
    for key, exp in expected.items():
        seq = sorted(by_key[key], key=lambda r: r["sequence"])
        assert [r["sequence"] for r in seq] == list(range(1, len(exp) + 1))
        assert [(r[S.LINE_NUMBER], r["CD_SERVICO"]) for r in seq] == exp


def test_numbering_spreads_a_hot_key_over_tasks(spark):
    df = spark.range(20000).select(F.lit("HOT").alias("k"), F.col("id").alias("v")).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_within(df, ["k"], [F.col("v").asc()], "n")
        parts = numbered.select(F.spark_partition_id().alias("p")).distinct().count()
        assert sorted(r["n"] for r in numbered.select("n").collect()) == list(range(1, 20001))
        assert parts > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_latest_version_of_a_hot_line_key(spark):
    # Made-up versions of one line key, many per partition, newest must win exactly once.
    cols = {n: F.lit(None).cast(k) for n, k in S.LINE_COLUMNS}
    cols.update({
        S.CLAIM_KEY: F.lit("HOT"),
        S.LINE_NUMBER: F.lit(1).cast("bigint"),
        S.CHANGE_TIME: F.timestamp_seconds(F.col("id") % 1000),
        S.LOAD_TIME: F.format_string("2023-01-01 00:00:%02d", F.col("id") % 60),
        "STATUS": F.col("id").cast("string"),
    })
    versions = spark.range(30000).select(*[cols[n].alias(n) for n in S.LINE_NAMES]).repartition(8)
    best = latest_line_versions(versions).collect()
    assert len(best) == 1
    top = versions.orderBy(F.col(S.CHANGE_TIME).desc(), F.col(S.LOAD_TIME).desc(), F.col("STATUS").desc()).first()
    assert best[0]["STATUS"] == top["STATUS"]
    bronze = spark.createDataFrame([], S.line_schema())
    assert upsert_landing(bronze, versions).count() == 1
