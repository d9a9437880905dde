"""The claim-line source read over JDBC in parallel ranges, using an embedded in-memory
database inside the test's own JVM (no server and no port)."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from compare import spark_rows
from conftest import data
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.plans import catalog as K
from claimlake.sources import extract as X

def _load(spark, lines):
    url = f"jdbc:derby:memory:claims_{uuid.uuid4().hex[:8]};create=true"
    numbered = lines.withColumn("ROW_ID", F.monotonically_increasing_id())
    (
        numbered.write.format("jdbc")
        .option("url", url)
        .option("dbtable", "CLAIM_LINES")
        .option("driver", "org.apache.derby.jdbc.EmbeddedDriver")
        .save()
    )
    bounds = numbered.agg(F.min("ROW_ID"), F.max("ROW_ID")).first()
    return url, bounds[0], bounds[1]


def test_partitioned_scan_returns_the_source(spark):
    lines = K.Inputs(spark, data("odd")).claim_lines
    url, lo, hi = _load(spark, lines)
    scanned = X.source_scan(spark, url, "CLAIM_LINES", "ROW_ID", lo, hi + 1, 4,
                            {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert scanned.rdd.getNumPartitions() == 4
    assert scanned.columns == S.LINE_NAMES
    assert spark_rows(scanned)[1] == spark_rows(lines)[1]


def test_window_filter_reaches_the_source_sql(spark):
    lines = K.Inputs(spark, data("odd")).claim_lines
    url, lo, hi = _load(spark, lines)
    scanned = X.source_scan(spark, url, "CLAIM_LINES", "ROW_ID", lo, hi + 1, 4,
                            {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    lo_ts, hi_ts = datetime(2022, 6, 1, tzinfo=timezone.utc), datetime(2023, 2, 1, 8, tzinfo=timezone.utc)
    window = X.extract_changed(scanned, lo_ts, hi_ts)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = window._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "*GreaterThanOrEqual(DT_ALTERACAO," in plan and "*LessThan(DT_ALTERACAO," in plan
    assert spark_rows(window)[1] == spark_rows(X.extract_changed(lines, lo_ts, hi_ts))[1]


def test_ranges_of_a_skewed_key_hold_equal_shares(spark):
    keys = spark.range(10_000).select(F.when(F.col("id") < 9_000, F.col("id")).otherwise(F.col("id") * 1_000_000).alias("k"))
    keys = keys.unionByName(spark.sql("SELECT CAST(NULL AS bigint) AS k"))
    sizes = sorted(keys.where(r).count() for r in X.key_ranges(keys, "k", 8))
    assert len(sizes) == 8 and sum(sizes) == 10_001
    assert sizes[-1] <= 2 * sizes[4]
    assert X.key_ranges(keys.where("false"), "k", 8) == X.key_ranges(keys, "k", 1) == ["1 = 1"]
