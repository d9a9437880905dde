"""Layer tables: empty bucketed tables read back, versions switch, views follow bronze."""

from __future__ import annotations

from conftest import data
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.plans import catalog as K
from claimlake.sources.layers import Layers, bucket_count


def test_empty_bucketed_tables_group_by_claim(spark):
    layers = K.Inputs(spark, data("odd")).layers("empty")
    for table in ("bronze_lines", "silver_header", "silver_item", "claim_documents"):
        assert layers.read(table).groupBy(S.CLAIM_KEY).count().count() == 0


def test_versions_switch_and_views_follow(spark):
    inp = K.Inputs(spark, data("odd"))
    layers = inp.layers("versions", "bronze_lines")
    layers.register_views()
    before = spark.table(layers.name("header_view")).count()
    assert before == inp.bronze_lines.count()
    fewer = layers.read("bronze_lines").where(F.col(S.CLAIM_KEY).isNotNull())
    layers.replace({"bronze_lines": fewer})
    after = spark.table(layers.name("header_view")).count()
    assert after == inp.bronze_lines.where(F.col(S.CLAIM_KEY).isNotNull()).count() < before
    layers.append("ingest_log", inp.ingest_log.limit(3))
    assert layers.read("ingest_log").count() == 3
    layers.drop()
    assert not layers.exists("bronze_lines")


def test_full_write_gives_one_file_per_bucket(spark, tmp_path):
    layers = Layers(spark, str(tmp_path), "files_bronze", "files_silver", buckets=4)
    layers.create({"bronze_lines": spark.read.parquet(f"{data('odd')}/bronze_lines.parquet").repartition(6)})
    files = layers.read("bronze_lines").inputFiles()
    assert 0 < len(files) <= 4
    layers.drop()


def test_buckets_grow_with_the_tables(spark):
    """A task handles one bucket, so a bucket's rows must not grow with the table."""
    small, large = spark.range(1000), spark.range(60_000 * 40 + 1)
    assert bucket_count() == bucket_count(small) == 16
    assert bucket_count(small, large) == 41
