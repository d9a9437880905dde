"""Erasure: take members out of the lake's tables and out of the documents it keeps as sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.operators.erase import ERASED, mark_erased, unreadable_records
from claimlake.operators.outbox import append_records, read_outbox
from claimlake.sources.layers import Layers

TABLES = ["bronze_lines", "silver_header", "silver_item", "outbox"]


def erase_members(layers: Layers, cards: DataFrame) -> DataFrame:
    """Rewrite bronze, both silver tables and the outbox without the members' rows.

    Returns (table_name, rows_removed, rows_kept). Unreadable outbox records stay and are listed
    for review in a folder beside the tables. The decisions are written once, so that all four
    tables follow the same ones, and the tables are switched together. Erased rows are gone from
    storage once clear_old_versions has run."""
    layers.finish_switch()
    spark = layers.spark
    outbox = read_outbox(spark, layers.outbox_path)
    unreadable_records(outbox).write.parquet(layers.new_folder(f"{layers.root}/unreadable_records"))
    work = layers.new_folder(f"{layers.root}/erasures")
    marked = mark_erased(*[layers.read(t) for t in TABLES[:3]], outbox, cards)
    counts = []
    for table in TABLES:
        marked[table].write.parquet(f"{work}/{table}")
        marked[table] = spark.read.parquet(f"{work}/{table}")
        removed = F.count_if(ERASED)
        counts.append(marked[table].agg(removed.alias("rows_removed"), (F.count(F.lit(1)) - removed).alias("rows_kept")).select(
            F.lit(table).alias("table_name"), "rows_removed", "rows_kept"
        ))
    kept = {t: rows.where(~F.col(ERASED)).drop(ERASED) for t, rows in marked.items()}
    folder = layers.new_folder(f"{layers.root}/outbox")
    append_records(kept.pop("outbox").select(*S.outbox_schema().fieldNames()), folder)
    layers.commit({**layers.stages(kept, whole=True), "outbox": {"folder": folder}})
    found = counts[0]
    for other in counts[1:]:
        found = found.unionByName(other)
    return spark.createDataFrame(found.collect(), found.schema)
