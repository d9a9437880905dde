"""Promotion: bronze lines into silver claim headers and items.

Per claim key the header view takes one representative line and the item view the
newest version of each line. A claim is reopened (one Pending header with the view's
facts, every item Pending) only when it is new, its header facts changed, or one of
its items is new or changed; everything else is left exactly as it is, so replaying
the same bronze changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from claimlake import schema as S
from claimlake.operators.merge import (
    reopen_changed_claims,
    reopen_headers,
    reopen_items,
    reopened_headers,
    repeated_items,
    upsert_items,
)
from claimlake.operators.projections import header_view, item_view, split_views, view_lines
from claimlake.operators.status import promotion_entries
from claimlake.sources.layers import Layers


def promoted(bronze: DataFrame, headers: DataFrame, items: DataFrame, run_ts: datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new headers, new items, reopened claims with reason) for one promotion."""
    hv = header_view(bronze)
    iv = item_view(bronze)
    reopened = reopen_changed_claims(hv, iv, headers, items)
    keys = reopened.select(S.CLAIM_KEY)
    new_headers = reopen_headers(headers, hv, keys, run_ts)
    new_items = reopen_items(upsert_items(items, iv, run_ts), keys, run_ts)
    return new_headers, new_items, reopened


def promote_to_silver(layers: Layers, run_ts: datetime) -> int:
    """Run a promotion on the layers; returns the number of reopened claims.

    The header and item views are reduced from bronze once and written beside the tables, and
    so are the claims to write: reopened ones, and those whose repeated items become one. Only
    these claims' rows are written, as one change of both silver tables and the status log. A
    switch that an earlier run left halfway is completed first."""
    layers.finish_switch()
    spark = layers.spark
    work = layers.new_folder(f"{layers.root}/promotions")
    view_lines(layers.read("bronze_lines")).write.parquet(f"{work}/views")
    hv, iv = split_views(spark.read.parquet(f"{work}/views"))
    headers = layers.read("silver_header")
    items = layers.read("silver_item")
    reopened = reopen_changed_claims(hv, iv, headers, items)
    touched = reopened.join(repeated_items(items, iv), S.CLAIM_KEY, "full_outer")
    touched.write.parquet(f"{work}/touched")
    touched = spark.read.parquet(f"{work}/touched")
    reopened = touched.where("reason IS NOT NULL").select(S.CLAIM_KEY)
    if touched.isEmpty():
        return 0
    their = lambda rows: rows.join(touched.select(S.CLAIM_KEY), S.CLAIM_KEY, "left_semi").select(*rows.columns)
    layers.change(
        {
            "silver_header": reopened_headers(headers, hv, reopened, run_ts),
            "silver_item": reopen_items(upsert_items(their(items), their(iv), run_ts), reopened, run_ts),
            "status_log": promotion_entries(reopened, headers, run_ts),
        }
    )
    return reopened.count()
