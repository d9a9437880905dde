"""Projections of bronze lines into the silver layer's shapes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import instant, silver_text, utc
from claimlake.operators.reduce import claim_representative, latest_line_versions, place_in_key, representative_order, version_order


def clock_text(run_ts: datetime) -> str:
    """The run clock as silver stores it."""
    run_ts = utc(run_ts)
    text = run_ts.strftime("%Y-%m-%d %H:%M:%S")
    if run_ts.microsecond:
        text += (".%06d" % run_ts.microsecond).rstrip("0")
    return text


def run_clock(run_ts: datetime) -> Column:
    return instant(run_ts)


def project_header(lines: DataFrame) -> DataFrame:
    """Claim key and the 31 claim-level facts of each line, values unchanged."""
    return lines.select(S.CLAIM_KEY, *S.HEADER_FACTS)


def project_items(lines: DataFrame) -> DataFrame:
    """Claim key, line number and the item facts of each line, values unchanged."""
    return lines.select(*S.ITEM_PROJECTION)


def stringify_silver(df: DataFrame) -> DataFrame:
    """Every column rendered as silver text; NULL stays NULL."""
    return df.select(*[silver_text(c).alias(c) for c in df.columns])


def stamp_control(headers: DataFrame, run_ts: datetime) -> DataFrame:
    """Header projection as silver text with status Pending and the run clock as
    creation and update time."""
    now = F.lit(clock_text(run_ts))
    return headers.select(
        S.CLAIM_KEY,
        F.lit(S.PENDING).alias(S.STATUS),
        now.alias(S.CREATED),
        now.alias(S.UPDATED),
        *[silver_text(c).alias(c) for c in S.HEADER_FACTS],
    )


def header_view(bronze: DataFrame) -> DataFrame:
    """One header per claim key: the facts of the claim's representative line as text."""
    rep = claim_representative(bronze)
    return rep.select(S.CLAIM_KEY, *[silver_text(c).alias(c) for c in S.HEADER_FACTS])


def item_view(bronze: DataFrame) -> DataFrame:
    """One item per line key: the newest version's item facts as text."""
    latest = latest_line_versions(bronze)
    return latest.select(
        S.CLAIM_KEY,
        *[silver_text(c).alias(c) for c in S.ITEM_FACTS],
        S.LINE_NUMBER,
    )


def view_lines(bronze: DataFrame) -> DataFrame:
    """The lines of header_view and item_view together, reading bronze once; split_views takes them apart.

    Lines that stand for their claim carry its facts, the others NULL."""
    lines = bronze.where(F.col(S.CLAIM_KEY).isNotNull())
    for_claim = place_in_key(lines, [S.CLAIM_KEY], representative_order()) == 1
    newest = F.col(S.LINE_NUMBER).isNotNull() & (place_in_key(lines, S.LINE_KEY, version_order()) == 1)
    return (
        lines.select("*", for_claim.alias("_header"), newest.alias("_item"))
        .where("_header OR _item")
        .select(
            *S.LINE_KEY,
            "_header",
            "_item",
            *[F.when(F.col("_header"), silver_text(c)).alias(c) for c in S.HEADER_FACTS],
            *[silver_text(c).alias(c) for c in S.ITEM_FACTS],
        )
    )


def split_views(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The header view and the item view of view_lines."""
    return (
        lines.where("_header").select(S.CLAIM_KEY, *S.HEADER_FACTS),
        lines.where("_item").select(S.CLAIM_KEY, *S.ITEM_FACTS, S.LINE_NUMBER),
    )
