"""One row per key: version picking for claim lines, claim headers and silver items.

Each reduction numbers a key's rows by the ordering columns and then the whole row, and keeps
the first. Spark applies that limit on the map side before the shuffle, so a key that holds a
large share of the rows (a hot claim or a repeated replay) still sends only one row per map task
across the network, and no group is ever gathered into a list. Rows are sorted as they are: a
grouped `max` over whole rows would copy each of them into a struct first, which takes longer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import parse_clock


def pick_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row with the greatest `order` values (NULL lowest), then the
    greatest whole row in column order. Column order and types are unchanged.

    Rows are partitioned by the keys themselves, so later steps on them reuse their partitioning."""
    return df.withColumn("_place", place_in_key(df, keys, order)).where("_place = 1").select(*df.columns)


def place_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> Column:
    """Each row's place within its key, counted from 1 in the order that pick_greatest picks by."""
    greatest = [c.desc_nulls_last() for c in [*order, *[F.col(c) for c in df.columns if c not in keys]]]
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*greatest))


def smallest_first(c: str | Column) -> Column:
    """An ordering value under which, in a `max`, the smallest number wins and NULL loses."""
    c = F.col(c) if isinstance(c, str) else c
    return F.negative(c.cast("decimal(20,0)"))


def without_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


def version_order() -> list[Column]:
    """Orders a line's versions: change time, then load time."""
    return [F.col(S.CHANGE_TIME), F.col(S.LOAD_TIME)]


def representative_order() -> list[Column]:
    """Orders a claim's lines: change time, then the lowest line number."""
    return [F.col(S.CHANGE_TIME), smallest_first(S.LINE_NUMBER)]


def latest_line_versions(lines: DataFrame) -> DataFrame:
    """One row per line key (claim key, line number), NULL key parts set aside: the
    greatest change time (NULL lowest), then greatest load time, then greatest row."""
    return pick_greatest(without_null_keys(lines, S.LINE_KEY), S.LINE_KEY, version_order())


def change_versions(lines: DataFrame) -> DataFrame:
    """One row per line key and change time (NULL equal to NULL), NULL key parts set aside: the
    greatest load time (NULL lowest), then greatest row."""
    return pick_greatest(without_null_keys(lines, S.LINE_KEY), [*S.LINE_KEY, S.CHANGE_TIME], [F.col(S.LOAD_TIME)])


def with_validity(versions: DataFrame) -> DataFrame:
    """Each line's versions numbered from 1 by change time (NULL first), with the next one's as valid_to."""
    in_order = Window.partitionBy(*S.LINE_KEY).orderBy(F.col(S.CHANGE_TIME).asc_nulls_first())
    return versions.withColumns({"version": F.row_number().over(in_order), "valid_to": F.lead(S.CHANGE_TIME).over(in_order)})


def claim_representative(lines: DataFrame) -> DataFrame:
    """One line per non-NULL claim key: the most recently changed (NULL lowest), then the
    lowest line number (NULL last), then the greatest row. All columns come from that line."""
    return pick_greatest(lines.where(F.col(S.CLAIM_KEY).isNotNull()), [S.CLAIM_KEY], representative_order())


def current_headers(headers: DataFrame) -> DataFrame:
    """One silver header per non-NULL claim key: greatest lastUpdated read as a clock,
    then the greatest row."""
    return pick_greatest(
        headers.where(F.col(S.CLAIM_KEY).isNotNull()),
        [S.CLAIM_KEY],
        [parse_clock(S.UPDATED)],
    )


def repair_silver_items(items: DataFrame) -> DataFrame:
    """Silver items with one row per (claim key, line number): greatest lastUpdated read as a
    clock, then greatest row. Rows with a NULL key part lose only their exact repeats."""
    keyed = pick_greatest(without_null_keys(items, S.LINE_KEY), S.LINE_KEY, [parse_clock(S.UPDATED)])
    loose = null_key_rows(items, S.LINE_KEY).dropDuplicates()
    return keyed.unionByName(loose)
