"""Upserts into bronze and silver.

A merge here is a DataFrame expression: the target's rows that the batch does not
touch, plus the batch's rows. Jobs write only the latter (see sources/layers.py), for the
claims that change, so a replay of the same batch gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce as fold

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import parse_clock
from claimlake.operators.projections import clock_text, run_clock
from claimlake.operators.reduce import latest_line_versions, pick_greatest, without_null_keys


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, unchanged, plus the batch rows.

    The batch must be unique on keys. A NULL key part never matches, so such target
    rows are kept as they are."""
    untouched = target.join(batch.select(*keys), list(keys), "left_anti").select(*target.columns)
    return untouched.unionByName(batch.select(*target.columns))


def upsert_landing(bronze: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge source lines into bronze by line key; the batch is first reduced to the
    newest version of each line and lines with a NULL key part are left out."""
    return upsert(bronze, latest_line_versions(batch), S.LINE_KEY)


def same_facts(left: DataFrame, right: DataFrame, keys: Sequence[str], facts: Sequence[str]) -> Column:
    """Join condition: equal keys and equal facts, NULL equal to NULL."""
    conds = [left[k] == right[k] for k in keys] + [left[f].eqNullSafe(right[f]) for f in facts]
    return fold(lambda a, b: a & b, conds)


def _changed_keys(view: DataFrame, current: DataFrame, keys: Sequence[str], facts: Sequence[str]) -> DataFrame:
    """Keys of the view, which is unique on them, that have no current row with equal facts."""
    v = view.select(*keys, *facts).alias("v")
    c = current.select(*keys, *facts).alias("c")
    return v.join(c, same_facts(v, c, keys, facts), "left_anti").select(*[F.col(f"v.{k}") for k in keys])


def changed_headers(view: DataFrame, headers: DataFrame) -> DataFrame:
    """Claim keys of the header view with no silver header row of equal facts."""
    return _changed_keys(view, headers.where(F.col(S.CLAIM_KEY).isNotNull()), [S.CLAIM_KEY], S.HEADER_FACTS)


def changed_item_claims(view: DataFrame, items: DataFrame) -> DataFrame:
    """Claim keys with a view item that has no silver item of the same line key and facts."""
    return _changed_keys(view, without_null_keys(items, S.LINE_KEY), S.LINE_KEY, S.ITEM_FACTS).select(S.CLAIM_KEY).distinct()


def reopen_changed_claims(header_v: DataFrame, item_v: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Claims a promotion must reopen: reason 'new' (no header yet), 'header', 'items' or 'both'."""
    h = changed_headers(header_v, headers)
    i = changed_item_claims(item_v, items).withColumn("_items", F.lit(True))
    known = headers.where(F.col(S.CLAIM_KEY).isNotNull()).select(S.CLAIM_KEY).distinct().withColumn("_known", F.lit(True))
    both = h.withColumn("_header", F.lit(True)).join(i, S.CLAIM_KEY, "full_outer").join(known, S.CLAIM_KEY, "left")
    reason = (
        F.when(F.col("_known").isNull(), "new")
        .when(F.col("_header") & F.col("_items"), "both")
        .when(F.col("_header").isNotNull(), "header")
        .otherwise("items")
    )
    return both.select(S.CLAIM_KEY, reason.alias("reason"))


def _earliest_created(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the earliest existing creation time, as the stored text."""
    return (
        rows.groupBy(*keys)
        .agg(F.min(F.struct(parse_clock(S.CREATED).alias("t"), F.col(S.CREATED).alias("text"))).alias("_c"))
        .select(*keys, F.col("_c.text").alias("_created"))
    )


def reopened_headers(headers: DataFrame, view: DataFrame, reopen: DataFrame, run_ts: datetime) -> DataFrame:
    """The one header row of each reopened claim key: the view's facts, Pending, its earliest
    dateCreated kept, and the run clock as update and reopen time."""
    now = F.lit(clock_text(run_ts))
    keyed = headers.where(F.col(S.CLAIM_KEY).isNotNull())
    created = _earliest_created(keyed.join(reopen, S.CLAIM_KEY, "left_semi"), [S.CLAIM_KEY])
    return (
        view.join(reopen, S.CLAIM_KEY, "left_semi")
        .join(created, S.CLAIM_KEY, "left")
        .select(
            S.CLAIM_KEY,
            F.lit(S.PENDING).alias(S.STATUS),
            F.coalesce(F.col("_created"), now).alias(S.CREATED),
            now.alias(S.UPDATED),
            *S.HEADER_FACTS,
            run_clock(run_ts).alias(S.REOPENED),
        )
    )


def reopen_headers(headers: DataFrame, view: DataFrame, reopen: DataFrame, run_ts: datetime) -> DataFrame:
    """Silver headers with each reopened claim's row in place of its old ones. Other claims and
    NULL-key rows keep all their rows unchanged."""
    kept = headers.join(reopen, S.CLAIM_KEY, "left_anti")
    return kept.unionByName(reopened_headers(headers, view, reopen, run_ts)).select(*headers.columns)


def repeated_items(items: DataFrame, view: DataFrame) -> DataFrame:
    """Claim keys that hold several rows of one line of the view, which upsert_items makes one."""
    repeated = without_null_keys(items, S.LINE_KEY).groupBy(*S.LINE_KEY).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return repeated.join(view.select(*S.LINE_KEY), S.LINE_KEY, "left_semi").select(S.CLAIM_KEY).distinct()


def upsert_headers(headers: DataFrame, view: DataFrame, run_ts: datetime) -> DataFrame:
    """Merge the header view into silver headers, reopening only claims whose facts changed."""
    return reopen_headers(headers, view, changed_headers(view, headers), run_ts)


def upsert_items(items: DataFrame, view: DataFrame, run_ts: datetime) -> DataFrame:
    """Merge the item view into silver items by (claim key, line number).

    A view item with an existing row of equal facts keeps that row (its repeats collapse
    to the most recently updated one); otherwise it becomes a Pending row with its earliest
    dateCreated kept. Rows of other keys, and rows with a NULL key part, stay unchanged."""
    now = F.lit(clock_text(run_ts))
    keyed = without_null_keys(items, S.LINE_KEY)
    v = view.select(*S.LINE_KEY, *S.ITEM_FACTS).alias("v")
    c = keyed.alias("c")
    matching = c.join(v, same_facts(c, v, S.LINE_KEY, S.ITEM_FACTS), "left_semi")
    kept = pick_greatest(matching, S.LINE_KEY, [parse_clock(S.UPDATED)])
    created = _earliest_created(keyed.join(view.select(*S.LINE_KEY), S.LINE_KEY, "left_semi"), S.LINE_KEY)
    fresh = (
        v.join(c, same_facts(v, c, S.LINE_KEY, S.ITEM_FACTS), "left_anti")
        .join(created, S.LINE_KEY, "left")
        .select(
            S.CLAIM_KEY,
            F.lit(S.PENDING).alias(S.STATUS),
            F.coalesce(F.col("_created"), now).alias(S.CREATED),
            now.alias(S.UPDATED),
            *S.ITEM_FACTS,
            S.LINE_NUMBER,
        )
    )
    untouched = items.join(view.select(*S.LINE_KEY), S.LINE_KEY, "left_anti")
    return untouched.unionByName(kept).unionByName(fresh).select(*items.columns)


def reopen_items(items: DataFrame, reopen: DataFrame, run_ts: datetime) -> DataFrame:
    """Every item of a reopened claim goes back to Pending; its update time moves when its
    status changes."""
    hit = reopen.select(S.CLAIM_KEY).distinct().withColumn("_hit", F.lit(True))
    joined = items.join(hit, S.CLAIM_KEY, "left")
    moves = F.col("_hit").isNotNull() & ~F.col(S.STATUS).eqNullSafe(F.lit(S.PENDING))
    return joined.select(
        *[
            F.when(moves, F.lit(S.PENDING)).otherwise(F.col(c)).alias(c) if c == S.STATUS
            else F.when(moves, F.lit(clock_text(run_ts))).otherwise(F.col(c)).alias(c) if c == S.UPDATED
            else F.col(c)
            for c in items.columns
        ]
    )
