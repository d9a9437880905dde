"""Processing-state changes of claims, as entries of a status log.

A job that moves claims to another status appends one entry per claim; it never rewrites
headers or items. `with_statuses` reduces the log to the current status: each entry moves the
rows of its claim that are in the status it starts from. Key lists are DataFrames joined on the
claim key (never values pasted into SQL), so keys holding quotes or spaces are safe, and the plan
does not grow with the number of keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import instant, service_time_error
from claimlake.operators.projections import clock_text, run_clock
from claimlake.operators.reduce import current_headers

HEADER, ITEM = "header", "item"


def is_status(value: str) -> Column:
    return F.col(S.STATUS) == F.lit(value)


def status_entries(
    claims: DataFrame,
    from_status: Column | str | None,
    to_status: Column | str,
    run_ts: datetime,
    part: str | None = None,
    step: int = 1,
    reopens: bool = False,
    cause: Column | None = None,
) -> DataFrame:
    """A status-log entry per row of claims (see schema.STATUS_LOG_COLUMNS)."""
    text = lambda value: value if isinstance(value, Column) else F.lit(value).cast("string")
    return claims.select(
        S.CLAIM_KEY,
        text(part).alias("part"),
        F.lit(step).alias("step"),
        text(from_status).alias("from_status"),
        text(to_status).alias("to_status"),
        run_clock(run_ts).alias("changed_at"),
        F.lit(reopens).alias("reopens"),
        text(cause).alias("cause"),
    )


def with_statuses(rows: DataFrame, log: DataFrame, part: str, requeued: list[tuple[int, datetime]]) -> DataFrame:
    """rows with the status, update time and reopen time that later log entries give them.

    rows and log carry the number of the change that wrote them; requeued lists the changes that
    first returned every Processing row to Pending. Rows without a claim key meet only these."""
    entry = F.struct("_change", "step", "from_status", "to_status", "changed_at", "reopens")
    moves = log.where(F.col("part").isNull() | (F.col("part") == part)).groupBy(S.CLAIM_KEY).agg(F.collect_list(entry).alias("_moves"))
    kind = moves.schema["_moves"].dataType.simpleString()
    for_all = [
        F.struct(F.lit(n).cast("long"), F.lit(0), F.lit(S.PROCESSING), F.lit(S.PENDING), instant(at), F.lit(False)) for n, at in requeued
    ]
    every = F.concat(F.coalesce("_moves", F.array().cast(kind)), F.array(*for_all).cast(kind))
    reopened = F.col(S.REOPENED) if S.REOPENED in rows.columns else F.lit(None).cast("timestamp")
    state = lambda status, updated, reopened: F.struct(status.alias("status"), updated.alias("updated"), reopened.alias("reopened"))

    def move(now: Column, entry: Column) -> Column:
        hit = F.coalesce(entry.from_status == now.status, entry.from_status.isNull() & (now.status != entry.to_status))
        renewed = F.when(entry.reopens, entry.changed_at).otherwise(now.reopened)
        return F.when(hit, state(entry.to_status, entry.changed_at.cast("string"), renewed)).otherwise(now)

    later = F.filter(F.array_sort(every), lambda entry: entry["_change"] > F.col("_change"))
    final = F.aggregate(later, state(F.col(S.STATUS), F.col(S.UPDATED), reopened), move)
    new = {S.STATUS: F.col("_state.status"), S.UPDATED: F.col("_state.updated"), S.REOPENED: F.col("_state.reopened")}
    joined = rows.join(moves, S.CLAIM_KEY, "left").withColumn("_state", final)
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in rows.columns])


def status_history(log: DataFrame) -> DataFrame:
    """(CHAVE_NOTA, change_no, from_status, to_status, changed_at, cause): each claim's status changes, numbered in order.

    log carries the number of the change that wrote each entry."""
    order = F.array_sort(F.collect_list(F.struct("_change", "step", "from_status", "to_status", "changed_at", "cause")))
    claims = log.where(F.col("part").isNull() | (F.col("part") == HEADER)).groupBy(S.CLAIM_KEY).agg(order.alias("moves"))
    return claims.select(S.CLAIM_KEY, F.posexplode("moves").alias("at", "move")).select(
        S.CLAIM_KEY, (F.col("at") + 1).alias("change_no"), "move.from_status", "move.to_status", "move.changed_at", "move.cause"
    )


def promotion_entries(reopened: DataFrame, headers: DataFrame, run_ts: datetime) -> DataFrame:
    """What reopening claims does to their headers' status; nothing for those that were Pending before."""
    before = current_headers(headers.join(reopened.select(S.CLAIM_KEY), S.CLAIM_KEY, "left_semi")).select(S.CLAIM_KEY, S.STATUS)
    moved = reopened.select(S.CLAIM_KEY).join(before, S.CLAIM_KEY, "left").where(F.col(S.STATUS).isNull() | ~is_status(S.PENDING))
    return status_entries(moved, F.col(S.STATUS), S.PENDING, run_ts, HEADER)


def requeue_entries(headers: DataFrame, run_ts: datetime) -> DataFrame:
    """The claims whose header returns from Processing to Pending."""
    stuck = headers.where(is_status(S.PROCESSING) & F.col(S.CLAIM_KEY).isNotNull()).select(S.CLAIM_KEY).distinct()
    return status_entries(stuck, S.PROCESSING, S.PENDING, run_ts, HEADER)


def claim_entries(claimed: DataFrame, run_ts: datetime) -> DataFrame:
    """Pending headers and items of the claimed keys move to Processing."""
    return status_entries(claimed, S.PENDING, S.PROCESSING, run_ts, step=2)


def settle_entries(outcomes: DataFrame, run_ts: datetime) -> DataFrame:
    """Processing rows of each claim (CHAVE_NOTA, failed, error) become Failed, with the error as cause, or Processed."""
    settled = F.when(F.col("failed"), F.lit(S.FAILED)).otherwise(F.lit(S.PROCESSED))
    return status_entries(outcomes, S.PROCESSING, settled, run_ts, cause=F.when(F.col("failed"), F.col("error")))


def reexport_entries(headers: DataFrame, cards: DataFrame, run_ts: datetime) -> DataFrame:
    """Reopen the claims of the listed member cards: their Processed or Failed headers go
    back to Pending with a new reopenedAt, and all their items to Pending."""
    listed = cards.select(S.MEMBER_CARD).where(F.col(S.MEMBER_CARD).isNotNull()).distinct()
    members = headers.join(listed, S.MEMBER_CARD, "left_semi").where(F.col(S.CLAIM_KEY).isNotNull()).select(S.CLAIM_KEY).distinct()
    return reopen_entries(members, headers, [S.PROCESSED, S.FAILED], run_ts)


def reopen_entries(claims: DataFrame, headers: DataFrame, statuses: list[str], run_ts: datetime) -> DataFrame:
    """The claims' header rows in one of the statuses go back to Pending with a new reopenedAt, and all their items to Pending."""
    settled = headers.where(F.col(S.STATUS).isin(statuses)).select(S.CLAIM_KEY, S.STATUS).distinct()
    moved = status_entries(settled.join(claims, S.CLAIM_KEY, "left_semi"), F.col(S.STATUS), S.PENDING, run_ts, HEADER, reopens=True)
    return moved.unionByName(status_entries(claims, None, S.PENDING, run_ts, ITEM))


def status_transition(df: DataFrame, expected: str, new_status: str, keys: DataFrame, run_ts: datetime) -> DataFrame:
    """Rows with exactly the expected status and a listed claim key get the new status and the
    run clock as lastUpdated; other rows are unchanged."""
    listed = keys.select(S.CLAIM_KEY).where(F.col(S.CLAIM_KEY).isNotNull()).distinct().withColumn("_listed", F.lit(True))
    hit = F.col("_listed").isNotNull() & is_status(expected)
    new = {S.STATUS: F.lit(new_status), S.UPDATED: F.lit(clock_text(run_ts))}
    joined = df.join(listed, S.CLAIM_KEY, "left")
    return joined.select(*[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in df.columns])


def pending_claim_keys(headers: DataFrame) -> DataFrame:
    """Distinct non-NULL claim keys of headers in status Pending."""
    return headers.where(is_status(S.PENDING) & F.col(S.CLAIM_KEY).isNotNull()).select(S.CLAIM_KEY).distinct()


def error_severity() -> Column:
    """How bad an item's service time is: 2 missing, 1 unreadable, 0 neither."""
    err = service_time_error(S.SERVICE_TIME)
    return F.when(err == "missing service time", 2).when(err.isNotNull(), 1).otherwise(0)


def error_text(severity: str) -> Column:
    """The error of a column of severities, or NULL for 0."""
    return F.when(F.col(severity) == 2, "missing service time").when(F.col(severity) == 1, "unreadable service time")


def item_errors(items: DataFrame) -> DataFrame:
    """Per claim key of the given items: failed and the first error by severity
    ('missing service time' before 'unreadable service time')."""
    return items.groupBy(S.CLAIM_KEY).agg(F.max(error_severity()).alias("_severity")).select(
        S.CLAIM_KEY, (F.col("_severity") > 0).alias("failed"), error_text("_severity").alias("error")
    )


def claim_errors(headers: DataFrame, items: DataFrame, status: str) -> DataFrame:
    """Per claim (a non-NULL key with a header in the status): whether one of its items in that
    status has a missing or unreadable service time, and which."""
    claims = headers.where(is_status(status) & F.col(S.CLAIM_KEY).isNotNull()).select(S.CLAIM_KEY).distinct()
    errors = item_errors(items.where(is_status(status)).join(claims, S.CLAIM_KEY, "left_semi"))
    return claims.join(errors, S.CLAIM_KEY, "left").select(
        S.CLAIM_KEY, F.coalesce(F.col("failed"), F.lit(False)).alias("failed"), F.col("error")
    )


def quarantine_failures(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per claimed claim: whether and why it fails, judged on its Pending items."""
    return claim_errors(headers, items, S.PENDING)


def settle_batch(headers: DataFrame, items: DataFrame, run_ts: datetime) -> DataFrame:
    """Log entries that settle a claimed batch whose delivery succeeded: claims with a Processing
    item whose service time is bad become Failed, the others Processed."""
    return settle_entries(claim_errors(headers, items, S.PROCESSING), run_ts)


def filter_pending(headers: DataFrame) -> DataFrame:
    return headers.where(is_status(S.PENDING))


def filter_inflight_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Processing items of claims whose header is Processing; header repeats add nothing."""
    claimed = headers.where(is_status(S.PROCESSING)).select(S.CLAIM_KEY)
    return items.where(is_status(S.PROCESSING)).join(claimed, S.CLAIM_KEY, "left_semi")
