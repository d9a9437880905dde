"""Ingest jobs: extract claim lines from the source, upsert them into bronze, log the run.

Each job reads its window from the run log, sets aside lines that cannot be merged
(NULL claim key or line number) in a quarantine table, merges the rest into bronze by
line key and appends one run row. A failure is logged with outcome `error` and never
moves the mark, so a rerun reads the same window; the merge is idempotent, so a run
that stopped after merging and before logging leaves nothing to undo.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import utc
from claimlake.operators.reduce import (
    change_versions,
    latest_line_versions,
    null_key_rows,
    pick_greatest,
    with_validity,
    without_null_keys,
)
from claimlake.sources.extract import bronze_types, extract_by_keys, extract_changed, extract_incremental, match_layout
from claimlake.sources.layers import Layers
from claimlake.sources.runlog import BACKFILL, BACKFILL_STEP, EXTRACT, INCREMENTAL, KEYS, mark_of, run_row


@dataclass(frozen=True)
class IngestSettings:
    """Run clock (the end of every window), the start used before a mode has a mark, the
    backfill slice length, and how many backfill slices one pass may merge."""

    run_ts: datetime
    initial_date: datetime = datetime(1995, 1, 1)
    backfill_step: timedelta = BACKFILL_STEP
    # Slices merged per backfill pass; None merges every remaining slice in one pass.
    slices_per_pass: int | None = None


@dataclass
class RunReport:
    """One logged extraction: mode, window, rows extracted and outcome. ingest_by_mode also counts
    the line keys that bronze lacked (inserted) or had (replaced) before."""

    mode: str
    lo: datetime | None
    hi: datetime | None
    count: int
    outcome: str
    extra: dict = field(default_factory=dict)
    inserted: int = 0
    replaced: int = 0


def quarantine_reason() -> F.Column:
    return F.when(F.col(S.CLAIM_KEY).isNull(), F.lit("null claim key")).otherwise(F.lit("null line number"))


def quarantine_null_keys(lines: DataFrame) -> DataFrame:
    """Lines that cannot be merged, with the reason; together with the merged lines they
    partition the batch."""
    return null_key_rows(lines, S.LINE_KEY).withColumn("reason", quarantine_reason())


def land(layers: Layers, batch: DataFrame) -> tuple[DataFrame, int]:
    """Read the extract from the source once and keep it as a landing snapshot beside the
    tables, in bronze types; returns it with its number of lines, counted while writing.

    Quarantining and merging then see the same rows. The snapshot is also exposed to SQL as
    `landing_batch`."""
    folder = layers.new_folder(f"{layers.root}/landing")
    written = Observation()
    bronze_types(batch).observe(written, F.count(F.lit(1)).alias("lines")).write.parquet(folder)
    landed = layers.spark.read.schema(S.line_schema()).parquet(folder)
    landed.createOrReplaceTempView("landing_batch")
    return landed, written.get["lines"]


def merge_batch(layers: Layers, batch: DataFrame) -> int:
    """Land the extract, quarantine NULL-key lines and upsert the rest into bronze; returns
    the extract's row count."""
    landed, count = land(layers, batch)
    if count:
        merge_landed(layers, landed)
    return count


def merge_landed(layers: Layers, landed: DataFrame, missing: Sequence[str] = ()) -> None:
    """Quarantine NULL-key lines of a landed extract and upsert the rest into bronze.

    In a column that the extract is missing, a replaced line keeps its newest stored value."""
    set_aside(layers, landed)
    lines = latest_line_versions(landed)
    if missing:
        bronze = layers.read("bronze_lines")
        replaced = bronze.join(lines.select(*S.LINE_KEY), S.LINE_KEY, "left_semi").select(*bronze.columns)
        stored = pick_greatest(replaced, S.LINE_KEY, [F.col(S.CHANGE_TIME)]).select(*S.LINE_KEY, *missing)
        lines = lines.drop(*missing).join(stored, S.LINE_KEY, "left")
    layers.change({"bronze_lines": lines})


def set_aside(layers: Layers, landed: DataFrame) -> None:
    """Keep lines with a NULL key part in the quarantine; a repeated run finds them stored already."""
    layers.append("quarantine", quarantine_null_keys(landed).exceptAll(layers.read("quarantine")))


def ingest_extract(layers: Layers, extract: DataFrame) -> RunReport:
    """Merge an extract whose columns may have moved, changed case, gone or been added at the source.

    The report names the missing and the new columns. An extract without a line key column changes
    no table and is logged as an error."""
    lines, missing, new = match_layout(extract)

    def work() -> int:
        if lost := [c for c in S.LINE_KEY if c in missing]:
            raise ValueError(f"the extract has no column {', '.join(lost)}")
        landed, count = land(layers, lines)
        if count:
            merge_landed(layers, landed, missing)
        return count

    report = logged_run(layers, EXTRACT, None, None, work)
    report.extra = {"missing": missing, "new": new}
    return report


def keep_versions(layers: Layers, lines: DataFrame) -> None:
    """Add an extract to the history of line versions, which read_versions reads back.

    Nothing stored is altered: a version that arrives late, or again, finds its place on reading."""
    layers.finish_switch()
    landed, count = land(layers, lines)
    if count:
        set_aside(layers, landed)
        layers.change({"line_versions": change_versions(landed)})


def read_versions(layers: Layers) -> DataFrame:
    """Every version of each line with its number and the time until which it was valid."""
    return with_validity(change_versions(layers.read("line_versions")))


def repair_bronze(layers: Layers) -> None:
    """Leave one row per line key in bronze, the newest version, and move rows with a NULL key
    part to the quarantine."""
    layers.finish_switch()
    bronze = layers.read("bronze_lines")
    set_aside = layers.read("quarantine").unionByName(quarantine_null_keys(bronze))
    layers.replace({"bronze_lines": latest_line_versions(bronze), "quarantine": set_aside})


def known_keys(lines: DataFrame, bronze: DataFrame) -> tuple[int, int]:
    """How many of the lines' distinct keys bronze lacks, and how many it has."""
    keys = without_null_keys(lines, S.LINE_KEY).select(*S.LINE_KEY).distinct()
    held = bronze.select(*S.LINE_KEY).distinct().withColumn("_held", F.lit(True))
    counts = keys.join(held, S.LINE_KEY, "left").agg(F.count(F.lit(1)).alias("all"), F.count("_held").alias("held")).first()
    return counts["all"] - counts["held"], counts["held"]


def logged_run(layers: Layers, mode: str, lo, hi, work) -> RunReport:
    """Run work, which returns its number of lines, and log the outcome with its window."""
    spark = layers.spark
    if not layers.exists("bronze_lines"):
        layers.append("ingest_log", run_row(spark, lo, hi, None, "bronze table is missing", mode, "missing_target"))
        return RunReport(mode, lo, hi, 0, "missing_target")
    try:
        count = work()
    except Exception as err:
        layers.append("ingest_log", run_row(spark, lo, hi, None, str(err), mode, "error"))
        raise
    outcome = "ok" if count > 0 else "empty"
    layers.append("ingest_log", run_row(spark, lo, hi, count, None, mode, outcome))
    return RunReport(mode, lo, hi, count, outcome)


def ingest_incremental(layers: Layers, source: DataFrame, settings: IngestSettings) -> RunReport:
    """Extract lines loaded in [mark, run_ts) and merge them into bronze."""
    lo = mark_of(layers.read("ingest_log"), INCREMENTAL) or utc(settings.initial_date)
    hi = utc(settings.run_ts)
    return logged_run(layers, INCREMENTAL, lo, hi, lambda: merge_batch(layers, extract_incremental(source, lo, hi)))


def ingest_keys(layers: Layers, source: DataFrame, keys: DataFrame) -> RunReport:
    """Extract every line of the listed member cards and merge them into bronze; the
    windowed marks are untouched."""
    return logged_run(layers, KEYS, None, None, lambda: merge_batch(layers, extract_by_keys(source, keys)))


def ingest_by_mode(
    layers: Layers, source: DataFrame, settings: IngestSettings, keys: DataFrame | None = None, backfill: bool = False
) -> RunReport:
    """One ingest in the mode that the arguments ask for: the listed member cards if keys are
    given; else the next slice of change time if backfill is set; else the lines loaded since the
    last good run. The source is asked for that mode's lines only."""
    log, run_ts = layers.read("ingest_log"), utc(settings.run_ts)
    start = lambda mode: mark_of(log, mode) or utc(settings.initial_date)
    if keys is not None:
        mode, lo, hi, batch = KEYS, None, None, extract_by_keys(source, keys)
    elif backfill:
        mode, lo = BACKFILL, start(BACKFILL)
        hi = max(lo, min(lo + settings.backfill_step, run_ts))
        batch = extract_changed(source, lo, hi)
    else:
        mode, lo, hi = INCREMENTAL, start(INCREMENTAL), run_ts
        batch = extract_incremental(source, lo, hi)
    changed = (0, 0)

    def work() -> int:
        nonlocal changed
        landed, count = land(layers, batch)
        if count:
            changed = known_keys(landed, layers.read("bronze_lines"))
            merge_landed(layers, landed)
        return count

    report = logged_run(layers, mode, lo, hi, work)
    report.inserted, report.replaced = changed
    return report


def backfill_catch_up(layers: Layers, source: DataFrame, settings: IngestSettings) -> list[RunReport]:
    """Catch the backfill up from its mark to run_ts in slices of change time.

    The slices are computed as data: each line's slice number is derived from its change
    time, one merge applies all slices of a pass (the newest version of a line is in its
    latest slice, so this equals merging slice by slice), and one append logs every slice
    of the pass with its own window, count and outcome. A stopped run resumes from the
    end of the last logged pass."""
    spark = layers.spark
    run_ts = utc(settings.run_ts)
    step_us = int(settings.backfill_step / timedelta(microseconds=1))
    reports = []
    while True:
        lo0 = mark_of(layers.read("ingest_log"), BACKFILL) or utc(settings.initial_date)
        if lo0 >= run_ts:
            break
        total = -(-int((run_ts - lo0) / timedelta(microseconds=1)) // step_us)
        n = total if settings.slices_per_pass is None else min(total, settings.slices_per_pass)
        hi = min(lo0 + timedelta(microseconds=step_us * n), run_ts)
        lo_us = int((lo0 - utc(datetime(1970, 1, 1))) / timedelta(microseconds=1))
        run_us = int((run_ts - utc(datetime(1970, 1, 1))) / timedelta(microseconds=1))
        batch = extract_changed(source, lo0, hi)
        if not layers.exists("bronze_lines"):
            layers.append("ingest_log", run_row(spark, lo0, hi, None, "bronze table is missing", BACKFILL, "missing_target"))
            reports.append(RunReport(BACKFILL, lo0, hi, 0, "missing_target"))
            break
        try:
            landed, count = land(layers, batch)
            if count:
                merge_landed(layers, landed)
            slice_no = F.floor((F.unix_micros(F.col(S.CHANGE_TIME)) - F.lit(lo_us)) / F.lit(step_us)).cast("bigint")
            counts = landed.groupBy(slice_no.alias("k")).agg(F.count(F.lit(1)).alias("data_count")) if count else None
            slices = spark.range(n).withColumnRenamed("id", "k")
            start = F.timestamp_micros(F.lit(lo_us) + F.col("k") * F.lit(step_us))
            end = F.timestamp_micros(F.least(F.lit(lo_us) + (F.col("k") + 1) * F.lit(step_us), F.lit(run_us)))
            rows = slices if counts is None else slices.join(counts, "k", "left")
            cnt = F.coalesce(F.col("data_count"), F.lit(0)).cast("bigint") if counts is not None else F.lit(0).cast("bigint")
            log_rows = rows.select(
                start.alias("queryStartDate"),
                end.alias("queryEndDate"),
                cnt.alias("data_count"),
                F.lit(None).cast("string").alias("exception"),
                F.lit(BACKFILL).alias("mode"),
                F.when(cnt > 0, "ok").otherwise("empty").alias("outcome"),
            )
            layers.append("ingest_log", log_rows)
        except Exception as err:
            layers.append("ingest_log", run_row(spark, lo0, hi, None, str(err), BACKFILL, "error"))
            raise
        reports.append(RunReport(BACKFILL, lo0, hi, count, "ok" if count else "empty", {"slices": n}))
    return reports


def reprocess_quarantine(layers: Layers, source: DataFrame) -> None:
    """Merge quarantined lines into bronze once the source holds them with their claim key and
    line number. Lines are recognised by their unique item code; the others stay in quarantine.
    Bronze and the quarantine change together, so a repeated run changes nothing."""
    layers.finish_switch()
    item = "CD_ITEM_UNICO"
    waiting = layers.read("quarantine")
    repaired = without_null_keys(source, S.LINE_KEY).join(waiting.select(item).distinct(), item, "left_semi").select(source.columns)
    left = waiting.join(repaired.select(item).distinct(), item, "left_anti")
    layers.commit(layers.stages({"bronze_lines": latest_line_versions(repaired), "quarantine": left}))
