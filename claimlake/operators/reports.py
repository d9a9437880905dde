"""Operational reports over the layers: counts, quality, reconciliation and versions.

Every report is a grouped aggregate (partial aggregation on the map side) or a join
between pre-aggregated sides, so its cost grows linearly with the tables it reads and
no group is gathered into one task.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce as fold

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import instant, parse_whole_clock, service_time_error
from claimlake.operators.codes import CodeIndex
from claimlake.operators.reduce import latest_line_versions, without_null_keys
from claimlake.operators.status import is_status
from claimlake.sources.runlog import BACKFILL, GOOD_OUTCOMES, INCREMENTAL, WINDOWED_MODES


def _count_row(name_col: str, name: str, df: DataFrame, value: F.Column, value_name: str) -> DataFrame:
    return df.agg(value.cast("bigint").alias(value_name)).select(F.lit(name).alias(name_col), value_name)


def _union(frames: list[DataFrame]) -> DataFrame:
    return fold(lambda a, b: a.unionByName(b), frames)


def layer_counts(extract: DataFrame, bronze: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows of the current extract, of bronze, distinct claims in bronze, pending headers."""
    one = F.count(F.lit(1))
    return _union(
        [
            _count_row("layer", "extract", extract, one, "row_count"),
            _count_row("layer", "bronze", bronze, one, "row_count"),
            _count_row("layer", "claims", bronze, F.count_distinct(S.CLAIM_KEY), "row_count"),
            _count_row("layer", "pending", headers.where(is_status(S.PENDING)), one, "row_count"),
        ]
    )


def claim_status_report(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Rows and distinct claims per processing status of both silver tables."""

    def per_status(name: str, df: DataFrame) -> DataFrame:
        return df.groupBy(S.STATUS).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(S.CLAIM_KEY).alias("claim_count")
        ).select(F.lit(name).alias("table_name"), S.STATUS, "row_count", "claim_count")

    return per_status("header", headers).unionByName(per_status("item", items))


def orphan_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Silver item keys with no header row at all, with their row and pending counts."""
    known = headers.select(S.CLAIM_KEY).where(F.col(S.CLAIM_KEY).isNotNull()).distinct()
    return (
        items.where(F.col(S.CLAIM_KEY).isNotNull())
        .join(known, S.CLAIM_KEY, "left_anti")
        .groupBy(S.CLAIM_KEY)
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.count(F.when(is_status(S.PENDING), 1)).alias("pending_rows"),
        )
    )


def failed_claims_report(headers: DataFrame, items: DataFrame, index: CodeIndex) -> DataFrame:
    """Failed claims with the cause that explains them and their item row count."""
    failed = headers.where(is_status(S.FAILED) & F.col(S.CLAIM_KEY).isNotNull())
    council = index.domain("SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "_code", "_label")
    council_bad = (
        failed.join(council, F.col("SG_CONSELHO_PROFISSIONAL_SOLICITANTE") == F.col("_code"), "left")
        .groupBy(S.CLAIM_KEY)
        .agg(F.max(F.col("_label").isNull()).alias("_council_bad"))
    )
    err = service_time_error(S.SERVICE_TIME)
    item_facts = items.where(F.col(S.CLAIM_KEY).isNotNull()).groupBy(S.CLAIM_KEY).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.max(err == "missing service time").alias("_missing"),
        F.max(err == "unreadable service time").alias("_unreadable"),
    )
    cause = (
        F.when(F.col("_missing"), "missing service time")
        .when(F.col("_unreadable"), "unreadable service time")
        .when(F.col("_council_bad"), "requester council")
        .otherwise("unknown")
    )
    return council_bad.join(item_facts, S.CLAIM_KEY, "left").select(
        S.CLAIM_KEY, cause.alias("cause"), F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint").alias("item_rows")
    )


def landing_quality_report(lines: DataFrame) -> DataFrame:
    """Violations per validation rule of a landing batch; all nine rules always appear."""
    ts = F.col(S.SERVICE_TIME)
    simple = lines.agg(
        F.count(F.when(F.col(S.CLAIM_KEY).isNull(), 1)).alias("null claim key"),
        F.count(F.when(F.col(S.LINE_NUMBER).isNull(), 1)).alias("null line number"),
        F.count(F.when(parse_whole_clock(S.LOAD_TIME).isNull(), 1)).alias("unreadable load time"),
        F.count(F.when(F.col(S.CHANGE_TIME).isNull(), 1)).alias("null change time"),
        F.count(F.when(F.col(S.MEMBER_CARD).isNull(), 1)).alias("null member card"),
        F.count(F.when(ts.isNull(), 1)).alias("missing service time"),
        F.count(F.when(F.date_trunc("second", ts) != ts, 1)).alias("fractional service time"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col(S.CLAIM_KEY).isNotNull() & F.col(S.LINE_NUMBER).isNotNull(), 1)).alias("_keyed"),
    )
    distinct_rows = lines.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    distinct_keys = without_null_keys(lines.select(*S.LINE_KEY), S.LINE_KEY).distinct().agg(
        F.count(F.lit(1)).alias("_distinct_keys")
    )
    rules = [
        "null claim key", "null line number", "unreadable load time", "null change time",
        "null member card", "missing service time", "fractional service time",
    ]
    long = simple.unpivot([], rules, "rule", "violations").select("rule", F.col("violations").cast("bigint"))
    repeated_rows = simple.select("_rows").unionByName(
        distinct_rows.select(F.negative("_distinct_rows").alias("_rows"))
    ).agg(F.sum("_rows").cast("bigint").alias("violations")).select(F.lit("repeated row").alias("rule"), "violations")
    repeated_keys = simple.select(F.col("_keyed").alias("_n")).unionByName(
        distinct_keys.select(F.negative("_distinct_keys").alias("_n"))
    ).agg(F.sum("_n").cast("bigint").alias("violations")).select(F.lit("repeated line key").alias("rule"), "violations")
    return _union([long, repeated_rows, repeated_keys])


def header_conflicts(lines: DataFrame) -> DataFrame:
    """(claim, column) pairs whose claim-level value differs between the claim's current
    lines; NULL counts as one value."""
    current = latest_line_versions(lines).select(S.CLAIM_KEY, *[F.col(c).cast("string").alias(c) for c in S.HEADER_FACTS])
    long = current.unpivot([S.CLAIM_KEY], S.HEADER_FACTS, "column_name", "value")
    return (
        long.distinct()
        .groupBy(S.CLAIM_KEY, "column_name")
        .agg(F.count(F.lit(1)).alias("value_count"))
        .where(F.col("value_count") > 1)
    )


def late_line_sweep(lines: DataFrame, bronze: DataFrame, mark: datetime) -> DataFrame:
    """Source lines loaded before the mark for which bronze holds no version of the same
    line changed at the same time or later.

    The join hashes bronze's short rows, so the source's long ones are never sorted or spilled."""
    loaded = parse_whole_clock(S.LOAD_TIME)
    candidates = without_null_keys(lines, S.LINE_KEY).where(loaded < instant(mark))
    newest = without_null_keys(bronze, S.LINE_KEY).groupBy(*S.LINE_KEY).agg(F.max(S.CHANGE_TIME).alias("_newest"))
    joined = candidates.join(newest.hint("shuffle_hash"), S.LINE_KEY, "left")
    covered = F.coalesce(F.col("_newest") >= F.col(S.CHANGE_TIME), F.lit(False))
    return joined.where(~covered).select(*lines.columns)


def line_version_history(lines: DataFrame) -> DataFrame:
    """Per line key: distinct versions, exact copies and the range of change times."""
    keyed = without_null_keys(lines, S.LINE_KEY)
    rows = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return rows.groupBy(*S.LINE_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.min(S.CHANGE_TIME).alias("first_change"),
        F.max(S.CHANGE_TIME).alias("last_change"),
    )


def landing_change_summary(lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """How many reduced batch lines are new, changed or unchanged against bronze."""
    spark = lines.sparkSession
    batch = latest_line_versions(lines)
    row = F.struct(*[F.col(c) for c in S.LINE_NAMES]).alias("_row")
    keys = without_null_keys(bronze, S.LINE_KEY).select(*S.LINE_KEY).distinct().withColumn("_known", F.lit(True))
    same = without_null_keys(bronze, S.LINE_KEY).select(*S.LINE_KEY, row).distinct().withColumn("_same", F.lit(True))
    tagged = (
        batch.select(*S.LINE_KEY, row)
        .join(keys, S.LINE_KEY, "left")
        .join(same, [*S.LINE_KEY, "_row"], "left")
        .select(
            F.when(F.col("_known").isNull(), "new").when(F.col("_same").isNotNull(), "unchanged").otherwise("changed").alias("change")
        )
    )
    kinds = F.broadcast(spark.createDataFrame([("new",), ("changed",), ("unchanged",)], "change string"))
    counts = tagged.groupBy("change").agg(F.count(F.lit(1)).alias("line_count"))
    return kinds.join(counts, "change", "left").select(
        "change", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count")
    )


def reconcile_layers(bronze: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Claims whose bronze line count and silver item count differ, or that lack a header."""
    # A claim whose lines all lack a number counts none, but is listed.
    numbered = lambda rows, name: (
        rows.select(*S.LINE_KEY).where(F.col(S.CLAIM_KEY).isNotNull()).distinct()
        .groupBy(S.CLAIM_KEY).agg(F.count(S.LINE_NUMBER).alias(name))
    )
    b, i = numbered(bronze, "bronze_lines"), numbered(items, "silver_items")
    h = headers.select(S.CLAIM_KEY).where(F.col(S.CLAIM_KEY).isNotNull()).distinct().withColumn("has_header", F.lit(True))
    joined = b.join(i, S.CLAIM_KEY, "full_outer").join(h, S.CLAIM_KEY, "full_outer")
    out = joined.select(
        S.CLAIM_KEY,
        F.coalesce(F.col("bronze_lines"), F.lit(0)).cast("bigint").alias("bronze_lines"),
        F.coalesce(F.col("silver_items"), F.lit(0)).cast("bigint").alias("silver_items"),
        F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
    )
    return out.where((F.col("bronze_lines") != F.col("silver_items")) | ~F.col("has_header"))


def duplicate_billing(lines: DataFrame) -> DataFrame:
    """Services billed under more than one claim: same member, provider, service and day."""
    same = [S.MEMBER_CARD, "CNPJ_CONTRATADO_EXECUTANTE", "CD_SERVICO", "service_day"]
    billed = latest_line_versions(lines).withColumn("service_day", F.to_date(S.SERVICE_TIME))
    groups = without_null_keys(billed, same).groupBy(*same).agg(
        F.count(F.lit(1)).alias("line_count"), F.array_sort(F.collect_set(S.CLAIM_KEY)).alias("claim_keys")
    )
    return groups.where(F.size("claim_keys") > 1)


def ingest_window_audit(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Each logged window's count against the source lines it covers, and how many of these
    another window of its mode covers too.

    Lines are counted per second of load or change time first, and meet the windows day by day."""
    window = ["mode", "queryStartDate", "queryEndDate"]
    logged = log.where(F.col("mode").isin(*WINDOWED_MODES) & F.col("outcome").isin(*GOOD_OUTCOMES)).dropna(subset=window)
    clocks = {INCREMENTAL: parse_whole_clock(S.LOAD_TIME), BACKFILL: F.col(S.CHANGE_TIME)}
    times = _union([lines.select(F.lit(mode).alias("mode"), t.alias("t")).dropna() for mode, t in clocks.items()])
    counts = times.groupBy("mode", "t").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("t"))
    days = F.explode(F.sequence(F.to_date("queryStartDate"), F.to_date("queryEndDate"))).alias("day")
    windows = logged.where("queryStartDate < queryEndDate").groupBy(*window).agg(F.count(F.lit(1)).alias("copies"))
    covered = windows.select("*", days).join(counts, ["mode", "day"]).where("queryStartDate <= t AND t < queryEndDate")
    readers = F.sum("copies").over(Window.partitionBy("mode", "t"))
    found = covered.withColumn("readers", readers).groupBy(*window).agg(
        F.sum("n").alias("source_lines"), F.sum(F.when(F.col("readers") > 1, F.col("n")).otherwise(0)).alias("shared_lines")
    )
    lines_of = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    out = logged.select(*window, F.col("data_count").cast("long")).join(found, window, "left")
    out = out.select(*window, "data_count", lines_of("source_lines"), lines_of("shared_lines"))
    finding = (
        F.when(F.col("data_count").isNull(), "unknown")
        .when(F.col("data_count") < F.col("source_lines"), "lost")
        .when(F.col("data_count") > F.col("source_lines"), "extra")
        .otherwise("equal")
    )
    return out.withColumn("finding", finding)
