"""The extraction run log: marks, next windows, appended run rows and coverage gaps.

A run row is (queryStartDate, queryEndDate, data_count, exception, mode, outcome).
Only rows of a windowed mode whose outcome is `ok` or `empty` move that mode's mark;
failed runs are logged too but never count as covered.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import from_micros, instant, utc
from claimlake.session import shared_folder

INCREMENTAL = "incremental"
BACKFILL = "backfill"
KEYS = "keys"
EXTRACT = "extract"  # a given extract, merged as a whole
WINDOWED_MODES = [INCREMENTAL, BACKFILL]
GOOD_OUTCOMES = ["ok", "empty"]
BACKFILL_STEP = timedelta(hours=8)


def _good(log: DataFrame) -> DataFrame:
    return log.where(F.col("outcome").isin(*GOOD_OUTCOMES) & F.col("queryEndDate").isNotNull())


def high_water_marks(spark: SparkSession, log: DataFrame) -> DataFrame:
    """(mode, mark): the latest end of a good window per windowed mode; NULL if none."""
    modes = spark.createDataFrame([(m,) for m in WINDOWED_MODES], "mode string")
    marks = _good(log).groupBy("mode").agg(F.max("queryEndDate").alias("mark"))
    return F.broadcast(modes).join(marks, "mode", "left").select("mode", "mark")


def mark_of(log: DataFrame, mode: str) -> datetime | None:
    """The mark of one mode, as a value for building the next extract's filter."""
    row = _good(log).where(F.col("mode") == mode).agg(F.unix_micros(F.max("queryEndDate")).alias("m")).first()
    return from_micros(row["m"]) if row else None


def window_bounds(spark: SparkSession, log: DataFrame, run_ts: datetime, initial: datetime,
                  step: timedelta = BACKFILL_STEP) -> DataFrame:
    """(mode, lo, hi, lo_label, hi_label): the next window [lo, hi) of each windowed mode.

    Incremental runs to run_ts; backfill takes one step, never past run_ts."""
    marks = high_water_marks(spark, log)
    lo = F.coalesce(F.col("mark"), instant(initial))
    stepped = F.least(lo + F.expr(f"INTERVAL {int(step.total_seconds())} SECONDS"), instant(run_ts))
    hi = F.when(F.col("mode") == INCREMENTAL, instant(run_ts)).otherwise(stepped)
    hi = F.greatest(hi, lo)
    return marks.select("mode", lo.alias("lo"), hi.alias("hi")).select(
        "mode", "lo", "hi",
        F.date_format("lo", "dd-MMM-yyyy").alias("lo_label"),
        F.date_format("hi", "dd-MMM-yyyy").alias("hi_label"),
    )


def run_row(spark: SparkSession, lo: datetime | None, hi: datetime | None, count: int | None,
            exception: str | None, mode: str, outcome: str) -> DataFrame:
    """One run-log row; text such as an error message is passed as data, never as SQL."""
    lo = utc(lo) if lo is not None else None
    hi = utc(hi) if hi is not None else None
    return spark.createDataFrame([(lo, hi, count, exception, mode, outcome)], S.log_schema())


def coverage_gaps(log: DataFrame) -> DataFrame:
    """(mode, gap_start, gap_end): spans between a mode's earliest start and latest end that
    no good window covers. Overlapping or touching windows merge; a window that doesn't end
    after its start covers nothing and is left out.

    Windows are range-partitioned by (mode, start, end). Within one partition's slice a
    running maximum of earlier ends gives each window's reach; the reach of all earlier
    partitions comes from one small table of per-partition maxima. A gap opens where the
    reach falls short of a window's start. No mode's whole log is gathered into one task."""
    spark = log.sparkSession
    shared_folder(spark)
    w = _good(log).where(F.col("mode").isin(*WINDOWED_MODES) & (F.col("queryStartDate") < F.col("queryEndDate")))
    fixed = (
        w.select("mode", "queryStartDate", "queryEndDate")
        .orderBy("mode", "queryStartDate", "queryEndDate")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    slice_before = Window.partitionBy("mode", "_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy("mode").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = fixed.groupBy("mode", "_part").agg(F.max("queryEndDate").alias("_slice_reach")).select(
        "mode", "_part", F.max("_slice_reach").over(parts_before).alias("_earlier_reach")
    )
    local = fixed.withColumn("_local_reach", F.max("queryEndDate").over(slice_before))
    joined = local.join(earlier, ["mode", "_part"])
    reach = F.greatest(F.col("_local_reach"), F.col("_earlier_reach"))
    return joined.where(reach < F.col("queryStartDate")).select(
        "mode", reach.alias("gap_start"), F.col("queryStartDate").alias("gap_end")
    )
