"""Reading claim lines from the source: whole scans, key lists and time windows.

The source is any DataFrame with the 49 source columns: a JDBC read (see
`source_scan`), a Parquet extract or a streaming micro-batch. Every filter is a column
predicate, so Spark pushes the comparable part into the source read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import instant, parse_whole_clock, silver_text, utc
from claimlake.session import shared_folder


def conform_lines(df: DataFrame) -> DataFrame:
    """Name an extract's columns by position and give them the bronze types.

    A value that does not convert becomes NULL; text is kept as it is."""
    if len(df.columns) != len(S.LINE_COLUMNS):
        raise ValueError(f"expected {len(S.LINE_COLUMNS)} columns, got {len(df.columns)}")
    out = []
    for src, (name, kind) in zip(df.columns, S.LINE_COLUMNS):
        c = F.col(f"`{src}`")
        if kind == "string":
            out.append(c.cast("string").alias(name))
        else:
            out.append(F.expr(f"try_cast(`{src}` AS {kind})").alias(name))
    return df.select(*out)


def key_ranges(keys: DataFrame, column: str, count: int) -> list[str]:
    """SQL conditions that cut a whole-number column into up to count ranges of about as many rows each.

    The cuts are approximate quantiles of the given keys, so gaps and dense stretches don't matter.
    Together the ranges hold every value; NULLs are in the first."""
    steps = [i / count for i in range(1, count)]
    cuts = sorted({int(cut) for cut in keys.approxQuantile(column, steps, 1 / (20 * count))}) if steps else []
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def source_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read the claim-line source over JDBC in up to num_partitions parallel range queries on a
    whole-number column, typed as bronze. Later filters are pushed into the source's SQL.

    The column alone is read first, in equal widths between the bounds, to balance the ranges."""
    properties = properties or {}
    keys = spark.read.jdbc(
        url,
        f"(SELECT {partition_column} FROM {table}) source_keys",
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties,
    )
    df = spark.read.jdbc(url, table, predicates=key_ranges(keys, partition_column, num_partitions), properties=properties)
    names = {c.upper(): c for c in df.columns}
    return conform_lines(df.select(*[F.col(f"`{names[n.upper()]}`") for n in S.LINE_NAMES]))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet extract of claim lines, in source column order and bronze types."""
    return bronze_types(spark.read.parquet(path))


def bronze_types(lines: DataFrame) -> DataFrame:
    """The 49 source columns in their order, cast to bronze types."""
    return lines.select(*[F.col(n).cast(k).alias(n) for n, k in S.LINE_COLUMNS])


def match_layout(extract: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """An extract's columns matched to the source columns by name, whatever their order and case.

    Returns the lines in bronze types, with NULL for columns that the extract lacks, and the names
    of the missing and the new columns. New columns are left out."""
    given = {c.upper(): c for c in extract.columns}
    missing = [n for n in S.LINE_NAMES if n not in given]
    column = lambda n: F.lit(None) if n in missing else F.col(f"`{given[n]}`")
    lines = extract.select(*[column(n).cast(k).alias(n) for n, k in S.LINE_COLUMNS])
    return lines, missing, [c for name, c in given.items() if name not in S.LINE_NAMES]


def _text_bound(ts: datetime) -> str:
    return utc(ts).strftime("%Y-%m-%d %H:%M:%S")


def extract_by_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Every line whose member card equals one of the keys exactly; NULL matches nothing.

    The key set is made distinct, so a card on two lists does not repeat its lines. It is
    broadcast once its size is proven small; otherwise the semi-join is shuffled and
    adaptive execution splits the partition of a hot card."""
    cards = keys.select(S.MEMBER_CARD).where(F.col(S.MEMBER_CARD).isNotNull()).distinct()
    return lines.join(cards, S.MEMBER_CARD, "left_semi").select(*lines.columns)


def extract_incremental(lines: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    """Lines whose load time lies in [lo, hi); NULL or unreadable load times never qualify.

    Where the source holds load times as text, `yyyy-MM-dd HH:mm:ss`, a text range on the raw
    column (a superset) is pushed into the scan, and the exact test on the parsed clock follows.
    Where it holds timestamps, the window itself is pushed."""
    raw = F.col(S.LOAD_TIME)
    if lines.schema[S.LOAD_TIME].dataType.typeName() != "string":
        return lines.where((raw >= instant(lo)) & (raw < instant(hi)))
    t = parse_whole_clock(raw)
    return lines.where(
        (raw >= F.lit(_text_bound(lo)))
        & (raw <= F.lit(_text_bound(hi)))
        & (t >= instant(lo))
        & (t < instant(hi))
    )


def extract_changed(lines: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    """Lines whose change time lies in [lo, hi); NULL never qualifies."""
    c = F.col(S.CHANGE_TIME)
    return lines.where((c >= instant(lo)) & (c < instant(hi)))


def ordered_extract(batch: DataFrame) -> DataFrame:
    """The extract sorted by load time, claim key, line number and change time (NULLs
    first), then the whole row, with each row's 1-based position."""
    order = [
        parse_whole_clock(S.LOAD_TIME).asc_nulls_first(),
        F.col(S.CLAIM_KEY).asc_nulls_first(),
        F.col(S.LINE_NUMBER).asc_nulls_first(),
        F.col(S.CHANGE_TIME).asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in S.LINE_NAMES],
    ]
    return number_sorted(batch.orderBy(*order), "position")


def number_sorted(sorted_df: DataFrame, name: str) -> DataFrame:
    """Number the rows of a globally sorted DataFrame 1..n in its order.

    The sort is range-partitioned over many tasks. The sorted rows are checkpointed to the
    shared checkpoint folder so both passes see one fixed order; one small aggregate gives
    each partition's row count, and a running sum over those counts (one row per partition)
    gives each partition's offset. No task ever holds more than its own partition."""
    shared_folder(sorted_df.sparkSession)
    fixed = sorted_df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id()
    ).checkpoint()
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    local = F.col("_local") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        fixed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def number_within(df: DataFrame, keys: list[str], order: list, name: str) -> DataFrame:
    """Number each key's rows 1..n in the given order, without gathering a key's rows.

    Rows are range-partitioned on (keys, order), so a key with very many rows spans many
    tasks. The sorted rows are checkpointed; one aggregate counts each key's rows per
    partition, a running sum over those counts (one row per key and partition it spans)
    gives each piece its offset, and a join on (keys, partition) adds it back."""
    shared_folder(df.sparkSession)
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    fixed = (
        df.orderBy(*sort)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    pieces = fixed.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*keys, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    left = fixed.alias("l")
    right = offsets.alias("r")
    cond = [F.col(f"l.`{k}`").eqNullSafe(F.col(f"r.`{k}`")) for k in keys] + [F.col("l._part") == F.col("r._part")]
    joined = left.join(right, cond)
    number = (F.col("r._offset") + F.col("l._pos") - F.col("r._first") + 1).cast("int").alias(name)
    return joined.select(*[F.col(f"l.`{c}`") for c in df.columns], number)


def render_as_text(lines: DataFrame) -> DataFrame:
    """Every column as text, the way an untyped extract delivers it."""
    return lines.select(*[silver_text(c).alias(c) for c in lines.columns])
