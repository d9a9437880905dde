"""Column functions on odd values: Unicode white space, short cards, bad clocks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from claimlake.functions.text import (
    day_first,
    lookup_key,
    parse_clock,
    parse_whole_clock,
    payor_prefix,
    service_time_error,
    silver_text,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_lookup_keys(spark):
    raw = [" 05", "02 ", " n ", "\tY\n", "crm", None, "", "\u001fZ"]
    df = one_column(spark, raw)
    strip = [r[0] for r in df.select(lookup_key(F.col("v"), "strip")).collect()]
    upper = [r[0] for r in df.select(lookup_key(F.col("v"), "strip_upper")).collect()]
    none = [r[0] for r in df.select(lookup_key(F.col("v"), "none")).collect()]
    assert strip == [v.strip() if v is not None else None for v in raw]
    assert upper == [v.strip().upper() if v is not None else None for v in raw]
    assert none == raw
    twice = df.select(lookup_key(lookup_key(F.col("v"), "strip_upper"), "strip_upper")).collect()
    assert [r[0] for r in twice] == upper


def test_payor_prefix(spark):
    raw = ["09170000000000042", "09", None, "ção0123", " 0917"]
    got = [r[0] for r in one_column(spark, raw).select(payor_prefix("v")).collect()]
    assert got == ["0917", "09", "", "ção0", " 091"]


def test_clock_parsing(spark):
    raw = [
        "2023-03-04 08:30:00", "2023-03-04 08:30:00.5", "2023-03-04 08:30:00.123456",
        "2023-03-04 08:30:00.1234567", "2023-02-30 10:00:00", "2023-3-4 08:30:00", "2023-03-04T08:30:00",
        " 2023-03-04 08:30:00", None,
    ]
    rows = one_column(spark, raw).select(
        parse_clock("v").isNotNull().alias("readable"),
        parse_whole_clock("v").isNotNull().alias("whole"),
        day_first(parse_clock("v")).alias("day_first"),
        service_time_error("v").alias("error"),
    ).collect()
    assert [r["readable"] for r in rows] == [True, True, True, False, False, False, False, False, False]
    assert [r["whole"] for r in rows] == [True, False, False, False, False, False, False, False, False]
    assert [r["day_first"] for r in rows][:3] == ["04-03-2023 08:30:00"] * 3
    assert [r["error"] for r in rows] == [None, None, None] + ["unreadable service time"] * 5 + ["missing service time"]


def test_silver_text(spark):
    df = spark.createDataFrame(
        [(datetime(2023, 3, 4, 8, 30, 0, 500000, tzinfo=timezone.utc), -5),
         (datetime(2023, 3, 4, 8, 30, tzinfo=timezone.utc), 225124), (None, None)],
        "t timestamp, n bigint",
    )
    got = [(r[0], r[1]) for r in df.select(silver_text("t"), silver_text("n")).collect()]
    assert got == [("2023-03-04 08:30:00.5", "-5"), ("2023-03-04 08:30:00", "225124"), (None, None)]
