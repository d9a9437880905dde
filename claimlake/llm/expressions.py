"""Column helpers for work on one text with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than space and the controls 9 to 13."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, value), in code points.

    The pieces between the matches give their positions, so pattern must not match an empty
    string. Write repeated groups with possessive quantifiers: they need no stack.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["before"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def located(values: Column) -> Column:
        before = F.slice(F.split(text, pattern, -1), 1, F.size(values))
        pairs = F.zip_with(before, values, lambda b, v: F.struct(b.alias("before"), v.alias("value")))
        return F.when(F.size(values) == 0, start["found"]).otherwise(F.aggregate(pairs, start, step, lambda s: s["found"]))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def span_text(spans: Column, kinds: tuple[str, ...], chosen: tuple[str, ...]) -> Column:
    """Spans (start, kind, end) of the chosen kinds as `kind:start:end`, comma-joined; a kind is a place in kinds."""
    names = F.array(*(F.lit(kind) for kind in kinds))
    wanted = F.filter(spans, lambda s: s["kind"].isin([kinds.index(kind) for kind in chosen]))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def span_counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """The number of spans of each kind, as n_kind."""
    count = lambda k: F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("long")
    return [count(k).alias(f"n_{kind}") for k, kind in enumerate(kinds)]


def lookup_table(rows: DataFrame, bits: int) -> Column:
    """The rows (place, value) as a constant array of 2^bits numbers, NaN where no row is.

    The table's size is fixed, whatever the data, so it can pass through the session.
    """
    values = ["NaN"] * (1 << bits)
    for row in rows.where("value IS NOT NULL").select("place", "value").toLocalIterator():
        values[row["place"]] = f"{row['value']:.4f}"
    return F.split(F.lit(",".join(values)), ",").cast("array<double>")
