"""Building blocks for nested JSON output.

Documents need two kinds of missing value: a key that is present with JSON `null`, and
a key that is left out. `to_json` omits SQL NULL fields, so every value that must be
written even when NULL is wrapped as a variant; a variant null is written as `null`
while a plain SQL NULL (an absent section) is omitted. Wrap leaves only after any
sorting, since variants are not orderable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlake.functions.text import col_of


def json_null() -> Column:
    return F.parse_json(F.lit("null"))


def leaf(c: str | Column) -> Column:
    """A value written as itself, or as JSON null when it is NULL."""
    return F.coalesce(col_of(c).cast("variant"), json_null())


def ident(value: str | Column) -> Column:
    """`{"value": {"value": x}}` with x written even when NULL."""
    return F.struct(F.struct(leaf(value).alias("value")).alias("value"))


def coding(code: Column, display: Column | None = None, system: Column | None = None) -> Column:
    """`{"coding": [{"code": c, "display": d, "system": s}]}`; absent parts are left out."""
    fields = [leaf(code).alias("code")]
    if display is not None:
        fields.append(leaf(display).alias("display"))
    if system is not None:
        fields.append(system.alias("system"))
    return F.struct(F.array(F.struct(*fields)).alias("coding"))


def to_json_text(c: Column) -> Column:
    """Serialize a nested value, omitting SQL NULL fields and writing variant nulls."""
    return F.to_json(c, {"ignoreNullFields": "true"})
