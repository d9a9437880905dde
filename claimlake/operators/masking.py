"""Stand-ins for members and practitioners, in tables and in the documents sent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import payor_prefix
from claimlake.operators.deliveries import readable_records

CARD, MEMBER, NAME, LICENCE = "card", "member", "name", "licence"

# What kind of personal value each column holds.
COLUMN_KINDS: dict[str, str] = {
    S.MEMBER_CARD: CARD,
    "ID_BENEFICIARIO": MEMBER,
    "NOME_PROFISSIONAL_EXECUTANTE": NAME,
    "NOME_PROFISSIONAL_SOLICITANTE": NAME,
    "NR_CONSELHO_PROFISSIONAL_EXECUTANTE": LICENCE,
    "NR_CONSELHO_PROFISSIONAL_SOLICITANTE": LICENCE,
}

# Where documents hold such values, below ExplanationOfBenefit; * stands for every element of a list.
DOCUMENT_KINDS: dict[str, str] = {
    "patient.identifier.*.value.value": CARD,
    "insurance.*.coverage.identifier.*.value.value": CARD,
    "insurance.*.coverage.beneficiary.identifier.*.value.value": CARD,
    "careTeam.*.providerPractitioner.name.*.given.*": NAME,
    "careTeam.*.providerPractitioner.identifier.*.value.value": LICENCE,
}


def stand_in(value: Column, kind: str, key: str) -> Column:
    """A value's stand-in: the same for equal values of a kind, another for any other value.

    It comes from a keyed hash, so tables and documents agree without a table of stand-ins, and
    nobody without the key can test a guess. NULL and '' stay. A card keeps its first four
    characters, which name the payor, and stays if it has no more than these."""
    hidden = F.substring(F.sha2(F.concat(F.lit(f"{key}:{kind}:"), value), 256), 1, 32)
    if kind == CARD:
        return F.when(F.length(value) > 4, F.concat(payor_prefix(value), hidden)).otherwise(value)
    return F.when(value != "", hidden).otherwise(value)


def mask_columns(rows: DataFrame, key: str) -> DataFrame:
    """rows with stand-ins in every column that holds a personal value; the rest is unchanged."""
    return rows.withColumns({c: stand_in(F.col(c), kind, key) for c, kind in COLUMN_KINDS.items() if c in rows.columns})


def mask_documents(outbox: DataFrame, key: str) -> DataFrame:
    """Outbox records with stand-ins in their documents, one per readable record, repeats included.

    Unreadable records are left out, since personal values in them can't be found. Documents stay
    equal to the original after parsing but for the stand-ins; spacing and key order may differ."""
    document = F.col("parsed")
    for path, kind in DOCUMENT_KINDS.items():
        document = _changed(document, ["ExplanationOfBenefit", *path.split(".")], lambda text, kind=kind: stand_in(text, kind, key))
    return readable_records(outbox).withColumn("jsonObject", F.to_json(document)).select(outbox.columns)


def _changed(value: Column, path: list[str], change: Callable[[Column], Column]) -> Column:
    """A variant with `change` applied to the texts at a path; what lacks the path, or is JSON null there, stays."""
    if not path:
        return F.coalesce(change(F.try_variant_get(value, "$", "string")).cast("variant"), value)
    step, rest = path[0], path[1:]
    if step == "*":
        parts = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda part: _changed(part, rest, change))
    else:
        fields = F.try_variant_get(value, "$", "map<string,variant>")
        parts = F.transform_values(fields, lambda name, part: F.when(name == step, _changed(part, rest, change)).otherwise(part))
    return F.coalesce(F.to_variant_object(parts), value)
