"""Nested claim documents (FHIR-style ExplanationOfBenefit) built as one projection.

Per claim: the header row is decoded with broadcast lookups, the items are gathered once
per claim key and sorted inside the row, and the whole document is one `struct` turned
into JSON text by `to_json`. No Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.sources.extract import number_within
from claimlake.functions.jsonout import coding, leaf, to_json_text
from claimlake.functions.text import day_first, parse_clock, parse_whole_clock, payor_prefix
from claimlake.operators.codes import (
    FORM_NUMBER_SLOT,
    HEADER_LOOKUPS,
    ITEM_LOOKUPS,
    SUPPORTING_SLOTS,
    CodeIndex,
    add_claim_labels,
    add_label,
    label_col,
)

# Supporting-information slots that documents in strict-parity mode never carry.
STRICT_DROPPED_SLOTS = {3, 9, 12}


@dataclass(frozen=True)
class DocumentSettings:
    """Run clock, the insurer name written as identifier system, and strict parity, which
    keeps the earlier document output that existing consumers may rely on: three
    supporting slots never emitted, and claims failing on an unknown requester council or
    a service time that is not whole seconds."""

    run_ts: datetime
    insurer_system: str
    strict: bool = False

    @property
    def created_text(self) -> str:
        return self.run_ts.strftime("%Y-%m-%d %H:%M:%S")

    @property
    def accident_date_text(self) -> str:
        return self.run_ts.strftime("%d-%m-%Y %H:%M:%S")


def _value(x: Column) -> Column:
    """`{"value": x}`."""
    return F.struct(leaf(x).alias("value"))


def _ident(x: Column) -> Column:
    """`{"value": {"value": x}}`."""
    return F.struct(_value(x).alias("value"))


def _label(column: str) -> Column:
    return F.coalesce(F.col(label_col(column)), F.lit(""))


def _none_like(c: Column) -> Column:
    """A NULL of c's type, for fields an array element does not carry."""
    return F.when(F.lit(False), c)


def _practitioner(suffix: str, identifier: Column) -> Column:
    occupation = _label(f"CD_CBO_PROFISSIONAL_{suffix}")
    return F.struct(
        F.lit("Practitioner").alias("resourceType"),
        identifier.alias("identifier"),
        F.lit(True).alias("active"),
        F.array(
            F.struct(F.lit("").alias("family"), F.array(leaf(F.col(f"NOME_PROFISSIONAL_{suffix}"))).alias("given"))
        ).alias("name"),
        F.array(
            F.struct(
                F.struct(
                    coding(F.col(f"CD_CBO_PROFISSIONAL_{suffix}"), occupation).getField("coding").alias("coding"),
                    leaf(occupation).alias("text"),
                ).alias("code")
            )
        ).alias("qualification"),
    )


def _care_team() -> Column:
    def council(suffix: str) -> Column:
        return coding(F.col(f"SG_CONSELHO_PROFISSIONAL_{suffix}"), _label(f"SG_CONSELHO_PROFISSIONAL_{suffix}"))

    def registration(suffix: str, with_type: bool) -> Column:
        kind = council(suffix)
        return F.struct(
            leaf(F.col(f"SG_UF_PROFISSIONAL_{suffix}")).alias("system"),
            _value(F.col(f"NR_CONSELHO_PROFISSIONAL_{suffix}")).alias("value"),
            (kind if with_type else _none_like(kind)).alias("type"),
        )

    performer_id = F.array(registration("EXECUTANTE", True))
    first = registration("SOLICITANTE", False)
    second = F.struct(
        _none_like(first.getField("system")).alias("system"),
        _none_like(first.getField("value")).alias("value"),
        council("SOLICITANTE").alias("type"),
    )
    requester_id = F.array(first, second)
    role_label = _label("TIPO_PARTICIPACAO")
    role = F.when(
        F.col("TIPO_PARTICIPACAO").isNotNull(),
        F.struct(
            coding(F.col("TIPO_PARTICIPACAO"), role_label).getField("coding").alias("coding"),
            leaf(role_label).alias("text"),
        ),
    )
    return F.array(
        F.struct(
            F.lit(1).alias("sequence"),
            _practitioner("EXECUTANTE", performer_id).alias("providerPractitioner"),
            role.alias("role"),
        ),
        F.struct(
            F.lit(2).alias("sequence"),
            _practitioner("SOLICITANTE", requester_id).alias("providerPractitioner"),
            _none_like(role).alias("role"),
        ),
    )


def _supporting_info(strict: bool) -> Column:
    def category(name: str) -> Column:
        return coding(F.lit(name), F.lit(name))

    def slot(n: int, column: str, name: str, with_system: bool) -> Column:
        code = F.struct(
            F.array(
                F.struct(
                    leaf(F.col(column)).alias("code"),
                    leaf(_label(column)).alias("display"),
                    (F.lit("") if with_system else F.lit(None).cast("string")).alias("system"),
                )
            ).alias("coding")
        )
        entry = F.struct(
            F.lit(n).alias("sequence"),
            code.alias("code"),
            category(name).alias("category"),
            F.lit(None).cast("variant").alias("valueString"),
        )
        return F.when(F.col(label_col(column)).isNotNull(), entry)

    coded = [slot(*s) for s in SUPPORTING_SLOTS if not (strict and s[0] in STRICT_DROPPED_SLOTS)]
    n, column, name = FORM_NUMBER_SLOT
    template = coded[0]
    form_number = F.struct(
        F.lit(n).alias("sequence"),
        _none_like(template.getField("code")).alias("code"),
        category(name).alias("category"),
        leaf(F.col(column)).alias("valueString"),
    )
    entries = sorted(
        [(s[0], c) for s, c in zip([s for s in SUPPORTING_SLOTS if not (strict and s[0] in STRICT_DROPPED_SLOTS)], coded)]
        + [(n, form_number)],
        key=lambda t: t[0],
    )
    return F.filter(F.array(*[c for _, c in entries]), lambda x: x.isNotNull())


def _section_expressions(settings: DocumentSettings) -> dict[str, Column]:
    card = F.col(S.MEMBER_CARD)
    claim_type = F.struct(
        F.array(F.struct(F.lit(settings.insurer_system).alias("system"), F.lit("uc").alias("code"),
                         F.lit("Claim Id").alias("display"))).alias("coding")
    )
    return {
        "identifier": F.array(F.struct(claim_type.alias("type"), _value(F.col(S.CLAIM_KEY)).alias("value"))),
        "type": coding(F.col("TP_GUIA"), F.col("TP_GUIA")),
        "patient": F.struct(F.array(_ident(card)).alias("identifier")),
        "insurer": F.struct(F.array(_ident(F.col("CD_UNIMED_DESTINO"))).alias("identifier")),
        "insurance": F.array(
            F.struct(
                F.lit(True).alias("focal"),
                F.struct(
                    F.lit("active").alias("status"),
                    F.array(_ident(card)).alias("identifier"),
                    F.struct(F.array(_ident(card)).alias("identifier")).alias("beneficiary"),
                    F.array(F.struct(F.array(_ident(payor_prefix(card))).alias("identifier"))).alias(
                        "payorOrganization"
                    ),
                ).alias("coverage"),
            )
        ),
        "careTeam": _care_team(),
        "supportingInfo": _supporting_info(settings.strict),
        "accident": F.struct(
            F.lit(settings.accident_date_text).alias("date"),
            coding(F.col("TIPO_ACIDENTE"), _label("TIPO_ACIDENTE")).alias("type"),
        ),
        "diagnosis": F.when(
            F.col("CD_CID").isNotNull(),
            F.array(F.struct(coding(F.col("CD_CID")).alias("diagnosisCodeableConcept"), F.lit(1).alias("sequence"))),
        ),
        "providerOrganization": F.struct(
            F.array(F.struct(F.lit("").alias("system"), _value(F.col("CD_UNIMED_ORIGEM")).alias("value"))).alias(
                "identifier"
            )
        ),
    }


# Section expressions are plain column expressions that depend only on the settings, so
# they are built once per Spark application instead of once per query.
_EXPRESSIONS: dict[tuple[str, DocumentSettings], dict[str, Column]] = {}


def section_expressions(spark, settings: DocumentSettings) -> dict[str, Column]:
    key = (spark.sparkContext.applicationId, settings)
    if key not in _EXPRESSIONS:
        _EXPRESSIONS[key] = _section_expressions(settings)
    return _EXPRESSIONS[key]


def header_sections(headers: DataFrame, index: CodeIndex, settings: DocumentSettings) -> DataFrame:
    """Claim key plus every header-derived section as a nested column (items excluded); headers are one per claim key."""
    decoded = add_claim_labels(headers, index, HEADER_LOOKUPS)
    sections = section_expressions(headers.sparkSession, settings)
    council_known = F.col(label_col("SG_CONSELHO_PROFISSIONAL_SOLICITANTE")).isNotNull()
    extra = [F.col(S.REOPENED)] if S.REOPENED in headers.columns else []
    return decoded.select(
        S.CLAIM_KEY,
        *extra,
        council_known.alias("_council_known"),
        *[expr.alias(name) for name, expr in sections.items()],
    )


# Sort order of a claim's items: line number, then the other item columns, NULL last.
_ITEM_ORDER = [S.STATUS, S.CREATED, S.UPDATED, *S.ITEM_FACTS]


def nulls_last(columns: list[str], source=F.col) -> list[Column]:
    """Struct fields that sort each column ascending with NULL after every value."""
    fields = []
    for c in columns:
        fields.append(source(c).isNull().alias(f"_null_{c}"))
        fields.append(source(c).alias(c))
    return fields


def nested_items(items: DataFrame, index: CodeIndex, *more: Column) -> DataFrame:
    """Per claim key, its distinct item rows (exact repeats once) as one list sorted by
    line number, NULL last, then by the remaining columns; care types are decoded first.
    `more` are further aggregates over the claim's items."""
    labeled = add_label(items.where(F.col(S.CLAIM_KEY).isNotNull()), index, *ITEM_LOOKUPS[0])
    for c in _ITEM_ORDER:
        if c not in labeled.columns:
            labeled = labeled.withColumn(c, F.lit(None).cast("string"))
    entry = F.struct(
        *nulls_last([S.LINE_NUMBER, *_ITEM_ORDER]),
        F.col(label_col("TIPO_ATENDIMENTO")).alias("label"),
    )
    return labeled.groupBy(S.CLAIM_KEY).agg(F.array_sort(F.collect_set(entry)).alias("_items"), *more)


def item_section(items: Column) -> Column:
    """Sorted item structs as the document's item list."""

    def one(x: Column, i: Column) -> Column:
        served = parse_clock(x.getField("DT_ATENDIMENTO"))
        return F.struct(
            (i + 1).alias("sequence"),
            coding(x.getField("CD_SERVICO")).alias("productOrService"),
            leaf(day_first(served)).alias("servicedDate"),
            F.struct(leaf(x.getField("CNPJ_CONTRATADO_EXECUTANTE")).alias("line")).alias("locationAddress"),
            coding(x.getField("TIPO_ATENDIMENTO"), F.coalesce(x.getField("label"), F.lit(""))).alias("category"),
        )

    return F.transform(items, one)


def strict_item_failure(items: Column) -> Column:
    """True when some item's service time is NULL, unreadable or not whole seconds."""
    return F.exists(items, lambda x: parse_whole_clock(x.getField("DT_ATENDIMENTO")).isNull())


def assemble(sections: DataFrame, nested: DataFrame, settings: DocumentSettings) -> DataFrame:
    """Join header sections to the claim's item lists and build the document struct.

    Both sides are grouped by claim key, so the join reuses their partitioning. Further columns
    of the item lists are kept."""
    joined = sections.join(nested, S.CLAIM_KEY, "left")
    items = F.coalesce(F.col("_items"), F.array())
    doc = F.struct(
        F.struct(
            F.lit("ExplanationOfBenefit").alias("resourceType"),
            F.lit(settings.created_text).alias("created"),
            F.col("identifier"),
            F.lit("active").alias("status"),
            F.lit("claim").alias("use"),
            F.lit("complete").alias("outcome"),
            F.col("type"),
            F.col("patient"),
            F.col("insurer"),
            F.col("insurance"),
            F.col("careTeam"),
            item_section(items).alias("item"),
            F.col("supportingInfo"),
            F.col("accident"),
            F.col("diagnosis"),
            F.col("providerOrganization"),
        ).alias("ExplanationOfBenefit")
    )
    failed = (~F.col("_council_known")) | strict_item_failure(items) if settings.strict else F.lit(False)
    extra = [S.REOPENED] if S.REOPENED in sections.columns else []
    extra += [c for c in nested.columns if c not in (S.CLAIM_KEY, "_items")]
    return joined.select(
        S.CLAIM_KEY,
        *extra,
        failed.alias("failed"),
        F.when(~failed, to_json_text(doc)).alias("document"),
    )


def claim_documents(headers: DataFrame, items: DataFrame, index: CodeIndex, settings: DocumentSettings) -> DataFrame:
    """One document per header row (headers must already be one per claim key):
    CHAVE_NOTA, failed (strict parity only) and document (NULL when failed)."""
    return assemble(header_sections(headers, index, settings), nested_items(items, index), settings)


def section_json(sections: DataFrame, name: str) -> DataFrame:
    """One header-derived section as JSON text."""
    return sections.select(S.CLAIM_KEY, to_json_text(F.col(name)).alias("section"))


def items_json(nested: DataFrame) -> DataFrame:
    return nested.select(S.CLAIM_KEY, to_json_text(item_section(F.col("_items"))).alias("section"))


# Fields of a nested item, after its line number.
ITEM_STRUCT_FIELDS = ["CD_SERVICO", "DT_ATENDIMENTO", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_ATENDIMENTO"]


def nest_items(items: DataFrame) -> DataFrame:
    """Per claim key, its distinct item rows as structs of line number and item facts,
    ordered by line number (NULL last) then the struct fields; item_count its length."""
    keyed = items.where(F.col(S.CLAIM_KEY).isNotNull())
    rest = [c for c in keyed.columns if c not in (S.CLAIM_KEY, S.LINE_NUMBER, *ITEM_STRUCT_FIELDS)]
    entry = F.struct(*nulls_last([S.LINE_NUMBER, *ITEM_STRUCT_FIELDS, *rest]))
    grouped = keyed.groupBy(S.CLAIM_KEY).agg(F.array_sort(F.collect_set(entry)).alias("_sorted"))
    as_items = F.transform(
        F.col("_sorted"),
        lambda x: F.struct(x.getField(S.LINE_NUMBER).alias(S.LINE_NUMBER), *[x.getField(c).alias(c) for c in ITEM_STRUCT_FIELDS]),
    )
    return grouped.select(S.CLAIM_KEY, as_items.alias("items")).withColumn("item_count", F.size("items"))


def attach_items(headers: DataFrame, nested: DataFrame) -> DataFrame:
    """Each header key with its item list; [] and 0 when it has none."""
    empty = F.array().cast(nested.schema["items"].dataType)
    return headers.select(S.CLAIM_KEY).join(nested, S.CLAIM_KEY, "left").select(
        S.CLAIM_KEY,
        F.coalesce(F.col("items"), empty).alias("items"),
        F.coalesce(F.col("item_count"), F.lit(0)).alias("item_count"),
    )


def item_sequence(items: DataFrame) -> DataFrame:
    """Each distinct item row numbered 1..n within its claim, in line-number order (NULL
    last), then by the other item columns (NULL last). The numbering never gathers a
    claim's rows into one task, so a claim with very many lines is spread over many."""
    keyed = items.where(F.col(S.CLAIM_KEY).isNotNull()).dropDuplicates()
    order = [F.col(c).asc_nulls_last() for c in [S.LINE_NUMBER, *_ITEM_ORDER]]
    numbered = number_within(keyed, [S.CLAIM_KEY], order, "sequence")
    return numbered.select(S.CLAIM_KEY, S.LINE_NUMBER, "CD_SERVICO", "sequence")
