"""Decoding coded claim values against caller-supplied code tables.

The code tables are a (domain, code, display) DataFrame. Every lookup is one join whose side
Spark broadcasts or shuffles by its size; the plan is otherwise the same for any table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import lookup_key, silver_text

# Claim-level coded columns: (column, code-table domain, key clean-up). Both
# practitioners share the occupation and council domains.
HEADER_LOOKUPS: list[tuple[str, str, str]] = [
    ("FG_RECEM_NATO", "FG_RECEM_NATO", "strip_upper"),
    ("TIPO_PRESTADOR", "TIPO_PRESTADOR", "strip"),
    ("TIPO_CONSULTA", "TIPO_CONSULTA", "strip"),
    ("TIPO_ACIDENTE", "TIPO_ACIDENTE", "strip"),
    ("TIPO_PACIENTE", "TIPO_PACIENTE", "strip"),
    ("CD_TECNICA_UTILIZADA", "CD_TECNICA_UTILIZADA", "strip"),
    ("CD_CARATER_ATENDIMENTO", "CD_CARATER_ATENDIMENTO", "strip"),
    ("TIPO_ENCERRAMENTO", "TIPO_ENCERRAMENTO", "strip"),
    ("TIPO_INTERNACAO", "TIPO_INTERNACAO", "strip"),
    ("TIPO_REGIME_INTERNACAO", "TIPO_REGIME_INTERNACAO", "strip"),
    ("TIPO_PARTICIPACAO", "TIPO_PARTICIPACAO", "strip"),
    ("FG_RECURSO_PROPRIO", "FG_RECURSO_PROPRIO", "strip"),
    ("TIPO_TABELA", "TIPO_TABELA", "strip"),
    ("CD_CBO_PROFISSIONAL_EXECUTANTE", "CD_CBO_PROFISSIONAL", "strip"),
    ("CD_CBO_PROFISSIONAL_SOLICITANTE", "CD_CBO_PROFISSIONAL", "strip"),
    ("SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "none"),
    ("SG_CONSELHO_PROFISSIONAL_SOLICITANTE", "SG_CONSELHO_PROFISSIONAL_EXECUTANTE", "none"),
]
# Item-level coded columns.
ITEM_LOOKUPS: list[tuple[str, str, str]] = [
    ("TIPO_ATENDIMENTO", "TIPO_ATENDIMENTO", "none"),
]
ALL_LOOKUPS = HEADER_LOOKUPS + ITEM_LOOKUPS

_SEP = "\u0000"


def label_col(column: str) -> str:
    return f"label__{column}"


class CodeIndex:
    """Code tables unique on (domain, code). Entries without a domain or code match nothing and are left out."""

    def __init__(self, codes: DataFrame):
        known = codes.where("domain IS NOT NULL AND code IS NOT NULL")
        self.df = known.select("domain", "code", "display").dropDuplicates(["domain", "code"])

    def domain(self, domain: str, key_name: str, label_name: str) -> DataFrame:
        return self.df.where(F.col("domain") == domain).select(F.col("code").alias(key_name), F.col("display").alias(label_name))


def add_label(df: DataFrame, index: CodeIndex, column: str, domain: str, cleanup: str) -> DataFrame:
    """Append label__<column>: the display of the cleaned-up code, or NULL when it is unknown or NULL."""
    side = index.domain(domain, "_code", label_col(column))
    return df.join(side, lookup_key(column, cleanup) == F.col("_code"), "left").drop("_code")


def add_claim_labels(claims: DataFrame, index: CodeIndex, lookups: Sequence[tuple[str, str, str]]) -> DataFrame:
    """add_label for many columns of a table with one row per claim key, by a single join.

    Each claim becomes one narrow row per code, and one that carries the claim itself under an
    entry that no code table has. After the join they are put together again by claim key, which
    needs no shuffle where the table is dealt by that key. Raw columns are left as they are."""
    whole = F.struct(*claims.columns)
    no_row = F.when(F.lit(False), whole)
    entry = lambda column, name, row: F.struct(F.lit(column).cast("string").alias("column"), name.alias("entry"), row.alias("row"))
    coded = [entry(c, F.concat(F.lit(domain + _SEP), lookup_key(c, cleanup)), no_row) for c, domain, cleanup in lookups]
    carrier = entry(None, F.concat(F.lit(_SEP), F.col(S.CLAIM_KEY)), whole)
    long = claims.select(S.CLAIM_KEY, F.inline(F.filter(F.array(carrier, *coded), lambda x: x["entry"].isNotNull())))
    known = index.df.select(F.concat("domain", F.lit(_SEP), "code").alias("entry"), "display")
    found = F.when(F.col("column").isNotNull() & F.col("display").isNotNull(), F.struct("column", "display"))
    labelled = long.join(known, "entry", "left").groupBy(S.CLAIM_KEY).agg(
        F.first("row", ignorenulls=True).alias("row"), F.map_from_entries(F.collect_list(found)).alias("labels")
    )
    # The key is the one grouped by, so that later joins on it find the claims dealt already.
    own = [S.CLAIM_KEY if c == S.CLAIM_KEY else F.col("row")[c].alias(c) for c in claims.columns]
    return labelled.select(*own, *[F.col("labels")[c].alias(label_col(c)) for c, _, _ in lookups])


def lookup_spec(spark: SparkSession, lookups: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(lookups), "column_name string, domain string, cleanup string")


def _key_by_rule() -> F.Column:
    raw = F.col("raw")
    return (
        F.when(F.col("cleanup") == "strip_upper", lookup_key(raw, "strip_upper"))
        .when(F.col("cleanup") == "strip", lookup_key(raw, "strip"))
        .otherwise(raw)
    )


def long_codes(df: DataFrame, lookups: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Unpivot the coded columns of df into (column_name, raw) rows, numbers as text; other
    columns of df are kept as identifiers."""
    columns = [c for c, _, _ in lookups]
    ids = [c for c in df.columns if c not in columns]
    text = df.select(*ids, *[silver_text(c).alias(c) for c in columns])
    return text.unpivot(ids, columns, "column_name", "raw")


def with_lookup_keys(spark: SparkSession, long: DataFrame, lookups: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Attach domain and the cleaned-up lookup key `code` to (column_name, raw) rows."""
    spec = F.broadcast(lookup_spec(spark, lookups))
    return long.join(spec, "column_name").withColumn("code", _key_by_rule()).drop("cleanup")


def normalize_codes(spark: SparkSession, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Each column's distinct non-NULL raw values with their lookup keys."""
    raw = (
        long_codes(headers.select(*[c for c, _, _ in HEADER_LOOKUPS]), HEADER_LOOKUPS)
        .unionByName(long_codes(items.select(*[c for c, _, _ in ITEM_LOOKUPS]), ITEM_LOOKUPS))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    return with_lookup_keys(spark, raw, ALL_LOOKUPS).select("column_name", "raw", "code")


def changed_entries(before: CodeIndex, after: CodeIndex) -> DataFrame:
    """(domain, code) of the entries whose label differs between two versions of the code tables, or that only one has."""
    both = before.df.withColumnRenamed("display", "old").join(after.df, ["domain", "code"], "full_outer")
    return both.where("old IS DISTINCT FROM display").select("domain", "code")


def claims_with_codes(headers: DataFrame, items: DataFrame, entries: DataFrame) -> DataFrame:
    """The distinct keys of claims whose headers or items hold one of the (domain, code) entries."""
    found = []
    for rows, lookups in ((headers, HEADER_LOOKUPS), (items, ITEM_LOOKUPS)):
        long = long_codes(rows.select(S.CLAIM_KEY, *[c for c, _, _ in lookups]), lookups)
        keyed = with_lookup_keys(rows.sparkSession, long.where("raw IS NOT NULL"), lookups)
        found.append(keyed.join(entries, ["domain", "code"], "left_semi").select(S.CLAIM_KEY))
    return found[0].unionByName(found[1]).where(F.col(S.CLAIM_KEY).isNotNull()).distinct()


def decode_codes(spark: SparkSession, headers: DataFrame, items: DataFrame, index: CodeIndex) -> DataFrame:
    """Each column's distinct non-NULL raw values with their label ('' when unknown)."""
    keyed = normalize_codes(spark, headers, items).join(F.broadcast(lookup_spec(spark, ALL_LOOKUPS)), "column_name")
    return keyed.join(index.df, ["domain", "code"], "left").select(
        "column_name", "raw", F.coalesce(F.col("display"), F.lit("")).alias("label")
    )


def unknown_code_report(spark: SparkSession, lines: DataFrame, index: CodeIndex) -> DataFrame:
    """Raw coded values of source lines that decode to nothing, with their line counts."""
    columns = [c for c, _, _ in ALL_LOOKUPS]
    long = long_codes(lines.select(*columns), ALL_LOOKUPS).where(F.col("raw").isNotNull())
    counted = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("line_count"))
    keyed = with_lookup_keys(spark, counted, ALL_LOOKUPS)
    return keyed.join(index.df, ["domain", "code"], "left_anti").select("column_name", "raw", "line_count")


# Supporting-information slots: (slot, column, category name, coding carries system "").
SUPPORTING_SLOTS: list[tuple[int, str, str, bool]] = [
    (1, "FG_RECEM_NATO", "New Born Indicator", False),
    (2, "TIPO_PRESTADOR", "Provider Type", False),
    (3, "FG_RECURSO_PROPRIO", "Owned or Contracted", False),
    (4, "TIPO_CONSULTA", "Query Type", False),
    (5, "CD_TECNICA_UTILIZADA", "Technique used", True),
    (6, "CD_CARATER_ATENDIMENTO", "Character Type", True),
    (7, "TIPO_ENCERRAMENTO", "Closing Type", False),
    (8, "TIPO_TABELA", "Table Type", False),
    (9, "TIPO_INTERNACAO", "hospitalization Type", False),
    (10, "TIPO_REGIME_INTERNACAO", "hospital Regime", True),
    (12, "TIPO_PACIENTE", "Patient Type", False),
]
FORM_NUMBER_SLOT = (11, "NR_GUIATISSPRESTADOR", "Provider TISS Guide Number")


def keep_known_codes(spark: SparkSession, headers: DataFrame, index: CodeIndex) -> DataFrame:
    """Long form of each header row's coded supporting facts, kept only when the code is known."""
    lookups = [lk for lk in HEADER_LOOKUPS if lk[0] in {c for _, c, _, _ in SUPPORTING_SLOTS}]
    slots = F.broadcast(
        spark.createDataFrame([(c, s) for s, c, _, _ in SUPPORTING_SLOTS], "column_name string, slot int")
    )
    long = long_codes(headers.select("CHAVE_NOTA", *[c for c, _, _ in lookups]), lookups).where(F.col("raw").isNotNull())
    keyed = with_lookup_keys(spark, long, lookups).join(slots, "column_name")
    return keyed.join(index.df, ["domain", "code"], "inner").select(
        "CHAVE_NOTA", "slot", "raw", F.col("display").alias("label")
    )


def code_table_audit(codes: DataFrame) -> DataFrame:
    """(domain, code) groups with repeated rows, conflicting labels or padded text."""
    stripped = lookup_key(F.col("display"), "strip")
    padded = (stripped != F.col("display")) | (lookup_key(F.col("code"), "strip") != F.col("code"))
    grouped = codes.groupBy("domain", "code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("display").alias("distinct_labels"),
        F.max(padded).alias("padded"),
    )
    return grouped.where(
        (F.col("row_count") > 1) | (F.col("distinct_labels") > 1) | F.col("padded")
    ).select("domain", "code", "row_count", "distinct_labels", "padded")
