"""Erasing members: which rows and sent documents belong to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.operators.deliveries import CLAIM, sent_documents

ERASED = "_erased"


def mark_erased(bronze: DataFrame, headers: DataFrame, items: DataFrame, outbox: DataFrame, cards: DataFrame) -> dict[str, DataFrame]:
    """The four tables, each with a column _erased that tells whether a row goes.

    A claim is erased if its key stands with an erased card in a bronze line, a header or a
    readable document. Rows and documents go if they hold an erased card or belong to an erased
    claim. Unreadable outbox records stay. Cards and keys are compared exactly."""
    cards = cards.select(S.MEMBER_CARD).where(F.col(S.MEMBER_CARD).isNotNull()).distinct()
    card = F.try_variant_get("parsed", f"{CLAIM}.patient.identifier[0].value.value", "string")
    documents = sent_documents(outbox).select(S.CLAIM_KEY, "dateCreated", "jsonObject", card.alias(S.MEMBER_CARD))
    owned = [rows.select(S.CLAIM_KEY, S.MEMBER_CARD) for rows in (bronze, headers, documents)]
    held = owned[0].unionByName(owned[1]).unionByName(owned[2]).where(F.col(S.CLAIM_KEY).isNotNull())
    claims = held.join(cards, S.MEMBER_CARD, "left_semi").select(S.CLAIM_KEY).distinct()

    def marked(rows: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
        found = F.lit(False)
        columns = rows.columns
        for key, listed in keys.items():
            rows = rows.join(listed.withColumn(f"_{key}", F.lit(True)), key, "left")
            found = found | F.col(f"_{key}").isNotNull()
        return rows.select(*columns, found.alias(ERASED))

    both = {S.CLAIM_KEY: claims, S.MEMBER_CARD: cards}
    sent = marked(documents, both).where(ERASED).select(F.struct("dateCreated", "jsonObject").alias("_record")).distinct()
    records = outbox.withColumn("_record", F.struct("dateCreated", "jsonObject"))
    return {
        "bronze_lines": marked(bronze, both),
        "silver_header": marked(headers, both),
        "silver_item": marked(items, {S.CLAIM_KEY: claims}),
        "outbox": marked(records, {"_record": sent}).drop("_record"),
    }


def unreadable_records(outbox: DataFrame) -> DataFrame:
    """Outbox records that can't be read, and may still hold an erased member's data."""
    return outbox.join(sent_documents(outbox).select("dateCreated", "jsonObject").distinct(), ["dateCreated", "jsonObject"], "left_anti")
