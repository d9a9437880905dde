"""What consumers received: the documents in the outbox, read back and compared with silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import parse_clock, parse_whole_clock
from claimlake.operators.reduce import current_headers
from claimlake.sources.extract import number_within

CLAIM = "$.ExplanationOfBenefit"


def _at(value: Column | str, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(value, path, kind)


def readable_records(outbox: DataFrame) -> DataFrame:
    """Outbox records whose text is one complete JSON value that names a claim, with CHAVE_NOTA and the parsed document."""
    # As the only element of a list, a value with more text behind it does not parse or has company.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("jsonObject"), F.lit("]")))
    records = outbox.withColumn("list", parsed)
    alone = records.where(_at("list", "$[1]", "variant").isNull()).withColumn("parsed", _at("list", "$[0]", "variant"))
    key = _at("parsed", f"{CLAIM}.identifier[0].value.value")
    return alone.drop("list").withColumn(S.CLAIM_KEY, key).where(F.col(S.CLAIM_KEY).isNotNull())


def sent_documents(outbox: DataFrame) -> DataFrame:
    """(CHAVE_NOTA, dateCreated, jsonObject, parsed, deliveries) of readable records.

    Equal records count as one row with several deliveries."""
    records = outbox.groupBy("dateCreated", "jsonObject").agg(F.count(F.lit(1)).alias("deliveries"))
    return readable_records(records).select(S.CLAIM_KEY, "dateCreated", "jsonObject", "parsed", "deliveries")


def latest_documents(outbox: DataFrame) -> DataFrame:
    """(CHAVE_NOTA, claim, deliveries): each claim's newest document, parsed, and how often any was sent."""
    newest = F.max(F.struct("dateCreated", "jsonObject"))["jsonObject"]
    latest = sent_documents(outbox).groupBy(S.CLAIM_KEY).agg(newest.alias("text"), F.sum("deliveries").alias("deliveries"))
    return latest.select(S.CLAIM_KEY, _at(F.parse_json("text"), CLAIM, "variant").alias("claim"), "deliveries")


def claim_history(outbox: DataFrame) -> DataFrame:
    """Every version of each claim's document, with when and how often it was sent.

    Documents that differ only in their clock fields are one version; a return to older
    content is a new one."""
    fields = _at("parsed", CLAIM, "map<string,variant>")
    undated = F.map_filter(_at("parsed", f"{CLAIM}.accident", "map<string,variant>"), lambda name, _: name != "date")
    as_text = lambda values: F.array_sort(F.map_entries(F.transform_values(values, lambda _, value: F.to_json(value))))
    others = F.map_filter(_at("parsed", "$", "map<string,variant>"), lambda name, _: name != "ExplanationOfBenefit")
    accident = F.coalesce(F.to_json(as_text(undated)), F.to_json(_at("parsed", f"{CLAIM}.accident", "variant")))
    rest = F.map_filter(fields, lambda name, _: ~name.isin("created", "accident"))
    content = F.sha2(F.to_json(F.struct(as_text(rest).alias("a"), accident.alias("b"), as_text(others).alias("c"))), 256)

    in_order = Window.partitionBy(S.CLAIM_KEY).orderBy("dateCreated", "jsonObject")
    sent = sent_documents(outbox).withColumn("content", content)
    changed = ~F.col("content").eqNullSafe(F.lag("content").over(in_order))
    numbered = sent.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(in_order).cast("int"))
    return numbered.groupBy(S.CLAIM_KEY, "version").agg(
        F.min("dateCreated").alias("first_sent"),
        F.max("dateCreated").alias("last_sent"),
        F.sum("deliveries").alias("deliveries"),
        F.min(F.struct("dateCreated", "jsonObject"))["jsonObject"].alias("document"),
    )


def load_sent_documents(outbox: DataFrame) -> DataFrame:
    """Each claim's newest document as flat rows, one per item; a claim without items has one row."""
    rows = latest_documents(outbox).select(
        S.CLAIM_KEY,
        _at("claim", "$.patient.identifier[0].value.value").alias(S.MEMBER_CARD),
        _at("claim", "$.type.coding[0].code").alias("TP_GUIA"),
        _at("claim", "$.diagnosis[0].diagnosisCodeableConcept.coding[0].code").alias("CD_CID"),
        F.explode_outer(_at("claim", "$.item", "array<variant>")).alias("item"),
    )
    served = _at("item", "$.servicedDate")
    readable = served.rlike(r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}$")
    return rows.select(
        S.CLAIM_KEY,
        S.MEMBER_CARD,
        "TP_GUIA",
        "CD_CID",
        _at("item", "$.sequence", "int").alias("sequence"),
        _at("item", "$.productOrService.coding[0].code").alias("CD_SERVICO"),
        F.when(readable, F.try_to_timestamp(served, F.lit("dd-MM-yyyy HH:mm:ss"))).alias(S.SERVICE_TIME),
        _at("item", "$.locationAddress.line").alias("CNPJ_CONTRATADO_EXECUTANTE"),
        _at("item", "$.category.coding[0].code").alias("TIPO_ATENDIMENTO"),
    )


def delivered_claims(headers: DataFrame, items: DataFrame, outbox: DataFrame) -> DataFrame:
    """Keys of the claims whose newest document has the member card, form type, diagnosis and items of silver.

    Items compare by service, time in whole seconds, facility and care type, in any order and with
    repeats counted. NULL equals NULL. A document without items never counts.

    Silver items count up and sent ones down, so no claim's items are gathered in one row."""
    claim_facts, item_facts = [S.MEMBER_CARD, "TP_GUIA", "CD_CID"], ["CD_SERVICO", "CNPJ_CONTRATADO_EXECUTANTE", "TIPO_ATENDIMENTO"]
    served = F.date_trunc("second", parse_clock(S.SERVICE_TIME)).alias(S.SERVICE_TIME)
    facts = [S.CLAIM_KEY, *claim_facts, *item_facts, S.SERVICE_TIME]
    held = current_headers(headers).select(S.CLAIM_KEY, *claim_facts).join(items.select(S.CLAIM_KEY, *item_facts, served), S.CLAIM_KEY)
    sent = load_sent_documents(outbox).where("sequence IS NOT NULL")
    signed = held.select(*facts, F.lit(1).alias("n")).unionByName(sent.select(*facts, F.lit(-1).alias("n")))
    surplus = signed.groupBy(*facts).agg(F.sum("n").alias("surplus"))
    return surplus.groupBy(S.CLAIM_KEY).agg(F.max(F.abs("surplus")).alias("most")).where("most = 0").select(S.CLAIM_KEY)


def delivery_delay(lines: DataFrame, outbox: DataFrame) -> DataFrame:
    """Per month of claims' first load: how many were delivered or still wait, and the hours from
    load to first document that half and 95% of the delivered ones don't exceed.

    Delays are numbered within their month without gathering a month in one task."""
    loaded = lines.where(F.col(S.CLAIM_KEY).isNotNull()).groupBy(S.CLAIM_KEY).agg(F.min(parse_whole_clock(S.LOAD_TIME)).alias("loaded"))
    sent = sent_documents(outbox).groupBy(S.CLAIM_KEY).agg(F.min("dateCreated").alias("sent"))
    hours = (F.unix_micros("sent") - F.unix_micros("loaded")) / 3_600_000_000
    claims = loaded.where("loaded IS NOT NULL").join(sent, S.CLAIM_KEY, "left").select(
        F.trunc("loaded", "month").alias("load_month"), hours.alias("hours")
    )
    placed = number_within(claims, ["load_month"], [F.col("hours").asc_nulls_last()], "place")
    months = claims.groupBy("load_month").agg(F.count(F.lit(1)).alias("claims"), F.count("hours").alias("delivered"))
    at = lambda share: F.max(F.when(F.col("place") == F.ceil(F.col("delivered") * share / 100), F.col("hours")))
    return placed.join(months, "load_month").groupBy("load_month", "claims", "delivered").agg(
        at(50).alias("median_hours"), at(95).alias("p95_hours")
    ).select("load_month", "claims", "delivered", (F.col("claims") - F.col("delivered")).alias("waiting"), "median_hours", "p95_hours")


def delivery_audit(headers: DataFrame, items: DataFrame, outbox: DataFrame) -> DataFrame:
    """Claims marked Processed but never sent or sent without all their items, and sent ones without a header."""
    listed = F.coalesce(F.size(_at("claim", "$.item", "array<variant>")), F.lit(0))
    sent = latest_documents(outbox).select(S.CLAIM_KEY, "deliveries", F.greatest(listed, F.lit(0)).cast("long").alias("sent_items"))
    held = items.distinct().groupBy(S.CLAIM_KEY).agg(F.count(F.lit(1)).alias("held"))
    known = current_headers(headers).select(S.CLAIM_KEY, F.col(S.STATUS).alias("status"), F.lit(True).alias("known"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    processed = F.col("status") == S.PROCESSED
    finding = (
        F.when(F.col("known").isNull(), "no header")
        .when(processed & (count("deliveries") == 0), "never sent")
        .when(processed & (F.col("sent_items") < count("held")), "items missing")
    )
    joined = known.join(sent, S.CLAIM_KEY, "full").join(held, S.CLAIM_KEY, "left")
    return joined.select(
        S.CLAIM_KEY, "status", count("held").alias("silver_items"), count("deliveries").alias("deliveries"), "sent_items", finding.alias("finding")
    ).where("finding IS NOT NULL")
