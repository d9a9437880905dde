"""The outbound queue: envelopes around claim documents, and an idempotent outbox sink.

Each message id hashes the claim key, the time the claim was last reopened and the
document without its clock fields. A rerun after a crash therefore repeats the ids of
what it already delivered, and the sink skips them; a claim that changes, or that is
reopened on purpose, gets a new id.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.text import instant
from claimlake.operators.documents import DocumentSettings

FILE_NAME = "temporary"
QUEUE_STATUS = "PENDING"


def new_batch_id(run_ts: datetime) -> str:
    """One id for every record of an export run."""
    return f"{run_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def message_id() -> F.Column:
    """Hash of claim key, reopen time and the document text without its clock fields."""
    stable = F.regexp_replace("document", r'"(created|date)":"[^"]*"', "")
    reopened = F.coalesce(F.col(S.REOPENED).cast("string"), F.lit("-"))
    return F.sha2(F.concat_ws("\u0000", F.col(S.CLAIM_KEY), reopened, stable), 256)


def queue_envelope(docs: DataFrame, settings: DocumentSettings, feed: str, batch_id: str) -> DataFrame:
    """One queue record per document row (CHAVE_NOTA, reopenedAt, document)."""
    now = instant(settings.run_ts)
    return docs.select(
        message_id().alias("messageId"),
        F.lit(batch_id).alias("batchId"),
        F.lit(FILE_NAME).alias("fileName"),
        F.lit(feed).alias("createdSource"),
        F.col("document").alias("jsonObject"),
        F.lit(0).alias("retries"),
        F.lit(QUEUE_STATUS).alias("status"),
        F.struct(F.lit("ExplanationOfBenefit").alias("resourceType")).alias("additionalInfo"),
        now.alias("dateCreated"),
        now.alias("lastUpdated"),
    )


def create_outbox(spark: SparkSession, path: str) -> None:
    """Create an empty outbox folder, partitioned by batch."""
    append_records(spark.createDataFrame([], S.outbox_schema()), path)


def append_records(records: DataFrame, path: str) -> None:
    records.select(*S.outbox_schema().fieldNames()).write.mode("append").partitionBy("batchId").parquet(path)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    names = S.outbox_schema().fieldNames()
    return spark.read.schema(S.outbox_schema()).parquet(path).select(*names)


def deliver_to_outbox(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Append records whose messageId is not yet in the outbox; a replay adds nothing."""
    seen = read_outbox(spark, path).select("messageId")
    fresh = records.join(seen, "messageId", "left_anti")
    append_records(fresh, path)


def store_documents(records: DataFrame) -> DataFrame:
    """Queue records as store documents: the message id as `_id`, the claim document as a
    nested value (parsed from its JSON text), and the envelope fields."""
    return records.select(
        F.col("messageId").alias("_id"),
        "batchId",
        "fileName",
        "createdSource",
        F.parse_json(F.col("jsonObject")).alias("jsonObject"),
        "retries",
        "status",
        "additionalInfo",
        "dateCreated",
        "lastUpdated",
    )


def deliver_to_store(records: DataFrame, fmt: str, options: dict[str, str], delivered: DataFrame | None = None) -> None:
    """Insert records into an external document store through a Spark data source, one
    document per message, from the executors. Messages whose id is among `delivered`
    (ids the store already holds) are skipped, so a replay inserts nothing twice."""
    if delivered is not None:
        records = records.join(delivered.select(F.col("_id").alias("messageId")), "messageId", "left_anti")
    store_documents(records).write.format(fmt).options(**options).mode("append").save()
