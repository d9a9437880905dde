"""Export: silver claims to the outbound queue, with per-claim failure isolation.

Order of work, so that no transaction is needed across the tables and the queue:
requeue leftovers and claim the batch, deliver the documents of claims that did not fail
(skipping message ids already delivered), then settle the claims as Processed or Failed.
Status changes are appended to the status log; headers and items aren't written. The
per-claim outcome (document or error) is written once before any of this, and the status
log names the open batch until it is settled. The next run finishes a stopped batch from these outcomes,
so its messages stay the same and none is sent twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.operators.codes import CodeIndex
from claimlake.operators.documents import DocumentSettings, assemble, header_sections, nested_items
from claimlake.operators.outbox import deliver_to_outbox, new_batch_id, queue_envelope
from claimlake.operators.reduce import current_headers
from claimlake.operators.status import claim_entries, error_severity, error_text, is_status, requeue_entries, settle_entries
from claimlake.sources.layers import Layers


@dataclass(frozen=True)
class ExportSettings:
    """Run clock, insurer name for claim identifiers, the queue feed name written as each
    record's source, and whether documents keep the strict-parity output."""

    run_ts: datetime
    insurer_system: str
    feed: str
    strict: bool = False

    @property
    def documents(self) -> DocumentSettings:
        return DocumentSettings(self.run_ts, self.insurer_system, self.strict)


def claimable(headers: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The claims an export takes, after leftovers count as Pending again.

    A claim is taken when any of its headers is Pending, with the current one of these
    (greatest lastUpdated, then greatest row). Its items are its Pending rows, repeats included."""
    as_pending = F.when(is_status(S.PROCESSING), F.lit(S.PENDING)).otherwise(F.col(S.STATUS))
    pending, its_items = (rows.withColumn(S.STATUS, as_pending).where(is_status(S.PENDING)) for rows in (headers, items))
    return current_headers(pending), its_items.join(pending.select(S.CLAIM_KEY), S.CLAIM_KEY, "left_semi")


def claim_outcomes(headers: DataFrame, items: DataFrame, index: CodeIndex, settings: ExportSettings) -> DataFrame:
    """Per claimed claim: CHAVE_NOTA, reopenedAt, failed, error and document (NULL when failed).

    Items are gathered once, for the document and for their errors."""
    taken, its_items = claimable(headers, items)
    nested = nested_items(its_items, index, F.max(error_severity()).alias("_severity"))
    docs = assemble(header_sections(taken, index, settings.documents), nested, settings.documents)
    items_failed = F.coalesce(F.col("_severity") > 0, F.lit(False))
    failed = F.col("failed") | items_failed
    error = F.when(items_failed, error_text("_severity")).when(F.col("failed"), F.lit("requester council"))
    return docs.select(
        S.CLAIM_KEY,
        S.REOPENED,
        failed.alias("failed"),
        error.alias("error"),
        F.when(~failed, F.col("document")).alias("document"),
    )


@dataclass
class ExportReport:
    """One export run: its batch id, where its per-claim outcomes were written, and how
    many claims were delivered and how many failed."""

    batch_id: str
    outcomes_path: str
    processed: int
    failed: int


def export_to_queue(layers: Layers, codes: DataFrame, settings: ExportSettings, batch_id: str | None = None) -> ExportReport:
    """Finish a stopped export, if there is one; then requeue, claim, build, deliver and settle a new batch."""
    layers.finish_switch()
    if stopped := layers.note("status_log", layers.OPEN_BATCH):
        finish_batch(layers, settings, stopped)
    return finish_batch(layers, settings, start_batch(layers, codes, settings, batch_id))


def start_batch(
    layers: Layers, codes: DataFrame, settings: ExportSettings, batch_id: str | None = None, claims: DataFrame | None = None
) -> str:
    """Build the outcome of every claim to export (of those among claims, if given) and mark
    them as Processing; returns the batch id, under which finish_batch finds the outcomes."""
    batch_id = batch_id or new_batch_id(settings.run_ts)
    layers.made.append(layers.export_folder(batch_id))
    headers, items = layers.read("silver_header"), layers.read("silver_item")
    wanted = headers if claims is None else headers.join(claims.select(S.CLAIM_KEY), S.CLAIM_KEY, "left_semi").select(*headers.columns)
    claim_outcomes(wanted, items, CodeIndex(codes), settings).write.parquet(outcomes_path(layers, batch_id))
    claimed = layers.spark.read.parquet(outcomes_path(layers, batch_id)).select(S.CLAIM_KEY)
    entries = requeue_entries(wanted, settings.run_ts).unionByName(claim_entries(claimed, settings.run_ts))
    layers.set_note("status_log", layers.OPEN_BATCH, batch_id)
    layers.change({"status_log": entries}, requeued_at=settings.run_ts if claims is None else None)
    return batch_id


def finish_batch(layers: Layers, settings: ExportSettings, batch_id: str) -> ExportReport:
    """Deliver a started batch and settle its claims. Repeating it delivers and changes nothing."""
    spark = layers.spark
    outcomes = spark.read.parquet(outcomes_path(layers, batch_id))
    records = queue_envelope(outcomes.where(~F.col("failed")), settings.documents, settings.feed, batch_id)
    deliver_to_outbox(spark, records, layers.outbox_path)
    layers.change({"status_log": settle_entries(outcomes, settings.run_ts)})
    layers.set_note("status_log", layers.OPEN_BATCH, "")
    counts = {r["failed"]: r["n"] for r in outcomes.groupBy("failed").agg(F.count(F.lit(1)).alias("n")).collect()}
    return ExportReport(batch_id, outcomes_path(layers, batch_id), counts.get(False, 0), counts.get(True, 0))


def outcomes_path(layers: Layers, batch_id: str) -> str:
    return f"{layers.export_folder(batch_id)}/outcomes"


def export_summary(outcomes: DataFrame) -> DataFrame:
    """Two rows, Processed and Failed: how many claims and which keys, sorted."""
    spark = outcomes.sparkSession
    labels = spark.createDataFrame([(S.PROCESSED, False), (S.FAILED, True)], "outcome string, failed boolean")
    grouped = outcomes.groupBy("failed").agg(
        F.count(F.lit(1)).alias("claim_count"), F.array_sort(F.collect_list(S.CLAIM_KEY)).alias("claim_keys")
    )
    return F.broadcast(labels).join(grouped, "failed", "left").select(
        "outcome",
        F.coalesce(F.col("claim_count"), F.lit(0)).cast("bigint").alias("claim_count"),
        F.coalesce(F.col("claim_keys"), F.array().cast("array<string>")).alias("claim_keys"),
    )
