"""Corrected code tables: delivered claims whose documents show another label are sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake import schema as S
from claimlake.functions.text import strip
from claimlake.operators.codes import CodeIndex, changed_entries, claims_with_codes
from claimlake.operators.documents import claim_documents
from claimlake.operators.reduce import current_headers
from claimlake.operators.status import is_status, reopen_entries
from claimlake.plans.export import ExportSettings
from claimlake.sources.layers import Layers


def without_stray_spaces(codes: DataFrame) -> DataFrame:
    """The code tables with white space around their labels removed."""
    return codes.withColumn("display", strip("display"))


def resend_relabelled_claims(layers: Layers, codes: DataFrame, corrected: DataFrame, target: str, settings: ExportSettings) -> DataFrame:
    """Replace the code tables and reopen the Processed claims whose document this changes.

    Returns (CHAVE_NOTA, document) of the reopened claims. Only claims that hold a changed code are
    built, with both versions of the tables. The corrected tables are written to target last, so a
    run that stops before can be repeated: claims that it reopened are Pending and stay so."""
    layers.finish_switch()
    spark = layers.spark
    work = layers.new_folder(f"{layers.root}/corrections")
    headers, items = layers.read("silver_header"), layers.read("silver_item")
    sent = current_headers(headers).where(is_status(S.PROCESSED))
    before, after = CodeIndex(codes), CodeIndex(corrected)
    claims_with_codes(sent, items, changed_entries(before, after)).write.parquet(f"{work}/candidates")
    candidates = spark.read.parquet(f"{work}/candidates")
    theirs = lambda rows: rows.join(candidates, S.CLAIM_KEY, "left_semi").select(*rows.columns)
    documents = lambda index: claim_documents(theirs(sent), theirs(items), index, settings.documents).select(S.CLAIM_KEY, "document")
    both = documents(after).join(documents(before).withColumnRenamed("document", "old"), S.CLAIM_KEY)
    both.where("document IS DISTINCT FROM old").drop("old").write.parquet(f"{work}/reopened")
    reopened = spark.read.parquet(f"{work}/reopened")
    if not reopened.isEmpty():
        statuses = [S.PROCESSED, S.FAILED, S.PROCESSING]
        layers.change({"status_log": reopen_entries(reopened.select(S.CLAIM_KEY), headers, statuses, settings.run_ts)})
    corrected.write.parquet(target)
    return reopened
