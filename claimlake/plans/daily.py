"""The whole chain of one run: ingest, promotion and export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.plans.export import ExportReport, ExportSettings, export_to_queue
from claimlake.plans.ingest import IngestSettings, ingest_incremental
from claimlake.plans.promote import promote_to_silver
from claimlake.sources.layers import Layers


def run_chain(layers: Layers, source: DataFrame, codes: DataFrame, ingest: IngestSettings, export: ExportSettings) -> ExportReport:
    """Merge the source's new lines into bronze, promote them to silver and send the pending claims."""
    ingest_incremental(layers, source, ingest)
    promote_to_silver(layers, ingest.run_ts)
    return export_to_queue(layers, codes, export)
