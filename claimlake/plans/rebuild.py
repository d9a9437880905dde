"""Rebuild of lost bronze and silver tables from the source and the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake import schema as S
from claimlake.functions.text import utc
from claimlake.operators.deliveries import delivered_claims
from claimlake.operators.erase import unreadable_records
from claimlake.operators.outbox import read_outbox
from claimlake.operators.status import status_entries
from claimlake.plans.ingest import IngestSettings, RunReport, logged_run, merge_batch
from claimlake.plans.promote import promote_to_silver
from claimlake.sources.layers import Layers
from claimlake.sources.runlog import INCREMENTAL


def rebuild_layers(layers: Layers, source: DataFrame, settings: IngestSettings) -> RunReport:
    """Fill empty tables from the whole source, and mark the claims that consumers hold unchanged as Processed.

    The next export then sends only the others, and the next incremental ingest starts at run_ts.
    Unreadable outbox records prove no delivery; they are listed in a folder beside the tables. The
    run is logged last, and a run that stopped can be repeated."""
    layers.finish_switch()
    outbox = read_outbox(layers.spark, layers.outbox_path)
    unreadable_records(outbox).write.parquet(layers.new_folder(f"{layers.root}/unreadable_records"))

    def work() -> int:
        count = merge_batch(layers, source)
        promote_to_silver(layers, settings.run_ts)
        delivered = delivered_claims(layers.read("silver_header"), layers.read("silver_item"), outbox)
        layers.change({"status_log": status_entries(delivered, S.PENDING, S.PROCESSED, settings.run_ts)})
        return count

    return logged_run(layers, INCREMENTAL, utc(settings.initial_date), utc(settings.run_ts), work)
