"""The catalogue of named claim jobs and reports, each a function of (spark, folder).

`folder` holds the inputs as Parquet files named after their tables (claim_lines,
bronze_lines, silver_header, silver_item, code_tables, ingest_log, member_keys). Jobs
that change tables copy their inputs into a fresh workspace under the session's
shared folder, run there, and return what they wrote, read back. All jobs use one
standard run: run time 2024-02-01 12:00:00 UTC, initial extraction date 1995-01-01,
insurer name "Example" and queue feed name "exchange".
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake import schema as S
from claimlake.functions.jsonout import leaf, to_json_text
from claimlake.functions.text import day_first, parse_clock, payor_prefix
from claimlake.operators import codes as C
from claimlake.operators import deliveries as V
from claimlake.operators import documents as D
from claimlake.operators import merge as M
from claimlake.operators import reports as R
from claimlake.operators import status as ST
from claimlake.operators.outbox import append_records, deliver_to_store, new_batch_id, queue_envelope, read_outbox
from claimlake.operators.projections import (
    header_view,
    item_view,
    project_header,
    project_items,
    stamp_control,
    stringify_silver,
)
from claimlake.operators.reduce import claim_representative, current_headers, repair_silver_items
from claimlake.plans.erase import TABLES as ERASED_TABLES
from claimlake.plans.erase import erase_members
from claimlake.plans.export import ExportReport, ExportSettings, claim_outcomes, export_summary, export_to_queue
from claimlake.plans.daily import run_chain
from claimlake.plans.ingest import (
    IngestSettings,
    backfill_catch_up,
    ingest_by_mode,
    ingest_incremental,
    ingest_keys,
    keep_versions,
    quarantine_null_keys,
    read_versions,
    repair_bronze,
    reprocess_quarantine,
)
from claimlake.plans.masked_copy import copy_masked
from claimlake.plans.promote import promote_to_silver, promoted
from claimlake.plans.rebuild import rebuild_layers
from claimlake.plans.relabel import resend_relabelled_claims, without_stray_spaces
from claimlake.session import new_workspace, use_utc
from claimlake.sources import extract as X
from claimlake.sources import runlog as L
from claimlake.sources.layers import Layers, bucket_count

RUN_TS = datetime(2024, 2, 1, 12, 0, 0, tzinfo=timezone.utc)
INITIAL_DATE = datetime(1995, 1, 1, tzinfo=timezone.utc)
INSURER_SYSTEM = "Example"
FEED = "exchange"

INGEST = IngestSettings(run_ts=RUN_TS, initial_date=INITIAL_DATE)
EXPORT = ExportSettings(run_ts=RUN_TS, insurer_system=INSURER_SYSTEM, feed=FEED)
DOCS = EXPORT.documents
STRICT_DOCS = D.DocumentSettings(RUN_TS, INSURER_SYSTEM, strict=True)


class Inputs:
    """The input tables of one folder, read lazily with their declared types."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def claim_lines(self) -> DataFrame:
        return X.read_lines(self.spark, f"{self.folder}/claim_lines.parquet")

    @property
    def claim_lines_later(self) -> DataFrame:
        return X.read_lines(self.spark, f"{self.folder}/claim_lines_later.parquet")

    @property
    def bronze_lines(self) -> DataFrame:
        return X.read_lines(self.spark, f"{self.folder}/bronze_lines.parquet")

    @property
    def silver_header(self) -> DataFrame:
        return self.table("silver_header").select(*S.header_schema().fieldNames())

    @property
    def silver_item(self) -> DataFrame:
        return self.table("silver_item").select(*S.item_schema().fieldNames())

    @property
    def code_tables(self) -> DataFrame:
        return self.table("code_tables")

    @property
    def ingest_log(self) -> DataFrame:
        return self.table("ingest_log").select(*S.LOG_NAMES)

    @property
    def member_keys(self) -> DataFrame:
        return self.table("member_keys")

    def codes(self) -> C.CodeIndex:
        return C.CodeIndex(self.code_tables)

    def layers(self, name: str, *tables: str, expected: DataFrame | None = None) -> Layers:
        """A fresh workspace whose tables start as copies of the named inputs.

        It gets buckets for these, or for the rows expected in tables that start empty."""
        sized = [getattr(self, t) for t in tables if t in Layers.MERGED] if expected is None else [expected]
        root = new_workspace(self.spark, name)
        tag = root.rsplit("-", 1)[-1]
        layers = Layers(self.spark, root, f"bronze_{tag}", f"silver_{tag}", bucket_count(*sized))
        layers.create({t: getattr(self, t) for t in tables})
        return layers


def incremental_mark(inp: Inputs) -> datetime:
    return L.mark_of(inp.ingest_log, L.INCREMENTAL) or INITIAL_DATE


def backfill_window(inp: Inputs) -> tuple[datetime, datetime]:
    lo = L.mark_of(inp.ingest_log, L.BACKFILL) or INITIAL_DATE
    return lo, max(lo, min(lo + L.BACKFILL_STEP, RUN_TS))


# --- sources and extraction ---------------------------------------------------------


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole claim-line source with its 49 columns and types."""
    return Inputs(spark, folder).claim_lines


def extract_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every source line of the member cards on the key lists."""
    inp = Inputs(spark, folder)
    return X.extract_by_keys(inp.claim_lines, inp.member_keys)


def extract_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Source lines loaded between the incremental mark and the run time."""
    inp = Inputs(spark, folder)
    return X.extract_incremental(inp.claim_lines, incremental_mark(inp), RUN_TS)


def extract_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The next eight-hour slice of change time after the backfill mark."""
    inp = Inputs(spark, folder)
    lo, hi = backfill_window(inp)
    return X.extract_changed(inp.claim_lines, lo, hi)


def ordered_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The incremental extract in load-time order with positions."""
    inp = Inputs(spark, folder)
    return X.ordered_extract(X.extract_incremental(inp.claim_lines, incremental_mark(inp), RUN_TS))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Each windowed mode's mark from the run log."""
    return L.high_water_marks(spark, Inputs(spark, folder).ingest_log)


def window_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The next window of each windowed mode, with display labels."""
    return L.window_bounds(spark, Inputs(spark, folder).ingest_log, RUN_TS, INITIAL_DATE)


def ingest_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods that no good extraction window covered, per mode."""
    return L.coverage_gaps(Inputs(spark, folder).ingest_log)


def audit_append(spark: SparkSession, folder: str) -> DataFrame:
    """The run log after logging an incremental extraction at the run time."""
    inp = Inputs(spark, folder)
    layers = inp.layers("audit", "ingest_log")
    lo = L.mark_of(layers.read("ingest_log"), L.INCREMENTAL) or INITIAL_DATE
    count = X.extract_incremental(inp.claim_lines, lo, RUN_TS).count()
    layers.append("ingest_log", L.run_row(spark, lo, RUN_TS, count, None, L.INCREMENTAL, "ok" if count else "empty"))
    return layers.read("ingest_log")


def create_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Create both databases and all layer tables from the inputs; list each table's rows."""
    inp = Inputs(spark, folder)
    layers = inp.layers("create", "bronze_lines", "ingest_log", "silver_header", "silver_item")
    counts = [
        layers.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layers.databases[layers.TABLES[t][0]]).alias("database"), F.lit(t).alias("table_name"), "row_count"
        )
        for t in layers.TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.checkpoint()


def drop_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Create the layers from the inputs and their views, drop them again, and list which
    of the objects still exist (none should)."""
    inp = Inputs(spark, folder)
    layers = inp.layers("drop", "bronze_lines", "silver_header", "silver_item")
    layers.register_views()
    names = list(layers.TABLES) + list(layers.VIEWS)
    before = {n: spark.catalog.tableExists(layers.name(n).replace("`", "")) for n in names}
    layers.drop()
    after = [(n, before[n], spark.catalog.tableExists(layers.name(n).replace("`", ""))) for n in names]
    return spark.createDataFrame(after, "object_name string, existed boolean, exists_now boolean")


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The silver header table as stored, read through the catalog."""
    layers = Inputs(spark, folder).layers("scan", "silver_header")
    return layers.read("silver_header")


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the bronze projections as views and count what each returns."""
    inp = Inputs(spark, folder)
    layers = inp.layers("views", "bronze_lines")
    X.extract_incremental(inp.claim_lines, incremental_mark(inp), RUN_TS).createOrReplaceTempView("landing_batch")
    counts = [
        spark.table(layers.name(v)).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v in layers.register_views()
    ]
    return counts[0].unionByName(counts[1])


# --- projections and reductions ------------------------------------------------------


def project_header_q(spark: SparkSession, folder: str) -> DataFrame:
    """Claim key and claim-level facts of every bronze line."""
    return project_header(Inputs(spark, folder).bronze_lines)


def project_items_q(spark: SparkSession, folder: str) -> DataFrame:
    """Item columns of every bronze line."""
    return project_items(Inputs(spark, folder).bronze_lines)


def stamp_control_q(spark: SparkSession, folder: str) -> DataFrame:
    """Header projection of bronze with Pending status and the run clock."""
    return stamp_control(project_header(Inputs(spark, folder).bronze_lines), RUN_TS)


def stringify_silver_q(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rendered as silver text."""
    return stringify_silver(Inputs(spark, folder).bronze_lines)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One representative bronze line per claim."""
    return claim_representative(Inputs(spark, folder).bronze_lines)


def repair_bronze_duplicates_q(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze with one row per line key, the newest version; rows without a whole key go to the quarantine."""
    layers = Inputs(spark, folder).layers("repair", "bronze_lines")
    repair_bronze(layers)
    return layers.read("bronze_lines")


def repair_silver_items_q(spark: SparkSession, folder: str) -> DataFrame:
    """Silver items with one row per claim key and line number."""
    return repair_silver_items(Inputs(spark, folder).silver_item)


def quarantine_null_keys_q(spark: SparkSession, folder: str) -> DataFrame:
    """Source lines that cannot be merged, written to the quarantine table and read back."""
    inp = Inputs(spark, folder)
    layers = inp.layers("quarantine")
    layers.append("quarantine", quarantine_null_keys(inp.claim_lines))
    return layers.read("quarantine")


# --- merges ----------------------------------------------------------------------------


def upsert_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after merging all source lines by line key; lines without a whole key go to the quarantine."""
    inp = Inputs(spark, folder)
    inp.layers("upsert").append("quarantine", quarantine_null_keys(inp.claim_lines))
    return M.upsert_landing(inp.bronze_lines, inp.claim_lines)


def upsert_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver headers after merging the header view of bronze."""
    inp = Inputs(spark, folder)
    return M.upsert_headers(inp.silver_header, header_view(inp.bronze_lines), RUN_TS)


def upsert_items(spark: SparkSession, folder: str) -> DataFrame:
    """Silver items after merging the item view of bronze."""
    inp = Inputs(spark, folder)
    return M.upsert_items(inp.silver_item, item_view(inp.bronze_lines), RUN_TS)


def reopen_changed_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims a promotion must reopen, with the reason."""
    inp = Inputs(spark, folder)
    bronze = inp.bronze_lines
    return M.reopen_changed_claims(header_view(bronze), item_view(bronze), inp.silver_header, inp.silver_item)


# --- functions ---------------------------------------------------------------------------


def normalize_code(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw coded values with their lookup keys."""
    inp = Inputs(spark, folder)
    return C.normalize_codes(spark, inp.silver_header, inp.silver_item)


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw coded values with their labels."""
    inp = Inputs(spark, folder)
    return C.decode_codes(spark, inp.silver_header, inp.silver_item, inp.codes())


def keep_known_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Known coded supporting facts of every header row, in long form."""
    inp = Inputs(spark, folder)
    return C.keep_known_codes(spark, inp.silver_header, inp.codes())


def unknown_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Source coded values that decode to nothing, with line counts."""
    inp = Inputs(spark, folder)
    return C.unknown_code_report(spark, inp.claim_lines, inp.codes())


def code_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Damaged code-table entries."""
    return C.code_table_audit(Inputs(spark, folder).code_tables)


def payor_prefix_q(spark: SparkSession, folder: str) -> DataFrame:
    """Each header row's payor organization code."""
    h = Inputs(spark, folder).silver_header
    return h.select(S.CLAIM_KEY, S.MEMBER_CARD, payor_prefix(S.MEMBER_CARD).alias("payor"))


def reformat_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct item service times as day-first text, with readability flags."""
    raw = Inputs(spark, folder).silver_item.select(F.col(S.SERVICE_TIME).alias("raw")).where("raw IS NOT NULL").distinct()
    parsed = parse_clock("raw")
    return raw.select(
        "raw",
        day_first(parsed).alias("servicedDate"),
        parsed.isNotNull().alias("readable"),
        (parsed.isNotNull() & ~F.col("raw").contains(".")).alias("whole_seconds"),
    )


def serialize_json(spark: SparkSession, folder: str) -> DataFrame:
    """A small nested object per header row, with NULL fields written as null."""
    h = Inputs(spark, folder).silver_header
    value = F.struct(
        leaf(F.col(S.CLAIM_KEY)).alias("key"),
        leaf(F.col("CD_CID")).alias("diagnosis"),
        F.struct(leaf(F.col("NR_GUIATISSPRESTADOR")).alias("valueString")).alias("guide"),
        F.array(leaf(F.col("TIPO_PRESTADOR")), leaf(F.col("TIPO_CONSULTA"))).alias("codes"),
    )
    return h.select(S.CLAIM_KEY, to_json_text(value).alias("json"))


# --- documents ----------------------------------------------------------------------------


def _sections(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return D.header_sections(current_headers(inp.silver_header), inp.codes(), DOCS)


def _section(name: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return D.section_json(_sections(spark, folder), name)

    query.__name__ = f"doc_{name}"
    query.__doc__ = f"Each claim's {name} section as JSON text."
    return query


doc_identifier = _section("identifier")
doc_patient = _section("patient")
doc_type = _section("type")
doc_care_team = _section("careTeam")
doc_insurer = _section("insurer")
doc_insurance = _section("insurance")
doc_supporting_info = _section("supportingInfo")
doc_diagnosis = _section("diagnosis")
doc_provider = _section("providerOrganization")
doc_accident = _section("accident")


def doc_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's item list as JSON text."""
    inp = Inputs(spark, folder)
    return D.items_json(D.nested_items(inp.silver_item, inp.codes()))


def claim_document(spark: SparkSession, folder: str) -> DataFrame:
    """One nested claim document per claim key."""
    inp = Inputs(spark, folder)
    docs = D.claim_documents(current_headers(inp.silver_header), inp.silver_item, inp.codes(), DOCS)
    return docs.select(S.CLAIM_KEY, "document")


def claim_document_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Claim documents in strict-parity mode, with the claims that fail."""
    inp = Inputs(spark, folder)
    docs = D.claim_documents(current_headers(inp.silver_header), inp.silver_item, inp.codes(), STRICT_DOCS)
    return docs.select(S.CLAIM_KEY, "failed", "document")


def member_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents of the claims of the members on the key lists."""
    inp = Inputs(spark, folder)
    cards = inp.member_keys.select(S.MEMBER_CARD).distinct()
    headers = current_headers(inp.silver_header).join(cards, S.MEMBER_CARD, "left_semi")
    docs = D.claim_documents(headers, inp.silver_item, inp.codes(), DOCS)
    return docs.select(S.CLAIM_KEY, "document")


def nest_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's distinct items as one ordered list."""
    return D.nest_items(Inputs(spark, folder).silver_item)


def attach_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each current header with its item list."""
    inp = Inputs(spark, folder)
    return D.attach_items(current_headers(inp.silver_header), D.nest_items(inp.silver_item))


def item_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct item numbered within its claim."""
    return D.item_sequence(Inputs(spark, folder).silver_item)


def queue_envelope_q(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim document wrapped as an outbound queue record."""
    inp = Inputs(spark, folder)
    headers = current_headers(inp.silver_header)
    docs = D.claim_documents(headers, inp.silver_item, inp.codes(), DOCS)
    return queue_envelope(docs, DOCS, FEED, new_batch_id(RUN_TS))


# --- status and export -------------------------------------------------------------------


def filter_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Headers waiting for export."""
    return ST.filter_pending(Inputs(spark, folder).silver_header)


def filter_inflight_items(spark: SparkSession, folder: str) -> DataFrame:
    """In-flight items of the claims being exported."""
    inp = Inputs(spark, folder)
    return ST.filter_inflight_items(inp.silver_header, inp.silver_item)


def claim_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver items after claiming the export batch (headers are claimed as well)."""
    inp = Inputs(spark, folder)
    layers = inp.layers("claim", "silver_header", "silver_item")
    layers.change({"status_log": ST.claim_entries(ST.pending_claim_keys(layers.read("silver_header")), RUN_TS)})
    return layers.read("silver_item")


def quarantine_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per claimed claim, whether and why it fails."""
    inp = Inputs(spark, folder)
    return ST.quarantine_failures(inp.silver_header, inp.silver_item)


def settle_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Silver headers after settling the claimed batch (items are settled as well)."""
    inp = Inputs(spark, folder)
    layers = inp.layers("settle", "silver_header", "silver_item")
    layers.change({"status_log": ST.settle_batch(layers.read("silver_header"), layers.read("silver_item"), RUN_TS)})
    return layers.read("silver_header")


def requeue_stuck(spark: SparkSession, folder: str) -> DataFrame:
    """Silver headers after returning leftovers to Pending (items as well)."""
    inp = Inputs(spark, folder)
    layers = inp.layers("requeue", "silver_header", "silver_item")
    layers.change({"status_log": ST.requeue_entries(layers.read("silver_header"), RUN_TS)}, requeued_at=RUN_TS)
    return layers.read("silver_header")


def reexport_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Silver headers after reopening the claims of the listed members (items as well)."""
    inp = Inputs(spark, folder)
    layers = inp.layers("reexport", "silver_header", "silver_item")
    layers.change({"status_log": ST.reexport_entries(layers.read("silver_header"), inp.member_keys, RUN_TS)})
    return layers.read("silver_header")


def export_to_queue_q(spark: SparkSession, folder: str) -> DataFrame:
    """The outbox after one export run."""
    inp = Inputs(spark, folder)
    layers = inp.layers("export", "silver_header", "silver_item")
    export_to_queue(layers, inp.code_tables, EXPORT)
    return read_outbox(spark, layers.outbox_path)


def queue_delivery_external(spark: SparkSession, folder: str) -> DataFrame:
    """Export once, then deliver the outbox to a document store through a Spark data
    source (a JSON-lines store in the workspace here), twice; the store is read back and
    holds every message once."""
    inp = Inputs(spark, folder)
    layers = inp.layers("store", "silver_header", "silver_item")
    export_to_queue(layers, inp.code_tables, EXPORT)
    store = f"{layers.root}/document_store"
    outbox = read_outbox(spark, layers.outbox_path)
    deliver_to_store(outbox, "json", {"path": store})
    deliver_to_store(outbox, "json", {"path": store}, spark.read.json(store).select("_id"))
    return spark.read.json(store)


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every status change of each claim through a promotion and an export."""
    inp = Inputs(spark, folder)
    layers = inp.layers("history", "bronze_lines", "silver_header", "silver_item")
    promote_to_silver(layers, RUN_TS)
    export_to_queue(layers, inp.code_tables, EXPORT)
    return ST.status_history(spark.table(layers.name("status_log")))


def export_summary_q(spark: SparkSession, folder: str) -> DataFrame:
    """Processed and failed claims of one export run."""
    inp = Inputs(spark, folder)
    layers = inp.layers("export", "silver_header", "silver_item")
    report = export_to_queue(layers, inp.code_tables, EXPORT)
    return export_summary(spark.read.parquet(report.outcomes_path))


# --- ingest and promotion ------------------------------------------------------------------


def ingest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after one incremental ingest."""
    inp = Inputs(spark, folder)
    layers = inp.layers("ingest", "bronze_lines", "ingest_log")
    ingest_incremental(layers, inp.claim_lines, INGEST)
    return layers.read("bronze_lines")


def key_list_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after one targeted ingest of the listed members' lines."""
    inp = Inputs(spark, folder)
    layers = inp.layers("keys", "bronze_lines", "ingest_log")
    ingest_keys(layers, inp.claim_lines, inp.member_keys)
    return layers.read("bronze_lines")


def backfill_catch_up_q(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after catching the backfill up to the run time."""
    inp = Inputs(spark, folder)
    layers = inp.layers("backfill", "bronze_lines", "ingest_log")
    backfill_catch_up(layers, inp.claim_lines, INGEST)
    return layers.read("bronze_lines")


def ingest_by_mode_q(spark: SparkSession, folder: str) -> DataFrame:
    """Four ingest calls in a row, with the key list and backfill settings on or off: what each read and merged."""
    inp = Inputs(spark, folder)
    layers = inp.layers("modes", "bronze_lines", "ingest_log")
    rows = []
    for call, (by_keys, backfill) in enumerate([(True, True), (True, False), (False, True), (False, False)], 1):
        r = ingest_by_mode(layers, inp.claim_lines, INGEST, inp.member_keys if by_keys else None, backfill)
        rows.append((call, r.mode, r.lo, r.hi, r.count, r.outcome, r.inserted, r.replaced))
    return spark.createDataFrame(
        rows,
        "call int, mode string, window_start timestamp, window_end timestamp, data_count bigint, outcome string, "
        "inserted bigint, replaced bigint",
    )


def keep_line_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each claim line with its period of validity, after two runs."""
    inp = Inputs(spark, folder)
    layers = inp.layers("versions", expected=inp.claim_lines)
    keep_versions(layers, inp.claim_lines)
    keep_versions(layers, inp.claim_lines_later)
    return read_versions(layers)


def promote_to_silver_q(spark: SparkSession, folder: str) -> DataFrame:
    """Silver headers after one promotion of bronze (items are written as well)."""
    inp = Inputs(spark, folder)
    layers = inp.layers("promote", "bronze_lines", "silver_header", "silver_item")
    promote_to_silver(layers, RUN_TS)
    return layers.read("silver_header")


def end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    """The queue records of one whole run: ingest, promote, export."""
    inp = Inputs(spark, folder)
    layers = inp.layers("e2e", "bronze_lines", "ingest_log", "silver_header", "silver_item")
    run_chain(layers, inp.claim_lines, inp.code_tables, INGEST, EXPORT)
    return read_outbox(spark, layers.outbox_path)


def two_days(inp: Inputs) -> tuple[Layers, ExportReport]:
    """The chain run on two successive days; the source holds later lines too on the second."""
    layers = inp.layers("days", "bronze_lines", "ingest_log", "silver_header", "silver_item")
    run_chain(layers, inp.claim_lines, inp.code_tables, INGEST, EXPORT)
    next_day = RUN_TS + timedelta(days=1)
    source = inp.claim_lines.unionByName(inp.claim_lines_later)
    return layers, run_chain(layers, source, inp.code_tables, replace(INGEST, run_ts=next_day), replace(EXPORT, run_ts=next_day))


def next_day_run(spark: SparkSession, folder: str) -> DataFrame:
    """The queue records that a second day's run adds, when the source holds later lines too."""
    layers, second = two_days(Inputs(spark, folder))
    return read_outbox(spark, layers.outbox_path).where(F.col("batchId") == second.batch_id)


def clear_old_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Two days' runs, compacted; then, per table, how many files of earlier versions a clean-up deletes."""
    layers, _ = two_days(Inputs(spark, folder))
    layers.compact()
    tables = ["bronze_lines", "silver_header", "silver_item", "ingest_log", "outbox"]
    held = lambda t: (read_outbox(spark, layers.outbox_path) if t == "outbox" else layers.read(t)).count()
    before = {t: held(t) for t in tables}
    deleted = layers.clear_old_versions()
    rows = [(t, before[t], held(t), sum(f"/{t}/" in path for path in deleted), layers.left_over(t)) for t in tables]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, files_deleted bigint, files_left_over bigint"
    )


def erase_members_q(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each table go when the members on the key lists are erased."""
    inp = Inputs(spark, folder)
    layers = inp.layers("erase", *ERASED_TABLES[:3])
    append_records(inp.table("outbox"), layers.outbox_path)
    return erase_members(layers, inp.member_keys)


def masked_test_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze lines of a copy of the lake that has stand-ins for members and practitioners."""
    inp = Inputs(spark, folder)
    copy = new_workspace(spark, "masked")
    own = {t: getattr(inp, t) for t in ("bronze_lines", "silver_header", "silver_item", "member_keys")}
    copy_masked({**own, "outbox": inp.table("outbox")}, copy)
    return Inputs(spark, copy).bronze_lines


def resend_relabelled_claims_q(spark: SparkSession, folder: str) -> DataFrame:
    """The new documents of delivered claims that show a label with stray spaces; they are reopened."""
    inp = Inputs(spark, folder)
    layers = inp.layers("relabel", "silver_header", "silver_item")
    corrected = without_stray_spaces(inp.code_tables)
    return resend_relabelled_claims(layers, inp.code_tables, corrected, f"{layers.root}/code_tables", EXPORT)


def rebuild_after_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's status and number of items after rebuilding empty tables from the source and the outbox."""
    inp = Inputs(spark, folder)
    layers = inp.layers("rebuild", expected=inp.claim_lines)
    append_records(inp.table("outbox"), layers.outbox_path)
    rebuild_layers(layers, inp.claim_lines, INGEST)
    items = layers.read("silver_item").groupBy(S.CLAIM_KEY).agg(F.count(F.lit(1)).alias("items"))
    return layers.read("silver_header").join(items, S.CLAIM_KEY, "left").select(
        S.CLAIM_KEY, S.STATUS, F.coalesce("items", F.lit(0)).cast("long").alias("item_count")
    )


def reprocess_quarantine_q(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after merging the quarantined lines that a later extract holds with their keys."""
    inp = Inputs(spark, folder)
    layers = inp.layers("reprocess", "bronze_lines")
    layers.append("quarantine", quarantine_null_keys(inp.claim_lines))
    reprocess_quarantine(layers, inp.claim_lines_later)
    return layers.read("bronze_lines")


# --- reports ---------------------------------------------------------------------------------


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the current extract, bronze, claims in bronze and pending headers."""
    inp = Inputs(spark, folder)
    extract = X.extract_incremental(inp.claim_lines, incremental_mark(inp), RUN_TS)
    return R.layer_counts(extract, inp.bronze_lines, inp.silver_header)


def claim_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and claims per processing status of both silver tables."""
    inp = Inputs(spark, folder)
    return R.claim_status_report(inp.silver_header, inp.silver_item)


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Silver items whose claim has no header."""
    inp = Inputs(spark, folder)
    return R.orphan_items(inp.silver_header, inp.silver_item)


def failed_claims_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failed claims with the cause that explains them."""
    inp = Inputs(spark, folder)
    return R.failed_claims_report(inp.silver_header, inp.silver_item, inp.codes())


def landing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts of the landing batch per validation rule."""
    return R.landing_quality_report(Inputs(spark, folder).claim_lines)


def header_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose claim-level columns disagree between their lines."""
    return R.header_conflicts(Inputs(spark, folder).claim_lines)


def late_line_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Source lines behind the incremental mark that bronze lacks."""
    inp = Inputs(spark, folder)
    return R.late_line_sweep(inp.claim_lines, inp.bronze_lines, incremental_mark(inp))


def line_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions and copies per source line."""
    return R.line_version_history(Inputs(spark, folder).claim_lines)


def landing_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed and unchanged lines of the landing batch against bronze."""
    inp = Inputs(spark, folder)
    return R.landing_change_summary(inp.claim_lines, inp.bronze_lines)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose bronze and silver disagree."""
    inp = Inputs(spark, folder)
    return R.reconcile_layers(inp.bronze_lines, inp.silver_header, inp.silver_item)


def promotion_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Silver items a promotion would write, without writing anything."""
    inp = Inputs(spark, folder)
    _, items, _ = promoted(inp.bronze_lines, inp.silver_header, inp.silver_item, RUN_TS)
    return items


def export_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim an export would take: whether it fails, why, and its document."""
    inp = Inputs(spark, folder)
    return claim_outcomes(inp.silver_header, inp.silver_item, inp.codes(), EXPORT)


def duplicate_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Services billed under more than one claim."""
    return R.duplicate_billing(Inputs(spark, folder).claim_lines)


def ingest_window_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Logged extraction windows against the source lines they cover."""
    inp = Inputs(spark, folder)
    return R.ingest_window_audit(inp.ingest_log, inp.claim_lines)


def claim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every document version sent per claim."""
    return V.claim_history(Inputs(spark, folder).table("outbox"))


def load_sent_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The newest document sent per claim, as flat rows."""
    return V.load_sent_documents(Inputs(spark, folder).table("outbox"))


def delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how long claims wait from their first load to their first document."""
    inp = Inputs(spark, folder)
    return V.delivery_delay(inp.claim_lines, inp.table("outbox"))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose delivery disagrees with silver."""
    inp = Inputs(spark, folder)
    return V.delivery_audit(inp.silver_header, inp.silver_item, inp.table("outbox"))
