"""Bronze and silver layers as catalog tables that keep changes beside what they change.

Spark's built-in Parquet tables cannot MERGE or UPDATE in place. A claim table is therefore
partitioned by change number: its first partition holds the table as last compacted, and every
job adds one partition with only the rows it writes. Reading merges them: of each key, the rows
of the latest change count. Status changes aren't written to the claim tables at all. They are
appended to a status log, and a row's current status is what the log made of the stored one.
So a job writes in proportion to its batch, whatever the tables hold. `compact` folds all
changes into a new first partition.

Adding a partition is one catalog call, and folders are never written twice: plans that are
still reading keep their files, and a job that stops before that call leaves the table as it was.

The claim tables are bucketed by claim key and every change is written with the same bucketing,
so merging changes, grouping a claim's rows and joining headers, items, lines and statuses on the
claim key read co-located buckets instead of shuffling the tables.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlake import schema as S
from claimlake.functions.text import from_micros, utc
from claimlake.operators.outbox import create_outbox
from claimlake.operators.status import HEADER, ITEM, with_statuses


ROWS_PER_BUCKET = 60_000


def quarantine_schema() -> T.StructType:
    return T.StructType([*S.line_schema().fields, T.StructField("reason", T.StringType())])


def bucket_count(*tables: DataFrame) -> int:
    """Buckets for claim tables of this size: one per 60,000 rows of the largest, at least 16.

    A task joins and sorts one bucket, so its memory then stays the same however many claims there are."""
    return max([16, *(-(-table.count() // ROWS_PER_BUCKET) for table in tables)])


class Layers:
    """The pipeline's tables: bronze lines, run log and quarantine in the bronze database;
    claim headers, items and their status log in the silver database; the outbound queue as a folder."""

    TABLES = {
        "bronze_lines": ("bronze", S.line_schema),
        "ingest_log": ("bronze", S.log_schema),
        "quarantine": ("bronze", quarantine_schema),
        "line_versions": ("bronze", S.line_schema),
        "silver_header": ("silver", S.header_schema),
        "silver_item": ("silver", S.item_schema),
        "claim_documents": ("silver", S.document_schema),
        "status_log": ("silver", S.status_log_schema),
    }
    # The key whose rows a later change replaces. The other tables are appended to.
    MERGED = {
        "bronze_lines": S.LINE_KEY,
        "silver_header": [S.CLAIM_KEY],
        "silver_item": [S.CLAIM_KEY],
        "claim_documents": [S.CLAIM_KEY],
    }
    CHANGED = [*MERGED, "line_versions", "status_log"]  # partitioned by change number and bucketed by claim key
    PARTS = {"silver_header": HEADER, "silver_item": ITEM}
    SWITCH, REQUEUED, OUTBOX, OPEN_BATCH = (f"claimlake.{name}" for name in ("switch", "requeued", "outbox", "export"))
    VIEWS = {
        "header_view": ("bronze", "bronze_lines", [S.CLAIM_KEY, *S.HEADER_FACTS]),
        "item_view": ("bronze", "bronze_lines", S.ITEM_PROJECTION),
    }

    def __init__(
        self, spark: SparkSession, root: str, bronze_db: str = "bronze", silver_db: str = "silver", buckets: int = 16
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.databases = {"bronze": bronze_db, "silver": silver_db}
        self.buckets = buckets
        self.made: list[str] = []
        # Joins on claim key and line number may then use buckets of the claim key alone.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")

    @property
    def outbox_path(self) -> str:
        """The outbox folder: the first one, unless a job wrote another in its place."""
        return self.note("status_log", self.OUTBOX) or f"{self.root}/outbox/v-0"

    def name(self, table: str) -> str:
        layer = self.TABLES[table][0] if table in self.TABLES else self.VIEWS[table][0]
        return f"`{self.databases[layer]}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table_folder(self, table: str) -> str:
        return f"{self.root}/{self.TABLES[table][0]}/{table}"

    def new_folder(self, place: str) -> str:
        """A folder under place that no other job uses; clear_old_versions may remove it."""
        folder = f"{place}/v-{uuid.uuid4().hex}"
        self.made.append(folder)
        return folder

    def create(self, tables: Mapping[str, DataFrame] | None = None) -> None:
        """Create both databases and every missing table, empty or from the given contents."""
        tables = dict(tables or {})
        for db in self.databases.values():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
        for table, (_, schema) in self.TABLES.items():
            if self.exists(table):
                continue
            folder = self.stage(table, tables[table]) if table in tables else self.new_folder(self.table_folder(table))
            columns, place, layout = S.ddl([(f.name, f.dataType.simpleString()) for f in schema().fields]), folder, ""
            if table in self.CHANGED:
                columns, place = f"{columns}, _change bigint", self.table_folder(table)
                layout = (
                    f"PARTITIONED BY (_change) CLUSTERED BY (`{S.CLAIM_KEY}`) SORTED BY (`{S.CLAIM_KEY}`) "
                    f"INTO {self.buckets} BUCKETS "
                )
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING parquet {layout}LOCATION '{place}'")
            if table in self.CHANGED and table in tables:
                self.switch(table, {"folder": folder, "change": 1, "whole": False})
        self.made.append(self.outbox_path)
        create_outbox(self.spark, self.outbox_path)

    # --- reading ---------------------------------------------------------------------------

    def changes(self, table: str) -> list[int]:
        """The table's change numbers, the compacted rows' first."""
        return sorted(int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect())

    def read(self, table: str) -> DataFrame:
        """The table's current rows."""
        columns = self.TABLES[table][1]().fieldNames()
        if table not in self.MERGED:
            return self.spark.table(self.name(table)).select(*columns)
        changes = self.changes(table) or [0]
        rows = self.spark.sql(self._current(table, [*columns, "_change"], changes[0], len(changes) > 1))
        if table in self.PARTS:
            later = [n for n in self.changes("status_log") if n > changes[0]]
            if later:
                log = self.spark.table(self.name("status_log")).where(F.col("_change") >= later[0])
                requeued = [(n, from_micros(at)) for n, at in json.loads(self.note("status_log", self.REQUEUED) or "[]")]
                rows = with_statuses(rows, log, self.PARTS[table], [r for r in requeued if r[0] > changes[0]])
        return rows.select(*columns)

    def _current(self, table: str, columns: list[str], first: int, changed: bool = True) -> str:
        """SQL of the rows whose key no later change holds. Rows with a NULL key part all stay."""
        name, keys = self.name(table), self.MERGED[table]
        picked = ", ".join(f"t.`{c}`" for c in columns)
        if not changed:
            return f"SELECT {picked} FROM {name} t WHERE t._change >= {first}"
        listed, same = ", ".join(f"`{k}`" for k in keys), " AND ".join(f"t.`{k}` = c.`{k}`" for k in keys)
        latest = f"SELECT {listed}, max(_change) AS _latest FROM {name} WHERE _change > {first} GROUP BY {listed}"
        return (
            f"SELECT {picked} FROM {name} t LEFT JOIN ({latest}) c ON {same} "
            f"WHERE t._change >= {first} AND (c._latest IS NULL OR t._change = c._latest)"
        )

    def register_views(self) -> list[str]:
        """Create or replace the header and item projections of bronze as catalog views."""
        names = []
        for view, (_, table, columns) in self.VIEWS.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {self._current(table, columns, min(self.changes(table), default=0))}")
            names.append(view)
        return names

    # --- writing ---------------------------------------------------------------------------

    def stage(self, table: str, content: DataFrame) -> str:
        """Write rows of the table to a new folder and return it; the table is unchanged."""
        folder = self.new_folder(self.table_folder(table))
        rows = content.select(*self.TABLES[table][1]().fieldNames())
        if table not in self.CHANGED:
            rows.write.parquet(folder)
            return folder
        staging = f"`{self.databases[self.TABLES[table][0]]}`.`_stage_{uuid.uuid4().hex}`"
        (
            rows.repartition(self.buckets, S.CLAIM_KEY)  # each task then writes one bucket's file
            .write.format("parquet")
            .bucketBy(self.buckets, S.CLAIM_KEY)
            .sortBy(S.CLAIM_KEY)
            .option("path", folder)
            .saveAsTable(staging)
        )
        self.spark.sql(f"DROP TABLE {staging}")
        return folder

    def change(self, tables: Mapping[str, DataFrame], requeued_at: datetime | None = None) -> None:
        """Add rows to several tables as one change. In a merged table they replace all rows of their keys.

        With requeued_at, all rows in status Processing return to Pending first."""
        self.commit(self.stages(tables, requeued_at=requeued_at))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Write every table's next state as a whole, then switch them together."""
        self.commit(self.stages(tables, whole=True))

    def compact(self, *tables: str) -> None:
        """Fold all changes of the given tables, or of all merged ones, into new first partitions."""
        self.finish_switch()
        self.replace({t: self.read(t) for t in tables or self.MERGED})

    def stages(self, tables: Mapping[str, DataFrame], whole: bool = False, requeued_at: datetime | None = None) -> dict[str, dict]:
        """Write rows of several tables as one change, for commit to take in."""
        number = 1 + max(n for t in self.CHANGED for n in self.changes(t)[-1:] or [0])
        steps = {t: {"folder": self.stage(t, rows), "change": number, "whole": whole} for t, rows in tables.items()}
        if requeued_at:
            steps["status_log"]["requeued"] = (utc(requeued_at) - from_micros(0)) // timedelta(microseconds=1)
        return steps

    def commit(self, steps: Mapping[str, dict]) -> None:
        """Make the staged folders part of their tables.

        While there are several, the status log carries a note of them all; finish_switch
        completes a switch that stopped halfway."""
        if len(steps) > 1:
            self.set_note("status_log", self.SWITCH, json.dumps(dict(steps)))
        for table, step in steps.items():
            self.switch(table, step)
        if len(steps) > 1:
            self.set_note("status_log", self.SWITCH, "")

    def switch(self, table: str, step: dict) -> None:
        """Take one staged folder into its table; repeating it changes nothing."""
        if table == "outbox":
            return self.set_note("status_log", self.OUTBOX, step["folder"])
        name, folder, number = self.name(table), step["folder"], step["change"]
        if table not in self.CHANGED:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        else:
            if "requeued" in step:
                requeued = json.loads(self.note(table, self.REQUEUED) or "[]")
                if [number, step["requeued"]] not in requeued:
                    self.set_note(table, self.REQUEUED, json.dumps([*requeued, [number, step["requeued"]]]))
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (_change={number}) LOCATION '{folder}'")
            old = [f"PARTITION (_change={n})" for n in self.changes(table) if n < number] if step["whole"] else []
            if old:
                self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(old)}")
        self.spark.catalog.refreshTable(name)

    def finish_switch(self) -> None:
        """Complete a switch of several tables that stopped halfway; jobs start with this."""
        if steps := self.note("status_log", self.SWITCH):
            self.commit(json.loads(steps))

    def append(self, table: str, rows: DataFrame) -> None:
        rows.select(*self.TABLES[table][1]().fieldNames()).write.insertInto(self.name(table))

    def note(self, table: str, key: str) -> str:
        """A short text kept with a table for the next job; empty if there is none."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return next((value for name, value in properties if name == key), "")

    def set_note(self, table: str, key: str, text: str) -> None:
        escaped = text.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('{key}' = '{escaped}')")

    # --- storage ---------------------------------------------------------------------------

    def needed_folders(self) -> set[str]:
        """The folders of all current rows, of a stopped switch and of an open export."""
        described = []
        for table in self.TABLES:
            parts = [f"PARTITION (_change={n})" for n in self.changes(table)] if table in self.CHANGED else [""]
            described += [self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)} {part}").collect() for part in parts]
        current = {next(r["data_type"] for r in rows if r["col_name"] == "Location") for rows in described}
        stopped = json.loads(self.note("status_log", self.SWITCH) or "{}").values()
        batch = self.note("status_log", self.OPEN_BATCH)
        open_export = {self.export_folder(batch)} if batch else set()
        return {_plain(f) for f in {*current, *(step["folder"] for step in stopped), self.outbox_path, *open_export}}

    def export_folder(self, batch_id: str) -> str:
        return f"{self.root}/exports/{batch_id}"

    def clear_old_versions(self) -> list[str]:
        """Delete the files that nothing needs any more, and return their paths.

        Only folders that this object made are looked at, and in these only files that Spark wrote."""
        needed = self.needed_folders()
        old = [f for f in self.made if _plain(f) not in needed]
        self.made = [f for f in self.made if _plain(f) in needed]
        deleted = []
        for folder in old:
            for path, store in self._files(folder):
                if path.getName().startswith(("part-", "_SUCCESS", ".part-", "._SUCCESS")):
                    store.delete(path, False)
                    deleted.append(_plain(path.toString()))
        return deleted

    def left_over(self, table: str) -> int:
        """How many data files of a table are stored that nothing needs."""
        needed = self.needed_folders()
        place = f"{self.root}/outbox" if table == "outbox" else self.table_folder(table)
        files = [_plain(path.toString()) for path, _ in self._files(place) if path.getName().startswith("part-")]
        return sum(not any(file.startswith(f"{folder}/") for folder in needed) for file in files)

    def _files(self, folder: str):
        """Every file below a folder, with its file system."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        place = hadoop.Path(folder)
        store = place.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        found = []
        if store.exists(place):
            listed = store.listFiles(place, True)
            while listed.hasNext():
                found.append((listed.next().getPath(), store))
        return found

    def drop(self) -> None:
        """Drop the views, tables and databases this object manages, and nothing else.

        The tables are external, so their folders stay on storage."""
        for view in self.VIEWS:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name(view)}")
        for table in self.TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        for db in self.databases.values():
            self.spark.sql(f"DROP DATABASE IF EXISTS `{db}`")


def _plain(folder: str) -> str:
    """A local path without its scheme, so that both spellings compare equal."""
    return re.sub("^file:/+", "/", folder)
