"""Access to the declared warehouse tables in a store, created and seeded on demand."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starchart.errors import OutOfOrderError
from starchart.files import HadoopFileSystem
from starchart.functions.temporal import as_utc
from starchart.operators.bloom import bloom_semi_join
from starchart.operators.merge import INSERTED, OPENED
from starchart.schema import (
    AUDIT_TABLES,
    DIMENSIONS,
    JOURNAL,
    QUALITY_REPORTS,
    STAGING_TABLES,
    STAR_TABLES,
    Table,
)
from starchart.scratch import new_scratch_path
from starchart.session import map_concurrently
from starchart.sources.deliveries import run_label, run_label_column
from starchart.sources.store import Draft, TableStore
from starchart.sources.tables import Star, plain_table_path, create_report_df

ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES, *AUDIT_TABLES)

_LATEST_RUN = "latest_run"
# A batch is considered small when the table-to-batch row ratio exceeds this value.
_SMALL_BATCH = 10


def table_stats_exprs(table: Table) -> dict[str, str]:
    """Return SQL aggregates for the stats recorded on each write, so later steps avoid a scan."""
    exprs = {"rows": "count(*)"}
    if table.natural_key:
        exprs["last_key"] = f"coalesce(max({table.primary_key}), 0)"
    if table.unknown_member:
        exprs["unknown_rows"] = f"count_if({table.is_unknown_member})"
    return exprs


def compute_table_stats(table: Table, rows: DataFrame) -> dict[str, int]:
    """Evaluate ``table_stats_exprs`` on a DataFrame without writing it."""
    exprs = (f"{expr} AS {name}" for name, expr in table_stats_exprs(table).items())
    return rows.selectExpr(*exprs).first().asDict()


def with_unknown_member(
    table: Table, dimension: DataFrame, last_key: int, load_time: datetime
) -> DataFrame:
    """Append the unknown member to a dimension, using the next surrogate key."""
    generated = {table.primary_key: last_key + 1, "effective_from": as_utc(load_time)}
    member = [{**table.unknown_member, **generated}.get(name) for name in table.columns]
    return dimension.unionByName(
        create_report_df(dimension.sparkSession, [member], table.ddl)
    )


class Warehouse:
    """The staging, star schema and audit tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at ``root``, or create one in the shared scratch folder."""
        self.spark = spark
        self.store = TableStore(spark, root or new_scratch_path(spark, "warehouse"))
        self.root = self.store.root
        self.alert_folder = f"{self.root}/alerts"

    def read(self, table: Table) -> DataFrame:
        """Read the published rows of a table."""
        return self.store.read(table.qualified_name)

    def star(self) -> Star:
        """Read the published dimension and fact tables."""
        return Star(*map(self.read, STAR_TABLES))

    def figure(self, table: Table, name: str) -> int:
        """Return a statistic of a published staging or star table, or 0 if it was not recorded."""
        *_, latest_stats = self.store.figures(table.qualified_name).values()
        return latest_stats.get(name, 0)

    def is_overtaken(self, load_time: datetime) -> bool:
        """Return whether a run with a later load time has already modified the star schema."""
        latest_run = self.store.progress(_LATEST_RUN)
        return latest_run is not None and as_utc(load_time) < datetime.fromisoformat(
            latest_run
        )

    def require_in_order(self, load_time: datetime) -> None:
        """Reject an out-of-order load time, which would close SCD2 versions before they start."""
        if self.is_overtaken(load_time):
            latest_run = self.store.progress(_LATEST_RUN)
            raise OutOfOrderError(
                f"run {run_label(load_time)} is older than the run {latest_run}"
            )

    def commit(
        self,
        load_time: datetime,
        star_drafts: Sequence[Draft],
        audit_drafts: Sequence[Draft],
    ) -> None:
        """Publish a step's star schema changes and audit table entries in one commit."""
        label = run_label(load_time)
        self.store.publish(
            star_drafts, audit_drafts, label, progress={_LATEST_RUN: label}
        )

    def has_finished(self, load_time: datetime) -> bool:
        """Return whether the run with this load time reached the quality gate, pass or fail."""
        reports_table = QUALITY_REPORTS.qualified_name
        return reports_table in self.store and run_label(
            load_time
        ) in self.store.figures(reports_table)

    def write(self, table: Table, rows: DataFrame, **conditions: str) -> Draft:
        """Write a table's next version as an unpublished draft, cast to its declared schema.

        In addition to ``table_stats_exprs``, the draft records how many rows match each named SQL
        condition. Conditions may reference columns that the table does not store.
        """
        return self._write(table, rows, conditions)

    def write_merge(
        self,
        table: Table,
        batch_keys: DataFrame,
        batch_row_count: int,
        merge: Callable[[DataFrame], DataFrame],
        **conditions: str,
    ) -> Draft:
        """Write the result of a merge like ``write``, at a cost proportional to the batch size.

        A batch that is small relative to the table is merged only with rows matching its natural
        keys and written as an incremental revision. A merge that assigns surrogate keys must
        therefore be given the table's maximum key. The draft also records the ``inserted`` row
        count, and its table stats cover the whole table.
        """
        conditions["inserted"] = f"action IN ('{INSERTED}', '{OPENED}')"
        prior_stats = {
            name: self.figure(table, name) for name in table_stats_exprs(table)
        }
        if batch_row_count * _SMALL_BATCH >= prior_stats["rows"]:
            return self._write(table, merge(self.read(table)), conditions)
        if table.unknown_member:
            conditions["new_unknown"] = (
                f"{conditions['inserted']} AND {table.is_unknown_member}"
            )
        draft = self._write(
            table, merge(bloom_semi_join(self.read(table), batch_keys)), conditions
        )
        table_stats = {
            "rows": prior_stats["rows"] + draft.figures["inserted"],
            "last_key": max(prior_stats["last_key"], draft.figures["last_key"]),
            "unknown_rows": prior_stats.get("unknown_rows", 0)
            + draft.figures.get("new_unknown", 0),
        }
        return replace(
            draft, figures={**draft.figures, **table_stats}, revises=table.natural_key
        )

    def write_journal(
        self, load_time: datetime, step: str, event_counts: Mapping[str, int]
    ) -> Draft:
        """Write a journal draft for one step of a run, with one entry per event."""
        entries = [
            (as_utc(load_time), event, None, count)
            for event, count in event_counts.items()
        ]
        rows = create_report_df(self.spark, entries, JOURNAL.ddl).coalesce(1)
        return replace(self.store.write(JOURNAL.qualified_name, rows), step=f"/{step}")

    def has_journal(self, load_time: datetime, step: str) -> bool:
        """Return whether the journal already has entries for this run and step."""
        return f"{run_label(load_time)}/{step}" in self.store.figures(
            JOURNAL.qualified_name
        )

    def write_per_run(
        self, table: Table, rows: DataFrame, load_times: Sequence[datetime]
    ) -> list[Draft]:
        """Write the rows of several runs in one pass, returning one draft per ``delivered_at``."""
        if len(load_times) == 1:
            return [self.write(table, rows)]
        run_conditions = {
            run_label(time): f"run = '{run_label(time)}'" for time in load_times
        }
        labelled_df = rows.withColumn("run", run_label_column("delivered_at"))
        combined = self._write(table, labelled_df, run_conditions, ["run"])
        empty = _empty_draft(table)

        def get_partition_draft(label: str) -> Draft:
            row_count = combined.figures[label]
            folder = f"{combined.folder}/run={label}" if row_count else None
            return replace(empty, folder=folder, figures={"rows": row_count})

        return list(map(get_partition_draft, run_conditions))

    def adopt(self, folder: str, tables: Sequence[Table], copy: bool = True) -> None:
        """Import plain Parquet tables from an existing warehouse, preserving their keys.

        If ``copy`` is False, the tables are read in place until a step replaces them, so the source
        files must remain available until then. The source files are never modified.
        """

        def import_table(table: Table) -> Draft:
            path = HadoopFileSystem(self.spark, folder).qualified(
                plain_table_path(folder, table)
            )
            rows = self.spark.read.schema(table.ddl).parquet(path)
            if copy:
                return self.write(table, rows)
            return Draft(
                table.qualified_name,
                rows.schema,
                path,
                compute_table_stats(table, rows),
            )

        self.require_unfilled(tables)
        self.store.publish(map_concurrently(self.spark, import_table, tables))

    def require_unfilled(self, tables: Sequence[Table]) -> None:
        """Raise ``FileExistsError`` if any table has rows other than its unknown member."""
        for name in (table.qualified_name for table in tables):
            part_stats = self.store.figures(name).values() if name in self.store else ()
            if any(
                stats["rows"] > stats.get("unknown_rows", 0) for stats in part_stats
            ):
                raise FileExistsError(f"{self.root} already has rows in {name}")

    def initialise(self, load_time: datetime) -> None:
        """Create missing tables and seed missing unknown members. This is idempotent.

        The unknown patient is effective from ``load_time``.
        """
        missing_tables = [
            table for table in ALL_TABLES if table.qualified_name not in self.store
        ]
        if missing_tables:
            for namespace in {table.namespace for table in missing_tables}:
                self.store.files.make_folder(f"{self.root}/{namespace}")
            self.store.publish(map(_empty_draft, missing_tables))

        def seed_unknown_member(table: Table) -> Draft:
            rows = self.read(table)
            last_key = self.figure(table, "last_key")
            return self.write(
                table, with_unknown_member(table, rows, last_key, load_time)
            )

        unseeded = [
            table for table in DIMENSIONS if not self.figure(table, "unknown_rows")
        ]
        if unseeded:
            self.store.publish(
                map_concurrently(self.spark, seed_unknown_member, unseeded)
            )

    def register_views(self, prefix: str = "") -> None:
        """Register each table's current snapshot as a SQL view, e.g. ``<prefix>dw.dim_patient``."""
        for table in ALL_TABLES:
            self.store.register_view(table.qualified_name, prefix)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        conditions: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> Draft:
        count_exprs = {
            name: f"count_if({condition})" for name, condition in conditions.items()
        }
        stats_exprs = table_stats_exprs(table) | count_exprs
        metrics = (
            F.expr(f"{aggregate} AS `{name}`")
            for name, aggregate in stats_exprs.items()
        )
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
        observation = Observation()
        output_df = rows.observe(observation, *metrics).selectExpr(
            *cast_exprs, *partition_by
        )
        draft = self.store.write(table.qualified_name, output_df, partition_by)
        return replace(draft, figures=observation.get)


def _empty_draft(table: Table) -> Draft:
    stats = dict.fromkeys(table_stats_exprs(table), 0)
    return Draft(table.qualified_name, StructType.fromDDL(table.ddl), figures=stats)
