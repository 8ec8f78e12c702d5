"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a folder deletes the old data before the new data
is durable. Every write therefore goes to a new folder, and a small versioned manifest lists the
folders of each table. Publishing commits the next manifest with a single rename: readers see all
tables of a step change atomically, and partial output from an interrupted job is never referenced.

A small change to a large table is published as a *revision*: a part whose rows replace all earlier
rows with the same key (merge-on-read). Reads slow down as revisions accumulate, until ``compact``
is run.

A store supports one writer at a time. It never deletes data; see ``obsolete_folders``.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starchart.errors import NotLoadedError
from starchart.files import HadoopFileSystem, write_parquet
from starchart.operators.bloom import bloom_anti_join
from starchart.scratch import new_scratch_path
from starchart.session import map_concurrently

MANIFESTS = "_manifests"


@dataclasses.dataclass(frozen=True)
class Draft:
    """An uncommitted write that is not yet visible to readers of the table.

    Attributes:
        table: The target table.
        schema: The schema of the data.
        folder: The data location, relative to the store or as a full URI; None if there are no rows.
        figures: JSON-serializable statistics that are published with the data.
        revises: The upsert key columns. If empty, the draft replaces the whole table.
        step: A label suffix that distinguishes the parts one run appends to the table.
    """

    table: str
    schema: StructType
    folder: str | None = None
    figures: Mapping[str, object] = dataclasses.field(default_factory=dict)
    revises: Sequence[str] = ()
    step: str = ""


class TableStore:
    """Tables under one root folder. ``namespace.table`` is stored in subfolder ``namespace``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._number = 0
        self._manifest: dict = {"tables": {}, "progress": {}}
        if self.files.exists(f"{self.root}/{MANIFESTS}"):
            for name in self.files.names(f"{self.root}/{MANIFESTS}")[-1:]:
                self._number = int(name.removesuffix(".json"))
                self._manifest = json.loads(
                    self.files.read_text(f"{self.root}/{MANIFESTS}/{name}")
                )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def read(self, table: str) -> DataFrame:
        """Read a table from this store's snapshot.

        The snapshot contains what was published when the store was opened, plus its own commits.
        Tables read from one store are therefore mutually consistent, even during a concurrent load.
        """
        entry = self._entry(table)
        schema = StructType.fromJson(entry["schema"])
        return self._scan_revised(schema, self._folders(table), entry.get("key"))

    def read_after(self, draft: Draft) -> DataFrame:
        """Preview a table as it would be after this draft has replaced or revised it."""
        existing_folders = (
            self._folders(draft.table) if draft.revises and draft.table in self else []
        )
        return self._scan_revised(
            draft.schema, [*existing_folders, draft.folder], draft.revises
        )

    def figures(self, table: str) -> dict[str, Mapping[str, object]]:
        """Return the statistics for each part of a table, keyed by part label."""
        return {
            label: part["figures"]
            for label, part in self._entry(table)["parts"].items()
        }

    def progress(self, name: str, default: object = None) -> object:
        """Return the last progress value published under this name, e.g. a stream's batch id."""
        return self._manifest["progress"].get(name, default)

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Draft:
        """Write rows as an unpublished draft, partitioned by ``partition_by``."""
        folder = f"{table.replace('.', '/')}/{uuid.uuid4().hex}"
        write_parquet(rows, self._path(folder), partition_by, dense=True)
        return Draft(table, rows.schema, folder)

    def write_revision(
        self, table: str, rows: DataFrame, key_cols: Sequence[str]
    ) -> Draft:
        """Write a draft that replaces all rows for the keys it contains; other keys are kept."""
        return dataclasses.replace(self.write(table, rows), revises=key_cols)

    def write_all(self, dfs_by_table: Mapping[str, DataFrame]) -> list[Draft]:
        """Write drafts for several tables concurrently."""
        return map_concurrently(
            self.spark, self.write, dfs_by_table, dfs_by_table.values()
        )

    def read_draft(self, draft: Draft) -> DataFrame:
        """Read a draft so that it can be audited before it is published."""
        return self._scan(draft.schema, [draft.folder] if draft.folder else [])

    def publish(
        self,
        replace: Iterable[Draft] = (),
        append: Iterable[Draft] = (),
        label: str = "",
        progress: Mapping[str, object] | None = None,
    ) -> None:
        """Commit drafts atomically, making them visible to readers.

        Args:
            replace: Drafts that overwrite their tables or, for revisions, the rows with matching
                keys.
            append: Drafts that are appended to their tables as the part named ``label``. An
                existing part with that name is overwritten, so reruns are idempotent.
            label: Identifies the run or batch.
            progress: JSON-serializable values to commit with the tables.

        Raises:
            FileExistsError: Another writer has published since this store was opened.
        """
        tables = dict(self._manifest["tables"])
        for draft in replace:
            base_entry = tables.get(draft.table, {}) if draft.revises else {}
            entry = _with_part(base_entry, f"{self._number + 1:012d}", draft)
            tables[draft.table] = entry | {"key": list(draft.revises)}
        for draft in append:
            tables[draft.table] = _with_part(
                tables.get(draft.table, {}), label + draft.step, draft
            )
        manifest = {
            "tables": tables,
            "progress": self._manifest["progress"] | dict(progress or {}),
        }
        temp_path = f"{self.root}/{MANIFESTS}/_{uuid.uuid4().hex}"
        self.files.write_text(temp_path, json.dumps(manifest))
        self.files.rename(
            temp_path, f"{self.root}/{MANIFESTS}/{self._number + 1:012d}.json"
        )
        self._number, self._manifest = self._number + 1, manifest

    def save(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return its stored rows."""
        self.publish([self.write(table, rows, partition_by)])
        return self.read(table)

    def compact(self) -> list[str]:
        """Rewrite each table that has revisions as a single part, and return the table names."""
        entries = self._manifest["tables"].items()
        revised_tables = [
            name
            for name, entry in entries
            if entry.get("key") and len(entry["parts"]) > 1
        ]
        drafts = self.write_all({name: self.read(name) for name in revised_tables})
        # A revision's statistics describe the whole table, so carry over the latest ones.
        self.publish(
            dataclasses.replace(
                draft, figures=[*self.figures(draft.table).values()][-1]
            )
            for draft in drafts
        )
        return revised_tables

    def obsolete_folders(self) -> list[str]:
        """List old versions and unpublished drafts, safe to delete once no job uses the store."""
        obsolete = []
        for table in self._manifest["tables"]:
            table_folder = table.replace(".", "/")
            if self.files.exists(self._path(table_folder)):
                versions = (
                    f"{table_folder}/{name}"
                    for name in self.files.names(self._path(table_folder))
                )
                active_folders = self._folders(table)
                obsolete += [
                    version
                    for version in versions
                    if not any(version in folder for folder in active_folders)
                ]
        return sorted(map(self._path, obsolete))

    def register_view(self, table: str, prefix: str = "") -> None:
        """Create or replace the view ``<prefix><namespace>.<name>`` over the current snapshot."""
        namespace, name = table.split(".")
        scans = [
            f"SELECT * FROM parquet.`{self._path(folder)}`"
            for folder in self._folders(table)
        ]
        query = " UNION ALL ".join(scans) or _empty_table_sql(self.read(table).schema)
        key_sql = ", ".join(self._entry(table).get("key", ()))
        if key_sql and len(scans) > 1:
            query = _merge_on_read_sql(
                scans, key_sql, ", ".join(self.read(table).columns)
            )
        database = f"`{prefix}{namespace}`"
        location = f"{self.root}/{namespace}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.`{name}` AS {query}")

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise NotLoadedError(f"{self.root} has no table {table}")
        return self._manifest["tables"][table]

    def _folders(self, table: str) -> list[str]:
        return [
            part["folder"]
            for part in self._entry(table)["parts"].values()
            if part["folder"]
        ]

    def _path(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _scan_revised(
        self, schema: StructType, folders: Sequence[str], key_cols: Sequence[str] | None
    ) -> DataFrame:
        if not key_cols or len(folders) < 2:
            return self._scan(schema, folders)
        base_df = self._scan(schema, folders[:1])
        revisions_df = self._scan(schema, folders[1:])
        folder_names = F.lit(
            ",".join(folder.rpartition("/")[2] for folder in folders[1:])
        )
        revision_index = F.find_in_set(
            F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)), folder_names
        )
        latest_df = (
            revisions_df.withColumn("_part", revision_index)
            .withColumn("_last", F.max("_part").over(Window.partitionBy(*key_cols)))
            .filter("_part = _last")
        )
        unchanged_df = bloom_anti_join(base_df, revisions_df.select(*key_cols))
        return unchanged_df.unionByName(latest_df.drop("_part", "_last"))

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spark.sql(_empty_table_sql(schema))
        df = self.spark.read.schema(schema).parquet(*map(self._path, folders))
        # Spark puts partition columns last, so restore the declared column order.
        return df if df.columns == schema.names else df.select(*schema.names)


def open_output_store(spark: SparkSession, output: str | None) -> TableStore:
    """Open the store at ``output``, or a new one in the scratch folder if no path is given."""
    return TableStore(spark, output or new_scratch_path(spark, "output"))


def _with_part(entry: Mapping[str, dict], label: str, draft: Draft) -> dict:
    part = {"folder": draft.folder, "figures": dict(draft.figures)}
    return {
        "schema": draft.schema.jsonValue(),
        "parts": {**entry.get("parts", {}), label: part},
    }


def _merge_on_read_sql(scans: Sequence[str], key_sql: str, columns_sql: str) -> str:
    revision_queries = (
        f"SELECT *, {index} AS _part FROM ({scan})"
        for index, scan in enumerate(scans[1:])
    )
    return f"""
        WITH revisions AS ({" UNION ALL ".join(revision_queries)})
        SELECT {columns_sql} FROM ({scans[0]}) LEFT ANTI JOIN revisions USING ({key_sql})
        UNION ALL
        SELECT {columns_sql}
        FROM (SELECT *, max(_part) OVER (PARTITION BY {key_sql}) AS _last FROM revisions)
        WHERE _part = _last"""


def _empty_table_sql(schema: StructType) -> str:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return f"SELECT {', '.join(null_exprs)} WHERE false"
