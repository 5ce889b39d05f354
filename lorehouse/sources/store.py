"""A directory of versioned Parquet tables with atomic commits.

Every write goes to a new directory `<table>/v<number>` and is committed once its manifest exists. Nothing is
overwritten or deleted, so a failed write leaves the table intact and active readers keep their snapshot.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lorehouse.session import get_rows_per_task
from lorehouse.sources.files import HadoopDirectory
from lorehouse.sources.scratch import new_scratch_path

MANIFEST = "_manifest.json"


class VersionedOutput:
    """The numbered version directories of a single output."""

    def __init__(self, parent: HadoopDirectory, name: str):
        self._parent = parent
        self._name = quote(name, safe="").replace(".", "%2E")

    def all(self) -> list[str]:
        """List all versions, including uncommitted ones, oldest first."""
        return [
            entry
            for entry in self._parent.names(self._name)
            if re.fullmatch(r"v\d{8}", entry)
        ]

    def unused(self) -> str:
        """Return the next version to write."""
        return (
            f"v{max((int(version[1:]) for version in self.all()), default=0) + 1:08d}"
        )

    def path(self, version: str) -> str:
        """Return the directory path of a version."""
        return self._parent.path_of(f"{self._name}/{version}")

    def finish(self, version: str, manifest: Mapping[str, Any]) -> None:
        """Commit a version by writing its manifest."""
        self._parent.create_json(f"{self._name}/{version}/{MANIFEST}", manifest)

    def manifests(self) -> Iterator[dict[str, Any]]:
        """Yield the manifests of committed versions, newest first."""
        for version in reversed(self.all()):
            if self._parent.exists(
                manifest_path := f"{self._name}/{version}/{MANIFEST}"
            ):
                yield self._parent.read_json(manifest_path)

    def latest_manifest(self) -> dict[str, Any] | None:
        """Return the manifest of the latest committed version, if any."""
        return next(self.manifests(), None)


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time table state: its version directories or files with row counts, schema and metadata."""

    table: str
    parts: dict[str, int]
    schema: dict[str, Any]
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        """The total number of rows written across all parts."""
        return sum(self.parts.values())

    def without(self, column_name: str) -> Snapshot:
        """Return a snapshot of the same files with the given column dropped from the read schema."""
        remaining_fields = [
            column
            for column in StructType.fromJson(self.schema)
            if column.name != column_name
        ]
        return replace(self, schema=StructType(remaining_fields).jsonValue())


class TableStore:
    """Named tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)

    def current(self, table: str) -> Snapshot | None:
        """Return the table's latest published snapshot, if any."""
        manifest = VersionedOutput(self.folder, table).latest_manifest()
        return Snapshot(**manifest) if manifest else None

    def tables(self) -> list[str]:
        """List the published table names, skipping underscore-prefixed directories, which hold logs."""
        names = [
            unquote(name) for name in self.folder.names() if not name.startswith("_")
        ]
        return [table for table in names if self.current(table)]

    def read(self, table: str | Snapshot) -> DataFrame:
        """Read the given snapshot, or the latest published snapshot of the named table."""
        snapshot = self.current(table) if isinstance(table, str) else table
        if snapshot is None:
            raise LookupError(f"no table {table!r} in {self.folder.path}")
        paths = map(VersionedOutput(self.folder, snapshot.table).path, snapshot.parts)
        return self.spark.read.schema(StructType.fromJson(snapshot.schema)).parquet(
            *paths
        )

    def draft(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> Snapshot:
        """Write an unpublished version so that it can be validated before readers see it."""
        versions = VersionedOutput(self.folder, table)
        version = versions.unused()
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(versions.path(version), partitionBy=partition_by)
        return Snapshot(
            table, {version: observation.get["rows"]}, df.schema.jsonValue()
        )

    def split(
        self, snapshot: Snapshot, select_changed: Callable[[DataFrame], DataFrame]
    ) -> tuple[Snapshot, Snapshot]:
        """Split a snapshot into the files an update must rewrite and the files it can retain.

        `select_changed` returns the rows that change. Small files are also rewritten so they do not accumulate.
        """
        df = self.read(snapshot)
        file_col = f"_file_{uuid.uuid4().hex}"
        df = df.withColumn(
            file_col,
            F.substring_index(df.metadataColumn("_metadata")["file_path"], "/", -2),
        )
        flags_df = df.select(file_col, F.lit(False).alias("changes")).union(
            select_changed(df).select(file_col, F.lit(True))
        )
        file_stats = (
            flags_df.groupBy(file_col)
            .agg(F.count_if(~F.col("changes")), F.bool_or("changes"))
            .collect()
        )
        small_file_rows = get_rows_per_task(self.spark) // 10
        retained_files = {
            name: count
            for name, count, changed in file_stats
            if count > small_file_rows and not changed
        }
        files_to_rewrite = {
            name: count for name, count, _ in file_stats if name not in retained_files
        }
        return replace(snapshot, parts=files_to_rewrite), replace(
            snapshot, parts=retained_files
        )

    def publish(self, draft: Snapshot, **notes: Any) -> Snapshot:
        """Commit a draft as the table's current snapshot."""
        snapshot = replace(draft, notes=notes)
        VersionedOutput(self.folder, draft.table).finish(
            max(draft.parts), asdict(snapshot)
        )
        return snapshot

    def write(self, table: str, df: DataFrame, **notes: Any) -> Snapshot:
        """Write and publish a new version that fully replaces the table's contents."""
        return self.publish(self.draft(table, df), **notes)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents and read them back from storage."""
        return self.read(self.write(table, df))

    def superseded(self, table: str) -> list[str]:
        """List older version directories that the current snapshot does not reference, for retention cleanup."""
        snapshot = self.current(table)
        if snapshot is None:
            return []
        versions = VersionedOutput(self.folder, table)
        older_versions = [
            version for version in versions.all() if version < max(snapshot.parts)
        ]
        referenced_versions = {part.partition("/")[0] for part in snapshot.parts}
        return [
            versions.path(version)
            for version in older_versions
            if version not in referenced_versions
        ]


def create_scratch_store(spark: SparkSession, prefix: str) -> TableStore:
    """Create an empty store in the shared checkpoint directory, for jobs run without a warehouse."""
    return TableStore(spark, new_scratch_path(spark, prefix))
