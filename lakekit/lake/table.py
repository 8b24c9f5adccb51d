"""Versioned tables backed by immutable Parquet folders and a journal that tracks which folders are live.

Every write goes to a new folder and is committed atomically by a single journal entry. A job can therefore read the
table it overwrites, a failed job leaves the table unchanged, and readers never see a partial write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, raise_error, when
from pyspark.sql.types import StructType

from lakekit.functions.columns import column, create_small_df, build_pruning_filter
from lakekit.lake.details import Metadata, TableDetails, TableVersion
from lakekit.scratch import materialize, short_lived
from lakekit.storage import Journal

if TYPE_CHECKING:
    from lakekit.lake.lake import Dataset, Lake

LOAD_COLUMN = "load_no"

# Uses Hive-style partition naming so that a single scan can read partitions from multiple writes.
_WRITE_PREFIX = "lake_write="


class TableNotFoundError(LookupError):
    """Raised when the requested table does not exist."""


class TableExistsError(FileExistsError):
    """Raised when a table already exists at the target path."""


@dataclass(frozen=True)
class Table:
    """A reference to a table that may not exist yet. Get one from `Lake.table` or `Dataset.table`."""

    dataset: Dataset
    zone: str
    name: str

    @property
    def lake(self) -> Lake:
        return self.dataset.lake

    @property
    def path(self) -> str:
        return f"{self.dataset.path}/{self.zone}/{self.name}"

    @property
    def sql_name(self) -> str:
        return f"{self.dataset.database(self.zone)}.{self.name}"

    @property
    def _journal(self) -> Journal:
        return Journal(self.lake.storage, f"{self.path}/_versions")

    def exists(self) -> bool:
        return bool(self._journal.last())

    def _find_version(self) -> TableVersion | None:
        entry = self._journal.last()
        return TableVersion.from_entry(entry) if entry else None

    def version(self) -> TableVersion:
        """Return the current table version, including its schema, metadata and folders."""
        version = self._find_version()
        if version is None:
            raise TableNotFoundError(f"There is no table at {self.path}")
        return version

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest commit metadata value stored under `name`, or `default` if there is none."""
        version = self._find_version()
        return version.marks.get(name, default) if version else default

    def read(self) -> DataFrame:
        """Return a lazy scan of the current version that supports predicate pushdown and column pruning."""
        version = self.version()
        reader = self.lake.spark.read.schema(version.schema).options(
            **version.details.options
        )
        if version.location:
            df = reader.load(version.location, version.details.format)
        elif version.writes:
            df = reader.option("basePath", self.path).parquet(
                *version.live_folders(self.path)
            )
        else:
            return create_small_df(self.lake.spark, [], version.schema)
        return df.select(*map(column, version.schema.names))

    def show_in_catalog(self) -> TableVersion:
        """Refresh the table in Spark's catalog to pick up writes from other sessions."""
        version = self.version()
        self.lake.catalog.show(
            self.dataset.database(self.zone), self.name, self.path, version
        )
        return version

    def require_absent(self) -> None:
        if self.exists():
            raise TableExistsError(f"There is already a table at {self.path}")

    def point_at(
        self, location: str, schema: StructType, details: TableDetails
    ) -> Table:
        """Register the files at `location` as an external table without copying them."""
        self.require_absent()
        return self._commit(
            TableVersion(
                self._journal.last_number() + 1, schema.toNullable(), details, location
            )
        )

    def write(
        self,
        df: DataFrame,
        metadata: Metadata | TableDetails | None = None,
        *,
        marks: Mapping[str, Any] | None = None,
        rebalance: bool = True,
    ) -> Table:
        """Create or overwrite the table. Existing metadata is preserved if `metadata` is omitted.

        A partitioned table is rebalanced first, which avoids small files and splits large partitions across
        tasks. Pass `rebalance=False` if `df` already has the desired layout.
        """
        base_version = self._find_version()
        details = (
            base_version.details
            if base_version and metadata is None
            else TableDetails.of(metadata)
        )
        return self._store(df, details, base_version, {}, marks, rebalance)

    def write_partitions(
        self,
        df: DataFrame,
        metadata: Metadata | TableDetails | None = None,
        *,
        clear: Iterable[str] = (),
        marks: Mapping[str, Any] | None = None,
        rebalance: bool = True,
    ) -> Table:
        """Add or overwrite the partitions in `df`, leaving all others untouched (dynamic partition overwrite).

        `clear` lists partitions, such as `day=2024-01-31`, to truncate even if `df` has no rows for them.
        `metadata` is used only if the table does not exist yet.
        """
        base_version = self._find_version()
        details = base_version.details if base_version else TableDetails.of(metadata)
        if not details.partition_by or (base_version and base_version.location):
            raise ValueError(f"{self.sql_name} is not stored in the lake by partition")
        if base_version is None:
            return self._store(df, details, None, {}, marks, rebalance)
        if set(df.columns) != set(base_version.schema.names):
            raise ValueError(
                f"{self.sql_name} has the columns {base_version.schema.names}, not {df.columns}"
            )
        cleared_partitions = set(clear)
        retained_writes = {
            partition: write_folder
            for partition, write_folder in base_version.writes.items()
            if partition not in cleared_partitions
        }
        return self._store(
            df.to(base_version.schema),
            details,
            base_version,
            retained_writes,
            marks,
            rebalance,
        )

    def write_load(
        self,
        df: DataFrame,
        load_number: int,
        metadata: Metadata | None = None,
        *,
        marks: Mapping[str, Any] | None = None,
    ) -> Table:
        """Append `df` as the partition `load_no=<load_number>`. Rerunning a load overwrites its previous rows."""
        details = TableDetails.of(metadata)
        details = replace(details, partition_by=[*details.partition_by, LOAD_COLUMN])
        base_version = self._find_version()
        load_partition = f"{LOAD_COLUMN}={load_number}"
        stale_partitions = [
            partition
            for partition in (base_version.writes if base_version else ())
            if partition.rpartition("/")[2] == load_partition
        ]
        load_df = df.withColumn(LOAD_COLUMN, lit(load_number).cast("long"))
        has_other_partitions = len(details.partition_by) > 1
        return self.write_partitions(
            load_df,
            details,
            clear=stale_partitions,
            marks=marks,
            rebalance=has_other_partitions,
        )

    def append(self, df: DataFrame, metadata: Metadata | None = None) -> Table:
        """Append `df`, which must have the table's columns. `metadata` is used only if the table does not exist yet.

        Unpartitioned tables keep their existing files. In partitioned tables, the affected partitions are rewritten.
        """
        base_version = self._find_version()
        if base_version is None:
            return self.write(df, metadata)
        if base_version.location:
            raise ValueError(
                f"{self.sql_name} is registered, and its files are never changed: append to a clone"
            )
        if set(df.columns) != set(base_version.schema.names):
            raise ValueError(
                f"{self.sql_name} has the columns {base_version.schema.names}, not {df.columns}"
            )
        df = df.to(base_version.schema)
        if partition_by := base_version.details.partition_by:
            with short_lived(self.lake.spark):
                df = materialize(df)
                return self.write_partitions(
                    self.read()
                    .filter(build_pruning_filter(df, partition_by))
                    .unionByName(df)
                )
        write_folder = self._new_folder(df, base_version.number + 1, []).rpartition(
            "/"
        )[2]
        return self._commit(
            replace(
                base_version,
                number=base_version.number + 1,
                appended=[*base_version.appended, write_folder],
            )
        )

    def drop(self) -> None:
        """Drop the table so its name can be reused. Data files are retained, as for any superseded version."""
        self._journal.add({}, self.version().number + 1)
        self.lake.catalog.hide(self.dataset.database(self.zone), self.name)

    def superseded_folders(self) -> list[str]:
        """List folders that remain in storage but are no longer referenced by the current version."""
        version = self.version()
        live_folders = set(version.folders(self.path).values())
        superseded = []
        for write_folder in self.lake.storage.folders(self.path):
            if (
                not write_folder.startswith(_WRITE_PREFIX)
                or _parse_write_version(write_folder) > version.number
            ):
                continue
            folder = f"{self.path}/{write_folder}"
            if write_folder in (*version.writes.values(), *version.appended):
                partitions = self.lake.storage.partition_folders(
                    folder, len(version.details.partition_by)
                )
                superseded += [
                    f"{folder}/{partition}"
                    for partition in partitions
                    if partition and f"{folder}/{partition}" not in live_folders
                ]
            else:
                superseded.append(folder)
        return superseded

    def purge(self) -> list[str]:
        """Delete the superseded folders written by this run and return those left by earlier runs.

        Folders from earlier runs are left to storage lifecycle policies because they may still have active readers.
        """
        remaining_folders = []
        for folder in self.superseded_folders():
            if self.lake.own_folders.owns(folder):
                self.lake.own_folders.discard(folder)
            else:
                remaining_folders.append(folder)
        return remaining_folders

    def _store(
        self,
        df: DataFrame,
        details: TableDetails,
        base_version: TableVersion | None,
        retained_writes: dict[str, str],
        marks: Mapping[str, Any] | None,
        rebalance: bool,
    ) -> Table:
        version_number = (
            base_version.number + 1 if base_version else self._journal.last_number() + 1
        )
        details = replace(details, format="parquet", options={})
        if details.partition_by and rebalance:
            df = df.hint("rebalance", *map(column, details.partition_by))
        folder = self._new_folder(df, version_number, details.partition_by)
        partitions = self.lake.storage.partition_folders(
            folder, len(details.partition_by)
        )
        writes = retained_writes | dict.fromkeys(partitions, folder.rpartition("/")[2])
        merged_marks = {**(base_version.marks if base_version else {}), **(marks or {})}
        return self._commit(
            TableVersion(
                version_number,
                df.schema.toNullable(),
                details,
                None,
                writes,
                merged_marks,
            )
        )

    def _new_folder(
        self, df: DataFrame, version_number: int, partition_by: Sequence[str]
    ) -> str:
        """Write `df` to a new folder. Reject empty strings in partition columns, which would be read back as null."""
        for name in (
            name
            for name, dtype in df.dtypes
            if name in partition_by and dtype == "string"
        ):
            empty_value_error = raise_error(
                f"The partition column {name} cannot hold empty text"
            )
            df = df.withColumn(
                name,
                when(column(name) == "", empty_value_error).otherwise(column(name)),
            )
        folder = self.lake.own_folders.new(
            self.path, f"{_WRITE_PREFIX}{version_number}"
        )
        try:
            df.write.partitionBy(*partition_by).parquet(folder)
        except Exception:
            self.lake.own_folders.discard(folder)
            raise
        return folder

    def _commit(self, version: TableVersion) -> Table:
        self._journal.add(version.to_entry(), version.number)
        self.lake.catalog.show(
            self.dataset.database(self.zone), self.name, self.path, version
        )
        return self


def _parse_write_version(write_folder: str) -> int:
    return int(write_folder.removeprefix(_WRITE_PREFIX).partition("_")[0])
