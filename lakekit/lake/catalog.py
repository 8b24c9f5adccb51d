"""Sync lake tables to the Spark catalog. All tables are external, so dropping one never deletes data files."""

import threading
from functools import cache
from urllib.parse import unquote

from pyspark.sql import SparkSession

from lakekit.functions.columns import quoted, sql_string_literal
from lakekit.lake.details import TableVersion
from lakekit.lake.names import LATEST_SUFFIX
from lakekit.storage import Storage

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _partition_clause(partition_path: str) -> str:
    """Build a SQL `PARTITION` clause from a partition path, such as `day=2024-01-31`."""
    assignments = []
    for segment in partition_path.split("/"):
        name, value = segment.split("=", 1)
        literal = (
            "NULL"
            if value == _NULL_PARTITION_VALUE
            else sql_string_literal(unquote(value))
        )
        assignments.append(f"{quoted(unquote(name))} = {literal}")
    return f"PARTITION ({', '.join(assignments)})"


def _create_statement(name: str, location: str, version: TableVersion) -> str:
    details = version.details
    clauses = [
        f"CREATE TABLE {name} ({version.schema.toDDL()}) USING {quoted(details.format)}"
    ]
    if details.options:
        options = (
            f"{sql_string_literal(key)} = {sql_string_literal(value)}"
            for key, value in details.options.items()
        )
        clauses.append(f"OPTIONS ({', '.join(options)})")
    if details.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(quoted, details.partition_by))})"
        )
    return " ".join(
        [
            *clauses,
            f"LOCATION {sql_string_literal(location)}",
            f"COMMENT {sql_string_literal(details.description)}",
        ]
    )


def _latest_snapshot_date_sql(name: str, version: TableVersion) -> str:
    """Build SQL for a table's latest snapshot date, using partition values where possible to avoid a scan."""
    date_column = version.details.snapshot_column
    if version.location or date_column not in version.details.partition_by:
        return f"(SELECT max({quoted(date_column)}) FROM {name})"
    depth = version.details.partition_by.index(date_column)
    data_type = version.schema[date_column].dataType.simpleString()
    values = {
        partition.split("/")[depth].partition("=")[2] for partition in version.writes
    } - {_NULL_PARTITION_VALUE}
    return f"array_max(CAST(array({', '.join(sql_string_literal(unquote(value)) for value in sorted(values))}) AS array<{data_type}>))"


def _differ_only_in_partitions(left: TableVersion, right: TableVersion) -> bool:
    stored_by_partition = bool(left.details.partition_by) and not (
        left.location or right.location
    )
    return stored_by_partition and (left.schema, left.details) == (
        right.schema,
        right.details,
    )


class Catalog:
    """Tracks which version of each table is synced to the Spark catalog, and applies only the changes."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shown: dict[str, tuple[str, TableVersion]] = {}
        self._repaired: dict[str, list[str]] = {}
        self._databases: set[str] = set()
        self._lock = threading.Lock()

    @classmethod
    @cache
    def of(cls, spark: SparkSession) -> "Catalog":
        """Return the instance shared by all lakes in a session, so each can detect when another has redefined a name."""
        return cls(spark)

    def show(self, database: str, table: str, path: str, version: TableVersion) -> None:
        """Point `database.table` at `version`, along with the `database.table_latest` view for a snapshot table."""
        name = f"{quoted(database)}.{quoted(table)}"
        depth = len(version.details.partition_by) if version.location else 0
        discovered_partitions = (
            Storage(self._spark).partition_folders(version.location, depth)
            if depth
            else None
        )
        with self._lock:
            synced_path, synced_version = self._shown.pop(name, (None, None))
            if synced_path == path and _differ_only_in_partitions(
                synced_version, version
            ):
                self._move_partitions(
                    name, synced_version.folders(path), version.folders(path)
                )
            elif (synced_path, synced_version) != (path, version):
                self._ensure_database(database, path.rpartition("/")[0])
                self._define(name, path, version)
            elif version.location:
                # A registered table's files can be added or removed outside the lake, so refresh the file listing.
                self._spark.catalog.refreshTable(name)
            if (synced_path, synced_version) != (path, version):
                self._define_latest(database, table, version)
            if discovered_partitions != self._repaired.get(name):
                self._spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
                self._repaired[name] = discovered_partitions
            self._shown[name] = path, version

    def hide(self, database: str, table: str) -> None:
        """Drop the catalog entries for a table that no longer exists."""
        name, view = (
            f"{quoted(database)}.{quoted(table + suffix)}"
            for suffix in ("", LATEST_SUFFIX)
        )
        with self._lock:
            self._shown.pop(name, None)
            self._drop(name)
            if self._kind(view) == "VIEW":
                self._drop(view)

    def _ensure_database(self, database: str, zone_path: str) -> None:
        """Create the database if needed. It uses a dedicated folder, because dropping a database deletes its folder."""
        if database not in self._databases:
            location = sql_string_literal(f"{zone_path}/_catalog")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
            )
            self._databases.add(database)

    def _kind(self, name: str) -> str | None:
        if not self._spark.catalog.tableExists(name):
            return None
        return self._spark.catalog.getTable(name).tableType

    def _drop(self, name: str) -> None:
        table_type = self._kind(name)
        if table_type == "MANAGED":
            raise FileExistsError(
                f"{name} is a managed table in the catalog, and dropping it would delete its files"
            )
        if table_type:
            self._spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}"
            )
        self._repaired.pop(name, None)

    def _define(self, name: str, path: str, version: TableVersion) -> None:
        folders = version.folders(path)
        location = version.location or folders.get("", path)
        if version.appended:
            location = f"{path}/{{{','.join([version.writes[''], *version.appended])}}}"
        self._drop(name)
        self._spark.sql(_create_statement(name, location, version))
        if version.details.partition_by:
            self._move_partitions(name, {}, folders)

    def _move_partitions(
        self, name: str, old_locations: dict[str, str], new_locations: dict[str, str]
    ) -> None:
        changed_clauses = {
            partition: _partition_clause(partition)
            for partition in old_locations | new_locations
            if old_locations.get(partition) != new_locations.get(partition)
        }
        add_clauses = [
            f"{clause} LOCATION {sql_string_literal(new_locations[partition])}"
            for partition, clause in changed_clauses.items()
            if partition in new_locations
        ]
        if old_locations and changed_clauses:
            self._spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(changed_clauses.values())}"
            )
        if add_clauses:
            self._spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )

    def _define_latest(self, database: str, table: str, version: TableVersion) -> None:
        """Create or replace a snapshot table's `_latest` view, unless a table with that name already exists."""
        name, view = (
            f"{quoted(database)}.{quoted(table + suffix)}"
            for suffix in ("", LATEST_SUFFIX)
        )
        if version.has_snapshots and self._kind(view) in (None, "VIEW"):
            date_column = quoted(version.details.snapshot_column)
            latest_query = f"SELECT * FROM {name} WHERE {date_column} = {_latest_snapshot_date_sql(name, version)}"
            self._spark.sql(f"CREATE OR REPLACE VIEW {view} AS {latest_query}")
