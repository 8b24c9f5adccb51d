"""Table metadata and version records."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql.types import StructType

Metadata = Mapping[str, Any]

_KNOWN_KEYS = {
    "schema",
    "format",
    "options",
    "partition_by",
    "description",
    "snapshot_column",
}


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def declared_schema(metadata: Metadata | None) -> StructType | None:
    schema = (metadata or {}).get("schema")
    return None if schema is None else as_schema(schema)


@dataclass(frozen=True)
class TableDetails:
    """Table metadata. `snapshot_column` holds the snapshot date used to define the `<table>_latest` relation."""

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    description: str = ""
    snapshot_column: str = "snapshot_date"
    properties: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, metadata: "Metadata | TableDetails | None") -> "TableDetails":
        """Parse a metadata dictionary. Unrecognized keys are stored in `properties`."""
        if isinstance(metadata, TableDetails):
            return metadata
        metadata = metadata or {}
        partition_by = metadata.get("partition_by") or []
        return cls(
            format=metadata.get("format", cls.format),
            options={
                key: str(value) for key, value in metadata.get("options", {}).items()
            },
            partition_by=(
                [partition_by] if isinstance(partition_by, str) else list(partition_by)
            ),
            description=metadata.get("description") or "",
            snapshot_column=metadata.get("snapshot_column", cls.snapshot_column),
            properties={
                key: value for key, value in metadata.items() if key not in _KNOWN_KEYS
            },
        )


@dataclass(frozen=True)
class TableVersion:
    """A committed version of a table.

    A registered (external) table has a `location` outside the lake. A managed table has `writes`, which maps each
    partition ("" if unpartitioned) to its write folder; an unpartitioned table may list additional folders in
    `appended`. `marks` holds job metadata committed together with the data, such as the last streaming batch
    applied.
    """

    number: int
    schema: StructType
    details: TableDetails
    location: str | None = None
    writes: dict[str, str] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    appended: list[str] = field(default_factory=list)

    def folders(self, table_path: str) -> dict[str, str]:
        """Map each partition to its folder path."""
        return {
            partition: f"{table_path}/{write_folder}/{partition}".rstrip("/")
            for partition, write_folder in self.writes.items()
        }

    def live_folders(self, table_path: str) -> list[str]:
        """Return all data folders referenced by this version."""
        appended_paths = (
            f"{table_path}/{write_folder}" for write_folder in self.appended
        )
        return (
            [self.location]
            if self.location
            else [*self.folders(table_path).values(), *appended_paths]
        )

    @property
    def has_snapshots(self) -> bool:
        return self.details.snapshot_column in self.schema.names

    def to_entry(self) -> dict:
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "details": asdict(self.details),
        }

    @classmethod
    def from_entry(cls, entry: dict) -> "TableVersion":
        schema = StructType.fromJson(entry["schema"])
        details = TableDetails(**entry["details"])
        return cls(**{**entry, "schema": schema, "details": details})
