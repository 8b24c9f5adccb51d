"""Create a table from a schema, an upload, existing files in storage, or another table."""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit
from pyspark.sql.types import StructType

from lakekit.functions.columns import column, create_small_df
from lakekit.lake import Lake, Table, TableDetails
from lakekit.lake.details import Metadata, declared_schema
from lakekit.lake.lake import Groups
from lakekit.sources.parts import infer_scan_schema
from lakekit.sources.uploads import UploadError, upload_table

SOURCE_KINDS = ("local_path", "storage_path", "s3_path", "clone")

# By default, Spark matches columns by position regardless of the header and converts malformed values to null.
# Column pruning is disabled because a wrong field count is detected only when all fields are parsed.
_STRICT_CSV_OPTIONS = {
    "header": "true",
    "enforceschema": "false",
    "mode": "FAILFAST",
    "columnpruning": "false",
}


def _resolve_csv_options(
    lake: Lake, location: str, user_options: Mapping[str, str]
) -> dict[str, str]:
    """Build strict RFC 4180 reader options. Files remain splittable unless a field spans multiple lines."""
    options = _STRICT_CSV_OPTIONS | {
        key.lower(): value for key, value in user_options.items()
    }
    quote = options.get("quote", '"')
    options.setdefault("escape", quote)
    lines_df = lake.spark.read.text(location, recursiveFileLookup=True)
    n_quotes = length("value") - length(F.replace("value", lit(quote)))
    if "multiline" in options or lines_df.filter(n_quotes % 2 == 1).isEmpty():
        return options
    options["multiline"] = "true"
    # In multiline mode, Spark assumes all line endings match the first, so mixed endings leave CRs in the data.
    raw_df = lake.spark.read.options(**options | {"mode": "PERMISSIVE"}).csv(
        location, recursiveFileLookup=True
    )
    if not raw_df.filter(column(raw_df.columns[-1]).endswith("\r")).isEmpty():
        raise ValueError(
            f"Files under {location} mix LF and CRLF and have quoted line breaks: upload them instead"
        )
    return options


def _discover_partition_columns(lake: Lake, folder: str) -> list[str]:
    """Return the partition column names from Hive-style `name=value` folders under `folder`."""
    subdir = next((name for name in lake.storage.folders(folder) if "=" in name), None)
    return (
        [
            unquote(subdir.partition("=")[0]),
            *_discover_partition_columns(lake, f"{folder}/{subdir}"),
        ]
        if subdir
        else []
    )


def _discover_schema(
    lake: Lake, location: str, details: TableDetails, user_schema: StructType | None
) -> StructType:
    """Return `user_schema`, or the merged schema of all files if omitted, followed by the partition columns."""
    reader = lake.spark.read.options(**{"mergeSchema": "true", **details.options})
    try:
        return reader.load(location, details.format, user_schema).schema
    except Py4JJavaError as error:
        # Spark can merge schemas with different columns, but cannot widen a column's type.
        if details.format != "parquet" or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    return reader.load(
        location, details.format, infer_scan_schema(lake.spark, location)
    ).schema


def register_table(
    lake: Lake,
    dataset: str,
    table: str,
    path: str,
    zone: str | None = None,
    metadata: Metadata | None = None,
    groups: Groups = (),
    dry_run: bool = False,
) -> Table:
    """Register existing files in storage as a table, without copying or modifying them.

    `metadata` may specify the `format` (Parquet by default), reader `options` and a `schema`. Folders named
    `name=value` become partitions; declare a partition column in the schema to set its type. Files and
    folders added later become part of the table.

    A CSV header mismatch, invalid value or wrong field count fails the query that reads it. So does a quoted
    line break in a file added later, if the original files had none and the `multiLine` option was not set.
    """
    target = lake.table(dataset, table, zone, groups)
    target.require_absent()
    location = lake.storage.qualified(str(path))
    if not lake.storage.exists(location):
        raise FileNotFoundError(location)
    details = TableDetails.of(metadata)
    options = (
        _resolve_csv_options(lake, location, details.options)
        if details.format == "csv"
        else details.options
    )
    details = replace(
        details,
        options=options,
        partition_by=details.partition_by
        or _discover_partition_columns(lake, location),
    )
    schema = declared_schema(metadata)
    if schema is None or not set(details.partition_by) <= set(schema.names):
        schema = _discover_schema(lake, location, details, schema)
    return target if dry_run else target.point_at(location, schema, details)


def clone_table(source: Table, target: Table, dry_run: bool = False) -> Table:
    """Deep clone a table, including its schema, partitions and metadata. No files are shared with the source."""
    target.require_absent()
    details = source.version().details
    # The source files are already grouped by partition, so they are copied without a shuffle.
    return target if dry_run else target.write(source.read(), details, rebalance=False)


def create_table(
    lake: Lake,
    dataset: str,
    table: str,
    zone: str | None = None,
    source: Mapping[str, Any] | None = None,
    metadata: Metadata | None = None,
    groups: Groups = (),
    dry_run: bool = False,
) -> Table:
    """Create a table from `source`, which takes at most one key.

    - no key: create an empty table with the `schema` in `metadata`
    - `local_path`: upload CSV, see `upload_table`
    - `storage_path` or `s3_path`: register files in place, see `register_table`
    - `clone`: copy the table at `{"dataset": ..., "table": ..., "zone": ..., "groups": ...}`

    A dry run raises the same errors as a real run but writes nothing.
    """
    source = source or {}
    if len(source) > 1 or not set(source) <= set(SOURCE_KINDS):
        raise ValueError(
            f"A table has at most one source out of {SOURCE_KINDS}, not {sorted(source)}"
        )
    target = lake.table(dataset, table, zone, groups)
    match source:
        case {"local_path": path}:
            report_df = upload_table(
                lake, dataset, path, table, zone, metadata, groups, dry_run
            )
            if dry_run and not report_df.filter("verdict <> 'ok'").isEmpty():
                raise UploadError(f"{path} would not load", report_df)
            return target
        case {"storage_path": path} | {"s3_path": path}:
            return register_table(
                lake, dataset, table, path, zone, metadata, groups, dry_run
            )
        case {"clone": table_ref}:
            return clone_table(lake.table(**table_ref), target, dry_run)
    schema = declared_schema(metadata)
    if schema is None:
        raise ValueError("An empty table needs a `schema` in its metadata")
    target.require_absent()
    return (
        target
        if dry_run
        else target.write(create_small_df(lake.spark, [], schema), metadata)
    )
