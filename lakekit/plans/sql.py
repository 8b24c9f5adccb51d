"""Run user SQL against lake tables. Spark parses and plans the SQL; the lake only resolves table names."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from lakekit.lake import Lake
from lakekit.lake.lake import Groups
from lakekit.lake.names import LATEST_SUFFIX
from lakekit.plans.namespace import relations_of
from lakekit.plans.parsed import Parsed
from lakekit.plans.statements import Connection
from lakekit.scratch import materialize
from lakekit.sinks.files import export_csv

PREVIEW_ROWS = 500


def run_sql(
    lake: Lake,
    sql: str,
    dataset: str | None = None,
    params: Mapping[str, Any] | None = None,
    zone: str | None = None,
    groups: Groups = (),
) -> DataFrame:
    """Run a single Spark SQL statement against the lake, binding `params` to its `:name` parameter markers.

    Supports queries, CREATE and DROP for tables and views, INSERT, DESCRIBE, EXPLAIN, and SHOW for tables,
    views, columns and functions. Other statements are rejected.

    Unqualified names, including `<table>_latest` for snapshot tables, resolve in `dataset`, preferring `zone`.
    Reference any other table as `<tenant>__<sector>__<space>__<dataset>__<zone>.<table>`.
    """
    connection = Connection(
        lake, lake.dataset(dataset, groups) if dataset else None, zone
    )
    return connection.run(Parsed.of(lake.spark, sql, params))


def preview_table(
    lake: Lake,
    dataset: str,
    table: str,
    limit: int = PREVIEW_ROWS,
    folder: str | None = "data",
    zone: str | None = None,
    groups: Groups = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return up to `limit` rows of `<table>_latest`, or of the table itself if it has no snapshots.

    Row selection is nondeterministic unless `order_by` is given. The same rows are exported to
    `<folder>/<table>.csv`, unless that file exists or `folder` is None.
    """
    relations = relations_of(lake.dataset(dataset, groups).find(table, zone))
    latest_df = lake.spark.table(relations.get(table + LATEST_SUFFIX, relations[table]))
    preview_df = (latest_df.orderBy(*order_by) if order_by else latest_df).limit(limit)
    if folder is not None:
        preview_df = materialize(preview_df)
        export_csv(preview_df, f"{folder}/{table}.csv", single_file=True)
    return preview_df
