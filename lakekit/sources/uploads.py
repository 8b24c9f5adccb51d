"""Load uploaded CSV files into tables.

`upload_table` takes a file or directory in storage. The other functions process uploads in bulk, from a
DataFrame with a unique `upload_id` and the `file_text` of each upload.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lakekit.lake import Lake, Table
from lakekit.lake.details import Metadata, declared_schema
from lakekit.lake.lake import Groups
from lakekit.operators.joins import lookup_join
from lakekit.operators.ranking import latest_per_key
from lakekit.scratch import materialize, new_scratch_path, short_lived
from lakekit.session import run_concurrently
from lakekit.sources.csv_format import CsvFormat
from lakekit.sources.csv_records import read_csv_records
from lakekit.sources.inference import MAX_COLUMNS, infer_schema
from lakekit.sources.validation import CheckedRecords
from lakekit.storage import without_wildcards


class UploadError(ValueError):
    """Raised when an upload is rejected. `report` holds the validation result for each file."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def stage_for_executors(lake: Lake, path: str) -> str:
    """Return a path that executors can read. If the lake is remote, local files are copied there first."""
    path = lake.storage.qualified(str(path))
    if not lake.storage.exists(path):
        raise FileNotFoundError(path)
    if lake.root.startswith("file:") or not path.startswith("file:"):
        return path
    staging_path = (
        f"{new_scratch_path(lake.spark, 'upload')}/{posixpath.basename(path)}"
    )
    lake.storage.copy(path, staging_path)
    return lake.storage.qualified(staging_path)


def upload_table(
    lake: Lake,
    dataset: str,
    local_path: str,
    table: str | None = None,
    zone: str | None = None,
    metadata: Metadata | None = None,
    groups: Groups = (),
    dry_run: bool = False,
    replace: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Load a CSV file or directory into a table and return a per-file validation report.

    The table is named after the file unless `table` is given, and types are inferred unless `metadata` declares
    a `schema`. See `CsvFormat` for its reader `options`. Any validation failure raises `UploadError` and loads
    nothing. A dry run only returns the report. On a cluster, use a `file:` URI for files on the submitting machine.
    """
    csv_format = CsvFormat.of(metadata)
    table_name = (
        table or posixpath.splitext(posixpath.basename(str(local_path).rstrip("/")))[0]
    )
    target = lake.table(dataset, table_name, zone, groups)
    if not replace:
        target.require_absent()
    with short_lived(lake.spark) as retain:
        records = read_csv_records(
            lake.spark,
            without_wildcards(stage_for_executors(lake, local_path)),
            csv=csv_format,
        )
        schema = declared_schema(metadata) or infer_schema(records, max_columns)
        if not schema.fields:
            raise UploadError(f"{local_path} holds no CSV header")
        checked = CheckedRecords.of(records, schema, "file_path", csv_format)
        if dry_run:
            return retain(checked.verdicts())
        checked = checked.staged()
        report_df = retain(checked.verdicts())
        worst_result = report_df.orderBy(col("verdict") == "ok", "file_path").first()
        if worst_result is None or worst_result.verdict != "ok":
            raise UploadError(
                f"{local_path} was not loaded: {worst_result.asDict() if worst_result else 'it is empty'}",
                report_df,
            )
        target.write(checked.valid(), metadata)
        return report_df


def load_uploads(
    lake: Lake,
    uploads_df: DataFrame,
    dataset: str,
    table: str,
    metadata: Metadata,
    zone: str | None = None,
    groups: Groups = (),
    dry_run: bool = False,
) -> DataFrame:
    """Create a table from the uploads that pass validation and return the validation results of those that fail.

    Each upload is loaded all-or-nothing, and its rows keep their `upload_id`. A dry run does not write the table.
    """
    target = lake.table(dataset, table, zone, groups)
    target.require_absent()
    checked = CheckedRecords.of_uploads(uploads_df, metadata)
    with short_lived(lake.spark) as retain:
        checked = checked if dry_run else checked.staged()
        failed_df = retain(checked.verdicts().filter("verdict <> 'ok'"))
        if not dry_run:
            target.write(
                lookup_join(
                    checked.valid("upload_id"), failed_df, ["upload_id"], "left_anti"
                ),
                metadata,
            )
        return failed_df


def load_with_quarantine(
    uploads_df: DataFrame,
    target: Table,
    quarantine: Table,
    metadata: Metadata,
    load_no: int = 0,
) -> None:
    """Append valid records to `target` and everything else to `quarantine` with a rejection reason.

    Reusing a `load_no` overwrites that load in both tables, so retries are idempotent.
    """
    with short_lived(uploads_df.sparkSession):
        checked = CheckedRecords.of_uploads(uploads_df, metadata).staged()
        loads = [
            (target, checked.valid("upload_id"), metadata),
            (
                quarantine,
                checked.rejects(uploads_df),
                {"description": f"What could not be loaded into {target.name}"},
            ),
        ]
        run_concurrently(
            uploads_df.sparkSession,
            lambda load: load[0].write_load(load[1], load_no, load[2]),
            loads,
        )


def get_latest_records(
    uploads_df: DataFrame, schema: StructType | str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest valid record for each key, ranked by `uploaded_at`, `upload_id` and position in the file."""
    order_by = ["uploaded_at", "upload_id", "position"]
    valid_df = CheckedRecords.of_uploads(uploads_df, schema, "uploaded_at").valid(
        *order_by
    )
    return latest_per_key(valid_df.dropna(subset=list(keys)), keys, order_by).drop(
        *order_by
    )


@dataclass(frozen=True)
class IncrementalUploadLoader:
    """Appends the valid records of each upload to `target` exactly once across runs.

    `ledger` tracks completed uploads. The load number is the count of completed runs plus one, so a retry
    reuses the interrupted run's number and overwrites its output.
    """

    target: Table
    ledger: Table
    metadata: Metadata

    def _load_no(self) -> int:
        return self.ledger.mark("finished_runs", 0) + 1

    def write_pending(self, uploads_df: DataFrame) -> DataFrame | None:
        """Write the records of all pending uploads and return their IDs, or None if there is nothing to write."""
        ids_df = uploads_df.select("upload_id")
        if self.ledger.exists():
            ids_df = ids_df.join(self.ledger.read(), "upload_id", "left_anti")
        pending_ids_df = materialize(ids_df)
        if self.target.exists() and pending_ids_df.isEmpty():
            return None
        pending_uploads_df = uploads_df.join(pending_ids_df, "upload_id", "left_semi")
        valid_df = CheckedRecords.of_uploads(pending_uploads_df, self.metadata).valid(
            "upload_id"
        )
        self.target.write_load(valid_df, self._load_no(), self.metadata)
        return pending_ids_df

    def run(self, uploads_df: DataFrame) -> bool:
        """Load pending uploads and mark them as completed. Return whether there was anything to load."""
        pending_ids_df = self.write_pending(uploads_df)
        if pending_ids_df is not None:
            load_no = self._load_no()
            self.ledger.write_load(
                pending_ids_df, load_no, marks={"finished_runs": load_no}
            )
        return pending_ids_df is not None
