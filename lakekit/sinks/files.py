"""File export utilities. Existing files are never overwritten."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import StructType

from lakekit.functions.columns import create_small_df
from lakekit.functions.json_values import with_flat_values
from lakekit.lake import Lake
from lakekit.lake.lake import Groups
from lakekit.lake.names import DEFAULT_SECTOR
from lakekit.session import run_concurrently
from lakekit.storage import ManagedFolders, Storage, to_arrow_uri, is_hidden

MANY_FILES = 200

# RFC 4180 with a header. Spark's defaults would escape with backslashes, trim whitespace and drop microseconds.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}


@contextmanager
def _staging_folder(storage: Storage, parent: str) -> Iterator[str]:
    folders = ManagedFolders(storage)
    folder = folders.new(parent, "_staging")
    try:
        yield folder
    finally:
        folders.discard(folder)


def _list_part_files(storage: Storage, folder: str) -> list[str]:
    return [f"{folder}/{name}" for name in storage.names(folder) if not is_hidden(name)]


def export_csv(
    df: DataFrame, target: str, single_file: bool = False, null_value: str = ""
) -> bool:
    """Write UTF-8 CSV with a header and no index, unless `target` exists. Return True if it was written.

    `target` is a folder of part files written in parallel, or one file if `single_file` is set (intended for
    small results). Nested values are serialized as JSON. Nulls and empty strings are both written as empty
    fields unless `null_value` sets a null marker. An empty folder left by a failed export is treated as absent.
    """
    storage = Storage(df.sparkSession)
    target = storage.qualified(str(target))
    if set(storage.names(target)) - {"_temporary"}:
        return False
    flat_df = with_flat_values(df)
    options = {**CSV_WRITE_OPTIONS, "nullValue": null_value}
    if null_value or len(df.columns) == 1:
        # Spark reads an unquoted empty field as null. With one column it is a blank line, which readers skip.
        options |= {"nullValue": null_value or '""', "emptyValue": '""'}
    if single_file:
        with _staging_folder(storage, posixpath.dirname(target)) as staging:
            flat_df.repartition(1).write.options(**options).csv(staging)
            storage.rename(_list_part_files(storage, staging)[0], target)
    else:
        flat_df.write.options(**options).mode("append").csv(target)
    return True


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str, null_value: str = ""
) -> DataFrame:
    """Read CSV files written by `export_csv`."""
    options = {
        **CSV_READ_OPTIONS,
        "lineSep": "\n",
        "nullValue": null_value,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(str(path))


def _rename_all(lake: Lake, sources: list[str], targets: list[str]) -> None:
    """Rename files, distributing large batches across executors because object stores rename by copying."""
    if len(sources) < MANY_FILES:
        run_concurrently(
            lake.spark, lambda move: lake.storage.rename(*move), zip(sources, targets)
        )
        return

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for move in batch.to_pylist():
                filesystem, source = pyarrow.fs.FileSystem.from_uri(move["source"])
                _, target = pyarrow.fs.FileSystem.from_uri(move["target"])
                # A retried task may have already moved some of its files.
                if not filesystem.get_file_info(target).is_file:
                    filesystem.move(source, target)
            yield batch

    moves_df = create_small_df(
        lake.spark, zip(sources, targets), "source string, target string"
    )
    moves_df = moves_df.withColumns(
        {name: to_arrow_uri(col(name)) for name in moves_df.columns}
    )
    moves_df.repartition(lake.spark.sparkContext.defaultParallelism).mapInArrow(
        rename_files, moves_df.schema
    ).count()


def download_table(
    lake: Lake,
    dataset: str,
    table: str,
    groups: Groups = (),
    target: str | None = None,
    sector: str = DEFAULT_SECTOR,
    zone: str | None = None,
    max_rows_per_file: int = 0,
) -> list[str]:
    """Export a table as `<target>/<table>.<i>.parquet`, numbered from 0, and return the paths in order.

    `target` defaults to the dataset name. Partition columns are included, so each file is self-contained.
    Raises `FileExistsError` if files from a previous download exist, to avoid mixing them with the new ones.
    """
    df = lake.dataset(dataset, groups, sector).find(table, zone).read()
    target = str(target or dataset).rstrip("/")
    if any(
        re.fullmatch(rf"{table}\.[0-9]+\.parquet", name)
        for name in lake.storage.names(target)
    ):
        raise FileExistsError(f"{target} already holds files of {table}")
    folder = lake.storage.qualified(target)
    with _staging_folder(lake.storage, folder) as staging:
        df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(staging)
        part_files = _list_part_files(lake.storage, staging)
        output_paths = [f"{target}/{table}.{i}.parquet" for i in range(len(part_files))]
        _rename_all(
            lake,
            part_files,
            [f"{folder}/{posixpath.basename(path)}" for path in output_paths],
        )
    return output_paths


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's `file_text` to `<folder>/<rel_path>` and return the number of input rows.

    Executors write the files directly because Spark's writers cannot set file names. Existing files are
    skipped, which also makes task retries idempotent.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if batch.num_rows):
            filesystem, root = pyarrow.fs.FileSystem.from_uri(
                batch["folder"][0].as_py()
            )
            for rel_path, content in zip(
                batch["rel_path"].to_pylist(), batch["content"]
            ):
                path = f"{root}/{rel_path}"
                if filesystem.get_file_info(path).type != pyarrow.fs.FileType.NotFound:
                    continue
                temp_path = f"{posixpath.dirname(path)}/_draft_{uuid.uuid4().hex}"
                filesystem.create_dir(posixpath.dirname(path))
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, path)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    path = col("rel_path")
    invalid_path_error = raise_error(
        concat(lit("Not a path inside the folder: "), path)
    )
    output_df = files_df.select(
        to_arrow_uri(lit(Storage(files_df.sparkSession).qualified(str(folder)))).alias(
            "folder"
        ),
        when(path.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)"), invalid_path_error)
        .otherwise(path)
        .alias("rel_path"),
        col("file_text").cast("binary").alias("content"),
    )
    return (
        output_df.mapInArrow(write_batches, "n_files long")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )
