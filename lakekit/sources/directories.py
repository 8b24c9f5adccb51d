"""Load a directory tree as a dataset, with one table per top-level folder or file.

A directory is either a storage path or a DataFrame with the `rel_path` and `file_text` of every file.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakekit.functions.columns import create_small_df
from lakekit.functions.text import has_hidden_segment
from lakekit.lake import Lake, Table
from lakekit.lake.details import Metadata, as_schema, declared_schema
from lakekit.lake.lake import Groups
from lakekit.lake.names import sanitize_name
from lakekit.scratch import short_lived
from lakekit.session import run_concurrently
from lakekit.sources.csv_format import CsvFormat
from lakekit.sources.csv_records import (
    RFC_4180,
    TEXT_COLUMN,
    field_at,
    parse_header,
    read_csv_records,
    parse_csv_texts,
    with_typed_values,
)
from lakekit.sources.inference import (
    MAX_COLUMNS,
    SPARK_TYPES,
    collect_columns,
    header_columns,
    infer_column_types,
)
from lakekit.sources.parts import union_parts
from lakekit.sources.uploads import stage_for_executors
from lakekit.storage import without_wildcards

DELIMITED_FORMATS = ("csv", "tsv")


@dataclass(frozen=True)
class InitializedDataset:
    """The created tables, keyed by their name in the directory, and each skipped file's `rel_path` and `reason`."""

    tables: dict[str, Table]
    skipped: DataFrame


def _classify_files(files_df: DataFrame, *formats: str) -> DataFrame:
    """Add each file's `table_name` and `format`, plus a skip `reason` if it is hidden or not in one of `formats`."""
    path = col("rel_path")
    extension = regexp_extract(path, r"\.([^./]*)\z", 1)
    stem = left(path, length(path) - length(extension) - 1)
    reason = when(has_hidden_segment(path), "hidden").when(
        ~extension.isin(*formats), "unknown_format"
    )
    return files_df.withColumns(
        {
            "table_name": substring_index(stem, "/", 1),
            "format": extension,
            "reason": reason,
        }
    )


def _flag_empty_files(classified_df: DataFrame) -> DataFrame:
    return classified_df.withColumn(
        "reason", coalesce("reason", when(col("n_bytes") == 0, "empty"))
    )


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Return the non-hidden CSV files, each with its target `table_name`."""
    return (
        _classify_files(files_df, "csv")
        .filter("reason IS NULL")
        .select("table_name", "rel_path", TEXT_COLUMN)
    )


def align_by_name(
    records_df: DataFrame,
    schema: StructType | str,
    *passthrough_cols: str,
    csv: CsvFormat = RFC_4180,
) -> DataFrame:
    """Align records from files with different headers to `schema`, matching columns by name.

    Missing columns are null, and columns not in `schema` are ignored. A value that cannot be parsed as its
    column's type fails the job, because converting it to null would silently lose data.
    """

    def parse_field(field: StructField) -> Column:
        text = field_at((array_position("header", field.name) - 1).cast("int"))
        if isinstance(field.dataType, StringType):
            return text
        error_message = concat(
            lit(f"{field.name} is declared {field.dataType.simpleString()} but holds "),
            text,
        )
        return coalesce(
            csv.value(text, field.dataType),
            when(text.isNotNull(), raise_error(error_message)),
        )

    exprs = {field.name: parse_field(field) for field in as_schema(schema)}
    return with_typed_values(records_df.filter(col("position") > 0), exprs).select(
        *passthrough_cols, "typed.*"
    )


def infer_table_schemas(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each table, and count the files containing that column."""
    return infer_column_types(
        parse_csv_texts(filter_csv_files(files_df)), ["table_name"]
    ).drop("place")


def _build_table_schema(
    columns: Sequence[Row], metadata: Metadata | None
) -> StructType:
    """Build a schema with the declared columns first, followed by any other columns found in the files."""
    declared = declared_schema(metadata) or StructType()
    undeclared = (row for row in columns if row.column_name not in declared.names)
    return StructType(
        [
            *declared,
            *(
                StructField(row.column_name, SPARK_TYPES[row.data_type])
                for row in undeclared
            ),
        ]
    )


@dataclass(frozen=True)
class _TableReader:
    """Builds a DataFrame for each table in a directory, using its metadata in `details`."""

    details: Mapping[str, Metadata]
    infer_types: bool
    max_columns: int

    def of_frame(self, files_df: DataFrame) -> dict[str, DataFrame]:
        """Read tables from a DataFrame of files, with one schema discovery pass per CSV format."""
        csv_files_df = filter_csv_files(files_df)
        name = col("table_name")
        tables = {}
        formats = {
            table: CsvFormat.of(metadata) for table, metadata in self.details.items()
        }
        for csv in {RFC_4180, *formats.values()}:
            uses_format = name.isin(
                [
                    table
                    for table, table_format in formats.items()
                    if table_format == csv
                ]
            )
            tables |= self._of_texts(
                csv_files_df.filter(
                    uses_format | (~name.isin(list(formats)) & (csv == RFC_4180))
                ),
                csv,
            )
        return tables

    def _of_texts(self, files_df: DataFrame, csv: CsvFormat) -> dict[str, DataFrame]:
        if self.infer_types:
            columns_df = infer_column_types(
                parse_csv_texts(files_df, csv), ["table_name"]
            )
        else:
            columns_df = header_columns(
                files_df.withColumn("header", parse_header(col(TEXT_COLUMN), csv)),
                ["table_name"],
            )
        columns = defaultdict(list)
        for row in collect_columns(columns_df, self.max_columns):
            columns[row.table_name].append(row)

        def read_table(name: str) -> DataFrame:
            # The `rel_path` predicate is logically redundant, but it is the only one that can be pushed down.
            table_files_df = files_df.filter(
                col("rel_path").startswith(name) & (col("table_name") == name)
            )
            return align_by_name(
                parse_csv_texts(table_files_df, csv),
                _build_table_schema(columns[name], self.details.get(name)),
                csv=csv,
            )

        return {name: read_table(name) for name in columns}

    def of_folder(self, folder: str, listing_df: DataFrame) -> dict[str, DataFrame]:
        spark = listing_df.sparkSession
        top_level_name = substring_index("rel_path", "/", 1).alias("top")
        entries = (
            listing_df.filter("reason IS NULL")
            .select("table_name", top_level_name, "format")
            .distinct()
            .collect()
        )
        if conflicts := sorted(
            name
            for name, n in Counter(entry.table_name for entry in entries).items()
            if n > 1
        ):
            raise ValueError(
                f"More than one entry or file format would become the table {', '.join(conflicts)}"
            )

        def read_table(entry: Row) -> DataFrame | None:
            path = without_wildcards(f"{folder}/{entry.top}")
            metadata = self.details.get(entry.table_name, {})
            if entry.format == "parquet":
                if metadata.get("options"):
                    raise ValueError(
                        f"The Parquet files of {entry.table_name} take no reader options"
                    )
                return union_parts(
                    spark, [path], declared_schema(metadata), "*.parquet"
                )
            default_options = {"sep": "\t"} if entry.format == "tsv" else {}
            csv = CsvFormat.of(
                {
                    **metadata,
                    "options": {**default_options, **metadata.get("options", {})},
                }
            )
            records_df = read_csv_records(spark, path, f"*.{entry.format}", csv)
            columns_df = (
                infer_column_types(records_df)
                if self.infer_types
                else header_columns(records_df.filter("is_header"))
            )
            columns = collect_columns(columns_df, self.max_columns)
            return (
                align_by_name(
                    records_df, _build_table_schema(columns, metadata), csv=csv
                )
                if columns
                else None
            )

        tables = zip(entries, run_concurrently(spark, read_table, entries))
        return {entry.table_name: df for entry, df in tables if df is not None}


def initialize_dataset(
    lake: Lake,
    name: str,
    directory: DataFrame | str,
    groups: Groups = (),
    table_details: Mapping[str, Metadata] | None = None,
    zone: str | None = None,
    infer_types: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> InitializedDataset:
    """Write one table for each top-level folder or file in `directory`, reading folders recursively.

    CSV files are unioned by column name. A table's entry in `table_details` may specify reader `options` (see
    `CsvFormat`) and a `schema`. Undeclared columns are strings, or the narrowest matching type if `infer_types` is set.
    Folders in storage may contain TSV or Parquet files instead. Hidden, empty and unsupported files are reported as
    skipped. Invalid table names are sanitized. Name conflicts, existing tables and unsupported options raise an error
    before any table is written.
    """
    dataset = lake.dataset(name, groups)
    details = table_details or {}
    reader = _TableReader(details, infer_types, max_columns)
    with short_lived(lake.spark):
        if isinstance(directory, DataFrame):
            listing_df = _flag_empty_files(
                _classify_files(directory, "csv").withColumn(
                    "n_bytes", octet_length(TEXT_COLUMN)
                )
            )
            table_dfs = reader.of_frame(directory)
        else:
            folder = stage_for_executors(lake, directory)
            files_df = create_small_df(
                lake.spark, lake.storage.sizes(folder), "rel_path string, n_bytes long"
            )
            listing_df = _flag_empty_files(
                _classify_files(files_df, *DELIMITED_FORMATS, "parquet")
            )
            table_dfs = reader.of_folder(folder, listing_df)
        tables = {
            entry: dataset.table(sanitize_name(entry), zone)
            for entry in sorted(table_dfs)
        }
        for table in tables.values():
            table.require_absent()
        run_concurrently(
            lake.spark,
            lambda entry: tables[entry].write(table_dfs[entry], details.get(entry)),
            tables,
        )
    return InitializedDataset(tables, listing_df.select("rel_path", "reason").dropna())
