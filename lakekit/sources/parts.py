"""Read a table's Parquet files as one DataFrame, with schema merging and row indexing in storage order."""

import posixpath
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructType

from lakekit.functions.columns import (
    any_of,
    column,
    collection_literal,
    create_small_df,
    union_by_name,
)
from lakekit.functions.parsing import NESTED_TYPES
from lakekit.lake import Lake
from lakekit.lake.details import as_schema
from lakekit.lake.lake import Groups
from lakekit.lake.names import DEFAULT_SECTOR
from lakekit.operators.joins import lookup_join
from lakekit.operators.ranking import with_prefix_sum
from lakekit.scratch import cached
from lakekit.storage import to_arrow_uri, without_wildcards

POSITIONS_PER_BLOCK = 100_000

# (source, target) type pairs that Spark's Parquet reader converts natively.
_SCAN_TYPE_PROMOTIONS = {
    *(
        (narrow, wide)
        for narrow in ("tinyint", "smallint", "int")
        for wide in ("int", "bigint", "double")
    ),
    ("tinyint", "smallint"),
    ("float", "double"),
}


def _file_id() -> Column:
    return xxhash64("_metadata.file_path")


def _read_schema_fingerprints(
    spark: SparkSession, paths: Sequence[str], glob_filter: str
) -> DataFrame:
    """Return each file's `path`, `file_id` and schema fingerprint. Footers are read on the executors."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = []
            for uri in batch["uri"].to_pylist():
                filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
                schema = pq.read_schema(path, filesystem=filesystem)
                fingerprints.append(
                    repr([(field.name, str(field.type)) for field in schema])
                )
            yield batch.drop_columns("uri").append_column(
                "layout", pa.array(fingerprints, pa.string())
            )

    files_df = spark.read.options(
        pathGlobFilter=glob_filter, recursiveFileLookup=True
    ).load(list(paths), "binaryFile")
    uris_df = files_df.select(
        "path", _file_id().alias("file_id"), to_arrow_uri(col("path")).alias("uri")
    )
    return uris_df.mapInArrow(read_footers, "path string, file_id long, layout string")


def _merge_schemas(spark: SparkSession, schemas: Sequence[StructType]) -> StructType:
    """Merge schemas in first-seen column order. Numeric types are widened; other type conflicts raise an error."""
    types_by_column = defaultdict(set)
    for field in (field for schema in schemas for field in schema):
        types_by_column[field.name].add(field.dataType)
    for name, dtypes in types_by_column.items():
        if len(dtypes) > 1 and not all(
            isinstance(dtype, (NumericType, *NESTED_TYPES)) for dtype in dtypes
        ):
            type_names = " and ".join(sorted(dtype.simpleString() for dtype in dtypes))
            raise ValueError(f"Column {name!r} is stored as {type_names}")
    return union_by_name(
        create_small_df(spark, [], schema) for schema in schemas
    ).schema.toNullable()


def _is_scan_compatible(source: StructType, target: StructType) -> bool:
    type_pairs = (
        (field.dataType, target[field.name].dataType)
        for field in source
        if field.name in target.names
    )
    return all(
        a == b or (a.simpleString(), b.simpleString()) in _SCAN_TYPE_PROMOTIONS
        for a, b in type_pairs
    )


@dataclass(frozen=True)
class _SchemaVariant:
    fingerprint: str
    n_files: int
    first_file: str
    schema: StructType


def _collect_schema_variants(files_df: DataFrame) -> list[_SchemaVariant]:
    """Collect the distinct schemas found by `_read_schema_fingerprints`, in storage order."""
    first = F.min(struct(*_natural_sort_keys(col("path")))).alias("first")
    rows = sorted(
        files_df.groupBy("layout").agg(first, count("*")).collect(),
        key=lambda row: row.first,
    )
    if not rows:
        raise FileNotFoundError("There are no Parquet files to read")
    read = files_df.sparkSession.read.parquet
    return [
        _SchemaVariant(
            fingerprint, n, first.path, read(without_wildcards(first.path)).schema
        )
        for fingerprint, first, n in rows
    ]


def infer_scan_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a merged schema that can read all Parquet files under `path` in a single scan."""
    file_schemas = [
        variant.schema
        for variant in _collect_schema_variants(
            _read_schema_fingerprints(spark, [path], "*")
        )
    ]
    merged_schema = _merge_schemas(spark, file_schemas)
    if not all(
        _is_scan_compatible(file_schema, merged_schema) for file_schema in file_schemas
    ):
        raise ValueError(
            f"The files under {path} differ too much to be read in place: store `union_parts` of them"
        )
    return merged_schema


def union_parts(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str | None = None,
    glob_filter: str = "*",
) -> DataFrame:
    """Union the files under `paths` by column name, filling missing columns with nulls.

    Every non-hidden file matching `glob_filter` must be Parquet, regardless of its extension. The schema is
    inferred unless provided. `name=value` directories add partition columns. Uses a single scan if Spark's reader
    can widen the types natively, and one scan per distinct schema otherwise.
    """

    def create_reader() -> DataFrameReader:
        option = (
            ("basePath", paths[0]) if has_partitions else ("recursiveFileLookup", True)
        )
        return spark.read.option("pathGlobFilter", glob_filter).option(*option)

    with cached(_read_schema_fingerprints(spark, paths, glob_filter)) as files_df:
        variants = _collect_schema_variants(files_df)
        file_schemas = [variant.schema for variant in variants]
        target_schema = (
            as_schema(schema) if schema else _merge_schemas(spark, file_schemas)
        )
        has_partitions = len(paths) == 1 and "=" in posixpath.dirname(
            variants[0].first_file.rpartition(paths[0])[2]
        )
        if all(
            _is_scan_compatible(file_schema, target_schema)
            for file_schema in file_schemas
        ):
            return create_reader().schema(target_schema).parquet(*paths)
        # Each scan skips other schemas' files by ID. The IDs for the most common schema need not be collected.
        most_common = max(variants, key=lambda variant: variant.n_files).fingerprint
        other_file_ids = dict(
            files_df.filter(col("layout") != most_common)
            .groupBy("layout")
            .agg(collect_list("file_id"))
            .collect()
        )
    file_filters = {
        fingerprint: array_contains(
            collection_literal(ids, "array<bigint>"), _file_id()
        )
        for fingerprint, ids in other_file_ids.items()
    }
    file_filters[most_common] = ~any_of(file_filters.values())
    scans = [
        create_reader()
        .schema(variant.schema)
        .parquet(*paths)
        .filter(file_filters[variant.fingerprint])
        for variant in variants
    ]
    union_df = union_by_name([create_small_df(spark, [], target_schema), *scans])
    data_columns = {
        name
        for data_schema in (target_schema, *file_schemas)
        for name in data_schema.names
    }
    cast_columns = (column(field.name).cast(field.dataType) for field in target_schema)
    return union_df.select(
        *cast_columns,
        *(column(name) for name in union_df.columns if name not in data_columns),
    )


def _natural_sort_keys(path: Column) -> list[Column]:
    """Return natural sort keys for paths, so that write or part 2 sorts before 10."""
    padded = regexp_replace(path, "[0-9]+", "0" * 19 + "$0")
    return [regexp_replace(padded, "0*([0-9]{20,})", "$1"), path]


def _file_number_sort_keys(file_name: Column) -> list[Column]:
    """Return sort keys that order `<table>.<i>.parquet` files numerically by `i`, then all other files by name."""
    file_number = regexp_extract(file_name, r"\.([0-9]{1,18})\.parquet\z", 1).try_cast(
        "long"
    )
    return [coalesce(file_number, lit(10**18)), file_name]


def _with_index_by_file_position(
    df: DataFrame, index_col: str, file_col: str, position_col: str, *tiebreakers: str
) -> DataFrame:
    """Add a row index by file and position. Each block is numbered separately; only block counts are sorted globally."""
    block = struct(
        column(file_col).alias("file"),
        floor(column(position_col) / POSITIONS_PER_BLOCK).alias("number"),
    )
    with_block_df = df.withColumn("_block", block)
    counts_df = with_block_df.groupBy("_block").agg(count("*").alias("_size"))
    offsets_df = with_prefix_sum(
        counts_df,
        [*_file_number_sort_keys(col("_block.file")), "_block.number"],
        "_size",
        "_offset",
    )
    row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy(*map(column, [position_col, *tiebreakers]))
    )
    index = (col("_offset") + row_number - 1).alias(index_col)
    return with_block_df.join(offsets_df, "_block").select(
        index, *map(column, df.columns)
    )


def with_row_index(scan_df: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based row index to a Parquet scan, ordered by file and then by position within the file.

    The reader provides each row's position in its file, so only the per-file row counts are sorted and summed.
    """
    if not scan_df.inputFiles():
        return scan_df.select(lit(None).cast("long").alias(index_col), "*")
    df = scan_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    counts_df = df.groupBy("_file").agg(count("*").alias("_size"))
    offsets_df = with_prefix_sum(
        counts_df, _natural_sort_keys(col("_file")), "_size", "_offset"
    )
    index = (col("_offset") + col("_row")).alias(index_col)
    return lookup_join(df, offsets_df, ["_file"], "inner").select(
        index, *map(column, scan_df.columns)
    )


def get_table(
    lake: Lake,
    dataset: str,
    table: str,
    groups: Groups = (),
    sector: str = DEFAULT_SECTOR,
    zone: str | None = None,
    index: str | None = None,
    origin: Sequence[str] = (),
) -> DataFrame:
    """Read all of a table's files as a lazy DataFrame. Raises `TableNotFoundError` if the table does not exist.

    `index` names a leading column to add, holding a zero-based row index in storage order. For a table merged
    from numbered files that tracks row lineage, `origin` lists the source file name column, the row position
    column and any tiebreaker columns.
    """
    df = lake.dataset(dataset, groups, sector).find(table, zone).read()
    if index is None:
        return df
    if index in df.columns:
        raise ValueError(f"The table already has a column {index}")
    if not origin:
        return with_row_index(df, index)
    return _with_index_by_file_position(df, index, *origin)
