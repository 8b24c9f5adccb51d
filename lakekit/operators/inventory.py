"""Reports on a listing of the lake's storage, such as an object store's inventory.

A listing has one row per file: `object_key`, `size_bytes`, `modified_at` and `content_hash`. Tables that
are delivered to the lake are laid out as

    <sector>/<space>/<dataset>/<zone>/<table>/[snapshot_date=YYYY-MM-DD/]<table>.<i>.parquet
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    col,
    collect_set,
    concat_ws,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode_outer,
    first,
    floor,
    format_string,
    get,
    grouping_id,
    lag,
    left,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_substr,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from lakekit.functions.columns import (
    all_of,
    evaluate_once,
    create_small_df,
    union_by_name,
)
from lakekit.functions.parsing import DATE_PATTERN
from lakekit.functions.text import ascii_lower, full_match
from lakekit.lake import Dataset, Lake, Table
from lakekit.lake.names import NAME_PATTERN, SPACE_PATTERN
from lakekit.session import run_concurrently
from lakekit.storage import without_wildcards

SMALL_FILE_BYTES = 8 * 1024 * 1024
FILE_NUMBERS_PER_BLOCK = 32_768

_TABLE_PATH_COLUMNS = [
    "sector",
    "space_name",
    "dataset_name",
    "zone_name",
    "table_name",
]
_DATASET_COLUMNS = _TABLE_PATH_COLUMNS[:3]
_DATA_FILE_PATTERN = "(?:[^/_.][^/]*+/){5,}+[^/_.][^/]*+"


def _list_active_files(table: Table) -> DataFrame:
    """List the `path`, `length` and `modificationTime` of a table's active files without opening them."""
    reader = table.lake.spark.read.option("recursiveFileLookup", True)
    return reader.load(
        list(map(without_wildcards, table.version().live_folders(table.path))),
        "binaryFile",
    )


def list_objects(lake: Lake, search_filter: str = "") -> DataFrame:
    """List the active files of all tables in the matching datasets, without content hashes.

    Object keys follow the delivered-table layout regardless of physical location, so the listing works with
    every report in this module.
    """

    def list_table_objects(table: Table) -> DataFrame:
        snapshot = regexp_substr("path", lit(f"snapshot_date={DATE_PATTERN}(?=/)"))
        folder = concat_ws("/", lit(table.path.removeprefix(f"{lake.root}/")), snapshot)
        file_number = row_number().over(Window.partitionBy(folder).orderBy("path")) - 1
        modified_at = convert_timezone(None, lit("UTC"), "modificationTime")
        key = format_string(f"%s/{table.name}.%d.parquet", folder, file_number)
        return (
            _list_active_files(table)
            .select(key, "length", modified_at)
            .toDF("object_key", "size_bytes", "modified_at")
        )

    tables = (
        table for dataset in lake.search(search_filter) for table in dataset.tables()
    )
    schema = "object_key string, size_bytes long, modified_at timestamp_ntz, content_hash string"
    return union_by_name(
        [create_small_df(lake.spark, [], schema), *map(list_table_objects, tables)]
    )


def _parse_snapshot_date(folder: Column) -> Column:
    return regexp_extract(folder, rf"\Asnapshot_date=({DATE_PATTERN})\z", 1).try_cast(
        "date"
    )


def filter_data_files(objects: DataFrame) -> DataFrame:
    """Return the non-hidden Parquet files inside table folders, with their path segments as columns."""
    key = col("object_key")
    segments = split(key, "/")
    return objects.filter(
        key.endswith(".parquet") & full_match(key, _DATA_FILE_PATTERN)
    ).withColumns(
        {
            name: get(segments, i)
            for i, name in enumerate([*_TABLE_PATH_COLUMNS, "below_table"])
        }
    )


def search_datasets(objects: DataFrame, search_filter: str = "") -> DataFrame:
    """Summarise the tables, files and size of datasets whose name contains the filter (ASCII case-insensitive)."""
    matching = filter_data_files(objects).filter(
        ascii_lower("dataset_name").contains(ascii_lower(lit(search_filter)))
    )
    return matching.groupBy(*_DATASET_COLUMNS).agg(
        count_distinct("zone_name", "table_name").alias("n_tables"),
        count("*").alias("n_files"),
        F.sum("size_bytes").alias("n_bytes"),
        F.max("modified_at").alias("last_modified_at"),
    )


def list_datasets(lake: Lake, search_filter: str = "") -> DataFrame:
    """List the datasets matched by `Lake.search` with their current table, row, file and byte counts.

    Datasets without tables are included. Registered files are counted; superseded files are not.
    """

    def get_table_stats(table: Table) -> tuple[int, int, int]:
        return (
            table.read().count(),
            *_list_active_files(table)
            .agg(count("*"), zeroifnull(F.sum("length")))
            .first(),
        )

    def summarise_dataset(dataset: Dataset) -> tuple:
        table_stats = run_concurrently(lake.spark, get_table_stats, dataset.tables())
        return (
            dataset.sector,
            dataset.space,
            dataset.name,
            len(table_stats),
            *map(sum, zip((0, 0, 0), *table_stats)),
        )

    counts_ddl = "n_tables long, n_rows long, n_files long, n_bytes long"
    rows = run_concurrently(lake.spark, summarise_dataset, lake.search(search_filter))
    return create_small_df(
        lake.spark,
        rows,
        f"sector string, space_name string, dataset_name string, {counts_ddl}",
    )


def find_layout_violations(objects: DataFrame) -> DataFrame:
    """Return files that violate the layout, each with its first `problem`. `_SUCCESS` markers are ignored."""
    depth = F.size("segments")
    segments = [get("segments", i) for i in range(6)]
    file_name = element_at("segments", -1)
    table = segments[4]
    has_valid_names = all_of(
        full_match(segments[i], SPACE_PATTERN if i == 1 else NAME_PATTERN)
        for i in range(5)
    )
    is_part_file = file_name.startswith(table) & full_match(
        substr(file_name, length(table) + 1), r"\.[0-9]+\.parquet"
    )
    violation = (
        when(file_name == "_SUCCESS", None)
        .when(~depth.isin(6, 7), "bad_depth")
        .when(~has_valid_names, "bad_name")
        .when((depth == 7) & _parse_snapshot_date(segments[5]).isNull(), "bad_folder")
        .when(~is_part_file, "bad_file")
        .when(col("size_bytes") <= 0, "empty_file")
    )
    checked = objects.withColumn("segments", split("object_key", "/")).select(
        "object_key", evaluate_once(violation).alias("problem"), "size_bytes"
    )
    return checked.filter(col("problem").isNotNull())


def find_missing_files(objects: DataFrame) -> DataFrame:
    """Return the ranges of file numbers missing from each folder, between 0 and its maximum file number.

    File numbers are grouped into bounded blocks so that a folder with millions of files is not sorted in one
    task. Only the blocks are sorted per folder, to find the maximum number preceding each block.
    """
    key = col("object_key")
    file_name = substring_index(key, "/", -1)
    file_numbers = filter_data_files(objects).select(
        left(key, length(key) - length(file_name) - 1).alias("folder"),
        evaluate_once(
            regexp_extract(file_name, r"\.([0-9]{1,9})\.parquet\z", 1).try_cast("long")
        ).alias("number"),
    )

    def build_gap(before: Column, after: Column) -> Column:
        return struct(
            (before + 1).alias("first_missing"), (after - 1).alias("last_missing")
        )

    def is_nonempty(gap: Column) -> Column:
        return gap["first_missing"] <= gap["last_missing"]

    inner_gaps = F.filter(
        transform("numbers", lambda n, i: build_gap(get("numbers", i - 1), n)),
        is_nonempty,
    )
    blocks = (
        file_numbers.dropna()
        .groupBy("folder", floor(col("number") / FILE_NUMBERS_PER_BLOCK))
        .agg(sort_array(collect_set("number")).alias("numbers"))
        .select(
            "folder",
            array_min("numbers").alias("least"),
            array_max("numbers").alias("greatest"),
            inner_gaps.alias("gaps"),
        )
    )
    prev_block_max = lag("greatest", 1, -1).over(
        Window.partitionBy("folder").orderBy("least")
    )
    gaps_between_blocks = blocks.select(
        "folder", build_gap(prev_block_max, col("least")).alias("gap")
    )
    gaps_within_blocks = blocks.select("folder", explode_outer("gaps").alias("gap"))
    return (
        gaps_between_blocks.union(gaps_within_blocks)
        .filter(is_nonempty(col("gap")))
        .select("folder", "gap.*")
    )


def storage_rollup(
    objects: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Roll up file and byte counts for the lake (`depth` 0) and each sector (1), space (2) and dataset (3).

    `copy_bytes` is the size of duplicate files: those with the same hash and size as an older file anywhere in
    the lake. It is computed as all hashed bytes minus the originals' bytes, which avoids joining each file to
    its duplicate group.
    """
    files = filter_data_files(objects)
    size = col("size_bytes")
    is_hashed = col("content_hash").isNotNull()
    file_sizes = files.select(
        *_DATASET_COLUMNS,
        size.alias("n_bytes"),
        when(is_hashed, size).otherwise(0).alias("copy_bytes"),
    )
    originals = (
        files.filter(is_hashed)
        .groupBy("content_hash", size)
        .agg(
            min_by(
                struct(*_DATASET_COLUMNS), struct("modified_at", "object_key")
            ).alias("home")
        )
        .select("home.*", (-size).alias("copy_bytes"))
    )
    # A rollup of empty input has no grand total, so add a placeholder row to guarantee a lake-level result.
    placeholder = objects.sparkSession.range(1).select(lit(0).alias("copy_bytes"))
    levels = union_by_name([file_sizes, originals, placeholder]).rollup(
        *_DATASET_COLUMNS
    )
    totals = levels.agg(
        (len(_DATASET_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        count("n_bytes").alias("n_files"),
        zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
        count_if(col("n_bytes") < small_file_bytes).alias("n_small_files"),
        F.sum("copy_bytes").alias("copy_bytes"),
    )
    report = totals.filter("depth = 0 OR n_files > 0")
    return report.select(
        "depth", *_DATASET_COLUMNS, "n_files", "n_bytes", "n_small_files", "copy_bytes"
    )


def find_expired_snapshots(
    objects: DataFrame, retain_last: int, cutoff: date
) -> DataFrame:
    """Return snapshots dated before `cutoff`, excluding each table's latest `retain_last`. Deletes nothing."""
    snapshots = (
        filter_data_files(objects)
        .groupBy(
            concat_ws("/", *_TABLE_PATH_COLUMNS).alias("table_path"),
            _parse_snapshot_date(col("below_table")).alias("snapshot_date"),
        )
        .agg(count("*").alias("n_files"), F.sum("size_bytes").alias("n_bytes"))
        .filter(col("snapshot_date").isNotNull())
    )
    newest_first = Window.partitionBy("table_path").orderBy(desc("snapshot_date"))
    ranked = snapshots.withColumns(
        {
            "newest_date": first("snapshot_date").over(newest_first),
            "age": row_number().over(newest_first),
        }
    )
    return ranked.filter(
        (col("age") > retain_last) & (col("snapshot_date") < cutoff)
    ).drop("age")
