"""Route many users' upload requests to their spaces, applying the `lake.names` rules as column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    format_string,
    inline,
    lit,
    octet_length,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
)

from lakekit.functions.columns import union_by_name
from lakekit.functions.text import full_match
from lakekit.lake import Dataset, Lake, Table
from lakekit.lake.details import Metadata
from lakekit.lake.names import (
    DEFAULT_SECTOR,
    DEFAULT_ZONE,
    NAME_PATTERN,
    PERSONAL_SPACES,
    SPACE_SEPARATOR,
    validate_name,
)
from lakekit.session import run_concurrently
from lakekit.sinks.files import write_files
from lakekit.sources.validation import CheckedRecords

UPLOADS_FOLDER = "_uploads"


def _destination() -> Column:
    """Return `<space>/<dataset>/<zone>/<table>`, or null if any component is missing or invalid."""
    groups = coalesce("group_names", array().cast("array<string>"))
    group_space = when(size(groups) > 0, groups).otherwise(col("default_space"))
    personal_space = concat(array(lit(PERSONAL_SPACES), "user_name"), groups)
    space = when(size("default_space") > 0, group_space).otherwise(personal_space)
    file_stem = regexp_replace("file_name", r"\.[^.]*\z", "")
    path_segments = array(
        "dataset_name",
        coalesce("zone_name", lit(DEFAULT_ZONE)),
        coalesce("table_name", file_stem),
    )
    all_valid = forall(
        concat(space, path_segments), lambda name: full_match(name, NAME_PATTERN)
    )
    return when(
        all_valid, concat_ws("/", array_join(space, SPACE_SEPARATOR), path_segments)
    )


def route_uploads(
    lake: Lake, requests_df: DataFrame, sector: str = DEFAULT_SECTOR
) -> DataFrame:
    """Write each accepted request's raw file under its table's path and return the status of every request.

    The file is written to `_uploads/<upload_id>.csv` and its `table_details` to `_uploads/<upload_id>.json`.
    Nothing is written for a `dry_run`, or for a request that is `refused` because of an invalid name.
    """
    status = when(col("destination").isNull(), "refused").when(
        col("dry_run"), "dry_run"
    )
    routed_df = requests_df.withColumn("destination", _destination()).withColumn(
        "status", status.otherwise("stored")
    )
    is_stored = col("status") == "stored"

    def build_file_struct(extension: str, content_col: str) -> Column:
        path = format_string(
            f"%s/{UPLOADS_FOLDER}/%d.{extension}", "destination", "upload_id"
        )
        return struct(path.alias("rel_path"), col(content_col).alias("file_text"))

    exploded_files = inline(
        array(
            build_file_struct("csv", "file_text"),
            build_file_struct("json", "table_details"),
        )
    )
    files_df = (
        routed_df.filter(is_stored)
        .select(exploded_files)
        .filter(col("file_text").isNotNull())
    )
    write_files(files_df, f"{lake.root}/{validate_name(sector, 'sector')}")
    n_bytes = when(is_stored, octet_length("file_text").cast("long"))
    return routed_df.select(
        "upload_id", "destination", "status", n_bytes.alias("n_bytes")
    )


@dataclass(frozen=True)
class RoutingResult:
    """The loaded `tables` keyed by destination, and the `upload_id`, `reason` and location of each rejection."""

    tables: dict[str, Table]
    rejected: DataFrame


def load_by_destination(
    lake: Lake,
    requests_df: DataFrame,
    metadata: Metadata,
    sector: str = DEFAULT_SECTOR,
    max_tables: int = 100_000,
) -> RoutingResult:
    """Append each request's valid records, with its `upload_id`, to the request's destination table.

    Dry runs are skipped, and requests with an invalid name are rejected as `bad_name`. All files are parsed in
    one pass and partitioned by destination, so each table load reads only its own records.
    """
    sector = validate_name(sector, "sector")
    routed_df = requests_df.filter(~col("dry_run").eqNullSafe(True)).withColumn(
        "destination", _destination()
    )
    accepted_df = routed_df.filter(col("destination").isNotNull())
    # Hash the destination because it may be too long for a directory name.
    accepted_df = accepted_df.withColumn("folder", xxhash64("destination"))
    checked = CheckedRecords.of_uploads(
        accepted_df, metadata, "destination", "folder"
    ).staged("folder")
    valid_df = checked.valid(struct("destination", "folder").alias("_to"), "upload_id")
    destinations = dict(valid_df.select("_to.*").distinct().take(max_tables + 1))
    if len(destinations) > max_tables:
        raise ValueError(
            f"The uploads name more than {max_tables} tables: raise `max_tables` or divide them"
        )

    def load_table(destination: str) -> Table:
        space, dataset, zone, table_name = destination.split("/")
        matches_destination = (col("_to.folder") == destinations[destination]) & (
            col("_to.destination") == destination
        )
        table = Dataset(lake, sector, space, dataset).table(table_name, zone)
        return table.append(
            valid_df.filter(matches_destination).drop("_to").hint("rebalance"), metadata
        )

    tables = dict(
        zip(destinations, run_concurrently(lake.spark, load_table, destinations))
    )
    invalid_name_df = routed_df.filter(col("destination").isNull()).select(
        "upload_id", lit("bad_name").alias("reason")
    )
    return RoutingResult(
        tables, union_by_name([checked.rejects(accepted_df), invalid_name_df])
    )
