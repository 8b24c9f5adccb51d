"""Jobs that ingest `dataset_files`, a directory tree stored as one row per file, into a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakekit.functions.columns import create_small_df
from lakekit.functions.text import full_match
from lakekit.jobs.workspace import DATASET, RAW, create_lake, read_input
from lakekit.operators.profiling import describe_dataset, profile_tables, value_counts
from lakekit.plans.sql import run_sql
from lakekit.scratch import new_scratch_path
from lakekit.sinks.files import write_files
from lakekit.sources import directories
from lakekit.sources.creation import register_table
from lakekit.sources.csv_records import parse_csv_texts

COLUMN_COUNTS_SCHEMA = (
    "table_name string, column_name string, n_rows long, n_filled long, n_distinct long"
)
ANSWER_SCHEMA = "answer_id bigint, contact_id bigint, score double, comment string, fax string, answered_on date, channel string"
LOYALTY_METADATA = {
    "format": "csv",
    "schema": "entry_id bigint, contact_id bigint, store_code string, points bigint, month string",
    "description": "Loyalty points, delivered in one folder per month",
}
POINTS_PER_STORE_SQL = """
    SELECT month, store_code, count(*) AS n_entries, sum(points) AS total_points
    FROM loyalty_points
    GROUP BY month, store_code
"""


def initialize_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the directory tree as a dataset and count rows, populated values and distinct values per column.

    Non-data files are recorded in the `skipped_files` table in the `audit` zone.
    """
    lake = create_lake(spark)
    result = directories.initialize_dataset(
        lake, DATASET, read_input(spark, data_dir, "dataset_files"), zone=RAW
    )
    lake.table(DATASET, "skipped_files", "audit").write(result.skipped)
    if not result.tables:
        return create_small_df(spark, [], COLUMN_COUNTS_SCHEMA)
    return profile_tables(
        {name: table.read() for name, table in result.tables.items()}, value_counts
    )


def initialize_typed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the files to a staging directory, load them with inferred column types, and profile the dataset."""
    staging_dir = new_scratch_path(spark, "delivery")
    lake = create_lake(spark)
    lake.storage.make_folder(staging_dir)
    write_files(read_input(spark, data_dir, "dataset_files"), staging_dir)
    directories.initialize_dataset(
        lake, DATASET, staging_dir, zone=RAW, infer_types=True
    )
    return describe_dataset(lake, DATASET).drop("zone")


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each table in the directory tree from all of its files, without sampling."""
    return directories.infer_table_schemas(read_input(spark, data_dir, "dataset_files"))


def union_drifted_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV files in `survey_answers/` into one typed table, aligning by name to handle schema drift."""
    files = read_input(spark, data_dir, "dataset_files").filter(
        col("rel_path").startswith("survey_answers/")
    )
    return directories.align_by_name(
        parse_csv_texts(directories.filter_csv_files(files)), ANSWER_SCHEMA, "rel_path"
    )


def register_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the month-partitioned loyalty files, register them as an external table, and sum points with SQL."""
    files = read_input(spark, data_dir, "dataset_files")
    staging_dir = new_scratch_path(spark, "delivery")
    lake = create_lake(spark)
    lake.storage.make_folder(f"{staging_dir}/loyalty_points")
    write_files(
        files.filter(
            full_match("rel_path", r"loyalty_points/month=[^/]+/[^/_.][^/]*\.csv")
        ),
        staging_dir,
    )
    register_table(
        lake,
        DATASET,
        "loyalty_points",
        f"{staging_dir}/loyalty_points",
        RAW,
        LOYALTY_METADATA,
    )
    return run_sql(lake, POINTS_PER_STORE_SQL, DATASET)
