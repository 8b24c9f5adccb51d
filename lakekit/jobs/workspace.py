"""Shared helpers for reading job inputs and writing job outputs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lakekit.lake import Dataset, Lake
from lakekit.operators.snapshots import Extracts
from lakekit.scratch import get_checkpoint_folder
from lakekit.session import run_concurrently
from lakekit.sinks.database import Database
from lakekit.sources.creation import register_table
from lakekit.storage import unique_name

DATASET = "crm"
RAW = "raw"
DERIVED = "derived"
SHARED_SPACE = ("common",)
JOB_USER = "jobs"

DATABASE_URL_SETTING = "spark.lakekit.dashboard.url"

log = logging.getLogger(__name__)


def input_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))


def read_inputs(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda table: read_input(spark, data_dir, table), tables
            ),
        )
    )


def read_contact_extracts(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts(read_input(spark, data_dir, "contact_snapshots"), "contact_id")


def read_non_dry_run_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV uploads, excluding dry runs."""
    return read_input(spark, data_dir, "csv_uploads").filter("NOT dry_run")


def create_lake(
    spark: SparkSession,
    user: str = JOB_USER,
    default_space: tuple[str, ...] = SHARED_SPACE,
) -> Lake:
    """Create an empty lake with its own SQL namespace in the cluster's shared checkpoint folder."""
    tenant = unique_name("run")
    lake = Lake(
        spark, f"{get_checkpoint_folder(spark)}/{tenant}", user, default_space, tenant
    )
    log.info("This run writes its tables under %s", lake.root)
    return lake


def register_inputs(
    lake: Lake, data_dir: str, *tables: str, dataset: str = DATASET
) -> Dataset:
    """Register the inputs as tables in the raw zone, without copying their data."""
    run_concurrently(
        lake.spark,
        lambda name: register_table(
            lake, dataset, name, input_path(data_dir, name), RAW
        ),
        tables,
    )
    return lake.dataset(dataset)


def create_crm_dataset(spark: SparkSession) -> Dataset:
    """Create a new lake and return its empty CRM dataset."""
    return create_lake(spark).dataset(DATASET)


def write_derived_table(df: DataFrame, name: str, zone: str = DERIVED) -> DataFrame:
    """Write `df` as a table in a new lake and read it back."""
    return create_crm_dataset(df.sparkSession).table(name, zone).write(df).read()


def dashboard_database(spark: SparkSession) -> Database:
    """Return the database configured by `spark.lakekit.dashboard.url`, falling back to a new embedded one.

    The embedded database runs in-process, so it only works for sessions whose executors share that process.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    return Database(
        spark, url or f"jdbc:derby:memory:{unique_name('dashboard')};create=true"
    )
