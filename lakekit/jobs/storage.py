"""Jobs on `lake_objects`, the lake's storage inventory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakekit.jobs.workspace import read_input
from lakekit.operators import inventory


def search_datasets(
    spark: SparkSession, data_dir: str, search_filter: str = "crm"
) -> DataFrame:
    """Find the datasets whose name contains `search_filter`, and summarize their tables, files and size."""
    return inventory.search_datasets(
        read_input(spark, data_dir, "lake_objects"), search_filter
    )


def check_lake_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that violate the lake layout and therefore belong to no table, with the reason for each."""
    return inventory.find_layout_violations(read_input(spark, data_dir, "lake_objects"))


def find_missing_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each folder's file numbering, which would cause incomplete downloads."""
    return inventory.find_missing_files(read_input(spark, data_dir, "lake_objects"))


def storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up storage usage by sector, space and dataset, including usage by small and duplicate files."""
    return inventory.storage_rollup(read_input(spark, data_dir, "lake_objects"))


def list_expired_snapshots(
    spark: SparkSession, data_dir: str, keep: int = 3, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """List the snapshot folders expired under the retention policy. Each table retains its latest `keep` snapshots."""
    return inventory.find_expired_snapshots(
        read_input(spark, data_dir, "lake_objects"), keep, cutoff
    )
