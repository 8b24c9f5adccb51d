"""A data lake toolkit on Apache Spark: load files into named tables, query and publish them, and train on them."""

from lakekit.lake import Dataset, Lake, Table, TableExistsError, TableNotFoundError
from lakekit.models.features import Encoding
from lakekit.models.model import Model
from lakekit.models.registry import DataSource, Models
from lakekit.models.training import Learner
from lakekit.operators.inventory import list_datasets
from lakekit.operators.profiling import describe_dataset
from lakekit.plans.sql import preview_table, run_sql
from lakekit.session import build_session
from lakekit.sinks.files import download_table, export_csv
from lakekit.sources.creation import clone_table, create_table, register_table
from lakekit.sources.directories import initialize_dataset
from lakekit.sources.parts import get_table, union_parts
from lakekit.sources.routing import load_by_destination
from lakekit.sources.uploads import UploadError, load_uploads, upload_table

__all__ = [
    "DataSource",
    "Dataset",
    "Encoding",
    "Lake",
    "Learner",
    "Model",
    "Models",
    "Table",
    "TableExistsError",
    "TableNotFoundError",
    "UploadError",
    "build_session",
    "clone_table",
    "create_table",
    "describe_dataset",
    "download_table",
    "export_csv",
    "get_table",
    "initialize_dataset",
    "list_datasets",
    "load_by_destination",
    "load_uploads",
    "preview_table",
    "register_table",
    "run_sql",
    "union_parts",
    "upload_table",
]
