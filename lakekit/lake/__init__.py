"""Lake paths and the named tables stored at them."""

from lakekit.lake.details import TableDetails, TableVersion
from lakekit.lake.lake import Dataset, Lake
from lakekit.lake.table import Table, TableExistsError, TableNotFoundError

__all__ = [
    "Dataset",
    "Lake",
    "Table",
    "TableDetails",
    "TableExistsError",
    "TableNotFoundError",
    "TableVersion",
]
