"""Lake and dataset access. Tables are stored at `<root>/<sector>/<space>/<dataset>/<zone>/<table>`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from lakekit.lake.catalog import Catalog
from lakekit.lake.names import (
    DEFAULT_SECTOR,
    DEFAULT_ZONE,
    SPACE_SEPARATOR,
    validate_name,
    is_name,
    resolve_groups,
)
from lakekit.lake.table import Table
from lakekit.storage import ManagedFolders, Storage

Groups = Sequence[str] | None


class Lake:
    """A user's entry point to the lake at `root`, which may be any URI that Spark can read and write.

    `default_space` is used for requests that specify no groups; if it is empty, all requests are scoped to the
    user's personal space. `tenant` prefixes every SQL name, so several lakes can share one catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        user: str,
        default_space: Groups = (),
        tenant: str = "main",
    ):
        self.spark = spark
        self.storage = Storage(spark)
        self.root = self.storage.qualified(str(root))
        self.user = user
        self.default_space = default_space
        self.tenant = validate_name(tenant, "tenant")
        self.catalog = Catalog.of(spark)
        self.own_folders = ManagedFolders(self.storage)

    def space(self, groups: Groups = ()) -> str:
        """Resolve `groups` to a space folder name for this user. Used for both reads and writes."""
        resolved_groups = resolve_groups(self.user, self.default_space, groups)
        return SPACE_SEPARATOR.join(
            validate_name(group, "group") for group in resolved_groups
        )

    def dataset(
        self, name: str, groups: Groups = (), sector: str = DEFAULT_SECTOR
    ) -> Dataset:
        return Dataset(
            self,
            validate_name(sector, "sector"),
            self.space(groups),
            validate_name(name, "dataset"),
        )

    def datasets(
        self, groups: Groups = (), sector: str = DEFAULT_SECTOR
    ) -> list[Dataset]:
        """List the datasets in a space."""
        names = self.storage.folders(
            f"{self.root}/{validate_name(sector, 'sector')}/{self.space(groups)}"
        )
        return [self.dataset(name, groups, sector) for name in names if is_name(name)]

    def search(self, text: str = "") -> list[Dataset]:
        """Search all sectors and spaces for datasets whose name contains `text` (ASCII case-insensitive)."""
        search_term = text.encode().lower().decode()
        return [
            Dataset(self, sector, space, name)
            for sector in filter(is_name, self.storage.folders(self.root))
            for space in self.storage.folders(f"{self.root}/{sector}")
            if all(map(is_name, space.split(SPACE_SEPARATOR)))
            for name in self.storage.folders(f"{self.root}/{sector}/{space}")
            if is_name(name) and search_term in name
        ]

    def table(
        self,
        dataset: str,
        table: str,
        zone: str | None = None,
        groups: Groups = (),
        sector: str = DEFAULT_SECTOR,
    ) -> Table:
        return self.dataset(dataset, groups, sector).table(table, zone)


@dataclass(frozen=True)
class Dataset:
    """A named set of tables in a space, divided into zones such as `raw` and `derived`."""

    lake: Lake
    sector: str
    space: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.lake.root}/{self.sector}/{self.space}/{self.name}"

    def database(self, zone: str) -> str:
        """Return the catalog database name for a zone: `<tenant>__<sector>__<space>__<dataset>__<zone>`."""
        return SPACE_SEPARATOR.join(
            [self.lake.tenant, self.sector, self.space, self.name, zone]
        )

    def create(self) -> Dataset:
        """Create the dataset folder so it is listed even without tables. Writing a table also creates it."""
        self.lake.storage.make_folder(self.path)
        return self

    def table(self, name: str, zone: str | None = None) -> Table:
        zone = DEFAULT_ZONE if zone is None else zone
        return Table(self, validate_name(zone, "zone"), validate_name(name, "table"))

    def zones(self) -> list[str]:
        return [zone for zone in self.lake.storage.folders(self.path) if is_name(zone)]

    def tables(self, zone: str | None = None) -> list[Table]:
        """List the existing tables in `zone`, or in all zones if omitted."""
        candidates = (
            self.table(name, zone_name)
            for zone_name in ([validate_name(zone, "zone")] if zone else self.zones())
            for name in self.lake.storage.folders(f"{self.path}/{zone_name}")
            if is_name(name)
        )
        return [table for table in candidates if table.exists()]

    def details(self) -> list[dict]:
        """Return each table's identifiers, columns and metadata without opening any data files."""

        def describe_table(table: Table) -> dict:
            version = table.version()
            identifiers = {
                "zone": table.zone,
                "table": table.name,
                "sql_name": table.sql_name,
            }
            columns = {
                field.name: field.dataType.simpleString() for field in version.schema
            }
            return {
                **identifiers,
                "version": version.number,
                "columns": columns,
                **asdict(version.details),
            }

        return [describe_table(table) for table in self.tables()]

    def find(self, name: str, zone: str | None = None) -> Table:
        """Resolve a table for reading. Without `zone`, try the default zone, then a unique match in any zone."""
        table = self.table(name, zone)
        if zone or table.exists():
            return table
        matches = [
            candidate
            for candidate in (self.table(name, zone_name) for zone_name in self.zones())
            if candidate.exists()
        ]
        if len(matches) > 1:
            raise ValueError(
                f"Table {name!r} is in the zones {[candidate.zone for candidate in matches]}: name one"
            )
        return matches[0] if matches else table
