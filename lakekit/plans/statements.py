"""Handlers for SQL statements that create, insert into, drop and describe a dataset's tables and views.

Spark parses the statements and runs their queries. Changes are applied through `Table`, because Spark's native
commands would modify files and catalog entries without updating the table's journal.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakekit.functions.columns import column, quoted, create_small_df
from lakekit.lake import Dataset, Lake, Table, TableExistsError, TableNotFoundError
from lakekit.plans.namespace import Namespace, Views, table_at
from lakekit.plans.parsed import Name, Parsed


@dataclass(frozen=True)
class Connection:
    """Runs SQL statements, resolving unqualified names in `dataset`.

    Name resolution prefers `zone`, which is also where new tables are created.
    """

    lake: Lake
    dataset: Dataset | None = None
    zone: str | None = None

    def run(self, statement: Parsed) -> DataFrame:
        """Execute a statement and return its result, or a DataFrame with no columns if it has no result set."""
        statement = statement.with_inner_definitions()
        result = _STATEMENT_HANDLERS.get(statement.kind, Connection._query)(
            self, statement
        )
        return self.lake.spark.range(0).select() if result is None else result

    def _query(self, query: Parsed, *enclosing_views: str) -> DataFrame:
        namespace = (
            Namespace.of_dataset(self.dataset, self.zone)
            if self.dataset
            else Namespace(self.lake)
        )
        return namespace.query(query, enclosing_views)

    def _home(self, name: Name = ()) -> Dataset:
        if self.dataset is None or len(name) > 1:
            raise ValueError(
                f"{'.'.join(name) or 'This statement'} needs a dataset and a bare name in it"
            )
        return self.dataset

    def _table(self, name: Name) -> Table:
        """Resolve `name` to the table a query would read, or to a handle for a new table if none exists."""
        if table := table_at(self.lake, name):
            return table
        preferred = self._home(name).table(name[0], self.zone)
        return (
            preferred
            if preferred.exists()
            or not (fallback := self.dataset.find(name[0])).exists()
            else fallback
        )

    def _create_table(self, statement: Parsed) -> None:
        table = self._table(statement.part("name").name)
        spec = statement.part("tableSpec")
        unsupported_format = {name.lower() for name in spec.values("provider")} - {
            "parquet"
        } or spec.values("serde")
        if (
            unsupported_format
            or spec.values("location")
            or spec.part("optionExpression").values("options")
        ):
            raise ValueError(
                "The lake stores its tables as Parquet under their address: register other files instead"
            )
        if Views(table.dataset).get(table.name):
            raise TableExistsError(f"There is already a view {table.name}")
        if statement.kind.startswith("Create"):
            if statement.value("ignoreIfExists") and table.exists():
                return
            table.require_absent()
        elif not statement.value("orCreate"):
            table.version()
        metadata = {pair._1(): pair._2() for pair in spec.values("properties")} | {
            "partition_by": [
                transform.describe().strip("`")
                for transform in statement.values("partitioning")
            ],
            "description": "".join(spec.values("comment")),
        }
        if statement.kind.endswith("AsSelect"):
            table.write(self._query(statement.part("query")), metadata)
        else:
            table.write(
                create_small_df(
                    self.lake.spark, [], statement.value("tableSchema").toDDL()
                ),
                metadata,
            )

    def _insert(self, statement: Parsed) -> None:
        if statement.values("partitionSpec"):
            raise ValueError(
                "Select the partition columns like all others, instead of giving a PARTITION clause"
            )
        table = self._table(statement.part("table").name)
        df = self._query(statement.part("query"))
        schema = table.version().schema
        target_cols = (
            df.columns
            if statement.value("byName")
            else statement.values("userSpecifiedCols") or schema.names
        )
        lower_cols = [name.lower() for name in target_cols]
        if len(lower_cols) != len(df.columns) or not set(lower_cols) <= {
            name.lower() for name in schema.names
        }:
            raise ValueError(
                f"{len(df.columns)} values for {target_cols} do not fit the columns {schema.names}"
            )
        values = (
            (column(f.name) if f.name.lower() in lower_cols else lit(None)).cast(
                f.dataType
            )
            for f in schema
        )
        write = table.write if statement.value("overwrite") else table.append
        write(df.toDF(*lower_cols).select(*values).toDF(*schema.names))

    def _drop_table(self, statement: Parsed) -> None:
        table = self._table(statement.part("child").name)
        if table.exists() or not statement.value("ifExists"):
            table.drop()

    def _create_view(self, statement: Parsed) -> None:
        full_name = statement.part("child").name
        views = Views(self._home(full_name))
        name = full_name[0]
        if self._table(full_name).exists() or (
            views.get(name) and not statement.value("replace")
        ):
            if statement.value("allowExisting"):
                return
            raise TableExistsError(f"There is already a table or view {name}")
        columns = [pair._1() for pair in statement.values("userSpecifiedColumns")]
        if len(columns) not in (
            0,
            len(self._query(statement.part("query"), name).columns),
        ):
            raise ValueError(f"The query of {name} does not have the columns {columns}")
        views.define(name, *statement.values("originalText"), self.zone, columns)

    def _drop_view(self, statement: Parsed) -> None:
        name = statement.part("child").name
        if (views := Views(self._home(name))).get(name[0]):
            views.drop(name[0])
        elif not statement.value("ifExists"):
            raise TableNotFoundError(f"There is no view {name[0]}")

    def _show(self, statement: Parsed) -> DataFrame:
        namespace = statement.part("namespace")
        dataset = self._home(
            (*namespace.name, "") if namespace.kind == "UnresolvedNamespace" else ()
        )
        entries = [(name, None, "view") for name in Views(dataset).names()]
        if statement.kind == "ShowTables":
            entries += [(table.name, table.zone, "table") for table in dataset.tables()]
        patterns = "".join(statement.values("pattern") or "*").lower().split("|")
        matches = (
            entry
            for entry in entries
            if any(fnmatchcase(entry[0], pattern) for pattern in patterns)
        )
        sorted_matches = sorted(matches, key=lambda entry: entry[0])
        return create_small_df(
            self.lake.spark,
            sorted_matches,
            "table_name string, zone string, kind string",
        )

    def _describe(self, statement: Parsed) -> DataFrame:
        if statement.kind == "DescribeQueryCommand":
            query = statement.part("plan")
        else:
            query = Parsed.of(
                self.lake.spark,
                f"TABLE {'.'.join(map(quoted, statement.part('child').name))}",
            )
        columns = [
            (*name_and_type, position)
            for position, name_and_type in enumerate(self._query(query).dtypes, 1)
        ]
        return create_small_df(
            self.lake.spark,
            columns,
            "column_name string, data_type string, column_position int",
        )

    def _ask_spark(self, statement: Parsed) -> DataFrame:
        return statement.frame({})

    def _explain(self, statement: Parsed) -> DataFrame:
        logical_plan = statement.part("logicalPlan")
        if logical_plan.kind.endswith(
            ("AsSelect", "InsertIntoStatement", "CreateView")
        ):
            logical_plan = logical_plan.part("query")
        plan_text = (
            self._query(logical_plan)
            ._jdf.queryExecution()
            .explainString(statement.value("mode"))
        )
        return create_small_df(self.lake.spark, [[plan_text]], "plan string")


# Statement handlers, keyed by the name of Spark's logical plan node.
_STATEMENT_HANDLERS: dict[str, Callable[[Connection, Parsed], DataFrame | None]] = {
    "CreateTable": Connection._create_table,
    "CreateTableAsSelect": Connection._create_table,
    "ReplaceTable": Connection._create_table,
    "ReplaceTableAsSelect": Connection._create_table,
    "InsertIntoStatement": Connection._insert,
    "DropTable": Connection._drop_table,
    "CreateView": Connection._create_view,
    "DropView": Connection._drop_view,
    "ShowTables": Connection._show,
    "ShowViews": Connection._show,
    "DescribeRelation": Connection._describe,
    "DescribeQueryCommand": Connection._describe,
    "ShowColumns": Connection._describe,
    "ShowFunctions": Connection._ask_spark,
    "DescribeFunction": Connection._ask_spark,
    "ExplainCommand": Connection._explain,
}
