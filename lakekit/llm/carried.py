"""Pass input columns through an operator without name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


class PassthroughColumns:
    """Aliases input columns to the placeholders in `names`. `rows` holds these columns, then `working_cols`."""

    def __init__(self, input_df: DataFrame, **working_cols: Column):
        self._given = {
            f"column_{index}": name for index, name in enumerate(input_df.columns)
        }
        self.names = list(self._given)
        self.rows = input_df.select("*", *working_cols.values()).toDF(
            *self.names, *working_cols
        )

    def name_of(self, column_name: str) -> str:
        return next(
            alias
            for alias, original in self._given.items()
            if original.lower() == column_name.lower()
        )

    def restored(
        self, df: DataFrame, added_cols: Mapping[str, Column | str] | None = None
    ) -> DataFrame:
        """Select the input columns under their original names, plus `added_cols`, which replace same-named inputs."""
        added_cols = added_cols or {}
        output_names = {
            original.lower() if original.lower() in added_cols else alias: original
            for alias, original in self._given.items()
        }
        output_names |= {name: name for name in added_cols}
        return df.select(*(added_cols.get(name, name) for name in output_names)).toDF(
            *output_names.values()
        )
