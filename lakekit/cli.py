"""Command-line interface. Run `python -m lakekit --root URI <command> ...`, or pass this file to `spark-submit`."""

import argparse
import getpass
import json
import sys
from collections.abc import Sequence

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

import lakekit
from lakekit.jobs.catalog import discover_jobs
from lakekit.models.model import CLASSIFICATION, REGRESSION
from lakekit.plans.deployment import DEFAULT_FOLDER
from lakekit.plans.runner import StepError
from lakekit.plans.sql import PREVIEW_ROWS

# argparse options for each argument. Mappings are passed as YAML or JSON, such as "{since: 2024-01-01}".
_ARGUMENTS = {
    "--zone": {"help": "the table's zone"},
    "--table": {"help": "the table's name; by default the file's"},
    "--metadata": {
        "type": yaml.safe_load,
        "help": "mapping of schema, partition_by, description and so on",
    },
    "--params": {
        "type": yaml.safe_load,
        "help": "mapping of values for the :name markers",
    },
    "--dry-run": {"action": "store_true", "help": "check everything, write nothing"},
    "--replace": {"action": "store_true", "help": "replace the table if it exists"},
    "--resume": {
        "action": "store_true",
        "help": "go on from where the last run stopped",
    },
    "--infer-types": {
        "action": "store_true",
        "help": "type the columns by their values instead of keeping text",
    },
    "--limit": {"type": int, "default": PREVIEW_ROWS},
    "--target": {"help": "the folder to write to"},
    "--path": {"default": DEFAULT_FOLDER, "help": "where the workflow files are"},
    "--filter": {"default": "", "help": "text that the name must contain"},
    "--features": {"nargs": "+", "default": (), "help": "by default all other columns"},
    "--type": {"choices": (CLASSIFICATION, REGRESSION), "default": CLASSIFICATION},
    "--test-where": {
        "help": "SQL condition for rows to test on instead of training on"
    },
    "--into": {
        "metavar": "DATASET.ZONE.TABLE",
        "help": "store the result as this table instead of showing it",
    },
}


def _upload(lake: lakekit.Lake, args: argparse.Namespace) -> DataFrame:
    """Load a CSV file or folder as a table."""
    return lakekit.upload_table(
        lake,
        args.dataset,
        args.source,
        args.table,
        args.zone,
        args.metadata,
        (),
        args.dry_run,
        args.replace,
    )


def _register(lake: lakekit.Lake, args: argparse.Namespace) -> str:
    """Register existing files as an external table without copying them."""
    return lakekit.register_table(
        lake, args.dataset, args.table, args.source, args.zone, args.metadata
    ).sql_name


def _initialize(lake: lakekit.Lake, args: argparse.Namespace) -> list[str]:
    """Initialize a dataset from a directory."""
    result = lakekit.initialize_dataset(
        lake, args.dataset, args.source, zone=args.zone, infer_types=args.infer_types
    )
    return [table.sql_name for table in result.tables.values()]


def _datasets(lake: lakekit.Lake, args: argparse.Namespace) -> DataFrame:
    """List the lake's datasets with their size."""
    return lakekit.list_datasets(lake, args.filter)


def _tables(lake: lakekit.Lake, args: argparse.Namespace) -> list[dict]:
    """List a dataset's tables with their columns and metadata."""
    return lake.dataset(args.dataset).details()


def _describe(lake: lakekit.Lake, args: argparse.Namespace) -> DataFrame:
    """Profile every column of a dataset."""
    return lakekit.describe_dataset(lake, args.dataset)


def _sql(lake: lakekit.Lake, args: argparse.Namespace) -> DataFrame:
    """Run a query or another SQL statement on a dataset."""
    return lakekit.run_sql(lake, args.query, args.dataset, args.params, args.zone)


def _preview(lake: lakekit.Lake, args: argparse.Namespace) -> DataFrame:
    """Show rows of a table's latest state, and save them as CSV if a target is given."""
    return lakekit.preview_table(
        lake, args.dataset, args.table, args.limit, args.target, args.zone
    )


def _download(lake: lakekit.Lake, args: argparse.Namespace) -> list[str]:
    """Export a table as numbered Parquet files."""
    return lakekit.download_table(
        lake, args.dataset, args.table, target=args.target, zone=args.zone
    )


def _publish(lake: lakekit.Lake, args: argparse.Namespace) -> str:
    """Load a table into a database."""
    return lakekit.publish_table(
        lake, args.dataset, args.table, args.jdbc_url, args.zone
    )


def _workflow(lake: lakekit.Lake, args: argparse.Namespace) -> dict:
    """Store and run one workflow."""
    return (
        lakekit.Workflows(lake)
        .submit(args.name, args.path, args.params, args.resume)
        .statuses
    )


def _deploy(lake: lakekit.Lake, args: argparse.Namespace) -> dict:
    """Store and run all workflows under a folder."""
    runs = lakekit.Workflows(lake).deploy(args.path, args.params)
    return {name: run.statuses for name, run in runs.items()}


def _train(lake: lakekit.Lake, args: argparse.Namespace) -> dict:
    """Train and save a model."""
    source = lakekit.DataSource(
        args.dataset,
        args.table,
        args.zone,
        features=args.features,
        test_where=args.test_where,
    )
    models = lakekit.Models(lake)
    models.train(args.name, source, args.label, args.type)
    return models.status(args.name)


def _status(lake: lakekit.Lake, args: argparse.Namespace) -> dict:
    """Show an experiment's status and metrics."""
    return lakekit.Models(lake).status(args.name)


def _score(lake: lakekit.Lake, args: argparse.Namespace) -> DataFrame:
    """Score a table with a saved model."""
    return (
        lakekit.Models(lake)
        .load(args.name)
        .score(lakekit.get_table(lake, args.dataset, args.table, zone=args.zone))
    )


def _job(lake: lakekit.Lake, args: argparse.Namespace) -> DataFrame:
    """Run one of the built-in CRM jobs on a folder of input tables."""
    jobs = discover_jobs()
    if args.name not in jobs:
        raise LookupError(
            f"There is no job {args.name}. The jobs are: {', '.join(jobs)}"
        )
    return jobs[args.name](lake.spark, args.data_dir)


_COMMANDS = {
    _upload: "dataset source --table --zone --metadata --dry-run --replace",
    _register: "dataset table source --zone --metadata",
    _initialize: "dataset source --zone --infer-types",
    _datasets: "--filter",
    _tables: "dataset",
    _describe: "dataset --into",
    _sql: "dataset query --params --zone --into",
    _preview: "dataset table --zone --limit --target",
    _download: "dataset table --zone --target",
    _publish: "dataset table jdbc_url --zone",
    _workflow: "name --path --params --resume",
    _deploy: "--path --params",
    _train: "name dataset table label --zone --features --type --test-where",
    _status: "name",
    _score: "name dataset table --zone --into",
    _job: "name data_dir --into",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakekit", description=lakekit.__doc__)
    parser.add_argument("--root", required=True, help="the lake's folder or URI")
    parser.add_argument(
        "--user", default=getpass.getuser(), help="whose personal space to work in"
    )
    parser.add_argument(
        "--space",
        type=lambda text: text.split(","),
        help="a shared space instead, as group,group",
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for action, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, into=None)
        for name in arguments.split():
            subparser.add_argument(name, **_ARGUMENTS.get(name, {}))
    return parser


def _run(args: argparse.Namespace) -> None:
    lake = lakekit.Lake(lakekit.build_session(), args.root, args.user, args.space)
    if args.into:
        if args.into.count(".") != 2:
            raise ValueError(f"--into takes DATASET.ZONE.TABLE, not {args.into}")
        dataset, zone, name = args.into.split(".")
        result = lake.table(dataset, name, zone).write(args.action(lake, args)).sql_name
    else:
        result = args.action(lake, args)
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=60)
    else:
        print(json.dumps(result, indent=1))


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code. Expected errors print a message instead of a traceback."""
    try:
        _run(_build_parser().parse_args(argv))
    except (ValueError, LookupError, OSError, StepError, AnalysisException) as error:
        print(f"lakekit: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
