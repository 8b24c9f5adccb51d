"""Experiment tracking and model registry for a space, stored under `<root>/_models/<space>/<name>`."""

import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from lakekit.lake import Lake
from lakekit.lake.lake import Groups
from lakekit.lake.names import sanitize_name
from lakekit.models.evaluation import evaluate
from lakekit.models.features import Encoding
from lakekit.models.model import CLASSIFICATION, Model
from lakekit.models.training import Learner, TrainingTask, fit_models
from lakekit.storage import Journal, unique_name

IN_PROGRESS = "IN_PROGRESS"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"


@dataclass(frozen=True)
class DataSource:
    """A lake table to train on.

    `train_where` selects the training rows (default: all). Rows matching `test_where` are always held out for
    evaluation. Both are SQL predicates or Column expressions. See `TrainingTask` for the other fields.
    """

    dataset: str
    table: str
    zone: str | None = None
    groups: Groups = ()
    features: Sequence[str] = ()
    text_features: Sequence[str] = ()
    train_where: Column | str = "true"
    test_where: Column | str | None = None
    encoding: Encoding = Encoding()
    max_classes: int = TrainingTask.max_classes

    def read(self, lake: Lake) -> DataFrame:
        return (
            lake.dataset(self.dataset, self.groups).find(self.table, self.zone).read()
        )

    def training_rows(self, df: DataFrame) -> DataFrame:
        is_test = (
            expr(self.test_where)
            if isinstance(self.test_where, str)
            else lit(self.test_where)
        )
        return df.filter(self.train_where).filter(~is_test.eqNullSafe(True))


class Models:
    """Train, look up and export models in the space that `groups` resolves to. Any string is a valid model name."""

    def __init__(self, lake: Lake, groups: Groups = ()):
        self.lake = lake
        self._root = f"{lake.root}/_models/{lake.space(groups)}"

    def _folder(self, name: str) -> str:
        return f"{self._root}/{sanitize_name(name)}"

    def _journal(self, name: str, kind: str) -> Journal:
        return Journal(self.lake.storage, f"{self._folder(name)}/{kind}")

    @contextmanager
    def experiment(self, name: str) -> Iterator[dict[str, Any]]:
        """Track the status of the enclosed experiment run. Values added to the yielded dict are stored on success."""
        journal = self._journal(name, "status")
        run_info = {}
        journal.add({"status": IN_PROGRESS})
        try:
            yield run_info
        except BaseException as error:
            journal.add(
                {"status": FAILED, "error": str(error).strip().partition("\n")[0]}
            )
            raise
        journal.add({"status": SUCCEEDED, **run_info})

    def train(
        self,
        name: str,
        data_source: DataSource | Mapping[str, Any],
        label_col: str,
        model_type: str = CLASSIFICATION,
        description: str = "",
        learner: Learner | None = None,
    ) -> Model:
        """Train a model on the labelled rows and save it as the latest version of `name`."""
        with self.experiment(name) as run_info:
            source = (
                data_source
                if isinstance(data_source, DataSource)
                else DataSource(**data_source)
            )
            df = source.read(self.lake)
            feature_lists = source.features, source.text_features
            task = TrainingTask(
                name,
                label_col,
                model_type,
                *feature_lists,
                description,
                source.encoding,
                source.max_classes,
            )
            [model] = fit_models(source.training_rows(df), task, [learner or Learner()])
            run_info["n_train"] = model.card.n_train
            if source.test_where is not None:
                run_info.update(evaluate(model, df.filter(source.test_where)))
            run_info["version"] = self.save(model, run_info)
        return model

    def status(self, name: str) -> dict[str, Any]:
        """Return the `status` of the latest experiment with this name, along with its metrics or `error`.

        An experiment with no recorded status is reported as failed.
        """
        return self._journal(name, "status").last() or {
            "status": FAILED,
            "error": "No such experiment",
        }

    def wait(
        self, name: str, timeout_seconds: float = 86_400, poll_seconds: float = 3
    ) -> dict[str, Any]:
        """Poll an experiment running in another thread or application and return its terminal status."""
        deadline = time.monotonic() + timeout_seconds
        while (status := self.status(name))["status"] == IN_PROGRESS:
            if time.monotonic() >= deadline:
                raise TimeoutError(f"Experiment {name} is still in progress")
            time.sleep(poll_seconds)
        return status

    def save(self, model: Model, metrics: Mapping[str, Any] | None = None) -> int:
        """Save a model as a new version under its name and return the 1-based version number."""
        name = model.card.name
        artifact_dir = unique_name("model")
        model.save(self.lake.storage, f"{self._folder(name)}/{artifact_dir}")
        return self._journal(name, "versions").add(
            {"files": artifact_dir, **vars(model.card), **(metrics or {})}
        )

    def get(self, name: str, version: int | None = None) -> dict[str, Any]:
        """Return the model card and metrics of a saved version (default: the latest)."""
        journal = self._journal(name, "versions")
        latest_version = journal.last_number()
        version = latest_version if version is None else version
        if not 1 <= version <= latest_version:
            raise LookupError(
                f"There are {latest_version} versions of the model {name}"
            )
        return {**journal.read(version), "version": version}

    def _files(self, name: str, version: int | None) -> str:
        return f"{self._folder(name)}/{self.get(name, version)['files']}"

    def load(self, name: str, version: int | None = None) -> Model:
        return Model.load(self.lake.spark, self._files(name, version))

    def download(
        self, name: str, target_dir: str | None = None, version: int | None = None
    ) -> str:
        """Copy a model's artifacts to a new directory for `Model.load`, named after the model by default."""
        target_dir = str(target_dir or sanitize_name(name))
        self.lake.storage.copy(self._files(name, version), target_dir)
        return target_dir
