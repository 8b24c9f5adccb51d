"""A trained model: its MLlib pipeline and a model card with its training metadata."""

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, get

from lakekit.functions.columns import column, collection_literal
from lakekit.storage import Storage

CLASSIFICATION = "CLASSIFICATION"
REGRESSION = "REGRESSION"

PREDICTION_COLUMN = "_estimate"
PROBABILITY_COLUMN = "_probabilities"


@dataclass(frozen=True)
class ModelCard:
    """Model metadata. `classes` holds a classifier's labels as strings, in the sort order of the original type.

    `naive_guess` is the baseline prediction: the majority class or the label mean.
    """

    name: str
    model_type: str
    label: str
    label_type: str
    features: list[str]
    description: str
    learner: str
    n_train: int
    naive_guess: str | float
    classes: list[str] = field(default_factory=list)
    term_sources: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Model:
    card: ModelCard
    stages: PipelineModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add predictions to every row of a batch or streaming DataFrame. Only the feature columns are required.

        `prediction` has the label's type, or is a double for regression. Classifiers add its `confidence`. Binary
        classifiers also add `score`, the probability of the positive class (the greater label, e.g. true).
        """
        outputs = self._outputs()
        passthrough_cols = [column(name) for name in df.columns if name not in outputs]
        return self.stages.transform(df).select(
            *passthrough_cols, *(value.alias(name) for name, value in outputs.items())
        )

    def _outputs(self) -> dict[str, Column]:
        if self.card.model_type == REGRESSION:
            return {"prediction": col(PREDICTION_COLUMN)}
        probabilities = vector_to_array(col(PROBABILITY_COLUMN))
        outputs = {}
        class_index = col(PREDICTION_COLUMN)
        if len(self.card.classes) == 2:
            outputs["score"] = probabilities[1]
            class_index = probabilities[1] >= 0.5
        prediction = get(
            collection_literal(self.card.classes, "array<string>"),
            class_index.cast("int"),
        )
        return outputs | {
            "prediction": prediction.cast(self.card.label_type),
            "confidence": array_max(probabilities),
        }

    def save(self, storage: Storage, model_dir: str) -> None:
        """Write `card.json` and a `stages` directory that can be loaded with MLlib alone."""
        self.stages.save(f"{model_dir}/stages")
        storage.write_text(
            f"{model_dir}/card.json", json.dumps(asdict(self.card), indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Model":
        """Load a model directly from its directory, without the registry."""
        card = ModelCard(
            **json.loads(Storage(spark).read_text(f"{model_dir}/card.json"))
        )
        return cls(card, PipelineModel.load(f"{model_dir}/stages"))
