"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, "Random features for large-scale kernel machines", 2007) approximate a
Gaussian kernel. Each partition computes partial sums of the normal equations, so training uses all labelled rows and
tasks emit only fixed-size matrices. Isotonic regression then maps leave-one-out scores to probabilities.
"""

import math
import operator
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    lit,
    rint,
    stddev_pop,
)

from lakekit.functions.columns import column
from lakekit.llm.texts import apply_row_udf, whole_text, with_derived_columns
from lakekit.operators.joins import lookup_join
from lakekit.operators.sizing import can_broadcast
from lakekit.scratch import materialize

QUALITY_THRESHOLD = 0.3
# Number of calibration bins per unit of score, over the range -1 to 2.
CALIBRATION_STEPS = 1000

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ).encode(),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)


def text_statistics(data: bytes) -> dict[str, float]:
    """Compute language-agnostic statistics of a full UTF-8 text, without word lists. Most are ratios."""
    words = data.lower().split()
    lines = [line for line in map(bytes.strip, data.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(len(parts), 1) for parts in (data, words, lines))
    byte_freqs = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / n_bytes
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    return {
        **dict(zip(_BYTE_CLASSES, _BYTE_CLASS_MATRIX @ byte_freqs)),
        "log_bytes": math.log1p(len(data)),
        "byte_entropy": -nonzero_freqs @ np.log2(nonzero_freqs),
        "compressed": min(1.0, len(zlib.compress(data, 1)) / n_bytes),
        "log_word_length": math.log1p(word_lengths.sum() / n_words),
        "one_byte_words": np.count_nonzero(word_lengths == 1) / n_words,
        "short_words": np.count_nonzero((word_lengths == 2) | (word_lengths == 3))
        / n_words,
        "distinct_words": len(word_counts) / n_words,
        "repeats_of_top_word": (max(word_counts.values(), default=1) - 1) / n_words,
        "stuttered_words": sum(map(operator.eq, words, words[1:])) / n_words,
        "repeated_lines": (len(lines) - len(set(lines))) / n_lines,
        "finished_lines": sum(line.endswith(b".") for line in lines) / n_lines,
    }


STATISTICS = tuple(text_statistics(b""))


def document_statistics(text: Column | str = "text") -> Column:
    """Return the STATISTICS of a text as an array column. Null is treated as an empty string."""
    return apply_row_udf(
        lambda data: list(text_statistics(data).values()),
        "array<double>",
        whole_text(text).cast("binary"),
    )


def describe(
    documents: DataFrame, required_ids: DataFrame | None = None, row_id: str = "doc_id"
) -> DataFrame:
    """Materialize the ID and `statistics` of all documents, or of at least those in `required_ids`.

    The filter applies only if the IDs can be broadcast. Otherwise, processing all texts is cheaper than a shuffle.
    """
    texts = documents.select(column(row_id), "text")
    if required_ids is not None and can_broadcast(
        ids := required_ids.select(column(row_id))
    ):
        texts = texts.join(ids, row_id, "left_semi")
    return materialize(
        texts.select(column(row_id), document_statistics().alias("statistics"))
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Cosine features whose dot products approximate a Gaussian kernel on standardised statistics, plus a bias term."""

    means: np.ndarray
    scales: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        z_scores = (
            statistics.flatten().to_numpy().reshape(-1, len(self.means)) - self.means
        ) / self.scales
        # arcsinh dampens outliers, so one extreme statistic cannot put a document far from every training example.
        cosines = np.cos(
            np.arcsinh(z_scores) @ self.frequencies + self.phases
        ) * math.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(cosines))])


def isotonic_fit(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores. Return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positive_sums, sizes = np.array(pools).T
    return score_sums / sizes, positive_sums / sizes


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the Gram matrix of the features, augmented with the label in the last row and column."""
    size = len(features.phases) + 2

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            gram += augmented.T @ augmented
        indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch([indices, gram.ravel()[indices]], ["place", "product"])

    indices, totals = (
        examples.mapInArrow(compute_partial_gram, "place long, product double")
        .groupBy("place")
        .sum("product")
        .toArrow()
    )
    upper = np.zeros((size, size))
    upper.flat[indices.to_numpy()] = totals.to_numpy()
    return upper + np.triu(upper, 1).T


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic calibration on leave-one-out scores, so no holdout set is needed."""

    def compute_loo_scores(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = features(statistics)
        leverages = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
        return pa.array(
            np.clip(
                (design_matrix @ weights - leverages * labels.to_numpy())
                / (1 - leverages),
                -1,
                2,
            )
        )

    score_bin = rint(
        arrow_udf(compute_loo_scores, "double")("statistics", "label")
        * CALIBRATION_STEPS
    )
    histogram = (
        examples.select(score_bin.alias("step"), "label")
        .groupBy("step")
        .agg(F.sum("label"), count("*"))
    )
    bins, positives, counts = np.array(sorted(histogram.collect())).T
    return isotonic_fit(bins / CALIBRATION_STEPS, positives, counts)


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on Fourier `features`. `chances` holds the probability of label 1 at each score in `knots`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        statistics_df: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        row_id: str = "doc_id",
        n_features: int = 256,
        bandwidth: float = 4.0,
        penalty: float = 0.1,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on the `statistics` of all rows in `statistics_df` whose ID has a label of 0 or 1 in `labels`.

        Other labels and null IDs are ignored, and multiple labels for one ID are averaged. With a single class,
        every score equals that class; with no labels every score is 1, so nothing is rejected.
        """
        valid_labels = labels.filter(column(label).cast("double").isin(0, 1))
        targets = valid_labels.groupBy(column(row_id).alias("id")).agg(
            avg(column(label).cast("double")).alias("label")
        )
        inputs = statistics_df.select(column(row_id).alias("id"), "statistics")
        examples = materialize(lookup_join(inputs, targets, ["id"], "inner").drop("id"))

        stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
        moments = (
            array(*(coalesce(moment(c), lit(0.0)) for c in stat_cols))
            for moment in (avg, stddev_pop)
        )
        n_examples, means, stddevs = examples.agg(count("*"), *moments).first()
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(STATISTICS), n_features)) / bandwidth
        phases = rng.uniform(0, 2 * math.pi, n_features)
        features = FourierFeatures(
            np.array(means), np.maximum(stddevs, 0.02), frequencies, phases
        )
        if not n_examples:
            return cls(features, np.zeros(n_features + 1), np.zeros(1), np.ones(1))

        gram = _normal_equations(examples, features)
        # Avoid `linalg.inv`: some OpenBLAS builds hang in its factorisation once the process has forked to start Spark.
        eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
        inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
        weights = inverse @ gram[:-1, -1]
        return cls(
            features, weights, *_fit_calibration(examples, features, weights, inverse)
        )

    def score(
        self,
        df: DataFrame,
        statistics: Column | None = None,
        threshold: float = QUALITY_THRESHOLD,
    ) -> DataFrame:
        """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score >= threshold` and else 0.

        Scores depend only on `statistics`, computed from `text` by default, so identical texts score the same.
        Every row is scored, including null and empty texts. Existing columns with the output names are overwritten.
        """
        features = self.features
        weights = self.weights
        knots = self.knots
        probabilities = self.chances

        def predict_proba(batch: pa.Array) -> pa.Array:
            # Round off the low-order bits of the matrix product, which vary with batch size.
            return pa.array(
                np.interp(np.round(features(batch) @ weights, 8), knots, probabilities)
            )

        scores = arrow_udf(predict_proba, "double")(
            document_statistics() if statistics is None else statistics
        )
        return with_derived_columns(
            df,
            scores,
            lambda score: {
                "score": score,
                "predicted": (score >= threshold).cast("int"),
            },
        )
