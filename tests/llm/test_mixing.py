import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col, spark_partition_id

from lakekit.llm import jobs
from lakekit.llm.mixing import (
    COPIES_PER_RUN,
    mix_sources,
    poisson_quantile,
    repetition_rates,
)
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, with_conflicting_columns
from tests.support import assert_rows_equal

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def skewed(frame):
    sources = ["web"] * 4000 + ["books"] * 800 + [None] * 200 + ["spam"] * 1000
    return frame(
        SOURCE_DOCUMENTS_SCHEMA,
        *((doc_id, "ten bytes!", source) for doc_id, source in enumerate(sources))
    )


def test_poisson_quantile_matches_reference(frame):
    def reference_quantile(mean: float, p: float) -> int:
        pmf = (
            math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in count()
        )
        return (
            next(n for n, cdf in enumerate(accumulate(pmf)) if cdf >= p) if mean else 0
        )

    cases = [
        (mean, p)
        for mean in (0.0, 0.01, 1.0, 7.5, 3000.0)
        for p in (1e-9, 0.3, 0.5, 0.97, 0.999999)
    ]
    result_df = frame("mean double, chance double", *cases).select(
        "*", poisson_quantile(col("mean"), col("chance"))
    )
    assert_rows_equal(result_df, [(*case, reference_quantile(*case)) for case in cases])


def test_poisson_sampling_matches_source_weights(skewed, as_if_large):
    rates_df = repetition_rates(
        skewed, {"web": 2, "books": 2, None: 1, "absent": 5}, epochs=2
    )
    assert_rows_equal(
        rates_df.select("source", "rate"),
        [("web", 1.2), ("books", 6.0), (None, 12.0), ("spam", 0.0)],
    )
    mixed = mix_sources(skewed, rates_df).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 4800, "books": 4800, None: 2400}, rel=0.06
    )
    frequencies = Counter(
        Counter(row.doc_id for row in mixed if row.source == "web").values()
    )
    for n in (1, 2, 3):
        assert frequencies[n] / 4000 == pytest.approx(
            math.exp(-1.2) * 1.2**n / math.factorial(n), abs=0.02
        )


def test_shuffle_order_depends_on_seed_not_partitioning(skewed):
    rates_df = repetition_rates(skewed)
    mixed = mix_sources(skewed, rates_df).collect()
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    assert len({row.source for row in mixed[:100]}) == 4
    assert mix_sources(skewed.repartition(3), rates_df).collect() == mixed
    assert mix_sources(skewed, rates_df, seed=1).collect() != mixed


def test_upsamples_document_thousands_of_times(frame):
    docs_df = frame(SOURCE_DOCUMENTS_SCHEMA, (1, "rare", "gold"))
    copy_indices = [
        row["copy"]
        for row in mix_sources(
            docs_df, repetition_rates(docs_df, epochs=5000)
        ).collect()
    ]
    assert sorted(copy_indices) == list(range(len(copy_indices)))
    assert COPIES_PER_RUN < len(copy_indices) == pytest.approx(5000, rel=0.06)


def test_duplicate_rows_are_sampled_independently_without_partition_skew(frame):
    docs_df = frame(SOURCE_DOCUMENTS_SCHEMA, *[(None, "again", "web")] * 5000)
    mixed_df = mix_sources(docs_df, repetition_rates(docs_df))
    partition_sizes = [
        size for _, size in mixed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == pytest.approx(5000, rel=0.06)
        and max(partition_sizes) < 1000
    )


def test_mixing_preserves_edge_case_rows(frame):
    input_df = with_conflicting_columns(
        frame(SOURCE_DOCUMENTS_SCHEMA, *((*row, None) for row in EDGE_CASE_DOCUMENTS))
    )
    mixed_df = mix_sources(input_df, repetition_rates(input_df, epochs=15))
    assert mixed_df.columns == input_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "rate").filter("copy = 0"),
        [(*row, "extra") for row in EDGE_CASE_DOCUMENTS],
    )


def test_empty_input_or_weights_return_no_rows_and_negative_weights_raise(
    frame, skewed
):
    assert mix_sources(
        frame(SOURCE_DOCUMENTS_SCHEMA), repetition_rates(frame(SOURCE_DOCUMENTS_SCHEMA))
    ).isEmpty()
    assert mix_sources(skewed, repetition_rates(skewed, {})).isEmpty()
    with pytest.raises(ValueError):
        repetition_rates(skewed, {"web": -1})


def test_mix_corpus_samples_about_one_epoch_and_preserves_text(spark, data_dir, corpus):
    mixed = jobs.mix_corpus(spark, data_dir).collect()
    assert len(mixed) == pytest.approx(len(corpus), rel=0.1)
    assert all(row.text == corpus[row.doc_id] for row in mixed)
