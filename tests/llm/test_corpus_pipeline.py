from collections import Counter

import pytest

import corpus_pipeline
from lakekit.llm import jobs
from lakekit.llm.pii import find_spans, mask_spans
from lakekit.scratch import materialize
from tests.llm.odd_rows import EDGE_CASE_DOCUMENTS, with_conflicting_columns
from tests.llm.test_packing import assert_full_sequences
from tests.llm.test_simhash import brute_force_simhash_groups
from tests.support import assert_rows_equal

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark, data_dir, corpus, encode):
    docs_df = jobs.read_corpus(spark, data_dir)
    stage_outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "packing" or docs_df.dtypes == input_dtypes
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, masked, mixed, chunks = stage_outputs

    accepted_ids = [
        row.doc_id
        for row in jobs.score_quality(spark, data_dir).filter("predicted = 1").collect()
    ]
    assert_rows_equal(
        [row[:2] for row in filtered],
        [(doc_id, corpus[doc_id]) for doc_id in accepted_ids],
    )
    canonical_ids = {
        min_id
        for *_, min_id in brute_force_simhash_groups([row[:2] for row in filtered])
    }
    assert_rows_equal(
        deduplicated, [row for row in filtered if row.doc_id in canonical_ids]
    )
    assert len(deduplicated) < len(filtered) < len(corpus)
    expected_masked = [
        (row.doc_id, mask_spans(row.text, find_spans(row.text))) for row in deduplicated
    ]
    assert_rows_equal([row[:2] for row in masked], expected_masked)
    assert set(masked) != set(deduplicated) and all(
        row.n_chars == len(row.text) for row in masked
    )
    assert set(mixed) < set(masked) and max(Counter(mixed).values()) > 1
    token_counts = [
        (chunk.doc_id, chunk.doc_tokens) for chunk in chunks if chunk.start == 0
    ]
    assert_rows_equal(
        token_counts, [(row.doc_id, len(encode(row.text)) + 1) for row in mixed]
    )
    assert_full_sequences(chunks, 2048)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows(spark, frame, data_dir, name, stage):
    docs_df = frame(
        DOCUMENTS_SCHEMA, *((*row, None, None, None) for row in EDGE_CASE_DOCUMENTS)
    )
    result_df = materialize(stage(spark, with_conflicting_columns(docs_df), data_dir))
    if name == "packing":
        assert_rows_equal(
            result_df.filter("start = 0").select("doc_id"), docs_df.select("doc_id")
        )
    else:
        assert result_df.dtypes == docs_df.dtypes and set() < set(
            result_df.collect()
        ) <= set(docs_df.collect())


def test_pipeline_handles_empty_corpus(spark, frame, data_dir, tmp_path):
    frame(DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "labels.parquet").symlink_to(f"{data_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
