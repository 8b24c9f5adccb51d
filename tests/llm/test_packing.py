import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from lakekit.llm import jobs
from lakekit.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from lakekit.llm.tokens import TokenLookup, get_tokenizer_path
from tests.llm.odd_rows import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan


def packed(docs_df, eos_token_id=1, **kwargs):
    return pack_documents(
        docs_df,
        TokenLookup.build(docs_df, get_tokenizer_path()),
        eos_token_id,
        **kwargs,
    )


def assert_full_sequences(chunks, sequence_length: int) -> None:
    position = 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert divmod(position, sequence_length) == (chunk.sequence_id, chunk.offset)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_rows_round_trip_through_packing(frame, encode, end_id):
    documents = [*EDGE_CASE_DOCUMENTS, *[(9, "a hot repeated row")] * 200]
    chunks = packed(
        with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *documents)),
        end_id,
        sequence_length=100,
    ).collect()
    assert_full_sequences(chunks, 100)
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = tokens_by_doc[chunk.doc_id, chunk.doc_tokens, chunk.doc_position]
        assert (chunk.start, chunk.length) == (len(token_ids), len(chunk.ids))
        token_ids += chunk.ids
    expected = [
        (doc_id, len(encode(text)) + 1, [*encode(text), end_id])
        for doc_id, text in documents
    ]
    assert_rows_equal(
        [(*key[:2], token_ids) for key, token_ids in tokens_by_doc.items()], expected
    )


def test_packing_clusters_documents_by_topic(frame, chance):
    topics = [
        "goal match team league score coach",
        "oven flour sugar bake dough salt",
        "star orbit moon comet sun sky",
    ]
    documents = [
        (doc_id, " ".join(chance.choices(topics[doc_id % 3].split(), k=80)))
        for doc_id in range(300)
    ]
    ordered_docs = (
        packed(frame(DOCUMENTS_SCHEMA, *documents))
        .filter("start = 0")
        .orderBy("doc_position")
        .collect()
    )
    assert [row.curve_key for row in ordered_docs] == sorted(
        row.curve_key for row in ordered_docs
    )
    assert (
        sum(prev.doc_id % 3 != curr.doc_id % 3 for prev, curr in pairwise(ordered_docs))
        < 30
    )


def test_only_the_last_sequence_is_padded(frame, encode):
    chunks_df = packed(
        frame(DOCUMENTS_SCHEMA, (1, "a b c d"), (2, "a b c d")), sequence_length=4
    )
    a, b, c, d = encode("a b c d")
    expected = [
        (0, [a, b, c, d], [4]),
        (1, [1, a, b, c], [1, 3]),
        (2, [d, 1, 0, 0], [2]),
    ]
    assert_rows_equal(assemble_sequences(chunks_df, sequence_length=4), expected)


def test_empty_input_returns_no_chunks(frame):
    assert packed(frame(DOCUMENTS_SCHEMA)).collect() == []


def test_pack_corpus_produces_full_sequences(spark, data_dir, corpus, encode):
    manifest_df = jobs.pack_corpus(spark, data_dir)
    chunks = manifest_df.collect()
    tokens_by_doc = {
        doc_id: np.array([*encode(text), 1], "<u4") for doc_id, text in corpus.items()
    }
    assert_full_sequences(chunks, 2048)
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    assert "SinglePartition" not in get_query_plan(manifest_df)
