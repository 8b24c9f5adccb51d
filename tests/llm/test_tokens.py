import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakekit.functions.columns import create_small_df
from lakekit.llm import jobs
from lakekit.llm.tokens import TokenLookup, count_tokens, get_tokenizer_path
from tests.llm.odd_rows import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan

FRAGMENTS = [
    *"aJIsS'1.!=<>|_ \n\x0b\x1c\x7f\x85\xa0éßİΣ東̸́̌̇가K ",
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "'re", "'LL", "The", "ing"),
    *(" ", "  ", "\N{LOWER ONE EIGHTH BLOCK}", "Á", "<s>", "</s>", "<0x41>"),
]


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def tiny_lookup(spark, request):
    """Build a TokenLookup whose table and cache are small enough to exercise hits, misses and a full cache."""
    documents_df = create_small_df(
        spark, [(1, "The a a ing 1 . ! 's")], DOCUMENTS_SCHEMA
    )
    return TokenLookup.build(
        documents_df,
        get_tokenizer_path(request.param),
        table_entries=4,
        cache_entries=16,
    )


def reference_token_ids(lookup: TokenLookup, text: str) -> list[int]:
    if isinstance(tokenizer := lookup.tiers.value.tokenizer, Tokenizer):
        return tokenizer.encode(text, add_special_tokens=False).ids
    return tokenizer.encode(text)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
            "".join
        ),
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer_for_any_text(tiny_lookup, texts):
    ids, offsets = tiny_lookup.encode(
        pa.array(["sliced, off", *texts], pa.string())[1:]
    )
    expected = [reference_token_ids(tiny_lookup, text) for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert len(tiny_lookup.tiers.value.cache) <= 16


def test_frequent_pre_tokens_bypass_cache(frame):
    lookup = TokenLookup.build(
        frame(DOCUMENTS_SCHEMA, (1, "Often, often.")), get_tokenizer_path()
    )
    lookup.count(pa.array(["OFTEN seldom often"]))
    assert set(lookup.tiers.value.cache) == {b"seldom"}


def test_lookup_table_contains_globally_most_frequent_pre_tokens(frame):
    documents_df = frame(
        DOCUMENTS_SCHEMA,
        (1, "early " * 2000 + "late " * 1500),
        (2, "other " * 2000 + "late " * 1500),
    )
    lookup = TokenLookup.build(
        documents_df.repartition(2), get_tokenizer_path(), table_entries=1
    )
    assert lookup.tiers.value.pieces.to_pylist() == [b"", b"late"]


def test_edge_case_rows_are_tokenized_without_truncation(frame, encode):
    documents = [*EDGE_CASE_DOCUMENTS, (8, "x" * 50_000)]
    df = with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *documents))
    counts_df = count_tokens(df, TokenLookup.build(df, get_tokenizer_path()))
    assert counts_df.columns == df.columns
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(encode(text))) for doc_id, text in documents],
    )


def test_token_counts_match_sentencepiece_library(frame, corpus):
    documents = [*EDGE_CASE_DOCUMENTS, *corpus.items()]
    path = get_tokenizer_path("piece_bpe_32k.model")
    df = frame(DOCUMENTS_SCHEMA, *documents)
    processor = SentencePieceProcessor(model_file=path)
    counts_df = count_tokens(df, TokenLookup.build(df, path)).select(
        "doc_id", "n_tokens"
    )
    assert_rows_equal(
        counts_df,
        [(doc_id, len(processor.encode(text or ""))) for doc_id, text in documents],
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tiny_lookup):
    # Synthetic test data with deliberately invalid UTF-8.
    df = spark.sql("SELECT CAST(X'6120FF' AS string) AS text")
    assert count_tokens(df, tiny_lookup).first().n_tokens == len(
        reference_token_ids(tiny_lookup, "a \ufffd")
    )


def test_empty_input_returns_no_counts(frame):
    assert (
        count_tokens(
            frame(DOCUMENTS_SCHEMA),
            TokenLookup.build(frame(DOCUMENTS_SCHEMA), get_tokenizer_path()),
        ).collect()
        == []
    )


def test_rejects_tokenizer_without_word_splitting(frame, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = ByteLevel(use_regex=False)
    tokenizer.save(str(tmp_path / "whole.json"))
    with pytest.raises(ValueError, match="one by one"):
        TokenLookup.build(frame(DOCUMENTS_SCHEMA), str(tmp_path / "whole.json"))


def test_counts_corpus_tokens_without_shuffle(spark, data_dir, corpus, encode):
    counts_df = jobs.count_corpus_tokens(spark, data_dir)
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in corpus.items()
    ]
    assert_rows_equal(counts_df, [(*row, row[2] > 2048) for row in expected_counts])
    assert "Exchange" not in get_query_plan(counts_df)
