from os.path import commonprefix

import pytest
from pyspark.sql.functions import col

from lakekit.llm.fingerprints import (
    BASE,
    MODULUS,
    PrefixHashes,
    longest_common_extension,
    compare_spans,
    fingerprint_texts,
)
from tests.llm.odd_rows import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def reference_fingerprint(text: str) -> str:
    hash_value = 0
    for char in reversed(text):
        hash_value = (hash_value * BASE + ord(char) + 1) % MODULUS
    return f"{len(text):08x}{hash_value:016x}"


@pytest.mark.parametrize("length", [0, 1, 4095, 4096, 4097, 12_288])
def test_fingerprint_matches_polynomial_hash_at_block_boundaries(length):
    assert PrefixHashes("\U0010ffff" * length).fingerprint == reference_fingerprint(
        "\U0010ffff" * length
    )


def test_spans_and_extensions_match_direct_string_comparison(chance):
    left, right = (
        "".join(chance.choices("a\x00🙂", [3000, 1, 1], k=length))
        for length in (9000, 13_000)
    )
    left_hashes = PrefixHashes(left)
    right_hashes = PrefixHashes(right)
    for _ in range(300):
        i = chance.randrange(5001)
        j = chance.randrange(9001)
        n = chance.randrange(4001)
        assert left_hashes.span_equals(i, right_hashes, j, n) == (
            left[i : i + n] == right[j : j + n]
        )
        assert left_hashes.extension(i, right_hashes, j) == len(
            commonprefix([left[i:], right[j:]])
        )
        assert left_hashes.backward_extension(i, right_hashes, j) == len(
            commonprefix([left[:i][::-1], right[:j][::-1]])
        )


def test_distinguishes_texts_that_collide_modulo_power_of_two():
    left, right = (
        "".join(letters[n.bit_count() % 2] for n in range(4096))
        for letters in ("ab", "ba")
    )
    assert PrefixHashes(left).fingerprint != PrefixHashes(right).fingerprint


def test_similarity_is_fraction_in_common_prefix_or_suffix(frame):
    cases = [
        ("abcd", "abxy", 0.5),
        ("abcd", "axcd", 0.75),
        ("aa", "aaaa", 0.5),
        ("ab", None, 0.0),
        (None, "", 1.0),
    ]
    result_df = fingerprint_texts(
        frame("text string, new string, x double", *cases), versions={"revision": "new"}
    )
    assert_rows_equal(result_df.select("text", "new", "near_revision"), cases)


def test_longest_common_extension_handles_arbitrary_offsets(frame):
    cases = [
        ("xabcy", 1, "abcz", 0, 3),
        ("ab", 5, "ab", 0, 0),
        ("ab", -1, "b", 0, 0),
        (None, None, "a", 0, None),
    ]
    input_df = frame("one string, i int, other string, j int, n long", *cases)
    assert_rows_equal(
        input_df.withColumn("n", longest_common_extension("one", "i", "other", "j")),
        cases,
    )


def test_compares_multiple_spans_per_text_pair(frame):
    spans = [(1, 0, 3), (1, 0, 4), (2, 1, 0), (4, 3, 9), (0, None, 1), None]
    schema = "n int, one string, other string, spans array<struct<i: int, j: int, size: int>>"
    input_df = frame(
        schema,
        (1, "x🙂bcy", "🙂bcz", spans),
        (2, None, "", [(0, 0, 0)]),
        (3, "a", "a", []),
        (4, "a", "a", None),
    )
    expected = [(True, 3), (False, 3), (True, 2), (False, 0), None, None]
    actual = dict(
        input_df.select("n", compare_spans("one", "other", "spans")).collect()
    )
    assert actual == {1: expected, 2: [(True, 0)], 3: [], 4: None}


def test_fingerprints_full_text_of_edge_case_rows(frame):
    input_df = with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS))
    assert fingerprint_texts(input_df).columns == input_df.columns
    result_df = fingerprint_texts(input_df, versions={"self": col("text")}).select(
        "doc_id", "fingerprint", "near_self"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, reference_fingerprint(text or ""), 1.0)
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
    )
    assert fingerprint_texts(frame(DOCUMENTS_SCHEMA)).collect() == []
