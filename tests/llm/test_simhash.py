import re
from collections import Counter
from itertools import combinations, product

import pytest
import xxhash

from lakekit.llm import jobs
from lakekit.llm.links import NO_CLIQUE, tiled_self_join
from lakekit.llm.simhash import SimHashDedup
from tests.llm.odd_rows import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.llm.plain_graphs import reference_components
from tests.support import assert_rows_equal


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = Counter(
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    )
    hashes = [
        (xxhash.xxh64(shingle.encode(), seed=42).intdigest(), n)
        for shingle, n in shingles.items()
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes if h >> bit & 1) > shingles.total()
    )


def brute_force_simhash_groups(documents: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in documents]
    indices = range(len(documents))
    groups = reference_components(
        indices,
        [
            (a, b)
            for a, b in combinations(indices, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    member_ids = [
        {documents[member][0] for member in groups[i]} - {None} for i in indices
    ]
    return [
        (documents[i][0], fingerprints[i], min(member_ids[i], default=None))
        for i in indices
    ]


def test_edge_case_groups_match_brute_force(frame):
    actual = (
        SimHashDedup()
        .groups(with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS)))
        .collect()
    )
    assert_rows_equal(
        [(doc_id, bits % 2**64, group_id) for doc_id, bits, group_id in actual],
        brute_force_simhash_groups(EDGE_CASE_DOCUMENTS),
    )


def test_corpus_groups_match_brute_force(spark, data_dir, corpus):
    expected = [
        (doc_id, f"{bits:016x}", group_id)
        for doc_id, bits, group_id in brute_force_simhash_groups(list(corpus.items()))
    ]
    assert_rows_equal(jobs.group_near_copies(spark, data_dir), expected)


@pytest.mark.parametrize(("max_distance", "shared_blocks"), [(3, 3), (2, 1)])
def test_connected_components_are_exact_for_chains_and_skewed_buckets(
    frame, chance, as_if_large, max_distance, shared_blocks
):
    def flip_random_bits(bits: int, n: int, positions: range = range(64)) -> int:
        return bits ^ sum(1 << bit for bit in chance.sample(positions, n))

    fingerprints = [chance.getrandbits(64)]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], chance.choice([1, 2, 3, 3, 3, 4]))
        )
    fingerprints += [
        flip_random_bits(fingerprints[50], chance.randrange(7), range(40, 64))
        for _ in range(300)
    ]
    signed_fingerprints = {bits - (bits >> 63 << 64) for bits in fingerprints}
    similar_pairs = [
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    dedup = SimHashDedup(
        max_distance=max_distance, shared_blocks=shared_blocks, chunk_size=32
    )
    edges = dedup.links(frame("bits long", *zip(signed_fingerprints))).collect()
    assert reference_components(signed_fingerprints, edges) == reference_components(
        signed_fingerprints, similar_pairs
    )


def test_tiled_self_join_bounds_tile_size_and_emits_each_pair_once(frame, as_if_large):
    cliques = [NO_CLIQUE] * 50 + [1] * 5 + [2] * 90 + [3] * 40
    members = [(0, clique, member) for member, clique in enumerate(cliques)] + [
        (1, 2, n) for n in range(200, 260)
    ]
    tiles = tiled_self_join(
        frame("bucket int, clique int, member int", *members), chunk_size=16
    ).collect()
    pairs_per_tile = (
        combinations(t.ones, 2) if t.others is None else product(t.ones, t.others)
        for t in tiles
    )
    expected = [
        (a, b)
        for a, b in combinations(range(len(cliques)), 2)
        if cliques[a] != cliques[b] or cliques[a] < 2
    ]
    assert (
        sorted(tuple(sorted(pair)) for pairs in pairs_per_tile for pair in pairs)
        == expected
    )
    assert max(len(tile.ones) for tile in tiles) <= 32


def test_deduplication_keeps_one_row_per_group_and_all_columns(frame, as_if_large):
    df = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS, (20, "TWO\nwords"))
    )
    deduplicated_df = SimHashDedup().drop_copies(df)
    assert deduplicated_df.columns == df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 4, 5, 6, 8, 9, 11)],
    )


def test_deduplicating_empty_input_returns_no_rows(frame):
    assert SimHashDedup().drop_copies(frame(DOCUMENTS_SCHEMA)).collect() == []
