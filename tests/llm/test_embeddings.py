import numpy as np

from lakekit.llm import jobs
from lakekit.llm.embeddings import EmbeddingDedup
from tests.llm.odd_rows import with_conflicting_columns
from tests.llm.plain_graphs import reference_components
from tests.support import assert_rows_equal

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random vectors with exactly the given cosine similarity to the input unit vectors."""
    direction = rng.standard_normal(vectors.shape)
    direction = l2_normalize(
        direction - (direction * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * direction


def brute_force_mark_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, min(members), i == min(members))
        for i, members in components.items()
    ]


def test_dense_clusters_and_chains_match_brute_force(frame, as_if_large):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((600, 32)))
    chain = [base_vectors[0]]
    for _ in range(25):
        chain.append(rotate_to_cosine(chain[-1], 0.93, rng))
    duplicates = [
        rotate_to_cosine(np.tile(base_vectors[1], (n, 1)), cosine, rng)
        for n, cosine in ((200, 1), (200, 0.99), (60, 0.93))
    ]
    loose_cluster = rotate_to_cosine(np.tile(base_vectors[2], (150, 1)), 0.95, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                chain,
                *duplicates,
                loose_cluster,
                rotate_to_cosine(base_vectors[3:40], 0.8999, rng),
            ]
        )
    )
    vectors *= rng.uniform(0.1, 10, (len(vectors), 1))
    marked_df = EmbeddingDedup(chunk_size=128).mark(
        frame(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    )
    assert_rows_equal(
        marked_df.select(*RESULT_COLUMNS), brute_force_mark_duplicates(vectors)
    )


def test_recall_is_high_for_pairs_just_above_threshold(frame):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.standard_normal((4000, 64)))
    vectors = np.vstack([base_vectors, rotate_to_cosine(base_vectors, 0.9001, rng)])
    marked_df = EmbeddingDedup(chunk_size=128).mark(
        frame(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    )
    assert marked_df.filter(
        "n_links > 1 OR component_id NOT IN (vec_id, vec_id - 4000)"
    ).isEmpty()
    assert marked_df.filter("NOT kept").count() >= 0.98 * 4000


def test_edge_case_vectors_match_only_when_cosine_is_defined(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    isolated_rows = list(
        enumerate([*invalid_vectors, *invalid_vectors, [-1.0, 0.0], [1.0]])
    )
    connected_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [3.0, 1.0]),
    ]
    rows_3d = [
        (30, [1.0, 0.0, 0.0]),
        (31, [1.0, 0.0, 0.1]),
        (32, [0.0, 0.0, 2.0]),
        (33, [0.0, 0.0, 3.0]),
    ]
    input_df = with_conflicting_columns(
        frame(VECTORS_SCHEMA, *isolated_rows, *connected_rows, *rows_3d, (None, None))
    )
    marked_df = EmbeddingDedup().mark(input_df)
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in isolated_rows] + [
        (None, 0, None, False)
    ]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    expected += [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 1, 32, True),
        (33, 1, 32, False),
    ]
    assert sorted(marked_df.columns) == sorted(input_df.columns)
    assert_rows_equal(
        marked_df.select(*RESULT_COLUMNS, "serial"),
        [(*row, "extra") for row in expected],
    )


def test_empty_input_returns_no_rows(frame):
    assert EmbeddingDedup().mark(frame(VECTORS_SCHEMA)).collect() == []


def test_group_similar_embeddings_matches_brute_force(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet").orderBy("vec_id").collect()
    )
    expected = brute_force_mark_duplicates(np.array([row.embedding for row in rows]))
    assert_rows_equal(jobs.group_similar_embeddings(spark, data_dir), expected)
