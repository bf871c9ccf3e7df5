import math

import numpy as np
import pytest

from shelfmart.llm.embedding_duplicates import (
    HashFamily,
    max_hamming_distance,
    find_embedding_duplicate_groups,
)
from tests.llm.corpus import collect_concurrently, naive_connected_components, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
EDGE_CASE_ROWS = [
    *[(n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)],
    *[(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)],
    *[
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1.0, 2.0], 1),
    ],
]


def clustered() -> list[tuple]:
    """Generate singletons, loose and tight clusters, duplicates, and a chain with distant ends."""
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((4, 24))
    arc = np.zeros((7, 24))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(7) * 0.3), np.sin(np.arange(7) * 0.3)
    parts = [
        rng.standard_normal((100, 24)),
        centroids[0] + 0.27 * rng.standard_normal((60, 24)),
        centroids[1] + 0.02 * rng.standard_normal((60, 24)),
        np.tile(centroids[1:3], (20, 1)),
        np.repeat(arc, 2, axis=0),
    ]
    vectors = np.vstack(parts)
    ids = rng.permutation(len(vectors)).tolist()
    return [(ids[n], vector, n % 2) for n, vector in enumerate(vectors.tolist())]


@pytest.fixture(scope="module")
def results(spark):
    def find_groups(rows, **options):
        return find_embedding_duplicate_groups(
            table(spark, rows, VECTOR_SCHEMA), **options
        )

    cases = {
        "clustered": lambda: find_groups(clustered(), recall=1 - 1e-6, block_size=8),
        "odd": lambda: find_groups(EDGE_CASE_ROWS),
        "empty": lambda: find_groups([]),
    }
    return collect_concurrently(spark, cases)


def test_edges_and_groups_match_brute_force(results):
    ids, vectors, labels = map(np.array, zip(*clustered()))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    group_ids = naive_connected_components(ids, ids[np.argwhere(adjacency)])
    expected = [
        (n, degree, group_ids[n], group_ids[n] == n)
        for n, degree in zip(ids, adjacency.sum(axis=1))
    ]
    assert sorted(map(tuple, results["clustered"])) == sorted(expected)


def test_invalid_or_incomparable_vectors_have_no_matches(results):
    assert len(results["odd"]) == len(EDGE_CASE_ROWS) and not results["empty"]
    for vec_id, *actual in results["odd"]:
        assert actual == (
            [1, 30, vec_id == 30] if vec_id in (30, 31) else [0, vec_id, True]
        )


@pytest.mark.parametrize("rows", [100, 10**6])
def test_lsh_meets_target_recall_at_similarity_threshold(rows):
    rng = np.random.default_rng(1)
    left, orthogonal = np.linalg.qr(rng.standard_normal((2000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    right = 0.93 * left + math.sqrt(1 - 0.93**2) * orthogonal
    family = HashFamily.for_recall(0.93, 0.99, rows)
    buckets = [
        family.buckets(vectors, family.planes(64), family.tables)
        for vectors in (left, right)
    ]
    assert (buckets[0] == buckets[1]).any(axis=1).mean() > 0.98


def test_hamming_filter_respects_max_false_negative_rate():
    distances = np.random.default_rng(2).binomial(
        256, math.acos(0.93) / math.pi, 200_000
    )
    max_distance = max_hamming_distance(0.93, misses=0.01)
    assert (
        (distances > max_distance).mean() <= 0.01 < (distances >= max_distance).mean()
    )
