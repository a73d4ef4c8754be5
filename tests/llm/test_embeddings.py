import math
from collections import Counter

import numpy as np
import pytest

from cellwave.llm import embeddings
from cellwave.llm.embeddings import SubspaceJoinConfig, cluster_embeddings
from tests.llm.support import reference_components, with_clashing_columns


def table(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


@pytest.mark.parametrize(
    "width, join",
    [
        (64, SubspaceJoinConfig()),
        (14, SubspaceJoinConfig(block_size=4, tile_values=25 * 14)),
    ],
)
def test_clusters_match_brute_force(spark, as_if_large, width, join):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(100, width))
    near_threshold = np.repeat(centroids, 4, axis=0) + rng.normal(0, 0.33, (400, width))
    dense_cluster = centroids[0] + rng.normal(0, 0.02, (150, width))
    vectors = np.vstack(
        [
            near_threshold,
            dense_cluster,
            dense_cluster[[0] * 50],
            3 * near_threshold[:20],
        ]
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    result = cluster_embeddings(table(spark, list(enumerate(vectors.tolist()))), join)
    expected = [
        (i, adjacency[i].sum(), component, component == i)
        for i, component in components.items()
    ]
    assert sorted(result.collect()) == expected
    assert 100 < len(set(components.values())) < 350


def test_skewed_cell_is_joined_in_bounded_passes(spark, monkeypatch):
    original_links = embeddings._links
    shuffle_row_counts = []

    def links_spy(assignments_df, join):
        shuffle_row_counts.append(assignments_df.count())
        return original_links(assignments_df, join)

    monkeypatch.setattr(embeddings, "_links", links_spy)
    monkeypatch.setattr(embeddings, "_TILES_PER_CORE", 0)
    dense_cluster = 1 + np.random.default_rng(2).normal(0, 0.001, (300, 8))
    config = SubspaceJoinConfig(block_size=4, tile_values=75 * 8, copies_per_pass=2)
    result = cluster_embeddings(
        table(spark, list(enumerate(dense_cluster.tolist()))), config
    )
    assert sorted(result.collect()) == [(i, 299, 0, i == 0) for i in range(300)]
    assert max(shuffle_row_counts) < (2 + 2) * 300 < sum(shuffle_row_counts)


@pytest.mark.parametrize("n_hosts", [1500, 900, 1])
def test_candidate_pairs_include_each_close_pair_once(n_hosts):
    points = np.random.default_rng(3).normal(0, 0.125, (1500, 4))
    points[::3] = points[0]
    is_host = np.arange(len(points)) < n_hosts
    pair_counts = np.zeros((len(points), len(points)), int)
    for left, right in embeddings._find_candidate_pairs(points, 0.025, is_host):
        np.add.at(pair_counts, (np.minimum(left, right), np.maximum(left, right)), 1)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    is_eligible = np.triu(is_host[:, None] & (is_host.all() | ~is_host), 1)
    assert (pair_counts[is_eligible & (squared_distances <= 0.025)] == 1).all()
    assert not pair_counts[~is_eligible | (squared_distances > 0.0251)].any()


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    invalid_rows = list(enumerate(invalid + invalid))
    similar_rows = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
    ]
    unmatched_rows = [(23, [3.0, 4.0, 0.0]), (24, [-3.0, -4.0]), (None, [3.0, 4.0])]
    result = cluster_embeddings(
        with_clashing_columns(
            table(spark, invalid_rows + similar_rows + unmatched_rows)
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows + unmatched_rows
    ]
    clustered = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert Counter(map(tuple, result.collect())) == Counter(singletons + clustered)


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [4.0, -3.000001])]
    result = cluster_embeddings(table(spark, rows), SubspaceJoinConfig(min_cosine=0.8))
    assert sorted(result.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(table(spark, [])).collect() == []
