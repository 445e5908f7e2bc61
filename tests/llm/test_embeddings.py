"""Test embedding similarity links against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from staygrid.llm.cross_polytope import hadamard_transform, plan_lsh, unit_rows
from staygrid.llm.embeddings import link_embeddings
from staygrid.runtime import local_table
from tests.llm.corpus import sort_rows, brute_force_components

SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_hadamard_transform_matches_explicit_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize(("vectors", "width"), [(10**3, 64), (10**7, 64), (10**9, 300)])
def test_lsh_plan_maintains_recall_across_corpus_sizes(vectors, width):
    rng = np.random.default_rng(5)
    lsh = plan_lsh(vectors, 0.9, 0.99)
    unit_vectors = unit_rows(rng.normal(size=(500, width)))
    left = lsh.buckets(unit_vectors)
    right = lsh.buckets(rotate_vectors(unit_vectors, 0.9, rng))
    assert ((left[:, :, :1] == right) | (right[:, :, :1] == left)).any(
        axis=(1, 2)
    ).mean() >= 0.97


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    base = unit_rows(rng.normal(size=(1_000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:500], 0.9001, rng),
            rotate_vectors(base[500:], 0.8999, rng),
        ]
    )
    result = link_embeddings(
        local_table(spark, enumerate(vectors.tolist()), SCHEMA)
    ).toPandas()
    link_counts = result.sort_values("vec_id").n_links.to_numpy()
    assert (
        link_counts[:500].mean() >= 0.98
        and link_counts.max() == 1
        and not link_counts[500:1_000].any()
    )


def test_large_clusters_and_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centroids = unit_rows(rng.normal(size=(40, 64)))
    cluster = rotate_vectors(np.repeat(centroids[:1], 400, axis=0), 0.995, rng)
    valid = [
        *centroids.tolist(),
        *cluster.tolist(),
        *[centroids[1].tolist()] * 30,
        [1, 2],
        [2, 4.1],
        [-1, -2],
        [1, 2, 0],
    ]
    valid += [(centroids[2] * scale).tolist() for scale in (1e-300, 1e300)]
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = [*enumerate(valid + invalid), (0, valid[0]), (None, valid[3])]
    unit_vectors = [
        None if vector in invalid else unit_rows(np.array([vector]))[0]
        for _, vector in rows
    ]

    def is_linked(i: int, j: int) -> bool:
        left, right = unit_vectors[i], unit_vectors[j]
        return (
            left is not None
            and right is not None
            and len(left) == len(right)
            and left @ right >= 0.9
        )

    ids = [vec_id for vec_id, _ in rows]
    components = brute_force_components(ids, is_linked)
    df = local_table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS item", "2 AS kept", "3 AS vector"
    )
    assert sort_rows(link_embeddings(df, block_vectors=50).collect()) == sort_rows(
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (min_id, n_links) in zip(ids, components)
    )
