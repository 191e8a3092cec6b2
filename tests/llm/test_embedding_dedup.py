import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import reference_connected_components
from tests.support import collect_sorted_rows
from tripwell.llm.embedding_dedup import find_similar_vector_components
from tripwell.llm.lattice import E8_NEIGHBOUR_OFFSETS, LatticeHasher, nearest_e8
from tripwell.session import create_small_dataframe


def create_vectors_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    return df.repartition(3).withColumns({"cells": lit(1), "digest": lit("unrelated")})


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("tile_size", [256, 16])
def test_neighbour_counts_and_components_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(0)
    centres = normalize_rows(rng.normal(size=(60, 32))).repeat(
        [150, *[6] * 19, *[1] * 40], axis=0
    )
    embeddings = centres + rng.normal(size=centres.shape) * rng.uniform(
        0.01, 0.04, (len(centres), 1)
    )
    embeddings = np.concatenate(
        [
            embeddings,
            embeddings[:30],
            embeddings[:1].repeat(40, axis=0),
            3 * embeddings[-5:],
        ]
    )
    labels = (rng.random(len(embeddings)) < 0.2).astype(int)
    adjacency = (normalize_rows(embeddings) @ normalize_rows(embeddings).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = reference_connected_components(
        range(len(embeddings)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in components.items()
    ]

    vectors_df = create_vectors_df(
        spark, zip(range(len(embeddings)), embeddings.tolist(), labels.tolist())
    )
    result_df = find_similar_vector_components(
        vectors_df, hasher=LatticeHasher(tables=24), tile_size=tile_size
    )
    assert sorted(collect_sorted_rows(result_df)) == expected


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(20, [1.0, 2.0], 1), (21, [1e300, 2e300], 1), (21, [1e300, 2e300], 1)]
    result_df = find_similar_vector_components(
        create_vectors_df(spark, [*rows, (None, [1.0, 2.0], 1)])
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        *singletons,
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
    ]


def test_empty_input_returns_no_components(spark):
    assert find_similar_vector_components(create_vectors_df(spark, [])).count() == 0


def test_hashes_collide_at_similarity_threshold_but_not_for_orthogonal_vectors():
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(1000, 64)))
    orthogonal = rng.normal(size=(1000, 64))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )

    def compute_collision_rate(other, hasher=LatticeHasher()):
        base_cells = hasher.cells(base, 0.98)
        other_cells = hasher.cells(other, 0.98)
        return (
            (
                (base_cells[..., :1] == other_cells)
                | (base_cells == other_cells[..., :1])
            )
            .any(axis=(1, 2))
            .mean()
        )

    similar = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
    assert (
        compute_collision_rate(similar)
        > 0.995
        > compute_collision_rate(similar, LatticeHasher(probes=0))
    )
    assert compute_collision_rate(orthogonal) == 0


def test_decoder_finds_nearest_lattice_point():
    points = np.random.default_rng(2).uniform(-5, 5, (2000, 8))
    nearest = nearest_e8(points)
    assert (
        E8_NEIGHBOUR_OFFSETS.shape == (240, 8)
        and ((E8_NEIGHBOUR_OFFSETS**2).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ E8_NEIGHBOUR_OFFSETS.T <= 1 + 1e-9).all()
