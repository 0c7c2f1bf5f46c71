import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm.embeddings import link_embeddings
from platewise.llm.lattice import ROOTS, LatticeIndex, nearest_e8
from platewise.llm.queries import embedding_groups
from tests.comparing import to_sorted_rows
from tests.llm.graphs import compute_degrees_and_components


@pytest.fixture
def vectors_of(table_of):
    return lambda rows: table_of(
        rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()), label=pa.int32()
    )


def random_unit_vectors(count: int, seed: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(unit_vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Return vectors with exactly the given cosine similarity to the corresponding input vectors."""
    orthogonal = random_unit_vectors(len(unit_vectors), seed)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-5, 5, (3000, 8))
    nearest = nearest_e8(points)
    assert (
        len(ROOTS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (nearest % 1 == nearest[:, :1] % 1).all()
    )
    assert ((points - nearest) @ ROOTS.T).max() <= 1 + 1e-9


@pytest.mark.parametrize("population", [1000, 10**9])
def test_index_maintains_recall_across_dataset_sizes(population):
    index = LatticeIndex.tuned(population, 0.93, 0.99)
    vectors = random_unit_vectors(1000, 1)
    scopes = np.zeros(1000, np.int64)
    primary_cells = index.cells(vectors, scopes, 0.93)[:, :, :1]
    assert (
        primary_cells == index.cells(rotate_to_cosine(vectors, 0.93, 2), scopes, 0.93)
    ).any(axis=(1, 2)).mean() > 0.97
    assert (
        primary_cells == index.cells(random_unit_vectors(1000, 3), scopes, 0.93)
    ).any(axis=(1, 2)).mean() < 0.01


def test_links_only_pairs_above_cosine_threshold(vectors_of):
    vectors = random_unit_vectors(600, 4)
    neighbors = np.vstack(
        [
            rotate_to_cosine(vectors[:300], 0.9301, 5),
            rotate_to_cosine(vectors[300:], 0.9299, 6),
        ]
    )
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate(np.vstack([vectors, 7 * neighbors]))
    ]
    linked = to_sorted_rows(
        link_embeddings(vectors_of(rows)).where("n_links > 0"),
        "vec_id",
        "n_links",
        "component_id",
    )
    assert len(linked) >= 0.95 * 600
    assert all(
        degree == 1 and component_id == vec_id % 600 < 300
        for vec_id, degree, component_id in linked
    )


def test_dense_cluster_chain_and_edge_cases_match_brute_force(vectors_of):
    center, [x_axis, y_axis] = random_unit_vectors(1, 7), np.eye(48)[:2]
    cluster = rotate_to_cosine(np.repeat(center, 150, axis=0), 0.995, 8)
    chain = [
        math.cos(step * 0.2) * x_axis + math.sin(step * 0.2) * y_axis
        for step in range(12)
    ]
    valid_rows = [
        (900 - i, vector.tolist(), i % 20 // 19)
        for i, vector in enumerate([*cluster, *chain])
    ]
    valid_rows += [valid_rows[0], valid_rows[0], (None, valid_rows[1][1], 0)]
    valid_rows += [(1, [1e200, 2e200], 0), (2, [1.0, 2.0], 0), (3, [1.0, 2.0], 1)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    invalid_rows = [
        *((10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)),
        (30, [1.0], None),
        (31, [1.0], None),
    ]

    def has_edge(a: int, b: int) -> bool:
        (_, left, left_label), (_, right, right_label) = valid_rows[a], valid_rows[b]
        if left_label != right_label or len(left) != len(right):
            return False
        return (
            np.divide(left, math.hypot(*left)) @ np.divide(right, math.hypot(*right))
            >= 0.93
        )

    ids = [row[0] for row in valid_rows]
    expected = [
        *zip(ids, *compute_degrees_and_components(ids, has_edge)),
        *((row[0], 0, row[0]) for row in invalid_rows),
    ]
    result_df = link_embeddings(
        vectors_of(valid_rows + invalid_rows), within="label", tile_side=40
    )
    assert Counter(to_sorted_rows(result_df)) == Counter(
        (*row, row[0] == row[2]) for row in expected
    )


def test_empty_input_returns_no_rows(vectors_of):
    assert link_embeddings(vectors_of([]), within="label").isEmpty()


def test_returns_one_row_per_sample_vector(spark, sample_dir):
    result_df = embedding_groups(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert to_sorted_rows(result_df, "vec_id") == to_sorted_rows(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), "vec_id"
    )
