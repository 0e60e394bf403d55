"""Tests for the grid order similarity join, validated against brute-force pairwise cosine similarity."""

import math
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest

from tests.llm.helpers import (
    find_connected_components,
    min_non_null_id,
    table,
    to_multiset,
    with_conflicting_columns,
)
from tradelake.llm import embeddings
from tradelake.llm.embeddings import (
    find_close_interval_pairs,
    group_similar_embeddings,
    compute_principal_axes,
)
from tradelake.llm.queries import near_duplicate_embeddings

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vector(vector: list | None) -> list[float] | None:
    if (
        not vector
        or None in vector
        or not all(map(math.isfinite, vector))
        or not any(vector)
    ):
        return None
    return [value / math.hypot(*vector) for value in vector]


def expected_rows(rows: list[tuple], threshold: float = 0.93) -> list[tuple]:
    unit_vectors = [normalize_vector(vector) for _, vector, _ in rows]
    degrees = [0] * len(rows)
    edges = []
    for a, b in combinations(range(len(rows)), 2):
        if (
            rows[a][2] == rows[b][2] is not None
            and unit_vectors[a]
            and unit_vectors[b]
            and len(unit_vectors[a]) == len(unit_vectors[b])
        ):
            if math.sumprod(unit_vectors[a], unit_vectors[b]) >= threshold:
                edges.append((a, b))
                degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
    component_ids = [
        min_non_null_id(rows[node][0] for node in component)
        for component in find_connected_components(len(rows), edges)
    ]
    return [
        (row[0], degree, component_id, row[0] == component_id)
        for row, degree, component_id in zip(rows, degrees, component_ids)
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_vectors"), [(3, 0.995, 5), (7, 0.93, 4096)]
)
def test_groups_transitive_matches_and_dense_clusters(
    spark, monkeypatch, many_partitions, dimensions, threshold, block_vectors
):
    monkeypatch.setattr(embeddings, "LEAF_VECTORS", 3)
    rng = np.random.default_rng(dimensions)
    vectors = np.vstack(
        [rng.normal(size=(700, dimensions)), 1 + rng.normal(0, 0.01, (150, dimensions))]
    ).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 5 == 0))
        for vec_id, vector in enumerate(vectors + vectors[:1] * 100)
    ]
    actual = group_similar_embeddings(
        table(spark, rows, SCHEMA), threshold, block_vectors=block_vectors
    ).collect()
    assert to_multiset(actual) == to_multiset(expected_rows(rows, threshold))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    near_threshold = [
        [0.9301, math.sqrt(1 - 0.9301**2)],
        [0.9299, -math.sqrt(1 - 0.9299**2)],
    ]
    vectors = [
        *invalid_vectors,
        *invalid_vectors,
        *near_threshold,
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 0.0],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [
        (50, [1.0, 0.0], None),
        (51, [1.0, 0.0], None),
        (52, [1.0, 0.0], 2),
        (52, [1.0, 0.0], 2),
    ]
    rows += [
        (None, [2.0, 0.0], 2),
        (None, [0.0, 1.0], 2),
        (52, [-1.0, 0.0], 2),
        (53, [0.5] * 1500, 3),
    ]
    rows += [(54, [0.5] * 1499 + [0.6], 3), (55, [0.5] * 1100 + [-0.5] * 400, 3)]
    actual = group_similar_embeddings(
        with_conflicting_columns(table(spark, rows, SCHEMA), "kept", "n_links")
    ).collect()
    assert to_multiset(actual) == to_multiset(expected_rows(rows))


def test_distant_intervals_are_pruned(spark):
    rows = [(1, i, [float(i), 0.0], [i + 0.5, 1.0]) for i in range(300)]
    bounds_df = table(
        spark,
        rows,
        "space bigint, interval bigint, low array<double>, high array<double>",
    )
    expected = [
        (1, a, b) for a, b in combinations_with_replacement(range(300), 2) if b - a <= 1
    ]
    assert to_multiset(
        find_close_interval_pairs(bounds_df, 300, 0.5).collect()
    ) == to_multiset(expected)


def test_first_principal_axis_maximizes_variance(spark):
    vectors_df = table(
        spark,
        [([9.0, step % 2 / 10, step / 10],) for step in range(-20, 21)],
        "vector array<double>",
    )
    assert np.abs(compute_principal_axes(vectors_df, 1).ravel()) == pytest.approx(
        [0, 0, 1], abs=0.01
    )


def test_handles_empty_input(spark):
    assert group_similar_embeddings(table(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()
    assert to_multiset(
        near_duplicate_embeddings(spark, f"{data_root}/sf0.001").collect()
    ) == to_multiset(expected_rows(rows))
