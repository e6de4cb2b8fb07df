"""Test the subspace similarity join against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import queries
from daybook.llm.embeddings import group_similar_vectors
from tests.llm.support import run_with_conflicting_columns, find_component_ids
from tests.support import to_multiset

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def create_vector_df(spark, rows, element_type=pa.float64()):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(element_type))]
    return spark.createDataFrame(
        pa.table(columns, ["vec_id", "embedding"])
    ).repartition(3)


def brute_force(rows: list[tuple], threshold: float) -> Counter:
    unit_vectors_by_dim = {}
    for i, (_, vector) in enumerate(rows):
        values = np.array(vector or [0], float)
        if np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            unit_vectors_by_dim.setdefault(len(values), {})[i] = (
                values / np.linalg.norm(values)
            )
    neighbours = [set() for _ in rows]
    for unit_vectors in unit_vectors_by_dim.values():
        indices = np.array(list(unit_vectors))
        matrix = np.array(list(unit_vectors.values()))
        for i, similarities in zip(indices, matrix @ matrix.T):
            neighbours[i] = set(indices[similarities >= threshold].tolist()) - {i}
    ids = [vec_id for vec_id, _ in rows]
    components = find_component_ids(ids, neighbours)
    return Counter(
        (vec_id, len(adjacent), component_id, vec_id == component_id)
        for vec_id, adjacent, component_id in zip(ids, neighbours, components)
    )


def make_random_walk_vectors(dimensions: int, count: int) -> list[tuple]:
    """Generate short random walks where consecutive vectors' cosine similarities straddle 0.9."""
    rng = np.random.default_rng(dimensions)
    vectors = []
    for i in range(count):
        step = rng.normal(size=dimensions) / np.sqrt(dimensions)
        vector = vectors[-1] + 0.45 * step if i % 12 else step
        vectors.append(vector / np.linalg.norm(vector))
    scaled = np.array(vectors) * rng.uniform(0.1, 9, (count, 1))
    return list(
        zip(rng.permutation(count).tolist(), scaled.astype(np.float32).tolist())
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold", "settings"),
    [
        (64, 0.9, {"box_vectors": 64}),
        (5, 0.97, {"block_dimensions": 2, "box_vectors": 16, "slice_entries": 60}),
        (12, -0.2, {"box_vectors": 200, "slice_entries": 150}),
    ],
)
def test_counts_each_similar_pair_once(spark, dimensions, threshold, settings):
    rows = make_random_walk_vectors(dimensions, 700)
    grouped = group_similar_vectors(
        create_vector_df(spark, rows, pa.float32()), threshold, **settings
    )
    expected = brute_force(rows, threshold)
    assert to_multiset(grouped.select(*RESULT_COLUMNS)) == expected
    assert sum(row[1] for row in expected) > 400


def test_handles_edge_case_vectors_and_skewed_groups(spark):
    rng = np.random.default_rng(5)
    near_duplicates = (np.arange(1, 10) + rng.normal(0, 0.2, (200, 9))).tolist()
    rows = [
        *((100 + i, vector) for i, vector in enumerate(near_duplicates)),
        *((400 + i, [-1.0, 2.0, 0.0]) for i in range(200)),
        *((1, None), (2, []), (3, [0.0, -0.0]), (4, [0.0, -0.0]), (5, [1.0, None])),
        *((6, [1.0, np.nan]), (7, [1.0, np.nan]), (8, [np.inf, 1.0]), (None, None)),
        *(
            (9, [1e300, 1e300]),
            (10, [1e-300, 1e-300]),
            (11, [1.0, 1.0, 0.0]),
            (12, [2.0]),
        ),
        *((13, [0.0, -1.0]), (13, [0.0, -1.0]), (13, [-1.0, 0.0]), (14, [-0.0, -1.0])),
        *((None, [1.0, 1.1]), (None, [-3.0]), (None, [-4.0]), (15, [-1.0, 2.1, 0.0])),
    ]
    actual = run_with_conflicting_columns(
        lambda vectors: group_similar_vectors(vectors, slice_entries=50),
        create_vector_df(spark, rows),
        *RESULT_COLUMNS[1:],
    )
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in actual
    ) == brute_force(rows, 0.9)


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, 1.000001]),
    ]
    grouped = group_similar_vectors(create_vector_df(spark, rows), 0.9).select(
        *RESULT_COLUMNS
    )
    assert set(to_multiset(grouped)) == {
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    }


def test_handles_empty_input(spark):
    assert group_similar_vectors(create_vector_df(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, sample_dir):
    vectors = queries.read_corpus(spark, sample_dir, "embeddings")
    rows = vectors.select("vec_id", "embedding").collect()
    assert to_multiset(queries.embedding_duplicates(spark, sample_dir)) == brute_force(
        rows, 0.9
    )
