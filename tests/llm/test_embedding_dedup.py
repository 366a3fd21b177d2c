import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    find_connected_components,
    min_ids_by_group,
    read_records,
    add_conflicting_columns,
)
from tickplay.llm import queries
from tickplay.llm.embedding_dedup import SignHash, embedding_components


def brute_force_components(rows: list[tuple]) -> Counter:
    ids, edges = [row[0] for row in rows], []
    valid_indices = [
        i
        for i, (_, vector) in enumerate(rows)
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    ]
    for dim in {len(rows[i][1]) for i in valid_indices}:
        indices = np.array([i for i in valid_indices if len(rows[i][1]) == dim])
        unit_vectors = np.array(
            [np.array(rows[i][1]) / math.hypot(*rows[i][1]) for i in indices]
        )
        edges += indices[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1))
        ].tolist()
    degrees = Counter(i for edge in edges for i in edge)
    components = min_ids_by_group(ids, find_connected_components(len(rows), edges))
    return Counter(
        (ids[i], degrees[i], components[i], ids[i] == components[i])
        for i in range(len(rows))
    )


def found(spark, rows: list[tuple], **options) -> Counter:
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    return Counter(map(tuple, embedding_components(vectors_df, **options).collect()))


def make_vector_with_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(unit))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_records(sample_dir, "embeddings")
    ]
    result = queries.embedding_dedup(spark, str(sample_dir)).collect()
    assert Counter(map(tuple, result)) == brute_force_components(rows)


@pytest.mark.parametrize("block_rows", [40, 1024])
def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centre, *vectors = rng.standard_normal((200, 32))
    vectors += [
        make_vector_with_cosine(rng, centre, cosine)
        for cosine in rng.uniform(0.96, 1, 300)
    ]
    vectors += [centre] * 50 + [3 * centre, vectors[-1]]
    for _ in range(25):
        vectors.append(make_vector_with_cosine(rng, vectors[-1], 0.96))
    rows = list(zip(rng.permutation(len(vectors)).tolist(), np.array(vectors).tolist()))
    assert found(
        spark, rows, recall=1 - 1e-9, block_rows=block_rows
    ) == brute_force_components(rows)


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(4)
    vectors = list(rng.standard_normal((1000, 64)))
    vectors += [
        make_vector_with_cosine(rng, vectors[i], 0.9501 if i % 2 else 0.9499)
        for i in range(1000)
    ]
    result = found(spark, list(enumerate(np.array(vectors).tolist())))
    matches_by_parity = Counter(vec_id % 2 for vec_id, degree, _, _ in result if degree)
    assert matches_by_parity[0] == 0 and matches_by_parity[1] >= 990


def test_handles_edge_case_vectors_duplicate_rows_and_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e298],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = list(enumerate(invalid_vectors * 2 + valid_vectors))
    rows += [
        rows[-1],
        (12, [0.0, 1.0]),
        (None, [0.0, 2.0]),
        (None, [0.0, -1.0]),
        (None, None),
    ]
    assert found(spark, rows) == brute_force_components(rows)


def test_empty_input_returns_no_rows(spark):
    assert not found(spark, [])


@pytest.mark.parametrize("vectors", [0, 10**6, 10**10])
def test_meets_target_recall_at_every_corpus_size(vectors):
    lsh = SignHash.for_corpus(vectors, threshold=0.95, recall=0.999, seed=0)
    collision_prob = (1 - math.acos(0.95) / math.pi) ** lsh.bits
    assert 1 - (1 - collision_prob) ** lsh.tables >= 0.999
    assert vectors / 2**lsh.bits <= 256
