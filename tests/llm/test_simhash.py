import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    ascii_lower,
    documents,
    find_connected_components,
    min_ids_by_group,
    conflicting_columns_preserved,
    generate_text,
    read_records,
    collect_records,
    make_documents_with_duplicates,
    split_words,
)
from tickplay.llm import queries
from tickplay.llm.simhash import (
    drop_near_duplicates,
    grid_masks,
    find_near_duplicate_links,
    segment_counts,
    simhash_components,
)


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_groups(fingerprints: list[int]) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 4
    return find_connected_components(
        len(fingerprints), np.argwhere(np.triu(adjacency)).tolist()
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_query_matches_all_pairs_comparison(spark, corpus_dir):
    records = read_records(corpus_dir)
    ids = [row["doc_id"] for row in records]
    fingerprints = [fingerprint(row["text"]) for row in records]
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        min_ids_by_group(ids, find_near_duplicate_groups(fingerprints)),
    )
    actual = queries.simhash_dedup(spark, str(corpus_dir)).drop("kept").collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_links_near_duplicates_in_dense_cells_and_at_max_distance(spark):
    rng = random.Random(5)

    def flip_random_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    centre = rng.getrandbits(64)
    fingerprints = {flip_random_bits(centre, rng.randint(2, 7)) for _ in range(800)}
    # These fingerprints have one set bit per segment, so they all map to the same point.
    fingerprints |= {
        sum(
            rng.choice([1, 2] if shift < 32 else [1]) << shift
            for shift in range(0, 64, 2)
        )
        for _ in range(2500)
    }
    for _ in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {base, flip_random_bits(base, 4), flip_random_bits(base, 5)}
    fingerprints = sorted(fingerprints)
    node_index = {to_signed_int64(fp): i for i, fp in enumerate(fingerprints)}
    nodes_df = spark.createDataFrame([(node,) for node in node_index], "node long")
    links = find_near_duplicate_links(nodes_df, 4, block_rows=500).collect()
    actual = find_connected_components(
        len(fingerprints), [(node_index[src], node_index[dst]) for src, dst in links]
    )
    assert actual == find_near_duplicate_groups(fingerprints)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_every_change_within_distance_is_ignored_by_some_grid_mask(distance):
    masks = grid_masks(distance)
    for coordinates in combinations(range(32), distance):
        changed_bits = sum(3 << 2 * coordinate for coordinate in coordinates)
        assert any(not mask & changed_bits for mask in masks)


def test_segment_counts_encode_set_bits_per_segment(spark):
    points_df = spark.range(1).select(
        segment_counts(F.lit(0b11_10_01_00).cast("long")),
        segment_counts(F.lit(-(2**63))),
    )
    assert tuple(points_df.first()) == (0b11_01_01_00, 2**62)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    original = generate_text(random.Random(9), 3000)
    rows = [
        *make_documents_with_duplicates(),
        (900, original),
        (901, "New start " + original.upper()),
    ]
    ids = [row[0] for row in rows]
    groups = find_near_duplicate_groups([fingerprint(row[1]) for row in rows])
    actual = (
        simhash_components(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        zip(ids, min_ids_by_group(ids, groups))
    )
    assert (901, 900) in actual

    deduplicated = collect_records(drop_near_duplicates(documents(spark, rows)))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        dict(zip(groups, min_ids_by_group(ids, groups))).values()
    )
    assert conflicting_columns_preserved(deduplicated)


def test_keeps_one_row_for_near_duplicates_with_same_id(spark):
    rows = [
        (1, "one two three four"),
        (1, "One  two three four"),
        (None, "x"),
        (None, "X"),
    ]
    deduplicated = collect_records(drop_near_duplicates(documents(spark, rows)))
    assert Counter(row["doc_id"] for row in deduplicated) == {1: 1, None: 1}
