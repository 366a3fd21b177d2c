from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    read_records,
    collect_records,
    make_documents_with_duplicates,
    split_words,
)
from tickplay.llm import mixing, queries
from tickplay.llm.columns import word_count
from tickplay.llm.flow import STEPS_PER_PASS, allocate_capped_budget, route_tokens
from tickplay.llm.mixing import mix_sources, round_robin_weights


def compute_expected_targets(sizes: dict) -> dict:
    """Compute per-source token targets by iteratively capping and redistributing the excess."""
    ordered = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(ordered)}
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def mix_by_source(docs, **options) -> mixing.MixResult:
    size = word_count(F.col("text"))
    sources = F.array("source")
    return mix_sources(
        docs, round_robin_weights(5, 2, 1), size=size, sources=sources, **options
    )


def test_query_meets_each_target_within_half_a_document(spark, corpus_dir):
    docs_by_id = {row["doc_id"]: row for row in read_records(corpus_dir)}
    actual = collect_records(queries.source_mix(spark, str(corpus_dir)))
    assert sorted(row["doc_id"] for row in actual) == sorted(docs_by_id)
    rows_by_source = defaultdict(list)
    for row in actual:
        assert row["size"] == len(split_words(docs_by_id[row["doc_id"]]["text"]))
        assert 0 <= row["taken"] <= 3 * row["size"]
        rows_by_source[docs_by_id[row["doc_id"]]["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(target) for row in rows)
        deviation = abs(sum(row["taken"] for row in rows) - target)
        assert deviation <= max(row["size"] for row in rows) / 2 + 1
        assert (
            max(row["copies"] for row in rows) - min(row["copies"] for row in rows) <= 1
        )


def test_redistributes_excess_budget_of_capped_source():
    shares = allocate_capped_budget(
        100, {"a": 5, "b": 2, "c": 1}, {"a": 10, "b": 50, "c": 500, "d": 9}
    )
    assert shares == {"a": 10, "b": 50, "c": 40, "d": 0}


def test_routes_shared_documents_to_avoid_repetition():
    allocation = route_tokens(
        {("a",): 80, ("a", "b"): 80}, {"a": 80, "b": 80}, max_passes=3
    )
    assert allocation == {"a": {("a",): 80}, "b": {("a", "b"): 80}}


@settings(max_examples=60, deadline=None)
@given(st.tuples(*[st.integers(0, 3)] * 4), st.tuples(*[st.integers(0, 4)] * 3))
def test_routing_matches_brute_force_min_cost_max_flow(pool_sizes, source_quotas):
    sizes = dict(zip([("a",), ("a", "b"), ("b", "c"), ("c",)], pool_sizes))
    quotas = dict(zip("abc", source_quotas))
    arcs = [(pool, source) for pool in sizes for source in pool]

    def score_flow(amounts) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pool, source), amount in zip(arcs, amounts):
            outflow[pool] += amount
            inflow[source] += amount
        if not (
            inflow <= Counter(quotas) and all(outflow[p] <= 2 * sizes[p] for p in sizes)
        ):
            return -1, 0
        steps = [
            -(-token * STEPS_PER_PASS // sizes[pool])
            for pool in sizes
            for token in range(1, outflow[pool] + 1)
        ]
        return len(steps), -sum(step**2 for step in steps)

    allocation = route_tokens(sizes, quotas, max_passes=2)
    candidates = product(
        *(range(min(quotas[source], 2 * sizes[pool]) + 1) for pool, source in arcs)
    )
    actual_score = score_flow(
        [allocation.get(source, {}).get(pool, 0) for pool, source in arcs]
    )
    assert actual_score == max(map(score_flow, candidates))


def test_attributes_copies_to_overlapping_sources(spark):
    tags = [["web"], ["web", "code"], ["code", "web", "code"], ["books"], [], None]
    rows = [(doc_id, tags[doc_id % 6], 10) for doc_id in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, tags array<string>, tokens int")
    weights = {"web": 1, "code": 2, "books": 2}
    mix = mix_sources(
        docs, weights, size=F.col("tokens"), sources=F.col("tags"), budget=6250
    )
    copies = collect_records(mix.repeated())
    assert Counter(row["charged_to"] for row in copies) == {
        "web": 125,
        "code": 250,
        "books": 250,
    }
    assert all(row["charged_to"] in row["tags"] for row in copies)
    assert max(row["copies"] for row in copies if "web" in row["tags"]) == 2


def test_short_documents_replace_long_document_at_cutoff(spark):
    # One document dominates each source, so cutting at a document boundary would miss the target
    # by hundreds of tokens.
    sizes = [20_000] + [10] * 400
    rows = [
        (1000 * n + i, str(n), size) for n in range(12) for i, size in enumerate(sizes)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens int")
    options = {
        "size": F.col("tokens"),
        "sources": F.array("source"),
        "budget": 12 * 3000,
    }
    copies = collect_records(
        mix_sources(docs, round_robin_weights(1), **options).repeated()
    )
    tokens_by_source = Counter()
    for row in copies:
        tokens_by_source[row["charged_to"]] += row["tokens"]
    assert tokens_by_source == {str(n): 3000 for n in range(12)}
    assert {row["copies"] for row in copies} == {1}


def test_gap_filling_gives_rows_with_same_id_equal_copy_counts(spark):
    rows = [(doc_id, str(doc_id % 20), 5) for doc_id in range(600)]
    rows += [(doc_id, str(doc_id % 20), 900) for doc_id in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, tokens int")
    options = {
        "size": F.col("tokens"),
        "sources": F.array("source"),
        "budget": 20 * 2000,
    }
    actual = collect_records(
        mix_sources(docs, round_robin_weights(1), **options).documents
    )
    assert len({(row["doc_id"], row["copies"]) for row in actual}) == 600


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    def count_selections(rows: list[dict]) -> Counter:
        return Counter((row["doc_id"], row["text"], row["copies"]) for row in rows)

    rows = make_documents_with_duplicates()
    actual = collect_records(mix_by_source(documents(spark, rows)).documents)
    assert len(actual) == len(rows) and conflicting_columns_preserved(actual)
    reordered_mix = mix_by_source(documents(spark, rows[::-1]).repartition(3))
    assert count_selections(actual) == count_selections(
        collect_records(reordered_mix.documents)
    )
    assert count_selections(actual) != count_selections(
        collect_records(mix_by_source(documents(spark, rows), seed=1).documents)
    )


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_MEMBERSHIPS", 2)
    with pytest.raises(ValueError, match="too many"):
        mix_by_source(documents(spark, make_documents_with_duplicates()))
