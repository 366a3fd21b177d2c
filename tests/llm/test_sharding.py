import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    read_records,
    collect_records,
    make_documents_with_duplicates,
)
from tickplay.llm import queries
from tickplay.llm.sharding import assign_shards, write_shards


def assert_shard_layout(rows: list[dict], num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    source_counts = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        source_counts[row["shard"], row["source"]] += 1
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    for source, count in Counter(row["source"] for row in rows).items():
        assert all(
            abs(source_counts[shard, source] - count / num_shards) <= 2
            for shard in range(num_shards)
        )


def places(sharded_df) -> Counter:
    return Counter(sharded_df.select("doc_id", "text", "shard", "slot").collect())


def test_query_assigns_every_document_to_a_shard(spark, corpus_dir):
    actual = collect_records(queries.sharding(spark, str(corpus_dir)))
    assert_shard_layout(actual, 8)
    texts = {
        row["doc_id"]: (row["text"] or "").encode() for row in read_records(corpus_dir)
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, shards):
    rows = make_documents_with_duplicates()
    actual = collect_records(assign_shards(documents(spark, rows), shards))
    assert len(actual) == len(rows)
    assert_shard_layout(actual, shards)
    assert conflicting_columns_preserved(actual)


def test_interleaves_sources_by_fractional_rank(spark):
    rows = [(doc_id, "", None, "a" if doc_id < 6 else "b") for doc_id in range(8)]
    actual = collect_records(assign_shards(documents(spark, rows), 2))
    assert "".join(row["source"] for row in actual) == "aabaaaba"
    assert [(row["shard"], row["slot"]) for row in actual] == [
        divmod(i, 4) for i in range(8)
    ]


def test_order_depends_only_on_seed(spark):
    rows = make_documents_with_duplicates()
    baseline = places(assign_shards(documents(spark, rows), 4))
    assert baseline == places(
        assign_shards(documents(spark, rows[::-1]).repartition(3), 4)
    )
    assert baseline != places(assign_shards(documents(spark, rows), 4, seed=1))


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    rows = make_documents_with_duplicates()
    write_shards(assign_shards(documents(spark, rows), 3), str(tmp_path / "shards"))
    rows_written = 0
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        rows_written += len(slots)
    assert rows_written == len(rows)
