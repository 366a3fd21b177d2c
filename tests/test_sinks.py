"""Test the consistency guarantees of table sinks and the storage of intermediate results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tests.comparing import assert_rows_equal, read_folder_contents
from tests.made_up import START_MS, at
from tickplay.folders import Folder
from tickplay.session import materialize, scratch_folder, temporary_scratch
from tickplay.sinks import keyed, versioned
from tickplay.sinks.keyed import KeyedTable
from tickplay.sinks.ledger import AppendOnlyTable
from tickplay.sinks.versioned import (
    VersionedTable,
    read_versioned_table,
    list_unreferenced_paths,
)
from tickplay.sources.schemas import INSTANT, LONG, build_schema

MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)
COUNTS_SCHEMA = build_schema(day=DateType(), plays=LONG)
RECORDS_SCHEMA = build_schema(id=LONG, time=INSTANT)


def make_literal_df(spark, schema, rows):
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def counts(spark, *rows):
    return make_literal_df(spark, COUNTS_SCHEMA, rows)


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("plays").alias("plays"))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.replace(counts(spark, (MONDAY, 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("plays", F.raise_error("disk full").cast("bigint"))
        )
    assert_rows_equal(read_versioned_table(spark, str(tmp_path)), [(MONDAY, 1)])


def test_job_can_read_the_version_it_replaces(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.seed(counts(spark, (MONDAY, 1)))
    previous_df = table.read()
    table.replace(previous_df.withColumn("plays", F.col("plays") + 1))
    table.seed(counts(spark, (TUESDAY, 9)))
    assert_rows_equal(table.read(), [(MONDAY, 2)])
    assert_rows_equal(previous_df, [(MONDAY, 1)])


def test_partition_overwrite_preserves_other_partitions_and_lists_unreferenced_paths(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, "day")
    table.replace(counts(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    table.replace_parts(counts(spark, (TUESDAY, 5)))
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 5), (None, 3)])
    old_manifest_path, old_data_path = list_unreferenced_paths(spark, str(tmp_path))
    assert old_manifest_path.endswith("1.json")
    assert_rows_equal(spark.read.parquet(old_data_path), [(2,)])


def test_uncommitted_write_is_unreferenced_only_once_superseded(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_commit", lambda *_: None)
        table.replace(counts(spark, (MONDAY, 1)))
    assert list_unreferenced_paths(spark, str(tmp_path)) == []
    table.replace(counts(spark, (MONDAY, 2)))
    assert_rows_equal(
        spark.read.parquet(*list_unreferenced_paths(spark, str(tmp_path))),
        [(MONDAY, 1)],
    )


def test_only_first_concurrent_writer_commits(spark, tmp_path):
    def combine_with_concurrent_write(rows):
        VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA).replace(
            counts(spark, (MONDAY, 1))
        )
        return rows

    with pytest.raises(FileExistsError):
        KeyedTable(
            spark, str(tmp_path), COUNTS_SCHEMA, combine_with_concurrent_write
        ).upsert(counts(spark, (MONDAY, 2)))
    assert_rows_equal(read_versioned_table(spark, str(tmp_path)), [(MONDAY, 1)])


def test_upserts_are_idempotent_and_inactive_partitions_are_compacted(
    spark, tmp_path, capsys
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, "day")

    def read_requires_shuffle(day):
        open_table().read([str(day)]).explain()
        return "Exchange" in capsys.readouterr().out

    open_table().seed(counts(spark, (MONDAY, 100), (TUESDAY, 100)))
    for batch_id, day in zip("aabccdde", [MONDAY] * 3 + [TUESDAY] * 5):
        open_table().upsert(counts(spark, (day, 1), (day, 1), (None, 1)), batch_id)
    table = open_table()
    expected = [(MONDAY, 104), (TUESDAY, 106), (None, 5)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.read(table.parts_of(counts(spark, (None, 0)))), [(None, 5)])
    assert read_requires_shuffle(TUESDAY) and not read_requires_shuffle(MONDAY)

    with pytest.raises(ValueError, match="open parts"):
        read_versioned_table(spark, str(tmp_path))
    monday_writes = table.version().layout[str(MONDAY)]
    table.settle()
    assert_rows_equal(read_versioned_table(spark, str(tmp_path)), expected)
    assert table.version().layout[str(MONDAY)] == monday_writes


def test_active_partition_is_compacted_at_write_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_WRITES", 3)
    monkeypatch.setattr(versioned, "_VERSIONS_PER_FOLDER", 2)
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, "day")
    write_counts = []
    for _ in range(5):
        table.upsert(counts(spark, (MONDAY, 1)))
        write_counts.append(len(table.version().layout[str(MONDAY)]))
    assert write_counts == [1, 2, 1, 2, 1]
    assert_rows_equal(read_versioned_table(spark, str(tmp_path)), [(MONDAY, 5)])


def test_merge_stores_one_row_per_key_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, "day")
    table.merge(counts(spark, (MONDAY, 1), (TUESDAY, 1)))
    monday_writes = table.version().layout[str(MONDAY)]
    for _ in range(2):
        table.merge(counts(spark, (TUESDAY, 2)), "repeated batch")
    assert_rows_equal(
        read_versioned_table(spark, str(tmp_path)), [(MONDAY, 1), (TUESDAY, 3)]
    )
    assert table.version().layout[str(MONDAY)] == monday_writes


def test_merge_with_incomplete_partition_list_fails_without_data_loss(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, "day")
    df = counts(spark, (MONDAY, 1), (TUESDAY, 1))
    table.merge(df)
    with pytest.raises(ValueError, match=str(TUESDAY)):
        table.merge(df, parts=[str(MONDAY)])
    assert_rows_equal(table.read(), [(MONDAY, 1), (TUESDAY, 1)])


def test_append_only_table_file_io_per_batch_stays_bounded(
    spark, tmp_path, monkeypatch
):
    table = AppendOnlyTable(spark, f"{tmp_path}/ledger", RECORDS_SCHEMA, ["id"], "time")
    original_scan = AppendOnlyTable._scan
    original_move = Folder.move_new
    file_counts = []
    moved_paths = []

    def counting_scan(*args):
        file_counts.append(len((df := original_scan(*args)).inputFiles()))
        return df

    monkeypatch.setattr(AppendOnlyTable, "_scan", counting_scan)
    monkeypatch.setattr(
        Folder,
        "move_new",
        lambda *args: (moved_paths.append(args[2]), original_move(*args)),
    )
    for batch in range(9):
        # Three batches per hour; the second and third each start with a duplicate row.
        start_id = batch // 3 * 3600 + batch % 3 * 49
        table.add(
            spark.range(start_id, start_id + 50).withColumn(
                "time", F.timestamp_seconds("id")
            )
        )
    assert file_counts == [0, 1, 1] * 3
    assert len(read_folder_contents(tmp_path)) == len(moved_paths) == 9
    assert all((tmp_path / "ledger" / path).is_dir() for path in moved_paths)
    assert table.read().count() == 3 * 148


def test_append_only_table_deduplicates_late_records(spark, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/ledger", RECORDS_SCHEMA, ["id"], "time")
    old_record = (1, at(days=-400, microseconds=1))
    new_record = (2, at(days=3))
    table.add(make_literal_df(spark, RECORDS_SCHEMA, [old_record, old_record]))
    table.add(make_literal_df(spark, RECORDS_SCHEMA, [new_record]))
    files_before = read_folder_contents(tmp_path)
    table.add(make_literal_df(spark, RECORDS_SCHEMA, [old_record, new_record]))
    assert read_folder_contents(tmp_path) == files_before
    assert_rows_equal(table.read(), [old_record, new_record])
    assert_rows_equal(table.between(-(2**60), START_MS), [old_record])


def test_append_only_table_commits_records_only_if_processing_succeeds(spark, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/ledger", RECORDS_SCHEMA, ["id"], "time")
    df = make_literal_df(spark, RECORDS_SCHEMA, [(1, at())])
    with pytest.raises(OSError), table.admitting(df):
        raise OSError
    for expected in (1, 0):
        with table.admitting(df) as new_df:
            assert new_df.count() == expected


def test_append_only_table_does_not_depend_on_executor_cache(spark, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/ledger", RECORDS_SCHEMA, ["id"], "time")
    table.add(make_literal_df(spark, RECORDS_SCHEMA, [(1, at())]))
    with table.admitting(
        make_literal_df(spark, RECORDS_SCHEMA, [(1, at()), (2, at())])
    ) as new_df:
        assert new_df.count() == 1
        spark.catalog.clearCache()
    assert_rows_equal(table.read(), [(1, at()), (2, at())])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_temporary_scratch_deletes_only_files_created_in_its_scope(spark):
    existing_df = materialize(spark.range(3), "numbers")
    with temporary_scratch(spark):
        temp_files = [
            Path(urlsplit(uri).path)
            for uri in materialize(existing_df, "copy").inputFiles()
        ]
        assert temp_files and all(file.exists() for file in temp_files)
    assert not any(file.exists() for file in temp_files)
    assert existing_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "numbers")
