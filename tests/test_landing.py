"""Test loading and auditing of landing files, including deliberately corrupt ones."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, read_folder_contents
from tests.made_up import NAN, at, make_landing_files, to_parquet_bytes, write_folder
from tickplay.jobs import landing as compaction
from tickplay.jobs.report import load_and_audit, publish_report, read_skipped_files
from tickplay.plans.report import SNAPSHOTS
from tickplay.queries.plays import landing_file_audit
from tickplay.sinks.versioned import VersionedTable
from tickplay.sources import file_sets
from tickplay.sources.landing import load_landing_folder
from tickplay.sources.schemas import PLAY_SCHEMA

COLUMNS = ("file_path", "username", "remainingtime_1", "leverage", "balance")
VALID_ROWS = [
    ("ok/usual.parquet", "ann", 7, None, 1.5),
    ("ok/usual.parquet", "ann", 2**31, None, None),
    ("ok/deep/er/copy of it+%41.bin", "ann", 7, None, 1.5),
    ("ok/deep/er/copy of it+%41.bin", "ann", 2**31, None, None),
    ("ok/hour=07/drifted.parquet", "bob", None, 25, None),
]


def test_loads_valid_files_and_reports_skipped_files(spark, tmp_path):
    files = make_landing_files()
    result = load_landing_folder(spark, write_folder(tmp_path, files))
    assert_rows_equal(result.plays.select(*COLUMNS), VALID_ROWS)
    assert_rows_equal(
        result.skipped.filter("length(reason) > 0").select("file_path", "status"),
        [(path, path.split("/")[0]) for path in files if not path.startswith("ok/")],
    )
    assert read_folder_contents(tmp_path) == files


@pytest.mark.parametrize(
    "path", ["_a/b", ".c", "d._COPYING_", "7:30/e", "7:30", "[f]{g}*", "한/😀"]
)
def test_loads_valid_parquet_regardless_of_file_name(spark, tmp_path, path):
    files = {
        path: to_parquet_bytes(leverage=[1]),
        "plain": to_parquet_bytes(leverage=[2]),
    }
    result = load_landing_folder(spark, write_folder(tmp_path / "my landing", files))
    assert_rows_equal(
        result.plays.select("file_path", "leverage"), [(path, 1), ("plain", 2)]
    )


def test_hidden_and_metadata_files_are_loaded_or_reported(spark, tmp_path):
    paths = [
        "a/x.parquet",
        "a/_metadata",
        "_temporary/y",
        "_staging-1/z",
        "_spark_metadata/0",
    ]
    files = dict.fromkeys(paths, to_parquet_bytes(leverage=[1])) | {
        "_SUCCESS": b"",
        ".a/.b": b"x",
    }
    result = load_landing_folder(spark, write_folder(tmp_path, files))
    assert_rows_equal(result.plays.select("file_path"), [(path,) for path in paths])
    assert_rows_equal(result.skipped.select("file_path"), [("_SUCCESS",), (".a/.b",)])
    assert result.audit.groupBy().sum("row_count").first()[0] == len(paths)


def test_all_files_across_many_folders_are_loaded_or_reported(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_sets, "_FOLDERS_PER_TASK", 4)
    valid_files = {
        f"{n % 7}/{n % 30}/{n}": to_parquet_bytes(leverage=[n]) for n in range(300)
    }
    invalid_files = {f"{n % 7}/notes-{n}": b"no plays" for n in range(150)}
    landing_dir = write_folder(tmp_path / "landing", valid_files | invalid_files)
    result = load_and_audit(spark, landing_dir, f"{tmp_path}/audit")
    assert_rows_equal(
        result.plays.select("file_path", "leverage"), list(zip(valid_files, range(300)))
    )
    assert_rows_equal(
        read_skipped_files(spark, f"{tmp_path}/audit").select("file_path"),
        [*zip(invalid_files)],
    )


@pytest.mark.parametrize("good_files", [1, 10])
def test_rejects_file_with_corrupt_page_in_unused_column(spark, tmp_path, good_files):
    valid_bytes = to_parquet_bytes(userName=["eve"] * 10, balance=[100.0] * 10)
    files = {
        f"{n}": to_parquet_bytes(balance=[1.0] * (10 // good_files))
        for n in range(good_files)
    }
    files["damaged"] = valid_bytes[:4] + b"\xff" * 12 + valid_bytes[16:]
    assert (
        len(pq.read_table(pa.BufferReader(files["damaged"]), columns=["balance"])) == 10
    )
    landing_dir = write_folder(tmp_path / "landing", files)
    publish_report(
        spark, landing_dir, f"{tmp_path}/results", [SNAPSHOTS["avg_balance"]]
    )
    assert (
        tmp_path / "results/avg_balance.json"
    ).read_text() == '{"avg_balance":1.0}\n'


def test_rerun_validates_only_new_and_modified_files(spark, tmp_path):
    content = to_parquet_bytes(leverage=[1])
    landing_dir = tmp_path / "landing"
    audit_path = f"{tmp_path}/record"
    write_folder(
        landing_dir,
        dict.fromkeys(["disguised", "mended", "removed"], bytes(len(content))),
    )
    assert load_landing_folder(spark, str(landing_dir), audit_path).skipped_files == 3
    original_mtime_ns = (landing_dir / "disguised").stat().st_mtime_ns
    write_folder(landing_dir, dict.fromkeys(["disguised", "mended", "new"], content))
    os.utime(landing_dir / "disguised", ns=(original_mtime_ns, original_mtime_ns))
    (landing_dir / "removed").unlink()
    assert_rows_equal(
        load_landing_folder(spark, str(landing_dir), audit_path).audit.select(
            "file_path", "status"
        ),
        [("disguised", "unreadable"), ("mended", "ok"), ("new", "ok")],
    )


def test_compaction_ingests_files_exactly_once_across_reruns_and_failures(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    table_path = f"{tmp_path}/table"
    monkeypatch.setattr(compaction, "MOST_RUNS_PER_DAY", 2)

    def write_landing_files(day, **files):
        write_folder(landing_dir, files)
        for name in files:
            os.utime(landing_dir / name, (0, at(days=day).timestamp()))

    write_landing_files(
        0,
        a=to_parquet_bytes(balance=[1.0, NAN]),
        _b=to_parquet_bytes(remainingTime_1=[2**40]),
    )
    write_landing_files(1, c=b"no plays")
    compaction.compact_landing(spark, str(landing_dir), table_path)
    write_landing_files(0, late=to_parquet_bytes(balance=[3.0]), a=b"not opened again")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(VersionedTable, "append", None)
        compaction.compact_landing(spark, str(landing_dir), table_path)
    first_day = at().date()
    second_day = at(days=1).date()
    unchanged_row = (second_day, 0, 1, 0, None)
    assert_rows_equal(
        compaction.summarize_compaction(spark, table_path),
        [(first_day, 2, 0, 3, 1.0), unchanged_row],
    )

    for _ in range(2):
        compaction.compact_landing(spark, str(landing_dir), table_path)
    assert_rows_equal(
        compaction.summarize_compaction(spark, table_path),
        [(first_day, 3, 0, 4, 2.0), unchanged_row],
    )
    (file,) = compaction.open_compacted_plays(spark, table_path).read().inputFiles()
    assert (
        spark.read.schema(PLAY_SCHEMA)
        .parquet(file)
        .filter(f"remainingTime_1 = {2**40}")
        .count()
        == 1
    )


def test_audit_reports_row_counts_and_schema_drift(spark, awkward_dir):
    counts = {
        "ok/usual.parquet": (2, 9, 0),
        "ok/deep/er/copy of it+%41.bin": (2, 9, 0),
        "ok/hour=07/drifted.parquet": (1, 10, 1),
        "ok/no-rows.parquet": (0, 11, 0),
        "wrong_type/text.parquet": (1, 10, 0),
        "wrong_type/float.parquet": (1, 11, 0),
    }
    expected = [
        (path, path.split("/")[0], len(content), *counts.get(path, (None, None, None)))
        for path, content in make_landing_files().items()
    ]
    assert_rows_equal(landing_file_audit(spark, str(awkward_dir)), expected)


def test_audit_is_empty_without_landing_files(spark, empty_dir):
    assert landing_file_audit(spark, str(empty_dir)).isEmpty()
