"""Validate files against the declared play schema."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from tickplay.sources.schemas import INSTANT, LONG, PLAY_SCHEMA, TEXT, build_schema

OK = "ok"
WRONG_TYPE = "wrong_type"
UNREADABLE = "unreadable"
VALIDATION_RESULT_SCHEMA = build_schema(
    file_path=TEXT,
    status=TEXT,
    size_bytes=LONG,
    row_count=LONG,
    missing_columns=IntegerType(),
    extra_columns=IntegerType(),
    reason=TEXT,
    modified_at=INSTANT,
)

_EXPECTED_COLUMN_TYPES = {
    field.name.lower(): field.type for field in to_arrow_schema(PLAY_SCHEMA)
}


def validate_files(
    files: DataFrame, open_file: Callable[[dict], pa.NativeFile]
) -> DataFrame:
    """Return one `VALIDATION_RESULT_SCHEMA` row per file, with its status and any schema drift.

    A file is valid if it is Parquet and every play column it contains is compatible with its
    declared type and can be fully decoded.
    """
    arrow_schema = to_arrow_schema(VALIDATION_RESULT_SCHEMA)

    def validate_file(file_info: dict) -> dict:
        with open_file(file_info) as file_handle:
            return file_info | _validate_parquet(file_handle)

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [*map(validate_file, batch.to_pylist())], arrow_schema
            )

    return files.mapInArrow(validate_batches, VALIDATION_RESULT_SCHEMA)


def validate_file_contents(files: DataFrame) -> DataFrame:
    """Run `validate_files` on files given as `file_path`, `modified_at` and `file_bytes` rows."""
    files_with_size = files.withColumn(
        "size_bytes", F.octet_length("file_bytes").cast("bigint")
    )
    return validate_files(
        files_with_size, lambda file_info: pa.BufferReader(file_info["file_bytes"])
    )


def _validate_parquet(file_handle: pa.NativeFile) -> dict:
    try:
        parquet_file = pq.ParquetFile(file_handle)
        play_fields = [
            field
            for field in parquet_file.schema_arrow
            if field.name.lower() in _EXPECTED_COLUMN_TYPES
        ]
        column_names = list({field.name for field in play_fields})
        for row_group in range(parquet_file.num_row_groups):
            batches = parquet_file.iter_batches(
                columns=column_names, row_groups=[row_group]
            )
            if (
                sum(map(len, batches))
                != parquet_file.metadata.row_group(row_group).num_rows
            ):
                raise pa.ArrowInvalid(f"row group {row_group} lacks some of its rows")
    except (
        pa.ArrowInvalid,
        pa.ArrowNotImplementedError,
        OSError,
        UnicodeError,
    ) as error:
        # Arrow raises the same errors for corrupt files and storage outages. During an outage this
        # read fails too, so the task is retried instead of skipping a valid file.
        file_handle.read_at(1, 0)
        return {"status": UNREADABLE, "reason": str(error).strip()}

    lowercase_names = [field.name.lower() for field in play_fields]
    schema_errors = [
        f"{field.name} is {field.type}"
        for field in play_fields
        if not _has_compatible_type(field)
    ]
    schema_errors += [
        f"{name} occurs twice"
        for name in _EXPECTED_COLUMN_TYPES
        if lowercase_names.count(name) > 1
    ]
    return {
        "status": WRONG_TYPE if schema_errors else OK,
        "reason": "; ".join(schema_errors) or None,
        "row_count": parquet_file.metadata.num_rows,
        "missing_columns": len(_EXPECTED_COLUMN_TYPES) - len(set(lowercase_names)),
        "extra_columns": len(parquet_file.schema_arrow) - len(play_fields),
    }


def _has_compatible_type(field: pa.Field) -> bool:
    expected_type = _EXPECTED_COLUMN_TYPES[field.name.lower()]
    actual_type = field.type
    if pa.types.is_dictionary(actual_type):
        actual_type = actual_type.value_type
    if pa.types.is_int64(expected_type):
        return pa.types.is_integer(actual_type) and not pa.types.is_uint64(actual_type)
    if pa.types.is_string(expected_type):
        return actual_type in (pa.string(), pa.large_string(), pa.string_view())
    return actual_type == expected_type
