"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters.
WHITESPACE = " \t\n\v\f\r"


def word_count(text: Column) -> Column:
    """Count the words delimited by `WHITESPACE`. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def text_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # `lower` is several times faster than `translate`, and equivalent on ASCII input.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null struct of `id` and `text_hash`, the join key for per-document results."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for each array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Select `columns` and nest all input columns in a `row` struct to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(packed_df: DataFrame, /, *names: str, **columns: Column) -> DataFrame:
    """Reverse `pack_rows` and add result columns, replacing input columns with the same name."""
    result_columns = {name: F.col(name) for name in names} | columns
    input_columns = {
        name: F.col("row")[name] for name in packed_df.schema["row"].dataType.names
    }
    columns_by_name = {
        name.lower(): column.alias(name)
        for name, column in [*input_columns.items(), *result_columns.items()]
    }
    return packed_df.select(*columns_by_name.values())
