"""Helpers for processing text as Arrow arrays of UTF-8 bytes inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickplay.llm.columns import text_bytes

# Intermediate arrays are tens of times larger than the input text, so chunks are kept small.
CHUNK_BYTES = 1 << 20


def map_text_chunks(
    func: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    text: Column | str,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column in chunks, producing the columns in `schema`.

    The UDF is wrapped in a single-row generator so that Spark does not re-evaluate it for a filter.
    """

    @F.arrow_udf(schema)
    def process_chunks(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(chunk)) for chunk in iter_chunks(texts, chunk_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.inline(F.array(process_chunks(text_bytes(text))))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of at most `chunk_bytes`. A text that exceeds the limit gets its own slice."""
    _, offsets = buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
        )
        yield texts[start:stop]
        start = stop
    # Workers are reused across tasks, and Arrow's pool would retain freed memory NumPy could use.
    pa.default_memory_pool().release_unused()


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a binary array and its value offsets, including the end offset."""
    array = texts.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets without copying the data. Inverse of `buffers`."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offset into it, including the end offset.

    Words are split on ASCII whitespace (space and bytes 9 to 13). `lower` only affects A to Z.
    """
    data, offsets = buffers(texts)
    is_word_byte = (data != ord(" ")) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    word_bytes = data[is_word_byte]
    if lower:
        word_bytes |= (word_bytes - np.uint8(ord("A")) < 26).view(np.uint8) << 5
    return from_buffers(word_bytes, lengths_to_offsets(lengths)), np.searchsorted(
        starts, offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, where runs are delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` within each run delimited by `offsets`. Empty runs sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of identical keys. All `keys` arrays must be the same length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)
