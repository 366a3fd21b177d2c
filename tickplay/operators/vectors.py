"""Sum fixed-size NumPy arrays over all rows of a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `batch_func(batch)`, an array of `shape`, over all Arrow batches of `df`.

    Batches are summed within and then across partitions, so only the final array is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_func, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"place": nonzero_indices, "amount": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "place bigint, amount double")
    totals = (
        partial_sums.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    )
    result = np.zeros(shape)
    result.flat[totals["place"].to_numpy()] = totals["amount"].to_numpy()
    return result


def unnest(list_array: pa.ListArray, *field_names: str) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into parent row indices and one array per named field."""
    row_indices = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().to_numpy()
    )
    elements = list_array.flatten()
    return row_indices, *(elements.field(name).to_numpy() for name in field_names)
