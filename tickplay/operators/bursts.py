"""Skew handling for time-ordered operations when many rows share a minute or a timestamp.

Time slicing spreads a hot key over many tasks, unless its rows arrive in a burst. Bursts are
detected from a uniform sample of a few thousand distinct rows. The sample affects only the
partitioning, never the results.
"""

import json
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.functions.times import MINUTE_MS, period_index

_SAMPLE_BUCKETS = 4096
# A period with at least this many samples (about 1 in 400 rows) counts as a burst.
_MIN_BURST_SAMPLES = 10
_SALTS_PER_CORE = 4


def sample_time_points(
    df: DataFrame, time_column: str, id_column: str
) -> list[tuple[int, int]]:
    """Sample one row per id hash bucket and return sorted (epoch microseconds, id) pairs."""
    id_hash = F.xxhash64(id_column)
    buckets = df.groupBy(F.pmod(id_hash, F.lit(_SAMPLE_BUCKETS)))
    samples = buckets.agg(
        F.min_by(F.unix_micros(time_column), id_hash), F.min_by(id_column, id_hash)
    )
    return sorted(row[1:] for row in samples.collect())


def time_slice_id(df: DataFrame, time_column: str, id_column: str) -> Column:
    """Return a slice id, monotonic in (time, id), that steps each minute and each burst sample."""
    minute = period_index(time_column, MINUTE_MS)
    minute_us = MINUTE_MS * 1000
    samples = sample_time_points(df, time_column, id_column)
    bursts = _find_bursts(micros // minute_us for micros, _ in samples)
    boundaries = [sample for sample in samples if sample[0] // minute_us in bursts]
    return (
        minute
        + _bucket_index(F.array(F.unix_micros(time_column), id_column), boundaries)
        if boundaries
        else minute
    )


def with_salt(
    df: DataFrame, is_probe: Column, sampled_slices: Iterable[int]
) -> DataFrame:
    """Add `_salt` to a DataFrame with a `_slice` column, given the slices of sampled probe rows.

    Within a burst, probe rows are hashed across the salts and all other rows are replicated for
    each salt. Outside bursts the salt is 0.
    """
    bursts = _find_bursts(sampled_slices)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_salts = F.lit(min(max(bursts.values(), default=1), _SALTS_PER_CORE * cores))
    salts = (
        F.when(~F.col("_slice").isin(list(bursts)), F.lit([0]))
        .when(is_probe, F.array(F.pmod(F.xxhash64(*df.columns), num_salts)))
        .otherwise(F.sequence(F.lit(0), num_salts - 1))
    )
    return df.withColumn("_salt", F.explode_outer(salts))


def _find_bursts(periods: Iterable[int]) -> dict[int, int]:
    counts = Counter(periods)
    return {
        period: count for period, count in counts.items() if count >= _MIN_BURST_SAMPLES
    }


def _bucket_index(sort_key: Column, boundaries: list[tuple[int, int]]) -> Column:
    """Count the sorted `boundaries` that are at or before `sort_key`, using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    strides = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.get(boundary_array, next_index - 1) <= sort_key, next_index
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
