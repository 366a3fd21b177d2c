"""Null-safe and as-of joins."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickplay.functions.numbers import floor_div
from tickplay.functions.times import MINUTE_MS
from tickplay.operators.bursts import with_salt

# A row takes about 1 KB of memory during the merge, roughly 30 times its shuffle size.
_ROWS_PER_TASK = 250_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on `keys`, treating null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    value: str,
    max_age_ms: int | None = None,
    slice_ms: int = 5 * MINUTE_MS,
    delays: Mapping[str, Column] | None = None,
    max_delay_ms: int = 0,
    landmark_times: Sequence[int] = (),
    probe_count: int | None = None,
) -> DataFrame:
    """Join each probe row to the `value` of its key's latest event at or before its `time`.

    Both DataFrames must have non-null `key` and `time` (epoch milliseconds) columns, and events
    must be unique on that pair. The value is null if no event matches or the match is older than
    `max_age_ms`. With `delays`, probes must be distinct and get one column per entry instead: the
    value as of that many milliseconds (0 to `max_delay_ms`) after the probe's time.

    Probes and events are shuffled once and merged in time order within slices of `slice_ms`. A hot
    key is therefore spread over as many tasks as it has slices, and each probe matches at most one
    event. The value at the start of a slice comes from a summary with one row per slice. If
    `landmark_times` sampled from the probes are given, slices with a burst of probes are salted.

    The partition count scales with the row count to keep memory per task bounded. This requires
    counting both DataFrames; for probes that are expensive to compute, pass an upper estimate as
    `probe_count` instead. The estimate never affects the result.
    """
    delays = delays or {value: F.lit(0)}
    joiner = _SlicedAsOfJoin(key, time, value, slice_ms)
    row_count = events.count() + (
        probes.count() if probe_count is None else probe_count
    )
    num_partitions = max(
        probes.sparkSession.sparkContext.defaultParallelism,
        row_count // _ROWS_PER_TASK + 1,
    )
    timeline = joiner.timeline(
        probes, events, max_delay_ms, landmark_times, num_partitions
    )
    matches = joiner.within_slices(timeline, delays).join(
        joiner.openings(timeline), joiner.cell
    )

    latest_event = F.coalesce("_inside", "_opening")
    matched_value = latest_event[value]
    if max_age_ms is not None:
        matched_value = F.when(
            F.try_subtract("_moment", latest_event["since"]) <= max_age_ms,
            matched_value,
        )

    if len(delays) == 1:
        result = matches.withColumn(*delays, matched_value)
    else:
        pivot_columns = [
            F.max(F.when(F.col("_place") == index, matched_value)).alias(name)
            for index, name in enumerate(delays)
        ]
        result = matches.groupBy(*joiner.cell, time, "_probe").agg(*pivot_columns)
    return result.select(key, time, "_probe.*", *delays).select(
        *probes.columns, *delays
    )


class _SlicedAsOfJoin:
    """The steps of an as-of join. `cell` is the partition key: time slice, join key and salt."""

    def __init__(self, key: str, time: str, value: str, slice_ms: int):
        self.key = key
        self.time = time
        self.value = value
        self.slice_ms = slice_ms
        self.cell = ["_slice", key, "_salt"]
        self._own_slice = floor_div(F.col(time), slice_ms)
        self._is_event = F.col("_probe").isNull()

    def timeline(
        self,
        probes: DataFrame,
        events: DataFrame,
        max_delay_ms: int,
        landmark_times: Sequence[int],
        num_partitions: int,
    ) -> DataFrame:
        """Union probes and events and repartition by cell, with a count AQE will not coalesce."""
        join_columns = self.key, self.time
        payload = F.struct(
            *(name for name in probes.columns if name not in join_columns)
        )
        probe_rows = probes.select(
            *join_columns, self._own_slice.alias("_slice"), payload.alias("_probe")
        )
        # Replicate each event to the earlier slices whose delayed probes can match it.
        slice_offset = floor_div(
            F.pmod(self.time, F.lit(self.slice_ms)) - max_delay_ms, self.slice_ms
        )
        slices = F.sequence(self._own_slice + slice_offset, self._own_slice)
        event_rows = events.select(
            *join_columns, self.value, F.explode(slices).alias("_slice")
        )
        salted = with_salt(
            probe_rows.unionByName(event_rows, allowMissingColumns=True),
            ~self._is_event,
            (timestamp // self.slice_ms for timestamp in landmark_times),
        )
        # Spark reuses this exchange because both downstream steps read identical rows and columns.
        # The filter is explicit because Spark would otherwise infer it for only one of them.
        keys_not_null = reduce(and_, (F.col(name).isNotNull() for name in self.cell))
        return salted.filter(keys_not_null).repartition(num_partitions, *self.cell)

    def within_slices(
        self, timeline: DataFrame, delays: Mapping[str, Column]
    ) -> DataFrame:
        """Return one row per probe and delay, with the cell's latest event so far as `_inside`."""
        exploded_delays = F.posexplode_outer(
            F.when(~self._is_event, F.array(*delays.values()))
        )
        # Events have a null `_place`, so they sort before probes with the same timestamp.
        running_window = Window.partitionBy(*self.cell).orderBy("_moment", "_place")
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        latest_event = self._latest_event(F.when(self._is_event, F.col(self.time)))
        return (
            timeline.select("*", "_probe.*")
            .select(*timeline.columns, exploded_delays.alias("_place", "_delay"))
            .withColumn("_moment", F.col(self.time) + F.coalesce("_delay", F.lit(0)))
            .withColumn("_inside", latest_event.over(running_window))
            .filter(F.col("_place").isNotNull())
        )

    def openings(self, timeline: DataFrame) -> DataFrame:
        """Return one row per cell, with the key's latest event in earlier slices as `_opening`."""
        event_time = F.when(
            self._is_event & (F.col("_slice") == self._own_slice), F.col(self.time)
        )
        last_events = timeline.groupBy(*self.cell).agg(
            F.max_by(self.value, event_time).alias(self.value),
            F.max(event_time).alias("_closed_at"),
        )
        preceding_window = Window.partitionBy(self.key).orderBy("_slice")
        preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
        latest_event = self._latest_event(F.col("_closed_at"))
        return last_events.select(
            *self.cell, latest_event.over(preceding_window).alias("_opening")
        )

    def _latest_event(self, since: Column) -> Column:
        event = F.when(since.isNotNull(), F.struct(since.alias("since"), self.value))
        return F.last(event, ignorenulls=True)
