"""Backtest how often and how quickly leveraged positions are liquidated, using stored prices.

A position is liquidated by the first later price at or below its liquidation price. Only a running
minimum, a price below all others since the position opened, can trigger this. These candidates are
kept in a monotonic stack during a reverse chronological scan and looked up by binary search.

Each market is split into slices with a bounded number of ticks, and each is scanned independently.
Later slices are represented only by their minimum price, which identifies the slice in which a
position is liquidated; a second pass finds the exact tick within that slice.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickplay.functions.numbers import floor_div
from tickplay.functions.times import MINUTE_MS, SECOND_MS
from tickplay.operators.quantiles import quantile_rank
from tickplay.operators.sequences import with_running_total
from tickplay.plans.plays import ROUND_SECONDS
from tickplay.plans.prices import priced, trade_period
from tickplay.session import materialize
from tickplay.sources.schemas import AMOUNT, FLAG, LONG, TEXT, build_schema

LEVERAGES = (2, 5, 10, 25, 50, 100)
SLICE_ROWS = 50_000

# `home` is the slice the price belongs to; `slice` is the slice whose scan processes the row.
_PRICE = build_schema(code=TEXT, slice=LONG, home=LONG, at=LONG, price=AMOUNT)
_WIPEOUT = build_schema(
    code=TEXT,
    leverage=LONG,
    opened=LONG,
    slice=LONG,
    at=LONG,
    is_exact=FLAG,
    price=AMOUNT,
)
_DECIMAL = pa.decimal128(AMOUNT.precision, AMOUNT.scale)


def backtest_liquidations(
    ticks: DataFrame, leverages: Sequence[int] = LEVERAGES, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return liquidation statistics per market and leverage, opening a position at each valid price.

    A position with leverage L is liquidated once the price is at most (L - 1) / L of its entry
    price, using exact arithmetic. `slice_rows` affects only partitioning, not the result.
    """
    prices = materialize(_assign_slices(ticks, slice_rows), "sliced-prices")
    slice_minima = prices.groupBy("code", "slice", "home").agg(
        F.min_by("at", "price").alias("at"),
        F.min("price").alias("price"),
        F.count("*").alias("n"),
    )
    slice_minima = materialize(slice_minima, "slice-lows")
    suffix_minima = _backwards(slice_minima.drop("n"), "code").mapInArrow(
        _compute_suffix_minima, _PRICE
    )
    liquidations = _backwards(prices.union(suffix_minima), "code", "slice").mapInArrow(
        partial(_find_liquidations, leverages=sorted(leverages, reverse=True)), _WIPEOUT
    )
    lifetimes = _compute_position_lifetimes(
        materialize(liquidations, "wipeouts"), prices
    )

    keys = ["code", "leverage"]
    lifetime = F.col("lifetime")
    counts = materialize(lifetimes.groupBy(*keys, "lifetime").count(), "lifetimes")
    ranked = with_running_total(
        counts, keys, [lifetime], F.shiftright(lifetime, 20), F.col("count")
    )
    is_within_round = lifetime <= ROUND_SECONDS * SECOND_MS
    is_upper_half = F.col("running") >= quantile_rank(F.col("total"), 50)
    liquidation_stats = ranked.groupBy(*keys).agg(
        F.sum("count").alias("wiped_out"),
        F.sum(F.when(is_within_round, F.col("count"))).alias("wiped_in_round"),
        F.min(F.when(is_upper_half, lifetime)).alias("median_lifetime_ms"),
    )
    leverage_col = F.explode(F.lit(list(leverages)).cast("array<bigint>")).alias(
        "leverage"
    )
    position_counts = slice_minima.groupBy("code").agg(F.sum("n").alias("positions"))
    report = position_counts.select("code", leverage_col, "positions").join(
        liquidation_stats, keys, "left"
    )
    return report.fillna({"wiped_out": 0, "wiped_in_round": 0})


class _MonotonicStack:
    """Running price minima from the current scan position onward, latest and lowest first."""

    def __init__(self):
        self.prices: list[int] = []
        self.places: list[tuple[int, int]] = []

    def prepend(self, place: tuple[int, int], price: int) -> None:
        """Push an earlier price, first removing all entries greater than or equal to it."""
        index = bisect_right(self.prices, price - 1)
        self.prices[index:], self.places[index:] = [price], [place]

    def first_down_to(self, threshold: int) -> tuple[int, int] | None:
        """Return the slice and timestamp of the earliest price at or below `threshold`, if any."""
        index = bisect_right(self.prices, threshold)
        return self.places[index - 1] if index else None


def _assign_slices(ticks: DataFrame, slice_rows: int) -> DataFrame:
    """Split each market's priced ticks into consecutive slices of at most `slice_rows` rows.

    Row numbering is bucketed by minute. A market has at most one tick per millisecond, which
    bounds the bucket size.
    """
    order_by = [F.col("trade_timestamp")]
    minute = trade_period(MINUTE_MS)
    numbered = with_running_total(priced(ticks), ["code"], order_by, minute, F.lit(1))
    slice_id = floor_div(F.col("running") - 1, slice_rows)
    return numbered.select(
        "code", slice_id, slice_id, "trade_timestamp", "trade_price"
    ).toDF(*_PRICE.names)


def _backwards(prices: DataFrame, *by: str) -> DataFrame:
    return prices.repartition(*by).sortWithinPartitions(*by, F.desc("at"))


def _compute_suffix_minima(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each slice of a market, yield the lows of later slices that set a new running minimum."""
    current_code, stack = None, _MonotonicStack()
    for batch in batches:
        for code, scan_slice, source_slice, timestamp, price in _rows(batch):
            if code != current_code:
                current_code, stack = code, _MonotonicStack()
            minima = [
                (code, scan_slice, *place, low)
                for place, low in zip(stack.places, stack.prices)
            ]
            yield from _to_record_batches(minima, _PRICE.names)
            stack.prepend((source_slice, timestamp), price)


def _find_liquidations(
    batches: Iterator[pa.RecordBatch], leverages: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the liquidated positions with their liquidation prices.

    The timestamp is exact (`is_exact`) only if a position is liquidated in the slice it opened in.
    """
    current_key, stack = None, _MonotonicStack()
    for batch in batches:
        liquidations = []
        for code, scan_slice, source_slice, timestamp, price in _rows(batch):
            if (code, scan_slice) != current_key:
                current_key = (code, scan_slice)
                stack = _MonotonicStack()
            for leverage in leverages if source_slice == scan_slice else ():
                threshold = price * (leverage - 1) // leverage
                if (trigger := stack.first_down_to(threshold)) is None:
                    break
                liquidations.append(
                    (
                        code,
                        leverage,
                        timestamp,
                        *trigger,
                        trigger[0] == scan_slice,
                        threshold,
                    )
                )
            stack.prepend((source_slice, timestamp), price)
        yield from _to_record_batches(liquidations, _WIPEOUT.names)


def _compute_position_lifetimes(
    liquidations: DataFrame, prices: DataFrame
) -> DataFrame:
    """Resolve cross-slice liquidation times and return each liquidated position's lifetime.

    With a slice's rows ordered by price, the running minimum timestamp is the first time each
    liquidation price is reached.
    """
    unresolved = liquidations.filter(~F.col("is_exact"))
    combined = unresolved.drop("at").unionByName(
        prices.drop("home"), allowMissingColumns=True
    )
    window = Window.partitionBy("code", "slice").orderBy("price", "leverage")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    resolved = combined.withColumn("at", F.min("at").over(window)).filter(
        F.col("leverage").isNotNull()
    )
    all_liquidations = liquidations.filter("is_exact").unionByName(resolved)
    return all_liquidations.select(
        "code", "leverage", F.try_subtract("at", "opened").alias("lifetime")
    )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows, decoding the last column, a decimal price, as an unscaled integer."""
    *other_columns, prices = batch.columns
    price_bytes = prices.view(pa.binary(_DECIMAL.byte_width)).to_pylist()
    unscaled_prices = [int.from_bytes(price, "little") for price in price_bytes]
    return zip(*(column.to_pylist() for column in other_columns), unscaled_prices)


def _to_record_batches(
    rows: list[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield `rows` as one Arrow batch, or nothing if empty. This is the inverse of `_rows`."""
    if rows:
        *other_columns, unscaled_prices = zip(*rows)
        price_bytes = [
            price.to_bytes(_DECIMAL.byte_width, "little") for price in unscaled_prices
        ]
        prices = pa.array(price_bytes, pa.binary(_DECIMAL.byte_width)).view(_DECIMAL)
        yield pa.record_batch([*map(pa.array, other_columns), prices], column_names)
