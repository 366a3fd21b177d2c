"""Downsamples and upsamples documents so that possibly overlapping sources reach target weights.

Documents are grouped into pools by the set of sources they belong to. A minimum-cost flow decides
how many tokens each pool allocates to each of its sources. A pool's documents are then put in a
seeded order that repeats on every pass, and each source is assigned a contiguous token range of
that sequence. Only the range cutoffs are broadcast to the documents, so no text is shuffled.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickplay.llm.columns import pack_rows, unpack_rows
from tickplay.llm.flow import Pool, Source, allocate_capped_budget, route_tokens
from tickplay.llm.ordering import add_shuffled_offsets, seeded_hash
from tickplay.session import materialize

# The flow is solved on the driver and its result is broadcast, so larger networks are rejected.
MAX_MEMBERSHIPS = 500_000

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


class MixResult(NamedTuple):
    """The result of `mix_sources`.

    `documents` has every input row with its number of `copies`, possibly 0, and `charged_to`, the
    source each copy is attributed to. `quotas` has one row per `source`, at most `MAX_MEMBERSHIPS`,
    with its `source_size`, its `target` and the tokens `routed` to it.
    """

    documents: DataFrame
    quotas: DataFrame

    def repeated(self) -> DataFrame:
        """Return the mixed corpus: one row per copy, with index `copy` and source `charged_to`."""
        exploded_df = pack_rows(self.documents, sources=F.col("charged_to")).select(
            "row", F.posexplode("sources").alias("copy", "charged_to")
        )
        return unpack_rows(exploded_df, "copy", "charged_to")


def round_robin_weights(*weights: float) -> Weights:
    """Assign `weights` to the sources round-robin, in code point order with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column,
    sources: Column,
    budget: float | None = None,
    max_passes: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
) -> MixResult:
    """Compute how many times to sample each document, given its `size` and its `sources` array.

    `budget` tokens (default: the corpus size) are split among the sources by weight. No document is
    sampled more than `max_passes` times; any resulting shortfall is redistributed to the other
    sources. Documents are never split, so a source deviates from its routed tokens by at most one
    document per pool, or half a document if it overlaps with no other source. A long document at
    the cutoff is replaced by the next short ones if that reduces the error. Overlapping sources may
    compete for the same documents, in which case the routed tokens can fall short of the target.

    Null is a valid source, and a source without a weight gets no tokens. A document without sources
    is never sampled. A null or negative size counts as 0. Rows in a pool that share an id,
    including null, are selected or skipped together. The result is deterministic for a given seed,
    regardless of row order or partitioning.
    """
    spark = docs.sparkSession
    source_set = F.array_sort(F.array_distinct(sources.cast("array<string>")))
    packed_df = pack_rows(
        docs,
        pool=F.coalesce(F.to_json(source_set), F.lit("[]")),
        draw=seeded_hash(seed, F.col(id_column)),
        size=F.greatest(size.cast("long"), F.lit(0)),
    )
    sizes_df = materialize(packed_df.drop("row"), "mix-sizes")
    pools = _collect_pool_sizes(sizes_df)

    source_sizes = Counter()
    for pool, (_, tokens) in pools.items():
        source_sizes.update(dict.fromkeys(pool, tokens))
    source_names = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = allocate_capped_budget(
        sum(tokens for _, tokens in pools.values()) if budget is None else budget,
        weights(source_names) if callable(weights) else weights,
        {source: max_passes * source_sizes[source] for source in source_names},
    )
    allocations = route_tokens(
        {pool: tokens for pool, (_, tokens) in pools.items()},
        {source: round(target) for source, target in targets.items()},
        max_passes,
    )

    cutoffs_df = _compute_range_cutoffs(
        sizes_df, _build_source_ranges(spark, pools, allocations)
    )
    attributed_df = packed_df.join(F.broadcast(cutoffs_df), "pool", "left").withColumn(
        "charged_to", _attributed_sources(max_passes)
    )
    quota_rows = [
        (
            source,
            source_sizes[source],
            targets[source],
            sum(allocations.get(source, {}).values()),
        )
        for source in source_names
    ]
    quota_schema = {
        "source": "string",
        "source_size": "int64",
        "target": "double",
        "routed": "int64",
    }
    documents_df = unpack_rows(attributed_df, "charged_to", copies=F.size("charged_to"))
    return MixResult(documents_df, _create_df(spark, quota_rows, **quota_schema))


def _collect_pool_sizes(sizes_df: DataFrame) -> dict[Pool, tuple[str, int]]:
    """Return the JSON key and token count of each pool, in a deterministic order."""
    totals_df = materialize(
        sizes_df.groupBy("pool").agg(F.sum("size").alias("tokens")), "mix-pools"
    )
    memberships = totals_df.agg(F.sum(F.json_array_length("pool"))).first()[0] or 0
    if memberships > MAX_MEMBERSHIPS:
        raise ValueError(
            f"{memberships} pairs of pool and source are too many to mix by weight"
        )
    return {
        tuple(json.loads(key)): (key, tokens)
        for key, tokens in sorted(totals_df.collect())
    }


def _build_source_ranges(
    spark: SparkSession,
    pools: dict[Pool, tuple[str, int]],
    taken: dict[Source, Counter[Pool]],
) -> DataFrame:
    """Return the end of each source's range in a pool, as full passes plus remaining tokens."""
    ranges = []
    for pool, (pool_key, tokens) in pools.items():
        end_offset = 0
        for source in pool:
            if allocated := taken.get(source, {}).get(pool):
                end_offset += allocated
                ranges.append((pool_key, source, *divmod(end_offset, tokens)))
    return _create_df(
        spark, ranges, pool="string", source="string", passes="int64", rest="int64"
    )


def _compute_range_cutoffs(sizes_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return each pool's sorted ranges (`stretches`), with the `draw` cutoffs of their last pass.

    That pass selects all documents up to `last_draw`, and those of at most `gap` tokens up to
    `last_short`. It ends at the nearest document boundary, unless stopping at the last document
    that fits entirely and filling the gap with short ones gives a smaller error.
    """
    size = F.col("size")
    offset = F.col("before")
    remainder = F.col("rest")
    draws_df = sizes_df.groupBy("pool", "draw").agg(
        F.sum(size).alias("size"), F.min(size).alias("least")
    )
    is_mostly_within = 2 * offset + size < 2 * remainder
    is_within = offset + size <= remainder
    cutoffs_df = (
        add_shuffled_offsets(draws_df, "pool", size)
        .join(F.broadcast(ranges_df), "pool")
        .groupBy("pool", "passes", "rest", "source")
        .agg(
            _max_selected_draw(is_mostly_within).alias("last_near"),
            F.abs(remainder - _sum_selected_tokens(is_mostly_within)).alias("miss"),
            _max_selected_draw(is_within).alias("last_whole"),
            (remainder - _sum_selected_tokens(is_within)).alias("gap"),
        )
    )
    cutoffs_df = materialize(cutoffs_df, "mix-ends")
    should_fill_gap = F.col("gap") - F.col("filling") < F.col("miss")
    cutoff = F.struct(
        *("passes", "rest", "gap", "source"),
        F.when(should_fill_gap, F.col("last_whole"))
        .otherwise(F.col("last_near"))
        .alias("last_draw"),
        F.when(should_fill_gap, F.col("last_short")).otherwise(-1).alias("last_short"),
    )
    pool_cutoffs_df = (
        cutoffs_df.join(_fill_gaps(draws_df, cutoffs_df), ["pool", "passes"], "left")
        .groupBy("pool")
        .agg(F.array_sort(F.collect_list(cutoff)).alias("stretches"))
    )
    return materialize(pool_cutoffs_df, "mix-stretches")


def _fill_gaps(draws_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Return the tokens (`filling`) and last draw of the next documents that fit each cutoff gap."""
    # Skip passes with multiple cutoffs, which could select the same documents.
    is_only_cutoff = F.count("*").over(Window.partitionBy("pool", "passes")) == 1
    gaps_df = cutoffs_df.withColumn("is_alone", is_only_cutoff).filter(
        "is_alone AND miss > 0"
    )
    candidates_df = (
        draws_df.join(
            F.broadcast(gaps_df.select("pool", "passes", "last_whole", "gap")), "pool"
        )
        # Filter on each draw's smallest row so that rows sharing an id are not split up by size.
        .filter("draw > last_whole AND least <= gap").withColumn(
            "end", F.struct("pool", "passes")
        )
    )
    fits_gap = F.col("before") + F.col("size") <= F.col("gap")
    return (
        add_shuffled_offsets(candidates_df, "end", F.col("size"))
        .groupBy("pool", "passes")
        .agg(
            _max_selected_draw(fits_gap).alias("last_short"),
            _sum_selected_tokens(fits_gap).alias("filling"),
        )
    )


def _max_selected_draw(is_selected: Column) -> Column:
    return F.max(F.when(is_selected, F.col("draw")).otherwise(-1))


def _sum_selected_tokens(is_selected: Column) -> Column:
    return F.sum(F.when(is_selected, F.col("size")).otherwise(0))


def _attributed_sources(max_passes: int) -> Column:
    """Return an array with the source of the range covering the row in each pass, if any."""
    draw = F.col("draw")

    def find_covering_range(pass_index: Column) -> Column:
        def is_within_cutoff(cutoff: Column) -> Column:
            fills_gap = (draw <= cutoff.last_short) & (F.col("size") <= cutoff.gap)
            return (pass_index < cutoff.passes) | (pass_index == cutoff.passes) & (
                (draw <= cutoff.last_draw) | fills_gap
            )

        return F.get(F.filter("stretches", is_within_cutoff), 0)

    range_per_pass = F.transform(
        F.sequence(F.lit(0), F.lit(max_passes - 1)), find_covering_range
    )
    return F.transform(F.array_compact(range_per_pass), lambda cutoff: cutoff.source)


def _create_df(spark: SparkSession, rows: Sequence[tuple], **types: str) -> DataFrame:
    records = [dict(zip(types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(types.items()))
    )
