"""Trains and applies a hidden Markov model whose vocabulary is too large to broadcast.

The lowest symbol ids are *shared*: their emissions are broadcast to every task. The rest are
*joined*: their emissions stay in a DataFrame and are joined to the positions where they occur. The
split between the two never affects the results.

Sequence rows have the `SEQUENCE_KEY` columns and `symbols`. Position rows (`places`) have that key,
`at` and `symbol`, and override the symbol that their sequence holds at index `at`.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.llm.hmm import PRIOR_USES, SYMBOLS_AT_ONCE, ExpectedCounts, Hmm
from tickplay.llm.ordering import get_shuffle_partitions
from tickplay.llm.texts import buffers, iter_chunks
from tickplay.session import materialize, eager_shuffle_cleanup

SYMBOL = np.dtype("<u4")
# Sorting by length first groups together sequences that can be processed in one vectorized batch.
SEQUENCE_KEY = ["length", "row"]
# A task emits counts for most shared symbols regardless of input size, so use fewer, larger tasks.
_PARTITIONS_PER_TASK = 8
_PART_BYTES = SYMBOLS_AT_ONCE * SYMBOL.itemsize


class SplitHmm(NamedTuple):
    """An HMM over the shared symbols, plus a DataFrame (`symbol`, `emission`) for the rest."""

    hmm: Hmm
    joined: DataFrame


class _SequenceChunk(NamedTuple):
    """A chunk of sequences, reindexed for an HMM over only its `shared`, then `joined`, symbols."""

    hmm: Hmm
    sequences: tuple[np.ndarray, np.ndarray]
    shared: np.ndarray
    joined: np.ndarray


def init_model(
    shared_vocab: pa.RecordBatch, joined_vocab: DataFrame, states: int, seed: int
) -> SplitHmm:
    """Create an initial model with randomly perturbed emissions for each state.

    Both vocabularies have `word` and `weight` columns; `joined_vocab` also has the `symbol` id.
    """

    def sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _counts_to_batch(
                batch["symbol"], _sample_initial_counts(batch, states, seed)
            )

    joined_counts = materialize(
        joined_vocab.mapInArrow(sample_counts, "symbol long, uses array<double>"),
        "emissions",
    )
    emission, emission_df = _normalize_emission_counts(
        _sample_initial_counts(shared_vocab, states, seed), joined_counts
    )
    return SplitHmm(Hmm.lasting(emission), emission_df)


def get_training_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for each training iteration."""
    cores = spark.sparkContext.defaultParallelism
    return max(cores, get_shuffle_partitions(spark) // _PARTITIONS_PER_TASK)


def run_baum_welch_step(
    model: SplitHmm,
    sequences: DataFrame,
    places: DataFrame,
    weights: np.ndarray,
    mean_weight: float,
    num_tasks: int,
) -> tuple[SplitHmm, float]:
    """Run one Baum-Welch iteration; return the new model and the old one's natural log likelihood.

    Emissions are smoothed towards the symbol weights: `weights` for shared symbols, and the
    expected count plus one for joined symbols. `mean_weight` is the mean over both. Sequences
    already bucketed by their key into `num_tasks` buckets are not shuffled.
    """
    counts, joined_counts = _expected_counts(model, sequences, places, num_tasks)
    prior = PRIOR_USES / mean_weight
    state_counts = [F.col("uses")[state] for state in range(len(counts.initial))]
    weight = sum(state_counts, F.lit(1.0))
    smoothed = joined_counts.withColumn(
        "uses", F.array(*(count + prior * weight for count in state_counts))
    )
    emission, emission_df = _normalize_emission_counts(
        counts.emission + prior * weights, smoothed
    )
    return (
        SplitHmm(Hmm.fitted(counts, emission), emission_df),
        counts.log_likelihood.item(),
    )


def collect_positions() -> Column:
    """Aggregate a sequence's positions with a non-null `emission` into a `places` array."""
    position = F.when(
        F.col("emission").isNotNull(), F.struct("at", "symbol", "emission")
    )
    return F.collect_list(position).alias("places")


def log_likelihood(spark: SparkSession, hmm: Hmm) -> Column:
    """Return the natural log likelihood of each row's `symbols`, with its `places` applied."""
    broadcast_hmm = spark.sparkContext.broadcast(hmm.by_symbol())

    @F.arrow_udf("double")
    def score_sequences(symbols: pa.Array, places: pa.Array) -> pa.Array:
        batch = pa.record_batch({"symbols": symbols, "places": places})
        chunks = _iter_chunks(broadcast_hmm.value, [batch], 2 * _PART_BYTES)
        log_probs = [chunk.hmm.log_likelihoods(*chunk.sequences) for chunk in chunks]
        return pa.array(np.concatenate(log_probs))

    return score_sequences("symbols", "places")


def _expected_counts(
    model: SplitHmm, sequences: DataFrame, places: DataFrame, num_tasks: int
) -> tuple[ExpectedCounts, DataFrame]:
    """Run the E-step over all sequences. Counts for joined symbols are returned as a DataFrame."""
    spark = sequences.sparkSession
    states, num_shared = model.hmm.emission.shape
    broadcast_hmm = spark.sparkContext.broadcast(model.hmm.by_symbol())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_uses(_attach_positions(batches), broadcast_hmm.value)

    position_emissions = places.join(model.joined, "symbol").repartition(
        num_tasks, *SEQUENCE_KEY
    )
    symbol_counts = (
        sequences.unionByName(position_emissions, allowMissingColumns=True)
        # Spark skips this shuffle if the sequences' bucketing matches the positions' partitioning.
        .repartition(num_tasks, *SEQUENCE_KEY)
        .sortWithinPartitions(*SEQUENCE_KEY, F.isnull("at"))
        .mapInArrow(count_partition, "symbol long, uses array<double>")
        # Each task emits a shared symbol only once, so map-side aggregation would gain nothing.
        .repartition("symbol")
        .groupBy("symbol")
        .agg(
            F.array(*(F.sum(F.col("uses")[state]) for state in range(states))).alias(
                "uses"
            )
        )
    )
    with eager_shuffle_cleanup(spark):
        symbol_counts = materialize(symbol_counts, "emissions")
    broadcast_hmm.destroy()

    num_reserved = states + 2
    matrix = np.zeros((states, num_reserved + num_shared), order="F")
    for batch in (
        symbol_counts.filter(F.col("symbol") < num_shared).toArrow().to_batches()
    ):
        matrix[:, batch["symbol"].to_numpy() + num_reserved] = _to_matrix(
            batch["uses"], states
        )
    counts = ExpectedCounts(
        matrix[:, 1], matrix[:, 2:num_reserved], matrix[:, num_reserved:], matrix[:1, 0]
    )
    return counts, symbol_counts.filter(F.col("symbol") >= num_shared)


def _attach_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each sequence's `symbols` and `places`. Its position rows must directly precede it."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if batch["symbols"].null_count == len(batch):
            continue
        rows = pa.concat_batches(pending)
        sequence_indices = np.flatnonzero(
            rows["symbols"].is_valid().to_numpy(zero_copy_only=False)
        )
        positions = (
            rows.select(["at", "symbol", "emission"]).drop_null().to_struct_array()
        )
        position_lists = pa.ListArray.from_arrays(
            np.append(0, sequence_indices - np.arange(len(sequence_indices))), positions
        )
        yield pa.record_batch(
            {"symbols": rows["symbols"].drop_null(), "places": position_lists}
        )
        pending = [rows.slice(sequence_indices[-1] + 1)]


def _count_uses(
    batches: Iterator[pa.RecordBatch], hmm: Hmm
) -> Iterator[pa.RecordBatch]:
    """Yield expected counts by symbol.

    Negative symbol ids are reserved for the log likelihood, initial counts and transition counts.
    """
    states, num_shared = hmm.emission.shape
    totals = hmm.no_counts()
    for chunk in _iter_chunks(hmm, batches, _PART_BYTES):
        yield _accumulate_chunk_counts(totals, chunk)
    likelihood_column = np.repeat(totals.log_likelihood, states)
    reserved_columns = np.column_stack(
        [likelihood_column, totals.initial, totals.transition]
    )
    yield _counts_to_batch(np.arange(-reserved_columns.shape[1], 0), reserved_columns)
    for symbol_ids in np.array_split(
        np.flatnonzero(totals.emission.any(axis=0)), num_shared // 2**15 + 1
    ):
        yield _counts_to_batch(symbol_ids, totals.emission[:, symbol_ids])


def _accumulate_chunk_counts(
    totals: ExpectedCounts, chunk: _SequenceChunk
) -> pa.RecordBatch:
    """Add a chunk's expected counts to `totals` and return the counts of its joined symbols."""
    counts = totals._replace(emission=np.zeros_like(chunk.hmm.emission))
    chunk.hmm.add_counts(counts, *chunk.sequences)
    totals.emission.T[chunk.shared] += counts.emission.T[: len(chunk.shared)]
    return _counts_to_batch(
        chunk.joined, counts.emission[:, len(chunk.shared) :].copy("F")
    )


def _iter_chunks(
    hmm: Hmm, batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[_SequenceChunk]:
    """Split batches into chunks so that working arrays do not grow with batch or model size."""
    # A small chunk takes as many steps as a full one, so carry the remainder into the next batch.
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        for chunk_symbols in list(iter_chunks(rows["symbols"], chunk_bytes))[:-1]:
            yield _build_chunk(hmm, chunk_symbols, rows["places"][: len(chunk_symbols)])
            rows = rows.slice(len(chunk_symbols))
        remainder = [rows]
    for rows in remainder:
        yield _build_chunk(hmm, rows["symbols"], rows["places"])


def _build_chunk(
    hmm: Hmm, packed_symbols: pa.Array, places: pa.Array
) -> _SequenceChunk:
    states, num_shared = hmm.emission.shape
    data, offsets = buffers(packed_symbols)
    symbols = data.view(SYMBOL)
    offsets = offsets // SYMBOL.itemsize
    is_used = np.zeros(num_shared, bool)
    is_used[symbols] = True
    shared = np.flatnonzero(is_used)
    symbols = (np.cumsum(is_used, dtype=np.int32) - 1)[symbols]

    positions, symbol_ids, emission = places.flatten().flatten()
    joined, first_indices, ranks = np.unique(
        symbol_ids.to_numpy(), return_index=True, return_inverse=True
    )
    starts = np.repeat(offsets[:-1], places.value_lengths().fill_null(0).to_numpy())
    symbols[starts + positions.to_numpy()] = len(shared) + ranks
    emission_rows = [
        hmm.emission.T.take(shared, axis=0),
        _to_matrix(emission, states).T.take(first_indices, axis=0),
    ]
    return _SequenceChunk(
        hmm._replace(emission=np.concatenate(emission_rows).T),
        (symbols, offsets),
        shared,
        joined,
    )


def _normalize_emission_counts(
    shared_counts: np.ndarray, joined_counts: DataFrame
) -> tuple[np.ndarray, DataFrame]:
    """Convert shared and joined counts to probabilities, dividing by each state's total count."""
    state_counts = [F.col("uses")[state] for state in range(len(shared_counts))]
    joined_totals = joined_counts.agg(
        *(F.coalesce(F.sum(count), F.lit(0.0)) for count in state_counts)
    ).first()
    totals = shared_counts.sum(axis=1) + np.array(joined_totals)
    emission = F.array(
        *(count / total for count, total in zip(state_counts, totals.tolist()))
    )
    return shared_counts / totals[:, None], joined_counts.select(
        "symbol", emission.alias("emission")
    )


def _sample_initial_counts(
    symbols: pa.RecordBatch, states: int, seed: int
) -> np.ndarray:
    """Multiply the weights by log-normal noise that depends only on the seed, state and word."""
    words = symbols["word"].to_pylist()
    noise = np.empty((states, len(words)))
    for state in range(states):
        salt = xxhash.xxh64_intdigest(f"{seed} {state}".encode())
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(word, salt) for word in words), "<u8"
        )
        u_radius, u_angle = (hashes.view("<u4").reshape(-1, 2).T + 0.5) / 2**32
        noise[state] = np.exp(
            np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
        )
    return noise * symbols["weight"].to_numpy()


def _counts_to_batch(
    symbols: pa.Array | np.ndarray, uses: np.ndarray
) -> pa.RecordBatch:
    offsets = np.arange(0, uses.size + 1, len(uses))
    count_lists = pa.ListArray.from_arrays(offsets, uses.T.ravel())
    return pa.record_batch({"symbol": symbols, "uses": count_lists})


def _to_matrix(list_array: pa.Array, states: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, states).T
