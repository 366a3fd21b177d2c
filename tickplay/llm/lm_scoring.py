"""Text scoring with a hidden Markov language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by one end token. Training token counts
are exact, and the vocabulary remains a distributed table regardless of its size.

The hidden states directly emit every word with at least five occurrences, with no cap on the number
of such words. Rare and unseen words are emitted through a single rare-word class, within which a
word's probability is based on its count. Tasks look up a bounded set of common words locally; the
rest are joined with the vocabulary and its emissions. Each Baum-Welch pass scans all training
texts, and tasks return only expected counts, which Spark aggregates by word and state.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.llm.columns import text_bytes
from tickplay.llm.emissions import (
    SEQUENCE_KEY,
    SYMBOL,
    collect_positions,
    log_likelihood,
    run_baum_welch_step,
    init_model,
    get_training_task_count,
)
from tickplay.llm.hmm import Hmm
from tickplay.llm.texts import (
    iter_chunks,
    from_buffers,
    lengths_to_offsets,
    map_text_chunks,
    run_sums,
    split_words,
)
from tickplay.session import (
    bucketed,
    materialize,
    scratch_folder,
    eager_shuffle_cleanup,
    limit_arrow_batch_bytes,
    temporary_scratch,
)

# End-of-text token. Words are never empty, so it cannot collide with one.
END = b""
# Rare-word class token. Words never contain whitespace, so it cannot collide with one.
_CLASS = b" "
_END_SYMBOL = 0
_CLASS_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2
# Minimum number of occurrences for a word to get its own symbol.
_LEAST_SYMBOL_USES = 5
# Together with the `common_words` limit, this bounds the size of the lookup sent to every task.
_COMMON_WORD_BYTES = 48
_TEXT_BYTES_AT_ONCE = 4 << 20
# Slightly below the chunk size, to leave headroom for the last row of a batch.
_BATCH_BYTES = 4_000_000


@dataclass(frozen=True)
class Lexicon:
    """Training token counts: the full vocabulary as a DataFrame, and common words as arrays."""

    counts: DataFrame
    tokens: int
    types: int
    texts: int
    # Sorted by descending frequency; the first `symbol_words` entries have their own symbols.
    common_words: pa.Array
    common_counts: np.ndarray
    symbol_words: int
    # Uncommon words with their own symbol (`word`, `symbol`, `weight`), their count and weight sum.
    joined_words: DataFrame
    joined_types: int
    joined_weight: int
    # Uncommon words emitted through the rare-word class (`word`, `count`).
    class_words: DataFrame

    def symbol_weights(self) -> np.ndarray:
        """Return each shared symbol's count, plus one per token type and one for unseen words."""
        word_weights = self.common_counts[: self.symbol_words] + 1.0
        class_weight = (
            self.total_weight()
            - (self.texts + 1)
            - word_weights.sum()
            - self.joined_weight
        )
        return np.concatenate([[self.texts + 1, class_weight], word_weights])

    def total_weight(self) -> int:
        """Return the total weight of all symbols. The end token has weight 1 in an empty corpus."""
        return self.tokens + self.types + (self.texts == 0) + 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, and the log10 likelihood of the symbols before each training pass.

    `hmm` emits the end token, the rare-word class and common words; `joined` holds all other
    emissions.
    """

    lexicon: Lexicon
    hmm: Hmm
    joined: DataFrame
    history: list[float]


def train_language_model(
    docs: DataFrame,
    *,
    states: int = 8,
    passes: int = 4,
    symbols: int | None = None,
    common_words: int = 500_000,
    seed: int = 0,
    text_column: str = "text",
) -> LanguageModel:
    """Count the tokens in `docs` and fit `states` hidden states in `passes` Baum-Welch iterations.

    Every word with at least five occurrences is emitted directly, unless `symbols` caps the model
    size. `common_words` bounds the lookup sent to every task and does not affect scores. Null texts
    are treated as empty, and duplicate rows are counted each time. A model trained on an empty
    corpus assigns probability 0.5 each to the end token and an unseen word.
    """
    if symbols is not None and symbols < _FIRST_WORD_SYMBOL:
        raise ValueError("there must be at least 2 symbols")
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(spark, _BATCH_BYTES):
        texts = docs.select(text_bytes(text_column).alias("text"))
        lexicon = _build_lexicon(texts, symbols, common_words)

    weights = lexicon.symbol_weights()
    mean_weight = lexicon.total_weight() / (len(weights) + lexicon.joined_types)
    special_tokens = pa.array([END, _CLASS], pa.large_binary())
    words = pa.concat_arrays(
        [special_tokens, lexicon.common_words[: lexicon.symbol_words]]
    )
    shared_vocab = pa.record_batch({"word": words, "weight": weights})
    # The encoded texts and per-pass tables are cleaned up; only the final emissions are persisted.
    emissions_path = scratch_folder(spark, "emissions")
    with temporary_scratch(spark), limit_arrow_batch_bytes(spark, _BATCH_BYTES):
        sequences_df, positions_df = _build_sequences_and_positions(
            docs, text_column, lexicon
        )
        model, history = (
            init_model(shared_vocab, lexicon.joined_words, states, seed),
            [],
        )
        num_tasks = get_training_task_count(spark)
        with bucketed(
            sequences_df, "sequences", num_tasks, SEQUENCE_KEY
        ) as bucketed_df:
            for _ in range(passes):
                model, log_prob = run_baum_welch_step(
                    model, bucketed_df, positions_df, weights, mean_weight, num_tasks
                )
                history.append(log_prob / math.log(10))
        model.joined.write.parquet(emissions_path)
    emissions_df = spark.read.schema(model.joined.schema).parquet(emissions_path)
    return LanguageModel(lexicon, model.hmm, emissions_df, history)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the exact log10 probability of the whole text under the model. `base_score` is the
    same under an add-one smoothed unigram model of the same counts, and `n_known` is the number of
    in-vocabulary tokens. Both models treat all unseen words as a single additional word.

    A null text is treated as empty and contains only the end token. Rows are scored independently,
    regardless of id, so identical texts get the same score up to floating-point error.
    """
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(spark, _BATCH_BYTES):
        return materialize(_scores(docs, model, id_column, text_column), "scores")


def _scores(
    docs: DataFrame, model: LanguageModel, id_column: str, text_column: str
) -> DataFrame:
    lexicon = model.lexicon
    encoded_df = docs.select(
        F.col(id_column).alias("id"), _encode_text_column(text_column, lexicon)
    )
    encoded_df = _add_row_keys(encoded_df, "symbols")
    emissions_df = lexicon.joined_words.join(model.joined, "symbol").select(
        "word", (F.col("weight") - 1).alias("count"), "symbol", "emission"
    )
    log_count = F.log10(F.col("count") + 1)
    uncommon_stats_df = (
        encoded_df.select(*SEQUENCE_KEY, F.inline("uncommon"))
        .join(
            emissions_df.unionByName(lexicon.class_words, allowMissingColumns=True),
            "word",
        )
        .repartition(*SEQUENCE_KEY)
        .groupBy(SEQUENCE_KEY)
        .agg(
            F.count("*").alias("more_known"),
            F.sum(log_count).alias("more_logs"),
            F.sum(F.when(F.col("symbol").isNull(), log_count)).alias("more_class_logs"),
            (-F.count("symbol")).alias("more_class"),
            collect_positions(),
        )
    )

    def add_uncommon(base_column: str, delta_column: str) -> Column:
        return F.col(base_column) + F.coalesce(delta_column, F.lit(0))

    n_tokens = F.col("n_words") + 1
    base_score = (
        add_uncommon("log_counts", "more_logs")
        + math.log10(lexicon.texts + 1)
        - n_tokens * math.log10(lexicon.tokens + lexicon.types + 1)
    )
    class_weight = lexicon.symbol_weights()[_CLASS_SYMBOL]
    score = (
        log_likelihood(docs.sparkSession, model.hmm) / math.log(10)
        + add_uncommon("log_class_counts", "more_class_logs")
        - add_uncommon("n_class", "more_class") * math.log10(class_weight)
    )
    return encoded_df.join(
        uncommon_stats_df.hint("merge"), SEQUENCE_KEY, "left"
    ).select(
        F.col("id").alias(id_column),
        n_tokens.alias("n_tokens"),
        (add_uncommon("known", "more_known") + int(lexicon.texts > 0)).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
    )


def _build_lexicon(texts: DataFrame, symbols: int | None, common_words: int) -> Lexicon:
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    is_short = F.length("word").between(1, _COMMON_WORD_BYTES)
    # Safe to collect: distinct counts sum quadratically, so N tokens give < 2 sqrt(N) + 1 rows.
    histogram = counts.groupBy("count", is_short.alias("is_short")).agg(
        F.count("*").alias("types"), F.count_if(F.col("word") == END).alias("ends")
    )
    histogram = histogram.toArrow().to_pandas().sort_values("count", ascending=False)
    short_histogram = histogram[histogram["is_short"]]
    excluded_counts = short_histogram["count"][
        short_histogram["types"].cumsum() > common_words
    ]
    is_common = is_short & (F.col("count") > int(max(excluded_counts, default=0)))
    common_table = counts.where(is_common).toArrow()
    ranked_table = common_table.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )

    words_df = counts.where(F.col("word") != END)
    is_direct = F.col("count") >= _LEAST_SYMBOL_USES
    direct_df = words_df.where(is_direct)
    class_df = words_df.where(~is_direct)
    if symbols is not None:
        direct_df = direct_df.orderBy(F.desc("count"), "word").limit(
            symbols - _FIRST_WORD_SYMBOL
        )
        class_df = words_df.join(direct_df, "word", "left_anti")
    weight = F.col("count") + 1
    symbol_words, joined_types, joined_weight = direct_df.agg(
        F.count_if(is_common), F.count_if(~is_common), F.sum(F.when(~is_common, weight))
    ).first()
    symbol = F.monotonically_increasing_id() + _FIRST_WORD_SYMBOL + symbol_words
    joined_words_df = direct_df.where(~is_common).select(
        "word", symbol.alias("symbol"), weight.alias("weight")
    )
    return Lexicon(
        counts,
        tokens=int((histogram["count"] * histogram["types"]).sum()),
        types=int(histogram["types"].sum()),
        texts=int((histogram["count"] * histogram["ends"]).sum()),
        common_words=ranked_table["word"].cast(pa.large_binary()).combine_chunks(),
        common_counts=ranked_table["count"].to_numpy(),
        symbol_words=symbol_words,
        joined_words=materialize(joined_words_df, "joined-words"),
        joined_types=joined_types,
        joined_weight=joined_weight or 0,
        class_words=class_df.where(~is_common),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [END], "count": [len(batch)]})
        for texts in iter_chunks(batch["text"], _TEXT_BYTES_AT_ONCE):
            words, counts = split_words(texts, lower=True)[0].value_counts().flatten()
            yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})


def _ranks(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or `len(vocabulary)` if it is missing."""
    # Build the hash table from the chunk's distinct words, as the vocabulary can be much larger.
    dict_encoded = words.dictionary_encode()
    indices = (
        pc.index_in(vocabulary, value_set=dict_encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    ranks = np.full(len(dict_encoded.dictionary) + 1, len(vocabulary), np.int32)
    ranks[indices] = np.arange(len(vocabulary))
    return ranks[dict_encoded.indices.to_numpy()]


def _encode_symbols(
    ranks: np.ndarray, word_offsets: np.ndarray, symbol_words: int
) -> pa.Array:
    """Encode each text's symbols and end token as bytes. Uncommon words map to the class symbol."""
    symbols = np.where(ranks < symbol_words, ranks + _FIRST_WORD_SYMBOL, _CLASS_SYMBOL)
    terminated = np.insert(symbols.astype(SYMBOL), word_offsets[1:], _END_SYMBOL)
    offsets = word_offsets + np.arange(len(word_offsets))
    return from_buffers(terminated.view(np.uint8), offsets * terminated.itemsize).cast(
        pa.binary()
    )


def _build_sequences_and_positions(
    docs: DataFrame, text_column: str, lexicon: Lexicon
) -> tuple[DataFrame, DataFrame]:
    """Return each text's symbol sequence, and the positions of words whose emissions are joined."""
    encoded_df = docs.select(_encode_text_column(text_column, lexicon))
    encoded_df = _add_row_keys(encoded_df.select("symbols", "uncommon"), "symbols")
    positions_df = encoded_df.select(*SEQUENCE_KEY, F.inline("uncommon")).join(
        lexicon.joined_words, "word"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        positions_df = materialize(
            positions_df.select(*SEQUENCE_KEY, "at", "symbol"), "places"
        )
    return encoded_df.select(*SEQUENCE_KEY, "symbols"), positions_df


def _add_row_keys(df: DataFrame, label: str) -> DataFrame:
    key_columns = {
        "length": F.length("symbols"),
        "row": F.monotonically_increasing_id(),
    }
    return materialize(df.withColumns(key_columns), label)


def _encode_text_column(text_column: str, lexicon: Lexicon) -> Column:
    encode_chunk = partial(
        _encode_common_words,
        words=lexicon.common_words,
        counts=lexicon.common_counts,
        symbol_words=lexicon.symbol_words,
    )
    schema = """
        n_words long, known long, symbols binary, log_counts double, log_class_counts double,
        n_class long, uncommon array<struct<at: int, word: binary>>
    """
    return map_text_chunks(encode_chunk, text_column, schema, _TEXT_BYTES_AT_ONCE)


def _encode_common_words(
    texts: pa.Array, words: pa.Array, counts: np.ndarray, symbol_words: int
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's symbols and count statistics, treating its `uncommon` words as unseen."""
    tokens, word_offsets = split_words(texts, lower=True)
    ranks = _ranks(tokens, words)
    is_common = ranks < len(words)
    in_class = ranks >= symbol_words
    log_counts = np.log10(np.append(counts, 0) + 1.0)[ranks]
    n_known = run_sums(is_common, word_offsets)
    n_uncommon = np.diff(word_offsets) - n_known
    positions = np.flatnonzero(~is_common) - np.repeat(word_offsets[:-1], n_uncommon)
    fields = [
        pa.array(positions, pa.int32()),
        tokens.filter(~is_common).cast(pa.binary()),
    ]
    uncommon = pa.StructArray.from_arrays(fields, ["at", "word"])
    return {
        "n_words": np.diff(word_offsets),
        "known": n_known,
        "symbols": _encode_symbols(ranks, word_offsets, symbol_words),
        "log_counts": run_sums(log_counts, word_offsets),
        "log_class_counts": run_sums(log_counts * in_class, word_offsets),
        "n_class": run_sums(in_class, word_offsets),
        "uncommon": pa.ListArray.from_arrays(lengths_to_offsets(n_uncommon), uncommon),
    }
