import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    read_records,
    collect_records,
    make_documents_with_duplicates,
    split_words,
)
from tickplay import session
from tickplay.llm import emissions, hmm, lm_scoring, queries
from tickplay.llm.hmm import Hmm
from tickplay.llm.lm_scoring import score_texts, train_language_model

END = "\n"


def tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), END]


def test_query_has_exact_counts_and_beats_unigram_baseline(spark, corpus_dir):
    tokens_by_doc = {
        row["doc_id"]: tokenize(row["text"]) for row in read_records(corpus_dir)
    }
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    scored = collect_records(queries.lm_scoring(spark, str(corpus_dir)))
    assert sorted(row["doc_id"] for row in scored) == sorted(tokens_by_doc)
    for row in scored:
        tokens = tokens_by_doc[row["doc_id"]]
        assert row["held_out"] == (row["doc_id"] in held_out)
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), total)
        assert row["n_known"] == sum(token in counts for token in tokens)
        baseline = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row["base_score"] == pytest.approx(baseline, rel=1e-9)
    gains = [row["score"] - row["base_score"] for row in scored if row["held_out"]]
    assert sum(gains) > 0 or not tokens_by_doc


@pytest.mark.parametrize("block_symbols", [1, 3, 100])
def test_likelihoods_and_counts_match_sum_over_all_paths(monkeypatch, block_symbols):
    monkeypatch.setattr(hmm, "BLOCK_SYMBOLS", block_symbols)
    rng = np.random.default_rng(0)
    model = Hmm(
        *(rng.dirichlet(np.ones(n), size) for n, size in [(3, None), (3, 3), (4, 3)])
    )
    sequences = [rng.integers(0, 4, length) for length in (1, 7, 2, 6, 4)]
    expected, log_likelihoods = model.no_counts(), []
    for sequence in sequences:
        paths = [np.array(path) for path in product(range(3), repeat=len(sequence))]
        path_probs = [
            model.initial[path[0]]
            * model.transition[path[:-1], path[1:]].prod()
            * model.emission[path, sequence].prod()
            for path in paths
        ]
        log_likelihoods.append(math.log(sum(path_probs)))
        for path, posterior in zip(paths, np.array(path_probs) / sum(path_probs)):
            expected.initial[path[0]] += posterior
            np.add.at(expected.transition, (path[:-1], path[1:]), posterior)
            np.add.at(expected.emission, (path, sequence), posterior)
    expected.log_likelihood[:] = sum(log_likelihoods)

    symbols = np.concatenate(sequences)
    offsets = np.cumsum([0, *map(len, sequences)])
    assert model.log_likelihoods(symbols, offsets) == pytest.approx(log_likelihoods)
    counts = model.no_counts()
    model.add_counts(counts, symbols, offsets)
    for actual_field, expected_field in zip(counts, expected):
        assert actual_field == pytest.approx(expected_field)


def test_scores_match_reference_forward_pass_for_common_and_rare_words(spark):
    rows = make_documents_with_duplicates()
    train_rows = rows[:70]
    model = train_language_model(
        documents(spark, train_rows), states=3, symbols=20, common_words=60
    )
    assert len(model.lexicon.common_words) <= 60 < model.lexicon.types
    assert model.history == sorted(model.history)

    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    frequent_words = sorted(
        counts.keys() - {END}, key=lambda word: (-counts[word], word)
    )[:18]
    symbol_ids = {END: 0} | {word: i + 2 for i, word in enumerate(frequent_words)}
    class_size = (
        sum(count + 1 for token, count in counts.items() if token not in symbol_ids) + 1
    )

    def reference_score(text: str | None) -> tuple[int, float]:
        state_probs, score = model.hmm.initial, 0.0
        for token in tokenize(text):
            in_class_prob = (
                1 if token in symbol_ids else (counts[token] + 1) / class_size
            )
            joint = (
                state_probs
                * model.hmm.emission[:, symbol_ids.get(token, 1)]
                * in_class_prob
            )
            score += math.log10(joint.sum())
            state_probs = joint / joint.sum() @ model.hmm.transition
        return sum(token in counts for token in tokenize(text)), score

    scored = collect_records(score_texts(documents(spark, rows), model))
    actual = sorted(
        (str(row["doc_id"]), row["n_known"], row["score"]) for row in scored
    )
    expected = sorted(
        (str(doc_id), *reference_score(text)) for doc_id, text, *_ in rows
    )
    assert actual == [
        (*exact_fields, pytest.approx(score, rel=1e-9))
        for *exact_fields, score in expected
    ]


def test_hidden_states_distinguish_rarest_words_in_large_vocabulary(spark):
    # Two synthetic languages of 3,000 words each, where every word occurs five times.
    rng, texts = random.Random(3), []
    for language in "ab" * 5:
        words = [f"{word_id:04}{language}" for word_id in rng.sample(range(3000), 3000)]
        texts += [" ".join(words[i : i + 100]) for i in range(0, 3000, 100)]
    model = train_language_model(documents(spark, list(enumerate(texts))), passes=1)
    test_texts = ["2997a 2998a 2999a", "2998a 2999a 2997a", "2997a 2998b 2999a"]
    scored = collect_records(
        score_texts(documents(spark, list(enumerate(test_texts))), model)
    )
    assert len({round(row["base_score"], 6) for row in scored}) == 1
    assert len({round(row["score"], 6) for row in scored}) == 3


def test_joined_and_shared_emissions_match_reference_training(spark):
    long_word = "long" * 20
    rows = [*make_documents_with_duplicates(), (700, f"{long_word} th " * 6)]
    rows = [(doc_id, text) for doc_id, (_, text, *_) in enumerate(rows)]
    docs = documents(spark, rows)
    train_docs = documents(spark, rows[::2])
    counts = Counter(token for _, text in rows[::2] for token in tokenize(text))
    frequent_words = [word for word in counts if counts[word] >= 5 and word != END]
    frequent_words.sort(key=lambda word: (word == long_word, -counts[word], word))
    symbol_ids = {END: 0} | {word: i + 2 for i, word in enumerate(frequent_words)}
    class_size = (
        sum(count + 1 for token, count in counts.items() if token not in symbol_ids) + 1
    )
    weights = np.array(
        [counts[END] + 1, class_size, *(counts[word] + 1 for word in frequent_words)]
    )

    def encode_rows(doc_rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        sequences = [
            [symbol_ids.get(token, 1) for token in tokenize(text)]
            for _, text in doc_rows
        ]
        return np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])

    initial_model = train_language_model(train_docs, states=3, passes=0)
    (joined_row,) = initial_model.joined.collect()
    reference_hmm = initial_model.hmm._replace(
        emission=np.column_stack([initial_model.hmm.emission, joined_row.emission])
    )
    assert reference_hmm.emission.sum(axis=1) == pytest.approx(1)
    for _ in range(2):
        hmm_counts = reference_hmm.no_counts()
        reference_hmm.add_counts(hmm_counts, *encode_rows(rows[::2]))
        smoothed_counts = hmm_counts.emission + weights / weights.mean()
        reference_hmm = Hmm.fitted(
            hmm_counts, smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
    rare_tokens = [
        [token for token in tokenize(text) if token not in symbol_ids]
        for _, text in rows
    ]
    in_class_scores = [
        sum(math.log10((counts[word] + 1) / class_size) for word in tokens)
        for tokens in rare_tokens
    ]
    expected = (
        reference_hmm.log_likelihoods(*encode_rows(rows)) / math.log(10)
        + in_class_scores
    )

    model = train_language_model(train_docs, states=3, passes=2, common_words=10)
    assert model.hmm.emission.shape[1] <= 12 < model.joined.count()
    scored = collect_records(score_texts(docs, model).orderBy("doc_id"))
    assert [row["score"] for row in scored] == pytest.approx(expected, rel=1e-9)


def test_training_task_peak_memory_is_bounded_by_count_matrix_size():
    num_states = 8
    num_shared_symbols = 500_000
    num_texts = 10_000
    text_length = 400
    model = Hmm.lasting(
        np.full((num_states, num_shared_symbols), 1 / num_shared_symbols, order="F")
    )
    symbols = (
        np.random.default_rng(0).zipf(1.1, (num_texts, text_length))
        % num_shared_symbols
    )
    position_type = pa.struct(
        {"at": pa.int32(), "symbol": pa.int64(), "emission": pa.list_(pa.float64())}
    )
    positions = pa.array(
        [[(3, num_shared_symbols, [1e-6] * num_states)]] * num_texts,
        pa.list_(position_type),
    )
    packed_symbols = [
        sequence.astype(emissions.SYMBOL).tobytes() for sequence in symbols
    ]
    batch = pa.record_batch({"symbols": packed_symbols, "places": positions})

    symbol_counts = np.zeros(num_shared_symbols + 1)
    tracemalloc.start()
    try:
        for counts in emissions._count_uses(iter([batch]), model):
            symbol_ids = counts["symbol"].to_numpy()
            totals = (
                counts["uses"].flatten().to_numpy().reshape(-1, num_states).sum(axis=1)
            )
            np.add.at(
                symbol_counts, symbol_ids[symbol_ids >= 0], totals[symbol_ids >= 0]
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    symbols[:, 3] = num_shared_symbols
    np.testing.assert_allclose(symbol_counts, np.bincount(symbols.ravel()))
    assert peak_bytes < 4 * model.emission.nbytes


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 100])
def test_attaches_positions_to_sequences_across_batches(batch_rows):
    positions = [None, 0, 1, 2, None, None, 5, None]
    symbols = [b"a", None, None, None, b"b", b"c", None, b"d"]
    table = pa.table(
        {
            "symbols": symbols,
            "at": positions,
            "symbol": positions,
            "emission": positions,
        }
    )
    result = pa.Table.from_batches(
        emissions._attach_positions(iter(table.to_batches(batch_rows)))
    )
    assert result["symbols"].to_pylist() == [b"a", b"b", b"c", b"d"]
    attached_positions = [
        [entry["at"] for entry in entries] for entries in result["places"].to_pylist()
    ]
    assert attached_positions == [[], [0, 1, 2], [], [5]]


def test_training_limits_arrow_batch_size_for_long_texts(spark, monkeypatch):
    original_count_uses = emissions._count_uses
    batch_count = spark.sparkContext.accumulator(0)

    def count_uses_spy(batches, model):
        batches = list(batches)
        batch_count.add(len(batches))
        return original_count_uses(iter(batches), model)

    monkeypatch.setattr(emissions, "_count_uses", count_uses_spy)
    monkeypatch.setattr(lm_scoring, "_BATCH_BYTES", 1000)
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = documents(spark, [(doc_id, "some words " * 200) for doc_id in range(300)])
    train_language_model(docs, states=2, passes=1)
    assert batch_count.value == 300
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_training_leaves_only_model_data_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    train_language_model(
        documents(spark, make_documents_with_duplicates()), states=2, passes=2
    )
    remaining = sorted(
        folder.name.rpartition("-")[0]
        for folder in set(checkpoint_dir.glob("*/*")) - existing_paths
    )
    assert remaining == ["emissions", "joined-words", "vocabulary"]


def capture_executed_plans(monkeypatch, module) -> list[str]:
    """Patch `module.materialize` to append each DataFrame's final plan to the returned list."""
    original_materialize = module.materialize
    plans = []

    def materialize_spy(df, purpose):
        df.collect()
        plans.append(
            df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        )
        return original_materialize(df, purpose)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def test_training_pass_shuffles_positions_but_not_texts(spark, monkeypatch):
    plans = capture_executed_plans(monkeypatch, emissions)
    tables_before = spark.catalog.listTables()
    docs = documents(spark, make_documents_with_duplicates())
    train_language_model(docs, states=2, passes=2, common_words=10)
    _, *pass_plans = plans
    assert len(pass_plans) == 2
    for plan in pass_plans:
        (text_scan_subplan,) = re.findall(
            r"MapInArrow.*?FileScan[^\n]*symbols", plan, re.DOTALL
        )
        assert "Union" in text_scan_subplan and "Exchange" not in text_scan_subplan
    assert spark.catalog.listTables() == tables_before


def test_scoring_shuffles_by_word_only_for_both_sides_of_lookup_join(
    spark, monkeypatch
):
    docs = documents(spark, make_documents_with_duplicates())
    model = train_language_model(docs, states=2, passes=0, common_words=10)
    plans = capture_executed_plans(monkeypatch, lm_scoring)
    with session._override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        score_texts(docs, model)
    assert "".join(plans).count("hashpartitioning(word#") == 2


def test_edge_case_scores_match_with_and_without_bucketing(spark):
    edge_case_rows = [(1, None), (1, ""), (None, " \n"), (2, ("long" * 20 + " ") * 50)]
    docs = documents(
        spark, [*make_documents_with_duplicates(), *edge_case_rows, *edge_case_rows]
    )

    def train_and_score() -> list[float]:
        model = train_language_model(docs, states=2, passes=2, common_words=10)
        return sorted(row["score"] for row in collect_records(score_texts(docs, model)))

    with session._override_conf(spark, "spark.sql.sources.bucketing.enabled", "false"):
        unbucketed_scores = train_and_score()
    assert len(unbucketed_scores) == docs.count()
    assert train_and_score() == pytest.approx(unbucketed_scores, rel=1e-12)


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(documents(spark, []), passes=1)
    scored_df = score_texts(
        documents(spark, [(1, "two words"), (2, None)]), model
    ).orderBy("doc_id")
    assert [tuple(row) for row in scored_df.collect()] == [
        pytest.approx((1, 3, 0, 0.0, math.log10(1 / 8))),
        pytest.approx((2, 1, 0, 0.0, math.log10(1 / 2))),
    ]
