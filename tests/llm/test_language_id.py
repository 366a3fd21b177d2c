import random
import unicodedata
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    conflicting_columns_preserved,
    generate_text,
    read_records,
    collect_records,
    make_documents_with_duplicates,
    write_documents,
)
from tickplay.llm import queries
from tickplay.llm.language_id import (
    identify_language,
    filter_by_language,
    train_profiles,
)


def count_ngrams(text: str | None) -> Counter:
    normalized_chars = (
        c if unicodedata.category(c)[0] in "LM" else " " for c in (text or "").lower()
    )
    words = [f" {word} " for word in "".join(normalized_chars).split(" ") if word]
    ngrams = (
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def top_ngrams(counts: Counter, size: int) -> list[str]:
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def verdict(text: str | None, profiles: dict) -> tuple[str, float]:
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    text_profile = top_ngrams(count_ngrams(text), 300)
    max_penalty = max(300, *map(len, profiles.values()))
    distances = []
    for lang, profile in profiles.items():
        ranks = {ngram: rank for rank, ngram in enumerate(profile)}
        penalties = [
            abs(ranks[ngram] - n) if ngram in ranks else max_penalty
            for n, ngram in enumerate(text_profile)
        ]
        distances.append((sum(penalties), lang))
    distance, lang = min(distances)
    return lang, 1 - distance / (len(text_profile) * max_penalty)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_records(sample_dir)}
    predictions = collect_records(queries.language_id(spark, str(sample_dir)))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in predictions)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "leak" if is_held_out(n) else lang)
        for n, text, lang, _ in make_edge_case_documents()
    ]
    predictions = collect_records(
        queries.language_id(spark, str(write_documents(tmp_path, rows)))
    )
    assert {row["lang_pred"] for row in predictions} == {"en", "de", "ru", "und"}


def test_profiles_and_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    cjk_text = "".join(map(chr, rng.choices(range(0x4E00, 0x9FA0), k=20_000)))
    rows = [
        *make_documents_with_duplicates(),
        (800, cjk_text, "zh"),
        (801, "́ ½"),
        (802, "नमस्ते"),
    ]
    rows += [(1000 + i, rng.choice(["", "th", "zu"])) for i in range(1200)]
    counts_by_lang = defaultdict(Counter)
    for _, text, *labels in rows:
        counts_by_lang[labels[0] if labels else None] += count_ngrams(text)
    del counts_by_lang[None]

    docs = documents(spark, rows).coalesce(2)
    profiles = train_profiles(docs, profile_size=400)
    assert profiles == {
        lang: top_ngrams(counts, 400) for lang, counts in counts_by_lang.items()
    }
    predictions = collect_records(identify_language(docs, profiles))
    assert len(predictions) == len(rows) and conflicting_columns_preserved(predictions)
    expected = {
        text: verdict(text, profiles) for text in {row["text"] for row in predictions}
    }
    for row in predictions:
        assert (row["lang_pred"], row["score"]) == pytest.approx(expected[row["text"]])


def test_filter_keeps_short_texts_and_drops_unknown_scripts(spark):
    profiles = train_profiles(documents(spark, make_edge_case_documents()))
    texts = [
        "Thing.",
        generate_text(random.Random(0), 50, "de"),
        "ελληνικό κείμενο",
        "1234",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert sorted(
        row.doc_id for row in filter_by_language(docs, profiles).collect()
    ) == [0, 1]
    assert filter_by_language(docs, profiles, languages=["de"]).select(
        "doc_id"
    ).collect() == [(1,)]


def test_handles_tied_languages_and_empty_inputs(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "text")])
    assert identify_language(docs, {"b": ["t"], "a": ["t"]}).first().lang_pred == "a"
    assert train_profiles(empty_docs) == {}
    assert identify_language(docs, {}).select("lang_pred", "score").first() == (
        "und",
        0.0,
    )
    assert identify_language(empty_docs, {"a": ["t"]}).isEmpty()
