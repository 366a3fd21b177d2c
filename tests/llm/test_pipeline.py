import random
import string
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    generate_text,
    read_records,
    collect_records,
    make_documents_with_duplicates,
)
from tickplay.session import materialize


def test_pipeline_outputs_verified_tokens_for_deduplicated_texts(spark, corpus_dir):
    actual = collect_records(corpus_pipeline.run(spark, str(corpus_dir)))
    assert bool(actual) != corpus_dir.name.startswith("empty")
    assert all(row["round_trip"] for row in actual)
    copy_counts = Counter(row["doc_id"] for row in actual)
    assert max(copy_counts.values(), default=0) <= 3
    assert len({tuple(row["token_ids"]) for row in actual}) == len(copy_counts)


def test_drops_gibberish_and_unlabelled_languages_in_known_script(spark, sample_dir):
    # Synthetic texts: random letters, then Finnish, Turkish and Polish.
    rng = random.Random(4)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(60)
    )
    unknown_texts = [
        gibberish,
        "Hyvää huomenta, tänään on kaunis päivä ja menemme yhdessä järvelle kalastamaan.",
        "Bugün hava çok güzel ve biz birlikte göle balık tutmaya gidiyoruz.",
        "Dzisiaj jest piękny dzień i idziemy razem nad jezioro łowić ryby.",
    ]
    valid_rows = [
        (row["doc_id"], row["text"], row["lang"]) for row in read_records(sample_dir)
    ]
    valid_rows.append(
        (-1, "The weather is fine today and we are going fishing on the lake together.")
    )
    invalid_rows = [
        (-2, gibberish, "en"),
        *((-3 - i, text) for i, text in enumerate(unknown_texts)),
    ]
    actual = collect_records(
        corpus_pipeline.keep_known_languages(
            spark, documents(spark, valid_rows + invalid_rows), ""
        )
    )
    assert sorted(row["doc_id"] for row in actual) == sorted(
        row[0] for row in valid_rows
    )


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(8)
    original = generate_text(rng, 2000)
    banner = "This banner is on three pages"
    injected_texts = [original, original.upper() + " more", "12345", "ελληνικό κείμενο"]
    injected_texts += [f"{banner}\n{generate_text(rng, 50)}" for _ in range(3)]
    rows = make_documents_with_duplicates() + [
        (900 + i, text, None, "b") for i, text in enumerate(injected_texts)
    ]
    docs = documents(spark, rows)
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == input_dtypes
        stage_outputs.append(collect_records(docs))
        assert conflicting_columns_preserved(stage_outputs[-1])
    language_filtered, trimmed, deduplicated, mixed = stage_outputs

    def get_injected_ids(stage_rows: list[dict]) -> list[int]:
        return sorted(
            row["doc_id"] for row in stage_rows if (row["doc_id"] or 0) >= 900
        )

    assert get_injected_ids(language_filtered) == [900, 901, 904, 905, 906]
    assert len(trimmed) == len(language_filtered)
    assert [row["doc_id"] for row in trimmed if banner in row["text"]] == [906]
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed)
    assert get_injected_ids(deduplicated) == [900, 904, 905, 906]
    assert {row["text"] for row in mixed} < {row["text"] for row in deduplicated}
    encoded = collect_records(corpus_pipeline.tokenize(spark, docs, ""))
    assert Counter(row["doc_id"] for row in encoded) == Counter(
        row["doc_id"] for row in mixed
    )
