import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    conflicting_columns_preserved,
    read_records,
    collect_records,
    make_documents_with_duplicates,
)
from tickplay.llm import queries, tokenizing
from tickplay.llm.tokenizing import UnigramTokenizer, decode, encode
from tickplay.llm.trie import DoubleArrayTrie
from tickplay.llm.vocabulary import PieceKind, Piece, Vocabulary, read_vocabulary

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", 0.0, PieceKind.BYTE) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_production_vocabulary()


@pytest.fixture(scope="module")
def model(vocabulary) -> UnigramTokenizer:
    return UnigramTokenizer(vocabulary)


def encode_texts(model: UnigramTokenizer, texts: list[str]) -> list[list[int]]:
    return model.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


def serialize_unigram_model(vocabulary: Vocabulary) -> bytes:
    """Serialize the vocabulary as a SentencePiece unigram model protobuf."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    pieces = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, kind),
        )
        for text, score, kind in vocabulary.pieces
    ]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    dummy_prefix_without_trimming = encode_field(
        3, encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    )
    return b"".join(
        [*pieces, unigram_with_byte_fallback, dummy_prefix_without_trimming]
    )


def test_query_round_trips_every_text(spark, corpus_dir, model):
    texts = {row["doc_id"]: row["text"] for row in read_records(corpus_dir)}
    actual = queries.sentencepiece_round_trip(spark, str(corpus_dir)).toArrow()
    assert sorted(actual["doc_id"].to_pylist()) == sorted(texts)
    assert all(actual["round_trip"].to_pylist())
    decoded = model.decode(actual["token_ids"].combine_chunks()).to_pylist()
    assert decoded == [
        (texts[doc_id] or "").encode() for doc_id in actual["doc_id"].to_pylist()
    ]


def test_segmentation_matches_sentencepiece_library(vocabulary, sample_dir, tmp_path):
    # Multiples of 1/64 sum exactly even in single precision, so tie-breaking must match too.
    pieces = [
        p._replace(log_score=round(p.log_score * 64) / 64) for p in vocabulary.pieces
    ]
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(serialize_unigram_model(Vocabulary(pieces)))
    assert read_vocabulary(model_path) == Vocabulary(pieces)
    texts = [row["text"] for row in read_records(sample_dir)]
    texts += [
        "",
        " ",
        "  a   b ",
        "\n\r\n\t",
        "𒀀 梦 🙂",
        "</s> <0x41>",
        " " * 100,
        "a" * 1000,
    ]
    reference = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
    assert encode_texts(
        UnigramTokenizer(read_vocabulary(model_path)), texts
    ) == reference.encode(texts)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text() | st.text(" ▁a\n"), max_size=4), st.binary())
def test_round_trips_arbitrary_text_and_bytes(model, texts, random_bytes):
    raw = pa.array([*(text.encode() for text in texts), random_bytes])
    assert model.decode(model.encode(raw)).to_pylist() == raw.to_pylist()


@settings(max_examples=100, deadline=None)
@given(
    st.dictionaries(st.text("ab▁", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab ", max_size=9),
)
def test_selects_highest_scoring_segmentation(multi_char_scores, text):
    scores = {"a": -4, "b": -5, "▁": -3} | multi_char_scores
    pieces = [*BYTE_PIECES, *(Piece(*entry) for entry in scores.items())]

    def compute_best_score(suffix: str) -> int:
        matching_pieces = [piece for piece in scores if suffix.startswith(piece)]
        return max(
            (
                scores[piece] + compute_best_score(suffix[len(piece) :])
                for piece in matching_pieces
            ),
            default=0,
        )

    (ids,) = encode_texts(
        UnigramTokenizer(Vocabulary(pieces, adds_prefix=False)), [text]
    )
    assert "".join(pieces[token_id].text for token_id in ids) == text.replace(" ", "▁")
    assert sum(pieces[token_id].log_score for token_id in ids) == compute_best_score(
        text.replace(" ", "▁")
    )


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=40), st.binary(max_size=5))
def test_trie_finds_every_key_at_every_position(keys, random_bytes):
    values = {key: i for i, key in enumerate(sorted(keys))}
    text = random_bytes + b"".join(values)
    data = np.frombuffer(text, np.uint8)
    limits = np.full(len(text), len(text))
    matches = DoubleArrayTrie(values).matches(data, np.arange(len(text)), limits)
    actual = {
        (start, length, value)
        for length, starts, ids in matches
        for start, value in zip(starts, ids)
    }
    assert actual == {
        (start, len(key), value)
        for key, value in values.items()
        for start in range(len(text))
        if text.startswith(key, start)
    }


def test_windowed_encoding_of_long_words_matches_single_pass(model, monkeypatch):
    texts = [" " * 999, "ab" * 500, "é🙂𒀀the" * 50, "институтинститут" * 40, "aé" * 99]
    expected = encode_texts(model, texts)
    monkeypatch.setattr(tokenizing, "_WORD_BYTES_AT_ONCE", 3)
    assert encode_texts(model, texts) == expected


def test_out_of_vocabulary_character_maps_to_unk_without_byte_fallback():
    pieces = [
        Piece("<unk>", 0.0, PieceKind.UNKNOWN),
        Piece("▁", -1.0),
        Piece("a", -1.0),
    ]
    assert encode_texts(UnigramTokenizer(Vocabulary(pieces)), ["aéa"]) == [[1, 2, 0, 2]]
    with pytest.raises(ValueError, match="unknown piece"):
        UnigramTokenizer(Vocabulary(pieces[1:]))


def test_handles_duplicate_rows_nulls_and_conflicting_columns(spark, vocabulary):
    rows = make_documents_with_duplicates()
    actual = collect_records(
        decode(encode(documents(spark, rows), vocabulary), vocabulary)
    )
    assert len(actual) == len(rows) and conflicting_columns_preserved(actual)
    assert all(row["decoded"] == row["text"] for row in actual)
    by_text = {
        row["text"]: (row["token_ids"], row["n_tokens"], row["n_fallback"])
        for row in actual
    }
    assert (by_text[None], by_text[""]) == ((None, 0, 0), ([], 0, 0))
    assert by_text["\n\n"][1:] == (3, 2)
    assert not {0, 1, 2} & set(by_text["🙂 ▁ </s>"][0])


def test_decode_handles_control_tokens_invalid_ids_and_malformed_utf8(
    spark, vocabulary
):
    piece_to_id = {piece.text: i for i, piece in enumerate(vocabulary.pieces)}
    ids = [
        piece_to_id["<s>"],
        piece_to_id["▁the"],
        None,
        10**6,
        piece_to_id["<0xFF>"],
        piece_to_id["</s>"],
    ]
    df = spark.createDataFrame([(ids,)], "token_ids array<int>")
    assert decode(df, vocabulary).first().decoded == "the ⁇  ⁇ �"
