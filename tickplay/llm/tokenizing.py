"""Encode text to SentencePiece token ids and decode it back, without a shuffle.

A text is segmented into the pieces with the highest total log score, using the Viterbi algorithm
over the matches of a double-array trie. The text is first split into independent *words* at every
byte pair that occurs in no piece. Each task deduplicates the words in a chunk of texts and encodes
the distinct words in vectorized batches.

Encoding is lossless. No Unicode or whitespace normalisation is applied, and out-of-vocabulary
characters, including the whitespace marker itself, fall back to byte pieces.
"""

from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickplay.llm.columns import pack_rows, unpack_rows
from tickplay.llm.texts import (
    buffers,
    iter_chunks,
    from_buffers,
    map_text_chunks,
    run_offsets,
    run_sums,
)
from tickplay.llm.trie import DoubleArrayTrie
from tickplay.llm.vocabulary import SPACE_MARKER, PieceKind, Piece, Vocabulary

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
# Decoded form of an unknown piece.
_UNKNOWN_SURFACE = " ⁇ "
# Large text chunks deduplicate more words; small lattices fit in the CPU cache.
_TEXT_BYTES_AT_ONCE = 3 << 20
_WORD_BYTES_AT_ONCE = 1 << 16


class UnigramTokenizer:
    """Vectorized unigram tokenizer that encodes and decodes Arrow arrays of texts."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.pieces
        surfaces = [*map(_surface_bytes, pieces)]
        self._prefix = b" " if vocabulary.adds_prefix else b""
        self._surfaces = pa.array(
            [*surfaces, _UNKNOWN_SURFACE.encode()], pa.large_binary()
        )
        self._scores = np.array([piece.log_score for piece in pieces])
        kinds = np.array([piece.kind for piece in pieces])
        matchable_ids = np.flatnonzero(
            np.isin(kinds, [PieceKind.NORMAL, PieceKind.USER_DEFINED])
        ).tolist()
        self._trie = DoubleArrayTrie(
            {surfaces[piece_id]: piece_id for piece_id in matchable_ids}
        )
        self._overlap = max(4, *map(len, surfaces))
        self._separable = _separable_pairs(
            [surfaces[piece_id] for piece_id in matchable_ids]
        )
        self._fallback_score = (
            self._scores[matchable_ids].min(initial=0) - _FALLBACK_PENALTY
        )
        self.is_fallback = np.isin(kinds, [PieceKind.BYTE, PieceKind.UNKNOWN])

        byte_ids = {
            surfaces[piece_id][0]: piece_id
            for piece_id in np.flatnonzero(kinds == PieceKind.BYTE)
        }
        self._has_bytes = len(byte_ids) == 256
        if self._has_bytes:
            self._fallback_ids = np.array([byte_ids[byte] for byte in range(256)])
        elif PieceKind.UNKNOWN in kinds:
            self._fallback_ids = np.full(256, np.argmax(kinds == PieceKind.UNKNOWN))
        else:
            raise ValueError(
                "a vocabulary needs all 256 byte pieces or an unknown piece"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        empty = pa.scalar(b"", texts.type)
        prefixed = pc.binary_join_element_wise(
            pa.scalar(self._prefix, texts.type), texts, empty
        )
        data, offsets = buffers(pc.if_else(pc.equal(texts, empty), texts, prefixed))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_buffers(data, word_offsets).dictionary_encode()
        encoded_chunks = [
            *map(self._viterbi, iter_chunks(words.dictionary, _WORD_BYTES_AT_ONCE))
        ]
        ids = pa.concat_arrays(
            [pa.array([], pa.list_(pa.int32())), *encoded_chunks]
        ).take(words.indices)
        id_offsets = ids.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(id_offsets, ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._surfaces) - 1
        flat_ids = np.where(
            (0 <= flat_ids) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        data, byte_offsets = buffers(self._surfaces.take(flat_ids))
        id_offsets = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0))])
        texts = from_buffers(data, byte_offsets[id_offsets])
        unprefixed = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(texts, self._prefix), unprefixed, texts)

    def _viterbi(self, words: pa.Array) -> pa.ListArray:
        """Return the best-scoring path for each word, breaking ties by the longer last piece."""
        data, offsets = buffers(words)
        if len(data) > _WORD_BYTES_AT_ONCE:
            return pa.array([self._long_path(data)], pa.list_(pa.int32()))
        starts, stops, ids, scores = self._lattice(data, offsets)

        # A position that no edge spans splits the lattice into independent segments.
        positions = np.arange(len(data))
        max_stop = np.zeros(len(data), np.intp)
        np.maximum.at(max_stop, starts, stops)
        is_boundary = np.concatenate(
            [[True], np.maximum.accumulate(max_stop) == positions + 1]
        )
        depth = (positions - np.maximum.accumulate(positions * is_boundary[:-1]))[
            starts
        ]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        starts = starts[order]
        stops = stops[order]
        scores = scores[order]

        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.intp)
        depth_offsets = run_offsets(depth[order]).tolist()
        for lo, hi in zip(depth_offsets, depth_offsets[1:]):
            path_scores = scores[lo:hi] + (best_scores[starts[lo:hi]] if lo else 0)
            improved = np.flatnonzero(path_scores > best_scores[stops[lo:hi]])
            edges = lo + improved
            best_scores[stops[edges]], backpointers[stops[edges]] = (
                path_scores[improved],
                edges,
            )

        on_path = np.zeros(len(data) + 1, bool)
        cursors = np.flatnonzero(is_boundary)[1:]
        while len(cursors):
            on_path[cursors] = True
            cursors = starts[backpointers[cursors]]
            cursors = cursors[~is_boundary[cursors]]
        ends = np.flatnonzero(on_path)
        path = ids[order[backpointers[ends]]].astype(np.int32)
        return pa.ListArray.from_arrays(np.searchsorted(ends, offsets, "right"), path)

    def _long_path(self, word: np.ndarray) -> list[int]:
        """Run Viterbi window by window on one very long word, such as a megabyte of spaces."""
        best_scores = array("d", [0.0]) + array("d", [-np.inf]) * len(word)
        backpointers, best_ids = (array("i", [0]) * len(best_scores) for _ in range(2))
        for lo in range(0, len(word), _WORD_BYTES_AT_ONCE):
            offset = max(lo - self._overlap, 0)
            hi = lo + _WORD_BYTES_AT_ONCE
            window = word[offset : hi + self._overlap]
            starts, stops, ids, scores = self._lattice(
                window, np.array([0, len(window)])
            )
            order = np.argsort(starts, kind="stable")
            order = order[
                (lo <= starts[order] + offset) & (starts[order] + offset < hi)
            ]
            edges = (starts + offset, stops + offset, ids, scores)
            for start, stop, piece_id, score in zip(
                *(field[order].tolist() for field in edges)
            ):
                if best_scores[start] + score > best_scores[stop]:
                    best_scores[stop], backpointers[stop], best_ids[stop] = (
                        best_scores[start] + score,
                        start,
                        piece_id,
                    )
        path, pos = [], len(word)
        while pos:
            path.append(best_ids[pos])
            pos = backpointers[pos]
        return path[::-1]

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, stop, piece id and log score of every lattice edge."""
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        is_char_start[offsets] = True
        char_offsets = np.flatnonzero(is_char_start)
        char_starts = char_offsets[:-1]
        char_lengths = np.diff(char_offsets)
        limits = np.repeat(offsets[1:], np.diff(offsets))[char_starts]
        unmatched_lengths = np.zeros(len(data), np.intp)
        unmatched_lengths[char_starts] = char_lengths

        edges = []
        for length, starts, ids in self._trie.matches(data, char_starts, limits):
            is_aligned = is_char_start[starts + length]
            starts, ids = starts[is_aligned], ids[is_aligned]
            edges.append((starts, starts + length, ids, self._scores[ids]))
            unmatched_lengths[starts[unmatched_lengths[starts] == length]] = 0

        if self._has_bytes:
            starts = np.flatnonzero(
                np.repeat(unmatched_lengths[char_starts] > 0, char_lengths)
            )
            stops = starts + 1
        else:
            starts = np.flatnonzero(unmatched_lengths)
            stops = starts + unmatched_lengths[starts]
        scores = self._fallback_score * is_char_start[starts]
        edges.append((starts, stops, self._fallback_ids[data[starts]], scores))
        return [*map(np.concatenate, zip(*edges))]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    verify: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `n_fallback`, the number of byte or unknown pieces.

    With `verify`, the ids are decoded again in the same task, and `round_trip` says whether that
    gave the text. A null text has null ids and an empty one none; both have 0 tokens. Control
    strings such as `</s>` in a text are ordinary characters. Each row is encoded on its own, so
    equal texts get equal ids.
    """
    tokenizer = UnigramTokenizer(vocabulary)

    def encode_chunk(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        ids = tokenizer.encode(texts)
        fallback_counts = run_sums(
            tokenizer.is_fallback[ids.values.to_numpy()], ids.offsets.to_numpy()
        )
        verification = (
            {"round_trip": pc.equal(tokenizer.decode(ids), texts)} if verify else {}
        )
        return {"ids": ids, "n_fallback": fallback_counts, **verification}

    text = F.col("row")[text_column]
    schema = "ids array<int>, n_fallback long" + (
        ", round_trip boolean" if verify else ""
    )
    encoded = pack_rows(docs).select(
        "row", map_text_chunks(encode_chunk, text, schema, _TEXT_BYTES_AT_ONCE)
    )
    return unpack_rows(
        encoded,
        *encoded.columns[2:],
        token_ids=F.when(text.isNotNull(), F.col("ids")),
        n_tokens=F.size("ids").cast("long"),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the text for each array of token ids, or null for a null array.

    Space markers become spaces, and the prefix added by encoding is stripped. Control pieces are
    dropped. Unknown pieces and null or out-of-range ids decode to " ⁇ ". Invalid UTF-8
    decodes to the replacement character.
    """
    tokenizer = UnigramTokenizer(vocabulary)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        texts = [
            text.decode(errors="replace") for text in tokenizer.decode(ids).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    return df.withColumn("decoded", decode_ids(ids_column))


def _surface_bytes(piece: Piece) -> bytes:
    """Return the surface form of a piece as bytes."""
    match piece.kind:
        case PieceKind.BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        case PieceKind.CONTROL:
            return b""
        case PieceKind.UNKNOWN:
            return _UNKNOWN_SURFACE.encode()
    return piece.text.replace(SPACE_MARKER, " ").encode()


def _separable_pairs(surfaces: list[bytes]) -> np.ndarray:
    """Return a mask, indexed by 256 * byte + next byte, of pairs no piece or character spans."""
    separable = np.arange(1 << 16) & 0xC0 != 0x80
    separable[
        [
            byte << 8 | next_byte
            for surface in surfaces
            for byte, next_byte in pairwise(surface)
        ]
    ] = False
    return separable
