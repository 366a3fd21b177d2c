"""Language identification using rank-order profiles of character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent n-grams of a language or a text in rank order. A text is assigned the language whose
profile has the smallest out-of-place distance (sum of rank differences) to its own.

N-grams are one to three characters long and are extracted from the lowercased words of the whole
text, each padded with a space on both sides. Anything but a letter or mark is a word separator.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickplay.llm.columns import pack_rows, text_bytes, unpack_rows
from tickplay.llm.texts import (
    iter_chunks,
    lengths_to_offsets,
    offsets_to_run_ids,
    map_text_chunks,
    run_offsets,
    run_sums,
)

UNDETERMINED = "und"
# Profiles are sent to every task, so label columns with a higher cardinality are rejected.
MAX_LANGUAGES = 1000

# Maps each language to its n-grams in descending order of frequency.
Profiles = Mapping[str, Sequence[str]]

_MAX_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21
# With at most 2**18 distinct letters, a text index and an n-gram can be packed into 63 bits.
_TEXTS_PER_CHUNK = 512
_CHARS_PER_CHUNK = 1 << 17
# Rounding caps the median's aggregation state at 1,001 distinct scores for any number of texts.
_SCORE_DIGITS = 3


def train_profiles(
    docs: DataFrame,
    *,
    profile_size: int = 1000,
    label_column: str = "lang",
    text_column: str = "text",
) -> Profiles:
    """Train a profile for each language from the n-gram counts of all its documents.

    Rows without a label or text are ignored, and duplicate rows are counted each time. Frequency
    ties are broken by n-gram length and then by code point.
    """
    labelled_df = docs.select(
        F.col(label_column).cast("string").alias("lang"),
        text_bytes(text_column).alias("text"),
    ).filter(F.col("lang").isNotNull())
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    ranked_df = (
        labelled_df.mapInArrow(
            _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", F.row_number().over(rank_window).alias("rank"), "gram")
        .filter(F.col("rank") <= profile_size)
    )
    rows = sorted(zip(*ranked_df.toArrow().to_pydict().values()))
    return {
        lang: [_decode_ngram(gram) for _, _, gram in lang_rows]
        for lang, lang_rows in groupby(rows, key=lambda row: row[0])
    }


def identify_language(
    docs: DataFrame,
    profiles: Profiles,
    *,
    text_grams: int = 300,
    text_column: str = "text",
) -> DataFrame:
    """Add `lang_pred` and `score`, classifying each text by its top `text_grams` n-grams.

    The score is `1 - distance / max_distance`: 1 if the profiles are identical, and 0 if the
    language has none of the text's n-grams. Ties go to the first language in code point order.
    A text that is null or has no letters is labelled `und` with a score of 0, as is every text if
    `profiles` is empty.
    """
    classifier = _Classifier(profiles, text_grams)
    prediction = map_text_chunks(
        classifier, F.col("row")[text_column], "lang_pred string, score double"
    )
    return unpack_rows(pack_rows(docs).select("row", prediction), "lang_pred", "score")


def learn_min_scores(
    docs: DataFrame,
    profiles: Profiles,
    *,
    share: float = 0.5,
    label_column: str = "lang",
    text_column: str = "text",
) -> dict[str, float]:
    """Return per-language thresholds: `share` times the median score of documents with letters.

    At 0.5, a text must score closer to a typical document than to one with no n-gram overlap with
    the language. Unlike the minimum, the median is robust to junk in the labelled data.
    """
    labelled_df = docs.select(
        F.col(label_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    ).filter(F.col("lang").isNotNull())
    scored_df = identify_language(labelled_df, profiles).filter(F.col("score") > 0)
    medians_df = scored_df.groupBy("lang").agg(
        F.median(F.round("score", _SCORE_DIGITS))
    )
    return {lang: share * median for lang, median in medians_df.collect()}


def filter_by_language(
    docs: DataFrame,
    profiles: Profiles,
    *,
    languages: Sequence[str] | None = None,
    min_score: float | Mapping[str, float] = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Filter the output of `identify_language` to `languages` (default: all trained languages).

    The default `min_score` rejects texts in a script that no profile covers, but not short texts.
    To reject gibberish and other languages in a known script, pass per-language thresholds from
    `learn_min_scores`; languages missing from that mapping are dropped.
    """
    if isinstance(min_score, Mapping):
        language_names = F.lit(list(min_score)).cast("array<string>")
        thresholds = F.lit(list(min_score.values())).cast("array<double>")
        min_score = F.try_element_at(
            F.map_from_arrays(language_names, thresholds), F.col("lang_pred")
        )
    allowed_languages = list(profiles if languages is None else languages)
    scored_df = identify_language(docs, profiles, text_column=text_column)
    return scored_df.filter(
        F.col("lang_pred").isin(allowed_languages) & (F.col("score") >= min_score)
    )


class _Classifier:
    """Nearest-profile classifier backed by a rank matrix of languages (rows) by n-grams."""

    def __init__(self, profiles: Profiles, text_grams: int):
        self._text_grams = text_grams
        self._languages = sorted(profiles)
        encoded = [
            np.array([*map(_number, profiles[lang])], np.int64)
            for lang in self._languages
        ]
        # The last column is a sentinel for unknown n-grams and sorts after every real one.
        self._grams = np.unique(np.concatenate([*encoded, [np.iinfo(np.int64).max]]))
        self._farthest = max([text_grams, *map(len, encoded)])
        self._ranks = np.full(
            (len(encoded), len(self._grams)), 2 * self._farthest, np.int32
        )
        for ranks, grams in zip(self._ranks, encoded):
            ranks[np.searchsorted(self._grams, grams)] = np.arange(len(grams))

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        predictions = [self._judge(chunk) for chunk in _iter_letter_chunks(texts)]
        lang_indices, scores = map(np.concatenate, zip(*predictions))
        labels = pa.array([UNDETERMINED, *self._languages])
        return {"lang_pred": labels.take(lang_indices), "score": scores}

    def _judge(self, chunk: "_Letters") -> tuple[np.ndarray, np.ndarray]:
        """Return each text's 1-based language index (0 if undetermined) and its score."""
        offsets, ranks, grams = chunk.most_frequent(self._text_grams)
        dict_encoded = pa.array(grams).dictionary_encode()
        unique_grams = chunk.code_points(dict_encoded.dictionary.to_numpy())
        columns = np.searchsorted(self._grams, unique_grams)
        columns = np.where(self._grams[columns] == unique_grams, columns, -1)[
            dict_encoded.indices.to_numpy()
        ]

        best_index = np.zeros(len(offsets) - 1, np.int64)
        min_distance = np.full(len(best_index), np.inf)
        for lang_index, lang_ranks in enumerate(self._ranks, 1):
            rank_diffs = np.minimum(np.abs(lang_ranks[columns] - ranks), self._farthest)
            distance = run_sums(rank_diffs, offsets)
            is_closer = (distance < min_distance) & chunk.has_letter
            best_index[is_closer], min_distance[is_closer] = (
                lang_index,
                distance[is_closer],
            )
        max_distance = np.maximum(np.diff(offsets), 1) * self._farthest
        return best_index, np.where(
            best_index > 0, 1 - min_distance / max_distance, 0.0
        )


class _Letters:
    """A chunk of texts, encoded with a chunk-local alphabet so that n-grams need fewer bits.

    ID 0 pads short n-grams, 1 is the space, and the letters follow in code point order.
    """

    def __init__(self, texts: pa.Array):
        padded = [
            f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
        ]
        self._offsets = lengths_to_offsets([*map(len, padded)])
        codes = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le"), "<u4")
        unique_codes = pc.unique(pa.array(codes)).to_pylist()
        categories = {code: unicodedata.category(chr(code))[0] for code in unique_codes}
        letters = sorted(
            code for code, category in categories.items() if category in "LM"
        )
        self._alphabet = np.array([0, ord(" "), *letters])
        self._bits = (len(self._alphabet) - 1).bit_length()
        self._gram_bits = _MAX_NGRAM_LENGTH * self._bits
        fits_int32 = self._gram_bits + len(texts).bit_length() < 32
        code_to_id = np.ones(
            max(unique_codes) + 1, np.int32 if fits_int32 else np.int64
        )
        code_to_id[letters] = np.arange(2, len(self._alphabet))
        self._digits = code_to_id.take(codes)
        is_letter = np.array(
            [False, False, *(categories[code] == "L" for code in letters)]
        )
        self.has_letter = np.logical_or.reduceat(
            is_letter.take(self._digits), self._offsets[:-1]
        )

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams of the whole chunk, as packed code points, and their counts."""
        grams, counts = self._count(by_text=False)
        return self.code_points(grams), counts

    def most_frequent(self, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top `limit` n-grams of each text as (text offsets, ranks, n-grams)."""
        keys, counts = self._count(by_text=True)
        text_ids = (keys >> self._gram_bits).astype(np.int64)
        # Keys are already sorted, so their index both breaks ties and locates them after the sort.
        index_bits = len(keys).bit_length()
        max_count = counts.max(initial=0)
        order = np.sort(
            (text_ids * max_count + max_count - counts) << index_bits
            | np.arange(len(keys))
        )
        sizes = np.bincount(text_ids, minlength=len(self.has_letter))
        ranks = np.arange(len(keys)) - lengths_to_offsets(sizes)[text_ids]
        is_top = ranks < limit
        grams = keys[order[is_top] & (1 << index_bits) - 1] & (1 << self._gram_bits) - 1
        return lengths_to_offsets(np.minimum(sizes, limit)), ranks[is_top], grams

    def code_points(self, grams: np.ndarray) -> np.ndarray:
        """Convert chunk-local n-grams to the packed code points used by all texts and profiles."""
        return sum(
            self._alphabet[grams >> position * self._bits & (1 << self._bits) - 1]
            << position * _CODE_POINT_BITS
            for position in range(_MAX_NGRAM_LENGTH)
        )

    def _count(self, by_text: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-grams, prefixed with the text index if `by_text`, and counts."""
        end = self._offsets[-1]
        partial_counts = [
            self._count_stretch(start, min(start + _CHARS_PER_CHUNK, end), by_text)
            for start in range(0, end, _CHARS_PER_CHUNK)
        ]
        return (
            partial_counts[0]
            if len(partial_counts) == 1
            else _merge_counts(partial_counts)
        )

    def _count_stretch(
        self, start: int, stop: int, by_text: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        first, second, third = (
            self._digits[start + i : stop + i] for i in range(_MAX_NGRAM_LENGTH)
        )
        text_ids = (
            offsets_to_run_ids(self._offsets.clip(start, stop)).astype(first.dtype)
            if by_text
            else 0
        )
        bigrams = first << self._bits | second
        # A valid n-gram contains a letter and has no space in the middle; mask the rest to 0.
        grams = [
            first * (first > 1),
            bigrams * ((first > 1) | (second > 1)),
            (bigrams << self._bits | third) * (second > 1),
        ]
        keys = np.sort((np.stack(grams) | text_ids << self._gram_bits).ravel())
        run_bounds = run_offsets(keys)
        keys = keys[run_bounds[:-1]]
        counts = np.diff(run_bounds)
        is_valid = keys & (1 << self._gram_bits) - 1 > 0
        return keys[is_valid], counts[is_valid]


def _iter_letter_chunks(texts: pa.Array) -> Iterator[_Letters]:
    for chunk in iter_chunks(texts, _CHARS_PER_CHUNK - 2 * _TEXTS_PER_CHUNK):
        for start in range(0, len(chunk), _TEXTS_PER_CHUNK):
            yield _Letters(chunk[start : start + _TEXTS_PER_CHUNK])


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            grams, counts = _merge_counts(
                [chunk.totals() for chunk in _iter_letter_chunks(texts)]
            )
            labels = pa.repeat(lang, len(grams))
            yield pa.record_batch({"lang": labels, "gram": grams, "count": counts})


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def _number(gram: str) -> int:
    return sum(
        ord(char) << i * _CODE_POINT_BITS for i, char in enumerate(reversed(gram))
    )


def _decode_ngram(encoded: int) -> str:
    positions = reversed(range(_MAX_NGRAM_LENGTH))
    codes = (
        encoded >> i * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1 for i in positions
    )
    return "".join(chr(code) for code in codes if code)
