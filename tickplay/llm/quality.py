"""Rule-based quality filtering for documents, and host filtering by rule failure rate.

A high failure rate identifies a spam host, whose remaining pages should be dropped as well. The
raw rate is unreliable for a host with few pages, so each rate is smoothed towards the corpus mean
with a beta prior, fitted across all hosts by the method of moments.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickplay.llm.columns import pack_rows, unpack_rows
from tickplay.llm.ordering import get_slice_count
from tickplay.llm.texts import (
    buffers,
    offsets_to_run_ids,
    map_text_chunks,
    run_sums,
    split_words,
)
from tickplay.session import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Lower and upper bounds on the prior strength, in pseudo-documents. Without the upper bound,
# hosts with near-identical rates would yield a prior strong enough to mask an outlier.
_PRIOR_DOCUMENTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds and the maximum smoothed failure rate for a host."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    mean_word_chars: tuple[float, float] = (2.0, 20.0)
    max_host_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions that reject a document outright, keyed by rule name."""
        n_words = F.col("n_words")
        return {
            "short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Return all failure conditions, keyed by rule name.

        Valid texts such as tables can fail the non-base rules, so those only affect host rates.
        """
        n_words = F.col("n_words")
        min_chars, max_chars = self.mean_word_chars
        return self.base_failures() | {
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "dup_lines": F.col("n_dup_lines") > self.max_dup_lines_per_word * n_words,
            "word_length": ~F.col("word_chars").between(
                min_chars * n_words, max_chars * n_words
            ),
        }


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without the `www.` prefix, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_quality(
    docs: DataFrame,
    *,
    host: Column,
    rules: QualityRules = QualityRules(),
    keep_text: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `METRIC_COLUMNS`, `failed_rules`, `base_failed`, `host_rate`, `host_ok` and `kept`.

    A document is kept if it passes the base rules and its host passes. The text column is scanned
    once and dropped from the result unless `keep_text` is set.

    Null text is treated as empty and fails as too short. Duplicate rows are counted separately.
    Documents with a null host are not grouped together: `host_ok` is true and `host_rate` is null.
    A rate exactly at the threshold passes.
    """
    salt = F.pmod(F.xxhash64(id_column), F.lit(get_slice_count(docs.sparkSession)))
    df = _add_metrics(
        pack_rows(docs, host=F.struct(host.alias("name")), salt=salt), text_column
    )
    if not keep_text:
        df = df.withColumn("row", F.col("row").dropFields(text_column))
    failed_rules = F.array(
        *(F.when(failed, name) for name, failed in rules.failures().items())
    )
    df = materialize(
        df.withColumn("failed_rules", F.array_compact(failed_rules)), "measures"
    )

    # Replicate each host's totals across its salts so that the join below has no hot key.
    salt_counts = df.groupBy("host", "salt").agg(
        F.count("*").alias("documents"),
        F.count_if(F.size("failed_rules") > 0).alias("failures"),
    )
    host_window = Window.partitionBy("host")
    totals = {name: F.sum(name).over(host_window) for name in ("documents", "failures")}
    hosts = materialize(
        salt_counts.filter("host.name IS NOT NULL").withColumns(totals), "hosts"
    )
    alpha, beta = fit_beta_prior(hosts.drop("salt").distinct())
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    host_rates = hosts.select("host", "salt", smoothed_rate.alias("host_rate"))
    joined = df.join(host_rates, ["host", "salt"], "left")

    base_failed = F.arrays_overlap("failed_rules", F.lit(list(rules.base_failures())))
    host_ok = F.coalesce(F.col("host_rate") <= rules.max_host_rate, F.lit(True))
    return unpack_rows(
        joined,
        *METRIC_COLUMNS,
        "failed_rules",
        "host_rate",
        base_failed=base_failed,
        host_ok=host_ok,
        kept=~base_failed & host_ok,
    )


def measure(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add `METRIC_COLUMNS`, computed over the full text. All are 0 for null or empty text.

    The metrics count words, code points in words, `SYMBOLS`, non-blank lines that duplicate an
    earlier line, and words covered by a repeated n-gram of `REPEAT_WINDOW` words.
    """
    return unpack_rows(_add_metrics(pack_rows(docs), text_column), *METRIC_COLUMNS)


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host `documents` and `failures` counts and return (alpha, beta).

    The variance of the true rates is estimated as the observed variance minus sampling variance.
    """
    documents = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sq_rates = hosts.agg(
        F.count("*"),
        F.sum(documents),
        F.sum(failures),
        F.sum(documents**2),
        F.sum(failures**2 / documents),
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean = n_failures / n_docs
    bernoulli_var = mean * (1 - mean)
    excess_var = weighted_sq_rates - n_docs * mean**2 - (n_hosts - 1) * bernoulli_var
    max_excess_var = bernoulli_var * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    min_strength, max_strength = _PRIOR_DOCUMENTS
    fitted_strength = (
        max_excess_var / excess_var - 1 if excess_var > 0 else max_strength
    )
    strength = min(max(fitted_strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def _add_metrics(packed: DataFrame, text_column: str) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    return packed.select(
        "*", map_text_chunks(_compute_metrics, F.col("row")[text_column], schema)
    )


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, doc_offsets = split_words(texts)
    data, word_offsets = buffers(words)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), word_offsets[doc_offsets]))

    return {
        "n_words": np.diff(doc_offsets),
        "word_chars": np.diff(word_offsets[doc_offsets])
        - count_bytes(data & 0xC0 == 0x80),
        "n_symbols": count_bytes(is_symbol[data]),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words, doc_offsets),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    has_word = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").take(
        lines.indices
    )
    has_word = has_word.to_numpy(zero_copy_only=False)
    doc_idx = offsets_to_run_ids(line_lists.offsets.to_numpy())[has_word]
    distinct = np.unique(
        doc_idx * len(lines) + lines.indices.to_numpy()[has_word]
    ) // len(lines)
    return np.bincount(doc_idx, minlength=len(texts)) - np.bincount(
        distinct, minlength=len(texts)
    )


def _count_repeated_words(words: pa.Array, doc_offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram.

    Matching is exact and uses prefix doubling: each n-gram's ID is derived from the IDs of its two
    halves. An n-gram that is unique in its text cannot be half of a repeated one, so most
    candidates are pruned early.
    """
    doc_idx = offsets_to_run_ids(doc_offsets)
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    starts, ngram_size = np.arange(len(ids)), 1
    while ngram_size < REPEAT_WINDOW:
        step = min(ngram_size, REPEAT_WINDOW - ngram_size)
        ngram_size += step
        starts = starts[starts + ngram_size <= doc_offsets[doc_idx[starts] + 1]]
        starts = starts[ids[starts + step] >= 0]
        pair_keys = (doc_idx[starts] * len(ids) + ids[starts]) * len(ids) + ids[
            starts + step
        ]
        pair_ids = pa.array(pair_keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(pair_ids)[pair_ids] > 1
        starts = starts[is_repeated]
        ids = np.full(len(ids), -1)
        ids[starts] = pair_ids[is_repeated]
    is_covered = np.zeros(len(ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return run_sums(is_covered, doc_offsets)
