"""Queries that run the corpus operators with production settings on a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars) and
`embeddings.parquet` (vec_id, embedding). Every query processes its full table and returns one row
per input row.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.llm.columns import text_bytes, word_count
from tickplay.llm.embedding_dedup import embedding_components
from tickplay.llm.language_id import identify_language, train_profiles
from tickplay.llm.line_dedup import dedup_lines
from tickplay.llm.lm_scoring import score_texts, train_language_model
from tickplay.llm.mixing import mix_sources, round_robin_weights
from tickplay.llm.quality import METRIC_COLUMNS, evaluate_quality
from tickplay.llm.sharding import assign_shards
from tickplay.llm.simhash import simhash_components
from tickplay.llm.tokenizing import encode
from tickplay.llm.vocabulary import Vocabulary, read_vocabulary
from tickplay.session import materialize
from tickplay.sources.tables import table_path

SOURCE_WEIGHTS = round_robin_weights(5, 2, 1)
NUM_SHARDS = 8
VOCABULARY_FILE = "piece_bpe_32k.model"


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return read_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents; return line counts and the remaining text's SHA-256."""
    kept_sha256 = F.sha2(text_bytes("text"), 256).alias("kept_sha256")
    deduped = dedup_lines(read_documents(spark, data_dir))
    return deduped.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check that its token IDs decode to the original text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    encoded = encode(docs, load_production_vocabulary(), verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "n_fallback", "round_trip")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    size = word_count(F.col("text")).alias("size")
    sizes = materialize(
        read_documents(spark, data_dir).select("doc_id", "source", size), "sizes"
    )
    mix = mix_sources(
        sizes, SOURCE_WEIGHTS, size=F.col("size"), sources=F.array("source")
    )
    quotas = F.broadcast(mix.quotas.withColumnRenamed("source", "quota"))
    return mix.documents.join(
        quotas, F.col("source").eqNullSafe(F.col("quota"))
    ).select(
        *("doc_id", "size", "source_size", "target"),
        (F.col("copies") * F.col("size")).alias("taken"),
        *("source", "copies"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, its component and its keep flag."""
    return embedding_components(spark.read.parquet(table_path(data_dir, "embeddings")))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 80% of the documents."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(5, 0), "lang", "text"
    )
    profiles = train_profiles(docs.filter(~F.col("held_out")))
    return identify_language(docs.drop("lang"), profiles).drop("text")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by row count and source mix.

    `law` names the balancing criterion. `grown_shard` is always null, because adding a shard would
    require resharding the whole corpus.
    """
    content = text_bytes("text")
    index = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    assigned = assign_shards(
        materialize(index, "index"), NUM_SHARDS, tie_columns=["text_crc32"]
    )
    return assigned.select(
        *("doc_id", "size", "text_crc32"),
        F.lit("rows").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and component (Hamming distance <= 4)."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    components = simhash_components(read_documents(spark, data_dir))
    return components.select("doc_id", fingerprint, "component_id", is_kept)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter results, using `source` as the host."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return evaluate_quality(docs, host=F.col("source")).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "host_rate", "host_ok"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~_is_held_out(7, 2)))
    train_tokens = F.lit(model.lexicon.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(7, 2),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the document to the holdout fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(holdout_fold).alias("held_out")
