"""Five-stage pipeline that turns a raw corpus into token ids for training.

Each stage consumes the output of the previous one. All stages but the last preserve their input
columns, and each intermediate result is materialized as Parquet before the next stage reads it,
so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickplay.llm.columns import pack_rows, unpack_rows, word_count
from tickplay.llm.language_id import (
    filter_by_language,
    learn_min_scores,
    train_profiles,
)
from tickplay.llm.line_dedup import dedup_lines
from tickplay.llm.mixing import mix_sources
from tickplay.llm.queries import (
    SOURCE_WEIGHTS,
    load_production_vocabulary,
    read_documents,
)
from tickplay.llm.simhash import drop_near_duplicates
from tickplay.llm.tokenizing import encode
from tickplay.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    A text must score at least half the median of the documents labelled with its language.
    Unlabelled documents can pass the filter, but a corpus with no labels at all yields no rows.
    """
    profiles = train_profiles(docs)
    min_scores = learn_min_scores(docs, profiles)
    return unpack_rows(
        filter_by_language(_pack_documents(docs), profiles, min_score=min_scores),
        "text",
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line shared by three or more documents in only one, and recompute `n_chars`."""
    return unpack_rows(
        dedup_lines(_pack_documents(docs)),
        "text",
        n_chars=F.length("text").cast("long"),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, up to three copies each, to match the source weights."""
    mix = mix_sources(
        pack_rows(docs, doc_id=F.col("doc_id")),
        SOURCE_WEIGHTS,
        size=word_count(F.col("row.text")),
        sources=F.array("row.source"),
    )
    return unpack_rows(mix.repeated())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, verifying that they decode to the original."""
    return encode(docs, load_production_vocabulary(), verify=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table of a data directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in a struct so operators cannot overwrite them."""
    packed_df = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
