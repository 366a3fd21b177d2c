"""Line-level deduplication of boilerplate such as menus, notices and licences.

Duplicate detection shuffles only line hashes, which are range-partitioned and sorted by document
and position. The first document for each hash keeps the line, and removals from the others are
joined back as a compressed bitmap per document. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickplay.llm.columns import (
    WHITESPACE,
    ascii_lower,
    document_key,
    let,
    pack_rows,
    unpack_rows,
)
from tickplay.llm.ordering import get_slice_count
from tickplay.operators.shaping import with_columns_evaluated_once
from tickplay.session import materialize

# Two halves of a 128-bit hash: among a trillion lines, 64 bits would collide thousands of times.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_WORD_BITS = 64
# Minimum number of occurrences in the sample for a line to count as frequent.
_FREQUENT_LINE_SAMPLE_HITS = 100


def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, and add `n_lines` (before removal) and `n_dropped`.

    Texts are split on line feeds, and lines are compared after trimming whitespace and ASCII
    lowercasing. A line of at least `min_chars` code points that occurs in at least `min_documents`
    documents is kept only in the document with the largest id, including any repeats within it.

    Every row is returned, even if all its lines are dropped. A null or empty text counts as one
    empty line and is unchanged. Rows that share an id count as one document; null ids sort lowest.
    """
    column_kwargs = {"id_column": id_column, "text_column": text_column}
    bitmaps = build_keep_bitmaps(
        docs, min_chars=min_chars, min_documents=min_documents, **column_kwargs
    )
    return apply_bitmaps(docs, bitmaps, **column_kwargs)


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the bitmaps for `dedup_lines`, without text: `document` (id and text hash) and `keep`.

    Line i is kept if bit i % 64 of `keep[i // 64]` is set. Words with all bits set are omitted from
    the map, and a document that keeps every line has no row.
    """
    hashes_df = materialize(
        _hash_lines(docs, min_chars, id_column, text_column), "line-hashes"
    )
    return (
        _find_duplicate_occurrences(hashes_df, min_documents)
        .groupBy("document", F.expr(f"int(position div {_WORD_BITS})").alias("word"))
        .agg(F.expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS}))").alias("bits"))
        .groupBy("document")
        .agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
        .select("document", F.map_from_entries("words").alias("keep"))
    )


def apply_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter the lines of each text using the bitmaps from `build_keep_bitmaps`."""
    packed_df = pack_rows(docs, document=document_key(id_column, text_column))
    text = F.col("row")[text_column]
    # A hash join avoids sorting the texts; a partition's bitmaps are far smaller than its texts.
    joined_df = packed_df.join(bitmaps.hint("shuffle_hash"), "document", "left")
    split_df = with_columns_evaluated_once(joined_df, lines=_split_lines(text))
    dense_bitmap = F.transform(
        F.sequence(F.lit(0), F.expr(f"int(size(lines) div {_WORD_BITS})")),
        lambda word_index: F.coalesce(F.try_element_at("keep", word_index), F.lit(-1)),
    )

    def filter_lines(bitmap: Column) -> Column:
        return F.filter(
            "lines",
            lambda _, i: F.getbit(bitmap[(i / _WORD_BITS).cast("int")], i % _WORD_BITS)
            == 1,
        )

    is_unchanged = F.col("keep").isNull()
    dropped_count = F.aggregate(
        F.map_values("keep"),
        F.lit(0),
        lambda acc, bits: acc + _WORD_BITS - F.bit_count(bits),
    )
    deduped_text = F.when(is_unchanged, text).otherwise(
        F.array_join(let(dense_bitmap, filter_lines), "\n")
    )
    return unpack_rows(
        split_df,
        **{text_column: deduped_text},
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.when(is_unchanged, 0).otherwise(dropped_count).cast("long"),
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(
    docs: DataFrame, min_chars: int, id_column: str, text_column: str
) -> DataFrame:
    texts_df = docs.select(
        document_key(id_column, text_column).alias("document"),
        F.col(text_column).alias("text"),
    )
    lines_df = texts_df.select(
        "document", F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
    )
    return (
        with_columns_evaluated_once(lines_df, bare=F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("bare") >= min_chars)
        .withColumn("key", ascii_lower(F.col("bare")))
        .select(
            *(F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS),
            "document",
            "position",
        )
    )


def _find_duplicate_occurrences(hashes_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the occurrences to drop: those of a shared line outside its top-ranked document."""
    is_frequent = F.col("documents").isNotNull()
    # Frequent lines (skewed keys) may span range partitions, as their `first_id` is precomputed.
    partitioned_df = (
        hashes_df.join(
            F.broadcast(_find_frequent_lines(hashes_df)), _HASH_COLUMNS, "left"
        )
        .withColumn("id", F.col("document.id"))
        .withColumn("part", F.when(is_frequent, F.col("id")))
        .repartitionByRange(*_HASH_COLUMNS, "part")
        .sortWithinPartitions(*_HASH_COLUMNS, "part", F.desc("id"), "position")
    )
    line_window = Window.partitionBy(*_HASH_COLUMNS, "part")
    ranked_df = partitioned_df.withColumn(
        "rank", F.dense_rank().over(line_window.orderBy(F.desc("id")))
    )
    is_first = F.when(is_frequent, F.col("id").eqNullSafe(F.col("first_id"))).otherwise(
        F.col("rank") == 1
    )
    doc_count = F.coalesce("documents", F.max("rank").over(line_window))
    return ranked_df.withColumn(
        "goes", ~is_first & (doc_count >= min_documents)
    ).filter("goes")


def _find_frequent_lines(hashes_df: DataFrame) -> DataFrame:
    """Return lines that would skew a partition, with their exact `first_id` and `documents` count.

    Sampling only selects the candidates and does not affect the deduplication result. At most
    `get_slice_count` lines are selected, regardless of corpus size, so they can be broadcast.
    """
    limit = get_slice_count(hashes_df.sparkSession)
    sample_df = hashes_df.sample(
        min(1.0, limit * _FREQUENT_LINE_SAMPLE_HITS / max(hashes_df.count(), 1)), seed=0
    )
    frequent_df = (
        sample_df.groupBy(*_HASH_COLUMNS)
        .count()
        .filter(F.col("count") >= _FREQUENT_LINE_SAMPLE_HITS)
    )
    candidates_df = frequent_df.orderBy(F.desc("count"), *_HASH_COLUMNS).limit(limit)
    return (
        hashes_df.join(F.broadcast(candidates_df), _HASH_COLUMNS, "left_semi")
        .select(*_HASH_COLUMNS, "document.id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(F.max("id").alias("first_id"), F.count("*").alias("documents"))
    )
