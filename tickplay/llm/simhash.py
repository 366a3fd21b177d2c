"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Each distinct fingerprint is mapped to a point whose coordinates are the popcounts of its 32
segments. Flipping one bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance. A grid range join finds all candidate pairs within
the distance threshold, and each candidate is then verified against the fingerprints.

In 32 dimensions a cell has too many neighbours to enumerate. The join instead uses several unit
grids, each of which ignores about half of the coordinates. The grids are chosen so that any two
points within range share a cell in at least one of them, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickplay.llm.columns import document_key, pack_rows, unpack_rows
from tickplay.llm.components import UnionFind, connected_components
from tickplay.llm.ordering import get_shuffle_partitions
from tickplay.llm.salting import salted_join
from tickplay.llm.texts import (
    buffers,
    lengths_to_offsets,
    offsets_to_run_ids,
    map_text_chunks,
    split_words,
)
from tickplay.llm.tiles import partition_into_tiles, read_tiles
from tickplay.session import materialize

HASH_SEED = 42
SEGMENTS = 32
# Capped because the number of grids doubles with each additional bit of distance.
MAX_DISTANCE = 8
# Selects the low bit of every two-bit segment.
_LOW_BITS_MASK = 0x5555_5555_5555_5555
_SHINGLE_BATCH_SIZE = 1 << 18
_ROW_BATCH_SIZE = 100_000


def simhash_components(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its ID, `text_hash`, `fingerprint` and `component_id`.

    Words are ASCII-lowercased and joined with single spaces into shingles, which are not
    deduplicated. A fingerprint bit is set if it is set in the XXH64 hash of more than half of the
    shingles. A text with fewer than `shingle_words` words forms a single shingle. Null text or text
    with no words has fingerprint 0 and is matched like any other. Documents are linked if their
    Hamming distance is at most `max_distance`, and each connected component is labelled with its
    minimum ID.

    Every row is treated as a separate document, including duplicate rows and duplicate IDs.
    `component_id` is null only if all IDs in the component are null. With duplicate IDs, two
    components may share a `component_id`; `least_fingerprint` is always unique per component.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    hashed = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        map_text_chunks(fingerprint_fn, text_column, "node long"),
    )
    hashed = materialize(hashed, "fingerprints")
    nodes = hashed.groupBy("node").agg(
        F.min("id").alias("least_id"), F.count("*").alias("rows")
    )
    nodes = materialize(nodes, "points")
    labels = connected_components(find_near_duplicate_links(nodes, max_distance), nodes)
    node_components = nodes.join(labels, "node", "left").select(
        "node",
        F.coalesce("component_id", "least_id").alias("component_id"),
        F.coalesce("root", "node").alias("least_fingerprint"),
    )
    return salted_join(hashed, node_components, ["node"], nodes).select(
        F.col("id").alias(id_column),
        "text_hash",
        F.col("node").alias("fingerprint"),
        "component_id",
        "least_fingerprint",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep exactly one row per component of `simhash_components`: the one with the minimum ID."""
    components = simhash_components(
        docs, id_column=id_column, text_column=text_column, **options
    )
    canonical = (
        components.filter(F.col(id_column).eqNullSafe(F.col("component_id")))
        .groupBy("least_fingerprint")
        .agg(F.min(id_column).alias("id"), F.min("text_hash").alias("text_hash"))
        .select(F.struct("id", "text_hash").alias("document"))
    )
    # Cast the join keys to identical types so that the window can reuse the join's shuffle.
    join_key = document_key(id_column, text_column).cast(
        canonical.schema["document"].dataType
    )
    window = Window.partitionBy("document").orderBy("document")
    matched = pack_rows(docs, document=join_key).join(
        canonical, "document", "left_semi"
    )
    return unpack_rows(
        matched.withColumn("copy", F.row_number().over(window)).filter("copy = 1")
    )


def find_near_duplicate_links(
    nodes: DataFrame, max_distance: int, block_rows: int = 4096
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connectivity as all near-duplicate pairs."""
    points = nodes.select("node", segment_counts(F.col("node")).alias("point"))
    cells = [
        F.xxhash64(F.lit(grid_id), F.col("point").bitwiseAND(F.lit(mask)))
        for grid_id, mask in enumerate(grid_masks(max_distance))
    ]
    # Repartition first: the input is a few small files and each point explodes into dozens of rows.
    repartitioned = points.repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    exploded = repartitioned.withColumn("cell", F.explode(F.array(*cells)))
    return partition_into_tiles(exploded, ["cell"], block_rows).mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "node long, root long"
    )


def segment_counts(fingerprint: Column) -> Column:
    """Map a fingerprint to its point, encoding each segment's popcount in unary: 00, 01 or 11.

    With this encoding, the Manhattan distance between two points equals their Hamming distance.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(max_distance: int) -> list[int]:
    """Return one signed bitmask per grid, selecting the point coordinates that the grid uses.

    Points within distance d differ in at most d coordinates. Each coordinate is labelled with a
    (d + 1)-bit vector. Each nonzero vector defines a grid that ignores the coordinates whose labels
    are orthogonal to it, and for any d labels some nonzero vector is orthogonal to all of them.
    This is the covering from Pagh, "Locality-sensitive Hashing without False Negatives" (2016).
    """
    vectors = np.arange(1, 2 ** (max_distance + 1))
    labels = np.resize(np.random.default_rng(0).permutation(vectors), SEGMENTS)
    is_selected = (np.bitwise_count(vectors[:, None] & labels) % 2).astype(np.uint64)
    segment_masks = np.uint64(3) << np.arange(0, 2 * SEGMENTS, 2, dtype=np.uint64)
    return (is_selected * segment_masks).sum(axis=1).view(np.int64).tolist()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by Hamming distance and yield (`node`, `root`) edges.

    Vectorized across all tiles in a batch: iteration k compares every row with its k-th candidate.
    """
    for tiles in read_tiles(batches, ["cell"], _ROW_BATCH_SIZE):
        nodes = tiles.rows["node"].to_numpy()
        hashes = nodes.view(np.uint64)
        points = tiles.rows["point"].to_numpy().view(np.uint64)
        tile_idx = np.repeat(np.arange(len(tiles.start)), tiles.stop - tiles.start)
        left_idx = np.flatnonzero(np.arange(len(nodes)) < tiles.middle[tile_idx])
        tile_idx = tile_idx[left_idx]
        right_idx = np.where(
            tiles.is_diagonal[tile_idx], left_idx + 1, tiles.middle[tile_idx]
        )
        stop = tiles.stop[tile_idx]
        union_find = UnionFind(nodes)
        while (is_active := right_idx < stop).any():
            left_idx = left_idx[is_active]
            right_idx = right_idx[is_active]
            stop = stop[is_active]
            in_range = (
                np.bitwise_count(points[left_idx] ^ points[right_idx]) <= max_distance
            )
            src, dst = left_idx[in_range], right_idx[in_range]
            is_match = np.bitwise_count(hashes[src] ^ hashes[dst]) <= max_distance
            union_find.link(src[is_match], dst[is_match])
            right_idx += 1
        roots = union_find.roots()
        yield pa.record_batch({"node": union_find.nodes, "root": roots}).filter(
            roots != union_find.nodes
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    words, doc_offsets = split_words(texts, lower=True)
    all_words = pa.LargeListArray.from_arrays([0, len(words)], words)
    joined = pc.binary_join(all_words, pa.scalar(b" ", words.type))[0].as_py()
    word_offsets = buffers(words)[1] + np.arange(len(words) + 1)

    word_counts = np.diff(doc_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    doc_idx = offsets_to_run_ids(shingle_offsets)
    first_word = (
        doc_offsets[doc_idx] + np.arange(len(doc_idx)) - shingle_offsets[doc_idx]
    )
    starts = word_offsets[first_word]
    stops = (
        word_offsets[np.minimum(first_word + shingle_words, doc_offsets[doc_idx + 1])]
        - 1
    )

    hashes = np.empty(len(doc_idx), "<u8")
    for batch_start in range(0, len(doc_idx), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            joined[a:b] for a, b in zip(starts[batch].tolist(), stops[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )

    # A 256-bin histogram per byte needs 8 passes over the hashes, versus 64 when counting per bit.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            doc_idx * 256 + values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority = 2 * (histogram.astype(float) @ bit_table) > shingle_counts[:, None]
        fingerprints[:, byte_idx] = np.packbits(majority, axis=1)[:, 0]
    return {"node": fingerprints.view("<i8")[:, 0]}
