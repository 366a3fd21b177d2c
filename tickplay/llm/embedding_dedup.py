"""Finds near-duplicate embeddings by cosine similarity.

Exact duplicates are merged first. Each distinct vector is hashed into several tables with
random-hyperplane LSH, and vectors that share a bucket are compared exactly, in double precision.
A pair is counted only in the first table where it collides, so each link is counted once even
though tasks return only link counts and spanning trees, never the pairs.

Vectors are too large to shuffle once per table. Buckets are first prefiltered with a short sketch
of additional sign bits, and a vector is only shuffled to the buckets where it may have a match.

A large cluster of near-duplicates would make its buckets quadratic in cost. Vectors within half the
threshold angle of a centroid are all linked by the triangle inequality, so the centroids of the
largest buckets define cliques whose members need no pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickplay.llm.components import UnionFind, connected_components
from tickplay.llm.salting import salted_join
from tickplay.llm.texts import buffers, from_buffers
from tickplay.llm.tiles import partition_into_tiles, read_tiles
from tickplay.session import materialize

_BUCKET_KEY = ["signature", "table", "dimension"]
# Target number of unrelated vectors per bucket, which determines the hyperplanes per table.
_ROWS_PER_BUCKET = 256
_LEAST_BITS, _MOST_BITS = 8, 31
_MAX_CLIQUES = 256
_VECTOR_BATCH_SIZE = 1024
_SKETCH_BITS = 256
# Extra false negatives the sketch prefilter may add, as a fraction of the allowed miss rate.
_PREFILTER_MISS_RATE = 1e-3


@dataclass(frozen=True)
class SignHash:
    """LSH with `tables` signatures of `bits` hyperplanes each, and a sketch Hamming threshold."""

    tables: int
    bits: int
    sketch_distance: int
    seed: int

    @classmethod
    def for_corpus(
        cls, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> "SignHash":
        """Choose parameters that keep buckets small and achieve `recall` at the threshold."""
        bits = min(
            max((num_vectors // _ROWS_PER_BUCKET).bit_length(), _LEAST_BITS), _MOST_BITS
        )
        p_flip = math.acos(threshold) / math.pi
        tables = math.ceil(math.log1p(-recall) / math.log1p(-((1 - p_flip) ** bits)))
        distance_pmf = [
            math.comb(_SKETCH_BITS, count)
            * p_flip**count
            * (1 - p_flip) ** (_SKETCH_BITS - count)
            for count in range(_SKETCH_BITS, 0, -1)
        ]
        tail_size = np.searchsorted(
            np.cumsum(distance_pmf), (1 - recall) * _PREFILTER_MISS_RATE
        )
        return cls(tables, bits, _SKETCH_BITS - int(tail_size), seed)

    def hash(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's LSH signatures and bit-packed sketch."""
        shape = (unit_vectors.shape[1], _SKETCH_BITS + self.tables * self.bits)
        signs = (
            unit_vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        )
        by_table = signs[:, _SKETCH_BITS:].reshape(-1, self.tables, self.bits)
        return by_table @ (1 << np.arange(self.bits)), np.packbits(
            signs[:, :_SKETCH_BITS], axis=1
        )


def embedding_components(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 0,
    block_rows: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its id, `n_links`, `component_id` and `kept` flag.

    Pairs with cosine similarity below `threshold` are never linked. A pair at the threshold is
    found with probability `recall` regardless of corpus size, and closer pairs with higher
    probability. Each connected component is identified by its minimum id, and the row with that id
    is kept. `block_rows` bounds the work per task and does not affect the result.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never
    linked, and neither are vectors of different dimensions. Every row counts as a separate vector,
    even if its vector or id is duplicated. `component_id` is null only if all its ids are null.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vector = F.col(vector_column)
    content_hash = F.struct(
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low"))
    )
    rows = embeddings.select(
        F.col(id_column).alias("id"),
        vector.alias("vector"),
        F.when(_is_finite_nonzero(vector), content_hash).alias("content"),
    )
    lsh = SignHash.for_corpus(embeddings.count(), threshold, recall, seed)
    nodes = _assign_cliques(_deduplicate_vectors(rows, lsh), threshold, block_rows)

    edges = partition_into_tiles(
        _generate_candidates(nodes, lsh, block_rows), _BUCKET_KEY, block_rows
    ).mapInArrow(
        partial(_verify_candidates, threshold=threshold),
        "node long, root long, links long",
    )
    edges = materialize(edges.union(_clique_links(nodes)), "vector-links")

    node_components = (
        nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges, nodes), "node", "left")
        .select(
            "content",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "least_id").alias("component_id"),
        )
    )
    key_counts = nodes.select("content", F.col("copies").alias("rows"))
    component_id = F.coalesce("component_id", "id")
    return salted_join(
        rows.drop("vector"), node_components, ["content"], key_counts
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _deduplicate_vectors(rows: DataFrame, lsh: SignHash) -> DataFrame:
    """Return one `node` per distinct valid vector, with its `copies`, `least_id` and `hashes`."""

    @F.arrow_udf("signatures array<int>, sketch binary")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        signatures = np.empty((len(vectors), lsh.tables), np.int32)
        sketches = np.empty((len(vectors), _SKETCH_BITS // 8), np.uint8)
        for indices, unit_vectors in _iter_unit_vectors_by_dimension(vectors):
            signatures[indices], sketches[indices] = lsh.hash(unit_vectors)
        row_offsets = np.arange(len(vectors) + 1)
        fields = {
            "signatures": pa.ListArray.from_arrays(
                row_offsets * lsh.tables, signatures.ravel()
            ),
            "sketch": from_buffers(
                sketches.ravel(), row_offsets * sketches.shape[1]
            ).cast(pa.binary()),
        }
        return pa.record_batch(fields).to_struct_array()

    distinct = (
        rows.filter(F.col("content").isNotNull())
        .groupBy("content", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("least_id"))
    )
    columns = {
        "node": F.monotonically_increasing_id(),
        "dimension": F.size("vector"),
        "hashes": hash_vectors("vector"),
    }
    return materialize(distinct.withColumns(columns), "vectors")


def _assign_cliques(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Add `clique`: the index of the first centroid within half the threshold angle, or null."""
    centroids = _dense_bucket_centroids(nodes, block_rows // 2)
    if not centroids:
        return nodes.withColumn("clique", F.lit(None).cast("int"))
    # The margin exceeds any rounding error, so clique members are guaranteed to meet the threshold.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    @F.arrow_udf("int")
    def find_clique(vectors: pa.Array) -> pa.Array:
        clique_ids = np.full(len(vectors), -1, np.int32)
        for indices, unit_vectors in _iter_unit_vectors_by_dimension(vectors):
            centroid_ids = [
                i
                for i, centroid in enumerate(centroids)
                if len(centroid) == unit_vectors.shape[1]
            ]
            if centroid_ids:
                is_near = (
                    unit_vectors
                    @ np.stack([centroids[i] for i in centroid_ids], axis=1)
                    >= min_cosine
                )
                clique_ids[indices] = np.where(
                    is_near.any(axis=1),
                    np.take(centroid_ids, is_near.argmax(axis=1)),
                    -1,
                )
        return pa.array(clique_ids, mask=clique_ids < 0)

    return materialize(nodes.withColumn("clique", find_clique("vector")), "vectors")


def _dense_bucket_centroids(nodes: DataFrame, size_threshold: int) -> list[np.ndarray]:
    """Return the unit centroids of the first table's largest buckets, at most `_MAX_CLIQUES`."""
    bucket_key = ["dimension", "signature"]
    bucketed = nodes.select(
        "dimension", F.col("hashes.signatures")[0].alias("signature"), "vector"
    )
    bucket_sizes = (
        bucketed.groupBy(*bucket_key).count().filter(F.col("count") > size_threshold)
    )
    largest_buckets = bucket_sizes.orderBy(F.desc("count"), *bucket_key).limit(
        _MAX_CLIQUES
    )
    members = bucketed.join(F.broadcast(largest_buckets), bucket_key).withColumn(
        "peak", F.greatest(F.array_max("vector"), -F.array_min("vector"))
    )
    means = (
        members.select(
            *bucket_key, "count", "peak", F.posexplode("vector").alias("axis", "value")
        )
        .groupBy(*bucket_key, "count", "axis")
        .agg(F.avg(F.col("value") / F.col("peak")).alias("mean"))
        .groupBy(*bucket_key, "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centre"
            )
        )
    )
    centroids = [
        np.array(row.centre)
        for row in sorted(means.collect(), key=lambda r: -r["count"])
    ]
    return [
        _l2_normalize(centroid[None])[0] for centroid in centroids if centroid.any()
    ]


def _generate_candidates(nodes: DataFrame, lsh: SignHash, block_rows: int) -> DataFrame:
    """Return a row per vector and bucket that passes the prefilter, with `earlier` signatures."""
    buckets = F.posexplode("hashes.signatures").alias("table", "signature")
    sketches = nodes.select("dimension", buckets, "node", "clique", "hashes.sketch")
    prefiltered = partition_into_tiles(sketches, _BUCKET_KEY, block_rows).mapInArrow(
        partial(_filter_by_sketch, distance=lsh.sketch_distance), "node long, table int"
    )
    tables_by_node = prefiltered.groupBy("node").agg(
        F.collect_set("table").alias("tables")
    )
    candidates = materialize(
        nodes.join(materialize(tables_by_node, "screened"), "node"), "suspects"
    )
    return candidates.withColumn("table", F.explode("tables")).select(
        *("dimension", "table", "node", "copies", "clique", "vector"),
        F.get("hashes.signatures", "table").alias("signature"),
        F.slice("hashes.signatures", 1, F.col("table")).alias("earlier"),
    )


def _filter_by_sketch(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows whose sketch is within Hamming `distance` of another in the same tile."""
    for rows, *tiles in read_tiles(batches, _BUCKET_KEY):
        bits = np.unpackbits(buffers(rows["sketch"])[0]).reshape(
            len(rows), _SKETCH_BITS
        )
        signs = 2 * bits.astype(np.float32) - 1
        is_candidate = np.zeros(len(rows), bool)
        for start, split, stop, is_diagonal in zip(*tiles):
            left = slice(start, split)
            right = slice(start if is_diagonal else split, stop)
            is_near = signs[left] @ signs[right].T >= _SKETCH_BITS - 2 * distance
            if is_diagonal:
                np.fill_diagonal(is_near, False)
            is_candidate[left] |= is_near.any(axis=1)
            is_candidate[right] |= is_near.any(axis=0)
        yield rows.select(["node", "table"]).filter(is_candidate)


def _clique_links(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(F.col("clique").isNotNull())
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return members.join(F.broadcast(cliques), "clique").select(
        "node", "root", (F.col("size") - F.col("copies")).alias("links")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and union-find root of each node with new links in these tiles."""
    for rows, *tiles in read_tiles(batches, _BUCKET_KEY):
        union_find = UnionFind(rows["node"].to_numpy())
        copies = rows["copies"].to_numpy()
        link_counts = np.zeros(len(union_find.nodes), np.int64)
        for start, split, stop, is_diagonal in zip(*tiles):
            tile = rows[start:stop]
            left, right = _find_new_links(
                tile, None if is_diagonal else split - start, threshold
            )
            left, right = left + start, right + start
            np.add.at(link_counts, union_find.node_of_row[left], copies[right])
            np.add.at(link_counts, union_find.node_of_row[right], copies[left])
            union_find.link(left, right)
        columns = {
            "node": union_find.nodes,
            "root": union_find.roots(),
            "links": link_counts,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _find_new_links(
    tile: pa.RecordBatch, split: int | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's matching pairs, except those counted by a clique or an earlier table."""
    unit_vectors = _l2_normalize(_to_matrix(tile["vector"]))
    if split is None:
        left, right = np.nonzero(unit_vectors @ unit_vectors.T >= threshold)
    else:
        left, right = np.nonzero(
            unit_vectors[:split] @ unit_vectors[split:].T >= threshold
        )
        right = right + split
    clique_ids = tile["clique"].fill_null(-1).to_numpy()
    is_new = (left < right) & (
        (clique_ids[left] < 0) | (clique_ids[left] != clique_ids[right])
    )
    left, right = left[is_new], right[is_new]
    for signatures in _to_matrix(tile["earlier"]).T if len(left) else ():
        is_new = signatures[left] != signatures[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _iter_unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and L2-normalized vectors, in batches of equal dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        group_indices = np.flatnonzero(dimensions == dimension)
        for indices in np.array_split(
            group_indices, -(-len(group_indices) // _VECTOR_BATCH_SIZE)
        ):
            yield indices, _l2_normalize(_to_matrix(vectors.take(indices)))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), len(list_array[0]))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute value first so that the squares do not overflow or underflow.
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
