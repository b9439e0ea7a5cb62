"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

Each document is represented as a set of lower-cased five-word shingles, weighted by frequency. Two
documents share an edge if their weighted Jaccard similarity meets the threshold, and clusters are
the connected components. Signatures only generate candidates; every edge is verified on the texts.

Buckets are never expanded into all pairs. Exact duplicates are removed first. Each bucket member is
then compared only with the bucket leader (its first member), which resolves groups of near
duplicates with one pair per document. Finally, to avoid missing cross-cluster edges, buckets that
still span several clusters are compared by sketch in tiles (pairs of blocks). The resulting
candidate clusters are compared by text in a second tiled pass. Tiles emit edges between clusters
rather than document pairs.
"""

import functools
import itertools
import math
import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm import arrays, joins
from candlemill.llm.arrays import Batches, Words
from candlemill.llm.bloom import BloomFilter
from candlemill.llm.corpus import stored, select_texts
from candlemill.llm.dart_minhash import COORDINATES, signatures
from candlemill.operators.graphs import component_roots, local_roots
from candlemill.operators.salting import salted_join

_SIGNATURE_SCHEMA = "doc_id bigint, content binary, weight bigint, sketch array<bigint>, bands array<bigint>"
_EDGE_SCHEMA = "earlier bigint, later bigint"
# Bits kept per signature coordinate, stored as one bit plane of 64-bit words per bit.
_SKETCH_BITS = 4
_PLANE_WORDS = COORDINATES // 64
# Limit the text per batch so that its DartMinHash darts fit in a few dozen megabytes.
_SIGNATURE_BATCH_BYTES = 2**18
# Fixed per-document overhead in words, which limits the number of tiny documents in a block.
_DOCUMENT_WORDS = 400
_MATRIX_COLUMNS = 2048

# Returns a pairwise boolean match matrix for the documents in a tile.
_Comparison = Callable[[pa.Table, "Similarity"], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``miss_rate`` bounds the false negative rate for a pair exactly at the threshold, separately for
    banding and sketch filtering; the rate drops quickly above the threshold. Each task compares two
    blocks of about ``block_words`` words each. Block size affects only the plan, not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_words: int = 400_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def band_rows(self) -> int:
        """Maximum number of coordinates per LSH band that satisfies ``miss_rate``."""
        rates = {
            n: (1 - self.threshold**n) ** (COORDINATES // n)
            for n in range(1, COORDINATES)
        }
        return max(
            (n for n, rate in rates.items() if rate <= self.miss_rate), default=1
        )

    @property
    def max_differences(self) -> int:
        """Maximum number of differing sketch coordinates, based on the binomial distribution."""
        p = (1 - self.threshold) * (1 - 2**-_SKETCH_BITS)
        n = COORDINATES
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf < 1 - self.miss_rate for cdf in itertools.accumulate(pmf))


def find_duplicate_clusters(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id`` (minimum id in cluster) and ``is_duplicate``.

    A text shorter than the shingle width is treated as one shingle. Texts without words, including
    nulls, form one cluster. Rows with the same id are treated as one document, represented by the
    text with the largest fingerprint; ``n_rows`` counts them. Rows with a null id are ignored.
    """
    texts = select_texts(docs).dropna(subset="doc_id")
    row_signatures = texts.mapInArrow(
        lambda batches: _compute_signatures(batches, similarity), _SIGNATURE_SCHEMA
    )
    doc_signatures = stored(
        _select_one_per_key(row_signatures, "doc_id", F.max, "n_rows")
    )
    unique_docs = stored(
        _select_one_per_key(
            doc_signatures.drop("n_rows"), "content", F.min, joins.GROUP_ROWS_COLUMN
        )
    )

    member = F.struct("doc_id", "weight", "sketch").alias("member")
    bucket_members = joins.prefilter_by_bucket_size(
        unique_docs.select(F.explode("bands").alias("bucket"), member), 2
    )
    roots = component_roots(
        _verified(
            _leader_candidate_pairs(bucket_members, similarity), texts, similarity
        )
    )
    cross_cluster_edges = _find_cross_cluster_edges(
        bucket_members, roots, texts, similarity
    )
    if not cross_cluster_edges.isEmpty():
        roots = component_roots(roots.union(cross_cluster_edges))

    content_clusters = unique_docs.join(
        roots, F.col("doc_id") == F.col("node"), "left"
    ).select(
        "content",
        joins.GROUP_ROWS_COLUMN,
        F.coalesce("root", "doc_id").alias("class_id"),
    )
    members = doc_signatures.select("doc_id", "content", "n_rows")
    return joins.skew_join_groups(members, stored(content_clusters), "content").select(
        "doc_id",
        "class_id",
        (F.col("doc_id") != F.col("class_id")).alias("is_duplicate"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one full row for the lowest id in each cluster, plus all rows with a null id."""
    duplicates = find_duplicate_clusters(docs, similarity).filter(
        "is_duplicate OR n_rows > 1"
    )
    duplicate_ids = stored(
        duplicates.select("doc_id", "is_duplicate").toDF("surplus_id", "surplus_goes")
    )
    doc_id = F.col("doc_id").cast("bigint")
    bloom_filter = BloomFilter(duplicate_ids, F.xxhash64("surplus_id"))
    docs_with_id = docs.filter(doc_id.isNotNull())
    should_drop = (doc_id == duplicate_ids["surplus_id"]) & duplicate_ids[
        "surplus_goes"
    ]
    retained = bloom_filter.possible(docs_with_id, F.xxhash64(doc_id)).join(
        duplicate_ids, should_drop, "left_anti"
    )
    unaffected = bloom_filter.absent(docs_with_id, F.xxhash64(doc_id)).union(
        docs.filter(doc_id.isNull())
    )
    return unaffected.union(retained.dropDuplicates(["doc_id"]))


def weighted_shingles(
    texts: pa.Array, width: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the sorted distinct shingle hashes and their counts for each text."""
    words = Words.between_whitespace(texts)
    hashes = arrays.hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    # Zero-pad each text so that one shorter than the shingle width still yields a full shingle.
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width), 0)
    shingles = arrays.window_hashes(padded, width)
    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    stops = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return [np.unique(shingles[a:b], return_counts=True) for a, b in zip(starts, stops)]


def _compute_signatures(batches: Batches, similarity: Similarity) -> Batches:
    band_rows = similarity.band_rows
    n_bands = COORDINATES // band_rows
    for batch in arrays.split_batches_by_bytes(
        batches, "text", max_bytes=_SIGNATURE_BATCH_BYTES
    ):
        shingle_sets = weighted_shingles(batch["text"], similarity.shingle_words)
        elements, weights = (np.concatenate(column) for column in zip(*shingle_sets))
        offsets = arrays.sizes_to_offsets(
            [len(shingles) for shingles, _ in shingle_sets]
        )
        minhashes = signatures(elements, weights, offsets)

        hash_halves = (
            arrays.splitmix64(elements + seed) * weights.view(np.uint64)
            for seed in (1, 2)
        )
        fingerprints = np.column_stack(
            [arrays.row_sums(half, offsets) for half in hash_halves]
        )
        bit_planes = np.concatenate(
            [minhashes >> bit & 1 for bit in range(_SKETCH_BITS)], axis=1
        )
        bands = minhashes[:, : n_bands * band_rows].reshape(
            len(minhashes), n_bands, band_rows
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": pa.array(map(np.ndarray.tobytes, fingerprints), pa.binary()),
                "weight": arrays.row_sums(weights, offsets),
                "sketch": _to_bigint_list_array(
                    np.packbits(bit_planes.astype(bool), axis=1)
                ),
                "bands": _to_bigint_list_array(bands.sum(axis=2)),
            }
        )


def _to_bigint_list_array(matrix: np.ndarray) -> pa.ListArray:
    values = matrix.view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )


def _select_one_per_key(
    rows: DataFrame, key: str, agg_func, count_column: str
) -> DataFrame:
    selected_row = agg_func(
        F.struct(*(name for name in rows.columns if name != key))
    ).alias("chosen")
    groups = rows.groupBy(key).agg(selected_row, F.count("*").alias(count_column))
    return groups.select(key, "chosen.*", count_column)


def _leader_candidate_pairs(
    bucket_members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (bucket leader, member) id pairs whose sketches are within ``max_differences``."""
    leader_sketch = F.col("leader.sketch")
    member_sketch = F.col("member.sketch")

    def count_differences(word_index: int) -> Column:
        indices = range(word_index, _SKETCH_BITS * _PLANE_WORDS, _PLANE_WORDS)
        diff_masks = (leader_sketch[i].bitwiseXOR(member_sketch[i]) for i in indices)
        return F.bit_count(functools.reduce(lambda a, b: a.bitwiseOR(b), diff_masks))

    is_close = (
        sum(map(count_differences, range(_PLANE_WORDS))) <= similarity.max_differences
    )
    candidates = joins.with_bucket_leader(bucket_members).filter(is_close)
    return (
        candidates.select("leader.doc_id", "member.doc_id")
        .toDF("earlier", "later")
        .distinct()
    )


def _verified(pairs: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs whose texts meet the weighted Jaccard similarity threshold."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in arrays.split_batches_by_bytes(
            batches, "earlier_text", "later_text"
        ):
            texts = pa.concat_arrays([batch["earlier_text"], batch["later_text"]])
            encoded = texts.dictionary_encode()
            shingle_sets = weighted_shingles(
                encoded.dictionary, similarity.shingle_words
            )
            index_pairs = zip(*encoded.indices.to_numpy().reshape(2, -1))
            is_match = [
                _jaccard(*shingle_sets[a], *shingle_sets[b]) >= similarity.threshold
                for a, b in index_pairs
            ]
            yield batch.select(["earlier", "later"]).filter(is_match)

    with_texts = joins.with_pair_texts(
        stored(pairs), docs, F.col("doc_id"), F.col("text")
    )
    return with_texts.mapInArrow(verify_pairs, _EDGE_SCHEMA)


def _find_cross_cluster_edges(
    bucket_members: DataFrame, roots: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough edges to merge all current clusters that are connected by near duplicates."""
    clustered = bucket_members.join(
        roots, F.col("member.doc_id") == F.col("node"), "left"
    )
    cluster_id = F.coalesce("root", "member.doc_id").alias("class")
    clustered = stored(
        clustered.select(F.col("bucket").alias("group"), cluster_id, "member.*")
    )
    candidate_edges = _compare_clusters(clustered, _have_close_sketches, similarity)
    if candidate_edges.isEmpty():
        return candidate_edges

    cluster_groups = component_roots(candidate_edges).toDF("class", "group")
    cluster_groups = cluster_groups.union(
        cluster_groups.select("group", "group").distinct()
    )
    members = clustered.select("class", "doc_id", "weight").distinct()
    members = stored(salted_join(members, cluster_groups, "class", "doc_id"))
    candidate_docs = BloomFilter(members, F.xxhash64("doc_id")).possible(
        docs, F.xxhash64("doc_id")
    )
    with_texts = stored(members.join(candidate_docs.distinct(), "doc_id"))
    return _compare_clusters(with_texts, _have_similar_texts, similarity)


def _compare_clusters(
    members: DataFrame, compare: _Comparison, similarity: Similarity
) -> DataFrame:
    """Return edges between clusters (``class``) in the same ``group`` that ``compare`` matches.

    Each group is split into blocks of bounded weight: inner blocks for its largest cluster and
    outer blocks for the remaining members. Each outer block is paired with every other block to
    form tiles. A tile is compared as a single matrix and emits at most one edge per cluster,
    regardless of how many document pairs match.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        cluster_ids, cluster_indices = np.unique(tile["class"], return_inverse=True)
        roots = local_roots(
            len(cluster_ids), *cluster_indices[np.argwhere(compare(tile, similarity)).T]
        )
        is_merged = cluster_ids[roots] != cluster_ids
        return pa.table(
            {"earlier": cluster_ids[roots][is_merged], "later": cluster_ids[is_merged]}
        )

    def count_blocks(total_weight: Column) -> Column:
        return F.ceil(total_weight / similarity.block_words)

    group_stats = (
        members.groupBy("group", "class")
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("weight") + _DOCUMENT_WORDS).alias("load"),
        )
        .groupBy("group")
        .agg(
            F.sum("rows").alias(joins.GROUP_ROWS_COLUMN),
            F.max(F.struct("load", "class"))["class"].alias("largest"),
            count_blocks(F.sum("load") - F.max("load")).alias("outer_blocks"),
            count_blocks(F.max("load")).alias("inner_blocks"),
        )
        .filter(F.col("outer_blocks") > 0)
    )
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    doc_hash = F.xxhash64("doc_id")
    is_inner = F.col("class") == F.col("largest")
    block_id = F.when(is_inner, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    max_partner_id = F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    tiles = (
        joins.skew_join_groups(members, stored(group_stats), "group")
        .withColumn("own", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), max_partner_id)))
        .filter(F.col("own") != F.col("partner"))
        .groupBy("group", F.least("own", "partner"), F.greatest("own", "partner"))
    )
    return stored(tiles.applyInArrow(find_tile_edges, _EDGE_SCHEMA))


def _have_close_sketches(tile: pa.Table, similarity: Similarity) -> np.ndarray:
    sketches = pc.list_flatten(tile["sketch"]).to_numpy().view(np.uint64)
    distances = np.zeros((tile.num_rows, tile.num_rows), np.uint16)
    for planes in sketches.reshape(-1, _SKETCH_BITS, _PLANE_WORDS).T:
        diff_mask = functools.reduce(
            operator.or_, (plane[:, None] ^ plane for plane in planes)
        )
        distances += np.bitwise_count(diff_mask)
    return distances <= similarity.max_differences


def _have_similar_texts(tile: pa.Table, similarity: Similarity) -> np.ndarray:
    """Return a boolean matrix of the text pairs that meet the weighted Jaccard threshold.

    Each shingle occurrence gets its own column, so a matrix product gives intersection weights.
    """
    shingle_sets = weighted_shingles(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    shingles, weights = (np.concatenate(column) for column in zip(*shingle_sets))
    occurrence_indices = arrays.places(arrays.sizes_to_offsets(weights)).view(np.uint64)
    sizes = np.array([counts.sum() for _, counts in shingle_sets])
    features = np.repeat(shingles, weights) + occurrence_indices
    _, columns, doc_freqs = np.unique(features, return_inverse=True, return_counts=True)
    is_shared = doc_freqs[columns] > 1
    rows = arrays.offsets_to_row_indices(arrays.sizes_to_offsets(sizes))[is_shared]
    chunks, columns = np.divmod(
        np.cumsum(doc_freqs > 1)[columns[is_shared]], _MATRIX_COLUMNS
    )

    intersection = np.zeros((len(shingle_sets), len(shingle_sets)))
    for chunk in np.unique(chunks):
        matrix = np.zeros((len(shingle_sets), _MATRIX_COLUMNS), np.float32)
        matrix[rows[chunks == chunk], columns[chunks == chunk]] = 1
        intersection += matrix @ matrix.T
    return (
        intersection / np.maximum(sizes[:, None] + sizes - intersection, 1)
        >= similarity.threshold
    )


def _jaccard(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    _, indices, other_indices = np.intersect1d(
        shingles, other_shingles, assume_unique=True, return_indices=True
    )
    intersection = np.minimum(weights[indices], other_weights[other_indices]).sum()
    return intersection / max(weights.sum() + other_weights.sum() - intersection, 1)
