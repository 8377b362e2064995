"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

1. Deduplicate documents with identical bags of shingles.
2. Split BagMinHash signatures into LSH bands. The document with the lowest id in each bucket is its pivot,
   and each document joins the candidate group of every pivot it shares a bucket with.
3. Verify each group exactly, in size-bounded blocks that each include the pivot. A block emits a spanning
   forest instead of all matching pairs, so the cost of a group of near-duplicates is linear in its size.
4. A multi-block group that still has several clusters is unresolved and usually shares only boilerplate. Use
   the exact `prefix_filter` to split it into subgroups that may contain more links, and verify those the same way.
5. If a subgroup is still unresolved, compare the members outside its largest cluster with all its other
   members, so no cross-block link is missed.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake import storage
from triplake.llm import prefix_filter, tasks
from triplake.llm.bag_minhash import build_shingle_bags, compute_signatures
from triplake.llm.components import connected_components
from triplake.llm.hashing import GOLDEN_RATIO_64, mix64
from triplake.operators import joins
from triplake.schemas import quoted

# Each document counts as at least this many bytes when sizing blocks, which limits the documents per block.
_MIN_DOCUMENT_BYTES = 2048
_MATRIX_CELLS = 1 << 21
_SHINGLES_SCHEMA = "doc_id long, root long, version long, size long, element long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search parameters for near-duplicate detection.

    Words are whitespace-delimited and case-insensitive. A pair exactly at ``threshold`` is missed with
    probability at most ``miss_probability``; the false negative rate is much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    miss_probability: float = 1e-4
    block_bytes: int = 2 << 20

    def least_shared_bands(self) -> int:
        """Return the minimum number of bands a similar pair shares, with confidence 1 - ``miss_probability``."""
        match_prob = self.threshold**self.band_rows
        miss_prob = 0.0
        for shared in range(self.bands + 1):
            miss_prob += (
                math.comb(self.bands, shared)
                * match_prob**shared
                * (1 - match_prob) ** (self.bands - shared)
            )
            if miss_prob > self.miss_probability:
                break
        if shared == 0:
            raise ValueError(
                "These bands miss similar pairs too often; use more bands or fewer rows"
            )
        return shared


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per integer ``doc_id``, with ``class_id``, ``is_duplicate`` and ``n_rows``.

    Each cluster is a connected component of the similarity graph. Its ``class_id`` is its lowest ``doc_id``,
    and all other members are duplicates. Null, empty and blank texts are treated as identical. The ``n_rows``
    rows that share a ``doc_id`` count as one document, and rows with a null id are excluded. The threshold is
    inclusive. Texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    sketch_fn = functools.partial(_compute_signatures, similarity)
    sketches = storage.checkpoint(
        tasks.annotate_ids(texts, sketch_fn, "bag binary, bands array<long>")
    )
    unique_bags = storage.checkpoint(
        sketches.groupBy("bag").agg(
            F.min("doc_id").alias("original"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
    )
    duplicate_bags = unique_bags.filter("copies > 1").select("bag", "original")
    links = joins.join_lookup(
        sketches.select("bag", "doc_id"), duplicate_bags, ["bag"], "inner"
    )

    groups = _build_candidate_groups(
        unique_bags.select(F.col("original").alias("doc_id"), "bands"), similarity
    )
    members = joins.join_lookup(texts, groups, ["doc_id"], "inner")
    members = storage.checkpoint(
        members.select("pivot", "doc_id", tasks.text_bytes().alias("text"))
    )
    clusters, unresolved = _verify_groups(
        members, links.select("doc_id", "original"), similarity
    )
    if unresolved is not None:
        clusters, unresolved = _verify_groups(
            _split_groups_by_family(unresolved, similarity), clusters, similarity
        )
    if unresolved is not None:
        clusters = connected_components(
            clusters.union(_links_across_blocks(unresolved, similarity))
        )

    row_counts = sketches.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    return row_counts.join(
        clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        F.coalesce("root", "doc_id").alias("class_id"),
        F.col("root").isNotNull().alias("is_duplicate"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster, unchanged, breaking ties by ascending text.

    Rows with a null ``doc_id`` are always kept.
    """
    clusters = near_duplicate_classes(docs, similarity)
    ids_to_dedup = joins.measure(
        clusters.filter("is_duplicate OR n_rows > 1").select("doc_id", "is_duplicate")
    )
    rows = docs.select("doc_id", F.struct(*map(quoted, docs.columns)).alias("row"))
    deduped = joins.join_lookup(rows, ids_to_dedup, ["doc_id"], "left_anti")
    repeated_ids = joins.measure(
        ids_to_dedup.rows.filter("NOT is_duplicate").select("doc_id")
    )
    if repeated_ids.count:
        versions = joins.join_lookup(rows, repeated_ids, ["doc_id"], "left_semi")
        deduped = deduped.union(
            versions.groupBy("doc_id").agg(
                F.min_by("row", tasks.text_bytes("row.text"))
            )
        )
    return deduped.select("row.*")


def _compute_signatures(
    similarity: SimilarityConfig, texts: list[bytes]
) -> tuple[list, list]:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    hashes = compute_signatures(bags, similarity.bands * similarity.band_rows).reshape(
        len(bags), similarity.bands, -1
    )
    band_keys = np.arange(similarity.bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(similarity.band_rows):
        band_keys = mix64(band_keys + hashes[:, :, row])
    digests = [xxhash.xxh3_128_digest(bag.occurrences().tobytes()) for bag in bags]
    return digests, list(band_keys.view(np.int64))


def _build_candidate_groups(
    unique_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``pivot`` and ``doc_id`` for every member of each candidate group, including the pivot.

    Documents that share too few bands with all other documents combined are pruned. This excludes most
    documents that only have a passage in common.
    """
    banded = unique_docs.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    collisions = joins.join_lookup(
        banded, buckets.filter("size > 1").drop("size"), ["band"], "inner"
    )
    doc_stats = collisions.groupBy("doc_id").agg(
        F.count("*").alias("bands"), F.collect_set("pivot").alias("pivots")
    )
    pairs = doc_stats.filter(F.col("bands") >= similarity.least_shared_bands()).select(
        "doc_id", F.explode(F.array_remove("pivots", F.col("doc_id"))).alias("pivot")
    )
    return pairs.select(
        "pivot", F.explode(F.array("doc_id", "pivot")).alias("doc_id")
    ).distinct()


def _block_counts(
    members: DataFrame, similarity: SimilarityConfig, name: str
) -> DataFrame:
    group_bytes = F.sum(F.greatest(F.length("text"), F.lit(_MIN_DOCUMENT_BYTES)))
    return members.groupBy("pivot").agg(
        F.ceil(group_bytes / similarity.block_bytes).alias(name)
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), n_blocks - 1)


def _links_within_blocks(
    members: DataFrame, blocks: joins.SizedTable, similarity: SimilarityConfig
) -> DataFrame:
    count = F.coalesce("blocks", F.lit(1))
    block_ids = F.when(
        F.col("doc_id") == F.col("pivot"), _all_block_ids(count)
    ).otherwise(F.array(_block_id(count)))
    joined = joins.join_lookup(members, blocks, ["pivot"])
    return _verified_links(
        joined.select("pivot", F.explode(block_ids).alias("block"), "doc_id", "text"),
        similarity,
    )


def _verify_groups(
    members: DataFrame, links: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Cluster documents using the existing ``links`` and the links verified within each block.

    Returns the clusters and the members of unresolved groups, or None if there are none. A group is
    unresolved if it has multiple blocks and multiple clusters. Each member carries its own cluster
    as ``root`` and its group's largest cluster as ``largest``.
    """
    blocks = joins.measure(
        _block_counts(members, similarity, "blocks").filter("blocks > 1")
    )
    clusters = connected_components(
        links.union(_links_within_blocks(members, blocks, similarity))
    )
    if not blocks.count:
        return clusters, None
    multi_block_members = joins.join_lookup(members, blocks, ["pivot"], "left_semi")
    labelled = multi_block_members.join(
        clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = storage.checkpoint(
        labelled.withColumn("root", F.coalesce("root", "doc_id"))
    )
    cluster_sizes = labelled.groupBy("pivot", "root").count()
    group_stats = cluster_sizes.groupBy("pivot").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"),
        F.count("*").alias("classes"),
    )
    unresolved = joins.measure(group_stats.filter("classes > 1").drop("classes"))
    return clusters, (
        joins.join_lookup(labelled, unresolved, ["pivot"], "inner")
        if unresolved.count
        else None
    )


def _split_groups_by_family(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split candidate groups by prefix-filter family.

    Each subgroup uses its shortest text as the pivot, since it has the least non-boilerplate content.
    """

    def explode_shingles(batches):
        for batch, texts in tasks.iter_chunks(batches):
            sets = [
                bag.occurrences().view(np.int64)
                for bag in build_shingle_bags(texts, similarity.shingle_words)
            ]
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            metadata = (column.to_numpy() for column in batch.columns[:-1])
            yield *(
                np.repeat(values, sizes) for values in (*metadata, sizes)
            ), np.concatenate(sets)

    versions = storage.checkpoint(members.select("doc_id", "root", "text").distinct())
    hashed_versions = versions.select(
        "doc_id", "root", F.xxhash64("text").alias("version"), "text"
    )
    shingles = tasks.map_batches(hashed_versions, explode_shingles, _SHINGLES_SCHEMA)
    labelled = members.join(
        prefix_filter.assign_families(shingles, similarity.threshold), "doc_id"
    )
    labelled = storage.checkpoint(
        labelled.select(
            "pivot", "family", "doc_id", "root", F.length("text").alias("bytes")
        )
    )
    subgroups = labelled.groupBy("pivot", "family").agg(
        F.min(F.struct("bytes", "doc_id"))["doc_id"].alias("shortest"),
        (F.min("root") != F.max("root")).alias("open"),
    )
    unresolved = joins.join_lookup(
        labelled, subgroups.filter("open"), ["pivot", "family"], "inner"
    )
    groups = unresolved.select(F.col("shortest").alias("pivot"), "doc_id").distinct()
    return storage.checkpoint(
        groups.join(versions, "doc_id").select("pivot", "doc_id", "text")
    )


def _links_across_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find links that were missed because the documents were assigned to different blocks."""
    outliers = members.filter("root != largest")
    grid = _block_counts(outliers, similarity, "across").join(
        _block_counts(members, similarity, "down"), "pivot"
    )
    n_cols, n_rows = F.col("across"), F.col("down")
    row_blocks = F.transform(
        _all_block_ids(n_cols), lambda x: _block_id(n_rows) * n_cols + x
    )
    col_blocks = F.transform(
        _all_block_ids(n_rows), lambda y: y * n_cols + _block_id(n_cols)
    )
    block_ids = F.when(F.col("root") == F.col("largest"), row_blocks).otherwise(
        F.array_union(row_blocks, col_blocks)
    )
    joined = joins.join_lookup(members, grid, ["pivot"], "inner")
    return _verified_links(
        joined.select("pivot", F.explode(block_ids).alias("block"), "doc_id", "text"),
        similarity,
    )


def _verified_links(blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    verify_block = functools.partial(_spanning_forest, similarity)
    return tasks.map_groups(
        blocks, ["pivot", "block"], verify_block, "doc_id long, partner long"
    )


def _spanning_forest(
    similarity: SimilarityConfig, key: tuple, block: Iterator[tuple]
) -> Iterator[tuple]:
    doc_ids, texts = zip(*sorted(set(block)))
    sets = [
        bag.occurrences()
        for bag in build_shingle_bags(list(texts), similarity.shingle_words)
    ]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    intersections = _intersection_sizes(sets)
    adjacency = (
        intersections
        >= similarity.threshold * (sizes[:, None] + sizes - intersections) - 1e-9
    )
    np.fill_diagonal(adjacency, True)
    roots = np.arange(len(doc_ids), dtype=np.int32)
    while (
        min_roots := np.where(adjacency, roots, len(doc_ids)).min(axis=1)
    ).sum() < roots.sum():
        roots = min_roots[min_roots]
    return (
        (doc_ids[node], doc_ids[root])
        for node, root in enumerate(roots.tolist())
        if node != root
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices. Only off-diagonal entries are valid."""
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    _, element_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[element_ids] > 1
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[element_ids[is_shared]]
    n_shared = np.count_nonzero(doc_freqs > 1)
    chunk_size = _MATRIX_CELLS // len(sets)
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
