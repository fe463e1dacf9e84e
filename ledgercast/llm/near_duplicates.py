"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Each document is represented as a set of word shingles weighted by frequency. Texts are tokenized by
lowercasing A-Z and splitting on ASCII whitespace. A text shorter than the shingle size becomes a
single shingle, so all texts without words, including nulls, are duplicates of each other. Two
documents are joined by an edge if they share a band and their exact probability Jaccard similarity
meets the threshold; clusters are the connected components. See :mod:`ledgercast.llm` for other
edge cases.

Buckets are never capped or exploded into all pairs:

1. Exact duplicates are collapsed into one document before banding.
2. Each bucket member is verified against the pivot, the member with the smallest ``doc_id``. This
   resolves a group of near duplicates of any size in linear time.
3. Buckets that still contain multiple clusters are split into bounded-size tiles that together
   cover every cross-cluster pair. Each tile emits only edges that connect two clusters.
4. Before tiling, oversized buckets, such as those caused by common boilerplate, are pruned of
   clusters that provably cannot meet the threshold with any other cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from ledgercast.llm.batches import Ragged, map_batches
from ledgercast.llm.components import find_connected_components, remap_column
from ledgercast.llm.corpus import (
    LookupTable,
    document_texts,
    doc_ids_for_join,
    exclude_documents,
)
from ledgercast.llm.hashing import WordBatch, ngram_hashes, mix64
from ledgercast.llm.probminhash import (
    compute_signatures,
    similarity,
    similarity_upper_bounds,
)
from ledgercast.runtime import materialize


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 6e-5.
    Each tile compares two blocks of about ``block_documents`` documents each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 6
    block_documents: int = 256

    @property
    def floor(self) -> float:
        """The threshold minus a floating-point tolerance, so pairs exactly at it still match."""
        return self.threshold - 1e-9

    def shingles(self, texts: pa.Array) -> Ragged:
        return ngram_hashes(
            WordBatch(texts).hashes(), self.shingle_words, at_least_one=True
        ).sorted()


def duplicate_classes(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Label each document with its cluster's smallest ``doc_id`` as ``class_id``.

    ``kept`` is true only for the document with that ID.
    """
    texts = document_texts(docs)
    sketches = materialize(_compute_sketches(texts, config))
    canonical_docs = LookupTable(
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1"),
        "length(digest)",
    )
    exact_duplicates = LookupTable(
        sketches.join(canonical_docs.side(), "digest")
        .where("doc_id > original")
        .select("doc_id", "original")
    )
    deduplicated = sketches.join(exact_duplicates.side(), "doc_id", "left_anti")
    clusters = sketches.selectExpr("doc_id", "doc_id AS class_id")
    for mapping in (
        exact_duplicates,
        *_merges(_bucket_members(deduplicated), texts, config),
    ):
        clusters = remap_column(clusters, "class_id", mapping)
    return clusters.withColumn("kept", expr("doc_id = class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ``doc_id`` in each cluster."""
    return exclude_documents(docs, duplicate_classes(docs, config).where("NOT kept"))


def _compute_sketches(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Compute each document's text digest and one LSH bucket per band."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        signatures = compute_signatures(
            config.shingles(batch["text"]), config.bands * config.band_registers
        )
        buckets = np.arange(config.bands, dtype=np.uint64)
        for register_slice in np.split(signatures, config.band_registers, axis=1):
            buckets = mix64(buckets + register_slice)
        bucket_lists = Ragged.of_lengths(
            buckets.ravel(), np.full(len(batch), config.bands)
        ).to_lists()
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "buckets": bucket_lists,
        }

    with_digest = texts.withColumn("digest", expr("unhex(left(sha2(text, 256), 32))"))
    return map_batches(
        with_digest, sketch_batch, "doc_id long, digest binary, buckets array<long>"
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``pivot`` and ``size`` for each non-pivot bucket member."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    candidate_buckets = LookupTable(
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .where("size > 1")
    )
    return materialize(
        members.join(candidate_buckets.side(), "bucket").where("doc_id > pivot")
    )


def _merges(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> list[LookupTable]:
    """Return mappings that, applied in order, map each distinct text's ``doc_id`` to its cluster."""
    pairs = materialize(
        members.selectExpr("pivot AS left", "doc_id AS right").distinct()
    )
    candidate_ids = doc_ids_for_join(
        pairs.selectExpr("explode(array(left, right)) AS doc_id").distinct()
    )

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "shingles": config.shingles(batch["text"]).to_binary(),
        }

    candidates = texts.join(candidate_ids, "doc_id", "left_semi")
    shingle_sets = LookupTable(
        map_batches(candidates, compute_shingles, "doc_id long, shingles binary"),
        "length(shingles)",
    )
    roots = find_connected_components(_verify_pairs(pairs, shingle_sets, config))

    remaining = members.where("size > 2").selectExpr(
        "bucket", "doc_id", "doc_id AS root"
    )
    remaining = materialize(remap_column(remaining, "root", roots))
    buckets = _find_multi_cluster_buckets(remaining, config)
    if buckets.facts["crowded"]:
        remaining = materialize(
            _without_loners(remaining, buckets, shingle_sets, config)
        )
        buckets = _find_multi_cluster_buckets(remaining, config)
    if not buckets.count:
        return [roots]
    return [
        roots,
        find_connected_components(
            _find_cross_cluster_edges(
                remaining.join(buckets.side(), "bucket"), shingle_sets, config
            )
        ),
    ]


def _verify_pairs(
    pairs: DataFrame, shingle_sets: LookupTable, config: NearDuplicateConfig
) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> dict:
        sides = (
            Ragged.of_bytes(batch[name], np.uint64)
            for name in ("left_set", "right_set")
        )
        matches = batch.filter(
            [similarity(*pair) >= config.floor for pair in zip(*sides)]
        )
        return {"left": matches["left"], "right": matches["right"]}

    for side in ("right", "left"):
        pairs = pairs.join(shingle_sets.side(side, f"{side}_set"), side)
    return map_batches(
        pairs, verify_batch, "left long, right long", sized_by="left_set"
    )


def _find_multi_cluster_buckets(
    members: DataFrame, config: NearDuplicateConfig
) -> LookupTable:
    """Return buckets that contain multiple clusters, deduplicated by membership.

    ``main_root`` identifies the bucket's largest cluster, which spans ``main_blocks`` blocks. The
    remaining clusters together span ``other_blocks`` blocks.
    """
    clusters = members.groupBy("bucket", "root").agg(
        expr("count(*) AS size"), expr("bit_xor(xxhash64(doc_id)) AS membership")
    )
    buckets = clusters.groupBy("bucket").agg(
        expr("max(struct(size, root)) AS main"),
        expr("sum(size) AS size"),
        expr("bit_xor(membership) AS membership"),
    )
    multi_cluster_buckets = (
        buckets.where("size > main.size")
        .groupBy("membership", "size", "main")
        .agg(F.min("bucket").alias("bucket"))
        .selectExpr(
            "bucket",
            "main.root AS main_root",
            f"ceil(main.size / {config.block_documents}) AS main_blocks",
            f"ceil((size - main.size) / {config.block_documents}) AS other_blocks",
        )
    )
    return LookupTable(multi_cluster_buckets, crowded="count_if(other_blocks > 1)")


def _without_loners(
    members: DataFrame,
    buckets: LookupTable,
    shingle_sets: LookupTable,
    config: NearDuplicateConfig,
) -> DataFrame:
    """Return members of multi-cluster buckets, pruning isolated clusters from oversized buckets.

    A document's similarity to another is at most the fraction of its weight on shared shingles.
    A cluster can therefore be pruned if the shingles it shares with other clusters, each taken at
    its maximum normalized weight across members, sum to less than the threshold.
    """
    members = members.join(buckets.side(), "bucket")
    oversized_bucket_docs = (
        members.where("other_blocks > 1").select("doc_id", "root").distinct()
    )

    def compute_weights(batch: pa.RecordBatch) -> dict:
        all_shingles = Ragged.of_bytes(batch["shingles"], np.uint64)
        shingles, counts = all_shingles.counted()
        return {
            "root": batch["root"].take(shingles.owners),
            "shingle": shingles.values.view(np.int64),
            "share": counts / all_shingles.lengths[shingles.owners],
        }

    schema = "root long, shingle long, share double"
    weights = map_batches(
        oversized_bucket_docs.join(shingle_sets.side(), "doc_id"),
        compute_weights,
        schema,
        sized_by="shingles",
    )
    weights = materialize(
        weights.groupBy("shingle", "root").agg(F.max("share").alias("share"))
    )
    unshared_shingles = (
        weights.groupBy("shingle")
        .agg(
            *map(
                expr,
                ("count(*) AS classes", "min(root) AS root", "-min(share) AS share"),
            )
        )
        .where("classes = 1")
    )
    isolated_clusters = LookupTable(
        weights.unionByName(unshared_shingles.drop("classes"))
        .groupBy("root")
        .agg((F.sum("share") < config.floor).alias("is_loner"))
        .where("is_loner")
    )
    return (
        members.join(isolated_clusters.side(), "root", "left")
        .where("other_blocks = 1 OR is_loner IS NULL")
        .select("bucket", "doc_id", "root")
    )


def _find_cross_cluster_edges(
    members: DataFrame, shingle_sets: LookupTable, config: NearDuplicateConfig
) -> DataFrame:
    """Find edges between clusters by comparing documents within tiles (pairs of blocks).

    Each block outside a bucket's largest cluster is paired with every other block in the bucket.
    """
    block_expr = """IF(root = main_root,
        other_blocks + pmod(xxhash64(doc_id), main_blocks), pmod(xxhash64(doc_id), other_blocks))"""
    paired_blocks_expr = (
        "sequence(0, other_blocks - 1 + IF(root = main_root, 0, main_blocks))"
    )
    tiles = (
        members.join(shingle_sets.side(), "doc_id")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({paired_blocks_expr}) AS partner"
        )
        .where("block != partner")
        .selectExpr(
            "bucket",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "root",
            "shingles",
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        roots = tile["root"].to_numpy()
        merged_roots = _merge_clusters(
            roots, Ragged.of_bytes(tile["shingles"], np.uint64), config.floor
        )
        edges = np.unique(
            np.column_stack([merged_roots, roots])[merged_roots != roots], axis=0
        )
        return pa.table({"left": edges[:, 0], "right": edges[:, 1]})

    grouped = tiles.groupBy("bucket", "low", "high")
    return grouped.applyInArrow(find_tile_edges, "left long, right long")


def _merge_clusters(
    roots: np.ndarray, shingle_sets: Ragged, threshold: float
) -> np.ndarray:
    """Merge clusters joined by a verified edge in this tile and return each document's root."""
    roots = roots.copy()
    is_candidate = np.triu(similarity_upper_bounds(shingle_sets) >= threshold) & (
        roots[:, None] != roots
    )
    for left in np.flatnonzero(is_candidate.any(axis=1)):
        for right in np.flatnonzero(is_candidate[left] & (roots != roots[left])):
            if (
                roots[left] != roots[right]
                and similarity(shingle_sets[left], shingle_sets[right]) >= threshold
            ):
                min_root, max_root = sorted((roots[left], roots[right]))
                roots[roots == max_root] = min_root
    return roots
