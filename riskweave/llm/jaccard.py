"""Jaccard similarity self-join on word shingles, and the resulting near-duplicate clusters.

Exact duplicates are merged first. MinHash banding then assigns the distinct texts to buckets, and a bucket too large
for one task is split into blocks; a *tile* is a pair of its blocks. Pairs are only materialized inside a task, one
tile at a time: they are pruned by posterior probability, texts are fetched only for the remaining candidates, and
exact verification emits one row per text.

Texts that share large buckets form a *dense group* (the ``crowd`` column). Those close to its centroid, its *core*,
are provably all similar to each other, so their edges are counted without any pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.batches import (
    enumerate_runs,
    find_run_boundaries,
    split_batches_by_size,
    align_batches_to_groups,
)
from riskweave.llm.columns import (
    stash_input_columns,
    null_to_empty,
    restore_input_columns,
    row_key_columns,
)
from riskweave.llm.components import connected_components
from riskweave.llm.minhash import MinHashSimilarity
from riskweave.llm.shuffles import join_salted, persist_to_storage
from riskweave.operators.joins import join_lookup

TEXTS_PER_BLOCK = 1024

_NODE_TYPE = "struct<doc: bigint, text_hash: bigint>"
_TILE_KEY = ["bucket", "low_block", "high_block"]
_SHINGLES_PER_TEXT = 512
_MAX_PAIRS_PER_CHUNK = 2**18
_DENSE_GROUP_THRESHOLD = 32
_CENTROID_SAMPLE_SIZE = 7

# The blocks a block is paired with in its bucket: all of them, or itself and its two neighbours (wrapping around).
_ALL_BLOCKS_SQL = "sequence(0, n_blocks - 1)"
_ADJACENT_BLOCKS_SQL = (
    "array_distinct(array(pmod(block - 1, n_blocks), block, pmod(block + 1, n_blocks)))"
)


def find_near_duplicate_clusters(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact duplicates. ``class_id`` is
    the smallest id in the row's connected component, or the maximum long value if all its ids are null. Texts shorter
    than a shingle, including null and empty ones, match if they have the same words. Repeated rows count as
    duplicates of each other.

    A block holds about ``block_texts`` texts, or fewer if they are long. The core of a dense group takes linear work.
    Each text outside the core is compared with every text that shares a bucket with it, and both are shuffled once
    per shared tile, so a dense group of borderline matches still takes quadratic work, distributed across tiles.
    """
    clustered = _assign_clusters(docs, similarity, block_texts, count_links=True)
    return clustered.select("doc_id", F.col("root.doc").alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: one with the smallest id, even if that row is repeated.

    The clusters match those of :func:`find_near_duplicate_clusters`, but texts known to share a cluster are not
    compared. Adjacent blocks are compared first, which connects mutually similar texts in linear work. After that,
    only the texts outside a bucket's largest cluster need to be compared with all the others.
    """
    clustered = _assign_clusters(docs, similarity, block_texts, count_links=False)
    duplicates = clustered.filter("node != root").select("node").distinct()
    return restore_input_columns(
        stash_input_columns(docs, _node_key())
        .dropDuplicates(["node"])
        .join(duplicates, "node", "left_anti"),
        docs,
    )


def _node_key() -> Column:
    return F.struct(*row_key_columns()).alias("node")


def _assign_clusters(
    docs: DataFrame, similarity: MinHashSimilarity, block_texts: int, count_links: bool
) -> DataFrame:
    """Return each row's ``node``, ``root`` and ``n_links``.

    Without ``count_links``, ``n_links`` only distinguishes zero from nonzero.
    """
    text = null_to_empty("text")
    rows = docs.select(
        "doc_id", _node_key(), F.unhex(F.md5(text)).alias("digest"), text.alias("text")
    )
    texts = persist_to_storage(_sign_distinct_texts(rows, similarity)).withColumn(
        "core", F.lit(None).cast(_NODE_TYPE)
    )
    bucket_assignments = persist_to_storage(_seats(texts, similarity, block_texts))
    edges = (_find_all_edges if count_links else _find_spanning_edges)(
        rows, texts, bucket_assignments, similarity, block_texts
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clusters = texts.join(degrees, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    clusters = clusters.selectExpr(
        "digest",
        "n_copies",
        "coalesce(root, node) AS root",
        "zeroifnull(n_links) + n_copies - 1 AS n_links",
    )
    members = join_salted(
        rows.drop("text"),
        persist_to_storage(clusters.filter("n_links > 0")),
        "digest",
        "n_copies",
        "left",
    )
    return members.selectExpr(
        "doc_id",
        "node",
        "coalesce(root, node) AS root",
        "zeroifnull(n_links) AS n_links",
    )


def _find_all_edges(
    rows: DataFrame,
    texts: DataFrame,
    seats: DataFrame,
    similarity: MinHashSimilarity,
    block_texts: int,
) -> DataFrame:
    """Count the edges within dense cores, and find all other edges by pairwise comparison within tiles."""
    is_dense = F.col("n_texts") > min(_DENSE_GROUP_THRESHOLD, block_texts)
    cores = _find_dense_cores(
        rows, texts, seats.filter(is_dense), similarity, block_texts
    )
    texts = texts.drop("core").join(
        cores.selectExpr("node", "other AS core"), "node", "left"
    )
    members = persist_to_storage(_assign_blocks(texts, seats))
    roots = cores.selectExpr("node", "other AS root")
    tiles = _tiles(members.filter(~is_dense), _ALL_BLOCKS_SQL)
    tiles = tiles.union(
        _build_unresolved_tiles(members.filter(is_dense), roots, block_texts)
    )
    return cores.union(_verify(_prune(tiles, similarity), rows, similarity))


def _find_spanning_edges(
    rows: DataFrame,
    texts: DataFrame,
    seats: DataFrame,
    similarity: MinHashSimilarity,
    block_texts: int,
) -> DataFrame:
    """Return a subset of the edges that is sufficient to determine the clusters."""
    tiles = _tiles(_assign_blocks(texts, seats), _ADJACENT_BLOCKS_SQL)
    edges = _verify(_prune(tiles, similarity), rows, similarity)
    dense_assignments = seats.filter("n_blocks > 3")
    if dense_assignments.isEmpty():
        return edges
    tiles = _build_unresolved_tiles(
        _assign_blocks(texts, dense_assignments),
        connected_components(edges),
        block_texts,
    )
    candidates = _prune(tiles, similarity)
    candidate_rows = join_lookup(
        rows, candidates.select("node").distinct(), ["node"], "left_semi"
    )
    return edges.union(_verify(candidates, candidate_rows, similarity))


def _find_dense_cores(
    rows: DataFrame,
    texts: DataFrame,
    dense_assignments: DataFrame,
    similarity: MinHashSimilarity,
    block_texts: int,
) -> DataFrame:
    """Persist each core member with its edge count within the core, and the core's smallest node as ``other``.

    A text's dense group is keyed by the smallest id across its buckets in ``dense_assignments``. Every block of a
    group receives the same small sample of texts, so all blocks compute the same centroid.
    """

    def filter_core_members(block: pa.Table, sample: pa.Table) -> pa.Table:
        is_core = similarity.in_core(
            block["text"].combine_chunks(), sample["text"].combine_chunks()
        )
        return block.select(["crowd", "node", "n_copies"]).filter(is_core)

    group_ids = dense_assignments.groupBy("node").agg(F.min("leader").alias("crowd"))
    groups = persist_to_storage(
        group_ids.join(texts.select("node", "n_copies", "n_shingles"), "node")
    )
    aggregations = F.count("*").alias("n_texts"), F.ceil(
        _fractional_block_count(block_texts)
    ).alias("n_blocks")
    sized_groups = join_salted(
        groups,
        persist_to_storage(groups.groupBy("crowd").agg(*aggregations)),
        "crowd",
        "n_texts",
    )
    members = persist_to_storage(
        join_lookup(rows.select("node", "text"), sized_groups, ["node"]).dropDuplicates(
            ["node"]
        )
    )

    sample_rank = F.row_number().over(
        Window.partitionBy("crowd").orderBy(F.xxhash64("node"))
    )
    sampled_members = members.withColumn("draw", sample_rank).filter(
        F.col("draw") <= _CENTROID_SAMPLE_SIZE
    )
    samples = sampled_members.selectExpr(
        "crowd AS crowd", "explode(sequence(0, n_blocks - 1)) AS block", "text AS text"
    )
    blocks = members.withColumn(
        "block", F.expr("pmod(xxhash64(node), n_blocks)")
    ).groupBy("crowd", "block")
    schema = f"crowd bigint, node {_NODE_TYPE}, n_copies bigint"
    core = persist_to_storage(
        blocks.cogroup(samples.groupBy("crowd", "block")).applyInArrow(
            filter_core_members, schema
        )
    )
    aggregations = (
        F.count("*").alias("n_texts"),
        F.sum("n_copies").alias("n_rows"),
        F.min("node").alias("other"),
    )
    core_with_stats = join_salted(
        core,
        persist_to_storage(core.groupBy("crowd").agg(*aggregations)),
        "crowd",
        "n_texts",
    )
    return persist_to_storage(
        core_with_stats.selectExpr("node", "other", "n_rows - n_copies AS n_links")
    )


def _sign_distinct_texts(rows: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    """Return one row per distinct text with its MinHash signature, keyed by the smallest node among its duplicates."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches):
            columns = [chunk["node"], chunk["digest"], *similarity.sign(chunk["text"])]
            yield pa.record_batch(
                columns, ["node", "digest", "signature", "n_shingles"]
            )

    signatures = rows.drop("doc_id").mapInArrow(
        compute_signatures,
        f"node {_NODE_TYPE}, digest binary, signature binary, n_shingles bigint",
    )
    return signatures.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.count("*").alias("n_copies"),
        *(F.first(name).alias(name) for name in ("signature", "n_shingles")),
    )


def _fractional_block_count(block_texts: int) -> Column:
    """Return an aggregate expression for the fractional number of blocks needed to hold a group's texts."""
    return F.sum(F.greatest("n_shingles", F.lit(_SHINGLES_PER_TEXT))) / (
        block_texts * _SHINGLES_PER_TEXT
    )


def _seats(
    texts: DataFrame, similarity: MinHashSimilarity, block_texts: int
) -> DataFrame:
    """Assign texts to LSH buckets, returning one row per text and non-singleton bucket.

    Each row includes the bucket's text count, block count and smallest id (``leader``). This is the only step that
    processes every band of every text.
    """
    bands = texts.select(
        "node",
        "n_shingles",
        F.posexplode(similarity.buckets("signature")).alias("band", "bucket"),
    )
    buckets = bands.groupBy("bucket").agg(
        F.count("*").alias("n_texts"),
        F.ceil(_fractional_block_count(block_texts)).alias("n_blocks"),
        F.min("node.doc").alias("leader"),
    )
    return join_lookup(
        bands.drop("n_shingles"), buckets.filter("n_texts > 1"), ["bucket"]
    )


def _assign_blocks(texts: DataFrame, seats: DataFrame) -> DataFrame:
    """Join the bucket assignments in ``seats`` to their texts and hash each one to a ``block``."""
    return (
        seats.drop("leader")
        .join(texts, "node")
        .withColumn("block", F.expr("pmod(xxhash64(node), n_blocks)"))
    )


def _build_unresolved_tiles(
    members: DataFrame, roots: DataFrame, block_texts: int
) -> DataFrame:
    """Build tiles covering all pairs in a bucket except those within its largest cluster.

    The largest cluster's blocks are numbered after the ``n_open`` unresolved blocks.
    """
    with_roots = (
        members.drop("n_texts", "n_blocks")
        .join(roots, "node", "left")
        .withColumn("root", F.nvl("root", "node"))
    )
    clusters = with_roots.groupBy("bucket", "root").agg(
        F.count("*").alias("n"), _fractional_block_count(block_texts).alias("filled")
    )
    layouts = clusters.groupBy("bucket").agg(
        F.expr("sum(n) AS n_texts"),
        F.expr("max(struct(filled, root)).root AS largest"),
        F.expr("ceil(sum(filled) - max(filled)) AS n_open"),
        F.expr("ceil(max(filled)) AS n_settled"),
    )
    with_layouts = join_salted(
        with_roots,
        persist_to_storage(layouts.filter("n_open > 0")),
        "bucket",
        "n_texts",
    )
    block = F.expr(
        "IF(root = largest, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open))"
    )
    return _tiles(
        with_layouts.withColumn("block", block),
        "sequence(0, n_open + IF(root = largest, 0, n_settled) - 1)",
    )


def _tiles(members: DataFrame, paired_blocks_sql: str) -> DataFrame:
    """Explode each member into one row per tile it belongs to."""
    exploded = members.withColumn("met", F.explode(F.expr(paired_blocks_sql)))
    return exploded.selectExpr(
        "bucket",
        "least(block, met) AS low_block",
        "greatest(block, met) AS high_block",
        *("block", "band", "node", "n_copies", "signature"),
        "xxhash64(coalesce(core, node)) AS core",
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY, "block")


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, similarity: MinHashSimilarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that pass pruning, skipping pairs within the same core.

    A pair is emitted only for the first band in which its hashes match.
    """
    bucket, low, high, block, band, core = (
        tiles[name].to_numpy() for name in (*_TILE_KEY, "block", "band", "core")
    )
    signature_values = similarity.values(tiles["signature"])
    band_hashes = similarity.band_hashes(signature_values)
    tile_ends, block_ends = (
        np.repeat(bounds[1:], np.diff(bounds))
        for bounds in (
            find_run_boundaries(bucket, low, high),
            find_run_boundaries(bucket, low, high, block),
        )
    )
    first_partner = np.where(low == high, np.arange(len(tiles)) + 1, block_ends)
    n_partners = tile_ends - first_partner
    for start, end in pairwise(
        find_run_boundaries(np.cumsum(n_partners) // _MAX_PAIRS_PER_CHUNK)
    ):
        row_indices, offsets = enumerate_runs(n_partners[start:end])
        left = start + row_indices
        right = first_partner[start + row_indices] + offsets
        is_unresolved = core[left] != core[right]
        left = left[is_unresolved]
        right = right[is_unresolved]
        for earlier_band, hashes in enumerate(band_hashes[: band[start:end].max()]):
            is_new = (band[left] <= earlier_band) | (hashes[left] != hashes[right])
            left, right = left[is_new], right[is_new]
        yield similarity.prune(signature_values, left, right)


def _prune(members: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    """Persist the members that belong to at least one candidate pair in their tile."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(batches, _TILE_KEY):
            is_paired = np.zeros(len(tiles), bool)
            for left, right in _generate_candidate_pairs(tiles, similarity):
                is_paired[left] = is_paired[right] = True
            yield tiles.filter(is_paired)

    return persist_to_storage(
        _partition_by_tile(members).mapInArrow(filter_candidates, members.schema)
    )


def _verify(
    candidates: DataFrame, rows: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Verify candidate pairs against their texts and persist one row per matched member and tile.

    ``n_links`` is the member's edge count in the tile, and ``other`` is the smallest node connected to it there.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in align_batches_to_groups(batches, _TILE_KEY):
            bounds = find_run_boundaries(
                *(tiles[name].to_numpy() for name in _TILE_KEY)
            )
            yield pa.concat_batches(
                [
                    _find_tile_edges(tiles[start:end], similarity)
                    for start, end in pairwise(bounds)
                ]
            )

    members = candidates.join(
        rows.select("node", "text").dropDuplicates(["node"]), "node"
    )
    return persist_to_storage(
        _partition_by_tile(members).mapInArrow(
            find_edges, f"node {_NODE_TYPE}, other {_NODE_TYPE}, n_links bigint"
        )
    )


def _find_tile_edges(
    tile: pa.RecordBatch, similarity: MinHashSimilarity
) -> pa.RecordBatch:
    candidate_pairs = map(
        np.concatenate, zip(*_generate_candidate_pairs(tile, similarity), strict=True)
    )
    left, right = similarity.verify(tile["text"], *candidate_pairs)
    nodes = tile["node"]
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.bincount(left, n_copies[right], len(tile)) + np.bincount(
        right, n_copies[left], len(tile)
    )

    sort_order = np.argsort(nodes.field("doc").to_numpy())
    min_rank = np.argsort(sort_order)
    while (min_rank[left] != min_rank[right]).any():
        np.minimum.at(min_rank, left, min_rank[right])
        np.minimum.at(min_rank, right, min_rank[left])
        min_rank = min_rank[sort_order[min_rank]]
    columns = {
        "node": nodes,
        "other": nodes.take(sort_order[min_rank]),
        "n_links": n_links.astype(np.int64),
    }
    return pa.record_batch(columns).filter(n_links > 0)
