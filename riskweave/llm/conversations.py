"""Build a prefix trie of conversations by hashing blocks of turns.

A prefix's *digest* is the XOR of the 128-bit hashes of its numbered blocks, so one running aggregate identifies the
prefixes of a conversation of any length. Conversations are first grouped by the digests of whole blocks. A block that
is the only continuation of its prefix is a non-branching chain of nodes and stays a single row; only blocks with
siblings are exploded into turns. Each resulting row, either a chain or a single turn, is a *segment*.

Subtree statistics require no trie traversal. A node's *members* are the conversations that pass through it, and its
*owner* is the member with the smallest id. A conversation owns a possibly empty suffix of its path, so subtree totals
can be computed by summing over the members of the subtree's root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.columns import MAX_ID, null_to_empty
from riskweave.llm.shuffles import join_salted, persist_to_storage
from riskweave.operators.joins import join_lookup
from riskweave.operators.ranks import with_prefix_aggregates, with_rank

TURNS_PER_BLOCK = 4

_SLICE_BITS = 12
_IDS_PER_CHUNK_BITS = 10
_DIGESTS_PER_BATCH = 10_000
_ROOT_NODE_SQL = "named_struct('high', 0L, 'low', 0L)"

# Aggregate function for each column when merging a segment's members.
_MEMBER_AGGREGATES = {"conv_id": "min", "n_convs": "sum"}
_SUBTREE_AGGREGATES = _MEMBER_AGGREGATES | {
    "n_leaves": "sum",
    "shared_chars": "sum",
    "least_shared_chars": "min",
}


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in ``nodes`` per distinct turn prefix. ``ends`` maps each conversation to its last ``node``.

    Each node has a ``depth``, the ids of its owner (``conv_id``) and its parent's owner (``parent_conv_id``), and
    ``n_convs``, ``n_children`` and ``n_leaves``. ``saved_tokens`` counts the characters saved by deduplicating the
    turns in its subtree. ``node`` is the digest, or null for a chain's interior nodes, where no conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated ids that end at each node.

        The ids are concatenated in bounded chunks across the cluster. SHA-256 cannot be parallelized, so each node's
        chunks are then streamed through the hash in order, using constant memory.
        """
        chunks = self.ends.groupBy(
            "node", F.shiftright("conv_id", _IDS_PER_CHUNK_BITS).alias("chunk")
        ).agg(
            F.expr(
                "array_join(CAST(sort_array(collect_list(conv_id)) AS ARRAY<STRING>), ',') AS ids"
            )
        )
        sorted_chunks = (
            chunks.repartition("node")
            .sortWithinPartitions("node", "chunk")
            .select("node.*", "ids")
        )
        hashed = sorted_chunks.mapInArrow(
            _hash_chunks, "high bigint, low bigint, ends_sha256 string"
        )
        digests = hashed.selectExpr("struct(high, low) AS node", "ends_sha256")
        segment_ends = self.nodes.filter("node IS NOT NULL").join(
            digests.hint("merge"), "node", "left"
        )
        all_nodes = segment_ends.unionByName(
            self.nodes.filter("node IS NULL"), allowMissingColumns=True
        )
        return all_nodes.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def order_turns(turns: DataFrame) -> DataFrame:
    """Rank the turns of each conversation, returning ``conv_id``, a 0-based ``place`` and ``said``.

    The input has ``conv_id``, an integer ``turn``, ``role`` and ``text``. ``said`` holds a 128-bit hash of the role and
    text, plus the text length. Null roles and texts are treated as empty strings. Turns are ordered by ``turn``, nulls
    first, then by role and text; duplicate rows count as separate turns. Rows with a null ``conv_id`` form a single
    conversation with id ``MAX_ID``. Text is shuffled only for tied turns.
    """
    normalized = turns.select(
        _conversation_id(),
        F.struct(F.col("turn").cast("long").alias("number")).alias("turn"),
        F.struct(
            null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
        ).alias("content"),
    )
    tied_turns = (
        normalized.groupBy("conv_id", "turn")
        .agg(F.expr("count(*) > 1 AS is_tied"))
        .filter("is_tied")
    )
    hash_exprs = (
        f"xxhash64({salt}, length(content.role), content.role, content.text)"
        for salt in (1, 2)
    )
    hashed = join_lookup(
        normalized, tied_turns, ["conv_id", "turn"], "left"
    ).selectExpr(
        "conv_id",
        "turn.number",
        "IF(is_tied, content, NULL) AS tie_break",
        "struct({} AS high, {} AS low, bigint(length(content.text)) AS n_chars) AS said".format(
            *hash_exprs
        ),
    )
    slice_expr = f"coalesce(shiftright(number, {_SLICE_BITS}), {-MAX_ID})"
    ranked = with_rank(
        persist_to_storage(hashed),
        ["conv_id"],
        ["number", "tie_break"],
        "place",
        slice_expr,
    )
    return ranked.select("conv_id", "place", "said")


def build_prefix_trie(
    ordered_turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build the trie from the output of :func:`order_turns`. The root represents the empty prefix.

    ``block_turns`` affects only performance. ``conversations`` may list additional ``conv_id`` values; those with no
    turns end at the root. If there are no conversations, the trie has no nodes. Members are pre-aggregated before
    each shuffle, so a common prefix does not cause skew.
    """
    if block_turns < 1:
        raise ValueError("a block has at least one turn")
    blocks = persist_to_storage(_hash_turn_blocks(ordered_turns, block_turns))
    conv_ids = blocks.filter("depth_before = 0").select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(_conversation_id())).distinct()
    roots = conv_ids.selectExpr(
        "conv_id",
        f"{_ROOT_NODE_SQL} AS node",
        "-1L AS depth_before",
        "0L AS chars_before",
        f"array(struct({_ROOT_NODE_SQL} AS node, 0L AS n_chars)) AS steps",
    )
    paths = blocks.unionByName(roots, allowMissingColumns=True).withColumn(
        "n_convs", F.lit(1)
    )

    segment_edges = persist_to_storage(
        _segments(paths, _MEMBER_AGGREGATES).selectExpr(
            "conv_id", "node", "parent", f"{_chars('steps')} AS chars"
        )
    )
    # Build one row for the last node of each segment, with its owner and number of child segments.
    stacked = segment_edges.selectExpr(
        "stack(2, node, conv_id, chars, 0, parent, NULL, NULL, 1)"
    )
    endpoints = stacked.toDF("node", "owner", "chars", "n_children").filter(
        "node IS NOT NULL"
    )
    segment_ends = persist_to_storage(
        endpoints.groupBy("node").agg(
            *_build_aggregates({"owner": "min", "chars": "min", "n_children": "sum"})
        )
    )
    conv_stats = persist_to_storage(_compute_conversation_stats(paths, segment_ends))
    paths_with_stats = join_salted(paths, conv_stats.drop("end"), "conv_id", "n_blocks")
    segments = _segments(
        paths_with_stats.withColumn("least_shared_chars", F.col("shared_chars")),
        _SUBTREE_AGGREGATES,
    )
    return PrefixTrie(
        persist_to_storage(_nodes(segments, segment_ends)),
        conv_stats.selectExpr("end AS node", "conv_id"),
    )


def _conversation_id() -> Column:
    return F.coalesce(F.col("conv_id").cast("long"), F.lit(MAX_ID)).alias("conv_id")


def _chars(steps: str) -> str:
    return f"aggregate({steps}, 0L, (total, step) -> total + step.n_chars)"


def _build_aggregates(aggregates: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"{function}({name}) AS {name}") for name, function in aggregates.items()
    ]


def _hash_turn_blocks(ordered_turns: DataFrame, block_turns: int) -> DataFrame:
    """Compute the prefix digests before (``parent``) and after (``node``) each block, and after each of its ``steps``."""
    grouped = ordered_turns.groupBy(
        "conv_id", F.expr(f"place DIV {block_turns} AS block_no")
    )
    blocks = persist_to_storage(
        grouped.agg(
            F.expr("sort_array(collect_list(struct(place, said))).said AS turns")
        )
    )
    cumulative = with_prefix_aggregates(
        blocks,
        ["conv_id"],
        ["block_no"],
        sums={"chars": _chars("turns")},
        xors={half: f"xxhash64(block_no, turns.{half})" for half in ("high", "low")},
        slice_by=f"shiftright(block_no, {_SLICE_BITS})",
    )
    digest_sql = ", ".join(
        f"{half}_before ^ xxhash64(block_no, slice(turns.{half}, 1, i + 1)) AS {half}"
        for half in ("high", "low")
    )
    return cumulative.selectExpr(
        "conv_id",
        "struct(high_before AS high, low_before AS low) AS parent",
        f"block_no * {block_turns} AS depth_before",
        "chars_before",
        f"transform(turns, (turn, i) -> struct(struct({digest_sql}) AS node, turn.n_chars AS n_chars)) AS steps",
    ).withColumn("node", F.expr("element_at(steps, -1).node"))


def _segments(paths: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
    """Merge identical blocks, then explode blocks that have siblings into turns and merge the identical turns."""

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "node", "parent", "depth_before", "chars_before", "steps"
        ).agg(*_build_aggregates(aggregates))

    blocks = persist_to_storage(merge_duplicates(paths))
    branch_points = persist_to_storage(
        blocks.groupBy("parent")
        .agg(F.count("*").alias("n_siblings"))
        .filter("n_siblings > 1")
    )
    turns_sql = f"""transform(steps, (step, i) -> struct(
        step.node AS node, IF(i = 0, parent, steps[i - 1].node) AS parent, depth_before + i AS depth_before,
        chars_before + {_chars("slice(steps, 1, i)")} AS chars_before, array(step) AS steps))"""
    chain_sql = "array(struct(node, parent, depth_before, chars_before, steps))"
    with_sibling_counts = join_salted(
        blocks, branch_points, "parent", "n_siblings", "left"
    )
    return merge_duplicates(
        with_sibling_counts.selectExpr(
            *aggregates, f"inline(IF(n_siblings IS NULL, {chain_sql}, {turns_sql}))"
        )
    )


def _compute_conversation_stats(paths: DataFrame, segment_ends: DataFrame) -> DataFrame:
    """Return each conversation's ``end``, whether it owns a leaf, and the character count of nodes it does not own."""
    path_blocks = paths.selectExpr(
        "conv_id", f"{_chars('steps')} AS shared_chars", "depth_before", "node.*"
    )
    owned_segments = segment_ends.selectExpr(
        "owner AS conv_id", "-chars AS shared_chars", "int(n_children = 0) AS n_leaves"
    )
    return (
        path_blocks.unionByName(owned_segments, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            F.expr("sum(shared_chars) AS shared_chars"),
            F.expr("zeroifnull(sum(n_leaves)) AS n_leaves"),
            F.expr("count(depth_before) AS n_blocks"),
            F.expr(
                "struct(max_by(high, depth_before) AS high, max_by(low, depth_before) AS low) AS end"
            ),
        )
    )


def _nodes(segments: DataFrame, segment_ends: DataFrame) -> DataFrame:
    """Explode segments into one row per trie node.

    ``saved_tokens`` sums the shared characters at or below the node for every member except the owner. The owner has
    the fewest shared characters, and all of them are in the node's ancestors.
    """
    parents = segment_ends.filter("n_children > 0").selectExpr(
        "node AS parent", "owner AS above", "n_children AS n_below"
    )
    with_child_counts = segments.join(
        segment_ends.select("node", "n_children").hint("merge"), "node"
    )
    with_parents = join_salted(with_child_counts, parents, "parent", "n_below", "left")
    steps = with_parents.select("*", F.posexplode("steps").alias("i", "step"))
    ancestor_chars_sql = f"chars_before + {_chars('slice(steps, 1, i)')}"
    return steps.selectExpr(
        "IF(i = size(steps) - 1, node, NULL) AS node",
        "conv_id",
        "depth_before + i + 1 AS depth",
        "IF(i = 0, above, conv_id) AS parent_conv_id",
        "n_convs",
        "IF(i = size(steps) - 1, n_children, 1) AS n_children",
        "n_leaves",
        f"shared_chars - least_shared_chars - (n_convs - 1) * ({ancestor_chars_sql}) AS saved_tokens",
    )


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[tuple[int, int, str]]) -> str:
        hasher = hashlib.sha256(next(chunks)[2].encode())
        for *_, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*(c.to_numpy(False).tolist() for c in batch), strict=True)
    )
    digests = (
        (*node, compute_digest(chunks))
        for node, chunks in groupby(rows, itemgetter(0, 1))
    )
    for digest_batch in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*digest_batch, strict=True)],
            ["high", "low", "ends_sha256"],
        )
