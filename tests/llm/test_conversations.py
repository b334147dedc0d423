"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskweave.llm import conversations
from riskweave.llm.conversations import order_turns, build_prefix_trie
from tests.llm.corpora import rank, sort_rows
from tests.support import make_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_conversation_rows() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (conv_id * 37 - 500, turn * 3, rng.choices(["user", "bot"], [9, 1])[0], text)
        for conv_id in range(200)
        for turn, text in enumerate(
            rng.choices(["hi", "ok 𝒳", ""], [8, 2, 1], k=rng.randint(1, 11))
        )
    ]
    rows += [
        (conv_id, turn, "user", "the same")
        for conv_id in range(10_000, 14_000, 40)
        for turn in range(4)
    ]
    rows += [
        (20_000 + branch, turn, "bot", f"{turn}{branch * (turn > 40)}")
        for branch in (0, 1)
        for turn in range(70)
    ]
    rows += [
        (1, None, None, "first"),
        (1, 0, "b", "a"),
        (1, 0, "a", "z"),
        (1, 0, "a", "y"),
        *[(1, -5, "", None)] * 2,
    ]
    rows += [
        (2, 0, "ab", "c"),
        (3, 0, "a", "bc"),
        (4, 0, "user", "long " * 100_000),
        (None, 0, "user", "hi"),
    ]
    return rng.sample(rows, len(rows))


def brute_force_prefix_tree(rows, empty_conv_ids=()) -> list[tuple]:
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in rows:
        turns_by_conv[rank(conv_id)].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    paths = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in sorted(turns_by_conv.items())
    }
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update({path[: depth + 1]} - {path[:depth]})

    def collect_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in collect_subtree(child)
            ),
        ]

    return [
        (
            *(
                ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(ids),
                len(children[node]),
            ),
            sum(not children[descendant] for descendant in collect_subtree(node)),
            sum(
                (len(members[descendant]) - 1) * len(descendant[-1][1])
                for descendant in collect_subtree(node)
                if descendant
            ),
            hashlib.sha256(
                ",".join(str(i) for i in ids if paths[i] == node).encode()
            ).hexdigest(),
        )
        for node, ids in members.items()
    ]


@pytest.mark.parametrize("block_turns", [1, 4, 16])
def test_trie_matches_brute_force_for_any_block_size(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversations, "_SLICE_BITS", 2)
    conflicting_columns = dict.fromkeys(
        ["place", "node", "depth", "content", "a.b"], F.lit("x")
    )
    turns_df = order_turns(
        make_df(spark, SCHEMA, make_conversation_rows()).withColumns(
            conflicting_columns
        )
    )
    conv_ids_df = make_df(
        spark, "conv_id bigint", [(-9_000,), (77_777,), (77_777,), (1,)]
    )
    result_df = (
        build_prefix_trie(turns_df, conv_ids_df, block_turns)
        .with_end_digests()
        .drop("node")
    )
    assert {dtype for _, dtype in result_df.dtypes[:-1]} == {"bigint"}
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_prefix_tree(make_conversation_rows(), [-9_000, 77_777])
    )


def test_splits_only_blocks_with_siblings(spark):
    rows = [
        (branch, turn, "bot", f"{turn}{branch * (turn > 17)}")
        for branch in (0, 1)
        for turn in range(32)
    ]
    nodes_df = build_prefix_trie(
        order_turns(make_df(spark, SCHEMA, rows)), block_turns=8
    ).nodes
    segment_ends = {row.depth for row in nodes_df.filter("node IS NOT NULL").collect()}
    assert segment_ends == {0, 8, *range(16, 25), 32}


def test_empty_input_returns_no_nodes(spark):
    assert (
        build_prefix_trie(order_turns(make_df(spark, SCHEMA, [])))
        .with_end_digests()
        .collect()
        == []
    )
