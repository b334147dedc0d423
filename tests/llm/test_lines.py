from __future__ import annotations

import random
import string

import xxhash

from riskweave.llm import queries, queries_sql
from riskweave.llm.cuckoo import CuckooFilter
from riskweave.llm.lines import LineIndex, deduplicate_lines
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    preserves_extra_columns,
    rank,
    sort_rows,
)
from tests.support import assert_same_rows, run_sql


def brute_force_dedup_lines(rows) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    docs = [(row[0], (row[1] or "").split("\n")) for row in rows]
    results = []
    for doc_id, lines in docs:
        seen_lines = {
            normalize_line(line)
            for other_id, other_lines in docs
            if rank(other_id) < rank(doc_id)
            for line in other_lines
        }
        retained_lines = [
            line
            for line in lines
            if len(normalize_line(line)) < 10 or normalize_line(line) not in seen_lines
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


def to_result_tuples(rows) -> list[tuple]:
    return sort_rows((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows)


def make_random_documents(doc_ids) -> list[tuple]:
    line_pool = [f"shared line {i}" for i in range(60)] + [
        "Shared LINE 1\r",
        " É is not é ",
        " é is not é",
        "123456789",
        "",
    ]
    return [
        (
            i,
            "\n".join(
                ["a very common line", *random.Random(i).choices(line_pool, k=4)]
            ),
        )
        for i in doc_ids
    ]


def test_line_deduplication_matches_brute_force(spark):
    rows = [
        *make_random_documents(range(150)),
        (200, "only here, twice\nonly here, twice"),
        *make_edge_case_rows(),
    ]
    actual = deduplicate_lines(make_corpus(spark, rows)).collect()
    assert to_result_tuples(actual) == brute_force_dedup_lines(
        rows
    ) and preserves_extra_columns(actual)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    first_batch = make_random_documents(range(10, 30))
    second_batch = make_random_documents([*range(10), *range(30, 40)])
    index = LineIndex(spark, str(tmp_path), n_shards=3)
    for batch in (first_batch, second_batch, second_batch):
        index.insert(make_corpus(spark, batch))
    assert to_result_tuples(
        index.deduplicate(make_corpus(spark, first_batch + second_batch)).collect()
    ) == brute_force_dedup_lines(first_batch + second_batch)

    index.compact()
    reopened_index = LineIndex(spark, str(tmp_path))
    reopened_index.delete(
        make_corpus(spark, [*second_batch, *first_batch[:5], (777, "never inserted")])
    )
    assert to_result_tuples(
        reopened_index.deduplicate(make_corpus(spark, first_batch[5:])).collect()
    ) == brute_force_dedup_lines(first_batch[5:])
    rebuilt_index = LineIndex(spark)
    rebuilt_index.insert(make_corpus(spark, first_batch[5:]))
    assert sort_rows(reopened_index.counts().collect()) == sort_rows(
        rebuilt_index.counts().collect()
    )


def test_delete_and_compact_handle_empty_index_and_null_ids(spark):
    index = LineIndex(spark)
    rows = [(1, "a line they share"), (None, "a line they share"), (None, None)]
    index.compact()
    index.delete(make_corpus(spark, rows))
    index.insert(make_corpus(spark, rows))
    index.delete(make_corpus(spark, rows[1:]))
    index.compact()
    assert [row[1:] for row in index.counts().collect()] == [(1, 1)]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_corpus(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.line_dedup_report(spark, small_dir),
        run_sql(small_dir, queries_sql.LINE_DEDUP_REPORT),
    )


def test_cuckoo_filter_has_no_false_negatives_after_inserts_and_deletes():
    keys = [xxhash.xxh3_128_digest(str(i)) for i in range(150_000)]
    rng = random.Random(0)
    cuckoo = CuckooFilter()
    members = set()
    offset = 0
    for batch_size in (0, 1, 3, 50, 20, 4000, 100, 30_000, 30_000, 5):
        cuckoo.insert(keys[offset : offset + batch_size])
        members |= set(keys[offset : offset + batch_size])
        keys_to_delete = rng.sample(sorted(members), len(members) // 3)
        cuckoo.delete(keys_to_delete)
        members = members - set(keys_to_delete)
        offset = offset + batch_size
        cuckoo = CuckooFilter(cuckoo.to_bytes())
        assert cuckoo.contains(members).all()
    assert cuckoo.contains(set(keys) - members).mean() < 0.001
