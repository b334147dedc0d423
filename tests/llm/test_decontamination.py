"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F

from riskweave.llm import decontamination, queries
from riskweave.llm.decontamination import drop_contaminated, flag_contaminated
from riskweave.operators import joins
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    preserves_extra_columns,
    prose,
    sort_rows,
)
from tests.support import make_df, read_table

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market while {1} rides {3} {5} along the river, "
    "so is {6} the one who has gone, or {1}, farther by the time they arrive?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "Ben", 3, 12, "miles", "miles", "Anna"
)
SHORT_QUESTION = "what is the capital of peace"
SERIES_QUESTION = "continue 1 1 2 3 5 8 13 21 34 55 89 144 233"
BENCHMARK_ITEMS = [
    (7, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (3, ORIGINAL_QUESTION),
    (None, SHORT_QUESTION),
    (4, SERIES_QUESTION),
    (5, None),
    (6, ""),
    (8, "the end"),
]

# Expected verdict per text: a verbatim leak, a leak with substituted values, or clean.
CASES = {
    f"{prose(1, 20_000)} {ORIGINAL_QUESTION}": "verbatim",
    f"INTRO!! {ORIGINAL_QUESTION.upper()}!!": "verbatim",
    ORIGINAL_QUESTION.lower().replace(" ", "\n").replace(",", ""): "verbatim",
    " ".join(ORIGINAL_QUESTION.split()[5:19]): "verbatim",
    f"Well, {SHORT_QUESTION}?": "verbatim",
    f"{SHORT_QUESTION.capitalize()}?": "verbatim",
    ORIGINAL_QUESTION.title(): "verbatim",
    " ".join(
        word if i % 4 else word.title()
        for i, word in enumerate(ORIGINAL_QUESTION.split())
    ): "verbatim",
    SERIES_QUESTION: "verbatim",
    QUESTION_TEMPLATE.format(
        "Zoë", "Raj", "seven", "1,250.5", "km", "km", "Zoë"
    ): "reworded",
    QUESTION_TEMPLATE.format("Ben", "Anna", 4, 4, "feet", "feet", "Ben"): "reworded",
    QUESTION_TEMPLATE.format("Zoë", "Raj", 5, 6, "km", "km", "Lee"): "clean",
    QUESTION_TEMPLATE.format("Raj", "Raj", 5, 6, "km", "km", "Raj"): "clean",
    QUESTION_TEMPLATE.format("Zoë", "Raj", 5, 6, "km", "hours", "Zoë"): "clean",
    " ".join(ORIGINAL_QUESTION.split()[5:15]): "clean",
    "continue " + " ".join(map(str, range(13))): "clean",
    "and that is the end": "clean",
}
ROWS = [
    *enumerate(CASES),
    (None, ORIGINAL_QUESTION),
    (9004, ORIGINAL_QUESTION),
    *make_edge_case_rows(),
]
EXPECTED_VERDICTS = CASES | {ORIGINAL_QUESTION: "verbatim"}


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id bigint, text string", items)


def test_flags_verbatim_matches_and_consistent_substitutions(spark):
    actual = flag_contaminated(
        make_corpus(spark, ROWS), make_benchmark(spark)
    ).collect()
    assert len(actual) == len(ROWS) and preserves_extra_columns(actual)
    for row in actual:
        verdict = (
            "reworded" if row.reworded else "verbatim" if row.contaminated else "clean"
        )
        assert verdict == EXPECTED_VERDICTS.get(row.text, "clean"), row.text[-200:]
    match_stats = {
        (row.n_items, row.item_id, row.matched_tokens)
        for row in actual
        if row.text == ORIGINAL_QUESTION
    }
    assert match_stats == {(2, 3, len(ORIGINAL_QUESTION.split()))}


def test_drops_contaminated_rows_when_benchmark_exceeds_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 200)
    actual = drop_contaminated(
        make_corpus(spark, ROWS), make_benchmark(spark)
    ).collect()
    expected = [
        row[:2] for row in ROWS if EXPECTED_VERDICTS.get(row[1], "clean") == "clean"
    ]
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        expected
    ) and preserves_extra_columns(actual)


def test_flags_substitutions_in_slot_heavy_items_but_not_number_series(spark):
    walk_template = "If {} walks {} miles in {} hours, how far does he walk?"
    race_template = (
        "If {} runs {} km in {} minutes and {} runs {} km in {} minutes, is {} faster?"
    )
    mean_template = "give the mean of {}"
    evens, odds = (" ".join(map(str, range(start, 40, 2))) for start in (0, 1))
    items = [
        (1, walk_template.format("Tom", 3, 2)),
        (2, race_template.format("Tom", 3, 20, "Ann", 5, 40, "Tom")),
        (None, mean_template.format(evens)),
        (4, f"continue {evens}"),
        (5, "What is 15 percent of 240 dollars?"),
    ]
    expected_token_counts = {
        walk_template.format("Raj", 7, 4): 13,
        walk_template.format("Tom", "twenty-five", "1/2"): 13,
        walk_template.format("Mary Ann Lee", "two hundred and six", "3 1/4"): 13,
        walk_template.format("RAJ", 7, 4): 13,
        walk_template.format("raj", "2 million", 4): 13,
        f"Quiz: {race_template.format('Raj', 7, 30, 'Lee', 8, 50, 'Raj').removeprefix('If ')}": 18,
        f"{prose(1, 200)} {walk_template.format('Raj', 7, 4)} {prose(2, 200)}": 13,
        "Tell me, if Raj walks 7 miles in 4 hours, how far does he walk?": 13,
        race_template.format("Raj", 7, 30, "Lee", 8, 50, "Raj"): 19,
        race_template.format("Raj", 7, 30, "Lee", 8, 50, "Raj").removeprefix(
            "If Raj "
        ): 17,
        race_template.format("Raj", 7, 30, "Lee", 8, 50, "Raj").removesuffix(
            ", is Raj faster?"
        ): 16,
        race_template.format("Raj", 7, 30, "Lee", 8, 50, "Zoë"): 0,
        mean_template.format(odds): 24,
        "What is 20 percent of 80 euros?": 7,
        "If Raj walks 7 miles in 4 hours, the shop will be closed.": 0,
        f"continue {odds}": 0,
        odds: 0,
    }
    actual = flag_contaminated(
        make_corpus(spark, list(enumerate(expected_token_counts))),
        make_benchmark(spark, items),
    ).collect()
    assert {row.text: row.matched_tokens for row in actual} == expected_token_counts
    assert all(
        row.contaminated == row.reworded == (row.matched_tokens > 0) for row in actual
    )


def test_short_items_match_whole_lines_or_sentences_and_empty_items_are_logged(
    spark, caplog
):
    items = [(1, "Who wrote Silas Marner?"), (2, "Really? Why?"), (3, "?!"), (4, None)]
    expected_item_ids = {
        "Who wrote Silas Marner?": 1,
        f"{prose(1, 50)}. Quiz: who wrote SILAS MARNER? Nobody knew.": 1,
        "first line\n  really, why \nlast line": 2,
        "I wonder who wrote Silas Marner and why.": None,
    }
    docs_df = make_corpus(spark, list(enumerate(expected_item_ids))).withColumns(
        {"item_id": F.lit("x"), "contaminated": F.lit("x")}
    )
    assert {
        row.text: row.item_id
        for row in flag_contaminated(docs_df, make_benchmark(spark, items)).collect()
    } == expected_item_ids
    assert "2 benchmark items have no word" in caplog.text


def test_shared_prefixes_and_templates_do_not_cause_join_explosion(spark, monkeypatch):
    prefix = "which of the following is the best answer"
    template = "so {0} has {1} hens and sells {2} of them to {0} again now"
    materialize = decontamination.materialize
    max_row_counts = {}
    for n in (50, 200):

        def materialize_and_count(df, n=n):
            materialized_df = materialize(df)
            max_row_counts[n] = max(
                max_row_counts.get(n, 0),
                materialized_df.count() if "doc" in materialized_df.columns else 0,
            )
            return materialized_df

        monkeypatch.setattr(decontamination, "materialize", materialize_and_count)
        items = [f"{prefix} {make_digit_free_text(i, 12)}" for i in range(n)] + [
            template.format("Tom", i, 999) for i in range(n)
        ]
        clean_texts = [
            f"{prefix} {make_digit_free_text(-i - 1000, 30)}" for i in range(2 * n)
        ]
        contaminated_texts = [
            items[3],
            f"{prefix}, then {' '.join(items[4].split()[-8:])}",
        ]
        contaminated_texts += [template.format("Raj", 1000 + i, 5) for i in range(n)]
        result_df = flag_contaminated(
            make_corpus(spark, list(enumerate(clean_texts + contaminated_texts))),
            make_benchmark(spark, enumerate(items)),
        )
        n_items = dict(
            result_df.filter("contaminated").select("text", "n_items").collect()
        )
        assert n_items == dict(zip(contaminated_texts, [1, 1, *[n] * n]))
    assert max_row_counts[200] <= 4 * max_row_counts[50]


def make_digit_free_text(seed: int, n_words: int) -> str:
    return prose(seed, n_words).translate(str.maketrans("0123456789", "bcdfghjklm"))


SLOT_VALUES = {
    "<name>": ["Ada", "Bo", "Cy", "Di"],
    "<number>": ["3", "14", "nine", "2.5"],
    "<unit>": ["km", "days", "kg"],
}
SLOT_BY_VALUE = {
    value: slot for slot, values in SLOT_VALUES.items() for value in values
}


def max_matched_words(item: list[str], doc: list[str]) -> int:
    """Count item words matched across all offsets, verbatim or by template, and return the larger count."""

    def find_matched_positions(words_match, is_valid) -> set[int]:
        positions = set()
        for offset in range(-len(item), len(doc)):
            pairs = [
                (pos, word, doc[pos + offset])
                for pos, word in enumerate(item)
                if 0 <= pos + offset < len(doc)
            ]
            runs = [
                list(run)
                for is_match, run in groupby(pairs, lambda pair: words_match(*pair[1:]))
                if is_match
            ]
            matches = [
                pair for run in runs if len(run) >= min(8, len(item)) for pair in run
            ]
            positions |= {pos for pos, _, _ in matches if is_valid(matches)}
        return positions

    def is_valid_substitution(matches) -> bool:
        slots = {pair[1:] for pair in matches if pair[1] in SLOT_BY_VALUE}
        non_numeric_values = [
            doc_word for word, doc_word in slots if SLOT_BY_VALUE[word] != "<number>"
        ]
        has_enough_literals = (
            sum(word not in SLOT_BY_VALUE for _, word, _ in matches)
            >= min(8, len(item)) // 2
        )
        return (
            has_enough_literals
            and len(dict(slots)) == len(slots)
            and len(set(non_numeric_values)) == len(non_numeric_values)
        )

    verbatim = find_matched_positions(str.__eq__, bool)
    return max(
        len(verbatim),
        len(
            find_matched_positions(
                lambda *words: len({SLOT_BY_VALUE.get(w, w) for w in words}) == 1,
                is_valid_substitution,
            )
        ),
    )


def test_results_for_perturbed_items_match_brute_force(spark):
    rng = random.Random(0)

    def make_sentence(n_words: int) -> list[str]:
        draws = (rng.random() for _ in range(n_words))
        return [
            (
                rng.choice([*SLOT_BY_VALUE])
                if draw < 0.3
                else make_digit_free_text(rng.random(), 1)
            )
            for draw in draws
        ]

    def perturb_item(item: list[str]) -> list[str]:
        substitutions = {
            old: new
            for values in SLOT_VALUES.values()
            for old, new in zip(values, rng.sample(values, len(values)))
        }
        mapping_choices = [substitutions] * 3 + [{}]
        words = [
            (rng.choice(mapping_choices) if rng.random() < 0.1 else substitutions).get(
                w, w
            )
            for w in item
        ]
        words = rng.choice([words, words, item])[
            rng.choice([0, 0, 2]) : rng.choice([None, None, -3])
        ]
        # Inserting a number breaks the match because it cannot be mistaken for a name.
        insert_pos = rng.randrange(2 * len(words))
        return words[:insert_pos] + ["14"] + words[insert_pos:]

    prefix = make_sentence(9)
    items = [
        rng.choice([prefix, []]) + make_sentence(rng.randint(7, 18)) for _ in range(25)
    ]
    docs = [perturb_item(rng.choice(items)) for _ in range(150)]
    texts = [
        list(enumerate(", ".join(words) for words in dataset))
        for dataset in (docs, items)
    ]
    actual = (
        flag_contaminated(make_corpus(spark, texts[0]), make_benchmark(spark, texts[1]))
        .orderBy("doc_id")
        .collect()
    )
    match_lengths = [
        [
            n
            for item in items
            if (n := max_matched_words(item, doc)) >= min(13, len(item))
        ]
        for doc in docs
    ]
    assert [(row.n_items, row.matched_tokens) for row in actual] == [
        (len(lengths), max(lengths, default=0)) for lengths in match_lengths
    ]
    assert 30 < sum(map(bool, match_lengths)) < 120


def test_empty_tables(spark):
    assert (
        flag_contaminated(make_corpus(spark, []), make_benchmark(spark)).collect() == []
    )
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, ORIGINAL_QUESTION)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, small_dir):
    items = [item.lower() for item in read_table(small_dir, "benchmark").text]
    texts = read_table(small_dir, "documents").set_index("doc_id").text.str.lower()
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_contamination(spark, small_dir).filter(
        "contaminated"
    )
    assert expected_ids and {row.doc_id for row in flagged_df.collect()} == expected_ids
