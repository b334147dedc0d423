"""Detect benchmark contamination, including copies with changed numbers, names and units, using built-in Spark functions.

Items and documents are tokenized twice: into lowercase words, and into *templates*, in which each number, name and unit
is replaced by a typed placeholder, or *slot*. Items that differ only in their slot values form a *family*. A *form* is
a token sequence to search for: either a family's template or the verbatim words of some of its items.

Matching token windows (n-grams) are found with a hash join. Only a form's rarer windows, its *seeds*, generate
candidate (document, form) pairs. The remaining windows cover too few words to be a leak on their own, so a question
stem shared by many items generates no candidates. Windows with the same offset between form and document define an
*alignment*, along which a template is then verified token by token.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.columns import (
    ROW_KEY,
    bind,
    stash_input_columns,
    select_keyed_texts,
    null_to_empty,
    restore_input_columns,
    row_key_columns,
    tokenize,
)
from riskweave.operators.joins import join_lookup
from riskweave.runtime import materialize

log = logging.getLogger(__name__)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()

# Units of length, weight, volume, time and currency: regular nouns that take a plural "s", then all other forms.
_UNIT_NAMES = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre milligram
    gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint quart gallon second minute hour day
    week month year cent dollar euro rupee degree""".split()
_UNINFLECTED_UNITS = "inch inches foot feet percent yen mm cm m km ft mi mg g kg oz lb lbs ml mph kph usd eur gbp".split()
UNITS = [*_UNIT_NAMES, *(f"{name}s" for name in _UNIT_NAMES), *_UNINFLECTED_UNITS]

# English words that often start a sentence and are not treated as names even when capitalized.
FUNCTION_WORDS = """a after all an and are as at because before but by can did do does each every find for from given he
    her his how i if in is it its let my no of on or our she since so some suppose that the their then there these they
    this to was we were what when where which while who why will with you your""".split()

_CJK_RANGE = r"\x{3040}-\x{9fff}"
_LETTER_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGE}]]"
_DIGITS_PATTERN = r"[0-9]+(?:[.,][0-9]+){0,8}"
# Matches a number, a single CJK character (these scripts do not use spaces), or a run of other letters.
_WORD_PATTERN = rf"{_DIGITS_PATTERN}|[{_CJK_RANGE}]|{_LETTER_PATTERN}+"

_NUMBER_WORD_PATTERN = rf"(?i:{'|'.join(NUMBER_WORDS)})(?!{_LETTER_PATTERN})"
_NUMERAL_PATTERN = rf"{_DIGITS_PATTERN}(?:(?: [0-9]+)?/[0-9]+)?(?: (?i:hundred|thousand|million|billion|dozen)(?!{_LETTER_PATTERN}))?"
_SPELLED_NUMBER_PATTERN = rf"{_NUMBER_WORD_PATTERN}(?:(?:[ -]|(?<=(?i:hundred|thousand)) and ){_NUMBER_WORD_PATTERN}){{1,8}}"
_NAME_PART_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?i:{'|'.join([*FUNCTION_WORDS, *NUMBER_WORDS])})(?!{_LETTER_PATTERN})){_LETTER_PATTERN}+"
# Like _WORD_PATTERN, but matches a fraction, compound number or multi-word name as a single token.
_VALUE_PATTERN = rf"{_NUMERAL_PATTERN}|(?=(?i:[otfsen][nwhoiel])){_SPELLED_NUMBER_PATTERN}|{_NAME_PART_PATTERN}(?:[ -]{_NAME_PART_PATTERN}){{0,3}}|{_WORD_PATTERN}"
_SENTENCE_END_PATTERN = r"[.:!?]\s|[\n。！？]"


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_matched: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return one row per row key and leaked item family in ``benchmark`` (``item_id``, ``text``).

    An item has leaked if matching runs of ``window`` tokens cover ``min_matched`` of its words, or all of a shorter
    item. Each row has the number of leaked items in the family (``n_items``) and the best match's ``item_id``,
    ``matched_tokens`` and ``reworded``, which is true if any slot values changed. An item with fewer than
    ``min_item_tokens`` words must match a whole line or sentence. Items with no words never match; their count is logged.

    Verbatim runs always count and are case-insensitive. Runs in a template alignment count if they contain half a
    window of literal words and substitute slots consistently: each value in the item always maps to the same
    replacement, and no two names or units share a replacement. Names are detected by mixed case, but within an alignment
    any word may replace a name. Cost scales with documents plus items, and with the number of pairs that share a seed.
    """
    items = materialize(_tokenize_items(benchmark))
    if n_empty_items := items.filter("size(words) = 0").count():
        log.warning(
            "%s benchmark items have no word and cannot be searched for", n_empty_items
        )
    variants = materialize(_build_item_variants(items, window, min_item_tokens))
    forms = materialize(_build_match_forms(variants, min_matched))
    index = materialize(_build_window_index(variants, forms, window))

    texts = select_keyed_texts(docs)
    windows = _hash_document_windows(
        texts,
        forms.select("is_template", "is_short", "width").distinct().collect(),
        window,
    )
    hits = materialize(
        join_lookup(windows, index.select("hash").distinct(), ["hash"]).distinct()
    )
    seed_matches = hits.join(index.filter("is_seed"), "hash")
    candidate_pairs = seed_matches.select(*ROW_KEY, "form").distinct()
    matches = seed_matches.unionByName(
        candidate_pairs.join(index.filter("NOT is_seed"), "form").join(
            hits, [*ROW_KEY, "hash"]
        )
    )
    matches = materialize(
        matches.withColumn("offset", F.col("start") - F.col("form_start"))
    )

    verbatim_matches = matches.filter("NOT is_template").selectExpr(
        *ROW_KEY, "form", "sequence(form_start, form_start + width - 1) AS places"
    )
    alignments = (
        matches.filter("is_template").select(*ROW_KEY, "form", "offset").distinct()
    )
    grouped_matches = verbatim_matches.unionByName(
        _verify_alignments(alignments, texts, forms)
    ).groupBy(*ROW_KEY, "form")
    # All positions in a group belong to one form, so the form's length bounds the aggregate size.
    coverage = grouped_matches.agg(
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places")
    )
    form_coverage = join_lookup(coverage, forms.drop("kinds", "pattern"), ["form"])
    leaks = form_coverage.withColumn(
        "matched", _count_covered_words(F.col("places"))
    ).filter("matched >= needed")
    families = leaks.groupBy(*ROW_KEY, "family").agg(
        F.expr(
            "greatest(sum(IF(is_template, n_items, 0)), sum(IF(is_template, 0, n_items))) AS n_items"
        ),
        F.expr("min(struct(-matched AS rank, is_template, item_id)) AS best"),
    )
    return families.selectExpr(
        *ROW_KEY,
        "best.item_id",
        "n_items",
        "-best.rank AS matched_tokens",
        "best.is_template AS reworded",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the longest leak's ``item_id``, ``matched_tokens`` and ``reworded``.

    Ties are broken by the smallest item id. Each row is evaluated on its own text, so duplicate rows get the same result
    and null or empty texts are never flagged. ``options`` are passed to :func:`find_benchmark_leaks`.
    """
    longest_leak = F.min(
        F.struct((-F.col("matched_tokens")).alias("rank"), "item_id", "reworded")
    )
    leaks = find_benchmark_leaks(docs, benchmark, **options).groupBy(ROW_KEY)
    leak_summary = leaks.agg(
        F.sum("n_items").alias("n_items"), longest_leak.alias("longest")
    )
    return restore_input_columns(
        join_lookup(
            stash_input_columns(docs, *row_key_columns()), leak_summary, ROW_KEY, "left"
        ),
        docs,
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.zeroifnull("n_items"),
        item_id=F.col("longest.item_id"),
        matched_tokens=F.zeroifnull(-F.col("longest.rank")),
        reworded=F.col("longest.reworded").eqNullSafe(True),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag and return the rest unchanged."""
    contaminated_keys = (
        find_benchmark_leaks(docs, benchmark, **options).select(ROW_KEY).distinct()
    )
    return restore_input_columns(
        join_lookup(
            stash_input_columns(docs, *row_key_columns()),
            contaminated_keys,
            ROW_KEY,
            "left_anti",
        ),
        docs,
    )


def _tokenize_words(text: Column | str) -> Column:
    return tokenize(F.lower(text), _WORD_PATTERN)


def _tokenize_values(text: Column | str) -> Column:
    return F.transform(tokenize(text, _VALUE_PATTERN), lambda value: F.lower(value))


def _to_template(text: Column | str) -> Column:
    def to_template_token(value: Column) -> Column:
        lower = F.lower(value)
        first_word = F.substring_index(F.substring_index(lower, " ", 1), "-", 1)
        return (
            F.when((value < ":") | first_word.isin(NUMBER_WORDS), NUMBER)
            .when(lower.isin(UNITS), UNIT)
            .when(
                (value != lower)
                & (value != F.upper(value))
                & ~lower.isin(FUNCTION_WORDS),
                NAME,
            )
            .otherwise(lower)
        )

    return F.transform(tokenize(text, _VALUE_PATTERN), to_template_token)


def _is_placeholder(kind: Column) -> Column:
    return kind.startswith("<")


def _count_literals(kinds: Column) -> Column:
    return F.size(F.filter(kinds, lambda kind: ~_is_placeholder(kind)))


def _count_covered_words(positions: Column) -> Column:
    """Count the item words covered by the given token positions of a form."""
    return F.aggregate(
        positions, F.lit(0), lambda acc, position: acc + F.element_at("sizes", position)
    )


def _tokenize_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize the items. ``pattern`` assigns equal values the same index, and ``sizes`` holds each value's word count."""
    distinct_items = benchmark.select(
        "item_id", null_to_empty("text").alias("text")
    ).distinct()
    tokenized = distinct_items.withColumns(
        {
            "words": _tokenize_words("text"),
            "values": _tokenize_values("text"),
            "template": _to_template("text"),
        }
    )
    pattern = bind(
        F.col("values"),
        lambda values: F.transform(
            values, lambda value: F.array_position(values, value)
        ),
    )
    sizes = F.transform(
        "values", lambda value: F.regexp_count(value, F.lit(_WORD_PATTERN))
    )
    annotated = tokenized.withColumns({"pattern": pattern, "sizes": sizes})
    return annotated.withColumn(
        "family", F.xxhash64("template", "pattern", "sizes")
    ).drop("text")


def _build_item_variants(items: DataFrame, window: int, min_tokens: int) -> DataFrame:
    """Return a verbatim variant of each item, plus a template variant if it has slots and is long enough.

    A template's ``spellings`` include a second version that keeps the item's original names, because names in an
    all-lowercase or all-uppercase copy are tokenized as ordinary words.
    """
    verbatim = items.filter("size(words) > 0").selectExpr(
        *(
            "item_id",
            "family",
            "false AS is_template",
            "words AS kinds",
            "array(words) AS spellings",
            "pattern",
        ),
        "array_repeat(1, size(words)) AS sizes",
    )
    template_with_names = (
        f"zip_with(template, values, (kind, value) -> IF(kind = '{NAME}', value, kind))"
    )
    templates = items.filter(
        f"template != words AND size(template) >= {min_tokens}"
    ).selectExpr(
        "item_id",
        "family",
        "true",
        "template",
        f"array_distinct(array(template, {template_with_names}))",
        "pattern",
        "sizes",
    )
    return verbatim.union(templates).selectExpr(
        "*",
        "xxhash64(family, is_template, kinds) AS form",
        f"size(kinds) < {min_tokens} AS is_short",
        f"IF(is_short, size(kinds), least(size(kinds), {window})) AS width",
    )


def _build_match_forms(variants: DataFrame, min_matched: int) -> DataFrame:
    group_columns = variants.drop("item_id", "spellings").columns
    forms = variants.groupBy(group_columns).agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("n_items")
    )
    return forms.withColumn(
        "needed",
        F.least(
            _count_covered_words(F.expr("sequence(1, size(kinds))")), F.lit(min_matched)
        ),
    )


def _with_windows(streams: DataFrame, max_width: int) -> DataFrame:
    """Explode each ``stream`` into one row per sliding window of ``width`` tokens, with its ``start`` and ``hash``."""
    window_tokens = (
        F.expr(f"IF({i} < width, get(stream, start + {i - 1}), '')")
        for i in range(max_width)
    )
    exploded = streams.withColumn(
        "start", F.expr("explode(sequence(1, greatest(size(stream) - width + 1, 1)))")
    )
    return exploded.withColumn(
        "hash", F.xxhash64("is_template", "width", *window_tokens)
    )


def _build_window_index(
    variants: DataFrame, forms: DataFrame, window: int
) -> DataFrame:
    """Index the windows of all forms and mark the seeds.

    Windows that contain only slots would match any table of values, so they are only checked through alignments.
    """
    windows = _with_windows(
        variants.withColumn("stream", F.explode("spellings")), window
    ).select(
        *("form", "is_template", "width", F.col("start").alias("form_start")),
        F.expr("IF(is_short, xxhash64(stream), hash) AS hash"),
        _count_literals(F.slice("kinds", "start", "width")).alias("n_literals"),
    )
    windows = materialize(windows.filter("n_literals > 0").distinct())
    shared_hashes = (
        windows.groupBy("hash")
        .agg(F.count("*").alias("n_sharing"))
        .filter("n_sharing > 1")
    )
    # A window with two literal words has indexed neighbours, so any longer run through it includes a seed.
    common_windows = join_lookup(
        windows.filter("n_literals > 1"), shared_hashes, ["hash"]
    ).groupBy("form")
    starts_by_frequency = F.expr(
        "sort_array(collect_list(struct(-n_sharing, form_start))).form_start AS common"
    )

    def append_if_below_threshold(acc: Column, start: Column) -> Column:
        extended = F.array_append(acc, start)
        positions = F.flatten(
            F.transform(
                extended, lambda first: F.sequence(first, first + F.col("width") - 1)
            )
        )
        return F.when(
            _count_covered_words(F.array_distinct(positions)) < F.col("needed"),
            extended,
        ).otherwise(acc)

    non_seed_starts = F.aggregate(
        "common", F.array().cast("array<int>"), append_if_below_threshold
    ).alias("spared")
    annotated = windows.join(
        common_windows.agg(starts_by_frequency)
        .join(forms, "form")
        .select("form", non_seed_starts),
        "form",
        "left",
    )
    return annotated.withColumn(
        "is_seed", F.expr("array_contains(spared, form_start) IS NOT TRUE")
    ).drop("spared")


def _hash_document_windows(
    texts: DataFrame, window_specs: Sequence[tuple[bool, bool, int]], window: int
) -> DataFrame:
    """Return the ``hash`` and ``start`` of every document window for each (is_template, is_short, width) spec."""
    sliding_specs = sorted(
        (is_template, width)
        for is_template, is_short, width in window_specs
        if not is_short
    ) or [(False, window)]
    streams = (
        F.struct(
            F.lit(is_template).alias("is_template"),
            F.lit(
                [
                    width
                    for spec_is_template, width in sliding_specs
                    if spec_is_template == is_template
                ]
            ).alias("widths"),
            (_to_template if is_template else _tokenize_words)("text").alias("stream"),
        )
        for is_template in dict(sliding_specs)
    )
    tokenized = texts.select(*ROW_KEY, F.inline_outer(F.array(*streams))).withColumn(
        "width", F.explode_outer("widths")
    )
    windows = _with_windows(tokenized, window).select(*ROW_KEY, "hash", "start")
    if not any(is_short for _, is_short, _ in window_specs):
        return windows
    segments = texts.withColumn(
        "part",
        F.explode(
            F.array_union(F.split("text", "\n"), F.split("text", _SENTENCE_END_PATTERN))
        ),
    )
    return windows.union(
        segments.select(*ROW_KEY, F.xxhash64(_tokenize_words("part")), F.lit(1))
    )


def _verify_alignments(
    alignments: DataFrame, texts: DataFrame, forms: DataFrame
) -> DataFrame:
    """Return the template positions (``places``) each alignment covers. Only candidates are re-tokenized, once each."""

    def slice_at_offset(column: str) -> Column:
        slice_expr = (
            f"slice({column}, greatest(offset, 0) + 1, n_places + least(offset, 0))"
        )
        return F.expr(
            f"concat(array_repeat('', greatest(-offset, 0)), {slice_expr}) AS {column}"
        )

    candidate_docs = join_lookup(
        texts, alignments.select(ROW_KEY).distinct(), ROW_KEY
    ).dropDuplicates(ROW_KEY)
    tokenized = candidate_docs.select(
        *ROW_KEY,
        _tokenize_values("text").alias("found"),
        _to_template("text").alias("found_kind"),
    )
    alignments_with_length = join_lookup(
        alignments, forms.select("form", F.size("kinds").alias("n_places")), ["form"]
    )
    doc_alignments = tokenized.join(alignments_with_length.hint("merge"), ROW_KEY)
    passages = doc_alignments.select(
        *ROW_KEY, "form", slice_at_offset("found"), slice_at_offset("found_kind")
    )
    templates = forms.filter("is_template").selectExpr(
        "form", "width", "kinds AS kind", "pattern AS expected"
    )
    aligned = join_lookup(passages, templates, ["form"]).withColumn(
        "place", F.expr("sequence(1, size(kind))")
    )
    paired = aligned.withColumn(
        "pairs", F.arrays_zip("place", "kind", "expected", "found_kind", "found")
    )

    def get_verified_positions(pairs: Column) -> Column:
        slots = F.filter(pairs, lambda pair: _is_placeholder(pair["kind"]))
        substitutions = F.transform(
            slots, lambda slot: slot.dropFields("place", "found_kind")
        )
        has_enough_literals = 2 * _count_literals(pairs["kind"]) + 1 >= F.col("width")
        return F.when(
            has_enough_literals
            & bind(F.array_distinct(substitutions), _is_consistent_substitution),
            pairs["place"],
        )

    # Try both strict and lenient name matching: if a copy ends just before a name, the document's next word
    # must not invalidate the strict match.
    positions_by_mode = F.array(
        *(
            bind(
                _filter_matching_runs(F.col("pairs"), lenient_names),
                get_verified_positions,
            )
            for lenient_names in (False, True)
        )
    )
    return paired.select(*ROW_KEY, "form", F.explode(positions_by_mode).alias("places"))


def _filter_matching_runs(pairs: Column, lenient_names: bool) -> Column:
    """Keep the token pairs in runs of at least ``width`` consecutive matches on word or slot type."""

    def is_mismatch(pair: Column) -> Column:
        could_be_name = (
            (pair["kind"] == NAME)
            & (pair["found"] != "")
            & (pair["found_kind"] != NUMBER)
        )
        is_match = pair["kind"].isin(
            pair["found"], pair["found_kind"]
        ) | could_be_name & F.lit(lenient_names)
        return ~is_match.eqNullSafe(True)

    def slice_run(prev_mismatch: Column, next_mismatch: Column) -> Column:
        return F.when(
            next_mismatch - prev_mismatch > F.col("width"),
            F.slice(pairs, prev_mismatch + 1, next_mismatch - prev_mismatch - 1),
        )

    mismatch_positions = F.filter(pairs, is_mismatch)["place"]
    runs = F.zip_with(
        F.array_prepend(mismatch_positions, 0),
        F.array_append(mismatch_positions, F.size(pairs) + 1),
        slice_run,
    )
    return F.flatten(F.array_compact(runs))


def _is_consistent_substitution(slots: Column) -> Column:
    non_numeric_slots = F.filter(slots, lambda slot: slot["kind"] != NUMBER)
    has_single_replacement = F.size(F.array_distinct(slots["expected"])) == F.size(
        slots
    )
    return has_single_replacement & (
        F.size(F.array_distinct(non_numeric_slots["found"]))
        == F.size(non_numeric_slots)
    )
