"""Feature definitions: the application block, five history blocks, and the joins that assemble them.

Each block has one row per applicant. Its fixed columns need no fitting, so jobs that use only
those get a single lazy plan, from which Catalyst prunes unused aggregates. The level (one-hot)
columns depend on a :class:`Vocabulary` fitted on the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskweave.functions.scalars import (
    non_finite_to_null,
    positive_part,
    quote_identifier,
    safe_divide,
    sentinel_to_null,
)
from riskweave.operators.aggregate import (
    Rollup,
    aggregate_join,
    statistics_for_numeric_columns,
    roll_up,
)
from riskweave.operators.columns import (
    double_array_sql,
    replace_nan_with_null,
    replace_non_finite_with_null,
    double_columns,
    exclude_value,
    string_columns,
    with_expressions,
)
from riskweave.operators.encode import OrdinalEncoding, Vocabulary
from riskweave.operators.joins import join_blocks
from riskweave.operators.roles import FeatureRoles, find_binary_columns
from riskweave.runtime import run_in_parallel, spread
from riskweave.sources.tables import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    CREDIT_TABLES,
    NON_FEATURE_COLUMNS,
    TARGET,
    InputTables,
    require_columns,
)

EMPTY_VOCABULARY = Vocabulary({})

# Sentinel value meaning "not applicable" in day-count columns.
SENTINEL_DAYS = 365243
UNKNOWN_GENDER = "XNA"
PAYMENT_PLAN_COLUMN = "num_instalment_version"
ORDINAL_ENCODED_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")

# Numerator and denominator columns of each application ratio.
APPLICATION_RATIOS = {
    "days_employed_perc": ("days_employed", "days_birth"),
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}

# Aggregations for each history table; the production models depend on these.
BUREAU_MONTH_STATISTICS = {"months_balance": ("min", "max", "size")}
BUREAU_STATISTICS = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}
PREVIOUS_STATISTICS = {
    "amt_annuity": ("min", "max", "mean"),
    "amt_application": ("min", "max", "mean"),
    "amt_credit": ("min", "max", "mean"),
    "app_credit_perc": ("min", "max", "mean", "var"),
    "amt_down_payment": ("min", "max", "mean"),
    "amt_goods_price": ("min", "max", "mean"),
    "hour_appr_process_start": ("min", "max", "mean"),
    "rate_down_payment": ("min", "max", "mean"),
    "days_decision": ("min", "max", "mean"),
    "cnt_payment": ("mean", "sum"),
}
POS_STATISTICS = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}
PAYMENT_STATISTICS = {
    "num_instalment_version": ("nunique",),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_perc": ("max", "mean", "sum", "var"),
    "payment_diff": ("max", "mean", "sum", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}
CARD_STATISTICS = ("min", "max", "mean", "sum", "var")

_RATIO_INPUTS = sorted({name for pair in APPLICATION_RATIOS.values() for name in pair})
_BUREAU_INPUTS = [
    name for name in BUREAU_STATISTICS if not name.startswith("months_balance")
]
_PREVIOUS_INPUTS = [name for name in PREVIOUS_STATISTICS if name != "app_credit_perc"]

# Required numeric and string columns for each table.
_REQUIRED_COLUMNS = {
    "application_train": (
        [APPLICANT_ID, TARGET, *_RATIO_INPUTS],
        ORDINAL_ENCODED_COLUMNS,
    ),
    "application_test": ([APPLICANT_ID, *_RATIO_INPUTS], ORDINAL_ENCODED_COLUMNS),
    "bureau": ([APPLICANT_ID, "sk_id_bureau", *_BUREAU_INPUTS], ["credit_active"]),
    "bureau_balance": (["sk_id_bureau", *BUREAU_MONTH_STATISTICS], []),
    "previous_application": (
        [APPLICANT_ID, *_PREVIOUS_INPUTS],
        ["name_contract_status"],
    ),
    "pos_cash_balance": ([APPLICANT_ID, *POS_STATISTICS], []),
    "installments_payments": (
        [
            APPLICANT_ID,
            PAYMENT_PLAN_COLUMN,
            "days_instalment",
            "days_entry_payment",
            "amt_instalment",
            "amt_payment",
        ],
        [],
    ),
    "credit_card_balance": ([APPLICANT_ID], []),
}


def load_validated_table(tables: InputTables, table: str) -> DataFrame:
    """Load a credit table and validate that its schema has the columns the feature blocks require."""
    require_columns(tables[table], table, *_REQUIRED_COLUMNS[table])
    return tables[table]


def validate_inputs(tables: InputTables, names: Sequence[str] = CREDIT_TABLES) -> None:
    """Load the tables in parallel and validate their schemas."""
    run_in_parallel(
        tables.spark, [partial(load_validated_table, tables, name) for name in names]
    )


@dataclass(frozen=True)
class EncodingSettings:
    """Whether to encode null as a separate level in each kind of table, and whether to keep unknown-gender rows."""

    missing_level_in_history: bool = True
    missing_level_in_applications: bool = False
    keep_unknown_gender: bool = False


class FeatureBlock(NamedTuple):
    """A feature table with one row per applicant, and the names of its vocabulary-dependent columns."""

    table: DataFrame
    level_columns: list[str]

    @property
    def fixed_columns(self) -> list[str]:
        levels = set(self.level_columns)
        return [name for name in self.table.columns if name not in levels]


def _aggregate_history(
    df: DataFrame, fixed_rollups: Sequence[Rollup], *level_rollups: Rollup
) -> FeatureBlock:
    level_columns = [name for rollup in level_rollups for name, _, _ in rollup.terms]
    return FeatureBlock(
        roll_up(df, APPLICANT_ID, *fixed_rollups, *level_rollups), level_columns
    )


def _indicator_rollup(
    prefix: str, levels: Vocabulary, statistics: Sequence[str] = ("mean",)
) -> Rollup:
    return Rollup(prefix, dict.fromkeys(levels.names, statistics), indicators=True)


def build_bureau_block(
    credits: DataFrame,
    months: DataFrame,
    credit_levels: Vocabulary = EMPTY_VOCABULARY,
    month_levels: Vocabulary = EMPTY_VOCABULARY,
) -> FeatureBlock:
    """Aggregate all, active and closed credits at other lenders, after rolling up their monthly balances."""
    credit_rollups = [
        Rollup("", BUREAU_MONTH_STATISTICS),
        _indicator_rollup("", month_levels),
    ]
    joined_df = aggregate_join(
        credits, month_levels.encode(months), "sk_id_bureau", *credit_rollups
    )
    fixed_rollups = [
        Rollup("buro_", BUREAU_STATISTICS),
        Rollup("active_", BUREAU_STATISTICS, where="credit_active = 'Active'"),
        Rollup("closed_", BUREAU_STATISTICS, where="credit_active = 'Closed'"),
    ]
    month_level_rollup = Rollup(
        "buro_", {f"{name}_mean": "mean" for name in month_levels.names}
    )
    encoded_df = credit_levels.encode(joined_df, keep=True)
    return _aggregate_history(
        encoded_df,
        fixed_rollups,
        _indicator_rollup("buro_", credit_levels),
        month_level_rollup,
    )


def build_previous_block(
    applications: DataFrame, levels: Vocabulary = EMPTY_VOCABULARY
) -> FeatureBlock:
    """Aggregate all, approved and refused previous applications to this lender."""
    df = with_expressions(
        applications, {"app_credit_perc": safe_divide("amt_application", "amt_credit")}
    )
    fixed_rollups = [
        Rollup("prev_", PREVIOUS_STATISTICS),
        Rollup(
            "approved_", PREVIOUS_STATISTICS, where="name_contract_status = 'Approved'"
        ),
        Rollup(
            "refused_", PREVIOUS_STATISTICS, where="name_contract_status = 'Refused'"
        ),
    ]
    return _aggregate_history(
        levels.encode(df, keep=True), fixed_rollups, _indicator_rollup("prev_", levels)
    )


def build_pos_block(
    balances: DataFrame, levels: Vocabulary = EMPTY_VOCABULARY
) -> FeatureBlock:
    """Aggregate monthly delinquency on point-of-sale and cash loans."""
    fixed_rollup = Rollup("pos_", POS_STATISTICS, count=True)
    return _aggregate_history(
        levels.encode(balances), [fixed_rollup], _indicator_rollup("pos_", levels)
    )


def with_payment_metrics(payments: DataFrame) -> DataFrame:
    """Add each payment's ratio to the amount due, shortfall, days past due and days before due."""
    metric_exprs = {
        "payment_perc": safe_divide("amt_payment", "amt_instalment"),
        "payment_diff": "double(amt_instalment - amt_payment)",
        "dpd": positive_part("days_entry_payment - days_instalment"),
        "dbd": positive_part("days_instalment - days_entry_payment"),
    }
    return with_expressions(payments, metric_exprs)


def build_installment_block(
    payments: DataFrame, levels: Vocabulary = EMPTY_VOCABULARY
) -> FeatureBlock:
    """Aggregate the amounts, shortfalls and timeliness of installment payments."""
    fixed_rollup = Rollup("instal_", PAYMENT_STATISTICS, count=True)
    df = with_payment_metrics(levels.encode(payments))
    return _aggregate_history(df, [fixed_rollup], _indicator_rollup("instal_", levels))


def build_card_block(
    balances: DataFrame, levels: Vocabulary = EMPTY_VOCABULARY
) -> FeatureBlock:
    """Compute ``CARD_STATISTICS`` for every numeric feature column of the monthly credit card balances."""
    fixed_rollup = Rollup(
        "cc_",
        statistics_for_numeric_columns(
            balances, CARD_STATISTICS, without=NON_FEATURE_COLUMNS
        ),
        count=True,
    )
    return _aggregate_history(
        levels.encode(balances),
        [fixed_rollup],
        _indicator_rollup("cc_", levels, CARD_STATISTICS),
    )


# Each history block's builder and input tables, in feature table order.
HISTORY_BLOCKS = {
    "bureau": (build_bureau_block, ("bureau", "bureau_balance")),
    "previous": (build_previous_block, ("previous_application",)),
    "pos": (build_pos_block, ("pos_cash_balance",)),
    "installment": (build_installment_block, ("installments_payments",)),
    "card": (build_card_block, ("credit_card_balance",)),
}


def fit_history_vocabularies(
    tables: InputTables, names: Sequence[str], settings: EncodingSettings
) -> dict[str, Vocabulary]:
    """Fit a vocabulary for each history table in parallel."""
    fit_tasks = [
        partial(
            Vocabulary.fit,
            tables[name],
            missing_level=settings.missing_level_in_history,
        )
        for name in names
    ]
    return dict(zip(names, run_in_parallel(tables.spark, fit_tasks), strict=True))


def build_history_block(
    tables: InputTables, block: str, levels: Mapping[str, Vocabulary] | None = None
) -> FeatureBlock:
    """Build one of ``HISTORY_BLOCKS``, with level columns if its tables' vocabularies are given."""
    builder, table_names = HISTORY_BLOCKS[block]
    return builder(
        *(load_validated_table(tables, name) for name in table_names),
        *(levels[name] for name in table_names if levels),
    )


def filter_eligible_applications(
    applications: DataFrame, keep_unknown_gender: bool = False
) -> DataFrame:
    """Drop applications with unknown gender unless ``keep_unknown_gender`` is set. Null genders are always kept."""
    return (
        applications
        if keep_unknown_gender
        else exclude_value(applications, "code_gender", UNKNOWN_GENDER)
    )


def with_application_ratios(applications: DataFrame) -> DataFrame:
    """Replace NaN and the employment sentinel with null, then add the ratios. Zero denominators yield infinities."""
    sentinel_exprs = {"days_employed": sentinel_to_null("days_employed", SENTINEL_DAYS)}
    cleaned_df = with_expressions(replace_nan_with_null(applications), sentinel_exprs)
    return with_expressions(
        cleaned_df,
        {name: safe_divide(*operands) for name, operands in APPLICATION_RATIOS.items()},
    )


@dataclass(frozen=True)
class ApplicationEncoding:
    """Ordinal and one-hot encodings of the categorical application columns, and the columns that are already binary."""

    codes: OrdinalEncoding
    levels: Vocabulary
    flags: list[str]
    keep_unknown_gender: bool = False

    @classmethod
    def fit(
        cls, tables: InputTables, settings: EncodingSettings = EncodingSettings()
    ) -> ApplicationEncoding:
        validate_inputs(tables, APPLICATION_TABLES)
        filter_eligible = partial(
            filter_eligible_applications,
            keep_unknown_gender=settings.keep_unknown_gender,
        )
        eligible_df = filter_eligible(tables.applications())
        one_hot_columns = string_columns(eligible_df, without=ORDINAL_ENCODED_COLUMNS)
        fit_tasks = [
            *(
                partial(
                    OrdinalEncoding.fit,
                    filter_eligible(tables[name]),
                    ORDINAL_ENCODED_COLUMNS,
                    [APPLICANT_ID],
                )
                for name in APPLICATION_TABLES
            ),
            partial(
                Vocabulary.fit,
                eligible_df,
                one_hot_columns,
                settings.missing_level_in_applications,
            ),
            partial(find_binary_columns, eligible_df, without=NON_FEATURE_COLUMNS),
        ]
        training_codes, scoring_codes, levels, flags = run_in_parallel(
            tables.spark, fit_tasks
        )
        return cls(
            training_codes.then(scoring_codes),
            levels,
            flags,
            settings.keep_unknown_gender,
        )

    @classmethod
    def from_json(cls, data: Mapping) -> ApplicationEncoding:
        return cls(
            **{
                **data,
                "codes": OrdinalEncoding(**data["codes"]),
                "levels": Vocabulary(**data["levels"]),
            }
        )

    def block(self, applications: DataFrame) -> FeatureBlock:
        """Build the base feature block from the eligible applications."""
        df = self.codes.encode(
            with_application_ratios(
                filter_eligible_applications(applications, self.keep_unknown_gender)
            )
        )
        return FeatureBlock(self.levels.encode(df), self.levels.names)

    def roles(self, columns: Sequence[str]) -> FeatureRoles:
        """Classify codes, flags and indicators as categorical, and all other features in ``columns`` as numeric."""
        categorical = [*self.codes.levels, *self.flags, *self.levels.names]
        excluded = {*categorical, *NON_FEATURE_COLUMNS}
        indicators = {
            name: f"{column}_{level}" for name, column, level in self.levels.indicators
        }
        return FeatureRoles(
            [name for name in columns if name not in excluded], categorical, indicators
        )


def _build_fixed_blocks(
    applications: DataFrame, tables: InputTables
) -> list[FeatureBlock]:
    history_blocks = run_in_parallel(
        tables.spark,
        [partial(build_history_block, tables, name) for name in HISTORY_BLOCKS],
    )
    return [
        FeatureBlock(
            with_application_ratios(filter_eligible_applications(applications)), []
        ),
        *history_blocks,
    ]


def join_history(applications: DataFrame, tables: InputTables) -> DataFrame:
    """Return eligible applications with their ratios and fixed history columns, for jobs that read few columns."""
    base_df, *history_dfs = (
        block.table for block in _build_fixed_blocks(applications, tables)
    )
    return join_blocks(base_df, history_dfs, APPLICANT_ID)


def assemble_double_features(
    applications: DataFrame, tables: InputTables
) -> tuple[DataFrame, list[str]]:
    """Return the target with a ``values`` array of all double columns of :func:`join_history`, and their names.

    Infinite values are not removed.
    """
    base_df, *history_dfs = (
        block.table
        for block in _build_fixed_blocks(spread(applications, APPLICANT_ID), tables)
    )
    joined_df, columns_by_array = _join_packed_blocks(base_df, history_dfs)
    padded_exprs = (
        f"coalesce({array}, array_repeat(double(NULL), {len(names)}))"
        for array, names in columns_by_array.items()
    )
    values_expr = f"concat({double_array_sql(double_columns(base_df))}, {', '.join(padded_exprs)}) AS values"
    return joined_df.selectExpr(TARGET, values_expr), [
        name for df in (base_df, *history_dfs) for name in double_columns(df)
    ]


def encode_features(
    tables: InputTables,
    applications: DataFrame,
    encoding: ApplicationEncoding,
    levels: Mapping[str, Vocabulary],
) -> FeatureBlock:
    """Join all six blocks, including level columns. Fixed columns come first, and infinities become null."""
    build_tasks = [
        partial(build_history_block, tables, name, levels) for name in HISTORY_BLOCKS
    ]
    blocks = run_in_parallel(
        tables.spark,
        [partial(encoding.block, spread(applications, APPLICANT_ID)), *build_tasks],
    )
    base_df, *history_dfs = (block.table for block in blocks)
    joined_df, columns_by_array = _join_packed_blocks(
        replace_non_finite_with_null(base_df), history_dfs, only_finite=True
    )
    unpack_exprs = {
        name: f"{array}[{i}]"
        for array, names in columns_by_array.items()
        for i, name in enumerate(names)
    }
    level_columns = [name for block in blocks for name in block.level_columns]
    column_order = [
        *dict.fromkeys(name for block in blocks for name in block.fixed_columns),
        *level_columns,
    ]
    return FeatureBlock(
        joined_df.selectExpr(
            *(
                f"{unpack_exprs.get(n, quote_identifier(n))} AS {quote_identifier(n)}"
                for n in column_order
            )
        ),
        level_columns,
    )


def _join_packed_blocks(
    base_df: DataFrame, history_dfs: Sequence[DataFrame], only_finite: bool = False
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Join history blocks with each block's double columns packed into an array; also return each array's columns.

    Spark generates and runs code per column at every join, but copies an array as contiguous bytes.
    ``base_df`` stays unpacked so that its filters can still be pushed down to the scan.
    """
    columns_by_array = {
        f"_block_{i}": double_columns(block) for i, block in enumerate(history_dfs)
    }

    def pack(block: DataFrame, array: str) -> DataFrame:
        passthrough_columns = (
            quote_identifier(name)
            for name in block.columns
            if name not in columns_by_array[array]
        )
        values_expr = double_array_sql(columns_by_array[array])
        array_expr = (
            f"transform({values_expr}, x -> {non_finite_to_null('x')})"
            if only_finite
            else values_expr
        )
        return block.selectExpr(*passthrough_columns, f"{array_expr} AS {array}")

    return (
        join_blocks(base_df, map(pack, history_dfs, columns_by_array), APPLICANT_ID),
        columns_by_array,
    )
