"""Precompute the credit dashboard's tables so that it only needs row lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.scalars import quote_identifier
from riskweave.learning import explain
from riskweave.learning.metrics import DEFAULT_THRESHOLD
from riskweave.learning.trees import Ensemble
from riskweave.operators.anova import box_plot_statistics, one_way_anova_tests
from riskweave.operators.columns import (
    unpivot_columns,
    numeric_columns,
    slot_lookup_sql,
    string_columns,
)
from riskweave.operators.contingency import chi_square_tests
from riskweave.operators.correlation import histograms, pearson_fits
from riskweave.operators.encode import fill_missing_level_sql
from riskweave.operators.ranks import with_rank
from riskweave.plans.blocks import APPLICATION_RATIOS, join_history
from riskweave.plans.scoring import FULL_MODEL
from riskweave.runtime import run_in_parallel, create_local_df, spread
from riskweave.sources.outputs import OutputStore
from riskweave.sources.tables import (
    APPLICANT_ID,
    NON_FEATURE_COLUMNS,
    TARGET,
    InputTables,
)

# Source records of the history features, keyed by feature name prefix.
_HISTORY_DESCRIPTIONS = {
    "buro": "all credits at other lenders",
    "active": "active credits at other lenders",
    "closed": "closed credits at other lenders",
    "prev": "all earlier applications",
    "approved": "approved earlier applications",
    "refused": "refused earlier applications",
    "pos": "monthly shop and cash loan balances",
    "instal": "instalment payments",
    "cc": "monthly card balances",
}
_STATISTIC_DESCRIPTIONS = {
    "min": "Smallest",
    "max": "Largest",
    "mean": "Mean",
    "sum": "Total",
    "var": "Sample variance of",
    "size": "Number of rows with or without",
    "nunique": "Number of distinct",
}


def _build_feature_dictionary(
    features: DataFrame, application_columns: Sequence[str], model: Ensemble
) -> DataFrame:
    numeric_features = set(numeric_columns(features))

    def describe_feature(name: str) -> str:
        if name in application_columns:
            return "As stated on the application"
        if name in APPLICATION_RATIOS:
            return " divided by ".join(APPLICATION_RATIOS[name])
        prefix, *column_parts, statistic = name.split("_")
        if not column_parts:
            return f"Number of {_HISTORY_DESCRIPTIONS[prefix]}"
        return f"{_STATISTIC_DESCRIPTIONS[statistic]} {'_'.join(column_parts)} over {_HISTORY_DESCRIPTIONS[prefix]}"

    entries = (
        {
            "feature": name,
            "numeric": name in numeric_features,
            "in_model": name in model.features,
            "meaning": describe_feature(name),
        }
        for name in features.columns
        if name not in NON_FEATURE_COLUMNS
    )
    return create_local_df(
        features.sparkSession,
        entries,
        "feature string, numeric boolean, in_model boolean, meaning string",
    )


def _build_decisions(scores_df: DataFrame) -> DataFrame:
    columns = APPLICANT_ID, TARGET, "target_prob", "predicted"
    ranked_df = with_rank(
        scores_df.select(*columns), [], [F.desc("target_prob"), APPLICANT_ID], "place"
    )
    return ranked_df.selectExpr(
        *columns,
        "IF(predicted = 1, 'refuse', 'grant') AS decision",
        "place + 1 AS risk_rank",
    )


def _score_box_plot_statistics(
    scores_df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute score box plot statistics per level of each categorical column, as a baseline for each applicant."""
    unpivoted_df = unpivot_columns(
        scores_df, categorical_cols, ["target_prob"], fill_missing_level_sql
    )
    category_expr = f"struct({slot_lookup_sql(categorical_cols, 'STRING')} AS column_name, value AS level) AS category"
    stats_df = box_plot_statistics(
        unpivoted_df.selectExpr(category_expr, "target_prob AS value")
    )
    return stats_df.select("category.*", *stats_df.drop("category").columns)


def _top_attributions(attributions_df: DataFrame, n_reasons: int) -> DataFrame:
    """Return each applicant's top ``n_reasons`` attributions by absolute value.

    An applicant has one attribution per model feature, so ``collect_list`` is bounded by the feature count.
    """
    sorted_reasons = F.expr(
        "sort_array(collect_list(struct(-abs(attribution), feature, value, attribution))) AS reasons"
    )
    return (
        attributions_df.groupBy(APPLICANT_ID, "base_value", "margin")
        .agg(sorted_reasons)
        .selectExpr(
            APPLICANT_ID,
            "base_value",
            "margin",
            *(
                f"get(reasons, {index}).{field} AS reason_{index + 1}_{field}"
                for index in range(n_reasons)
                for field in ("feature", "value", "attribution")
            ),
        )
    )


def applicant_dashboard_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = FULL_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
    n_reasons: int = 3,
    n_viewed: int = 8,
) -> DataFrame:
    """Precompute each applicant's score, decision and explanation, the bivariate views and the feature dictionary.

    Returns one row per applicant, with the risk rank and top feature attributions. The bivariate views
    cover the score, the ``n_viewed`` most influential features and the categorical application columns.
    """
    tables = InputTables(spark, input_dir)
    applications_df = tables.applications()
    model = Ensemble.load(tables["model_trees"], model_name)
    features_df = join_history(applications_df, tables)
    categorical_cols = string_columns(applications_df)
    scoring_input_df = features_df.selectExpr(
        APPLICANT_ID,
        TARGET,
        *map(quote_identifier, [*categorical_cols, *model.features]),
    )

    with OutputStore(spark, output_dir).publish("dashboard") as version:
        scores_df = version.write_table(
            "scores", model.score(scoring_input_df, threshold)
        )
        explained_df = explain.tree_attributions(
            spread(scores_df, APPLICANT_ID), APPLICANT_ID, model
        )
        attributions_df = version.write_table("attributions", explained_df)
        impact_df = version.write_table(
            "impact", explain.attribution_impact(attributions_df, n_viewed)
        )
        numeric_cols = ["target_prob", *(row.feature for row in impact_df.collect())]
        extract_builders = {
            "applicants": lambda: _build_decisions(scores_df).join(
                _top_attributions(attributions_df, n_reasons), APPLICANT_ID, "left"
            ),
            "number_by_number": lambda: pearson_fits(scores_df, numeric_cols),
            "category_by_number": lambda: one_way_anova_tests(
                scores_df, categorical_cols, numeric_cols
            ),
            "category_by_category": lambda: chi_square_tests(
                scores_df, [*categorical_cols, "predicted"]
            ),
            "score_by_category": lambda: _score_box_plot_statistics(
                scores_df, categorical_cols
            ),
            "histograms": lambda: histograms(scores_df, numeric_cols, bins=20),
            "dictionary": lambda: _build_feature_dictionary(
                features_df, applications_df.columns, model
            ),
        }

        def write_extract(name: str) -> DataFrame:
            return version.write_table(name, extract_builders[name]())

        applicants_df, *_ = run_in_parallel(
            spark, [partial(write_extract, name) for name in extract_builders]
        )
    return applicants_df
