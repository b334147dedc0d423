"""Jobs that profile and rescale numeric application columns. All fitting uses labelled rows only."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.scalars import quote_identifier
from riskweave.learning.matrix import Standardizer, build_standardized_array
from riskweave.operators import normalize, scaling
from riskweave.operators.columns import (
    double_array_sql,
    double_columns,
    unpivot_array,
    unpivot_columns,
    slot_lookup_sql,
    string_columns,
)
from riskweave.operators.encode import Vocabulary, level_counts
from riskweave.operators.normalize import FitData
from riskweave.operators.pca import Components
from riskweave.plans.blocks import assemble_double_features
from riskweave.runtime import run_in_parallel, create_local_df, materialize
from riskweave.sources.outputs import OutputVersion, OutputStore
from riskweave.sources.tables import APPLICANT_ID, IS_LABELLED, TARGET, InputTables

NORMALIZATION_FIELDS = "unskewed boolean, eps double, scaler string, center double, spread double, ampl_coef double"


def distribution_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each double column of the applications, and choose its skew or outlier treatment and scaler."""
    labelled_df = InputTables(spark, input_dir).labelled()
    profile_df = materialize(
        normalize.profile_distributions(labelled_df, double_columns(labelled_df))
    )
    with OutputStore(spark, output_dir).publish("distribution_profile") as version:
        version.write_csv("profile", profile_df)
    return profile_df


def amplitude_rescale(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find features whose range is an outlier among all ranges, and write them rescaled to the nearest IQR fence."""
    labelled_df = InputTables(spark, input_dir).labelled()
    range_scalers = scaling.fit_range_scalers(labelled_df, double_columns(labelled_df))
    with OutputStore(spark, output_dir).publish("amplitude_rescaled") as version:
        version.write_table(
            "rows", scaling.transform_columns(labelled_df, range_scalers)
        )
        version.write_json("parameters", range_scalers)
    schema = """feature string, amplitude double, relative_amplitude double, lower_fence double, upper_fence double,
        verdict string, ampl_coef double"""
    scaling_required = any(scaler.verdict != "ok" for scaler in range_scalers)
    return create_local_df(spark, map(vars, range_scalers), schema).withColumn(
        "scaling_required", F.lit(scaling_required)
    )


def skew_correct(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    value_ranges: dict | None = None,
) -> DataFrame:
    """Fit a skew-correcting log transform for each heavily skewed feature, and write the transformed values.

    ``value_ranges`` maps features to their minimum and maximum possible values, which set the transform's origin.
    """
    applications_df = InputTables(spark, input_dir).applications()
    fit_data = FitData(applications_df, IS_LABELLED, value_ranges=value_ranges or {})
    log_transforms = normalize.fit_log_transforms(
        fit_data, double_columns(applications_df)
    )
    with OutputStore(spark, output_dir).publish("unskewed") as version:
        version.write_table(
            "rows", scaling.transform_columns(applications_df, log_transforms)
        )
        version.write_json("parameters", log_transforms)
    schema = """feature string, right_skewed boolean, data_min double, data_max double, skew_before double,
        converged boolean, eps double, skew_after double"""
    return create_local_df(spark, map(vars, log_transforms), schema)


def _scale_applications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    name: str,
    fit: Callable,
) -> DataFrame:
    tables = InputTables(spark, input_dir)
    applications_df = tables.applications()
    columns = double_columns(applications_df)
    scalers = fit(tables.labelled(), columns)
    with OutputStore(spark, output_dir).publish(name) as version:
        version.write_json("parameters", scalers)
    return scaling.transform_columns(
        applications_df.selectExpr(
            APPLICANT_ID, TARGET, *map(quote_identifier, columns)
        ),
        scalers,
    )


def standard_scale(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the double columns of all applications using the labelled rows' mean and standard deviation."""
    return _scale_applications(
        spark, input_dir, output_dir, "standard_scale", scaling.fit_standard_scalers
    )


def robust_scale(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the double columns of all applications using the labelled rows' median and interquartile range."""
    return _scale_applications(
        spark, input_dir, output_dir, "robust_scale", scaling.fit_robust_scalers
    )


def _write_normalized(
    applications_df: DataFrame, version: OutputVersion
) -> tuple[DataFrame, list[normalize.Normalization]]:
    normalizations = normalize.fit_normalization(
        FitData(applications_df, IS_LABELLED), double_columns(applications_df)
    )
    version.write_json("normalization", normalizations)
    return (
        version.write_table(
            "rows", scaling.transform_columns(applications_df, normalizations)
        ),
        normalizations,
    )


def normalize_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply skew correction, scaling and range rescaling to the applications' double columns, and save the parameters."""
    with OutputStore(spark, output_dir).publish("normalized_applications") as version:
        normalized_df, normalizations = _write_normalized(
            InputTables(spark, input_dir).applications(), version
        )
        (summaries, check_results), _ = run_in_parallel(
            spark,
            [
                lambda: normalize.check_normalized(
                    normalized_df, normalizations, IS_LABELLED
                ),
                lambda: version.write_csv("rows", normalized_df),
            ],
        )
        version.report(**check_results)
    return create_local_df(
        spark,
        summaries,
        f"feature string, {NORMALIZATION_FIELDS}, out_min double, out_max double",
    )


def restore(version: OutputVersion) -> DataFrame:
    """Return a saved normalised table in long format, pairing each value with its denormalised value."""
    normalizations = [
        normalize.Normalization.from_json(params)
        for params in version.read_json("normalization")
    ]
    columns = [normalization.feature for normalization in normalizations]
    normalized_df = version.read_table("rows")
    with_array_df = normalized_df.withColumn(
        "normalized", F.expr(double_array_sql(columns))
    )
    return unpivot_columns(
        normalize.denormalize(with_array_df, normalizations),
        columns,
        [APPLICANT_ID, "normalized"],
    ).selectExpr(
        APPLICANT_ID,
        f"{slot_lookup_sql(columns, 'STRING')} AS feature",
        "normalized[slot] AS normalized",
        "round(value, 8) AS restored",
    )


def denormalize(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the normalised applications, then restore their original units using only the saved output."""
    with OutputStore(spark, output_dir).publish("normalized_for_restore") as version:
        _write_normalized(InputTables(spark, input_dir).applications(), version)
    return restore(version)


def _fit_indicator_weights(
    labelled_df: DataFrame,
) -> tuple[Vocabulary, list[scaling.StandardScaler]]:
    vocabulary = Vocabulary.fit(labelled_df)
    return vocabulary, scaling.fit_indicator_scalers(
        vocabulary.encode(labelled_df), vocabulary.names
    )


def weight_indicators(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Weight and centre the one-hot indicators so that they can be used in PCA alongside numeric features."""
    labelled_df = InputTables(spark, input_dir).labelled()
    categorical_df = labelled_df.selectExpr(
        APPLICANT_ID, *map(quote_identifier, string_columns(labelled_df))
    )
    vocabulary, indicator_scalers = _fit_indicator_weights(categorical_df)
    with OutputStore(spark, output_dir).publish("weighted_indicators") as version:
        written_df = version.write_table(
            "rows",
            scaling.transform_columns(
                vocabulary.encode(categorical_df), indicator_scalers
            ),
        )
        version.write_json(
            "parameters", {"levels": vocabulary, "weights": indicator_scalers}
        )
    return level_counts(categorical_df, list(vocabulary.levels)).selectExpr(
        "*",
        f"n_rows / {written_df.count()} AS share",
        "(1 - share) / sqrt(share) AS value_if_set",
        "-share / sqrt(share) AS value_if_unset",
    )


def pca_reduce(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    variance: float = 0.95,
) -> DataFrame:
    """Project the labelled applications onto the fewest principal components that explain over ``variance``."""
    labelled_df = InputTables(spark, input_dir).labelled()
    standardizer, (vocabulary, indicator_scalers) = run_in_parallel(
        spark,
        [
            lambda: Standardizer(double_columns(labelled_df)).fit(labelled_df),
            lambda: _fit_indicator_weights(labelled_df),
        ],
    )
    feature_array = build_standardized_array([*standardizer.scales, *indicator_scalers])
    features_df = vocabulary.encode(labelled_df).select(
        APPLICANT_ID, feature_array.alias("point")
    )
    components = Components.fit(features_df, F.col("point"), variance)
    with OutputStore(spark, output_dir).publish("components") as version:
        version.write_json(
            "parameters",
            {
                "scales": standardizer.scales,
                "levels": vocabulary,
                "weights": indicator_scalers,
            },
        )
        version.write_json("components", components)
    return features_df.select(
        APPLICANT_ID,
        F.lit(len(components.explained)).alias("n_components"),
        F.lit(float(sum(components.explained))).alias("explained"),
        components.project(F.col("point")).alias("scores"),
    ).withColumn(
        "score_norm",
        F.expr("sqrt(aggregate(scores, 0D, (total, score) -> total + score * score))"),
    )


def feature_table_pca_variance(
    spark: SparkSession, input_dir: str, *, variance: float = 0.95
) -> DataFrame:
    """Run PCA on the standardised feature table and return the explained variance ratios needed to reach ``variance``."""
    tables = InputTables(spark, input_dir)
    features_df, columns = assemble_double_features(tables.labelled(), tables)
    materialized_df = materialize(features_df)
    scalers = scaling.fit_standard_scalers_long(
        unpivot_array(materialized_df, "values"), columns
    )
    variance_ratios = Components.fit(
        materialized_df, build_standardized_array(scalers, "values"), variance
    ).explained
    records = (
        {"component": component, "explained": ratio, "cumulative": cumulative}
        for component, (ratio, cumulative) in enumerate(
            zip(variance_ratios, accumulate(variance_ratios), strict=True), start=1
        )
    )
    return create_local_df(
        spark, records, "component int, explained double, cumulative double"
    )
