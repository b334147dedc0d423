"""Jobs that build and write the feature blocks and the assembled feature table.

Their ``settings`` are the fields of :class:`riskweave.plans.blocks.EncodingSettings`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import __version__
from riskweave.functions.scalars import sql_literal, quote_identifier
from riskweave.operators.aggregate import (
    Rollup,
    aggregate_join,
    category_shares,
    indicator_statistics,
    nested_category_shares,
)
from riskweave.operators.columns import (
    replace_nan_with_null,
    string_columns,
    union_by_name,
)
from riskweave.operators.roles import FeatureRoles
from riskweave.plans import blocks
from riskweave.runtime import run_in_parallel
from riskweave.sources.outputs import OutputVersion, OutputStore
from riskweave.sources.tables import (
    APPLICANT_ID,
    CREDIT_TABLES,
    HISTORY_TABLES,
    TARGET,
    InputTables,
)


def write_application_block(
    tables: InputTables, store: OutputStore, **settings: bool
) -> OutputVersion:
    """Publish the application block as ``rows``, with its ``encoding``, its ``roles`` and the default rate."""
    encoding = blocks.ApplicationEncoding.fit(
        tables, blocks.EncodingSettings(**settings)
    )
    with store.publish("application_features") as version:
        written_df = version.write_table(
            "rows", encoding.block(tables.applications()).table
        )
        version.write_json("encoding", encoding)
        version.write_json("roles", encoding.roles(written_df.columns))
        version.report(
            positive_percent=written_df.selectExpr(f"100 * avg({TARGET})").first()[0]
        )
    return version


def application_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Build the application block: union all applications, encode categories, null the sentinel and add five ratios.

    The written block has one 0/1 column per level; the returned DataFrame lists those equal to 1 in ``indicators``.
    """
    version = write_application_block(
        InputTables(spark, input_dir), OutputStore(spark, output_dir), **settings
    )
    indicators = FeatureRoles(**version.read_json("roles")).indicators
    active_labels_sql = "".join(
        f", IF({quote_identifier(name)} = 1, {sql_literal(label)}, NULL)"
        for name, label in indicators.items()
    )
    return (
        version.read_table("rows")
        .withColumn("indicators", F.expr(f"concat_ws('|'{active_labels_sql})"))
        .drop(*indicators)
    )


def _write_history_block(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    name: str,
    settings: dict[str, bool],
) -> DataFrame:
    tables, (_, source_tables) = (
        InputTables(spark, input_dir),
        blocks.HISTORY_BLOCKS[name],
    )
    blocks.validate_inputs(tables, source_tables)
    vocabularies = blocks.fit_history_vocabularies(
        tables, source_tables, blocks.EncodingSettings(**settings)
    )
    block = blocks.build_history_block(tables, name, vocabularies)
    with OutputStore(spark, output_dir).publish(f"{name}_features") as version:
        written_df = version.write_table("rows", block.table)
        version.write_json("levels", vocabularies)
        version.write_json(
            "roles",
            FeatureRoles(
                numeric=[
                    column for column in written_df.columns if column != APPLICANT_ID
                ]
            ),
        )
    return written_df.selectExpr(*map(quote_identifier, block.fixed_columns))


def bureau_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Aggregate bureau credits and their monthly balances per applicant, for all, active and closed credits."""
    return _write_history_block(spark, input_dir, output_dir, "bureau", settings)


def previous_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Aggregate previous applications per applicant, for all, approved and refused applications."""
    return _write_history_block(spark, input_dir, output_dir, "previous", settings)


def pos_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Aggregate monthly point-of-sale and cash loan balances into delinquency features per applicant."""
    return _write_history_block(spark, input_dir, output_dir, "pos", settings)


def installment_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Aggregate installment payment ratios, shortfalls and days past due per applicant."""
    return _write_history_block(spark, input_dir, output_dir, "installment", settings)


def card_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Aggregate monthly credit card balances per applicant: min, max, mean, sum and variance of each numeric column."""
    return _write_history_block(spark, input_dir, output_dir, "card", settings)


def write_feature_table(
    tables: InputTables, store: OutputStore, **settings: bool
) -> OutputVersion:
    """Publish the assembled feature table as ``rows``, reusing the existing version if its inputs are unchanged."""
    encoding_settings = blocks.EncodingSettings(**settings)

    def build(version: OutputVersion) -> None:
        blocks.validate_inputs(tables)
        encoding, vocabularies = run_in_parallel(
            tables.spark,
            [
                partial(blocks.ApplicationEncoding.fit, tables, encoding_settings),
                partial(
                    blocks.fit_history_vocabularies,
                    tables,
                    HISTORY_TABLES,
                    encoding_settings,
                ),
            ],
        )
        features = blocks.encode_features(
            tables, tables.applications(), encoding, vocabularies
        )
        version.write_table("rows", features.table)
        version.write_json("encoding", encoding)
        version.write_json("levels", vocabularies)
        version.write_json("fixed_columns", features.fixed_columns)
        version.write_json("roles", encoding.roles(features.table.columns))

    return store.stage(
        "feature_table",
        [__version__, vars(encoding_settings), *tables.signature(CREDIT_TABLES)],
        build,
    )


def feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Join the five history blocks to the applications and null infinite values, giving one wide row per applicant.

    The written table includes the category level columns; the returned DataFrame has only the fixed columns.
    """
    version = write_feature_table(
        InputTables(spark, input_dir), OutputStore(spark, output_dir), **settings
    )
    return version.read_table("rows").selectExpr(
        *map(quote_identifier, version.read_json("fixed_columns"))
    )


def bureau_credit_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each bureau credit with the first month, last month and count of its monthly balance reports."""
    tables = InputTables(spark, input_dir)
    bureau_df, balance_df = (
        blocks.load_validated_table(tables, name)
        for name in ("bureau", "bureau_balance")
    )
    balance_rollup = Rollup("", blocks.BUREAU_MONTH_STATISTICS)
    return aggregate_join(
        replace_nan_with_null(bureau_df),
        balance_df,
        "sk_id_bureau",
        balance_rollup,
        drop_key=False,
    )


def payment_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each payment's ratio to the amount due, shortfall, days past due and days before due."""
    payments_df = blocks.with_payment_metrics(
        blocks.load_validated_table(
            InputTables(spark, input_dir), "installments_payments"
        )
    )
    key_columns = "sk_id_prev", APPLICANT_ID, "num_instalment_number"
    return replace_nan_with_null(
        payments_df.select(*key_columns, "payment_perc", "payment_diff", "dpd", "dbd")
    )


def history_category_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the share of each applicant's bureau, previous application and POS/cash loan rows in each category."""
    tables = InputTables(spark, input_dir)
    shares_df = union_by_name(
        category_shares(
            tables[name], APPLICANT_ID, string_columns(tables[name])
        ).withColumn("block", F.lit(block))
        for block, name in (
            ("buro", "bureau"),
            ("prev", "previous_application"),
            ("pos", "pos_cash_balance"),
        )
    )
    return shares_df.select(APPLICANT_ID, "block", "column_name", "level", "share")


def bureau_status_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each applicant's mean share of months per status, weighting credits with balance reports equally."""
    tables = InputTables(spark, input_dir)
    shares_df = nested_category_shares(
        tables["bureau"],
        tables["bureau_balance"],
        APPLICANT_ID,
        "sk_id_bureau",
        "status",
    )
    return shares_df.withColumnRenamed("n_children", "n_credits")


def card_status_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the card block's level columns in long format: five statistics per applicant and card status."""
    return indicator_statistics(
        InputTables(spark, input_dir)["credit_card_balance"],
        APPLICANT_ID,
        "name_contract_status",
    )
