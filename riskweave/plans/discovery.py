"""Jobs that profile the raw tables: shapes, keys, relationships, column roles and vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import catalog, encode, roles
from riskweave.operators.columns import double_columns, union_by_name
from riskweave.operators.coverage import compute_join_coverage
from riskweave.plans.blocks import ORDINAL_ENCODED_COLUMNS, filter_eligible_applications
from riskweave.sources.outputs import OutputStore
from riskweave.sources.tables import APPLICANT_ID, TARGET, InputTables

_LOAN_TABLES = ("pos_cash_balance", "installments_payments", "credit_card_balance")

# Maps each parent table to its join key and the child tables that reference it.
TABLE_RELATIONSHIPS = {
    "application": (APPLICANT_ID, ("bureau", "previous_application", *_LOAN_TABLES)),
    "previous_application": ("sk_id_prev", _LOAN_TABLES),
    "bureau": ("sk_id_bureau", ("bureau_balance",)),
}


def table_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every raw column with its table's shape, whether it is a key, and the tables that have the same column."""
    return catalog.build_catalog(InputTables(spark, input_dir).credit_tables())


def shared_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """List column names shared by multiple raw tables, most common first, with the tables where each is a key."""
    return catalog.shared_columns(table_catalog(spark, input_dir))


def table_relations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_labels: int = 1,
) -> DataFrame:
    """Find the columns and keys shared by each pair of raw tables, and write the edges of the schema graph."""
    with OutputStore(spark, output_dir).publish("table_relations") as version:
        pairs_df = version.write_table(
            "pairs", catalog.infer_relations(table_catalog(spark, input_dir))
        )
        version.write_csv("edges", catalog.relation_edges(pairs_df, max_labels))
    return pairs_df


def relation_edges(
    spark: SparkSession, input_dir: str, *, max_labels: int = 1
) -> DataFrame:
    """Return the schema graph as one weighted edge per pair of related tables, labelled with a shared key."""
    return catalog.relation_edges(
        catalog.infer_relations(table_catalog(spark, input_dir)), max_labels
    )


def join_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each parent-child join for orphan rows, childless parents and hot keys before feature assembly."""
    tables = InputTables(spark, input_dir)
    dfs_by_name = tables.credit_tables() | {"application": tables.applications()}
    return union_by_name(
        compute_join_coverage(dfs_by_name[parent], dfs_by_name[child], join_key).select(
            F.lit(parent).alias("parent_table"),
            F.lit(child).alias("child_table"),
            F.lit(join_key).alias("key_column"),
            "*",
        )
        for parent, (join_key, children) in TABLE_RELATIONSHIPS.items()
        for child in children
    )


def approx_distinct_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column to find candidate keys before an exact check."""
    return catalog.approximate_distinct_counts(
        InputTables(spark, input_dir).credit_tables()
    )


def null_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the fraction of missing values in each raw table."""
    return catalog.null_rates(InputTables(spark, input_dir).credit_tables())


def column_roles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer application column roles from types and values, and save the list of categorical columns."""
    applications_df = filter_eligible_applications(
        InputTables(spark, input_dir).applications()
    )
    with OutputStore(spark, output_dir).publish("column_roles") as version:
        roles_df = version.write_table(
            "rows",
            roles.infer_column_roles(
                applications_df, APPLICANT_ID, TARGET, ORDINAL_ENCODED_COLUMNS
            ),
        )
        version.write_json(
            "categorical",
            sorted(row.column_name for row in roles_df.filter("categorical").collect()),
        )
    return roles_df


def one_hot_vocabulary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the one-hot vocabulary of every raw string column, flagging indicator name collisions."""
    with OutputStore(spark, output_dir).publish("vocabulary") as version:
        return version.write_table(
            "rows",
            encode.vocabulary_table(InputTables(spark, input_dir).credit_tables()),
        )


def coerce_labels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "previous_application",
) -> DataFrame:
    """Cast double columns that hold only whole numbers to integers, write the table and return a conversion report."""
    df = InputTables(spark, input_dir)[table]
    converted_df, report_df = encode.coerce_labels(df, double_columns(df))
    with OutputStore(spark, output_dir).publish(f"{table}_with_labels") as version:
        version.write_table("rows", converted_df)
    return report_df
