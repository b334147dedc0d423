"""Jobs that encode categorical application features and their crosses, which have too many levels for a column each."""

from __future__ import annotations

from itertools import accumulate, combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.scalars import quote_identifier
from riskweave.operators.columns import string_columns
from riskweave.operators.pca import Components
from riskweave.operators.sparse import SparseVocabulary
from riskweave.runtime import create_local_df, spread
from riskweave.sources.outputs import OutputVersion, OutputStore
from riskweave.sources.tables import APPLICANT_ID, IS_LABELLED, TARGET, InputTables


def _add_feature_crosses(applications: DataFrame) -> DataFrame:
    """Select the ID, the string columns and an ``a*b`` cross per pair. A length prefix prevents value collisions."""
    columns = string_columns(applications)
    cross_exprs = (
        f"concat(length({quote_identifier(a)}), ':', {quote_identifier(a)}, '*', {quote_identifier(b)}) AS {quote_identifier(f'{a}*{b}')}"
        for a, b in combinations(columns, 2)
    )
    return applications.selectExpr(
        APPLICANT_ID, *map(quote_identifier, columns), *cross_exprs
    )


def encode_with_saved_vocabulary(
    version: OutputVersion, applications: DataFrame
) -> DataFrame:
    """Return applicant IDs and sparse ``features``, encoded with the vocabulary saved by :func:`sparse_one_hot`."""
    vocabulary = SparseVocabulary(
        **version.read_json("vocabulary"), levels=version.read_table("levels")
    )
    return vocabulary.encode(_add_feature_crosses(applications), APPLICANT_ID).select(
        APPLICANT_ID, "features"
    )


def _write_sparse_matrix(tables: InputTables, outputs: OutputStore) -> DataFrame:
    applications = spread(tables.applications(), APPLICANT_ID)
    train_df = _add_feature_crosses(applications.filter(IS_LABELLED))
    vocabulary = SparseVocabulary.fit(train_df, string_columns(train_df))
    with outputs.publish("sparse_one_hot") as version:
        version.write_table("levels", vocabulary.levels)
        version.write_json(
            "vocabulary",
            {key: value for key, value in vars(vocabulary).items() if key != "levels"},
        )
        matrix = applications.select(APPLICANT_ID, TARGET).join(
            encode_with_saved_vocabulary(version, applications), APPLICANT_ID
        )
        return version.write_table("rows", matrix)


def sparse_one_hot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode all categorical columns and their pairwise crosses as one sparse vector per application.

    Feature crosses let a linear model learn interactions, such as occupation by industry, but quickly produce more
    levels than a table can have columns. The vocabulary is fitted on the labelled applications. Writes the vocabulary
    and the matrix, and returns each application's non-zero indices and the vector size, ``width``.
    """
    matrix = _write_sparse_matrix(
        InputTables(spark, input_dir), OutputStore(spark, output_dir)
    )
    return matrix.withColumn("entries", F.unwrap_udt("features")).selectExpr(
        APPLICANT_ID, TARGET, "entries.size AS width", "entries.indices AS positions"
    )


def wide_pca_variance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_components: int = 20,
    variance: float = 0.95,
) -> DataFrame:
    """Reduce the high-dimensional vectors from :func:`sparse_one_hot` to their leading principal components.

    Keeps ``n_components``, or fewer if their cumulative explained variance on the labelled rows exceeds ``variance``.
    Writes the components and every application's projection, and returns each component's explained variance ratio.
    """
    outputs = OutputStore(spark, output_dir)
    matrix = _write_sparse_matrix(InputTables(spark, input_dir), outputs)
    features = F.col("features")
    components = Components.fit_leading(
        matrix.filter(IS_LABELLED), features, variance, n_components
    )
    variance_ratios = components.explained
    scores = components.project_vectors(features).alias("scores")
    with outputs.publish("wide_components") as version:
        version.write_json("components", components)
        version.write_table("rows", matrix.select(APPLICANT_ID, TARGET, scores))
    records = (
        {
            "component": number,
            "width": len(components.means),
            "explained": ratio,
            "cumulative": cumulative,
        }
        for number, (ratio, cumulative) in enumerate(
            zip(variance_ratios, accumulate(variance_ratios), strict=True), start=1
        )
    )
    return create_local_df(
        spark, records, "component int, width int, explained double, cumulative double"
    )
