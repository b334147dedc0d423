"""Jobs that build training and scoring datasets from stored features."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.functions.names import clean_name, find_name_collisions
from riskweave.functions.scalars import nan_to_null, quote_identifier
from riskweave.learning.matrix import (
    assemble_model_matrix,
    build_nominal_metadata,
    explode_nonzero_entries,
)
from riskweave.learning.splits import DEFAULT_SEED, sample_exact
from riskweave.operators.columns import (
    double_columns,
    unpivot_columns,
    numeric_columns,
    slot_lookup_sql,
    split_labelled,
    with_expressions,
)
from riskweave.operators.impute import Imputation
from riskweave.operators.missing import (
    QUANTITATIVE_NAME_PATTERNS,
    count_missing_and_infinite,
)
from riskweave.operators.normalize import FitData, Normalization, fit_normalization
from riskweave.operators.roles import FeatureRoles
from riskweave.plans.features import write_application_block, write_feature_table
from riskweave.plans.normalization import NORMALIZATION_FIELDS
from riskweave.plans.quality import load_imputation_rules, fit_and_save_imputation
from riskweave.runtime import run_in_parallel, create_local_df, materialize
from riskweave.sources.delimited import read_exported_csv
from riskweave.sources.outputs import OutputVersion, OutputStore
from riskweave.sources.tables import (
    APPLICANT_ID,
    IS_LABELLED,
    NON_FEATURE_COLUMNS,
    TARGET,
    InputTables,
)


def feature_columns(applicants: DataFrame) -> list[str]:
    """Return all numeric columns except the identifiers and the label."""
    return numeric_columns(applicants, without=NON_FEATURE_COLUMNS)


def build_applicant_matrix(
    applicants: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the model matrix from a table with one row per applicant, using all features by default."""
    return assemble_model_matrix(
        applicants,
        APPLICANT_ID,
        TARGET,
        feature_columns(applicants) if columns is None else columns,
        keep,
    )


@dataclass(frozen=True)
class PreprocessedDataset:
    """Saved outputs of the three preprocessing stages."""

    features: OutputVersion
    imputation: OutputVersion
    normalized: OutputVersion

    def rows(self) -> DataFrame:
        return self.normalized.read_table("rows")

    def categorical_columns(self) -> list[str]:
        return self.normalized.read_json("categorical")

    def nulls_left(self) -> dict[str, int]:
        return self.normalized.read_json("report")["nulls_left"]

    def parameters(self) -> dict:
        """Load the fitted parameters needed to apply the same preprocessing to new applications."""
        return {
            "encoding": self.features.read_json("encoding"),
            "levels": self.features.read_json("levels"),
            "imputation": self.imputation.read_json("imputation"),
            "normalization": self.normalized.read_json("normalization"),
        }


def apply_preprocessing(
    applicants: DataFrame, imputation: Imputation, steps: Iterable[Normalization]
) -> DataFrame:
    """Apply drops, imputation and normalisation in one projection. Assumes the input has no NaN or infinite values."""
    expressions = {
        name: imputation.filled(name, f"double({quote_identifier(name)})")
        for name in feature_columns(applicants)
    }
    expressions |= {
        step.feature: step.apply(expressions[step.feature]) for step in steps
    }
    return with_expressions(imputation.drop(applicants), expressions)


def prepare_dataset(
    tables: InputTables,
    outputs: OutputStore,
    mode: str = "forced",
    *,
    quantity_patterns: Sequence[str] = QUANTITATIVE_NAME_PATTERNS,
    category_patterns: Sequence[str] = (),
    value_ranges: Mapping[str, Sequence[float]] | None = None,
    **encoding: bool,
) -> PreprocessedDataset:
    """Assemble, impute and normalise features, skipping stages already completed with the same inputs and settings.

    The patterns are name substrings that mark a column as quantitative or categorical for imputation.
    ``value_ranges`` is as in :class:`FitData`, and ``encoding`` holds fields of ``blocks.EncodingSettings``.
    """
    rules, value_ranges = load_imputation_rules(tables, mode), value_ranges or {}
    features_version = write_feature_table(tables, outputs, **encoding)
    applicants = features_version.read_table("rows")
    patterns = {
        "quantity_patterns": quantity_patterns,
        "category_patterns": category_patterns,
    }
    cache_key = [
        features_version.path,
        patterns,
        *tables.signature([] if rules is None else ["nan_decisions"]),
    ]
    imputation_version = outputs.stage(
        f"imputation_{mode}",
        cache_key,
        partial(fit_and_save_imputation, applicants, rules, **patterns),
    )

    def normalize(version: OutputVersion) -> None:
        roles = FeatureRoles(**features_version.read_json("roles"))
        imputation = Imputation(**imputation_version.read_json("imputation"))
        quantitative_columns = [
            name
            for name in feature_columns(applicants)
            if name != "code_gender"
            and not name.startswith("flag_")
            and name not in roles.indicators
        ]
        fit_data = FitData(
            imputation.drop(applicants), IS_LABELLED, imputation.fills, value_ranges
        )
        steps = fit_normalization(fit_data, quantitative_columns)
        normalized_df = version.write_table(
            "rows", apply_preprocessing(applicants, imputation, steps)
        )
        version.write_json("normalization", steps)
        version.write_json("categorical", roles.categorical)
        missing_counts = count_missing_and_infinite(
            normalized_df, feature_columns(normalized_df)
        ).collect()
        if infinite_features := [
            row.feature for row in missing_counts if row.n_plus_inf or row.n_minus_inf
        ]:
            raise ValueError(
                f"normalisation left infinite values in {', '.join(infinite_features)}"
            )
        version.report(
            nulls_left={
                row.feature: row.n_missing for row in missing_counts if row.n_missing
            }
        )

    return PreprocessedDataset(
        features_version,
        imputation_version,
        outputs.stage(
            f"dataset_{mode}", [imputation_version.path, value_ranges], normalize
        ),
    )


def _export_dataset(
    dataset: PreprocessedDataset, outputs: OutputStore, mode: str
) -> OutputVersion:
    def export(version: OutputVersion) -> None:
        version.write_csv("rows", dataset.rows(), all_finite=True)
        version.write_json("schema", dataset.rows().schema.jsonValue())
        version.write_json("categorical", dataset.categorical_columns())

    return outputs.stage(f"export_{mode}", dataset.normalized.path, export)


@dataclass(frozen=True)
class LoadedMatrix:
    """A model matrix with its ordered, sanitised feature ``names`` and its ``categorical`` feature indices."""

    rows: DataFrame
    names: list[str]
    categorical: list[int]


def load_matrix(
    outputs: OutputStore,
    mode: str,
    subset: str,
    fraction: float | None = None,
    seed: int = DEFAULT_SEED,
) -> LoadedMatrix:
    """Load the labelled (``train``) or unlabelled (``test``) rows of the exported ``auto`` or ``forced`` dataset.

    Test rows are sorted by ID. ``fraction`` draws an exact-size sample. Features whose sanitised names collide keep
    separate indices. Categorical features get nominal metadata, so tree learners treat them as unordered.
    """
    if subset not in ("train", "test"):
        raise ValueError(f"unknown subset {subset!r}; choose from train, test")
    return _select_subset(_read_exported_matrix(outputs, mode), subset, fraction, seed)


def _read_exported_matrix(outputs: OutputStore, mode: str) -> LoadedMatrix:
    export_version = outputs.latest(f"export_{mode}")
    schema = StructType.fromJson(export_version.read_json("schema"))
    applicants = read_exported_csv(
        outputs.spark, export_version.path_of("rows.csv"), schema
    )
    columns = feature_columns(applicants)
    categorical_names = set(export_version.read_json("categorical"))
    categorical_indices = [
        index for index, name in enumerate(columns) if name in categorical_names
    ]
    codes_df = unpivot_columns(
        applicants, [columns[index] for index in categorical_indices]
    ).filter("value IS NOT NULL")
    n_levels = {
        categorical_indices[slot]: int(max_code) + 1
        for slot, max_code in codes_df.groupBy("slot").max("value").collect()
    }
    matrix = build_applicant_matrix(applicants).withMetadata(
        "features", build_nominal_metadata(len(columns), n_levels)
    )
    return LoadedMatrix(
        matrix, [clean_name(name) for name in columns], categorical_indices
    )


def _select_subset(
    matrix: LoadedMatrix, subset: str, fraction: float | None, seed: int
) -> LoadedMatrix:
    subset_df = split_labelled(matrix.rows, "label")[subset == "test"]
    if subset == "test" or fraction is not None:
        # Sorting and sampling scan their input several times, so materialize it to avoid re-parsing the CSV files.
        subset_df = materialize(subset_df)
    if fraction is not None:
        subset_df = sample_exact(subset_df, "row_id", fraction, seed).drop("sample_no")
    return replace(
        matrix, rows=subset_df.orderBy("row_id") if subset == "test" else subset_df
    )


def model_ready_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mode: str = "forced",
    **settings,
) -> DataFrame:
    """Preprocess the raw tables into a model-ready dataset and export it as CSV.

    ``mode`` is ``forced`` to apply the user-defined imputation rules, or ``auto``. Returns a preprocessing
    summary for each double feature that does not depend on a vocabulary. Other ``settings`` are passed to
    :func:`prepare_dataset`.
    """
    outputs = OutputStore(spark, output_dir)
    dataset = prepare_dataset(InputTables(spark, input_dir), outputs, mode, **settings)
    parameters = dataset.parameters()
    applicants = dataset.features.read_table("rows")
    imputation = Imputation(**parameters["imputation"])
    fixed_columns = set(dataset.features.read_json("fixed_columns"))
    missing_counts_df = count_missing_and_infinite(
        imputation.drop(applicants),
        [name for name in double_columns(applicants) if name in fixed_columns],
    )
    missing_counts, _ = run_in_parallel(
        spark,
        [missing_counts_df.collect, partial(_export_dataset, dataset, outputs, mode)],
    )
    step_summaries = {
        step_json["feature"]: Normalization.from_json(step_json).summary()
        for step_json in parameters["normalization"]
    }
    remaining_nulls = dataset.nulls_left()
    records = (
        {
            **row.asDict(),
            **step_summaries.get(row.feature, {}),
            "nulls_left": remaining_nulls.get(row.feature, 0),
            "nan_treatment": imputation.treatments.get(row.feature),
            "fill_value": imputation.fills.get(row.feature),
        }
        for row in missing_counts
    )
    schema = f"""feature string, n_rows bigint, n_missing bigint, nulls_left bigint, nan_treatment string,
        fill_value double, {NORMALIZATION_FIELDS}"""
    return create_local_df(spark, records, schema)


def model_ready_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mode: str = "auto",
    fraction: float | None = None,
    seed: int = DEFAULT_SEED,
    **settings,
) -> DataFrame:
    """Build and export a model-ready dataset, reload it, and write its labelled and unlabelled matrices.

    ``fraction`` samples the unlabelled rows, and other ``settings`` are passed to :func:`prepare_dataset`. Returns
    one row per applicant and feature, for the features that do not depend on a vocabulary.
    """
    outputs = OutputStore(spark, output_dir)
    dataset = prepare_dataset(InputTables(spark, input_dir), outputs, mode, **settings)
    _export_dataset(dataset, outputs, mode)
    matrix = _read_exported_matrix(outputs, mode)
    train = _select_subset(matrix, "train", None, seed)
    test = _select_subset(matrix, "test", fraction, seed)
    with outputs.publish(f"matrix_{mode}") as version:
        write_tasks = partial(version.write_table, "train", train.rows), partial(
            version.write_table, "test", test.rows
        )
        labelled_df, unlabelled_df = run_in_parallel(spark, write_tasks)
        version.write_json(
            "features", {"names": train.names, "categorical": train.categorical}
        )

    n_fixed = len(
        set(dataset.features.read_json("fixed_columns")) - set(NON_FEATURE_COLUMNS)
    )
    exploded_features = F.posexplode_outer(
        F.slice(vector_to_array("features"), 1, n_fixed)
    ).alias("slot", "value")
    return (
        labelled_df.union(unlabelled_df)
        .select("row_id", "label", exploded_features)
        .selectExpr(
            f"row_id AS {APPLICANT_ID}",
            "IF(label IS NULL, 'test', 'train') AS subset",
            "int(label) AS label",
            "slot AS position",
            f"{slot_lookup_sql(train.names, 'STRING')} AS feature",
            f"{slot_lookup_sql((slot in train.categorical for slot in range(n_fixed)), 'BOOLEAN')} AS categorical",
            f"{nan_to_null('value')} AS value",
            f"{len(train.names)} AS n_features",
        )
    )


def model_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stored application block as labelled and unlabelled matrices with the same feature indices.

    Features are ordered by name. Returns the non-zero entries of the labelled matrix.
    """
    outputs = OutputStore(spark, output_dir)
    block_version = write_application_block(InputTables(spark, input_dir), outputs)
    applicants = block_version.read_table("rows")
    roles = FeatureRoles(**block_version.read_json("roles"))
    sorted_features = sorted(
        (roles.indicators.get(column, column), column)
        for column in feature_columns(applicants)
    )
    feature_names = [clean_name(name) for name, _ in sorted_features]
    categorical_mask = [column in roles.categorical for _, column in sorted_features]
    labelled_df, unlabelled_df = split_labelled(
        build_applicant_matrix(applicants, [column for _, column in sorted_features]),
        "label",
    )
    with outputs.publish("model_matrix") as version:
        saved_labelled_df, _ = run_in_parallel(
            spark,
            [
                partial(version.write_table, "labelled", labelled_df),
                partial(version.write_table, "unlabelled", unlabelled_df),
            ],
        )
        version.write_json(
            "features", {"names": feature_names, "categorical": categorical_mask}
        )
        version.report(
            colliding_names=find_name_collisions(name for name, _ in sorted_features)
        )
    return explode_nonzero_entries(saved_labelled_df).selectExpr(
        f"row_id AS {APPLICANT_ID}",
        "slot AS position",
        f"{slot_lookup_sql(feature_names, 'STRING')} AS feature",
        f"{slot_lookup_sql(categorical_mask, 'BOOLEAN')} AS categorical",
        "value",
        "int(label) AS label",
    )


def sample_unlabelled(
    spark: SparkSession,
    input_dir: str,
    *,
    fraction: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw an exact-size random sample of the unlabelled applications."""
    _, unlabelled_df = split_labelled(
        InputTables(spark, input_dir).applications(), TARGET
    )
    return sample_exact(unlabelled_df.drop(TARGET), APPLICANT_ID, fraction, seed)
