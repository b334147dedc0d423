"""DuckDB reference queries for the final output of the streaming scoring jobs."""

from riskweave.plans.common_sql import APPLICATION_DOUBLES
from riskweave.plans.features_sql import JOINED_FEATURES
from riskweave.plans.scoring_sql import fold_probabilities

_PREDICTION_COLUMNS = (
    "avg(probability) AS target_prob, (avg(probability) >= 0.5)::INT AS predicted"
)
_UNLABELLED_APPLICATIONS = "SELECT *, NULL AS target FROM application_test"
_UNLABELLED_FEATURES = (
    f"FROM ({JOINED_FEATURES}) SEMI JOIN application_test USING (sk_id_curr)"
)
_N_BLOCKS = " + ".join(
    f"((sk_id_curr IN (SELECT sk_id_curr FROM {table})) IS TRUE)::INT"
    for table in (
        "bureau",
        "previous_application",
        "pos_cash_balance",
        "installments_payments",
        "credit_card_balance",
    )
)

INTAKE_SCORES = f"""
SELECT sk_id_curr, {_PREDICTION_COLUMNS}
FROM {fold_probabilities(_UNLABELLED_APPLICATIONS, "model_name = 'intake'", APPLICATION_DOUBLES)}
GROUP BY 1"""

SCORES_WITH_HISTORY = f"""
SELECT sk_id_curr, {_N_BLOCKS} AS n_blocks, {_PREDICTION_COLUMNS}
FROM {fold_probabilities(_UNLABELLED_FEATURES, "model_name = 'full'")} GROUP BY 1"""
