"""DuckDB reference query for the model matrix entries."""

from riskweave.plans import features_sql
from riskweave.plans.common_sql import (
    APPLICATION_ORDINAL_ENCODED,
    APPLICATION_DOUBLES,
    APPLICATION_INTEGERS,
    APPLICATION_ONE_HOT,
    APPLICATIONS,
    unpivot_sql,
)

_NUMERIC_COLUMNS = [
    *APPLICATION_ORDINAL_ENCODED,
    *APPLICATION_INTEGERS,
    *APPLICATION_DOUBLES,
    *features_sql.APPLICATION_RATIOS,
]
_ELIGIBLE_APPLICATIONS = (
    f"(FROM {APPLICATIONS} WHERE code_gender IS DISTINCT FROM 'XNA')"
)

MODEL_MATRIX = f"""
WITH found AS (
    FROM {unpivot_sql(f"({features_sql.APPLICATION_FEATURES})", _NUMERIC_COLUMNS, "sk_id_curr, target, false AS one_hot")}
    UNION ALL
    SELECT feature || '_' || value, 1, sk_id_curr, target, true
    FROM {unpivot_sql(_ELIGIBLE_APPLICATIONS, APPLICATION_ONE_HOT, "sk_id_curr, target", str)} WHERE value IS NOT NULL),
positions AS (
    SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS position,
           one_hot OR feature IN {tuple(APPLICATION_ORDINAL_ENCODED)} OR feature IN {tuple(APPLICATION_INTEGERS)}
               AND count(value) = count(*) AND min(value) = 0 AND max(value) = 1 AS categorical
    FROM found GROUP BY feature, one_hot)
SELECT sk_id_curr, position, regexp_replace(feature, '[^A-Za-z0-9_]', '', 'g') AS feature, categorical, value,
       target::INT AS label
FROM found JOIN positions USING (feature) WHERE target IS NOT NULL AND value IS DISTINCT FROM 0"""
