"""DuckDB SQL equivalent of the POS cash balance feature refresh."""

from riskweave.plans import features_sql

POS_FEATURES_REFRESH = f"""
WITH marked AS (
    SELECT sk_id_curr, (months_balance = max(months_balance) OVER ()) IS TRUE AS is_new FROM pos_cash_balance)
SELECT * FROM ({features_sql.POS_FEATURES}) JOIN (
    SELECT sk_id_curr,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
               AS merge_action
    FROM marked GROUP BY 1) USING (sk_id_curr)"""
