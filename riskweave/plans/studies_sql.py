"""DuckDB SQL equivalents of the reports on stored hyperparameter tuning trials."""

from riskweave.plans.common_sql import render_for_each, nan_to_null_sql

_TRIALS = f"""(
    SELECT * REPLACE ({render_for_each(nan_to_null_sql("{0}") + " AS {0}", ["trial_value", "params_c", "params_learning_rate"])},
                      {render_for_each("nullif({0}, '') AS {0}", ["params_class_weight", "params_criterion", "params_sampling"])}),
           if(trial_state = 'COMPLETE', {nan_to_null_sql("trial_value")}, NULL) AS counted
    FROM study_trials)"""

TRIAL_HISTORY = f"""
SELECT study_name, trial_number, trial_state, trial_value, max(counted) OVER so_far AS best_so_far,
       counted IS NOT NULL
           AND (counted > max(counted) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
           AS improved
FROM {_TRIALS} WINDOW so_far AS (PARTITION BY study_name ORDER BY trial_number)"""

BEST_TRIAL = f"""
SELECT study_name, count(*) OVER study AS n_trials, * EXCLUDE (study_name, trial_state, counted)
FROM {_TRIALS} WINDOW study AS (PARTITION BY study_name)
QUALIFY counted IS NOT NULL AND row_number() OVER (study ORDER BY counted DESC NULLS LAST, trial_number) = 1"""
