"""DuckDB equivalents of the :mod:`riskweave.plans.wide` jobs that can be expressed in SQL."""

SPARSE_ONE_HOT = """
WITH applications AS (FROM application_train UNION ALL BY NAME FROM application_test),
names AS (
    SELECT column_name AS name, ordinal_position AS place FROM information_schema.columns
    WHERE table_name = 'application_train' AND data_type = 'VARCHAR'),
texts AS (SELECT sk_id_curr, target, COLUMNS(* EXCLUDE (sk_id_curr, target))::VARCHAR FROM applications),
singles AS (FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (sk_id_curr, target))) JOIN names USING (name)),
cells AS (
    SELECT sk_id_curr, target, [0, place] AS slot, value AS level FROM singles
    UNION ALL
    SELECT sk_id_curr, a.target, [a.place, b.place], length(a.value) || ':' || a.value || '*' || b.value
    FROM singles a JOIN singles b USING (sk_id_curr) WHERE a.place < b.place),
levels AS (
    SELECT *, (row_number() OVER (ORDER BY slot, level) - 1)::INT AS position
    FROM (SELECT DISTINCT slot, level FROM cells WHERE target IS NOT NULL)),
placed AS (
    SELECT sk_id_curr, list(position ORDER BY position) AS positions
    FROM cells JOIN levels USING (slot, level) GROUP BY sk_id_curr)
SELECT sk_id_curr, target, (SELECT count(*) FROM levels)::INT AS width, coalesce(positions, []) AS positions
FROM applications LEFT JOIN placed USING (sk_id_curr)
"""
