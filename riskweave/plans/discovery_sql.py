"""DuckDB reference queries for the discovery jobs."""

from riskweave.plans.common_sql import (
    APPLICATION_ORDINAL_ENCODED,
    APPLICATION_INTEGERS,
    APPLICATION_STRINGS,
    APPLICATIONS,
    BUREAU_STRINGS,
    PREVIOUS_DOUBLES,
    PREVIOUS_STRINGS,
    unpivot_sql,
    render_for_each,
    nan_to_null_sql,
)

CREDIT_TABLES = """application_train application_test bureau bureau_balance previous_application pos_cash_balance
    installments_payments credit_card_balance""".split()

_COLUMN_PROFILES = render_for_each(
    """SELECT '{0}' AS table_name, n_rows, len(facts)::INT AS n_columns, unnest(range(len(facts)))::INT AS position,
              unnest(facts, recursive := true)
       FROM (SELECT count(*) AS n_rows FROM {0}), (
           SELECT [*COLUMNS(*)] AS facts FROM (
               SELECT struct_pack(column_name := any_value(alias(COLUMNS(*))), n_present := count(COLUMNS(*)),
                                  n_distinct := count(DISTINCT COLUMNS(*)))
               FROM (SELECT CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                                 THEN COLUMNS(*) END FROM {0})))""",
    CREDIT_TABLES,
    " UNION ALL ",
)

TABLE_CATALOG = f"""
SELECT table_name, column_name, position, n_rows, n_columns,
       n_distinct = n_present AND n_rows - n_present <= 1 AS is_key, (count(*) OVER same_name)::INT AS n_tables,
       array_to_string(list_sort(list(table_name) OVER same_name), ',') AS in_tables
FROM ({_COLUMN_PROFILES}) WINDOW same_name AS (PARTITION BY column_name)"""

SHARED_COLUMNS = f"""
SELECT column_name, n_tables, in_tables,
       coalesce(string_agg(table_name, ',' ORDER BY table_name) FILTER (is_key), '') AS key_in
FROM ({TABLE_CATALOG}) WHERE n_tables > 1 GROUP BY 1, 2, 3"""

TABLE_RELATIONS = f"""
WITH listed AS ({TABLE_CATALOG}),
compared AS (
    SELECT a.table_name AS table_a, b.table_name AS table_b, a.n_rows AS rows_a,
           if(a.column_name = b.column_name, a.column_name, NULL) AS shared,
           if(a.is_key OR b.is_key, shared, NULL) AS shared_key
    FROM listed a, listed b)
SELECT table_a, table_b, rows_a,
       count(shared)::INT AS n_shared, coalesce(string_agg(shared, ',' ORDER BY shared), '') AS shared_columns,
       count(shared_key)::INT AS n_keys, coalesce(string_agg(shared_key, ',' ORDER BY shared_key), '') AS shared_keys,
       CASE WHEN table_a = table_b THEN 'self' WHEN n_keys > 0 THEN 'key' WHEN n_shared > 0 THEN 'plain'
            ELSE 'none' END AS edge
FROM compared GROUP BY 1, 2, 3"""

RELATION_EDGES = f"""
SELECT table_a, table_b, n_shared AS weight, edge, split_part(shared_keys, ',', 1) AS label
FROM ({TABLE_RELATIONS}) WHERE table_a < table_b AND n_shared > 0"""

NULL_RATE = f"""
SELECT table_name, n_rows, n_columns, sum(n_rows - n_present)::BIGINT AS n_missing,
       n_missing / nullif(n_rows * n_columns, 0) AS missing_rate
FROM ({_COLUMN_PROFILES}) GROUP BY 1, 2, 3"""

COLUMN_ROLES = f"""
WITH found AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {APPLICATIONS} WHERE code_gender IS DISTINCT FROM 'XNA')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name,
       CASE WHEN column_name = 'sk_id_curr' THEN 'key' WHEN column_name = 'target' THEN 'label'
            WHEN column_name IN ({render_for_each("'{0}'", APPLICATION_ORDINAL_ENCODED)}) THEN 'coded'
            WHEN column_name IN ({render_for_each("'{0}'", APPLICATION_STRINGS)}) THEN 'one_hot'
            WHEN column_name IN ({render_for_each("'{0}'", APPLICATION_INTEGERS)})
                 AND list_sort(list(DISTINCT coalesce(value, 'null'))) = ['0', '1'] THEN 'flag'
            ELSE 'numeric' END AS role,
       role IN ('coded', 'one_hot', 'flag') AS categorical,
       CASE WHEN role IN ('key', 'label') THEN 0 WHEN role = 'one_hot' THEN count(DISTINCT value) ELSE 1 END
           AS n_features
FROM found GROUP BY column_name"""

_LEVEL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, feature AS column_name, coalesce(value, 'nan') AS level, 1 AS n
        FROM {unpivot_sql(table, columns, read=str)}
        UNION ALL SELECT '{table}', unnest([{render_for_each("'{0}'", columns)}]), 'nan', 0"""
    for table, columns in (
        ("application_train", APPLICATION_STRINGS),
        ("application_test", APPLICATION_STRINGS),
        ("bureau", BUREAU_STRINGS),
        ("bureau_balance", ["status"]),
        ("previous_application", PREVIOUS_STRINGS),
        ("pos_cash_balance", ["name_contract_status"]),
        ("credit_card_balance", ["name_contract_status"]),
    )
)

ONE_HOT_VOCABULARY = f"""
WITH levels AS (
    SELECT table_name, column_name, level, sum(n)::BIGINT AS n_rows,
           regexp_replace(column_name || '_' || level, '[^A-Za-z0-9_]', '', 'g') AS feature
    FROM ({_LEVEL_COUNTS}) GROUP BY 1, 2, 3)
SELECT table_name, column_name, level,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY level = 'nan', level) - 1)::INT AS level_no,
       n_rows, feature, count(*) OVER (PARTITION BY table_name, lower(feature)) > 1 AS collides
FROM levels"""

COERCE_LABELS = f"""
SELECT feature AS column_name, count(value) AS n_values,
       count(*) FILTER (value != floor(value) OR abs(value) > pow(2, 53)) AS n_not_whole,
       if(n_not_whole = 0, 'bigint', 'double') AS label_type,
       if(n_not_whole = 0, min(value), NULL)::BIGINT AS min_label,
       if(n_not_whole = 0, max(value), NULL)::BIGINT AS max_label
FROM {unpivot_sql("previous_application", PREVIOUS_DOUBLES, read=nan_to_null_sql)} GROUP BY 1"""

_LOAN_TABLES = ["pos_cash_balance", "installments_payments", "credit_card_balance"]
_FOREIGN_KEYS = [
    *(
        ("application", child, "sk_id_curr")
        for child in ["bureau", "previous_application", *_LOAN_TABLES]
    ),
    *(("previous_application", child, "sk_id_prev") for child in _LOAN_TABLES),
    ("bureau", "bureau_balance", "sk_id_bureau"),
]

JOIN_COVERAGE = f"WITH application AS {APPLICATIONS} " + " UNION ALL ".join(
    f"""(WITH matched AS (FROM {child} SEMI JOIN {parent} USING ({join_key})),
        orphans AS (FROM {child} ANTI JOIN {parent} USING ({join_key}) WHERE {join_key} IS NOT NULL),
        busiest AS (SELECT {join_key}, count(*) AS n FROM matched GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
    SELECT '{parent}' AS parent_table, '{child}' AS child_table, '{join_key}' AS key_column,
           (SELECT count(*) FROM {parent}) AS n_parents, (SELECT count(*) FROM {child}) AS n_children,
           (SELECT count(*) FROM {child} WHERE {join_key} IS NULL) AS n_null_key,
           (SELECT count(*) FROM matched) AS n_matched, (SELECT count(*) FROM orphans) AS n_orphans,
           (SELECT count(DISTINCT {join_key}) FROM orphans) AS n_orphan_keys,
           (SELECT count(*) FROM {parent} ANTI JOIN {child} USING ({join_key})) AS n_childless,
           coalesce((SELECT n FROM busiest), 0) AS max_children, (SELECT {join_key} FROM busiest) AS busiest_key)"""
    for parent, child, join_key in _FOREIGN_KEYS
)
