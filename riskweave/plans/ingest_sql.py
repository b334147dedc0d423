"""DuckDB SQL implementations of the CSV jobs."""

from __future__ import annotations

from riskweave.plans.common_sql import (
    APPLICATION_DOUBLES,
    APPLICATION_STRINGS,
    APPLICATIONS,
    render_for_each,
    nan_to_null_sql,
)

_INTEGER_COLUMNS = ["sk_id_curr", "target"]
_STRING_COLUMNS = [
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_income_type",
    "organization_type",
]
_DOUBLE_COLUMNS = [
    "days_birth",
    "days_employed",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "cnt_fam_members",
]

_IS_INTEGER = (
    "(regexp_full_match({0}, '[+-]?[0-9]+') AND try_cast({0} AS BIGINT) IS NOT NULL)"
)
_IS_DOUBLE = (
    r"regexp_full_match({0}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf')"
)


def _split_fields_sql(line: str) -> str:
    return f"""[if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


_HEADERS_AND_RECORDS = f"""
WITH headers AS (
    SELECT file_name, {_split_fields_sql("regexp_replace(line_text, '^' || chr(65279), '')")} AS names
    FROM application_csv WHERE line_no = 1),
records AS (
    SELECT file_name, line_no,
           [if(f IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, f) FOR f IN {_split_fields_sql("line_text")}] AS fields
    FROM application_csv WHERE line_no > 1 AND line_text != '')"""

APPLICATION_CSV_INGEST = f"""{_HEADERS_AND_RECORDS},
named AS (
    SELECT file_name, line_no, len(fields) = len(names) AS complete,
           {render_for_each("fields[list_position([lower(n) FOR n IN names], '{0}')] AS {0}",
                 [*_INTEGER_COLUMNS, *_STRING_COLUMNS, *_DOUBLE_COLUMNS, "agent_note"])}
    FROM records JOIN headers USING (file_name)),
judged AS (
    SELECT *, CASE WHEN NOT complete THEN 'field_count'
                   WHEN {render_for_each("{0} IS NOT NULL AND NOT " + _IS_INTEGER, _INTEGER_COLUMNS, " OR ")}
                        OR {render_for_each("NOT " + _IS_DOUBLE, _DOUBLE_COLUMNS, " OR ")} THEN 'bad_number'
                   WHEN sk_id_curr IS NULL THEN 'no_id' ELSE 'ok' END AS verdict
    FROM named)
SELECT file_name, line_no, verdict,
       {render_for_each("if(verdict = 'ok', try_cast({0} AS BIGINT), NULL) AS {0}", _INTEGER_COLUMNS)},
       {render_for_each("if(verdict = 'ok', {0}, NULL) AS {0}", _STRING_COLUMNS)},
       {render_for_each("if(verdict = 'ok', try_cast({0} AS DOUBLE), NULL) AS {0}", _DOUBLE_COLUMNS)},
       if(verdict = 'ok', agent_note, NULL) AS agent_note
FROM judged"""

CSV_SCHEMA_INFERENCE = f"""{_HEADERS_AND_RECORDS},
listed AS (
    SELECT file_name, len(names) AS width, unnest(names) AS column_name, unnest(range(len(names)))::INT AS position
    FROM headers),
found AS (
    SELECT listed.* EXCLUDE (width), line_no, fields[position + 1] AS field
    FROM listed LEFT JOIN records ON records.file_name = listed.file_name AND len(fields) = width)
SELECT file_name, position, column_name, count(line_no) AS n_records, count(line_no) - count(field) AS n_null,
       CASE WHEN bool_and({_IS_INTEGER.format("field")} IS TRUE) THEN 'bigint'
            WHEN bool_and({_IS_DOUBLE.format("field")} IS NOT FALSE) THEN 'double' ELSE 'string' END AS inferred_type
FROM found GROUP BY 1, 2, 3"""

CSV_REDELIMIT = rf"""
WITH split AS (SELECT *, {_split_fields_sql("line_text")} AS fields FROM application_csv WHERE ends_with(file_name, '.csv'))
SELECT file_name, line_no, if(line_text = '', 0, len(fields))::INT AS n_fields,
       if(line_text IN ('', '""'), line_text, array_to_string(
           [if(regexp_matches(f, '[;"\r\n]'), '"' || replace(f, '"', '""') || '"', f) FOR f IN fields], ';'))
           AS new_text
FROM split"""

CSV_EXPORT_ROUNDTRIP = f"""
SELECT * REPLACE ({render_for_each("nullif({0}, '') AS {0}", APPLICATION_STRINGS)},
                  {render_for_each(nan_to_null_sql("{0}") + " AS {0}", APPLICATION_DOUBLES)})
FROM {APPLICATIONS}"""
