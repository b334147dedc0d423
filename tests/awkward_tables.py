"""Build a test copy of the lender's tables with synthetic edge cases injected."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskweave.sources.tables import CREDIT_TABLES

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0]
EDGE_CASE_STRINGS = [
    None,
    "",
    "nan",
    "NaN",
    " ",
    "it's `odd`",
    "${env:HOME}",
    'a\\"b;c\nd',
    "x.y",
    "\U0001f4ce",
    "～",
]

# No missing values are injected into these columns, so the code paths for complete columns are also tested.
_PRESERVED_COLUMNS = {"region_price_index", "region_job_index", "flag_work_phone"}
_COLUMN_OVERRIDES = {
    "living_area_medi": None,
    "days_registration": 0.1,
    "amt_credit_sum_limit": None,
    "amt_credit_limit": 7.5,
}

_EDGE_CASE_FILES = {
    "edge cases.csv": [
        "﻿Sk_Id_Curr,amt_credit,AGENT_NOTE",
        '1,1e3,"two\r\nlines, ""quoted""; and \\"',
        "+2,.5,",
        "9223372036854775808,1,too large an id",
        "3, 1,blank before the number",
        "4,1d,suffix",
        "5,Infinity,spelled out",
        '"6",-inf,"NA"',
        '7,"8\n",line feed after the number',
        ",,",
        '""',
        "",
        "1.0,2,fractional id",
        '8,5.,"' + 'long ""text"", ' * 20_000 + '"',
    ],
    "header only.csv": ["SK_ID_CURR,X"],
    "upper.CSV": ["TARGET", "1"],
}


def write_edge_case_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables with nulls, NaNs, infinities, unusual strings, duplicates, constant/null columns and key skew."""
    rng = random.Random(7)
    for name in (
        *CREDIT_TABLES,
        "study_trials",
        "application_csv",
        "nan_decisions",
        "model_trees",
    ):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name in CREDIT_TABLES:
            _inject_edge_cases(name, rows, table.schema, rng)
        elif name == "study_trials":
            for row in rng.sample(rows, len(rows) // 5):
                row[rng.choice(["trial_value", "params_c"])] = rng.choice(
                    [None, math.nan]
                )
        elif name == "application_csv":
            for file_name, lines in _EDGE_CASE_FILES.items():
                rows += [
                    {"file_name": file_name, "line_no": n, "line_text": text}
                    for n, text in enumerate(lines, 1)
                ]
        elif name == "nan_decisions":
            rules = {
                "name_housing_type": "max",
                "name_education_type": "mean",
                "flood_zone_mode": "1",
            }
            rows += [
                {"rule_no": 100 + n, "rule_key": key, "treatment": rules[key]}
                for n, key in enumerate(rules)
            ]
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], table.schema),
                table_dir / f"part-{part}.parquet",
            )


def _inject_edge_cases(
    table_name: str, rows: list[dict], schema: pa.Schema, rng: random.Random
) -> None:
    for field in list(schema)[1:]:
        edge_values = {pa.float64(): EDGE_CASE_NUMBERS, pa.int64(): [None]}.get(
            field.type, rng.sample(EDGE_CASE_STRINGS, 3)
        )
        for row in rows:
            if field.name in _COLUMN_OVERRIDES:
                row[field.name] = _COLUMN_OVERRIDES[field.name]
            elif field.name not in _PRESERVED_COLUMNS and rng.random() < 0.02:
                row[field.name] = rng.choice(edge_values)
            elif field.name == "sk_id_curr" and rng.random() < 1 / 3:
                row[field.name] = 100001
    if table_name.endswith(("balance", "payments")):
        rows += rng.sample(rows, len(rows) // 20)
