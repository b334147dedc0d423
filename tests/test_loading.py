from __future__ import annotations

from riskweave.plans.datasets import load_matrix
from riskweave.sources.outputs import OutputStore


def test_unlabelled_rows_are_sorted_without_rereading_export(spark, tmp_path):
    outputs = OutputStore(spark, str(tmp_path))
    df = spark.range(20).selectExpr(
        "20 - id AS sk_id_curr", "IF(id < 5, NULL, id % 2) AS target", "id / 2 AS x"
    )
    with outputs.publish("export_auto") as version:
        version.write_csv("rows", df)
        version.write_json("schema", df.schema.jsonValue())
        version.write_json("categorical", [])
    loaded_df = load_matrix(outputs, "auto", "test").rows
    assert loaded_df.inputFiles() == []
    assert [(row.row_id, row.features[0]) for row in loaded_df.collect()] == [
        (n, 10 - n / 2) for n in range(16, 21)
    ]
