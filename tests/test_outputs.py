from __future__ import annotations

from types import SimpleNamespace

import pytest

from riskweave import cli
from riskweave.runtime import collect_bounded, get_shared_dir
from riskweave.sources.outputs import OutputStore

KEY_VALUE_SCHEMA = "k bigint, v string"


@pytest.fixture
def outputs(spark, tmp_path) -> OutputStore:
    return OutputStore(spark, str(tmp_path))


def test_interrupted_publish_keeps_previous_version(outputs):
    with outputs.publish("job") as version:
        version.write_json("value", 1)
    with pytest.raises(InterruptedError), outputs.publish("job") as version:
        version.write_json("value", 2)
        raise InterruptedError
    assert outputs.latest("job").read_json("value") == 1
    with outputs.publish("job") as version:
        version.write_json("value", 3)
    assert outputs.latest("job").read_json("value") == 3


def test_stage_reruns_only_when_inputs_change(outputs):
    build_calls = []
    for fingerprint in ("a", "a", "b", "b", "a"):
        outputs.stage("job", fingerprint, build_calls.append)
    assert len(build_calls) == 3


def test_default_output_root_is_under_checkpoint_dir(spark):
    assert OutputStore(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "levels")) == 3
    with pytest.raises(ValueError, match="more than 3 levels"):
        collect_bounded(spark.range(4), 3, "levels")


def test_cli_passes_settings_and_stores_result(outputs, tiny_dir):
    cli.main(
        [
            "histogram",
            tiny_dir,
            outputs.root,
            "--set",
            "bins=4",
            "--set",
            "table=bureau",
        ]
    )
    assert {
        row.bin
        for row in outputs.latest("histogram_result").read_table("rows").collect()
    } == {0, 1, 2, 3}


def test_cli_rejects_unknown_setting(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["histogram", tiny_dir, "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err
