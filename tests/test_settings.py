import json
from dataclasses import asdict
from pathlib import Path
from types import SimpleNamespace

import pytest

from cutline.execution import materialize, new_run_dir, get_shared_dir
from cutline.settings import Shock, StudySettings, load_settings


@pytest.mark.parametrize(
    "overrides",
    [
        {"inference": {"alpha": 0}},
        {"inference": {"alpha": 1}},
        {"inference": {"tau": float("nan")}},
        {"inference": {"prior_draws": 0}},
        {"inference": {"resamples": -5}},
        {"comparison": {"mechanism": "Percent"}},
        {"comparison_grid": {"mechanisms": ["rank", "rank"]}},
        {"effects": {"n_refits": 0}},
        {"design": {"rules": []}},
        {"design": {"outlier_mults": [0.5]}},
        {"design": {"outlier_mults": [0.25]}},
        {"appendix": {"stages": ["charts"]}},
        {"signals": {"first_season": 5, "last_season": 4}},
        {"unheard_of": {}},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(overrides):
    with pytest.raises(ValueError):
        load_settings(**overrides)


def test_settings_precedence_is_arguments_then_file_then_defaults(tmp_path):
    config_path = tmp_path / "study.toml"
    config_path.write_text("[inference]\ntau = 0.1\nalpha = 0.3\n")
    inference = load_settings(config_path, inference={"alpha": 0.7}).inference
    assert (inference.alpha, inference.tau, inference.prior_draws) == (0.7, 0.1, 2000)
    assert load_settings() == StudySettings()


def test_example_config_matches_defaults():
    example = load_settings(Path(__file__).parents[1] / "examples" / "study.toml")
    assert json.dumps(asdict(example), default=str) == json.dumps(
        asdict(StudySettings()), default=str
    )


def test_redistributed_fraction_is_capped_below_one():
    assert [Shock("redistribute", size).moved for size in (1, 2, 5, 10)] == [
        0,
        0.25,
        0.95,
        0.95,
    ]


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert (
        new_run_dir(spark).startswith(checkpoint_dir)
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
