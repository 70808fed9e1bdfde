"""Test that the examples in the README work."""

import re
from pathlib import Path

import yaml

from tipforge.plans.settings import Settings


def _extract_code_block(language: str) -> str:
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    return re.search(f"```{language}\n(.*?)```", readme, re.DOTALL).group(1)


def test_settings_example_is_valid():
    settings = Settings().updated(**yaml.safe_load(_extract_code_block("yaml")))
    assert settings.drift.chunk_period == "W"
    assert all(
        candidate.regressor()
        for candidate in settings.model_selection.candidates.values()
    )


def test_library_example_runs(spark, small_dir, workspace):
    namespace = {"spark": spark, "data_dir": small_dir, "workspace": workspace}
    exec(_extract_code_block("python"), namespace)
    assert namespace["errors"].filter("split = 'test'").first().r2 > 0.7
    assert namespace["alerts"].filter("column_name = 'trip_distance'").count() >= 4
