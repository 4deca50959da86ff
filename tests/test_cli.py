"""Test the CLI commands on a small synthetic study."""

import datetime as dt
import json
from pathlib import Path

import pytest

from cindergrid.cli import main
from cindergrid.config import Study
from cindergrid.plans.period import Period
from cindergrid.plans.requests import plan_detection_requests
from cindergrid.queries import quality
from cindergrid.sources.tables import InputTables
from tests.builders import csv_body, day, weather_document, read_files, mirror

EXAMPLE = str(Path(__file__).parents[1] / "examples" / "study.toml")


@pytest.fixture
def study(spark, tmp_path, monkeypatch) -> str:
    """Write a study config with one region and two windows, backed by directories of mock service responses."""
    responses_by_window = {
        0: csv_body("10,10,2020-01-05,2", "10,10,2020-01-06,3"),
        5: "Error: made up",
    }
    urls = mirror(
        tmp_path / "mirror",
        Period(day(0), day(9)),
        responses_by_window,
        json.dumps(weather_document(days=range(10))),
    )
    monkeypatch.setenv("MIRROR_URL", urls[0])
    config_path = tmp_path / "study.toml"
    config_path.write_text(f"""
        landing = "{tmp_path}/landing"
        table = "{tmp_path}/joined"
        report = "{tmp_path}/report"
        snapshot = "{tmp_path}/tables"
        period = {{ start = {day(0)}, end = {day(9)} }}
        forest = {{ trees = 3, min_leaf_rows = 1 }}
        regions.north = {{ bbox = "0,0,20,20", lat = 10.0, lon = 10 }}
        services.detections.base_url = "${{MIRROR_URL}}"
        services.weather.base_url = "{urls[1]}"
    """)
    return str(config_path)


def test_fetches_loads_audits_and_analyses_study(spark, study, tmp_path, capsys):
    assert main(["missing", study]) == 0
    assert "|north |absent|2 " in capsys.readouterr().out
    assert main(["run", study]) == 0
    assert "|north |2 " in capsys.readouterr().out
    assert main(["audit", study]) == 0
    assert "|detections|error_text|1 " in capsys.readouterr().out
    assert main(["analyse", study]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/report/regions").first().mean_total_frp == 2.5
    )


def test_snapshot_queries_match_file_based_load(spark, study, tmp_path):
    assert main(["run", study]) == main(["snapshot", study]) == 0
    snapshot_dir = str(tmp_path / "tables")
    assert [
        row.change
        for row in quality.reconcile_stored_table(spark, snapshot_dir).collect()
    ] == ["same"] * 2
    assert [
        row.status
        for row in quality.validate_detections(spark, snapshot_dir).distinct().collect()
    ] == ["ok"] * 2
    landed_at = (
        InputTables(spark, snapshot_dir)
        .archives()
        .first()
        .landed_at.replace(tzinfo=dt.UTC)
    )
    assert abs(dt.datetime.now(dt.UTC) - landed_at) < dt.timedelta(minutes=10)


def test_run_reports_failed_step_and_exits_nonzero(study, tmp_path, capsys):
    (tmp_path / "landing").write_text("a file where the folder should be")
    assert main(["run", study]) == 1
    assert "step 'prepare the landing folder' failed" in capsys.readouterr().err


def test_run_loads_partial_data_and_reports_failed_requests(study, tmp_path, capsys):
    extended_config = (
        Path(study).read_text().replace(f"start = {day(0)}", f"start = {day(-5)}")
    )
    Path(study).write_text(
        f"{extended_config}\nservices.detections.attempts = 1\nservices.weather.attempts = 1"
    )
    assert main(["run", study]) == 1
    assert "2 requests could not be reached" in capsys.readouterr().err
    assert (
        len(read_files(tmp_path / "landing")) == 2
        and (tmp_path / "joined/versions").exists()
    )


def test_example_study_plans_requests_for_full_period(spark, monkeypatch):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    example = Study.read(EXAMPLE)
    assert (
        plan_detection_requests(
            example.region_table(spark), example.observation_period()
        ).count()
        == 3 * 895
    )
    assert (example.forest_settings().trees, example.forest_settings().max_depth) == (
        100,
        20,
    )
    with pytest.raises(ValueError, match="DATABASE_URL"):
        example.database_table(spark)
