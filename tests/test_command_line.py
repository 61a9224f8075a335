"""Tests for the pipeline stages, the CLI and its configuration file."""

import pytest

from fleetmend import LabelRule
from fleetmend.cli import main
from fleetmend.configuration import ConfigurationError, read_configuration
from fleetmend.plans.stages import run_stages
from fleetmend.sources import JdbcTable, SensorFolder
from tests.small_fleet import LAST_DAY
from tests.support import assert_matches_reference


@pytest.fixture
def fleetmend(spark, folders, tmp_path, capsys):
    """Provide a CLI runner for the small fleet dataset that returns the exit code and output."""

    def run_cli(*args):
        try:
            exit_code = (
                main(["--data", folders["awkward"], "--out", str(tmp_path), *args]) or 0
            )
        except SystemExit as exc:
            exit_code = exc.code
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_stages_resume_from_saved_outputs(fleetmend, spark, tmp_path):
    assert fleetmend("run", "matrix") == (0, "stages run: matrix\n")
    _, output = fleetmend("run", "--resume")
    assert "recall_positive" in output and output.endswith("stages run: train, score\n")
    assert fleetmend("run", "--resume") == (0, "stages run: none\n")
    predictions = sorted(spark.read.parquet(f"{tmp_path}/answers").collect())
    fleetmend("run", "matrix")
    assert fleetmend("run", "--resume")[1].endswith("stages run: train, score\n")
    assert sorted(spark.read.parquet(f"{tmp_path}/answers").collect()) == predictions


def test_runs_all_stages_by_default(fleetmend):
    assert fleetmend()[1].endswith("stages run: matrix, train, score\n")


@pytest.mark.parametrize(
    ("stage", "lack"), [("train", "no matrix"), ("score", "no saved model")]
)
def test_stage_reports_missing_upstream_output(fleetmend, stage, lack):
    exit_code, output = fleetmend("run", stage)
    assert exit_code == 1 and lack in output


@pytest.mark.parametrize(
    "arguments", [["run", "deploy"], ["run", "train", "score"], ["job", "x"]]
)
def test_rejects_unknown_names_and_extra_arguments(fleetmend, tmp_path, arguments):
    assert fleetmend(*arguments)[0] == 2
    assert not list(tmp_path.iterdir())


def test_run_stages_rejects_unknown_stage(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown stage"):
        run_stages(spark, {}, tmp_path, "deploy")


@pytest.mark.parametrize(
    ("aircraft", "day", "reply"),
    [
        ("XA-AAA", str(LAST_DAY), "unscheduled_maintenance"),
        ("XZ-ZZZ", str(LAST_DAY), "no_sensor"),
        ("XA-AAA", "tomorrow", "bad_request"),
    ],
)
def test_ask_prints_single_line_response(fleetmend, aircraft, day, reply):
    assert fleetmend("ask", aircraft, day) == (0, f"{aircraft} {day}: {reply}\n")


def test_runs_job_by_name(fleetmend, spark, folders, tmp_path):
    assert fleetmend("job", "extract_utilization")[0] == 0
    result = spark.read.parquet(f"{tmp_path}/results/extract_utilization")
    assert_matches_reference(result, folders["awkward"], "extract_utilization")


def test_job_accepts_parameters_as_cli_options(fleetmend, spark, tmp_path):
    assert fleetmend("job", "matrix_as_of_cutoff", "--cutoff", "2024-02-10")[0] == 0
    matrix = spark.read.parquet(f"{tmp_path}/results/matrix_as_of_cutoff")
    assert str(max(row.timeid for row in matrix.collect())) == "2024-02-02"


def test_help_lists_job_descriptions(fleetmend):
    exit_code, output = fleetmend("job", "--help")
    assert (
        exit_code == 0
        and "alert_episodes" in output
        and "Merge consecutive alert days" in output
    )


def test_watch_ingests_configured_folder(fleetmend, spark, tmp_path):
    (tmp_path / "flights").mkdir()
    (tmp_path / "flights/1-XA-AAA.csv").write_text("date;value\n2024-01-01;5")
    config = tmp_path / "fleet.toml"
    config.write_text(
        f'[sensor_files]\nformat = "sensor_folder"\npath = "{tmp_path}/flights"'
    )
    assert (
        fleetmend("--config", str(config), "watch", "file_ingestion", "--once")[0] == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/live/file_ingestion/readings").first().reading
        == 5
    )


def test_passwords_are_read_from_environment_and_hidden_in_repr(tmp_path, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "made-up")
    (tmp_path / "fleet.toml").write_text("""
        label = { horizon_days = 3 }
        sensor_readings = { format = "sensor_folder", path = "flights" }

        [aircraft_utilization]
        format = "jdbc"
        url = "jdbc:postgresql://warehouse.example/fleet"
        table = "kpis"
        options = { password = { env = "WAREHOUSE_PASSWORD" } }
        """)
    inputs = read_configuration(tmp_path / "fleet.toml")
    assert inputs.label == LabelRule(horizon_days=3)
    assert list(inputs.tables.values()) == [
        SensorFolder("flights"),
        JdbcTable(
            "jdbc:postgresql://warehouse.example/fleet", "kpis", {"password": "made-up"}
        ),
    ]
    assert "made-up" not in repr(inputs)


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ("[flights]", "unknown table"),
        ("[sensor_files]", "format of sensor_files"),
        ("[sensor_files]\nformat = 'parquet'", "path"),
        ("[sensor_files]\npath = { env = 'NO_SUCH_VARIABLE' }", "NO_SUCH_VARIABLE"),
        ("[label]\nhorizon = 3", "horizon"),
        ("[label", "Expected"),
    ],
)
def test_invalid_configuration_raises_descriptive_error(tmp_path, text, fault):
    (tmp_path / "fleet.toml").write_text(text)
    with pytest.raises(ConfigurationError, match=fault):
        read_configuration(tmp_path / "fleet.toml")
