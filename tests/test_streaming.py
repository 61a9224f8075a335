"""Tests for streaming jobs that process incoming files across restarts."""

import os
from datetime import date, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from fleetmend.concurrency import run_concurrently
from fleetmend.definitions import list_sql_definitions
from fleetmend.models.store import ModelStore
from fleetmend.models.tree import Node, Tree
from fleetmend.plans import streams
from fleetmend.plans.catalog import JOBS
from fleetmend.plans.live import StreamingJobFactory
from fleetmend.sources import MissingInputError, ParquetTable, SensorFolder
from fleetmend.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS, declared_schema
from fleetmend.streaming.readings import ClosedDailyMeans, DailyMeans
from tests import small_fleet
from tests.small_fleet import at
from tests.support import assert_matches_reference, write_multi_file_tables, write_rows

DAY = date(2024, 3, 8)
NEXT_DAY = DAY + timedelta(days=1)
LINE_SCHEMA = declared_schema("sensor_readings")
THRESHOLD_65_TREE = Tree.of(
    [Node(1, 4, 4, "sensorvalue", 65.0), Node(2, 3, 1), Node(3, 1, 3)]
)


class StreamingHarness:
    """Manage test input directories and the streaming jobs that read them."""

    def __init__(self, spark, home: Path):
        self.home, self._ids = home, count(1)
        self.models = ModelStore(f"{home}/models")
        sources = {name: ParquetTable(f"{home}/{name}") for name in ARRIVAL_COLUMNS}
        for name in sources:
            self.land(name)
        (home / "flights").mkdir()
        sources |= {
            "sensor_files": SensorFolder(f"{home}/flights"),
            "model_nodes": self.models,
        }
        self.jobs = StreamingJobFactory(spark, sources, f"{home}/out")

    def land(self, table, *rows):
        rows_with_ids = [(next(self._ids), *row) for row in rows]
        write_rows(self.home / "draft.parquet", table, rows_with_ids)
        (self.home / table).mkdir(exist_ok=True)
        (self.home / "draft.parquet").rename(
            self.home / table / f"{next(self._ids)}.parquet"
        )

    def land_readings(self, landed_at, *readings):
        rows = [
            (1, "XA-AAA", str(day), str(value), landed_at) for day, value in readings
        ]
        self.land("sensor_readings", *rows)

    def land_kpis(self, day, hours=1):
        self.land("aircraft_utilization", ("XA-AAA", day, hours, 1, 0, at(day)))

    def run(self, job_name, *columns):
        """Run a new job instance on the available input and return its sorted output."""
        job = getattr(self.jobs, job_name)()
        job.run()
        return sorted(job.result().select(*columns).collect())

    def forget_last_batch(self, job_name):
        """Delete the last checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in self.home.glob(f"out/live/{job_name}/checkpoints/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def catch_up(query):
    """Block until a running query has processed all input that arrived before this call."""
    # The first call may return based on a directory listing that began before the files arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def test_each_file_is_ingested_once_regardless_of_age(spark, site):
    assert site.run("file_ingestion", "reading") == []
    (site.home / "flights/1-XA-AAA.csv").write_text(f"date;value\n{DAY};1")
    (site.home / "flights/2-XA-AAA.csv").write_text("made up, without a header")
    assert site.run("file_ingestion", "reading") == [(1,)]
    site.forget_last_batch("file_ingestion")
    (site.home / "flights/3-XA-AAA.csv").write_text(f"value;date\n3;{DAY}")
    os.utime(site.home / "flights/3-XA-AAA.csv", (1, 1))
    assert site.run("file_ingestion", "reading") == [(1,), (3,)]
    output_df = spark.read.parquet(f"{site.home}/out/live/file_ingestion/readings")
    quarantined_df = output_df.filter("section = 'quarantine'").select(
        "file_name", "reason"
    )
    assert quarantined_df.collect() == [("2-XA-AAA.csv", "bad_header")]


def test_late_readings_update_mean_and_batch_replay_is_idempotent(site):
    site.land_readings(at(DAY), (DAY, 1), (DAY, 2))
    assert site.run("daily_means", "readings", "sensorvalue") == [(2, 1.5)]
    site.forget_last_batch("daily_means")
    site.land_readings(at(DAY, 5000), (DAY, 6))
    assert site.run("daily_means", "readings", "sensorvalue") == [(3, 3)]


def test_daily_window_closes_at_midnight_based_on_arrival_time(spark, site):
    def run_closed_means():
        return site.run("closed_daily_means", "timeid", "sensorvalue")

    site.land_readings(at(DAY, 30), (DAY, 1), (NEXT_DAY, 5), ("2031-01-01", 7))
    assert run_closed_means() == []
    site.land_readings(at(DAY, 72) - timedelta(microseconds=1), (DAY, 3))
    assert run_closed_means() == []
    site.land_readings(at(DAY, 72), (DAY, 100))
    assert run_closed_means() == [(DAY, 2)]
    site.forget_last_batch("closed_daily_means")
    site.land_readings(at(DAY, 500), ("no day", 9))
    assert run_closed_means() == [(DAY, 2), (NEXT_DAY, 5)]
    late_df = spark.read.parquet(f"{site.home}/out/live/closed_daily_means/late")
    assert late_df.select("timeid", "reading").collect() == [(DAY, 100)]


def test_reading_delivered_after_window_closes_is_late(spark, site):
    for hours in (80, 30):
        site.land_readings(at(DAY, hours), (DAY, hours))
        assert site.run("closed_daily_means", "timeid") == []
    late_df = spark.read.parquet(f"{site.home}/out/live/closed_daily_means/late")
    assert sorted(row.reading for row in late_df.collect()) == [30, 80]


def test_periodic_job_publishes_before_sleeping(site, monkeypatch):
    def interrupt_sleep(seconds):
        raise InterruptedError(seconds)

    monkeypatch.setattr("fleetmend.streaming.job.sleep", interrupt_sleep)
    site.land_readings(at(DAY), (DAY, 1))
    site.land_readings(at(DAY, 72), (DAY, 2))
    job = site.jobs.closed_daily_means()
    with pytest.raises(InterruptedError, match="120"):
        job.run(every="2 minutes")
    assert job.result().collect() == [("XA-AAA", DAY, 1, 1.0)]


def test_out_of_order_backlog_does_not_close_window_early(site, monkeypatch):
    monkeypatch.setattr("fleetmend.plans.live.CATCH_UP_BYTES", 1)
    for hours in (900, 800, 30):
        site.land_readings(at(DAY, hours), (DAY, hours))
    assert site.run("closed_daily_means", "timeid", "sensorvalue") == [(DAY, 30)]


def test_grace_period_accepts_out_of_order_readings(spark, site):
    readings_stream = ParquetTable(f"{site.home}/sensor_readings").watch(
        spark, LINE_SCHEMA
    )
    job = ClosedDailyMeans(readings_stream, site.home / "out", grace_days=1)
    for hours, value in [(80, 100), (70, 1), (96, 100)]:
        site.land_readings(at(DAY, hours), (DAY, value))
        job.run()
    assert job.result().collect() == [("XA-AAA", DAY, 1, 1.0)]


def test_feature_join_handles_either_arrival_order(site):
    columns = ("timeid", "flighthours", "sensorvalue")
    site.land_readings(at(DAY), (DAY, 60))
    site.land_kpis(NEXT_DAY, hours=2)
    assert site.run("feature_table", *columns) == []
    site.land_readings(at(DAY), (NEXT_DAY, 70))
    site.land_kpis(DAY, hours=1)
    assert site.run("feature_table", *columns) == [(DAY, 1, 60), (NEXT_DAY, 2, 70)]
    site.land_kpis(DAY, hours=None)
    assert site.run("feature_table", *columns) == [(DAY, None, 60), (NEXT_DAY, 2, 70)]


def test_risk_board_rescores_without_reverting_to_earlier_day(spark, site):
    columns = ("timeid", "sensorvalue", "prediction")
    earlier_day = DAY - timedelta(days=40)
    site.models.save(spark, THRESHOLD_65_TREE)
    site.land_kpis(earlier_day)
    site.land_kpis(DAY)
    site.land_readings(at(DAY), (DAY, 60))
    assert site.run("risk_board", *columns) == [(DAY, 60, 0)]
    site.land_readings(at(DAY), (earlier_day, 99))
    assert site.run("risk_board", *columns) == [(DAY, 60, 0)]
    site.land_readings(at(DAY), (DAY, 80), (NEXT_DAY, 10))
    assert site.run("risk_board", *columns) == [(DAY, 70, 1)]


def test_label_known_on_uses_earliest_log_entry(site):
    def log_interruption_and_run(logged_on):
        site.land(
            "operation_interruptions",
            ("XA-AAA", at(DAY), "Delay", "3453", at(logged_on)),
        )
        return site.run("label_updates", "maintenance", "known_on")

    site.land_readings(at(DAY), (DAY, 60), (NEXT_DAY, 60))
    site.land_kpis(DAY)
    site.land_kpis(NEXT_DAY)
    assert log_interruption_and_run(NEXT_DAY) == [(0, None), (1, NEXT_DAY)]
    assert log_interruption_and_run(DAY) == [(0, None), (1, DAY)]


def test_classifier_loads_new_model_without_restart(spark, site):
    (site.home / "flights/1-XA-AAA.csv").write_text(f"date;value\n{DAY};70")
    site.land_kpis(DAY)
    site.models.save(spark, THRESHOLD_65_TREE)
    request = ("XA-AAA", str(DAY), at(DAY))
    with site.jobs.classifier().running(processingTime="0 seconds") as (query,):
        site.land("prediction_requests", request, ("XA-AAA", "soon", at(DAY)))
        catch_up(query)
        site.models.save(spark, Tree.of([Node(1, 9, 1)]))
        site.land("prediction_requests", request)
        catch_up(query)
    site.forget_last_batch("classifier")
    responses = site.run("classifier", "model_id", "status", "prediction")
    assert responses == [(1, "bad_request", None), (1, "ok", 1), (2, "ok", 0)]


def test_classifier_requires_saved_model(site):
    with pytest.raises(MissingInputError, match="no saved model"):
        site.jobs.classifier()


def test_source_with_missing_columns_is_rejected(spark, tmp_path):
    spark.sql("SELECT '' AS aircraftid").write.parquet(
        f"{tmp_path}/sensor_readings.parquet"
    )
    with pytest.raises(MissingInputError, match="date_text, value_text"):
        StreamingJobFactory(spark, tmp_path, tmp_path).daily_means()


def test_request_waits_for_features_and_keeps_first_prediction(spark, site):
    def run_classifier():
        return site.run("waiting_classifier", "status", "waited_seconds", "sensorvalue")

    def write_sensor_file(name, value):
        (site.home / "flights" / name).write_text(f"date;value\n{DAY};{value}")
        os.utime(site.home / "flights" / name, (1, 1))

    site.models.save(spark, THRESHOLD_65_TREE)
    site.land("prediction_requests", ("XA-AAA", str(DAY), at(DAY, -1)))
    write_sensor_file("1-XA-AAA.csv", 70)
    assert run_classifier() == [("no_kpi", None, None)]
    site.forget_last_batch("waiting_classifier")
    site.land_kpis(DAY)
    assert run_classifier() == [("ok", 3600, 70)]
    write_sensor_file("2-XA-AAA.csv", 10)
    assert run_classifier() == [("ok", 3600, 70)]


def test_request_before_first_model_does_not_block_later_predictions(site):
    earlier_day = DAY - timedelta(days=30)
    site.land_readings(at(earlier_day), (earlier_day, 60))
    site.land(
        "operation_interruptions",
        ("XA-AAA", at(earlier_day), "Delay", "3453", at(earlier_day)),
    )
    (site.home / "flights/1-XA-AAA.csv").write_text(f"date;value\n{DAY};70")
    for day in (earlier_day, DAY):
        site.land_kpis(day)
        site.land("prediction_requests", ("XA-AAA", str(DAY), at(day)))
    responses = site.run("retraining_classifier", "status", "prediction", "model_id")
    assert responses == [("no_model", None, None), ("ok", 1, 20240304)]


def test_interrupted_backfill_resumes_from_checkpoint(
    spark, folders, tmp_path, monkeypatch
):
    original_take_in = DailyMeans.take_in

    def write_then_interrupt(job, batch_df, batch_id):
        original_take_in(job, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(DailyMeans, "take_in", write_then_interrupt)
        streams.stream_daily_sensor_mean(spark, folders["scattered"], tmp_path)
    result_df = streams.stream_daily_sensor_mean(spark, folders["scattered"], tmp_path)
    assert_matches_reference(result_df, folders["awkward"], "daily_sensor_mean")
    assert len(list(tmp_path.glob("live/daily_means/daily_means/*"))) >= 3


@pytest.mark.parametrize("files", [1, 6])
def test_second_run_ingests_new_file(spark, tmp_path, files):
    job_names = [
        name
        for name in JOBS
        if name.startswith("stream_") and name in list_sql_definitions()
    ]
    source_table_by_job = {
        "stream_ingest_sensor_files": "sensor_files",
        "stream_label_updates": "operation_interruptions",
        "stream_classify_requests": "prediction_requests",
        "stream_answer_when_ready": "prediction_requests",
    }

    def run_twice(name):
        tables = small_fleet.tables()
        table = source_table_by_job.get(name, "sensor_readings")
        arrival_index = list(SCHEMAS[table]).index(ARRIVAL_COLUMNS[table])
        *initial_rows, penultimate_row, last_row = sorted(
            tables[table][:20], key=lambda row: row[arrival_index]
        )
        data_dir = write_multi_file_tables(
            tmp_path / name, files, **tables | {table: initial_rows}
        )
        JOBS[name](spark, data_dir, data_dir)
        write_rows(
            Path(data_dir, f"{table}.parquet/new.parquet"),
            table,
            [penultimate_row, last_row],
        )
        assert_matches_reference(JOBS[name](spark, data_dir, data_dir), data_dir, name)

    run_concurrently(spark, [partial(run_twice, name) for name in job_names])


@pytest.mark.parametrize("files", [1, 6])
def test_mismatched_numeric_types_are_cast_after_reading(spark, site, files):
    site.land_readings(at(DAY), (DAY, 60))
    kpis_df = spark.range(files, numPartitions=files).selectExpr(
        "int(id) AS record_id",
        "'XA-AAA' AS aircraftid",
        f"date'{DAY}' AS timeid",
        "1.5D AS flighthours",
        "1L AS flightcycles",
        "0 AS delayedminutes",
    )
    kpis_df.write.parquet(f"{site.home}/kpis")
    tables = {
        "sensor_readings": ParquetTable(f"{site.home}/sensor_readings"),
        "aircraft_utilization": ParquetTable(f"{site.home}/kpis"),
    }
    features = streams.stream_feature_matrix(spark, tables).collect()
    assert features == [("XA-AAA", DAY, files - 1, 1.5, 1, 0, 60)]
