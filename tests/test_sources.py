"""Tests for reading folder, text file, JDBC and catalog sources, and for writing results."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetmend.columns import EXPORT_COLUMNS
from fleetmend.operators.reading_store import load_readings
from fleetmend.plans import ingestion, labelling, preparation, serving
from fleetmend.plans.fleet import Fleet
from fleetmend.sources import (
    CatalogTable,
    CsvTable,
    JdbcTable,
    MissingInputError,
    SensorFolder,
    tables_in,
)
from fleetmend.sources.folders import Folder
from fleetmend.sources.scratch import materialize, scratch_folder
from tests import small_fleet
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_sql,
    get_physical_plan,
    settings,
    write_tables,
)

# Embedded Derby ships with Spark and runs in-process, so it needs no server or open port.
DATABASE = "jdbc:derby:memory:warehouse;create=true"
DATABASE_OPTIONS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module")
def with_real_files(tmp_path_factory):
    """Write the small fleet dataset with its sensor files as raw files in a directory."""
    data_dir = tmp_path_factory.mktemp("delivered")
    tables = small_fleet.tables()
    (data_dir / "sensor_files").mkdir()
    for name, _, text in tables["sensor_files"]:
        (data_dir / "sensor_files" / name).write_bytes(text.encode())
    return write_tables(data_dir, **tables)


@pytest.fixture(scope="module")
def database(spark, folders):
    """Return small fleet sources with KPIs and interruptions in Derby (uppercase identifiers)."""
    tables = tables_in(spark, folders["awkward"])
    for name, partition_col in [
        ("aircraft_utilization", "timeid"),
        ("operation_interruptions", None),
    ]:
        df = tables[name].read(spark)
        df = df.toDF(*map(str.upper, df.columns))
        df.write.jdbc(DATABASE, f"{name}_loaded", properties=DATABASE_OPTIONS)
        columns = ", ".join(
            (
                f"CAST({column} AS VARCHAR(20)) AS {column}"
                if dtype == "string"
                else column
            )
            for column, dtype in df.dtypes
        )
        subquery = f"(SELECT {columns} FROM {name}_loaded) AS {name}"
        tables[name] = JdbcTable(
            DATABASE, subquery, DATABASE_OPTIONS, partition_col, connections=4
        )
    return tables


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_sensor_files,
        labelling.build_matrix_from_files,
        serving.classify_requests,
    ],
)
def test_sensor_folder_is_parsed_using_per_file_headers(spark, with_real_files, job):
    assert isinstance(tables_in(spark, with_real_files)["sensor_files"], SensorFolder)
    assert_matches_reference(job(spark, with_real_files), with_real_files, job.__name__)


def test_empty_and_hidden_files_are_reported(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in {
        "1-XA-AAA.csv": "",
        "_2-XA-AAA.csv": "date;value",
        ".3.csv": "x",
    }.items():
        (tmp_path / "in" / name).write_text(text)
    tables = {"sensor_files": SensorFolder(f"{tmp_path}/in")}
    expected = [
        ("1-XA-AAA.csv", "empty"),
        ("_2-XA-AAA.csv", "unread"),
        (".3.csv", "unread"),
    ]
    audit_df = ingestion.sensor_file_audit(spark, tables)
    assert_same_rows(audit_df.select("file_name", "status").collect(), expected)
    ingestion.ingest_sensor_files(spark, tables, tmp_path)
    quarantine_df = spark.read.parquet(f"{tmp_path}/file_readings/section=quarantine")
    assert_same_rows(quarantine_df.select("file_name", "reason").collect(), expected)


def test_split_of_export_without_ids_is_independent_of_partitioning(spark, tmp_path):
    lines = [
        ",".join(EXPORT_COLUMNS),
        *(f"{i % 2},{i % 300},3,0,60" for i in range(1000)),
    ]
    (tmp_path / "history_matrix.csv").write_text("\n".join(lines))
    baseline = sorted(preparation.train_test_split(spark, tmp_path).collect())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        assert (
            sorted(preparation.train_test_split(spark, tmp_path).collect()) == baseline
        )
    assert len({row.line_id for row in baseline}) == 1000


def test_file_names_are_url_decoded_and_bom_is_stripped(spark, tmp_path):
    (tmp_path / "a b+50%-XA-AAA.csv").write_text(
        "date;value\n2024-01-01;5", encoding="utf-8-sig"
    )
    df = ingestion.ingest_sensor_files(
        spark, {"sensor_files": SensorFolder(str(tmp_path))}
    )
    assert df.collect() == [("a b+50%-XA-AAA.csv", "XA-AAA", date(2024, 1, 1), 5.0)]


def test_files_of_unrequested_aircraft_are_not_opened(spark, folders, tmp_path):
    (tmp_path / "1-XA-AAA.csv").write_text(f"date;value\n{small_fleet.LAST_DAY};5")
    (tmp_path / "2-XY-YYYY.gz").write_text("made up to fail when it is unpacked")
    tables = tables_in(spark, folders["awkward"]) | {
        "sensor_files": SensorFolder(str(tmp_path))
    }
    feature_rows = serving.request_features(spark, tables).collect()
    assert {row.sensorvalue for row in feature_rows} == {5, None}


def test_empty_folder_returns_empty_results(spark, folders, tmp_path):
    tables = tables_in(spark, folders["awkward"]) | {
        "sensor_files": SensorFolder(str(tmp_path))
    }
    for job in (ingestion.ingest_sensor_files, labelling.build_matrix_from_files):
        assert_matches_reference(job(spark, tables), folders["empty"], job.__name__)


def test_unreadable_files_are_quarantined_with_full_contents(spark, folders, tmp_path):
    ingestion.ingest_sensor_files(spark, folders["awkward"], tmp_path)
    quarantine_df = spark.read.parquet(f"{tmp_path}/file_readings/section=quarantine")
    file_contents = {
        name: text for name, _, text in small_fleet.tables()["sensor_files"]
    }
    statuses = (
        run_reference_sql(folders["awkward"], "sensor_file_audit")
        .set_index("file_name")
        .status
    )
    unreadable = statuses[statuses.isin(["empty", "bad_header"])]
    expected = [
        (name, status, file_contents[name]) for name, status in unreadable.items()
    ]
    assert_same_rows(
        quarantine_df.select("file_name", "reason", "file_text").collect(), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        ingestion.extract_utilization,
        ingestion.extract_unscheduled_interruptions,
        labelling.labelled_matrix,
        serving.lookup_requested_kpis,
    ],
)
def test_jdbc_sources_match_reference(spark, folders, database, job):
    assert_matches_reference(job(spark, database), folders["awkward"], job.__name__)


def test_jdbc_reads_push_down_filters_and_are_partitioned(spark, database):
    plan = get_physical_plan(
        ingestion.extract_unscheduled_interruptions(spark, database)
    )
    assert "*StringStartsWith(SUBSYSTEM,3453)" in plan
    assert "LOGGED_AT" not in re.search("ReadSchema: .*", plan).group()
    assert database["aircraft_utilization"].read(spark).rdd.getNumPartitions() == 4
    assert database["operation_interruptions"].read(spark).rdd.getNumPartitions() == 4


def test_csv_columns_are_cast_to_schema_types(spark, tmp_path):
    header = (
        "Record_Id,AircraftId,TimeId,FlightHours,FlightCycles,DelayedMinutes,a remark"
    )
    (tmp_path / "kpis.csv").write_text(
        f"{header}\n10,XA-AAA,2024-01-01 10:00,1.234,2,none,fine"
    )
    snapshot_df = ingestion.extract_utilization(
        spark, {"aircraft_utilization": CsvTable(f"{tmp_path}/kpis.csv")}
    )
    assert snapshot_df.collect() == [(10, "XA-AAA", date(2024, 1, 1), 1.234, 2, None)]


def test_serving_does_not_require_record_ids(spark, folders):
    tables = tables_in(spark, folders["awkward"])
    daily_kpis_df = Fleet(spark, tables).current_kpis().drop("record_id")
    features_df = serving.request_features(
        spark, tables | {"aircraft_utilization": daily_kpis_df}
    )
    assert_matches_reference(features_df, folders["awkward"], "request_features")


def test_catalog_source_matches_reference(spark, folders):
    tables = tables_in(spark, folders["awkward"])
    tables["aircraft_utilization"].read(spark).createOrReplaceTempView("kpis")
    snapshot_df = ingestion.extract_utilization(
        spark, {"aircraft_utilization": CatalogTable("kpis")}
    )
    assert_matches_reference(snapshot_df, folders["awkward"], "extract_utilization")


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (ingestion.extract_utilization, "aircraft_utilization", "flighthours"),
        (labelling.build_matrix_from_files, "operation_interruptions", "subsystem"),
        (preparation.load_history_matrix, "history_matrix", "sensorvalue"),
    ],
)
def test_missing_column_fails_before_writing_output(
    spark, folders, tmp_path, job, table, column
):
    tables = tables_in(spark, folders["awkward"])
    with pytest.raises(MissingInputError, match=f"{table} lacks .* {column}"):
        job(spark, tables | {table: tables[table].read(spark).drop(column)}, tmp_path)
    assert not list(tmp_path.iterdir())


def test_missing_table_error_includes_table_name(spark, tmp_path):
    for data in (tmp_path, {}):
        with pytest.raises(MissingInputError, match="sensor_readings"):
            ingestion.daily_sensor_mean(spark, data)


def test_export_overwrites_previous_output_and_round_trips(spark, folders, tmp_path):
    labelling.export_matrix(spark, folders["sample"], tmp_path)
    exported_df = labelling.export_matrix(spark, folders["awkward"], tmp_path)
    assert_matches_reference(exported_df, folders["awkward"], "export_matrix")
    for file in (tmp_path / "matrix_export").glob("*.csv"):
        assert file.read_text().splitlines()[0] == ",".join(EXPORT_COLUMNS)
    csv_tables = {"history_matrix": CsvTable(f"{tmp_path}/matrix_export")}
    loaded_df = preparation.load_history_matrix(spark, csv_tables).select(
        EXPORT_COLUMNS
    )
    assert sorted(loaded_df.collect()) == sorted(exported_df.dropna().collect())


def test_invalid_matrix_lines_are_quarantined_with_raw_text_and_reason(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [",".join(EXPORT_COLUMNS), "1,2,3.0,0,60", "1.0,2,3,0,60", "0,2,3,0,NaN"]
    (tmp_path / "history_matrix.csv").write_text("\n".join(lines))
    valid_df = preparation.load_history_matrix(spark, tmp_path, tmp_path)
    assert valid_df.select(EXPORT_COLUMNS).collect() == [(1, 2, 3, 0, 60)]
    quarantine_rows = spark.read.parquet(
        f"{tmp_path}/training_rows/section=quarantine"
    ).collect()
    reasons = {",".join(row.raw): row.reason for row in quarantine_rows}
    assert reasons == {lines[2]: "bad_maintenance", lines[3]: "bad_sensorvalue"}


def test_loading_one_aircraft_day_prunes_other_partitions(spark, folders, tmp_path):
    ingestion.store_typed_readings(spark, folders["awkward"], tmp_path)
    day = small_fleet.DAYS[8]
    readings_df = load_readings(spark, f"{tmp_path}/typed_readings", "XB-BBB", day)
    reference = run_reference_sql(folders["awkward"], "typed_readings").dropna()
    expected = reference[(reference.aircraftid == "XB-BBB") & (reference.timeid == day)]
    assert sorted(row.reading for row in readings_df.collect()) == sorted(
        expected.reading
    )
    assert len({Path(file).parent for file in readings_df.inputFiles()}) == 1
    assert "EqualTo(aircraftid,XB-BBB)" in get_physical_plan(readings_df)
    assert (
        load_readings(
            spark, f"{tmp_path}/typed_readings", "XA-AAA", date(1970, 1, 1)
        ).count()
        == 1
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/typed_readings/section=quarantine")
    rows = quarantine_df.select("reason", "date_text", "value_text").collect()
    assert ("no_day", "03/02/2024", "60") in rows and (
        "no_number",
        str(day),
        "61,803",
    ) in rows


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_folder_deletes_only_subfolders_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, tmp_path)
    owned_subfolder = folder.new_subfolder("own")
    for name in ("theirs", f"{owned_subfolder}/../theirs", owned_subfolder):
        folder.discard(name)
    assert folder.matching("*") == ["theirs"]
