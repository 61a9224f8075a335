"""Tests that table merges are idempotent, order-independent and recoverable after a crash."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetmend.operators import merges
from fleetmend.operators.readings import TYPED_LINE_SCHEMA
from fleetmend.plans import incremental
from fleetmend.plans.fleet import Fleet
from fleetmend.sources.merged_table import RETAINED_BATCHES, find_outdated_folders
from fleetmend.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS
from fleetmend.sources.scratch import materialize
from tests.small_fleet import at
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    settings,
    make_dataframe,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 20)
LINE_SCHEMA = "aircraftid string, date_text string, value_text string"


def make_lines(spark, *readings):
    return make_dataframe(
        spark, LINE_SCHEMA, [("XA-AAA", day, str(value)) for day, value in readings]
    )


def collect_means(table):
    return {row.timeid: row.sensorvalue for row in table.read().collect()}


def stop(*_):
    raise InterruptedError


def test_merge_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id, value in [("a", 1), ("b", 5), ("b", 5), ("a", 1)]:
        merges.DailyMeansTable(spark, tmp_path).merge(
            batch_id, make_lines(spark, (JANUARY, value))
        )
    (row,) = merges.DailyMeansTable(spark, tmp_path).read().collect()
    assert (row.readings, row.sensorvalue) == (2, 3)


def test_single_day_batch_rewrites_only_its_partition(spark, tmp_path):
    table = merges.DailyMeansTable(spark, tmp_path)
    next_day = date(2024, 2, 2)
    table.merge(0, make_lines(spark, (FEBRUARY, 1), (next_day, 2)))
    table.merge(1, make_lines(spark, (next_day, 4), ("no day", 9)))
    assert table.changed == ["2024-02-02"]
    assert collect_means(table) == {FEBRUARY: 1, next_day: 3}


def test_out_of_range_dates_are_readable_from_two_boundary_partitions(spark, tmp_path):
    days = [date(year, 5, 5) for year in (1, 1970, 1999, 2024, 2061, 9999)]
    table = merges.DailyMeansTable(spark, tmp_path)
    table.merge(0, make_lines(spark, *((day, 1) for day in days)))
    assert table.partitions == ["2000-01-01", "2024-05-05", "2060-01-01"]
    corrupt_df = table.read().filter(
        merges.day_partition_filter(["2000-01-01", "2060-01-01"])
    )
    assert sorted(row.timeid.year for row in corrupt_df.collect()) == [
        1,
        1970,
        1999,
        2061,
        9999,
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = merges.DailyMeansTable(spark, tmp_path)
    table.merge(0, make_lines(spark, (JANUARY, 1)))
    failing_df = table.read().withColumn(
        "total", F.raise_error("made-up failure").cast("double")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(1, failing_df, cleared=table.partitions)
    reopened = merges.DailyMeansTable(spark, tmp_path)
    assert collect_means(reopened) == {JANUARY: 1}
    reopened.merge(1, make_lines(spark, (JANUARY, 3)))
    assert collect_means(reopened) == {JANUARY: 2}


def test_writer_deletes_own_outdated_partitions_and_others_are_listed(spark, tmp_path):
    output_dir = tmp_path
    tmp_path = tmp_path / "job" / "means"
    merges.DailyMeansTable(spark, tmp_path).merge(
        "earlier", make_lines(spark, (JANUARY, 1))
    )
    table = merges.DailyMeansTable(spark, tmp_path)
    table.merge("both", make_lines(spark, (JANUARY, 1), (FEBRUARY, 2)))
    for batch_id in range(RETAINED_BATCHES + 1):
        table.replace(batch_id, table.read(["2024-01-31"]))
    assert len(list(tmp_path.glob("*/partition=2024-01-31"))) == 1 + RETAINED_BATCHES
    reopened = merges.DailyMeansTable(spark, tmp_path)
    assert collect_means(reopened) == {JANUARY: 1, FEBRUARY: 2} and reopened.has_batch(
        0
    )
    assert list(find_outdated_folders(spark, output_dir)) == list(
        map(str, tmp_path.glob("*-earlier-*/part*"))
    )


def test_kpi_rows_with_null_keys_are_quarantined_once(spark, folders, tmp_path):
    for _ in range(2):
        incremental.upsert_utilization(spark, folders["awkward"], tmp_path)
    keys = (
        spark.read.parquet(f"{tmp_path}/keyless_kpis")
        .select("aircraftid", "timeid")
        .collect()
    )
    expected = [
        (None, date(2024, 1, 22)),
        ("XA-AAA", None),
        (None, None),
        ("XG-GGG", None),
    ]
    assert_same_rows(keys, expected)


def test_late_rows_with_already_merged_timestamp_are_quarantined(spark, tmp_path):
    kpi_rows = [(i, "XA-AAA", MARCH, i, 1, 0, at(MARCH, i // 2)) for i in range(3)]
    for rows in (kpi_rows[1:], kpi_rows):
        tables = {
            "aircraft_utilization": make_dataframe(spark, "aircraft_utilization", rows)
        }
        assert (
            incremental.upsert_utilization(spark, tables, tmp_path).first().source_rows
            == 2
        )
    disputed_df = spark.read.parquet(
        f"{tmp_path}/current_kpis/disputed/aircraft_utilization"
    )
    assert sorted(row.record_id for row in disputed_df.collect()) == [0, 1]


def test_large_file_is_split_and_resent_file_rewrites_few_partitions(spark, tmp_path):
    def make_delivery(landed_on, line_counts):
        keys = [
            (file_id, i) for file_id, count in line_counts.items() for i in range(count)
        ]
        rows = [(*key, "XA-AAA", JANUARY, 1, at(landed_on)) for key in keys]
        return make_dataframe(spark, TYPED_LINE_SCHEMA, rows)

    table = merges.CurrentLinesTable(
        spark, tmp_path, lines_per_part=200, lines_per_piece=10
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        table.merge(
            0, make_delivery(JANUARY, {0: 1000} | dict.fromkeys(range(1, 121), 5))
        )
        assert len(table.read().inputFiles()) == len(table.partitions) == 8
        assert (
            max(count for _, count in table.read().groupBy("part").count().collect())
            < 350
        )
        table.merge(1, make_delivery(MARCH, {7: 2}))
    assert len(table.changed) == 2 and table.read().count() == 1597


@pytest.mark.parametrize("broadcast_up_to", ["10m", "-1"])
def test_large_partitions_are_split_across_tasks(
    spark, tmp_path, monkeypatch, broadcast_up_to
):
    monkeypatch.setattr(merges, "LINES_PER_TASK", 100, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_up_to)
    session.conf.set("spark.sql.shuffle.partitions", 200)
    staged_dfs = []

    def materialize_spy(df, partition_by):
        staged_dfs.append(materialize(df, partition_by))
        return staged_dfs[-1]

    monkeypatch.setattr(incremental, "materialize", materialize_spy)
    readings_df = session.range(1002, numPartitions=1).selectExpr(
        "id DIV 5 % 200 AS file_id",
        "int(id % 5) AS line_no",
        "'XA-AAA' AS aircraftid",
        f"'{JANUARY}' AS date_text",
        "string(id) AS value_text",
        f"to_timestamp_ntz(if(id < 1000, '{JANUARY}', '{MARCH}')) AS landed_at",
    )
    result_df = incremental.merge_resent_files(
        session, {"sensor_readings": readings_df}, tmp_path
    )
    assert sorted(row.reading for row in result_df.collect()) == list(range(5, 1002))
    stored_files = tmp_path.glob("current_lines/[0-9]*/*/*.parquet")
    for files in (stored_files, staged_dfs[0].inputFiles()):
        assert max(pq.read_metadata(file).num_rows for file in files) <= 200


def test_only_newer_delivery_replaces_file(spark, tmp_path, monkeypatch):
    table = merges.CurrentLinesTable(spark, tmp_path)

    def merge_and_collect(landed_on, *readings):
        rows = [
            (1, i, "XA-AAA", JANUARY, value, at(landed_on))
            for i, value in enumerate(readings)
        ]
        table.merge(
            len(table.batches), make_dataframe(spark, TYPED_LINE_SCHEMA, 2 * rows)
        )
        return sorted(row.reading for row in table.read().collect())

    assert merge_and_collect(FEBRUARY, 1, 2) == [1, 2]
    assert merge_and_collect(FEBRUARY, 1, 2) == [1, 2]
    assert merge_and_collect(JANUARY, 3, 4, 5) == [1, 2]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merges, "materialize", stop)
        merge_and_collect(MARCH, 6)
    assert merge_and_collect(MARCH, 6) == [6]


def test_interruption_only_batches_backfill_and_relabel_old_months(spark, tmp_path):
    incremental_matrix = merges.IncrementalMatrix(spark, tmp_path, horizon_days=7)
    kpi_schema = (
        "aircraftid string, timeid date, flighthours double, flightcycles double"
    )

    def refresh_and_collect(flight_days=(), start_days=()):
        kpis_df = make_dataframe(
            spark, kpi_schema, [("XA-AAA", day, 1, 1) for day in flight_days]
        )
        incremental_matrix.refresh(
            str(len(incremental_matrix.matrix.batches)),
            make_lines(spark, *((day, 60) for day in flight_days)),
            kpis_df.withColumn("delayedminutes", F.lit(None).cast("double")),
            make_dataframe(
                spark,
                "aircraftid string, start_day date",
                [("XA-AAA", s) for s in start_days],
            ),
        )
        rows = incremental_matrix.with_previous_label().orderBy("timeid").collect()
        return [(row.previous_maintenance, row.maintenance) for row in rows]

    assert refresh_and_collect(flight_days=[JANUARY, MARCH]) == []
    assert refresh_and_collect(start_days=[MARCH]) == [(None, 0), (None, 1)]
    assert refresh_and_collect(start_days=[FEBRUARY]) == [(0, 1), (1, 1)]


@pytest.mark.parametrize(
    "job",
    [
        incremental.upsert_daily_means,
        incremental.upsert_utilization,
        incremental.merge_resent_files,
        incremental.refresh_labelled_matrix,
    ],
)
def test_rerun_merges_unprocessed_rows_regardless_of_arrival_time(
    spark, folders, tmp_path, job
):
    partial_fleet = Fleet(spark, folders["awkward"]).arrived(
        datetime(2024, 2, 10), datetime(2024, 3, 5)
    )
    initial_tables = {
        name: partial_fleet.table(name, *SCHEMAS[name]).filter(
            f"day({arrival_col}) % 2 = 0"
        )
        for name, arrival_col in ARRIVAL_COLUMNS.items()
    }
    job(spark, initial_tables, tmp_path)
    for _ in range(2):
        result_df = job(spark, folders["awkward"], tmp_path).drop(
            "previous_maintenance"
        )
        assert_matches_reference(
            result_df, folders["awkward"], job.__name__.removeprefix("refresh_")
        )


def test_refresh_recovers_from_crash_and_is_idempotent(
    spark, folders, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merges, "training_matrix", stop)
        incremental.refresh_labelled_matrix(spark, folders["awkward"], tmp_path)
    for _ in range(2):
        result_df = incremental.refresh_labelled_matrix(
            spark, folders["awkward"], tmp_path
        )
        assert_matches_reference(
            result_df, folders["awkward"], "refresh_labelled_matrix"
        )
