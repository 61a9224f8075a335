"""Tests for scalability and skew optimizations, as far as small datasets can verify them."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fleetmend.operators import requests
from fleetmend.operators.joins import join_lookup
from fleetmend.operators.running import with_row_number, running
from fleetmend.plans import labelling, monitoring, preparation, serving, streams
from fleetmend.plans.fleet import Fleet
from tests.support import (
    assert_matches_reference,
    get_physical_plan,
    settings,
    make_dataframe,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
TINY_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": 64,
}


@pytest.mark.parametrize(
    "job",
    [
        labelling.labelled_matrix_whole_fleet,
        labelling.label_balance_by_horizon,
        labelling.matrix_coverage_by_aircraft,
        labelling.sensor_lead_up_profile,
        monitoring.weekly_model_metrics,
        preparation.feature_profile_by_label,
        serving.alert_episodes,
        serving.daily_riskiest_aircraft,
        serving.warning_lead_times,
    ],
)
def test_readings_are_scanned_once_with_column_pruning(spark, folders, job):
    with settings(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": False}):
        plan = get_physical_plan(job(spark, folders["sample"]))
    value_field = (
        "" if job is labelling.label_balance_by_horizon else ",value_text:string"
    )
    scans = re.findall(r"ReadSchema: struct<(.*date_text.*)>", plan)
    assert scans == [f"aircraftid:string,date_text:string{value_field}"]
    assert "Cartesian" not in plan and "Broadcast" not in plan


def test_arrival_and_kind_filters_are_pushed_down(spark, folders):
    plan = get_physical_plan(labelling.matrix_as_of_cutoff(spark, folders["sample"]))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    for column in ("landed_at", "loaded_at", "logged_at"):
        assert f"LessThan({column}" in pushed_filters
    assert (
        "StartsWith(kind,Delay)" in pushed_filters
        and "StartsWith(subsystem,3453)" in pushed_filters
    )


def test_request_batch_pushes_down_aircraft_and_day_filters(spark, folders):
    fleet = Fleet(spark, folders["awkward"])
    request_rows = [("XA-AAA", "2024-03-14"), ("') OR ('%' = '%", "1970-01-01")]
    batch_df = make_dataframe(spark, "aircraftid string, timeid date", request_rows)
    for lookup, expected_scans in [
        (fleet.days_for, 1),
        (streams._build_feature_lookup(fleet), 2),
    ]:
        pushed_filters = re.findall(
            r"PushedFilters: .*In\(timeid.*", get_physical_plan(lookup(batch_df))
        )
        assert len(pushed_filters) == expected_scans
        assert all(
            "[1970-01-01,2024-03-14]" in line and "In(aircraftid" in line
            for line in pushed_filters
        )
        assert {row.aircraftid for row in lookup(batch_df).collect()} == {"XA-AAA"}


def test_lookup_join_splits_skewed_key_across_tasks(spark):
    skewed_df = spark.range(90_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).groupBy(F.col("id").alias("key")).count()
    with settings(spark, NO_BROADCASTS | TINY_PARTITIONS):
        joined = join_lookup(skewed_df, lookup_df, ["key"], "left").withColumn(
            "task", F.spark_partition_id()
        )
        joined = joined.collect()
    assert len(joined) == sum(row["count"] for row in joined) == 90_000
    assert len({row.task for row in joined if row.key == 0}) > 1


def test_running_aggregates_continue_across_partition_boundaries(spark):
    df = spark.range(30_000).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "hash(id) AS value"
    )
    aggregates = {"total": (F.sum, "value"), "peak": (F.max, "value")}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = sorted(running(df, ["key"], ["id"], aggregates).collect())
        numbered_rows = with_row_number(df, [F.desc("id")], "place").collect()
    for key in (None, 1, 2):
        _, _, values, totals, peaks, *final_values = zip(
            *(row for row in result if row.key == key)
        )
        assert set(zip(*final_values)) == {(sum(values), max(values))}
        assert len(values) == 10_000
        assert (totals, peaks) == (
            tuple(accumulate(values)),
            tuple(accumulate(values, max)),
        )
    assert all(row.place == 29_999 - row.id for row in numbered_rows)


@pytest.mark.parametrize(("listed", "broadcast"), [(100, 100), (0, 100), (0, 0)])
def test_all_file_pruning_strategies_return_same_features(
    spark, folders, monkeypatch, listed, broadcast
):
    monkeypatch.setattr(requests, "MAX_LISTED_AIRCRAFT", listed)
    monkeypatch.setattr(requests, "MAX_LISTED_DAYS", listed)
    monkeypatch.setattr(requests, "MAX_BROADCAST_AIRCRAFT", broadcast)
    with settings(spark, NO_BROADCASTS):
        features_df = serving.request_features(spark, folders["awkward"])
        assert_matches_reference(features_df, folders["awkward"], "request_features")
    assert ("Broadcast" in get_physical_plan(features_df)) == (listed < broadcast)
