"""Tests that approximate results stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from fleetmend.columns import FEATURES
from fleetmend.operators.readings import fleet_activity
from tests.support import DATA_SETS, run_reference_sql, parametrize_outcomes


def assert_near_quantile(estimate, values, quantile, error):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - error) * len(values) - 1


@parametrize_outcomes("approx_feature_bins", DATA_SETS)
def test_bins_have_approximately_equal_frequency(outcome):
    history = run_reference_sql(outcome.data, "load_history_matrix")
    assert len(outcome.rows) == (31 * len(FEATURES) if len(history) else 0)
    for feature, bin_number, row_count, boundary in outcome.rows:
        assert row_count == len(history)
        assert_near_quantile(boundary, history[feature], bin_number / 32, error=0.005)


@parametrize_outcomes("approx_sensor_percentiles", DATA_SETS)
def test_percentiles_are_observed_readings_within_rank_error(outcome):
    readings = run_reference_sql(outcome.data, "typed_readings").dropna()
    readings_by_aircraft = dict(list(readings.groupby("aircraftid").reading))
    assert sorted(row.aircraftid for row in outcome.rows) == sorted(
        readings_by_aircraft
    )
    for aircraft, count, *percentiles in outcome.rows:
        assert count == len(readings_by_aircraft[aircraft])
        for estimate, quantile in zip(percentiles, (0.05, 0.5, 0.95), strict=True):
            assert_near_quantile(
                estimate, readings_by_aircraft[aircraft], quantile, error=0.01
            )


@parametrize_outcomes("approx_daily_fleet_activity", DATA_SETS)
def test_distinct_counts_are_exact_for_small_fleet(outcome):
    daily_groups = run_reference_sql(outcome.data, "typed_readings").groupby("timeid")
    expected = [
        (day, len(group), group.aircraftid.nunique(), group.file_id.nunique())
        for day, group in daily_groups
    ]
    assert sorted(outcome.rows) == expected


def test_distinct_counts_are_within_five_percent_for_large_fleet(spark):
    raw_readings = spark.range(400_000).select(
        (F.col("id") % 200_000).alias("file_id"),
        (F.col("id") % 50_000).cast("string").alias("aircraftid"),
        F.lit("2024-01-01").alias("date_text"),
        F.lit("").alias("value_text"),
    )
    (row,) = fleet_activity(raw_readings).collect()
    assert row[1:] == (
        400_000,
        pytest.approx(50_000, rel=0.05),
        pytest.approx(200_000, rel=0.05),
    )
