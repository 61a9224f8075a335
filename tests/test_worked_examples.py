"""Test jobs against hand-calculated results for a small synthetic fleet."""

from datetime import date, datetime
from functools import partial

import pytest

from fleetmend.concurrency import run_concurrently
from fleetmend.plans.catalog import JOBS
from tests.support import assert_same_rows, write_tables

A, B = "XA-AAA", "XB-BBB"


def day(day_of_month):
    """Return a date in January 2024. January 1 is a Monday."""
    return date(2024, 1, day_of_month)


def noon(day_of_month):
    return datetime(2024, 1, day_of_month, 12)


# Model 2 predicts 1 when sensorvalue > 65 (risk 0.75, otherwise 0.2). Model 1 always predicts 0.
# A has an interruption on January 9, so its rows for January 2 and 3 have label 1.
# B has no interruptions for the target subsystem.
SENSOR_LEVELS = [
    (A, 1, 70),
    (A, 2, 80),
    (A, 3, 60),
    (A, 10, 50),
    (B, 1, 90),
    (B, 2, 40),
]
FLIGHT_CSV = "date;value\n2024-01-12;70"
TABLES = {
    "model_nodes": [
        (1, 1, None, None, 9, 1),
        (2, 1, "sensorvalue", 65.0, 9, 5),
        (2, 2, "flighthours", 1.0, 8, 2),
        (2, 3, None, None, 1, 3),
        (2, 4, None, None, 4, 1),
        (2, 5, None, None, 4, 1),
    ],
    "history_matrix": [
        (1, "1", "1", "2", "0", "70"),
        (2, "1", "1", "2.0", "0", "80"),
        (3, "1", "1", "-1", "0", "60"),
        (4, "0", "2", "0", "0", "75"),
        (5, "0", "1", "0", "0", "50"),
        (6, "1.0", "1", "0", "0", "50"),
    ],
    "sensor_readings": [
        *(
            (row_id, 1, aircraft, str(day(n)), str(value), noon(n + 1))
            for row_id, (aircraft, n, value) in enumerate(SENSOR_LEVELS)
        ),
        (9, 1, B, "1970-01-01", "ERR", noon(3)),
    ],
    "sensor_files": [
        (f"1-{A}.csv", noon(12), FLIGHT_CSV),
        (f"2-{A}.csv", noon(13), FLIGHT_CSV),
        (f"1-{A}_2.csv", noon(22), FLIGHT_CSV),
        (f"3-{A}.csv", noon(22), "date;value\n2024-01-12;10"),
    ],
    "aircraft_utilization": [
        (row_id, aircraft, day(n), 2, 1, 0, noon(n + 1))
        for row_id, (aircraft, n, *_) in enumerate(
            [*SENSOR_LEVELS, (A, 4), (A, 6), (A, 12), (A.lower(), 1)]
        )
    ],
    "operation_interruptions": [
        (1, A, noon(9), "Delay", "3453", noon(9)),
        (2, A, noon(9), "Delay", "3453", noon(11)),
        (3, B, noon(1), "Safety", "2100", noon(1)),
        (4, "XZ-ZZZ", noon(1), "Revision", "3453", noon(1)),
    ],
    "prediction_requests": [
        *((number, A, "2024-1-12", noon(number)) for number in (11, 12, 13)),
        (20, A, "soon", noon(20)),
    ],
}

EXPECTED = {
    "saved_model_metrics": [
        (1, 0, 0, 3, 2, 0.4, 0.0, 1.0, None, 0.4, 0.6),
        (2, 2, 1, 1, 1, 0.6, 2 / 3, 0.5, 2 / 3, 0.5, 0.4),
    ],
    "weekly_model_metrics": [
        (1, day(1), 0, 0, 2, 1, 1 / 3, 0.0, None),
        (1, day(8), 0, 0, 0, 1, 1.0, None, None),
        (2, day(1), 1, 1, 1, 0, 1 / 3, 0.5, 0.5),
        (2, day(8), 0, 0, 0, 1, 1.0, None, None),
    ],
    "aircraft_model_metrics": [
        (A, True, 1, 1, 1, 1, *[0.5] * 6),
        (B, False, 0, 1, 0, 1, 0.5, None, 0.5, 0.0, 1.0, 0.5),
    ],
    "alarm_threshold_curve": [
        (1, 1, 0.1, 3, 2, 0, 0, 1.0, 0.6, 1.0, 0.5),
        (2, 1, 0.75, 2, 1, 1, 1, 2 / 3, 2 / 3, 0.5, 3.5 / 6),
        (2, 2, 0.2, 3, 2, 0, 0, 1.0, 0.6, 1.0, 3.5 / 6),
    ],
    "leaf_calibration": [(3, 0.75, 2, 1, 1, 0.5), (5, 0.2, 2, 1, 1, 0.5)],
    "saved_model_disagreement": [(1, 2, 1, 1, 2, 1, 0.6)],
    "best_single_thresholds": [
        ("flighthours", 2.0, 0, 0, 3, 2, 0.4),
        ("flightcycles", 0.0, 2, 0, 1, 2, 0.8),
        ("delayedminutes", 0.0, 0, 0, 3, 2, 0.4),
        ("sensorvalue", 50.0, 3, 1, 0, 1, 0.8),
    ],
    "prune_saved_tree": [(1, False, 0, 5, 3), (2, True, 0, 2, 1), (3, True, 1, 3, 1)],
    "label_index": [("1", 3, 0.5, 0), ("0", 2, 1 / 3, 1), ("1.0", 1, 1 / 6, 2)],
    "feature_categories": [
        ("flighthours", 0, 2, True, [1.0, 2.0]),
        ("flightcycles", 1, 3, True, [0.0, -1.0, 2.0]),
        ("delayedminutes", 2, 1, True, [0.0]),
        ("sensorvalue", 3, 5, False, None),
    ],
    "indexed_feature_vectors": [
        (1, 1, 0, [1, 2, 0, 70], [0, 2, 0, 70]),
        (2, 1, 0, [1, 2, 0, 80], [0, 2, 0, 80]),
        (3, 1, 0, [1, -1, 0, 60], [0, 1, 0, 60]),
        (4, 0, 1, [2, 0, 0, 75], [1, 0, 0, 75]),
        (5, 0, 1, [1, 0, 0, 50], [0, 0, 0, 50]),
    ],
    "feature_drift": [
        ("flighthours", 0, 4, 0, 0.8, 0.0),
        ("flighthours", 8, 1, 6, 0.2, 1.0),
        ("flightcycles", 0, 1, 0, 0.2, 0.0),
        ("flightcycles", 2, 2, 0, 0.4, 0.0),
        ("flightcycles", 6, 2, 6, 0.4, 1.0),
        ("delayedminutes", 0, 5, 6, 1.0, 1.0),
        ("sensorvalue", 0, 1, 2, 0.2, 2 / 6),
        ("sensorvalue", 2, 1, 1, 0.2, 1 / 6),
        ("sensorvalue", 4, 1, 1, 0.2, 1 / 6),
        ("sensorvalue", 6, 1, 0, 0.2, 0.0),
        ("sensorvalue", 8, 1, 1, 0.2, 1 / 6),
        ("sensorvalue", 9, 0, 1, 0.0, 1 / 6),
    ],
    "label_balance_by_horizon": [
        *((days, 4, 0, 0, 0.0) for days in (0, 1, 3)),
        (7, 4, 2, 1, 0.5),
        *((days, 4, 3, 1, 0.75) for days in (14, 30)),
    ],
    "label_balance_by_subsystem": [
        ("3453", 1, 4, 2, 70.0, 60.0),
        ("2100", 1, 2, 1, 90.0, 40.0),
    ],
    "aircraft_history_features": [
        (A, day(1), 70.0, 70.0, None, None, None, 0),
        (A, day(2), 80.0, 75.0, None, None, None, 1),
        (A, day(3), 60.0, 70.0, None, None, None, 1),
        (A, day(10), 50.0, 50.0, 70.0, 1, 2.0, 0),
        (B, date(1970, 1, 1), None, None, None, None, None, 0),
        (B, day(1), 90.0, 90.0, None, None, None, 0),
        (B, day(2), 40.0, 65.0, None, None, None, 0),
    ],
    "subsystem_reliability": [
        (code, day(1), 20.0, 1, 1, 50.0, None) for code in ("2100", "3453")
    ],
    "lookup_requested_kpis": [(8, A, day(12), 2.0, 1.0, 0.0, 3, True)],
    "replay_requests_as_asked": [
        (11, "no_sensor", None, None, "ok", 0),
        (12, "no_kpi", 70.0, None, "ok", 0),
        (13, "ok", 70.0, 1, "ok", 0),
        (20, "bad_request", None, None, "bad_request", None),
    ],
    "stream_answer_when_ready": [
        *(
            (number, "ok", (13 - number) * 86_400, 8, 70.0, 1)
            for number in (11, 12, 13)
        ),
        (20, "bad_request", None, None, None, None),
    ],
    "alert_episodes": [
        (A, day(1), day(2), 2, 0.75, True),
        (B, day(1), day(1), 1, 0.75, False),
    ],
    "warning_lead_times": [(A, day(9), 2, 2, 1, 7)],
    "daily_riskiest_aircraft": [
        (day(1), 1, A, 0.75, 1, 2),
        (day(1), 2, B, 0.75, 1, 2),
        (day(2), 1, A, 0.75, 1, 1),
        (day(2), 2, B, 0.2, 0, 1),
        (day(3), 1, A, 0.2, 0, 0),
        (day(10), 1, A, 0.2, 0, 0),
    ],
    "arrival_delays": [
        ("sensor_readings", 1, 6, 1.0),
        ("sensor_readings", None, 1, None),
        ("sensor_files", 0, 1, 0.25),
        ("sensor_files", 1, 1, 0.5),
        ("sensor_files", 10, 2, 1.0),
        ("aircraft_utilization", 1, 10, 1.0),
        ("operation_interruptions", 0, 1, 0.5),
        ("operation_interruptions", 2, 1, 1.0),
    ],
    "copied_sensor_files": [
        (f"2-{A}.csv", A, f"1-{A}.csv", 3, True),
        (f"1-{A}_2.csv", "-AAA_2", f"1-{A}.csv", 3, False),
    ],
    "unmatched_registrations": [
        ("aircraft_utilization", A.lower(), 1, A),
        ("operation_interruptions", "XZ-ZZZ", 1, None),
    ],
    "sensor_outages": [(A, day(4), day(6), 2, 2)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_job(name):
        return JOBS[name](spark, data_dir).collect()

    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    return dict(
        zip(
            EXPECTED,
            run_concurrently(spark, [partial(run_job, name) for name in EXPECTED]),
        )
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(results, job):
    assert_same_rows(results[job], EXPECTED[job])
