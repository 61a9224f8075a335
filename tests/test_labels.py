"""Tests for the label window and its configuration through LabelRule."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmend import Inputs, LabelRule
from fleetmend.operators.matrix import with_label
from fleetmend.plans.labelling import labelled_matrix
from tests.small_fleet import at
from tests.support import make_dataframe

START = date(2024, 2, 28)

aircraft = st.sampled_from(["XA-AAA", "XB-BBB", "xa-aaa"])
days = st.dates(START, START + timedelta(days=30))


def labels_by_offset(spark, interruptions, rule=LabelRule()):
    """Return one aircraft's daily labels, keyed by day offset from ``START``."""
    flight_days = [START + timedelta(days=offset) for offset in range(-9, 3)]
    rows = {
        "sensor_readings": [
            (1, 1, "XA-AAA", str(day), "60", at(day)) for day in flight_days
        ],
        "aircraft_utilization": [
            (1, "XA-AAA", day, 1, 1, 0, at(day)) for day in flight_days
        ],
        "operation_interruptions": [
            (1, "XA-AAA", *entry, at(START)) for entry in interruptions
        ],
    }
    inputs = Inputs(
        {name: make_dataframe(spark, name, rows[name]) for name in rows}, rule
    )
    matrix = labelled_matrix(spark, inputs).collect()
    return {(row.timeid - START).days: row.maintenance for row in matrix}


def test_start_day_and_previous_seven_days_are_positive(spark):
    labels = labels_by_offset(spark, [(at(START, 23.99), "Delay", "3453")])
    assert labels == {offset: int(-7 <= offset <= 0) for offset in range(-9, 3)}


def test_interruption_with_null_start_keeps_aircraft_with_negative_labels(spark):
    assert set(labels_by_offset(spark, [(None, "Safety", "3453")]).values()) == {0}
    assert labels_by_offset(spark, [(at(START), "Revision", "3453")]) == {}


def test_kinds_subsystem_and_horizon_are_configurable(spark):
    interruptions = [(at(START), "Revision", "2100"), (at(START, 48), "Delay", "3453")]
    labels = labels_by_offset(
        spark, interruptions, LabelRule("2100", ["Revision"], horizon_days=1)
    )
    assert sorted(offset for offset, label in labels.items() if label) == [-1, 0]


@pytest.mark.parametrize(
    "rule", [{"subsystem": 3453}, {"kinds": "Delay"}, {"horizon_days": -1}]
)
def test_invalid_label_rule_is_rejected(rule):
    with pytest.raises(ValueError, match=next(iter(rule))):
        LabelRule(**rule)


@settings(max_examples=8, deadline=None, database=None)
@given(
    flown=st.sets(st.tuples(aircraft, days), min_size=20),
    starts=st.lists(st.tuples(aircraft | st.none(), days | st.none()), min_size=4),
    horizon=st.integers(0, 10),
)
def test_labels_match_brute_force_search(spark, flown, starts, horizon):
    labelled_df = with_label(
        make_dataframe(spark, "aircraftid string, timeid date", flown),
        make_dataframe(spark, "aircraftid string, start_day date", starts),
        horizon,
    )
    expected = []
    for aircraft_id, day in flown:
        start_days = [start for other_id, start in starts if other_id == aircraft_id]
        in_horizon = any(
            start and 0 <= (start - day).days <= horizon for start in start_days
        )
        expected.append((aircraft_id, day, int(in_horizon), bool(start_days)))
    assert sorted(labelled_df.collect()) == sorted(expected)
