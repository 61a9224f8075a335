"""Tests that every job with a reference SQL query returns the same result as that query."""

import pytest

from fleetmend.definitions import list_sql_definitions
from fleetmend.plans.catalog import JOBS
from fleetmend.sources import MissingInputError
from tests.support import DATA_SETS, assert_matches_reference

JOBS_WITH_REFERENCE_SQL = [job for job in JOBS if job in list_sql_definitions()]
RUNS = [(job, data_set) for data_set in DATA_SETS for job in JOBS_WITH_REFERENCE_SQL]
RUNS.remove(("run_stages_separately", "empty"))
# Multi-file tables are streamed in several micro-batches.
RUNS += [
    (job, "scattered") for job in JOBS_WITH_REFERENCE_SQL if job.startswith("stream_")
]

CASES = [
    pytest.param(run[0], id="-".join(run), marks=pytest.mark.job(*run)) for run in RUNS
]


@pytest.mark.parametrize("job", CASES)
def test_job_matches_reference_sql(job, outcome):
    assert_matches_reference(outcome, outcome.data, job)


def test_training_stage_fails_on_empty_input(spark, folders):
    with pytest.raises(MissingInputError, match="no usable training rows"):
        JOBS["run_stages_separately"](spark, folders["empty"])
