"""Registry of all jobs, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from fleetmend.plans import (
    feeds,
    incremental,
    ingestion,
    labelling,
    monitoring,
    preparation,
    serving,
    stages,
    streams,
    training,
)

_JOB_MODULES = (
    ingestion,
    feeds,
    labelling,
    preparation,
    training,
    monitoring,
    serving,
    incremental,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    **{
        name: job
        for module in _JOB_MODULES
        for name, job in getmembers(module, isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    },
    "run_all_stages": stages.run_all_stages,
    "run_stages_separately": stages.run_stages_separately,
}
