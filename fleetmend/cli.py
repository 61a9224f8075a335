"""Predict whether an aircraft will have an unscheduled interruption within seven days."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from fleetmend.columns import REQUEST_COLUMNS
from fleetmend.configuration import ConfigurationError, read_configuration
from fleetmend.inputs import Inputs
from fleetmend.models.store import ModelStore
from fleetmend.plans.catalog import JOBS
from fleetmend.plans.live import StreamingJobFactory
from fleetmend.plans.serving import classify_requests
from fleetmend.plans.stages import STAGES, run_stages
from fleetmend.plans.training import MODELS
from fleetmend.sources.merged_table import find_outdated_folders
from fleetmend.sources.readers import MissingInputError, tables_in
from fleetmend.sources.schemas import declared_schema
from fleetmend.sources.writers import literal_table, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all Spark settings come from ``spark-submit``."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fleetmend").getOrCreate()
    try:
        options.command(spark, _load_inputs(spark, options), options)
    except (ConfigurationError, MissingInputError) as error:
        parser.exit(1, f"fleetmend: {error}\n")


def _run(spark: SparkSession, inputs: Inputs, options: argparse.Namespace) -> None:
    """Build the feature matrix, train the decision tree and score requests, or run one stage."""
    results = run_stages(
        spark, inputs, options.out, options.stage, resume=options.resume
    )
    if "train" in results:
        results["train"].show(vertical=True)
    print(f"stages run: {', '.join(results) or 'none'}")


def _run_prediction(
    spark: SparkSession, inputs: Inputs, options: argparse.Namespace
) -> None:
    """Print the prediction for a single aircraft and day."""
    request = {"request_id": 1, "aircraftid": options.aircraft, "day_text": options.day}
    requests = literal_table(
        spark, [request], declared_schema("prediction_requests", *REQUEST_COLUMNS)
    )
    response = classify_requests(
        spark, inputs.with_tables(prediction_requests=requests)
    ).first()
    print(f"{options.aircraft} {options.day}: {response.answer or response.status}")


def _run_batch_job(
    spark: SparkSession, inputs: Inputs, options: argparse.Namespace
) -> None:
    """Run a batch job, write its result to OUT/results/NAME and show the first rows."""
    job = JOBS[options.name]
    job_kwargs = {
        param.name: getattr(options, param.name) for param in _get_job_parameters(job)
    }
    result = write_table(
        job(spark, inputs, **job_kwargs), f"{options.out}/results/{options.name}"
    )
    result.show(truncate=False)


def _run_streaming_job(
    spark: SparkSession, inputs: Inputs, options: argparse.Namespace
) -> None:
    """Run a streaming job that watches the input folders for new files."""
    job = getattr(StreamingJobFactory(spark, inputs, options.out), options.name)()
    job.run(None if options.once else options.every)


def _list_outdated_folders(
    spark: SparkSession, inputs: Inputs, options: argparse.Namespace
) -> None:
    """List the folders in OUT that contain only superseded rows and are safe to delete."""
    for folder in find_outdated_folders(spark, options.out):
        print(folder)


def _load_inputs(spark: SparkSession, options: argparse.Namespace) -> Inputs:
    """Load inputs in increasing precedence: data folder, trained model in OUT, config file."""
    tables = tables_in(spark, options.data) if options.data else {}
    model_store = ModelStore(f"{options.out}/{MODELS}")
    if model_store.current_id(spark) is not None:
        tables["model_nodes"] = model_store
    config_inputs = read_configuration(options.config) if options.config else Inputs({})
    return Inputs({**tables, **config_inputs.tables}, config_inputs.label)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetmend", description=__doc__)
    parser.add_argument(
        "--data", help="folder that holds each input table as NAME.parquet"
    )
    parser.add_argument(
        "--config", help="TOML file with the sources of tables and the label rule"
    )
    parser.add_argument(
        "--out", required=True, help="folder for everything that is stored"
    )
    parser.set_defaults(command=_run, stage=None, resume=False)
    subparsers = parser.add_subparsers(
        title="commands", description="Without one, all stages run."
    )

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument("stage", nargs="?", choices=list(STAGES))
    run_parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are finished"
    )

    ask_parser = add_command("ask", _run_prediction)
    ask_parser.add_argument("aircraft", help="the registration")
    ask_parser.add_argument("day", help="yyyy-mm-dd")

    job_parsers = add_command("job", _run_batch_job).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        _add_job_arguments(
            job_parsers.add_parser(name, help=summary, description=job.__doc__), job
        )

    watch_parser = add_command("watch", _run_streaming_job)
    watch_parser.add_argument("name", choices=StreamingJobFactory.NAMES)
    watch_parser.add_argument(
        "--every", default="1 minute", help="time between batches"
    )
    watch_parser.add_argument(
        "--once", action="store_true", help="take in what has landed, then stop"
    )

    add_command("outdated", _list_outdated_folders)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and input data."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter except ``out``, which is a global option."""
    for param in _get_job_parameters(job):
        if param.name != "out":
            param_type = type(param.default)
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=getattr(param_type, "fromisoformat", param_type),
                default=param.default,
                help="default: %(default)s",
            )
