"""Jobs that update stored tables incrementally, without a full rebuild.

When rerun with the same ``out``, each job processes every arrival timestamp it has not merged yet,
regardless of age. Rows added under an already merged timestamp cannot be distinguished from the
merged rows, so all rows with that timestamp are quarantined in the ``disputed`` folder.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY
from fleetmend.concurrency import Result, run_concurrently
from fleetmend.functions.dates import timestamp_literal, truncate_to_month
from fleetmend.inputs import Data
from fleetmend.operators import merges
from fleetmend.operators.readings import daily_totals, typed_readings
from fleetmend.operators.utilization import HAS_KEY
from fleetmend.plans.fleet import Fleet
from fleetmend.plans.labelling import DEFAULT_CUTOFF
from fleetmend.sources.ledger import IngestionLedger
from fleetmend.sources.schemas import ARRIVAL_COLUMNS
from fleetmend.sources.scratch import materialize, output_folder
from fleetmend.sources.writers import write_table


def upsert_daily_means(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Upsert each month's readings into ``daily_means``, so late data corrects earlier days."""
    fleet = Fleet(spark, data)
    path = f"{output_folder(spark, out)}/daily_means"
    table = merges.TrackedMeansTable(spark, path)
    source = _IncrementalSource(
        fleet, "sensor_readings", fleet.sensor_lines("landed_at"), path
    )
    batches, lines = source.new_months(table.batches)
    for batch, totals in _iter_monthly_batches(batches, daily_totals(lines, "month")):
        table.merge(batch, totals)
    return table.read().selectExpr(
        *AIRCRAFT_DAY,
        "readings",
        "sensorvalue",
        "size(months) AS batches",
        "array_max(months) AS last_batch",
    )


def upsert_utilization(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Upsert each month's KPI loads into ``current_kpis``, one row per aircraft and day.

    Rows missing the aircraft or day are quarantined in ``keyless_kpis``, partitioned by batch.
    """
    fleet = Fleet(spark, data)
    out = output_folder(spark, out)
    path = f"{out}/current_kpis"
    table = merges.CurrentKpisTable(spark, path)
    source = _IncrementalSource(
        fleet, "aircraft_utilization", fleet.utilization("record_id", "loaded_at"), path
    )
    for batch, kpi_loads in _iter_monthly_batches(*source.new_months(table.batches)):
        missing_key_df = kpi_loads.filter(f"NOT ({HAS_KEY})").drop("month")
        write_table(missing_key_df, f"{out}/keyless_kpis/batch={batch}")
        table.merge(batch, kpi_loads)
    return table.read()


def merge_resent_files(
    spark: SparkSession, data: Data, out: str | None = None
) -> DataFrame:
    """Merge each month's files into ``current_lines``, where a resent file replaces the old one."""
    fleet = Fleet(spark, data)
    path = f"{output_folder(spark, out)}/current_lines"
    table = merges.CurrentLinesTable(spark, path)
    source_df = fleet.sensor_lines("file_id", "line_no", "landed_at")
    batches, lines = _IncrementalSource(
        fleet, "sensor_readings", source_df, path
    ).new_months(table.batches)
    parsed_df = typed_readings(lines).drop("date_text", "value_text")
    for batch, readings in _iter_monthly_batches(
        batches, table.spread(parsed_df, lines.count())
    ):
        table.merge(batch, readings.drop("month"))
    return table.read().select("file_id", "line_no", *AIRCRAFT_DAY, "reading")


def refresh_labelled_matrix(
    spark: SparkSession,
    data: Data,
    out: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Refresh ``stored_matrix`` with new and late rows, and return it with its previous labels.

    If no stored matrix exists, one is first built from the rows that arrived before ``cutoff``.
    """
    fleet = Fleet(spark, data)
    path = f"{output_folder(spark, out)}/stored_matrix"
    table = merges.IncrementalMatrix(spark, path, fleet.horizon_days)
    sources = [
        _IncrementalSource(
            fleet, "sensor_readings", fleet.sensor_lines("landed_at"), path
        ),
        _IncrementalSource(
            fleet, "aircraft_utilization", fleet.utilization("loaded_at"), path
        ),
        _IncrementalSource(
            fleet, "operation_interruptions", fleet.interruptions("logged_at"), path
        ),
    ]

    def map_sources(func: Callable[[_IncrementalSource], Result]) -> list[Result]:
        return run_concurrently(spark, [partial(func, source) for source in sources])

    def merge_new_rows(before: datetime) -> None:
        merged_batches = table.matrix.batches
        batch_label = F.when(F.col("at") < timestamp_literal(before), "refresh")
        pending = map_sources(lambda source: source.new(merged_batches, batch_label))
        if len(merged_batches) < 2 or any(batches for batches, _ in pending):
            table.refresh(f"{len(merged_batches)}_refresh", *(df for _, df in pending))

    for batch in table.unfinished_batches():
        table.refresh(
            batch, *map_sources(partial(_IncrementalSource.rows_of, batches=[batch]))
        )
    if not table.matrix.batches:
        merge_new_rows(cutoff)
    merge_new_rows(datetime.max)
    return table.with_previous_label()


class _IncrementalSource:
    """A source DataFrame with a ledger of the rows ingested into the table at ``path``."""

    def __init__(self, fleet: Fleet, source_name: str, rows: DataFrame, path: str):
        arrival_times = fleet.arrival_times(source_name)
        self._ledger = IngestionLedger(
            f"{path}/ledger/{source_name}", arrival_times, ARRIVAL_COLUMNS[source_name]
        )
        self._disputed_path = f"{path}/disputed/{source_name}"
        self._rows = rows

    def new(
        self, merged_batches: Sequence[str], batch_label: Column
    ) -> tuple[list[str], DataFrame]:
        """Return the names of the pending batches and all their rows."""
        if merged_batches:
            write_table(
                self._ledger.disputed(self._rows, merged_batches), self._disputed_path
            )
        batches = self._ledger.assign(merged_batches, batch_label)
        return batches, self.rows_of(batches)

    def new_months(self, merged_batches: Sequence[str]) -> tuple[list[str], DataFrame]:
        """Return one batch per month with new arrivals, and their rows with a ``month`` column."""
        if merged_batches:
            batches, rows = self.new(merged_batches, truncate_to_month("at"))
        else:
            batches = self._ledger.assign(merged_batches, truncate_to_month("at"))
            rows = self._rows
        return batches, rows.withColumn("month", truncate_to_month(self._ledger.column))

    def rows_of(self, batches: Sequence[str]) -> DataFrame:
        """Return the rows that the ledger assigned to the given batches."""
        return self._ledger.rows_of(self._rows, batches)


def _iter_monthly_batches(
    batches: Sequence[str], rows: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Iterate over (batch, rows) pairs, staged in month partitions to scan the source only once."""
    staged_df = materialize(rows, ["month"])
    return (
        (batch, staged_df.filter(F.col("month") == batch.partition("_")[2]))
        for batch in batches
    )
