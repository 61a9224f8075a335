"""Feature lookup, status checks and scoring for prediction requests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY, FEATURES, KPIS
from fleetmend.functions.parsing import aircraft_of_file, evaluate_once, request_day
from fleetmend.models.tree import Tree
from fleetmend.operators.joins import join_lookup
from fleetmend.operators.readings import daily_totals
from fleetmend.operators.running import running
from fleetmend.operators.utilization import HAS_KEY
from fleetmend.sources.scratch import materialize

ANSWER_SCHEMA = (
    "request_id bigint, aircraftid string, timeid date, status string, "
    "prediction int, answer string"
)
ANSWER_COLUMNS = [column.split()[0] for column in ANSWER_SCHEMA.split(", ")]

# Labels for predictions 0 and 1.
ANSWER_LABELS = ["no_maintenance", "unscheduled_maintenance"]

# Reasons a request cannot be scored. The first match sets its status; the default is "ok".
FAILURE_CONDITIONS = {
    "bad_request": "timeid IS NULL",
    "no_sensor": "readings IS NULL",
    "no_kpi": "record_id IS NULL",
    "incomplete": " OR ".join(f"{feature} IS NULL" for feature in FEATURES),
}

# Maximum number of requested aircraft and dates in IN filters pushed down to the sources.
MAX_LISTED_AIRCRAFT = 10_000
MAX_LISTED_DAYS = 1000
# Number of range predicates used when there are too many dates to list.
_MAX_DAY_RANGES = 50
# Approximate limit on aircraft broadcast as 8-byte hashes to skip other files before parsing.
MAX_BROADCAST_AIRCRAFT = 1_000_000

# State columns of an aircraft-day, and the aggregates that merge new arrivals into them.
_STATE_AGGREGATES = {"readings": F.sum, "total": F.sum, "kpis": F.max}


def typed_requests(requests: DataFrame) -> DataFrame:
    """Parse ``day_text`` into the requested date, ``timeid``, which is null if invalid."""
    return requests.select("*", evaluate_once(timeid=request_day("day_text")))


class RequestFilter:
    """Prune input data to the aircraft and dates referenced by parsed requests.

    Pruning does not change the results. If there are too many aircraft for an IN filter or a
    broadcast, data for all aircraft is read, which at that size is cheaper than a shuffle.
    """

    def __init__(self, requests: DataFrame):
        valid_requests = requests.filter(HAS_KEY)
        self._aircraft = valid_requests.select("aircraftid").distinct()
        self._estimate, days = valid_requests.agg(
            F.approx_count_distinct("aircraftid"), F.collect_set("timeid")
        ).first()
        self._on_days = _on_days(sorted(days))
        self._listed = None
        if self._estimate <= MAX_LISTED_AIRCRAFT:
            self._listed = [aircraft_id for (aircraft_id,) in self._aircraft.collect()]

    def files(self, files: DataFrame) -> DataFrame:
        """Filter sensor files to the requested aircraft."""
        files_with_aircraft = files.withColumn(
            "aircraftid", aircraft_of_file("file_name")
        )
        return self._of_aircraft(files_with_aircraft).drop("aircraftid")

    def days(self, rows: DataFrame) -> DataFrame:
        """Keep rows that match any requested aircraft and any requested date."""
        return self._of_aircraft(rows.filter(self._on_days))

    def _of_aircraft(self, rows: DataFrame) -> DataFrame:
        if self._listed is not None:
            # Hex-encode the user-supplied IDs to prevent SQL injection.
            literals = ", ".join(
                f"string(X'{value.encode().hex()}')" for value in self._listed
            )
            return rows.filter(f"aircraftid IN ({literals or 'NULL'})")
        if self._estimate > MAX_BROADCAST_AIRCRAFT:
            return rows
        id_hashes = F.broadcast(
            self._aircraft.select(F.xxhash64("aircraftid").alias("asked"))
        )
        hashed_rows = rows.withColumn("asked", F.xxhash64("aircraftid"))
        return hashed_rows.join(id_hashes, "asked", "left_semi").drop("asked")


def requested_kpis(requests: DataFrame, utilization: DataFrame) -> DataFrame:
    """Return KPI rows for requested aircraft-days, with a request count and a ``newest`` flag."""
    request_keys = requests.filter(HAS_KEY).select(*AIRCRAFT_DAY, "request_id")
    kpi_rows = materialize(RequestFilter(requests).days(utilization))
    days = (
        kpi_rows.unionByName(request_keys, allowMissingColumns=True)
        .groupBy(*AIRCRAFT_DAY)
        .agg(
            F.count("request_id").alias("requests"), F.max("record_id").alias("newest")
        )
        .filter("requests > 0")
    )
    return join_lookup(kpi_rows, days, AIRCRAFT_DAY).withColumn(
        "newest", F.expr("record_id = newest")
    )


def with_features(requests: DataFrame, days: DataFrame) -> DataFrame:
    """Left-join parsed requests to the daily features in ``days`` and add ``status``."""
    return join_lookup(requests, days, AIRCRAFT_DAY, "left").withColumn(
        "status", _status()
    )


def with_answer(requests: DataFrame, tree: Tree) -> DataFrame:
    """Add ``prediction`` and its label, ``answer``. Both are null unless the status is ok."""
    prediction = F.when(F.col("status") == "ok", tree.prediction())
    answer = F.get(F.lit(ANSWER_LABELS), "prediction")
    return requests.withColumn("prediction", prediction).withColumn("answer", answer)


def daily_outcomes(answers: DataFrame) -> DataFrame:
    """Count requests by status, alerts and alerted aircraft per submission date."""
    is_alert = F.col("prediction") == 1
    return answers.groupBy(F.to_date("requested_at").alias("asked_on")).agg(
        F.count("*").alias("requests"),
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in FAILURE_CONDITIONS
        ),
        F.count_if(F.col("status") == "ok").alias("answered"),
        F.count_if(is_alert).alias("alerts"),
        F.count_distinct(F.when(is_alert, F.col("aircraftid"))).alias(
            "alerted_aircraft"
        ),
    )


def explain_predictions(requests: DataFrame, tree: Tree) -> DataFrame:
    """Return the decision path of each scored request, with one row per split."""
    when_clauses = " ".join(f"WHEN '{feature}' THEN {feature}" for feature in FEATURES)
    return (
        requests.filter("status = 'ok'")
        .select("request_id", *FEATURES, F.inline(tree.steps()))
        .select(
            "request_id",
            "step_no",
            "node_no",
            "feature",
            "threshold",
            F.expr(f"CASE feature {when_clauses} END").alias("feature_value"),
            "went_left",
            "probability_before",
            "probability_after",
        )
    )


def union_arrivals(
    requests: DataFrame, sensor_totals: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Union requests, sensor totals and KPI rows, with each row's arrival time in ``at``."""
    sensor_arrivals = sensor_totals.filter(HAS_KEY).selectExpr(
        *AIRCRAFT_DAY, "landed_at AS at", "readings", "total"
    )
    kpi_arrivals = utilization.filter(HAS_KEY).select(
        *AIRCRAFT_DAY,
        F.col("loaded_at").alias("at"),
        F.struct("record_id", *KPIS).alias("kpis"),
    )
    return (
        requests.selectExpr(*AIRCRAFT_DAY, "requested_at AS at", "request_id")
        .unionByName(sensor_arrivals, allowMissingColumns=True)
        .unionByName(kpi_arrivals, allowMissingColumns=True)
    )


def aggregate_arrivals(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the readings and keep the latest KPIs per aircraft-day and ``extra_keys``."""
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in _STATE_AGGREGATES.items())
    return rows.groupBy(*AIRCRAFT_DAY, *extra_keys).agg(*agg_exprs)


def answer_when_ready(requests: DataFrame, data: DataFrame, tree: Tree) -> DataFrame:
    """Score each request using the first complete feature state at or after its request time.

    Both inputs use the ``union_arrivals`` schema; ``data`` has one row per aircraft-day and
    timestamp. Requests that remain unscored get the status of the final state. A running minimum
    in reverse time order finds the next complete state without joining requests to arrivals.
    """
    window = Window.partitionBy(*AIRCRAFT_DAY).orderBy("at")
    running_aggs = {
        name: agg_fn(name).over(window) for name, agg_fn in _STATE_AGGREGATES.items()
    }
    states = data.withColumns(running_aggs | {"until": F.lead("at").over(window)})
    scored_states = _answer_from_state(states, tree)
    timeline = scored_states.selectExpr(
        *AIRCRAFT_DAY,
        "until AS at",
        "if(status = 'ok', struct(at AS since, record_id, sensorvalue, prediction), NULL) AS ready",
        "if(until IS NULL, status, NULL) AS last_status",
    ).unionByName(
        requests.select(*AIRCRAFT_DAY, "at", "request_id"), allowMissingColumns=True
    )
    # A state that ends exactly at the request time sorts after the request, so it is excluded.
    reverse_order = [F.desc_nulls_first("at"), F.desc_nulls_last("request_id")]
    agg_specs = {name: (F.min, name) for name in ("ready", "last_status")}
    return (
        running(timeline, AIRCRAFT_DAY, reverse_order, agg_specs)
        .filter("request_id IS NOT NULL")
        .selectExpr(
            *AIRCRAFT_DAY,
            "at",
            "request_id",
            """CASE WHEN timeid IS NULL THEN 'bad_request' WHEN ready IS NOT NULL THEN 'ok'
               ELSE coalesce(last_status, 'no_sensor') END AS status""",
            "if(ready.since < at, 0, timestampdiff(SECOND, at, ready.since)) AS waited_seconds",
            *(f"ready.{name}" for name in ("record_id", "sensorvalue", "prediction")),
        )
    )


def answer_as_of_and_latest(
    requests: DataFrame, lines: DataFrame, utilization: DataFrame, tree: Tree
) -> DataFrame:
    """Score each request twice: with the data available at request time, and with all data.

    This implements an as-of join without joining requests to arrivals. Both are unioned into one
    timeline per aircraft-day, and running aggregates give the state at each point in time.
    """
    timeline = union_arrivals(requests, daily_totals(lines, "landed_at"), utilization)
    # Data arrivals have a null request_id, so they sort before requests with the same timestamp.
    sort_keys = ["at", "request_id", "kpis.record_id"]
    agg_specs = {name: (agg_fn, name) for name, agg_fn in _STATE_AGGREGATES.items()}
    states = running(timeline, AIRCRAFT_DAY, sort_keys, agg_specs).filter(
        "request_id IS NOT NULL"
    )
    as_of_answers = _answer_from_state(states, tree).selectExpr(
        "request_id",
        "timeid",
        *(
            f"{column} AS {column}_then"
            for column in ("status", "sensorvalue", "prediction")
        ),
        *(f"final_{column} AS {column}" for column in ("readings", "total", "kpis")),
    )
    return _answer_from_state(as_of_answers, tree).selectExpr(
        "request_id",
        "status_then",
        "sensorvalue_then",
        "prediction_then",
        "status AS status_now",
        "prediction AS prediction_now",
    )


def _answer_from_state(states: DataFrame, tree: Tree) -> DataFrame:
    features = states.selectExpr(
        "*", "kpis.*", "try_divide(total, readings) AS sensorvalue"
    )
    return with_answer(features.withColumn("status", _status()), tree)


def _on_days(days: Sequence[date]) -> Column:
    """Build a predicate for ascending dates. Long lists become ranges split at the largest gaps."""
    if len(days) <= MAX_LISTED_DAYS:
        literals = ", ".join(f"date'{day}'" for day in days)
        return F.expr(f"timeid IN ({literals or 'NULL'})")
    indices_by_gap = sorted(range(1, len(days)), key=lambda i: days[i - 1] - days[i])
    splits = sorted(indices_by_gap[: _MAX_DAY_RANGES - 1])
    ranges = (
        (days[lo], days[hi - 1]) for lo, hi in zip([0, *splits], [*splits, len(days)])
    )
    return F.expr(
        " OR ".join(f"timeid >= date'{a}' AND timeid <= date'{b}'" for a, b in ranges)
    )


def _status() -> Column:
    when_clauses = " ".join(
        f"WHEN {cond} THEN '{status}'" for status, cond in FAILURE_CONDITIONS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 'ok' END")
