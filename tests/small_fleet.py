"""A small fleet dataset covering every data quality issue that the jobs must handle.

All rows, including the malformed and corrupted values, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from itertools import count
from random import Random

AIRCRAFT = ["XA-AAA", "XB-BBB", "XC-CCC", "XD-DDD", "XÉ-ÉÉÉ"]
DAYS = [date(2024, 1, 20) + timedelta(days=offset) for offset in range(55)]
LAST_DAY = DAYS[-1]

EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "2024",
        "2024-02",
        "2024-2-3",
        "2024-02-3 10:00",
        "2024-02-30",
        "03/02/2024",
    ),
    *(
        "2024-02-03x",
        "+2024-02-03",
        "12024-02-03",
        "\t2024-02-03",
        "2024-02-03\t",
        "٢٠٢٤-٠٢-٠٣",
    ),
    *(" 2024-02-03 ", "2024-02-03T", "2024-02-03 25:99", "2024-02-29T23:59:59.9-08:00"),
    *(
        "1970-01-01 00:00:07",
        "1582-10-10",
        "0001-01-01",
        "0000-01-01",
        "2031-01-01",
        "9999-12-31",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "ERR",
        "NaN",
        "Infinity",
        "-inf",
        "61,803",
        "1f",
        "1d",
        "0x1p3",
        "1e999",
    ),
    *("\t5", "5\t", "1_000", "1 2", ".", "-", "1e", "٥", "self test " * 500),
    *(" 61.5 ", "+6.15e1", "-0", "-0.0", ".5", "5.", "1E-999", "1e18", "-1e9"),
]

# Model 7 is a single tied leaf. In model 12, node 3 has no threshold, so 6 and 7 are unreachable.
MODEL_NODES = [
    (7, 1, None, None, 5, 5),
    (9, 1, "flightcycles", 2.0, 6, 4),
    (9, 2, None, None, 1, 3),
    (9, 3, None, None, 5, 1),
    (12, 1, "sensorvalue", 65.0, 50, 40),
    (12, 2, "flighthours", 6.0, 45, 15),
    (12, 3, "delayedminutes", None, 5, 25),
    (12, 4, "delayedminutes", -1e30, 36, 6),
    (12, 5, None, 3.0, 9, 9),
    (12, 6, None, None, 1, 0),
    (12, 7, None, None, 0, 1),
    (12, 8, None, None, 6, 1),
    (12, 9, None, None, 30, 5),
]


def tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(5)
    return {
        "sensor_readings": _make_readings(rng),
        "sensor_files": _files(),
        "aircraft_utilization": _with_ids(_utilization(rng)),
        "operation_interruptions": _with_ids(_make_interruptions()),
        "prediction_requests": _with_ids(_requests(rng)),
        "history_matrix": _with_ids(_make_history(rng)),
        "model_nodes": MODEL_NODES,
    }


def at(day: date, hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` hours after the start of ``day``."""
    return datetime(day.year, day.month, day.day) + timedelta(hours=hours)


def _with_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start=10**10)]


def _make_readings(rng: Random) -> list[tuple]:
    rows, file_ids = [], count(10**10)

    def add_file(
        file_id: int, aircraft: str, landed_at: datetime, lines: list[tuple]
    ) -> None:
        rows.extend(
            (file_id, line_no, aircraft, *line, landed_at)
            for line_no, line in enumerate(lines, 1)
        )

    for aircraft in AIRCRAFT:
        for day in rng.sample(DAYS, 48):
            file_id, mean_reading = next(file_ids), rng.uniform(55, 72)
            timestamps = [at(day, hours) for hours in (9, 23.9, 24.1)]
            lines = [
                (str(ts), f"{rng.gauss(mean_reading, 2):.3f}") for ts in timestamps
            ]
            landed_at = at(day, rng.choice([25, 25, 25, 71.9999, 72, 900]))
            add_file(file_id, aircraft, landed_at, lines[: rng.randint(1, 3)])
            if rng.random() < 0.15:
                redelivered_at = landed_at + timedelta(days=rng.choice([0.01, 40]))
                add_file(
                    file_id,
                    aircraft,
                    redelivered_at,
                    [(lines[0][0], rng.choice(["70", "ERR"]))],
                )
    add_file(
        next(file_ids),
        "XA-AAA",
        at(DAYS[15]),
        [(text, "60") for text in EDGE_CASE_DATES],
    )
    add_file(
        next(file_ids),
        "XB-BBB",
        at(DAYS[9]),
        [(str(DAYS[8]), text) for text in EDGE_CASE_NUMBERS],
    )
    add_file(next(file_ids), "XA-AAA", at(DAYS[0]), [("2024-01-18", "ERR")])
    add_file(next(file_ids), "XF-FFF", at(DAYS[3]), [(None, "1")])
    add_file(next(file_ids), "xa-aaa", at(DAYS[3]), [(str(DAYS[2]), "80")])
    add_file(next(file_ids), "", at(DAYS[3]), [(str(DAYS[2]), "80")])
    # The only file in its month is superseded by a redelivery for a different aircraft.
    add_file(
        1, "XA-AAA", datetime(2023, 11, 30), [("2023-11-29", "1"), ("2023-11-29", "2")]
    )
    add_file(1, "XB-BBB", at(DAYS[20]), [("2023-11-29", "3")])
    return rows + rng.sample(rows, 30)


def _files() -> list[tuple]:
    day, previous_day = LAST_DAY, DAYS[-2]
    edge_case_lines = [f"{text or ''};60" for text in EDGE_CASE_DATES]
    edge_case_lines += [f"{previous_day};{text or ''}" for text in EDGE_CASE_NUMBERS]
    file_contents = {
        "1-XA-AAA.csv": f"date;series;value\n{day} 08:00;a;60\n{day} 08:00;a;60\n{previous_day};a;70\n",
        "2-XA-AAA.CSV": f"Value;DATE\r\n90;{day}T09:00\r\n\r\n   \r\n91;{day};extra\r\n92",
        "3-XB-BBB.txt": f'\n  \n"date";"value"\n"{day}";" 58 "\n"";""\n;\n{DAYS[-9]};66',
        "4-XC-CCC.csv": "date;value\n" + "\n".join(edge_case_lines),
        "5-XD-DDD.csv": f"date;value\n{day};ERR\n{day + timedelta(days=9)};64",
        "6-XÉ-ÉÉÉ.csv": f";value;;date\n;66;;{day}",
        "7-XA-AAA_2.csv": f"date;value\n{day};1",
        "8-xa-aaa.csv": f"date;value\n{day};2",
        "A.csv": f"date;value\n{day};3",
        "csv": f"date;value\n{day};4",
        "empty-XA-AAA.csv": "",
        "blank-XA-AAA.csv": " \n\r\n",
        "header-only-XA-AAA.csv": "date;value\n",
        "no-header-XA-AAA.csv": f"{day};5\n{day};6",
        "no-value-XA-AAA.csv": f"date;series\n{day};7",
        "spaced-XA-AAA.csv": f" date;value\n{day};8",
        "twice-XA-AAA.csv": f"date;value;Date\n{day};9;{day}",
    }
    return [
        (name, at(day, 3 * i), text)
        for i, (name, text) in enumerate(file_contents.items())
    ]


def _utilization(rng: Random) -> list[tuple]:
    def make_kpis() -> list:
        values = [
            round(rng.uniform(0, 12), 2),
            rng.randint(0, 4),
            rng.choice([0, 0, 25]),
        ]
        return [None if rng.random() < 0.03 else value for value in values]

    aircraft_days = [
        (aircraft, day) for aircraft in AIRCRAFT for day in DAYS if day.day != 13
    ]
    rows = [
        (aircraft, day, *make_kpis(), at(day, 26)) for aircraft, day in aircraft_days
    ]
    rows += rng.sample(rows, 20)
    for aircraft, day in [
        *rng.sample(aircraft_days, 30),
        ("XA-AAA", LAST_DAY),
        ("XB-BBB", LAST_DAY),
    ]:
        rows.append((aircraft, day, *make_kpis(), at(day, rng.choice([10, 30, 800]))))
    edge_case_keys = [(None, DAYS[2]), ("XA-AAA", None), (None, None), ("XG-GGG", None)]
    edge_case_keys += [("xa-aaa", DAYS[2]), ("XA-AAA ", DAYS[2]), ("", DAYS[2])]
    edge_case_keys += [("XA-AAA", date(2024, 1, 18)), ("XA-AAA", date(1970, 1, 1))]
    rows += [(*key, 1.5, 1, 0, at(DAYS[4])) for key in edge_case_keys]
    return rows + 2 * [("XB-BBB", DAYS[5], None, None, None, at(DAYS[6]))]


def _make_interruptions() -> list[tuple]:
    def make_row(
        aircraft, day, kind="Delay", subsystem="3453", hours=12.0, logged_after=20
    ):
        return (
            aircraft,
            day and at(day, hours),
            kind,
            subsystem,
            at(day or DAYS[0], logged_after),
        )

    return [
        *2 * [make_row("XA-AAA", DAYS[10], hours=23.99, logged_after=30)],
        make_row("XA-AAA", DAYS[12], "Safety", hours=0),
        make_row("XA-AAA", DAYS[28], "AircraftOnGround", logged_after=700),
        make_row("XA-AAA", LAST_DAY + timedelta(days=7)),
        make_row("XA-AAA", None),
        make_row("XB-BBB", DAYS[11], logged_after=1000),
        make_row("XB-BBB", DAYS[45]),
        make_row("XC-CCC", None),
        make_row("XÉ-ÉÉÉ", DAYS[30]),
        make_row("XZ-ZZZ", DAYS[30]),
        make_row(None, DAYS[30]),
        *(
            make_row("XD-DDD", DAYS[20], kind)
            for kind in ("delay", "AOG", "Delay ", "Revision", None)
        ),
        *(
            make_row("XD-DDD", DAYS[20], subsystem=code)
            for code in ("03453", "3453 ", "", None)
        ),
        make_row("XB-BBB", DAYS[25], subsystem="2100"),
        make_row("XD-DDD", DAYS[25], subsystem="2100"),
        make_row("XZ-ZZZ", DAYS[25], subsystem="2200"),
    ]


def _requests(rng: Random) -> list[tuple]:
    day = LAST_DAY
    days = [
        day,
        DAYS[-2],
        DAYS[-9],
        day + timedelta(days=9),
        f"{day.year}-{day.month}-{day.day}",
    ]
    invalid_days = [
        None,
        "",
        f" {day}",
        f"{day} ",
        f"{day}\n",
        f"{day}T00",
        "2024-02-30",
        "9" * 3000,
    ]
    aircraft_ids = [*AIRCRAFT, None, "", "xa-aaa", "XA-AAA ", "A"]
    requests = [(aircraft, str(text)) for aircraft in aircraft_ids for text in days]
    requests += [("XA-AAA", text) for text in [*invalid_days, *EDGE_CASE_DATES]]
    rows = [(*request, at(day, rng.uniform(-30, 60))) for request in requests]
    return rows + [
        ("XA-AAA", str(day), at(day, hours)) for hours in (-1, 0, 3, 10, 26, 30, 900)
    ]


def _make_history(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(300):
        sensor = round(rng.gauss(63, 5), 1)
        cycles = rng.choice(["-2", "0", "-0", "3", "3.0"])
        label = "1" if rng.gauss(sensor, 3) > 61 else "0"
        hours = f"{rng.uniform(0, 12):.2f}"
        delay = str(rng.choice([0, 0, 0, 5, 9, 30, 80]))
        rows.append((label, hours, cycles, delay, str(sensor)))
    rows += [("1", text, "3", "0", "65") for text in EDGE_CASE_NUMBERS]
    rows += [
        ("0", "6", "3", "0", text)
        for text in [*EDGE_CASE_NUMBERS, '"5"', "5\n", "5\r", "a,\nb"]
    ]
    rows += [
        (label, "1", "3", "0", "60")
        for label in (None, "", "1.0", " 1", "É", "\U0001f600")
    ]
    header = (
        "maintenance",
        "flighthours",
        "flightcycles",
        "delayedminutes",
        "sensorvalue",
    )
    return [*rows, *rows[:20], header]
