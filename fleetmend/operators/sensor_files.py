"""Parse per-flight sensor files using each file's own header.

Spark's CSV source applies one header to all files in a scan, so files with a different column
order would be silently misread. Here each file is one row of ``file_name`` and ``file_text``, and
the column indices of ``date`` and ``value`` are attached to each of its lines. Any number of
layouts can be parsed in a single scan with no shuffle.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmend.columns import AIRCRAFT_DAY, LINE_COLUMNS
from fleetmend.functions.parsing import (
    aircraft_of_file,
    evaluate_once,
    semicolon_fields,
)
from fleetmend.operators.readings import typed_readings

_FIRST_NONBLANK_LINE_PATTERN = r"(?dm)^ *+[^ \n].*"
_IS_DATA_LINE = "line_no > 0 AND trim(line) != ''"
_REJECT_REASON_SQL = """CASE
    WHEN file_text IS NULL THEN 'unread'
    WHEN header_line IS NULL THEN 'empty'
    WHEN date_at IS NULL OR value_at IS NULL THEN 'bad_header'
END"""


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Extract the data lines of valid files in the ``sensor_readings`` table format.

    All columns of ``files`` except ``file_text`` are preserved.
    """
    lines = _explode_lines(_with_header(files).filter("reason IS NULL")).filter(
        _IS_DATA_LINE
    )
    file_id = F.xxhash64("file_name").alias("file_id")
    return lines.select(
        *files.drop("file_text").columns, file_id, "line_no", *LINE_COLUMNS
    )


def readings_and_rejects(files: DataFrame) -> DataFrame:
    """Return a parsed row per data line, and a row with ``reason`` and text per rejected file."""
    validated = _with_header(files).withColumns(
        {
            "text": F.expr("if(reason IS NULL, text, NULL)"),
            "file_text": F.expr("if(reason IS NULL, NULL, file_text)"),
        }
    )
    parsed = typed_readings(
        _explode_lines(validated).filter(f"reason IS NOT NULL OR ({_IS_DATA_LINE})")
    )
    return parsed.select("file_name", *AIRCRAFT_DAY, "reading", "reason", "file_text")


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's header, status, and counts of data lines and invalid dates and values."""
    is_data_line = F.expr(_IS_DATA_LINE)
    return (
        typed_readings(_explode_lines(_with_header(files)))
        .groupBy("file_name", "aircraftid", "header_line", "reason")
        .agg(
            F.count_if(is_data_line).alias("data_lines"),
            F.count_if(is_data_line & F.isnull("timeid")).alias("bad_dates"),
            F.count_if(is_data_line & F.isnull("reading")).alias("bad_values"),
        )
        .withColumn(
            "status",
            F.expr("coalesce(reason, if(data_lines = 0, 'header_only', 'ok'))"),
        )
        .selectExpr(
            "file_name",
            "aircraftid",
            "header_line",
            "status",
            "data_lines",
            "if(status = 'ok', bad_dates, NULL) AS bad_dates",
            "if(status = 'ok', bad_values, NULL) AS bad_values",
        )
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add the aircraft ID, header, date and value column indices, and any reject ``reason``."""
    return (
        files.withColumn("text", F.replace("file_text", F.lit("\r\n"), F.lit("\n")))
        .withColumn(
            "first_line", F.regexp_extract("text", _FIRST_NONBLANK_LINE_PATTERN, 0)
        )
        .withColumn(
            "folded", F.translate("first_line", ascii_uppercase, ascii_lowercase)
        )
        .withColumn("names", semicolon_fields("folded"))
        .select(
            *files.columns,
            "text",
            evaluate_once(
                aircraftid=aircraft_of_file("file_name"),
                header_line=F.expr("nullif(first_line, '')"),
                date_at=_unique_header_index("date"),
                value_at=_unique_header_index("value"),
            ),
        )
        .withColumn("reason", F.expr(_REJECT_REASON_SQL))
    )


def _unique_header_index(name: str) -> Column:
    """Return the zero-based header index of ``name``, or null if it is missing or duplicated."""
    occurrences = f"size(names) - size(array_remove(names, '{name}'))"
    return F.expr(
        f"if({occurrences} = 1, int(array_position(names, '{name}')) - 1, NULL)"
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into lines with date and value fields, from the header (``line_no`` 0) on."""
    lines = F.split(F.ltrim("text", F.lit(" \n")), "\n")
    return (
        files.select("*", F.posexplode_outer(lines).alias("line_no", "line"))
        .withColumn("fields", semicolon_fields("line"))
        .selectExpr(
            "*",
            "get(fields, date_at) AS date_text",
            "get(fields, value_at) AS value_text",
        )
    )
