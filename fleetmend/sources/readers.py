"""Readers for the supported input sources."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from posixpath import basename, dirname, join
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import NumericType

from fleetmend.sources.folders import Folder
from fleetmend.sources.schemas import ID_COLUMNS, SCHEMAS
from fleetmend.sources.writers import literal_table

_MISSING_INPUT_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
)


class MissingInputError(ValueError):
    """Raised when a required table, column or upstream result is missing."""


class Source(Protocol):
    """A data source that can be read as a DataFrame."""

    def read(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as a Parquet file or a folder of Parquet files."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        with _require_input(self.path):
            return spark.read.parquet(self.path)

    def watch(
        self, spark: SparkSession, schema: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream rows from existing and newly arriving files."""
        path = self.path
        if Folder(spark, path).is_file():
            # Spark can stream a single file only if its path is a glob pattern.
            path = join(dirname(path), f"{{{basename(path)}}}")
        return _file_stream_reader(spark, batch_bytes).schema(schema).parquet(path)


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the session catalog, in any storage format."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        with _require_input(self.name):
            return spark.read.table(self.name)


@dataclass(frozen=True)
class CsvTable:
    """CSV files with a header. All columns are read as strings.

    A header mismatch between files fails the job rather than misaligning columns.
    ``multi_line`` allows line breaks in quoted fields, at the cost of one task per file.
    """

    path: str
    multi_line: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        with _require_input(self.path):
            return spark.read.csv(
                self.path,
                header=True,
                escape='"',
                enforceSchema=False,
                multiLine=self.multi_line,
            )


@dataclass(frozen=True)
class SensorFolder:
    """A folder with one text file per flight, read as ``file_name, landed_at, file_text``.

    Each file is one row, which keeps its header with its data lines without a shuffle. A filter
    on ``file_name`` prunes files before they are opened. As with every Spark file source, empty
    files and names that start with ``.`` or ``_`` are ignored; ``skipped`` reports them.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        with _require_input(self.path):
            return self._named(spark.read.text(self.path, wholetext=True))

    def watch(self, spark: SparkSession, batch_bytes: int | None = None) -> DataFrame:
        """Stream the folder's existing and newly arriving files."""
        return self._named(
            _file_stream_reader(spark, batch_bytes).text(self.path, wholetext=True)
        )

    def skipped(self, spark: SparkSession) -> DataFrame:
        """Return the files ``read`` ignores. ``file_text`` is empty, or null if unknown."""
        sizes = Folder(spark, self.path).files_that_spark_skips()
        files = [
            {"file_name": name, "file_text": None if n else ""}
            for name, n in sizes.items()
        ]
        return literal_table(spark, files, "file_name string, file_text string")

    @staticmethod
    def _named(text_df: DataFrame) -> DataFrame:
        # Spark reports URI-encoded names. Escape plus signs so they are not decoded as spaces.
        encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        return text_df.select(
            F.url_decode(encoded_name).alias("file_name"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("landed_at"),
            F.ltrim("value", F.lit("\N{BYTE ORDER MARK}")).alias("file_text"),
        )


@dataclass(frozen=True)
class JdbcTable:
    """A database table read over JDBC with predicate pushdown and column pruning.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. The table is read in
    parallel, partitioned by a numeric or date ``split_column``; rows where that column is null are
    included. ``split_column`` defaults to the table's ID column. If there is neither, the table is
    read over a single connection.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    connections: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark).load(
            dbtable=self.table, **self._split_options(spark)
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
        return spark.read.format("jdbc").options(
            **{**defaults, **self.options, "url": self.url}
        )

    def _id_column(self, spark: SparkSession) -> str | None:
        schema = self._reader(spark).load(dbtable=self.table).schema
        numeric_cols = (
            col.name for col in schema if isinstance(col.dataType, NumericType)
        )
        return next((name for name in numeric_cols if name.lower() in ID_COLUMNS), None)

    def _split_options(self, spark: SparkSession) -> dict[str, str]:
        partition_col = self.split_column or self._id_column(spark)
        if partition_col is None:
            return {}
        bounds = f"MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest"
        lower, upper = (
            self._reader(spark).load(query=f"SELECT {bounds} FROM {self.table}").first()
        )
        if lower is None:
            return {}
        return {
            "partitionColumn": partition_col,
            "lowerBound": str(lower),
            "upperBound": str(upper),
            "numPartitions": str(self.connections),
        }


def tables_in(spark: SparkSession, path: str) -> dict[str, Source]:
    """Map each input table name to its source under ``path``.

    Raw sensor files are read from the ``sensor_readings`` and ``sensor_files`` subfolders, and the
    exported matrix from ``history_matrix.csv``, if those exist. All other tables are read from
    ``NAME.parquet``.
    """
    folder = Folder(spark, path)
    tables: dict[str, Source] = {
        name: ParquetTable(f"{path}/{name}.parquet") for name in SCHEMAS
    }
    for name in filter(folder.has, ["sensor_readings", "sensor_files"]):
        tables[name] = SensorFolder(f"{path}/{name}")
    if folder.has("history_matrix.csv"):
        tables["history_matrix"] = CsvTable(f"{path}/history_matrix.csv")
    return tables


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Lowercase an input table's column names and cast the columns to their declared types.

    Values that cannot be cast become null. Decimals are not rounded to the declared scale.
    """

    def build_cast_expr(name: str, source_type: str) -> str:
        target_type = SCHEMAS[table].get(name.lower(), source_type)
        if target_type.startswith("decimal"):
            target_type = source_type if source_type.startswith("decimal") else "double"
        expr = (
            f"`{name}`"
            if target_type == source_type
            else f"try_cast(`{name}` AS {target_type})"
        )
        return f"{expr} AS `{name.lower()}`"

    return df.selectExpr(
        *(build_cast_expr(name, source_type) for name, source_type in df.dtypes)
    )


def select_required(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Select the columns, raising ``MissingInputError`` if any are missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingInputError(f"{table} lacks the column(s) {', '.join(missing)}")
    return df.selectExpr(*columns)


def _file_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Return a stream reader with micro-batches of about ``batch_bytes``, or unlimited if unset."""
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


@contextmanager
def _require_input(place: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in _MISSING_INPUT_ERRORS:
            raise MissingInputError(f"there is nothing to read in {place}") from error
        raise
