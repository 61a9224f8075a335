"""A partitioned, copy-on-write Parquet table into which each batch is merged exactly once.

Overwriting partitions in place loses data if the job fails mid-write, and retrying a merge
double-counts its batch. Instead, each batch writes the partitions it changes to its own folder,
and each partition is read from the latest committed folder that contains it. Unaffected
partitions are neither read nor written. Only one writer per table is supported.
"""

from collections.abc import Callable, Collection, Iterator
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmend.sources.folders import Folder
from fleetmend.sources.writers import overwrite_writer, read_folders

# Number of recent batch snapshots to retain so that in-flight readers can finish.
RETAINED_BATCHES = 4

_PARTITION_COLUMN = "partition"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class MergedTable:
    """The table at ``path`` as of its latest committed batch.

    ``partition`` computes a row's partition value: a date, a number or a simple string. With
    ``gather``, rows are rebalanced by partition before writing to reduce the number of files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        gather: bool = False,
    ):
        self.spark = spark
        self._schema = schema
        self._partition = partition
        self._gather = gather
        self._folder = Folder(spark, path)
        committed_folders = self._folder.finished_writes("[0-9]*")
        self._written: dict[str, list[str]] = {
            subfolder: [] for subfolder in committed_folders
        }
        for rel_path in self._folder.matching(f"*/{_PARTITION_COLUMN}=*"):
            subfolder, _, value = rel_path.partition(f"/{_PARTITION_COLUMN}=")
            if subfolder in self._written:
                self._written[subfolder].append(value)

    @property
    def batches(self) -> list[str]:
        """The IDs of the batches merged so far, oldest first."""
        return [
            subfolder.partition("-")[2].rpartition("-")[0]
            for subfolder in self._written
        ]

    @property
    def partitions(self) -> list[str]:
        """The partitions written so far."""
        return sorted(self._places())

    @property
    def changed(self) -> list[str]:
        """The partitions written by the latest batch."""
        return next(reversed(self._written.values()), [])

    def has_batch(self, batch_id: str | int) -> bool:
        """Return whether this batch has already been merged."""
        return str(batch_id) in self.batches

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct, non-empty partition values in ``df``."""
        values_df = df.select(self._partition.alias(_PARTITION_COLUMN)).distinct()
        return {
            value
            for (value,) in values_df.selectExpr(
                f"string({_PARTITION_COLUMN})"
            ).collect()
            if value
        }

    def read(
        self, partitions: Collection[str] | None = None, batches_ago: int = 0
    ) -> DataFrame:
        """Read the whole table or only the given partitions."""
        paths = [
            f"{self._folder.path}/{rel_path}"
            for value, rel_path in self._places(batches_ago).items()
            if partitions is None or value in partitions
        ]
        return read_folders(self.spark, paths, self._schema)

    def upsert(
        self,
        batch_id: str | int,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``changes_df``, which must have the table's columns and one row per key.

        ``combine`` reduces existing and new rows to one per key. The key determines the partition.
        """
        if self.partitions:
            self.rewrite(
                batch_id, changes_df, lambda old, new: combine(old.unionByName(new))
            )
        else:
            self.replace(batch_id, changes_df)

    def rewrite(
        self, batch_id: str | int, changes_df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        """Replace the affected partitions with ``merge_fn(existing_df, changes_df)``.

        The changes are staged first, which computes them only once and identifies their partitions.
        """
        if self.has_batch(batch_id):
            return
        staging = self._folder.new_subfolder("changes")
        try:
            affected = self._write(changes_df, staging)
            paths = [
                f"{self._folder.path}/{staging}/{_PARTITION_COLUMN}={value}"
                for value in affected
            ]
            staged_df = read_folders(self.spark, paths, changes_df.schema.toDDL())
            self.replace(batch_id, merge_fn(self.read(affected), staged_df))
        finally:
            self._folder.discard(staging)

    def replace(
        self, batch_id: str | int, df: DataFrame, cleared: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions in ``df`` and truncate any others listed in ``cleared``."""
        if self.has_batch(batch_id):
            return
        subfolder = self._folder.new_subfolder(f"{len(self._written):010d}-{batch_id}")
        for value in cleared:
            self._folder.create(f"{subfolder}/{_PARTITION_COLUMN}={value}")
        self._written[subfolder] = self._write(df, subfolder)
        for rel_path in set(self._places(RETAINED_BATCHES).values()).intersection(
            self.outdated()
        ):
            self._folder.discard(rel_path)

    def outdated(self) -> list[str]:
        """Return the partition folders past retention. Those from earlier runs remain on disk."""
        retained_paths = set(self._places(RETAINED_BATCHES - 1).values())
        return [
            path
            for _, path in self._copies(RETAINED_BATCHES)
            if path not in retained_paths
        ]

    def _write(self, df: DataFrame, subfolder: str) -> list[str]:
        """Write ``df`` to a new subfolder and return the partition values in that subfolder."""
        df = df.withColumn(_PARTITION_COLUMN, self._partition)
        writer = overwrite_writer(
            df.hint("rebalance", _PARTITION_COLUMN) if self._gather else df
        )
        writer.parquet(
            f"{self._folder.path}/{subfolder}",
            mode="append",
            partitionBy=_PARTITION_COLUMN,
        )
        rel_paths = self._folder.matching(f"{subfolder}/{_PARTITION_COLUMN}=*")
        return [rel_path.rpartition("=")[2] for rel_path in rel_paths]

    def _places(self, batches_ago: int = 0) -> dict[str, str]:
        """Map each partition value to its relative path in the requested snapshot."""
        return dict(self._copies(batches_ago))

    def _copies(self, batches_ago: int) -> Iterator[tuple[str, str]]:
        for subfolder, values in list(self._written.items())[: -batches_ago or None]:
            yield from (
                (value, f"{subfolder}/{_PARTITION_COLUMN}={value}") for value in values
            )


def find_outdated_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the outdated folders of all merged tables up to three levels below ``path``."""
    for depth in (1, 2, 3):
        batch_paths = Folder(spark, path).finished_writes(
            f"{'*/' * depth}{'[0-9]' * 10}-*"
        )
        for table_path in sorted(
            {f"{path}/{dirname(batch_path)}" for batch_path in batch_paths}
        ):
            rel_paths = MergedTable(
                spark, table_path, schema="", partition=F.lit(None)
            ).outdated()
            yield from (f"{table_path}/{rel_path}" for rel_path in rel_paths)
