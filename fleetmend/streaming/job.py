"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_FAILURE_CHECK_SECONDS = 10


class StreamingJob(ABC):
    """A set of streaming queries that resume from checkpoints in ``folder`` after a restart."""

    def __init__(self, stream_df: DataFrame, folder: str):
        self.spark = stream_df.sparkSession
        self.stream = stream_df
        self.folder = str(folder)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no trigger or checkpoint configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    @contextmanager
    def running(self, **trigger: bool | str) -> Iterator[list[StreamingQuery]]:
        """Start the job's queries with the given trigger, yield them, and stop them on exit."""
        with ExitStack() as stack:
            queries = []
            for name, writer in self.writers().items():
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                queries.append(writer.trigger(**trigger).start())
                stack.callback(queries[-1].stop)
            yield queries

    def run(self, every: str | None = None) -> None:
        """Process available data and stop or, given a trigger interval, run until a query fails."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with self.running(**trigger) as active:
            while active:
                active = [
                    q for q in active if not q.awaitTermination(_FAILURE_CHECK_SECONDS)
                ]


class ForeachBatchJob(StreamingJob):
    """A streaming job that writes each micro-batch through ``foreachBatch``.

    Spark may replay the last micro-batch after a restart, so ``take_in`` must be idempotent:
    reprocessing a batch that is already written must be a no-op.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"batches": self.stream.writeStream.foreachBatch(self.take_in)}

    @abstractmethod
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""


class DeferredDecisionJob(ForeachBatchJob):
    """A streaming job whose decisions are final and depend on arrival order.

    Backlog files may be read out of order, so micro-batches are only staged. Decisions are
    deferred until the stream has caught up, when no file that has arrived can still change them.
    """

    def run(self, every: str | None = None) -> None:
        interval = (
            self.spark.sql(f"SELECT INTERVAL {every}").first()[0] if every else None
        )
        while True:
            super().run()
            self.settle()
            if interval is None:
                return
            sleep(interval.total_seconds())

    @abstractmethod
    def settle(self) -> None:
        """Finalize the decisions the staged batches allow. A no-op if there are no new batches."""
