"""Streaming job that updates labels from the maintenance log."""

from pyspark.sql import DataFrame

from fleetmend.label_rule import LabelRule
from fleetmend.operators.interruptions import filter_qualifying
from fleetmend.operators.merges import LabelsTable
from fleetmend.streaming.job import ForeachBatchJob


class LabelUpdates(ForeachBatchJob):
    """Sets stored days' labels to 1 as interruptions are logged, recording when each changed.

    On the first run, the table is initialized with the ``unlabelled_df`` matrix, all with label 0.
    """

    def __init__(
        self, log_df: DataFrame, unlabelled_df: DataFrame, rule: LabelRule, folder: str
    ):
        events_df = filter_qualifying(log_df, rule).select(
            "aircraftid", "start_day", "logged_at"
        )
        super().__init__(events_df, folder)
        self._matrix = LabelsTable(self.spark, f"{folder}/matrix", rule.horizon_days)
        self._matrix.start_with(unlabelled_df)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._matrix.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._matrix.read()
