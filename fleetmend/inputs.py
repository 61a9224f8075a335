"""Job inputs: the source of each table and the label rule."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from fleetmend.label_rule import LabelRule
from fleetmend.sources.readers import Source, tables_in

Tables = Mapping[str, Source | DataFrame]


@dataclass(frozen=True)
class Inputs:
    """Sources or DataFrames keyed by table name. A job requires only the tables it reads."""

    tables: Tables
    label: LabelRule = LabelRule()

    @classmethod
    def of(cls, spark: SparkSession, data: Data) -> Inputs:
        """Coerce a table mapping, directory path or existing instance to ``Inputs``."""
        if isinstance(data, Inputs):
            return data
        return cls(data if isinstance(data, Mapping) else tables_in(spark, str(data)))

    def with_tables(self, **tables: Source | DataFrame) -> Inputs:
        """Return a copy with the given tables added or overridden."""
        return replace(self, tables={**self.tables, **tables})


Data = Inputs | Tables | str | PathLike
