"""Load a deployment's input configuration from a TOML file."""

import os
import tomllib
from pathlib import Path
from typing import Any

from fleetmend.inputs import Inputs
from fleetmend.label_rule import LabelRule
from fleetmend.models.store import MllibTree, ModelStore
from fleetmend.sources.readers import (
    CatalogTable,
    CsvTable,
    JdbcTable,
    ParquetTable,
    SensorFolder,
    Source,
)
from fleetmend.sources.schemas import SCHEMAS

FORMATS = {
    "parquet": ParquetTable,
    "catalog": CatalogTable,
    "csv": CsvTable,
    "sensor_folder": SensorFolder,
    "jdbc": JdbcTable,
    "model_store": ModelStore,
    "mllib_tree": MllibTree,
}


class ConfigurationError(ValueError):
    """Raised when the configuration file is unreadable or invalid."""


def read_configuration(path: str) -> Inputs:
    """Read a source from each table's section and the label rule from ``[label]``.

    A table's section is named after it and must set ``format``; the remaining keys are passed to
    the source constructor. A value written as ``{ env = "NAME" }`` is read from that environment
    variable, which keeps passwords out of the file.
    """
    try:
        sections = _resolve_env_value(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
        label_rule = LabelRule(**sections.pop("label", {}))
        return Inputs(
            {
                name: _build_source(name, **options)
                for name, options in sections.items()
            },
            label_rule,
        )
    except (OSError, TypeError, ValueError) as error:
        raise ConfigurationError(f"{path}: {error}") from error


def _build_source(table: str, /, **options: Any) -> Source:
    if table not in SCHEMAS:
        raise ValueError(
            f"unknown table {table!r}; the tables are {', '.join(SCHEMAS)}"
        )
    source_format = options.pop("format", None)
    if source_format not in FORMATS:
        raise ValueError(f"the format of {table} must be one of {', '.join(FORMATS)}")
    return FORMATS[source_format](**options)


def _resolve_env_value(value: Any) -> Any:
    if not isinstance(value, dict):
        return value
    if list(value) != ["env"]:
        return {
            key: _resolve_env_value(nested_value) for key, nested_value in value.items()
        }
    if value["env"] not in os.environ:
        raise ValueError(f"the environment variable {value['env']} is not set")
    return os.environ[value["env"]]
