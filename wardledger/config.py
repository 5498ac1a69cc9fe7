"""Load the data source configuration from a TOML file."""

import os
import tomllib
from pathlib import Path
from typing import Any

from wardledger.plans.warehouse.load import Sources
from wardledger.sources.hospitals import (
    CsvHospital,
    DatabaseHospital,
    Hospital,
    ParquetHospital,
)

_FILE_FORMATS = {"parquet": ParquetHospital, "csv": CsvHospital}


def load_sources_config(path: str | Path) -> Sources:
    """The sources that a file describes; `examples/sources.toml` shows every setting.

    A hospital with a `url` is a database, and any other a pair of extracts in the given `format`. Secrets
    stay out of the file: `properties_from_env` names the environment variable that holds each property.
    """
    config = tomllib.loads(Path(path).read_text())
    hospitals = [
        _parse_hospital_config(name, dict(entry))
        for name, entry in config.pop("hospitals").items()
    ]
    return Sources(hospitals=hospitals, **config)


def _parse_hospital_config(name: str, config: dict[str, Any]) -> Hospital:
    if "url" not in config:
        file_format = config.pop("format", "parquet")
        if file_format not in _FILE_FORMATS:
            raise ValueError(
                f"{name}: the format must be {' or '.join(_FILE_FORMATS)}, not {file_format}"
            )
        return _FILE_FORMATS[file_format](name=name, **config)
    secrets = {
        key: os.environ[env_var]
        for key, env_var in config.pop("properties_from_env", {}).items()
    }
    return DatabaseHospital(
        name=name, properties=config.pop("properties", {}) | secrets, **config
    )
