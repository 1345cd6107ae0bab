"""Job configuration loaded from a TOML file.

Everything under ``[options]`` is passed to the job as keyword arguments. Secrets are never stored
in the file; it references them by environment variable name.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.times import utc_moment
from adloom.operators.profiling import Constraint, RowConstraint, UniqueConstraint
from adloom.sinks.jdbc import Warehouse
from adloom.sources.paged_reports import ReportSpec, RetryPolicy


@dataclass(frozen=True)
class JobConfig:
    """Settings from a job's config file.

    Attributes:
        data_dir: Directory containing the warehouse tables.
        result: New directory to write the job's result to as Parquet. If unset, a preview is printed.
        order_by: Columns to sort the result by. A leading minus sorts in descending order.
        spark: Spark session configuration.
        options: Raw job options, before conversion to job arguments.
    """

    data_dir: str | None = None
    result: str | None = None
    order_by: Sequence[str] = ()
    spark: Mapping[str, Any] = field(default_factory=dict)
    options: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> JobConfig:
        with open(path, "rb") as file:
            raw_config = tomllib.load(file)
        if unknown_keys := raw_config.keys() - cls.__dataclass_fields__.keys():
            raise ValueError(
                f"{path} has unknown settings: {', '.join(sorted(unknown_keys))}"
            )
        return cls(**raw_config)

    def sort_order(self) -> list[Column]:
        return [
            F.desc(name[1:]) if name.startswith("-") else F.asc(name)
            for name in self.order_by
        ]


def parse_assignment(assignment: str) -> tuple[str, Any]:
    """Parse a ``name=value`` CLI argument. The value is parsed as TOML, falling back to a plain string."""
    name, separator, raw_value = assignment.partition("=")
    if not separator:
        raise ValueError(f"expected name=value, not {assignment!r}")
    try:
        return name, tomllib.loads(f"value = {raw_value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, raw_value


def parse_job_arguments(options: Mapping[str, Any]) -> dict[str, Any]:
    """Convert raw option values to the types that jobs expect."""
    return {
        name: _CONVERTERS[name](value) if name in _CONVERTERS else value
        for name, value in options.items()
    }


def _read_secret(setting: Any) -> str:
    if not isinstance(setting, dict) or set(setting) != {"env"}:
        raise ValueError(
            'give a secret as { env = "NAME" }, naming the environment variable that holds it'
        )
    if setting["env"] not in os.environ:
        raise ValueError(f"the environment variable {setting['env']} is not set")
    return os.environ[setting["env"]]


def _parse_warehouse(settings: Mapping[str, Any]) -> Warehouse:
    settings = dict(settings)
    properties = {
        name: str(value) for name, value in settings.pop("properties", {}).items()
    }
    if "password" in settings:
        properties["password"] = _read_secret(settings.pop("password"))
    return Warehouse(properties=properties, **settings)


def _parse_constraints(rules: Sequence[Mapping[str, Any]]) -> list[Constraint]:
    return [
        RowConstraint(**rule) if "violated_when" in rule else UniqueConstraint(**rule)
        for rule in rules
    ]


_CONVERTERS: dict[str, Callable[[Any], Any]] = {
    "as_of": utc_moment,
    "initial_load_end": utc_moment,
    "key": lambda setting: bytes.fromhex(_read_secret(setting)),
    "warehouse": _parse_warehouse,
    "constraints": _parse_constraints,
    "fetcher": resolve_name,
    "shape": lambda settings: ReportSpec(**settings),
    "retry": lambda settings: RetryPolicy(**settings),
}
