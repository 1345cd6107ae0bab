"""Reference SQL for jobs whose results can be expressed in SQL, and the columns excluded from the comparison."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from adloom.plans.ads import jobs as ads
from adloom.plans.runs import jobs as runs


class ExpectedResult(NamedTuple):
    job: Callable[..., DataFrame]
    sql: str
    unstated: Sequence[str] = ()
