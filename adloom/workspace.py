"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet. Unlike cached blocks, they survive executor
loss, support column pruning, and give the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from adloom.files import HadoopDirectory, TempDirectory
from adloom.session import is_local_session, session_settings

# Materialized results are never recomputed, so their shuffle files can be deleted before garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """This library's folder under ``spark.checkpoint.dir``. Only a local session may lack the setting."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_session(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adloom-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/adloom"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return the URI of ``output_dir`` if given, otherwise a unique path under the shared root."""
    return (
        HadoopDirectory(spark, output_dir).uri
        if output_dir
        else f"{get_shared_root(spark)}/{prefix}-{uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> TempDirectory:
    """Create a scratch directory under the shared root."""
    folder = TempDirectory(spark, get_shared_root(spark))
    return scope.enter_context(folder) if (scope := _SCRATCH_SCOPE.get()) else folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch directories created within this context."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize(rows: DataFrame, folder: TempDirectory | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating their lineage."""
    spark = rows.sparkSession
    path = (folder or create_scratch_folder(spark)) / uuid4().hex
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch files on exit."""
    with create_scratch_folder(rows.sparkSession) as folder:
        yield materialize(rows, folder)
