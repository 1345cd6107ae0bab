"""Export and deploy process definitions and their parameters between environments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.operators.keyed import join_lookup, latest_per_key
from adloom.operators.merge import insert_missing, replace_by_key, update_existing
from adloom.operators.ordered import with_row_number
from adloom.operators.profiling import table_fingerprint
from adloom.sinks.table_store import TableStore
from adloom.workspace import materialize

REGISTRY_TABLE = "etl_processes"
PARAM_TABLE = "etl_params"

# Columns overwritten by a release. The process id and last completion time are preserved.
SETTING_COLUMNS = (
    "processcategory",
    "extractoverlap",
    "source",
    "filecount",
    "recsperfile",
    "workflow",
    "etl_processor",
    "table_name",
)
PARAM_FIELDS = ("param_name", "context", "param_value")
_RELEASE_KEY = ("processname", "release_id")

# Sequence number offsets for each table's exported process rows and parameter rows.
PROCESS_SEQ, PARAM_SEQ = 1000, 7000


def export_metadata(processes: DataFrame, params: DataFrame) -> DataFrame:
    """Export each table's processes and parameters as ``process`` and ``param`` rows, numbered in deployment order.

    ``cat_seq`` also numbers the parameters within each process category. Parameter values can be
    large, so they are joined only after row numbers are assigned.
    """
    table_processes = processes.filter(F.col("table_name").isNotNull()).drop(
        "lastcompletiondttm"
    )
    param_keys = table_processes.join(
        params.drop("param_value"), "processname"
    ).withColumn("kind", F.lit("param"))
    export_rows = table_processes.withColumn("kind", F.lit("process")).unionByName(
        param_keys, allowMissingColumns=True
    )
    is_param = F.col("kind") == "param"
    order = [
        F.when(~is_param, F.col("processcategory")),
        "processname",
        F.asc_nulls_last("context"),
        F.asc_nulls_last("param_name"),
        "param_id",
        "process_id",
    ]
    numbered_rows = with_row_number(
        export_rows, ["table_name", "kind"], order, "position"
    )
    numbered_rows = with_row_number(
        numbered_rows,
        ["table_name", "kind", "processcategory"],
        ["position"],
        "cat_seq",
    )
    param_rows = numbered_rows.join(
        params.select("param_id", "param_value"), "param_id"
    )
    return param_rows.unionByName(
        numbered_rows.filter(~is_param), allowMissingColumns=True
    ).select(
        "table_name",
        "kind",
        (F.when(is_param, PARAM_SEQ).otherwise(PROCESS_SEQ) + F.col("position")).alias(
            "seq"
        ),
        F.when(is_param, F.col("cat_seq")).alias("cat_seq"),
        "process_id",
        "processname",
        *[name for name in SETTING_COLUMNS if name != "table_name"],
        *PARAM_FIELDS,
    )


@dataclass(frozen=True)
class Deployment:
    """Process definitions and parameters to deploy.

    Attributes:
        processes: One row per ``processname``, with its ``release_id`` and settings.
        params: The complete new set of parameters for those processes, each with its ``position``.
    """

    processes: DataFrame
    params: DataFrame

    @classmethod
    def of_releases(cls, releases: DataFrame) -> Deployment:
        """Build a deployment from the latest release for each process name."""
        latest_releases = materialize(
            latest_per_key(releases, ["processname"], ["released_at", "release_id"])
        )
        param_entries = latest_releases.select(
            *_RELEASE_KEY, F.posexplode("params").alias("position", "entry")
        )
        params = param_entries.filter(F.col("entry").isNotNull()).select(
            *_RELEASE_KEY, "position", "entry.*"
        )
        return cls(latest_releases.select(*_RELEASE_KEY, *SETTING_COLUMNS), params)

    @classmethod
    def of_export(cls, export: DataFrame) -> Deployment:
        """Build a deployment from another environment's export, using a content checksum as the release id.

        Processes are deduplicated by name, keeping the highest id; see :func:`find_name_conflicts`.
        The export is read several times, so pass a materialized DataFrame.
        """
        release_id = int(table_fingerprint(export).checksum, 16) % 2**63
        release_rows = export.withColumn("release_id", F.lit(release_id).cast("long"))
        processes = latest_per_key(
            release_rows.filter(F.col("kind") == "process"),
            ["processname"],
            ["process_id"],
        )
        params = release_rows.filter(F.col("kind") == "param").join(
            processes, "process_id", "left_semi"
        )
        return cls(
            processes.select(*_RELEASE_KEY, *SETTING_COLUMNS),
            params.select(*_RELEASE_KEY, F.col("seq").alias("position"), *PARAM_FIELDS),
        )

    def next_registry(self, registry: DataFrame) -> DataFrame:
        """Return the registry with the deployed processes upserted by name. Inserted rows get new ids."""
        updated = update_existing(
            registry, self.processes, ["processname"], SETTING_COLUMNS
        )
        upserted = insert_missing(updated, self.processes, ["processname"])
        is_new = F.col("process_id").isNull()
        new_processes = _with_new_ids(
            upserted.filter(is_new), "process_id", ["processname"], registry
        )
        return upserted.filter(~is_new).unionByName(new_processes)

    def next_params(self, params: DataFrame) -> DataFrame:
        """Return ``params`` with each deployed process's parameters replaced by its new set.

        New rows record their ``release_id``, so reapplying a release is idempotent.
        """
        if "release_id" not in params.columns:
            params = params.withColumn("release_id", F.lit(None).cast("long"))
        applied_releases = params.select(*_RELEASE_KEY).dropna().distinct()
        pending_processes, pending_params = (
            join_lookup(df, applied_releases, _RELEASE_KEY, "left_anti")
            for df in (self.processes, self.params)
        )
        new_params = _with_new_ids(
            pending_params, "param_id", ["processname", "position"], params
        ).drop("position")
        return replace_by_key(
            params, new_params, ["processname"], scope=pending_processes
        )


def find_name_conflicts(export: DataFrame) -> DataFrame:
    """Return exported processes that cannot be deployed because a process with a higher id has the same name."""
    processes = export.filter(F.col("kind") == "process")
    deployed_ids = processes.groupBy("processname").agg(
        F.max("process_id").alias("process_id")
    )
    conflicts = processes.join(deployed_ids, "process_id", "left_anti")
    return conflicts.select(
        "processname", F.lit("conflict").alias("change"), *SETTING_COLUMNS
    )


def _with_new_ids(
    rows: DataFrame, id_column: str, order: Sequence[str], table: DataFrame
) -> DataFrame:
    """Assign consecutive ids to ``rows``, starting after the maximum id in ``table``."""
    max_id = table.agg(F.max(id_column)).first()[0] or 0
    numbered_rows = with_row_number(rows.drop(id_column), [], order, id_column)
    return numbered_rows.withColumn(id_column, F.col(id_column) + max_id)


def replace_params(store: TableStore, deployment: Deployment) -> None:
    """Atomically replace the stored parameters of all deployed processes."""
    store.replace(PARAM_TABLE, deployment.next_params(store.read(PARAM_TABLE)))


def deploy(store: TableStore, deployment: Deployment) -> DataFrame:
    """Apply a deployment to the stored registry and parameters in a single transaction.

    Returns the new registry with each row's ``prior_process_id`` and its ``change``: ``inserted``,
    ``updated`` or ``kept``. Reapplying the same deployment leaves the stored rows unchanged.
    """
    prior_registry = store.read(REGISTRY_TABLE)
    with store.transaction():
        store.replace(REGISTRY_TABLE, deployment.next_registry(prior_registry))
        replace_params(store, deployment)

    prior_ids = prior_registry.select(
        "process_id", F.col("process_id").alias("prior_process_id")
    )
    released_names = deployment.processes.select(
        "processname", F.lit(True).alias("released")
    )
    change_type = (
        F.when(F.col("prior_process_id").isNull(), "inserted")
        .when(F.col("released"), "updated")
        .otherwise("kept")
    )
    leading_columns = ["processname", "prior_process_id", "process_id"]
    return join_lookup(
        store.read(REGISTRY_TABLE).join(prior_ids, "process_id", "left"),
        released_names,
        ["processname"],
    ).select(
        *leading_columns,
        change_type.alias("change"),
        *[name for name in prior_registry.columns if name not in leading_columns],
    )
