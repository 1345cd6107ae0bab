"""Read tables as file streams and apply each micro-batch to a table store exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adloom.errors import VerificationError
from adloom.files import HadoopDirectory
from adloom.operators.profiling import list_data_files
from adloom.sinks.table_store import TableStore, empty_table
from adloom.sources.tables import read_table, repartition_for_parsing, get_table_path
from adloom.workspace import resolve_output_folder, create_scratch_folder, scratch_scope

logger = logging.getLogger(__name__)

# Every streamed row carries its source file name and row index. Transformations must preserve the row index.
LANDED_FILE = "landed_file"
LANDED_ROW = "landed_row"

BatchUpdateFn = Callable[[TableStore, DataFrame], None]


class StreamRun:
    """A named streaming query whose tables and checkpoint share one output directory.

    Restarting with the same directory resumes from the checkpoint.

    Args:
        batches: Approximate minimum number of batches used to process the available files before
            stopping. If there are fewer files, each is processed in chunks of rows.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If set, the stream keeps running.
        max_files: Maximum number of files per table in one batch, regardless of the backlog.
        keep_versions: Number of commits for which data written and then replaced by this run is retained for readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None = None,
        batches: int = 3,
        interval: str | None = None,
        max_files: int = 1000,
        keep_versions: int = 10,
    ):
        self._spark = spark
        self._name = name
        self._interval = interval
        self._max_files = max_files
        self._batches = 1 if interval else batches
        self._most_files = 1
        self._root = HadoopDirectory(
            spark, resolve_output_folder(spark, output_dir, name)
        )
        self._inputs: dict[str, str] = {}
        self._next_row = f"{name}.next_row"
        self.store = TableStore(spark, self._root.uri, keep_versions)

    def read(
        self,
        data_dir: str,
        table: str,
        columns: Sequence[str] = ("*",),
        parsed: bool = False,
    ) -> DataFrame:
        """Stream the selected columns of a warehouse table. Single-file and multi-file tables are read in place.

        Set ``parsed`` when rows are expensive to parse, to repartition them across all cores first.
        """
        static_df = read_table(self._spark, data_dir, table)
        file_count = max(1, len(static_df.inputFiles()))
        self._inputs[table], self._most_files = get_table_path(data_dir, table), max(
            self._most_files, file_count
        )
        files_per_trigger = (
            self._max_files
            if self._interval
            else min(self._max_files, ceil(file_count / self._batches))
        )
        file_metadata = F.col("_metadata")
        # A glob pattern lets the path match either a single file or a directory.
        stream_df = (
            self._spark.readStream.schema(static_df.schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(get_table_path(data_dir, f"{{{table}}}"))
            .select(
                *columns,
                file_metadata["file_name"].alias(LANDED_FILE),
                file_metadata["row_index"].alias(LANDED_ROW),
            )
        )
        return repartition_for_parsing(stream_df, static_df) if parsed else stream_df

    def start(self, stream_df: DataFrame, update_fn: BatchUpdateFn) -> StreamingQuery:
        """Start a query that calls ``update_fn`` on each batch of ``stream_df`` within a store transaction.

        Spark replays the last batch after a restart. The batch id is committed in the same transaction,
        so batches that were already committed are detected and skipped.
        """
        checkpoint = f"checkpoints/{self._name}"
        has_progress = self.store.mark(self._name) is not None or self.store.mark(
            self._next_row
        )
        if has_progress and not self._root.exists(checkpoint):
            raise FileNotFoundError(
                f"{self._root / checkpoint} is gone: restore it, or rebuild in a new folder"
            )
        self._refuse_changed_files()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            last_committed_id = self.store.mark(self._name)
            if last_committed_id is not None and batch_id <= last_committed_id:
                logger.info(
                    "%s skips batch %d, which is already stored", self._name, batch_id
                )
                return
            if self._interval:
                self._refuse_changed_files()
            # Materialize the batch so it is parsed only once and gets adaptive query execution like any static table.
            with scratch_scope():
                batch.write.parquet(
                    path := create_scratch_folder(self._spark) / "batch"
                )
                self._apply_in_stretches(
                    self._spark.read.schema(batch.schema).parquet(path),
                    batch_id,
                    update_fn,
                )
            logger.info("%s stored batch %d", self._name, batch_id)

        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self._root / checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, update_fn: BatchUpdateFn) -> TableStore:
        """Run the query until it terminates and return its store. Tables are created even if there is no input."""
        self.start(stream_df, update_fn).awaitTermination()
        if self.store.mark(self._name) is None:
            with scratch_scope(), self.store.transaction():
                update_fn(
                    self.store,
                    empty_table(self._spark, stream_df.schema).drop(LANDED_ROW),
                )
        return self.store

    def _apply_in_stretches(
        self, batch: DataFrame, batch_id: int, update_fn: BatchUpdateFn
    ) -> None:
        """Apply a batch in chunks, committing the next row offset with each so a replayed batch resumes there."""
        row_index = F.col(LANDED_ROW)
        start_row = self.store.mark(self._next_row) or 0
        end_row = 1 + max(start_row, batch.agg(F.max(row_index)).first()[0] or 0)
        chunk_size = ceil(end_row / ceil(self._batches / self._most_files))
        for chunk_start in range(start_row, end_row, chunk_size):
            with self.store.transaction():
                update_fn(
                    self.store,
                    batch.filter(
                        row_index.between(chunk_start, chunk_start + chunk_size - 1)
                    ).drop(LANDED_ROW),
                )
                is_last_chunk = chunk_start + chunk_size >= end_row
                self.store.set_mark(
                    self._next_row, 0 if is_last_chunk else chunk_start + chunk_size
                )
                if is_last_chunk:
                    self.store.set_mark(self._name, batch_id)

    def _refuse_changed_files(self) -> None:
        """Raise if a known input file was modified. Spark tracks files by path and would silently skip the change."""
        for table, path in self._inputs.items():
            manifest_table = f"{self._name}_{table}_files"
            files = list_data_files(self._spark, path)
            if manifest_table in self.store:
                known_files = self.store.read(manifest_table)
                if (files := files.subtract(known_files)).isEmpty():
                    continue
                if modified_file := files.join(
                    known_files, "path", "left_semi"
                ).first():
                    raise VerificationError(
                        f"{modified_file.path} has changed: land new rows as new files, or rebuild"
                    )
            self.store.append(manifest_table, files)
