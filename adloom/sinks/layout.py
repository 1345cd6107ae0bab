"""Physical table layout: partitioning, distribution and sort order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter


@dataclass(frozen=True)
class Layout:
    """The physical layout of a Parquet table.

    Attributes:
        partition_by: One or more partition columns, with one directory per value to enable partition pruning.
        dist_key: The distribution key. Rows with equal values share one file per partition directory. A hot key
            goes to a single task, so choose a column without skew. If unset, rows are distributed evenly.
        sort_keys: The sort order within each file.
        rebalance: Whether to shuffle to distribute rows evenly. If false, each task writes its input partition.
        fill: Populates derived columns, such as a row hash. It is applied after the shuffle and sort,
            so those steps need not carry the values, and must preserve the set of columns.
    """

    partition_by: str | Sequence[str] | None = None
    dist_key: str | None = None
    sort_keys: Sequence[str] = ()
    compression: str = "zstd"
    rebalance: bool = True
    fill: Callable[[DataFrame], DataFrame] | None = None

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a Parquet writer that writes ``df`` in this layout."""
        partition_columns = (
            [self.partition_by]
            if isinstance(self.partition_by, str)
            else list(self.partition_by or ())
        )
        options = {"compression": self.compression}
        if self.dist_key:
            # Range partitioning limits each task to a few directories. With hashing, every task would write a file in each.
            df = df.repartitionByRange(*partition_columns, self.dist_key)
            options["maxRecordsPerFile"] = "0"
        elif self.rebalance:
            df = df.hint("rebalance", *partition_columns)
        if self.sort_keys:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_keys)
        if self.fill:
            df = self.fill(df)
        writer = df.write.format("parquet").options(**options)
        return writer.partitionBy(*partition_columns) if partition_columns else writer


NO_REBALANCE_LAYOUT = Layout(rebalance=False)
REBALANCED_LAYOUT = Layout()


def write_with_layout(
    df: DataFrame, path: str, layout: Layout = REBALANCED_LAYOUT
) -> None:
    """Write a new table at ``path``. To replace a table safely, use a ``TableStore``."""
    layout.writer(df).save(path)
