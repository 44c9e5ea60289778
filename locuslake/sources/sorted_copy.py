"""Sorted copies of a table for fast lookups.

Parquet has no indexes. Range-partitioning and sorting a copy by a key enables data skipping instead: readers use
min/max statistics to skip row groups that cannot contain the lookup key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from locuslake.operators.ranking import sort_into_partitions
from locuslake.operators.sizing import scans_split_into, estimate_sort_partitions
from locuslake.sources.folders import exists, escape_glob, glob_relative_paths
from locuslake.sources.table import Table

# The trailing keys limit skew by letting a hot gene or position span several range partitions.
POSITION_SORT_KEYS = ("chromosome", "build_37_pos", "gene_id", "tissue_id")
GENE_SORT_KEYS = ("gene_id", "chromosome", "build_37_pos", "tissue_id")
GENE_TISSUE_SORT_KEYS = ("gene_id", "tissue_id", "sample_id")

ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_clustered(
    df: DataFrame,
    sort_keys: Sequence[str],
    path: str,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Copy a stored table to a new directory, globally sorted by `sort_keys`, and return the copy."""
    num_partitions = estimate_sort_partitions(df)
    # A shuffle into many range partitions buffers each task's entire input, so split the scan as finely as the sort.
    with scans_split_into(df.sparkSession, num_partitions):
        sort_into_partitions(df, sort_keys, num_partitions).write.option(
            "parquet.block.size", row_group_bytes
        ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@dataclass(frozen=True)
class SortedCopy:
    """A sorted copy of a table, stored under `path` by table version so that reads are never stale."""

    table: Table
    keys: Sequence[str]
    path: str

    def read(self) -> DataFrame:
        """Read a committed copy of the current table version, falling back to the table itself."""
        if copies := self._current():
            return self.table.spark.read.schema(self.table.schema).parquet(
                escape_glob(f"{self.path}/{copies[0]}")
            )
        return self.table.read()

    def is_wanted(self) -> bool:
        """Return whether a copy was ever requested, i.e. whether its root directory exists."""
        return exists(self.table.spark, self.path)

    def refresh(self) -> None:
        """Write a sorted copy unless one exists for the current table version."""
        if not self._current():
            write_clustered(
                self.table.read(),
                self.keys,
                f"{self.path}/{self.table.version()}-{uuid4().hex[:12]}",
            )

    def obsolete_folders(self) -> list[str]:
        """Return the full paths of copies of earlier table versions."""
        version = self.table.version()
        return [
            f"{self.path}/{name}"
            for name in glob_relative_paths(self.table.spark, self.path, "*")
            if version not in name
        ]

    def _current(self) -> list[str]:
        markers = glob_relative_paths(
            self.table.spark, self.path, f"{self.table.version()}-*/_SUCCESS"
        )
        return [marker.removesuffix("/_SUCCESS") for marker in markers]
