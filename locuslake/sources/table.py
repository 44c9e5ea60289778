"""A Parquet table written as a sequence of atomic loads."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from locuslake.sources.folders import (
    exists,
    escape_glob,
    ensure_directory,
    glob_relative_paths,
)
from locuslake.sources.literals import create_empty_df

_APPEND = "append"
_REPLACE = "replace"
_REWRITE = "rewrite"
_MERGE = "merge"


@dataclass(frozen=True)
class Table:
    """A table where each write is one Spark job into a new directory, `rows/load=<number>-<mode>-<label>`.

    A load is committed once Spark writes its `_SUCCESS` marker. A failed job therefore leaves the table unchanged,
    a table can be rewritten from its own rows, and readers are isolated from writers. Files are never overwritten
    or deleted; `obsolete_folders` lists what a retention policy may remove. Concurrent writers are not supported.

    `batch_keys` are the partition columns. Each partition is a "batch", the unit that `replace_batches` overwrites.
    `sort_keys` order each file so that lookups can skip row groups. A receipt is an audit record of a load's inputs
    and is committed with that load. Reading a table before it is created or loaded raises an error if `must_exist`
    is set, and otherwise returns an empty DataFrame.
    """

    spark: SparkSession
    path: str
    schema: StructType
    batch_keys: tuple[str, ...] = ()
    sort_keys: tuple[str, ...] = ()
    receipt_schema: StructType | None = None
    must_exist: bool = False

    def create(self) -> None:
        """Persist the schema so that the table can be read while it is empty."""
        if not self._is_created():
            create_empty_df(self.spark, self.schema).write.mode("append").parquet(
                f"{self.path}/schema"
            )

    def append(
        self,
        df: DataFrame,
        receipt: DataFrame | None = None,
        label: str | None = None,
        retire: Collection[str] = (),
    ) -> None:
        """Append rows. The same commit logically deletes earlier rows and receipts of the partitions in `retire`."""
        self._write(_APPEND, df, receipt, label, retire)

    def append_missing(self, df: DataFrame) -> None:
        """Append only the rows not already in the table, so that reruns are idempotent."""
        new_df = (
            _cast_to_schema(df, self.schema).exceptAll(self.read())
            if self.loads()
            else df
        )
        self.append(new_df.hint("rebalance"))

    def replace_batches(self, df: DataFrame, receipt: DataFrame | None = None) -> None:
        """Overwrite the partitions present in `df`, and replace their receipts with `receipt`."""
        self._write(_REPLACE, df, receipt)

    def rewrite(
        self, df: DataFrame, receipt: DataFrame | None = None, label: str | None = None
    ) -> None:
        """Overwrite the whole table with `df`. If given, `receipt` replaces all existing receipts."""
        self._write(_REWRITE, df, receipt, label)

    def compact(self) -> None:
        """Compact the small files from many loads into a few large files."""
        self.rewrite(self.read(), self.receipts() if self.receipt_schema else None)

    def merge_recent(self, num_loads: int) -> None:
        """Compact the latest `num_loads` loads into one if they are all appends or all merges of the same tier.

        Tiered compaction keeps write amplification logarithmic and leaves older, larger loads untouched.
        """
        folders = self.current_folders()
        recent_loads = sorted(set(map(_get_load_dir, folders)))[-num_loads:]
        modes = set(map(_parse_load_mode, recent_loads))
        if (
            len(recent_loads) == num_loads
            and len(modes) == 1
            and (mode := modes.pop()) not in (_REPLACE, _REWRITE)
        ):
            tier = 1 if mode == _APPEND else int(mode.removeprefix(_MERGE)) + 1
            df = self._scan(
                "rows",
                [folder for folder in folders if folder >= recent_loads[0]],
                self.schema,
            )
            self._write(
                f"{_MERGE}{tier}",
                df.hint("rebalance"),
                label=_parse_load_number(recent_loads[0]),
            )
            self.merge_recent(num_loads)

    def copy_into(self, target: "Table") -> None:
        """Append the rows and receipts to another table."""
        if self.loads():
            target.append(
                self.read(), receipt=self.receipts() if self.receipt_schema else None
            )
        else:
            target.create()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        if folders := self.current_folders():
            return self._scan("rows", folders, self.schema).select(*self.schema.names)
        if self._is_created():
            return self.spark.read.parquet(escape_glob(f"{self.path}/schema"))
        if self.must_exist and not self.loads():
            raise FileNotFoundError(f"{self.path} was neither created nor loaded")
        return create_empty_df(self.spark, self.schema)

    def receipts(self) -> DataFrame:
        """Read the active receipts. A partition's receipts expire when that partition is replaced or retired."""
        receipt_folders = set(
            glob_relative_paths(self.spark, f"{self.path}/receipts", "load=*")
        )
        loads = [load for load in self.loads() if load in receipt_folders]
        last_rewrite = max(
            (load for load in loads if _parse_load_mode(load) == _REWRITE), default=""
        )
        receipts = self._scan(
            "receipts",
            [load for load in loads if load >= last_rewrite],
            self.receipt_schema,
        )
        if (
            loads
            and self.batch_keys
            and set(self.batch_keys) <= set(self.receipt_schema.names)
        ):
            partition = concat_ws(
                "/", *(concat(lit(f"{key}="), key) for key in self.batch_keys)
            )
            for load, partitions in self._ended_batches(
                set(self.loads()), self._batch_folders()
            ).items():
                receipts = receipts.filter(
                    ~partition.isin(partitions)
                    | (col("load") >= load.removeprefix("load="))
                )
        return receipts.select(*self.receipt_schema.names)

    def loads(self) -> list[str]:
        """Return the directory names of the committed loads, oldest first."""
        return [
            marker.removesuffix("/_SUCCESS") for marker in self._list("load=*/_SUCCESS")
        ]

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return bool(self._list(f"load=*-{escape_glob(label)}/_SUCCESS"))

    def version(self) -> str:
        """Return a snapshot ID that changes whenever a load changes the table's contents."""
        return sha256("\n".join(self.current_folders()).encode()).hexdigest()[:16]

    def batches(self) -> list[str]:
        """Return the non-empty partitions, each as `key=value/key=value`."""
        return sorted(set(map(_get_batch_dir, self.current_folders())))

    def current_folders(self) -> list[str]:
        """Return the directories under `rows` that make up the current snapshot."""
        committed_loads = set(self.loads())
        folders = self._batch_folders()
        last_rewrite = max(
            (load for load in committed_loads if _parse_load_mode(load) == _REWRITE),
            default="",
        )
        merged_ranges = [
            (_parse_load_label(load), _parse_load_number(load))
            for load in committed_loads
            if _parse_load_mode(load).startswith(_MERGE)
        ]
        active_loads = {
            load
            for load in committed_loads
            if load >= last_rewrite
            and not any(
                start <= _parse_load_number(load) < end for start, end in merged_ranges
            )
        }
        superseded_by_load = sorted(
            self._ended_batches(committed_loads, folders).items()
        )
        min_load_by_partition = {
            partition: load
            for load, partitions in superseded_by_load
            for partition in partitions
        }
        return [
            name
            for name in folders
            if _get_load_dir(name) in active_loads
            and name >= min_load_by_partition.get(_get_batch_dir(name), "")
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the full paths of superseded data and of uncommitted loads older than the latest commit."""
        committed_loads = self.loads()
        active_folders = set(self.current_folders())
        aborted_loads = {
            load
            for load in self._list("load=*")
            if load < max(committed_loads, default="")
        } - set(committed_loads)
        superseded_folders = {
            folder
            for folder in self._batch_folders()
            if _get_load_dir(folder) in committed_loads
        } - active_folders
        return [
            f"{self.path}/rows/{folder}"
            for folder in sorted(aborted_loads | superseded_folders)
        ]

    def _write(
        self,
        mode: str,
        df: DataFrame,
        receipt: DataFrame | None = None,
        label: str | None = None,
        retire: Collection[str] = (),
    ) -> None:
        load_numbers = [int(_parse_load_number(load)) for load in self._list("load=*")]
        load = f"load={max(load_numbers, default=0) + 1:09d}-{mode}-{label or uuid4().hex[:12]}"
        # Reserve the load number first, so a retry with the same label cannot inherit a failed attempt's receipt.
        ensure_directory(self.spark, f"{self.path}/rows/{load}")
        if receipt is not None:
            _cast_to_schema(receipt, self.receipt_schema).write.parquet(
                f"{self.path}/receipts/{load}"
            )
        for partition in retire:
            ensure_directory(self.spark, f"{self.path}/retired/{load}/{partition}")

        df = _cast_to_schema(df, self.schema)
        if self.batch_keys:
            # Rebalancing coalesces small partitions into one task and splits large ones across several.
            df = df.hint("rebalance", *self.batch_keys)
        if self.sort_keys:
            df = df.sortWithinPartitions(*self.batch_keys, *self.sort_keys)
        writer = df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.batch_keys).parquet(f"{self.path}/rows/{load}")

    def _ended_batches(
        self, committed_loads: Collection[str], folders: Collection[str]
    ) -> dict[str, list[str]]:
        """Map committed loads to the partitions whose earlier rows they replace or retire."""
        superseded_by_load = defaultdict(list)
        for folder in [
            *(name for name in folders if _parse_load_mode(name) == _REPLACE),
            *self._batch_folders("retired"),
        ]:
            if _get_load_dir(folder) in committed_loads:
                superseded_by_load[_get_load_dir(folder)].append(_get_batch_dir(folder))
        return superseded_by_load

    def _scan(self, subdir: str, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        base_path = f"{self.path}/{subdir}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(escape_glob(f"{base_path}/{folder}") for folder in folders)
        )

    def _is_created(self) -> bool:
        return exists(self.spark, f"{self.path}/schema/_SUCCESS")

    def _batch_folders(self, subdir: str = "rows") -> list[str]:
        return self._list(
            "/".join(["load=*", *(f"{key}=*" for key in self.batch_keys)]), subdir
        )

    def _list(self, pattern: str, subdir: str = "rows") -> list[str]:
        return glob_relative_paths(self.spark, f"{self.path}/{subdir}", pattern)


def _parse_load_number(load: str) -> str:
    return load.removeprefix("load=").split("-")[0]


def _parse_load_mode(load: str) -> str:
    return load.split("-")[1]


def _parse_load_label(load: str) -> str:
    return load.split("-", 2)[2]


def _get_load_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _get_batch_dir(folder: str) -> str:
    return folder.partition("/")[2]


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))
