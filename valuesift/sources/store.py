"""A file-based table store with atomic multi-table commits.

Overwriting Parquet in place loses data if the job is interrupted, and dynamic partition overwrite
leaves stale rows when a rerun produces none for a date. Instead, new rows are staged, a small
commit file marks them as committed, and renames move them into place::

    <root>/matches/run_date=2024-08-14/part-*.parquet
    <root>/digests/run_date=2024-08-14/part-*.txt
    <root>/_commits/00000002.json
    <root>/_versions/00000001/matches/run_date=2024-08-14/part-*.parquet

If a job is interrupted during the renames, the next job to open the store completes them. Replaced
data is archived in ``_versions``. A store supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from valuesift.errors import ConcurrentCommitError
from valuesift.session import WRITE_SETTINGS, scoped_settings
from valuesift.sources.files import Location, OwnedFolder
from valuesift.sources.scratch import create_scratch_folder, short_lived_scratch

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A stored table, optionally partitioned by a date or integer column."""

    name: str
    schema: str
    partition: str | None = None
    file_format: str = "parquet"
    compression: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return StructType.fromDDL(self.schema).names

    @property
    def options(self) -> dict[str, str]:
        """The writer options for this table."""
        return {"compression": self.compression} if self.compression else {}

    def folder_of(self, value) -> str:
        """Return the Hive-style folder name that Spark uses for a partition value."""
        return f"{self.partition}={_NULL_PARTITION if value is None else value}"


class TableReader:
    """A reader for the tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _at(self, *segments: str) -> Location:
        return Location(self.spark, "/".join(filter(None, (self.root, *segments))))

    def _parts(
        self, table: Table, base: str, partitions: Iterable | None = None
    ) -> list[str]:
        """List the requested partition folders in ``base``; "" denotes an unpartitioned table."""
        if not table.partition:
            return [""] if self._at(base).exists() else []
        existing = {name for name in self._at(base).children() if "=" in name}
        requested = (
            existing if partitions is None else set(map(table.folder_of, partitions))
        )
        return sorted(existing & requested)

    def _sources(
        self, table: Table, partitions: Iterable | None
    ) -> dict[str, list[str]]:
        return {table.name: self._parts(table, table.name, partitions)}

    def has(self, table: Table) -> bool:
        """Return whether the table has any data folders."""
        return any(self._sources(table, None).values())

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the table or the given partitions. A table that was never written is empty."""
        return self._load(table, self._sources(table, partitions))

    def _load(self, table: Table, sources: dict[str, list[str]]) -> DataFrame:
        schema = StructType.fromDDL(table.schema)
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        discovery_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with scoped_settings(self.spark, discovery_conf):
            dfs = [
                self.spark.read.options(
                    basePath=f"{self.root}/{base}", wholetext=True
                ).load(
                    [f"{self.root}/{base}/{part}" for part in parts],
                    table.file_format,
                    schema,
                )
                for base, parts in sources.items()
                if parts
            ]
        if dfs:
            return reduce(DataFrame.union, dfs).select(schema.names)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(1).select(null_columns).limit(0)


class Store(TableReader):
    """A writable table store. Without a ``root``, it uses an application-scoped scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(
            spark, str(root).rstrip("/") if root else create_scratch_folder(spark)
        )
        self._settle(self.commit_no)

    def _commit_file(self, commit_no: int, extension: str = "json") -> Location:
        return self._at("_commits", f"{commit_no:08d}.{extension}")

    @property
    def commit_no(self) -> int:
        """The latest commit number, found by exponential search.

        Commit numbers are consecutive, and a stream produces too many commit files to list.
        """

        def is_unused(commit_no: int) -> bool:
            return not self._commit_file(commit_no).exists()

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    @property
    def notes(self) -> dict[str, dict]:
        """The job metadata (settings and progress) stored in the latest commit."""
        commit_no = self.commit_no
        return (
            json.loads(self._commit_file(commit_no).read_text())["notes"]
            if commit_no
            else {}
        )

    def _settle(self, commit_no: int) -> None:
        """Complete any pending renames for a commit."""
        if not commit_no or self._commit_file(commit_no, "settled").exists():
            return
        commit = json.loads(self._commit_file(commit_no).read_text())
        for folder in commit["replaced"]:
            archive = self._at("_versions", f"{commit_no - 1:08d}", folder)
            if not archive.exists():
                self._at(folder).move_into(archive)
        for staged_path, table_name in commit["added"].items():
            self._at(staged_path).move_into(self._at(table_name))
        self._commit_file(commit_no, "settled").create("")

    def apply(self, commit_no: int, commit: dict) -> None:
        """Commit a transaction with a single file rename, then move its folders into place."""
        temp_file = self._at("_commits", f"{uuid.uuid4().hex}.draft")
        temp_file.create(json.dumps(commit))
        if not temp_file.rename(self._commit_file(commit_no)):
            raise ConcurrentCommitError(
                f"{self.root} changed after commit {commit_no - 1}"
            )
        self._settle(commit_no)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits on exit and has no effect on failure or interruption.

        DataFrames materialized inside the block are valid only until it exits.
        """
        self._settle(self.commit_no)
        txn = Transaction(self)
        try:
            with short_lived_scratch():
                yield txn
        except Exception:
            txn.discard()
            raise
        txn.commit()


class Transaction(TableReader):
    """Staged changes to tables and ``notes``, visible only to this transaction until committed."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root)
        self._store = store
        self.commit_no = store.commit_no + 1
        self.notes = store.notes
        self._staging = OwnedFolder(store.spark, f"{store.root}/_staged")
        self._added: dict[str, str] = {}
        self._replaced: dict[str, set[str]] = defaultdict(set)

    def _written(
        self, table: Table, partitions: Iterable | None = None
    ) -> dict[str, list[str]]:
        staged_paths = (
            base for base, name in self._added.items() if name == table.name
        )
        return {base: self._parts(table, base, partitions) for base in staged_paths}

    def _sources(
        self, table: Table, partitions: Iterable | None
    ) -> dict[str, list[str]]:
        retained = (
            set(self._parts(table, table.name, partitions)) - self._replaced[table.name]
        )
        return {table.name: sorted(retained), **self._written(table, partitions)}

    def read_written(self, table: Table) -> DataFrame:
        """Read only the rows that this transaction has written to the table."""
        return self._load(table, self._written(table))

    def _stage(self, table: Table) -> str:
        base = f"_staged/{self._staging.name}/{len(self._added)}"
        self._added[base] = table.name
        return f"{self.root}/{base}"

    def _clear(self, table: Table, partitions: Iterable | None) -> None:
        if any(self._written(table, partitions).values()):
            raise ValueError(
                f"a transaction cannot replace its own rows of {table.name}"
            )
        self._replaced[table.name].update(self._parts(table, table.name, partitions))

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows, splitting large partitions across tasks and writing small ones as one file.

        Disable ``rebalance`` to avoid a shuffle if the data is already distributed that way.
        """
        df = df.select(table.columns)
        if not table.partition:
            df.write.save(self._stage(table), table.file_format, **table.options)
            return
        with scoped_settings(df.sparkSession, WRITE_SETTINGS):
            balanced = df.hint("rebalance", table.partition) if rebalance else df
            writer = balanced.write.partitionBy(table.partition)
            writer.save(self._stage(table), table.file_format, **table.options)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, which should cover all rows.

        A listed partition that receives no new rows is dropped.
        """
        self._clear(table, partitions)
        self.append(table, df, rebalance)

    def replace_partition(self, table: Table, value, df: DataFrame) -> None:
        """Overwrite one partition, creating its folder even if ``df`` is empty."""
        self._clear(table, [value])
        df = df.select([name for name in table.columns if name != table.partition])
        partition_path = f"{self._stage(table)}/{table.folder_of(value)}"
        df.write.save(partition_path, table.file_format, **table.options)

    def discard(self) -> None:
        """Roll back the transaction by removing its staged files."""
        self._staging.remove()

    def commit(self) -> None:
        """Commit all staged changes atomically."""
        replaced = [
            f"{name}/{part}" for name, parts in self._replaced.items() for part in parts
        ]
        commit = {
            "notes": self.notes,
            "replaced": sorted(replaced),
            "added": self._added,
        }
        self._store.apply(self.commit_no, commit)
        self._staging.remove()
