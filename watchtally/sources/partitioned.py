"""Read and write operations for Parquet tables partitioned by day or period.

All writes use Spark's built-in writer, and a table supports one writer at a time. Only lists of
partition values are collected to the driver, and their size is bounded by the date range.
"""

import json
import logging
import re
import secrets
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from watchtally.functions.times import is_in_days
from watchtally.schemas import parse_schema_fields
from watchtally.session import cached, run_concurrently, overriding
from watchtally.sources.files import Folder
from watchtally.sources.inputs import create_empty_df, read_parquet

log = logging.getLogger(__name__)

Partition = date | int

LAST_REWRITE_FILE = "_last_rewrite.json"
APPENDS_PER_FOLD = 32


class PartitionedTable:
    """A Parquet table partitioned by a date or integer column and sorted within each file.

    With ``rebalance``, writes produce few files for small partitions and spread large ones across
    many tasks. Tables with only a few partitions can disable it to avoid the shuffle.

    Rebalancing uses compressed size, so highly compressible data can give a task more rows than it
    can sort in memory. Set ``rows_per_task`` to range-partition writes by row count instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        order: Sequence[str] = (),
        rebalance: bool = True,
        rows_per_task: int | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.columns = list(parse_schema_fields(schema))
        self.partition = partition
        self.order = tuple(order)
        self._rebalance = rebalance
        self._rows_per_task = rows_per_task
        self._folder = Folder(spark, path)
        self._by_date = parse_schema_fields(schema)[partition] == "DATE"
        self._parse = date.fromisoformat if self._by_date else int

    @property
    def path(self) -> str:
        return self._folder.path

    def existing(self) -> "PartitionedTable":
        """Return this table, or raise if it is missing so a mistyped path isn't read as empty."""
        if not self._folder.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self

    def partitions(self) -> set[Partition]:
        """Return the partition values that have a directory, including cleared partitions."""
        entries = (name.partition("=") for name in self._folder.names())
        return {
            self._parse(value)
            for column, _, value in entries
            if column == self.partition
        }

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate that matches rows in ``partitions``."""
        if self._by_date:
            return is_in_days(self.partition, partitions)
        return F.col(self.partition).isin(*partitions)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, only their files are listed and scanned."""
        if partitions is None:
            paths = [self.path] if self._folder.exists() else []
        else:
            paths = [
                self._path_of(value)
                for value in sorted(self.partitions() & set(partitions))
            ]
        return self._read_paths(paths)

    @contextmanager
    def read_in_small_tasks(
        self, partitions: Iterable[Partition]
    ) -> Iterator[DataFrame]:
        """Read ``partitions`` in a context that limits scan tasks to roughly ``rows_per_task``.

        Spark packs files into tasks by compressed size, undoing the range partitioning applied on
        write. If a task would be too large, the session's minimum number of scan partitions is
        scaled up until the context exits. Counting the rows does not decode any columns.
        """
        df = self.read(partitions)
        row_counts = [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        split_factor = self._tasks_for(max(row_counts, default=0))
        if split_factor == 1:
            yield df
            return
        # Spark rounds the number of files per task up, so round it down first.
        num_tasks = len(row_counts) * split_factor
        num_files = len(df.inputFiles())
        if num_tasks < num_files:
            num_tasks = -(-num_files // (num_files // num_tasks))
        with overriding(
            self.spark, {"spark.sql.files.minPartitionNum": str(num_tasks)}
        ):
            yield df

    def prepare(self) -> None:
        """Create the table if it does not exist, and complete any interrupted rewrite."""
        self._folder.create()
        manifest = self._last_rewrite()
        if manifest.get("staged"):
            target = PartitionedTable(
                self.spark, self.path, manifest["schema"], self.partition
            )
            target._finish_rewrite(manifest)
            log.warning(
                "finished a rewrite; its copy %s/%s remains",
                self.path,
                manifest["staged"],
            )

    def append(self, df: DataFrame, count: int | None = None) -> None:
        """Append ``df``. With ``rows_per_task``, pass the row ``count`` to avoid an extra scan."""
        self.prepare()
        # With the default attempt ID of 0, Hadoop would also commit a killed job's leftover output.
        options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
        self._writer(df, count).options(**options).mode("append").parquet(self.path)

    def append_and_read(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Append ``df`` and read back only the newly written files.

        If given, ``partitions`` limits the file listing and must cover every partition in ``df``.
        """
        self.prepare()
        existing_files = self._data_files(partitions)
        self.append(df)
        return self._read_paths(sorted(self._data_files(partitions) - existing_files))

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already stored, so replays are idempotent."""
        self.prepare()
        if not self.partitions():
            self.append(df)
            return
        with cached(df):
            self.append(self.missing(df, keys))

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        Rows with the same key must share a partition. The scan is limited to the partitions in
        ``df`` and the range of its first key column, so Parquet statistics keep it cheap.
        """
        affected, min_key, max_key = df.agg(
            F.collect_set(self.partition), F.min(keys[0]), F.max(keys[0])
        ).first()
        existing_df = self.read(affected).filter(
            F.col(keys[0]).between(min_key, max_key)
        )
        return df.join(existing_df, list(keys), "left_anti")

    def replace(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite ``partitions`` with ``df``, leaving other partitions untouched.

        Listed partitions with no rows in ``df`` are emptied. Rerun if interrupted. Use ``rewrite``
        instead when ``df`` is derived from this table.
        """
        self.prepare()
        self._overwrite(df, set(partitions))

    def clear(self, partitions: Collection[Partition]) -> None:
        """Physically delete all rows in ``partitions``."""
        self.prepare()
        self._empty(self.partitions() & set(partitions))

    def rewrite(
        self, df: DataFrame, partitions: Collection[Partition], tag: str | None = None
    ) -> None:
        """Overwrite ``partitions`` with rows derived from this table.

        Call ``prepare`` before reading the table. An interrupted overwrite would destroy its own
        input, so ``df`` is staged first and ``prepare`` recovers from the staged copy. ``tag`` is
        persisted and returned by ``last_tag``.
        """
        if self._last_rewrite().get("staged"):
            raise RuntimeError(
                f"{self.path} was read during an unfinished rewrite; prepare it"
            )
        if not partitions:
            return
        with self._folder.staging() as staging_dir:
            staged_path = f"{staging_dir}/rows"
            df.select(*self.columns).write.parquet(f"{self.path}/{staged_path}")
            manifest = {
                "tag": tag,
                "staged": staged_path,
                "schema": self.schema,
                "partitions": sorted(map(str, partitions)),
            }
            self._folder.write_text(LAST_REWRITE_FILE, json.dumps(manifest))
            self._finish_rewrite(manifest)

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge ``df`` with the existing rows of its partitions using ``combine``.

        Replays are idempotent as long as duplicate rows do not affect the result of ``combine``.
        """
        self.prepare()
        with cached(df):
            existing = self.partitions()
            affected = self.partitions_of(df) if existing else set()
            if affected & existing:
                union_df = self.read(affected).select(*df.columns).unionByName(df)
                self.rewrite(combine(union_df), affected)
            else:
                self.append(combine(df))

    def last_tag(self) -> str | None:
        """Return the latest rewrite's tag, which streams use to detect an already applied batch."""
        return self._last_rewrite().get("tag")

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.columns)

    def _last_rewrite(self) -> dict:
        return json.loads(self._folder.read_text(LAST_REWRITE_FILE) or "{}")

    def _finish_rewrite(self, manifest: dict) -> None:
        staged_df = read_parquet(
            self.spark, f"{self.path}/{manifest['staged']}", self.schema
        )
        self._overwrite(staged_df, set(map(self._parse, manifest["partitions"])))
        self._folder.write_text(LAST_REWRITE_FILE, json.dumps({"tag": manifest["tag"]}))

    def _overwrite(self, df: DataFrame, partitions: set[Partition]) -> None:
        if not partitions:
            return
        old_files = {
            value: self._files_of(value) for value in partitions & self.partitions()
        }
        writer = self._writer(df.filter(self.within(partitions))).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        # Dynamic overwrite skips partitions with no new rows, so clear their old files explicitly.
        self._empty(
            value
            for value, files in old_files.items()
            if self._files_of(value) == files
        )

    def _empty(self, partitions: Iterable[Partition]) -> None:
        empty_df = create_empty_df(self.spark, self.schema).drop(self.partition)
        paths = map(self._path_of, partitions)
        run_concurrently(
            self.spark, (partial(empty_df.write.parquet, p, "overwrite") for p in paths)
        )

    def _writer(self, df: DataFrame, count: int | None = None) -> DataFrameWriter:
        df = df.select(*self.columns)
        if self._rows_per_task:
            num_tasks = self._tasks_for(df.count() if count is None else count)
            range_keys = dict.fromkeys([self.partition, *self.order, *self.columns])
            df = df.repartitionByRange(num_tasks, *range_keys)
        elif self._rebalance:
            df = df.hint("rebalance", self.partition)
        sorted_df = df.sortWithinPartitions(self.partition, *self.order)
        return sorted_df.write.partitionBy(self.partition)

    def _tasks_for(self, count: int) -> int:
        return max(-(-count // self._rows_per_task), 1) if self._rows_per_task else 1

    def _data_files(self, partitions: Collection[Partition] | None) -> set[str]:
        return {
            f"{self._path_of(value)}/{name}"
            for value in (self.partitions() if partitions is None else partitions)
            for name in self._files_of(value)
            if not name.startswith((".", "_"))
        }

    def _files_of(self, value: Partition) -> list[str]:
        return self._folder.names(f"{self.partition}={value}")

    def _path_of(self, value: Partition) -> str:
        return f"{self.path}/{self.partition}={value}"


class MergeOnReadTable(PartitionedTable):
    """A table that appends new row versions and merges them with ``combine`` at read time.

    Updates write only the changed rows. Duplicate rows must not affect the result of ``combine``.
    """

    def __init__(self, *args, combine: Callable[[DataFrame], DataFrame]):
        super().__init__(*args)
        self._combine = combine

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        return self._combine(super().read(partitions)).select(*self.columns)

    def fold(self, partitions: Collection[Partition]) -> None:
        """Compact any of ``partitions`` with at least ``APPENDS_PER_FOLD`` writes."""
        existing = self.partitions() & set(partitions)
        to_compact = [
            value for value in existing if self._writes_to(value) >= APPENDS_PER_FOLD
        ]
        self.rewrite(self.read(to_compact), to_compact)

    def _writes_to(self, value: Partition) -> int:
        """Count the writes to a partition using the per-write UUID in Spark's file names."""
        return len(
            set(
                re.findall(r"part-\d+-([0-9a-f-]{36})", " ".join(self._files_of(value)))
            )
        )
