"""Parquet tables with atomic commits and idempotent writes.

Overwriting a Parquet folder deletes the old data before the new data is written. Every write
therefore goes to a hidden staging folder and is published by a single rename as the table's next
*commit*. A failed job leaves the table unchanged, and a read is a plain scan of the active folders.

A write may carry an idempotency *token*, such as a micro-batch id. The write is skipped if its
token matches the latest commit, and `before=token` reads the table as it was before that commit. A
step that fails between writes to two tables can therefore be retried safely.

A table supports one writer at a time and, like a stream checkpoint, requires atomic folder renames.
Nothing is ever deleted; `list_superseded_folders` lists what a retention job may remove.
"""

import json
import math
import uuid
from collections.abc import Collection, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tagtide.operators import joins
from tagtide.sources.filesystem import Location
from tagtide.workspace import checkpoint_eagerly

_COMMIT_PREFIX = "commit-"
# Commit metadata holds the token and, unless the commit is an append, the active folders.
_COMMIT_METADATA_FILE = "_commit.json"
_PARTITION_COLUMN = "_part"
_ROWS_PER_FILE = 1_000_000
# The fraction of a task's rows that may belong to other partitions before a shuffle is worthwhile.
_MAX_MISPLACED_RATIO = 0.05


class Partitioning(NamedTuple):
    """A SQL `expression` that maps a row's value in `column` to its partition id."""

    column: str
    expression: str


class _Layout(NamedTuple):
    """The distribution of rows across tasks and the files that those tasks would write."""

    n_tasks: int
    n_partitions: int
    n_files: int
    largest_task: int
    largest_file: int

    @property
    def has_few_files(self) -> bool:
        """Whether the file count is at most twice what perfectly sorted rows could produce."""
        return self.n_files <= 2 * (self.n_tasks + self.n_partitions - 1)


def by_range(column: str, width: int, first: int = 0) -> Partitioning:
    """Partition by ranges of `width` consecutive integers."""
    return Partitioning(column, f"({column} - {first}) div {width}")


def by_time(column: str, interval: timedelta) -> Partitioning:
    """Partition by fixed time intervals."""
    return Partitioning(
        column, f"unix_seconds({column}) div {int(interval.total_seconds())}"
    )


def by_hash(column: str, buckets: int = 16) -> Partitioning:
    """Partition into a fixed number of hash buckets, for keys without a useful ordering."""
    return Partitioning(column, f"pmod(xxhash64({column}), {buckets})")


def by_id(width: int = 1 << 20, max_partitions: int = 1024) -> Partitioning:
    """Partition by article id range, so that updating recent articles does not rewrite older ones.

    The ranges wrap around after `max_partitions`, which limits the file count even for sparse ids.
    """
    return Partitioning("id", f"pmod(id div {width}, {max_partitions})")


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    row = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(row).select("row.*").limit(0)


def list_commits(spark: SparkSession, path: str) -> list[str]:
    """List the commit names under `path`, oldest first."""
    return sorted(
        name
        for name in Location(spark, path).children()
        if name.startswith(_COMMIT_PREFIX)
    )


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the table folders that neither a new reader nor a restarted writer needs."""
    commits = list_commits(spark, path)
    recent_metadata = [
        _read_commit_metadata(spark, path, commit) for commit in commits[-2:]
    ]
    if not all("folders" in metadata for metadata in recent_metadata):
        return []
    referenced_folders = {
        folder for metadata in recent_metadata for folder in metadata["folders"]
    }
    referenced_commits = {folder.partition("/")[0] for folder in referenced_folders}
    superseded = []
    for commit in commits[:-2]:
        folders = [
            f"{commit}/{name}" for name in _list_partitions(spark, f"{path}/{commit}")
        ]
        superseded += (
            sorted(set(folders) - referenced_folders)
            if commit in referenced_commits
            else [commit]
        )
    return [f"{path}/{folder}" for folder in superseded]


class Table:
    """A table that is fully overwritten on each write.

    Until the first commit, reads return `seed`, an existing dataset that is never modified.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, seed: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._struct = StructType.fromDDL(schema)
        self.columns = self._struct.names
        self._seed = seed
        self._own_commits: list[str] = []

    def last_token(self) -> str | None:
        """Return the token of the latest commit, or None if there are no commits."""
        return self._note(self._commits()).get("token")

    def has_written(self, token: str | None) -> bool:
        """Return whether the latest commit was written with `token`."""
        return token is not None and token == self.last_token()

    def read(self, before: str | None = None) -> DataFrame:
        """Read all rows, ignoring the latest commit if its token is `before`."""
        commits = self._commits(before)
        if not commits:
            return (
                self._scan([])
                if self._seed is None
                else self._seed.select(*self.columns)
            )
        folders = self._note(commits).get("folders")
        if folders is None:
            folders = [
                name
                for name in list_commits(self.spark, self.path)
                if name <= commits[-1]
            ]
        return self._scan(folders)

    def lookup(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows that match `keys`, using a semi join on all columns of `keys`.

        The min and max of the first key column are pushed down to the scan to skip row groups.
        """
        if self._seed is None and not self._commits(before):
            return self._scan([])
        first_column = keys.columns[0]
        bounds = (
            keys.agg(F.min(first_column)).scalar(),
            keys.agg(F.max(first_column)).scalar(),
        )
        candidates = self.read(before).filter(col(first_column).between(*bounds))
        join_keys = joins.hint_join_by_size(keys)
        return candidates.join(join_keys, keys.columns, "left_semi").select(
            *self.columns
        )

    def lacks(
        self, df: DataFrame, key: Sequence[str], before: str | None = None
    ) -> DataFrame:
        """Return the rows of `df` whose `key` is not in the table (anti join)."""
        return df.join(self.lookup(df.select(*key), before), list(key), "left_anti")

    def replace(
        self, df: DataFrame, token: str | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with `df`."""
        if not self.has_written(token):
            commits = self._commits()
            staging_path = self._write(self._conform(df), *partition_by)
            self._publish(
                staging_path, commits, token, folders=[_next_commit_name(commits)]
            )

    def _commits(self, before: str | None = None) -> list[str]:
        """Return recent commits, oldest first, excluding the latest if its token is `before`."""
        # Reuse the cached commits to avoid listing a long history, unless a newer commit exists.
        commits = self._own_commits
        if (
            not commits
            or Location(
                self.spark, f"{self.path}/{_next_commit_name(commits)}"
            ).exists()
        ):
            commits = list_commits(self.spark, self.path)
        return (
            commits[:-1]
            if before and self._note(commits).get("token") == before
            else commits
        )

    def _note(self, commits: Sequence[str]) -> dict:
        return (
            _read_commit_metadata(self.spark, self.path, commits[-1]) if commits else {}
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self._struct).parquet(
            *[f"{self.path}/{f}" for f in folders]
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).to(self._struct)

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        existing_names = (
            [] if self._own_commits else Location(self.spark, self.path).children()
        )
        if not all(
            name.startswith((_COMMIT_PREFIX, "_", ".")) for name in existing_names
        ):
            raise FileExistsError(
                f"{self.path} holds other data; give that as a seed instead"
            )
        staging_path = f"{self.path}/_pending/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(staging_path)
        return staging_path

    def _publish(
        self,
        staging_path: str,
        commits: list[str],
        token: str | None,
        **metadata: object,
    ) -> None:
        """Commit a staged folder on top of `commits`; fails if another writer committed first."""
        metadata["token"] = token or uuid.uuid4().hex
        Location(self.spark, f"{staging_path}/{_COMMIT_METADATA_FILE}").write(
            json.dumps(metadata).encode()
        )
        Location(self.spark, staging_path).rename_to(
            f"{self.path}/{_next_commit_name(commits)}"
        )
        self._own_commits = [*commits[-1:], _next_commit_name(commits)]


class AppendTable(Table):
    """An append-only table, such as a quarantine or alerts table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append `df`. It is evaluated twice, to avoid creating an empty commit."""
        if not self.has_written(token) and not df.isEmpty():
            self._add(self._conform(df), token)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append rows whose `key` is not in the table, so overlapping or replayed input is safe."""
        self.append(checkpoint_eagerly(self.lacks(df, key)) if self._commits() else df)

    def replace(
        self, df: DataFrame, token: str | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Raise TypeError, because readers rely on every commit remaining active."""
        raise TypeError(f"{self.path} can only be appended to")

    def _add(self, df: DataFrame, token: str | None) -> None:
        commits = self._commits()
        self._publish(self._write(df), commits, token)


class KeyedTable(Table):
    """A partitioned table in which an upsert replaces all rows for the given keys.

    Writes are copy-on-write: only affected partitions are rewritten, and the commit references the
    existing folders for the rest. The key and partition columns must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partitioning: Partitioning,
        seed: DataFrame | None = None,
    ):
        super().__init__(spark, path, schema, seed)
        self.key = list(key)
        self.partitioning = partitioning

    def lookup(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows that match `keys`, using a semi join on all columns of `keys`.

        Partitions are pruned if `keys` includes the partition column.
        """
        if not self._commits(before):
            return super().lookup(keys, before)
        row_counts, join_keys, _ = self._measure(keys, keys.columns)
        candidates = (
            self.read(before)
            if None in row_counts
            else self.read_partitions(row_counts, before)
        )
        return candidates.join(join_keys, keys.columns, "left_semi").select(
            *self.columns
        )

    def read_partitions(
        self, partitions: Collection[int], before: str | None = None
    ) -> DataFrame:
        """Read all rows in the given partitions."""
        folders = self._folders(self._commits(before))
        return self._scan(
            [folders[partition] for partition in partitions if partition in folders]
        )

    def upsert(
        self,
        df: DataFrame,
        token: str | None = None,
        clear: DataFrame | None = None,
        in_key_ranges: bool = False,
    ) -> None:
        """Upsert `df` by key, and delete the keys in `clear` that are not in `df`.

        Keys are only matched in the partitions that `df` and `clear` touch, so a row that moves to
        another partition must be in `clear` with its old value. Set `in_key_ranges` if `df` is
        already range-partitioned by key, which may avoid a shuffle.
        """
        if self.has_written(token):
            return
        lookup_columns = list(dict.fromkeys([*self.key, self.partitioning.column]))
        changes = self._conform(df).withColumn("_stays", lit(True))
        if clear is not None:
            changes = changes.unionByName(
                clear.select(lookup_columns), allowMissingColumns=True
            )
        changes = checkpoint_eagerly(changes)
        row_counts, join_keys, is_broadcast = self._measure(
            changes.select(lookup_columns), self.key
        )
        uses_seed = self._seed is not None and not self._commits()
        if not row_counts and not uses_seed:
            return
        existing_df = self.read() if uses_seed else self.read_partitions(row_counts)
        unchanged_df = self._with_partition(
            existing_df.join(join_keys, self.key, "left_anti")
        )
        if uses_seed and not (is_broadcast and self._follows_partitions(existing_df)):
            unchanged_df = unchanged_df.hint("rebalance", _PARTITION_COLUMN)
        upserts = self._in_files(
            self._with_partition(changes.filter("_stays")), row_counts, in_key_ranges
        )
        self._switch(upserts.unionByName(unchanged_df), row_counts, token)

    def overwrite(
        self, df: DataFrame, partitions: Collection[int], token: str | None = None
    ) -> None:
        """Overwrite `partitions` with `df`. Every row must belong to one of those partitions."""
        if not self.has_written(token):
            self._switch(
                self._with_partition(df).hint("rebalance", _PARTITION_COLUMN),
                partitions,
                token,
            )

    def replace(
        self, df: DataFrame, token: str | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with `df`; this is also how to change a table's partitioning."""
        if not self.has_written(token):
            self._switch(
                self._with_partition(df).hint("rebalance", _PARTITION_COLUMN),
                None,
                token,
            )

    def _folders(self, commits: Sequence[str]) -> dict[int, str]:
        metadata = self._note(commits)
        if commits and metadata.get("partitioning") != self.partitioning.expression:
            raise ValueError(
                f"{self.path} is partitioned by {metadata.get('partitioning')}"
            )
        return {
            int(folder.rpartition("=")[2]): folder
            for folder in metadata.get("folders", ())
        }

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return self._conform(df).withColumn(
            _PARTITION_COLUMN, expr(self.partitioning.expression)
        )

    def _measure(
        self, df: DataFrame, key: list[str]
    ) -> tuple[dict[int | None, int], DataFrame, bool]:
        """Return row counts per partition, the keys with a join hint, and a broadcast flag.

        Rows are counted under None if `df` does not have the partition column. When the keys are
        broadcast, the other side of the join is not shuffled.
        """
        has_partition_column = self.partitioning.column in df.columns
        partition_expr = expr(
            self.partitioning.expression if has_partition_column else "bigint(NULL)"
        ).alias(_PARTITION_COLUMN)
        stats = (
            df.groupBy(partition_expr)
            .agg(count("*"), F.sum(joins.estimate_row_bytes(df)))
            .collect()
        )
        is_broadcast = joins.fits_broadcast(sum(n_bytes for _, _, n_bytes in stats))
        keys = df.select(key)
        keys = (
            broadcast(keys)
            if is_broadcast
            else joins.hint_shuffle_join(keys.distinct())
        )
        return {partition: n_rows for partition, n_rows, _ in stats}, keys, is_broadcast

    def _follows_partitions(self, df: DataFrame) -> bool:
        """Return whether `df` is already aligned with the table's partitioning.

        True if rebalancing would neither save many files nor shrink the largest task. A rebalance
        never splits the rows that share both a task and a partition.
        """
        layout = _measure_layout(self._with_partition(df))
        n_misplaced = layout.largest_task - layout.largest_file
        return (
            layout.has_few_files
            and n_misplaced <= _MAX_MISPLACED_RATIO * layout.largest_task
        )

    def _in_files(
        self, df: DataFrame, row_counts: dict[int | None, int], in_key_ranges: bool
    ) -> DataFrame:
        """Repartition `df` to limit the output file count while splitting large partitions."""
        parallelism = min(len(row_counts), self.spark.sparkContext.defaultParallelism)
        n_tasks = max(parallelism, math.ceil(sum(row_counts.values()) / _ROWS_PER_FILE))
        if in_key_ranges and n_tasks > 1:
            layout = _measure_layout(df)
            rows_per_task = sum(row_counts.values()) // n_tasks
            if layout.has_few_files and 0 < layout.largest_task <= rows_per_task:
                # Limit coalescing so that no task gets more rows than it would after a shuffle.
                return df.coalesce(
                    math.ceil(layout.n_tasks / (rows_per_task // layout.largest_task))
                )
        return (
            df.repartitionByRange(n_tasks, _PARTITION_COLUMN, *self.key)
            if n_tasks > 1
            else df.coalesce(1)
        )

    def _switch(
        self, df: DataFrame, partitions: Collection[int] | None, token: str | None
    ) -> None:
        """Commit `df` in place of `partitions`, or of the whole table if `partitions` is None."""
        commits = self._commits()
        previous_folders = {} if partitions is None else self._folders(commits)
        folders = [
            folder
            for partition, folder in previous_folders.items()
            if partition not in partitions
        ]
        staging_path = self._write(df, _PARTITION_COLUMN)
        folders += [
            f"{_next_commit_name(commits)}/{n}"
            for n in _list_partitions(self.spark, staging_path)
        ]
        expression = self.partitioning.expression
        self._publish(
            staging_path, commits, token, folders=folders, partitioning=expression
        )


def _measure_layout(df: DataFrame) -> _Layout:
    """Compute layout statistics for rows with partition ids. Reads only the ids' source column."""
    file_stats = df.groupBy(
        spark_partition_id().alias("task"), _PARTITION_COLUMN
    ).count()
    file_stats = file_stats.withColumn(
        "in_task", F.sum("count").over(Window.partitionBy("task"))
    )
    counts = count_distinct("task"), count_distinct(_PARTITION_COLUMN), count("*")
    max_sizes = [zeroifnull(F.max(column)) for column in ("in_task", "count")]
    return _Layout(*file_stats.agg(*counts, *max_sizes).first())


def _next_commit_name(commits: Sequence[str]) -> str:
    version = int(commits[-1].removeprefix(_COMMIT_PREFIX)) + 1 if commits else 0
    return f"{_COMMIT_PREFIX}{version:09d}"


def _read_commit_metadata(spark: SparkSession, path: str, commit: str) -> dict:
    return json.loads(
        Location(spark, f"{path}/{commit}/{_COMMIT_METADATA_FILE}").read()
    )


def _list_partitions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in Location(spark, folder).children()
        if name.startswith(f"{_PARTITION_COLUMN}=")
    ]
