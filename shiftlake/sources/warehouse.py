"""A single-writer warehouse of plain Parquet tables, organized in folders by layer.

Every table is partitioned (snapshots by a constant), so every replacement is a dynamic partition
overwrite. Spark swaps partitions in one at a time, so a crash midway could lose data. New rows are
therefore staged first and the swap is recorded in a pending manifest. The next job can then replay
an interrupted swap, and reads of the table fail until it has.

Only one staged file per partition goes through the overwrite. The rest are moved in afterwards.
"""

import json
import logging
from bisect import bisect_right
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from threading import Lock
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftlake.filesystem import Folder, OwnedFolder
from shiftlake.operators.merge import version_struct
from shiftlake.operators.ranges import (
    PERIOD,
    range_partition,
    range_partition_with_flag,
)
from shiftlake.operators.sieve import KeyPrefilter
from shiftlake.runtime import (
    local_table,
    run_concurrently,
    scratch_tables,
    unique_path,
    write_parquet,
)
from shiftlake.schemas import BIGINT, DATE, extend_schema
from shiftlake.settings import DEFAULT_POLICY, Policy
from shiftlake.sources.tables import (
    DatePartitionedTable,
    BatchLogTable,
    SnapshotTable,
    Table,
)

_log = logging.getLogger(__name__)

BATCH = "batch"
PERIODS = ("month", "week", "day")

_SNAPSHOT = "snapshot"
_GENERATION_PREFIX = "generation_"
_PERIOD_PREFIX = "work_"
_PENDING = "pending"
_OVERWRITTEN_MARKER = "_OVERWRITTEN"
_POLICIES = "policy"
_POLICY_WRITE_LOCK = Lock()


class IncompleteWriteError(RuntimeError):
    """A table overwrite is in progress or was interrupted. The next job completes the write."""


class PolicyConflict(ValueError):
    """A warehouse was opened with a different policy from the one its data was written with."""


@dataclass(frozen=True)
class _Layout:
    """A table's current path, partition column and existing partition values."""

    table: Table
    path: str
    column: str
    values: list[str]

    @property
    def schema(self) -> StructType:
        """The storage schema: the declared columns, the batch ID and the partition column."""
        partition = {
            self.column: (
                DATE if isinstance(self.table, DatePartitionedTable) else BIGINT
            )
        }
        return extend_schema(self.table.schema, **({BATCH: BIGINT} | partition))

    @property
    def periods(self) -> Column:
        """The partition value for each row of a date-partitioned table."""
        return self.period(self.table.day())

    def period(self, day: Column) -> Column:
        granularity = self.column.removeprefix(_PERIOD_PREFIX)
        return day if granularity == "day" else F.trunc(day, granularity)

    def placed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the storage schema, adding the partition column where needed."""
        if isinstance(self.table, DatePartitionedTable):
            df = df.withColumn(self.column, self.periods)
        elif isinstance(self.table, SnapshotTable):
            df = df.withColumn(self.column, F.lit(0))
        has_batch = BATCH in df.columns
        fields = (field for field in self.schema if field.name != BATCH or has_batch)
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in fields
            )
        )

    def clustered(self, df: DataFrame, is_ranged: bool = False) -> DataFrame:
        """Cast ``df`` to the storage schema and rebalance it to avoid oversized and small files.

        Set ``is_ranged`` to skip the shuffle if ``df`` is already range-partitioned by day or period.
        """
        return (
            self.placed(df)
            if is_ranged
            else self.placed(df).hint("rebalance", self.column)
        )


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the Parquet tables under ``root``.

    ``period`` is the partition granularity of new date-partitioned tables; existing ones keep theirs.
    ``policy`` is persisted on the first write. After that it is optional, and must match if given.
    """

    spark: SparkSession
    root: str
    period: str = "day"
    policy: Policy | None = None

    def __post_init__(self):
        if self.period not in PERIODS:
            raise ValueError(f"period must be one of {PERIODS}, not {self.period!r}")
        stored_policy = self._stored_policy()
        if stored_policy and self.policy not in (None, stored_policy):
            raise PolicyConflict(f"{self.root} follows {stored_policy}")
        object.__setattr__(
            self, "policy", self.policy or stored_policy or DEFAULT_POLICY
        )

    @classmethod
    def in_shared_folder(
        cls, spark: SparkSession, policy: Policy | None = None
    ) -> "Warehouse":
        """Return a new, empty warehouse in the cluster's shared scratch folder.

        It is partitioned by month, since builds of a few large batches gain nothing from daily partitions.
        """
        return cls(spark, unique_path(spark, "warehouse"), "month", policy)

    def adopt(self, policy: Policy) -> "Warehouse":
        """Persist ``policy`` and return a warehouse that uses it. The caller must rebuild the data."""
        if policy != self._stored_policy():
            self._store_policy(policy)
        return replace(self, policy=policy)

    def finish_interrupted_writes(self) -> None:
        """Replay the partition swaps left pending by a failed job. Every job calls this first."""
        for name in self._folder(_PENDING).names():
            if manifest := self._pending_swap(name):
                self._finish_swap(name, **manifest)

    def path(self, table: Table) -> str:
        """Return the path of the table's current generation."""
        return self._generation_path(table, ahead=0)

    def create(self, *tables: Table) -> None:
        """Create the tables if they do not exist."""
        for table in tables:
            Folder(self.spark, self.path(table)).create()

    def exists(self, table: Table) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def truncate(self, table: Table) -> None:
        """Truncate a table by starting a new generation with the same declared schema.

        This is atomic regardless of table size and deletes no data. The previous generation is no
        longer read and is left for the operator to archive or remove.
        """
        Folder(self.spark, self._generation_path(table, ahead=1)).create()
        if self._pending_swap(table.name):
            self._folder(_PENDING).write_text(table.name, "")

    def read(self, table: Table, with_batch: bool = False) -> DataFrame:
        """Read a table, optionally including the ID of the batch that wrote each row.

        The DataFrame is bound to the current file listing, so read again after the table is rewritten.
        """
        column_names = (
            [*table.schema.names, BATCH] if with_batch else table.schema.names
        )
        return self._scan(self._layout(table)).selectExpr(*column_names)

    def append(
        self,
        table: SnapshotTable | DatePartitionedTable,
        df: DataFrame,
        is_ranged: bool = False,
    ) -> None:
        layout = self._layout(table)
        self._write_into(layout, layout.clustered(df, is_ranged), "append")

    def overwrite(self, table: SnapshotTable, df: DataFrame) -> None:
        """Overwrite a snapshot table with ``df``, which may be derived from that table."""
        layout = self._layout(table)
        self._replace(layout, layout.placed(df), [0])

    def write_batch(self, table: BatchLogTable, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id``, overwriting the output of any earlier attempt."""
        self.rewrite_batches(table, [batch_id], df.withColumn(BATCH, F.lit(batch_id)))

    def rewrite_batches(
        self, table: BatchLogTable, batch_ids: Collection[int], df: DataFrame
    ) -> None:
        """Atomically overwrite the given batches with ``df``, partitioned by its ``batch`` column."""
        layout = self._layout(table)
        self._replace(layout, layout.placed(df), batch_ids)

    def last_batch(self, table: BatchLogTable) -> int:
        """Return the table's highest batch ID, or 0 if it has no batches."""
        return max(map(int, self._layout(table).values), default=0)

    def period_of(self, table: DatePartitionedTable, day: Column) -> Column:
        """Return the partition value of ``day`` in ``table``."""
        return self._layout(table).period(day)

    def periods_of(self, table: DatePartitionedTable, df: DataFrame) -> list[date]:
        """Collect the distinct partition values of ``df`` in ``table``. There is at most one per day."""
        periods_df = df.select(self._layout(table).periods).distinct()
        return [row[0] for row in periods_df.collect()]

    def read_periods(
        self, table: DatePartitionedTable, periods: Sequence[date]
    ) -> DataFrame:
        """Read the given partitions without listing the files of the others."""
        layout = self._layout(table)
        partition_values = sorted(set(map(str, periods)).intersection(layout.values))
        return self._scan(replace(layout, values=partition_values)).selectExpr(
            *table.schema.names
        )

    def read_days(
        self, table: DatePartitionedTable, start: date | None, end: date | None
    ) -> DataFrame:
        """Read from ``start`` to ``end`` inclusive, with partition pruning. None means unbounded."""
        layout = self._layout(table)
        df = self._scan(layout)
        partition_col = F.col(layout.column)
        if start:
            df = df.filter(
                (partition_col >= layout.period(F.lit(start))) & (table.day() >= start)
            )
        if end:
            df = df.filter((partition_col <= end) & (table.day() <= end))
        return df.selectExpr(*table.schema.names)

    def read_on(self, table: DatePartitionedTable, days: Sequence[date]) -> DataFrame:
        """Read the rows for the given days, scanning only their partitions."""
        period_starts = [
            date.fromisoformat(value) for value in self._layout(table).values
        ]
        periods = [
            period_starts[index - 1]
            for day in days
            if (index := bisect_right(period_starts, day))
        ]
        return self.read_periods(table, periods).filter(
            _is_in_periods(table.day(), days)
        )

    def replace_periods(
        self, table: DatePartitionedTable, df: DataFrame, is_ranged: bool = False
    ) -> None:
        """Overwrite only the partitions that ``df`` has rows for."""
        layout = self._layout(table)
        self._replace(layout, layout.clustered(df, is_ranged))

    def replace_groups(
        self,
        table: DatePartitionedTable,
        periods: Sequence[date],
        keys_df: DataFrame,
        updates_df: DataFrame,
    ) -> None:
        """Replace the stored rows of the groups in ``keys_df`` with ``updates_df``.

        The groups must fall within ``periods``, and neither the table nor the updates may contain
        duplicates. A partition is rewritten only if one of its rows is updated or deleted; otherwise
        new rows are appended. Only stored rows that may match the group keys are shuffled. The rest
        are copied directly to the new files.
        """

        def compute_diff(candidates_df: DataFrame, group_count: int) -> DataFrame:
            period = self._layout(table).periods.alias(PERIOD)
            combined_df = range_partition_with_flag(
                _union_with_stored_flag(candidates_df, updates_df).select(period, "*"),
                keys_df.select(period, "*"),
                "_is_listed",
                candidates_df.count() + 2 * group_count,
            )
            is_deleted = F.every(F.col("_is_stored") & F.col("_is_listed"))
            diff_df = combined_df.groupBy(*candidates_df.columns, PERIOD).agg(
                (~is_deleted).alias("_stays"),
                (~F.bool_or("_is_stored")).alias("_is_new"),
                is_deleted.alias("_rewrites"),
            )
            return diff_df.drop(PERIOD)

        self._write_changes(table, periods, keys_df, compute_diff)

    def merge_latest(
        self,
        table: DatePartitionedTable,
        periods: Sequence[date],
        keys: Sequence[str],
        updates_df: DataFrame,
    ) -> None:
        """Upsert ``updates_df``, keeping the highest version of each key among stored and incoming rows.

        The updates must fall within ``periods``, and ``keys`` must include the table's date column.
        Partitions are rewritten or appended to as in ``replace_groups``.
        """

        def compute_diff(candidates_df: DataFrame, update_count: int) -> DataFrame:
            combined_df = _union_with_stored_flag(candidates_df, updates_df)
            with_period_df = combined_df.withColumn(PERIOD, self._layout(table).periods)
            ranged_df = range_partition(
                with_period_df, [PERIOD, *keys], candidates_df.count() + update_count
            )
            # The _is_stored flag is compared last, so ties resolve to the stored row.
            latest_df = ranged_df.groupBy(*keys, PERIOD).agg(
                F.max(version_struct(combined_df, keys)).alias("_latest"),
                F.bool_or("_is_stored").alias("_had"),
            )
            is_new = ~F.col("_latest._is_stored")
            return latest_df.select(
                *(
                    name if name in keys else f"_latest.{name}"
                    for name in candidates_df.columns
                ),
                F.lit(True).alias("_stays"),
                is_new.alias("_is_new"),
                (is_new & F.col("_had")).alias("_rewrites"),
            )

        self._write_changes(table, periods, updates_df.select(*keys), compute_diff)

    def _write_changes(
        self,
        table: DatePartitionedTable,
        periods: Sequence[date],
        keys_df: DataFrame,
        compute_diff: Callable[[DataFrame, int], DataFrame],
    ) -> None:
        """Diff a batch against the stored rows that may match ``keys_df``, and write the changes.

        ``compute_diff`` takes the candidate rows and the key count. It returns rows range-partitioned
        by period with three flags: ``_stays`` (keep the row), ``_is_new`` (not yet stored) and
        ``_rewrites`` (a stored row is replaced or deleted, so its partition must be rewritten).
        """
        if not periods:
            return
        layout = self._layout(table)
        is_new = F.col("_is_new")
        needs_rewrite = F.col("_rewrites")
        prefilter = KeyPrefilter(keys_df)
        with scratch_tables(self.spark, compact=True) as materialize:
            # Materialize the candidates so the count, sample and shuffle do not each rescan the partitions.
            candidates_df = materialize(
                prefilter.near(self.read_periods(table, periods))
            )
            diff_df = materialize(compute_diff(candidates_df, prefilter.size))
            changes_by_period = diff_df.filter(is_new | needs_rewrite).groupBy(
                layout.periods
            )
            is_append_only = dict(
                changes_by_period.agg(F.every(~needs_rewrite)).collect()
            )
            writes = []
            if append_periods := [
                period for period in is_append_only if is_append_only[period]
            ]:
                inserts_df = diff_df.filter(
                    is_new & _is_in_periods(layout.periods, append_periods)
                )
                writes.append(
                    partial(
                        self._write_into, layout, layout.placed(inserts_df), "append"
                    )
                )
            if rewrite_periods := [
                period for period in is_append_only if not is_append_only[period]
            ]:
                unaffected_df = prefilter.far(self.read_periods(table, rewrite_periods))
                merged_df = diff_df.filter(
                    F.col("_stays") & _is_in_periods(layout.periods, rewrite_periods)
                )
                replacement_df = layout.placed(unaffected_df).union(
                    layout.placed(merged_df)
                )
                writes.append(
                    partial(self._replace, layout, replacement_df, rewrite_periods)
                )
            run_concurrently(self.spark, *writes)

    def _generation_path(self, table: Table, ahead: int) -> str:
        table_root = f"{self.root}/{table.layer}/{table.name}"
        names = Folder(self.spark, table_root).names()
        suffixes = (name.removeprefix(_GENERATION_PREFIX) for name in names)
        current_generation = max(
            (int(suffix) for suffix in suffixes if suffix.isdecimal()), default=1
        )
        return f"{table_root}/{_GENERATION_PREFIX}{current_generation + ahead}"

    def _layout(self, table: Table) -> _Layout:
        path = self.path(table)
        if self._pending_swap(table.name):
            raise IncompleteWriteError(
                f"{path} is not whole yet; if no job is running, run it again"
            )
        partitions = [
            name.split("=") for name in Folder(self.spark, path).names() if "=" in name
        ]
        if isinstance(table, DatePartitionedTable):
            column = partitions[0][0] if partitions else _PERIOD_PREFIX + self.period
        else:
            column = BATCH if isinstance(table, BatchLogTable) else _SNAPSHOT
        return _Layout(table, path, column, [value for _, value in partitions])

    def _scan(self, layout: _Layout) -> DataFrame:
        if not layout.values:
            return local_table(self.spark, [], layout.schema)
        reader = self.spark.read.schema(layout.schema).option("basePath", layout.path)
        return reader.parquet(
            *(f"{layout.path}/{layout.column}={v}" for v in layout.values)
        )

    def _replace(
        self, layout: _Layout, df: DataFrame, partition_values: Collection = ()
    ) -> None:
        """Overwrite the given partitions or, if none are given, those that ``df`` has rows for."""
        values_to_replace = sorted(
            set(map(str, partition_values)).intersection(layout.values)
        )
        if not (values_to_replace if partition_values else layout.values):
            self._write_into(layout, df, "overwrite")
            return
        relative_path = f"staging/{layout.table.name}-{uuid4().hex}"
        staging_path = f"{self.root}/{relative_path}"
        staging_folder = OwnedFolder(self.spark, staging_path)
        try:
            write_parquet(
                _sort_for_write(layout, df), staging_path, "append", layout.column
            )
        except Exception:
            staging_folder.remove()
            raise
        manifest = {
            "staged": relative_path,
            "target": layout.path.removeprefix(f"{self.root}/"),
            "schema": df.schema.toDDL(),
            "column": layout.column,
            "doomed": values_to_replace,
        }
        self._folder(_PENDING).write_text(layout.table.name, json.dumps(manifest))
        self._finish_swap(layout.table.name, **manifest)
        staging_folder.remove()

    def _pending_swap(self, name: str) -> dict | None:
        """Return the table's pending swap manifest, if any.

        A partially written manifest is ignored: its swap has either not started or already finished.
        """
        with suppress(json.JSONDecodeError):
            return json.loads(self._folder(_PENDING).read_text(name))
        return None

    def _finish_swap(
        self,
        name: str,
        staged: str,
        target: str,
        schema: str,
        column: str,
        doomed: list[str],
    ) -> None:
        staging_path = f"{self.root}/{staged}"
        target_path = f"{self.root}/{target}"
        staging_folder = self._folder(staged)
        target_folder = self._folder(target)
        reader = self.spark.read.schema(schema).option("basePath", staging_path)
        df = reader.parquet(staging_path)
        files = sorted(
            unquote("/".join(uri.split("/")[-2:])) for uri in df.inputFiles()
        )
        # The last file of each partition is never moved, so a replayed swap selects the same one.
        last_file_by_partition = {file.partition("/")[0]: file for file in files}
        files_to_move = sorted(set(files).difference(last_file_by_partition.values()))
        if _OVERWRITTEN_MARKER not in staging_folder.names():
            if files_to_move:
                df = reader.parquet(
                    *(
                        f"{staging_path}/{file}"
                        for file in last_file_by_partition.values()
                    )
                )
            sorted_df = df.sortWithinPartitions(column, df.columns[0])
            self._write(name, target_path, column, sorted_df, "overwrite")
            # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
            for empty_partition in {f"{column}={value}" for value in doomed}.difference(
                last_file_by_partition
            ):
                df.drop(column).limit(0).write.parquet(
                    f"{target_path}/{empty_partition}", "overwrite"
                )
            # Mark the overwrite as done: repeating it after this point would delete the moved files.
            staging_folder.write_text(_OVERWRITTEN_MARKER, "")
        for file in files_to_move:
            staging_folder.move(file, target_folder)
        self._folder(_PENDING).write_text(name, "")

    def _write_into(self, layout: _Layout, df: DataFrame, mode: str) -> None:
        with _POLICY_WRITE_LOCK:
            if not self._folder(_POLICIES).exists():
                self._store_policy(self.policy)
        self._write(
            layout.table.name,
            layout.path,
            layout.column,
            _sort_for_write(layout, df),
            mode,
        )

    def _write(
        self, name: str, path: str, column: str, df: DataFrame, mode: str
    ) -> None:
        _log.debug("writing %s (%s)", name, mode)
        write_parquet(df, path, mode, column)

    def _stored_policy(self) -> Policy | None:
        """Load the latest versioned policy file, skipping partially written ones."""
        folder = self._folder(_POLICIES)
        for name in reversed(folder.names()):
            with suppress(json.JSONDecodeError):
                return Policy.from_json(folder.read_text(name))
        return None

    def _store_policy(self, policy: Policy) -> None:
        folder = self._folder(_POLICIES)
        folder.write_text(f"{len(folder.names()) + 1:06}.json", policy.to_json())

    def _folder(self, relative_path: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{relative_path}")


def _union_with_stored_flag(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union stored and incoming rows, flagging their origin in ``_is_stored``."""
    return stored_df.withColumn("_is_stored", F.lit(True)).unionByName(
        updates_df.withColumn("_is_stored", F.lit(False))
    )


def _is_in_periods(day: Column, periods: Sequence[date]) -> Column:
    return day.isin([period.isoformat() for period in periods])


def _sort_for_write(layout: _Layout, df: DataFrame) -> DataFrame:
    """Sort within partitions by the partition column, then by the table's first column.

    The writer sorts by the partition column anyway. The secondary sort lets Parquet statistics
    narrow a single-employee lookup to a few pages.
    """
    return df.sortWithinPartitions(layout.column, layout.table.schema.names[0])
