"""A partitioned, merge-on-read Parquet table that supports upserts from incremental jobs.

Each batch appends a segment (a directory with only that batch's rows) to every partition it touches, and reads merge
the segments of a partition. When a partition has too many segments, the newest are compacted into one, along with
older ones only while those are not much larger. Each row is therefore rewritten a logarithmic number of times, and
untouched partitions are never rewritten.

A commit becomes visible once its numbered marker, which lists the active segments, exists, so a job that fails
mid-write leaves the table unchanged. Only one writer at a time is supported. This module never deletes data; external
cleanup may remove segments that the latest marker does not list, but must retain all markers.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    count,
    lit,
    pmod,
    struct,
)
from pyspark.sql.types import StructType

from weekwave.operators.filtering import build_pruning_predicate
from weekwave.operators.ordering import latest, filter_by_keys
from weekwave.operators.partitioning import (
    repartition_by_size,
    repartition_by_range,
    estimate_num_partitions,
)
from weekwave.operators.repeats import sample_key_counts, preaggregate_hot_keys
from weekwave.sources.file_system import (
    create_marker,
    exists,
    read_marker,
    count_rows_per_folder,
)
from weekwave.sources.tables import COMPACT_PARQUET

# Merges the rows of consecutive commits into their net result. The input's ``commit`` column sorts oldest first.
MergeFunction = Callable[[DataFrame], DataFrame]

# Default number of hash buckets. Use more for a large table, and never change the count for an existing table.
BUCKETS = 16

# Files are sorted by the first column, so small pages let selective key lookups skip most of a file.
_ROWS_PER_PAGE = 1000
# Compaction includes an older segment if it has at most this many times the total rows of the newer ones.
_SIZE_RATIO = 2
# When reading a large table, broadcast up to this many lookup keys; above that, use a shuffle hash join.
_MAX_BROADCAST_KEYS = 50_000
# Columns derived from the key, by which the merge input may already be partitioned.
_PLACEMENT = ("part", "wanted")


class PartitionSegment(NamedTuple):
    """The data written to one partition by one commit."""

    part: int
    commit: str
    n_rows: int


class TableVersion(NamedTuple):
    """A table snapshot: the active segments after a commit, oldest first, and the last batch's ID and segments."""

    number: int = 0
    folders: Sequence[PartitionSegment] = ()
    batch_id: int | None = None
    batch_folders: Sequence[PartitionSegment] = ()

    def partitions(self) -> list[list[PartitionSegment]]:
        segments_by_partition = defaultdict(list)
        for segment in self.folders:
            segments_by_partition[segment.part].append(segment)
        return list(segments_by_partition.values())


def keep_latest(
    keys: Sequence[str], order_by: Sequence[str] = ("commit",)
) -> MergeFunction:
    """Return a merge function that keeps the latest row per key by ``order_by`` (commit order by default)."""

    def merge(df: DataFrame) -> DataFrame:
        # Also group by the partitioning columns so that Spark avoids another shuffle.
        group_cols = [*(name for name in _PLACEMENT if name in df.columns), *keys]
        return latest(
            df,
            group_cols,
            [name for name in df.columns if name not in (*group_cols, "commit")],
            order_by,
        )

    return merge


def hash_bucket(column: str, buckets: int) -> Column:
    return pmod(F.hash(column), lit(buckets))


def _select_segments_to_compact(
    folders: list[PartitionSegment],
) -> list[PartitionSegment]:
    start = len(folders) - 2
    while start and folders[start - 1].n_rows <= _SIZE_RATIO * sum(
        segment.n_rows for segment in folders[start:]
    ):
        start -= 1
    return folders[start:]


def _filter_and_repartition_by_keys(
    df: DataFrame, keys_df: DataFrame, n_rows: int, n_keys: int
) -> DataFrame:
    """Filter like ``filter_by_keys`` in one shuffle, leaving the result partitioned by the ``wanted`` key struct."""
    join_key = struct(*keys_df.columns).alias("wanted")
    df = df.select(join_key, *df.drop(*keys_df.columns).columns)
    lookup_df = keys_df.select(join_key)
    if n_keys <= _MAX_BROADCAST_KEYS:
        matched_df = repartition_by_size(
            df.join(broadcast(lookup_df), "wanted", "left_semi"), "wanted", n_rows
        )
    else:
        matched_df = repartition_by_size(df, "wanted", n_rows).join(
            lookup_df.hint("shuffle_hash"), "wanted"
        )
    return matched_df.select("*", "wanted.*")


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A Parquet table with the given ``schema``, stored at ``path``. Without a ``merge`` function it is append-only.

    ``part`` derives a row's partition ID from its key columns and has at most a few thousand distinct values.
    ``folder_per`` lists additional partition columns, which form the top-level directories.
    ``key`` lists the columns that ``merge`` groups by, starting with the table's first column; ``upsert`` requires it.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction | None = None
    part: Column | None = None
    folder_per: Sequence[str] = ()
    compact_after: int = 8
    key: Sequence[str] = ()

    def read(self, within: DataFrame | None = None) -> DataFrame:
        """Read the current table snapshot; later commits do not affect the returned DataFrame.

        ``within`` holds the keys to look up and must include the table's first column and those used by ``part``.
        Other partitions are pruned, and only matching rows are merged and returned. ``within`` is evaluated
        several times, so deduplicate and persist it if it is large.
        """
        partitions, keys_df = self._current().partitions(), None
        if within is not None and partitions:
            keys_df, sort_col = within.distinct(), self._columns[0]
            part_ids, n_keys, *bounds = keys_df.agg(
                collect_set(self._part), count("*"), F.min(sort_col), F.max(sort_col)
            ).first()
            selected_part_ids = set(part_ids)
            partitions = [
                segments
                for segments in partitions
                if segments[0].part in selected_part_ids
            ]
            pruning_predicate = build_pruning_predicate(within.select(sort_col), bounds)

        def scan_partitions(
            selected_partitions: list[list[PartitionSegment]],
        ) -> DataFrame:
            active_segments = [
                segment for segments in selected_partitions for segment in segments
            ]
            df = self._scan(active_segments)
            n_rows = sum(segment.n_rows for segment in active_segments)
            is_large_merge = len(active_segments) > len(
                selected_partitions
            ) and estimate_num_partitions(self.spark, n_rows)
            if keys_df is None:
                return (
                    repartition_by_range(df, self.key, n_rows)
                    if is_large_merge and self.key
                    else df
                )
            pruned_df = df.filter(pruning_predicate)
            return (
                _filter_and_repartition_by_keys(pruned_df, keys_df, n_rows, n_keys)
                if is_large_merge
                else filter_by_keys(pruned_df, keys_df)
            )

        single_segment_df = scan_partitions(
            [segments for segments in partitions if len(segments) == 1]
        ).select(self._columns)
        partitions_to_merge = [segments for segments in partitions if len(segments) > 1]
        return (
            single_segment_df.union(self._merged(scan_partitions(partitions_to_merge)))
            if partitions_to_merge
            else single_segment_df
        )

    def commit(
        self, df: DataFrame, batch_id: int | None = None, rebalance: bool = True
    ) -> DataFrame:
        """Atomically append ``df`` and return the stored rows, so downstream steps need not recompute them.

        ``df`` must already be merged. The write is skipped if ``batch_id`` matches that of the last commit.
        If ``rebalance`` is false, the rows are not shuffled and each task writes a file per table partition it holds.
        """
        return self._commit(self._placed(df, rebalance), batch_id)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Merge the rows of ``df`` by key and commit them. The merge function must not use the ``commit`` column.

        The merge and the write share one shuffle. ``df`` is evaluated several times, so it should be cheap to compute.
        """
        key_counts = sample_key_counts(df, self.key)
        df = preaggregate_hot_keys(
            df.select(self._columns),
            self.key,
            self._merged,
            key_counts.n_rows,
            key_counts,
        )
        partitioned_df = repartition_by_range(
            self._placed(df, rebalance=False), ["part", *self.key], key_counts.n_rows
        )
        return self._commit(self.merge(partitioned_df), None)

    def _commit(self, partitioned_df: DataFrame, batch_id: int | None) -> DataFrame:
        version = self._current()
        if batch_id is None or batch_id != version.batch_id:
            new_segments = self._write(partitioned_df, version.number + 1)
            version = self._publish(
                TableVersion(
                    version.number + 1,
                    [*version.folders, *new_segments],
                    batch_id,
                    new_segments,
                )
            )
        self._compact(version)
        return self._scan(version.batch_folders).select(self._columns)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _part(self) -> Column:
        return (
            (lit(0) if self.part is None else coalesce(self.part, lit(-1)))
            .cast("int")
            .alias("part")
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return (self.merge(df) if self.merge else df).select(self._columns)

    def _compact(self, version: TableVersion) -> None:
        partitions_to_compact = [
            segments
            for segments in version.partitions()
            if len(segments) > self.compact_after
        ]
        segments_to_compact = {
            segment
            for segments in partitions_to_compact
            for segment in _select_segments_to_compact(segments)
        }
        if segments_to_compact:
            compacted_segments = self._write(
                self._placed(self._merged(self._scan(sorted(segments_to_compact)))),
                version.number + 1,
            )
            retained_segments = [
                segment
                for segment in version.folders
                if segment not in segments_to_compact
            ]
            self._publish(
                version._replace(
                    number=version.number + 1,
                    folders=[*retained_segments, *compacted_segments],
                )
            )

    def _placed(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        partitioned_df = df.select(*self._columns, self._part)
        return partitioned_df.hint("rebalance", "part") if rebalance else partitioned_df

    def _write(self, partitioned_df: DataFrame, number: int) -> list[PartitionSegment]:
        # The random suffix isolates the files of a failed attempt from those of its retry.
        commit_id = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        partition_cols = [*self.folder_per, "commit", "part"]
        output_df = partitioned_df.select(
            *self._columns, lit(commit_id).alias("commit"), "part"
        )
        writer = output_df.sortWithinPartitions(
            *partition_cols, self._columns[0]
        ).write.options(**COMPACT_PARQUET)
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            self.path, "append", partition_cols
        )
        if not exists(self.spark, self._pattern(commit_id)):
            return []
        row_counts = count_rows_per_folder(
            self.spark, f"{self._pattern(commit_id)}/part=*"
        )
        return [
            PartitionSegment(int(name.removeprefix("part=")), commit_id, n_rows)
            for name, n_rows in row_counts.items()
        ]

    def _pattern(self, commit_id: str) -> str:
        return f"{self.path}{'/*' * len(self.folder_per)}/commit={commit_id}"

    def _load(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, commit string, part int")
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )

    def _scan(self, folders: Sequence[PartitionSegment]) -> DataFrame:
        return self._load(
            [
                f"{self._pattern(segment.commit)}/part={segment.part}"
                for segment in folders
            ]
        ).drop("part")

    def _marker(self, number: int) -> str:
        return f"{self.path}/_commits/{number:08d}"

    def _publish(self, version: TableVersion) -> TableVersion:
        create_marker(self.spark, self._marker(version.number), json.dumps(version[1:]))
        return version

    def _current(self) -> TableVersion:
        """Load the latest version. Markers are numbered consecutively, so exponential search avoids listing them."""

        def is_marker_missing(number: int) -> bool:
            return not exists(self.spark, self._marker(number))

        upper_bound = 1
        while not is_marker_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_marker_missing
            )
            - 1
        )
        if not latest_number:
            return TableVersion()
        segments, batch_id, batch_segments = json.loads(
            read_marker(self.spark, self._marker(latest_number))
        )
        return TableVersion(
            latest_number,
            [*map(PartitionSegment._make, segments)],
            batch_id,
            [*map(PartitionSegment._make, batch_segments)],
        )
