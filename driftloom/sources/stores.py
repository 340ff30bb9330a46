"""Crash-safe Parquet tables that are written incrementally in batches.

Each write adds a *segment* (a new folder) to every affected partition. Segments are committed
through a small manifest file, so readers never see a partial batch. Lookups scan only the relevant
partitions, and small segments are compacted as they accumulate. The cost of a batch therefore does
not grow with the table's history. Each table supports only one writer at a time.

A writer deletes its own segments once they are superseded. It never deletes segments from an
earlier run; :meth:`StoredTable.unreferenced` lists those for the table's owner to clean up.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftloom.operators.duplicates import keep_last
from driftloom.operators.joins import join_null_safe
from driftloom.sources.folders import ManagedFolder

BUCKETS_SETTING = "spark.driftloom.storeBuckets"
DEFAULT_BUCKETS = 32
IDS_PER_RANGE = 1 << 16

_PARTITION_COLUMN = "_part"

# Maps each partition to its (segment, compaction level) pairs, oldest first.
PartitionSegments = Mapping[str, Sequence[tuple[str, int]]]


def partition_by_day(timestamp_col: str) -> str:
    """Return a partition expression that assigns one partition per day."""
    return f"unix_date(date({timestamp_col}))"


def partition_by_hash(spark: SparkSession, key: str) -> str:
    """Return a partition expression that hashes keys of any type into a fixed number of buckets."""
    return f"pmod(xxhash64({key}), {_get_bucket_count(spark)})"


def partition_by_id_range(spark: SparkSession, key: str) -> str:
    """Return a partition expression that hashes contiguous ID ranges, co-locating recent IDs."""
    return partition_by_hash(spark, f"{key} div {IDS_PER_RANGE}")


def _get_bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))


class StoredTable:
    """A table that supports append and full overwrite.

    An instance sees the snapshot that it first loaded, plus its own writes.

    Args:
        layout: SQL expression for a row's integer partition ID. An existing table keeps its layout.
        sort_by: Integer column to sort files by, which enables data skipping in lookups.
        fan_in: Number of same-level segments in a partition that are compacted into one. This
            keeps both the segment count per partition and the write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: str = "0",
        sort_by: str | None = None,
        fan_in: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._layout = layout
        self._sort_by = sort_by
        self._fan_in = fan_in
        self._folder = ManagedFolder(spark, path)
        self._in_use: list[set[str]] = []

    def holds(self, batch: int) -> bool:
        """Return whether the given batch ID has already been committed."""
        return batch <= self._manifest["batch"]

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows. Pass a monotonically increasing ``batch`` ID to skip replayed batches."""
        if batch is None or not self.holds(batch):
            segments = dict(self._manifest["pieces"])
            for partition, segment in self._write(df).items():
                segments[partition] = [*segments.get(partition, []), (segment, 0)]
            self._commit(self._compacted(segments), batch)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(
            {
                partition: [(segment, 0)]
                for partition, segment in self._write(df).items()
            },
            None,
        )

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._scan(self._manifest["pieces"].values())

    def around(self, lookup_df: DataFrame) -> DataFrame:
        """Return candidate matches for ``lookup_df`` using partition pruning and range filters.

        The ``sort_by`` range is computed per partition, so a very late row adds its own partition
        to the scan without widening the ranges of the others.
        """
        aggs = (
            [F.min(self._sort_by), F.max(self._sort_by)]
            if self._sort_by
            else [F.count("*")]
        )
        partition_stats = (
            lookup_df.groupBy(F.expr(self._partition)).agg(*aggs).collect()
        )
        candidates = self._scan(
            self._manifest["pieces"].get(str(row[0]), []) for row in partition_stats
        )
        if not self._sort_by:
            return candidates
        range_filters = [
            f"{self._sort_by} BETWEEN {low} AND {high}"
            for _, low, high in partition_stats
            if low is not None
        ]
        return candidates.filter(
            " OR ".join([f"{self._sort_by} IS NULL", *range_filters])
        )

    def unreferenced(self) -> list[str]:
        """List segments not in the current manifest, such as those left by an interrupted write."""
        orphaned = set(
            self._folder.glob(f"data/*/{_PARTITION_COLUMN}=*")
        ) - _segment_names(self._manifest["pieces"])
        return [f"{self.path}/{segment}" for segment in sorted(orphaned)]

    @cached_property
    def _manifest(self) -> dict:
        if manifest_names := self._folder.glob("manifests/*.json"):
            return json.loads(self._folder.read(max(manifest_names)))
        return {"number": -1, "batch": -1, "layout": self._layout, "pieces": {}}

    @property
    def _partition(self) -> str:
        return f"coalesce(bigint({self._manifest['layout']}), 0)"

    def _scan(self, partitions: Iterable[Sequence[tuple[str, int]]]) -> DataFrame:
        paths = [
            f"{self.path}/{segment}"
            for segments in partitions
            for segment, _ in segments
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write rows to a new data folder and return the new segment for each partition."""
        name = self._folder.make(f"data/{uuid.uuid4().hex}")
        output_df = df.select(
            *self._scan([]).columns, F.expr(self._partition).alias(_PARTITION_COLUMN)
        )
        sort_cols = filter(None, [_PARTITION_COLUMN, self._sort_by])
        sorted_df = output_df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
            *sort_cols
        )
        sorted_df.write.partitionBy(_PARTITION_COLUMN).mode("append").parquet(
            f"{self.path}/{name}"
        )
        return {
            segment.rpartition("=")[2]: segment
            for segment in self._folder.glob(f"{name}/{_PARTITION_COLUMN}=*")
        }

    def _compacted(self, partition_segments: PartitionSegments) -> PartitionSegments:
        """Compact each partition's newest segments, cascading up as levels reach ``fan_in``."""
        result = dict(partition_segments)
        to_compact = []
        levels = {}
        for partition, segments in partition_segments.items():
            start, target_level = len(segments) - 1, segments[-1][1]
            while (
                sum(level == target_level for _, level in segments[:start])
                >= self._fan_in - 1
            ):
                start, target_level = start - (self._fan_in - 1), target_level + 1
            if start < len(segments) - 1:
                result[partition], levels[partition] = segments[:start], target_level
                to_compact.append(segments[start:])
        if to_compact:
            for partition, segment in self._write(
                self._resolve(self._scan(to_compact))
            ).items():
                result[partition] = [*result[partition], (segment, levels[partition])]
        return result

    def _commit(self, segments: PartitionSegments, batch: int | None) -> None:
        manifest = {
            **self._manifest,
            "number": self._manifest["number"] + 1,
            "pieces": segments,
        }
        if batch is not None:
            manifest["batch"] = batch
        manifest_name = f"manifests/{manifest['number']:012d}.json"
        self._folder.write(manifest_name, json.dumps(manifest))
        self._manifest = manifest
        # Retain the previous snapshot for in-flight readers.
        self._in_use = [*self._in_use[-1:], {manifest_name, *_segment_names(segments)}]
        self._folder.discard_all_but(set.union(*self._in_use))


class KeyedTable(StoredTable):
    """A merge-on-read table that keeps the row with the highest ``version`` for each ``key``.

    An upsert writes only the incoming rows; deduplication happens on read or during compaction.
    The result depends only on versions, so batches can be replayed or arrive out of order. The
    ``layout`` expression must be a function of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str],
        **table_options: str | int,
    ) -> None:
        super().__init__(spark, path, schema, **table_options)
        self.key, self.version = key, version

    def merge(self, df: DataFrame) -> None:
        """Upsert a batch of complete rows, which must contain at most one row per key."""
        self.append(df)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Only keys with updates are aggregated."""
        partitions = self._manifest["pieces"].values()
        base_df = self._scan(segments[:1] for segments in partitions)
        if all(len(segments) == 1 for segments in partitions):
            return base_df
        updates_df = self._scan(segments[1:] for segments in partitions)
        joined_df = join_null_safe(
            base_df.select(*self.key, F.struct("*").alias("_old")),
            self._resolve(updates_df).select(*self.key, F.struct("*").alias("_new")),
            self.key,
            "full",
        )
        old_version = F.struct(*(f"_old.{name}" for name in self.version))
        new_version = F.struct(*(f"_new.{name}" for name in self.version))
        latest_row = F.coalesce(
            F.when(old_version > new_version, F.col("_old")), "_new", "_old"
        )
        return joined_df.select(latest_row.alias("_row")).select("_row.*")

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in ``keys``, which must not be skewed."""
        versions = join_null_safe(
            self.around(keys), keys.select(*self.key), self.key, "left_semi"
        )
        return self._resolve(versions)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self.key, self.version)


def _segment_names(partition_segments: PartitionSegments) -> set[str]:
    return {
        segment for segments in partition_segments.values() for segment, _ in segments
    }
