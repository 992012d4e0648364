"""A table with one row per key, whose upsert cost scales with the changes, not the table size.

Keys are hashed into *buckets*, and each bucket is a folder of a few *runs* in plain Parquet. A
merge appends a run to each affected bucket. A bucket's runs are compacted into one when the
combined size of the smaller runs reaches that of a larger run, so a bucket of n rows has about
log n runs, and each row is rewritten about log n times.

Reads return the highest-precedence row per key across all runs, so a merge can safely fail or be
retried at any point, and no commit log is needed. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from specsift.operators.skew import get_top_row_per_key
from specsift.sources import storage
from specsift.sources.saved_tables import archive_previous_version
from specsift.sources.storage import ManagedFolder, join_path, list_names

# Minimum number of runs that justifies a compaction job.
_MIN_COMPACTION_INPUTS = 6
_BUCKET_COLUMN = "bucket"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table deduplicated by key, keeping the row with the highest ``precedence``.

    ``buckets`` sets the bucket count, which is fixed at creation and defaults to the number of
    shuffle partitions. ``bucket_by`` optionally limits hashing to a subset of the keys. ``period``
    optionally names an integer column that is constant per key; each value gets its own buckets.

    After compaction, input runs written by this instance are deleted. Those written by an earlier
    instance are archived under ``_previous``.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Column | str
    buckets: int | None = None
    bucket_by: Sequence[str] = ()
    period: str | None = None
    _own_runs: dict[str, ManagedFolder] = field(default_factory=dict, init=False)

    def read(
        self, matching: DataFrame | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the keys in ``matching``.

        ``columns`` lists the non-key columns to return and must include those ``precedence`` uses.
        Unlike a later ``select``, this prunes the other columns from the scan and the shuffle.
        """
        if matching is None:
            df = self._scan(self._runs(self._buckets()))
        else:
            keys_df = matching.select(*self.keys).distinct()
            df = self.stored_near(matching).join(keys_df, list(self.keys), "left_semi")
        return self._best(df if columns is None else df.select(*self.keys, *columns))

    def stored_near(self, df: DataFrame) -> DataFrame:
        """Read all rows in the buckets that ``df`` maps to, including superseded rows."""
        # Safe to collect: the result is bounded by the bucket count and the number of periods.
        bucket_ids = df.select(self._bucket_number(df)).distinct().collect()
        return self._scan(
            self._runs(f"{_BUCKET_COLUMN}={bucket}" for (bucket,) in bucket_ids)
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert rows: insert new keys, and update those whose new row has higher precedence."""
        affected_buckets = self._add_runs(self._best(df))
        if to_compact := [
            run for bucket in affected_buckets for run in self._worth_folding(bucket)
        ]:
            self._add_runs(self._best(self._scan(to_compact)))
            self._retire(to_compact)

    def rebuild(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Upsert rows, compact every bucket, and return the table with per-key aggregates."""
        old_runs = self._runs(self._buckets())
        candidates_df = df.unionByName(self._scan(old_runs), allowMissingColumns=True)
        merged_df = get_top_row_per_key(
            candidates_df, self.keys, self.precedence, *aggregates
        )
        affected_buckets = self._add_runs(merged_df)
        self._retire(old_runs)
        return self._scan(self._runs(affected_buckets), merged_df.schema.toDDL())

    def _best(self, df: DataFrame) -> DataFrame:
        return get_top_row_per_key(df, self.keys, self.precedence).select(*df.columns)

    def _scan(self, runs: list[str], schema: str | None = None) -> DataFrame:
        if not runs:
            return storage.create_empty_df(self.spark, schema or self.schema)
        paths = (join_path(self.path, run) for run in runs)
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def _add_runs(self, df: DataFrame) -> list[str]:
        """Write rows already grouped by key as new runs, and return the affected buckets.

        Default bucketing uses the same hash as the grouping shuffle, so it needs no rebalance.
        """
        with storage.staging_folder(self.spark, self.path) as staged:
            bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket_number(df))
            if self.bucket_by or self.period:
                bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
            bucketed_df.write.parquet(staged, partitionBy=_BUCKET_COLUMN)
            buckets = self._buckets(staged)
            for bucket in buckets:
                run = ManagedFolder(self.spark, join_path(self.path, bucket), "run")
                storage.move(self.spark, join_path(staged, bucket), run.path)
                self._own_runs[run.path] = run
        return buckets

    def _worth_folding(self, bucket: str) -> list[str]:
        runs = self._runs([bucket])
        if len(runs) < _MIN_COMPACTION_INPUTS:
            return []
        sizes = {
            run: storage.get_size_bytes(self.spark, join_path(self.path, run))
            for run in runs
        }
        runs.sort(key=sizes.get)
        while runs and 2 * sizes[runs[-1]] > sum(map(sizes.get, runs)):
            runs.pop()
        return runs if len(runs) >= _MIN_COMPACTION_INPUTS else []

    def _retire(self, runs: list[str]) -> None:
        for run in runs:
            if owned_run := self._own_runs.pop(join_path(self.path, run), None):
                owned_run.release()
            else:
                archive_previous_version(self.spark, self.path, run)

    def _buckets(self, folder: str | None = None) -> list[str]:
        names = list_names(self.spark, folder or self.path)
        return [name for name in names if name.startswith(f"{_BUCKET_COLUMN}=")]

    def _runs(self, buckets: Iterable[str]) -> list[str]:
        return [
            join_path(bucket, run)
            for bucket in buckets
            for run in list_names(self.spark, join_path(self.path, bucket))
        ]

    def _bucket_number(self, df: DataFrame) -> Column:
        # Persist the bucket count as a folder name so later sessions map keys to the same buckets.
        meta_path = join_path(self.path, "_buckets")
        if not list_names(self.spark, meta_path):
            partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            storage.make_folder(
                self.spark, join_path(meta_path, str(self.buckets or partitions))
            )
        num_buckets = int(list_names(self.spark, meta_path)[0])
        bucket_id = pmod(F.hash(*(self.bucket_by or self.keys)), lit(num_buckets))
        return col(self.period) * num_buckets + bucket_id if self.period else bucket_id
