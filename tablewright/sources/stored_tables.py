"""Incrementally loaded Parquet tables. An interrupted load can be retried safely.

Each table supports only one writer at a time.
"""

import json
import logging
import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, call_function, coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from tablewright.filesystem import (
    join_path,
    list_directory,
    publish_text,
    read_text,
    get_directory_size,
)
from tablewright.functions.columns import quoted
from tablewright.operators.cleaning import deduplicate_keep_last
from tablewright.operators.joins import join_on
from tablewright.operators.shaping import create_empty_df, union_with_label
from tablewright.scratch import materialize
from tablewright.sources.files import write_table

logger = logging.getLogger(__name__)

INITIAL_BUCKETS = 8
MAX_BUCKET_BYTES_SETTING = "spark.tablewright.maxBucketBytes"
DEFAULT_MAX_BUCKET_BYTES = 2**30

# Deltas are compacted into the buckets once they exceed this fraction of the total bucket size.
MAX_DELTA_SHARE = 0.5
# This many deltas of one generation are compacted into a single delta of the next generation,
# which keeps the delta count logarithmic.
DELTAS_PER_GENERATION = 8

# Default partitions for a null partition id or a null date. The latter is Spark's own default.
NULL_PARTITION = -1
NULL_DATE = "__HIVE_DEFAULT_PARTITION__"


class MergeRule(NamedTuple):
    """An associative, commutative rule for merging rows with the same key into one row."""

    key: str
    aggregates: Mapping[str, str]
    """Aggregate function for each column: ``sum``, ``min`` or ``max``."""
    newest_by: str | None = None
    """Ordering column. Non-aggregated columns come from the row with its highest value."""

    def __call__(self, rows: DataFrame) -> DataFrame:
        agg_exprs = {
            name: call_function(func, col(name))
            for name, func in self.aggregates.items()
        }
        if self.newest_by:
            return deduplicate_keep_last(
                rows, [self.key], [self.newest_by], **agg_exprs
            )
        return rows.groupBy(self.key).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )


class VersionedTable:
    """A mutable, versioned table. Each load rewrites the affected partitions or adds a delta.

    New rows are written to a new directory under ``data``. A manifest under ``versions`` then
    records the current directory of every partition and delta. Readers see the previous snapshot
    until the manifest is committed, and existing data files are never overwritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._state = {"version": 0, "load": None, "partitions": {}, "deltas": []}
        names = list_directory(spark, join_path(path, "versions"))
        if manifests := [name for name in names if name.endswith(".json")]:
            self._state |= json.loads(
                read_text(spark, join_path(path, "versions", manifests[-1]))
            )

    def exists(self) -> bool:
        """Return whether any load, even an empty one, has been committed."""
        return self._state["version"] > 0

    def partitions(self) -> set[int]:
        """Return the ids of the non-empty partitions."""
        return set(map(int, self._state["partitions"]))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions (all by default)."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been loaded at {self.path}")
        base_df = self._read_partitions(partitions)
        if not self._state["deltas"]:
            return base_df
        rule, delta_df = MergeRule(*self._state["rule"]), self._read_deltas(
            self._state["deltas"]
        )
        if partitions is not None:
            delta_df = delta_df.filter(
                _partition_value(self._state["partition_by"]).isin(*partitions)
            )
        # Unchanged rows avoid a shuffle as long as the changed keys are small enough to broadcast.
        changed_df, unchanged_df = (
            join_on(base_df, delta_df.select(rule.key), [rule.key], how, null_safe=True)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.unionByName(rule(changed_df.unionByName(delta_df)))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def upsert(
        self, changes: DataFrame, rule: MergeRule, load: str | None = None
    ) -> None:
        """Upsert ``changes`` by key, at an amortized cost proportional to their size.

        Changes are stored as a pre-aggregated delta and merged with the hash buckets on read.
        Buckets are rewritten only when the deltas exceed a fraction of their size, or when they
        grow too large and must be split. This keeps overall write amplification low.
        """
        if self._holds(load):
            return
        deltas = self._state["deltas"]
        num_buckets = len(self.partitions())
        bucket_bytes = self._state.get("mean_partition_bytes", 0)
        max_bytes = int(
            self.spark.conf.get(MAX_BUCKET_BYTES_SETTING, str(DEFAULT_MAX_BUCKET_BYTES))
        )
        if not num_buckets or bucket_bytes > max_bytes:
            num_buckets = max(
                INITIAL_BUCKETS, math.ceil(2 * num_buckets * bucket_bytes / max_bytes)
            )
            self.merge(
                changes,
                rule,
                f"pmod(xxhash64({quoted(rule.key)}), {num_buckets})",
                load,
            )
        elif (
            sum(delta["bytes"] for delta in deltas)
            > MAX_DELTA_SHARE * num_buckets * bucket_bytes
        ):
            self.merge(changes, rule, self._state["partition_by"], load)
        else:
            self._add_delta(changes, rule, load)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: str,
        load: str | None = None,
        affected_partitions: Collection[int] | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to their rows and ``changes``.

        ``partition_by`` is a SQL expression that computes each row's partition id. By default,
        only the partitions present in ``changes`` are rewritten; if the expression has changed,
        all are. A merge with the same ``load`` id as the previous one is skipped, so retries are
        idempotent even for sums.
        """
        if self._holds(load):
            return
        if self._state["deltas"]:
            changes = changes.unionByName(self._read_deltas(self._state["deltas"]))
        df = changes
        partition_col = _partition_value(partition_by)
        if self.partitions():
            if partition_by != self._state["partition_by"]:
                affected_partitions = self.partitions()
            elif affected_partitions is None:
                affected_partitions = {
                    row[0] for row in changes.select(partition_col).distinct().collect()
                }
            df = df.unionByName(
                self._read_partitions(affected_partitions).select(*changes.columns)
            )

        folder = uuid.uuid4().hex
        target_path = join_path(self.path, "data", folder)
        merged_df = merge_fn(df).withColumn("part", partition_col)
        merged_df.hint("rebalance", "part").write.parquet(
            target_path, partitionBy="part"
        )

        existing = self._state["partitions"].items()
        retained = {
            part_id: old_folder
            for part_id, old_folder in existing
            if int(part_id) not in affected_partitions
        }
        names = list_directory(self.spark, target_path)
        written = {
            n.removeprefix("part="): folder for n in names if n.startswith("part=")
        }
        if overlap := retained.keys() & written.keys():
            raise ValueError(
                f"Rows moved into partitions that were not read: {sorted(overlap)}"
            )
        self._commit(
            load=load,
            partition_by=partition_by,
            schema=merged_df.drop("part").schema.jsonValue(),
            partitions=retained | written,
            deltas=[],
            mean_partition_bytes=get_directory_size(self.spark, target_path)
            // max(len(written), 1),
        )
        logger.info(
            "Wrote %d partitions of %s and kept %d",
            len(written),
            self.path,
            len(retained),
        )

    def unused_folders(self) -> list[str]:
        """List data directories unreferenced by the current version, for retention cleanup."""
        delta_folders = {delta["folder"] for delta in self._state["deltas"]}
        in_use = delta_folders | set(self._state["partitions"].values())
        data_dir = join_path(self.path, "data")
        return [
            join_path(data_dir, n)
            for n in list_directory(self.spark, data_dir)
            if n not in in_use
        ]

    def _holds(self, load: str | None) -> bool:
        if is_committed := load is not None and load == self._state["load"]:
            logger.info("Skipped load %s, which %s already holds", load, self.path)
        return is_committed

    def _add_delta(self, changes: DataFrame, rule: MergeRule, load: str | None) -> None:
        deltas, generation = self._state["deltas"], 0
        while (
            sum(d["generation"] == generation for d in deltas)
            == DELTAS_PER_GENERATION - 1
        ):
            generation += 1
        to_compact = [delta for delta in deltas if delta["generation"] < generation]
        folder = uuid.uuid4().hex
        target_path = join_path(self.path, "data", folder)
        compacted_df = rule(self._read_deltas(to_compact).unionByName(changes))
        compacted_df.hint("rebalance").write.parquet(target_path)
        size_bytes = get_directory_size(self.spark, target_path)
        new_delta = {"folder": folder, "generation": generation, "bytes": size_bytes}
        self._commit(
            load=load,
            rule=rule,
            deltas=[*(d for d in deltas if d not in to_compact), new_delta],
        )
        logger.info("Added a delta of %d bytes to %s", size_bytes, self.path)

    def _read_partitions(self, partitions: Collection[int] | None) -> DataFrame:
        existing = self._state["partitions"].items()
        selected = [
            (n, folder)
            for n, folder in existing
            if partitions is None or int(n) in partitions
        ]
        return self._read_folders(
            [f"{folder}/part={part_id}" for part_id, folder in selected]
        )

    def _read_deltas(self, deltas: Sequence[dict]) -> DataFrame:
        return self._read_folders([delta["folder"] for delta in deltas])

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [join_path(self.path, "data", folder) for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(self, **updates) -> None:
        state = self._state | updates | {"version": self._state["version"] + 1}
        manifest_path = join_path(
            self.path, "versions", f"{state['version']:010d}.json"
        )
        publish_text(self.spark, manifest_path, json.dumps(state))
        self._state = state


def _partition_value(partition_by: str) -> Column:
    return coalesce(F.expr(partition_by), lit(NULL_PARTITION)).cast("bigint")


def export_table(spark: SparkSession, table_path: str, output_path: str) -> None:
    """Export the current snapshot of a versioned table as plain CSV or Parquet."""
    write_table(VersionedTable(spark, table_path).read(), output_path)


class AppendTable:
    """An append-only Parquet table, partitioned by a date column and then by ``load``.

    A retried load overwrites only its own partitions, so it never creates duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        self.spark = spark
        self.path = str(path)
        self.date_column = date_column

    def dates(self) -> list[str]:
        """Return the ``yyyy-MM-dd`` values of the non-empty date partitions."""
        prefix = f"{self.date_column}="
        names = list_directory(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(
        self, schema: StructType, dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given existing partitions (all by default), including the ``load`` column."""
        schema = StructType(list(schema)).add("load", "string")
        dates = self.dates() if dates is None else dates
        if not dates:
            return create_empty_df(self.spark, schema)
        paths = [join_path(self.path, f"{self.date_column}={date}") for date in dates]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def possible_matches(
        self, incoming_df: DataFrame, keys: Sequence[str], load: str
    ) -> DataFrame:
        """Return rows from other loads that match an incoming row on date and hashed ``keys``.

        Only partitions present in ``incoming_df`` are read. As long as the hashes are small enough
        to broadcast, rows are filtered during the scan, so history is not shuffled on every load.
        """
        existing_dates = self.dates()
        if not existing_dates:
            return incoming_df.limit(0)
        date = coalesce(col(self.date_column).cast("string"), lit(NULL_DATE))
        key_hash = xxhash64(self.date_column, *keys).alias("_digest")
        overlapping_df = incoming_df.filter(date.isin(existing_dates))
        lookup_df = materialize(
            overlapping_df.select(date.alias("_date"), key_hash).distinct()
        )
        dates = [row[0] for row in lookup_df.select("_date").distinct().collect()]
        existing_df = self.read(incoming_df.schema, dates).filter(col("load") != load)
        return (
            existing_df.select("*", key_hash)
            .join(lookup_df, "_digest", "semi")
            .select(*incoming_df.columns)
        )

    def unseen_rows(self, incoming_df: DataFrame, load: str) -> DataFrame:
        """Return distinct incoming rows not stored by another load, using null-safe equality."""
        existing_df = self.possible_matches(incoming_df, incoming_df.columns, load)
        combined_df = union_with_label(
            {"arrival": incoming_df, "stored": existing_df}, "_origin"
        )
        is_new = bool_and(col("_origin") == "arrival").alias("_is_new")
        return (
            combined_df.groupBy(*incoming_df.columns)
            .agg(is_new)
            .filter("_is_new")
            .drop("_is_new")
        )

    def append(self, rows: DataFrame, load: str) -> None:
        """Append ``rows`` under the given load id."""
        (
            rows.hint("rebalance", self.date_column)
            .withColumn("load", lit(load))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self.path, mode="overwrite", partitionBy=[self.date_column, "load"]
            )
        )
        logger.info("Appended load %s to %s", load, self.path)
