"""Parquet tables with atomic appends, upserts and deletes."""

import posixpath
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from moundline.operators.frames import create_empty_df, stamp_rows
from moundline.operators.materialize import Materialized, materialize
from moundline.operators.sifting import split_by_bloom_filter
from moundline.operators.skew import attach, with_join_hint
from moundline.session import get_table_partition_count, enable_concurrent_writers
from moundline.sources.dated_folders import rebalance_by
from moundline.sources.files import Folder
from moundline.sources.versions import TableVersion, VersionStore

DELETED_COLUMN = "_deleted"

_SNAPSHOT = "snapshot"
_APPENDED = "appended"
_PARTS = "parts"
_CHANGES = "changes"
_PARTITION_COLUMN = "table_part"
_LAYOUT_FILE = "_layout.json"
_IDS_PER_RANGE = 1 << 20
_MAX_PARTITIONS_PER_TASK = 32


def hash_partition_expr(spark: SparkSession, column: str) -> str:
    """Return a SQL expression that hash-partitions rows by `column`."""
    return f"pmod(xxhash64({column}), {get_table_partition_count(spark)})"


def id_range_partition_expr(spark: SparkSession, column: str) -> str:
    """Return a SQL expression that partitions by id range, so recent rows span few partitions."""
    return f"pmod({column} div {_IDS_PER_RANGE}, {get_table_partition_count(spark)})"


def validate_columns(
    table: str, actual: Collection[str], expected: Collection[str]
) -> None:
    """Raise a `ValueError` listing the table's missing and unexpected columns, if there are any."""
    missing = sorted(set(expected) - set(actual))
    extra = sorted(set(actual) - set(expected))
    if missing or extra:
        raise ValueError(
            f"{table} lacks the columns {missing} and has the unexpected ones {extra}"
        )


@dataclass(frozen=True)
class _Layout:
    """A keyed table's schema, partition expression, and the version folder of each partition."""

    schema: dict
    part: str
    homes: dict[str, str] = field(default_factory=dict)

    def without(self, partitions: Collection[str]) -> "_Layout":
        """Return a copy of the layout that excludes the given partitions."""
        locations = {
            partition: self.homes[partition]
            for partition in sorted(self.homes.keys() - partitions)
        }
        return _Layout(self.schema, self.part, locations)


class StoredTable:
    """A snapshot plus subsequent incremental loads, each committed atomically in its own folder.

    A load writes only its own rows, so its cost does not grow with the table. This class can also
    read tables written by `KeyedTable`, so readers do not need to know the table type.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._versions = VersionStore(spark, path)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.numbered(1) is not None

    def has_load(self, load: str) -> bool:
        """Return whether the named load has been committed."""
        return self._versions.has_load(load)

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [version.load for version in self._versions.finished() if version.load]

    def latest(self) -> TableVersion:
        """Return the latest committed version."""
        if (version := self._versions.latest()) is None:
            raise FileNotFoundError(f"no table is stored at {self._path}")
        return version

    def read(self) -> DataFrame:
        """Read the current table; later writes do not affect the returned DataFrame."""
        if (latest := self.latest()).kind in (_PARTS, _CHANGES):
            layout = self._layout(latest)
            return self._read_parts(layout, layout.homes)
        versions = self._versions.finished()
        snapshot_index = max(
            (i for i, v in enumerate(versions) if v.kind == _SNAPSHOT), default=0
        )
        paths = [version.path for version in versions[snapshot_index:]]
        self._schema = self._schema or self._spark.read.parquet(paths[0]).schema
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(self, df: DataFrame, load: str = "") -> None:
        """Overwrite the table with `df`. A named load is skipped if already committed."""
        self._write(df, _SNAPSHOT, load)

    def append(self, df: DataFrame, load: str = "") -> None:
        """Append rows. A named load is skipped if already committed."""
        self._write(df, _APPENDED, load)

    def _write(self, df: DataFrame, kind: str, load: str) -> None:
        if load and self.has_load(load):
            return
        with self._versions.add(kind, load) as path:
            df.write.parquet(path)
        self._schema = df.schema

    def _layout(self, version: TableVersion) -> _Layout:
        return _Layout(**Folder(self._spark, version.path).read_json(_LAYOUT_FILE))

    def _read_parts(self, layout: _Layout, partitions: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(layout.schema)
        locations = layout.homes
        paths = [
            f"{self._path}/{locations[partition]}/{_PARTITION_COLUMN}={partition}"
            for partition in partitions
            if partition in locations
        ]
        if not paths:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)


class AutoIncrementTable(StoredTable):
    """A table that assigns each inserted row a monotonically increasing `id`."""

    def check(self, schema: StructType) -> None:
        """Validate that the table, if it exists, has exactly `id` and the columns of `schema`."""
        if self.exists():
            actual, expected = (
                [
                    "id" if column.name == "id" else column.simpleString()
                    for column in columns
                ]
                for columns in (self.read().schema, schema)
            )
            validate_columns(self._path, actual, ["id", *expected])

    def insert(self, df: DataFrame, row_key: str, load: str) -> None:
        """Append rows with a generated `id` in place of their unique `row_key`, once per load."""
        max_id = self.read().agg(F.max("id")).first()[0] if self.exists() else None
        values = df.drop(row_key)
        with_ids = stamp_rows(values, "id", (max_id or 0) + 1)
        self.append(with_ids.select("id", *values.columns), load)


class KeyedTable(StoredTable):
    """A table with unique, non-null `keys`, whose partitions are rewritten independently.

    `partition_expr` is a SQL expression that maps each row to an integer, which must be the same
    for all versions of the row. It is fixed at table creation. A merge reads and rewrites only the
    affected partitions, and its version records every partition's location, so reads need no join.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], partition_expr: str
    ) -> None:
        super().__init__(spark, path)
        self._keys = list(keys)
        self._part = f"string({partition_expr})"

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` map to."""
        layout = self._layout(self.latest())
        return self._read_parts(
            layout, df.agg(collect_set(expr(layout.part))).first()[0]
        )

    def read_rewritten_since(self, version_number: int) -> DataFrame:
        """Read only the partitions written after the given version."""
        current = self._layout(self.latest())
        previous = self._layout(self._versions.numbered(version_number))
        return self._read_parts(
            current, dict(current.homes.items() - previous.homes.items())
        )

    def replace(self, df: DataFrame, load: str = "") -> None:
        """Overwrite the table with `df`. A named load is skipped if already committed."""
        if not (load and self.has_load(load)):
            self._write_parts(
                df, _Layout(df.schema.jsonValue(), self._part), _PARTS, load
            )

    def fill(self, df: DataFrame) -> None:
        """Overwrite the table like `replace`, with an extra scan to check if a shuffle is needed.

        The shuffle is skipped if no task spans more table partitions than it can write concurrently.
        """
        layout = _Layout(df.schema.jsonValue(), self._part)
        task_partitions = df.select(
            spark_partition_id().alias("task"), expr(self._part)
        ).distinct()
        (max_per_task,) = (
            task_partitions.groupBy("task").count().agg(F.max("count")).first()
        )
        if (max_per_task or 0) > _MAX_PARTITIONS_PER_TASK:
            self._write_parts(df, layout, _PARTS, "")
        else:
            self._write_parts(df.limit(0), layout, _PARTS, "", staying=df)

    def append(self, df: DataFrame, load: str = "") -> None:
        """Upsert rows by key."""
        self.merge(df, load)

    def merge(self, changes: DataFrame, load: str = "") -> None:
        """Upsert rows by key; a row whose optional `DELETED_COLUMN` is true deletes its key.

        Each key must appear at most once in `changes`, apart from deletes of it from other
        partitions. A named load is skipped if already committed.
        """
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        if not self.exists():
            self.replace(
                changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN), load
            )
        elif not (load and self.has_load(load)):
            layout = self._layout(self.latest())
            source = materialize(changes, parts=collect_set(expr(layout.part)))
            affected_partitions = set(source.figures["parts"])
            unchanged, candidates = split_by_bloom_filter(
                self._read_parts(layout, affected_partitions), source, self._keys
            )
            unmatched = candidates.join(with_join_hint(source), self._keys, "left_anti")
            merged = unmatched.unionByName(
                source.frame.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            )
            self._write_parts(
                merged, layout.without(affected_partitions), _CHANGES, load, unchanged
            )

    def replace_groups(
        self, groups: Materialized, df: DataFrame, load: str = ""
    ) -> None:
        """Replace all stored rows of `groups` with `df`, whose rows must belong to those groups.

        The columns of `groups` must determine the partition. A named load is committed only once.
        """
        if not (load and self.has_load(load)):
            layout = self._layout(self.latest())
            group_keys = groups.frame.columns
            (affected_partitions,) = groups.frame.agg(
                collect_set(expr(layout.part))
            ).first()
            unchanged, candidates = split_by_bloom_filter(
                self._read_parts(layout, affected_partitions), groups, group_keys
            )
            df = attach(candidates, groups, group_keys, "left_anti").unionByName(df)
            self._write_parts(
                df, layout.without(affected_partitions), _CHANGES, load, unchanged
            )

    def _write_parts(
        self,
        df: DataFrame,
        base_layout: _Layout,
        kind: str,
        load: str,
        staying: DataFrame | None = None,
    ) -> None:
        """Write a new version. `staying` rows span few partitions per task, so skip the shuffle."""
        with self._versions.add(kind, load) as path:
            partitioned = rebalance_by(
                df.withColumn(_PARTITION_COLUMN, expr(base_layout.part)),
                _PARTITION_COLUMN,
            )
            if staying is not None:
                enable_concurrent_writers(self._spark)
                partitioned = partitioned.unionByName(
                    staying.withColumn(_PARTITION_COLUMN, expr(base_layout.part))
                )
            partitioned.write.partitionBy(_PARTITION_COLUMN).parquet(path)
            folder = Folder(self._spark, path)
            written_partitions = (
                name.removeprefix(f"{_PARTITION_COLUMN}=") for name in folder.names()
            )
            locations = base_layout.homes | dict.fromkeys(
                written_partitions, posixpath.basename(path)
            )
            folder.write_json(
                _LAYOUT_FILE,
                asdict(_Layout(base_layout.schema, base_layout.part, locations)),
            )
