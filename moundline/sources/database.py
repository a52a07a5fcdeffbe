"""A table in a relational database, with the same operations as a stored Parquet table."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from moundline.sources.stored_table import DELETED_COLUMN, validate_columns

_SQL_TYPES = {
    IntegerType(): "INTEGER",
    LongType(): "BIGINT",
    DoubleType(): "DOUBLE PRECISION",
}


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC connection settings, including the maximum number of parallel connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


class DatabaseTable:
    """A table of non-null numeric columns with primary key `id`, created if it does not exist.

    Executors write to a staging table in parallel, then one transaction copies the distinct rows
    to the target. Loads are therefore atomic, and task retries do not create duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: JdbcConfig,
        name: str,
        key_columns: Sequence[str] = (),
    ) -> None:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a plain table name")
        self._spark = spark
        self._database = database
        self._name = name
        self._table = _quote_identifier(name)
        self._loads = f"{name}_loads"
        self._keys = key_columns

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        return bool(self._columns(self._name))

    def has_load(self, load: str) -> bool:
        """Return whether an `insert` with this load name has been committed."""
        if not self._columns(self._loads):
            return False
        query = f'SELECT 1 FROM {_quote_identifier(self._loads)} WHERE "load" = {_quote_literal(load)}'
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as cursor:
            return cursor.executeQuery(query).next()

    def check(self, schema: StructType) -> None:
        """Validate that the table has exactly the columns in `schema` plus an auto-increment `id`."""
        columns = self._columns(self._name)
        validate_columns(self._name, columns, ["id", *schema.names])
        if not columns["id"]:
            raise ValueError(f"{self._name} does not assign its own ids")

    def read(self) -> DataFrame:
        """Read the table over parallel connections, partitioned by `id` range."""
        url = self._database.url
        properties = dict(self._database.properties)
        bounds_query = f'(SELECT MIN("id") AS "low", MAX("id") AS "high" FROM {self._table}) AS span'
        min_id, max_id = self._spark.read.jdbc(
            url, bounds_query, properties=properties
        ).first()
        partition_args = ("id", min_id or 0, max_id or 0, self._database.connections)
        return self._spark.read.jdbc(
            url, self._table, *partition_args, properties=properties
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with `df`."""
        self._prepare(df.schema)
        with self._staged(df) as staging_table:
            self._transact(
                f"DELETE FROM {self._table}", self._insert(df.columns, staging_table)
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert rows by key, deleting keys where the optional `DELETED_COLUMN` is true."""
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else lit(False)
        )
        self._prepare(changes.drop(DELETED_COLUMN).schema)
        with self._staged(
            changes.withColumn(DELETED_COLUMN, is_deleted.cast("int"))
        ) as staging_table:
            join_condition = " AND ".join(
                f"{staging_table}.{key} = {self._table}.{key}"
                for key in map(_quote_identifier, self._keys)
            )
            is_staged = f"EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})"
            insert_sql = self._insert(
                changes.drop(DELETED_COLUMN).columns, staging_table
            )
            self._transact(
                f"DELETE FROM {self._table} WHERE {is_staged}",
                f"{insert_sql} WHERE {_quote_identifier(DELETED_COLUMN)} = 0",
            )

    def insert(self, df: DataFrame, row_key: str, load: str) -> None:
        """Append rows with database-generated IDs; `row_key` is used to deduplicate, then dropped.

        The load name is recorded in the tracking table `<name>_loads` in the same transaction.
        """
        if self.has_load(load):
            return
        loads_table = _quote_identifier(self._loads)
        if not self._columns(self._loads):
            self._transact(
                f'CREATE TABLE {loads_table} ("load" VARCHAR(200) PRIMARY KEY)'
            )
        columns_sql = ", ".join(map(_quote_identifier, df.drop(row_key).columns))
        with self._staged(df) as staging_table:
            distinct_query = f"(SELECT DISTINCT * FROM {staging_table}) AS once"
            self._transact(
                f"INSERT INTO {loads_table} VALUES ({_quote_literal(load)})",
                f"INSERT INTO {self._table} ({columns_sql}) SELECT {columns_sql} FROM {distinct_query}",
            )

    def _prepare(self, schema: StructType) -> None:
        """Create a table for rows with explicit IDs, or validate that the existing one accepts them."""
        columns = self._columns(self._name)
        if not columns:
            definitions = _column_definitions(schema, "NOT NULL")
            self._transact(
                f'CREATE TABLE {self._table} ({definitions}, PRIMARY KEY ("id"))'
            )
            return
        validate_columns(self._name, columns, schema.names)
        if columns["id"]:
            raise ValueError(
                f"{self._name} assigns its own ids, so it can only be appended to"
            )

    def _columns(self, table_name: str) -> dict[str, bool]:
        """Map each of a table's column names to whether the column is auto-increment."""
        with self._connection() as connection:
            result_set = connection.getMetaData().getColumns(
                None, connection.getSchema(), table_name, None
            )
            columns = {}
            with closing(result_set):
                while result_set.next():
                    if result_set.getString("TABLE_NAME") == table_name:
                        column_name = result_set.getString("COLUMN_NAME")
                        columns[column_name] = (
                            result_set.getString("IS_AUTOINCREMENT") == "YES"
                        )
            return columns

    def _insert(self, columns: Sequence[str], staging_table: str) -> str:
        columns_sql = ", ".join(map(_quote_identifier, columns))
        return f"INSERT INTO {self._table} ({columns_sql}) SELECT DISTINCT {columns_sql} FROM {staging_table}"

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        staging_table = _quote_identifier(
            f"{self._name}_staging_{uuid.uuid4().hex[:8]}"
        )
        self._transact(
            f"CREATE TABLE {staging_table} ({_column_definitions(df.schema)})"
        )
        try:
            writer = df.write.option("numPartitions", self._database.connections)
            writer.jdbc(
                self._database.url,
                staging_table,
                "append",
                dict(self._database.properties),
            )
            yield staging_table
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _connection(self) -> closing[Any]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._database.properties.items():
            properties.setProperty(key, value)
        return closing(
            java.sql.DriverManager.getConnection(self._database.url, properties)
        )


def _quote_identifier(name: str) -> str:
    return f'"{name}"'


def _quote_literal(load: str) -> str:
    if not load.isalnum():
        raise ValueError(f"{load!r} is not a plain load name")
    return f"'{load}'"


def _column_definitions(schema: StructType, constraint: str = "") -> str:
    return ", ".join(
        f"{_quote_identifier(f.name)} {_SQL_TYPES[f.dataType]} {constraint}"
        for f in schema
    )
