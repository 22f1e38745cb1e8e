"""Read and write relational database tables over JDBC from the executors."""

import logging
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gleanery.errors import ConcurrentWriteError, GleaneryError
from gleanery.operators.keyed import anti_join_null_safe
from gleanery.session import scratch_folder, stage

log = logging.getLogger(__name__)

URL_SETTING = "spark.gleanery.jdbc.url"

_EPOCH = "1970-01-01"


@dataclass(frozen=True)
class Database:
    """A JDBC database accessible to all executors.

    `properties` are JDBC connection properties such as user and password. `connections` is the
    maximum number of concurrent connections. The SQL targets PostgreSQL and Derby.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database for local testing. It is visible only to this process."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise GleaneryError(
                f"executors cannot see an embedded database; set {URL_SETTING}"
            )
        log_file = f"{scratch_folder(spark, 'derby').removeprefix('file:')}/derby.log"
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", log_file
        )
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        return cls(spark, url, connections=2)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by `spark.gleanery.jdbc.url`, or an embedded one if unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.embedded(spark)

    def has_table(self, table: str) -> bool:
        with self._connection() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                ).close()
            except Py4JJavaError as error:
                # SQLSTATE class 42 includes undefined object errors.
                if not str(error.java_exception.getSQLState()).startswith("42"):
                    raise
                return False
        return True

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def ensure_table(
        self,
        table: str,
        schema: StructType,
        primary_key: Sequence[str] = (),
        foreign_keys: Sequence[tuple[str, str]] = (),
    ) -> None:
        """Create the table if it does not exist. `foreign_keys` holds (column, parent table) pairs."""
        if self.has_table(table):
            return
        definitions = [
            self._column(column, column.name in primary_key) for column in schema
        ]
        if primary_key:
            definitions.append(f"PRIMARY KEY ({_quote_identifiers(primary_key)})")
        for column, parent_table in foreign_keys:
            definitions.append(f'FOREIGN KEY ("{column}") REFERENCES {parent_table}')
        self.execute(f"CREATE TABLE {table} ({', '.join(definitions)})")

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, with roughly the same number of rows per connection.

        Partition bounds are quantiles of the integer `partition_column`, so gaps and outliers do not cause
        skew. Rows with the same value stay in one partition, and nulls go to the first partition.
        """
        properties = {
            **self.properties,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        column = f'"{partition_column}"'
        bounds = list(self._quantiles(table, column))
        if not bounds:
            return self.spark.read.jdbc(self.url, table, properties=properties)
        inner_predicates = (
            f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)
        )
        predicates = [
            f"{column} <= {bounds[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} > {bounds[-1]}",
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def insert_absent(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        partition_column: str,
        max_attempts: int = 3,
    ) -> None:
        """Insert rows whose `key` is not yet in the table. `df` must be unique by `key`.

        Each task inserts in its own transaction. If an executor is lost just after committing,
        the retried task fails with a primary key violation. The load then recomputes the missing
        rows and resumes.
        """
        for attempt in range(1, max_attempts + 1):
            missing_df = stage(
                anti_join_null_safe(df, self.read(table, partition_column), key)
            )
            try:
                self._insert(table, missing_df)
                return
            except (Py4JJavaError, PySparkException):
                if attempt == max_attempts:
                    raise
                log.warning(
                    "delivery %d to %s stopped part of the way; resuming",
                    attempt,
                    table,
                )

    def read_as(self, table: str, schema: StructType) -> DataFrame:
        """Read a table written with `schema` and restore its types, partitioning the read by the first column."""
        epoch = lit(_EPOCH).cast("timestamp_ntz")

        def cast_column(column: StructField) -> Column:
            if isinstance(column.dataType, TimestampType):
                return timestamp_micros(
                    timestamp_diff("MICROSECOND", epoch, col(column.name))
                )
            return col(column.name).cast(column.dataType)

        return self.read(table, schema.names[0]).select(
            *(cast_column(column).alias(column.name) for column in schema)
        )

    def count(self, table: str) -> int:
        return self._number(f"SELECT COUNT(*) FROM {table}")

    def upsert(self, table: str, df: DataFrame, key: str, update_column: str) -> None:
        """Upsert the materialized `df`: insert rows with a new `key` and set `update_column` for existing keys.

        Runs in one transaction and leaves other rows and columns unchanged.
        """
        with self._holding(table, df, [key]) as staging_table:
            join_condition = f'new_rows."{key}" = {table}."{key}"'
            self.execute(
                f'UPDATE {table} SET "{update_column}" = (SELECT "{update_column}" FROM {staging_table} new_rows WHERE {join_condition})'
                f' WHERE "{key}" IN (SELECT "{key}" FROM {staging_table})',
                f"INSERT INTO {table} ({_quote_identifiers(df.columns)}) SELECT * FROM {staging_table} new_rows"
                f" WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {join_condition})",
            )

    def refill(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the rows of existing tables in one transaction. Parent tables must be listed first."""
        with ExitStack() as stack:
            insert_statements = [
                f"INSERT INTO {table} ({_quote_identifiers(df.columns)})"
                f" SELECT * FROM {stack.enter_context(self._holding(table, df))}"
                for table, df in tables.items()
            ]
            self.execute(
                *(f"DELETE FROM {table}" for table in reversed(tables)),
                *insert_statements,
            )

    @contextmanager
    def _holding(
        self, table: str, df: DataFrame, primary_key: Sequence[str] = ()
    ) -> Iterator[str]:
        """Load `df` into a new staging table from the executors, yield its name, and drop it on exit.

        The row count is validated before use, since a task retried after committing inserts duplicates.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        self.ensure_table(staging_table, df.schema, primary_key)
        try:
            self._insert(staging_table, df)
            if self.count(staging_table) != df.count():
                raise GleaneryError(
                    f"a repeated task loaded rows of {table} twice; run again"
                )
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _quantiles(self, table: str, column: str) -> Iterator[int]:
        """Yield inclusive upper bounds that split the table into roughly equal partitions.

        The database finds each bound using the column's index, so no table rows are transferred. After a
        skewed value overfills a partition, the remaining rows are divided evenly among the remaining partitions.
        """
        remaining_sql = f"FROM {table} WHERE {column} IS NOT NULL"
        remaining_rows = self._number(f"SELECT COUNT(*) {remaining_sql}")
        for remaining_partitions in range(self.connections, 1, -1):
            if remaining_rows > 1:
                offset_clause = f"OFFSET {math.ceil(remaining_rows / remaining_partitions) - 1} ROWS FETCH FIRST 1 ROW ONLY"
                upper_bound = self._number(
                    f"SELECT {column} {remaining_sql} ORDER BY {column} {offset_clause}"
                )
                remaining_rows -= self._number(
                    f"SELECT COUNT(*) {remaining_sql} AND {column} <= {upper_bound}"
                )
                remaining_sql = f"FROM {table} WHERE {column} > {upper_bound}"
                yield upper_bound

    def _number(self, query: str) -> int:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            if not result_set.next():
                raise ConcurrentWriteError(
                    "rows left a table of the database while it was being measured; run again"
                )
            return result_set.getLong(1)

    def _insert(self, table: str, df: DataFrame) -> None:
        properties = {
            **self.properties,
            "numPartitions": str(self.connections),
            "batchsize": "5000",
        }
        # Write timestamps as UTC, regardless of the executors' time zone.
        epoch = lit(_EPOCH).cast("timestamp_ntz")
        utc_columns = {
            column.name: timestamp_add("MICROSECOND", unix_micros(column.name), epoch)
            for column in df.schema
            if isinstance(column.dataType, TimestampType)
        }
        df.withColumns(utc_columns).write.jdbc(
            self.url, table, mode="append", properties=properties
        )

    def _column(self, column: StructField, is_key: bool) -> str:
        data_type = column.dataType
        is_derby = self.url.startswith("jdbc:derby:")
        sql_type = (
            data_type.simpleString()
            .upper()
            .removesuffix("_NTZ")
            .replace("STRING", "TEXT")
        )
        # Derby cannot index unbounded text, and its maximum decimal precision is 31.
        if is_derby and isinstance(data_type, StringType):
            sql_type = "VARCHAR(32672)" if is_key else "CLOB"
        elif is_derby and isinstance(data_type, DecimalType):
            sql_type = f"DECIMAL({min(data_type.precision, 31)},{data_type.scale})"
        return f'"{column.name}" {sql_type}' + (" NOT NULL" if is_key else "")

    @contextmanager
    def _connection(self) -> Iterator:
        java_properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, java_properties
        )
        try:
            yield connection
        finally:
            connection.close()


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
