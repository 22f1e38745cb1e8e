"""Describe a table's storage layout and expose it to Spark as a file scan or an external table."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gleanery.sources.filesystem import Folder


@dataclass(frozen=True)
class Layout:
    """A table's JSON `schema` and data `paths`. Partition paths end in `<partition_by>=<value>`.

    `bucketing` is set as long as the files retain the layout written by `gleanery.sources.buckets`.
    """

    schema: dict
    partition_by: str | None = None
    paths: list[str] = field(default_factory=list)
    bucketing: dict | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def partition_of(self, path: str) -> str | None:
        """Return the partition value encoded in `path`, or None if it is not a partition path."""
        column, _, value = path.rpartition("/")[2].partition("=")
        return value if column == self.partition_by else None

    def leaves_of(self, folder: Folder) -> list[str]:
        """Return the folder's partition paths, or its own path if it has no partitions."""
        partitions = folder.names(f"{self.partition_by}=*") if self.partition_by else []
        return [f"{folder.path}/{name}" for name in partitions] or [folder.path]

    def only(self, predicate: Callable[[str | None], bool]) -> "Layout":
        """Return a layout with only the paths whose partition value satisfies `predicate`."""
        return replace(
            self,
            paths=[path for path in self.paths if predicate(self.partition_of(path))],
        )

    def extended(self, other: "Layout") -> "Layout":
        """Combine the paths of both layouts and merge their schemas."""
        fields = {
            column.name: column
            for column in (*(self.columns if self.paths else ()), *other.columns)
        }
        return replace(
            other,
            schema=StructType(list(fields.values())).jsonValue(),
            paths=self.paths + other.paths,
        )

    def unbucketed(self) -> "Layout":
        """Return a layout over the same files without bucketing metadata."""
        return Layout(self.schema, None, self.paths) if self.bucketing else self

    def scan(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        schema = schema or self.columns
        # Spark needs a common `basePath` to read partitions from several folders in one scan.
        paths_by_base = defaultdict(list)
        for path in self.paths:
            folder = path.rpartition("/")[0]
            needs_base_path = (
                self.partition_by in schema.names
                and self.partition_of(path) is not None
            )
            paths_by_base[
                (folder.rpartition("/write=")[0] or folder) if needs_base_path else None
            ].append(path)
        scans = [
            spark.read.schema(schema)
            .options(**({"basePath": base_path} if base_path else {}))
            .parquet(*paths)
            .select(*schema.names)
            for base_path, paths in paths_by_base.items()
        ]
        if not scans:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return spark.range(1).select(*null_columns).limit(0)
        return reduce(DataFrame.union, scans)


def create_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partitions: Mapping[str, Mapping[str, object]] | None = None,
    bucket_clause: str = "",
) -> None:
    """Register existing Parquet files in the session catalog. Dropping the table does not delete them.

    `partitions` maps each partition path, which may be outside `location`, to its partition column values.
    """
    partition_clause = (
        f"PARTITIONED BY ({', '.join(next(iter(partitions.values())))})"
        if partitions
        else ""
    )
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} {bucket_clause} LOCATION {sql_string_literal(location)}"
    )
    if partitions:
        partition_specs = (
            f"PARTITION ({', '.join(f'{column} = {sql_string_literal(value)}' for column, value in values.items())})"
            f" LOCATION {sql_string_literal(path)}"
            for path, values in partitions.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_specs)}")


def sql_string_literal(value: object) -> str:
    """Quote and escape `value` as a Spark SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
