"""Register a store's tables in Spark's session catalog for use with SQL and `spark.table`.

A *namespace* is a database with one view per table. The views read external tables, which live in the internal
database `<namespace>_files` and point to the store's folders. When a table changes, new external tables are
created and its view is replaced atomically, so readers never see a partial load.

The default catalog is in-memory and needs no server. Other applications register the same names through the
store; with a shared metastore, the names are already available.
"""

import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import SparkSession

from gleanery.errors import GleaneryError
from gleanery.schemas import INT, TABLES, columns
from gleanery.session import scratch_folder
from gleanery.sources.layout import Layout, create_external_table, sql_string_literal


def ensure_namespace(
    spark: SparkSession, namespace: str, store_path: str, home: str
) -> None:
    """Create a store's namespace under `home` if needed. Raise if the store does not own an existing database."""
    if not re.fullmatch(r"[A-Za-z_]\w*", namespace, re.ASCII):
        raise GleaneryError(
            f"a namespace consists of letters, digits and underscores, unlike {namespace!r}"
        )
    for database in (namespace, f"{namespace}_files"):
        comment = sql_string_literal(_description(store_path))
        location = sql_string_literal(f"{home}/{database}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {comment} LOCATION {location}"
        )
        if not _is_owned_by_store(spark, database, store_path):
            raise GleaneryError(
                f"the database {database} is not that of {store_path}; choose another namespace"
            )


def refresh_namespace(
    spark: SparkSession, namespace: str, store_path: str, tables: Mapping[str, Layout]
) -> None:
    """Sync the namespace with `tables`, if it exists in this catalog and belongs to this store.

    External table names include a hash of their layout. Stale tables are dropped only after the view is
    replaced, so a view is current if it has exactly the expected backing tables, even after an interrupted refresh.
    """
    if not _is_owned_by_store(spark, namespace, store_path):
        return
    views = set(_list_tables(spark, namespace))
    backing_tables = defaultdict(set)
    for external_table in _list_tables(spark, f"{namespace}_files"):
        backing_tables[external_table.rpartition("__")[0]].add(external_table)
    for name in {*backing_tables, *tables}:
        layouts = (
            dict(_external_table_layouts(name, tables[name])) if name in tables else {}
        )
        if name not in tables:
            spark.sql(f"DROP VIEW IF EXISTS {namespace}.{name}")
        elif name not in views or backing_tables[name] != layouts.keys():
            _register_table(
                spark,
                namespace,
                name,
                f"{store_path}/{name}",
                layouts,
                backing_tables[name],
            )
        for stale_table in backing_tables[name] - layouts.keys():
            spark.sql(f"DROP TABLE {namespace}_files.{stale_table}")


@contextmanager
def in_use(
    spark: SparkSession, store_path: str, tables: Mapping[str, Layout]
) -> Iterator[None]:
    """Temporarily expose the tables by unqualified name. Nothing remains in the catalog or the store on exit."""
    namespace = f"gleanery_{uuid.uuid4().hex}"
    previous_database = spark.catalog.currentDatabase()
    ensure_namespace(spark, namespace, store_path, scratch_folder(spark, "catalog"))
    try:
        refresh_namespace(spark, namespace, store_path, tables)
        spark.catalog.setCurrentDatabase(namespace)
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
        for database in (namespace, f"{namespace}_files"):
            spark.sql(f"DROP DATABASE {database} CASCADE")


def _description(store_path: str) -> str:
    return f"Tables of the store {store_path}"


def _is_owned_by_store(spark: SparkSession, database: str, store_path: str) -> bool:
    catalog = spark.catalog
    return catalog.databaseExists(database) and catalog.getDatabase(
        database
    ).description == _description(store_path)


def _list_tables(spark: SparkSession, database: str) -> list[str]:
    return [
        table.tableName
        for table in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not table.isTemporary
    ]


def _external_table_layouts(name: str, layout: Layout) -> Iterator[tuple[str, Layout]]:
    """Yield (name, layout) per external table: one for partitions, one for unpartitioned folders, one per file."""
    path_groups = defaultdict(list)
    for path in layout.paths:
        path_groups[
            path if path.endswith(".parquet") else layout.partition_of(path) is None
        ].append(path)
    digest = hashlib.sha256(json.dumps(asdict(layout)).encode()).hexdigest()[:16]
    for index, paths in enumerate(path_groups.values() or [[]]):
        yield f"{name}__{digest}_{index}", Layout(
            layout.schema, layout.partition_by, paths
        )


def _register_table(
    spark: SparkSession,
    namespace: str,
    name: str,
    home: str,
    parts: dict[str, Layout],
    existing: set[str],
) -> None:
    """Create a view and its external tables. Landing tables expose only declared columns, not load metadata."""
    select_statements = []
    for external_table, layout in parts.items():
        schema, qualified_name = (
            TABLES.get(name) or layout.columns,
            f"{namespace}_files.{external_table}",
        )
        if external_table in existing:
            spark.sql(f"DROP TABLE {qualified_name}")
        if not layout.paths or layout.paths[0].endswith(".parquet"):
            create_external_table(
                spark,
                qualified_name,
                schema,
                layout.paths[0] if layout.paths else f"{home}/empty",
            )
        else:
            partitions = {
                path: {"folder_number": index}
                for index, path in enumerate(layout.paths)
            }
            for path, values in partitions.items():
                if (
                    layout.partition_by in schema.names
                    and layout.partition_of(path) is not None
                ):
                    values[layout.partition_by] = layout.partition_of(path)
            create_external_table(
                spark,
                qualified_name,
                columns(*schema, folder_number=INT),
                home,
                partitions,
            )
        select_statements.append(
            f"SELECT {', '.join(f'`{column}`' for column in schema.names)} FROM {qualified_name}"
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {namespace}.{name} AS {' UNION ALL '.join(select_statements)}"
    )
