"""A directory of Parquet tables with atomic commits.

Plain Parquet cannot be replaced atomically or overwritten while it is being read. A job therefore writes to
new directories and then publishes a *manifest*: a small JSON file that lists the current directories of every
table and holds job progress metadata (`marks`). An interrupted job leaves only unreferenced directories.

File creation is the only atomic operation that file systems have in common, so each manifest is written
as a new file with the next version number. Only the latest version is ever read.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.errors import ConcurrentWriteError, MissingTableError
from gleanery.session import write_parquet
from gleanery.sources import names
from gleanery.sources.filesystem import Folder
from gleanery.sources.layout import Layout

# Key in `marks` that lists the SQL namespaces kept in sync with the store.
_NAMESPACES = "namespaces"


class Snapshot:
    """The tables and metadata of a store at one manifest version."""

    def __init__(
        self,
        store: "Store",
        version: int,
        tables: dict[str, Layout],
        marks: dict[str, Any],
    ):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.tables = tables
        self.marks = marks

    def has(self, name: str) -> bool:
        return name in self.tables

    def require(self, *table_names: str) -> None:
        """Raise `MissingTableError` unless all the tables exist. Empty tables count as existing."""
        missing = [name for name in table_names if not self.has(name)]
        if missing:
            raise MissingTableError(
                f"{self.store.path} has no table {', '.join(missing)}"
            )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Columns of `schema` that are missing from older files are read as null."""
        self.require(name)
        return self.tables[name].scan(self.spark, schema)


class Commit(Snapshot):
    """A pending transaction. Its changes are visible only to its own reads until it is published.

    `marks` holds small JSON values, such as stream progress, that are published with the
    tables. Different tables in one commit may be written from different threads.
    """

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> bool:
        """Create an empty table if it does not exist. Return whether it was created."""
        is_new = not self.has(name)
        self.tables.setdefault(name, Layout(schema.jsonValue(), partition_by))
        return is_new

    def adopt(self, name: str, path: str) -> None:
        """Add existing Parquet files to a table without copying them.

        The store never modifies these files, and their owner must not modify them either.
        """
        self.require(name)
        layout = self.tables[name].unbucketed()
        paths = dict.fromkeys(
            [*layout.paths, *layout.leaves_of(Folder(self.spark, path))]
        )
        self.tables[name] = replace(layout, paths=list(paths))

    def append(self, name: str, df: DataFrame, rebalance: bool = False) -> DataFrame:
        """Append rows to a table, creating it if needed, and return a scan of the appended rows.

        `rebalance` adds a shuffle to produce fewer, evenly sized files.
        """
        return self.replace(name, df, rebalance, keep=lambda partition: True)

    def replace(
        self,
        name: str,
        df: DataFrame,
        rebalance: bool = False,
        keep: Callable[[str | None], bool] | None = None,
    ) -> DataFrame:
        """Overwrite a table with `df`, retaining partitions that match `keep`. Return a scan of the new rows."""
        self.create(name, df.schema)
        layout = self.tables[name].unbucketed()
        folder = self.new_folder(name)
        if rebalance:
            df = df.hint("rebalance", *filter(None, [layout.partition_by]))
        write_parquet(df, folder.path, layout.partition_by)
        written_layout = Layout(
            df.schema.jsonValue(), layout.partition_by, layout.leaves_of(folder)
        )
        self.tables[name] = (
            layout.only(keep).extended(written_layout) if keep else written_layout
        )
        return written_layout.scan(self.spark)

    def forget(self, name: str) -> None:
        """Drop a table if it exists, without deleting its files."""
        self.tables.pop(name, None)

    def new_folder(self, name: str) -> Folder:
        """Return a unique output directory for a table write, without creating it."""
        return Folder(self.spark, f"{self.store.path}/{name}/write=w{uuid.uuid4().hex}")


class Store:
    """A set of tables under one directory. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._pointers = Folder(spark, f"{path}/_commits")
        self.path = self._pointers.path.removesuffix("/_commits")
        self._version = 0

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._version, 1
        while step:
            if self._pointers.has(_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._version = version
        manifest = (
            json.loads(self._pointers.read_text(_file_name(version))) if version else {}
        )
        tables = {
            name: Layout(**layout)
            for name, layout in manifest.get("tables", {}).items()
        }
        return Snapshot(self, version, tables, manifest.get("marks", {}))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.snapshot().read(name, schema)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction and publish its changes if the `with` block exits without an error."""
        base = self.snapshot()
        commit = Commit(self, base.version, dict(base.tables), dict(base.marks))
        yield commit
        if (commit.tables, commit.marks) != (base.tables, base.marks):
            self._publish(commit)
        for namespace in commit.marks.get(_NAMESPACES, ()):
            names.refresh_namespace(self.spark, namespace, self.path, commit.tables)

    def name_tables(self, namespace: str) -> None:
        """Register every table in the SQL catalog as `<namespace>.<table>`, refreshed after each commit.

        This is idempotent and copies no data. See `gleanery.sources.names`.
        """
        names.ensure_namespace(
            self.spark, namespace, self.path, f"{self.path}/_catalog"
        )
        with self.commit() as commit:
            commit.marks[_NAMESPACES] = sorted(
                {*commit.marks.get(_NAMESPACES, ()), namespace}
            )

    def _publish(self, commit: Commit) -> None:
        manifest = {
            "tables": {name: asdict(layout) for name, layout in commit.tables.items()},
            "marks": commit.marks,
        }
        if not self._pointers.create_text(
            _file_name(commit.version + 1), json.dumps(manifest)
        ):
            raise ConcurrentWriteError(
                f"another job changed {self.path} first; run again"
            )


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
