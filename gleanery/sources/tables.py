"""Read landing tables with their declared schemas and initialize them in a store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from gleanery.errors import MissingTableError
from gleanery.schemas import TABLES
from gleanery.session import scratch_folder
from gleanery.sources.filesystem import Folder
from gleanery.sources.store import Commit, Snapshot, Store

# Partition column of each date-partitioned table.
PARTITION_COLUMNS = {"raw_pages": "crawl_date", "api_responses": "sync_date"}

# These tables track what has been loaded into a landing table, so they must be copied with it.
_COMPANION_TABLES = {"raw_pages": ("archived_crawls",)}


def read_table(
    spark: SparkSession, folder: str, name: str, since: date | None = None
) -> DataFrame:
    """Read table `name` from a directory that is either a store or contains `<name>.parquet`.

    `since` filters out earlier pages or responses, with partition pruning on date-partitioned tables.
    """
    schema = TABLES[name]
    snapshot = Store(spark, folder).snapshot()
    if snapshot.version:
        df = snapshot.read(name, schema)
    else:
        df = (
            spark.read.schema(schema)
            .parquet(_parquet_path(spark, folder, name))
            .select(*schema.names)
        )
    return (
        df.where(to_date(PARTITION_COLUMNS.get(name, "fetched_at")) >= since)
        if since
        else df
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def ensure_table(commit: Commit, name: str) -> bool:
    """Create an empty landing table with its declared schema if missing. Return whether it was created."""
    return commit.create(name, TABLES[name], PARTITION_COLUMNS.get(name))


def get_max_id(snapshot: Snapshot, name: str, column: str = "id") -> int:
    """Return the highest value a sequential ID column has held, with a minimum of 0.

    The high-water mark is saved in `marks` so that later calls can skip older rows using Parquet statistics.
    """
    mark_key = f"highest_id.{name}"
    last_max = snapshot.marks.get(mark_key, 0)
    snapshot.marks[mark_key] = (
        snapshot.read(name).where(col(column) > last_max).agg(F.max(column)).first()[0]
        or last_max
    )
    return snapshot.marks[mark_key]


def superseded_folders(store: Store, *names: str) -> list[str]:
    """List directories the store wrote but no longer references, for the given tables (default: all).

    No job deletes them. They are safe to delete once no job is running and no reader holds an older snapshot.
    """
    active_paths = {
        path for layout in store.snapshot().tables.values() for path in layout.paths
    }
    active_parents = {path.rpartition("/")[0] for path in active_paths}
    root = Folder(store.spark, store.path)
    candidates = []
    for write_dir in (
        path for name in names or ["*"] for path in root.paths(f"{name}/write=*")
    ):
        candidates += (
            Folder(store.spark, write_dir).paths("*=*")
            if write_dir in active_parents
            else [write_dir]
        )
    return sorted(set(candidates) - active_paths)


def copy_tables(folder: str, store: Store, *names: str) -> None:
    """Shallow-clone the given tables from `folder` into `store`, skipping any that already exist.

    Data files are shared with the source, so nothing is rewritten.
    """
    source = Store(store.spark, folder).snapshot()
    with store.commit() as commit:
        for name in (name for name in names if not commit.has(name)):
            if source.version:
                source.require(name)
                for source_table in (
                    name,
                    *filter(source.has, _COMPANION_TABLES.get(name, ())),
                ):
                    commit.tables.setdefault(source_table, source.tables[source_table])
            else:
                ensure_table(commit, name)
                commit.adopt(name, _parquet_path(store.spark, folder, name))


def _parquet_path(spark: SparkSession, folder: str, name: str) -> str:
    if not Folder(spark, folder).has(f"{name}.parquet"):
        raise MissingTableError(f"{folder} has no table {name}")
    return f"{folder}/{name}.parquet"


def create_scratch_store(spark: SparkSession, folder: str, *names: str) -> Store:
    """Clone the given tables into a scratch store so that a job can run without modifying the originals."""
    store = Store(spark, scratch_folder(spark, "store"))
    copy_tables(folder, store, *names)
    return store
