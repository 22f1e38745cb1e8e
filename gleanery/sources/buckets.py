"""Bucketed, sorted tables that support updates by key without a full shuffle or rewrite.

Rows are bucketed and sorted by a bigint key with Spark's `bucketBy` and `sortBy`. A join on that
key then reads each bucket in one task, and only the other side is shuffled.

Tables are also partitioned into *cells*, each holding the rows of one bucket within one key range. An update
rewrites only the cells containing its keys, and the store's pointer swaps them in. With sequential IDs, updates
mostly affect recent keys, so older key ranges stay untouched however large the table grows.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from gleanery.operators.tallies import QueryMetrics
from gleanery.schemas import INT, columns
from gleanery.sources.layout import Layout, create_external_table
from gleanery.sources.store import Commit

# Minimum number of buckets per table. Defaults to the number of cores.
BUCKETS_SETTING = "spark.gleanery.buckets"
# Key range width per bucket. This is roughly the maximum row count of a cell in a dense key range.
CELL_KEYS_SETTING = "spark.gleanery.cellKeys"

_CELL_COLUMN = "cell"
_DEFAULT_KEYS_PER_CELL = 1 << 18
# The bucket count doubles once the rows per bucket exceed this many full cells, up to Spark's default limit.
_CELLS_PER_BUCKET = 4
_MAX_BUCKETS = 100_000
# Additional key ranges wrap around to earlier cells, which bounds the file count for sparse keys.
_NUM_KEY_RANGES = 16


@dataclass(frozen=True)
class Bucketing:
    key: str
    buckets: int
    cell_keys: int

    def cell(self) -> Column:
        """Return the cell ID expression. The cell ID modulo the bucket count equals Spark's bucket ID."""
        key_range_sql = f"pmod(coalesce({self.key}, 0) DIV {self.buckets * self.cell_keys}, {_NUM_KEY_RANGES})"
        return expr(
            f"int({key_range_sql} * {self.buckets} + pmod(hash(bigint({self.key})), {self.buckets}))"
        )


class KeyedTable:
    """A table that is updated by `key` within an open commit. `rows` holds its row count.

    A table that was last written another way, or has outgrown its buckets, is rebucketed on the next update.
    That takes one full shuffle, so a growing table is shuffled only each time it doubles in size.
    """

    def __init__(
        self, commit: Commit, name: str, key: str, schema: StructType | None = None
    ):
        commit.require(name)
        self._commit = commit
        self._spark = commit.spark
        self.name = name
        self.key = key
        self._schema = schema or self._layout.columns
        metadata = self._layout.bucketing or {}
        get_conf = self._spark.conf.get
        self.rows = metadata["rows"] if metadata else commit.read(name).count()
        keys_per_cell = int(
            get_conf(CELL_KEYS_SETTING, None)
            or metadata.get("cell_keys", _DEFAULT_KEYS_PER_CELL)
        )
        num_buckets = max(
            int(get_conf(BUCKETS_SETTING, "0")), metadata.get("buckets", 0)
        )
        num_buckets = num_buckets or self._spark.sparkContext.defaultParallelism
        while (
            self.rows > num_buckets * keys_per_cell * _CELLS_PER_BUCKET
            and 2 * num_buckets <= _MAX_BUCKETS
        ):
            num_buckets *= 2
        self._bucketing = Bucketing(key, num_buckets, keys_per_cell)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Scan the table, pruned to the cells of the staged `keys_df`. The result may include other keys."""
        return self._split(keys_df)[0].scan(self._spark, self._schema)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the buckets. If it had more partitions, a join would shuffle the table instead."""
        return df.repartition(self._bucketing.buckets, self.key)

    def rewrite(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the cells affected by the staged `keys_df`, applying `transform` to their rows.

        For all other keys, `transform` must preserve existing rows and add none. Joining its input to an
        `aligned` DataFrame avoids shuffling that input. `rows` is updated from metrics observed during the write.
        """
        affected, unaffected = self._split(keys_df)
        if unaffected is None:
            return
        read_metrics = QueryMetrics(rows=lit(1))
        write_metrics = QueryMetrics(rows=lit(1))
        with self._by_bucket(affected) as existing_df:
            rewritten = self._write(
                write_metrics.watch(transform(read_metrics.watch(existing_df)))
            )
        self.rows += write_metrics["rows"] - read_metrics["rows"]
        bucketing = {**asdict(self._bucketing), "rows": self.rows}
        self._commit.tables[self.name] = replace(
            unaffected.extended(rewritten), bucketing=bucketing
        )

    def replace_keys(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Delete rows matching the staged `keys_df` and insert `updates_df`, which must contain only those keys."""

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                self.aligned(keys_df.select(self.key)).hint("merge"),
                self.key,
                "left_anti",
            )
            return unchanged_df.unionByName(self.aligned(updates_df))

        self.rewrite(keys_df, apply_updates)

    @property
    def _layout(self) -> Layout:
        return self._commit.tables[self.name]

    @property
    def _is_laid_out(self) -> bool:
        return asdict(self._bucketing).items() <= (self._layout.bucketing or {}).items()

    def _split(self, keys_df: DataFrame) -> tuple[Layout, Layout | None]:
        """Return the layouts affected and unaffected by the keys. The latter is None if no rewrite is needed."""
        if not self._is_laid_out:
            return self._layout, replace(self._layout, paths=[])
        affected_cells = {
            str(cell)
            for (cell,) in keys_df.select(self._bucketing.cell()).distinct().collect()
        }
        unaffected = self._layout.only(lambda cell: cell not in affected_cells)
        return self._layout.only(affected_cells.__contains__), (
            unaffected if affected_cells else None
        )

    @contextmanager
    def _by_bucket(self, layout: Layout) -> Iterator[DataFrame]:
        """Read `layout` with one task per bucket. Spark recognizes bucketing only through catalog metadata."""
        key = self.key
        num_buckets = self._bucketing.buckets
        if not (self._is_laid_out and layout.paths):
            yield self.aligned(layout.scan(self._spark, self._schema))
            return
        with _temporary_table_name(self._spark) as table:
            create_external_table(
                self._spark,
                table,
                columns(*self._schema, **{_CELL_COLUMN: INT}),
                f"{self._commit.store.path}/{self.name}",
                {
                    path: {_CELL_COLUMN: layout.partition_of(path)}
                    for path in layout.paths
                },
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS",
            )
            yield self._spark.table(table).drop(_CELL_COLUMN)

    def _write(self, df: DataFrame) -> Layout:
        folder = self._commit.new_folder(self.name)
        layout = Layout(self._schema.jsonValue(), _CELL_COLUMN)
        writer = df.select(
            *self._schema.names, self._bucketing.cell().alias(_CELL_COLUMN)
        ).write.partitionBy(_CELL_COLUMN)
        with _temporary_table_name(self._spark) as table:
            bucketed_writer = writer.bucketBy(self._bucketing.buckets, self.key).sortBy(
                self.key
            )
            bucketed_writer.saveAsTable(table, "parquet", path=folder.path)
        return replace(layout, paths=layout.leaves_of(folder)).only(
            lambda cell: cell is not None
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table from the catalog on exit."""
    name = f"gleanery_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
