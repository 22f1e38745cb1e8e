"""Tests for upserts and deletes on keyed tables, using a dictionary as the reference model."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gleanery.sources.buckets import BUCKETS_SETTING, CELL_KEYS_SETTING, KeyedTable
from gleanery.sources.tables import superseded_folders
from tests.comparing import assert_rows_equal, normalized_rows

ROW_SCHEMA = pa.schema({"key": pa.int64(), "value": pa.string()})


@pytest.fixture(autouse=True)
def small_cells(configure):
    configure(BUCKETS_SETTING, 3)
    configure(CELL_KEYS_SETTING, 100)


@pytest.fixture
def rows(spark):
    return lambda pairs: spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(ROW_SCHEMA.names, p)) for p in pairs], ROW_SCHEMA
        )
    )


@pytest.fixture
def put(store, rows):
    """Return a function that replaces all rows for the given keys in table `t`."""

    def replace_values(values_by_key: dict[int, list[str]]) -> None:
        with store.commit() as commit:
            commit.create("t", rows([]).schema)
            updates_df = rows(
                (key, value)
                for key, values in values_by_key.items()
                for value in values
            )
            KeyedTable(commit, "t", "key").replace_keys(
                rows((key, None) for key in values_by_key), updates_df
            )

    return replace_values


def test_inserts_updates_and_deletes_match_reference_dict(spark, store, put):
    rng, expected, tables_before = Random(1), {}, spark.catalog.listTables()
    keys = [*range(-150, 600, 7), -(2**63), 2**63 - 1]
    for batch_id, count in enumerate((0, 60, 5, 0, len(keys))):
        changes = {
            key: [f"{batch_id}.{n}" for n in range(rng.randrange(3))]
            for key in rng.sample(keys, count)
        }
        put(changes)
        expected |= changes
        assert_rows_equal(
            normalized_rows(store.read("t")),
            [(key, value) for key, values in expected.items() for value in values],
        )
        assert store.snapshot().tables["t"].bucketing["rows"] == sum(
            map(len, expected.values())
        )
    put(dict.fromkeys(keys, []))
    assert store.read("t").isEmpty() and spark.catalog.listTables() == tables_before


def test_update_rewrites_only_affected_cells_sorted_by_key(store, put):
    put({key: ["old"] for key in range(899, -1, -1)})
    files_before = set(store.read("t").inputFiles())
    put({5: ["new"], 700: []})
    files_after = set(store.read("t").inputFiles())
    assert (len(files_before), len(files_before - files_after)) == (9, 2)
    assert len(superseded_folders(store)) == 2
    for file in Path(store.path.removeprefix("file:")).glob("t/*/*/*.parquet"):
        keys = pq.ParquetFile(file).read()["key"].to_pylist()
        assert keys == sorted(keys) and keys[-1] - keys[0] < 300


def test_table_is_rebucketed_after_append_or_bucket_count_change(
    store, rows, put, configure
):
    put({1: ["a"], 2: ["b"]})
    with store.commit() as commit:
        commit.append("t", rows([(3, "c"), (None, "no key")]))
    put({3: ["d"]})
    configure(BUCKETS_SETTING, 5)
    put({1: ["e"]})
    assert_rows_equal(
        normalized_rows(store.read("t")),
        [(1, "e"), (2, "b"), (3, "d"), (None, "no key")],
    )
    assert store.snapshot().tables["t"].bucketing == {
        "key": "key",
        "buckets": 5,
        "cell_keys": 100,
        "rows": 4,
    }


def test_bucket_count_doubles_as_table_grows(store, put):
    for keys, expected_buckets in (
        (range(1200), 3),
        ([1200], 3),
        (range(5000), 6),
        ([0], 24),
    ):
        put(dict.fromkeys(keys, ["value"]))
        assert store.snapshot().tables["t"].bucketing["buckets"] == expected_buckets
    assert sorted(key for key, _ in normalized_rows(store.read("t"))) == list(
        range(5000)
    )
