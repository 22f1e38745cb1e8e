"""Tests for store commits, snapshots and scratch space."""

from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from gleanery import cli, session
from gleanery.errors import ConcurrentWriteError, MissingTableError
from gleanery.sources.store import Store
from gleanery.sources.tables import (
    copy_tables,
    get_max_id,
    read_table,
    superseded_folders,
)
from tests.builders import day
from tests.comparing import assert_rows_equal, normalized_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_interrupted_commit_leaves_store_unchanged(spark, store):
    with store.commit() as commit:
        commit.append("a", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace("a", spark.range(5, 6))
        commit.append("b", spark.range(1))
        assert ids(commit.read("a")) == [5]
        raise KeyboardInterrupt
    reopened_store = Store(spark, store.path)
    assert ids(reopened_store.read("a")) == [0, 1]
    with pytest.raises(MissingTableError):
        reopened_store.read("b")


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, store):
    with store.commit() as commit:
        commit.append("a", spark.range(2))
    original_df = store.read("a")
    with store.commit() as commit:
        commit.replace("a", original_df.withColumn("id", col("id") + 10))
    assert (ids(original_df), ids(store.read("a"))) == ([0, 1], [10, 11])


def test_later_concurrent_commit_is_rejected_atomically(spark, store):
    other_store = Store(spark, store.path)
    with pytest.raises(
        ConcurrentWriteError
    ), store.commit() as outer, other_store.commit() as inner:
        outer.append("a", spark.range(7, 8))
        outer.append("b", spark.range(1))
        inner.append("a", spark.range(9, 10))
    assert ids(store.read("a")) == [9] and not store.snapshot().has("b")


def test_snapshot_reflects_latest_commit(spark, store):
    for commit_number in range(1, 21):
        with store.commit() as commit:
            commit.marks["number"] = commit_number
        assert Store(spark, store.path).snapshot().marks == {"number": commit_number}


def test_max_id_never_decreases(spark, store):
    for write_method, row_count, expected_max_id in (
        ("append", 0, 0),
        ("append", 5, 4),
        ("append", 9, 8),
        ("replace", 2, 8),
    ):
        with store.commit() as commit:
            getattr(commit, write_method)("a", spark.range(row_count))
        with store.commit() as commit:
            assert get_max_id(commit, "a") == expected_max_id


def test_commit_tracks_directories_rather_than_files(spark, store):
    with store.commit() as commit:
        commit.append("a", spark.range(0, 40, numPartitions=4))
        commit.append("b", spark.range(3))
        commit.forget("b")
    assert [len(layout.paths) for layout in store.snapshot().tables.values()] == [1]
    assert ids(store.read("a")) == list(range(40))


def test_compaction_preserves_rows_and_superseded_directories(spark, store):
    for start in (0, 10):
        with store.commit() as commit:
            commit.append("a", spark.range(start, start + 10, numPartitions=3))
    cli.compact_tables(store, ["a"])
    assert (
        ids(store.read("a")) == list(range(20))
        and len(store.read("a").inputFiles()) == 1
    )
    assert [
        Path(path.removeprefix("file:")).is_dir() for path in superseded_folders(store)
    ] == [True] * 2


def test_copied_store_is_independent_and_supports_date_filter(
    spark, frame, store_with, tmp_path
):
    pages = [(n, day(n), "url", "html") for n in range(4)]
    source_store = store_with(raw_pages=pages[:2])
    target_store = Store(spark, str(tmp_path / "copy"))
    with source_store.commit() as commit:
        commit.append("raw_pages", frame("raw_pages", pages[2:3]))
    copy_tables(source_store.path, target_store, "raw_pages")
    with target_store.commit() as commit:
        commit.append("raw_pages", frame("raw_pages", pages[3:]))
    assert_rows_equal(
        normalized_rows(
            read_table(spark, target_store.path, "raw_pages", since=day(1))
        ),
        pages[1:],
    )
    assert_rows_equal(
        normalized_rows(read_table(spark, source_store.path, "raw_pages")), pages[:3]
    )


def test_scratch_space_uses_shared_checkpoint_directory(spark):
    (file,) = session.stage(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_short_lived_scratch_removes_only_files_staged_in_its_scope(spark):
    def stage_file() -> Path:
        return Path(
            session.stage(spark.range(1, numPartitions=1))
            .inputFiles()[0]
            .removeprefix("file:")
        )

    existing_file = stage_file()
    with session.short_lived_scratch(spark):
        scoped_files = [stage_file(), *session.run_concurrently(spark, stage_file)]
        assert all(file.exists() for file in scoped_files)
    assert [file.exists() for file in (existing_file, *scoped_files, stage_file())] == [
        True,
        False,
        False,
        True,
    ]


def test_stage_result_keeps_result_and_removes_intermediate_files(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = session.stage(spark.range(3, numPartitions=1))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.where("id > 0")

    assert ids(session.stage_result(spark, build_result)) == [1, 2]
    assert not Path(intermediate_files[0].removeprefix("file:")).exists()


def test_config_default_spans_overlapping_contexts_and_respects_explicit_value(
    spark, configure
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as stack:
        with session.setting_default(spark, config_key, "3"):
            stack.enter_context(session.setting_default(spark, config_key, "3"))
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key, None) is None
    configure(config_key, 5)
    with session.setting_default(spark, config_key, "3"):
        assert spark.conf.get(config_key) == "5"
