from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from gleanery.llm import batches
from gleanery.llm.corpus import prepare_for_python_tasks

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
COUNTS_SCHEMA = pa.schema({"key": pa.int64(), "uses": pa.int64()})


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=8), max_size=12), st.integers(1, 30)
)
def test_sum_by_key_preserves_totals_for_any_limit(key_batches, limit):
    counts = (
        pa.record_batch([keys, [2] * len(keys)], schema=COUNTS_SCHEMA)
        for keys in key_batches
    )
    rows = [
        row for batch in batches.sum_by_key(counts, limit) for row in batch.to_pylist()
    ]
    totals = Counter()
    for row in rows:
        totals[row["key"]] += row["uses"]
    assert totals == Counter(key for keys in key_batches for key in 2 * keys)
    assert len(rows) == len(totals) or 2 * len(totals) > limit


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=40).map(sorted), st.integers(1, 7))
def test_rebatch_by_key_keeps_groups_intact_with_bounded_buffering(keys, batch_size):
    input_batches = pa.table([keys, keys], schema=COUNTS_SCHEMA).to_batches(batch_size)
    tables = [
        table["key"].to_pylist()
        for table in batches.rebatch_by_key(input_batches, "key")
    ]
    assert [key for table in tables for key in table] == keys
    assert sum(len(set(table)) for table in tables) == len(set(keys))
    assert all(len(table) <= table.count(table[0]) + batch_size for table in tables)


def test_python_tasks_receive_all_rows_in_size_limited_batches(spark):
    def measure_batches(input_batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in input_batches
        )

    texts_df = (
        spark.newSession()
        .range(0, 200, 1, 1)
        .select(repeat(lit("word "), 20_000).alias("text"))
    )
    batch_stats = (
        prepare_for_python_tasks(texts_df)
        .mapInArrow(measure_batches, "rows long, size long")
        .collect()
    )
    assert (
        sum(batch.rows for batch in batch_stats) == 200
        and max(batch.size for batch in batch_stats) < 5 << 20
    )


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_CONF, "16m")
    prepare_for_python_tasks(session.range(1))
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == "16m"
