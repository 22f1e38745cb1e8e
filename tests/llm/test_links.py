from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import links, parcels
from gleanery.llm.windows import OCCURRENCE_DTYPE

IDS = st.sampled_from([-(2**63), -1, 0, 5, 2**63 - 1])
SMALL_INTS = st.integers(0, 3)


def sent(uses: list[tuple]) -> pa.Table:
    records = np.array(uses, OCCURRENCE_DTYPE)
    batch = pa.record_batch({name: records[name] for name in OCCURRENCE_DTYPE.names})
    return pa.Table.from_batches(links._route_occurrences(iter, 3, [batch]))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(IDS, SMALL_INTS, SMALL_INTS, SMALL_INTS, SMALL_INTS, IDS),
        min_size=1,
        max_size=20,
    )
)
def test_links_to_first_occurrence_of_each_key_across_buckets(uses):
    by_key = defaultdict(list)
    buckets = defaultdict(list)
    expected = []
    for record in sorted(uses, key=lambda record: record[-1]):
        by_key[record[0]].append(record)
        buckets[record[-1] % 3].append(record)
    for group in by_key.values():
        first = min((record[-1], record[1]) for record in group)
        min_votes = min(record[4] for record in group)
        for _, pos, before, after, _, doc_id in group:
            if len(group) > 2 or (doc_id, pos) > first:
                expected.append(
                    (doc_id, pos, before, after, *first, min_votes, len(group) > 2)
                )

    routed = pa.concat_tables(map(sent, buckets.values()))
    resolved = pa.Table.from_batches(
        links._resolve_sources(routed.filter(routed["leads"]))
    )
    followers = routed.filter(pc.invert(routed["leads"])).drop_columns("lot")
    actual = links._build_links(pa.concat_tables([resolved, followers]))
    assert sorted(zip(*actual.to_pydict().values())) == sorted(expected)


def test_hot_key_emits_one_leader_per_bucket():
    routed = sent([(7, 0, 0, 45, 1, doc_id) for doc_id in range(5000)])
    (leaders,) = routed["records"].filter(routed["leads"]).to_pylist()
    assert np.frombuffer(leaders, links._COUNTED_OCCURRENCE_DTYPE).tolist() == [
        (7, 0, 0, 45, 1, 0, 3)
    ]
    assert max(map(len, routed["records"].to_pylist())) < 4096


def test_bucket_count_scales_with_table_size_despite_few_shuffle_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    dfs = (
        spark.range(num_rows).selectExpr("repeat('x', 1 << 20) AS text")
        for num_rows in (100, 1000)
    )
    small_table_buckets, large_table_buckets = map(parcels.addresses_for, dfs)
    assert small_table_buckets >= 25 and large_table_buckets >= 9 * small_table_buckets
