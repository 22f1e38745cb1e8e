import random
from itertools import product

import numpy as np
import pytest

from gleanery.llm import queries, simhash
from tests.llm import plain
from tests.llm.conftest import collect_by_id
from tests.plain.basics import group_by


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_simhash_groups_match_all_pairs_reference(result_of, corpus):
    fingerprints = {
        doc_id: plain.compute_simhash(text) for doc_id, text in corpus.texts.items()
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in plain.find_connected_components(
            fingerprints
        ).items()
    }
    assert (
        collect_by_id(
            result_of(queries.simhash_groups, corpus), "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize(("parts", "edges_per_task"), [(2, 1 << 20), (4, 50)])
def test_components_match_reference_for_chains_dense_clusters_and_shared_prefixes(
    table, monkeypatch, configure, parts, edges_per_task
):
    monkeypatch.setattr(simhash, "_EDGES_PER_TASK", edges_per_task)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(parts)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    values = [rng.getrandbits(64)]
    for step in range(60):
        values.append(flip_random_bits(values[-1], 5 if step % 6 == 0 else 4))
    values += [flip_random_bits(centre, rng.randint(0, 5)) for _ in range(700)]
    values += [
        centre >> 24 << 24 ^ 0xFF << 50 | rng.getrandbits(24) for _ in range(300)
    ] + [0, 0, 2**64 - 1]
    fingerprints = dict(enumerate(map(signed, rng.sample(values, len(values)))))
    result_df = simhash.group_fingerprints(
        table(fingerprints.items(), "doc_id fingerprint"), parts=parts
    )
    assert collect_by_id(result_df, "component_id") == {
        doc_id: (component_id,)
        for doc_id, component_id in plain.find_connected_components(
            fingerprints
        ).items()
    }


def test_threshold_allocation_has_minimum_cost_under_pigeonhole_constraint():
    costs = np.cumsum(np.random.default_rng(1).random((3, 50, 6)) ** 4, axis=2)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for row, thresholds in enumerate(simhash.allocate_thresholds(list(costs))):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), row, allocation].sum(),
        )


def test_correlated_bits_are_assigned_to_same_partition(table):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in (3, 20, 41, 62))
    rows = [
        (
            signed(
                rng.getrandbits(64) & ~correlated_mask
                | correlated_mask * rng.getrandbits(1)
            ),
        )
        for _ in range(500)
    ]
    bit_partitions = simhash.partition_correlated_bits(
        table(rows, "fingerprint"), 500, 4
    )
    assert sorted(sum(bit_partitions, [])) == list(range(64)) and {
        3,
        20,
        41,
        62,
    } <= set(bit_partitions[0])


def test_skewed_bucket_splits_into_bounded_tiles_covering_each_pair_once(table):
    rows = [(7, n, n, n >= 300) for n in range(500)] + [
        (8, n, n, True) for n in range(100)
    ]
    tiled_rows = simhash._tile_buckets(
        table(rows, "bucket fingerprint first is_probe"), size=50
    ).collect()
    tiles = [
        [row.first for row in group]
        for group in group_by(tiled_rows, lambda row: row.tile).values()
    ]
    candidate_pairs = [
        (entry, probe)
        for tile in tiles
        for entry, probe in product(tile, tile)
        if entry < 300 <= probe
    ]
    assert (
        sorted(candidate_pairs) == list(product(range(300), range(300, 500)))
        and max(map(len, tiles)) < 150
    )
