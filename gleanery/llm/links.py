"""Link each occurrence of a key to its first in the corpus, then merge each document's links into candidates.

1. Each task processes chunks of whole documents (the `lot` column). Within a chunk, a key's first occurrence is
   its *leader* and the rest are *followers*.
2. Leaders are shuffled by key to resolve the global first occurrence, then routed back to their chunks unless the
   key occurs only once. This limits skew: a key shared by a million documents sends its task one record per chunk.
3. Followers inherit the source resolved for their leader.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gleanery.llm import batches as flat
from gleanery.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    addresses_for,
    shuffle_and_map,
    pack_shuffle_blocks,
)
from gleanery.llm.windows import (
    CANDIDATE_SCHEMA,
    OCCURRENCE_DTYPE,
    SimilarityConfig,
    join_intervals,
)
from gleanery.session import stage

OccurrenceExtractor = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# A key with this many occurrences is hot. Higher counts are treated the same, so `uses` is capped here.
_HOT_KEY_THRESHOLD = 3
_OCCURRENCES_PER_CHUNK = 1 << 18
# A leader holds the total `uses` and minimum `votes` of the occurrences it represents.
_COUNTED_OCCURRENCE_DTYPE = np.dtype([*OCCURRENCE_DTYPE.descr, ("uses", "i1")])
_RESOLVED_OCCURRENCE_DTYPE = np.dtype(
    [("use", _COUNTED_OCCURRENCE_DTYPE), ("source_id", "<i8"), ("source_at", "<i4")]
)


def generate_candidates(
    df: DataFrame, uses_in: OccurrenceExtractor, likeness: SimilarityConfig
) -> DataFrame:
    """Build `CANDIDATE_SCHEMA` rows from key occurrences. Each `doc_id`'s rows must be contiguous in one partition."""
    route = partial(_route_occurrences, uses_in, addresses_for(df))
    # Stage the result: a retried task may receive its rows in a different order and produce different chunks.
    occurrences_df = stage(
        df.mapInArrow(route, f"{SHUFFLE_BLOCK_SCHEMA}, leads boolean, lot long")
    )
    resolved_df = shuffle_and_map(
        occurrences_df.where("leads"),
        _resolve_sources,
        f"{SHUFFLE_BLOCK_SCHEMA}, leads boolean",
    )
    combined_df = resolved_df.union(occurrences_df.where(~col("leads")).drop("lot"))
    return shuffle_and_map(
        combined_df, partial(_links_to_candidates, likeness), CANDIDATE_SCHEMA
    )


class _KeyIndex:
    """An index of occurrences sorted by key hash, with the sort permutation in `order` and the distinct `hashes`.

    In sorted order, `numbers` holds each occurrence's key id and `firsts` the index of each key's first occurrence.
    """

    def __init__(self, uses: np.ndarray):
        hashes = flat.splitmix64(uses["key"].astype(np.uint64))
        self.order = np.argsort(hashes)
        self.uses, hashes = uses.take(self.order), hashes[self.order]
        is_run_start = flat.run_start_mask(hashes)
        self.hashes = hashes[is_run_start]
        self.numbers = np.cumsum(is_run_start) - 1

        first_indices = np.arange(len(uses))
        for name in ("doc_id", "at"):
            values = self.uses[name][first_indices]
            key_ids = self.numbers[first_indices]
            first_indices = first_indices[
                values == self._least(values, key_ids)[key_ids]
            ]
        self.firsts = first_indices[flat.run_start_mask(self.numbers[first_indices])]
        self.leaders = self.uses.take(self.firsts)
        self.leaders["votes"] = self._least(self.uses["votes"], self.numbers)
        self.leaders["uses"] = np.minimum(
            np.bincount(self.numbers, self.uses["uses"]), _HOT_KEY_THRESHOLD
        )

    def _least(self, values: np.ndarray, key_ids: np.ndarray) -> np.ndarray:
        min_per_key = np.full(
            len(self.hashes), np.iinfo(values.dtype).max, values.dtype
        )
        np.minimum.at(min_per_key, key_ids, values)
        return min_per_key


def _chunk_occurrences(
    uses_in: OccurrenceExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    extracted = (
        list(uses_in(table.combine_chunks().to_batches()))
        for table in flat.rebatch_by_key(batches, "doc_id")
    )
    for chunk in flat.coalesce_batches(
        map(pa.concat_batches, extracted), _OCCURRENCES_PER_CHUNK
    ):
        occurrences = np.empty(len(chunk), _COUNTED_OCCURRENCE_DTYPE)
        for name in OCCURRENCE_DTYPE.names:
            occurrences[name] = chunk[name].to_numpy()
        occurrences["uses"] = 1
        yield occurrences


def _route_occurrences(
    uses_in: OccurrenceExtractor, addresses: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route leaders by key hash and followers by chunk id (`lot`), which is the chunk's first `doc_id`."""
    for occurrences in _chunk_occurrences(uses_in, batches):
        index = _KeyIndex(occurrences)
        chunk_id = occurrences["doc_id"][0]
        followers = index.uses.take(
            np.delete(np.arange(len(occurrences)), index.firsts)
        )
        yield _add_constant_columns(
            pack_shuffle_blocks(index.leaders, (index.hashes >> 32) * addresses >> 32),
            leads=True,
            lot=chunk_id,
        )
        yield _add_constant_columns(
            pack_shuffle_blocks(followers, np.full(len(followers), chunk_id)),
            leads=False,
            lot=chunk_id,
        )


def _resolve_sources(leaders: pa.Table) -> Iterator[pa.RecordBatch]:
    occurrences, bounds = flat.unpack_binary_array(
        leaders["records"], _COUNTED_OCCURRENCE_DTYPE
    )
    index = _KeyIndex(occurrences)
    chunk_ids = np.repeat(leaders["lot"].to_numpy(), np.diff(bounds))[index.order]
    repeated_indices = np.flatnonzero(index.leaders["uses"][index.numbers] > 1)
    repeated_indices = repeated_indices[np.argsort(chunk_ids[repeated_indices])]
    resolved = np.empty(len(repeated_indices), _RESOLVED_OCCURRENCE_DTYPE)
    sources = index.leaders.take(index.numbers[repeated_indices])
    resolved["use"], resolved["source_id"], resolved["source_at"] = (
        index.uses.take(repeated_indices),
        sources["doc_id"],
        sources["at"],
    )
    for name in ("uses", "votes"):
        resolved["use"][name] = sources[name]
    yield _add_constant_columns(
        pack_shuffle_blocks(resolved, chunk_ids[repeated_indices]), leads=True
    )


def _links_to_candidates(
    likeness: SimilarityConfig, lots: pa.Table
) -> Iterator[pa.RecordBatch]:
    if links := _build_links(lots):
        yield from join_intervals(likeness, links)


def _build_links(lots: pa.Table) -> pa.Table:
    """Return occurrences of repeated keys, sorted by document, with each key's source and minimum `votes`.

    `source_id` and `source_at` locate the first occurrence, which is itself kept only for hot keys (`is_crowded`).
    """
    resolved, _ = flat.unpack_binary_array(
        lots["records"].filter(lots["leads"]), _RESOLVED_OCCURRENCE_DTYPE
    )
    followers, _ = flat.unpack_binary_array(
        lots["records"].filter(pc.invert(lots["leads"])), _COUNTED_OCCURRENCE_DTYPE
    )
    leader_indices = pc.index_in(
        pa.array(followers["key"]), pa.array(resolved["use"]["key"])
    ).to_numpy()
    columns = {
        name: np.append(resolved["use"][name], followers[name])
        for name in ("doc_id", "at", "before", "after")
    }
    resolved = resolved.take(np.append(np.arange(len(resolved)), leader_indices))
    columns |= {name: resolved[name] for name in ("source_id", "source_at")}
    columns |= {
        "votes": resolved["use"]["votes"],
        "is_crowded": resolved["use"]["uses"] == _HOT_KEY_THRESHOLD,
    }
    is_after_source = (columns["doc_id"] > columns["source_id"]) | (
        columns["at"] > columns["source_at"]
    )
    return (
        pa.table(columns)
        .filter(is_after_source | columns["is_crowded"])
        .sort_by("doc_id")
    )


def _add_constant_columns(batch: pa.RecordBatch, **constants: int) -> pa.RecordBatch:
    columns = [
        *batch.columns,
        *(np.full(len(batch), value) for value in constants.values()),
    ]
    return pa.record_batch(columns, names=[*batch.schema.names, *constants])
