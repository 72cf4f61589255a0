"""Distributed aggregation that gives each corpus block the global counts of its n-grams.

Each block partitions its distinct n-grams and their counts by hash range and sends one packed row
per shard. The shard sums the counts and responds with the totals in request order.

With an all-to-all exchange, rows would get sparser as the corpus grows, and the shard that owns a
frequent n-gram would receive a request from every block. Shards are therefore arranged in tiers.
Each shard serves a bounded group of senders and forwards its partial sums to the next tier, using
the same request format as a block. Each tier has fewer groups and narrower hash ranges than the
previous one, and the last tier has a single group covering the whole corpus.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from haulyard.llm.arrays import RaggedArray, run_start_mask, sort_with_indices
from haulyard.llm.corpus import group_round_robin
from haulyard.llm.varints import pack, pack_fixed, unpack, unpack_fixed

# With a trillion distinct n-grams, about one in 70,000 collides and shares its counts with another.
HASH_BITS = 56

REQUEST_SCHEMA = "sender int, shard int, ngrams binary, counts binary"
_RESPONSE_SCHEMA = "sender int, shard int, totals binary"
# Each n-gram has two counts: one over the target documents and one over all documents.
_N_COUNTS = 2


class Tier:
    """A tier of shards serving `n_groups` sender groups, numbered by group and then hash range."""

    def __init__(self, n_groups: int, n_ranges: int, senders_per_group: int):
        self.n_shards = n_groups * n_ranges
        self._n_ranges = n_ranges
        self._senders_per_group = senders_per_group
        self._range_size = -(-(1 << HASH_BITS) // n_ranges)
        self._offset_bytes = -(-(self._range_size - 1).bit_length() // 8)

    def requests(self, sender: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack sorted hashes, as range offsets, and their counts into one request per shard."""
        range_ids = hashes // self._range_size
        run_starts = np.flatnonzero(run_start_mask(range_ids))
        lengths = np.diff(run_starts, append=len(range_ids))
        offsets = hashes - range_ids * self._range_size
        first_shard = sender // self._senders_per_group * self._n_ranges
        return pa.table(
            {
                "sender": np.full(len(run_starts), sender, np.int32),
                "shard": (first_shard + range_ids[run_starts]).astype(np.int32),
                "ngrams": pack_fixed(RaggedArray(offsets, lengths), self._offset_bytes),
                "counts": pack(RaggedArray(counts.ravel(), _N_COUNTS * lengths)),
            }
        )

    def asked_hashes(self, requests: pa.Table) -> RaggedArray:
        """Decode the n-gram hashes in each request to a single shard."""
        hashes = unpack_fixed(requests["ngrams"], self._offset_bytes)
        hashes.values += (
            requests["shard"][0].as_py() % self._n_ranges * self._range_size
        )
        return hashes


def plan_tiers(n_blocks: int, shards_per_block: int, fan_in: int) -> list[Tier]:
    """Plan the fewest tiers that limit each shard to roughly `fan_in` senders."""
    n_tiers = next(n for n in count(1) if fan_in**n >= n_blocks)
    tiers, n_groups, n_ranges = [], n_blocks, 1
    for remaining_tiers in range(n_tiers, 0, -1):
        merge_factor = math.ceil(n_groups ** (1 / remaining_tiers))
        n_senders = merge_factor * n_ranges
        n_groups = -(-n_groups // merge_factor)
        n_ranges = n_senders * (1 if tiers else shards_per_block)
        tiers.append(Tier(n_groups, n_ranges, n_senders))
    return tiers


def resolve_requests(requests: DataFrame, tiers: list[Tier]) -> DataFrame:
    """Return one response per first-tier request, with the global `totals` of its n-grams."""
    tier, *upper_tiers = tiers
    requests_by_shard = group_round_robin(requests, "shard", tier.n_shards)

    def respond_with_sums(shard_requests: pa.Table) -> pa.Table:
        shard = _Shard(tier, shard_requests)
        return shard.answers(shard.sums())

    def forward_requests(shard_requests: pa.Table) -> pa.Table:
        shard = _Shard(tier, shard_requests)
        return upper_tiers[0].requests(
            shard_requests["shard"][0].as_py(), shard.hashes, shard.sums()
        )

    def relay_responses(
        shard_requests: pa.Table, shard_responses: pa.Table
    ) -> pa.Table:
        return _Shard(tier, shard_requests).answers(read_totals(shard_responses))

    if not upper_tiers:
        return requests_by_shard.applyInArrow(respond_with_sums, _RESPONSE_SCHEMA)
    responses = resolve_requests(
        requests_by_shard.applyInArrow(forward_requests, REQUEST_SCHEMA), upper_tiers
    )
    cogrouped = requests_by_shard.cogroup(
        group_round_robin(responses, "sender", tier.n_shards)
    )
    return cogrouped.applyInArrow(relay_responses, _RESPONSE_SCHEMA)


def read_totals(responses: pa.Table) -> np.ndarray:
    """Decode all responses to one sender into a row of totals per hash, in ascending hash order."""
    return unpack(responses.sort_by("shard")["totals"]).values.reshape(-1, _N_COUNTS)


class _Shard:
    """Aggregates the requests to one shard over their distinct n-gram `hashes`."""

    def __init__(self, tier: Tier, requests: pa.Table):
        requested_hashes = tier.asked_hashes(requests)
        sorted_hashes, sort_indices = sort_with_indices(requested_hashes.values)
        is_run_start = run_start_mask(sorted_hashes)
        self.hashes = sorted_hashes.compress(is_run_start)
        self._codes = np.empty_like(sort_indices)
        self._codes[sort_indices] = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._asked = requests
        self._lengths = requested_hashes.lengths

    def sums(self) -> np.ndarray:
        counts = unpack(self._asked["counts"]).values.reshape(-1, _N_COUNTS)
        sums = np.zeros((len(self.hashes), _N_COUNTS), np.uint64)
        for sum_column, count_column in zip(sums.T, counts.T):
            np.add.at(sum_column, self._codes, count_column)
        return sums

    def answers(self, totals: np.ndarray) -> pa.Table:
        packed = pack(
            RaggedArray(
                totals.take(self._codes, axis=0).ravel(), _N_COUNTS * self._lengths
            )
        )
        return self._asked.select(["sender", "shard"]).append_column("totals", packed)
