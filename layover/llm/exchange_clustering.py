"""Exchange clustering: assign units to classes to maximise a class bigram model's likelihood.

Each unit moves to the class with the largest likelihood gain (Martin, Liermann and Ney 1998).
The sparse bigram counts and class assignments stay distributed, in shards whose number grows with
the corpus. In each iteration, every shard updates half of its units while holding all others
fixed, and the class counts are then recomputed (Uszkoreit and Brants 2008). A shard receives only
the classes of its own units and their neighbours. Unit 0 is the boundary between texts and the
only member of class 0.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from layover.llm.arrays import (
    pack,
    iter_batch_slices,
    run_bounds,
    iter_run_slices,
    unpack,
)
from layover.llm.corpus import shuffle_partitions
from layover.storage.scratch import store

BOUNDARY = 0
MIN_SHARDS = 64
SHARD_TOKENS = 1 << 21
SHARDS_PER_TASK = 12
# Rare units are updated in batches, capped at this many units and about this fraction of tokens.
BATCH_UNITS, BATCH_SHARE = 256, 1 / 4096

# ``cells`` holds the sparse successor (if ``follows``) or predecessor counts of a shard's units.
CELL_SCHEMA = pa.schema(
    {"shard": pa.int32(), "follows": pa.bool_(), "cells": pa.binary()}
)
# Each shard indexes its units and their neighbours in order of owning shard; its own start at
# ``first``. ``routes`` lists which of its own units each shard references.
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "first": pa.int64(),
        "followers": pa.binary(),
        "leaders": pa.binary(),
        "routes": pa.binary(),
    }
)
# The ``classes`` of the units owned by ``owner`` and referenced by ``shard``.
_CLASS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "owner": pa.int32(), "classes": pa.binary()}
)


class Sharding(NamedTuple):
    """Modulo partitioning of units: each is owned by shard ``unit % n_shards``."""

    n_units: int
    n_shards: int

    @classmethod
    def of(cls, n_units: int, n_tokens: int) -> "Sharding":
        """Create a sharding with enough shards for the bigrams of ``n_tokens`` tokens."""
        return cls(n_units, max(MIN_SHARDS, -(-n_tokens // SHARD_TOKENS)))

    @property
    def size(self) -> int:
        """The maximum number of units per shard."""
        return -(-self.n_units // self.n_shards)

    def slots(self, units: np.ndarray) -> np.ndarray:
        """Map unit ids to slot indices that sort by shard."""
        return units % self.n_shards * self.size + units // self.n_shards


def count_block_bigrams(units: np.ndarray, sharding: Sharding) -> pa.RecordBatch:
    """Count a unit stream's bigrams as ``CELL_SCHEMA`` rows. Each text must end with unit 0."""
    bigram_keys = sharding.slots(np.roll(units, 1)) * sharding.n_units + units
    return _split_by_shard(*np.unique(bigram_keys, return_counts=True), True, sharding)


def sum_bigrams(blocks: DataFrame, sharding: Sharding) -> DataFrame:
    """Aggregate bigram counts into shards in two stages: by salted key, then by shard."""
    n_units, size = sharding.n_units, sharding.size

    def sum_and_transpose(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (shard, _), (cells, counts) in _sum_batches(batches).items():
            yield pa.record_batch(
                [[shard], [True], [_pack_counts(cells, counts)]], schema=CELL_SCHEMA
            )
            predecessors, successors = np.divmod(cells, n_units)
            bigram_keys = (
                sharding.slots(successors) * n_units
                + predecessors * sharding.n_shards
                + shard
            )
            order = np.argsort(bigram_keys)
            yield _split_by_shard(bigram_keys[order], counts[order], False, sharding)

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _sum_batches(batches)
        shard, _ = next(iter(sums))
        cells, counts = map(np.concatenate, zip(sums[shard, True], sums[shard, False]))
        units = cells // n_units
        neighbour_slots = sharding.slots(cells % n_units)
        owned_slots = shard * size + np.arange(size)
        referenced_slots, indices = np.unique(
            np.append(neighbour_slots, owned_slots), return_inverse=True
        )
        cells, split_at = units * len(referenced_slots) + indices[:-size], [
            len(sums[shard, True][0])
        ]
        packed = [
            [_pack_counts(*edges)]
            for edges in zip(np.split(cells, split_at), np.split(counts, split_at))
        ]
        # Adjacency is symmetric, so a unit is referenced by the shards that own its neighbours.
        routes = np.sort(np.append(neighbour_slots // size * size + units, owned_slots))
        routes = pack(np.diff(routes[run_bounds(routes)[:-1]], prepend=0))
        yield pa.record_batch(
            [[shard], [indices[-size]], *packed, [routes]], schema=_SHARD_SCHEMA
        )

    n_salts = -(-shuffle_partitions(blocks.sparkSession) // sharding.n_shards)
    return (
        blocks.withColumn("salt", F.pmod(F.hash("cells"), F.lit(n_salts)))
        .groupBy("shard", "salt")
        .applyInArrow(sum_and_transpose, from_arrow_schema(CELL_SCHEMA))
        .groupBy("shard")
        .applyInArrow(build_shard, from_arrow_schema(_SHARD_SCHEMA))
    )


def initial_classes(units: np.ndarray, n_classes: int) -> np.ndarray:
    """Return each unit's initial class. Units that never occur keep this class."""
    return np.where(units == BOUNDARY, BOUNDARY, 1 + units % n_classes)


def exchange_classes(
    shards: DataFrame, sharding: Sharding, n_classes: int, iterations: int
) -> tuple[DataFrame, np.ndarray]:
    """Run exchange clustering and return each ``unit``'s ``class`` and the class bigram counts.

    The result comes from the highest-likelihood iteration. Units that never occur may be omitted.
    """

    def get_unit_ids(row):
        return np.arange(sharding.size) * sharding.n_shards + row["shard"]

    def init_classes(batches):
        for row in _rows(batches):
            yield from _route_classes(
                row, initial_classes(get_unit_ids(row), n_classes)
            ).to_batches()

    def explode_classes(batches):
        for row in _rows(batches):
            columns = [get_unit_ids(row), unpack(row["classes"], 1)[0]]
            yield pa.record_batch(columns, names=["unit", "class"])

    # Partition and persist the counts once, so each iteration shuffles only class assignments.
    shards = (
        _repartition_by_shard(shards, sharding)
        .sortWithinPartitions("shard")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        classes = shards.select("shard", "routes").mapInArrow(
            init_classes, from_arrow_schema(_CLASS_SCHEMA)
        )
        classes = store(classes, "classes")
        history = [
            (classes, _count_class_bigrams(shards, sharding, classes, n_classes + 1))
        ]
        for iteration in range(iterations):
            classes = store(
                _run_exchange_step(shards, sharding, *history[-1], iteration), "classes"
            )
            history.append(
                (
                    classes,
                    _count_class_bigrams(shards, sharding, classes, n_classes + 1),
                )
            )
    finally:
        shards.unpersist()
    classes, pairs = max(history, key=lambda state: log_likelihood(state[1]))
    units = classes.where("shard = owner").mapInArrow(
        explode_classes, "unit long, class long"
    )
    return units.where(F.col("unit") < sharding.n_units), pairs


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return float(_x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum())


def move_gains(
    pairs: np.ndarray,
    current_classes: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of moving each unit to each class, with all others fixed.

    ``after`` and ``before`` count each unit's successors and predecessors by class, excluding the
    unit itself. ``self_loops`` counts how often it follows itself.
    """
    is_current = current_classes[:, None] == np.arange(len(pairs))
    self_loops = self_loops[:, None]
    diagonal = pairs.diagonal()
    class_totals = pairs.sum(axis=1)
    token_counts = after.sum(axis=1, keepdims=True) + self_loops
    within_class = after + before + self_loops
    current_row = pairs[current_classes] - after
    current_column = pairs.T[current_classes] - before
    gains = _x_log_x_delta(current_column, after[is_current, None]) + _x_log_x_delta(
        current_row, before[is_current, None]
    )

    after = after * ~is_current
    before = before * ~is_current
    gains += _off_diagonal_delta(pairs.T, after) + _off_diagonal_delta(pairs, before)
    gains += _x_log_x_delta(diagonal, within_class) - 2 * _x_log_x_delta(
        class_totals, token_counts
    )
    removal_delta = _x_log_x_delta(
        diagonal[current_classes], -within_class[is_current]
    ) - 2 * _x_log_x_delta(class_totals[current_classes], -token_counts[:, 0])
    for remaining, counts in ((current_row, after), (current_column, before)):
        nonzero = counts.nonzero()
        removal_delta -= np.bincount(
            nonzero[0],
            _x_log_x_delta(remaining[nonzero], counts[nonzero]),
            len(current_classes),
        )
    return np.where(is_current, 0, gains + removal_delta[:, None])


def _off_diagonal_delta(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the off-diagonal x log x change from adding each row of ``counts`` to each column."""
    unit, neighbour_class = counts.nonzero()
    keys = counts[unit, neighbour_class].astype(np.int64) * len(pairs) + neighbour_class
    keys, inverse = np.unique(keys, return_inverse=True)
    increments, neighbour_class = np.divmod(keys, len(pairs))
    deltas = _x_log_x_delta(pairs[neighbour_class], increments[:, None])
    deltas[np.arange(len(keys)), neighbour_class] = 0
    totals = np.zeros(counts.shape)
    starts = run_bounds(unit)[:-1]
    totals[unit[starts]] = np.add.reduceat(deltas[inverse], starts)
    return totals


def _run_exchange_step(
    shards: DataFrame,
    sharding: Sharding,
    classes: DataFrame,
    pairs: np.ndarray,
    iteration: int,
) -> DataFrame:
    def exchange(row, local_classes):
        return _route_classes(
            row,
            _exchange_shard(
                row, local_classes, pairs.astype(float), sharding.size, iteration
            ),
        )

    return _map_shards(exchange, _CLASS_SCHEMA, shards, sharding, classes)


def _exchange_shard(
    row: dict, classes: np.ndarray, pairs: np.ndarray, size: int, iteration: int
) -> np.ndarray:
    """Return new classes for a shard's own units, given the ``classes`` of all referenced units."""
    width, first = len(pairs), row["first"]
    active_units = first + np.arange(iteration % 2, size, 2)

    def unpack_active_edges(packed):
        cells, counts = _unpack_counts(packed)
        units, neighbours = np.divmod(cells, len(classes))
        is_active = units & 1 == iteration % 2
        return units[is_active] >> 1, neighbours[is_active], counts[is_active]

    def slice_edges(edges, batch):
        units, neighbours, counts = edges
        span = slice(*units.searchsorted([batch.start, batch.stop]))
        return units[span] - batch.start, neighbours[span], counts[span]

    def sum_by_class(rows, neighbours, counts, height):
        totals = np.bincount(rows * width + classes[neighbours], counts, height * width)
        return totals.reshape(height, width)

    def count_moved_bigrams(units, moved, successors, predecessors):
        rows, neighbours, counts = (
            column[moved[successors[0]]] for column in successors
        )
        outgoing = sum_by_class(classes[units[rows]], neighbours, counts, width)
        rows, neighbours, counts = (
            column[moved[predecessors[0]]] for column in predecessors
        )
        # Avoid double counting: bigrams of two moved units are already among the successors.
        counts = counts * ~np.isin(neighbours, units[moved])
        return (
            outgoing + sum_by_class(classes[units[rows]], neighbours, counts, width).T
        )

    adjacency = unpack_active_edges(row["followers"]), unpack_active_edges(
        row["leaders"]
    )
    token_shares = (
        np.bincount(adjacency[0][0], adjacency[0][2], len(active_units)) / pairs.sum()
    )
    weights = 1 + (token_shares / BATCH_SHARE * BATCH_UNITS).astype(np.int64)
    for batch in iter_batch_slices(weights, BATCH_UNITS):
        units, batch_edges = active_units[batch], [
            slice_edges(edges, batch) for edges in adjacency
        ]
        after, before = (
            sum_by_class(
                rows, neighbours, counts * (neighbours != units[rows]), len(units)
            )
            for rows, neighbours, counts in batch_edges
        )
        token_counts = np.bincount(batch_edges[0][0], batch_edges[0][2], len(units))
        gains = move_gains(
            pairs, classes[units], after, before, token_counts - after.sum(axis=1)
        )[:, 1:]
        moved = (gains.max(axis=1) > 0) & (classes[units] != BOUNDARY)
        pairs -= count_moved_bigrams(units, moved, *batch_edges)
        classes[units[moved]] = 1 + gains[moved].argmax(axis=1)
        pairs += count_moved_bigrams(units, moved, *batch_edges)
    return classes[first : first + size]


def _count_class_bigrams(
    shards: DataFrame, sharding: Sharding, classes: DataFrame, width: int
) -> np.ndarray:
    def count_shard_bigrams(row, local_classes):
        cells, counts = _unpack_counts(row["followers"])
        units, neighbours = np.divmod(cells, len(local_classes))
        totals = np.bincount(
            local_classes[row["first"] + units] * width + local_classes[neighbours],
            counts,
            width**2,
        )
        return pa.table({"pairs": [pack(totals)]})

    schema = pa.schema({"pairs": pa.binary()})
    partial_counts = _map_shards(
        count_shard_bigrams, schema, shards.drop("leaders", "routes"), sharding, classes
    ).collect()
    total = sum(
        (unpack(part.pairs, 1)[0] for part in partial_counts),
        np.zeros(width * width, np.int64),
    )
    return total.reshape(width, width)


def _map_shards(
    func, schema: pa.Schema, shards: DataFrame, sharding: Sharding, classes: DataFrame
) -> DataFrame:
    """Call ``func`` with each shard and the classes of the units it references."""

    def apply_to_shard(shard, routed_classes):
        parts = routed_classes.sort_by("owner")["classes"].to_pylist()
        return func(
            shard.to_pylist()[0], np.concatenate([unpack(part, 1)[0] for part in parts])
        )

    groups = shards.groupBy("shard").cogroup(
        _repartition_by_shard(classes, sharding).groupBy("shard")
    )
    return groups.applyInArrow(apply_to_shard, from_arrow_schema(schema))


def _repartition_by_shard(rows: DataFrame, sharding: Sharding) -> DataFrame:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionById(
        max(parallelism, sharding.n_shards // SHARDS_PER_TASK), F.col("shard")
    )


def _route_classes(row: dict, classes: np.ndarray) -> pa.Table:
    """Route the ``classes`` of a shard's own units to each shard that references them."""
    shards, units = np.divmod(np.cumsum(unpack(row["routes"], 1)[0]), len(classes))
    slices = list(iter_run_slices(shards))
    packed = [pack(classes[units[part]]) for part in slices]
    columns = [
        [shards[part.start] for part in slices],
        [row["shard"]] * len(slices),
        packed,
    ]
    return pa.table(columns, schema=_CLASS_SCHEMA)


def _split_by_shard(
    numbers: np.ndarray, counts: np.ndarray, follows: bool, sharding: Sharding
):
    shards, cells = np.divmod(numbers, sharding.size * sharding.n_units)
    slices = list(iter_run_slices(shards))
    packed = [_pack_counts(cells[part], counts[part]) for part in slices]
    columns = [[shards[part.start] for part in slices], [follows] * len(slices), packed]
    return pa.record_batch(columns, schema=CELL_SCHEMA)


def _sum_batches(batches: Iterable[pa.RecordBatch]) -> dict:
    buffers = defaultdict(list)
    n_unmerged = defaultdict(int)
    for row in _rows(batches):
        key = row["shard"], row["follows"]
        buffers[key].append(_unpack_counts(row["cells"]))
        n_unmerged[key] += len(buffers[key][-1][0])
        if n_unmerged[key] > SHARD_TOKENS:
            buffers[key], n_unmerged[key] = [_merge_counts(buffers[key])], 0
    return {key: _merge_counts(buffer) for key, buffer in buffers.items()}


def _merge_counts(partial_counts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(cells, kind="stable")
    starts = run_bounds(cells[order])[:-1]
    return cells[order[starts]], np.add.reduceat(counts[order], starts)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _pack_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    return pack(np.diff(cells, prepend=0), counts)


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = unpack(packed, 2)
    return np.cumsum(deltas), counts


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
