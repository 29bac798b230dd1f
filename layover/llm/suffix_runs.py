"""Front coding and k-way merging of sorted suffix runs.

The merge uses longest common prefix (LCP) lengths to avoid comparing known prefixes again. See
Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020. Suffixes are sorted
only up to the deduplication window length and are stored as rows of a byte matrix.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard

from layover.llm.arrays import (
    sizes_to_offsets,
    pack,
    run_bounds,
    iter_run_slices,
    unpack,
)


class Suffixes(NamedTuple):
    """Suffixes, each representing ``count`` overlapping windows that start at or just before it."""

    text: (
        np.ndarray
    )  # bytes from the suffix start to the end of its last window, zero-padded
    before: (
        np.ndarray
    )  # bytes from the first window up to the suffix, left-padded with zeros
    reach: np.ndarray  # byte offset of the suffix within its first window
    count: np.ndarray
    first: np.ndarray  # address of the first window: shard id << 32 | position
    rank: np.ndarray  # rank of the source document
    target: np.ndarray  # shard that performs the final merge

    def take(self, indices) -> "Suffixes":
        return Suffixes(*(column[indices] for column in self))


def covered_byte_mask(
    reach: np.ndarray, count: np.ndarray, lead: int, length: int
) -> np.ndarray:
    """Return a mask of the offsets in ``[-lead, length)`` covered by each suffix's windows."""
    offsets = np.arange(-lead, length, dtype=np.int16)
    ends = (length - reach + count - 1).astype(np.int16)
    return (offsets >= -reach.astype(np.int16)[:, None]) & (offsets < ends[:, None])


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """Return the rows of a byte matrix as fixed-width strings that sort lexicographically."""
    return np.ascontiguousarray(matrix, np.uint8).view(f"S{matrix.shape[1]}").ravel()


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row, or 0 for the first row."""
    differs = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    differs[1:, :-1] = matrix[1:] != matrix[:-1]
    return differs.argmax(axis=1)


def encode_runs(
    suffixes: Suffixes, next_shards: np.ndarray
) -> list[tuple[int, bytes, bytes]]:
    """Front-code sorted suffixes into one (shard, packed header, compressed text) run per shard."""
    order = np.argsort(next_shards, kind="stable")
    suffixes, next_shards = suffixes.take(order), next_shards[order]
    lcps = common_prefix_lengths(suffixes.text)
    lcps[run_bounds(next_shards)[:-1]] = 0
    lead = suffixes.before.shape[1]
    length = suffixes.text.shape[1]
    mask = _encoded_byte_mask(lcps, suffixes.reach, suffixes.count, lead, length)
    encoded_bytes = np.hstack([suffixes.before, suffixes.text])[mask]
    offsets = sizes_to_offsets(np.count_nonzero(mask, axis=1))
    return [
        (
            next_shards[run.start],
            pack(lcps[run], *(column[run] for column in suffixes[2:])),
            zstandard.compress(
                encoded_bytes[offsets[run.start] : offsets[run.stop]], 1
            ),
        )
        for run in iter_run_slices(next_shards)
    ]


def merge_runs(
    packed_headers: Sequence[bytes],
    compressed_texts: Sequence[bytes],
    lead: int,
    length: int,
) -> tuple[Suffixes, np.ndarray]:
    """Decode and merge one or more runs, returning the sorted suffixes and their LCP array."""
    headers = [unpack(packed, len(Suffixes._fields) - 1) for packed in packed_headers]
    lcps, reach, count, *other_fields = np.concatenate(headers, axis=1)
    matrix = np.zeros((len(lcps), lead + length), np.uint8)
    encoded_bytes = np.frombuffer(
        b"".join(map(zstandard.decompress, compressed_texts)), np.uint8
    )
    matrix[_encoded_byte_mask(lcps, reach, count, lead, length)] = encoded_bytes
    text = matrix[:, lead:]
    rows = np.arange(len(lcps))
    for column in range(lcps.max()):
        text[:, column] = text[np.maximum.accumulate(rows * (lcps <= column)), column]

    bounds = sizes_to_offsets([header.shape[1] for header in headers]).tolist()
    strings = np.ascontiguousarray(text).view(f"V{length}").ravel().tolist()
    order, merged_lcps = loser_tree_merge(strings, lcps.tolist(), bounds)
    suffixes = Suffixes(text, matrix[:, :lead], reach, count, *other_fields)
    return suffixes.take(np.array(order)), np.array(merged_lcps)


def loser_tree_merge(
    strings: Sequence[bytes], lcps: Sequence[int], bounds: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge sorted, non-empty runs of equal-length strings, delimited by ``bounds``.

    ``lcps`` holds each string's LCP length with its predecessor in the run. Returns the merged
    order and its LCP array. Each tree node stores the LCP length of its loser with the winner.
    The string with the longer LCP wins without a byte comparison; ties are broken by comparing
    the bytes after the common prefix.
    """
    n_runs, length = len(bounds) - 1, len(strings[0])
    # Placeholders win every comparison, so inserting each run's first string evicts one of them.
    placeholder, exhausted = length + 1, -1
    losers = [0] * n_runs
    loser_lcps = [placeholder] * n_runs
    heads = list(bounds[:-1])
    order = []
    merged_lcps = []
    pending_runs = iter(range(n_runs))
    run, lcp = next(pending_runs), 0
    while True:
        node = (n_runs + run) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                run, losers[node], lcp, loser_lcps[node] = (
                    losers[node],
                    run,
                    other_lcp,
                    lcp,
                )
            elif other_lcp == lcp and 0 <= lcp < length:
                current = strings[heads[run]]
                other = strings[heads[losers[node]]]
                pos = lcp
                if current[pos] == other[pos] and current[pos:] == other[pos:]:
                    pos = length
                else:
                    while current[pos] == other[pos]:
                        pos += 1
                    if other[pos] < current[pos]:
                        run, losers[node] = losers[node], run
                loser_lcps[node] = pos
            node >>= 1
        if lcp == exhausted:
            return order, merged_lcps
        if lcp == placeholder:
            run, lcp = next(pending_runs), 0
            continue
        order.append(heads[run])
        merged_lcps.append(lcp)
        heads[run] = head = heads[run] + 1
        lcp = lcps[head] if head < bounds[run + 1] else exhausted


def _encoded_byte_mask(lcps, reach, count, lead: int, length: int) -> np.ndarray:
    mask = covered_byte_mask(reach, count, lead, length)
    mask[:, lead:] &= (
        np.arange(length, dtype=np.int16) >= lcps.astype(np.int16)[:, None]
    )
    return mask
