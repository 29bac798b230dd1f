"""Weighted MinHash signatures and exact weighted Jaccard similarity over text shingles."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from layover.llm.arrays import hash_columns, sizes_to_offsets, concat_ranges, run_bounds
from layover.llm.words import split_words

TABLE_BITS = 13
SHINGLE_BATCH_SIZE = 512
# Lets a similarity exactly at the threshold match despite floating-point error.
ROUNDING_TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts, grouped by text and sorted by hash within each."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    in_order: np.ndarray  # hash of every shingle occurrence, in original text order


def shingle(texts: pa.Array, size: int) -> Shingles:
    """Split texts into shingles of ``size`` words. A shorter, non-empty text yields one shingle."""
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    n_shingles = np.minimum(n_words, np.maximum(n_words - size + 1, 1))
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], size), 0)
    hashes = hash_columns(padded[i : len(padded) - size + i] for i in range(size))
    hashes = hashes[
        concat_ranges(words.bounds[:-1] + size * np.arange(len(n_words)), n_shingles)
    ]
    offsets = sizes_to_offsets(n_shingles)
    in_order = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = np.zeros(len(hashes) + 1, bool)
    is_run_start[run_bounds(hashes)] = is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        run_starts.searchsorted(offsets),
        in_order,
    )


def smooth_document_frequencies(
    shingles: Shingles, doc_freqs: np.ndarray, radius: int
) -> np.ndarray:
    """Smooth document frequencies so that a small edit is no rarer than the surrounding text.

    Each frequency is raised to the maximum within ``radius`` shingles, but not above the lower
    median for its text. The interior of a longer rare passage keeps its frequencies.
    """
    hashes, counts, offsets, in_order = shingles
    smoothed = doc_freqs.copy()
    starts = sizes_to_offsets(counts)[offsets]
    n_shared = np.diff(sizes_to_offsets(counts * (doc_freqs > 1))[offsets])
    # Only texts with mostly shared shingles can change; the rest have a median frequency of 1.
    for i in np.flatnonzero(2 * n_shared > np.diff(starts)):
        span = slice(offsets[i], offsets[i + 1])
        indices = span.start + hashes[span].searchsorted(
            in_order[starts[i] : starts[i + 1]]
        )
        freqs = doc_freqs[indices]
        rolling_max = sliding_window_view(np.pad(freqs, radius), len(freqs)).max(axis=0)
        median = np.sort(freqs)[(len(freqs) - 1) // 2]
        np.maximum.at(smoothed, indices, np.minimum(rolling_max, median))
    return smoothed


def tf_idf(counts: np.ndarray, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Multiply each shingle's count in a text by its smoothed inverse document frequency."""
    return counts * (1 + np.log((1 + n_docs) / (1 + np.minimum(doc_freqs, n_docs))))


def generate_sampling_tables(n_samples: int, seed: int = 0) -> tuple[np.ndarray, ...]:
    """Generate random lookup tables for r, log c and beta, with rows indexed by shingle hash."""
    rng = np.random.default_rng(seed)
    shape = (1 << TABLE_BITS, n_samples)
    r = rng.gamma(2, size=shape)
    c = rng.gamma(2, size=shape)
    return tuple(
        table.astype(np.float32) for table in (r, np.log(c), rng.random(shape))
    )


def weighted_minhash(hashes: np.ndarray, weights: np.ndarray, tables) -> np.ndarray:
    """Compute a set's signature using improved consistent weighted sampling (Ioffe 2010).

    Returns one hash per sample. The probability that two sets collide on a sample equals their
    weighted Jaccard similarity.
    """
    samples = np.arange(tables[0].shape[1])
    min_log_a = np.full(len(samples), np.inf, np.float32)
    best_hashes = np.zeros(len(samples), np.uint64)
    best_t = np.zeros(len(samples), np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        batch = slice(start, start + SHINGLE_BATCH_SIZE)
        bit_fields = (hashes[batch].view(np.int64) >> TABLE_BITS * i for i in range(3))
        r, log_c, beta = (
            table[field % len(table)] for table, field in zip(tables, bit_fields)
        )
        t = np.floor(np.log(weights[batch]).astype(np.float32)[:, None] / r + beta)
        log_a = log_c - r * (t - beta + 1)
        best = log_a.argmin(axis=0)
        is_lower = log_a[best, samples] < min_log_a
        min_log_a[is_lower] = log_a[best, samples][is_lower]
        best_hashes[is_lower], best_t[is_lower] = (
            hashes[batch][best][is_lower],
            t[best, samples][is_lower],
        )
    return hash_columns([best_hashes, best_t])


class WeightedSets:
    """Non-empty weighted sets that store only the elements they may share with other sets.

    ``totals`` holds each set's full weight, and ``bands`` has one row of LSH bucket keys per set.
    """

    def __init__(self, elements, weights, sizes, totals: np.ndarray, bands: np.ndarray):
        distinct, self._elements = np.unique(elements, return_inverse=True)
        self._weights = weights
        self._sizes = sizes
        self._starts = sizes_to_offsets(sizes)[:-1]
        self._totals, self._bands = totals, bands
        # Split shared elements into frequent and infrequent. Within each group, the intersection
        # of two sets is bounded by the smaller of their total weights.
        doc_freqs = np.bincount(self._elements)[self._elements]
        is_frequent = 2 * doc_freqs > len(sizes)
        self._usual = np.add.reduceat(weights * is_frequent, self._starts)
        self._unusual = np.add.reduceat(
            weights * (~is_frequent & (doc_freqs > 1)), self._starts
        )
        self._scratch = np.zeros(len(distinct))

    def similarities(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity between the probe set and each candidate."""
        probe_span = slice(
            self._starts[probe], self._starts[probe] + self._sizes[probe]
        )
        indices = concat_ranges(self._starts[candidates], self._sizes[candidates])
        self._scratch[self._elements[probe_span]] = self._weights[probe_span]
        min_weights = np.minimum(
            self._scratch[self._elements[indices]], self._weights[indices]
        )
        self._scratch[self._elements[probe_span]] = 0
        intersection = np.add.reduceat(
            min_weights, sizes_to_offsets(self._sizes[candidates])[:-1]
        )
        return self._ratio(intersection, probe, candidates)

    def links(
        self, probes, labels: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges that link each probe to the similar sets in its buckets.

        Edges are pairs of component labels. Sets already in the same component are not compared.
        """
        labels, threshold = labels.copy(), threshold - ROUNDING_TOLERANCE
        for probe in probes:
            candidates = np.flatnonzero(labels != labels[probe])
            upper_bound = np.minimum(self._usual[probe], self._usual[candidates])
            upper_bound += np.minimum(self._unusual[probe], self._unusual[candidates])
            candidates = candidates[
                self._ratio(upper_bound, probe, candidates) >= threshold
            ]
            candidates = candidates[
                (self._bands[candidates] == self._bands[probe]).any(axis=1)
            ]
            if len(candidates):
                matched = np.unique(
                    labels[
                        candidates[self.similarities(probe, candidates) >= threshold]
                    ]
                )
                yield from ((label, labels[probe]) for label in matched)
                labels[np.isin(labels, matched)] = labels[probe]

    def _ratio(
        self, intersection: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return intersection / (
            self._totals[probe] + self._totals[candidates] - intersection
        )
