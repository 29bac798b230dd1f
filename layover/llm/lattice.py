"""Vectorized segmentation lattices for splitting words into the pieces of a subword vocabulary.

Each word is split into parts short enough that their probabilities cannot underflow. A piece
belongs to the part where it starts and may extend into the next, so each part has a few possible
entry and exit offsets. A transfer matrix maps those entries to those exits, and the product of a
word's matrices gives the exact sum over all segmentations, even for a whole text without spaces.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from layover.llm.arrays import (
    to_byte_buffer,
    parent_indices,
    concat_ranges,
    iter_run_slices,
)
from layover.llm.words import text_portions

# No piece may be longer than a part.
PART_BYTES = 32
LATTICE_BYTES = 2 << 20
_END_SENTINEL = 256


def build_trie(pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each trie node's child per byte (0 if none) and the piece ending there (-1 if none)."""
    prefixes = sorted(
        {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
    )
    node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
    children = np.zeros(
        (len(node_ids), _END_SENTINEL + 1), np.min_scalar_type(len(node_ids))
    )
    for prefix in prefixes[1:]:
        children[node_ids[prefix[:-1]], prefix[-1]] = node_ids[prefix]
    node_to_piece = np.full(len(node_ids), -1)
    node_to_piece[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
    return children, node_to_piece


def iter_lattices(
    words: pa.Array, children: np.ndarray, node_to_piece: np.ndarray
) -> Iterator[tuple[np.ndarray, "Lattice"]]:
    """Yield ``(word indices, lattice)`` for size-bounded batches of ``words``.

    Single-part words are batched separately because they don't need a pass per entry offset.
    """
    is_long = pc.binary_length(words).to_numpy() >= PART_BYTES
    for indices in (np.flatnonzero(~is_long), np.flatnonzero(is_long)):
        word_group = words.take(indices)
        for batch in text_portions(word_group, LATTICE_BYTES):
            yield indices[batch], Lattice(word_group[batch], children, node_to_piece)


class Lattice:
    """All matches of a trie's pieces in a batch of words, each word prefixed with a space."""

    def __init__(
        self, words: pa.Array, children: np.ndarray, node_to_piece: np.ndarray
    ):
        data, offsets = to_byte_buffer(pc.binary_join_element_wise("", words, " "))
        n_parts = -(-np.diff(offsets) // PART_BYTES)
        self.word = parent_indices(n_parts)
        part_index = concat_ranges(0, n_parts)
        order = part_index.argsort(kind="stable")
        self.first_parts, *self.later_parts = (
            order[run] for run in iter_run_slices(part_index[order])
        )
        starts = offsets[self.word] + PART_BYTES * part_index
        scan_sizes = np.minimum(offsets[self.word + 1] - starts, 2 * PART_BYTES - 1)
        self.sizes = np.minimum(scan_sizes, PART_BYTES)
        symbols = np.full(
            (scan_sizes.max() + 1, len(self.word)), _END_SENTINEL, np.int16
        )
        symbols[concat_ranges(0, scan_sizes), parent_indices(scan_sizes)] = data[
            concat_ranges(starts, scan_sizes)
        ]

        self.edges = []  # (start, end, parts, piece_ids), sorted by start
        for start in range(self.sizes.max()):
            parts = np.flatnonzero(self.sizes > start)
            nodes = np.zeros(len(parts), np.int64)
            for end in range(start + 1, len(symbols)):
                nodes = children.take(
                    nodes * children.shape[1] + symbols[end - 1].take(parts)
                )
                active = np.flatnonzero(nodes > 0)
                if not len(active):
                    break
                parts = parts.take(active)
                nodes = nodes.take(active).astype(np.int64)
                piece_ids = node_to_piece.take(nodes)
                matched = np.flatnonzero(piece_ids >= 0)
                if len(matched):
                    self.edges.append(
                        (start, end, parts.take(matched), piece_ids.take(matched))
                    )
        self.width = (
            max(PART_BYTES, *(end for _, end, _, _ in self.edges)) - PART_BYTES + 1
        )
        self.exits = (
            self.sizes[:, None] + np.arange(self.width),
            np.arange(len(self.word))[:, None],
        )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all segmentations."""
        _, scales = self._chain(self._transfers(probabilities))
        return np.add.reduceat(np.log(scales), self.first_parts)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting every segmentation by its posterior."""
        transfers = self._transfers(probabilities)
        entry_probs, scales = self._chain(transfers)
        exit_weights = np.zeros_like(entry_probs)
        exit_weights[:, 0] = word_counts[self.word] / scales
        for parts in reversed(self.later_parts):
            beta = np.einsum("pex,px->pe", transfers[parts], exit_weights[parts])
            exit_weights[parts - 1] = (
                np.where(entry_probs[parts] > 0, beta, 0) / scales[parts - 1, None]
            )

        forward = self._forward(probabilities, entry_probs)
        backward = np.zeros_like(forward)
        backward[self.exits] = exit_weights
        counts = np.zeros(len(probabilities))
        for start, end, parts, piece_ids in reversed(self.edges):
            suffix_weights = probabilities.take(piece_ids) * backward[end].take(parts)
            np.add.at(backward[start], parts, suffix_weights)
            np.add.at(counts, piece_ids, forward[start].take(parts) * suffix_weights)
        return counts

    def _transfers(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each part's transfer matrix of entry-to-exit probabilities."""
        transfers = np.empty((len(self.word), self.width, self.width))
        for entry, one_hot in enumerate(np.eye(self.width)):
            transfers[:, entry] = self._forward(probabilities, one_hot[None])[
                self.exits
            ]
        return transfers

    def _chain(self, transfers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each part's entry distribution and its factor of the word's probability."""
        entry_probs = np.zeros((len(self.word), self.width))
        entry_probs[self.first_parts, 0] = 1
        for parts in self.later_parts:
            alpha = np.einsum(
                "pe,pex->px", entry_probs[parts - 1], transfers[parts - 1]
            )
            entry_probs[parts] = alpha / alpha.sum(axis=1, keepdims=True)
        return entry_probs, np.einsum("pe,pex->p", entry_probs, transfers)

    def _forward(
        self, probabilities: np.ndarray, entry_probs: np.ndarray
    ) -> np.ndarray:
        forward = np.zeros((self.sizes.max() + self.width, len(self.word)))
        forward[: self.width] = entry_probs.T
        for start, end, parts, piece_ids in self.edges:
            np.add.at(
                forward[end],
                parts,
                forward[start].take(parts) * probabilities.take(piece_ids),
            )
        return forward
