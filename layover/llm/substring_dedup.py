"""Exact substring deduplication by distributed suffix sorting.

Removes every fixed-length substring, or *window*, that also occurs in an earlier document.

Sorting all suffixes would shuffle dozens of times the corpus size, so two lossless filters run
first. Each window is represented by its *anchor* (minimizer), the suffix in it whose leading bytes
have the lowest hash. Equal windows have the same anchor at the same offset, and about ten adjacent
windows share one anchor. Anchors whose leading bytes are unique in the corpus are then dropped.

Each shard (``station``) sorts the remaining suffixes, partitions them by those leading bytes, and
sends them as front-coded runs to the shards that merge them. After the merge, equal windows fall in
one longest common prefix (LCP) interval, and all but those in the earliest document are reported
back as duplicates. To avoid skew from frequent passages, the windows around a hot anchor are sent
as separate suffixes partitioned by the whole window, and equal suffixes are combined at every hop.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.llm import corpus
from layover.llm.arrays import (
    BYTE_HASHES,
    to_byte_buffer,
    from_byte_buffer,
    hash_columns,
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
    run_bounds,
)
from layover.llm.corpus import MAX_RANK
from layover.llm.stations import (
    Census,
    Network,
    ShardingConfig,
    apply_per_shard,
    shard_documents,
    shuffle_to_shards,
    query_hash_counts,
)
from layover.llm.suffix_runs import (
    Suffixes,
    as_strings,
    common_prefix_lengths,
    encode_runs,
    merge_runs,
    covered_byte_mask,
)

MIN_BYTES = 50
HOT_KEY_THRESHOLD = 4096
# A hash collision during counting only causes an anchor to be shuffled unnecessarily.
EXTRA_HASH_BITS = 5
BATCH_BYTES = 1 << 16
SUFFIX_BATCH_SIZE = 1 << 18
# Sentinel ``verdict`` for duplicate windows. Any other value is the position of equal windows
# whose decision they inherit.
REPEATED = -1

# Each row is either a run for a shard or a decision for ``count`` windows starting at ``first``.
_RUN_SCHEMA = pa.schema(
    {"station": pa.int32(), "numbers": pa.binary(), "letters": pa.binary()}
)
_DECISION_SCHEMA = pa.schema(
    {
        "station": pa.int32(),
        "first": pa.int32(),
        "count": pa.int32(),
        "verdict": pa.int32(),
    }
)
_SHUFFLE_SCHEMA = pa.unify_schemas([_RUN_SCHEMA, _DECISION_SCHEMA])
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)
_POSITION_MASK = 0xFFFFFFFF
# Odd multiplier for the rolling hash: 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class _WindowLayout:
    length: int  # window length in bytes

    @property
    def anchor(self) -> int:
        """Number of leading bytes hashed to select an anchor; always a power of two."""
        return 1 << (2 * self.length // 3).bit_length() - 1

    @property
    def lead(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.length - self.anchor


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    config: ShardingConfig = ShardingConfig(),
    hot_count: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every ``min_bytes``-byte window that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes for each
    row. Text is processed as UTF-8 bytes, so a removal may split a character. Null text is treated
    as empty. Windows are matched against the original input and never cross document boundaries.
    Rows with the same id, including duplicate rows, are not deduplicated against each other; null
    ids compare equal and sort last. ``config`` and ``hot_count`` only affect work distribution.
    """
    if not 12 <= min_bytes <= 255:
        raise ValueError("min_bytes must be from 12 to 255")
    layout = _WindowLayout(min_bytes)
    sharded = shard_documents(docs, config)
    counter = Census.of(sharded, EXTRA_HASH_BITS)
    network = sharded.network

    responses = query_hash_counts(
        counter, sharded.rows, partial(_anchor_hashes, layout)
    )
    messages = apply_per_shard(
        partial(_build_initial_runs, layout, counter, hot_count),
        _SHUFFLE_SCHEMA,
        sharded.rows,
        responses,
    )
    for hop in range(1, network.hops + 1):
        messages = apply_per_shard(
            partial(_merge_hop, layout, network, hop),
            _SHUFFLE_SCHEMA,
            shuffle_to_shards(messages),
        )
    decisions = shuffle_to_shards(messages.select(_DECISION_SCHEMA.names))
    return apply_per_shard(
        partial(_remove_duplicate_spans, layout),
        _RESULT_SCHEMA,
        sharded.rows,
        decisions,
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes; return per-document stats and a kept-bytes checksum."""
    return remove_repeated_substrings(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


class _TextBuffer:
    """A shard's texts, concatenated in a deterministic order so positions match across stages."""

    def __init__(self, rows: pa.Table, layout: _WindowLayout):
        self.rows = rows.sort_by([("rank", "ascending"), ("digest", "ascending")])
        self.data, self.offsets = to_byte_buffer(self.rows["text"])
        self._shape = layout
        padded = np.pad(self.data, (layout.lead, layout.length))
        self.around = sliding_window_view(padded, layout.lead + layout.length)

    def string_starts(self, in_copies: bool) -> np.ndarray:
        """Return a mask of full-window starts in texts whose ``is_copy`` equals ``in_copies``."""
        sizes = np.diff(self.offsets)
        is_selected = self.rows["is_copy"].to_numpy() == in_copies
        n_windows = np.maximum(sizes - self._shape.length + 1, 0) * is_selected
        run_lengths = np.column_stack([n_windows, sizes - n_windows]).ravel()
        return np.repeat(np.tile([True, False], len(sizes)), run_lengths)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(positions, "right") - 1

    def hashes(self, positions: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the leading bytes of the suffix at each position."""
        lead = self._shape.lead
        anchor_bytes = self._shape.anchor
        words = (
            self.around[:, i : i + 8].view("<u8")
            for i in range(lead, lead + anchor_bytes, 8)
        )
        return hash_columns(word[positions, 0] for word in words)

    def anchors(self) -> np.ndarray:
        """Return a 3-row array: anchor position, first window start, consecutive window count."""
        is_start = self.string_starts(in_copies=False)
        batches = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(self.data), BATCH_BYTES):
            starts = np.flatnonzero(is_start[offset : offset + BATCH_BYTES])
            if len(starts):
                data = self.data[offset : offset + BATCH_BYTES + self._shape.length]
                minimizers = _find_minimizers(data, self._shape)[starts]
                bounds = run_bounds(minimizers)
                positions = offset + np.stack(
                    [minimizers[bounds[:-1]], starts[bounds[:-1]]]
                )
                batches.append(np.vstack([positions, np.diff(bounds)]))
        return np.concatenate(batches, axis=1)


def _find_minimizers(data: np.ndarray, layout: _WindowLayout) -> np.ndarray:
    """Return the position of the leftmost suffix with the lowest rolling hash in each window."""
    hashes = BYTE_HASHES.take(data)
    for span in (1 << bit for bit in range(layout.anchor.bit_length() - 1)):
        hashes = (
            hashes[:-span] * np.uint32(pow(_HASH_MULTIPLIER, span, 1 << 32))
            + hashes[span:]
        )
    keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = 1
    while width <= layout.lead:
        step = min(width, layout.lead + 1 - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys & (1 << 31) - 1


def _anchor_hashes(layout: _WindowLayout, rows: pa.Table) -> np.ndarray:
    texts = _TextBuffer(rows, layout)
    return texts.hashes(texts.anchors()[0])


def _build_initial_runs(
    layout: _WindowLayout,
    counter: Census,
    hot_count: int,
    station: int,
    rows: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    texts = _TextBuffer(rows, layout)
    anchors = texts.anchors()
    frequencies = counter.counts(texts.hashes(anchors[0]), responses)
    anchors = anchors[:, frequencies > 1]
    is_hot = frequencies[frequencies > 1] > hot_count
    messages = []
    for batch in iter_batch_slices(np.where(is_hot, anchors[2], 1), SUFFIX_BATCH_SIZE):
        regular = anchors[:, batch][:, ~is_hot[batch]]
        hot = anchors[:, batch][:, is_hot[batch]]
        hot_starts = concat_ranges(hot[1], hot[2])
        anchor, first, count = np.hstack(
            [regular, [hot_starts, hot_starts, np.ones_like(hot_starts)]]
        )
        hot_hashes = hash_columns(
            [texts.hashes(hot_starts), texts.hashes(hot_starts + layout.lead)]
        )
        targets = (
            np.concatenate([texts.hashes(regular[0]), hot_hashes])
            % counter.network.stations
        )
        context = texts.around[anchor] * covered_byte_mask(
            anchor - first, count, layout.lead, layout.length
        )
        suffixes = Suffixes(
            text=context[:, layout.lead :],
            before=context[:, : layout.lead],
            reach=anchor - first,
            count=count,
            first=station << 32 | first,
            rank=texts.rows["rank"].to_numpy()[texts.owner(first)],
            target=targets.astype(np.int64),
        )
        suffixes = suffixes.take(as_strings(suffixes.text).argsort())
        messages += _forward_runs(
            suffixes, common_prefix_lengths(suffixes.text), counter.network, station, 0
        )
    return _concat_messages(messages)


def _merge_hop(
    layout: _WindowLayout, network: Network, hop: int, station: int, messages: pa.Table
) -> pa.Table:
    """Merge incoming runs, then forward them or, after the last hop, mark duplicates."""
    is_run = pc.is_valid(messages["numbers"])
    runs = messages.filter(is_run)
    outgoing = [messages.filter(pc.invert(is_run))]
    if len(runs):
        payloads = runs["numbers"].to_pylist(), runs["letters"].to_pylist()
        suffixes, lcps = merge_runs(*payloads, layout.lead, layout.length)
        if hop < network.hops:
            outgoing += _forward_runs(suffixes, lcps, network, station, hop)
        else:
            outgoing.append(_mark_duplicates(suffixes, lcps))
    return _concat_messages(outgoing)


def _forward_runs(
    suffixes: Suffixes, lcps: np.ndarray, network: Network, station: int, hop: int
) -> Iterator[pa.Table]:
    """Yield decisions for suffixes that can be deduplicated locally, then runs for the next hop."""
    equals_prev = lcps == suffixes.text.shape[1]
    rows = np.flatnonzero(equals_prev | np.roll(equals_prev, -1))
    dedup_keys = np.column_stack(
        [column[rows].astype(np.uint8) for column in suffixes[:4]]
    )
    _, group_ids = np.unique(as_strings(dedup_keys), return_inverse=True)
    order = np.lexsort((suffixes.first[rows], suffixes.rank[rows], group_ids))
    rows, group_ids = rows[order], group_ids[order]
    canonical = rows[group_ids.searchsorted(group_ids)]
    is_later = suffixes.rank[rows] > suffixes.rank[canonical]
    is_same_shard = suffixes.first[rows] >> 32 == suffixes.first[canonical] >> 32
    is_pruned = is_later | (is_same_shard & (rows != canonical))
    decisions = np.where(is_later, REPEATED, suffixes.first[canonical] & _POSITION_MASK)
    yield _build_decisions(
        suffixes.first[rows[is_pruned]],
        suffixes.count[rows[is_pruned]],
        decisions[is_pruned],
    )

    remaining = suffixes.take(np.delete(np.arange(len(lcps)), rows[is_pruned]))
    runs = encode_runs(remaining, network.next_stop(station, remaining.target, hop))
    yield pa.table([list(column) for column in zip(*runs)], schema=_RUN_SCHEMA)


def _mark_duplicates(suffixes: Suffixes, lcps: np.ndarray) -> pa.Table:
    """Find duplicate windows in sorted suffixes, processing one anchor offset at a time."""
    n_suffixes = len(lcps)
    lead = suffixes.before.shape[1]
    length = suffixes.text.shape[1]
    reversed_left = suffixes.before[:, ::-1]
    left_order = as_strings(reversed_left).argsort()
    left_lcps = common_prefix_lengths(reversed_left[left_order])
    inverse_order = left_order.argsort()
    is_duplicate = np.zeros((n_suffixes, lead + 3), np.int8)
    for offset in range(lead + 1):
        rows = np.flatnonzero(
            (offset <= suffixes.reach) & (offset > suffixes.reach - suffixes.count)
        )
        right_group = np.cumsum(lcps < length - offset)[rows]
        left_group = np.cumsum(left_lcps < offset)[inverse_order[rows]]
        keys, window_ids = np.unique(
            right_group * (n_suffixes + 1) + left_group, return_inverse=True
        )
        min_rank = np.full(len(keys), MAX_RANK)
        np.minimum.at(min_rank, window_ids, suffixes.rank[rows])
        is_duplicate[rows, 1 + lead - offset] = (
            suffixes.rank[rows] > min_rank[window_ids]
        )
    row, column = np.nonzero(np.diff(is_duplicate, axis=1))
    first = suffixes.first[row[::2]] + suffixes.reach[row[::2]] - lead + column[::2]
    return _build_decisions(
        first, column[1::2] - column[::2], np.full(len(first), REPEATED)
    )


def _build_decisions(
    first: np.ndarray, count: np.ndarray, decision: np.ndarray
) -> pa.Table:
    return pa.table(
        [first >> 32, first & _POSITION_MASK, count, decision], schema=_DECISION_SCHEMA
    )


def _concat_messages(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(
        [_SHUFFLE_SCHEMA.empty_table(), *tables], promote_options="default"
    )


def _remove_duplicate_spans(
    layout: _WindowLayout, _: int, rows: pa.Table, decisions: pa.Table
) -> pa.Table:
    texts = _TextBuffer(rows, layout)
    first, count, decision = (
        decisions[name].to_numpy() for name in ("first", "count", "verdict")
    )
    is_duplicate = texts.string_starts(in_copies=True)
    is_final = decision == REPEATED
    is_duplicate[concat_ranges(first[is_final], count[is_final])] = True
    dependents = concat_ranges(first[~is_final], count[~is_final])
    canonical = concat_ranges(decision[~is_final], count[~is_final])
    while (is_duplicate[canonical] > is_duplicate[dependents]).any():
        is_duplicate[dependents] |= is_duplicate[canonical]

    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] - 1 + layout.length
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (np.diff(texts.owner(starts)) > 0)
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    kept_bytes = texts.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    bounds = starts.searchsorted(texts.offsets)
    doc_starts = texts.offsets[texts.owner(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    columns = [
        texts.rows["doc_id"],
        np.diff(texts.offsets),
        pa.ListArray.from_arrays(bounds, spans),
        from_byte_buffer(
            kept_bytes, texts.offsets - sizes_to_offsets(ends - starts)[bounds]
        ),
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)
