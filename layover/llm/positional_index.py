"""Positional inverted index and phrase search over a corpus.

The index is partitioned by document, as in a search engine: a *segment* holds a few megabytes of
text, numbers its words consecutively, and has one posting list per term. This keeps posting lists
short even for the most frequent terms, and lets each segment be searched independently.

Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z converted to
lowercase.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from layover.llm import corpus
from layover.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    iter_batch_slices,
    concat_ranges,
)
from layover.llm.words import (
    BLOCK_BYTES,
    NON_ALPHANUMERIC,
    ROW_BYTES,
    split_words,
    iter_text_blocks,
)
from layover.storage.scratch import new_scratch_path, store

QUERY_BLOCK_BYTES = 4 << 20
CANDIDATE_BATCH_SIZE = 1 << 17

# Each row is either a posting list or, if the term is null, a document and its position range.
INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "positions": pa.list_(pa.int32()),
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "first": pa.int64(),
        "n_words": pa.int64(),
    }
)
_MATCH_COLUMNS = ["doc_id", "variant", "start", "end", "item_start"]


class _Postings(NamedTuple):
    """A segment's posting lists for the query terms, as sorted ``term << 32 | position`` keys."""

    keys: np.ndarray
    offsets: np.ndarray

    def next_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is greater than any valid position.
        """
        return self.keys[self.keys.searchsorted(term_ids << 32 | positions)] - (
            term_ids << 32
        )


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Index every word of every row into a new Parquet table at ``path``, without a shuffle.

    Null or empty texts are indexed with zero words. Null and duplicate ids are preserved.
    """

    def index_partition(batches):
        for block_idx, block in enumerate(iter_text_blocks(batches, segment_bytes)):
            segment = TaskContext.get().partitionId() << 32 | block_idx
            words = split_words(block["text"], NON_ALPHANUMERIC)
            keys = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(words.ids)))
            posting_lists = pa.ListArray.from_arrays(
                sizes_to_offsets(words.counts()), keys.astype(np.int32)
            )
            yield _build_index_batch(
                segment, term=words.distinct, positions=posting_lists
            )
            yield _build_index_batch(
                segment,
                doc_id=block["doc_id"],
                variant=block["variant"],
                first=words.bounds[:-1],
                n_words=np.diff(words.bounds),
            )

    path = path or new_scratch_path(docs.sparkSession, "index")
    schema = from_arrow_schema(INDEX_SCHEMA)
    index = docs.select(corpus.doc_id(), corpus.variant_hash(), "text").mapInArrow(
        index_partition, schema
    )
    index.write.option("parquet.enable.dictionary", "false").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``variant`` and ``n_words`` for each indexed row."""
    return index.where(F.isnull("term")).select("doc_id", "variant", "n_words")


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences of every ``window``-word n-gram in the items' ``text``.

    An item shorter than ``window`` is a single phrase; an item with no words matches nothing.
    ``slop`` is the maximum total number of extra words allowed between the words of a phrase.

    Each match has ``doc_id``, ``variant``, the document word range ``[start, end)``, ``item_id``
    and the phrase's offset in the item, ``item_start``. Items are broadcast in blocks that exceed
    ``block_bytes`` by at most one item.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    blocks = _iter_query_blocks(items.select("item_id", corpus.text()), block_bytes)
    matches = [
        store(_search(index, block, window, slop), "matches") for block in blocks
    ]
    return reduce(DataFrame.unionByName, matches)


def _build_index_batch(segment: int, **columns) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns["segment"] = np.full(n_rows, segment)
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in INDEX_SCHEMA
    ]
    return pa.record_batch(arrays, schema=INDEX_SCHEMA)


def _iter_query_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    schema = to_arrow_schema(items.schema)
    rows = []
    n_bytes = 0
    for row in items.toLocalIterator():
        if n_bytes >= block_bytes:
            yield pa.Table.from_pylist(rows, schema)
            rows, n_bytes = [], 0
        rows.append(row.asDict())
        n_bytes += len(row.text.encode()) + ROW_BYTES
    yield pa.Table.from_pylist(rows, schema)


def _search(index: DataFrame, items: pa.Table, window: int, slop: int) -> DataFrame:
    spark = index.sparkSession
    words = split_words(items["text"], NON_ALPHANUMERIC)
    query = spark.sparkContext.broadcast((items["item_id"], *words[:3]))
    fields = [pa.field(name, pa.int64()) for name in _MATCH_COLUMNS]
    schema = pa.schema([*fields, pa.field("item_id", items["item_id"].type)])

    def search_segment(rows: pa.Table) -> pa.Table:
        item_ids, terms, term_ids, item_bounds = query.value
        postings = _build_postings(rows.filter(pc.is_valid(rows["term"])), terms)
        docs = rows.filter(pc.greater(rows["n_words"], 0)).sort_by("first")
        doc_starts = docs["first"].to_numpy()
        doc_lengths = docs["n_words"].to_numpy()
        batches = []
        for phrase_start, start, end in _intersect(
            postings, term_ids, item_bounds, window, slop
        ):
            doc = doc_starts.searchsorted(start, "right") - 1
            item = item_bounds.searchsorted(phrase_start, "right") - 1
            offsets = [
                start - doc_starts[doc],
                end - doc_starts[doc],
                phrase_start - item_bounds[item],
            ]
            columns = [docs["doc_id"].take(doc), docs["variant"].take(doc), *offsets]
            matches = pa.table([*columns, item_ids.take(item)], schema=schema)
            batches += matches.filter(
                end - doc_starts[doc] <= doc_lengths[doc]
            ).to_batches()
        return pa.Table.from_batches(batches, schema)

    query_terms = F.broadcast(spark.createDataFrame(pa.table({"term": words.distinct})))
    posting_lists = index.join(query_terms, "term", "semi").select(
        "segment", "term", "positions"
    )
    documents = index.where(F.isnull("term")).drop("term", "positions")
    return (
        posting_lists.unionByName(documents, allowMissingColumns=True)
        .groupBy("segment")
        .applyInArrow(search_segment, from_arrow_schema(schema))
    )


def _build_postings(posting_lists: pa.Table, terms: pa.Array) -> _Postings:
    term_ids = pc.index_in(posting_lists["term"], terms).to_numpy().astype(np.int64)
    sizes = pc.list_value_length(posting_lists["positions"]).to_numpy()
    keys = (
        np.repeat(term_ids << 32, sizes)
        | pc.list_flatten(posting_lists["positions"]).to_numpy()
    )
    keys = np.append(np.sort(keys), len(terms) << 32)
    return _Postings(keys, keys.searchsorted(np.arange(len(terms) + 1) << 32))


def _intersect(
    postings: _Postings,
    term_ids: np.ndarray,
    item_bounds: np.ndarray,
    window: int,
    slop: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of matches as (phrase offset in ``term_ids``, start, end) arrays."""
    n_words = np.diff(item_bounds)
    frequencies = np.diff(postings.offsets)[term_ids]
    n_phrases = np.minimum(n_words, np.maximum(n_words - window + 1, 1))
    phrase_starts = concat_ranges(item_bounds[:-1], n_phrases)
    lengths = np.repeat(np.minimum(n_words, window), n_phrases)
    cum_missing = sizes_to_offsets(frequencies == 0)
    has_all_terms = cum_missing[phrase_starts + lengths] == cum_missing[phrase_starts]
    for length in np.unique(lengths[has_all_terms]):
        candidates = phrase_starts[has_all_terms & (lengths == length)]
        for batch in iter_batch_slices(
            np.full(len(candidates), length), CANDIDATE_BATCH_SIZE
        ):
            positions = candidates[batch, None] + np.arange(length)
            costs = frequencies[positions].min(axis=1) * (slop + 1)
            for sub_batch in iter_batch_slices(costs, CANDIDATE_BATCH_SIZE):
                row, start, end = _match_phrases(
                    postings, term_ids[positions[sub_batch]].astype(np.int64), slop
                )
                yield positions[sub_batch][row, 0], start, end


def _match_phrases(postings: _Postings, term_ids: np.ndarray, slop: int):
    """Match equal-length phrases, one per row of ``term_ids``, checking the rarest terms first."""
    frequencies = postings.offsets[term_ids + 1] - postings.offsets[term_ids]
    frequency_order = frequencies.argsort(axis=1)
    rarest = np.arange(len(term_ids)), frequency_order[:, 0]
    row = parent_indices(frequencies[rarest])
    keys = postings.keys[
        concat_ranges(postings.offsets[term_ids[rarest]], frequencies[rarest])
    ]
    starts = ((keys & 0xFFFFFFFF) - frequency_order[row, 0])[:, None] - np.arange(
        slop + 1
    )
    row, start = np.divmod(
        np.unique((row[:, None] << 32 | starts)[starts >= 0]), 1 << 32
    )
    for offsets in frequency_order.T[1:]:
        min_pos = start + offsets[row]
        within_slop = (
            postings.next_from(term_ids[row, offsets[row]], min_pos) <= min_pos + slop
        )
        row, start = row[within_slop], start[within_slop]

    # Every term now occurs within slop of its expected position. Verify that they occur in order.
    end = start
    for offset in range(term_ids.shape[1]):
        end = postings.next_from(term_ids[row, offset], end) + 1
        within_slop = end <= start + offset + 1 + (slop if offset else 0)
        row = row[within_slop]
        start = start[within_slop]
        end = end[within_slop]
    return row, start, end
