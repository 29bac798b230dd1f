"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from layover.llm import corpus
from layover.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from layover.llm.words import split_words, iter_text_blocks

TOKEN_ID_DTYPE = np.dtype("<u4")
WORDS_PER_CALL = 100
CACHE_BYTES = 32 << 20

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = bytes(byte in b".,;:!?" for byte in range(256))

TOKEN_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file and the end-of-document token id.

    Set ``splits_words`` if the tokenizer splits on and discards whitespace, and also splits
    between a letter and punctuation. Each distinct word is then encoded once and cached,
    which produces the same ids several times faster.
    """

    file: str
    end_id: int
    splits_words: bool = False


def tokenize_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each row, append the end id and split into chunks of ``capacity`` tokens.

    The last chunk may be shorter. ``start`` is the chunk's token offset in the document, and
    ``ids`` holds little-endian 32-bit values. Null or empty text yields only the end id. Rows are
    never merged, even if they share a ``doc_id``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = Tokenizer.from_file(vocabulary.file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(batches):
        encoder = _Encoder(broadcast_tokenizer.value)
        encode = encoder.by_word if vocabulary.splits_words else encoder.whole
        for block in iter_text_blocks(batches):
            data, offsets = encode(block["text"])
            offsets = offsets // TOKEN_ID_DTYPE.itemsize
            ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], vocabulary.end_id)
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // capacity)
            doc_idx = parent_indices(n_chunks)
            starts = capacity * concat_ranges(0, n_chunks)
            lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
            chunks = from_byte_buffer(
                ids, TOKEN_ID_DTYPE.itemsize * sizes_to_offsets(lengths)
            )
            columns = [
                block["doc_id"].take(doc_idx),
                starts,
                lengths,
                doc_tokens[doc_idx],
                chunks,
            ]
            yield pa.record_batch(columns, schema=TOKEN_CHUNK_SCHEMA)

    texts = docs.select(corpus.doc_id(), F.make_valid_utf8(corpus.text()).alias("text"))
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(TOKEN_CHUNK_SCHEMA))


class _Encoder:
    """Encodes texts into a contiguous byte buffer of token ids, with per-text offsets.

    Avoids the tokenizer's batch API, which would start its own threads.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (self._encode(text.as_py()) for text in texts)
        return to_byte_buffer(
            pa.array([np.array(enc.ids, TOKEN_ID_DTYPE).tobytes() for enc in encodings])
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._known.nbytes > CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached early.
            self._known = self._known[: len(self._known) // 2]
        words = split_words(_separate_punctuation(texts), lower=False)
        cache_idx = np.array(
            pc.index_in(words.distinct, self._known["word"]).fill_null(-1)
        )
        uncached = words.distinct.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(uncached))
        new_entries = pa.table(
            [uncached, self._encode_words(uncached)], schema=self._known.schema
        )
        self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        data, offsets = to_byte_buffer(
            self._known["ids"].take(cache_idx).take(words.ids)
        )
        return data, offsets[words.bounds]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding many words per call and splitting by offset."""
        starts = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        strings = words.to_numpy(False)
        ids = [np.empty(0, TOKEN_ID_DTYPE)]
        token_starts = [starts[:0]]
        for i in range(0, len(words), WORDS_PER_CALL):
            encoding = self._encode(" ".join(strings[i : i + WORDS_PER_CALL]))
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            token_starts.append(
                starts[i] + np.array([pos for pos, _ in encoding.offsets], np.int64)
            )
        offsets = np.concatenate(token_starts).searchsorted(starts)
        return from_byte_buffer(np.concatenate(ids), TOKEN_ID_DTYPE.itemsize * offsets)

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and punctuation, so "end" and "end." share a cache entry."""
    data, offsets = to_byte_buffer(texts)
    before_punct = np.flatnonzero(
        np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
    )
    splits = before_punct[_IS_LETTER[data[before_punct]]] + 1
    return from_byte_buffer(
        np.insert(data, splits, ord(" ")), offsets + splits.searchsorted(offsets)
    )
