"""Scoring text with a class-based bigram model (Brown et al. 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Exchange
clustering assigns each recurring word to a class individually, with no cap on vocabulary size.
Words seen only once are clustered in suffix buckets, which also provide the class of
out-of-vocabulary words. Every word, however rare, keeps its own count.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from layover.llm import corpus
from layover.llm.arrays import (
    to_byte_buffer,
    hash_columns,
    sizes_to_offsets,
    parent_indices,
    pack,
    unpack,
)
from layover.llm.exchange_clustering import (
    BOUNDARY,
    CELL_SCHEMA,
    Sharding,
    count_block_bigrams,
    exchange_classes,
    initial_classes,
    sum_bigrams,
)
from layover.llm.words import count_words, split_words, iter_text_blocks
from layover.storage.scratch import new_scratch_path, scratch_space, store

MIN_COUNT = 2
SUFFIX_BYTES = 3
SUFFIX_BUCKETS = 2048
# Unit id order: the boundary, the suffix buckets, then words by descending count from this id.
FIRST_WORD_UNIT = 1 + SUFFIX_BUCKETS
MAX_LOOKUP_WORDS = 1 << 18
# Only words up to this length are broadcast, which bounds the byte size as well as the row count.
MAX_LOOKUP_WORD_BYTES = 64

# ``ids`` index into the broadcast words concatenated with the block's non-broadcast ``others``.
_ENCODED_BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "bounds": pa.binary(),
        "ids": pa.binary(),
        "endings": pa.binary(),
        "others": pa.list_(pa.string()),
    }
)
_TEXT_TOTALS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "count_score": pa.float64(),
        "class_score": pa.float64(),
    }
)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. Only ``vocabulary`` grows with the corpus, and it stays distributed."""

    vocabulary: DataFrame  # materialised count and class of every word
    ending_classes: np.ndarray  # class of the boundary and of each suffix bucket
    pairs: np.ndarray  # class bigram counts
    class_words: np.ndarray  # number of distinct words per class

    def classes_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's class, falling back to its suffix bucket if out of vocabulary."""
        words_df = self.vocabulary.sparkSession.createDataFrame(
            pa.table({"word": words})
        )
        matched = self.vocabulary.join(words_df, "word", "semi").toArrow()
        classes = matched["class"].take(pc.index_in(words, matched["word"]))
        return pc.coalesce(
            classes, self.ending_classes[_suffix_unit_ids(words)]
        ).to_numpy()


class _Block(NamedTuple):
    """A block of texts with the vocabulary lookup results for their words, in order."""

    doc_ids: pa.Array
    bounds: np.ndarray  # word offset of each text, plus the final end offset
    counts: np.ndarray
    stream: np.ndarray  # unit or class ids, with a boundary token after each text


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    *,
    min_count: int = MIN_COUNT,
    iterations: int = 8,
    lookup_words: int = MAX_LOOKUP_WORDS,
) -> ClassModel:
    """Count all words and bigrams in the texts and cluster the words into classes.

    Words seen at least ``min_count`` times are clustered individually. At most ``lookup_words``
    words are broadcast and the rest are joined; the limit does not affect the result.

    Null texts are treated as empty, and duplicate rows are counted each time. With no documents,
    the model assigns all classes the same probability.
    """
    spark = docs.sparkSession
    texts = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    counts = count_words(texts.withColumn("label", F.lit(""))).drop("label")
    word_units = _assign_unit_ids(counts.where(F.col("count") >= min_count))
    n_tokens = counts.agg(F.sum("count")).first()[0] or 0
    sharding = Sharding.of(FIRST_WORD_UNIT + word_units.count(), n_tokens)

    def count_bigrams(block):
        return pa.table(count_block_bigrams(block.stream, sharding))

    path = new_scratch_path(spark, "bigrams")
    with scratch_space():
        blocks = _map_blocks(
            count_bigrams,
            CELL_SCHEMA,
            texts,
            word_units,
            np.arange(FIRST_WORD_UNIT),
            lookup_words,
        )
        sum_bigrams(blocks, sharding).write.parquet(path)
    classes, pairs = exchange_classes(
        spark.read.parquet(path), sharding, n_classes, iterations
    )
    suffix_classes = initial_classes(np.arange(FIRST_WORD_UNIT), n_classes)
    suffix_units = classes.where(F.col("unit") < FIRST_WORD_UNIT).toArrow()
    suffix_classes[suffix_units["unit"].to_numpy()] = suffix_units["class"].to_numpy()

    def classify_by_suffix(batches):
        for batch in batches:
            word_classes = suffix_classes[_suffix_unit_ids(batch["word"])]
            yield pa.record_batch(
                [*batch.columns, word_classes], names=["word", "count", "class"]
            )

    clustered_words = word_units.join(classes, "unit").select("word", "count", "class")
    rare_words = counts.where(F.col("count") < min_count).mapInArrow(
        classify_by_suffix, clustered_words.schema
    )
    vocabulary = store(clustered_words.unionByName(rare_words), "vocabulary")
    class_sizes = vocabulary.groupBy("class").count()
    class_words = np.bincount(
        *(column.to_numpy() for column in class_sizes.toArrow()), n_classes + 1
    )
    return ClassModel(vocabulary, suffix_classes, pairs, class_words.astype(np.int64))


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    smoothing: float = 0.1,
    lookup_words: int = MAX_LOOKUP_WORDS,
) -> DataFrame:
    """Compute the log10 probability ``score`` and the ``perplexity`` of each row's full text.

    The output also has ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` and
    ``base_score`` (a unigram baseline). ``smoothing`` is added to every count, and
    out-of-vocabulary words share one pseudocount per class. The counts and classes of at most
    ``lookup_words`` words are broadcast and the rest are joined; this does not affect the result.

    A null or empty text has only the end token. Rows with null or duplicate ids are scored too.
    """
    class_totals = model.pairs.sum(axis=1)
    transitions = (model.pairs + smoothing) / (
        class_totals[:, None] + smoothing * len(class_totals)
    )
    # The boundary class has no words, so the end token gets all of its probability mass.
    transition_scores = np.log10(
        transitions / (class_totals + smoothing * (model.class_words + 1))
    )
    n_end_tokens = int(class_totals[BOUNDARY])

    def score_block(block):
        n_words = np.diff(block.bounds)
        n_texts = len(block.doc_ids)
        text_indices = parent_indices(n_words)
        word_scores = np.log10(block.counts + smoothing)
        token_offsets = block.bounds[:-1] + np.arange(n_texts)
        columns = [
            block.doc_ids,
            n_words + 1,
            np.bincount(text_indices[block.counts > 0], minlength=n_texts)
            + (n_end_tokens > 0),
            np.bincount(text_indices, word_scores, n_texts)
            + np.log10(n_end_tokens + smoothing),
            np.add.reduceat(
                transition_scores[np.roll(block.stream, 1), block.stream], token_offsets
            ),
        ]
        return pa.table(columns, schema=_TEXT_TOTALS_SCHEMA)

    vocabulary = model.vocabulary
    suffix_classes = model.ending_classes
    text_totals = _map_blocks(
        score_block, _TEXT_TOTALS_SCHEMA, docs, vocabulary, suffix_classes, lookup_words
    )
    n_tokens = int(model.pairs.sum())
    n_distinct = int(model.class_words.sum()) + (n_tokens > 0)
    log_normaliser = float(np.log10(n_tokens + smoothing * (n_distinct + 1)))
    score = F.col("count_score") + F.col("class_score")
    return text_totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("count_score") - F.col("n_tokens") * log_normaliser).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's fluency with a class bigram model trained on 90% of the corpus."""
    docs = corpus.read_documents(spark, data_dir)
    held_out = corpus.held_out(10)
    scores = score_texts(docs, fit_class_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out, *scores.columns[1:])


def _assign_unit_ids(counts: DataFrame) -> DataFrame:
    """Assign consecutive ``unit`` ids by descending count, using per-partition offsets."""
    ordered = counts.orderBy(F.desc("count"), "word")
    position_columns = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    ordered = store(ordered.withColumns(position_columns), "ordered-words")
    partitions = sorted(
        ordered.groupBy("part").agg(F.min("row"), F.count("*")).collect()
    )
    starts = (
        FIRST_WORD_UNIT + sizes_to_offsets([size for *_, size in partitions])
    ).tolist()
    offsets = {
        part: start - first_row
        for (part, first_row, _), start in zip(partitions, starts)
    }
    offsets = F.lit(
        [offsets.get(part, 0) for part in range(max(offsets, default=0) + 1)]
    )
    return ordered.select(
        "word", "count", (F.col("row") + offsets[F.col("part")]).alias("unit")
    )


def _map_blocks(
    func: Callable[[_Block], pa.Table],
    schema: pa.Schema,
    docs: DataFrame,
    vocabulary: DataFrame,
    suffix_values: np.ndarray,
    lookup_words: int,
) -> DataFrame:
    """Look up each block's words in a (word, count, value) table and apply ``func`` to the block.

    Out-of-vocabulary words get a count of 0 and the value of their suffix bucket.
    """
    vocabulary = vocabulary.toDF("word", "count", "value")
    lookup = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(vocabulary, lookup_words)
    )

    def encode(batches):
        for block in iter_text_blocks(batches):
            words = split_words(block["text"])
            indices = pc.index_in(words.distinct, lookup.value["word"])
            unmatched = words.distinct.filter(indices.is_null())
            indices = indices.fill_null(-1).to_numpy().copy()
            indices[indices < 0] = len(lookup.value) + np.arange(len(unmatched))
            packed = [
                [pack(a)]
                for a in (words.bounds, indices[words.ids], _suffix_unit_ids(unmatched))
            ]
            columns = [
                _to_list_array(block["doc_id"]),
                *packed,
                _to_list_array(unmatched),
            ]
            yield pa.record_batch(columns, schema=_ENCODED_BLOCK_SCHEMA)

    def decode(block, matches):
        bounds, ids, suffix_ids = (
            unpack(block[name][0].as_py(), 1)[0]
            for name in ("bounds", "ids", "endings")
        )

        def look_up_column(name, defaults):
            defaults[matches["place"].to_numpy()] = matches[name].to_numpy()
            return np.append(lookup.value[name].to_numpy(), defaults)[ids]

        counts = look_up_column("count", np.zeros_like(suffix_ids))
        stream = np.insert(
            look_up_column("value", suffix_values[suffix_ids]), bounds[1:], BOUNDARY
        )
        return func(_Block(block["doc_ids"][0].values, bounds, counts, stream))

    texts = docs.select(corpus.doc_id(), "text")
    encoded = texts.mapInArrow(encode, from_arrow_schema(_ENCODED_BLOCK_SCHEMA))
    encoded = store(
        encoded.withColumn("block", F.monotonically_increasing_id()), "coded-blocks"
    )
    lookup_misses = encoded.select("block", F.posexplode("others")).toDF(
        "asker", "place", "word"
    )
    # Both sides grow with the corpus, so always use a sort-merge join.
    matches = lookup_misses.join(vocabulary.hint("merge"), "word").drop("word")
    groups = encoded.drop("others").groupBy("block").cogroup(matches.groupBy("asker"))
    return groups.applyInArrow(decode, from_arrow_schema(schema))


def _collect_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the short words above the lowest count threshold that keeps at most ``limit``."""
    short_words = vocabulary.where(F.octet_length("word") <= MAX_LOOKUP_WORD_BYTES)
    # Safe to collect: N tokens have under sqrt(2N) distinct counts, far fewer in natural language.
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    frequent_words = short_words.where(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return frequent_words.sort_by([("count", "descending"), ("word", "ascending")])


def _suffix_unit_ids(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    suffix_positions = (
        np.maximum(offsets[1:] - i, offsets[:-1]) for i in range(1, SUFFIX_BYTES + 1)
    )
    return 1 + (
        hash_columns(data[pos] for pos in suffix_positions) % SUFFIX_BUCKETS
    ).astype(np.int64)


def _to_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
