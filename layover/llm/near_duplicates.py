"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

IDF weighting prevents shared boilerplate from making two texts look similar. Texts that match in an
LSH band are candidates, candidates whose weighted Jaccard similarity reaches the threshold are
joined by an edge, and each connected component is a cluster.

Every near duplicate raises the document frequency of the original's shingles, while its own edits
stay rare. To keep a cluster from splitting as it grows, an edit of a few words is weighted like the
surrounding text.

Buckets are neither capped nor expanded into pairs. Each text is first compared with the most
central text in its buckets, which resolves nearly all of a large cluster. If a bucket is still
split, the texts outside its largest component are compared with the whole bucket, in tiles of
bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from layover.llm import corpus
from layover.llm.arrays import hash_columns, parent_indices, pack, run_bounds, unpack
from layover.llm.corpus import DOCUMENT_KEY
from layover.llm.stations import (
    Census,
    ShardedCorpus,
    ShardingConfig,
    apply_per_shard,
    shard_documents,
    query_hash_counts,
)
from layover.llm.weighted_sets import (
    ROUNDING_TOLERANCE,
    WeightedSets,
    generate_sampling_tables,
    smooth_document_frequencies,
    shingle,
    tf_idf,
    weighted_minhash,
)
from layover.operators.components import connected_components
from layover.storage.scratch import store

# Fewer than one shingle in 2 ** 16 collides with another shingle in the corpus.
EXTRA_HASH_BITS = 16
TILE_SHINGLES = 1 << 19

_SKETCH_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "rarity": pa.float64(),
        "size": pa.int64(),
        "total": pa.float64(),
        "bands": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)
_EDGE_SCHEMA = pa.schema({"node": pa.binary(), "other": pa.binary()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The defaults miss 1 in 20,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.bands, self.band_samples) < 1:
            raise ValueError("shingles and bands must not be empty")


def find_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    sizing: ShardingConfig = ShardingConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``variant``, ``class_id``, ``class_size`` and ``is_first``.

    A cluster takes the id of its first document, ordered by id with nulls last and ties broken by
    hash. All duplicates of that row are marked first. Words are split on ASCII whitespace, with A
    to Z lowercased. Identical texts always share a cluster and count once towards document
    frequencies; null is treated as empty. A text without words is not similar to any other text.
    """
    sharded = shard_documents(docs, sizing)
    sketches = store(_build_sketches(sharded, config), "sketches")

    def find_edges(candidates):
        tiles = _assign_tiles(store(candidates, "seats"), tile_shingles).join(
            sketches.drop("size"), "node"
        )
        return store(
            _find_edges_in_tiles(tiles, config, sharded.distinct_texts), "similar"
        )

    members = _bucket_members(sketches)
    centre_edges = find_edges(_centre_candidates(members))
    edges = centre_edges.unionByName(
        find_edges(_split_bucket_candidates(members, centre_edges))
    )
    components = store(
        connected_components(edges).toDF("digest", "component"), "components"
    )

    labelled = sharded.listing.join(components, "digest", "left")
    labelled = store(
        labelled.withColumn("component", F.coalesce("component", "digest")), "labels"
    )
    doc_key = F.struct(*DOCUMENT_KEY, "doc_id")
    clusters = labelled.groupBy("component").agg(
        F.min(doc_key).alias("first"), F.count("*").alias("class_size")
    )
    clusters = store(clusters.where("class_size > 1"), "classes")
    first_key = F.coalesce("first", doc_key)
    return labelled.join(clusters, "component", "left").select(
        "doc_id",
        "variant",
        first_key["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (first_key == doc_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the first row of each cluster from ``find_duplicate_clusters``, with all columns."""
    duplicates = find_duplicate_clusters(docs, config).where("class_size > 1")
    duplicates = store(
        duplicates.groupBy(corpus.rank(), "variant", "is_first").count(), "grouped"
    )
    unique = corpus.join_document_results(
        docs, duplicates.where("NOT is_first OR count > 1"), "anti"
    )
    repeated = corpus.join_document_results(
        docs, duplicates.where("is_first AND count > 1"), "semi"
    )
    return unique.unionByName(repeated.dropDuplicates(DOCUMENT_KEY)).select(
        "document.*"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates."""
    return find_duplicate_clusters(corpus.read_documents(spark, data_dir)).drop(
        "variant"
    )


def _build_sketches(sharded: ShardedCorpus, config: SimilarityConfig) -> DataFrame:
    """Compute LSH bands and shared shingles for each distinct text that could reach the threshold."""
    census = Census.of(sharded, EXTRA_HASH_BITS)
    n_texts = sharded.distinct_texts
    sc = sharded.rows.sparkSession.sparkContext
    sampling_tables = sc.broadcast(
        generate_sampling_tables(config.bands * config.band_samples)
    )

    def hash_shingles(rows):
        return shingle(_deduplicate_texts(rows)["text"], config.shingle_words).hashes

    def sketch_shard(_, rows, count_results):
        rows = _deduplicate_texts(rows)
        hashes, counts, bounds, _ = shingles = shingle(
            rows["text"], config.shingle_words
        )
        doc_freqs = census.counts(hashes, count_results)
        smoothed_freqs = smooth_document_frequencies(
            shingles, doc_freqs, config.shingle_words
        )
        weights = tf_idf(counts, smoothed_freqs, n_texts)
        text_ids = parent_indices(np.diff(bounds))
        totals = np.bincount(text_ids, weights)
        shared_totals = np.bincount(text_ids, weights * (doc_freqs > 1))
        sketches = []
        for text_id in np.flatnonzero(
            shared_totals > (config.threshold - ROUNDING_TOLERANCE) * totals
        ):
            span = slice(bounds[text_id], bounds[text_id + 1])
            signature = weighted_minhash(
                hashes[span], weights[span], sampling_tables.value
            )
            bands = hash_columns(
                [np.arange(config.bands), *signature.reshape(-1, config.bands)]
            )
            shared = span.start + np.flatnonzero(doc_freqs[span] > 1)
            deltas = np.diff(census.keys(hashes[shared]), prepend=0)
            sketches.append(
                {
                    "node": rows["digest"][text_id].as_py(),
                    "rarity": tf_idf(1, doc_freqs[span], n_texts).mean(),
                    "size": len(shared) + config.bands,
                    "total": totals[text_id],
                    "bands": bands.view(np.int64),
                    "shared": pack(deltas, counts[shared], smoothed_freqs[shared]),
                }
            )
        return pa.Table.from_pylist(sketches, _SKETCH_SCHEMA)

    return apply_per_shard(
        sketch_shard,
        _SKETCH_SCHEMA,
        sharded.rows,
        query_hash_counts(census, sharded.rows, hash_shingles),
    )


def _deduplicate_texts(rows: pa.Table) -> pa.Table:
    rows = rows.filter(pc.and_not(pc.equal(rows["share"], 0), rows["is_copy"])).sort_by(
        "digest"
    )
    return rows.take(run_bounds(rows["digest"].to_numpy())[:-1])


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets with their ``centre``, the text of lowest mean IDF."""
    members = sketches.select(
        "node", "size", "rarity", F.explode("bands").alias("bucket")
    )
    centres = members.groupBy("bucket").agg(
        F.min(F.struct("rarity", "node", "size")).alias("centre"),
        F.count("*").alias("count"),
    )
    centres = store(centres.where("count > 1").drop("count"), "centres")
    return store(members.drop("rarity").join(centres, "bucket"), "members")


def _centre_candidates(members: DataFrame) -> DataFrame:
    """Group each text with the best centre among its buckets, using that centre as the probe."""
    best_centres = members.groupBy("node", "size").agg(F.min("centre").alias("centre"))
    node_and_centre = F.array(
        F.struct("node", "size"), F.struct("centre.node", "centre.size")
    )
    return (
        best_centres.where("node <> centre.node")
        .select(F.col("centre.node").alias("group"), F.inline(node_and_centre))
        .distinct()
        .withColumns(
            {"label": F.col("node"), "is_probe": F.col("node") == F.col("group")}
        )
    )


def _split_bucket_candidates(members: DataFrame, centre_edges: DataFrame) -> DataFrame:
    """Return all members of split buckets, marking those outside the largest component as probes.

    Buckets with the same largest component form one group, to avoid shuffling a text once per band.
    """
    labelled = members.join(centre_edges, "node", "left").select(
        "bucket", "node", "size", F.coalesce("other", "node").alias("label")
    )
    labelled = store(labelled, "labelled-members")
    split_buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("group"),
            F.count("*").alias("parts"),
        )
        .where("parts > 1")
    )
    return (
        labelled.join(store(split_buckets, "divided"), "bucket")
        .select("group", "node", "size", "label")
        .distinct()
        .withColumn("is_probe", F.col("label") != F.col("group"))
    )


def _assign_tiles(candidates: DataFrame, tile_shingles: int) -> DataFrame:
    """Tile each group as a grid, replicating members across a row and probes also down a column."""
    probe_size = F.when(F.col("is_probe"), F.col("size"))
    grids = candidates.groupBy("group").agg(
        F.ceil(F.sum("size") / tile_shingles).alias("height"),
        F.ceil(F.sum(probe_size) / tile_shingles).alias("width"),
    )
    height, width = F.col("height"), F.col("width")
    row = F.pmod(F.xxhash64("node"), height)
    column = F.pmod(F.xxhash64("node"), width)
    row_tiles = F.sequence(row * width, row * width + width - 1)
    column_tiles = F.sequence(column, column + (height - 1) * width, width)
    return candidates.join(store(grids, "grids"), "group").select(
        "group",
        "node",
        "label",
        "width",
        F.when(F.col("is_probe"), column).alias("probe_column"),
        F.when(F.col("is_probe"), F.array_union(row_tiles, column_tiles))
        .otherwise(row_tiles)
        .alias("tiles"),
    )


def _find_edges_in_tiles(
    candidates: DataFrame, config: SimilarityConfig, n_texts: int
) -> DataFrame:
    """Return edges from each text's label to the labels of similar probes."""

    def find_tile_edges(rows: pa.Table) -> pa.Table:
        shared = [unpack(packed, 3) for packed in rows["shared"].to_pylist()]
        _, counts, doc_freqs = np.concatenate(shared, axis=1)
        sets = WeightedSets(
            np.concatenate([np.cumsum(deltas) for deltas, *_ in shared]),
            tf_idf(counts, doc_freqs, n_texts),
            np.array([shingles.shape[1] for shingles in shared]),
            rows["total"].to_numpy(),
            pc.list_flatten(rows["bands"]).to_numpy().reshape(len(rows), -1),
        )
        labels = rows["label"].combine_chunks().dictionary_encode()
        probes = np.flatnonzero(rows["is_probe"].to_numpy())
        edges = list(sets.links(probes, labels.indices.to_numpy(), config.threshold))
        endpoints = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table(
            [labels.dictionary.take(ids) for ids in endpoints], schema=_EDGE_SCHEMA
        )

    is_probe = (
        F.col("probe_column")
        .eqNullSafe(F.col("tile") % F.col("width"))
        .alias("is_probe")
    )
    return (
        candidates.withColumn("tile", F.explode("tiles"))
        .select("group", "tile", "label", is_probe, "total", "bands", "shared")
        .groupBy("group", "tile")
        .applyInArrow(find_tile_edges, from_arrow_schema(_EDGE_SCHEMA))
    )
