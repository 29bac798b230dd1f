"""Connected components by randomised contraction.

In each pass, every node picks as its representative the neighbour (or itself) with the lowest
hash, and edges are rewritten to connect representatives. Self-loops are dropped, so each pass
works on a smaller graph, and paths of any length need a logarithmic number of passes.
See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.storage.scratch import store

# Reusing a seed for a few passes quickly contracts stars and other shallow subgraphs; reseeding
# periodically shortens long paths.
PASSES_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in ``edges``, with a representative node as its ``component``.

    ``edges`` must have non-null ``node`` and ``other`` columns of the same sortable type. Direction
    and duplicates are ignored. No step collects a node's neighbours or a component in one task.
    """
    edges = store(edges.select("node", "other"), "links")
    mappings = [_assign_representatives(edges, seed=0)]
    while not (edges := store(_contract_edges(edges, mappings[-1]), "links")).isEmpty():
        mappings.append(
            _assign_representatives(edges, seed=len(mappings) // PASSES_PER_SEED)
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.toDF("component", "merged_into")
        labels = mapping.join(parent_labels, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("position"),
            F.col(column).alias("node"),
        )
        for column in ("node", "other")
    ]
    return store(
        edges.select(
            F.explode(F.array("node", "other")).alias("end"),
            F.least(*endpoints).alias("bid"),
        )
        .groupBy(F.col("end").alias("node"))
        .agg(F.min_by("bid.node", "bid.position").alias("component")),
        "groups",
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("node", "here"), "node")
        .join(mapping.toDF("other", "there"), "other")
        .filter("here <> there")
        .select(
            F.least("here", "there").alias("node"),
            F.greatest("here", "there").alias("other"),
        )
        .distinct()
    )
