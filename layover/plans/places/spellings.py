"""Cluster place names connected by chains of single-edit typos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import datasets
from layover.operators.cleaning import has_place
from layover.operators.components import connected_components
from layover.operators.one_edit import find_one_edit_edges
from layover.operators.place_totals import totals_by_place
from layover.storage.parallel import repartition_if_small
from layover.storage.scratch import store

# Below this length, a one-character difference too often means a different place.
MIN_TYPO_LENGTH = 8


def count_places(reports: DataFrame) -> DataFrame:
    """Return the ``reports`` count for each distinct ``place``."""
    return totals_by_place(reports.filter(has_place()), F.count("*").alias("reports"))


def most_reported_place() -> Column:
    """Select the most reported place in a group, breaking ties by ascending code point order."""
    return F.min(F.struct(-F.col("reports"), "place"))["place"]


def cluster_spellings(places: DataFrame) -> DataFrame:
    """Cluster place counts by spelling, adding each cluster's ``usual_place`` and ``group_size``.

    Places are assigned numeric IDs first, so keys and edges carry eight bytes instead of a name.
    """
    nodes = store(places.withColumn("node", F.monotonically_increasing_id()), "places")
    eligible_names = (
        repartition_if_small(nodes)
        .filter(F.length("place") >= MIN_TYPO_LENGTH)
        .select("node", F.lower("place").alias("text"))
    )
    components = store(
        connected_components(find_one_edit_edges(eligible_names)), "components"
    )
    clusters = store(
        nodes.join(components, "node")
        .groupBy("component")
        .agg(
            most_reported_place().alias("usual_place"), F.count("*").alias("group_size")
        ),
        "spelling-groups",
    )
    return nodes.join(components.join(clusters, "component"), "node", "left").select(
        "place",
        "reports",
        F.coalesce("usual_place", "place").alias("usual_place"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def location_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each place to the most reported spelling in its cluster."""
    return cluster_spellings(count_places(datasets.reports(spark, data_dir)))
