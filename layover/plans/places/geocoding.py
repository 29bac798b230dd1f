"""Geocode road locations so that the heat map can aggregate delay by area.

Reports have no coordinates, so these are looked up in a *gazetteer*: any table with ``name``,
``latitude`` and ``longitude`` columns, such as the stop list of a published timetable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.labels import REGION_SUFFIX, with_region
from layover.functions.measures import sum_delay_minutes_or_zero, sum_columns
from layover.functions.places import place_key, plain_name
from layover.operators.cleaning import ROUTE_KEY, has_place
from layover.operators.place_totals import totals_by_place
from layover.plans.places.resolution import resolve_places
from layover.storage.scratch import store

# Grid resolution of the map areas. Each cell is roughly a kilometre across.
GRID_CELLS_PER_DEGREE = 100
# Geocoding precision levels, from most to least precise.
PRECISIONS = ("place", "street", "route")


def geocode_locations(
    road: DataFrame, gazetteer: DataFrame, suffix: str = REGION_SUFFIX
) -> DataFrame:
    """Return one row per road Location with its totals, coordinates and grid cell.

    ``precision`` records the source of the coordinates:

    * ``place``: a gazetteer match on the original or resolved name;
    * ``street``: the centroid of the gazetteer entries on the location's streets;
    * ``route``: the centroid of the matched places on the routes that report the location;
    * ``none``: no match. The location is kept with null coordinates.
    """
    measures = [F.count("*").alias("reports"), sum_delay_minutes_or_zero()]
    route_place_totals = store(
        totals_by_place(road.filter(has_place()), *measures, per=ROUTE_KEY), "visits"
    )
    coordinate_lookup = store(
        gazetteer.dropna(subset=["name", "latitude", "longitude"])
        .select(
            _place_join_key("name").alias("key"),
            F.struct("latitude", "longitude").alias("point"),
        )
        .groupBy("key")
        .agg(_centroid("point").alias("point")),
        "gazetteer",
    )
    locations = store(
        resolve_places(
            route_place_totals.groupBy("place").agg(
                *sum_columns("reports", "delay_minutes")
            )
        )
        .withColumns(
            {
                "typed": _place_join_key("place"),
                "resolved": _place_join_key("resolved_place"),
            }
        )
        .join(coordinate_lookup.toDF("typed", "as_typed"), "typed", "left")
        .join(coordinate_lookup.toDF("resolved", "as_resolved"), "resolved", "left")
        .withColumn("by_place", F.coalesce("as_typed", "as_resolved"))
        .drop("typed", "as_typed", "as_resolved"),
        "locations",
    )
    point = F.coalesce(*(f"by_{level}" for level in PRECISIONS))
    precision_labels = [
        F.when(F.col(f"by_{level}").isNotNull(), level) for level in PRECISIONS
    ]
    return (
        locations.join(
            _geocode_by_street(locations, coordinate_lookup), "resolved", "left"
        )
        .join(_geocode_by_route(locations, route_place_totals), "resolved", "left")
        .select(
            with_region(F.col("place"), suffix).alias("Location"),
            "resolved_place",
            F.col("reports").alias("incidents"),
            "delay_minutes",
            point["latitude"].alias("latitude"),
            point["longitude"].alias("longitude"),
            F.coalesce(*precision_labels, F.lit("none")).alias("precision"),
            _grid_cell_centre(point["latitude"]).alias("area_latitude"),
            _grid_cell_centre(point["longitude"]).alias("area_longitude"),
        )
    )


def delay_by_area(geocoded: DataFrame) -> DataFrame:
    """Total places, incidents and minutes per grid cell; unmatched locations share a null cell."""
    return geocoded.groupBy("area_latitude", "area_longitude").agg(
        F.count_distinct("resolved_place").alias("places"),
        *sum_columns("incidents", "delay_minutes"),
    )


def _geocode_by_street(locations: DataFrame, coordinate_lookup: DataFrame) -> DataFrame:
    def explode_streets(key_column: str) -> Column:
        return F.explode(F.split(key_column, " and ")).alias("street")

    street_points = coordinate_lookup.select(explode_streets("key"), "point")
    return (
        locations.filter("by_place IS NULL")
        .select("resolved", explode_streets("resolved"))
        .distinct()
        .join(
            street_points.groupBy("street").agg(_centroid("point").alias("point")),
            "street",
        )
        .groupBy("resolved")
        .agg(_centroid("point").alias("by_street"))
    )


def _geocode_by_route(locations: DataFrame, route_place_totals: DataFrame) -> DataFrame:
    """Estimate coordinates for unmatched locations from the centroids of their routes.

    Blank names are excluded because they appear on every route and do not identify a place.
    """
    named_locations = locations.filter("trim(resolved) <> ''").select(
        "place", "resolved", "by_place"
    )
    stops = route_place_totals.join(named_locations, "place")
    geocoded_stops_by_route = stops.filter("by_place IS NOT NULL").groupBy(*ROUTE_KEY)
    route_centroids = store(
        geocoded_stops_by_route.agg(_centroid("by_place").alias("point")),
        "route-centres",
    )
    return (
        stops.filter("by_place IS NULL")
        .join(route_centroids, ROUTE_KEY)
        .groupBy("resolved")
        .agg(_centroid("point").alias("by_route"))
    )


def _place_join_key(name_column: str) -> Column:
    return place_key(plain_name(F.col(name_column)))


def _centroid(point_column: str) -> Column:
    return F.struct(
        *(
            F.avg(f"{point_column}.{axis}").alias(axis)
            for axis in ("latitude", "longitude")
        )
    )


def _grid_cell_centre(degrees: Column) -> Column:
    """Snap a latitude or longitude to the centre of its grid cell."""
    return (F.floor(degrees * GRID_CELLS_PER_DEGREE) + 0.5) / GRID_CELLS_PER_DEGREE
