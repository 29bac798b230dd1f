import math
from itertools import product
from statistics import mean

import pytest

from layover import datasets
from layover.plans.places.geocoding import delay_by_area, geocode_locations
from layover.storage.scratch import checkpoint
from tests.support.results import assert_same_rows, collect_sorted_rows
from tests.support.rows import make_bus_row, make_streetcar_row, write_tables

# Synthetic stops. Maplewood Station has two entrances, and one stop has null coordinates.
GAZETTEER = [
    ("Maplewood Stn", 10.002, 20.002),
    ("MAPLEWOOD STATION", 10.004, 20.004),
    ("Cedarview at Birchfield", 10.006, 20.008),
    ("Cedarview at Oakridge", 10.106, 20.108),
    ("Nowhere Station", None, None),
]


@pytest.fixture(scope="module")
def located(spark, tmp_path_factory):
    places = ["MAPLEWOOD STATION"] * 5 + [
        "MAPLEWOD STATION",
        "CEDARVIEW / ELM",
        "NOWHERE STATION",
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("places"),
        bus_feed=[make_bus_row(place=place) for place in [*places, " ", None]],
        streetcar_feed=[
            make_streetcar_row(place="BIRCHFIELD & CEDARVIEW", delay=None),
            make_streetcar_row(place="THE LOOP", route="8"),
        ],
    )
    gazetteer_df = spark.createDataFrame(
        GAZETTEER, "name string, latitude double, longitude double"
    )
    return checkpoint(
        geocode_locations(datasets.read_road_rows(spark, data_dir), gazetteer_df)
    )


def test_geocodes_locations_at_best_available_precision(located):
    assert_same_rows(
        collect_sorted_rows(located, "Location", "precision", "latitude", "longitude"),
        [
            (" , Toronto", "none", None, None),
            ("Birchfield & Cedarview, Toronto", "place", 10.006, 20.008),
            ("Cedarview / Elm, Toronto", "street", 10.056, 20.058),
            ("Maplewod Station, Toronto", "place", 10.003, 20.003),
            ("Maplewood Station, Toronto", "place", 10.003, 20.003),
            ("Nowhere Station, Toronto", "route", 10.003, 20.003),
            ("The Loop, Toronto", "none", None, None),
        ],
    )


def test_delay_by_area_includes_geocoded_and_unmatched_locations(located):
    assert_same_rows(
        collect_sorted_rows(delay_by_area(located)),
        [(None, None, 2, 2, 10), (10.005, 20.005, 3, 8, 35), (10.055, 20.055, 1, 1, 5)],
    )


def test_held_out_locations_are_geocoded_near_true_coordinates(spark, data):
    # A synthetic city of six districts 10 km apart. Each is a grid of four by four streets, 500 m
    # apart, with a route along each avenue and a station 250 m past that route's last intersection.
    districts = ["Ash", "Bay", "Cove", "Dale", "Elm", "Fen"]
    coords_km = {}
    routes = {}
    for (district_idx, district), row in product(enumerate(districts), range(4)):
        avenue = f"{district} Avenue {row}"
        stops = {f"{avenue} And {district} Lane {lane}": lane / 2 for lane in range(4)}
        for name, east_km in (stops | {f"{district} {row} Station": 1.75}).items():
            coords_km[name] = (
                district_idx // 3 * 10 + row / 2,
                district_idx % 3 * 10 + east_km,
            )
            routes[name] = str(4 * district_idx + row)
    held_out = {
        name for idx, name in enumerate(coords_km) if idx % 6 == 0 or "Station" in name
    }
    gazetteer_rows = [
        (name, *(km / 111 for km in coords_km[name]))
        for name in routes.keys() - held_out
    ]
    data_dir = data(
        bus_feed=[
            make_bus_row(place=name, route=route) for name, route in routes.items()
        ]
    )
    gazetteer_df = spark.createDataFrame(
        gazetteer_rows, ["name", "latitude", "longitude"]
    )
    geocoded_df = geocode_locations(
        datasets.read_road_rows(spark, data_dir), gazetteer_df, suffix=""
    )

    errors = {"place": [], "street": [], "route": []}
    for name, precision, *point in collect_sorted_rows(
        geocoded_df, "Location", "precision", "latitude", "longitude"
    ):
        assert (precision == "place") == (name not in held_out)
        errors[precision].append(
            math.dist([111 * degrees for degrees in point], coords_km[name])
        )
    assert max(errors["place"]) < 1e-6
    assert mean(errors["street"]) < 0.5 and max(errors["street"]) < 0.8
    assert mean(errors["route"]) < 1.1 and max(errors["route"]) < 1.3
