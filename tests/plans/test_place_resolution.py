"""Tests for place name resolution. All names and misspellings are synthetic."""

import random

import pytest

from layover.plans.places.resolution import (
    place_name_resolution,
    resolve_places,
    resolved_hotspots,
)
from tests.support.results import run_reference_query, collect_sorted_rows
from tests.support.rows import make_bus_row, make_subway_row

STATION = "Maplewood Station"
CORNER = "Birchfield And Cedarview"
SPELLINGS = {
    STATION: (300, STATION, "itself"),
    "Maplewood Stn": (40, STATION, "form"),
    " Máplewood  Station (upper Level)": (3, STATION, "form"),
    "Maplewood Station - " + "held at the lights " * 200: (1, STATION, "form"),
    "Maplewod Station": (2, STATION, "typo"),
    "Mapelwood Station": (1, STATION, "typo"),
    "Maplewod Statlon": (1, STATION, "typo"),
    "Maplewood Sta": (5, STATION, "cut_off"),
    "Maplewood": (5, STATION, "cut_off"),
    CORNER: (100, CORNER, "itself"),
    "Cedarview & Birchfield": (30, CORNER, "form"),
    "Birchfield/cedarview": (9, CORNER, "form"),
    "Cedarview And Bir": (2, CORNER, "cut_off"),
    # One edit away from the station name, but too frequent to be a typo.
    "Maplewool Station": (200, "Maplewool Station", "itself"),
    # An ambiguous prefix with two likely completions is left unchanged.
    "Birchfield And Cedarhill": (90, "Birchfield And Cedarhill", "itself"),
    "Birchfield And Ced": (2, "Birchfield And Ced", "itself"),
    "(no place given)": (1, "(no place given)", "itself"),
    "": (7, "", "itself"),
}


def run_place_resolution(spark, counts):
    return resolve_places(
        spark.createDataFrame(counts.items(), "place string, reports bigint")
    )


def test_resolves_each_variant_type_without_merging_distinct_places(spark):
    counts = {place: report_count for place, (report_count, *_) in SPELLINGS.items()}
    assert {
        place: tuple(rest)
        for place, *rest in collect_sorted_rows(run_place_resolution(spark, counts))
    } == SPELLINGS


def test_does_not_merge_different_streets_numbers_or_directions(spark):
    counts = {
        "Queen - Spadina": 40,
        "Queen - Broadview": 500,
        "Queen": 600,
        "Jane, Wilson": 40,
        "Jane, Finch": 500,
        "Lawrence East Station": 40,
        "Lawrence West Station": 500,
        "Highway 404": 40,
        "Highway 401": 500,
        "Highway 40": 1,
        "Dundas St E": 3,
        "Dundas St W": 500,
        "Dundas St": 3,
        "Dundas Station": 900,
        "Ossington And Dupont": 50,
        "Bloor (ossington)": 5,
        "Bloor (dupont)": 50,
    }
    actual = collect_sorted_rows(
        run_place_resolution(spark, counts), "place", "resolved_place"
    )
    assert actual == sorted(zip(counts, counts))


def test_normalizes_street_abbreviations_and_intersection_separators(spark):
    expected = {
        "King St And Bay St": "King Street And Bay Street",
        "Bay St. At King Stret": "King Street And Bay Street",
        "St. Clair Ave W / Avenue Rd": "Saint Clair Avenue West And Avenue Road",
        "Queen - Spadina": "Queen And Spadina",
        "Spadina, Queen": "Queen And Spadina",
        "Queen And Spadina, Bay C": "Queen And Spadina",
        "Lawrence Wst Station": "Lawrence West Station",
    }
    counts = dict.fromkeys(expected, 2) | dict.fromkeys(expected.values(), 100)
    assert expected.items() <= set(
        collect_sorted_rows(
            run_place_resolution(spark, counts), "place", "resolved_place"
        )
    )


def test_resolves_randomly_corrupted_names_with_high_recall(spark):
    rng = random.Random(3)

    def generate_street_name():
        return "".join(
            rng.choice("bcdfglmnprstv") + rng.choice("aeiou") for _ in range(4)
        )

    def generate_variants(name):
        pos = rng.randrange(1, len(name) - 1)
        yield name[:pos] + name[pos + 1 :]
        yield name[:pos] + rng.choice("xyz") + name[pos + rng.randrange(2) :]
        yield name[: -rng.randrange(1, 5)]
        yield " & ".join(reversed(name.split(" and "))).replace(
            "station", "stn"
        ) + " (north side)"

    names = [
        f"{generate_street_name()} {rng.choice(['station', 'and ' + generate_street_name()])}"
        for _ in range(150)
    ]
    expected = {
        spelling: name for name in names for spelling in generate_variants(name)
    }
    counts = dict.fromkeys(expected, 1) | dict.fromkeys(names, 30)
    actual = dict(
        collect_sorted_rows(
            run_place_resolution(spark, counts), "place", "resolved_place"
        )
    )
    assert all(actual[name] == name for name in names)
    unresolved = [
        spelling for spelling, name in expected.items() if actual[spelling] != name
    ]
    assert len(unresolved) <= 0.05 * len(expected)
    assert not any(actual[spelling] in names for spelling in unresolved)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_each_place_resolves_to_exactly_one_canonical_name(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_sorted_rows(place_name_resolution(spark, data_dir))
    counts_sql = (
        "SELECT place, count(*) FROM reports WHERE place IS NOT NULL GROUP BY ALL"
    )
    assert [row[:2] for row in rows] == run_reference_query(counts_sql, data_dir)
    canonical_by_place = {place: canonical for place, _, canonical, _ in rows}
    assert all(
        canonical_by_place[canonical] == canonical
        for canonical in canonical_by_place.values()
    )


def test_hotspots_aggregate_delay_across_spellings_and_services(spark, data):
    data_dir = data(
        subway_feed=[make_subway_row(place=STATION.upper(), delay=2)] * 5,
        bus_feed=[
            make_bus_row(place="maplewood stn", delay=30),
            make_bus_row(place="MAPLEWOD STATION", delay=None),
            make_bus_row(place=CORNER, delay=None),
            make_bus_row(place=None),
        ],
    )
    assert collect_sorted_rows(resolved_hotspots(spark, data_dir)) == [
        (CORNER, 1, 1, 0, 0),
        (STATION, 3, 7, 40, 30),
    ]
