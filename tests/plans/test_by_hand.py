"""Check analyses against hand-computed results for a small transit network."""

from datetime import date

import pytest

from layover.catalog import ANALYSES
from tests.support.results import assert_same_rows, collect_sorted_rows
from tests.support.rows import (
    make_bus_row,
    make_code_row,
    make_streetcar_row,
    make_subway_row,
    make_workbook_name,
    write_tables,
)

DAY = date(2022, 3, 7)
MARCH = date(2022, 3, 1)
APRIL = date(2022, 4, 1)
NEXT_MARCH = date(2023, 3, 1)
BUS_FILE, STREETCAR_FILE, SUBWAY_FILE = (
    make_workbook_name(2022, service) for service in ("bus", "streetcar", "subway")
)

# Unless overridden, each report defaults to Monday 7 March 2022 at 08:00, on route 7 or line YU at
# Elm Station, northbound, with cause AAA, vehicle 1001, a delay of 5 and a gap of 10.
INPUT_TABLES = dict(
    bus_feed=[
        make_bus_row(),
        make_bus_row(published="2022-05-01"),
        make_bus_row(
            date="2022-04-04",
            route=" 7.0 ",
            cause="Detour",
            delay=20,
            vehicle=0,
            direction="s/b",
        ),
        make_bus_row(
            date="2023-03-06", time="24:10", place="OAK", delay=None, vehicle=2**31
        ),
        make_bus_row(route="5D", delay=100),
    ],
    streetcar_feed=[
        make_streetcar_row(time="12:35:00 AM", place=" elm station", delay=0)
    ],
    subway_feed=[
        make_subway_row(delay=3),
        make_subway_row(cause="BBB", line="yu", delay=4, day="Tuesday"),
        make_subway_row(cause="aaa", date=None, delay=50),
    ],
    code_sheet=[
        make_code_row("AAA", "Doors", "BBB", "Brakes"),
        make_code_row("BBB", "Brakes", "CCC", "Ice"),
    ],
)

EXPECTED = {
    "feed_row_counts": [("bus", 5), ("streetcar", 1), ("subway", 3)],
    "service_type_counts": [("bus", 4), ("streetcar", 1)],
    "nonzero_vehicle_counts": [(4, 2, 1, 1)],
    "rejected_routes": [("bus", "5D", 1, 100, DAY, DAY)],
    "row_reconciliation": [
        ("bus", 5, 1, 0, 0, 4),
        ("streetcar", 1, 0, 0, 0, 1),
        ("subway", 3, 0, 1, 1, 3),
    ],
    "code_match_audit": [
        ("AAA", 1, 1, 1, 3, "ok"),
        ("BBB", 2, 1, 2, 4, "ambiguous"),
        ("CCC", 1, 0, 0, None, "unused"),
        ("aaa", 0, 1, 0, 50, "unknown"),
    ],
    "feed_file_catalog": [
        ("bus", BUS_FILE, 2022, 5, 2, DAY, date(2023, 3, 6), 1),
        ("streetcar", STREETCAR_FILE, 2022, 1, 1, DAY, DAY, 0),
        ("subway", SUBWAY_FILE, 2022, 3, 1, DAY, DAY, 0),
    ],
    "repeated_reports": [
        ("bus", MARCH, 3, 2, 1, 1, 5),
        ("bus", APRIL, 1, 1, 0, 0, 0),
        ("bus", NEXT_MARCH, 1, 1, 0, 0, 0),
        ("streetcar", MARCH, 1, 1, 0, 0, 0),
        ("subway", MARCH, 2, 2, 0, 0, 0),
        ("subway", None, 1, 1, 0, 0, 0),
    ],
    "field_rule_audit": [
        ("bus", BUS_FILE, 4, 0, 1, 0, 1, 1, 1, 2),
        ("streetcar", STREETCAR_FILE, 1, 0, 0, 0, 0, 0, 0, 0),
        ("subway", SUBWAY_FILE, 3, 1, 0, 1, 0, 1, 0, 2),
    ],
    "road_value_domains": [
        ("Incident", "AAA", 3, 1, "both"),
        ("Incident", "Detour", 1, 0, "bus"),
        ("Location", "Elm Station", 3, 0, "bus"),
        ("Location", " Elm Station", 0, 1, "streetcar"),
        ("Location", "Oak", 1, 0, "bus"),
    ],
    "root_cause_incident": [
        ("bus", "AAA", 3, 10, 5.0, 1 / 3),
        ("bus", "Detour", 1, 20, 20.0, 2 / 3),
        ("streetcar", "AAA", 1, 0, 0.0, None),
    ],
    "root_cause_code": [("AAA", "Doors", 1, 3, 3.0), ("BBB", "Brakes", 2, 8, 4.0)],
    "route_totals": [
        ("bus", 7, 4, 30, 10.0, 20, 40, 1),
        ("streetcar", 7, 1, 0, 0.0, 0, 10, 1),
    ],
    "line_totals": [
        ("Yonge-University (YU)", 1, 3, 3.0, 10, 1),
        ("yu", 2, 8, 4.0, 20, 2),
    ],
    "direction_totals": [
        ("bus", "N", 3, 10, 5.0),
        ("bus", "S", 1, 20, 20.0),
        ("streetcar", "N", 1, 0, 0.0),
        ("subway", "N", 3, 11, 11 / 3),
    ],
    "monthly_trend": [
        ("bus", MARCH, 2, 10, 5.0, None),
        ("bus", APRIL, 1, 20, 20.0, 10),
        ("bus", NEXT_MARCH, 1, None, None, None),
        ("streetcar", MARCH, 1, 0, 0.0, None),
        ("subway", MARCH, 3, 11, 11 / 3, None),
    ],
    "weekday_hour_profile": [
        ("bus", "Monday", 8, 3, 30, 10.0),
        ("bus", "Monday", None, 1, None, None),
        ("streetcar", "Monday", 0, 1, 0, 0.0),
        ("subway", "Monday", 8, 1, 3, 3.0),
        ("subway", "Tuesday", 8, 2, 8, 4.0),
    ],
    "top_causes_per_route": [
        ("bus", 7, 1, "Detour", 1, 20, 1.0),
        ("bus", 7, 2, "AAA", 3, 10, 1.0),
        ("streetcar", 7, 1, "AAA", 1, 0, 1.0),
    ],
    "route_year_over_year": [
        ("bus", 7, MARCH, 2, 10, None, None, None),
        ("bus", 7, APRIL, 1, 20, None, None, None),
        ("bus", 7, NEXT_MARCH, 1, 0, 2, 10, 0.0),
        ("streetcar", 7, MARCH, 1, 0, None, None, None),
    ],
    "route_delay_percentiles": [("bus", 7, 2022, 3, 5, 20, 20)],
    "interchange_hotspots": [("Elm Station", 7, 30, 0, 57, 1)],
}


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("network"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_matches_hand_computed_results(spark, network, name):
    assert_same_rows(
        collect_sorted_rows(ANALYSES[name](spark, network)), EXPECTED[name]
    )


def test_balanced_design_effects_equal_ratios_to_geometric_mean(spark, data):
    delays = {("1", "Door"): 1, ("1", "Fire"): 9, ("2", "Door"): 4, ("2", "Fire"): 36}
    rows = [
        make_bus_row(route=route, cause=cause, delay=delay)
        for (route, cause), delay in delays.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            ANALYSES["route_cause_effects"](spark, data(bus_feed=rows))
        ),
        [
            ("hour", "8", 4, 1.0),
            ("incident", "Door", 2, 1 / 3),
            ("incident", "Fire", 2, 3.0),
            ("route", "bus 1", 2, 0.5),
            ("route", "bus 2", 2, 2.0),
        ],
    )
