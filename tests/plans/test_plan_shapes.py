"""Check the query plan properties required to scale to large datasets."""

import re

import pytest

from layover import datasets
from layover.catalog import ANALYSES
from layover.jobs.reissues import NetworkTable
from tests.support.results import assert_matches_reference_sql, get_physical_plan

ROAD_SCHEMA_TEMPLATE = (
    "Date date, {}Time string, Day string, Location string, Incident string, "
)
DELAY_COLUMNS_DDL = "Min Delay int, Min Gap int, Direction string, "
TABLE_SCHEMAS = {
    "bus_delays": ROAD_SCHEMA_TEMPLATE.format("Bus_Route int, ")
    + DELAY_COLUMNS_DDL
    + "Bus_Number int",
    "streetcar_delays": ROAD_SCHEMA_TEMPLATE.format("Strcar_Route int, ")
    + DELAY_COLUMNS_DDL
    + "Strcar_Number int",
    "subway_delays": f"Date date, Time string, Day string, Station string, {DELAY_COLUMNS_DDL}"
    "Line string, Train_Num int, Delay_Code string, Code_Description string",
    "road_delays": ROAD_SCHEMA_TEMPLATE.format("")
    + DELAY_COLUMNS_DDL
    + "service_type string",
    "all_delays": f"Date date, Time string, Day string, {DELAY_COLUMNS_DDL}service_type string",
}


@pytest.fixture
def plan(spark, small_dir, capsys):
    return lambda name: get_physical_plan(ANALYSES[name](spark, small_dir), capsys)


@pytest.mark.parametrize("name", TABLE_SCHEMAS)
def test_warehouse_table_has_expected_schema(spark, empty_dir, name):
    columns = ANALYSES[name](spark, empty_dir).dtypes
    assert ", ".join(map(" ".join, columns)) == TABLE_SCHEMAS[name]


@pytest.mark.parametrize("name", TABLE_SCHEMAS)
def test_warehouse_table_plan_has_no_shuffle_or_python_udf(plan, name):
    assert not re.search(r"\bExchange\b|Python|InArrow|InPandas", plan(name))


def test_code_lookup_is_broadcast_only_below_threshold(plan, setting):
    assert "BroadcastHashJoin" in plan("subway_delays")
    setting("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in plan("subway_delays")


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("hotspot_locations")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_text) == [
        "route_text:string,location_text:string,min_delay:bigint",
        "line:string,location_text:string,min_delay:bigint",
    ]
    assert (
        len(re.findall(r"PushedFilters: .*IsNotNull\(location_text\)", plan_text)) == 2
    )
    assert "TakeOrderedAndProject" in plan_text


def test_network_table_prunes_partitions_by_service_and_year(
    spark, small_dir, tmp_path, capsys
):
    network = NetworkTable(spark, str(tmp_path))
    network.build(datasets.read_warehouse_rows(spark, small_dir))
    filtered_df = network.table.read().where(
        "service_type = 'bus' AND file_year = 2023"
    )
    assert re.search(
        r"PartitionFilters: .*= bus.*= 2023", get_physical_plan(filtered_df, capsys)
    )


@pytest.mark.parametrize(
    "name",
    [
        "all_delays",
        "archive_quarantine",
        "monthly_refresh",
        "missing_delay_fill",
        "subway_knock_on",
        "route_disruption_episodes",
        "network_disruption_clusters",
        "location_spelling_groups",
    ],
)
def test_results_match_reference_with_auto_broadcast_disabled(
    spark, awkward_dir, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_matches_reference_sql(ANALYSES[name](spark, awkward_dir), name, awkward_dir)
