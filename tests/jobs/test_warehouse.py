from collections import Counter
from datetime import date

import pytest

from layover.jobs.lake import store_feeds
from layover.jobs.warehouse import Warehouse, load_warehouse, workbook_warehouse_load
from layover.plans.warehouse.tables import TABLE_SERVICES
from layover.sources.lake import Lake, IncompleteLakeError
from layover.sources.services import BUS, SUBWAY
from layover.sources.tables import read_code_sheet, read_feeds
from layover.storage.table import Table
from tests.support.books import build_feed_sheet, build_workbook
from tests.support.results import (
    assert_matches_reference_sql,
    list_parquet_files,
    collect_sorted_rows,
)
from tests.support.rows import (
    make_bus_row,
    make_code_row,
    make_download_row,
    make_subway_row,
    make_workbook_name,
)
from tests.support.stops import stopped_at


@pytest.fixture(scope="module")
def lake(spark, awkward_dir, tmp_path_factory):
    populated_lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    store_feeds(read_feeds(spark, awkward_dir), populated_lake)
    populated_lake.code_sheet.overwrite(read_code_sheet(spark, awkward_dir))
    return populated_lake


def test_second_append_doubles_row_counts_and_keeps_existing_files(
    spark, lake, tmp_path
):
    def append():
        warehouse = Warehouse(spark, str(tmp_path))
        summary_df = load_warehouse(lake, warehouse, "append", False, ", Ontario")
        return collect_sorted_rows(
            summary_df, "table_name", "service_type", "row_count"
        ), list_parquet_files(tmp_path)

    (initial_counts, initial_files), (final_counts, final_files) = append(), append()
    assert final_counts == [
        (table, service, 2 * row_count) for table, service, row_count in initial_counts
    ]
    assert initial_files < final_files
    assert "Code" in spark.read.parquet(str(tmp_path / "subway_delays_table")).columns
    road_df = spark.read.parquet(str(tmp_path / "road_delays_table"))
    assert ("Elm Station, Ontario",) in collect_sorted_rows(road_df, "Location")


def test_load_supports_custom_format_and_path_template(
    spark, lake, awkward_dir, tmp_path
):
    warehouse = Warehouse(
        spark, f"{tmp_path}/delays.{{table}}", "orc", {"compression": "zlib"}
    )
    assert_matches_reference_sql(
        load_warehouse(lake, warehouse), "warehouse_load", awkward_dir
    )
    assert list(tmp_path.glob("delays.all_delays_table/*.zlib.orc"))


def test_load_supports_catalog_tables(spark, lake, awkward_dir):
    spark.sql("CREATE DATABASE delays")
    load_warehouse(lake, Warehouse(spark, "delays", in_catalog=True))
    assert_matches_reference_sql(
        spark.table("delays.road_delays_table"), "road_delays", awkward_dir
    )


@pytest.mark.parametrize("describe_codes", [True, False])
def test_missing_lake_path_raises_instead_of_truncating_warehouse(
    spark, tmp_path, describe_codes
):
    lake = Lake(spark, str(tmp_path / "typo"))
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_warehouse(lake, warehouse, describe_codes=describe_codes)


def test_incomplete_lake_leaves_warehouse_unchanged(spark, lake, data, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    new_lake = Lake(spark, f"{tmp_path}/new")
    load_warehouse(lake, warehouse)
    files_before = list_parquet_files(warehouse.location)

    def make_feeds(year):
        return read_feeds(
            spark, data(bus_feed=[make_bus_row(file=make_workbook_name(year))])
        )

    new_lake.code_sheet.overwrite(lake.read_code_sheet())
    with pytest.raises(IncompleteLakeError, match="never ingested"):
        load_warehouse(new_lake, warehouse)
    with stopped_at(Table, "replace_partitions"):
        store_feeds(make_feeds(2023), new_lake)
    store_feeds(make_feeds(2022), new_lake)
    with pytest.raises(IncompleteLakeError, match="redo feed 2023"):
        load_warehouse(new_lake, warehouse)
    assert list_parquet_files(warehouse.location) == files_before

    store_feeds(make_feeds(2023), new_lake)
    summary_df = load_warehouse(new_lake, warehouse).filter(
        "table_name = 'all_delays_table'"
    )
    counts = collect_sorted_rows(summary_df, "service_type", "row_count")
    assert counts == [("bus", 2), ("streetcar", 0), ("subway", 0)]


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_load_scans_each_lake_file_once(spark, lake, tmp_path, monkeypatch, mode):
    scan_counts = Counter()
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def spy_write(df):
        scan_counts.update(path for path in df.inputFiles() if f"{lake.path}/" in path)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(spy_write))
    load_warehouse(lake, Warehouse(spark, str(tmp_path)), mode)
    assert list(scan_counts.values()) == [1] * len(list_parquet_files(lake.path))


def test_loads_current_download_for_each_year(spark, data):
    def make_bus_workbook(delay):
        return build_workbook(
            build_feed_sheet(BUS, [make_bus_row(delay=delay), make_bus_row(route="7F")])
        )

    subway_workbook = build_workbook(
        build_feed_sheet(
            SUBWAY, [make_subway_row(cause="AAA"), make_subway_row(cause="unlisted")]
        )
    )
    downloads = [
        make_download_row(1, make_bus_workbook(1), year=2022, resource="a2023"),
        make_download_row(2, make_bus_workbook(10), year=2022),
        make_download_row(3, make_bus_workbook(100), year=2023),
        make_download_row(4, make_bus_workbook(1000), year=2019),
        make_download_row(5, subway_workbook, "subway"),
        make_download_row(6, None, "streetcar"),
    ]
    data_dir = data(
        workbooks=downloads, code_sheet=[make_code_row("AAA", "Doors", "AAA", "Doors")]
    )
    day = date(2022, 3, 7)
    expected_metrics = {
        "bus": (3, 1110, 30, day, day),
        "streetcar": (0, None, None, None, None),
        "subway": (2, 10, 20, day, day),
    }
    assert collect_sorted_rows(workbook_warehouse_load(spark, data_dir)) == [
        (table, service.name, *expected_metrics[service.name])
        for table, services in sorted(TABLE_SERVICES.items())
        for service in services
    ]
    single_year_df = workbook_warehouse_load(spark, data_dir, years=[2023]).filter(
        "row_count > 0"
    )
    assert (
        collect_sorted_rows(single_year_df, "service_type", "delay_minutes")
        == [("bus", 100)] * 3
    )
