from datetime import datetime

import pandas as pd
import pytest

from layover.jobs.yearly_lake import load_yearly_lake
from layover.operators.codes import parse_code_list
from layover.sources.services import BUS, STREETCAR, SUBWAY
from layover.sources.yearly_files import (
    NANOSECONDS_SETTING,
    read_code_sheet_file,
    read_yearly_files,
)
from tests.support.books import build_feed_sheet, build_workbook
from tests.support.results import collect_sorted_rows
from tests.support.rows import make_feed_row

DAY = datetime(2022, 3, 7)


def format_schema(df):
    return ", ".join(" ".join(column) for column in df.dtypes)


def test_yearly_files_with_different_schemas_are_read_as_one_feed(spark, tmp_path):
    pdfs_by_year = {
        2021: pd.DataFrame({"Date": [DAY], "Route": [7], "Min Delay": [5]}, index=[3]),
        2022: pd.DataFrame(
            {"Report Date": ["3/7/2022"], "Route": ["5D"], "Min Delay": [6.0]}
        ),
        2023: pd.DataFrame({"Line": [8.0], "Min Delay": ["n/a"], "Note": ["dropped"]}),
    }
    for year, pdf in pdfs_by_year.items():
        pdf.to_parquet(tmp_path / f"bus-data-{year}.parquet")
    feed_df = read_yearly_files(spark, f"{tmp_path}/*", BUS)
    assert format_schema(feed_df) == BUS.schema
    assert spark.conf.get(NANOSECONDS_SETTING) == "false"
    assert collect_sorted_rows(
        feed_df, "source_file", "row_index", "report_date", "route_text", "min_delay"
    ) == [
        ("bus-data-2021.parquet", 3, DAY, "7", 5),
        ("bus-data-2022.parquet", 0, DAY, "5D", 6),
        ("bus-data-2023.parquet", 0, None, "8.0", None),
    ]


def test_glob_pattern_excludes_code_sheet_from_subway_feed(spark, tmp_path):
    pd.DataFrame({"Code": ["AAA"]}).to_parquet(
        tmp_path / "subway delay+data-2022.parquet"
    )
    sheet = {"Unnamed: 0": [1.0], "Unnamed: 2": ["AAA"], "Unnamed: 3": ["Doors"]}
    pd.DataFrame(sheet).to_parquet(tmp_path / "codes.parquet")
    feed_df = read_yearly_files(spark, f"{tmp_path}/subway*", SUBWAY)
    assert collect_sorted_rows(feed_df, "code", "source_file") == [
        ("AAA", "subway delay+data-2022.parquet")
    ]
    codes_df = parse_code_list(read_code_sheet_file(spark, f"{tmp_path}/codes.parquet"))
    assert collect_sorted_rows(codes_df) == [("AAA", "Doors")]


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Date,Line,Location\n2022-03-07,501,"ELM, BAY ""C"""\n'
    )
    (tmp_path / "b.csv").write_text("Location,Route,Report Date\nOAK,502,3/7/2022\n")
    feed_df = read_yearly_files(spark, f"{tmp_path}/*.csv", STREETCAR, "csv")
    assert collect_sorted_rows(feed_df, "report_date", "line", "location_text") == [
        (DAY, "501", 'ELM, BAY "C"'),
        (DAY, "502", "OAK"),
    ]


def test_csv_supports_quoted_multiline_fields(spark, tmp_path):
    (tmp_path / "a b+.csv").write_text(
        'Route,Location,Min Delay\n7,"ELM\nAND OAK",5\n8,ASH,6\n'
    )
    feed_df = read_yearly_files(spark, f"{tmp_path}/*.csv", BUS, "csv")
    rows = collect_sorted_rows(feed_df, "route_text", "location_text", "min_delay")
    assert rows == [("7", "ELM\nAND OAK", 5), ("8", "ASH", 6)]


def test_csv_accepts_final_quote_that_does_not_open_a_field(spark, tmp_path):
    records = ['"ELM,",1', '"ELM\n",2', '12" MAIN,3', '"",4']
    for index, record in enumerate(records):
        (tmp_path / f"{index}.csv").write_text(f"Location,Route\n{record}\n")
    feed_df = read_yearly_files(spark, f"{tmp_path}/*.csv", BUS, "csv")
    assert collect_sorted_rows(feed_df, "route_text") == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]


# These records are intentionally malformed.
@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        ("csv", "Route,Location,Min Delay\n7,ELM, BAY C,5\n"),
        ("csv", "Route,Location,Min Delay\n7,ELM\n"),
        ("csv", 'Route,Location,Min Delay\n7,"ELM,5\n8,ASH,6\n'),
        ("csv", 'Route,Location\n6,"OAK"\n7,"ELM ""C""\n8,ASH\n'),
        ("json", '{"Route": 7}\n{"Route": 8, "Loc\n'),
    ],
)
def test_malformed_record_raises_error_with_file_name(
    spark, tmp_path, file_format, text
):
    (tmp_path / f"broken.{file_format}").write_text(text)
    with pytest.raises(Exception, match=f"broken.{file_format}"):
        read_yearly_files(spark, f"{tmp_path}/*", BUS, file_format).select(
            "route_text"
        ).collect()


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_schema_discovery_does_not_run_a_spark_job_per_file(
    spark, tmp_path, file_format
):
    for year in range(2000, 2030):
        pdf = pd.DataFrame({"Line" if year % 2 else "Route": [year]})
        getattr(pdf, f"to_{file_format}")(tmp_path / f"bus-data-{year}", index=False)
    spark.sparkContext.setJobGroup(file_format, "layouts")
    feed_df = read_yearly_files(spark, f"{tmp_path}/*", BUS, file_format)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(file_format)) < 10
    assert collect_sorted_rows(feed_df, "route_text") == [
        (str(year),) for year in range(2000, 2030)
    ]


def test_yearly_lake_loads_only_when_all_inputs_exist(spark, tmp_path):
    def write_parquet(relative_path, **columns):
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        pd.DataFrame(columns, index=[9]).to_parquet(tmp_path / relative_path)

    write_parquet(
        "bus_delay_data/bus-delay-data-2022.parquet",
        Route=7,
        Vehicle=1.0,
        Location="ELM",
    )
    write_parquet("bus_delay_data/bus-delay-data-2023.parquet", Vehicle=2, Route="8")
    write_parquet("subway/subway-delay-data-2023.parquet", Code="AAA", Vehicle=3)
    with pytest.raises(FileNotFoundError, match="one streetcar folder"):
        load_yearly_lake(spark, str(tmp_path))
    (tmp_path / "streetcar").mkdir()
    with pytest.raises(FileNotFoundError, match="one code file"):
        load_yearly_lake(spark, str(tmp_path))

    write_parquet(
        "subway/delay-codes.parquet", **{"Unnamed: 2": "AAA", "Unnamed: 3": "Doors"}
    )
    columns = [
        "service_type",
        "file_year",
        "route",
        "place",
        "code_description",
        "vehicle",
    ]
    assert collect_sorted_rows(load_yearly_lake(spark, str(tmp_path)), *columns) == [
        ("bus", 2022, 7, "Elm", None, 1),
        ("bus", 2023, 8, None, None, 2),
        ("subway", 2023, None, None, "Doors", 3),
    ]


def test_xlsx_time_cell_is_read_as_time_string(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(build_workbook([["Time"], [0.5]]))
    feed_df = read_yearly_files(spark, f"{tmp_path}/a.xlsx", BUS, "xlsx")
    assert collect_sorted_rows(feed_df, "time_text") == [("12:00",)]


def test_json_accepts_numeric_strings(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"Route": 7, "Min Gap": "12.0"}\n{"Min Gap": 3, "x": 1}\n'
    )
    feed_df = read_yearly_files(spark, f"{tmp_path}/*.json", BUS, "json")
    assert collect_sorted_rows(feed_df, "route_text", "min_gap") == [
        (None, 3),
        ("7", 12),
    ]
    assert feed_df.select("row_index").distinct().count() == 2


@pytest.mark.parametrize(
    "service", [BUS, STREETCAR, SUBWAY], ids=lambda service: service.name
)
def test_feed_rows_round_trip_through_workbook(spark, tmp_path, service):
    row = make_feed_row(service, file="north depot-data-2022.xlsx")
    (tmp_path / row["source_file"]).write_bytes(
        build_workbook(build_feed_sheet(service, [row]))
    )
    feed_df = read_yearly_files(spark, f"{tmp_path}/*.xlsx", service, "xlsx")
    del row["published_at"]
    assert format_schema(feed_df) == service.schema
    assert collect_sorted_rows(feed_df, *row) == [tuple(row.values())]


def test_corrupt_workbook_raises_error_with_file_name(spark, tmp_path):
    # Simulate an HTML error page saved in place of the workbook.
    (tmp_path / "broken.xlsx").write_text("<html>Not found</html>")
    with pytest.raises(Exception, match="broken.xlsx"):
        read_yearly_files(spark, f"{tmp_path}/*", BUS, "xlsx").where(
            "route_text > ''"
        ).collect()


def test_code_workbook_is_read_by_column_position(spark, tmp_path):
    sheet = [
        [],
        [None, None, "SUB RMENU CODE", "Text", None, None, "SRT RMENU CODE", "Text"],
        [None, 1, "AAA", "Doors", None, 1, "BBB", "Signals"],
    ]
    (tmp_path / "codes.xlsx").write_bytes(build_workbook(sheet))
    codes_df = parse_code_list(read_code_sheet_file(spark, f"{tmp_path}/codes.xlsx"))
    assert collect_sorted_rows(codes_df) == [("AAA", "Doors"), ("BBB", "Signals")]
