from datetime import date, timedelta

import numpy as np
import pytest

from layover.models.forecast import daily_incident_forecast
from tests.support.results import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.rows import make_bus_row

START = date(2023, 10, 1)
FORECAST_DATES = [START + timedelta(days) for days in range(28)]


def query_daily_counts(data_dir):
    counts_sql = """SELECT service_type, route, date, count(*) FROM road_rows
                WHERE route IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""
    return {
        tuple(key): count for *key, count in run_reference_query(counts_sql, data_dir)
    }


def test_forecast_beats_seasonal_naive_baseline(spark, usual_dir):
    counts = query_daily_counts(usual_dir)
    squared_error = 0
    naive_squared_error = 0
    for service, route, day, actual, forecast in collect_sorted_rows(
        daily_incident_forecast(spark, usual_dir)
    ):
        same_weekday = START + timedelta((day - START).days % 7 - 7)
        squared_error += (actual - forecast) ** 2
        naive_squared_error += (
            actual - counts.get((service, route, same_weekday), 0)
        ) ** 2
    assert 0 < squared_error <= 0.9 * naive_squared_error


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_forecast_covers_full_horizon_for_each_route_with_history(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    counts = query_daily_counts(data_dir)
    rows = collect_sorted_rows(daily_incident_forecast(spark, data_dir))
    routes = sorted({(service, route) for service, route, day in counts if day < START})
    expected = [
        (*route, day, counts.get((*route, day), 0))
        for route in routes
        for day in FORECAST_DATES
    ]
    assert [row[:-1] for row in rows] == expected
    assert all(np.isfinite(row[-1]) and row[-1] >= 0 for row in rows)


@pytest.mark.parametrize("later_reports", [0, 50])
def test_constant_history_gives_constant_forecast_regardless_of_future_data(
    spark, data, later_reports
):
    history = [
        make_bus_row(date=str(START - timedelta(days))) for days in range(1, 100)
    ] * 2
    data_dir = data(bus_feed=history + [make_bus_row(date=str(START))] * later_reports)
    forecast = collect_sorted_rows(
        daily_incident_forecast(spark, data_dir), "day", "forecast"
    )
    assert_same_rows(forecast, [(day, 2.0) for day in FORECAST_DATES])


def test_extrapolates_trend_despite_missing_month_and_mistyped_year(spark, data):
    daily_counts = {
        START - timedelta(days): round(20 * 1.3 ** (-days / 364))
        for days in range(1, 1100)
    }
    observed_days = [day for day in daily_counts if (day.year, day.month) != (2021, 10)]
    feed = [
        make_bus_row(date=str(day))
        for day in observed_days
        for _ in range(daily_counts[day])
    ]
    data_dir = data(bus_feed=[*feed, make_bus_row(date="1923-05-01")])
    forecast = collect_sorted_rows(daily_incident_forecast(spark, data_dir), "forecast")
    assert [count for (count,) in forecast] == pytest.approx([20.2] * 28, rel=0.03)
