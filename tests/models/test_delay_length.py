import numpy as np
import pytest

from layover.models.delay_length import delay_minutes_model
from tests.support.results import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.rows import make_bus_row, make_streetcar_row

KEY_COLUMNS = ["service_type", "source_file", "row_index"]


def test_model_beats_median_baseline_on_holdout_year(spark, usual_dir):
    labeled_pdf = (
        delay_minutes_model(spark, usual_dir).where("actual_delay >= 0").toPandas()
    )
    train_median_sql = (
        "SELECT median(delay) FROM road_rows WHERE date < '2023-01-01' AND delay >= 0"
    )
    [(median,)] = run_reference_query(train_median_sql, usual_dir)
    mae = (labeled_pdf.actual_delay - labeled_pdf.predicted_delay).abs().mean()
    assert len(labeled_pdf) >= 1000
    assert mae <= 0.9 * (labeled_pdf.actual_delay - median).abs().mean()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_each_holdout_report_gets_one_valid_prediction(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_sorted_rows(delay_minutes_model(spark, data_dir))
    holdout_sql = f"SELECT {', '.join(KEY_COLUMNS)}, delay FROM road_rows WHERE date >= '2023-01-01'"
    assert [row[:-1] for row in rows] == run_reference_query(holdout_sql, data_dir)
    assert all(np.isfinite(row[-1]) and row[-1] >= 0 for row in rows)


def test_holdout_labels_do_not_leak_into_predictions(spark, data):
    def get_predictions(delay):
        train_rows = [
            make_bus_row(cause="Detour", delay=40),
            make_bus_row(cause="Doors", delay=2),
        ] * 50
        causes = ["Detour", "Doors", "Never seen"]
        holdout_rows = [
            make_bus_row(date="2023-01-01", cause=cause, delay=delay, gap=delay)
            for cause in causes
        ]
        predictions_df = delay_minutes_model(
            spark, data(bus_feed=train_rows + holdout_rows)
        )
        return collect_sorted_rows(predictions_df, "row_index", "predicted_delay")

    predictions = get_predictions(delay=1)
    assert_same_rows(get_predictions(delay=900), predictions)
    detour, doors, unseen = (minutes for _, minutes in predictions)
    assert doors < unseen < detour


def test_predicts_zero_delay_without_training_data(spark, data):
    data_dir = data(
        streetcar_feed=[make_streetcar_row(date="2023-05-01", time=None, cause=None)]
    )
    assert collect_sorted_rows(
        delay_minutes_model(spark, data_dir), "predicted_delay"
    ) == [(0.0,)]
