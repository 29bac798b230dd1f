import pytest

from layover.models.long_delays import long_delay_risk
from tests.support.results import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
)
from tests.support.rows import make_subway_row


def test_auc_meets_threshold_on_holdout_year(spark, usual_dir):
    scored_pdf = (
        long_delay_risk(spark, usual_dir).where("is_long IS NOT NULL").toPandas()
    )
    positive_ranks = scored_pdf.risk.rank()[scored_pdf.is_long]
    n_positive = len(positive_ranks)
    n_negative = len(scored_pdf) - len(positive_ranks)
    concordant_pairs = positive_ranks.sum() - n_positive * (n_positive + 1) / 2
    assert len(scored_pdf) >= 1000
    assert concordant_pairs / (n_positive * n_negative) >= 0.65


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_scores_every_holdout_report_with_same_risk_for_same_features(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = collect_sorted_rows(long_delay_risk(spark, data_dir))
    holdout_sql = """SELECT date, time_text, place, cause, line, delay >= 10 AS is_long
             FROM subway_rows WHERE date >= '2023-01-01'"""
    assert [row[:-1] for row in rows] == run_reference_query(holdout_sql, data_dir)
    assert all(0 <= row[-1] <= 1 for row in rows)
    assert len({(row[:5], row[-1]) for row in rows}) == len({row[:5] for row in rows})


def test_holdout_labels_do_not_leak_into_risk_scores(spark, data):
    def get_risk_scores(delay):
        train_rows = [
            make_subway_row(cause="FIRE", delay=10),
            make_subway_row(cause="DOOR", delay=9),
        ] * 30
        holdout_rows = [
            make_subway_row(date="2023-01-01", cause=code, delay=delay)
            for code in ("DOOR", "FIRE", "X")
        ]
        return collect_sorted_rows(
            long_delay_risk(spark, data(subway_feed=train_rows + holdout_rows)),
            "Code",
            "risk",
        )

    expected = [("DOOR", 0.125), ("FIRE", 0.875), ("X", 0.5)]
    assert_same_rows(get_risk_scores(delay=0), expected)
    assert_same_rows(get_risk_scores(delay=60), expected)


def test_risk_defaults_to_one_half_without_training_data(spark, data):
    data_dir = data(subway_feed=[make_subway_row(date="2023-05-01", place=None)])
    assert collect_sorted_rows(long_delay_risk(spark, data_dir), "risk") == [(0.5,)]
