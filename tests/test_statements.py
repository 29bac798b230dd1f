"""Check that every analysis with a reference SQL statement matches its result exactly."""

from functools import partial

import pytest

from layover.catalog import ANALYSES
from layover.statements import list_statement_names
from layover.storage.parallel import run_concurrently
from tests.support.results import assert_matches_reference_sql


@pytest.mark.parametrize("name", list_statement_names())
def test_analysis_matches_reference_sql(spark, name, small_dir, awkward_dir, empty_dir):
    def check_dataset(data_dir):
        try:
            assert_matches_reference_sql(
                ANALYSES[name](spark, data_dir), name, data_dir
            )
        except AssertionError as error:
            raise AssertionError(f"on {data_dir}: {error}") from error

    run_concurrently(
        spark,
        *(partial(check_dataset, path) for path in (small_dir, awkward_dir, empty_dir)),
    )
