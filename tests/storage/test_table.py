import pytest
from pyspark.sql import functions as F

from layover.storage import files
from layover.storage.table import Table, partition_filter
from tests.support.results import collect_sorted_rows
from tests.support.stops import stopped_at

SCHEMA = "year int, amount int"
ROWS_BEFORE = [(None, 1), (2021, 2), (2022, 3), (2023, 4)]
ROWS_AFTER = [(None, 10), (2021, 2), (2022, 30)]


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(spark, str(tmp_path / "table"), SCHEMA, ("year",))
    partitioned_table.overwrite(spark.createDataFrame(ROWS_BEFORE, SCHEMA))
    return partitioned_table


def multiply_by_ten(table):
    """Apply a non-idempotent rewrite that also empties a partition, unless already committed."""
    if table.recover() < 1:
        is_affected = ~F.col("year").eqNullSafe(2021)
        retained_df = table.read().filter(is_affected & (F.col("amount") < 4))
        table.rewrite(
            is_affected,
            retained_df.withColumn("amount", F.col("amount") * 10),
            version=1,
        )


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ("year",))
    assert not table.exists()
    assert table.read().dtypes == [("year", "int"), ("amount", "int")]
    assert collect_sorted_rows(table.read()) == []


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_writes_ignore_session_partition_overwrite_mode(
    spark, table, setting, session_mode
):
    setting("spark.sql.sources.partitionOverwriteMode", session_mode)
    replacement_df = spark.createDataFrame([(2023, 9)], SCHEMA)
    table.replace_partitions(replacement_df)
    assert collect_sorted_rows(table.read()) == [*ROWS_BEFORE[:3], (2023, 9)]
    table.overwrite(replacement_df)
    assert collect_sorted_rows(table.read()) == [(2023, 9)]


def test_rewrite_can_read_from_target_table_and_removes_staged_data(table, tmp_path):
    multiply_by_ten(table)
    multiply_by_ten(table)
    assert collect_sorted_rows(table.read()) == ROWS_AFTER
    assert not list(tmp_path.glob("table/_changes/**/*.parquet"))


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [
        (files, "write_marker", False),
        (files, "write_marker", True),
        (Table, "replace_partitions", True),
        (Table, "empty_partitions", True),
        (files.OwnedFolder, "remove", False),
    ],
)
def test_rewrite_is_applied_exactly_once_after_failure_at_any_step(
    table, owner, step, after
):
    with stopped_at(owner, step, after=after):
        multiply_by_ten(table)
    multiply_by_ten(table)
    assert collect_sorted_rows(table.read()) == ROWS_AFTER


def test_recovery_restores_partitions_lost_during_copy(table):
    with stopped_at(Table, "replace_partitions"):
        multiply_by_ten(table)
    table.empty_partitions([[2022], [None]])
    assert table.recover() == 1
    assert collect_sorted_rows(table.read()) == ROWS_AFTER


def test_partition_filter_matches_null_partition(spark, table):
    years_df = spark.createDataFrame([(None,), (2022,), (2022,)], "year int")
    assert collect_sorted_rows(table.read().filter(partition_filter(years_df))) == [
        (None, 1),
        (2022, 3),
    ]
    assert (
        collect_sorted_rows(table.read().filter(partition_filter(years_df.limit(0))))
        == []
    )


def test_rejects_path_traversal_in_partition_value(table):
    with pytest.raises(ValueError, match="not plain"):
        table.empty_partitions([["2021/.."]])
    assert collect_sorted_rows(table.read()) == ROWS_BEFORE


def test_rewrite_of_missing_table_raises_instead_of_creating_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        multiply_by_ten(Table(spark, str(tmp_path / "typo"), SCHEMA, ("year",)))
