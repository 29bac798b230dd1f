import pyarrow as pa
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply_column_fn(column_fn, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return apply_column_fn
