"""Deterministic range partitioning, independent of the input's order and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 50


def sort_key(id_column: Column, *content_columns: Column) -> Column:
    """Build a hex key that sorts by integer id, nulls first, with ties broken by a content hash."""
    unsigned_hex = F.lpad(
        F.hex(id_column.cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0"
    )
    id_prefix = F.coalesce(F.concat(F.lit("1"), unsigned_hex), F.lit("0"))
    return F.concat(id_prefix, F.lpad(F.hex(F.xxhash64(*content_columns)), 16, "0"))


def sample_range_bounds(key_sizes: DataFrame, n_ranges: int) -> list[str]:
    """Return inclusive upper ``key`` bounds for up to ``n_ranges`` ranges of similar total size.

    Bounds are estimated from a hash-based sample of about 50 keys per range, weighted by
    ``size``. Keys come from ``sort_key``. Empty input produces no ranges.
    """
    total_size, max_key = key_sizes.agg(F.sum(F.col("size") + 1), F.max("key")).first()
    if max_key is None:
        return []
    sample_interval = -(-total_size // (n_ranges * SAMPLES_PER_RANGE))
    sampled_df = key_sizes.filter(
        F.pmod(F.xxhash64("key"), F.lit(sample_interval)) <= F.col("size")
    )
    sample = sorted(
        {max_key, *sampled_df.select("key").distinct().toArrow()["key"].to_pylist()}
    )
    return sorted(
        {sample[(len(sample) * i - 1) // n_ranges] for i in range(1, n_ranges + 1)}
    )


def find_range_index(key: Column, upper_bounds: list[str]) -> Column:
    """Return the index of the range containing ``key``, using binary search."""
    bounds = F.split(F.lit(",".join(upper_bounds)), ",")
    strides = F.lit([1 << bit for bit in range(len(upper_bounds).bit_length(), -1, -1)])

    def advance(index, stride):
        return F.when(
            F.get(bounds, index + stride - 1) < key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
