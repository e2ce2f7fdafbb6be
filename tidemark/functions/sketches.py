"""Fixed-memory sketch aggregates for approximate distinct counts (about 0.8% standard error)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, theta_sketch_agg, when, xxhash64

# Log base 2 of the number of buckets in a sketch.
PRECISION = 14


def _hash_value(column: str) -> Column:
    """Hash non-null values, because sketches would otherwise ignore empty strings."""
    return when(col(column).isNotNull(), xxhash64(column))


def hll_sketch(column: str) -> Column:
    """Aggregate into a HyperLogLog sketch of at most 16 KB that supports union."""
    return hll_sketch_agg(_hash_value(column), PRECISION)


def theta_sketch(column: str) -> Column:
    """Aggregate into a Theta sketch of at most 256 KB that supports union and intersection."""
    return theta_sketch_agg(_hash_value(column), PRECISION)
