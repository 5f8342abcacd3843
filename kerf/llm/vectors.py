"""Column expressions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its components are finite. Never returns null."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(all_finite, F.lit(False))


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Return null for an invalid vector.

    Products outside the range of a long are clamped.
    """
    return F.when(
        is_valid_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def vector_key(vector: Column | str) -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    return F.unhex(
        F.format_string(
            "%016x%016x", *(F.xxhash64(F.lit(seed), vector) for seed in (1, 2))
        )
    )
