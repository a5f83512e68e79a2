"""Small predicates and bucketing expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(col="t") -> Column:
    """True for a non-null value that is not NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def is_moving(col="v") -> Column:
    """The moving-vehicle filter: speed strictly above zero.

    Spark orders NaN above every number, so ``NaN > 0`` would be true; the
    explicit NaN test keeps NaN speeds out, as the producer's filter does.
    Null speeds fail the comparison. The predicate is pushed into Parquet
    scans.
    """
    c = _c(col)
    return (c > 0) & ~F.isnan(c)


def slot_of(col, width: float) -> Column:
    """Lower edge of the fixed-width slot holding ``col``: floor(col / width) * width.

    Null for null or NaN input.
    """
    c = _c(col)
    return F.when(~F.isnan(c), (F.floor(c / F.lit(float(width))) * F.lit(float(width))).cast("double"))


def hour_of(col="t") -> Column:
    """Simulation hour floor(t / 3600) as an INT; null for null or NaN t."""
    c = _c(col)
    return F.when(~F.isnan(c), F.floor(c / F.lit(3600.0)).cast("int"))
