"""Column expressions for numeric features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from trackloom.schemas import FEATURES


def all_present(columns: Sequence[str] = FEATURES) -> Column:
    """Return true if none of the columns is null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def all_finite(columns: Sequence[str]) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    predicate = " AND ".join(f"abs(double({name})) < double('inf')" for name in columns)
    return expr(f"coalesce({predicate}, false)")


def as_doubles(columns: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles."""
    values = ", ".join(f"double({name})" for name in columns)
    return expr(f"array({values})")


def unpivot_features(columns: Sequence[str] = FEATURES) -> Column:
    """Unpivot the columns into rows of `feature` (the column name) and `value` (a double)."""
    pairs = ", ".join(f"'{name}', double({name})" for name in columns)
    return expr(f"stack({len(columns)}, {pairs}) AS (feature, value)")
