"""Genre codes and their names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get

# Genre names, indexed by zero-based class code.
GENRES = (
    "blues",
    "classical",
    "country",
    "edm",
    "hip hop",
    "jazz",
    "metal",
    "pop",
    "r&b",
    "rock",
)

# Genre label used in reports for tracks that could not be scored.
UNKNOWN_GENRE = "unknown"


def genre_name(code: Column | str) -> Column:
    """Return the genre name for a class code, or null if the code is null or unknown."""
    names = ", ".join(f"'{name}'" for name in GENRES)
    return get(expr(f"array({names})"), code)


def is_genre_code(code_col: str) -> Column:
    """Return true if the column holds a valid genre code. The result is never null."""
    return expr(f"coalesce({code_col} BETWEEN 0 AND {len(GENRES) - 1}, false)")


def top_voted_code(votes_col: str) -> Column:
    """Return the code with the most votes in an array indexed by code; ties go to the lowest code."""
    return expr(f"int(array_position({votes_col}, array_max({votes_col})) - 1)")
