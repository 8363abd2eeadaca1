"""Group identical sets so that expensive computations run only once per distinct set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackloom.operators.skew import skew_join
from trackloom.sources.scratch import materialize


def group_identical_sets(
    members: DataFrame, id_col: str, element_col: str
) -> DataFrame:
    """Group the set IDs in `members` that have exactly the same elements. Input rows must be distinct.

    Returns one row per ID with `size` (element count), `leader` (smallest ID with the same set)
    and `copies` (number of IDs with that set). Sets are never collected: they are compared by
    size and a 128-bit fingerprint built from the hashes of their elements.
    """
    fingerprint_cols = ["size", "_first_hash", "_second_hash"]
    sets = members.groupBy(id_col).agg(
        expr("count(*) AS size"),
        expr(f"bit_xor(xxhash64(1, {element_col})) AS _first_hash"),
        expr(f"bit_xor(xxhash64(2, {element_col})) AS _second_hash"),
    )
    sets = materialize(sets)
    groups = sets.groupBy(*fingerprint_cols).agg(
        expr(f"min({id_col}) AS leader"), expr("count(*) AS copies")
    )
    return skew_join(sets, groups, fingerprint_cols).select(
        id_col, "size", "leader", "copies"
    )
