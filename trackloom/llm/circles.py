"""Partition potentially similar sets into tiles of bounded size for a set similarity join.

Similar sets share a shingle in their prefixes. Sets that share such a shingle are assigned to a candidate group
(`circle`) keyed by their minimum set id, so each set is shuffled to a few groups instead of once per shingle.
Large groups are split into blocks, and a tile is a pair of blocks. The input sets have a `set_id`, a `size`, and
an ordered `shingles` array containing only the shingles that also occur in other sets.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackloom.operators.skew import skew_join
from trackloom.sources.scratch import materialize, materialize_and_measure
from trackloom.sources.tables import create_empty_df

# Fixed cost added to each set's shingle count, which limits the number of small sets per block.
SET_OVERHEAD = 128


def _capped_volume(block_volume: int) -> str:
    """Build SQL for a set's volume, capped at half a block because sets are never split across blocks."""
    return f"least(size(shingles) + {SET_OVERHEAD}, {max(block_volume // 2, 1)})"


def min_overlap(ratio: Fraction) -> str:
    """Build SQL for the minimum number of shingles that covers `ratio` of a set's `size`."""
    return (
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def min_overlap_for_equal_size(threshold: Fraction) -> str:
    """Build SQL for the overlap required with a set of equal `size`, which is a lower bound for larger sets."""
    return min_overlap(2 * threshold / (1 + threshold))


def with_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the sets that have candidate matches and add their sorted candidate group ids as `circles`."""
    prefixes = sets.selectExpr(
        "set_id",
        f"size(shingles) - {min_overlap_for_equal_size(threshold)} + 1 AS short_prefix",
        f"posexplode(slice(shingles, 1, int(size(shingles) - {min_overlap(threshold)} + 1))) AS (place, shingle)",
    )
    # The first shingle that a similar pair shares must be in the short prefix of the smaller set.
    shingle_groups = (
        prefixes.groupBy("shingle")
        .agg(
            expr("min(set_id) AS circle"),
            expr("count(*) > 1 AND any(place < short_prefix) AS meets"),
        )
        .filter("meets")
        .drop("meets")
    )
    assignments = skew_join(
        prefixes.select("set_id", "shingle"), shingle_groups, ["shingle"]
    )
    return sets.join(
        assignments.groupBy("set_id").agg(
            expr("sort_array(collect_set(circle)) AS circles")
        ),
        "set_id",
    )


def find_cliques(
    members: DataFrame, threshold: Fraction, block_volume: int
) -> DataFrame:
    """Find cliques of mutually similar sets without pairwise comparison; return `set_id`, `clique` and `links`.

    The consensus of a large candidate group is the shingles found in a majority of its sets. Two sets that each cover
    enough of it must be similar, so large groups of near-duplicates take only linear work. Each set is tested only in
    its largest group, which keeps cliques disjoint. `clique` is the minimum set id in the clique, and `links` is the
    total `weight` of its other sets.
    """
    assignments = members.selectExpr(
        "set_id",
        f"{_capped_volume(block_volume)} AS volume",
        "explode(circles) AS circle",
    )
    large_groups = (
        assignments.groupBy("circle")
        .agg(expr("sum(volume) AS volume"))
        .filter(f"volume > {block_volume}")
    )
    large_groups, num_large_groups = materialize_and_measure(large_groups, "count(*)")
    if not num_large_groups:
        return create_empty_df(
            members.sparkSession, "set_id bigint, clique bigint, links bigint"
        )

    by_set = skew_join(assignments.drop("volume"), large_groups, ["circle"]).groupBy(
        "set_id"
    )
    assigned = materialize(
        members.join(
            by_set.agg(expr("max(struct(volume, circle)).circle AS home")), "set_id"
        )
    )
    shingle_counts = (
        assigned.selectExpr("home", "explode(shingles) AS shingle")
        .groupBy("home", "shingle")
        .count()
    )
    consensus = (
        skew_join(
            shingle_counts.filter("count > 1"),
            assigned.groupBy("home").agg(expr("count(*) AS voters")),
            ["home"],
        )
        .filter("2 * count > voters")
        .groupBy("home")
        .agg(expr("collect_list(shingle) AS consensus"))
    )
    overlap_lower_bound = (
        "2 * size(array_intersect(shingles, consensus)) - size(consensus)"
    )
    clique_members = skew_join(assigned, consensus, ["home"]).filter(
        f"{overlap_lower_bound} >= {min_overlap_for_equal_size(threshold)}"
    )
    clique_members = materialize(clique_members.select("set_id", "weight", "home"))
    cliques = clique_members.groupBy("home").agg(
        expr("min(set_id) AS clique"), expr("sum(weight) AS total")
    )
    return skew_join(clique_members, cliques, ["home"]).selectExpr(
        "set_id", "clique", "total - weight AS links"
    )


def into_tiles(members: DataFrame, cliques: DataFrame, block_volume: int) -> DataFrame:
    """Replicate each set to every tile that includes its `block`. A tile is blocks `low` and `high` of a `circle`.

    Sets in a candidate group's largest clique go into inner blocks, which need not be compared with each other.
    A set that belongs to no clique uses its own id as its `clique`.
    """
    assignments = members.join(
        cliques.select("set_id", "clique"), "set_id", "left"
    ).selectExpr("*", "explode(circles) AS circle")
    block_layouts = (
        assignments.groupBy("circle", "clique")
        .agg(expr(f"sum({_capped_volume(block_volume)}) AS volume"))
        .groupBy("circle")
        .agg(
            expr("sum(volume) AS volume"),
            expr("max(nvl2(clique, struct(volume, clique), NULL)) AS largest"),
        )
        .filter(f"volume > {block_volume}")
        .selectExpr(
            "circle",
            "largest.clique AS inner_clique",
            f"int(ceil(largest.volume / {block_volume})) AS n_inner",
            f"int(ceil((volume - coalesce(largest.volume, 0)) / {block_volume})) AS n_outer",
        )
    )
    is_inner = "clique = inner_clique"
    set_hash = "xxhash64(set_id)"
    return (
        skew_join(assignments, materialize(block_layouts), ["circle"], "left")
        .fillna({"n_inner": 0, "n_outer": 1})
        .selectExpr(
            *members.columns,
            "circle",
            "coalesce(clique, set_id) AS clique",
            f"if({is_inner}, n_outer + pmod({set_hash}, n_inner), pmod({set_hash}, n_outer)) AS block",
            f"posexplode(array_repeat(true, n_outer + if({is_inner}, 0, n_inner))) AS (other, meets)",
        )
        .selectExpr(
            "* EXCEPT (other, meets)",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
    )
