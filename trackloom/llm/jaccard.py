"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Sort each set by a global shingle order, rarest first. Sets with too few shared shingles cannot match.
2. Deduplicate sets with the same fingerprint (size and shared shingles) into one weighted set. This covers exact
   duplicates as well as templated pages that differ only in text unique to each page.
3. Build candidate groups (the `circle` column) with prefix filtering. Within a group, near-duplicates that provably
   all match form a clique, and the rest is partitioned into tiles of bounded size.
4. Join each tile using a trie. Tiles emit spanning trees and match counts, never the individual pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr, to_json

from trackloom.llm.circles import (
    min_overlap,
    find_cliques,
    into_tiles,
    min_overlap_for_equal_size,
    with_candidate_groups,
)
from trackloom.llm.kernels.set_trie import Sets, find_similar_sets
from trackloom.llm.shingle_sets import count_shingles, build_sorted_shingle_sets
from trackloom.operators.components import connected_components
from trackloom.operators.ranking import top_n_per_group
from trackloom.operators.skew import shuffle_partitions, skew_join
from trackloom.session import default_settings
from trackloom.sources.scratch import (
    release_materialized,
    freeing_its_steps,
    materialize,
)

# Approximate number of shingles per block of sets. Each tile holds two blocks.
SHINGLES_PER_BLOCK = 2**18

# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping the one whose text sorts last.

    Texts are shuffled only if there are duplicate ids.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if (
        docs.groupBy("doc_id")
        .agg(count("*").alias("uses"))
        .filter("uses > 1")
        .isEmpty()
    ):
        return docs
    keyed = docs.selectExpr("struct(*) AS doc", "doc_id", "text")
    return top_n_per_group(
        keyed, ["doc_id"], [desc("text"), to_json("doc")], 1, "place"
    ).select("doc.*")


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the matching document count and minimum connected set id for each set with matches in the tile.

    A pair that shares several candidate groups is counted only in the first. Pairs within a clique are skipped.
    """
    tile = tile.sort_by("block").combine_chunks().to_batches()[0]
    set_ids, sizes, weights, blocks = (
        tile[name].to_numpy() for name in ("set_id", "size", "weight", "block")
    )
    cliques = tile["clique"].to_numpy()
    group_id, low_block, high_block = (
        tile[name][0].as_py() for name in ("circle", "low", "high")
    )
    indexed = np.flatnonzero(blocks == low_block)
    probes = np.flatnonzero(blocks == high_block)
    n_links = np.zeros_like(weights)
    roots = set_ids.copy()

    if len(indexed) and len(probes):
        sets = Sets.of(
            tile["shingles"].flatten().to_numpy(),
            tile["shingles"].value_lengths().to_numpy(),
        )
        groups = tile["circles"].flatten().to_numpy()
        rows = pc.list_parent_indices(tile["circles"]).to_numpy()
        seen = Sets.of(
            groups[groups < group_id],
            np.bincount(rows[groups < group_id], minlength=len(tile)),
        ).bits
        for member, matches in find_similar_sets(
            sets, sizes, indexed, probes, threshold
        ):
            matches = matches[
                (cliques[matches] != cliques[member])
                & ~(seen[matches] & seen[member]).any(axis=1)
            ]
            n_links[member] += weights[matches].sum()
            n_links[matches] += weights[member]
            merged_roots = np.append(roots[matches], roots[member])
            if merged_roots.min() < merged_roots.max():
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table(
        {
            "set_id": set_ids[n_links > 0],
            "links": n_links[n_links > 0],
            "root": roots[n_links > 0],
        }
    )


@freeing_its_steps
def _link_fingerprints(
    twins: DataFrame, threshold: Fraction, shingles_per_block: int
) -> DataFrame:
    """Return the per-document match count and connected component for each `fingerprint` with matches."""
    members = materialize(with_candidate_groups(twins.drop("fingerprint"), threshold))
    cliques = find_cliques(members, threshold, shingles_per_block)
    tile_keys = ["circle", "low", "high"]
    # Repartition explicitly: tiles are small but compute-heavy, and Spark would coalesce them into a few tasks.
    linked = materialize(
        into_tiles(members, cliques, shingles_per_block)
        .repartition(shuffle_partitions(members), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold),
            "set_id bigint, links bigint, root bigint",
        )
        .unionByName(cliques.withColumnRenamed("clique", "root"))
    )
    release_materialized(members)

    components = connected_components(linked, "set_id", "root").selectExpr(
        "node AS set_id", "component"
    )
    duplicates_match = f"size(shingles) >= {min_overlap_for_equal_size(threshold)}"
    return materialize(
        twins.selectExpr(
            "set_id",
            "fingerprint",
            f"if({duplicates_match}, weight - 1, 0) AS links",
            "set_id AS component",
        )
        .unionByName(linked.drop("root"), allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(
            *map(
                expr,
                [
                    "max(fingerprint) AS fingerprint",
                    "sum(links) AS links",
                    "min(component) AS component",
                ],
            )
        )
        .filter("links > 0")
        .drop("set_id")
    )


@freeing_its_steps
def _run_similarity_join(
    docs: DataFrame, shingle_words: int, threshold: Fraction, shingles_per_block: int
) -> DataFrame:
    # Materialize the counts to free the largest shuffle before the next one starts.
    shingle_counts = materialize(count_shingles(docs, shingle_words))
    is_candidate = f"size > 0 AND size(shingles) >= {min_overlap(threshold)}"
    fingerprint = (
        "hex(xxhash64(size, shingles)) || '-' || hex(xxhash64(-size, shingles))"
    )
    sets = materialize(
        build_sorted_shingle_sets(shingle_counts).selectExpr(
            "doc_id",
            "size",
            f"if({is_candidate}, shingles, NULL) AS shingles",
            f"if({is_candidate}, {fingerprint}, NULL) AS fingerprint",
        )
    )
    release_materialized(shingle_counts)
    candidates = sets.filter("fingerprint IS NOT NULL")
    singletons = sets.filter("fingerprint IS NULL")
    weights = candidates.groupBy("fingerprint").agg(
        expr("min(doc_id) AS set_id"), expr("count(*) AS weight")
    )
    unique_sets = materialize(
        candidates.selectExpr("doc_id AS set_id", "size", "shingles").join(
            weights, "set_id"
        )
    )

    linked = _link_fingerprints(unique_sets, threshold, shingles_per_block)
    joined = skew_join(candidates.drop("shingles"), linked, ["fingerprint"], "left")
    return materialize(
        joined.unionByName(
            singletons.drop("shingles"), allowMissingColumns=True
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "coalesce(links, 0) AS n_links",
        )
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return `n_shingles`, `component_id` (minimum connected id) and `n_links` (match count) for each `doc_id`.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document becomes a set of distinct shingles; one
    shorter than `shingle_words` is a single shingle. Two documents match if their Jaccard similarity is at least
    `min_similarity`, using exact arithmetic. No matches are missed. Shingles are compared by 57-bit hashes, with a
    collision probability below 1e-9 between two sets of 10,000.

    Null, empty and blank texts have no shingles or matches. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the text that sorts last. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words is positive, and min_similarity lies above 0 and up to 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _run_similarity_join(
            deduplicate_by_id(docs.select("doc_id", "text")),
            shingle_words,
            threshold,
            shingles_per_block,
        )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Return the row with the smallest id in each `jaccard_join` component, unchanged.

    Rows are first deduplicated by id. Rows with a null id or no words are kept without being compared.
    """
    unique_docs = deduplicate_by_id(docs)
    groups = jaccard_join(unique_docs, shingle_words, min_similarity)
    duplicates = materialize(groups.filter("doc_id != component_id").select("doc_id"))
    release_materialized(groups)
    deduplicated = unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))
