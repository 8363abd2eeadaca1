"""Approximate counts and distributions in a single pass using mergeable sketches. Only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr, lit, posexplode

from trackloom.functions.dates import crawl_day
from trackloom.records.features import get_latest_records
from trackloom.schemas import FEATURES
from trackloom.sources.tables import read_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# 2^14 registers give HyperLogLog a standard error of 0.8 percent.
HLL_REGISTER_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1_000

# Counts are overestimated by at most 0.02 percent of all track occurrences, and never underestimated.
TRACKED_IDS = 20_000


def estimate_distinct_tracks_per_day(pages: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct track counts for each crawl day."""
    sketches = (
        pages.select(crawl_day(), explode_outer("items.track.id").alias("id")).groupBy(
            "crawl_day"
        )
        # Prefix every id because the sketch ignores empty strings.
        .agg(expr(f"hll_sketch_agg('#' || id, {HLL_REGISTER_BITS}) AS sketch"))
    )

    # These unpartitioned windows process only one sketch of a few kilobytes per day.
    def build_estimate_expr(lookback: str) -> str:
        frame = f"ORDER BY unix_date(crawl_day) RANGE BETWEEN {lookback} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({frame}))"

    return sketches.selectExpr(
        "crawl_day",
        "hll_sketch_estimate(sketch) AS day_tracks",
        f"{build_estimate_expr('6')} AS week_tracks",
        f"{build_estimate_expr('UNBOUNDED')} AS total_tracks",
    )


def estimate_feature_quantiles(
    tracks: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate the given percentiles of each feature, ignoring nulls."""
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    quantile_exprs = [
        f"percentile_approx(double({name}), array({fractions}), {QUANTILE_ACCURACY}) AS {name}"
        for name in FEATURES
    ]
    return (
        tracks.selectExpr(*quantile_exprs)
        .unpivot([], list(FEATURES), "feature", "quantiles")
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .selectExpr("feature", "pct", "quantiles[place] AS quantile_value")
    )


def find_frequent_tracks(pages: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return tracks that account for more than `min_share` of all occurrences, with estimated counts.

    The result may include false positives just below the threshold.
    """
    track_ids = (
        pages.selectExpr("page_id", "items.track.id AS ids")
        .distinct()
        .selectExpr("explode(ids) AS id")
    )
    return (
        track_ids.filter("id IS NOT NULL")
        .selectExpr(
            f"approx_top_k(id, {int(2 / min_share)}, {TRACKED_IDS}) AS top",
            "count(*) AS total",
        )
        .selectExpr("total", "inline(top) AS (id, sightings)")
        .filter(f"sightings > {min_share}D * total")
        .drop("total")
    )


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct crawled tracks, to size the lookup volume and the state."""
    return estimate_distinct_tracks_per_day(
        read_table(spark, data_dir, "playlist_pages")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of every audio feature over each track's latest record."""
    return estimate_feature_quantiles(
        get_latest_records(read_table(spark, data_dir, "audio_features"))
    )


def approx_frequent_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracks that make up more than 0.1 percent of all crawled items."""
    return find_frequent_tracks(read_table(spark, data_dir, "playlist_pages"))
