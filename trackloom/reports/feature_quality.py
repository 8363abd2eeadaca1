"""Data quality reports for audio features: missing values, outliers, revisions and drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, expr, lag, lit

from trackloom.functions.features import all_finite, unpivot_features
from trackloom.operators.running_totals import with_running_totals
from trackloom.records.features import get_latest_daily_records, get_latest_records
from trackloom.schemas import FEATURES
from trackloom.sources.tables import create_values_df, read_table, read_tables


def profile_runs(records: DataFrame) -> DataFrame:
    """Compute the null count, range, mean and standard deviation per run date and feature, after deduplication."""
    return (
        records.dropDuplicates(["record_id"])
        .select("run_date", unpivot_features())
        .groupBy("run_date", "feature")
        .agg(
            expr("count(*) AS records"),
            expr("count_if(value IS NULL) AS null_values"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("avg(value) AS mean_value"),
            expr("stddev_pop(value) AS stddev_value"),
        )
    )


def find_feature_changes(records: DataFrame) -> DataFrame:
    """Return every feature value that changed since the track's previous run."""
    # `get_latest_daily_records` limits each window partition to one row per run date, even for the placeholder id.
    track_window = Window.partitionBy("id").orderBy("run_date")
    feature_cols = ", ".join(FEATURES)
    comparison_exprs = ", ".join(
        f"'{name}', double(old.{name}), double(new.{name}), old.{name} <=> new.{name}"
        for name in FEATURES
    )
    return (
        get_latest_daily_records(records)
        .selectExpr("id", "run_date", f"struct({feature_cols}) AS new")
        .withColumns(
            {
                "old": lag("new").over(track_window),
                "previous_run_date": lag("run_date").over(track_window),
            }
        )
        .filter("old != new")
        .selectExpr(
            "*",
            f"stack({len(FEATURES)}, {comparison_exprs}) AS (feature, old_value, new_value, same)",
        )
        .filter("NOT same")
        .select(
            "id", "run_date", "feature", "previous_run_date", "old_value", "new_value"
        )
    )


def compare_distributions(training: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each feature's finite values in both datasets by count, mean and exact Kolmogorov-Smirnov distance."""
    finite_values = (
        training.select(unpivot_features(), lit(True).alias("in_training"))
        .unionByName(
            catalog.select(unpivot_features(), lit(False).alias("in_training"))
        )
        .filter(all_finite(["value"]))
    )
    histogram = finite_values.groupBy("feature", "value").agg(
        expr("count_if(in_training) AS training"),
        expr("count_if(NOT in_training) AS catalog"),
    )
    cum_counts = with_running_totals(
        histogram,
        ["feature"],
        ["value"],
        training_below="training",
        catalog_below="catalog",
    )
    totals = cum_counts.groupBy("feature").agg(
        expr("sum(training) AS training_values"),
        expr("sum(catalog) AS catalog_values"),
        expr("try_divide(sum(value * training), sum(training)) AS training_mean"),
        expr("try_divide(sum(value * catalog), sum(catalog)) AS catalog_mean"),
    )
    cdf_diff_expr = "abs(try_divide(training_below, training_values) - try_divide(catalog_below, catalog_values))"
    # The totals have only one row per feature, so they are safe to broadcast.
    with_totals = cum_counts.join(broadcast(totals), "feature")
    distances = with_totals.groupBy(*totals.columns).agg(
        expr(f"max({cdf_diff_expr}) AS ks_distance")
    )
    features = create_values_df(training.sparkSession, FEATURES, "feature")
    return features.join(distances, "feature", "left").fillna(
        0, ["training_values", "catalog_values"]
    )


def feature_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature in every run, to catch missing values and outliers before scoring."""
    return profile_runs(read_table(spark, data_dir, "audio_features"))


def feature_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feature value that changed from one run to the next."""
    return find_feature_changes(read_table(spark, data_dir, "audio_features"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the crawled tracks and the genre model's training data."""
    labeled_tracks, records = read_tables(
        spark, data_dir, "labeled_tracks", "audio_features"
    )
    return compare_distributions(labeled_tracks, get_latest_records(records))
