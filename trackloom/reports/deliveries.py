"""Reports on late-arriving and duplicate data in the landing zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trackloom.operators.skew import skew_join
from trackloom.records.keyed import read_keyed_files
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import read_tables


def count_delays(
    pages: DataFrame, title_files: DataFrame, feature_files: DataFrame
) -> DataFrame:
    """Count `deliveries` by source and delay in calendar days, with the cumulative share per source."""

    def compute_delays(df: DataFrame, source: str, due_date_col: str) -> DataFrame:
        return df.selectExpr(
            f"'{source}' AS source",
            f"datediff(date(landed_at), date({due_date_col})) AS days_late",
        )

    # The windows run after aggregation, over one row per source and delay.
    source_window = Window.partitionBy("source")
    cum_share = F.sum("deliveries").over(source_window.orderBy("days_late")) / F.sum(
        "deliveries"
    ).over(source_window)
    return (
        compute_delays(
            pages.select("page_id", "crawled_at", "landed_at").distinct(),
            "playlist_pages",
            "crawled_at",
        )
        .unionByName(compute_delays(title_files, "title_files", "run_date"))
        .unionByName(compute_delays(feature_files, "feature_files", "run_date"))
        .groupBy("source", "days_late")
        .agg(expr("count(*) AS deliveries"))
        .withColumn("share_by_then", cum_share)
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files whose body duplicates a file with a lower id in the same `source`. Only digests are shuffled."""
    digests = materialize(
        files.selectExpr(
            "source",
            "file_id",
            "sha2(body, 256) AS digest",
            "bigint(octet_length(body)) AS body_bytes",
        )
    )
    duplicate_groups = (
        digests.groupBy("source", "digest")
        .agg(expr("min(file_id) AS first_file_id"), expr("count(*) AS uploads"))
        .filter("uploads > 1")
    )
    return (
        skew_join(digests, duplicate_groups, ["source", "digest"])
        .filter("file_id > first_file_id")
        .select("source", "file_id", "first_file_id", "body_bytes")
    )


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page and file arrival delays, to size the lookback window for scheduled reprocessing."""
    return count_delays(
        *read_tables(spark, data_dir, "playlist_pages", "title_files", "feature_files")
    )


def repeated_keyed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keyed files that were re-uploaded under a new id and are therefore double-counted downstream."""
    return find_duplicate_files(read_keyed_files(spark, data_dir))
