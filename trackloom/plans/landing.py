"""Land raw feature records partitioned by run date, and clean each partition independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trackloom.plans.clean import clean_records
from trackloom.session import in_background
from trackloom.sources.tables import read_table
from trackloom.workspace import Workspace


def land_records(workspace: Workspace, records: DataFrame) -> None:
    """Overwrite the partition for each run date in `records`. Late-arriving rows go to their original run date."""
    workspace.landed_records.replace_days(records, "run_date")


def overwrite_landed_day(
    workspace: Workspace, records: DataFrame, run_date: date
) -> None:
    """Overwrite the `run_date` partition with that date's rows from a corrected batch of records."""
    workspace.landed_records.replace_day(
        records.filter(f"run_date = DATE '{run_date}'"), run_date
    )


def summarize_landing(workspace: Workspace) -> DataFrame:
    """Count the records, distinct tracks and null ids for each landed date."""
    return (
        workspace.landed_records.read()
        .groupBy("ds")
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT id) AS tracks"),
            expr("count_if(id IS NULL) AS null_ids"),
        )
    )


def land_feature_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land the feature records for `run_date`, or all dates if omitted, and return the counts per date partition."""
    workspace = Workspace.at(spark, out_dir)
    records = read_table(spark, data_dir, "audio_features")
    if run_date:
        overwrite_landed_day(workspace, records, run_date)
    else:
        land_records(workspace, records)
    return summarize_landing(workspace)


def clean_day(workspace: Workspace, titles: DataFrame, run_date: date) -> None:
    """Overwrite the cleaned `run_date` partition, even with an empty result. No other partition is read or written."""
    workspace.cleaned_days.replace_day(
        clean_records(titles, workspace.landed_records.read_day(run_date)), run_date
    )


def clean_dated_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Clean `run_date`, or if omitted land all records and clean each date separately; return all cleaned partitions.

    Raises an error if `run_date` has not been landed.
    """
    workspace = Workspace.at(spark, out_dir)
    titles = read_table(spark, data_dir, "track_titles")
    if not run_date:
        land_records(workspace, read_table(spark, data_dir, "audio_features"))
    with in_background(spark) as submit:
        for day in [run_date] if run_date else workspace.landed_records.days():
            submit(clean_day, workspace, titles, day)
    return workspace.cleaned_days.read().selectExpr("ds", "* EXCEPT (ds, run_date)")
