"""Storage layout for job state and output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trackloom.records.features import newest_lookups
from trackloom.records.titles import upsert_title_batches
from trackloom.schemas import (
    RESPONSE_SCHEMA,
    CLEANED_RECORD_SCHEMA,
    FEATURE_RECORD_SCHEMA,
    REJECTS_SCHEMA,
    TITLE_SCHEMA,
)
from trackloom.sources.dated_folders import DatePartitionedTable
from trackloom.sources.editions import SnapshotStore
from trackloom.sources.scratch import create_scratch_folder
from trackloom.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """A root folder for job data on a file system shared by all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Workspace":
        """Return the workspace at `root` or, if unset, a temporary one that lasts for the application's lifetime."""
        return cls(spark, root or create_scratch_folder(spark, "workspace"))

    def path(self, name: str) -> str:
        """Return the path of the folder `name` in the workspace."""
        return f"{self.root}/{name}"

    @property
    def model_path(self) -> str:
        """The path of the genre model used for scoring."""
        return self.path("model")

    @property
    def title_state(self) -> VersionedTable:
        """The title of each known track, with the crawl dates when the track was added and the title was set."""
        schema = f"{TITLE_SCHEMA}, added_on date, titled_on date"
        return VersionedTable(
            self.spark, self.path("state/titles"), schema, merge=upsert_title_batches
        )

    @property
    def answer_state(self) -> VersionedTable:
        """The latest feature lookup for each requested track, as of the end of the day in the table's label."""
        schema = f"id string, fetched_at timestamp_ntz, response_id bigint, answer struct<{RESPONSE_SCHEMA}>"
        return VersionedTable(
            self.spark, self.path("state/answers"), schema, newest_lookups
        )

    @property
    def results(self) -> SnapshotStore:
        """The scored tracks. Each snapshot stores them in two formats, in the `json` and `csv` folders."""
        return SnapshotStore(self.spark, self.path("final"))

    @property
    def landed_answers(self) -> DatePartitionedTable:
        """The feature lookup result for every known track per run, with the date the track was added to the state."""
        schema = (
            f"id string, added_on date, found boolean, answer struct<{RESPONSE_SCHEMA}>"
        )
        return DatePartitionedTable(self.spark, self.path("raw/answers"), schema)

    @property
    def ingest_rejects(self) -> DatePartitionedTable:
        """The failed calls and invalid items from the listed playlists, partitioned by crawl date."""
        return DatePartitionedTable(
            self.spark, self.path("rejects/ingest"), REJECTS_SCHEMA
        )

    @property
    def landed_records(self) -> DatePartitionedTable:
        """The raw feature records, partitioned by run date."""
        return DatePartitionedTable(
            self.spark, self.path("raw/records"), FEATURE_RECORD_SCHEMA
        )

    @property
    def cleaned_days(self) -> DatePartitionedTable:
        """The cleaned records for each ingested run date, stored as JSON Lines."""
        return DatePartitionedTable(
            self.spark, self.path("cleaned"), CLEANED_RECORD_SCHEMA, "json"
        )

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite the Parquet folder `name` with `df` and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def quarantine(self, rejects: DataFrame, step: str) -> None:
        """Write a step's rejected rows, overwriting those from its previous run."""
        rejects.write.parquet(self.path(f"rejects/{step}"), mode="overwrite")

    def rejects(self, step: str) -> DataFrame:
        """Read the rows quarantined by a step."""
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(
            self.path(f"rejects/{step}")
        )
