"""External tables in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackloom.sources.files import csv_read_options
from trackloom.sources.filesystem import qualify_path
from trackloom.sources.scratch import create_scratch_folder


def drop_table_keeping_files(spark: SparkSession, name: str) -> None:
    """Drop the table or view `name` if it exists, without deleting its data files."""
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        # Dropping a managed table deletes its data, so point it at an empty location first.
        empty_location = qualify_path(spark, create_scratch_folder(spark, "dropped"))
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :empty",
            {"name": name, "empty": empty_location},
        )
    spark.sql(
        f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IF EXISTS IDENTIFIER(:name)",
        {"name": name},
    )


def replace_csv_table(
    spark: SparkSession, name: str, path: str, schema: str
) -> DataFrame:
    """Create or replace the external table `name` over the `write_csv` output at `path`."""
    drop_table_keeping_files(spark, name)
    # The catalog would resolve a relative path against the warehouse directory.
    location = qualify_path(spark, path)
    return spark.catalog.createTable(
        name, location, "csv", StructType.fromDDL(schema), **csv_read_options()
    )
