"""Flatten keyed files, whose `body` is expected to be a single JSON object mapping ids to values.

Each file is parsed independently, so flattening needs no shuffle and a malformed file never affects another.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    map_filter,
    posexplode,
    when,
)

from trackloom.functions.json_text import (
    json_shape,
    parse_object,
    string_field,
    typed_fields,
    value_kind,
)
from trackloom.operators.skew import repartition_small_scan
from trackloom.schemas import (
    FEATURE_COLUMNS_DDL,
    FEATURES,
    LINK_COLUMNS_DDL,
    LINK_FIELDS,
)
from trackloom.session import configure_existing_session
from trackloom.sources.tables import read_table

KEYED_TABLES = ("crawl_lists", "title_files", "feature_files")


def _metadata_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "body"]


def explode_entries(files: DataFrame, value_type: str = "string") -> DataFrame:
    """Explode each file's JSON object into `position`, `entry_key` and `value`, skipping non-object files."""
    entries = posexplode(parse_object("body", value_type)).alias(
        "position", "entry_key", "value"
    )
    return files.select(*_metadata_columns(files), entries)


def extract_deduplicated_entries(
    files: DataFrame, value_type: str = "string"
) -> DataFrame:
    """Return the last occurrence of each key in each file, as `entry_key` and `value`.

    A file with no entries produces one row with a null key. If the file is not a JSON object,
    that row contains the raw text in `bad_body`.
    """
    passthrough_columns = [*_metadata_columns(files), "bad_body"]
    # After sorting by key and position, an entry is the last for its key if the next key differs or is absent.
    sorted_expr = "sort_array(transform(map_keys(entries), (entry_key, position) -> struct(entry_key, position)))"
    dedup_expr = "filter(ordered, (entry, place) -> NOT entry.entry_key <=> get(ordered, place + 1).entry_key)"
    entries_expr = f"transform({dedup_expr}, entry -> struct(entry.entry_key, map_values(entries)[entry.position]))"
    return (
        files.withColumn("entries", parse_object("body", value_type))
        .selectExpr(
            "*",
            "if(entries IS NULL, body, NULL) AS bad_body",
            f"{sorted_expr} AS ordered",
        )
        .selectExpr(
            *passthrough_columns, f"inline_outer({entries_expr}) AS (entry_key, value)"
        )
    )


def find_malformed_files(files: DataFrame) -> DataFrame:
    """Return the files whose body is not a single JSON object."""
    return files.filter(isnull(parse_object("body")))


def parse_title_records(files: DataFrame) -> DataFrame:
    """Parse keyed title files into one `id` and `title` row per file and key. Null titles are kept."""
    entries = extract_deduplicated_entries(files).filter("entry_key IS NOT NULL")
    return entries.selectExpr(
        *_metadata_columns(files), "entry_key AS id", "value AS title"
    )


def _parse_variant_entries(files: DataFrame) -> DataFrame:
    """Return deduplicated entries with variant values, preserving JSON types so "0.5" and 0.5 remain distinct."""
    configure_existing_session(files.sparkSession)
    return extract_deduplicated_entries(files, "variant")


def parse_feature_entries(
    files: DataFrame, keep_unknown_fields: bool = False
) -> DataFrame:
    """Parse the last entry for each feature file and key into an `outcome` and typed fields.

    The outcome is 'record' for an object, whose id takes precedence over its key. It is 'null_entry'
    or 'not_object' for other values, and 'bad_file' or 'empty_file' for the single row of a file with no
    entries; these rows have `raw_text` instead of typed fields. Fields outside the schema are dropped,
    or kept in the `unknown_fields` map if `keep_unknown_fields` is set.
    """
    outcome = """
        CASE
            WHEN bad_body IS NOT NULL THEN 'bad_file'
            WHEN entry_key IS NULL THEN 'empty_file'
            WHEN value IS NULL OR is_variant_null(value) THEN 'null_entry'
            WHEN try_cast(value AS struct<id: variant>) IS NULL THEN 'not_object'
            ELSE 'record'
        END AS outcome"""
    raw_text = expr(
        "if(outcome = 'record', NULL, coalesce(bad_body, to_json(value), 'null')) AS raw_text"
    )
    typed = when(
        col("outcome") == "record",
        typed_fields("value", f"{FEATURE_COLUMNS_DDL}, {LINK_COLUMNS_DDL}"),
    )
    fields = [coalesce(string_field("value", "id"), "entry_key").alias("id"), "typed.*"]
    if keep_unknown_fields:
        all_fields = col("value").try_cast("map<string, variant>")
        known_names = ["id", *FEATURES, *LINK_FIELDS]
        fields.append(
            map_filter(all_fields, lambda name, _: ~name.isin(known_names)).alias(
                "unknown_fields"
            )
        )
    return (
        _parse_variant_entries(files)
        .selectExpr("*", outcome)
        .withColumn("typed", typed)
        .select(*_metadata_columns(files), "entry_key", "outcome", raw_text, *fields)
    )


def filter_feature_records(entries: DataFrame) -> DataFrame:
    """Filter the output of `parse_feature_entries` to rows whose outcome is 'record'."""
    return entries.filter("outcome = 'record'").drop("outcome", "raw_text")


def classify_file_shapes(files: DataFrame) -> DataFrame:
    """Return each file's top-level JSON `shape` and, for objects, the distinct key count as `entries`."""
    return files.withColumn("parsed", parse_object("body")).select(
        *_metadata_columns(files),
        json_shape("body", "parsed").alias("shape"),
        expr("bigint(array_size(array_distinct(map_keys(parsed)))) AS entries"),
    )


def infer_field_types(files: DataFrame) -> DataFrame:
    """Return the inferred type and occurrence counts of each top-level field in the feature records."""
    fields = (
        _parse_variant_entries(files)
        .selectExpr(
            "explode(try_cast(value AS map<string, variant>)) AS (field_name, field)"
        )
        .select("field_name", value_kind("field").alias("kind"))
    )
    inferred_type = """
        CASE
            WHEN size(kinds) = 1 THEN kinds[0]
            WHEN kinds = array('bigint', 'double') THEN 'double'
            ELSE 'string'
        END AS inferred_type"""
    return (
        fields.groupBy("field_name", "kind")
        .count()
        .groupBy("field_name")
        .agg(
            expr("sort_array(collect_set(nullif(kind, 'null'))) AS kinds"),
            expr("sum(count) AS present"),
            expr("sum(if(kind = 'null', 0, count)) AS non_null"),
        )
        .selectExpr("field_name", inferred_type, "present", "non_null")
    )


def read_keyed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union `file_id` and `body` from all keyed file tables, with the table name as `source`."""
    tables = [
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS source", "file_id", "body"
        )
        for name in KEYED_TABLES
    ]
    return reduce(DataFrame.unionByName, tables)


def keyed_titles_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each keyed title file to id and title records."""
    return parse_title_records(
        read_table(spark, data_dir, "title_files").select("file_id", "body")
    )


def keyed_features_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each keyed feature file to typed records, dropping the link fields."""
    files = repartition_small_scan(
        read_table(spark, data_dir, "feature_files").select("file_id", "body")
    )
    return filter_feature_records(parse_feature_entries(files)).drop(*LINK_FIELDS)


def keyed_file_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-level shape of every landed keyed file to identify those that are not JSON objects."""
    return classify_file_shapes(read_keyed_files(spark, data_dir))


def infer_feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the landed feature records to reveal schema drift: new, missing or mistyped fields."""
    return infer_field_types(
        repartition_small_scan(
            read_table(spark, data_dir, "feature_files").select("body")
        )
    )
