"""Read and write JSON records while preserving extra fields of any name or type that are not in the schema.

Spark column names are case-insensitive. If a field name collides with a known column or an earlier field,
underscores are appended until it is unique.
"""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    from_json,
    lit,
    map_filter,
    regexp_replace,
    struct,
    to_json,
    transform_keys,
    try_element_at,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from trackloom.sources.files import JSON_WRITE_OPTIONS

# The most frequent extra fields become columns. The rest are stored as a JSON object in the `OTHER_FIELDS` column.
MAX_FIELD_COLUMNS = 500
OTHER_FIELDS = "other_fields"
# A field whose inferred type string exceeds this length is kept as JSON text.
MAX_TYPE_LENGTH = 1_000


def write_open_json(rows: DataFrame, more_fields: str, path: str) -> None:
    """Like `write_json`, but flatten the map column `more_fields` into top-level fields of each record."""
    columns = [name for name in rows.columns if name != more_fields]
    collision_pattern = rf"\A({'|'.join(columns)})_*\z"
    escaped_fields = transform_keys(
        more_fields, lambda name, _: regexp_replace(name, collision_pattern, "$0_")
    )
    json_df = rows.select(
        to_json(struct(*columns), JSON_WRITE_OPTIONS), to_json(escaped_fields)
    ).toDF("own", "more")
    lines_df = json_df.selectExpr(
        "if(more != '{}', left(own, length(own) - 1) || ',' || substr(more, 2), own) AS line"
    )
    lines_df.write.mode("overwrite").text(path)


def _to_storable_type(found: DataType) -> DataType:
    """Return a type that can store all values of a merged variant type. Mixed types fall back to string."""
    match found:
        case LongType() | BooleanType():
            return found
        case DecimalType() | DoubleType():
            return DoubleType()
        case ArrayType():
            return ArrayType(_to_storable_type(found.elementType))
        case StructType() if (
            0 < len({name.lower() for name in found.names}) == len(found)
        ):
            struct_type = StructType()
            for field in found:
                struct_type.add(field.name, _to_storable_type(field.dataType))
            return struct_type
    return StringType()


def _parse_variant_type(variant_type: str) -> DataType:
    if len(variant_type) > MAX_TYPE_LENGTH:
        return StringType()
    return _to_storable_type(
        DataType.fromDDL(
            re.sub(
                "(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_type
            )
        )
    )


def read_json_with_extra_fields(
    spark: SparkSession, path: str, schema: str, reserved: Collection[str] = ()
) -> DataFrame:
    """Read the JSON at `path` into the `schema` columns, followed by one column per extra field, sorted by name.

    Each line holds a record or an array of records; malformed lines raise an error. Extra fields are renamed to avoid
    `reserved` names. Inferring the fields and their types costs an extra pass over the files.
    """
    known_names = StructType.fromDDL(schema).names
    records_df = (
        spark.read.text(path)
        .filter("trim(value) != ''")
        .selectExpr("parse_json(value) AS line")
        .selectExpr(
            "explode(coalesce(try_cast(line AS array<variant>), array(line))) AS record"
        )
        .select(
            from_json(to_json("record"), schema, {"mode": "FAILFAST"}).alias("own"),
            map_filter(
                col("record").cast("map<string, variant>"),
                lambda name, _: ~name.isin(known_names),
            ).alias("more"),
        )
    )
    field_stats = (
        records_df.select(explode("more"))
        .groupBy("key")
        .agg(
            expr(f"left(schema_of_variant_agg(value), {MAX_TYPE_LENGTH + 1}) AS type"),
            expr("count(*) AS uses"),
        )
        .orderBy(desc("uses"), "key")
        .take(MAX_FIELD_COLUMNS + 1)
    )
    field_types = {
        name: _parse_variant_type(variant_type)
        for name, variant_type, _ in sorted(field_stats[:MAX_FIELD_COLUMNS])
    }
    extra_fields = [
        (name, try_element_at("more", lit(name)).cast(data_type))
        for name, data_type in field_types.items()
    ]
    if len(field_stats) > MAX_FIELD_COLUMNS:
        extra_fields.append(
            (
                OTHER_FIELDS,
                to_json(map_filter("more", lambda name, _: ~name.isin(*field_types))),
            )
        )

    used_names = {"", *[name.lower() for name in (*known_names, *reserved)]}
    extra_columns = []
    for name, column in extra_fields:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        extra_columns.append(column.alias(name))
    return records_df.select("own.*", *extra_columns)
