"""Strict parsing of strings that must contain exactly one JSON value.

`from_json` stops at the end of the first value and ignores trailing content. To detect trailing
content, the input is parsed as the first element of an array whose second element is a sentinel.
The sentinel contains the hash of the input, so the input cannot spoof it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _parse_with_sentinel(json_col: str, element_type: str) -> str:
    wrapped = f"""concat('[', {json_col}, ',{{"', xxhash64({json_col}), '":null}}]')"""
    return f"from_json({wrapped}, 'array<{element_type}>', {_STRICT_JSON_OPTIONS})"


def parse_object(json_col: str, value_type: str = "string") -> Column:
    """Parse a JSON object into a map, preserving entry order and duplicate keys.

    Return null unless the input is exactly one complete object.
    """
    parsed = _parse_with_sentinel(json_col, f"map<string, {value_type}>")
    has_sentinel = f"size(parts) = 2 AND map_keys(get(parts, 1)) = array(string(xxhash64({json_col})))"
    # Binding the result to a lambda variable parses the input only once, wherever the optimizer moves the expression.
    return expr(
        f"transform(array({parsed}), parts -> if({has_sentinel}, get(parts, 0), NULL))[0]"
    )


def json_shape(json_col: str, parsed_col: str) -> Column:
    """Classify a JSON string as 'object', 'empty', 'malformed', 'array', 'null' or 'scalar'.

    `parsed_col` names the result of `parse_object`, which is reused to avoid parsing objects twice.
    """
    first_char = rf"substring(trim(LEADING ' \t\r\n' FROM {json_col}), 1, 1)"
    sentinel = f"get({_parse_with_sentinel(json_col, 'string')}, 1)"
    return expr(f"""
        CASE
            WHEN {parsed_col} IS NOT NULL THEN 'object'
            WHEN {first_char} = '' THEN 'empty'
            WHEN NOT json_object_keys({sentinel}) <=> array(string(xxhash64({json_col}))) THEN 'malformed'
            WHEN {first_char} = '[' THEN 'array'
            WHEN {first_char} = 'n' THEN 'null'
            ELSE 'scalar'
        END""")


def value_kind(variant_col: str) -> Column:
    """Return the type of a variant: 'null', 'string', 'boolean', 'bigint', 'double', 'array' or 'struct'.

    'bigint' is a number written without a fraction or exponent that fits in 64 bits.
    """
    return expr(f"""
        CASE substring_index(substring_index(schema_of_variant({variant_col}), '<', 1), '(', 1)
            WHEN 'STRING' THEN 'string'
            WHEN 'DECIMAL' THEN 'double'
            WHEN 'DOUBLE' THEN 'double'
            WHEN 'BIGINT' THEN 'bigint'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'struct'
            ELSE 'null'
        END""")


def typed_fields(variant_col: str, schema: str) -> Column:
    """Convert a variant object to a struct. A numeric field is null if it is missing or not a JSON number.

    Casting the variant directly would coerce the string "0.5" or `true` to a number.
    """
    return expr(
        f"from_json(to_json({variant_col}), '{schema}', {_STRICT_JSON_OPTIONS})"
    )


def string_field(variant_col: str, field_name: str) -> Column:
    """Extract a field from a variant object, or return null if it is missing or not a JSON string."""
    is_string = (
        f"schema_of_variant(variant_get({variant_col}, '$.{field_name}')) = 'STRING'"
    )
    return expr(
        f"if({is_string}, variant_get({variant_col}, '$.{field_name}', 'string'), NULL)"
    )
