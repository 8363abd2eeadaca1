"""Replace PII with keyed, format-preserving pseudonyms.

A Feistel network permutes the valid values of each format, so the mapping is one-to-one and consistent
across documents without a lookup table, join or shuffle. Only built-in SQL functions are used.
The network follows the design of FFX (Bellare, Rogaway and Spies, 2010), with SHA-256 in
its round function; it is not the certified FF1 cipher.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trackloom.llm.pii_formats import FORMATS, PiiFormat, replace_matches
from trackloom.llm.texts import bind_expressions

FEISTEL_ROUNDS = 10

# A match must not be part of a longer word or dotted number, though a time of day may follow a date.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))"


def _feistel(fields: str, secret: str, backwards: bool) -> str:
    """Return SQL that permutes the values of `fields` within their ranges.

    The fields at even and odd indices form the two halves. Each round shifts one half by a keyed hash of
    the other, so subtracting the same hash inverts it.
    """
    rounds = (
        f"sequence({FEISTEL_ROUNDS}, 1)"
        if backwards
        else f"sequence(1, {FEISTEL_ROUNDS})"
    )
    is_active = "(place + turn) % 2 = 0"
    low = f"{fields}[place].low"
    radix = f"({fields}[place].high - {fields}[place].low + 1)"
    shift = f"{'-' if backwards else '+'} pmod(xxhash64(digest, place), {radix})"
    inactive_half = (
        f"array_join(filter(state, (number, place) -> NOT {is_active}), ',')"
    )
    round_expr = bind_expressions(
        f"transform(state, (number, place) -> if({is_active}, int({low} + pmod(number - {low} {shift}, {radix})), number))",
        digest=f"sha2(concat_ws('|', {secret}, size(state), turn, {inactive_half}), 256)",
    )
    return f"aggregate({rounds}, {fields}.number, (state, turn) -> {round_expr})"


def _build_replacement_expr(
    key: str, formats: Sequence[PiiFormat], backwards: bool
) -> str:
    """Return SQL for the `kind` and `pseudonym` of `value`. An invalid value has a null kind and is left unchanged."""
    key_digest = sha256(key.encode()).hexdigest()
    parse_cases = " ".join(
        f"WHEN value RLIKE r'^(?:{fmt.pattern})$' AND ({fmt.valid}) THEN named_struct("
        f"'format', {index}, 'kind', '{fmt.kind}', 'fixed', {fmt.fixed}, 'fields', {fmt.fields})"
        for index, fmt in enumerate(formats)
    )
    render_cases = " ".join(
        f"WHEN {index} THEN {fmt.written}" for index, fmt in enumerate(formats)
    )
    numbers = _feistel(
        "reading.fields",
        f"'{key_digest}' || reading.kind || '|' || reading.fixed",
        backwards,
    )
    pseudonym_expr = bind_expressions(
        f"CASE reading.format {render_cases} END", numbers=numbers
    )
    return bind_expressions(
        f"named_struct('kind', reading.kind, 'pseudonym', if(reading IS NULL, value, {pseudonym_expr}))",
        digits=r"regexp_replace(value, r'\D', '')",
        reading=f"CASE {parse_cases} END",
    )


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], backwards: bool
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(dict.fromkeys(fmt.pattern for fmt in formats))}){_RIGHT_BOUNDARY}"
    # Every format contains a digit or an at sign, and checking for those is far cheaper than the full pattern.
    matches_expr = (
        f"if(text RLIKE '[0-9@]', regexp_extract_all(text, r'{pattern}', 0), array())"
    )
    text_expr = f"if(size(kinds) = 0, text, {replace_matches('text', pattern, 'found.pseudonym')})"
    result_expr = bind_expressions(
        f"named_struct('text', {text_expr}, 'kinds', kinds)",
        found=f"transform({matches_expr}, value -> {_build_replacement_expr(key, formats, backwards)})",
        kinds="filter(found.kind, kind -> kind IS NOT NULL)",
    )
    rewritten_docs = docs.selectExpr(
        "struct(*) AS doc", f"inline(array({result_expr}))"
    )
    doc = col("doc").withField("text", col("text")).withField("pii_kinds", col("kinds"))
    return rewritten_docs.select(doc.alias("doc")).select("doc.*")


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymize the PII in `text` and add `pii_kinds`, which lists the kind of each replaced value in order.

    Card numbers, IBANs, phone and social security numbers, IPv4 addresses, dates and email local parts
    are replaced by valid values with the same separators and recomputed check digits. A card's first digit,
    country codes, email domains and whether a day is past the 12th are preserved. A value gets the same pseudonym
    regardless of formatting; slash-separated dates are parsed month first where possible. Values that fail
    validation, such as a wrong check digit or 30 February, are left unchanged, as is all other text.

    Null text stays null, with empty `pii_kinds`. Rows are processed independently, so null ids and duplicates
    need no special handling. Other columns pass through; an existing `pii_kinds` is overwritten.

    The query plan contains a digest of `key` that can reverse the pseudonyms. Protect event logs like the key itself.
    """
    return _replace_pii(docs, key, formats, backwards=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse `pseudonymize`, given the same key and formats.

    Every value is restored, though a date that had no leading zeros may come back zero-padded.
    """
    return _replace_pii(docs, key, formats, backwards=True)
