"""PII format definitions: how to match, validate, parse and render each type of value.

The SQL expressions use three variables: `value` is the matched text, `digits` holds only its digits, and
`numbers` holds the replacement values for its fields.
"""

from typing import NamedTuple

from trackloom.llm.texts import bind_expressions


class PiiFormat(NamedTuple):
    """A text format for one `kind` of PII.

    `fields` is an array of integers, each with its allowed range. `written` renders any combination within
    those ranges as a valid value. `fixed` is the part of the value that is preserved.
    """

    kind: str
    pattern: str
    fields: str
    written: str
    valid: str = "true"
    fixed: str = "''"


def replace_matches(text: str, pattern: str, replacements: str) -> str:
    """Return SQL that replaces the matches of `pattern` in `text` with the elements of `replacements`, in order."""
    segments = f"zip_with(split({text}, r'{pattern}'), {replacements}, (gap, piece) -> concat_ws('', gap, piece))"
    return f"array_join({segments}, '')"


def _field(number: str, low: int | str, high: int | str) -> str:
    return f"named_struct('number', int({number}), 'low', {low}, 'high', {high})"


_ALPHANUMERIC = "[0-9A-Za-z]"


def _extract_alphanumerics(text: str) -> str:
    return f"regexp_extract_all({text}, '{_ALPHANUMERIC}', 0)"


def _character_fields(text: str) -> str:
    """Return SQL for one field per alphanumeric character, with a range that preserves its class (digit, upper, lower)."""
    digit, upper, lower = (
        _field("ascii(c)", ord(low), ord(high)) for low, high in ("09", "AZ", "az")
    )
    return f"transform({_extract_alphanumerics(text)}, c -> if(c <= '9', {digit}, if(c <= 'Z', {upper}, {lower})))"


_NEW_CHARACTERS = "array_join(transform(numbers, code -> chr(code)), '')"


def _replace_digits(digits: str) -> str:
    return replace_matches("value", r"\d", f"split({digits}, '')")


def _luhn_sum(digits: str) -> str:
    term = "if(place % 2 = 0, int(d), int(d) * 2 % 10 + int(d) div 5)"
    return f"aggregate(transform(split(reverse({digits}), ''), (d, place) -> {term}), 0L, (sum, term) -> sum + term)"


def _modulo_97(text: str) -> str:
    step = "if(c <= '9', rest * 10 + ascii(c) - 48, rest * 100 + ascii(c) - 55) % 97"
    return f"aggregate({_extract_alphanumerics(text)}, 0, (rest, c) -> {step})"


_EMAIL_LOCAL_PART = "substring_index(value, '@', 1)"
EMAIL = PiiFormat(
    "email",
    r"[0-9A-Za-z][\w.%+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    fixed="lower(substring_index(value, '@', -1))",
    fields=_character_fields(f"lower({_EMAIL_LOCAL_PART})"),
    written=bind_expressions(
        replace_matches(_EMAIL_LOCAL_PART, _ALPHANUMERIC, "cased")
        + " || '@' || substring_index(value, '@', -1)",
        cased=f"zip_with({_extract_alphanumerics(_EMAIL_LOCAL_PART)}, numbers, (c, code) -> if(c <= 'Z', upper(chr(code)), chr(code)))",
    ),
)

CARD = PiiFormat(
    "card",
    r"[1-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    valid=f"{_luhn_sum('digits')} % 10 = 0",
    fixed="left(digits, 1)",
    fields=_character_fields("substr(digits, 2, length(digits) - 2)"),
    written=bind_expressions(
        _replace_digits(f"body || pmod(-{_luhn_sum('body || 0')}, 10)"),
        body=f"left(digits, 1) || {_NEW_CHARACTERS}",
    ),
)

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Match the country's exact length so that a trailing word like "BIC" is not consumed, which would fail validation.
_IBAN_ACCOUNT = "|".join(
    rf"(?<=(?:{'|'.join(countries.split())})\d\d)(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_IBAN_ACCOUNT_FALLBACK = r"(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
IBAN = PiiFormat(
    "iban",
    rf"[A-Z]{{2}}(?!0[01]|99)\d\d(?:{_IBAN_ACCOUNT}|{_IBAN_ACCOUNT_FALLBACK})",
    valid=f"{_modulo_97('substr(value, 5) || left(value, 4)')} = 1",
    fixed="left(value, 2)",
    fields=_character_fields("substr(value, 5)"),
    written=bind_expressions(
        replace_matches(
            "value",
            _ALPHANUMERIC,
            "split(format_string('%s%02d%s', left(value, 2), 98 - remainder, account), '')",
        ),
        account=_NEW_CHARACTERS,
        remainder=_modulo_97("account || left(value, 2) || '00'"),
    ),
)

# Area codes and exchanges start with 2-9. With a "+1" prefix, 0 and 1 are also accepted and map to 0 or 1.
_LEADING_DIGIT = f"if(d >= '2', {_field('d', 2, 9)}, {_field('d', 0, 1)})"
_PHONE_DIGIT = f"if(place IN (0, 3), {_LEADING_DIGIT}, {_field('d', 0, 9)})"
NORTH_AMERICAN_PHONE = PiiFormat(
    "phone",
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
    valid=r"startswith(value, '+') OR digits RLIKE r'[2-9]\d\d[2-9]\d{6}$'",
    fields=f"transform(split(right(digits, 10), ''), (d, place) -> {_PHONE_DIGIT})",
    written=_replace_digits(
        "left(digits, length(digits) - 10) || array_join(numbers, '')"
    ),
)

INTERNATIONAL_PHONE = PiiFormat(
    "phone",
    r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}",
    valid=r"value NOT RLIKE r'^\+\d+\.\d+$'",
    fixed="left(digits, 2)",
    fields=_character_fields("substr(digits, 3)"),
    written=_replace_digits(f"left(digits, 2) || {_NEW_CHARACTERS}"),
)

# Area number 666 is never assigned, so higher area numbers are shifted down by one.
_SSN_AREA_FIELD = _field("int(left(digits, 3)) - int(digits > '667')", 1, 898)
SOCIAL_SECURITY_NUMBER = PiiFormat(
    "ssn",
    r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    fields=f"array({_SSN_AREA_FIELD}, {_field('substr(digits, 4, 2)', 1, 99)}, {_field('right(digits, 4)', 1, 9999)})",
    written="format_string('%03d-%02d-%04d', numbers[0] + int(numbers[0] >= 666), numbers[1], numbers[2])",
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_OCTET_OF_SAME_WIDTH = _field(
    "octet",
    "array(0, 10, 100)[length(octet) - 1]",
    "array(9, 99, 255)[length(octet) - 1]",
)
IP_ADDRESS = PiiFormat(
    "ip",
    rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    fields=f"transform(split(value, '[.]'), octet -> {_OCTET_OF_SAME_WIDTH})",
    written="array_join(numbers, '.')",
)

_YEAR = r"(?:1[89]|2[01])\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# The 400 years starting in 1800 have 240 * 240 early days (day of month <= 12) and 9 * 9,833 late days (> 12).
_FIRST_DAY = "DATE '1800-01-01'"
_NUM_MONTHS = 4800
_EARLY_DAYS_SHAPE = 240, 240
_LATE_DAYS_SHAPE = 9, 9833


def _date_rank(date: str) -> str:
    """Return SQL for the zero-based rank of a date within its group (early or late days)."""
    months = f"((year({date}) - 1800) * 12 + month({date}) - 1)"
    early_rank = f"12 * {months} + day({date}) - 1"
    late_rank = f"datediff({date}, {_FIRST_DAY}) - 12 * ({months} + 1)"
    return f"if(day({date}) <= 12, {early_rank}, {late_rank})"


def _rank_fields(n_rows: int, n_cols: int) -> str:
    return f"array({_field(f'rank div {n_cols}', 0, n_rows - 1)}, {_field(f'rank % {n_cols}', 0, n_cols - 1)})"


_EARLY_DAY_FROM_RANK = bind_expressions(
    f"date_add(add_months({_FIRST_DAY}, int(rank div 12)), rank % 12)",
    rank=f"numbers[0] * {_EARLY_DAYS_SHAPE[1]} + numbers[1]",
)
# Estimate a late day's month from the mean month length. The estimate is off by at most one.
_LATE_DAY_FROM_RANK = bind_expressions(
    f"filter(nearby, guess -> day(guess) > 12 AND {_date_rank('guess')} = rank)[0]",
    rank=f"numbers[0] * {_LATE_DAYS_SHAPE[1]} + numbers[1]",
    months=f"int(rank * {_NUM_MONTHS} div {_LATE_DAYS_SHAPE[0] * _LATE_DAYS_SHAPE[1]})",
    nearby=f"transform(sequence(months, months + 2), begun -> date_add({_FIRST_DAY}, rank + 12 * begun))",
)


def _build_date_format(pattern: str, date_format: str) -> PiiFormat:
    """Build a format that permutes early and late days separately, so an unambiguous day/month order stays unambiguous."""
    date = f"try_to_date(value, '{date_format}')"
    is_early = f"day({date}) <= 12"
    fields = f"if({is_early}, {_rank_fields(*_EARLY_DAYS_SHAPE)}, {_rank_fields(*_LATE_DAYS_SHAPE)})"
    return PiiFormat(
        "date",
        pattern,
        valid=f"{date} IS NOT NULL",
        fixed=f"string({is_early})",
        fields=bind_expressions(fields, parsed=date, rank=_date_rank("parsed")),
        written=f"date_format(if({is_early}, {_EARLY_DAY_FROM_RANK}, {_LATE_DAY_FROM_RANK}), '{date_format}')",
    )


DATE_FORMATS = (
    _build_date_format(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
    _build_date_format(rf"{_YEAR}/\d\d/\d\d", "yyyy/MM/dd"),
    _build_date_format(rf"\d\d\.\d\d\.{_YEAR}", "dd.MM.yyyy"),
    _build_date_format(rf"\d\d?\.\d\d?\.{_YEAR}", "d.M.yyyy"),
    _build_date_format(rf"\d\d/\d\d/{_YEAR}", "MM/dd/yyyy"),
    _build_date_format(rf"\d\d?/\d\d?/{_YEAR}", "M/d/yyyy"),
    _build_date_format(rf"\d\d/\d\d/{_YEAR}", "dd/MM/yyyy"),
    _build_date_format(rf"\d\d/\d/{_YEAR}", "d/M/yyyy"),
    _build_date_format(rf"{_MONTH} \d\d?, {_YEAR}", "MMMM d, yyyy"),
    _build_date_format(rf"\d\d? {_MONTH} {_YEAR}", "d MMMM yyyy"),
)

# Order matters: a value is parsed with the first format in which it is valid.
FORMATS = (
    EMAIL,
    IBAN,
    CARD,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    SOCIAL_SECURITY_NUMBER,
    IP_ADDRESS,
    *DATE_FORMATS,
)
