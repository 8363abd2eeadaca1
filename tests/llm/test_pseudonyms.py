"""Test that pseudonyms are valid, consistent and reversible. All numbers and addresses here are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest

from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.rows import create_df
from tests.support import assert_same_rows, physical_plan
from trackloom.llm.pseudonyms import pseudonymize, restore

KEY = "made-up key"


def passes_luhn(text: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_modulo_97(text: str) -> bool:
    iban = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


VALIDATORS = {
    "card": passes_luhn,
    "iban": passes_modulo_97,
    "ip": ip_address,
    "ssn": re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match,
    "phone": re.compile(r"\+[2-9]|(\+1 )?\(?[2-9]\d\d\)?.[2-9]").match,
    "email": re.compile(r".+@mail\.example\.com$").match,
    "date": date.fromisoformat,
}


def generate_pii_values() -> dict[str, str]:
    rng = random.Random(0)
    values = {
        "GB82 WEST 1234 5698 7654 32": "iban",
        "DE89370400440532013000": "iban",
        "3782 822463 10005": "card",
    }
    for _ in range(25):
        payload = str(rng.randrange(10**12, 10 ** rng.choice([13, 15, 18])))
        values |= {
            next(
                payload + check_digit
                for check_digit in "0123456789"
                if passes_luhn(payload + check_digit)
            ): "card",
            ".".join(str(rng.randrange(rng.choice([10, 256]))) for _ in range(4)): "ip",
            f"{rng.choice([1, 665, 667, 899]):03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}": "ssn",
            f"+1 ({rng.randint(200, 999)}) 555-{rng.randrange(10**4):04}": "phone",
            f"+44 20 7946 {rng.randrange(10**4):04}": "phone",
            f"Kim.{''.join(rng.choices('abcxyz', k=5))}_{rng.randrange(99)}@mail.example.com": "email",
            str(date(1800, 1, 1) + timedelta(rng.randrange(146_097))): "date",
        }
    return values


def pseudonymize_texts(
    spark, texts: list[str | None], key: str = KEY
) -> list[str | None]:
    return [
        row.text
        for _, row in sorted(
            collect_by_id(pseudonymize(create_documents_df(spark, texts), key)).items()
        )
    ]


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark):
    values = generate_pii_values()
    docs = create_documents_df(spark, [f"é ({value}), then." for value in values])
    pseudonymized_rows = collect_by_id(pseudonymize(docs, KEY))
    for doc_id, (value, kind) in enumerate(values.items()):
        pseudonym = (
            pseudonymized_rows[doc_id].text.removeprefix("é (").removesuffix("), then.")
        )
        assert pseudonymized_rows[doc_id].pii_kinds == [kind]
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and VALIDATORS[kind](pseudonym)
        )
    pseudonymized_df = create_df(
        spark, DOCUMENTS, [row[:5] for row in pseudonymized_rows.values()]
    )
    assert_same_rows(restore(pseudonymized_df, KEY).drop("pii_kinds"), docs.collect())


def test_all_ips_with_single_digit_octets_are_permuted(spark):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    pseudonyms = " ".join(
        pseudonymize_texts(
            spark, [" ".join(addresses[offset::4]) for offset in range(4)]
        )
    ).split()
    assert sorted(pseudonyms) == addresses
    assert (
        sum(
            pseudonym == original
            for pseudonym, original in zip(pseudonyms, addresses[::4])
        )
        < 10
    )


def test_all_dates_are_permuted(spark):
    dates = [str(date(1800, 1, 1) + timedelta(days)) for days in range(146_097)]
    texts = [
        " ".join(dates[start : start + 500]) for start in range(0, len(dates), 500)
    ]
    pseudonyms = " ".join(pseudonymize_texts(spark, texts)).split()
    assert sorted(pseudonyms) == dates
    assert (
        sum(
            pseudonym[:4] == original[:4]
            for pseudonym, original in zip(pseudonyms, dates)
        )
        < len(dates) / 100
    )


def test_day_first_and_month_first_date_pseudonyms_do_not_collide(spark):
    dates = [date(1999, 12, 1) + timedelta(days) for days in range(800)]
    texts = sorted(
        {
            day.strftime(date_format)
            for day in dates
            for date_format in ("%d/%m/%Y", "%m/%d/%Y")
        }
    )
    pseudonyms = pseudonymize_texts(spark, texts)
    assert len(set(pseudonyms)) == len(texts)
    assert_same_rows(
        restore(create_documents_df(spark, pseudonyms), KEY).select("doc_id", "text"),
        enumerate(texts),
    )


def test_pseudonyms_are_consistent_across_documents_and_formats_but_differ_by_key(
    spark,
):
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
    phones = ["+1 (212) 555-0187", "212.555.0187", "+12125550187"]
    emails = ["kim.lee@example.com", "Kim.Lee@Example.COM"]
    dates = {
        "1990-03-24": "%Y-%m-%d",
        "24.03.1990": "%d.%m.%Y",
        "3/24/1990": "%m/%d/%Y",
        "24/03/1990": "%d/%m/%Y",
        "March 24, 1990": "%B %d, %Y",
        "1990-03-24T00:00": "%Y-%m-%dT%H:%M",
    }
    texts = [*cards, *phones, *emails, *dates]
    pseudonyms = pseudonymize_texts(spark, texts)
    assert len({re.sub(r"\D", "", text) for text in pseudonyms[:3]}) == 1
    assert len({re.sub(r"\D", "", text)[-10:] for text in pseudonyms[3:6]}) == 1
    assert pseudonyms[6] == pseudonyms[7].lower()
    assert len(set(map(datetime.strptime, pseudonyms[8:], dates.values()))) == 1
    assert all(
        len(set(variants)) == 3
        for variants in zip(
            texts, pseudonyms, pseudonymize_texts(spark, texts, "another made-up key")
        )
    )


def test_invalid_values_and_non_pii_text_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "4111111111111112 and GB83 WEST 1234 5698 7654 32",
        "2023-02-30, 13/13/2020, 666-12-3456, 123-456-7890, 256.1.1.1",
        "version 1.2.3.4.5, 3.4111111111111111, +3.14159265, id4111111111111111, License 2.0, a@b",
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_detects_adjacent_pii_values_at_end_of_long_text(spark):
    text = (
        "word " * 200_000
        + "+1 (855) 555-4208 4111111111111111 10.2.30.255 +44 20 7946 0958 kim@example.com%%%"
    )
    (row,) = pseudonymize(create_documents_df(spark, [text]), KEY).collect()
    assert row.pii_kinds == ["phone", "card", "ip", "phone", "email"] and shape(
        row.text
    ) == shape(text)


def test_iban_pseudonym_is_independent_of_trailing_text(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "ES9121000418450200051332",
        "AO06 0044 0000 6729 5030 1010 2",
    ]
    suffixes = ["", " BIC GKCCBEBB", " EUR 5", " 2024"]
    actual = pseudonymize_texts(
        spark, [iban + suffix for suffix in suffixes for iban in ibans]
    )
    assert not set(actual) & set(ibans)
    assert actual == [
        pseudonym + suffix for suffix in suffixes for pseudonym in actual[: len(ibans)]
    ]


def test_preserves_other_columns_and_duplicate_rows_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS, [(1, "10.2.30.4"), (1, "10.2.30.4"), (None, None)])
    )
    pseudonymized_df = pseudonymize(docs, KEY)
    assert pseudonymized_df.columns == [*docs.columns, "pii_kinds"]
    first_row, duplicate_row, null_row = pseudonymized_df.collect()
    assert first_row == duplicate_row and (null_row.text, null_row.pii_kinds) == (
        None,
        [],
    )
    assert_same_rows(
        pseudonymized_df.drop("text", "pii_kinds"), docs.drop("text").collect()
    )
    assert pseudonymize(create_documents_df(spark, []), KEY).isEmpty()


def test_physical_plan_has_no_shuffle_python_udf_or_secret_key(spark):
    plan = physical_plan(
        pseudonymize(spark.range(3).selectExpr("string(id) AS text"), KEY)
    )
    assert not re.search(f"Exchange|Python|Arrow|{KEY}", plan)


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(create_documents_df(spark, []), "")
