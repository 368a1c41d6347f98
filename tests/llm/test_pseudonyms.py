"""Test format-preserving pseudonymisation. All numbers and addresses are synthetic or published test values."""

import random
import re
from datetime import date, timedelta
from ipaddress import IPv4Address

import pytest

from leaksift.llm.pseudonyms import pseudonymise, restore_originals
from tests.llm import plain_pseudonyms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
    filter_and_drop_conflicting_columns,
)
from tests.support.frames import assert_rows_equal, get_physical_plan, rows

KEY = "made-up key"
VALID_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "ssn": ["123-45-6789", "899-99-9999", "001-01-0001"],
    "phone": [
        "+1 (212) 555-0147",
        "212-555-0147",
        "+12125550147",
        "+44 20 7946 0958",
        "+442079460958",
    ],
    "ipv4": ["192.0.2.17", "0.10.100.255"],
    "date": ["2020-02-29", "29.02.2020", "02/29/2020", "1900-01-01", "2099/12/31"],
    "email": ["Jo.Doe+7@mail.example.com", "jo.doe+7@mail.example.com"],
}
INVALID_VALUES = """
    4111111111111112 0.4111111111111111 x4111111111111111 DE88370400440532013000 666-45-6789 123-00-6789
    1-123-45-6789 256.1.1.1 1.2.3.4.5 01.2.3.4 2021-02-29 1899-12-31 13/13/2020 555-0147 @example.com -@a.bc 2.0"""


def apply_operator(spark, texts, operator=pseudonymise, key=KEY) -> list[tuple]:
    result = operator(create_documents_df(spark, enumerate(texts)), key)
    return [row[1:] for row in sorted(rows(result.select("doc_id", "text", "spans")))]


def layout(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


def test_preserves_format_checksums_and_referential_integrity(spark):
    cases = [(kind, value) for kind, values in VALID_VALUES.items() for value in values]
    [(text, spans)] = apply_operator(
        spark, ["🔑 é " + ", and ".join(value for _, value in cases) + "."]
    )
    pseudonyms = {
        value: text[span["start"] :][: span["length"]]
        for (_, value), span in zip(cases, spans, strict=True)
    }
    assert [span["kind"] for span in spans] == [kind for kind, _ in cases]
    assert all(
        pseudonyms[value] != value and layout(pseudonyms[value]) == layout(value)
        for value in pseudonyms
    )

    assert all(
        passes_luhn(pseudonyms[card]) and pseudonyms[card][0] == card[0]
        for card in VALID_VALUES["card"]
    )
    for iban in (pseudonyms[value].replace(" ", "") for value in VALID_VALUES["iban"]):
        assert (
            int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97
            == 1
        )
    assert all(IPv4Address(pseudonyms[address]) for address in VALID_VALUES["ipv4"])
    assert (
        pseudonyms[VALID_VALUES["email"][0]].lower()
        == pseudonyms[VALID_VALUES["email"][1]]
    )
    for variants in (
        VALID_VALUES["card"][:3],
        VALID_VALUES["iban"][:2],
        VALID_VALUES["phone"][:3],
        VALID_VALUES["phone"][3:],
    ):
        assert len({extract_digits(pseudonyms[value])[-10:] for value in variants}) == 1
    day = date.fromisoformat(pseudonyms["2020-02-29"])
    assert (pseudonyms["29.02.2020"], pseudonyms["02/29/2020"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_mapping_is_reversible_keyed_permutation(spark):
    rng = random.Random(1)
    whole_domain = [
        f"{a}{b}@example.com" for a in range(10) for b in "abcdefghijklmnopqrstuvwxyz"
    ]
    values = [
        *whole_domain,
        *(str(date(1999, 1, 1) + timedelta(days)) for days in range(300)),
    ]
    values += [
        f"{area}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}"
        for area in range(600, 899)
        if area != 666
    ]
    values += [
        " ".join(value for group in VALID_VALUES.values() for value in group)
        + " at 2020-02-29T10:00"
    ]
    pseudonymised = [text for text, _ in apply_operator(spark, values)]
    assert (
        len(set(pseudonymised)) == len(values)
        and sorted(pseudonymised[:260]) == whole_domain
    )
    assert [
        text for text, _ in apply_operator(spark, pseudonymised, restore_originals)
    ] == values
    assert (
        apply_operator(spark, values[-1:], key="another made-up key")[0][0]
        != pseudonymised[-1]
    )


def test_preserves_rows_without_pii_and_fully_scans_long_text(spark):
    long_text = "a" * 100_000 + " 1" * 50_000 + " x.y" * 30_000 + " 123-45-6789"
    records = [
        *((None, text, None) for text in [*EDGE_CASE_TEXTS, INVALID_VALUES]),
        *[(1, long_text, None)] * 2,
    ]
    result = filter_and_drop_conflicting_columns(
        pseudonymise(
            add_conflicting_columns(create_documents_df(spark, records), "spans"), KEY
        )
    )
    assert not re.search("Python|Exchange", get_physical_plan(result))
    actual = rows(result.select("doc_id", "text", "n_replaced"))
    assert actual[:-2] == [(None, text, 0) for _, text, _ in records[:-2]]
    assert (
        actual[-1] == actual[-2]
        and actual[-1][2] == 1
        and actual[-1][1][:-11] == long_text[:-11] != actual[-1][1]
    )


def test_handles_empty_input_and_rejects_empty_key(spark):
    assert_rows_equal(pseudonymise(create_documents_df(spark, []), KEY), [])
    with pytest.raises(ValueError):
        pseudonymise(create_documents_df(spark, []), "")


def test_surrounding_text_does_not_affect_detection_or_pseudonym(spark):
    templates_by_value = {
        "4111 1111 1111 1111": [
            "in 2024 {}",
            "{} 2024",
            *(f"{year} {{}}" for year in range(2010, 2020)),
        ],
        "BE68 5390 0754 7034": [
            "{} 100 EUR",
            "{} BANK",
            *(f"{{}} {amount}" for amount in range(100, 200)),
        ],
        "SC18 SSCB 1101 0000 0000 0000 1497 USD": ["to {} NOW"],
        "+44 20 7946 0958": ["{} 24 hours", "({}) 1"],
        "josé@example.com": ["à {}."],
        "ann@münchen.de": ["<{}>", "请联系{}谢谢"],
        "jürgen.müller@example.de": ["Grüße, {}"],
        "иван@пример.рф": ["пишите {}"],
    }
    pseudonyms = dict(
        zip(
            templates_by_value,
            (text for text, _ in apply_operator(spark, templates_by_value)),
        )
    )
    assert all(
        pseudonym != value and len(pseudonym) == len(value)
        for value, pseudonym in pseudonyms.items()
    )
    assert not re.search("jürgen|mü", pseudonyms["jürgen.müller@example.de"])
    cases = [
        (template, value)
        for value, templates in templates_by_value.items()
        for template in templates
    ]
    actual = apply_operator(
        spark, [template.format(value) for template, value in cases]
    )
    assert [text for text, _ in actual] == [
        template.format(pseudonyms[value]) for template, value in cases
    ]


def test_phone_match_does_not_consume_next_value(spark):
    phones = ["+44 20 7946 0958", "+49 30 123456", "+299 12 34 56"]
    *phone_pseudonyms, ssn_pseudonym = (
        text for text, _ in apply_operator(spark, [*phones, "123-45-6789"])
    )
    actual = apply_operator(spark, [f"{phone} 123-45-6789" for phone in phones])
    assert [text for text, _ in actual] == [
        f"{phone} {ssn_pseudonym}" for phone in phone_pseudonyms
    ]


def test_adjacent_and_invalid_values_match_reference_and_round_trip(spark):
    rng = random.Random(5)
    fragments = [
        *(value for group in VALID_VALUES.values() for value in group),
        *INVALID_VALUES.split(),
        "BE68 5390 0754 7034",
    ]
    fragments += [
        "+49 30 123456",
        "+44 (0)20 7946 0958",
        "zoë@example.com",
        "BANK",
        "é",
        "🔑",
        "\ufeff",
    ]

    def sample_fragment() -> str:
        return (
            rng.choice(fragments)
            if rng.random() < 0.7
            else str(rng.randrange(10 ** rng.randint(1, 4)))
        )

    separators = [" "] * 6 + ["", "-", ".", ", ", "\n", "/"]
    texts = [
        "".join(
            sample_fragment() + rng.choice(separators) for _ in range(rng.randint(1, 8))
        )
        for _ in range(500)
    ]
    pseudonymised = pseudonymise(
        create_documents_df(spark, enumerate(texts)), KEY
    ).select("doc_id", "text", "spans")
    assert_rows_equal(
        pseudonymised,
        [
            (i, *plain_pseudonyms.pseudonymise_text(text, KEY))
            for i, text in enumerate(texts)
        ],
    )
    assert_rows_equal(
        restore_originals(pseudonymised, KEY, spans="spans").select("doc_id", "text"),
        enumerate(texts),
    )


def test_replaces_thousands_of_adjacent_values_in_one_text(spark):
    card = "4242 4242 4242 4242"
    (pseudonym, _), (text, spans) = apply_operator(
        spark, [card, " ".join([card] * 3_000)]
    )
    assert text == " ".join([pseudonym] * 3_000) and len(spans) == 3_000
