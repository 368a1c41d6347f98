"""Brute-force Python reference for pseudonymisation: checks every substring and parses with the standard library."""

import hashlib
import re
from datetime import date, datetime, timedelta
from typing import NamedTuple

from leaksift.llm.personal_formats import ALPHABETS, CALLING_CODES, IBAN_COUNTRIES

SYMBOL = re.compile(f"[{''.join(ALPHABETS)}]")
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
FORMAT_PATTERNS = {
    "email": rf"(?<![{LETTER}])[{LETTER}\w.%+-]{{1,64}}@(?:[{LETTER}\w-]{{1,63}}\.){{1,8}}[{LETTER}]{{2,63}}",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    "card": r"[2-6]\d{3}(?:\d{9,15}|([ -])\d{4}\1\d{4}\1\d{4}|[ -]\d{6}[ -]\d{4,5})",
    "phone at home": r"(?<!\d-)(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
    "phone abroad": r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}",
    "ssn": r"(?<!\d-)(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "ipv4": r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.(?!$)|$)){4}",
    "date": r"\d{4}([-/])\d\d\1\d\d|\d\d([./])\d\d\2\d{4}",
}
DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y")


class Reading(NamedTuple):
    is_usual: bool
    stop: int
    start: int
    layout: str

    def cuts(self, other: "Reading | None") -> bool:
        return other is not None and other.start < self.stop < other.stop


def pseudonymise_text(text: str, key: str) -> tuple[str, list[tuple]]:
    """Return the pseudonymised text and a (kind, start, length) span for each replaced value."""
    candidate_groups = list(
        filter(
            None,
            (list(iter_candidate_matches(text, start)) for start in range(len(text))),
        )
    )
    new_text, spans, last_stop = text, [], 0
    for candidates, next_match in zip(
        candidate_groups, [*map(max, candidate_groups[1:]), None]
    ):
        best = max(
            candidates,
            key=lambda match: (match.is_usual, not match.cuts(next_match), match.stop),
        )
        if best.start >= last_stop and not (
            best.cuts(next_match) and next_match.is_usual > best.is_usual
        ):
            new_value = generate_pseudonym(
                text[best.start : best.stop], best.layout, key
            )
            new_text = new_text[: best.start] + new_value + new_text[best.stop :]
            last_stop = best.stop
            spans.append((best.layout.split()[0], best.start, best.stop - best.start))
    return new_text, spans


def iter_candidate_matches(text: str, start: int):
    if re.search(r"(?:\w|\d\.)\Z", text[:start], re.ASCII):
        return
    for stop in range(start + 1, len(text) + 1):
        if (
            re.match(r"(?!T\d\d:)(?:\w|\.\d)", text[stop:], re.ASCII)
            or not text[stop - 1].isalnum()
        ):
            continue
        for layout, pattern in FORMAT_PATTERNS.items():
            has_numeric_suffix = layout in ("ssn", "phone at home") and re.match(
                r"-\d", text[stop:]
            )
            if (
                re.compile(pattern, re.ASCII).fullmatch(text, start, stop)
                and not has_numeric_suffix
            ):
                if (is_usual := classify_value(text[start:stop], layout)) is not None:
                    yield Reading(is_usual, stop, start, layout)


def classify_value(value: str, layout: str) -> bool | None:
    """Return None if the value is invalid, False if its prefix or length is atypical, and True otherwise."""
    symbols = "".join(SYMBOL.findall(value))
    if layout == "iban":
        is_valid = len(symbols) >= 15 and symbols == with_iban_check(symbols)
        return (
            symbols[:2] in IBAN_COUNTRIES.get(len(symbols), "").split()
            if is_valid
            else None
        )
    if layout == "card":
        return (
            symbols[:2] not in ("20", "21", "28", "29")
            if symbols == with_luhn_check(symbols)
            else None
        )
    if layout == "phone abroad":
        digits = re.sub(r"\(0\)|\D", "", value)
        plans = (
            (code, *lengths)
            for lengths, codes in CALLING_CODES.items()
            for code in codes.split()
        )
        return any(
            digits.startswith(code) and low <= len(digits) - len(code) <= high
            for code, low, high in plans
        )
    if layout == "date":
        return True if parse_date(value) else None
    return True if SYMBOL.search(value.partition("@")[0]) else None


def generate_pseudonym(value: str, layout: str, key: str) -> str:
    def encrypt_digits(*digit_radix_pairs: tuple[int, int]) -> list[int]:
        return feistel_encrypt(
            digit_radix_pairs,
            hashlib.sha256(key.encode()).hexdigest() + layout.split()[0],
        )

    def encrypt_symbols(symbols: str) -> str:
        ranges = [
            (ord(low), ord(high))
            for char in symbols
            for low, _, high in ALPHABETS
            if low <= char <= high
        ]
        digits = encrypt_digits(
            *(
                (ord(char) - low, high - low + 1)
                for char, (low, high) in zip(symbols, ranges)
            )
        )
        return "".join(chr(low + digit) for (low, _), digit in zip(ranges, digits))

    def encrypt_in_domains(numbers: list[str], domains: list[list[int]]) -> list[int]:
        digits = encrypt_digits(
            *(
                (domain.index(int(number)), len(domain))
                for number, domain in zip(numbers, domains)
            )
        )
        return [domain[digit] for domain, digit in zip(domains, digits)]

    if layout == "date":
        day, date_format = parse_date(value)
        high, low = encrypt_digits(
            *zip(divmod((day - date(1900, 1, 1)).days, 4297), (17, 4297))
        )
        return (date(1900, 1, 1) + timedelta(high * 4297 + low)).strftime(date_format)
    if layout == "ssn":
        domains = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
        return "{:03}-{:02}-{:04}".format(
            *encrypt_in_domains(value.split("-"), domains)
        )
    if layout == "ipv4":
        domains = [
            [n for n in range(256) if len(str(n)) == len(octet)]
            for octet in value.split(".")
        ]
        return ".".join(map(str, encrypt_in_domains(value.split("."), domains)))
    symbols = "".join(SYMBOL.findall(value))
    start, stop, finalise = {
        "email": (0, len(SYMBOL.findall(value.partition("@")[0])), str),
        "iban": (4, len(symbols), with_iban_check),
        "card": (1, -1, with_luhn_check),
        "phone at home": (-10, len(symbols), str),
        "phone abroad": (3, len(symbols), str),
    }[layout]
    new_symbols = iter(
        finalise(
            symbols[:start] + encrypt_symbols(symbols[start:stop]) + symbols[stop:]
        )
    )
    return SYMBOL.sub(lambda _: next(new_symbols), value)


def feistel_encrypt(
    digit_radix_pairs: tuple[tuple[int, int], ...], key: str
) -> list[int]:
    state = [digit for digit, _ in digit_radix_pairs]
    for round_no in range(10):
        seed = f"{key}:{round_no}:{len(state)}:{state[1 - round_no % 2 :: 2]}"
        for i in range(round_no % 2, len(state), 2):
            state[i] = (
                state[i]
                + int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:15], 16)
            ) % digit_radix_pairs[i][1]
    return state


def with_luhn_check(number: str) -> str:
    total = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(number[-2::-1])
    )
    return number[:-1] + str(-total % 10)


def with_iban_check(iban: str) -> str:
    remainder = (
        int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:2] + "00")) % 97
    )
    return f"{iban[:2]}{98 - remainder:02}{iban[4:]}"


def parse_date(value: str) -> tuple[date, str] | None:
    for date_format in DATE_FORMATS:
        try:
            day = datetime.strptime(value, date_format).date()
        except ValueError:
            continue
        return (day, date_format) if 1900 <= day.year <= 2099 else None
    return None
