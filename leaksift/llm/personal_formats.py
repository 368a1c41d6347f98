"""PII formats defined in SQL: how each is matched, validated, encoded as mixed-radix digits and decoded."""

from dataclasses import dataclass

from leaksift.functions.sqltext import constant, let, string

# Each character is replaced by another from the same range: digits, then Latin, Greek, Cyrillic, Hebrew, Arabic,
# Devanagari and Hangul letters. Kana and ideographs are listed separately because they are written without spaces.
_SPACED_SCRIPT_RANGES = "0-9 a-z A-Z à-ö À-Ö ø-þ Ø-Þ Ā-ɏ Ḁ-ỿ ά-ώ Α-Ρ Σ-Ϋ а-я А-Я ѐ-џ Ѐ-Џ א-ת ؠ-ي ऄ-ह 가-힣".split()
_UNSPACED_SCRIPT_RANGES = "ぁ-ゖ ァ-ヺ 一-龥".split()
ALPHABETS = _SPACED_SCRIPT_RANGES + _UNSPACED_SCRIPT_RANGES
SYMBOL, _NO_SYMBOL = (
    string(f"[{negation}{''.join(ALPHABETS)}]") for negation in ("", "^")
)

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
# Calling codes by (min, max) length of the national number (ITU-T E.164).
CALLING_CODES = {
    (6, 10): "358",
    (7, 9): "46 353",
    (7, 11): "43 49",
    (8, 8): "45 47 65 852",
    (8, 9): "32 36 51 66 886 971 972",
    (8, 10): "20 60 64 82 234",
    (9, 9): "27 31 33 34 40 41 48 56 61 212 254 351 380 420 966",
    (9, 10): "39 44 63 81 84 92",
    (9, 12): "62",
    (10, 10): "7 30 52 57 58 90 91 98 880",
    (10, 11): "54 55 86",
}

# The years 1900 to 2099 contain 73,049 days, which factors as 17 * 4,297.
_FIRST_DAY = "DATE '1900-01-01'"
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """A single format of a PII type. Its SQL can reference ``value`` and ``symbols``, the value's alphanumerics."""

    kind: str
    pattern: str
    is_valid: str
    # SQL that encodes the value as an array of (digit, radix) pairs.
    places: str
    # SQL that decodes the ``permuted`` digits into the replacement symbols.
    spelling: str
    # Plausibility check. A valid value that fails it is still replaced, but an overlapping one that passes has priority.
    is_usual: str = "true"
    # Regex that must not match immediately after the value.
    not_before: str = "(?!)"


def build_pii_formats(day_first: bool) -> list[PiiFormat]:
    """Return the formats in order: email, IBAN (the only other that can start with a letter), then the numeric ones."""
    nanp_pattern = r"(?<!\d-)(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
    return [
        _email_format(),
        _iban_format(),
        _card_format(),
        _partially_permuted_format(
            "phone",
            nanp_pattern,
            "right(symbols, 10)",
            "length(symbols) - 10",
            not_before=r"-\d",
        ),
        _international_phone_format(),
        _ssn_format(),
        _ipv4_format(),
        _date_format(r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d", "yyyyMMdd"),
        _date_format(r"\d\d\.\d\d\.\d{4}", "ddMMyyyy"),
        _date_format(r"\d\d/\d\d/\d{4}", "ddMMyyyy" if day_first else "MMddyyyy"),
    ]


def extract_alphanumerics(value: str) -> str:
    return f"regexp_replace({value}, {_NO_SYMBOL}, '')"


def _partially_permuted_format(
    kind: str,
    pattern: str,
    segment: str,
    prefix_length: str = "0",
    is_valid: str = "true",
    **kwargs: str,
) -> PiiFormat:
    """Build a format without check digits that permutes only one ``segment`` of the symbols."""
    concat_args = f"left(symbols, {prefix_length}), {_mixed_radix_to_symbols(segment)}, substr(symbols, {prefix_length} + length({segment}) + 1)"
    return PiiFormat(
        kind,
        pattern,
        is_valid,
        _symbols_to_mixed_radix(segment),
        f"concat({concat_args})",
        **kwargs,
    )


def _email_format() -> PiiFormat:
    """Build the email format. In scripts written without spaces, only a change of script delimits an address."""
    unspaced_char = f"[{''.join(_UNSPACED_SCRIPT_RANGES)}]"
    word_char = rf"[\w[[^\x00-\x7F]&&[\p{{L}}\p{{M}}]&&[^{unspaced_char}]]]"
    local_pattern = (
        f"(?:(?<!{word_char})[{word_char}.%+-]{{1,64}}+|{unspaced_char}{{1,64}}+)"
    )
    domain_pattern = rf"(?:[{word_char}{unspaced_char}-]{{1,63}}+\.){{1,8}}(?:[{word_char}&&[^0-9_]]{{2,63}}|{unspaced_char}{{2,3}})"
    local_part = extract_alphanumerics("substring_index(value, '@', 1)")
    return _partially_permuted_format(
        "email",
        f"{local_pattern}@{domain_pattern}",
        local_part,
        is_valid=f"{local_part} != ''",
    )


def _international_phone_format() -> PiiFormat:
    length_pattern = "|".join(
        f"(?:{codes.replace(' ', '|')}).{{{min_length},{max_length}}}"
        for (min_length, max_length), codes in CALLING_CODES.items()
    )
    e164_digits = extract_alphanumerics("replace(value, '(0)', '')")
    pattern = r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}"
    return _partially_permuted_format(
        "phone",
        pattern,
        "substr(symbols, 4)",
        "3",
        is_usual=f"{e164_digits} RLIKE '^(?:{length_pattern})$'",
    )


def _card_format() -> PiiFormat:
    def luhn_sum(number: str) -> str:
        luhn_term = "(digit, no) -> if(no % 2 = 0, int(digit), int(digit) * 2 - if(digit > '4', 9, 0))"
        return f"aggregate(transform(split(reverse({number}), ''), {luhn_term}), 0, (total, term) -> total + term)"

    middle_digits = "substr(symbols, 2, length(symbols) - 2)"
    check_digit = f"pmod(-{luhn_sum('concat(stem, 0)')}, 10)"
    return PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        f"{luhn_sum('symbols')} % 10 = 0",
        _symbols_to_mixed_radix(middle_digits),
        let(
            stem=f"concat(left(symbols, 1), {_mixed_radix_to_symbols(middle_digits)})",
            result=f"concat(stem, {check_digit})",
        ),
        # No issuer prefix looks like a year of this century.
        is_usual="symbols RLIKE '^(?:2[2-7]|[3-6])'",
    )


def _iban_format() -> PiiFormat:
    def check_digits(account: str) -> str:
        mod97_step = "(rest, symbol) -> (rest * if(symbol <= '9', 10, 100) + int(conv(symbol, 36, 10))) % 97"
        return f"lpad(string(98 - aggregate(split(concat({account}, left(symbols, 2), '00'), ''), 0, {mod97_step})), 2, '0')"

    account = "substr(symbols, 5)"
    length_by_country = {
        country: length
        for length, countries in IBAN_COUNTRIES.items()
        for country in countries.split()
    }
    return PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        f"length(symbols) >= 15 AND substr(symbols, 3, 2) = {check_digits(account)}",
        _symbols_to_mixed_radix(account),
        let(
            account=_mixed_radix_to_symbols(account),
            result=f"concat(left(symbols, 2), {check_digits('account')}, account)",
        ),
        is_usual=f"length(symbols) <=> {constant(length_by_country, 'map<string, int>')}[left(symbols, 2)]",
    )


def _ssn_format() -> PiiFormat:
    """Build the US SSN format. Areas are 001 to 899 except 666, groups start at 01 and serials at 0001."""
    area = "int(left(symbols, 3))"
    group = "int(substr(symbols, 4, 2))"
    serial = "int(right(symbols, 4))"
    return PiiFormat(
        "ssn",
        r"(?<!\d-)\d{3}-\d\d-\d{4}",
        f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        f"array(({area} - if({area} > 666, 2, 1), 898), ({group} - 1, 99), ({serial} - 1, 9999))",
        "format_string('%03d%02d%04d', permuted[0] + if(permuted[0] > 664, 2, 1), permuted[1] + 1, permuted[2] + 1)",
        not_before=r"-\d",
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 format. Each octet keeps its digit count by staying within 0-9, 10-99 or 100-255."""
    octets = "split(value, '[.]')"
    min_value = "array(0, 10, 100)[length(octet) - 1]"
    n_values = "array(10, 90, 156)[length(octet) - 1]"
    return PiiFormat(
        "ipv4",
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
        f"forall({octets}, octet -> int(octet) <= 255)",
        f"transform({octets}, octet -> (int(octet) - {min_value}, {n_values}))",
        f"array_join(transform({octets}, (octet, no) -> string(permuted[no] + {min_value})), '')",
    )


def _date_format(pattern: str, field_order: str) -> PiiFormat:
    fields = {"yyyy": "year", "MM": "month", "dd": "day"}
    iso_parts = ", ".join(
        f"substr(symbols, {field_order.index(code) + 1}, {len(code)})"
        for code in fields
    )
    day_offset = (
        f"datediff(try_cast(concat_ws('-', {iso_parts}) AS date), {_FIRST_DAY})"
    )
    high_radix, low_radix = _DAY_RADICES
    output_parts = (
        f"lpad(string({fields[code]}(new_day)), {len(code)}, '0')"
        for code in sorted(fields, key=field_order.index)
    )
    return PiiFormat(
        "date",
        pattern,
        f"{day_offset} BETWEEN 0 AND {high_radix * low_radix - 1}",
        f"array(({day_offset} DIV {low_radix}, {high_radix}), (bigint({day_offset}) % {low_radix}, {low_radix}))",
        let(
            new_day=f"date_add({_FIRST_DAY}, int(permuted[0] * {low_radix} + permuted[1]))",
            result=f"concat({', '.join(output_parts)})",
        ),
    )


def _symbols_to_mixed_radix(symbols: str) -> str:
    """Build SQL that encodes each symbol as (digit, radix), so digits stay digits and letters keep alphabet and case."""
    return f"transform(split({symbols}, ''), symbol -> (ascii(symbol) - {_alphabet_range()}.first, {_alphabet_range()}.size))"


def _mixed_radix_to_symbols(symbols: str) -> str:
    """Build SQL that decodes the ``permuted`` digits into symbols, inverting :func:`_symbols_to_mixed_radix`."""
    code_point_hex = (
        "lpad(hex(ascii(symbol) - places[no].digit + permuted[no]), 4, '0')"
    )
    return f"decode(unhex(array_join(transform(split({symbols}, ''), (symbol, no) -> {code_point_hex}), '')), 'UTF-16BE')"


def _alphabet_range() -> str:
    """Build SQL for the ``first`` code point and the ``size`` of the range containing ``symbol``."""
    ranges = [
        {"first": ord(low), "size": ord(high) - ord(low) + 1}
        for low, _, high in sorted(ALPHABETS, reverse=True)
    ]
    return f"filter({constant(ranges, 'array<struct<first int, size int>>')}, one -> one.first <= ascii(symbol))[0]"
