"""Parse JSON object members in the JVM, accepting only standard-compliant JSON.

``from_json`` alone is too permissive: it parses both ``1`` and ``"1"`` to the same string, and ignores
trailing content after the first value. To preserve types, every string in the document is prefixed
with a tag: a tagged member was a string, and any other is raw JSON. To detect trailing content, the
document is wrapped in an array and followed by a sentinel object. The sentinel's key is untagged, so
no document can forge it, and it is parsed as the second element only if the document ends correctly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

from leaksift.functions.sqltext import identifier

# By default, Spark's parser treats deep nesting, long numbers and long strings as malformed input.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

_TAG = "s"
_LONG_NAME_THRESHOLD = 10_000
_END_SENTINEL = "end_of_document"

_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches an opening brace followed only by valid JSON punctuation, strings, numbers and keywords.
_ONLY_JSON_TOKENS = (
    r"\A[ \t\r\n]*+\{(?:[ \t\r\n{}\[\]:,]"
    rf'|"{_STRING_CONTENT}"'
    rf"|(?:{_NUMBER}|true|false|null)(?![\w.-]))*+\z"
)


def object_members(document: Column, *names: str) -> Column:
    """Parse the named top-level members into a struct; null unless the text is exactly one valid object.

    For duplicate keys, the last value is used. Read the fields with the other functions in this module.
    """
    tagged = regexp_replace(
        blank_long_names(document), f'"({_STRING_CONTENT})"', f'"{_TAG}$1"'
    )
    # Spark can skip arbitrarily nested objects and arrays but cannot copy them, so move each under an empty key.
    tagged = regexp_replace(tagged, r'"(?<!\\")(?=\s*+:\s*+[\[{])', '":true,""')
    wrapped = concat(lit("["), tagged, lit(f',{{"{_END_SENTINEL}":true}}]'))
    fields_ddl = ", ".join(f"{identifier(_TAG + name)} string" for name in names)
    parsed = from_json(
        wrapped,
        f"array<struct<{fields_ddl}, {_END_SENTINEL} boolean>>",
        UNLIMITED_PARSER_OPTIONS,
    )

    def extract_if_complete(objects: Column) -> Column:
        record = struct(*(get(objects, 0)[_TAG + name].alias(name) for name in names))
        return when(get(objects, 1)[_END_SENTINEL], record)

    return when(
        document.rlike(_ONLY_JSON_TOKENS),
        transform(array(parsed), extract_if_complete)[0],
    )


def blank_long_names(document: Column) -> Column:
    """Replace very long member names with empty strings, since Spark's name length limit is not configurable."""
    long_name_pattern = rf'"(?:[^"\\]|\\u.{{4}}|\\.){{{_LONG_NAME_THRESHOLD}}}+{_STRING_CONTENT}(")(?=\s*+:)'
    sanitized = regexp_replace(
        document, f'{long_name_pattern}|("{_STRING_CONTENT}"?)', "$1$1$2"
    )
    return when(octet_length(document) > _LONG_NAME_THRESHOLD, sanitized).otherwise(
        document
    )


def integer_value(member: Column) -> Column:
    """Return the member's value if it is an integer literal that fits in 64 bits, otherwise null."""
    return when(member.rlike(r"\A-?[0-9]+\z"), member.try_cast("bigint"))


def text_value(member: Column) -> Column:
    """Return the member's unescaped value if it is a string, otherwise null."""
    return when(member.startswith(_TAG), substr(member, lit(len(_TAG) + 1)))


def is_text_or_absent(member: Column) -> Column:
    """Check whether the member is a string, null or missing."""
    return member.isNull() | member.startswith(_TAG)
