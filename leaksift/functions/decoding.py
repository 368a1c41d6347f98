"""SQL expressions that decode text to expose encoded secrets a plain scan would miss.

Secrets are ASCII, so only escapes of ASCII characters are decoded. Everything else, including
malformed escapes, is left unchanged.
"""

from leaksift.functions.sqltext import constant, let, string

# The named character references that XML predefines.
NAMED_ENTITIES = {"quot": '"', "apos": "'", "lt": "<", "gt": ">", "amp": "&"}

# Matches the part after `&` of a named entity, or of a decimal or hex entity for code points 1 to 127.
_ENTITY = (
    rf"\A({'|'.join(NAMED_ENTITIES)}"
    r"|#0*+(?:12[0-7]|1[01][0-9]|[1-9][0-9]?)"
    r"|#[xX]0*+(?:[1-7][0-9a-fA-F]|[1-9a-fA-F]));"
)
_PERCENT_ESCAPE = r"\A[0-7][0-9A-Fa-f]"

MIN_BASE64_RUN = 16
_BASE64_RUN = rf"[A-Za-z0-9+/](?<![A-Za-z0-9+/]{{2}})[A-Za-z0-9+/]{{{MIN_BASE64_RUN - 1},}}+={{0,2}}"
_UNPRINTABLE = r"[^\x20-\x7e\t\n\r]"


def html_unescape(text: str) -> str:
    """Decode HTML entities in one pass, so that ``&amp;quot;`` becomes ``&quot;``."""
    decoded = let(
        entity=f"regexp_extract(piece, {string(_ENTITY)}, 1)",
        result=f"""
            IF(entity = '', concat('&', piece), concat(
                CASE WHEN entity RLIKE '^#[xX]' THEN char(cast(conv(substring(entity, 3), 16, 10) AS int))
                     WHEN startswith(entity, '#') THEN char(cast(substring(entity, 2) AS int))
                     ELSE {constant(NAMED_ENTITIES, "map<string, string>")}[entity]
                END,
                substring(piece, length(entity) + 2)))""",
    )
    return _rewrite_after("&", text, decoded)


def percent_decode(text: str) -> str:
    """Decode ``%00`` to ``%7F`` in one pass. ``+`` is preserved because many secrets contain it."""
    decoded = f"""
        IF(piece RLIKE {string(_PERCENT_ESCAPE)},
           concat(cast(unhex(substring(piece, 1, 2)) AS string), substring(piece, 3)),
           concat('%', piece))"""
    return _rewrite_after("%", text, decoded)


def base64_layers(text: str) -> str:
    """Decode nested base64 into an array: element n holds the distinct texts at depth n, element 0 the input.

    Each decoded layer is at most 3/4 the length of the previous one, so the input length bounds
    the depth and no other limit is needed.
    """
    max_depth = f"cast(log(4 / 3, greatest(octet_length({text}) / {MIN_BASE64_RUN}, 1)) AS int) + 1"
    return f"""
        aggregate(
            sequence(1, {max_depth}),
            array(array({text})),
            (layers, depth) -> IF(
                size(element_at(layers, -1)) = 0,
                layers,
                array_append(layers, array_distinct(flatten(transform(
                    element_at(layers, -1), wrapper -> {_decode_base64_runs("wrapper")}))))))"""


def base64url_decode(encoded: str) -> str:
    """Decode unpadded base64url to text. Return null if the length is invalid or the bytes are not UTF-8."""
    decoded_bytes = f"unbase64(translate({encoded}, '-_', '+/'))"
    return f"IF(length({encoded}) % 4 = 1, NULL, try_validate_utf8(cast({decoded_bytes} AS string)))"


def _decode_base64_runs(text: str) -> str:
    """Decode the base64 substrings of a text, keeping only results that are printable ASCII."""
    return f"""
        filter(
            transform(
                filter(regexp_extract_all({text}, {string(_BASE64_RUN)}, 0), piece -> length(piece) % 4 = 0),
                piece -> decode(unbase64(piece), 'ISO-8859-1')),
            plain -> NOT plain RLIKE {string(_UNPRINTABLE)})"""


def _rewrite_after(delimiter: str, text: str, replacement: str) -> str:
    """Replace each ``delimiter`` and the ``piece`` up to the next one with the ``replacement`` expression."""
    pieces = f"split({text}, {string(delimiter)})"
    return f"concat_ws('', transform({pieces}, (piece, piece_no) -> IF(piece_no = 0, piece, {replacement})))"
