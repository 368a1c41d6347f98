"""Flatten JSON documents of any schema and depth into arrays of nodes.

Spark has no built-in function to traverse JSON with an unknown schema, so this step uses a Python UDF.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_NODES_TYPE = "array<struct<name string, place int, value string, rest string, parent int, depth int>>"
_BRACKET_OR_RUN = re.compile(
    r'(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++|[\[\]{}]|.+', re.DOTALL
)
_JSON_LITERALS = {True: "true", False: "false", None: "null"}


def json_nodes(document: Column, keep_repeated_names: bool = False) -> Column:
    """Return one node per value in document order, or null unless the text is one strictly valid object or array.

    Each node has its key (``name``, null in an array), its index in its container (``place``), and its ``value``
    if it is a string. Keys and values are unescaped. ``rest`` is the JSON text up to the next node, with number
    formatting preserved. ``parent`` is the container's node index, and ``depth`` is the nesting level below the
    root, node 0. For duplicate keys, only the last member is returned unless ``keep_repeated_names`` is set.
    """
    data_type = DataType.fromDDL(_NODES_TYPE)
    arrow_type = to_arrow_type(data_type)

    def resolve_duplicate_keys(pairs: list[tuple]) -> tuple:
        last_index = {name: index for index, (name, _) in enumerate(pairs)}
        return tuple(
            pair
            for index, pair in enumerate(pairs)
            if keep_repeated_names or last_index[pair[0]] == index
        )

    def parse(text: str, children: list) -> object:
        """Parse objects as tuples of pairs and numbers as bytes, filling ``NaN`` placeholders from ``children``."""
        pending_children = children[::-1]
        number_hooks = {
            "parse_int": str.encode,
            "parse_float": str.encode,
            "parse_constant": lambda _: pending_children.pop(),
        }
        return json.loads(
            text, object_pairs_hook=resolve_duplicate_keys, **number_hooks
        )

    def parse_iteratively(text: str) -> object:
        """Parse one container at a time, innermost first, to avoid the standard parser's recursion limit."""
        stack = [([], [])]
        for token in _BRACKET_OR_RUN.findall(text):
            if token in ("[", "{"):
                stack.append(([], []))
            stack[-1][0].append(token)
            if token in ("]", "}"):
                tokens, children = stack.pop()
                stack[-1][0].append(" NaN ")
                stack[-1][1].append(parse("".join(tokens), children))
        [(tokens, children)] = stack
        return parse("".join(tokens), children)

    def parse_nodes(json_bytes: bytes | None) -> list[dict] | None:
        try:
            try:
                root = parse(text := (json_bytes or b"").decode(), [])
            except RecursionError:
                root = parse_iteratively(text)
        except (ValueError, IndexError):
            return None
        return _flatten_nodes(root) if isinstance(root, tuple | list) else None

    @arrow_udf(data_type)
    def nodes(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_nodes, documents.to_pylist()), arrow_type, size=len(documents)
        )

    return nodes(document.cast("binary"))


def _flatten_nodes(root: tuple | list) -> list[dict]:
    def encode_utf8(text: object) -> bytes | None:
        return text.encode(errors="replace") if isinstance(text, str) else None

    nodes: list[dict] = []
    container_stack: list[tuple[int | None, str, Iterator]] = [
        (None, "", enumerate([(None, root)]))
    ]
    while container_stack:
        parent, closing_bracket, entries = container_stack[-1]
        if (entry := next(entries, None)) is None:
            nodes[-1]["rest"].append(closing_bracket)
            container_stack.pop()
            continue
        index, (name, value) = entry
        if index:
            nodes[-1]["rest"].append(",")
        position = {"place": index, "parent": parent, "depth": len(container_stack) - 1}
        nodes.append(
            node := {
                "name": encode_utf8(name),
                "value": encode_utf8(value),
                "rest": [],
                **position,
            }
        )
        if isinstance(value, tuple):
            node["rest"].append("{")
            container_stack.append((len(nodes) - 1, "}", enumerate(value)))
        elif isinstance(value, list):
            node["rest"].append("[")
            container_stack.append(
                (len(nodes) - 1, "]", enumerate((None, element) for element in value))
            )
        elif not isinstance(value, str):
            node["rest"].append(
                value.decode() if isinstance(value, bytes) else _JSON_LITERALS[value]
            )
    return [node | {"rest": "".join(node["rest"])} for node in nodes]
