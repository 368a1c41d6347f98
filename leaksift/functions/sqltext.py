"""Helpers for building Spark SQL expression strings.

Detection expressions are SQL strings so that one definition serves as both a DataFrame column and
a SQL function body, keeping the two interfaces consistent. A builder takes SQL fragments and returns
a new one. It may repeat its arguments, so pass names and bind expensive expressions with :func:`let`.
"""

import json
import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, expr, struct


def string(value: str) -> str:
    """Quote a value as a SQL string literal, escaping ``${`` to prevent Spark variable substitution."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", value).replace("${", r"$\{") + "'"


def constant(value: list | dict, data_type: str) -> str:
    """Build an array or map of any size that Catalyst constant-folds into a single literal."""
    return f"from_json({string(json.dumps(value))}, {string(data_type)})"


def any_of(conditions: Iterable[str]) -> str:
    """Deduplicate the conditions and combine them with OR."""
    return "(" + (" OR ".join(dict.fromkeys(conditions)) or "false") + ")"


class Typed(NamedTuple):
    """An explicitly typed :func:`let` binding. It is evaluated inside a lambda, so it cannot call Python UDFs.

    Spark's analyzer resolves nested lambdas one pass at a time, with a limit of 100 passes. An explicit
    type lets it resolve a value and its dependent expressions in the same passes instead of sequentially.
    """

    value: str
    data_type: str


def let(*, result: str, **bindings: str | Typed) -> str:
    """Evaluate each binding once, in order, then ``result``. Later expressions can reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        if isinstance(value, Typed):
            typed_null, typed_value = (
                f"cast({sql} AS {value.data_type})" for sql in ("NULL", value.value)
            )
            result = f"aggregate(array(0), {typed_null}, (_unset, _once) -> {typed_value}, {name} -> {result})"
        else:
            result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def running_total(numbers: str) -> str:
    """Compute the cumulative sums of an array.

    Appending to an accumulator would copy it once per element. A prefix scan with strides of
    1, 2, 4, ... needs only log n passes (Hillis and Steele, 1986).
    """
    return f"""
        aggregate(
            sequence(0, length(bin(size({numbers}))) - 1),
            {numbers},
            (totals, level) -> transform(
                totals, (total, place) -> total + coalesce(get(totals, place - shiftleft(1, level)), 0)))"""


def count_up_to(sorted_array: str, value: str) -> str:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    return count_leading_true(
        f"size({sorted_array})",
        lambda index: f"get({sorted_array}, {index}) <= {value}",
    )


def count_leading_true(size: str, predicate: Callable[[str], str]) -> str:
    """Count indices from 0 that satisfy a monotonic predicate, by binary search. It must not hold from ``size`` on."""
    candidate_count = "n_passed + shiftleft(1, stride)"
    return f"""aggregate(
        sequence(length(bin({size})) - 1, 0), 0,
        (n_passed, stride) -> if({predicate(f"{candidate_count} - 1")}, {candidate_count}, n_passed))"""


def encode_utf32(text: str) -> str:
    """Encode text as UTF-32 so slicing costs only the slice length, whereas slicing a string scans from the start."""
    return f"encode({text}, 'UTF-32')"


def slice_utf32(utf32: str, start: str, stop: str) -> str:
    """Extract the text between two 0-based code point offsets from the output of :func:`encode_utf32`.

    The decoder strips a leading byte order mark, so one is prepended to preserve any in the text itself.
    """
    return f"decode(concat(X'0000FEFF', substring({utf32}, 4 * ({start}) + 1, 4 * (({stop}) - ({start})))), 'UTF-32')"


def identifier(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def apply(builder: Callable[..., str], *columns: Column | str) -> Column:
    """Apply a SQL builder to DataFrame columns.

    If the SQL has no lambdas, plain column names are inlined to preserve codegen. Otherwise
    the columns are passed as one lambda argument, so that each is evaluated once and no name
    inside the builder can shadow them.
    """
    field_names = [f"_{index}" for index in range(len(columns))]
    body = builder(*(f"arguments.{name}" for name in field_names))
    if " -> " not in body and all(
        isinstance(column, str) and column.isidentifier() for column in columns
    ):
        return expr(builder(*map(identifier, columns)))
    arguments = struct(
        *(as_column(column).alias(name) for column, name in zip(columns, field_names))
    )
    return call_function("transform", array(arguments), expr(f"arguments -> {body}"))[0]
