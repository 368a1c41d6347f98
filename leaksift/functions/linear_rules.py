"""Use RE2 for rules that could cause catastrophic backtracking or a stack overflow in the JVM regex engine.

A single Python UDF runs all such rules in a pack. Only texts containing one of their keywords are sent to it, in
Arrow batches, and a pack with no such rules starts no Python worker.

Spark cannot call a Python UDF inside a SQL lambda, so use :func:`map_texts` to scan an array of texts.
"""

import hashlib
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrays_zip, arrow_udf, call_function, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from leaksift.functions import keywords
from leaksift.functions.shortcuts import SHORTCUTS
from leaksift.rules import Rule
from leaksift.rules.ambiguity import is_safe_on_jvm
from leaksift.rules.linear import LinearRule, find_all

_SEARCH_RESULTS_TYPE = "array<struct<place int, offsets array<int>, found array<string>, captured array<string>>>"
_TEXT_VARIABLE = "each_text"


def runs_on_jvm(rule: Rule) -> bool:
    """Return whether the rule's pattern is a built-in with a linear-time shortcut or is proven safe on the JVM."""
    return rule.pattern in SHORTCUTS or is_safe_on_jvm(rule.pattern)


def linear_rules(rules: Iterable[Rule]) -> list[Rule]:
    return [rule for rule in rules if not runs_on_jvm(rule)]


def register_search(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Register the UDF that :func:`search` calls for these rules, and return its name."""
    re2_rules = linear_rules(rules)
    prepared_rules = list(map(LinearRule.of, re2_rules))
    data_type = DataType.fromDDL(_SEARCH_RESULTS_TYPE)
    arrow_type = to_arrow_type(data_type)

    def search_texts(batch: pa.Array) -> pa.Array:
        texts = batch.flatten()
        results = [[] for _ in range(len(texts))]
        for text_index, rule_index, matches in find_all(texts, prepared_rules):
            results[text_index].append((rule_index, *zip(*matches)))
        offsets = np.cumsum(
            np.append(0, batch.value_lengths().fill_null(0)), dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(results, arrow_type))

    udf_name = (
        f"leaksift_search_{hashlib.sha256(repr(re2_rules).encode()).hexdigest()[:16]}"
    )
    if not spark.catalog.functionExists(udf_name):
        spark.udf.register(udf_name, arrow_udf(search_texts, ArrayType(data_type)))
    return udf_name


def search(text: str, rules: Iterable[Rule]) -> str:
    """Build SQL for an array with one struct for each of the :func:`linear_rules` that matches the text.

    Each holds the rule's index in that list (``place``), its matches (``found``), ``offsets`` and secrets (``captured``).
    """
    if text == f"{_TEXT_VARIABLE}.text":
        return f"{_TEXT_VARIABLE}.searches"
    return f"{register_search(SparkSession.active(), rules)}(array({_prefilter_by_keywords(text, rules)}))[0]"


def map_texts(
    builder: Callable[[str], str], texts: Column, rules: Iterable[Rule]
) -> Column:
    """Apply a SQL builder that scans with ``rules`` to each text in an array."""
    columns = [texts.alias("text")]
    if linear_rules(rules):
        prefiltered_texts = call_function(
            "transform",
            texts,
            expr(f"subject -> {_prefilter_by_keywords('subject', rules)}"),
        )
        columns.append(
            call_function(
                register_search(SparkSession.active(), rules), prefiltered_texts
            ).alias("searches")
        )
    return call_function(
        "transform",
        arrays_zip(*columns),
        expr(f"{_TEXT_VARIABLE} -> {builder(f'{_TEXT_VARIABLE}.text')}"),
    )


def _prefilter_by_keywords(text: str, rules: Iterable[Rule]) -> str:
    re2_rules = linear_rules(rules)
    valid_text = f"make_valid_utf8({text})"
    if any(rule.is_always_tried for rule in re2_rules):
        return valid_text
    return f"IF({keywords.has_keyword(text, [keyword for rule in re2_rules for keyword in rule.keywords])}, {valid_text}, NULL)"
