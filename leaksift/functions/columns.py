"""Column functions for use in ``select``, ``withColumn`` and ``where`` on batch and streaming DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_distinct, flatten, size

from leaksift.functions import findings, masking, matching, scoring
from leaksift.functions.findings import FINDING_FIELDS
from leaksift.functions.linear_rules import linear_rules, map_texts
from leaksift.functions.sqltext import apply
from leaksift.rules import BUILTIN, RulePack


def secret_contains(text: Column | str, pack: RulePack = BUILTIN) -> Column:
    """Return whether the text has a finding: false for an empty string, null for null input."""
    return _apply_scan_builder(
        lambda value: matching.has_match(value, pack.rules), text, pack
    )


def secret_findings(
    text: Column | str, pack: RulePack = BUILTIN, fields: Sequence[str] = FINDING_FIELDS
) -> Column:
    """Return the text's findings as an array of structs, empty if there are none or the text is null."""
    return _apply_scan_builder(
        lambda value: findings.prefiltered_findings(value, pack, fields), text, pack
    )


def findings_per_text(
    texts: Column, pack: RulePack = BUILTIN, fields: Sequence[str] = FINDING_FIELDS
) -> Column:
    """Return :func:`secret_findings` for each text in an array."""
    return map_texts(
        lambda value: findings.prefiltered_findings(value, pack, fields), texts, pack
    )


def collect_distinct_secrets(texts: Column, pack: RulePack = BUILTIN) -> Column:
    """Return the distinct raw secrets in an array of texts. For redaction only; they must not leave the task."""
    hits = map_texts(
        lambda value: findings.prefiltered_matches(value, pack), texts, pack
    )
    return array_distinct(flatten(hits)["secret"])


def count_findings(text: Column | str, pack: RulePack = BUILTIN) -> Column:
    """Count the findings in the text, including duplicates. Return 0 for null input."""
    return size(secret_findings(text, pack, ["rule_no"])).cast("bigint")


def redact(text: Column | str, pack: RulePack = BUILTIN) -> Column:
    """Mask every occurrence of each detected secret, leaving the rest of the text unchanged."""
    return _apply_scan_builder(
        lambda value: findings.redact_detected_secrets(value, pack), text, pack
    )


def mask(value: Column | str) -> Column:
    """Mask a value: all asterisks up to 8 characters, otherwise 8 asterisks between its first and last 4."""
    return apply(masking.mask, value)


def entropy(value: Column | str) -> Column:
    """Compute the Shannon entropy of the value's UTF-8 bytes, from 0 to 8 bits."""
    return apply(scoring.entropy, value)


def confidence(rule_id: Column | str, bits: Column | str) -> Column:
    """Compute a finding's confidence score (0.3 to 0.95) from its rule id and entropy."""
    return apply(scoring.confidence, rule_id, bits)


def fingerprint(secret: Column | str) -> Column:
    """Return the secret's lowercase hex SHA-256 digest, matching the fingerprint reported in findings."""
    return apply(scoring.fingerprint, secret)


def _apply_scan_builder(
    builder: Callable[[str], str], text: Column | str, pack: RulePack
) -> Column:
    return (
        map_texts(builder, array(text), pack)[0]
        if linear_rules(pack)
        else apply(builder, text)
    )
