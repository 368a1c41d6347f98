"""Find secrets in HTML-escaped, percent-encoded and base64-encoded text. Each row is decoded independently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    col,
    element_at,
    explode,
    expr,
    inline,
    posexplode,
    size,
)

from leaksift.functions import decoding
from leaksift.functions.columns import findings_per_text
from leaksift.functions.sqltext import apply
from leaksift.operators.rows import TEXT, compute_once, with_text
from leaksift.operators.scan import scan_distinct
from leaksift.rules import BUILTIN, RulePack

_SECRET_FIELDS = ("rule_id", "fingerprint", "masked")


def scan_html(
    df: DataFrame, html: Column | str, keys: Sequence[str], pack: RulePack = BUILTIN
) -> DataFrame:
    """Count each row's findings before and after unescaping. ``n_hidden`` counts secrets found only after."""
    raw = col("_found")[0]["fingerprint"]
    decoded = element_at("_found", -1)["fingerprint"]
    unescaped = apply(decoding.html_unescape, TEXT)
    return _with_raw_and_decoded_findings(
        with_text(df, html, keys), unescaped, pack, ["fingerprint"]
    ).select(
        *keys,
        size(raw).cast("bigint").alias("n_raw"),
        size(decoded).cast("bigint").alias("n_decoded"),
        size(array_except(decoded, raw)).cast("bigint").alias("n_hidden"),
    )


def scan_percent_encoded(
    df: DataFrame, text: Column | str, keys: Sequence[str], pack: RulePack = BUILTIN
) -> DataFrame:
    """Return one row per ``keys``, rule and secret that is found only after percent-decoding."""
    raw = col("_found")[0]
    decoded = element_at("_found", -1)
    decoded_only = F.filter(
        decoded,
        lambda finding: ~array_contains(raw["fingerprint"], finding["fingerprint"]),
    )
    candidates = with_text(df, text, keys).filter(col(TEXT).contains("%"))
    scanned = _with_raw_and_decoded_findings(
        candidates, apply(decoding.percent_decode, TEXT), pack, _SECRET_FIELDS
    )
    return scanned.select(*keys, inline(decoded_only)).distinct()


def scan_base64_layers(
    df: DataFrame, text: Column | str, keys: Sequence[str], pack: RulePack = BUILTIN
) -> DataFrame:
    """Scan all nested base64 layers and return one row per ``keys``, ``depth``, rule and secret.

    The original text is depth 0.
    """
    layers = (
        with_text(df, text, keys)
        .dropna(subset=TEXT)
        .select(
            *keys,
            posexplode(expr(decoding.base64_layers(TEXT))).alias("depth", "_texts"),
        )
        .select(*keys, "depth", explode("_texts").alias("_unwrapped"))
    )
    return scan_distinct(
        layers, "_unwrapped", [*keys, "depth"], pack, fields=_SECRET_FIELDS
    ).distinct()


def _with_raw_and_decoded_findings(
    df: DataFrame, decoded: Column, pack: RulePack, fields: Sequence[str]
) -> DataFrame:
    """Add ``_found``, with the raw text's findings first and the decoded text's last. Unchanged text is scanned once."""
    with_variants = df.withColumn(
        "_versions", compute_once(array_distinct(array(TEXT, decoded)))
    )
    return with_variants.withColumn(
        "_found", compute_once(findings_per_text(col("_versions"), pack, fields))
    )
