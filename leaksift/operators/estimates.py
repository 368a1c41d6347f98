"""Approximate aggregates from mergeable sketches and samples. Each task shuffles one small summary per group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    substr,
    substring,
    when,
    xxhash64,
)

from leaksift.functions.columns import secret_contains
from leaksift.rules import BUILTIN, RulePack

# 2^15 registers: at most 32 KB per sketch, and a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# The relative rank error is at most 1 / accuracy, or 0.1%.
_QUANTILE_ACCURACY = 1000
# The frequent-items sketch's count error is at most 3.5 / (items tracked) of all findings.
_TRACKED_PER_REPORTED = 40
_FINGERPRINT_LENGTH = 64


def daily_secret_sketches(occurrences: DataFrame, date_col: str) -> DataFrame:
    """Build one HyperLogLog sketch of fingerprints per day, in column ``summary``."""
    return occurrences.groupBy(date_col).agg(
        hll_sketch_agg("fingerprint", _HLL_LOG_REGISTERS).alias("summary")
    )


def distinct_secrets(
    sketches: DataFrame, date_col: str, window_days: int = 7
) -> DataFrame:
    """Estimate distinct secrets per day and over the trailing ``window_days``, using only the daily sketches."""
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add(date_col, "days_later").alias(date_col))
        .agg(
            F.max(when(col("days_later") == 0, hll_sketch_estimate("summary"))).alias(
                "n_day"
            ),
            hll_sketch_estimate(hll_union_agg("summary")).alias("n_week"),
        )
        .dropna(subset="n_day")
    )


def entropy_quantiles(findings: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Return the count and approximate quantiles of finite entropies per ``rule_id``, one column per quantile."""
    estimates = percentile_approx(
        "entropy", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        findings.filter(F.abs("entropy") < float("inf"))
        .groupBy("rule_id")
        .agg(
            count("*").alias("n_findings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def frequent_secrets(findings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every secret with at least ``min_share`` of all findings, and none with less than half that share.

    ``findings`` has ``fingerprint`` and ``masked``. Memory use is fixed regardless of cardinality.
    """
    top_k = int(2 / min_share)
    summary = findings.agg(
        expr(
            f"approx_top_k(concat(fingerprint, masked), {top_k}, {top_k * _TRACKED_PER_REPORTED})"
        ).alias("top"),
        count("*").alias("n_findings"),
    )
    return (
        summary.select("n_findings", inline("top"))
        .filter(col("count") >= 0.75 * min_share * col("n_findings"))
        .select(
            substring("item", 1, _FINGERPRINT_LENGTH).alias("fingerprint"),
            substr("item", lit(_FINGERPRINT_LENGTH + 1)).alias("masked"),
            col("count").alias("n_estimate"),
        )
    )


def sampled_leak_rate(
    df: DataFrame,
    text: Column | str,
    sample_key: Column | str,
    fraction: float = 0.1,
    seed: int = 0,
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Return one row with ``n_rows``, ``n_sampled`` and the sample's ``leak_rate``. Only sampled rows are scanned.

    Rows are sampled by hashing the seed and ``sample_key``, which should be unique per row.
    Unlike ``DataFrame.sample``, this is deterministic across clusters and retries.
    """
    is_sampled = shiftrightunsigned(xxhash64(lit(seed), sample_key), 11) < int(
        fraction * 2**53
    )
    leak_flag = when(
        is_sampled, secret_contains(text, pack).eqNullSafe(True).cast("int")
    )
    return df.select(leak_flag.alias("leaks")).agg(
        count("*").alias("n_rows"),
        count("leaks").alias("n_sampled"),
        avg("leaks").alias("leak_rate"),
    )
