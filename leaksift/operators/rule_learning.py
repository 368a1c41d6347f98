"""Learn detection rules from the company's own credentials, and evaluate them on real texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bool_or,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    flatten,
    format_string,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
)

from leaksift.functions.columns import entropy, fingerprint, secret_findings
from leaksift.operators.rows import local_table
from leaksift.operators.scan import scan
from leaksift.operators.vault import fingerprint_entries
from leaksift.rules import RulePack
from leaksift.sources.rule_packs import load_pack
from leaksift.sources.storage import materialize

# A format is learnable if it has a fixed prefix and a few delimited parts, one of them long and random.
# Without the prefix a pattern would match every hash; without the long part it would match ordinary phrases.
_PREFIXED_TOKEN = r"\A[A-Za-z]{2,12}(?:[_-][A-Za-z0-9]+){1,6}\z"
_RANDOM_LENGTH = 16
_RANDOM_PART = rf"[A-Za-z0-9]{{{_RANDOM_LENGTH}}}"
# Tokens below this entropy, in bits per byte, are treated as placeholders rather than generated values.
_PLACEHOLDER_ENTROPY = 3.0
_CHARACTER_RANGES = ("A-Z", "a-z", "0-9")


def learn_rules(
    vault_df: DataFrame,
    pack: RulePack,
    min_examples: int = 2,
    min_examples_for_length: int = 10,
) -> DataFrame:
    """Infer a table of rules for the token formats in the vault that ``pack`` does not detect.

    Values with the same prefix and separators form a format. Each part of its pattern allows the
    character ranges and lengths observed in that part. Only the prefix, shared by at least
    ``min_examples`` distinct values, appears verbatim. ``held_out_recall`` is the leave-one-out recall:
    the fraction of examples matched by a pattern learnt from all the others. With fewer than
    ``min_examples_for_length`` examples, a random part's length is uncertain, so it is left open-ended.
    """
    length = F.length("part")
    n_examples = count_distinct("fingerprint")

    def should_constrain_length(sample_size: Column) -> Column:
        return (F.min(length) < _RANDOM_LENGTH) | (
            sample_size >= min_examples_for_length
        )

    length_bounds = concat_ws(",", F.min(length), nullif(F.max(length), F.min(length)))
    range_usage = {
        char_range: col("part").rlike(f"[{char_range}]")
        for char_range in _CHARACTER_RANGES
    }
    part_pattern = format_string(
        "%s[%s]{%s}",
        substring("separators", col("part_no") + 1, 1),
        concat_ws(
            "",
            *(
                when(bool_or(is_used), char_range)
                for char_range, is_used in range_usage.items()
            ),
        ),
        when(should_constrain_length(n_examples), length_bounds).otherwise(
            f"{_RANDOM_LENGTH},"
        ),
    )
    # A held-out example is missed exactly when it is the only one that widens the pattern in some way.
    outliers = array(
        *(
            when(
                should_constrain_length(n_examples - 1),
                _unique_max_fingerprint(signed_length),
            )
            for signed_length in (length, -length)
        ),
        *(
            _unique_max_fingerprint(is_used.cast("int"))
            for is_used in range_usage.values()
        ),
    )
    formats_df = (
        _parts_of_missed_tokens(vault_df, pack)
        .groupBy("prefix", "separators", "part_no")
        .agg(
            part_pattern.alias("piece"),
            outliers.alias("outliers"),
            n_examples.alias("n_examples"),
        )
        .filter(col("n_examples") >= min_examples)
        .groupBy("prefix", "separators", "n_examples")
        .agg(
            sort_array(collect_list(struct("part_no", "piece", "outliers"))).alias(
                "parts"
            )
        )
    )
    n_outliers = size(array_compact(array_distinct(flatten("parts.outliers"))))
    return formats_df.select(
        concat(lit("learnt:"), "prefix", "separators").alias("rule_id"),
        concat_ws("", lit(r"\b"), "prefix", "parts.piece", lit(r"\b")).alias("pattern"),
        concat("prefix", substring("separators", 1, 1)).alias("keyword"),
        "n_examples",
        (1 - n_outliers / col("n_examples")).alias("held_out_recall"),
    )


def evaluate_rules(
    rules_df: DataFrame, df: DataFrame, text: Column | str, vault_df: DataFrame
) -> DataFrame:
    """Scan the texts with the output of :func:`learn_rules`, and add finding counts to each rule.

    Of a rule's ``n_findings``, ``n_known`` are values in the vault and ``n_noise`` are placeholders. The
    rest look generated and may be credentials that are not tracked in the vault.
    """
    rules_df = materialize(rules_df)
    if rules_df.isEmpty():
        findings_df = local_table(
            df.sparkSession, [], "rule_id string, fingerprint string, entropy double"
        )
    else:
        pack = load_pack(rules_df.withColumn("keywords", array("keyword")), "learnt")
        findings_df = scan(
            df, text, [], pack, fields=["rule_id", "fingerprint", "entropy"]
        )
    known_fingerprints_df = (
        fingerprint_entries(vault_df).distinct().withColumn("is_known", lit(True))
    )
    is_noise = col("is_known").isNull() & (col("entropy") < _PLACEHOLDER_ENTROPY)
    counts_df = (
        findings_df.groupBy("rule_id", "fingerprint", "entropy")
        .count()
        .join(known_fingerprints_df, "fingerprint", "left")
        .groupBy("rule_id")
        .agg(
            F.sum("count").alias("n_findings"),
            F.sum(when(col("is_known"), col("count"))).alias("n_known"),
            F.sum(when(is_noise, col("count"))).alias("n_noise"),
        )
    )
    evaluated_df = rules_df.join(counts_df, "rule_id", "left").fillna(
        0, ["n_findings", "n_known", "n_noise"]
    )
    return evaluated_df.withColumn("noise_rate", try_divide("n_noise", "n_findings"))


def _parts_of_missed_tokens(vault_df: DataFrame, pack: RulePack) -> DataFrame:
    """Return one row per part of each learnable value that ``pack`` does not detect without surrounding text."""
    token = col("token")
    is_learnable = (
        token.rlike(_PREFIXED_TOKEN)
        & token.rlike(_RANDOM_PART)
        & (entropy(token) >= _PLACEHOLDER_ENTROPY)
    )
    is_detected = array_contains(
        secret_findings(token, pack, ["fingerprint"])["fingerprint"],
        fingerprint("token"),
    )
    return (
        vault_df.select(btrim("secret_value", lit(" \t\r\n")).alias("token"))
        .filter(is_learnable & ~is_detected)
        .select(
            regexp_extract(token, r"\A[A-Za-z]+", 0).alias("prefix"),
            regexp_replace(token, "[A-Za-z0-9]+", "").alias("separators"),
            fingerprint("token").alias("fingerprint"),
            posexplode(regexp_extract_all(token, lit("[_-]([A-Za-z0-9]+)"), 1)).alias(
                "part_no", "part"
            ),
        )
    )


def _unique_max_fingerprint(metric: Column) -> Column:
    """Return an aggregate that selects the fingerprint with the highest ``metric``, or null on a tie."""
    first = F.min(struct(-metric, "fingerprint"))["fingerprint"]
    last = F.max(struct(metric, "fingerprint"))["fingerprint"]
    return when(first == last, first)
