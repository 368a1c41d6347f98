"""Use entropy to detect potential secrets that no rule matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    substr,
)

from leaksift.functions import findings, masking, matching, scoring
from leaksift.functions.columns import fingerprint, redact
from leaksift.functions.scoring import HIGH_ENTROPY
from leaksift.functions.sqltext import let, string
from leaksift.operators.rows import TEXT, with_text
from leaksift.operators.triage import entropy_score
from leaksift.rules import BUILTIN, RulePack

MIN_TOKEN_LENGTH = 20


def high_entropy_tokens(
    df: DataFrame,
    text: Column | str,
    keys: Sequence[str],
    pack: RulePack = BUILTIN,
    min_length: int = MIN_TOKEN_LENGTH,
    min_entropy: float = HIGH_ENTROPY,
) -> DataFrame:
    """Return one masked row per long, high-entropy run of base64 characters that overlaps no known secret."""
    token_pattern = string(rf"[\w+/-](?<![\w+/-]{{2}})[\w+/-]{{{min_length - 1},}}+")
    candidate_tokens = let(
        words=f"regexp_extract_all({TEXT}, {token_pattern}, 0)",
        gaps=f"split({TEXT}, {token_pattern})",
        result=f"""
            filter(
                zip_with(words, {matching.match_offsets("gaps", "words")}, (word, start) ->
                    named_struct('word', word, 'start', start, 'entropy', {scoring.entropy("word")})),
                token -> {scoring.meets_entropy_threshold("token.entropy", f"{float(min_entropy)}D")})""",
    )
    known_spans = masking.secret_spans(TEXT, "pool")
    unmatched_tokens = let(
        pool=findings.distinct_secrets(findings.prefiltered_matches(TEXT, pack)),
        tokens=candidate_tokens,
        known=f"IF(size(tokens) > 0, {known_spans}, NULL)",
        result="""
            filter(tokens, token -> NOT exists(
                known, span -> span.stop > token.start AND span.start < token.start + length(token.word)))""",
    )
    return (
        with_text(df, text, keys)
        .filter(f"{TEXT} RLIKE {token_pattern}")
        .select(*keys, explode(expr(unmatched_tokens)).alias("_token"))
        .select(
            *keys,
            col("_token.start").alias("exact_offset"),
            expr(masking.mask("_token.word")).alias("masked"),
            "_token.entropy",
            expr(scoring.generic_confidence("_token.entropy")).alias("confidence"),
        )
    )


def discover_token_prefixes(
    df: DataFrame,
    text: Column | str,
    row_id: str,
    pack: RulePack = BUILTIN,
    min_tokens: int = 2,
) -> DataFrame:
    """Find prefixes, such as ``acme_``, shared by multiple high-entropy tokens that remain after redaction.

    Each prefix suggests a token format missing from the pack. Tokens are counted by fingerprint, so
    their suffixes are never shuffled or returned.
    """
    suffix_pattern = rf"[A-Za-z0-9]{{{MIN_TOKEN_LENGTH},}}+"
    token_pattern = (
        rf"[A-Za-z](?<![\w-]{{2}})[A-Za-z]{{1,11}}+[_-]{suffix_pattern}(?![_-])"
    )
    tokens = (
        with_text(df, text, [row_id])
        .filter(col(TEXT).rlike(f"[_-]{suffix_pattern}"))
        .select(
            row_id,
            explode(
                regexp_extract_all(redact(TEXT, pack), lit(token_pattern), 0)
            ).alias("token"),
        )
        .withColumn("prefix", regexp_extract("token", "^.+[_-]", 0))
        .withColumn("tail", substr("token", length("prefix") + 1))
    )
    return (
        entropy_score(tokens, "tail")
        .filter("is_high")
        .groupBy("prefix")
        .agg(
            count_distinct(fingerprint("token")).alias("n_tokens"),
            count_distinct(row_id).alias("n_files"),
            F.min(length("tail")).alias("min_tail"),
            F.max(length("tail")).alias("max_tail"),
        )
        .filter(col("n_tokens") >= min_tokens)
    )
