"""Create redacted copies of tables and streams that are safe to share. Each row is scrubbed independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from leaksift.functions import findings, masking
from leaksift.functions.columns import mask, collect_distinct_secrets
from leaksift.functions.sqltext import apply, let
from leaksift.functions.text_fields import TextFields
from leaksift.operators.rows import TEXT, with_text
from leaksift.rules import BUILTIN, RulePack


def mask_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mask every value in columns known to contain credentials, regardless of format."""
    return df.withColumns({name: mask(name) for name in columns})


def redact_text(df: DataFrame, text: str, pack: RulePack = BUILTIN) -> DataFrame:
    """Mask every occurrence of the secrets detected in a text, leave the rest unchanged, and add ``n_findings``."""
    redaction_sql = let(
        hits=findings.prefiltered_matches(TEXT, pack),
        result=f"""
            named_struct(
                'scrubbed', {masking.redact(TEXT, findings.distinct_secrets("hits"))},
                'n_findings', cast(size({findings.filter_reportable_matches("hits", pack)}) AS bigint))""",
    )
    return (
        with_text(df, text, ["*"])
        .withColumn("_outcome", expr(redaction_sql))
        .withColumns(
            {text: col("_outcome.scrubbed"), "n_findings": col("_outcome.n_findings")}
        )
        .drop(TEXT, "_outcome")
    )


def scrub_threads(
    df: DataFrame,
    text_columns: Sequence[str],
    replies: str,
    reply_text: str,
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Scrub nested threads, masking a secret found in any text of a row in all texts of that row.

    ``text_columns`` are top-level string columns, and ``reply_text`` is a field of the structs in array
    column ``replies``. The schema, the order of replies and all nulls are preserved.
    """
    fields = TextFields(tuple(text_columns), replies, reply_text)
    scrubbed = apply(
        masking.redact_each,
        fields.gathered(),
        collect_distinct_secrets(fields.gathered(), pack),
    )
    return (
        df.withColumn("_scrubbed", scrubbed)
        .withColumns(fields.scattered(col("_scrubbed")))
        .drop("_scrubbed")
    )
