"""Find secrets in the text columns of a table or stream.

Each text is scanned independently, so a scan is a single map stage with no shuffle or Python UDFs, and
raw secrets never leave the task that read them.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from leaksift.functions import findings, matching
from leaksift.functions.columns import secret_contains, secret_findings
from leaksift.functions.findings import FINDING_FIELDS
from leaksift.functions.sqltext import as_column, identifier
from leaksift.operators.rows import TEXT, compute_once, local_table, prefilter_rows
from leaksift.rules import BUILTIN, RulePack
from leaksift.sources.storage import store


def scan(
    df: DataFrame,
    text: Column | str,
    keys: Sequence[str],
    pack: RulePack = BUILTIN,
    *,
    fields: Sequence[str] = FINDING_FIELDS,
    rule_ids: Collection[str] | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Return one row per finding, with the source row's ``keys`` followed by the finding's ``fields``.

    Null, empty and clean texts produce no rows, and repeated matches produce identical rows.
    ``rule_ids`` is equivalent to filtering the full scan to those rules. ``drop_copies`` deduplicates
    input rows by ``keys``, shuffling only the findings and never the texts.
    """
    selected_rules = [
        rule for rule in pack if rule_ids is None or rule.rule_id in rule_ids
    ]
    candidates = prefilter_rows(df, text, keys, selected_rules)
    findings_col = expr(findings.findings(TEXT, pack, fields, rule_ids))
    if not drop_copies:
        return candidates.select(*keys, inline(findings_col))
    indexed_findings = candidates.select(
        *keys, posexplode(findings_col).alias("_finding_no", "_finding")
    )
    return (
        indexed_findings.select(*keys, "_finding_no", "_finding.*")
        .distinct()
        .drop("_finding_no")
    )


def scan_distinct(
    df: DataFrame,
    text: Column | str,
    keys: Sequence[str],
    pack: RulePack = BUILTIN,
    *,
    fields: Sequence[str] = ("fingerprint",),
) -> DataFrame:
    """Like :func:`scan`, but deduplicate the findings within each text by ``fields``."""
    findings_col = expr(findings.findings(TEXT, pack, fields))
    return prefilter_rows(df, text, keys, pack.rules).select(
        *keys, inline(array_distinct(findings_col))
    )


def scan_category(
    df: DataFrame,
    text: Column | str,
    keys: Sequence[str],
    category: str,
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Return the findings for one rule category, such as ``"Cloud Keys"``."""
    if not (rule_ids := pack.ids_in(category)):
        raise ValueError(f"{pack} has no category {category!r}")
    return scan(df, text, keys, pack, rule_ids=rule_ids)


def scan_columns(
    df: DataFrame,
    texts: Mapping[str, Column | str],
    keys: Sequence[str],
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Scan multiple text columns in one pass, recording each finding's source column in ``column_name``."""
    return scan(unpivot_texts(df, texts, keys), "text", [*keys, "column_name"], pack)


def unpivot_texts(
    df: DataFrame, texts: Mapping[str, Column | str], keys: Sequence[str]
) -> DataFrame:
    """Unpivot text columns into ``column_name`` and ``text``. Arrays expand to ``name[0]``, ``name[1]``, ..."""

    def to_entries(name: str, column: Column) -> Column:
        if isinstance(df.select(column).schema[0].dataType, ArrayType):
            elements = transform(
                column,
                lambda text, i: to_entry(concat(lit(f"{name}["), i, lit("]")), text),
            )
            return coalesce(elements, array())
        return array(to_entry(lit(name), column))

    def to_entry(name: Column, text: Column) -> Column:
        return struct(name.alias("column_name"), text.alias("text"))

    return df.select(
        *keys,
        inline(
            concat(*(to_entries(name, as_column(text)) for name, text in texts.items()))
        ),
    )


def flag_secrets(
    df: DataFrame, text: Column | str, pack: RulePack = BUILTIN
) -> DataFrame:
    """Add ``has_secret``: whether the text has a finding, or null for a null text."""
    return df.withColumn("has_secret", secret_contains(text, pack))


def filter_secrets(
    df: DataFrame,
    text: Column | str,
    keep: Literal["flagged", "clean"] = "flagged",
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Return the rows with a secret (``"flagged"``) or without one (``"clean"``). Null text counts as clean."""
    if keep == "flagged":
        return (
            prefilter_rows(df, text, ["*"], pack.rules)
            .filter(matching.has_match(TEXT, pack.rules))
            .drop(TEXT)
        )
    if keep == "clean":
        return df.filter(~secret_contains(text, pack).eqNullSafe(True))
    raise ValueError(f"keep must be 'flagged' or 'clean', not {keep!r}")


def quarantine(
    df: DataFrame, text: str, path: str, pack: RulePack = BUILTIN
) -> tuple[DataFrame, DataFrame]:
    """Write flagged rows without their text and clean rows unchanged, and return ``(flagged, clean)``.

    A single pass writes every row to the ``rows/verdict=clean`` partition or, with its text set to
    null, to ``rows/verdict=flagged``, so each row is in exactly one. The small ``quarantine`` table
    is then derived from the flagged partition.
    """
    classified_df = df.select(
        "*",
        compute_once(secret_contains(text, pack).eqNullSafe(True)).alias("_flagged"),
    )
    is_flagged = col("_flagged")
    sanitized_df = classified_df.withColumns(
        {
            text: when(~is_flagged, col(text)),
            "verdict": when(is_flagged, "flagged").otherwise("clean"),
        }
    )
    stored_df = store(sanitized_df.drop("_flagged"), f"{path}/rows", "verdict")
    quarantined_df = store(
        stored_df.filter(col("verdict") == "flagged").drop(text, "verdict"),
        f"{path}/quarantine",
    )
    return quarantined_df, stored_df.filter(col("verdict") == "clean").drop("verdict")


def profile_text_columns(
    tables: Mapping[str, DataFrame], pack: RulePack = BUILTIN
) -> DataFrame:
    """Count the non-null values, flagged values and findings in each top-level string column of ``tables``."""
    text_columns = {
        table_name: [
            field.name
            for field in table.schema
            if isinstance(field.dataType, StringType)
        ]
        for table_name, table in tables.items()
    }
    # Seed a null row per column so that empty tables still appear in the output, without affecting the counts.
    spark = next(iter(tables.values())).sparkSession
    cells = local_table(
        spark,
        [
            {"table_name": table, "column_name": name}
            for table, names in text_columns.items()
            for name in names
        ],
        "table_name string, column_name string, text string",
    )
    for table_name, names in text_columns.items():
        if names:
            values = unpivot_texts(
                tables[table_name], {name: identifier(name) for name in names}, []
            )
            cells = cells.unionByName(values.withColumn("table_name", lit(table_name)))
    scores = compute_once(
        secret_findings("text", pack, ["confidence"]).confidence
    ).alias("scores")
    return (
        cells.select(
            "table_name",
            "column_name",
            col("text").isNotNull().alias("is_value"),
            scores,
        )
        .groupBy("table_name", "column_name")
        .agg(
            count_if("is_value").alias("n_values"),
            count_if(size("scores") > 0).alias("n_flagged"),
            F.sum(size("scores")).alias("n_findings"),
            F.max(array_max("scores")).alias("max_confidence"),
        )
    )
