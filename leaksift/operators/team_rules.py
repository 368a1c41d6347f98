"""Scan each team's texts with its own rules in a single job, isolating teams from each other's bad rules.

Rules are untrusted input rows rather than part of the query plan: each is validated, and the valid ones run
on RE2. A rule table within the size limit is broadcast, so the texts are not shuffled. A larger one is
cogrouped with the texts by team, with both sides split into blocks so that skew in either texts or rules
does not overload a task.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, make_valid_utf8, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from leaksift.functions import scoring
from leaksift.functions.columns import fingerprint, mask
from leaksift.operators.rows import TEXT, with_text
from leaksift.operators.rule_tuning import rule_statuses
from leaksift.operators.skew import join_per_key
from leaksift.rules import Rule
from leaksift.rules.dialect import OK
from leaksift.rules.linear import LinearRule, find_all
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import store, store_observed

_OPTIONAL_COLUMN_TYPES = {
    "secret_group": "int",
    "min_entropy": "double",
    "keywords": "array<string>",
}
_RULE_BYTES = "octet_length(concat_ws('', team, pattern, keywords)) + 100"
_MATCH_SCHEMA = "rule_key bigint, min_entropy double, exact_offset int, secret string"
_MATCH_TYPE = pa.struct(
    {
        "rule_key": pa.int64(),
        "min_entropy": pa.float64(),
        "exact_offset": pa.int32(),
        "secret": pa.string(),
    }
)


def scan_team_rules(
    df: DataFrame,
    text: Column | str,
    keys: Sequence[str],
    rules: DataFrame,
    path: str,
    max_broadcast_bytes: int = 16 << 20,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Match rules against texts of the same ``team``, then write and return one row per match.

    ``rules`` has ``team``, ``rule_key`` and ``pattern``, and optionally the ``secret_group``, ``min_entropy`` and
    ``keywords`` of a :class:`Rule`. Each match has its ``team``, the source row's ``keys``, ``rule_key``,
    ``exact_offset``, and the secret's ``masked`` value and ``fingerprint``. Rules are evaluated independently.
    Null teams and null texts match nothing.

    Under ``path``, ``findings`` is partitioned by team, and ``rejected`` lists the ``status`` of each invalid
    rule. All valid rules run, and texts are never truncated.
    """
    texts = with_text(df, text, ["team", struct(*keys).alias("row")]).dropna(
        subset=["team", TEXT]
    )
    texts = texts.select("team", "row", make_valid_utf8(TEXT).alias("text"))
    schema = StructType([*texts.schema[:2], *StructType.fromDDL(_MATCH_SCHEMA)])
    with scratch_folder(df.sparkSession, "team-rules") as temp_dir:
        checked_rules, metrics = store_observed(
            _with_rule_status(rules), temp_dir, n_bytes=F.sum(expr(_RULE_BYTES))
        )
        store(
            checked_rules.filter(col("status") != OK).select(
                "team", "rule_key", "status"
            ),
            f"{path}/rejected",
        )
        valid_rules = checked_rules.filter(col("status") == OK)
        if (metrics["n_bytes"] or 0) <= max_broadcast_bytes:
            matches = _match_without_shuffle(texts, valid_rules, schema)
        else:
            matches = _match_in_blocks(texts, valid_rules, schema, block_bytes)
        findings = matches.filter(
            f"min_entropy IS NULL OR {scoring.meets_entropy_threshold(scoring.entropy('secret'), 'min_entropy')}"
        )
        redacted = mask("secret").alias("masked"), fingerprint("secret").alias(
            "fingerprint"
        )
        # Partition paths cannot distinguish an empty string from null, so keep the team as a data column too.
        findings = findings.select(
            "team",
            "row.*",
            "rule_key",
            "exact_offset",
            *redacted,
            col("team").alias("of_team"),
        )
        return store(
            findings.hint("rebalance", "of_team"), f"{path}/findings", "of_team"
        ).drop("of_team")


def _with_rule_status(rules: DataFrame) -> DataFrame:
    optional_cols = (
        expr(name if name in rules.columns else "NULL").cast(dtype).alias(name)
        for name, dtype in _OPTIONAL_COLUMN_TYPES.items()
    )
    normalized = rules.select(
        "team", col("rule_key").cast("bigint"), "pattern", *optional_cols
    ).fillna({"secret_group": 0})
    return normalized.withColumn("status", rule_statuses("pattern", "secret_group"))


def _match_without_shuffle(
    texts: DataFrame, rules: DataFrame, schema: StructType
) -> DataFrame:
    rules_by_team = defaultdict(list)
    for rule in rules.collect():
        rules_by_team[rule.team].append(rule.asDict())
    broadcast_rules = texts.sparkSession.sparkContext.broadcast(dict(rules_by_team))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled_rules = {}
        for batch in batches:
            for team in (
                broadcast_rules.value.keys() & batch["team"].unique().to_pylist()
            ):
                compiled_rules[team] = compiled_rules.get(team) or _compile_rules(
                    broadcast_rules.value[team]
                )
                yield _match_batch(
                    batch.filter(pc.equal(batch["team"], team)), compiled_rules[team]
                )

    return texts.mapInArrow(match_partition, schema)


def _match_in_blocks(
    texts: DataFrame, rules: DataFrame, schema: StructType, block_bytes: int
) -> DataFrame:
    """Hash each team's texts and rules into blocks, and match every text block against every rule block."""

    def count_blocks(df: DataFrame, row_bytes_sql: str, block_col: str) -> DataFrame:
        return df.groupBy("team").agg(
            expr(f"sum({row_bytes_sql}) DIV {block_bytes} + 1").alias(f"n_{block_col}s")
        )

    counts = count_blocks(texts, "octet_length(text) + 100", "text_block")
    counts = counts.join(count_blocks(rules, _RULE_BYTES, "rule_block"), "team")

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replica_col: str, *hash_cols: str
    ) -> DataFrame:
        salted = join_per_key(df, counts, "team").withColumn(
            salt_col, pmod(xxhash64(*hash_cols), f"n_{salt_col}s")
        )
        replicated = salted.selectExpr(
            *df.columns, salt_col, f"explode(sequence(0L, n_{replica_col}s - 1))"
        )
        return replicated.toDF(*df.columns, salt_col, replica_col)

    def match_cogroup(text_table: pa.Table, rule_table: pa.Table) -> pa.Table:
        batch = pa.record_batch(
            [values.combine_chunks() for values in text_table.columns],
            text_table.column_names,
        )
        return pa.table(_match_batch(batch, _compile_rules(rule_table.to_pylist())))

    group_keys = ("team", "text_block", "rule_block")
    text_blocks = salt_and_replicate(
        texts, "text_block", "rule_block", "row", "text"
    ).groupBy(*group_keys)
    rule_blocks = salt_and_replicate(
        rules, "rule_block", "text_block", "rule_key", "pattern"
    ).groupBy(*group_keys)
    return text_blocks.cogroup(rule_blocks).applyInArrow(match_cogroup, schema)


def _compile_rules(rules: Iterable[dict]) -> list[LinearRule]:
    def to_rule(row: dict) -> Rule:
        keywords = tuple(
            keyword for keyword in row["keywords"] or () if keyword is not None
        )
        return Rule(
            "",
            row["pattern"],
            row["secret_group"],
            row["min_entropy"],
            keywords,
            rule_key=row["rule_key"],
        )

    return [LinearRule.of(to_rule(row)) for row in rules]


def _match_batch(texts: pa.RecordBatch, rules: Sequence[LinearRule]) -> pa.RecordBatch:
    text_indices, records = [], []
    for text_index, rule_index, matches in find_all(texts["text"], rules):
        rule = rules[rule_index].rule
        text_indices += [text_index] * len(matches)
        records += [
            (
                rule.rule_key,
                rule.min_entropy,
                match.offset,
                match.captured or match.found,
            )
            for match in matches
        ]
    source_rows = texts.select(["team", "row"]).take(pa.array(text_indices, pa.int64()))
    columns = [*source_rows.columns, *pa.array(records, _MATCH_TYPE).flatten()]
    return pa.record_batch(
        columns, ["team", "row", *(field.name for field in _MATCH_TYPE)]
    )
