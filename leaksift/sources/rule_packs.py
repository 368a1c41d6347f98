"""Load rule packs from a table."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leaksift.rules import InvalidRuleError, Rule, RulePack
from leaksift.sources.tables import read_table

MAX_RULES = 20_000


def load_pack(rules_df: DataFrame, name: str, max_rules: int = MAX_RULES) -> RulePack:
    """Build a validated rule pack from a DataFrame with one rule per row.

    The ``rule_id`` and ``pattern`` columns are required; other :class:`Rule` fields are optional. If
    there is a ``pack`` column, rows are filtered to pack ``name``. Rules are collected and embedded in the
    query plan, so exceeding ``max_rules`` raises an error; the pack is never truncated.
    """
    if "pack" in rules_df.columns:
        rules_df = rules_df.filter(col("pack") == name)
    columns = [field.name for field in fields(Rule) if field.name in rules_df.columns]
    rows = [row.asDict() for row in rules_df.select(*columns).take(max_rules + 1)]
    if len(rows) > max_rules:
        raise InvalidRuleError(
            f"rule pack {name!r} has more than {max_rules} rules; raise max_rules to allow that"
        )
    return RulePack(name, sorted(map(_to_rule, rows), key=repr))


def read_pack(spark: SparkSession, data_dir: str, name: str) -> RulePack:
    """Load the named pack from the ``rule_packs`` table."""
    return load_pack(read_table(spark, data_dir, "rule_packs"), name)


def _to_rule(row: dict) -> Rule:
    kwargs = {field: value for field, value in row.items() if value is not None}
    kwargs["keywords"] = tuple(
        keyword for keyword in kwargs.get("keywords", ()) if keyword is not None
    )
    return Rule(**kwargs)
