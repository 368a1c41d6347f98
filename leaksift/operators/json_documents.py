"""Scan and redact JSON: record feeds, arbitrarily nested documents and JWT claims."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    split_part,
    transform,
    unix_seconds,
    when,
)

from leaksift.functions import decoding, masking, matching, strict_json
from leaksift.functions.columns import (
    findings_per_text,
    fingerprint,
    collect_distinct_secrets,
    secret_findings,
)
from leaksift.functions.json_nodes import json_nodes
from leaksift.functions.sqltext import Typed, apply, as_column, let
from leaksift.operators.rows import TEXT, compute_once, prefilter_rows
from leaksift.rules import BUILTIN, RulePack
from leaksift.rules.builtin import JWT
from leaksift.sources.storage import store

_LEAF_FIELDS = ("rule_id", "match_redacted", "confidence")


def validate_and_scan_feed(
    df: DataFrame, payload: Column | str, keys: Sequence[str], pack: RulePack = BUILTIN
) -> DataFrame:
    """Validate lines against the schema ``{"id": integer, "text": string}`` and scan the valid ones.

    ``status`` is ``malformed`` (not exactly one strictly valid object), ``invalid`` (a member has
    the wrong type), ``flagged`` or ``clean``. ``record_id`` and the ``findings`` array are null for
    the first two. The payload is dropped from the output.
    """
    members = strict_json.object_members(as_column(payload), "id", "text")
    records = df.select(*keys, compute_once(members).alias("_record"))
    record_id = strict_json.integer_value(col("_record.id"))
    text = col("_record.text")
    is_valid = record_id.isNotNull() & strict_json.is_text_or_absent(text)
    scanned = records.select(
        *keys,
        col("_record").isNull().alias("_is_malformed"),
        when(is_valid, record_id).alias("record_id"),
        compute_once(
            when(is_valid, secret_findings(strict_json.text_value(text), pack))
        ).alias("findings"),
    )
    status = (
        when(col("_is_malformed"), "malformed")
        .when(col("record_id").isNull(), "invalid")
        .when(size("findings") > 0, "flagged")
        .otherwise("clean")
    )
    return scanned.select(*keys, status.alias("status"), "record_id", "findings")


def ingest_feed(
    df: DataFrame,
    payload: Column | str,
    keys: Sequence[str],
    path: str,
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Write the result of :func:`validate_and_scan_feed` under ``path`` and return it.

    The feed is parsed and scanned once. ``lines`` holds every line, ``quarantine`` the keys and
    ``reason`` of rejected lines, and ``findings`` one row per finding.
    """
    lines = store(validate_and_scan_feed(df, payload, keys, pack), f"{path}/lines")
    store(
        lines.filter(col("record_id").isNull()).select(
            *keys, col("status").alias("reason")
        ),
        f"{path}/quarantine",
    )
    store(lines.select(*keys, "record_id", inline("findings")), f"{path}/findings")
    return lines


def leaf_findings(
    df: DataFrame, document: Column | str, keys: Sequence[str], pack: RulePack = BUILTIN
) -> DataFrame:
    """Unescape and scan every string inside JSON objects and arrays, at any depth.

    A member is scanned as ``name=value``, so that rules that require an assignment can match. Each
    row gets a ``findings`` array with each finding's ``json_path`` (a JSON Pointer), or null if the
    document is not exactly one strictly valid object or array. All secrets in the document, including
    those found in member names, are redacted from the names in a path.
    """

    def add_json_paths(nodes: str, findings: str, secrets: str) -> str:
        node = f"{nodes}[climb.node_no]"
        segment = f"'/' || coalesce(replace(replace(names[climb.node_no], '~', '~0'), '/', '~1'), string({node}.place))"
        fields = ", ".join(f"finding.{field} AS {field}" for field in _LEAF_FIELDS)
        with_path = f"""aggregate(
            sequence(1, {nodes}[leaf_no].depth),
            named_struct('node_no', leaf_no, 'path', ''),
            (climb, level) -> named_struct('node_no', {node}.parent, 'path', {segment} || climb.path),
            top -> transform(of_leaf, finding -> struct(top.path AS json_path, {fields})))"""
        return let(
            names=Typed(masking.redact_each(f"{nodes}.name", secrets), "array<string>"),
            result=f"flatten(transform({findings}, (of_leaf, leaf_no) -> IF(size(of_leaf) > 0, {with_path}, array())))",
        )

    nodes = col("_nodes")
    parsed = df.select(*keys, json_nodes(as_column(document)).alias("_nodes"))
    scanned = parsed.withColumn(
        "_found",
        compute_once(findings_per_text(_leaf_texts(nodes), pack, _LEAF_FIELDS)),
    )
    secrets = when(size(flatten("_found")) > 0, _document_secrets(nodes, pack))
    return scanned.select(
        *keys,
        compute_once(apply(add_json_paths, nodes, "_found", secrets)).alias("findings"),
    )


def scan_json_leaves(
    df: DataFrame,
    document: Column | str,
    keys: Sequence[str],
    path: str,
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Return one row per finding of :func:`leaf_findings`, deduplicating documents by ``keys`` and findings.

    The keys of documents that cannot be parsed are written to ``unparsed`` under ``path``.
    """
    reportable = leaf_findings(df, document, keys, pack).filter(
        col("findings").isNull() | (size("findings") > 0)
    )
    documents = store(reportable.distinct(), f"{path}/documents")
    store(documents.filter(col("findings").isNull()).select(*keys), f"{path}/unparsed")
    return documents.select(*keys, inline("findings"))


def scrub_json(df: DataFrame, document: str, pack: RulePack = BUILTIN) -> DataFrame:
    """Mask a JSON document's secrets in all of its string values and member names.

    Secrets are collected from the texts that :func:`leaf_findings` scans and from each member name. The
    result is compact, strictly valid JSON with the same nesting, order, numbers, booleans and nulls. For
    duplicate names in the input, only the last member is kept; members whose names collide after masking
    are all kept. A document that is not exactly one strictly valid object or array becomes null.
    """

    def serialize_redacted(nodes: str, secrets: str) -> str:
        quoted = let(
            listed="to_json(array(safe))",
            result="substr(listed, 2, length(listed) - 2)",
        )
        redacted = masking.redact_each(f"concat({nodes}.name, {nodes}.value)", secrets)
        node_json = (
            f"concat_ws('', strings[no] || ':', strings[size({nodes}) + no], node.rest)"
        )
        return let(
            strings=Typed(
                f"transform({redacted}, safe -> IF(safe IS NULL, NULL, {quoted}))",
                "array<string>",
            ),
            result=f"array_join(transform({nodes}, (node, no) -> {node_json}), '')",
        )

    nodes = col("_nodes")
    scrubbed = apply(serialize_redacted, nodes, _document_secrets(nodes, pack))
    return (
        df.withColumn("_nodes", json_nodes(col(document)))
        .withColumn(document, scrubbed)
        .drop("_nodes")
    )


def publish_scrubbed_json(
    df: DataFrame,
    document: str,
    keys: Sequence[str],
    path: str,
    pack: RulePack = BUILTIN,
) -> DataFrame:
    """Apply :func:`scrub_json`, deduplicate by ``keys``, then write and return the published rows.

    Rows are written to ``rows/outcome=published`` under ``path``. A document that cannot be parsed is
    withheld, and its keys are written to ``unparsed``.
    """
    scrubbed = scrub_json(df, document, pack).dropDuplicates(list(keys))
    outcome = when(col(document).isNull(), "withheld").otherwise("published")
    stored = store(scrubbed.withColumn("outcome", outcome), f"{path}/rows", "outcome")
    store(stored.filter("outcome = 'withheld'").select(*keys), f"{path}/unparsed")
    return stored.filter("outcome = 'published'").drop("outcome")


def json_strings(df: DataFrame, document: str, keys: Sequence[str]) -> DataFrame:
    """Return one row per string ``value`` in each document, with its ``leaf_index`` and ``member_name``."""
    parsed = df.select(
        *keys, json_nodes(col(document), keep_repeated_names=True).alias("_nodes")
    )
    strings = posexplode(
        F.filter("_nodes", lambda node: node["value"].isNotNull())
    ).alias("leaf_index", "_node")
    fields = col("_node.name").alias("member_name"), "_node.value"
    return parsed.select(*keys, strings).select(*keys, "leaf_index", *fields)


def jwt_expiry(
    df: DataFrame, text: Column | str, row_id: str, as_of: datetime
) -> DataFrame:
    """Return one row per distinct leaked JWT, classified offline by its ``exp`` claim.

    ``status`` is ``unreadable``, ``no_expiry``, ``expired`` (at or before ``as_of``) or
    ``unexpired``. Signatures are not verified and no other claim is read.
    """
    tokens = array_distinct(expr(matching.matches(TEXT, [JWT]))["secret"])
    claims = apply(decoding.base64url_decode, split_part("token", lit("."), lit(2)))
    expiry = strict_json.integer_value(col("claims.exp"))
    status = (
        when(col("claims").isNull(), "unreadable")
        .when(expiry.isNull(), "no_expiry")
        .when(expiry <= unix_seconds(lit(as_of)), "expired")
        .otherwise("unexpired")
    )
    return (
        prefilter_rows(df, text, [row_id], [JWT])
        .select(row_id, explode(tokens).alias("token"))
        .withColumn("claims", compute_once(strict_json.object_members(claims, "exp")))
        .groupBy(
            fingerprint("token").alias("fingerprint"),
            status.alias("status"),
            expiry.alias("exp_seconds"),
        )
        .agg(count_distinct(row_id).alias("n_lines"))
    )


def _leaf_texts(nodes: Column) -> Column:
    """Return each node's text to scan: ``name=value``, the value alone for array elements, or null for non-strings."""
    return transform(
        nodes,
        lambda node: coalesce(
            concat(node["name"], lit("="), node["value"]), node["value"]
        ),
    )


def _document_secrets(nodes: Column, pack: RulePack) -> Column:
    return collect_distinct_secrets(
        array_union(_leaf_texts(nodes), nodes["name"]), pack
    )
