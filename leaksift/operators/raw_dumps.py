"""Scan raw text files too large for a single value, with the same findings as scanning each file whole.

Files are split into blocks at boundaries that no token or assignment can cross, and blocks are scanned as rows.
Two cases cross block boundaries and are resolved in a second pass over small intermediate tables:

- A private key may span any number of blocks. Each block reports its header and footer offsets, these are
  paired in order, and each key is then hashed directly from its file.
- A generic match is suppressed if it contains a named rule's secret from anywhere in the same file. This is a
  search for many literal values in many short texts, which needs only equi-joins.

Between the passes, secrets are encrypted with a key that is generated per run and never stored with them.
"""

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    col,
    expr,
    inline,
    lit,
    octet_length,
    transform,
)

from leaksift.functions import findings, masking, matching
from leaksift.functions.columns import confidence, fingerprint, mask
from leaksift.functions.sqltext import Typed, let, running_total, string
from leaksift.operators.literal_search import find_literals
from leaksift.rules import BUILTIN, PROVIDERS, RulePack
from leaksift.rules.builtin import GENERIC, KEY_FOOTER, KEY_HEADER, PRIVATE_KEY
from leaksift.sources.dumps import Dump, read_blocks
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import store

# Safe split points: after a character that cannot occur in a token or assignment, and after a space between a
# lower-case letter and another word. No header, footer or bundled rule's match crosses them, except a private key.
_BLOCK_BOUNDARY = re.compile(
    rb"""(?<=[^\w~.+/=:>"' \t-])(?=[^\x80-\xbf])|(?<=[a-z] )(?=\w)"""
)
_HEADER, _FOOTER = "header", "footer"
_PRIVATE_KEY_SCHEMA = (
    "file string, offset long, exact_offset long, lines_above long, fingerprint string"
)
_LOCATION_COLUMNS = ["file", "offset", "exact_offset", "lines_above"]


def scan_dumps(
    spark: SparkSession,
    path: str,
    output: str,
    pack: RulePack = BUILTIN,
    split_bytes: int = 128 << 20,
    block_bytes: int = 128 << 10,
) -> DataFrame:
    """Scan the plain and gzip files under ``path``, write the findings to the new folder ``output`` and return them.

    Each has its ``file``, ``rule_id``, 0-based byte ``exact_offset`` in the uncompressed content, 1-based
    ``line_no``, ``masked`` secret, ``fingerprint`` and ``confidence``. A task reads ``split_bytes`` of a
    plain file and buffers about ``block_bytes`` at a time; neither affects the result. Only a contiguous run of token
    characters must fit in memory. The pack may contain only bundled rules, whose match boundaries are known.
    """
    if unsupported_ids := [
        rule.rule_id for rule in pack if rule not in PROVIDERS.rules
    ]:
        raise ValueError(
            f"a file can be cut only around the matches of shipped rules, not of {', '.join(unsupported_ids)}"
        )
    encryption_key = lit(os.urandom(32))
    blocks_df = read_blocks(spark, path, _BLOCK_BOUNDARY, split_bytes, block_bytes)
    with scratch_folder(spark, "dumps") as folder:
        scanned_df = store(
            blocks_df.select(
                "file",
                "offset",
                "n_line_feeds",
                _block_matches(pack, encryption_key).alias("seen"),
            ),
            folder,
        )
        matches_df = scanned_df.select("file", "offset", inline("seen")).withColumn(
            "exact_offset", expr("offset + at")
        )
        is_key_marker = col("rule_id").isin(_HEADER, _FOOTER)
        findings_df = _token_findings(
            matches_df.filter(~is_key_marker), encryption_key
        ).unionByName(_private_key_findings(matches_df.filter(is_key_marker)))

        file_window = Window.partitionBy("file").orderBy("offset")
        first_line = F.sum("n_line_feeds").over(file_window) - col("n_line_feeds") + 1
        located_df = findings_df.join(
            scanned_df.select("file", "offset", first_line.alias("first_line")),
            ["file", "offset"],
        )
        line_no = expr("first_line + lines_above AS line_no")
        report_df = located_df.select(
            "file",
            "rule_id",
            "exact_offset",
            line_no,
            "masked",
            "fingerprint",
            "confidence",
        )
        return store(report_df, output)


def _block_matches(pack: RulePack, encryption_key: Column) -> Column:
    """Return a block's matches, headers and footers, with block-relative byte offset ``at`` and ``lines_above``."""

    def build_marker_sql(marker_type: str, pattern: str) -> str:
        # Consume only the first dash, so that markers with overlapping dashes are all matched.
        first_dash = string(f"-(?=({pattern[1:]}))")
        marker_sql = (
            f"struct(stops[no] - 1, '{marker_type}', '-' || rest, double(NULL))"
        )
        marker_array_sql = let(
            strides=f"transform(split(text, {first_dash}), gap -> octet_length(gap) + 1)",
            stops=running_total("strides"),
            result=f"transform(regexp_extract_all(text, {first_dash}, 1), (rest, no) -> {marker_sql})",
        )
        return f"IF(contains(text, 'PRIVATE KEY'), {marker_array_sql}, array())"

    matches_type = (
        "array<struct<at int, rule_id string, secret string, entropy double>>"
    )
    match_arrays = (
        [build_marker_sql(_HEADER, KEY_HEADER), build_marker_sql(_FOOTER, KEY_FOOTER)]
        if PRIVATE_KEY in pack
        else []
    )
    if rules := [rule for rule in pack if rule != PRIVATE_KEY]:
        rule_id = findings.rule_attribute("hit", RulePack(pack.name, rules), "rule_id")
        matches_sql = f"IF({matching.may_match('text', rules)}, {matching.matches('text', rules, with_offsets=True)}, array())"
        match_arrays.append(
            f"transform({matches_sql}, hit -> struct(hit.exact_offset, {rule_id}, hit.secret, hit.entropy))"
        )
    gap_sql = masking.byte_slice(
        "utf8", "coalesce(get(in_order, no - 1).at, 0)", "next.at"
    )
    located_matches_sql = let(
        in_order=Typed(
            f"sort_array(concat({', '.join(f'cast({array_sql} AS {matches_type})' for array_sql in match_arrays)}))",
            matches_type,
        ),
        utf8=Typed("binary(text)", "binary"),
        n_feeds=rf"transform(in_order, (next, no) -> regexp_count({gap_sql}, '\n'))",
        result=f"zip_with(in_order, {running_total('n_feeds')}, (one, lines_above) -> struct(one, lines_above))",
    )

    def build_encrypted_match(pair: Column) -> Column:
        match = pair["one"].withField("lines_above", pair["lines_above"].cast("long"))
        match = match.withField("n_bytes", octet_length(pair["one"]["secret"]))
        return match.withField(
            "secret", aes_encrypt(pair["one"]["secret"], encryption_key)
        )

    return transform(expr(located_matches_sql), build_encrypted_match)


def _token_findings(matches_df: DataFrame, encryption_key: Column) -> DataFrame:
    """Build findings from the matches of all rules except the private key rule."""
    secret = aes_decrypt("secret", encryption_key).cast("string")
    is_generic = col("rule_id") == GENERIC.rule_id
    fingerprinted_df = matches_df.withColumns(
        {"fingerprint": fingerprint(secret), "masked": mask(secret)}
    )
    named_df = fingerprinted_df.filter(~is_generic)
    generic_df = fingerprinted_df.filter(is_generic).withColumnRenamed(
        "fingerprint", "holder"
    )
    generic_secrets_df = generic_df.select("holder", "secret").dropDuplicates(
        ["holder"]
    )
    contained_df = find_literals(
        generic_secrets_df,
        secret,
        ["holder"],
        named_df.select(secret.alias("value")),
        "value",
    )
    suppressed_df = (
        generic_df.select("file", "holder").distinct().join(contained_df, "holder")
    )
    suppressed_df = suppressed_df.join(named_df, ["file", "fingerprint"], "left_semi")
    unsuppressed_df = generic_df.join(
        suppressed_df, ["file", "holder"], "left_anti"
    ).withColumnRenamed("holder", "fingerprint")
    scored_df = named_df.unionByName(unsuppressed_df).withColumn(
        "confidence", confidence("rule_id", "entropy")
    )
    return scored_df.select(
        *_LOCATION_COLUMNS, "rule_id", "masked", "fingerprint", "confidence"
    )


def _private_key_findings(markers_df: DataFrame) -> DataFrame:
    """Build private key findings from header and footer markers. One task streams a file's keys, one at a time."""

    def fingerprint_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, markers in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            with Dump(file) as dump:
                yield from (
                    pa.RecordBatch.from_pylist(list(keys))
                    for keys in batched(_extract_keys(markers, dump), 4096)
                )

    partitioned_df = markers_df.select(
        *_LOCATION_COLUMNS, "rule_id", "n_bytes"
    ).repartition("file")
    private_keys_df = partitioned_df.sortWithinPartitions(
        "file", "exact_offset"
    ).mapInArrow(fingerprint_keys, _PRIVATE_KEY_SCHEMA)
    rule_id = lit(PRIVATE_KEY.rule_id)
    # Every key begins and ends with five dashes, and the mask reveals nothing else.
    constant_columns = {
        "rule_id": rule_id,
        "masked": mask(lit("-" * 10)),
        "confidence": confidence(rule_id, lit(0.0)),
    }
    return private_keys_df.withColumns(constant_columns)


def _extract_keys(markers: Iterator[dict], dump: Dump) -> Iterator[dict]:
    """Yield the location and fingerprint of each private key.

    A key spans from the first header after the previous key to the first footer that gives it a non-empty body.
    """
    header, min_offset = None, 0
    for marker in markers:
        if marker["exact_offset"] < min_offset or marker["rule_id"] != (
            _FOOTER if header else _HEADER
        ):
            continue
        min_offset = marker["exact_offset"] + marker["n_bytes"]
        if header:
            digest = hashlib.sha256()
            for chunk in dump.pieces(header["exact_offset"], min_offset):
                digest.update(chunk)
            yield {name: header[name] for name in _LOCATION_COLUMNS} | {
                "fingerprint": digest.hexdigest()
            }
            header = None
        else:
            header, min_offset = marker, min_offset + 1
