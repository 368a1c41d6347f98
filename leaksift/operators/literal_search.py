"""Exact substring search for a very large set of literal values, using only equi-joins.

Each value has an *anchor*: the substring at its end, middle or start that the fewest other values share.
Short n-grams are sampled from each text at a fixed byte stride. An anchor contains ``stride`` consecutive
n-grams, so wherever it occurs, one of them is sampled. A full anchor match around a sample produces a
candidate span, which is an occurrence if its SHA-256 equals a value's fingerprint.

An n-gram match alone is not selective enough: among millions of values, every common word is an n-gram of
many. Values that share an anchor share its few distinct spans. Neither the values nor the spans' contents
are shuffled or stored in plaintext. N-grams, anchors, texts and spans are prefiltered map-side with Bloom
filters, so only texts with a candidate span enter a join, and very few false positives are passed on.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    min_by,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from leaksift.functions.columns import fingerprint, secret_findings
from leaksift.functions.sqltext import constant
from leaksift.operators.bloom import bloom_join, bloom_prefilter
from leaksift.operators.rows import TEXT, with_text
from leaksift.rules import RulePack
from leaksift.sources.folders import scratch_folder
from leaksift.sources.storage import materialize, store, store_observed

# N-gram length and stride by tier. A value uses the last tier whose anchor fits within it, so longer
# values get more selective n-grams and sparser sampling.
_TIERS = [
    {"gram": 1, "stride": 1},
    {"gram": 4, "stride": 1},
    {"gram": 6, "stride": 4},
    {"gram": 13, "stride": 8},
]
_TIER_TYPE = "array<struct<gram int, stride int>>"


def find_literals(
    df: DataFrame,
    text: Column | str,
    keys: Sequence[str],
    values: DataFrame,
    value: str,
    packs: Mapping[str, RulePack] | None = None,
) -> DataFrame:
    """Return one row per distinct ``keys`` and ``fingerprint`` from :func:`literal_occurrences`."""
    with literal_occurrences(df, text, keys, values, value, packs) as occurrences:
        return materialize(occurrences.drop("start", "stop").distinct())


@contextmanager
def literal_occurrences(
    df: DataFrame,
    text: Column | str,
    keys: Sequence[str],
    values: DataFrame,
    value: str,
    packs: Mapping[str, RulePack] | None = None,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of all occurrences, with ``keys``, ``fingerprint`` and byte offsets ``start`` and ``stop``.

    Each of ``packs`` adds a boolean column for whether it detects that exact value in that text. Null
    and empty values are ignored. The result can be read only within the ``with`` block: the index is
    deleted on exit, since the hash of a short n-gram could be brute-forced.
    """
    keyed = df.withColumn("_row_hash", xxhash64(*keys))
    texts = with_text(keyed, text, ["_row_hash"]).select(
        "_row_hash", col(TEXT).cast("binary").alias("_utf8")
    )
    with scratch_folder(df.sparkSession, "literal-search") as folder:
        index, index_metrics = store_observed(
            _build_anchor_index(values, value),
            f"{folder}/index",
            tiers=collect_set("_tier"),
            n_values=count("*"),
            n_grams=F.sum("_tier.stride"),
        )
        n_values = index_metrics["n_values"]
        anchors = store(_rarest_anchors(index, n_values), f"{folder}/anchors")
        samples = _sample_ngrams(
            texts, [tier.asDict() for tier in sorted(index_metrics["tiers"])]
        )
        ngrams = anchors.select(explode("grams").alias("_gram_hash"))
        windows = _candidate_windows(
            bloom_prefilter(
                samples, ngrams, "_gram_hash", index_metrics["n_grams"] or 0
            )
        )
        start = col("_window_at") - col("_offset")
        spans = (
            bloom_join(
                windows, anchors.drop("grams").distinct(), "_anchor_hash", n_values
            )
            .groupBy("_row_hash")
            .agg(
                collect_set(
                    struct(start.alias("start"), (start + col("_length")).alias("stop"))
                ).alias("_cuts")
            )
        )
        spans, span_metrics = store_observed(spans, f"{folder}/cuts", n_rows=count("*"))
        candidates = with_text(
            bloom_join(keyed, spans, "_row_hash", span_metrics["n_rows"]),
            text,
            [*keys, "_cuts"],
        )
        hashed = candidates.select(*keys, inline(_hashed_substrings(packs or {})))
        prefiltered = bloom_prefilter(
            hashed.withColumn("_digest", unhex("fingerprint")),
            index,
            "_digest",
            n_values,
        )
        matches = prefiltered.drop("fingerprint").join(index, "_digest", "semi")
        yield matches.withColumn("fingerprint", lower(F.hex("_digest"))).select(
            *hashed.columns
        )


def _hashed_substrings(packs: Mapping[str, RulePack]) -> Column:
    """Return the in-bounds candidate spans, with their fingerprints and whether each pack detects them."""
    detected = (
        array_distinct(
            secret_findings(TEXT, pack, ["fingerprint"])["fingerprint"]
        ).alias(name)
        for name, pack in packs.items()
    )

    def hash_spans(row: Column) -> Column:
        def with_hash(span: Column) -> Column:
            content = substring(
                row["_utf8"], span["start"] + 1, span["stop"] - span["start"]
            )
            return span.withField("fingerprint", sha2(content, 256))

        def with_detection_flags(span: Column) -> Column:
            flags = (
                array_contains(row[name], span["fingerprint"]).alias(name)
                for name in packs
            )
            return struct(
                *(
                    span[field].alias(field)
                    for field in ("fingerprint", "start", "stop")
                ),
                *flags,
            )

        in_bounds = F.filter(
            "_cuts",
            lambda span: (span["start"] >= 0) & (span["stop"] <= length(row["_utf8"])),
        )
        return transform(transform(in_bounds, with_hash), with_detection_flags)

    return transform(
        array(struct(col(TEXT).cast("binary").alias("_utf8"), *detected)), hash_spans
    )[0]


def _build_anchor_index(values: DataFrame, value: str) -> DataFrame:
    """Return each distinct value's digest, byte length and tier, and the anchors at its end, middle and start."""
    tier = expr(
        f"element_at(filter({constant(_TIERS, _TIER_TYPE)}, t -> t.gram + t.stride - 1 <= _length), -1)"
    )
    max_offset = col("_length") - _anchor_bytes()
    offsets = array_distinct(array(max_offset, shiftright(max_offset, 1), lit(0)))

    def build_anchor(offset: Column) -> Column:
        ngrams = transform(
            sequence(offset, offset + col("_tier.stride") - 1), _gram_hash
        )
        return struct(
            _anchor_hash(offset).alias("_anchor_hash"),
            offset.alias("_offset"),
            ngrams.alias("grams"),
        )

    return (
        values.filter(col(value) != "")
        .select(
            unhex(fingerprint(value)).alias("_digest"),
            col(value).cast("binary").alias("_utf8"),
        )
        .withColumn("_length", length("_utf8"))
        .withColumn("_tier", tier)
        .withColumn("anchors", transform(offsets, build_anchor))
        .drop("_utf8")
        .distinct()
    )


def _rarest_anchors(index: DataFrame, n_values: int) -> DataFrame:
    """Return each value's length and least frequent anchor.

    Ties go to the largest offset, since tokens often share a prefix.
    """
    anchors = index.select("_digest", "_length", inline("anchors"))
    shared = anchors.groupBy("_anchor_hash").count().filter("count > 1")
    rank = struct(coalesce("count", lit(1)), -col("_offset"))
    rarest = min_by(struct("_anchor_hash", "_offset", "_length", "grams"), rank).alias(
        "rarest"
    )
    with_counts = bloom_join(
        anchors, shared, "_anchor_hash", n_values, keep_others=True
    )
    return with_counts.groupBy("_digest").agg(rarest).select("rarest.*")


def _sample_ngrams(texts: DataFrame, tiers: list[dict]) -> DataFrame:
    """Return one row per sampled n-gram. This stays in whole-stage codegen, so the text is not copied per n-gram."""
    last_start = greatest(length("_utf8") - col("_tier.gram"), lit(0))
    return (
        texts.filter(length("_utf8") > 0)
        .withColumn("_tier", explode(expr(constant(tiers, _TIER_TYPE))))
        .withColumn(
            "_sampled_at", explode(sequence(lit(0), last_start, col("_tier.stride")))
        )
        .withColumn("_gram_hash", _gram_hash(col("_sampled_at")))
    )


def _candidate_windows(samples: DataFrame) -> DataFrame:
    """Return the start offset and hash of each anchor-sized window that contains a sampled n-gram."""
    first_start = greatest(col("_sampled_at") - col("_tier.stride") + 1, lit(0))
    windows = samples.withColumn(
        "_window_at", explode(sequence(first_start, "_sampled_at"))
    )
    return windows.select(
        "_row_hash", "_window_at", _anchor_hash(col("_window_at")).alias("_anchor_hash")
    )


def _gram_hash(offset: Column) -> Column:
    """Hash the n-gram at ``offset``. A 32-bit hash is enough, since n-grams are only used for prefiltering."""
    return F.hash(substring("_utf8", offset + 1, col("_tier.gram")))


def _anchor_hash(offset: Column) -> Column:
    return xxhash64(substring("_utf8", offset + 1, _anchor_bytes()))


def _anchor_bytes() -> Column:
    return col("_tier.gram") + col("_tier.stride") - 1
