"""Write web pages to WARC archives, and read archives back into rows.

I/O uses Spark's built-in readers and writers, so any file system works and a failed task leaves no partial
archive. Each archive is parsed once, and unsegmented records are decoded by the task that reads them. Only the
segments of split records are shuffled, once and by origin ID, so they may appear in any files and in any order.
"""

import gzip
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_format,
    expr,
    isnull,
    length,
    lit,
    make_dt_interval,
    md5,
    min_by,
    sha2,
    sort_array,
    struct,
    to_json,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leaksift.llm import warc_records as records
from leaksift.llm.rows import column
from leaksift.llm.warc_records import BLANK_LINE, Fields
from leaksift.operators.skew import join_per_key
from leaksift.sources.folders import Folder, scratch_folder
from leaksift.sources.storage import materialize, store_observed

_RECORD_SCHEMA = """
    record_id string, record_type string, page_id string, url string, fetched_at string, refers_to_record string,
    http_status int, payload binary, payload_digest string, problem string"""
_SEGMENT_SCHEMA = "origin string, number long, total_length long, fields map<string, string>, block binary"
_BATCH_BYTES = 4 << 20
# Broadcast the lookup of responses that have duplicates up to this size. Above it, the pages are shuffled once.
_MAX_BROADCAST_BYTES = 100 << 20
_BYTES_PER_ORIGINAL = 200
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    fetched_at: str | None = None,
) -> None:
    """Write one record per row to ``*.warc.gz`` files in the new directory ``path``, one file per task.

    The payload is the UTF-8 HTML, transfer-encoded in chunks of ``chunk_bytes``. Blocks larger than
    ``segment_bytes`` are split into continuation records. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID becomes the response record, and the others become revisit records.

    Null HTML defaults to empty, a null URL to ``about:blank``, and a null or missing timestamp to the Unix epoch.
    Null IDs rank lowest, and ties are broken by hash. Rows with the same ID, URL, HTML and timestamp are written
    as copies of the same record. Other columns are ignored. Empty input produces a directory with no records.
    """
    if segment_bytes < 1 or chunk_bytes < 1:
        raise ValueError("segments and chunks must hold at least one byte")
    fetch_ts = column(fetched_at) if fetched_at else lit(None)
    utc_ts = expr("TIMESTAMP_NTZ '1970-01-01'") + make_dt_interval(
        secs=unix_seconds(fetch_ts.cast("timestamp"))
    )
    normalized_df = pages.select(
        column(page_id).cast("long").alias("page_id"),
        coalesce(column(url), lit("about:blank")).cast("binary").alias("url"),
        coalesce(
            date_format(utc_ts, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(_UNKNOWN_DATE)
        ).alias("date"),
        coalesce(column(html).cast("binary"), lit(b"")).alias("payload"),
    )
    normalized_df = normalized_df.withColumn("content", sha2("payload", 256))
    normalized_df = normalized_df.withColumn(
        "identity", md5(to_json(struct("page_id", "url", "date", "content")))
    )

    def encode_pages(pages: Iterator[dict]) -> Iterator[dict]:
        for page in pages:
            for record in records.encode_segments(
                *_fields_and_block(page, chunk_bytes), segment_bytes
            ):
                yield {"member": _gzip_without_last_zero(record)}

    with scratch_folder(pages.sparkSession, "originals") as folder:
        originals_df = (
            normalized_df.where(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(struct("page_id", "identity", "url", "date")).alias("original"),
                count("*").alias("n"),
            )
            .where("n > 1")
        )
        n_bytes = F.sum(length("original.url") + _BYTES_PER_ORIGINAL)
        originals_df, metrics = store_observed(
            originals_df.drop("n"), folder, n_bytes=n_bytes
        )
        can_broadcast = (metrics["n_bytes"] or 0) <= _MAX_BROADCAST_BYTES
        joined_df = normalized_df.join(
            broadcast(originals_df) if can_broadcast else originals_df,
            "content",
            "left",
        ).drop("content")
        members_df = _map_rows(joined_df, encode_pages, "member binary")
        members_df.select(col("member").cast("string")).write.text(
            path, compression="none", lineSep="\0"
        )
    for part in Folder(pages.sparkSession, path).glob("part-*.txt"):
        Folder(pages.sparkSession, part).move_to(
            Folder(pages.sparkSession, f"{part.removesuffix('.txt')}.warc.gz")
        )


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = records.MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files under ``path`` as one row per record, reassembling segments.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``fetched_at``,
    ``refers_to_record``, ``http_status``, ``payload`` (transfer encoding removed), ``payload_digest`` (base32
    SHA-1 without a prefix), and ``problem``. Revisit records have their declared digest and no payload.
    Segments are deduplicated, and missing fields are null.

    Corrupt records are kept, without a payload or digest. Their ``problem`` is "malformed record", "missing
    segments", "wrong total length", "bad chunk framing" or "wrong digest". An incorrect Content-Length affects only
    its own record, but detecting it buffers the declared number of bytes. A length over ``max_record_bytes`` is
    marked malformed immediately.

    A corrupt gzip stream fails the job unless ``spark.sql.files.ignoreCorruptFiles`` is set. Compressed files of
    any size are streamed; uncompressed files are loaded into memory, up to Spark's 2 GB limit. The parsed
    records are materialized in the shared directory, so the result no longer depends on the archives.
    """

    def make_reader(pattern: str):
        return spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)

    compressed_df = make_reader("*.warc.gz").text(path, lineSep=BLANK_LINE.decode())
    uncompressed_df = make_reader("*.warc").format("binaryFile").load(path)
    chunks_df = compressed_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file", "binary(value) AS content"
    ).union(uncompressed_df.selectExpr("xxhash64(path)", "content"))
    parsed_df = materialize(
        _map_rows(
            chunks_df,
            partial(_parse_stored_records, max_bytes=max_record_bytes),
            f"{_RECORD_SCHEMA}, {_SEGMENT_SCHEMA}",
        )
    )
    reassembled_df = _map_rows(
        join_segments(parsed_df.where("origin IS NOT NULL")),
        _decode_joined_records,
        _RECORD_SCHEMA,
    )
    unsegmented_df = parsed_df.where("origin IS NULL").select(*reassembled_df.columns)
    casts = {
        "page_id": col("page_id").try_cast("long"),
        "fetched_at": col("fetched_at").try_cast("timestamp"),
    }
    return unsegmented_df.union(reassembled_df).withColumns(casts)


def join_segments(segments_df: DataFrame) -> DataFrame:
    """Reassemble each ``origin`` into the first segment's ``fields``, the concatenated ``block`` and any ``problem``.

    Segment numbers must be consecutive from 1, and the last segment must declare the correct total length.
    Segments are deduplicated first, so each group collects only one record's data.
    """
    segment_struct = struct("number", "total_length", "block")
    grouped_df = (
        segments_df.repartition("origin")
        .dropDuplicates(["origin", "number"])
        .groupBy("origin")
        .agg(
            min_by("fields", "number").alias("fields"),
            sort_array(collect_list(segment_struct)).alias("parts"),
        )
    )
    problem_sql = """CASE
        WHEN parts.number != sequence(1L, size(parts)) OR element_at(parts, -1).total_length IS NULL
            THEN 'missing segments'
        WHEN element_at(parts, -1).total_length != aggregate(parts, 0L, (total, part) -> total + length(part.block))
            THEN 'wrong total length' END"""
    block_sql = "binary(array_join(transform(parts, part -> string(part.block)), ''))"
    return grouped_df.selectExpr(
        "origin", "fields", f"{block_sql} AS block", f"{problem_sql} AS problem"
    )


def list_captures(records_df: DataFrame) -> DataFrame:
    """Return the distinct responses and revisits from :func:`read_warc`, resolving each revisit to its response.

    ``payload_bytes`` and ``payload_digest`` describe the response's payload as it was read. For a revisit,
    ``refers_to`` is the response's ``page_id``. If a revisit's response is missing or corrupt, these
    columns are null and ``problem`` is "missing response".
    """
    captures_df = records_df.where(col("record_type").isin("response", "revisit"))
    metadata_df = captures_df.withColumn(
        "payload_bytes", length("payload").cast("long")
    ).drop("payload")
    metadata_df = materialize(metadata_df.distinct())
    responses_df = (
        metadata_df.where("record_type = 'response' AND problem IS NULL")
        .groupBy(col("record_id").alias("response_id"))
        .agg(
            F.max(struct("page_id", "payload_bytes", "payload_digest")).alias(
                "response"
            )
        )
    )
    is_revisit = col("record_type") == "revisit"
    response_id = when(is_revisit, col("refers_to_record")).otherwise(col("record_id"))
    return join_per_key(
        metadata_df.withColumn("response_id", response_id),
        responses_df,
        "response_id",
        "left",
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        when(is_revisit, col("response.page_id")).alias("refers_to"),
        "record_id",
        "url",
        coalesce("problem", when(isnull("response"), "missing response")).alias(
            "problem"
        ),
    )


def _fields_and_block(page: dict, chunk_bytes: int) -> tuple[Fields, bytes]:
    def make_record_id(capture: dict) -> str:
        return f"<{uuid.UUID(capture['identity'], version=3).urn}>"

    original = page["original"] or page
    is_revisit = original["identity"] != page["identity"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": page["date"],
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{records.sha1_base32(page['payload'])}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = str(page["page_id"])
    if not is_revisit:
        return fields, records.HTTP_HEAD + records.encode_chunked(
            page["payload"], chunk_bytes
        )
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARS),
        "WARC-Refers-To-Date": original["date"],
    }
    return fields | revisit_fields, records.HTTP_HEAD


def _gzip_without_last_zero(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the final zero byte that Spark writes as the line separator.

    A member ends with its uncompressed size, whose high byte is zero below 16 MB. For larger records, an empty
    member is appended to supply the zero.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0))[
        :-1
    ]


def _parse_stored_records(pieces: Iterator[dict], max_bytes: int) -> Iterator[dict]:
    """Parse file chunks, yielding valid segments with their ``origin`` and decoding all other records."""
    for _, file_chunks in groupby(pieces, itemgetter("file")):
        for fields, block in records.parse_records(
            (row["content"] + BLANK_LINE for row in file_chunks), max_bytes
        ):
            is_segment = (
                "warc-segment-number" in fields or "warc-segment-origin-id" in fields
            )
            origin = fields.get("warc-segment-origin-id") or fields.get(
                "warc-record-id"
            )
            if block is None or is_segment and not origin:
                yield _decode_record(fields, None, "malformed record")
            elif is_segment:
                number, total = (
                    records.parse_count(fields.get(f"warc-segment-{name}"))
                    for name in ("number", "total-length")
                )
                yield {
                    "origin": origin,
                    "number": number or 0,
                    "total_length": total,
                    "fields": fields,
                    "block": block,
                }
            else:
                yield _decode_record(fields, block, None)


def _decode_joined_records(joined: Iterator[dict]) -> Iterator[dict]:
    for record in joined:
        fields = dict(record["fields"]) | {"warc-record-id": record["origin"]}
        yield _decode_record(fields, record["block"], record["problem"])


def _decode_record(fields: Fields, block: bytes | None, problem: str | None) -> dict:
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": fields.get("page-id"),
        "url": fields.get("warc-target-uri"),
        "fetched_at": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "problem": problem,
    }
    if problem:
        return record
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    record["http_status"], body, payload = (
        records.parse_http(block) if is_http else (None, block, block)
    )
    if record["record_type"] == "revisit":
        return record | {"payload_digest": declared_digest}
    if payload is None:
        return record | {"problem": "bad chunk framing"}
    digest = records.sha1_base32(payload)
    # Some crawlers compute the digest over the raw body, including its chunk framing.
    if declared_digest not in (None, digest) and declared_digest != records.sha1_base32(
        body
    ):
        return record | {"problem": "wrong digest"}
    return record | {"payload": payload, "payload_digest": digest}


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order, emitting Arrow batches of a few megabytes."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, batch.num_rows, 256)
        )
        buffer, n_bytes = [], 0
        for row in func(
            row for batch_slice in slices for row in batch_slice.to_pylist()
        ):
            buffer.append(row)
            n_bytes += 256 + sum(
                len(value) for value in row.values() if isinstance(value, bytes)
            )
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
