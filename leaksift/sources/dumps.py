"""Read raw text files of any size as blocks, each with its byte offset in the uncompressed content.

Spark's text reader buffers whole lines, strips the byte order mark and does not expose offsets, so tasks read
bytes through Arrow file systems instead. Uncompressed files are split by byte range. Gzip files are not
splittable, so each is streamed by a single task.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, sequence, when

# Bytes of context available to the boundary pattern on each side of a candidate block boundary.
CONTEXT_BYTES = 2

_BLOCK_SCHEMA = "file string, offset long, n_line_feeds long, text string"
_READ_BYTES = 1 << 20


def read_blocks(
    spark: SparkSession,
    path: str,
    boundary_re: re.Pattern,
    split_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Read the files under ``path`` as rows of ``file``, ``offset``, ``n_line_feeds`` and ``text``.

    A block ends at the first match of ``boundary_re`` after ``block_bytes`` bytes. Files ending in .gz are read
    as gzip. As usual in Spark, files whose names begin with a dot or an underscore are skipped. Each invalid
    UTF-8 byte is replaced with a question mark, which preserves byte offsets.
    """
    if split_bytes < 1 or block_bytes < 1:
        raise ValueError("splits and blocks must hold at least one byte")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_gzip = col("path").endswith(".gz")
    starts = sequence(
        lit(0).cast("long"), greatest(col("length") - 1, lit(0)), lit(split_bytes)
    )
    splits_df = files_df.select(
        "path", explode(when(is_gzip, array(lit(0))).otherwise(starts)).alias("start")
    )
    splits_df = splits_df.withColumn(
        "stop", when(is_gzip, 2**63 - 1).otherwise(col("start") + split_bytes)
    )
    n_splits = splits_df.count()
    n_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    n_tasks = min(
        n_splits, max(n_bytes // split_bytes, spark.sparkContext.defaultParallelism)
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            for offset, block in _iter_blocks(
                split["path"], split["start"], split["stop"], boundary_re, block_bytes
            ):
                text = (
                    block.decode(errors="surrogateescape")
                    .encode(errors="replace")
                    .decode()
                )
                row = {
                    "file": split["path"],
                    "offset": offset,
                    "n_line_feeds": block.count(b"\n"),
                    "text": text,
                }
                yield pa.RecordBatch.from_pylist([row])

    return splits_df.repartition(max(n_tasks, 1)).mapInArrow(read_splits, _BLOCK_SCHEMA)


class Dump:
    """Forward-only reader for a file's uncompressed content."""

    def __init__(self, uri: str):
        """Open ``uri``, which must be unescaped, as in Spark's file listing."""
        scheme, authority, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
        ).groups("")
        file_system, root = fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        )
        input_file = file_system.open_input_file(root.rstrip("/") + path)
        self._stream = (
            pa.CompressedInputStream(input_file, "gzip")
            if uri.endswith(".gz")
            else input_file
        )
        self._position = 0

    def __enter__(self) -> "Dump":
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()

    def pieces(self, start: int, stop: int = 2**63) -> Iterator[bytes]:
        """Yield a byte range in chunks of up to 1 MiB. ``start`` must not precede a previous call's ``stop``."""
        if self._stream.seekable():
            self._position = self._stream.seek(start)
        for limit in (start, stop):
            while chunk := self._stream.read(
                min(max(limit - self._position, 0), _READ_BYTES)
            ):
                self._position += len(chunk)
                if self._position > start:
                    yield chunk


def _iter_blocks(
    uri: str, start: int, stop: int, boundary_re: re.Pattern, block_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, block)`` from the first boundary at or after ``start`` to the first at or after ``stop``."""
    buffer, buffer_offset = bytearray(), max(start - CONTEXT_BYTES, 0)
    with Dump(uri) as dump:
        chunks = dump.pieces(buffer_offset)

        def find_next_boundary(position: int) -> int:
            while not (match := boundary_re.search(buffer, position - buffer_offset)):
                position = max(position, buffer_offset + len(buffer) - CONTEXT_BYTES)
                if not (chunk := next(chunks, None)):
                    return buffer_offset + len(buffer)
                buffer.extend(chunk)
            return buffer_offset + match.start()

        offset = find_next_boundary(start) if start else 0
        while (
            offset < stop
            and (end := find_next_boundary(min(offset + block_bytes, stop))) > offset
        ):
            yield offset, bytes(buffer[offset - buffer_offset : end - buffer_offset])
            n_consumed = max(end - CONTEXT_BYTES - buffer_offset, 0)
            del buffer[:n_consumed]
            offset, buffer_offset = end, buffer_offset + n_consumed
