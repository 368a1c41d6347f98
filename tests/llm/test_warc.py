"""Tests for exact WARC round trips and for reading synthetic, deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random

import pytest

from leaksift.llm import warc
from leaksift.llm import warc_records as records
from leaksift.llm.warc import list_captures, read_warc, write_warc
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, add_conflicting_columns
from tests.support.frames import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    get_physical_plan,
)

PAGE_SCHEMA = "page_id bigint, url string, html string, seen timestamp"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_segments(
    name: str, payload: bytes = b"x" * 150, segment_bytes: int = 90, **fields: str
) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2025-03-01T00:00:00Z",
    }
    headers |= {
        "WARC-Target-URI": "http://a.test/",
        "Content-Type": "application/http",
        **fields,
    }
    return list(
        records.encode_segments(
            headers,
            records.HTTP_HEAD + records.encode_chunked(payload, 40),
            segment_bytes,
        )
    )


def test_pages_round_trip_and_duplicates_become_revisits_of_max_page_id(
    spark, tmp_path, many_partitions
):
    rng = random.Random(1)
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\r\r\n"
    bodies = [
        *EDGE_CASE_TEXTS,
        fake_record * 3_000,
        *(generate_prose(rng, n_words) for n_words in range(1, 200, 9)),
    ]
    pages = [
        (i, f"http://a.test/{i}", rng.choice(bodies), timestamp_at(seconds=i))
        for i in range(-20, 130)
    ]
    pages += [
        (None, "http://a.test/", pages[0][2], timestamp_at()),
        (500, None, "alone", None),
        (501, "a\r\n b/é", "c", timestamp_at()),
    ]
    path = str(tmp_path / "archives")
    pages_df = add_conflicting_columns(
        create_df(spark, pages, PAGE_SCHEMA)
    ).repartition(3)
    write_warc(pages_df, path, segment_bytes=301, chunk_bytes=37, fetched_at="seen")

    payloads = {page_id: (html or "").encode() for page_id, _, html, _ in pages}
    canonical_ids = {
        payload: page_id for page_id, payload in payloads.items() if page_id is not None
    }
    records_df = read_warc(spark, path)
    assert_rows_equal(
        records_df.filter("record_type = 'response'").select("payload", "page_id"),
        canonical_ids.items(),
    )
    expected_edge_cases = [
        ("about:blank", timestamp_at(days=-20148), 200),
        ("a%0D%0A%20b/%C3%A9", timestamp_at(), 200),
    ]
    assert_rows_equal(
        records_df.filter("page_id >= 500").select("url", "fetched_at", "http_status"),
        expected_edge_cases,
    )
    expected = [
        (
            page_id,
            len(body),
            digest(body),
            *(
                ("response", None)
                if canonical_ids[body] == page_id
                else ("revisit", canonical_ids[body])
            ),
        )
        for page_id, body in payloads.items()
    ]
    assert_rows_equal(
        list_captures(records_df).drop("record_id", "url", "problem"), expected
    )

    file_contents = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "archives").glob("*.warc.gz")
    ]
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in filter(None, file_contents)
    )
    assert b"WARC-Type: continuation" in b"".join(file_contents)


def test_large_record_and_duplicate_rows(spark, tmp_path):
    pages = [
        (1, "u", "x" * (17 << 20)),
        (2, "u", "twice"),
        (2, "u", "twice"),
        (3, "u", "s"),
        (4, "u", "s"),
    ]
    write_warc(
        create_df(spark, pages, PAGE_SCHEMA),
        f"{tmp_path}/out",
        min_revisit_bytes=2,
        segment_bytes=1 << 30,
    )
    captures_df = list_captures(read_warc(spark, f"{tmp_path}/out")).select(
        "page_id", "payload_bytes", "record_type"
    )
    assert_rows_equal(
        captures_df,
        [
            (1, 17 << 20, "response"),
            (2, 5, "response"),
            (3, 1, "response"),
            (4, 1, "response"),
        ],
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    valid, missing_middle, missing_first, missing_last = (
        build_segments(name) for name in ("sound", "no middle", "no first", "no last")
    )
    wrong_length = [
        segment.replace(b"Total-Length: ", b"Total-Length: 1")
        for segment in build_segments("short")
    ]
    [bad_framing] = build_segments("framing", segment_bytes=999)
    [wrong_digest] = build_segments(
        "altered",
        segment_bytes=999,
        **{"WARC-Payload-Digest": f"sha1:{digest(b'other')}"},
    )
    resource_record = records.encode_record(
        {"warc-type": "resource", "WARC-Record-ID": "\r\n  note"}, b"ends in\r\n"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(
            b"".join(
                [*valid[:0:-1], resource_record, *wrong_length, *missing_middle[::2]]
            )
        )
    )
    uncompressed = [
        valid[1],
        b"noise\r\n\r\nmore\r\n\r\n",
        bad_framing.replace(b"28\r\n", b"27\r\n"),
        wrong_digest,
        valid[0],
    ]
    uncompressed += [
        *missing_first[1:],
        *missing_last[:-1],
        build_segments("cut off", segment_bytes=999)[0][:-40],
    ]
    (tmp_path / "b.warc").write_bytes(b"".join(uncompressed))
    expected = [
        ("sound", b"x" * 150, None),
        ("note", b"ends in\r\n", None),
        *(
            (name, None, "missing segments")
            for name in ("no middle", "no first", "no last")
        ),
        ("short", None, "wrong total length"),
        ("framing", None, "bad chunk framing"),
        ("altered", None, "wrong digest"),
        (None, None, "malformed record"),
        ("cut off", None, "malformed record"),
    ]
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        expected,
    )


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (b"A;x=y\r\n0123456789\r\n00\r\nTrailer: 1\r\n\r\n", b"0123456789"),
        (b"1\r\na\r\n", None),
        (b"-1\r\n", None),
    ],
)
def test_chunk_framing(body, payload):
    assert records.decode_chunked(body) == payload


def test_empty_input(spark, tmp_path):
    write_warc(create_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/out")
    assert_rows_equal(list_captures(read_warc(spark, f"{tmp_path}/out")), [])


def adjust_content_length(record: bytes, delta: int) -> bytes:
    prefix, _, rest = record.partition(b"Content-Length: ")
    length, _, rest = rest.partition(b"\r\n")
    return b"%bContent-Length: %d\r\n%b" % (prefix, int(length) + delta, rest)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 20])
def test_wrong_content_length_affects_only_its_own_record(chunk_bytes):
    encoded_records = [
        build_segments(str(i), b"x" * 50 + b"WARC/1.1\r\nno header\r\n\r\n", 999)[0]
        for i in range(4)
    ]
    # Skip lengths that land on a record boundary (give or take its CRLFs), as they look like correct ones here.
    for delta in [
        -60,
        -5,
        *range(5, len(encoded_records[2]) - 4),
        len(encoded_records[2]) + 9,
        10**6,
        10**15,
    ]:
        data = b"".join(
            [
                encoded_records[0],
                adjust_content_length(encoded_records[1], delta),
                *encoded_records[2:],
            ]
        )
        chunks = (
            data[start : start + chunk_bytes]
            for start in range(0, len(data), chunk_bytes)
        )
        parsed = [
            (fields.get("warc-record-id"), block is None)
            for fields, block in records.parse_records(chunks)
        ]
        assert parsed == [("0", False), ("1", True), ("2", False), ("3", False)], delta


def test_read_recovers_from_wrong_content_length_with_single_shuffle(spark, tmp_path):
    encoded_records = [build_segments(str(i), segment_bytes=999)[0] for i in range(100)]
    corrupt_records = {
        "a.warc.gz": adjust_content_length(encoded_records[1], 10**6),
        "b.warc": adjust_content_length(encoded_records[1], 5000),
    }
    for name, corrupt_record in (
        corrupt_records | {"c.warc": encoded_records[1][:-70]}
    ).items():
        data = b"".join([encoded_records[0], corrupt_record, *encoded_records[2:]])
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_id", "payload", "problem"
    )
    assert get_physical_plan(records_df).count("Exchange") == 1
    valid_rows = [(str(i), b"x" * 150, None) for i in range(100) if i != 1]
    assert_rows_equal(records_df, [*valid_rows, ("1", None, "malformed record")] * 3)


def test_resolves_revisits_when_responses_are_too_large_to_broadcast(
    spark, tmp_path, many_partitions, monkeypatch
):
    monkeypatch.setattr(warc, "_MAX_BROADCAST_BYTES", 0)
    write_warc(
        create_df(spark, [(i, "u", f"body {i % 2}") for i in range(5)], PAGE_SCHEMA),
        f"{tmp_path}/out",
    )
    captures_df = list_captures(read_warc(spark, f"{tmp_path}/out")).select(
        "page_id", "refers_to"
    )
    assert_rows_equal(captures_df, [(0, 4), (1, 3), (2, 4), (3, None), (4, None)])
