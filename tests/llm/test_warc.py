"""Tests for WARC write/read round trips and corrupt record reporting."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from material_ledger.llm import warc, warc_format
from material_ledger.llm.warc import ArchiveOptions
from material_ledger.operators.salting import with_group_figures
from material_ledger.sources.scratch import materialize
from tests.compare import assert_rows
from tests.llm.builders import pages, prose

# Synthetic payload that mimics the surrounding WARC and HTTP framing.
EDGE_CASE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\0🙂" * 9
LONG_TEXT = prose(1, 20_000)
ROWS = [
    (5, "https://a.test/5", EDGE_CASE_TEXT),
    (2, "https://a.test/two words\r\nWARC-Type: fake", EDGE_CASE_TEXT),
    (2, "https://a.test/two words\r\nWARC-Type: fake", EDGE_CASE_TEXT),
    (None, "https://a.test/", EDGE_CASE_TEXT),
    (-3, None, LONG_TEXT),
    (7, "https://a.test/7", None),
    (8, "https://a.test/8", ""),
    (8, "https://a.test/8", ""),
]
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS + b"5;note=1\r\nhello\r\nA\r\n, archive!\r\n0\r\nTrailer: x\r\n\r\n"
)


def expected_index_row(
    page_id: int | None, html: str, refers_to: int | None = None
) -> tuple:
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    record_type = "response" if refers_to is None else "revisit"
    return page_id, len(html.encode()), digest, record_type, refers_to


def index(spark, archive_dir):
    index_df = warc.build_archive_index(warc.read_archives(spark, str(archive_dir)))
    return index_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def build_warc_record(name: str, block: bytes, **extra_fields: object) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    extra_fields = {
        f"WARC-{field.replace('_', '-')}": value
        for field, value in extra_fields.items()
    }
    return warc_format.serialize_record(fields | extra_fields, block)


def continuation(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    fields = {
        "Segment_Origin_ID": origin_id,
        "Segment_Number": segment_number,
        "Segment_Total_Length": total_length,
    }
    return build_warc_record(
        f"{origin_id}-{segment_number}", block, Type="continuation", **fields
    )


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    response = CHUNKED_HEADERS + warc_format.chunked(payload, chunk_bytes)
    assert warc_format.extract_http_payload(response) == payload
    assert warc_format.extract_http_payload(response[:-5]) is None


@given(
    st.lists(st.binary(max_size=40), max_size=4),
    st.integers(1, 900),
    st.integers(50, 50_000),
)
def test_reads_gzip_members_with_arbitrary_boundaries_and_padding(
    seeds, repeats, member_bytes
):
    blocks = [
        hashlib.shake_128(seed).digest(repeats * 20) + seed * repeats for seed in seeds
    ]
    uncompressed = b"".join(build_warc_record("any", block) for block in blocks)
    members = (
        uncompressed[offset : offset + member_bytes]
        for offset in range(0, len(uncompressed), member_bytes)
    )
    content = b"".join(
        gzip.compress(member, 1) + b"\0" * (repeats % 3) for member in members
    )
    assert [record.block for record in warc_format.read_records(content)] == blocks


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_recovers_after_truncated_record(pack):
    block = prose(2, 60).encode()
    first, second, *rest = (
        pack(build_warc_record(record_id, block)) for record_id in "abcd"
    )
    # Deliberately truncate the second record at every length that loses part of its block.
    for length in range(
        len(second) - len(block) if pack is bytes else 1, len(second) - 16
    ):
        records = list(
            warc_format.read_records(b"".join([first, second[:length], *rest]))
        )
        intact_ids = [
            record.fields["warc-record-id"]
            for record in records
            if record.block == block
        ]
        assert intact_ids == ["a", "c", "d"] and len(records) == 4


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_junk_between_records_is_reported_once(pack):
    # Synthetic bytes that mimic the start of a gzip member and of a WARC record.
    junk = b"\x1f\x8b\x08 WARC/ junk\r\n" * 3
    records = warc_format.read_records(
        pack(build_warc_record("a", b"1")) + junk + pack(build_warc_record("b", b"2"))
    )
    assert [record.block for record in records] == [b"1", None, b"2"]


def test_pages_round_trip_when_segmented_across_files(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    options = ArchiveOptions(segment_bytes=300, chunk_bytes=77, records_per_file=50)
    warc.write_archives(pages(spark, ROWS), str(archive_dir), options)

    contents = [
        gzip.decompress(file.read_bytes())
        for file in archive_dir.glob("part-*.warc.gz")
    ]
    assert sum(b"WARC-Type: continuation\r\n" in content for content in contents) > 5
    responses_df = warc.read_archives(spark, str(archive_dir)).where(
        "record_type = 'response'"
    )
    assert_rows(
        responses_df.selectExpr("url", "string(payload)", "status"),
        [
            ("https://a.test/two%20words%0D%0AWARC-Type:%20fake", EDGE_CASE_TEXT, "ok"),
            ("about:blank", LONG_TEXT, "ok"),
            ("https://a.test/7", "", "ok"),
        ],
    )
    revisits = [
        expected_index_row(page_id, EDGE_CASE_TEXT, 2) for page_id in (2, 5, None)
    ] + [expected_index_row(8, "", 7)] * 2
    originals = [
        expected_index_row(2, EDGE_CASE_TEXT),
        expected_index_row(-3, LONG_TEXT),
        expected_index_row(7, ""),
    ]
    assert_rows(index(spark, archive_dir), originals + revisits)


def test_only_pages_with_duplicate_payloads_are_ranked(spark, tmp_path):
    unique_rows = [(page_id, None, prose(page_id, 9)) for page_id in range(10, 40)]
    with patch.object(
        warc.salting, "with_group_figures", wraps=with_group_figures
    ) as ranking_spy:
        warc.write_archives(pages(spark, ROWS + unique_rows), f"{tmp_path}/out")
    duplicates_df = ranking_spy.call_args.args[0].select("page.page_id", "count")
    assert_rows(duplicates_df, [(2, 2), (5, 1), (None, 1), (7, 1), (8, 2)])
    assert index(spark, tmp_path / "out").count() == len(ROWS + unique_rows)


def test_xxhash_collisions_do_not_merge_distinct_payloads(spark, tmp_path):
    with patch.object(F, "xxhash64", lambda *_: F.lit(1).cast("long")):
        warc.write_archives(pages(spark, ROWS), f"{tmp_path}/out")
    revisits = [
        expected_index_row(page_id, EDGE_CASE_TEXT, 2) for page_id in (2, 5, None)
    ] + [expected_index_row(8, "", 7)] * 2
    originals = [
        expected_index_row(2, EDGE_CASE_TEXT),
        expected_index_row(-3, LONG_TEXT),
        expected_index_row(7, ""),
    ]
    assert_rows(index(spark, tmp_path / "out"), originals + revisits)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    warc.write_archives(
        pages(spark, ROWS[5:]), f"{tmp_path}/out", ArchiveOptions(min_revisit_bytes=1)
    )
    assert_rows(
        index(spark, tmp_path / "out"),
        [
            expected_index_row(7, ""),
            expected_index_row(8, ""),
            expected_index_row(8, ""),
        ],
    )


def test_empty_input_produces_empty_index(spark, tmp_path):
    warc.write_archives(pages(spark, []), f"{tmp_path}/out")
    assert index(spark, tmp_path / "out").collect() == []


def test_existing_directory_is_not_overwritten(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(pages(spark, []), str(tmp_path))


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    # All records except the first three are deliberately corrupted for the test.
    size = len(CHUNKED_RESPONSE)
    first = CHUNKED_RESPONSE[:50]
    second = CHUNKED_RESPONSE[50:70]
    third = CHUNKED_RESPONSE[70:]
    records = [
        continuation("sound", 3, third, size),
        continuation("sound", 2, second),
        build_warc_record("sound", first, Segment_Number=1),
        *(
            build_warc_record(record_id, first, Segment_Number=1)
            for record_id in ("gap", "open", "short")
        ),
        continuation("gap", 3, third, size),
        continuation("open", 2, second),
        continuation("short", 2, second, size),
        continuation("orphan", 2, second, size),
        build_warc_record(
            "framing", CHUNKED_HEADERS + b"5\r\nhello, archive!\r\n0\r\n\r\n"
        ),
        build_warc_record(
            "altered", CHUNKED_RESPONSE, Payload_Digest="sha1:" + "A" * 32
        ),
        build_warc_record("cut", CHUNKED_RESPONSE)[:-20],
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records))
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(records[1]) + gzip.compress(CHUNKED_RESPONSE)[:11]
    )

    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert Counter((row.record_id, row.status, row.payload) for row in rows) == Counter(
        [
            ("sound", "ok", b"hello, archive!"),
            *(
                (record_id, "missing_segment", None)
                for record_id in ("gap", "open", "orphan")
            ),
            ("short", "length_mismatch", None),
            ("framing", "bad_chunking", None),
            ("altered", "digest_mismatch", None),
            *((record_id, "truncated", None) for record_id in ("cut", None)),
        ]
    )


def test_archives_are_scanned_once_and_only_segments_with_ids_are_shuffled(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    monkeypatch.setattr(warc, "materialize", explain_and_materialize)
    monkeypatch.setattr(warc, "MAX_RECORD_BYTES", len(CHUNKED_RESPONSE))
    # Deliberately malformed for the test: these segments have no record ID or origin ID.
    segments_without_ids = [
        warc_format.serialize_record({"WARC-Segment-Number": n}, b"x")
        for n in (1, 2, 3)
    ]
    records = [
        build_warc_record("whole", CHUNKED_RESPONSE),
        *(
            build_warc_record(record_id, CHUNKED_RESPONSE[:50], Segment_Number=1)
            for record_id in ("parts", "huge")
        ),
        continuation("parts", 2, CHUNKED_RESPONSE[50:], len(CHUNKED_RESPONSE)),
        continuation("huge", 2, CHUNKED_RESPONSE, 50 + len(CHUNKED_RESPONSE)),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(records + segments_without_ids))

    actual_df = warc.read_archives(spark, str(tmp_path), payloads=False)
    actual_df.explain()
    plans = capsys.readouterr().out
    assert plans.count("FileScan binaryFile") == plans.count("Exchange") == 1
    assert materialized_dfs[0].where("origin IS NOT NULL").count() == 4
    assert_rows(
        actual_df.select("record_id", "status", "payload", "payload_bytes"),
        [
            ("whole", "ok", None, 15),
            ("parts", "ok", None, 15),
            ("huge", "too_large", None, None),
        ]
        + [(None, "missing_segment", None, None)] * 3,
    )
