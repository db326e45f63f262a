"""Write pages to WARC archives and read them back, reassembling segmented records.

A record that exceeds the segment size is split into continuation records, possibly across files.
The reader groups segments by origin id, sorts them by number and verifies the total length before
decoding the chunked transfer encoding, since chunks may span segments. Each file is parsed once,
record by record, and unsegmented records are never shuffled.
"""

from __future__ import annotations

import base64
import gzip
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from material_ledger.llm.batches import flat_map, map_rows
from material_ledger.llm.bloom import BloomFilter
from material_ledger.llm.corpus import null_to_empty
from material_ledger.llm.warc_format import (
    Record,
    chunked,
    extract_http_payload,
    read_records,
    serialize_record,
    sha1_base32,
)
from material_ledger.operators import salting
from material_ledger.operators.lookup import Lookup
from material_ledger.sources.files import Folder
from material_ledger.sources.scratch import materialize

# A payload must fit in a single column value, so larger records are flagged, not reassembled.
MAX_RECORD_BYTES = 2**30

_HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_HTTP_CONTENT_TYPE = "application/http"
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_SHA1_DIGEST = re.compile("SHA1:([A-Z2-7]{32})")
_PLACEHOLDER_URL = "about:blank"
_MAX_MEMBER_BYTES = 2**24 - 1
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "refers_to_record string, payload binary, payload_bytes long, payload_digest string, "
    "segments long, status string"
)
_SEGMENT_SCHEMA = "origin string, number long, total long, head binary, block binary"
_NO_RECORD, _NO_SEGMENT = (
    (None,) * len(s.split(",")) for s in (_RECORD_SCHEMA, _SEGMENT_SCHEMA)
)


@dataclass(frozen=True)
class ArchiveOptions:
    """WARC writer options. Payloads smaller than ``min_revisit_bytes`` are not deduplicated.

    Each segment counts as a record, so the defaults limit a file to about the customary 1 GB.
    """

    segment_bytes: int = 2**13
    chunk_bytes: int = 2**12
    records_per_file: int = 2**17
    min_revisit_bytes: int = 0
    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes, self.records_per_file) < 1:
            raise ValueError("segments, chunks and files need a positive size")


def write_archives(
    pages: DataFrame, target: str, archiving: ArchiveOptions | None = None
) -> None:
    """Write one logical record per row of ``page_id, url, html`` to ``.warc.gz`` files.

    Rows are deduplicated by payload: the row with the smallest id (nulls last) is written as the
    response and the rest, including exact duplicate rows, as revisits. A null html becomes an empty
    payload. A null url becomes ``about:blank``, and spaces and control characters are
    percent-encoded. Other columns are ignored. The target directory must not exist.
    """
    archiving = archiving or ArchiveOptions()
    payload = null_to_empty("html").cast("binary")
    page = F.struct(
        F.isnull("page_id").alias("lacks_id"), F.col("page_id").cast("long"), "url"
    )
    rows = pages.select(
        page.cast("struct<lacks_id boolean, page_id long, url string>").alias("page"),
        F.unhex(F.sha1(payload)).alias("digest"),
        (F.length(payload) >= archiving.min_revisit_bytes).alias("shared"),
        payload.alias("payload"),
        F.xxhash64(payload).alias("key"),
    )
    # A fast hash finds candidate duplicates; the SHA-1 digest confirms them.
    captures = materialize(rows.drop("payload"))
    duplicate_keys = captures.groupBy("key").count().where("count > 1")
    maybe_duplicate = BloomFilter.of(materialize(duplicate_keys), "key").may_hold(
        F.col("key")
    )

    # Shuffle only candidate duplicates. Partial aggregation first collapses copies map-side.
    unique = rows.where(~maybe_duplicate).drop("key").withColumn("copies", F.lit(1))
    responses = (
        rows.where(maybe_duplicate)
        .groupBy("digest", "shared", F.when(~F.col("shared"), F.col("page")))
        .agg(
            F.min("page").alias("page"),
            F.first("payload").alias("payload"),
            F.expr("if(shared, 1, count(*)) AS copies"),
        )
        .select(unique.columns)
        .union(unique)
    )
    capture_counts = (
        captures.where(F.col("shared") & maybe_duplicate)
        .groupBy("digest", "page")
        .count()
    )
    revisits = salting.with_group_figures(
        materialize(capture_counts), "digest", "page", original=salting.least("page")
    ).selectExpr("page", "original", "digest", "count - int(page = original) AS copies")

    records = responses.unionByName(
        revisits.where("copies > 0"), allowMissingColumns=True
    )
    records = records.select("page", "original", "digest", "payload", "copies")
    members = flat_map(
        records, partial(_build_gzip_members, archiving), "member binary"
    )
    # Spark's text writer commits files safely on any store, but appends a separator to each row.
    # Every gzip member ends in a zero byte (the high byte of its length), so strip that byte and
    # let a NUL separator restore it.
    members.selectExpr(
        "string(substring(member, 1, length(member) - 1))"
    ).write.options(lineSep="\0", maxRecordsPerFile=archiving.records_per_file).text(
        target, compression="none"
    )
    Folder(pages.sparkSession, target).change_suffix(".txt", ".warc.gz")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read plain or gzipped WARC files, each under 2 GB, into one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``,
    ``refers_to_record``, ``payload``, ``payload_bytes``, ``payload_digest``, ``segments`` (a count)
    and ``status``. The status is ``ok`` or one of the errors ``truncated``, ``missing_segment``,
    ``length_mismatch``, ``too_large``, ``bad_chunking`` and ``digest_mismatch``, which leave the
    payload null. A revisit has no payload, only its declared digest.

    Duplicate segments count once, and a segment without an origin id gets its own row. Reading
    continues after a corrupt record, and a path with no files yields no rows. If ``payloads`` is
    false, payloads are still verified and measured, but returned as null.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    parse = partial(_parse_archive, payloads)
    schema = f"{_RECORD_SCHEMA}, {_SEGMENT_SCHEMA}"
    parsed = materialize(flat_map(files, parse, schema))
    segments = parsed.where("origin IS NOT NULL").select(
        parsed.columns[len(_NO_RECORD) :]
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        *segments.columns
    )
    reassembled = map_rows(
        sorted_segments,
        partial(_reassemble_segments, payloads, MAX_RECORD_BYTES),
        _RECORD_SCHEMA,
    )
    return parsed.where("origin IS NULL").select(reassembled.columns).union(reassembled)


def build_archive_index(records: DataFrame) -> DataFrame:
    """Drop payloads and enrich each revisit with the payload size and ``page_id`` of its response.

    The id is returned as ``refers_to``. Both values are null if the response is missing or corrupt.
    """
    index = materialize(records.drop("payload"))
    valid_responses = index.where("record_type = 'response' AND status = 'ok'")
    originals = valid_responses.groupBy(
        F.col("record_id").alias("refers_to_record")
    ).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = index.where(is_revisit).drop("payload_bytes")
    resolved = Lookup.of(originals, "refers_to_record").onto(revisits, "record_id")
    return index.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _build_gzip_members(
    archiving: ArchiveOptions,
    page: dict,
    original: dict | None,
    digest: bytes,
    payload: bytes | None,
    copies: int,
) -> Iterator[tuple]:
    record_type = "revisit" if payload is None else "response"
    target = re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        page["url"] or _PLACEHOLDER_URL,
    )
    for copy_idx in range(copies):
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(record_type, page, digest, copy_idx),
            "WARC-Date": f"{archiving.captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": target,
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
            "Page-ID": page["page_id"],
            "Content-Type": f"{_HTTP_CONTENT_TYPE}; msgtype=response",
        }
        if payload is None:
            response_id = _make_record_id("response", original, digest, 0)
            fields |= {
                "WARC-Profile": _REVISIT_PROFILE_URI,
                "WARC-Refers-To": response_id,
            }
            records = [serialize_record(fields, _HTTP_RESPONSE_HEADER)]
        else:
            message = _HTTP_RESPONSE_HEADER + chunked(payload, archiving.chunk_bytes)
            records = _segment_record(fields, message, archiving.segment_bytes)
        for record in records:
            starts = range(0, len(record), _MAX_MEMBER_BYTES)
            parts = (record[start : start + _MAX_MEMBER_BYTES] for start in starts)
            yield (
                b"".join(
                    gzip.compress(part, compresslevel=1, mtime=0) for part in parts
                ),
            )


def _segment_record(fields: dict, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    starts = range(0, len(block), segment_bytes)
    origin_id = fields["WARC-Record-ID"]
    for number, start in enumerate(starts, 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(origin_id, number),
                "WARC-Date": fields["WARC-Date"],
                "WARC-Target-URI": fields["WARC-Target-URI"],
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    len(block) if number == len(starts) else None
                ),
            }
        segment_fields = {"WARC-Segment-Number": number if len(starts) > 1 else None}
        yield serialize_record(
            fields | segment_fields, block[start : start + segment_bytes]
        )


def _make_record_id(*key_parts: object) -> str:
    """Build a deterministic id, so task retries match and revisits can derive their response id."""
    return f"<{uuid5(NAMESPACE_URL, ascii(key_parts)).urn}>"


def _parse_archive(payloads: bool, content: bytes) -> Iterator[tuple]:
    """Yield one row per record in a file, populating either the record or the segment columns."""
    for record in read_records(content):
        fields = record.fields
        number = record.number("warc-segment-number")
        origin_id = fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
        if record.block is None or "warc-segment-number" not in fields:
            yield _record_to_row(record, payloads) + _NO_SEGMENT
        elif not origin_id:
            yield _record_to_row(
                Record(fields, None), payloads, damage="missing_segment"
            ) + _NO_SEGMENT
        else:
            header = serialize_record(fields, b"") if number == 1 else None
            total_length = record.number("warc-segment-total-length")
            yield _NO_RECORD + (origin_id, number, total_length, header, record.block)


def _reassemble_segments(
    payloads: bool, max_bytes: int, segments: Iterable[tuple]
) -> Iterator[tuple]:
    """Reassemble a sorted stream of segments, holding at most one record in memory."""
    for origin_id, group in groupby(segments, itemgetter(0)):
        fields = {"warc-record-id": origin_id}
        blocks = []
        size = 0
        has_gap = False
        for count, (number, copies) in enumerate(groupby(group, itemgetter(1)), 1):
            *_, total_length, header, block = next(copies)
            fields = next(read_records(header)).fields if header else fields
            size = size + len(block)
            has_gap = has_gap or number != count
            if size <= max_bytes:
                blocks.append(block)
        if has_gap or total_length is None:
            yield _record_to_row(
                Record(fields, None), payloads, count, "missing_segment"
            )
        elif size != total_length:
            yield _record_to_row(
                Record(fields, None), payloads, count, "length_mismatch"
            )
        elif size > max_bytes:
            yield _record_to_row(Record(fields, None), payloads, count, "too_large")
        else:
            yield _record_to_row(Record(fields, b"".join(blocks)), payloads, count)


def _record_to_row(
    record: Record, payloads: bool, segments: int = 1, damage: str = "truncated"
) -> tuple:
    fields = record.fields
    payload, digest, status = (
        (None, None, damage) if record.block is None else _extract_payload(record)
    )
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        record.number("page-id"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        payload if payloads else None,
        None if payload is None else len(payload),
        digest,
        segments,
        status,
    )


def _extract_payload(record: Record) -> tuple[bytes | None, str | None, str]:
    """Return ``(payload, digest, status)``. Only Base32 SHA-1 digests are verified."""
    declared_digest = _SHA1_DIGEST.fullmatch(
        record.fields.get("warc-payload-digest", "").upper()
    )
    if record.fields.get("warc-type") == "revisit":
        return None, declared_digest and declared_digest[1], "ok"
    is_http = record.fields.get("content-type", "").startswith(_HTTP_CONTENT_TYPE)
    payload = extract_http_payload(record.block) if is_http else record.block
    if payload is None:
        return None, None, "bad_chunking"
    digest = sha1_base32(payload)
    if declared_digest and declared_digest[1] != digest:
        return None, None, "digest_mismatch"
    return payload, digest, "ok"
