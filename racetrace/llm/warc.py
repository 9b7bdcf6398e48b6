"""Write web pages to WARC archives through the chunked record table, deduplicating identical payloads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racetrace.functions.expressions import literal, alias_exprs
from racetrace.llm.frames import stored
from racetrace.llm.warc_files import CHUNK_BYTES, write_archives

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# WARC 1.1 profile URI for a revisit record whose payload is identical to an already archived one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_pages_to_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per distinct (``page_id``, ``url``, ``html``) to a new archive directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response, and the others as revisits that refer to it. ``captured_at`` sets the record date and defaults to now.

    A null ``html`` is written as an empty payload, and a null ``url`` as ``about:blank``. Null ids sort first, and
    ties are broken by record id. Other columns are ignored. Empty input produces a directory with no archives.
    Only the task that reads a large page holds all of it in memory; it is shuffled and written in chunks.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk holds at least one byte")
    payloads = (
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        .selectExpr(
            "*",
            "length(payload) AS size",
            "sha1(payload) AS sha1",
            "xxhash64(payload) AS checksum",
        )
        .selectExpr(
            "*",
            f"{_uuid_urn_expr('to_json(struct(page_id, url, sha1, checksum))')} AS record_id",
        )
    )
    last_chunk_expr = f"greatest(size - 1, 0) DIV {chunk_bytes}"
    chunks = (
        payloads.selectExpr("*", f"explode(sequence(0, {last_chunk_expr})) AS chunk_no")
        .withColumn(
            "payload",
            F.expr(f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})"),
        )
        .repartition("record_id")
        .dropDuplicates(["record_id", "chunk_no"])
        .join(
            _find_revisits(payloads.where(f"size >= {min_revisit_bytes}")),
            "record_id",
            "left",
        )
        .where("refers_to IS NULL OR chunk_no = 0")
        .selectExpr(
            "*", f"refers_to IS NOT NULL OR chunk_no = {last_chunk_expr} AS is_last"
        )
        .sortWithinPartitions("record_id", "chunk_no")
    )
    write_archives(
        _with_warc_headers(chunks, captured_at or datetime.now(timezone.utc)),
        output_dir,
        in_order=True,
    )


def parse_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in a chunked record table.

    The columns are ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page a revisit points to)
    and the payload statistics computed on read: ``payload_bytes``, ``payload_digest`` and the number of ``chunks``.
    A revisit takes its statistics from its response, or nulls if the response is missing. ``verified`` is true when
    the computed digest matches the declared one.
    """
    records = chunks.where("is_last").selectExpr(
        "record_id",
        f"try_cast({_header_field_expr('WARC-Page-ID')} AS bigint) AS page_id",
        f"{_header_field_expr('WARC-Target-URI')} AS url",
        f"{_header_field_expr('WARC-Type')} AS record_type",
        f"{_header_field_expr('WARC-Payload-Digest')} AS declared",
        f"{_header_field_expr('WARC-Refers-To')} AS response_id",
        "end_offset AS payload_bytes",
        "digest AS payload_digest",
        "chunk_no + 1 AS chunks",
    )
    records = stored(records, "records")
    payload_cols = ["payload_bytes", "payload_digest", "chunks"]
    responses = records.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_cols
    )
    revisits = (
        records.where("record_type = 'revisit'")
        .drop(*payload_cols)
        .join(targets, "response_id", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "record_id",
        "page_id",
        "url",
        "record_type",
        "refers_to",
        *payload_cols,
        "coalesce(declared = 'sha1:' || payload_digest, false) AS verified",
    )


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return the ``record_id`` of each revisit, with the record id of its response as ``refers_to``."""
    # SHA-1 collisions can be forged, so the deduplication key includes a second hash.
    dedup_keys = ["sha1", "checksum"]
    digests = stored(payloads.select("record_id", "page_id", *dedup_keys), "digests")
    response_id_expr = "max(struct(page_id, record_id)).record_id"
    responses = digests.groupBy(*dedup_keys).agg(
        *alias_exprs(refers_to=response_id_expr, copies="count(*)")
    )
    duplicates = digests.join(
        stored(responses.where("copies > 1"), "responses"), dedup_keys
    )
    return (
        duplicates.where("record_id != refers_to")
        .select("record_id", "refers_to")
        .distinct()
    )


def _with_warc_headers(chunks: DataFrame, captured_at: datetime) -> DataFrame:
    field_exprs = {
        "WARC-Type": "if(refers_to IS NULL, 'response', 'revisit')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": literal(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')",
        "WARC-Page-ID": "string(page_id)",
        "WARC-Payload-Digest": f"'sha1:' || {_hex_to_base32_expr('sha1')}",
        "WARC-Refers-To": "refers_to",
        "WARC-Profile": f"if(refers_to IS NULL, NULL, '{_REVISIT_PROFILE}')",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"string(if(refers_to IS NULL, size, 0L) + {len(_HTTP_HEADER)})",
    }
    header_lines = ", ".join(
        f"'{name}: ' || {expr}" for name, expr in field_exprs.items()
    )
    return chunks.selectExpr(
        "record_id",
        "chunk_no",
        "is_last",
        rf"concat_ws('\r\n', 'WARC/1.1', {header_lines}, '', '') AS header",
        f"binary({literal(_HTTP_HEADER)}) AS http_header",
        "if(refers_to IS NULL, payload, X'') AS data",
    )


def _header_field_expr(field_name: str) -> str:
    pattern = literal(rf"(?i)\n{field_name}:[ \t]*([^\r\n]*)")
    return f"nullif(regexp_extract(header, {pattern}), '')"


def _hex_to_base32_expr(hex_digest: str) -> str:
    """Build a SQL expression that converts a 40-digit hex digest to base32, ten digits at a time."""
    groups = ", ".join(
        f"lpad(conv(substr({hex_digest}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    return f"translate(concat({groups}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def _uuid_urn_expr(name_expr: str) -> str:
    """Build a SQL expression for a name-based UUID URN, so record ids are deterministic across retries."""
    return f"regexp_replace(md5({name_expr}), '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
