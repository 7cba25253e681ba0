"""Read and write WARC archives, deduplicating payloads with revisit records.

Only headers are shuffled by payload digest. Payloads stream from the scan directly into the
archives. If there are too many revisits to broadcast, payloads are shuffled by page id, which has
no hot keys.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import unquote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.errors import InputError
from cohortloom.functions.batches import (
    Batches,
    Columns,
    batch_rows,
    map_partitions,
    iter_rows,
)
from cohortloom.llm import warc_records
from cohortloom.llm.documents import chunks, deduplicate_by_key, null_to_empty
from cohortloom.operators.broadcasting import with_join_hint
from cohortloom.operators.salting import build_salt_column, with_group_aggregates
from cohortloom.session import materialize_to_parquet, workspace
from cohortloom.sources import files
from cohortloom.sources.parquet import write_table

# Below this size, a payload is smaller than the revisit headers that would reference it.
MIN_REVISIT_BYTES = 100

_DIGEST_PREFIX = "sha256:"
_PAGE_ID_HEADER = "Page-ID"
_ROWS_PER_BATCH = 256
_HEADERS_SCHEMA = (
    "file string, record_type string, record_id string, page_id bigint, url string, date string, "
    "stated_digest string, refers_to_record string, payload_digest string, payload_bytes bigint"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per page into a new ``folder`` and return (file, n_records, n_bytes).

    For duplicate payloads of at least ``min_revisit_bytes``, the lowest page id gets the response
    record and the others get revisit records. All headers are newly generated, using ``date`` or
    the current time. Each partition is published atomically as one file, under a name that is
    stable across task retries.

    Null html becomes an empty payload, and a null or empty url is written as ``urn:page:<id>``.
    Rows with a null id are dropped, duplicate ids keep the minimum html, and other columns are
    ignored. Empty input produces no archives.
    """
    folder = files.require_empty_dir(folder)
    timestamp = f"{(date or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    cleaned_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.expr(
            "coalesce(nullif(make_valid_utf8(url), ''), 'urn:page:' || page_id) AS url"
        ),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    cleaned_pages = deduplicate_by_key(cleaned_pages, "page_id", "payload", "url")

    def write_partition(batches: Batches) -> Iterator[Columns]:
        page_iter = iter_rows(chunks(batches, "payload"))
        if (first_page := next(page_iter, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
        with files.publishing(f"{folder}/{name}") as stream:
            n_records, n_bytes = 0, stream.write(
                _encode_info_record(folder, name, timestamp, gzip_level)
            )
            for page in chain([first_page], page_iter):
                n_records += 1
                n_bytes += stream.write(
                    _encode_page_record(page, timestamp, gzip_level)
                )
        yield {"file": name, "n_records": n_records, "n_bytes": n_bytes}

    with workspace(pages.sparkSession, "warc") as materialize:
        headers = cleaned_pages.where(
            F.length("payload") >= min_revisit_bytes
        ).selectExpr("page_id", "url", "sha2(payload, 256) AS digest")
        with_originals = with_group_aggregates(
            materialize(headers),
            ["digest"],
            "page_id",
            original="min(struct(page_id, url))",
        )
        revisits = materialize(
            with_originals.where("page_id > original.page_id").select(
                "page_id", "original"
            )
        )
        annotated_pages = cleaned_pages.join(
            with_join_hint(revisits), "page_id", "left"
        )
        archive_stats = map_partitions(
            annotated_pages,
            write_partition,
            "file string, n_records bigint, n_bytes bigint",
        )
        return write_table(archive_stats, f"{folder}/_archives")


def read_archives(
    spark: SparkSession, folder: str, payloads: bool = False
) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files in ``folder``.

    Tasks stream the files. ``payload_digest`` (hex SHA-256), ``payload_bytes`` and, if requested,
    ``payload`` are derived from the stored bytes and are null for revisits. A truncated file, or a
    payload that does not match its declared SHA-256, raises an error.
    """

    def iter_records(batches: Batches) -> Iterator[dict[str, Any]]:
        for path in (unquote(row["path"]) for row in iter_rows(batches)):
            with files.open_input(path) as stream:
                for fields, block in warc_records.decode_records(stream, path):
                    if fields.get("warc-type") in ("response", "revisit"):
                        yield _record_to_row(path, fields, block)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        return batch_rows(iter_records(batches), _ROWS_PER_BATCH)

    archive_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return map_partitions(
        archive_files.select("path"),
        read_partition,
        _HEADERS_SCHEMA + ", payload binary" * payloads,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's payload columns and add ``refers_to``, the original's page id.

    Each revisit is joined on ``stated_digest`` to the earliest response, with ties broken by lowest
    page id. Revisits whose original is missing from ``records`` keep their nulls.
    """
    records = materialize_to_parquet(records, "warc-records")
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    revisits = revisits.withColumn("slice", build_salt_column(records, "record_id"))

    salts_by_digest = revisits.groupBy("stated_digest").agg(
        F.collect_set("slice").alias("slices")
    )
    earliest_response = F.min_by(
        F.struct("page_id", *payload_columns), F.struct("date", "page_id", "record_id")
    )
    originals = (
        responses.groupBy("stated_digest")
        .agg(earliest_response.alias("original"))
        .join(salts_by_digest, "stated_digest")
        .select("stated_digest", F.explode("slices").alias("slice"), "original.*")
        .withColumnRenamed("page_id", "refers_to")
    )
    resolved = revisits.join(originals, ["stated_digest", "slice"], "left").drop(
        "slice"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so a revisit can derive its original's id across files."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"


def _encode_info_record(
    folder: str, name: str, timestamp: str, gzip_level: int
) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(timestamp, folder, name),
        "WARC-Date": timestamp,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: cohortloom\r\nformat: WARC File Format 1.1\r\n"
    return warc_records.encode_record(fields, block, gzip_level)


def _encode_page_record(page: dict[str, Any], timestamp: str, gzip_level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _DIGEST_PREFIX + hashlib.sha256(payload).hexdigest()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(timestamp, page["page_id"], digest),
        "WARC-Date": timestamp,
        "WARC-Target-URI": warc_records.escape_header_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        _PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(timestamp, original["page_id"], digest),
            "WARC-Refers-To-Target-URI": warc_records.escape_header_uri(
                original["url"]
            ),
            "WARC-Refers-To-Date": timestamp,
            "WARC-Truncated": "length",
        }
    block = warc_records.build_http_header(len(payload)) + (
        b"" if original else payload
    )
    return warc_records.encode_record(fields, block, gzip_level)


def _record_to_row(path: str, fields: dict[str, str], block: bytes) -> dict[str, Any]:
    stated_digest = fields.get("warc-payload-digest")
    page_id = fields.get(_PAGE_ID_HEADER.lower())
    payload = digest = None
    if fields["warc-type"] == "response":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = warc_records.extract_http_payload(block) if is_http else block
        digest = hashlib.sha256(payload).hexdigest()
        computed_digest = _DIGEST_PREFIX + digest
        stated_digest = stated_digest or computed_digest
        is_comparable = stated_digest.startswith(_DIGEST_PREFIX) and len(
            stated_digest
        ) == len(computed_digest)
        if is_comparable and stated_digest.lower() != computed_digest:
            raise InputError(
                f"{path}: {fields.get('warc-record-id')} contradicts its digest"
            )
    return {
        "file": path,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "stated_digest": stated_digest,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
