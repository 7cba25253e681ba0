"""Test WARC record format, round trips and revisit resolution. All pages are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from cohortloom.llm import warc
from cohortloom.llm.warc import read_archives, resolve_revisits, write_archives
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpora import frame

SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "<p>hot</p>" * 20)
        for page_id in range(100, 160)
    ),
    (1, None, None),
    (2, "", ""),
    (3, "http://example.org/a b\r\nWARC-Type: revisit", "é" * 50),
    (-4, "http://example.org/é", "é" * 50),
    (5, "u", "x" * 99),
    (6, "u", "x" * 99),
    (7, "u", RECORD_LIKE_PAYLOAD),
    (8, "u", RECORD_LIKE_PAYLOAD),
    (9, "u", "long " * 1_000_000),
]


def members(path) -> list[tuple[dict, bytes]]:
    remaining, records = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        records.append((fields, block[:-4]))
        remaining = decompressor.unused_data
    return records


def test_edge_case_pages_round_trip_after_write_task_retries(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    original_chunks = warc.chunks
    output_dir = tmp_path / "with space+plus"

    def fail_first_attempt(*args):
        yield from original_chunks(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    monkeypatch.setattr(warc, "chunks", fail_first_attempt)
    input_df = frame(
        spark, [*PAGES, PAGES[0], (5, "u", "y"), (None, "u", "no id")], SCHEMA
    )
    written_df = write_archives(
        input_df, str(output_dir), date=datetime(2024, 1, 2, tzinfo=UTC)
    )
    assert sum(row.n_records for row in written_df.collect()) == len(PAGES)

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(pid for pid, _, body in PAGES if body == html)
        link = (
            ("revisit", first_id)
            if first_id < page_id and len(payload) >= 100
            else ("response", None)
        )
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, *link, len(payload), digest, payload))
    resolved_df = resolve_revisits(read_archives(spark, str(output_dir), payloads=True))
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert collect_sorted_rows(resolved_df.select(*columns)) == sort_rows(expected)

    records = [
        record for path in output_dir.glob("*.warc.gz") for record in members(path)
    ]
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields, _ in records}
    assert len(headers_by_id) == len(records)
    for fields, block in records:
        assert fields["WARC-Date"] == "2024-01-02T00:00:00Z"
        if fields["WARC-Type"] == "revisit":
            original = headers_by_id[fields["WARC-Refers-To"]]
            assert original["WARC-Type"] == "response"
            assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == fields["WARC-Refers-To-Target-URI"]
            assert not block.partition(b"\r\n\r\n")[2]


def foreign_record(kind: str, digest: str, block: bytes = b"") -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID:\r\n <{kind}{digest}>\r\n"
    )
    header += f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_third_party_revisits_resolve_across_files_or_stay_unresolved(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(foreign_record("response", "sha1:A", b"abc"))
    records = map(
        foreign_record, ["revisit", "revisit", "request"], ["sha1:A", "sha1:B", ""]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(
        resolved_df.select("record_type", "stated_digest", "payload_bytes")
    ) == [
        ("response", "sha1:A", 3),
        ("revisit", "sha1:A", 3),
        ("revisit", "sha1:B", None),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (foreign_record("response", "sha1:A", b"abc")[:-5], "stated length"),
        (
            gzip.compress(foreign_record("response", "sha1:A", b"abc"))[:-20],
            "no whole WARC",
        ),
        (
            foreign_record("response", "sha256:" + "0" * 64, b"abc"),
            "contradicts its digest",
        ),
    ],
    ids=["cut short", "cut within gzip", "wrong digest"],
)
def test_rejects_corrupt_archive(spark, tmp_path, content, complaint):
    # The corruption is simulated for this test.
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(PythonException, match=complaint):
        read_archives(spark, str(tmp_path)).collect()
