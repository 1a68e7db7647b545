"""Tests for WARC I/O. The third-party archive and its corrupted variants are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from collections import defaultdict

import pytest

from flightloom.llm import queries, warc
from tests.helpers import assert_rows_equal, create_df, read_table_rows
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nContent-Length: 3\r\n\r\n"
    b"a\r\n\r\n\r\n"
)


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_records(pages, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        type_fields = ("revisit", original_id) if is_revisit else ("response", None)
        yield page_id, len(payload), sha1(payload), *type_fields, True


def test_sample_pages_match_reference(spark, sample_dir):
    pages = [tuple(page.values()) for page in read_table_rows(sample_dir, "pages")]
    assert_rows_equal(
        queries.archived_pages(spark, sample_dir), reference_records(pages)
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    large_html = "é🙂" * 700
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\0"
    htmls = [
        large_html,
        None,
        "",
        warc_like_html,
        large_html,
        "tiny",
        "tiny",
        "x" * 1000,
        large_html,
    ]
    urls = [None, "http://a.example/é \r\nX: y"]
    pages = [(9 - n, urls[n % 2], html) for n, html in enumerate(htmls)]
    pages.append((None, "http://b.example/", large_html))
    output_dir = tmp_path / "warc [1] %41"
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, pages + pages[:3])
    )
    chunks_df = warc.build_page_chunks(pages_df, min_revisit_bytes, chunk_bytes=500)
    files_written = warc.write_archives(chunks_df, str(output_dir), file_bytes=600)
    assert files_written == len(list(output_dir.iterdir())) > 2

    loaded_df = warc.read_archives(spark, str(output_dir), chunk_bytes=1000)
    payloads = defaultdict(bytes)
    for chunk in (
        loaded_df.where("record_type = 'response'").orderBy("chunk_no").collect()
    ):
        payload_prefix = payloads[chunk.page_id] = payloads[chunk.page_id] + chunk.data
        assert len(chunk.data) <= 1000
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload_prefix),
            sha1(payload_prefix),
        )
    assert all(
        payload == (htmls[9 - n] or "").encode() for n, payload in payloads.items()
    )
    columns = "page_id payload_bytes payload_digest record_type original_page_id intact".split()
    records_df = warc.resolve_revisits(warc.build_record_index(loaded_df)).select(
        *columns
    )
    assert_rows_equal(records_df, reference_records(pages, min_revisit_bytes))


def test_writes_one_gzip_member_per_record_and_rejects_non_empty_directory(
    spark, tmp_path
):
    chunks_df = warc.build_page_chunks(
        create_df(spark, PAGE_SCHEMA, [(1, "u", "one"), (2, "u", "two")])
    ).coalesce(1)
    warc.write_archives(chunks_df, str(tmp_path))
    [path] = tmp_path.iterdir()
    decompressor = zlib.decompressobj(wbits=31)
    for record in (
        decompressor.decompress(path.read_bytes()),
        gzip.decompress(decompressor.unused_data),
    ):
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: response") and block.endswith(
            b"\r\n\r\n"
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    assert (
        warc.write_archives(
            warc.build_page_chunks(create_df(spark, PAGE_SCHEMA, [])), str(tmp_path)
        )
        == 0
    )
    index_df = warc.build_record_index(warc.read_archives(spark, str(tmp_path)))
    assert warc.resolve_revisits(index_df).isEmpty()


def test_streams_large_record_with_bounded_memory(tmp_path):
    size, path = 50_000_000, tmp_path / "large.warc"
    with path.open("wb") as stream:
        stream.write(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size)
        stream.truncate(stream.tell() + size)
    tracemalloc.start()
    with path.open("rb") as stream:
        bytes_read = sum(len(chunk[-1]) for chunk in warc.stream_chunks(stream))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < 1_000_000


def test_reads_third_party_record():
    [chunk] = warc.stream_chunks(io.BytesIO(THIRD_PARTY_WARC))
    assert chunk[:2] == ("<urn:x:1>", "warcinfo") and chunk[-3:] == (
        sha1(b"a\r\n"),
        True,
        b"a\r\n",
    )


@pytest.mark.parametrize(
    "damaged", [THIRD_PARTY_WARC[:-6], THIRD_PARTY_WARC[:30], b"<html>\r\n\r\n"]
)
def test_raises_on_corrupt_archive(damaged):
    with pytest.raises(warc.CorruptArchiveError):
        list(warc.stream_chunks(io.BytesIO(damaged)))
