"""Tests for WARC archive round trips, format compliance and error reporting."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from outlay.llm import queries
from outlay.llm.warc import read_archives, resolve_revisits, write_archives
from outlay.llm.warc_format import FrameReader, WarcError, parse_record
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic record that some tests deliberately corrupt.
WARC_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    b"WARC-Date: 2024-01-01T00:00:00Z\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def test_edge_case_pages_round_trip(spark, tmp_path, as_on_a_cluster):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(0, 300_000),
        *["<p>copy</p>"] * 50,
    ]
    pages = [
        (n, f"https://example.com/{n} é\r\nX: y", text) for n, text in enumerate(texts)
    ]
    pages += [pages[8], pages[9], (None, None, "<p>copy</p>")]
    archive_dir = str(tmp_path / "with space")
    write_archives(table(spark, pages[::-1], PAGES_SCHEMA), archive_dir)

    def build_expected_row(page_id: int | None, text: str | None) -> tuple:
        first_id = min(
            n for n, other in enumerate(texts) if (other or "") == (text or "")
        )
        type_and_ref = (
            ("response", None) if page_id in (first_id, None) else ("revisit", first_id)
        )
        return page_id, (text or "").encode(), *type_and_ref

    actual = resolve_revisits(read_archives(spark, archive_dir)).collect()
    assert Counter(
        (row.page_id, bytes(row.payload), row.record_type, row.refers_to)
        for row in actual
    ) == Counter(build_expected_row(page_id, text) for page_id, _, text in pages)
    with pytest.raises(FileExistsError):
        write_archives(table(spark, pages, PAGES_SCHEMA), archive_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(n, None, text) for n, text in enumerate(["abc", "abc", "abcd", "abcd"])]
    write_archives(
        table(spark, pages, PAGES_SCHEMA), str(tmp_path / "a"), min_revisit_bytes=4
    )
    revisits = (
        read_archives(spark, str(tmp_path / "a"))
        .filter("record_type = 'revisit'")
        .collect()
    )
    assert [row.page_id for row in revisits] == [3]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path / "a"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "a"))).count() == 0


def test_each_record_is_one_frame_compressed_with_leading_dictionary(spark, tmp_path):
    pages = [
        (n, "https://example.com/", f"{random_text(0, 50)} {random_text(n, 50)}")
        for n in range(200)
    ]
    write_archives(table(spark, pages, PAGES_SCHEMA).coalesce(1), str(tmp_path / "a"))
    (archive,) = (file.read_bytes() for file in tmp_path.glob("a/*.warc.zst"))
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    for row in read_archives(spark, str(tmp_path / "a")).collect():
        assert (
            zstandard.get_frame_parameters(archive[row.offset :]).dict_id
            == dictionary.dict_id()
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            archive[row.offset :]
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC-Type") == 1
        assert record.endswith(f"{pages[row.page_id][2]}\r\n\r\n".encode())


@pytest.mark.parametrize(
    "record, problem",
    [
        (WARC_RECORD.replace(b"WARC/1.0", b"HTTP/1.0"), "not a WARC header"),
        (WARC_RECORD.replace(b"WARC-Date", b"Day"), "missing warc-date"),
        (WARC_RECORD.replace(b"Type: ", b"Type "), "without a colon"),
        (WARC_RECORD.replace(b"Length: 5", b"Length: 6"), "content-length"),
        (WARC_RECORD.replace(b"Length: 5", b"Length: five"), "content-length"),
        (WARC_RECORD + WARC_RECORD, "content-length"),
        (WARC_RECORD.replace(b"hello", b"jello"), "digest does not match"),
    ],
)
def test_rejects_invalid_records(record, problem):
    with pytest.raises(WarcError, match=problem):
        parse_record(record)


def test_rejects_frame_exceeding_decompressed_size_limit():
    with pytest.raises(WarcError, match="over 1000 bytes"):
        list(
            FrameReader(
                io.BytesIO(zstandard.compress(bytes(10**6))), max_record_bytes=1000
            )
        )


def test_corrupt_records_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    frame = zstandard.compress(WARC_RECORD)
    skippable_frame = struct.pack("<II", 0x184D2A50, 1) + b"x"
    content = frame + zstandard.compress(b"junk") + skippable_frame + frame + frame[:-3]
    (tmp_path / "cut.warc.zst").write_bytes(content)
    actual = (
        read_archives(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    )
    assert [row.problem or bytes(row.payload) for row in actual] == [
        b"hello",
        "not a WARC header",
        b"hello",
        "the archive ends inside a frame",
    ]
    with pytest.raises(PythonException, match="not a WARC header"):
        read_archives(spark, str(tmp_path)).collect()


def test_job_computes_digest_for_every_page(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    payloads = {page.page_id: page.html.encode() for page in pages}
    assert sorted(
        row[:3] for row in queries.warc_round_trip(spark, small_dir).collect()
    ) == sorted(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads.items()
    )
