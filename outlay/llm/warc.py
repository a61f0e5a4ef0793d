"""Spark jobs to write, read and validate ``.warc.zst`` archives of web pages.

Tasks stream files through PyArrow filesystems one record at a time, so archives can be arbitrarily
large.
"""

import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from outlay.llm.warc_format import (
    FrameReader,
    WarcError,
    digest,
    format_record,
    parse_record,
    write_frames,
)
from outlay.sources.files import open_in_task
from outlay.sources.filesystem import HadoopPath
from outlay.workspace import checkpointed, materialize_lookup, register_module_by_value

register_module_by_value(__name__)

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
# The WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row, and one archive per task.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` becomes the response
    record and the rest become revisit records. Rows with that same id or a null id are also written
    as responses. A null URL becomes ``about:blank``, and empty input produces no archives.

    ``output_dir`` must not exist yet. Each archive is renamed into place once it is complete, so a
    retried task overwrites only its own file.
    """
    spark = pages.sparkSession
    output_path = HadoopPath(spark, output_dir)
    if output_path.exists():
        raise FileExistsError(f"{output_dir} exists already")
    output_uri = output_path.qualified()
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(url, 'about:blank') AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.max("page_id").alias("last_id"),
        )
        .where("first.page_id < last_id")
        .selectExpr("content", "first.page_id AS first_id", "first.url AS first_url")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        records = (
            _format_page_record(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        if first_record := next(records, None):
            _write_archive(
                itertools.chain([first_record], records), output_uri, compression_level
            )
        return iter(())

    joined = hashed_pages.join(materialize_lookup(originals), "content", "left").drop(
        "content"
    )
    joined.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "overwrite"
    ).save()
    HadoopPath(spark, f"{output_dir}/_SUCCESS").touch()


def read_archives(
    spark: SparkSession,
    input_dir: str,
    with_payload: bool = True,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read ``.warc.zst`` files under ``input_dir`` as one row per record, with its file and offset.

    Each frame must contain exactly one record that has the required fields and matches its declared
    length and digests. If ``strict``, any error fails the job; otherwise it produces a row with
    only ``file``, ``offset`` and ``problem`` set. Reading continues after an invalid record, but a
    corrupt frame makes the rest of its file unreadable. If ``with_payload`` is false, payloads are
    validated but returned as null.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            for row in _read_archive_rows(file, max_record_bytes):
                if strict and "problem" in row:
                    raise WarcError(f"{file} at byte {row['offset']}: {row['problem']}")
                rows.append(row if with_payload else row | {"payload": None})
                buffered_bytes += 1000 + len(rows[-1].get("payload") or b"")
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    archive_files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    records = archive_files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to get the payload, its size and page id (``refers_to``).

    All three are null if the referenced response is not in ``records``.
    """
    records = checkpointed(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload", "payload_bytes", "refers_to")
    non_revisits = records.where(~is_revisit)
    responses = (
        non_revisits.selectExpr(
            "record_id AS refers_to_record",
            "page_id AS refers_to",
            "payload",
            "payload_bytes",
        )
        .join(
            revisits.select("refers_to_record").distinct(), "refers_to_record", "semi"
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = revisits.join(materialize_lookup(responses), "refers_to_record", "left")
    return non_revisits.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        resolved
    )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    first_id: int | None,
    first_url: str,
) -> bytes:
    payload_digest = digest(payload)
    is_revisit = None not in (page_id, first_id) and first_id < page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, url, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(first_id, first_url, payload_digest)
        fields["WARC-Refers-To-Target-URI"] = quote(first_url, _URL_PUNCTUATION)
        fields["WARC-Refers-To-Date"] = date
    return format_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, url: str, payload_digest: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {payload_digest}').urn}>"
    )


def _write_archive(
    records: Iterator[bytes], output_uri: str, compression_level: int
) -> None:
    fs, output_dir = open_in_task(output_uri)
    fs.create_dir(output_dir)
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        write_frames(records, sink, compression_level)
    fs.move(
        temp_path, f"{output_dir}/part-{TaskContext.get().partitionId():05d}.warc.zst"
    )


def _read_archive_rows(file: str, max_record_bytes: int) -> Iterator[dict]:
    fs, path = open_in_task(file)
    with fs.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as source:
        frames = FrameReader(source, max_record_bytes)
        try:
            for record in frames:
                yield {"file": file, "offset": frames.offset} | _record_to_row(record)
        except WarcError as error:
            yield {"file": file, "offset": frames.offset, "problem": str(error)}


def _record_to_row(record: bytes) -> dict:
    try:
        fields, payload = parse_record(record)
    except WarcError as error:
        return {"problem": str(error)}
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": fields.get("page-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload_bytes": len(payload),
        "payload": payload,
    }
