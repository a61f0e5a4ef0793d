"""Read and write Zstandard WARC files: a leading dictionary frame, then one frame per record."""

import base64
import hashlib
import itertools
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

from outlay.workspace import register_module_by_value

register_module_by_value(__name__)

# Magic numbers of Zstandard frames, and the header fields that every WARC record must have.
_DATA_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 512 << 10
_MAX_DICTIONARY_BYTES = 16 << 20
_READ_BYTES = 4 << 10


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return the digest of ``content`` in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null header fields and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a single record and return its header fields (with lowercase keys) and payload."""
    header, separator, body = record.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if not separator or version not in ("WARC/1.0", "WARC/1.1"):
        raise WarcError("not a WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise WarcError("header line without a colon")
        fields[name.lower()] = value.strip()
    if missing := [name for name in _REQUIRED_FIELDS if not fields.get(name)]:
        raise WarcError(f"missing {', '.join(missing)}")

    block = body.removesuffix(_BLANK_LINE)
    declared_length = fields["content-length"].lstrip("0") or "0"
    if len(block) == len(body) or declared_length != str(len(block)):
        raise WarcError("content-length does not fit the frame")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def write_frames(
    records: Iterator[bytes], sink: BinaryIO, compression_level: int
) -> None:
    """Compress each record into its own frame, using a dictionary trained on the first records."""
    training_records, sample_bytes = [], 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        training_records.append(record)
        sample_bytes += min(len(record), _DICTIONARY_BYTES)
    samples = [record[:_DICTIONARY_BYTES] for record in training_records]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=16
        )
    except zstandard.ZstdError:
        # Too few records to train a dictionary, which is optional in this format.
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        sink.write(
            struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(
        compression_level, dict_data=dictionary, write_checksum=True
    )
    for record in itertools.chain(training_records, records):
        sink.write(compressor.compress(record))


class FrameReader:
    """Iterate over decompressed data frames. ``offset`` is where the current frame starts."""

    def __init__(self, source: BinaryIO, max_record_bytes: int) -> None:
        self._source = source
        self._max_record_bytes = max_record_bytes
        self._pending = b""
        self._consumed = self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while self._fill():
                self.offset = self._consumed - len(self._pending)
                magic_bytes = self._take(4)
                magic = int.from_bytes(magic_bytes, "little")
                if magic == _DATA_FRAME_MAGIC:
                    self._pending = magic_bytes + self._pending
                    yield self._inflate(decompressor)
                elif magic == _DICTIONARY_FRAME_MAGIC and self.offset == 0:
                    decompressor = zstandard.ZstdDecompressor(
                        _load_dictionary(self._skippable())
                    )
                elif magic in _SKIPPABLE_FRAME_MAGICS:
                    self._skippable()
                else:
                    raise WarcError("not a Zstandard frame")
        except zstandard.ZstdError as error:
            raise WarcError(f"damaged frame ({error})") from error

    def _inflate(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        frame = decompressor.decompressobj()
        content = bytearray()
        while not frame.eof:
            if not self._fill():
                raise WarcError("the archive ends inside a frame")
            content += frame.decompress(self._pending)
            self._pending = frame.unused_data
            if len(content) > self._max_record_bytes:
                raise WarcError(f"record of over {self._max_record_bytes} bytes")
        return bytes(content)

    def _skippable(self) -> bytes:
        size = int.from_bytes(self._take(4), "little")
        if size > _MAX_DICTIONARY_BYTES:
            raise WarcError("oversized skippable frame")
        return self._take(size)

    def _take(self, size: int) -> bytes:
        if not self._fill(size):
            raise WarcError("the archive ends inside a frame")
        data, self._pending = self._pending[:size], self._pending[size:]
        return data

    def _fill(self, size: int = 1) -> bool:
        """Buffer at least ``size`` bytes. Return false if the stream ends first."""
        while len(self._pending) < size and (
            chunk := self._source.read(max(size, _READ_BYTES))
        ):
            self._pending += chunk
            self._consumed += len(chunk)
        return len(self._pending) >= size


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if int.from_bytes(content[:4], "little") == _DATA_FRAME_MAGIC:
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(content)
            .read(_MAX_DICTIONARY_BYTES)
        )
    return zstandard.ZstdCompressionDict(content)


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        matches_base32 = expected.rstrip("=") == digest(
            content, algorithm
        ).lower().rstrip("=")
        if (
            not matches_base32
            and expected != hashlib.new(algorithm, content).hexdigest()
        ):
            raise WarcError(f"{field_name} does not match")
