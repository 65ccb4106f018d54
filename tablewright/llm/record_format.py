"""Binary format of a token record. All integers are little-endian.

    uint64  payload length
    uint32  masked checksum of the length field
    payload int64 doc_id, uint8 doc_id presence flag, uint8 bytes per token id, token ids
    uint32  masked checksum of the payload

Framing and masking follow TFRecord, but the checksum is zlib's CRC-32, not CRC-32C.
Masking keeps the checksum effective on data that contains embedded checksums.
"""

import struct
import zlib
from typing import BinaryIO, NamedTuple

import numpy as np

MASK_ROTATION = 15
MASK_DELTA = 0xA282EAD8

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_RECORD_HEADER = struct.Struct("<q?B")


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


class Record(NamedTuple):
    """The token ids of one document, as unsigned little-endian integers."""

    doc_id: int | None
    ids: np.ndarray


def serialize_record(record: Record) -> bytes:
    """Serialize a record to its on-disk format."""
    header = _RECORD_HEADER.pack(
        record.doc_id or 0, record.doc_id is not None, record.ids.itemsize
    )
    payload = header + record.ids.tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_record(stream: BinaryIO) -> Record:
    """Read and verify the record at the current position, advancing the stream to the next one."""
    (length,) = _LENGTH.unpack(_read_and_verify(stream, _LENGTH.size))
    payload = _read_and_verify(stream, length)
    doc_id, has_doc_id, bytes_per_token = _RECORD_HEADER.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_token}", offset=_RECORD_HEADER.size)
    return Record(doc_id if has_doc_id else None, ids)


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size + _CHECKSUM.size)
    if data[size:] != _masked_checksum(data[:size]):
        raise CorruptRecordError(f"Bad checksum before byte {stream.tell()}")
    return data[:size]


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    rotated = crc >> MASK_ROTATION | crc << (32 - MASK_ROTATION)
    return _CHECKSUM.pack((rotated + MASK_DELTA) & 0xFFFFFFFF)
