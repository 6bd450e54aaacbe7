"""Avro object container files holding match records, per the public Avro specification.

A score-topic message is a complete container: the magic bytes ``Obj\\x01``, a metadata map with
the writer schema (``avro.schema``) and codec (``avro.codec``), a 16-byte sync marker, then
blocks of (record count, byte length, records, sync marker). Records use the binary encoding:
zig-zag varints for int and long, one byte for boolean, length-prefixed UTF-8 for string, and a
branch index before the value of a union.

This module handles single messages, and only flat records of the match fields, which is all the
topic carries. Whole batches go through ``avro_columns``, which leaves damaged messages to this one.
"""

from __future__ import annotations

import hashlib
import json

from pitchline.schema import FIELDS, avro_schema_json

MAGIC = b"Obj\x01"

# Decode errors, in the order they are checked.
NULL_VALUE = "null_value"
NOT_AVRO = "not_avro"
TRUNCATED = "truncated"
UNSUPPORTED_CODEC = "unsupported_codec"
UNSUPPORTED_SCHEMA = "unsupported_schema"
NO_RECORD = "no_record"

_KINDS = {f.name: f.kind for f in FIELDS}
_OPTIONAL = {f.name for f in FIELDS if not f.required}


class _Short(Exception):
    """The bytes end before the structure does."""


def _write_long(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    z = 0
    while True:
        if pos >= len(buf):
            raise _Short()
        b = buf[pos]
        pos += 1
        if shift == 63 and b > 1:
            # More than 64 bits: the bytes are damaged.
            raise _Short()
        z |= (b & 0x7F) << shift
        if not b & 0x80:
            return (z >> 1) ^ -(z & 1), pos
        shift += 7
        if shift > 63:
            raise _Short()


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    n, pos = _read_long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise _Short()
    return buf[pos : pos + n], pos + n


# ---------------------------------------------------------------------------------------------
# Encoding


def _encode_value(kind: str, v) -> bytes:
    if kind in ("int", "long"):
        return _write_long(int(v))
    if kind == "boolean":
        return b"\x01" if v else b"\x00"
    data = v.encode("utf-8")
    return _write_long(len(data)) + data


def encode_record(row: dict) -> bytes | None:
    """Binary encoding of one match record in wire order; None when a required field is null."""
    out = bytearray()
    for f in FIELDS:
        v = row.get(f.name)
        if f.required:
            if v is None:
                return None
            out += _encode_value(f.kind, v)
        elif v is None:
            out += b"\x00"
        else:
            out += b"\x02" + _encode_value(f.kind, v)
    return bytes(out)


class ContainerWriter:
    """Frames encoded records as one-record containers with the match writer schema.

    The sync marker is derived from the schema, so a retried task writes identical bytes.
    """

    def __init__(self, schema_json: str | None = None):
        schema = (schema_json or avro_schema_json()).encode("utf-8")
        self.sync = hashlib.md5(schema).digest()
        meta = [(b"avro.schema", schema), (b"avro.codec", b"null")]
        header = bytearray(MAGIC)
        header += _write_long(len(meta))
        for k, v in meta:
            header += _write_long(len(k)) + k + _write_long(len(v)) + v
        header += b"\x00" + self.sync
        self.header = bytes(header)

    def container(self, record: bytes | None) -> bytes | None:
        if record is None:
            return None
        return self.header + b"\x02" + _write_long(len(record)) + record + self.sync


# ---------------------------------------------------------------------------------------------
# Decoding


def _type_name(t) -> str | None:
    if isinstance(t, str):
        return t
    if isinstance(t, dict) and isinstance(t.get("type"), str) and "logicalType" not in t:
        return t["type"]
    return None


def _field_reader(name: str, t):
    """(is_union, null_branch, kind) for a writer field, or None when it is not the wire type."""
    kind = _KINDS[name]
    if name in _OPTIONAL:
        if not isinstance(t, list) or len(t) != 2:
            return None
        names = [_type_name(x) for x in t]
        if sorted(n or "" for n in names) != sorted(["null", kind]):
            return None
        return True, names.index("null"), kind
    if _type_name(t) != kind:
        return None
    return False, -1, kind


def plan_for_schema(schema_text: bytes) -> list | None:
    """The read plan (writer field order with types) for a writer schema, or None when the
    schema is not a record of exactly the wire fields with wire types."""
    try:
        schema = json.loads(schema_text.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(schema, dict) or schema.get("type") != "record":
        return None
    fields = schema.get("fields")
    if not isinstance(fields, list) or len(fields) != len(FIELDS):
        return None
    plan = []
    seen = set()
    for f in fields:
        name = f.get("name") if isinstance(f, dict) else None
        if name not in _KINDS or name in seen:
            return None
        seen.add(name)
        reader = _field_reader(name, f.get("type"))
        if reader is None:
            return None
        plan.append((name, *reader))
    return plan


def _read_record(buf: bytes, pos: int, plan: list) -> dict:
    row = {}
    for name, is_union, null_branch, kind in plan:
        if is_union:
            branch, pos = _read_long(buf, pos)
            if branch not in (0, 1):
                raise _Short()
            if branch == null_branch:
                row[name] = None
                continue
        if kind in ("int", "long"):
            row[name], pos = _read_long(buf, pos)
            if kind == "int" and not -(2**31) <= row[name] < 2**31:
                raise _Short()
        elif kind == "boolean":
            if pos >= len(buf):
                raise _Short()
            row[name] = buf[pos] != 0
            pos += 1
        else:
            data, pos = _read_bytes(buf, pos)
            row[name] = data.decode("utf-8", errors="replace")
    return row


def _read_metadata(value: bytes) -> tuple[dict[bytes, bytes], int]:
    """The metadata map after the magic bytes, and where it ends."""
    pos = len(MAGIC)
    meta: dict[bytes, bytes] = {}
    while True:
        count, pos = _read_long(value, pos)
        if count == 0:
            return meta, pos
        if count < 0:
            count = -count
            _, pos = _read_long(value, pos)
        for _ in range(count):
            k, pos = _read_bytes(value, pos)
            v, pos = _read_bytes(value, pos)
            meta[k] = v


class ContainerReader:
    """Decodes one-record containers; read plans are cached per distinct writer schema."""

    def __init__(self):
        self._plans: dict[bytes, list | None] = {}

    def _plan(self, schema_text: bytes):
        if schema_text not in self._plans:
            self._plans[schema_text] = plan_for_schema(schema_text)
        return self._plans[schema_text]

    def header(self, value: bytes | None) -> tuple[bytes, list] | None:
        """What stands before the sync marker, and the read plan, of a message that has no codec
        and a schema that can be read; else None."""
        if value is None or value[:4] != MAGIC:
            return None
        try:
            meta, pos = _read_metadata(value)
        except _Short:
            return None
        plan = self._plan(meta.get(b"avro.schema", b""))
        return None if plan is None or meta.get(b"avro.codec") not in (None, b"null") else (value[:pos], plan)

    def decode(self, value: bytes | None) -> tuple[str | None, dict | None]:
        """(error, first record); exactly one of them is None."""
        if value is None:
            return NULL_VALUE, None
        if value[:4] != MAGIC:
            return NOT_AVRO, None
        try:
            meta, pos = _read_metadata(value)
            if pos + 16 > len(value):
                raise _Short()
            sync = value[pos : pos + 16]
            pos += 16
            block = None
            if pos < len(value):
                n_records, pos = _read_long(value, pos)
                size, pos = _read_long(value, pos)
                if size < 0 or pos + size + 16 > len(value) or value[pos + size : pos + size + 16] != sync:
                    raise _Short()
                block = (n_records, value[pos : pos + size])
        except _Short:
            return TRUNCATED, None
        codec = meta.get(b"avro.codec")
        if codec not in (None, b"null"):
            return UNSUPPORTED_CODEC, None
        plan = self._plan(meta.get(b"avro.schema", b""))
        if plan is None:
            return UNSUPPORTED_SCHEMA, None
        if block is None or block[0] <= 0:
            return NO_RECORD, None
        try:
            return None, _read_record(block[1], 0, plan)
        except _Short:
            return TRUNCATED, None
