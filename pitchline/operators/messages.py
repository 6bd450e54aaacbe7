"""Score-topic messages as DataFrames: Avro encoding and decoding, and text relays.

Encoding and decoding run in ``mapInArrow``: each task receives Arrow batches of message
values and returns Arrow batches of typed columns. All messages of a batch take each field's step
together, so the Python work is per batch and field, and the rest of the plan (deduplication, validation, joins) stays in the JVM.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.avro_columns import BatchReader, BatchWriter
from pitchline.functions.text import utf8_text
from pitchline.operators.dedupe import drop_repeats
from pitchline.schema import FIELDS, RELAY_PREFIX, WIRE_COLUMNS, wire_schema

_RECORD_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wire_schema().fields)


def _decode_batches(passed, batches):
    reader = BatchReader()
    for batch in batches:
        errors, columns = reader.decode(batch.column("value"))
        arrays = [*[batch.column(c) for c in passed], errors, *[columns[name] for name in WIRE_COLUMNS]]
        yield pa.RecordBatch.from_arrays(arrays, names=[*passed, "error", *WIRE_COLUMNS])


def distinct_messages(topic: DataFrame) -> DataFrame:
    """One row per (partition, offset): landed repeats of a message count once."""
    return drop_repeats(topic, ["partition", "offset"])


def decode_messages(topic: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each message's first record as typed wire columns, or the reason it cannot be decoded.

    Keeps ``partition``, ``offset``, ``key`` (the key bytes as UTF-8 text) and the ``carry``
    columns. ``error`` is one of ``null_value``, ``not_avro``, ``truncated``,
    ``unsupported_codec``, ``unsupported_schema``, ``no_record``, or null.
    """
    passed = ["partition", "offset", "key", *carry]
    slim = topic.select("partition", "offset", utf8_text("key").alias("key"), *carry, "value")
    types = dict(slim.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in passed) + ", error string, " + _RECORD_DDL
    return slim.mapInArrow(functools.partial(_decode_batches, passed), schema)


def _encode_batches(carry, batches):
    writer = BatchWriter()
    for batch in batches:
        values = writer.encode({name: batch.column(name) for name in WIRE_COLUMNS})
        arrays = [*[batch.column(c) for c in carry], batch.column("key"), values]
        yield pa.RecordBatch.from_arrays(arrays, names=[*carry, "key", "value"])


def wire_columns(df: DataFrame) -> list:
    """The wire record of a match row: ``id`` as INT and the kickoff as
    'yyyy-MM-dd HH:mm:ss' text when it is a timestamp."""
    types = dict(df.dtypes)
    cols = []
    for f in FIELDS:
        c = F.col(f.name)
        if f.name == "starting_at" and types[f.name] != "string":
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif types[f.name] != wire_schema()[f.name].dataType.simpleString():
            c = c.cast(wire_schema()[f.name].dataType)
        cols.append(c.alias(f.name))
    return cols


def encode_messages(df: DataFrame, carry: tuple[str, ...] = ("id",)) -> DataFrame:
    """Each match row as a keyed message: the ``carry`` columns (identifying the row, ``id`` by
    default, as BIGINT), ``key`` (decimal text of id) and ``value``, a one-record Avro container
    with the wire schema. Rows with a null required field get a null value; callers publish only
    rows that pass the required-field check."""
    names = [f"__carry{i}" for i in range(len(carry))]
    types = dict(df.dtypes)
    carried = [
        (F.col(c).cast("long") if c == "id" else F.col(c)).alias(n) for c, n in zip(carry, names, strict=True)
    ]
    prepared = df.select(*carried, F.col("id").cast("string").alias("key"), *wire_columns(df))
    out_types = ["bigint" if c == "id" else types[c] for c in carry]
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, out_types, strict=True)) + ", key string, value binary"
    encoded = prepared.mapInArrow(functools.partial(_encode_batches, names), schema)
    return encoded.select(*[F.col(n).alias(c) for n, c in zip(names, carry, strict=True)], "key", "value")


def relay_text(topic: DataFrame) -> DataFrame:
    """Message values as UTF-8 text (ill-formed bytes replaced by U+FFFD), keys dropped."""
    return topic.select("partition", "offset", utf8_text("value").alias("value"))


def tag_processed(df: DataFrame, column: str = "value") -> DataFrame:
    """Prefix each non-null text value with 'Processed: '."""
    return df.withColumn(column, F.concat(F.lit(RELAY_PREFIX), F.col(column)))


def readable_json(decoded: DataFrame) -> DataFrame:
    """Decoded records as compact JSON objects of the 20 wire fields, nulls kept."""
    record = F.struct(*[F.col(c) for c in WIRE_COLUMNS])
    return decoded.select("partition", "offset", F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))
