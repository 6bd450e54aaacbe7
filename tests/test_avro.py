"""Avro containers checked against the JVM's own Avro reader and writer."""

import os
import zlib

from pyspark.sql import functions as F

from pitchline.functions.avro_container import ContainerReader, ContainerWriter, encode_record
from pitchline.operators import messages
from pitchline.schema import avro_schema_json, wire_schema

SAMPLE = {
    "id": 77, "sport_id": 2, "league_id": 8, "season_id": 25, "stage_id": 3, "group_id": 11,
    "aggregate_id": None, "round_id": 4, "state_id": 3, "venue_id": 640, "name": "Harbour Town v Old Mill",
    "starting_at": "2025-09-13 18:30:00", "result_info": "Old Mill won", "leg": "2/2", "details": None, "length": 120,
    "placeholder": True, "has_odds": False, "has_premium_odds": True, "starting_at_timestamp": 1757788200,
}

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def test_record_bytes_match_the_jvm_writer(spark, scratch):
    (_frame(spark, [SAMPLE]).coalesce(1).write.format(AVRO_FORMAT)
     .option("avroSchema", avro_schema_json()).option("compression", "uncompressed").save(scratch))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.avro").load(scratch)
    # The record is all that stands before the closing 16-byte marker of the only block.
    assert bytes(files.first()["content"])[:-16].endswith(encode_record(SAMPLE))


def test_round_trip_with_odd_values():
    row = dict(SAMPLE, name="Zoë  vs\tNaïvé FC ", details='{"a": "ü"}', group_id=-5, starting_at="2024-01-01 15:00:00",
               starting_at_timestamp=-1, id=2**31 - 1)
    writer = ContainerWriter()
    error, decoded = ContainerReader().decode(writer.container(encode_record(row)))
    assert error is None and decoded == row


def _deflate_container(record):
    """A complete container whose block is deflate-compressed."""
    schema = avro_schema_json().encode()
    sync = bytes(range(16))
    meta = _varint(2) + _varint(11) + b"avro.schema" + _varint(len(schema)) + schema
    meta += _varint(10) + b"avro.codec" + _varint(7) + b"deflate" + b"\x00"
    packed = zlib.compress(record)[2:-4]
    return b"Obj\x01" + meta + sync + _varint(1) + _varint(len(packed)) + packed + sync


def test_decode_errors_in_order():
    # Deliberately damaged containers, made up for the test.
    writer = ContainerWriter()
    good = writer.container(encode_record(SAMPLE))
    reader = ContainerReader()
    assert reader.decode(None)[0] == "null_value"
    assert reader.decode(b'{"id": 1}')[0] == "not_avro"
    assert reader.decode(good[:30])[0] == "truncated"
    assert reader.decode(good[:-3])[0] == "truncated"
    assert reader.decode(writer.header)[0] == "no_record"
    assert reader.decode(_deflate_container(encode_record(SAMPLE)))[0] == "unsupported_codec"
    other = ContainerWriter(avro_schema_json().replace('"leg","type":"string"', '"leg","type":"int"'))
    assert reader.decode(other.container(encode_record(SAMPLE)))[0] == "unsupported_schema"


def _varint(n):
    z, out = n * 2, bytearray()
    while z >= 0x80:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def test_two_records_keep_the_first():
    # A two-record container, made up for the test.
    writer = ContainerWriter()
    first = encode_record(SAMPLE)
    second = encode_record(dict(SAMPLE, id=2))
    body = first + second
    value = writer.header + _varint(2) + _varint(len(body)) + body + writer.sync
    error, decoded = ContainerReader().decode(value)
    assert error is None and decoded["id"] == 77


def _frame(spark, records):
    return spark.createDataFrame([tuple(r[k] for k in SAMPLE) for r in records], wire_schema())


def test_jvm_reads_our_messages(spark, scratch):
    df = _frame(spark, [SAMPLE, dict(SAMPLE, id=2, name="Ünïcode  ", group_id=7)])
    encoded = messages.encode_messages(df)
    folder = f"{scratch}/jvm_reads"
    for i, row in enumerate(encoded.collect()):
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/m{i}.avro", "wb") as out:
            out.write(row["value"])
    back = spark.read.format(AVRO_FORMAT).load(folder)
    got = sorted((r["id"], r["name"], r["group_id"]) for r in back.collect())
    assert got == [(2, "Ünïcode  ", 7), (77, "Harbour Town v Old Mill", 11)]


def test_we_read_jvm_containers(spark, scratch):
    df = _frame(spark, [SAMPLE, dict(SAMPLE, id=3, result_info="2-1", starting_at="2024-05-05 10:00:00")])
    folder = f"{scratch}/jvm_writes"
    (df.select(*SAMPLE.keys()).coalesce(1).write.format(AVRO_FORMAT)
     .option("avroSchema", avro_schema_json()).option("compression", "uncompressed").save(folder))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.avro").load(folder)
    topic = files.select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                         F.lit(None).cast("binary").alias("key"), F.col("content").alias("value"))
    (row,) = messages.decode_messages(topic).collect()
    assert row["error"] is None and row["id"] == 77


def test_decoding_the_landed_topic_agrees_with_the_jvm_reader(spark, sf_small, scratch):
    from pitchline.operators.messages import decode_messages, distinct_messages
    from pitchline.sources.tables import read_table

    topic = distinct_messages(read_table(spark, sf_small, "score_topic"))
    folder = f"{scratch}/landed_values"
    os.makedirs(folder)
    for r in topic.where(F.col("value").isNotNull()).select("partition", "offset", "value").collect():
        with open(f"{folder}/m_{r['partition']}_{r['offset']}.avro", "wb") as out:
            out.write(r["value"])
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    try:
        jvm = (spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema_json()).load(folder)
               .withColumn("file", F.input_file_name()).collect())
    finally:
        spark.conf.set("spark.sql.files.ignoreCorruptFiles", "false")
    first = {}
    for r in jvm:
        name = r["file"].rsplit("/", 1)[-1][2:-5]
        first.setdefault(name, r)
    ours = {f"{r['partition']}_{r['offset']}": r for r in decode_messages(topic).collect()}
    decoded = {k: r for k, r in ours.items() if r["error"] is None}
    assert decoded, "the landed topic should hold decodable messages"
    for key, r in decoded.items():
        assert key in first, key
        for field in SAMPLE:
            assert r[field] == first[key][field], (key, field)
    for key in first:
        assert ours[key]["error"] is None or ours[key]["error"] in ("unsupported_codec", "unsupported_schema"), key
