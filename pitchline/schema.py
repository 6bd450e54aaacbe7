"""The match record: one field list from which every schema, default and check derives.

A match travels in three shapes:

* the *wire record* (20 fields) that the live-scores feed delivers and the score topic carries,
* the *update log* row: the wire record plus ``seq``, the arrival order,
* the *current-state table* row: the wire record with ``id`` as BIGINT and ``starting_at`` as a
  timestamp without time zone.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "int", "long", "string", "boolean"
    required: bool
    default: object = None  # value used when a feed element lacks the key
    parent: str | None = None  # parent table the value must exist in
    max_chars: int | None = None  # character limit of the table column


# The 20 wire fields in wire order, with the feed defaults for absent keys, the required flags,
# the parent tables and the character limits of the current-state table.
FIELDS: tuple[Field, ...] = (
    Field("id", "int", True, 0),
    Field("sport_id", "int", True, 0, parent="sports"),
    Field("league_id", "int", True, 0, parent="leagues"),
    Field("season_id", "int", True, 0, parent="seasons"),
    Field("stage_id", "int", True, 0, parent="stages"),
    Field("group_id", "int", False, None),
    Field("aggregate_id", "int", False, None),
    Field("round_id", "int", True, 0, parent="rounds"),
    Field("state_id", "int", True, 0, parent="states"),
    Field("venue_id", "int", True, 0, parent="venues"),
    Field("name", "string", True, "Unknown Match", max_chars=255),
    Field("starting_at", "string", False, ""),
    Field("result_info", "string", False, None, max_chars=100),
    Field("leg", "string", True, "first", max_chars=50),
    Field("details", "string", False, None),
    Field("length", "int", True, 90),
    Field("placeholder", "boolean", True, False),
    Field("has_odds", "boolean", True, False),
    Field("has_premium_odds", "boolean", True, False),
    Field("starting_at_timestamp", "long", True, None),
)

WIRE_COLUMNS: tuple[str, ...] = tuple(f.name for f in FIELDS)
BY_NAME: dict[str, Field] = {f.name: f for f in FIELDS}
REQUIRED: tuple[str, ...] = tuple(f.name for f in FIELDS if f.required)
PARENT_FIELDS: tuple[Field, ...] = tuple(f for f in FIELDS if f.parent)
LIMITED_FIELDS: tuple[Field, ...] = tuple(f for f in FIELDS if f.max_chars)

# Fields of a feed element read from its top level: all but the nested kickoff and the
# ingest stamp, which the feed job sets itself.
FEED_FIELDS: tuple[Field, ...] = tuple(
    f for f in FIELDS if f.name not in ("starting_at", "starting_at_timestamp")
)

# Status labels of the state ids that the enrichment names; every other state is "Unknown".
STATUS_LABELS: dict[int, str] = {1: "Scheduled", 2: "Ongoing", 3: "Completed"}
UNKNOWN_STATUS = "Unknown"

# Topics of the score feed.
SCORE_TOPIC = "topic_livescores"
PROCESSED_TOPIC = "topic_livescores_processed"
RELAY_PREFIX = "Processed: "

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "long": T.LongType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
}

# The derived columns that enrichment appends.
ENRICH_COLUMNS: tuple[str, ...] = ("match_status", "avg_match_length", "total_matches")


def wire_schema() -> T.StructType:
    """Spark schema of the wire record (kickoff as text)."""
    return T.StructType([T.StructField(f.name, _SPARK_TYPES[f.kind], True) for f in FIELDS])


def update_schema() -> T.StructType:
    """Spark schema of the update log: ``seq`` then the wire record."""
    return T.StructType([T.StructField("seq", T.LongType(), True)] + wire_schema().fields)


def table_schema() -> T.StructType:
    """Spark schema of the current-state table."""
    fields = []
    for f in FIELDS:
        if f.name == "id":
            dtype = T.LongType()
        elif f.name == "starting_at":
            dtype = T.TimestampNTZType()
        else:
            dtype = _SPARK_TYPES[f.kind]
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def table_ddl() -> str:
    """Column list of the current-state table in Spark DDL form."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table_schema().fields)


TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def avro_record_schema() -> dict:
    """The Avro writer schema of the wire record; optional fields are null-first unions."""
    fields = []
    for f in FIELDS:
        avro_type: object = f.kind
        if not f.required:
            avro_type = ["null", f.kind]
            fields.append({"name": f.name, "type": avro_type, "default": None})
        else:
            fields.append({"name": f.name, "type": avro_type})
    return {"type": "record", "name": "SoccerMatch", "fields": fields}


def avro_schema_json() -> str:
    return json.dumps(avro_record_schema(), separators=(",", ":"))
