"""Landed API responses to match elements and typed match rows.

Bodies are parsed once into Spark's VARIANT type, which keeps the difference between an absent
key (SQL NULL on lookup) and an explicit JSON null (a variant null), and records each value's
JSON type. All checks and projections are built-in expressions over the variant, so parsing
runs in the JVM, in parallel over responses.

Rules:

* A response is usable when its status is 200 and its body is a JSON object; a repeated key
  keeps its last value.
* Its ``data`` array gives one element per entry, ``pos`` from 0. Absent, null or empty data
  gives none. If any element is not an object, or has ``time`` or ``time.starting_at`` present
  but not an object (null included), the whole response gives none.
* An element's top-level fields take their default when absent; an explicit null stays null,
  except the three flags, which become false. Integers must be JSON integers within INT,
  strings JSON strings, flags JSON booleans; any other value is a type fault and reads as null.
* The kickoff is ``time.starting_at.date_time``, ``''`` when a level is absent.
* The ingest second is that of the response's ``fetched_at``; values in the element are ignored.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions import repeated_keys as json_keys
from pitchline.functions.json_paths import value_types
from pitchline.schema import FEED_FIELDS, WIRE_COLUMNS

INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_SPARK_KIND = {"int": "int", "string": "string", "boolean": "boolean"}


def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _is_object(v: Column) -> Column:
    """True when the variant is a JSON object. Reading it as a struct with one variant field
    succeeds exactly for objects and looks at one key only, unlike inferring its whole schema."""
    return F.try_variant_get(v, "$", "struct<k:variant>").isNotNull()


def _present_not_object(v: Column) -> Column:
    return v.isNotNull() & ~_is_object(v)


def allow_repeated_keys(spark) -> None:
    """JSON objects with a repeated key keep its last value, as a JSON reader in Python or
    JavaScript would, instead of failing to parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def classify_responses(polls: DataFrame) -> DataFrame:
    """Adds ``__json`` (the parsed body) and ``outcome``: 'no_response' when the status is null,
    'http_error' for status 400 or more, 'bad_json' when the body is not a complete JSON object,
    else 'ok'."""
    allow_repeated_keys(polls.sparkSession)
    # The parser stops after the first value. Inside an array, text that follows the object breaks
    # the array, and a second value moves the closing 0.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",0]")))
    single = F.try_variant_get(wrapped, "$[1]", "int").eqNullSafe(F.lit(0)) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    parsed = polls.withColumn("__json", F.when(single, F.try_variant_get(wrapped, "$[0]", "variant")))
    status = F.col("status")
    outcome = (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status >= 400, F.lit("http_error"))
        .when(~_is_object(F.col("__json")), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("outcome", outcome)


def _element_malformed(e: Column) -> Column:
    return (
        ~_is_object(e)
        | _present_not_object(_get(e, "$.time"))
        | _present_not_object(_get(e, "$.time.starting_at"))
    )


def _elements_of(parsed: Column) -> Column:
    """The ``data`` array of a parsed body as an array of variants (null unless an array).

    Used inline by the functions that consume it: storing the array as a column costs a copy
    of every element."""
    return F.try_variant_get(parsed, "$.data", "array<variant>")


def with_elements(classified: DataFrame) -> DataFrame:
    """Adds ``cause``, the reason a response yields no elements: 'no_response',
    'http_error', 'bad_json', 'no_data' or 'malformed_element' (null when it yields
    elements), and ``__usable`` (the response yields its elements)."""
    parsed = F.col("__json")
    data = _get(parsed, "$.data")
    array = _elements_of(parsed)
    # An empty object or text, 0 and false hold no data either.
    empty = F.when(array.isNull(), F.to_json(data).isin("{}", '""', "0", "false")).otherwise(F.size(array) == 0)
    no_data = data.isNull() | F.is_variant_null(data) | F.coalesce(empty, F.lit(False))
    malformed = array.isNull() | F.exists(array, _element_malformed)
    cause = (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(no_data, F.lit("no_data"))
        .when(malformed, F.lit("malformed_element"))
    )
    out = classified.withColumn("cause", cause)
    return out.withColumn("__usable", (F.col("outcome") == "ok") & (F.col("status") == 200) & F.col("cause").isNull())


def explode_elements(polls: DataFrame) -> DataFrame:
    """One row per element of every usable response: poll_id, fetched_at, pos, ``__e`` (the
    element as a variant)."""
    rows = with_elements(classify_responses(polls))
    # An unusable response explodes a null array, which gives no rows; filtering first would
    # make the optimizer repeat the parse inside the filter.
    elements = F.when(F.col("__usable"), _elements_of(F.col("__json")))
    return rows.select("poll_id", "fetched_at", F.posexplode(elements).alias("pos", "__e"))


def element_json(elements: DataFrame) -> DataFrame:
    """Elements as compact JSON text."""
    return elements.select("poll_id", "pos", F.to_json(F.col("__e")).alias("element"))


def _value_col(name: str) -> str:
    return f"__v_{name}"


def _type_col(name: str) -> str:
    return f"__t_{name}"


_KICKOFF = "starting_at"


def stage_fields(elements: DataFrame) -> DataFrame:
    """Adds, per top-level field and for the nested kickoff, the raw value (``__v_<name>``,
    SQL NULL when the key is absent) and its JSON type (``__t_<name>``), each looked up once."""
    e = F.col("__e")
    values = [_get(e, f"$.{f.name}").alias(_value_col(f.name)) for f in FEED_FIELDS]
    values.append(_get(e, "$.time.starting_at.date_time").alias(_value_col(_KICKOFF)))
    staged = elements.select("*", *values)
    names = [f.name for f in FEED_FIELDS] + [_KICKOFF]
    return staged.select("*", *[F.schema_of_variant(F.col(_value_col(n))).alias(_type_col(n)) for n in names])


def _field_value(name: str, kind: str, default) -> tuple[Column, Column]:
    """(typed value with defaults applied, type-fault flag) of one staged top-level field."""
    v, typ = F.col(_value_col(name)), F.col(_type_col(name))
    if kind == "int":
        wide = F.try_variant_get(v, "$", "bigint")
        ok = typ.isin(*INT_TYPES) & wide.between(_INT_MIN, _INT_MAX)
        typed = wide.cast("int")
    else:
        ok = typ == ("STRING" if kind == "string" else "BOOLEAN")
        typed = F.try_variant_get(v, "$", _SPARK_KIND[kind])
    null_value = F.lit(False) if kind == "boolean" else F.lit(None).cast(_SPARK_KIND[kind])
    fault = v.isNotNull() & ~F.is_variant_null(v) & ~ok
    value = (
        F.when(v.isNull(), F.lit(default).cast(_SPARK_KIND[kind]))
        .when(F.is_variant_null(v), null_value)
        .when(ok, typed)
    )
    return value, fault


def kickoff_text() -> Column:
    """``time.starting_at.date_time`` as text: '' when a level is absent, null when null; any
    other JSON value is kept as its JSON text (and counts as a type fault)."""
    v, typ = F.col(_value_col(_KICKOFF)), F.col(_type_col(_KICKOFF))
    return (
        F.when(v.isNull(), F.lit(""))
        .when(F.is_variant_null(v), F.lit(None).cast("string"))
        .when(typ == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


def kickoff_fault() -> Column:
    v, typ = F.col(_value_col(_KICKOFF)), F.col(_type_col(_KICKOFF))
    return v.isNotNull() & ~F.is_variant_null(v) & (typ != "STRING")


def normalize(elements: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 18 top-level fields of each element with defaults, plus ``type_faults`` (fields with
    a wrong JSON type, in wire order) and the ``carry`` columns."""
    staged = stage_fields(elements)
    cols, faults = [], []
    for f in FEED_FIELDS:
        value, fault = _field_value(f.name, f.kind, f.default)
        cols.append(value.alias(f.name))
        faults.append(F.when(fault, F.lit(f.name)))
    return staged.select(
        "poll_id", "pos", "fetched_at", *cols,
        F.array_compact(F.array(*faults)).alias("type_faults"),
        kickoff_text().alias("__kickoff_text"), kickoff_fault().alias("__kickoff_fault"),
        *carry,
    )


def ingest_seconds(fetched_at: str = "fetched_at") -> Column:
    """Whole seconds since the epoch of the response's fetch time, rounded down."""
    return F.unix_seconds(F.col(fetched_at))


def match_records(elements: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Wire records of the elements: the normalized fields, the kickoff text and the ingest
    second, plus ``type_faults`` (the kickoff included when it is neither text nor null) and the
    ``carry`` columns."""
    normalized = normalize(elements, carry)
    faults = F.when(
        F.col("__kickoff_fault"), F.concat(F.col("type_faults"), F.array(F.lit(_KICKOFF)))
    ).otherwise(F.col("type_faults"))
    out = normalized.withColumn("starting_at", F.col("__kickoff_text")).withColumn(
        "starting_at_timestamp", ingest_seconds()
    ).withColumn("type_faults", faults)
    return out.select("poll_id", "pos", *WIRE_COLUMNS, "type_faults", *carry)


def fault_counts(elements: DataFrame) -> DataFrame:
    """Per field (the 18 top-level ones and ``starting_at``): elements lacking it, sending an
    explicit null, and sending a wrong JSON type."""
    staged = stage_fields(elements)
    entries = []
    for f in FEED_FIELDS:
        v = F.col(_value_col(f.name))
        _, fault = _field_value(f.name, f.kind, f.default)
        entries.append((f.name, v, fault))
    entries.append((_KICKOFF, F.col(_value_col(_KICKOFF)), kickoff_fault()))
    flags = staged.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("field"),
                        v.isNull().alias("absent"),
                        F.coalesce(F.is_variant_null(v), F.lit(False)).alias("nulls"),
                        F.coalesce(fault, F.lit(False)).alias("wrong_type"),
                    )
                    for name, v, fault in entries
                ]
            )
        ).alias("f")
    ).select("f.*")
    counts = flags.groupBy("field").agg(
        F.count(F.when(F.col("absent"), 1)).alias("absent"),
        F.count(F.when(F.col("nulls"), 1)).alias("nulls"),
        F.count(F.when(F.col("wrong_type"), 1)).alias("wrong_type"),
    )
    # Every field gets a row, zeros included, even when no element exists.
    names = elements.sparkSession.createDataFrame([(name,) for name, _, _ in entries], "field string")
    return names.join(counts, "field", "left").select(
        "field", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("absent", "nulls", "wrong_type")]
    )


def element_count() -> Column:
    """The number of match elements a response yields, on rows of :func:`with_elements`."""
    return F.when(F.col("__usable"), F.size(_elements_of(F.col("__json")))).otherwise(F.lit(0)).cast("long")


def ingest_counts(polls: DataFrame) -> DataFrame:
    """Per response, the number of match elements it yields; ``empty`` when none."""
    matches = element_count()
    return with_elements(classify_responses(polls)).select("poll_id", matches.alias("matches"), (matches == 0).alias("empty"))


# The score entry that holds the goals of the match so far.
CURRENT_SCORE_TYPE = 1525
RESULT_COLUMNS = ("home_team", "away_team", "home_goals", "away_goals")


def _integer(v: Column) -> Column:
    """The variant as BIGINT when it is a JSON integer, else null."""
    return F.when(F.schema_of_variant(v).isin(*INT_TYPES), F.try_variant_get(v, "$", "bigint"))


def _single(entries: Column, path: str) -> Column:
    """The JSON integer at ``path`` of the only entry, null when there are none or several."""
    return F.when(F.size(entries) == 1, _integer(_get(F.get(entries, F.lit(0)), path)))


def with_result(elements: DataFrame) -> DataFrame:
    """Adds the team ids and current goals of both sides (``RESULT_COLUMNS``); a value is null
    unless the element states it exactly once, as a JSON integer."""
    participants = F.try_variant_get(F.col("__e"), "$.participants", "array<variant>")
    scores = F.try_variant_get(F.col("__e"), "$.scores", "array<variant>")
    current = F.filter(scores, lambda s: _integer(_get(s, "$.type_id")) == CURRENT_SCORE_TYPE)

    def of_side(side: str) -> dict[str, Column]:
        teams = F.filter(participants, lambda p: F.try_variant_get(p, "$.meta.location", "string") == side)
        goals = F.filter(current, lambda s: F.try_variant_get(s, "$.score.participant", "string") == side)
        return {f"{side}_team": _single(teams, "$.id"), f"{side}_goals": _single(goals, "$.score.goals")}

    return elements.withColumns(of_side("home") | of_side("away"))


def _repeated_key_batches(passed, batches):
    for batch in batches:
        found = [(i, *row) for i, body in enumerate(batch.column("body").to_pylist()) for row in json_keys.repeated_keys(body)]
        rows, paths, keys, counts, decides = zip(*found) if found else ((),) * 5
        at = pa.array(rows, pa.int64())
        arrays = [batch.column(c).take(at) for c in passed]
        arrays += [pa.array(paths, pa.string()), pa.array(keys, pa.string()), pa.array(counts, pa.int64()), pa.array(decides, pa.bool_())]
        yield pa.RecordBatch.from_arrays(arrays, names=[*passed, "path", "key", "occurrences", "decides"])


def repeated_keys(polls: DataFrame, carry: tuple[str, ...] = ("poll_id",)) -> DataFrame:
    """One row per repeated key of every response with status 200 and an object as body: the
    ``carry`` columns, its JSON Pointer, the key, how often it occurs in its object, and ``decides``:
    whether an earlier value differs from the last."""
    usable = classify_responses(polls).where((F.col("status") == 200) & (F.col("outcome") == "ok")).select(*carry, "body")
    types = dict(usable.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in carry) + ", path string, key string, occurrences bigint, decides boolean"
    return usable.mapInArrow(functools.partial(_repeated_key_batches, carry), schema)


def _value_types(body: str) -> list[tuple[str, str, int]]:
    return [(path, kind, n) for (path, kind), n in value_types(body).items()]


def value_inventory(polls: DataFrame) -> DataFrame:
    """One row per JSON path and type in the bodies of usable responses, unknown keys included: how
    many values and responses have it, and the first and last of these."""
    usable = classify_responses(polls).where(F.col("outcome") == "ok").select(F.col("poll_id").cast("long").alias("poll_id"), "body")
    # Bodies are long. Without Arrow, a worker gets about a hundred at a time instead of ten thousand.
    types = F.udf(_value_types, "array<struct<path:string,type:string,n:bigint>>", useArrow=False)
    return usable.select("poll_id", F.explode(types("body")).alias("found")).groupBy("found.path", "found.type").agg(
        F.sum("found.n").alias("occurrences"), F.count("*").alias("responses"),
        F.min("poll_id").alias("first_poll_id"), F.max("poll_id").alias("last_poll_id"),
    )
