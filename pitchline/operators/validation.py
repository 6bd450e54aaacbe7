"""Record and table rules for match rows, with the reasons a row is rejected.

Every rule is a column expression, so validation runs as one narrow pass; the parent-table
check adds map-side joins against the broadcast id sets of :class:`ParentKeys`.

Rules, in the order their reasons are reported:

* ``null:<field>`` — a required field is null (wire order);
* ``kickoff`` — ``starting_at`` is non-null and not an ISO date-time (``''`` included);
* ``length:<field>`` — ``name``, ``result_info`` or ``leg`` is too long once trailing spaces
  are removed;
* ``orphan:<field>`` — a non-null parent id is missing from its parent table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions.kickoff import parse_kickoff
from pitchline.functions.text import cut, fits
from pitchline.schema import LIMITED_FIELDS, PARENT_FIELDS, REQUIRED
from pitchline.sources.tables import ParentKeys


def _present(items: list[Column]) -> Column:
    """The non-null entries of ``items``, in order, as an array of strings."""
    return F.array_compact(F.array(*items)) if items else F.array().cast("array<string>")


def missing_required(required: tuple[str, ...] = REQUIRED) -> Column:
    """Names of the required fields that are null, in wire order."""
    return _present([F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def check_required(df: DataFrame) -> DataFrame:
    """Adds ``missing`` (null required fields) and ``passed``."""
    return df.withColumn("missing", missing_required()).withColumn(
        "passed", F.size("missing") == 0
    )


def coerce_kickoff(df: DataFrame, text_col: str = "starting_at") -> DataFrame:
    """Adds ``kickoff`` (timestamp without zone) and ``kickoff_ok`` for the kickoff text."""
    return df.withColumn("kickoff", parse_kickoff(text_col)).withColumn(
        "kickoff_ok", F.col(text_col).isNull() | F.col("kickoff").isNotNull()
    )


def too_long() -> Column:
    return _present([F.when(~fits(f.name, f.max_chars), F.lit(f.name)) for f in LIMITED_FIELDS])


def check_lengths(df: DataFrame) -> DataFrame:
    """Adds ``too_long`` and ``lengths_ok``; values that fit are cut to their limit."""
    out = df.withColumns({"too_long": too_long(), **{f.name: cut(f.name, f.max_chars) for f in LIMITED_FIELDS}})
    return out.withColumn("lengths_ok", F.size("too_long") == 0)


def _ref_col(field: str) -> str:
    return f"__known_{field}"


def with_parent_flags(df: DataFrame, parents: ParentKeys) -> DataFrame:
    """Adds one boolean ``__known_<field>`` column per parent field: whether the parent table
    holds the value.

    Each flag comes from a left join with the distinct parent keys, broadcast once and reused
    by all seven joins: one narrow pass over the rows, never more than one output row per input
    row. The flags are plain columns, so later filters and projections never repeat the joins.
    """
    out = df
    for f in PARENT_FIELDS:
        out = parents.flag(out, f.name, _ref_col(f.name))
    return out


def _orphan(field: str) -> Column:
    return F.col(field).isNotNull() & ~F.col(_ref_col(field))


def orphan_fields(prefix: str = "") -> Column:
    """Names (with ``prefix``) of the parent fields whose value is missing from its parent."""
    return _present([F.when(_orphan(f.name), F.lit(prefix + f.name)) for f in PARENT_FIELDS])


def _drop_parent_flags(df: DataFrame) -> DataFrame:
    return df.drop(*[_ref_col(f.name) for f in PARENT_FIELDS])


def check_references(df: DataFrame, parents: ParentKeys) -> DataFrame:
    """Adds ``orphans`` (parent fields whose non-null value has no parent row) and ``refs_ok``."""
    flagged = with_parent_flags(df, parents)
    out = flagged.withColumn("orphans", orphan_fields())
    return _drop_parent_flags(out).withColumn("refs_ok", F.size("orphans") == 0)


def rejection_reasons() -> Column:
    """All reasons of a row, in rule order; needs the parent flags of :func:`with_parent_flags`
    and the ``__kickoff`` column of :func:`validate`."""
    nulls = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in REQUIRED]
    kickoff = [F.when(F.col("starting_at").isNotNull() & F.col("__kickoff").isNull(), F.lit("kickoff"))]
    lengths = [F.when(~fits(f.name, f.max_chars), F.lit(f"length:{f.name}")) for f in LIMITED_FIELDS]
    orphans = [F.when(_orphan(f.name), F.lit(f"orphan:{f.name}")) for f in PARENT_FIELDS]
    return _present(nulls + kickoff + lengths + orphans)


def validate(df: DataFrame, parents: ParentKeys) -> DataFrame:
    """Every row of ``df`` with ``reasons`` (empty when accepted), converted to table types.

    ``starting_at`` becomes a timestamp without zone and the limited strings are cut to their
    limits; rejected rows keep these conversions too, so their reasons can be read alongside.
    """
    columns = df.columns
    flagged = with_parent_flags(df.withColumn("__kickoff", parse_kickoff("starting_at")), parents)
    converted = {"starting_at": F.col("__kickoff"), **{f.name: cut(f.name, f.max_chars) for f in LIMITED_FIELDS}}
    return flagged.select(
        *[converted.get(c, F.col(c)).alias(c) for c in columns], rejection_reasons().alias("reasons")
    )


def table_violations(rows: DataFrame, parents: ParentKeys) -> DataFrame:
    """Rows that have the table's types, with the constraints that they break as ``reasons``."""
    flagged = with_parent_flags(rows.withColumn("__kickoff", F.col("starting_at")), parents)
    return flagged.select(*rows.columns, rejection_reasons().alias("reasons"))


def accepted(validated: DataFrame) -> DataFrame:
    """Rows of :func:`validate` that pass every rule, without the ``reasons`` column."""
    return validated.where(F.size("reasons") == 0).drop("reasons")


def rejected(validated: DataFrame) -> DataFrame:
    """Rows of :func:`validate` that fail at least one rule."""
    return validated.where(F.size("reasons") > 0)
