"""Current state as the score topic carries it, and its reconciliation with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.operators import messages, state, validation
from pitchline.schema import WIRE_COLUMNS
from pitchline.sources.tables import ParentKeys

# Messages of one key share a partition and offsets grow within a partition, so the offset
# orders the messages of a match; the partition only breaks ties between partitions.
ARRIVAL_ORDER = ["offset", "partition"]


def checked_messages(topic: DataFrame, parents: ParentKeys, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct messages (partition, offset, ``carry``, record in table types) with their ``reasons``:
    ``['decode:<error>']`` when the value cannot be decoded, else the validation reasons of its
    first record; empty when accepted. Decoding runs once for both outcomes."""
    decoded = messages.decode_messages(messages.distinct_messages(topic), carry)
    checked = validation.validate(decoded.select("partition", "offset", *carry, "error", *WIRE_COLUMNS), parents)
    reasons = F.when(
        F.col("error").isNotNull(), F.array(F.concat(F.lit("decode:"), F.col("error")))
    ).otherwise(F.col("reasons"))
    return checked.withColumn("reasons", reasons).drop("error")


def message_rejects(topic: DataFrame, parents: ParentKeys) -> DataFrame:
    """Distinct messages that fail, with their reasons."""
    return validation.rejected(checked_messages(topic, parents)).select("partition", "offset", "reasons")


def accepted_messages(topic: DataFrame, parents: ParentKeys) -> DataFrame:
    """Distinct messages whose first record passes every rule: partition, offset, record."""
    return validation.accepted(checked_messages(topic, parents))


def topic_latest_per_match(topic: DataFrame, parents: ParentKeys) -> DataFrame:
    """Per id, the accepted message with the largest offset."""
    return state.latest_by(accepted_messages(topic, parents), "id", ARRIVAL_ORDER)


def apply_messages(table: DataFrame, accepted: DataFrame) -> DataFrame:
    """``table`` after upserting accepted messages in arrival order."""
    return state.merge_latest(table, accepted, ARRIVAL_ORDER)


def state_drift(topic_latest: DataFrame, table: DataFrame) -> DataFrame:
    """Ids where the topic's state and the table differ: ``missing_in_table``,
    ``not_in_topic`` or ``changed`` with the differing columns in wire order."""
    others = [c for c in WIRE_COLUMNS if c != "id"]
    t = topic_latest.select(
        F.col("id").cast("long").alias("id"), F.lit(True).alias("__in_topic"), *[F.col(c).alias(f"t__{c}") for c in others]
    )
    c = table.select(
        F.col("id").cast("long").alias("id"), F.lit(True).alias("__in_table"), *[F.col(c).alias(f"c__{c}") for c in others]
    )
    joined = t.join(c, "id", "full_outer")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"t__{x}").eqNullSafe(F.col(f"c__{x}")), F.lit(x)) for x in others])
    )
    kind = (
        F.when(F.col("__in_table").isNull(), F.lit("missing_in_table"))
        .when(F.col("__in_topic").isNull(), F.lit("not_in_topic"))
        .otherwise(F.lit("changed"))
    )
    out = joined.select(
        "id",
        kind.alias("kind"),
        F.when(kind == "changed", differing).otherwise(F.array().cast("array<string>")).alias("columns"),
    )
    return out.where((F.col("kind") != "changed") | (F.size("columns") > 0))
