"""The status label of a match, derived from its state id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchline.schema import STATUS_LABELS, UNKNOWN_STATUS


def match_status(state_id: str | Column = "state_id") -> Column:
    """'Scheduled', 'Ongoing' or 'Completed' for state 1, 2, 3; 'Unknown' otherwise, null included."""
    state = F.col(state_id) if isinstance(state_id, str) else state_id
    label = None
    for code, name in STATUS_LABELS.items():
        label = (F.when if label is None else label.when)(state == code, F.lit(name))
    return label.otherwise(F.lit(UNKNOWN_STATUS))
