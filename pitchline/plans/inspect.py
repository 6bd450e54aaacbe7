"""Reading a query's physical plan: the columns and filters its scans push to Parquet, and the
number of shuffles it plans. Used to check that a job prunes and pushes down as designed."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame) -> str:
    """The formatted physical plan of ``df``, as ``DataFrame.explain`` prints it."""
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(df: DataFrame) -> list[str]:
    """The ``ReadSchema`` of every file scan: the columns actually read."""
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", physical_plan(df))


def pushed_filters(df: DataFrame) -> list[str]:
    return re.findall(r"PushedFilters: \[([^\n]*)\]", physical_plan(df))


def partition_filters(df: DataFrame) -> list[str]:
    return re.findall(r"PartitionFilters: \[([^\n]*)\]", physical_plan(df))


def shuffle_count(df: DataFrame) -> int:
    """Number of shuffle exchanges in the plan (before adaptive re-planning)."""
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))
