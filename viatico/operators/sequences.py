"""Compare rows with the ones before and after them in their group, whatever the group's size.

A window over a group sorts the whole group in one task.  Here the rows are first stored in
ranges of about equal size, so that a large group spans several.  Windows then run within a
group's part of a range, and ``carried`` brings along what a part needs to know of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from viatico.session import Workspace
from viatico.sinks.snapshots import write_snapshot

RANGE = "_range"


def in_ranges(rows: DataFrame, group: str, order: list[str], ws: Workspace, name: str, run_id: str,
              ranges: int | None = None) -> DataFrame:
    """The rows, stored as table ``name``, with the number of the range that each is in.

    Ranges follow each other in the order of the group and ``order``.  They are stored because
    Spark samples their bounds anew each time a plan runs.
    """
    dealt = rows.repartitionByRange(ranges, group, *order) if ranges else rows.repartitionByRange(group, *order)
    dealt = dealt.withColumn(RANGE, F.spark_partition_id())
    return ws.spark.read.schema(dealt.schema).parquet(write_snapshot(dealt, ws, name, run_id))


def within(group: str, order: list[str]) -> WindowSpec:
    """A group's rows of one range, in order."""
    return Window.partitionBy(group, RANGE).orderBy(*order)


def carried(rows: DataFrame, group: str, summary: dict[str, Column], carry: dict[str, Column], backwards: bool = False) -> DataFrame:
    """Add the columns ``carry``, computed from the summaries of a group's earlier ranges.

    ``summary`` are aggregates over a group's rows of one range, and ``carry`` aggregates over
    those of all ranges before it, or after it if ``backwards``, nearest last.  There is one
    summary for each group, and one more for each range's end inside a group.
    """
    parts = rows.groupBy(group, RANGE).agg(*[c.alias(name) for name, c in summary.items()])
    others = (Window.partitionBy(group).orderBy(F.desc(RANGE) if backwards else F.asc(RANGE))
              .rowsBetween(Window.unboundedPreceding, -1))
    known = parts.select(group, RANGE, *[c.over(others).alias(name) for name, c in carry.items()])
    return rows.join(known, [group, RANGE])
