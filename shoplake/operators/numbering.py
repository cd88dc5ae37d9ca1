"""Exact 1-based positions within groups, without funnelling a group into one task.

A ``row_number()`` window partitioned by the group sends every row of a group
to one task, and an unpartitioned window sends the whole table to one task.
Here rows are range-partitioned on (group, order), so a hot group is spread
over many tasks; each task numbers its rows locally and a tiny table of
per-(task, group) counts supplies the offset of the rows earlier tasks hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import cut_lineage

_PID = "_pos_pid"
_LOCAL = "_pos_local"


def positions(
    df: DataFrame,
    order: list[Column],
    group: list[str] | None = None,
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position_col``: 1, 2, 3 ... per group in ``order``.

    ``order`` must make rows unique within a group, or ties are numbered in an
    arbitrary (but fixed) way. The range-partitioned, locally numbered rows are
    checkpointed so both passes over them see the same partitioning.
    """
    group = list(group or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + order
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
    )
    # monotonically_increasing_id = (partition index << 33) + row index in the task.
    ranged = ranged.withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    )
    ranged = cut_lineage(ranged)
    per_task = ranged.groupBy(_PID, *group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(_LOCAL).alias("_first")
    )
    before = Window.partitionBy(*[F.col(g) for g in group]).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_task.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    ren = {g: f"_pos_g{i}" for i, g in enumerate(group)}
    offsets = offsets.select(
        F.col(_PID).alias("_opid"), *[F.col(g).alias(ren[g]) for g in group], "_first", "_offset"
    )
    if not group:
        # One row per task: a size bound by construction, so broadcast it.
        offsets = F.broadcast(offsets)
    join_on = [F.col(_PID) == F.col("_opid")] + [F.col(g).eqNullSafe(F.col(ren[g])) for g in group]
    out = ranged.join(offsets, join_on, "inner").withColumn(
        position_col,
        F.col("_offset") + F.col(_LOCAL) - F.col("_first") + 1,
    )
    return out.select(*df.columns, position_col)
