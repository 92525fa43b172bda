"""Dense row numbers within groups without sorting a group in one task.

A window ``row_number()`` over a group sorts the whole group in one task,
so one group holding a third of the rows would serialise the job. Here the
rows are range-partitioned on (group, order) instead, so a large group
spreads over many tasks; each task's position of a row is read from
``monotonically_increasing_id`` (which counts rows in partition order), and
a small table tells how many rows of a partition's first group lie in earlier
partitions. That table has one row per partition, so it is broadcast safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncweave.session import cut_lineage


def _place(df: DataFrame, keys: Sequence, partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``keys``; tag each row with its partition
    and position. Positions must come from one fixed layout, so the sorted
    rows are materialised in the shared checkpoint folder."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        spark,
    )


def _numbered(placed: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    # A group is numbered inside each partition; only a partition's first group can
    # go on from earlier ones, so one row per partition tells how far it had come.
    key = F.struct(*[F.col(g) for g in groups]) if groups else F.struct(F.lit(0))
    blocks = placed.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    ends = blocks.groupBy("_pid").agg(
        F.min_by(key, "_first").alias("_starts"), F.max_by(F.struct(key.alias("k"), F.col("_n").alias("n")), "_first").alias("_ends"))
    later, earlier = ends.select("_pid", "_starts"), ends.select(F.col("_pid").alias("_before"), "_ends")
    carried = (later.join(earlier, F.col("_starts").eqNullSafe(F.col("_ends.k")) & (F.col("_before") < F.col("_pid")))
               .groupBy(F.col("_pid").alias("_o_pid"), "_starts").agg(F.sum("_ends.n").alias("_offset")))
    inside = Window.partitionBy("_pid", *groups).orderBy("_pos")
    return (
        placed.withColumn(name, F.row_number().over(inside) - 1)
        .join(F.broadcast(carried), (F.col("_pid") == F.col("_o_pid")) & key.eqNullSafe(F.col("_starts")), "left")
        .withColumn(name, (F.col(name) + F.coalesce("_offset", F.lit(0))).cast("bigint"))
        .drop("_o_pid", "_starts", "_offset")
    )


def dense_numbers(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "row_no",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row within its group in
    ``order`` (which must be a total order within the group)."""
    placed = _place(df, [*groups, *order], partitions)
    return _numbered(placed, groups, name).drop("_pid", "_pos")


def ordered_steps(df: DataFrame, groups: Sequence[str], order: Sequence, value: str,
                  step: str = "step", previous: str = "previous", partitions: int | None = None) -> DataFrame:
    """Add ``step`` (1-based position within the group) and ``previous``
    (``value`` of the preceding row of the same group, NULL for the first).

    The previous row is found inside each range partition with a window over
    the partition id (partitions are balanced by the range sampling, so this
    shuffle has no hot task); a partition's first row looks at the last row
    of the nearest non-empty partition before it, from a table with one row
    per partition.
    """
    placed = _place(df, [*groups, *order], partitions)
    numbered = _numbered(placed, groups, "_n")
    key = F.struct(*[F.col(g) for g in groups])
    inside = Window.partitionBy("_pid").orderBy("_pos")
    with_lag = (
        numbered.withColumn("_key", key)
        .withColumn("_prev_key", F.lag("_key").over(inside))
        .withColumn("_prev_val", F.lag(value).over(inside))
    )
    ends = placed.groupBy("_pid").agg(F.max_by(F.struct(key.alias("k"), F.col(value).alias("v")), "_pos").alias("_last"))
    ends = ends.withColumn("_before", F.lag("_last").over(Window.orderBy("_pid"))).select("_pid", "_before")
    joined = with_lag.join(F.broadcast(ends), "_pid", "left")
    prev = (
        F.when(F.col("_prev_key").isNotNull(),
               F.when(F.col("_prev_key").eqNullSafe(F.col("_key")), F.col("_prev_val")))
        .when(F.col("_before.k").eqNullSafe(F.col("_key")), F.col("_before.v"))
    )
    return (
        joined.withColumn(previous, prev)
        .withColumn(step, (F.col("_n") + 1).cast("int"))
        .drop("_pid", "_pos", "_n", "_key", "_prev_key", "_prev_val", "_before")
    )
