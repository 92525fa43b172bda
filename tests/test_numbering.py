"""Distributed dense numbering equals a window row number, also for a hot group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from syncweave.operators.numbering import dense_numbers


def test_matches_row_number_with_a_hot_group(spark):
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"g{i % 5}", i, i) for i in range(40)]
    df = spark.createDataFrame(rows, "grp string, a int, b int")
    got = dense_numbers(df, ["grp"], ["a", "b"], "n", partitions=7)
    w = Window.partitionBy("grp").orderBy("a", "b")
    expected = df.withColumn("n", (F.row_number().over(w) - 1).cast("bigint"))
    assert sorted(got.select("grp", "a", "b", "n").collect()) == sorted(expected.collect())
    hot_tasks = got.filter("grp = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert hot_tasks > 1


def test_ordered_steps_match_lag_and_row_number(spark):
    from syncweave.operators.numbering import ordered_steps

    rows = [("hot", i, f"s{i % 3}") for i in range(2000)] + [(f"g{i % 7}", i, f"t{i}") for i in range(30)]
    df = spark.createDataFrame(rows, "grp string, t int, v string")
    got = ordered_steps(df, ["grp"], ["t"], "v", "step", "prev", partitions=9)
    w = Window.partitionBy("grp").orderBy("t")
    expected = df.withColumn("step", F.row_number().over(w).cast("int")).withColumn("prev", F.lag("v").over(w))
    assert sorted(got.select("grp", "t", "v", "step", "prev").collect()) == sorted(
        expected.select("grp", "t", "v", "step", "prev").collect())


def test_null_group_keys_form_their_own_group(spark):
    from syncweave.operators.numbering import ordered_steps

    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), ("x", 1, "c")], "grp string, t int, v string")
    got = sorted((r.grp or "", r.step, r.prev) for r in ordered_steps(df, ["grp"], ["t"], "v", "step", "prev", partitions=2).collect())
    assert got == [("", 1, None), ("", 2, "a"), ("x", 1, None)]
