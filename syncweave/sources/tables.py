"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave import schemas


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of one partition folder next to each other, before a write partitioned
    by ``columns``: files then follow the size of the folders, not the number of
    tasks. A large folder is spread over several tasks."""
    return df.hint("rebalance", *columns)


def read_written(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """What jobs have written under ``path`` so far; no rows if none has."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_dictionary(tenants: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """Replace the rows that ``tenants`` (``project_id``) have in the dictionary stored at
    ``path`` by ``rows``, and return the whole dictionary.

    Only the folders of these tenants are written; all others keep their rows. A tenant
    left without rows gets one marked absent, since a folder can't be replaced by nothing.
    """
    rows = rows.withColumn("present", F.lit(True))
    gone = tenants.join(rows, "project_id", "left_anti").withColumn("present", F.lit(False))
    clustered(rows.unionByName(gone, allowMissingColumns=True), "project_id").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("project_id").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).where("present").drop("present")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``.

    The declared schema is passed to the reader so that no type is inferred;
    Parquet's column pruning and filter pushdown still apply.
    """
    return spark.read.schema(schemas.schema(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")
