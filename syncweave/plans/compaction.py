"""Compaction of the staging logs, which otherwise grow with every load.

Loads read the last change of each tenant again, so a log fills with copies that differ
in their load time only. One copy with the latest load time serves every job as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncweave import schemas
from syncweave.operators.incremental import delta_order
from syncweave.session import run_dir
from syncweave.sources.tables import read_written


def without_reloads(log: DataFrame) -> DataFrame:
    """Rows that are equal but for ``insert_date`` become one, with the latest of them."""
    values = [c for c in log.columns if c != "insert_date"]
    return log.groupBy(*values).agg(F.max("insert_date").alias("insert_date")).select(*log.columns)


class StagingLog:
    """A log under ``path`` that takes loads and can be replaced whole.

    ``stored`` names the log as it was before, which is read until the first replacement
    and never changed. A replacement is written next to the rows in use and then named by a
    commit of one row, so a job that stops on the way leaves the log as it was. One job
    writes at a time; versions that were replaced stay for readers that had begun.
    """

    def __init__(self, path: str, schema: StructType, stored: str):
        self.path, self.schema, self.stored = path.rstrip("/"), schema, stored

    def _version(self, spark: SparkSession) -> int:
        commits = read_written(spark, f"{self.path}/commits", "version bigint", recursiveFileLookup=True)
        return commits.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def read(self, spark: SparkSession) -> DataFrame:
        version = self._version(spark)
        loads = read_written(spark, f"{self.path}/{version}", self.schema, recursiveFileLookup=True)
        return loads if version else spark.read.schema(self.schema).parquet(self.stored).unionByName(loads)

    def append(self, rows: DataFrame, load: str) -> None:
        """Add the rows of a load; the same load again replaces its rows."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/{self._version(rows.sparkSession)}/{load}")

    def compact(self, spark: SparkSession, changed: str) -> None:
        """Replace the log by its rows without reloads, ordered by tenant and ``changed``
        across files, so that jobs on a tenant or a time skip most of them."""
        version = self._version(spark) + 1
        rows = without_reloads(self.read(spark)).repartitionByRange("project_id", changed, "id")
        delta_order(rows, changed).write.mode("overwrite").parquet(f"{self.path}/{version}/compacted")
        spark.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("overwrite").parquet(f"{self.path}/commits/{version}")


STAGING_COMPACTION_SQL = "\nUNION ALL ".join(f"""
SELECT '{table.pages_table}' AS table_name, project_id, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after
FROM (SELECT * EXCLUDE insert_date, count(*) AS copies FROM {table.log_table} GROUP BY ALL) GROUP BY project_id""" for table in schemas.DELTA_TABLES)


def staging_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the three staging logs; rows per tenant before and after."""
    folder, sizes = run_dir(spark, "staging_compaction"), []
    for table in schemas.DELTA_TABLES:
        log = StagingLog(f"{folder}/{table.log_table}", schemas.schema(table.log_table), f"{root.rstrip('/')}/{table.log_table}.parquet")
        before = log.read(spark).groupBy("project_id").agg(F.count(F.lit(1)).alias("rows_before"))
        log.compact(spark, table.delta_column)
        after = log.read(spark).groupBy("project_id").agg(F.count(F.lit(1)).alias("rows_after"))
        sizes.append(before.join(after, "project_id").select(F.lit(table.pages_table).alias("table_name"), "project_id", "rows_before", "rows_after"))
    return reduce(DataFrame.union, sizes)
