"""A durable record of landed pages and of what was staged from them.

Runs add to one folder and never change what earlier ones wrote:

- ``pages/run=R``: every fetch of the run, decoded once; rejected ones with their body
- ``requests/run=R``: the requests that the run committed
- ``<log>/run=R``: the rows staged from them
- ``commits/R``: one row, written last. Without it the run counts as never made.

A run that stopped anywhere may simply be made again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave import schemas
from syncweave.operators.crm import staging_rows
from syncweave.session import prepare
from syncweave.sources.pages import REQUEST_KEY, one_fetch_per_page
from syncweave.sources.requests import committed_requests, counted_pages, fetched_pages, finished_requests
from syncweave.sources.tables import read_written

_REQUEST = "project_id string, table_name string, request_id bigint"
_WINDOW = "window_start timestamp_ntz, window_end timestamp_ntz"
PAGES = (f"{_REQUEST}, page_no int, status int, fetched_at timestamp_ntz, {_WINDOW}, next string, good boolean, "
         "reason string, body string, _tie bigint, records array<map<string,string>>, run string")
REQUESTS = f"{_REQUEST}, {_WINDOW}, run string"


class PageLedger:
    """Stages the records of ``tables`` exactly once, whatever lands when."""

    def __init__(self, path: str, tables: Sequence[schemas.CrmTable] = schemas.DELTA_TABLES):
        self.path = path.rstrip("/")
        self.tables = tables

    def _runs(self, spark: SparkSession) -> set[str]:
        """Names of committed runs, one short text each."""
        commits = read_written(spark, f"{self.path}/commits", "run string", recursiveFileLookup=True)
        return {row["run"] for row in commits.collect()}

    def _read(self, spark: SparkSession, part: str, schema: str, runs: set[str]) -> DataFrame:
        return read_written(spark, f"{self.path}/{part}", schema).where(F.col("run").isin(*runs))

    def stage(self, pages: DataFrame, run: str, as_of: dt.datetime, patience: dt.timedelta | None = None) -> None:
        """Add landed ``pages`` and stage, stamped ``as_of``, the records of all requests
        that can be committed now and weren't before.

        Making a run again replaces it. ``patience`` is that of :func:`committed_requests`.
        Earlier pages are judged by small columns; their records are read only from runs
        that hold a newly committed request.
        """
        spark = prepare(pages.sparkSession)
        pages = pages.where(F.col("table_name").isin(*[t.pages_table for t in self.tables]))
        columns = [c.split()[0] for c in PAGES.split(", ")[:-1]]
        fetched_pages(pages).select(*columns).write.mode("overwrite").parquet(f"{self.path}/pages/run={run}")

        earlier = self._runs(spark) - {run}
        landed = self._read(spark, "pages", PAGES, earlier | {run})
        done = self._read(spark, "requests", REQUESTS, earlier)
        known = finished_requests(counted_pages(landed, "next"))
        fresh = committed_requests(known, done, patience).join(done, REQUEST_KEY, "left_anti")
        fresh.select(*REQUEST_KEY, "window_start", "window_end").write.mode("overwrite").parquet(f"{self.path}/requests/run={run}")

        fresh = self._read(spark, "requests", REQUESTS, {run}).select(*REQUEST_KEY)
        holding = {r["run"] for r in landed.join(fresh, REQUEST_KEY, "left_semi").select("run").distinct().collect()}
        found = self._read(spark, "pages", PAGES, holding).join(fresh, REQUEST_KEY, "left_semi")
        for table in self.tables:
            chosen = one_fetch_per_page(found.where(F.col("table_name") == table.pages_table))
            staging_rows(chosen, table, as_of).write.mode("overwrite").parquet(f"{self.path}/{table.log_table}/run={run}")
        spark.range(1).select(F.lit(run).alias("run")).write.mode("overwrite").parquet(f"{self.path}/commits/{run}")

    def staged(self, spark: SparkSession, table: schemas.CrmTable, run: str | None = None) -> DataFrame:
        """Rows staged for ``table``, by all runs or by one."""
        runs = self._runs(spark) if run is None else self._runs(spark) & {run}
        log = schemas.schema(table.log_table)
        return self._read(spark, table.log_table, f"{schemas.TABLES[table.log_table]}, run string", runs).select(*log.fieldNames())

    def rejected(self, spark: SparkSession) -> DataFrame:
        """Pages that can't be used, each with its body and the reason."""
        return self._read(spark, "pages", PAGES, self._runs(spark)).where("reason is not null").drop("records", "_tie", "next", "good")

    def commit_points(self, spark: SparkSession) -> DataFrame:
        """Per tenant and table, the end of the last committed window."""
        requests = self._read(spark, "requests", REQUESTS, self._runs(spark))
        return requests.groupBy("project_id", "table_name").agg(F.max("window_end").alias("committed_until"))
