"""Requests judged by their landed pages: what is complete, and what may be staged.

A request is a chain of pages. Pages may land in any order, more than once and in
several runs; of each page, the latest good fetch counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncweave.functions.convert import ntz
from syncweave.sources.pages import REQUEST_KEY, parse_fetches

SCOPE = ["project_id", "table_name"]
_LAST = dt.datetime(9999, 12, 31)


def fetched_pages(pages: DataFrame) -> DataFrame:
    """Every fetch decoded once (:func:`parse_fetches`), with the offset of the next
    page as ``next`` (NULL on a last page)."""
    return parse_fetches(pages.withColumn("next", F.get_json_object("body", "$.next")))


def counted_pages(fetches: DataFrame, *columns: str) -> DataFrame:
    """One row per page: its window, ``landed_at``, whether any fetch was ``good``, and
    ``columns`` of the fetch that counts."""
    order = F.struct("good", "fetched_at", F.bitwise_not("_tie"))
    # All pages of a request meet in one task, which serves every later step too.
    return fetches.repartition(*REQUEST_KEY).groupBy(*REQUEST_KEY, "page_no").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"),
        F.max("fetched_at").alias("landed_at"), F.bool_or("good").alias("good"),
        F.max_by(F.struct(*columns), order).alias("_counted"),
    ).select("*", "_counted.*").drop("_counted")


def finished_requests(pages: DataFrame) -> DataFrame:
    """One row per request of :func:`counted_pages` (with ``next``): its window and
    ``request_good``, which holds if pages 0 to n are there, all good, and only the last
    announces no other."""
    whole = (F.min("page_no") == 0) & (F.max("page_no") == F.count(F.lit(1)) - 1)
    return pages.groupBy(*REQUEST_KEY).agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"),
        F.max("landed_at").alias("landed_at"),
        (whole & F.bool_and("good") & F.max_by(F.col("next").isNull(), "page_no")).alias("request_good"),
    )


def committed_requests(requests: DataFrame, done: DataFrame | None = None, patience: dt.timedelta | None = None) -> DataFrame:
    """Good requests whose window starts before that of their tenant's and table's
    earliest failed one. A request without a window comes last.

    With ``patience``, windows may still be on their way: one that doesn't continue the
    windows before it is held back, with all later ones, until pages fetched that much
    later have landed. Requests in ``done`` no longer wait.
    """
    start = F.coalesce("window_start", ntz(_LAST))
    limits = [F.min(F.when(~F.col("request_good"), start)).alias("_failed")]
    if patience is not None:
        newest = requests.agg(F.max("landed_at")).first()[0]
        if newest is None:
            return requests
        before = Window.partitionBy(*SCOPE).orderBy(start, "request_id").rowsBetween(Window.unboundedPreceding, -1)
        reached = F.max("window_end").over(before)
        requests = requests.withColumn("_waits", (F.coalesce(start > reached, F.lit(True))) & (F.col("landed_at") > ntz(newest - patience)))
        if done is not None:
            requests = requests.join(done.select(*REQUEST_KEY, F.lit(True).alias("_done")), REQUEST_KEY, "left")
            requests = requests.withColumn("_waits", F.col("_waits") & F.col("_done").isNull()).drop("_done")
        limits.append(F.min(F.when(F.col("_waits"), start)).alias("_held"))
    found = requests.join(requests.groupBy(*SCOPE).agg(*limits), SCOPE).where("request_good")
    for limit in ("_failed", "_held")[:len(limits)]:
        found = found.where(F.col(limit).isNull() | (start < F.col(limit)))
    return found.drop("_failed", "_held", "_waits")
