"""Watermarks and request windows for incremental loads.

Every operator takes the run clock ``as_of`` as an argument and handles all
tenants or accounts in one plan: account loops become key columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.functions.convert import ntz
from syncweave import schemas

DEFAULT_AD_START = dt.date(2022, 1, 1)
CUTOFF_LAG = dt.timedelta(hours=3)
ACCOUNT_KEY = ["project_name", "source_id", "account_id"]


def crm_watermarks(settings: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Per tenant and delta table: last staged change time, else start date.

    ``settings`` has one row per tenant (``project_id``, ``start_date``);
    ``logs`` maps each delta table name to its staging log. Maxima are
    partial aggregates: one small row per tenant leaves each map task.
    """
    maxima = None
    for table in schemas.DELTA_TABLES:
        log = logs[table.name]
        m = log.groupBy("project_id").agg(F.max(table.delta_column).alias("staged_max")).withColumn(
            "table_name", F.lit(table.name)
        )
        maxima = m if maxima is None else maxima.unionByName(m)
    tables = settings.select("project_id", "start_date").crossJoin(
        F.broadcast(
            settings.sparkSession.createDataFrame(
                [(t.name,) for t in schemas.DELTA_TABLES], "table_name string"
            )
        )
    )
    return tables.join(maxima, ["project_id", "table_name"], "left").select(
        "project_id", "table_name", "staged_max",
        F.coalesce("staged_max", "start_date").alias("watermark"),
    )


def daily_windows(spans: DataFrame, as_of: dt.datetime, start: str = "watermark") -> DataFrame:
    """Split ``[watermark, as_of - 3h]`` into one-day windows anchored at the
    watermark. Neighbours share end points, the last is clipped, and a
    watermark past the cutoff gives one inverted window."""
    cutoff = ntz(as_of - CUTOFF_LAG)
    span_us = F.timestamp_diff("MICROSECOND", F.col(start), cutoff)
    n = F.greatest(F.lit(1), F.ceil(span_us / F.lit(86_400_000_000)).cast("int"))
    return (
        spans.filter(F.col(start).isNotNull())
        .withColumn("window_no", F.explode(F.sequence(F.lit(0), n - 1)))
        .withColumn("window_start", F.timestamp_add("DAY", F.col("window_no"), F.col(start)))
        .withColumn(
            "window_end",
            F.least(F.timestamp_add("DAY", F.col("window_no") + 1, F.col(start)), cutoff),
        )
        .withColumn("window_no", F.col("window_no").cast("int"))
    )


def ads_watermarks(accounts: DataFrame, history: DataFrame, default_start: dt.date = DEFAULT_AD_START) -> DataFrame:
    """Per routed account key: last stored day, else the default start."""
    last = history.groupBy(*ACCOUNT_KEY).agg(F.max("date").alias("last_date"))
    return accounts.join(last, ACCOUNT_KEY, "left").select(
        *accounts.columns,
        "last_date",
        F.coalesce(F.col("last_date"), F.lit(default_start)).alias("start_date"),
        F.col("last_date").isNotNull().alias("has_history"),
    )


def weekly_windows(starts: DataFrame, as_of: dt.date, start: str = "start_date") -> DataFrame:
    """Seven-day ranges ``[d, d + 7]`` for ``d = start, start + 7, ...`` while
    ``d <= as_of``. Neighbours share a day; the last is not clipped; a start
    after ``as_of`` gives none."""
    end = F.lit(as_of)
    return (
        starts.filter(F.col(start) <= end)
        .select(
            "*",
            F.posexplode(F.sequence(F.col(start), end, F.expr("INTERVAL 7 DAYS"))).alias(
                "window_no", "window_start"
            ),
        )
        .withColumn("window_no", F.col("window_no").cast("int"))
        .withColumn("window_end", F.date_add("window_start", 7))
    )


def single_window(starts: DataFrame, as_of: dt.date, start: str = "start_date") -> DataFrame:
    """One range ``[start, as_of]``; none when the start is after ``as_of``."""
    return starts.filter(F.col(start) <= F.lit(as_of)).select(
        "*", F.lit(0).alias("window_no"), F.col(start).alias("window_start"),
        F.lit(as_of).alias("window_end"),
    )


def trim_last_day(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Remove each given account's rows on its latest stored day.

    Rows of other accounts, and other days, pass through with repeats. The
    per-account maxima are one row per account (an aggregate, partial on
    the map side); the anti-join is broadcast or split by AQE when an
    account is hot.
    """
    last = (
        history.join(accounts.select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY, "left_semi")
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max("date").alias("date"))
    )
    return history.join(last, [*ACCOUNT_KEY, "date"], "left_anti").select(*history.columns)


def delta_range_filter(rows: DataFrame, bounds: DataFrame, field: str, keys: list[str],
                       lower: str = "window_start", upper: str | None = "window_end") -> DataFrame:
    """Rows whose ``field`` lies in their scope's range, both ends inclusive; without
    ``upper``, from its start on.

    ``bounds`` holds one range per scope (tenant, or tenant and table); it is
    registry-sized, so the join is left to the planner's size check. Its outermost ends are
    read first and become a plain filter, by which a scan skips files of other times.
    """
    ends = bounds.agg(F.min(lower), F.max(upper or lower)).first()
    first, last = (ntz(end) if isinstance(end, dt.datetime) else F.lit(end) for end in ends)
    value, start = F.col(field), F.col("_lo")
    rows = rows.filter(value.between(first, last) if upper else value >= first)
    b = bounds.select(*keys, F.col(lower).alias("_lo"), F.col(upper or lower).alias("_hi"))
    return rows.join(b, keys).filter(value.between(start, F.col("_hi")) if upper else value >= start).drop("_lo", "_hi")


def delta_order(rows: DataFrame, delta_column: str) -> DataFrame:
    """Order staged rows by tenant, change time and id within each task, as the
    API returns them; Parquet files then carry tight min/max statistics for
    tenant and time filters."""
    return rows.sortWithinPartitions("project_id", delta_column, "id")
