"""Current-state jobs over the CRM staging logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncweave.functions.convert import ntz
from syncweave import schemas
from syncweave.operators import snapshot
from syncweave.session import run_dir
from syncweave.sources.tables import read_table

DEAL_OUT = [*schemas.names(schemas.DEAL_COLUMNS), "project_id"]
LEAD_OUT = [*schemas.names(schemas.LEAD_COLUMNS), "project_id"]
STAGE_OUT = [*schemas.names(schemas.STAGE_COLUMNS), "project_id"]
UPSERT_SPLIT = dt.datetime(2024, 12, 1)


def current_deals(deal_log: DataFrame) -> DataFrame:
    return snapshot.latest_versions(deal_log, ["project_id", "id"], DEAL_OUT)


def current_leads(lead_log: DataFrame) -> DataFrame:
    return snapshot.latest_versions(lead_log, ["project_id", "id"], LEAD_OUT)


def current_stage_history(stage_log: DataFrame) -> DataFrame:
    return snapshot.distinct_events(stage_log, STAGE_OUT)


LATEST_DEALS_SQL = """
SELECT DISTINCT id, stage_id, opportunity, lead_id, date_create, date_modify, category_id, utm_source, project_id
FROM (SELECT *, rank() OVER (PARTITION BY project_id, id ORDER BY date_modify DESC, insert_date DESC NULLS LAST) AS r
      FROM deal_log WHERE id IS NOT NULL AND date_modify IS NOT NULL)
WHERE r = 1
"""


def latest_deals(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every deal per tenant: its latest staged version."""
    return current_deals(read_table(spark, root, "deal_log"))


LATEST_DEALS_INDEPENDENT_MAX_SQL = """
SELECT DISTINCT d.id, d.stage_id, d.opportunity, d.lead_id, d.date_create, d.date_modify, d.category_id, d.utm_source, d.project_id
FROM deal_log d
JOIN (SELECT id, max(date_modify) AS max_dm, max(insert_date) AS max_ins FROM deal_log GROUP BY id) m
  ON d.id = m.id AND d.date_modify = m.max_dm AND d.insert_date = m.max_ins
"""


def latest_deals_independent_max(spark: SparkSession, root: str) -> DataFrame:
    """Deal snapshot under the strict rule: keyed on the deal id alone across
    tenants, a version survives only if it holds both maxima of its id."""
    return snapshot.latest_versions_independent_max(read_table(spark, root, "deal_log"), ["id"], DEAL_OUT)


LATEST_LEADS_SQL = f"""
SELECT DISTINCT {", ".join(LEAD_OUT)}
FROM (SELECT *, rank() OVER (PARTITION BY project_id, id ORDER BY date_modify DESC, insert_date DESC NULLS LAST) AS r
      FROM lead_log WHERE id IS NOT NULL AND date_modify IS NOT NULL)
WHERE r = 1
"""


def latest_leads(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every lead per tenant: its latest staged version."""
    return current_leads(read_table(spark, root, "lead_log"))


VERSION_MAXIMA_SQL = """
WITH m AS (
  SELECT project_id, id, max(date_modify) AS max_date_modify, max(insert_date) AS max_insert_date, count(*) AS versions
  FROM deal_log WHERE id IS NOT NULL GROUP BY project_id, id)
SELECT m.project_id, m.id, m.max_date_modify, m.max_insert_date, m.versions,
       EXISTS (SELECT 1 FROM deal_log d WHERE d.project_id IS NOT DISTINCT FROM m.project_id AND d.id = m.id
               AND d.date_modify = m.max_date_modify AND d.insert_date = m.max_insert_date) AS consistent
FROM m
"""


def version_maxima(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: greatest modify time, greatest load time, version count and
    whether one version holds both."""
    return snapshot.version_maxima(read_table(spark, root, "deal_log"), ["project_id", "id"])


STAGE_HISTORY_DISTINCT_SQL = f"SELECT DISTINCT {', '.join(STAGE_OUT)} FROM stage_log"


def stage_history_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Current stage history: stage-change events with re-read copies removed."""
    return current_stage_history(read_table(spark, root, "stage_log"))


def deals_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the December loads into the current-state table built from the
    earlier ones, publish it, and return the published table.

    The stored table keeps each row's load time so later merges rank it
    correctly; the merge never rereads the log.
    """
    log = read_table(spark, root, "deal_log")
    split = ntz(UPSERT_SPLIT)
    stored_cols = [*DEAL_OUT, "insert_date"]
    store = run_dir(spark, "deals_upsert")
    current = snapshot.latest_versions(log.filter(F.col("insert_date") < split), ["project_id", "id"], stored_cols)
    current.write.mode("overwrite").parquet(f"{store}/version=0")
    batch = log.filter(F.col("insert_date") >= split)
    stored = spark.read.parquet(f"{store}/version=0")
    merged = snapshot.upsert_latest(stored, batch, ["project_id", "id"], DEAL_OUT)
    merged.write.mode("overwrite").parquet(f"{store}/version=1")
    return spark.read.parquet(f"{store}/version=1").select(*DEAL_OUT)


DEAL_STAGE_TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT id, type_id, owner_id, created_time, category_id, stage_semantic_id, stage_id, project_id
           FROM stage_log WHERE created_time IS NOT NULL)
SELECT project_id, owner_id, id, created_time, stage_id,
       lag(stage_id) OVER w AS from_stage_id, CAST(row_number() OVER w AS INTEGER) AS step
FROM e
WINDOW w AS (PARTITION BY project_id, owner_id ORDER BY created_time, id NULLS FIRST, type_id NULLS FIRST,
             category_id NULLS FIRST, stage_semantic_id NULLS FIRST, stage_id NULLS FIRST)
"""


def deal_stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Each deal's stage path: every distinct stage event with the stage it came from."""
    return snapshot.stage_transitions(current_stage_history(read_table(spark, root, "stage_log")))


DEALS_WITH_STAGE_NAMES_SQL = f"""
WITH d AS ({LATEST_DEALS_SQL}),
s AS (SELECT project_id, entity_id, status_id, name,
             row_number() OVER (PARTITION BY project_id, entity_id, status_id ORDER BY insert_date DESC NULLS LAST, id ASC NULLS LAST) AS rn
      FROM status_dict)
SELECT d.*, s.name AS stage_name
FROM d LEFT JOIN s ON s.rn = 1 AND s.project_id = d.project_id AND s.status_id = d.stage_id
  AND s.entity_id = CASE WHEN d.category_id IS NULL OR d.category_id = '0' THEN 'DEAL_STAGE' ELSE 'DEAL_STAGE_' || d.category_id END
"""


def deals_with_stage_names(spark: SparkSession, root: str) -> DataFrame:
    """Current deals with the readable name of their stage."""
    deals = current_deals(read_table(spark, root, "deal_log"))
    return snapshot.stage_names(deals, read_table(spark, root, "status_dict"))


DEALS_WITH_LEADS_SQL = f"""
WITH d AS ({LATEST_DEALS_SQL}), l AS ({LATEST_LEADS_SQL})
SELECT d.id, d.project_id, d.stage_id, d.opportunity, d.utm_source, d.lead_id,
       l.status_id AS lead_status_id, l.utm_source AS lead_utm_source, l.date_create AS lead_date_create
FROM d LEFT JOIN l ON l.project_id = d.project_id AND l.id = d.lead_id
"""


def deals_with_leads(spark: SparkSession, root: str) -> DataFrame:
    """Current deals joined to the current state of their source lead."""
    deals = current_deals(read_table(spark, root, "deal_log"))
    leads = current_leads(read_table(spark, root, "lead_log"))
    return snapshot.with_source_leads(deals, leads)


APPROX_TOLERANCE = 0.01


def approx_distinct_deals(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: rows, an estimate of distinct deals (HyperLogLog++ with 1%
    relative standard deviation) and its share of all rows. One aggregation
    pass with map-side sketches; the total is one row, broadcast to the
    per-tenant rows."""
    log = read_table(spark, root, "deal_log").select("project_id", "id")
    per = log.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", APPROX_TOLERANCE).cast("double").alias("est_deals"),
    )
    total = per.agg(F.sum("rows").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "project_id", "rows", "est_deals", (F.col("rows") / F.col("_total")).alias("share")
    )


def snapshot_history(log: DataFrame) -> DataFrame:
    """Slowly changing history of the deal snapshot under daily loads.

    Daily loads (by calendar day of the load time) merge in order. The merge
    is associative, so the snapshot after day D holds, per deal, the latest
    versions among loads up to D. The history keeps, per deal, each day on
    which that set changed (``load_day``) and the next such day
    (``valid_until``, NULL while current).
    """
    log = log.filter(F.col("id").isNotNull() & F.col("date_modify").isNotNull())
    keys = ["project_id", "id"]
    per_day = snapshot.latest_versions(
        log.withColumn("load_day", F.to_date("insert_date")), [*keys, "load_day"],
        [*DEAL_OUT, "insert_date", "load_day"],
    )
    best = per_day.groupBy(*keys, "load_day").agg(F.max(F.struct("date_modify", "insert_date")).alias("best"))
    w = Window.partitionBy(*keys).orderBy("load_day")
    changes = (
        best.withColumn("prev_best", F.max("best").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.col("prev_best").isNull() | (F.col("best") > F.col("prev_best")))
        .withColumn("valid_until", F.lead("load_day").over(w))
        .select(*keys, "load_day", "valid_until")
    )
    return per_day.join(changes, [*keys, "load_day"])


def snapshot_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The deal snapshot after the loads of ``day``: rows valid on that day."""
    valid = (F.col("load_day") <= F.lit(day)) & (F.col("valid_until").isNull() | (F.col("valid_until") > F.lit(day)))
    return history.filter(valid).select(*DEAL_OUT).distinct()


def _stored_history(spark: SparkSession, root: str, job: str) -> DataFrame:
    history = snapshot_history(read_table(spark, root, "deal_log"))
    out = run_dir(spark, job)
    # Ordered by deal within each file rather than split into a folder per
    # day, which would write a small file per day and task.
    history.sortWithinPartitions("project_id", "id", "load_day").write.mode("overwrite").parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def deal_snapshot_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the deal snapshot as daily incremental runs would.

    Every day's snapshot is kept as the slowly changing history written by
    :func:`snapshot_history`; the final snapshot is the rows still valid.
    """
    stored = _stored_history(spark, root, "deal_snapshot_replay")
    return stored.filter(F.col("valid_until").isNull()).select(*DEAL_OUT).distinct()


HISTORY_DAY = dt.date(2024, 12, 1)

DEAL_HISTORY_AS_OF_SQL = LATEST_DEALS_SQL.replace(
    "WHERE id IS NOT NULL AND date_modify IS NOT NULL",
    "WHERE id IS NOT NULL AND date_modify IS NOT NULL AND CAST(insert_date AS DATE) <= DATE '2024-12-01'",
)


def deal_history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The deal snapshot as it stood after the loads of 2024-12-01, read from
    the snapshot history (point-in-time reporting without a rebuild)."""
    return snapshot_as_of(_stored_history(spark, root, "deal_history_as_of"), HISTORY_DAY)
