"""What each CRM tenant still needs: registry, watermarks, windows and the
request parameters of the list calls."""

from __future__ import annotations

import datetime as dt
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave import schemas
from syncweave.operators import incremental
from syncweave.sources import registry
from syncweave.session import run_dir
from syncweave.sources.tables import read_table

AS_OF = dt.datetime(2025, 1, 1)


def _logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t.name: read_table(spark, root, t.log_table) for t in schemas.DELTA_TABLES}


ACCOUNT_REGISTRY_SQL = """
SELECT project_id, regexp_replace(project_name, '^\\s+|\\s+$', '', 'g') AS project_name, url, account_id, start_date,
       list_filter(string_split(replace(coalesce(exception_tables, ''), ' ', ''), ','), lambda x: x <> '') AS exceptions,
       coalesce(export_directory, '/exports/default') AS export_root
FROM (SELECT DISTINCT * FROM crm_accounts)
"""


def account_registry(spark: SparkSession, root: str) -> DataFrame:
    """The validated CRM tenant registry. Tenants listed with differing values
    are flagged in a table of their own, written next to the run."""
    reg = registry.crm_registry(read_table(spark, root, "crm_accounts"))
    registry.conflicting_tenants(reg).write.mode("overwrite").parquet(f"{run_dir(spark, 'account_registry')}/conflicts")
    return reg


CRM_WATERMARK_SQL = """
WITH t AS (SELECT project_id, min(start_date) AS start_date FROM crm_accounts GROUP BY project_id),
m AS (SELECT project_id, 'fact_deals' AS table_name, max(date_modify) AS staged_max FROM deal_log GROUP BY project_id
      UNION ALL SELECT project_id, 'fact_leads', max(date_modify) FROM lead_log GROUP BY project_id
      UNION ALL SELECT project_id, 'deals_stage_history', max(created_time) FROM stage_log GROUP BY project_id),
tt AS (SELECT t.project_id, n.table_name, t.start_date FROM t,
       (VALUES ('fact_deals'), ('fact_leads'), ('deals_stage_history')) n(table_name))
SELECT tt.project_id, tt.table_name, m.staged_max, coalesce(m.staged_max, tt.start_date) AS watermark
FROM tt LEFT JOIN m ON m.project_id = tt.project_id AND m.table_name = tt.table_name
"""


def crm_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and delta table: last staged change, else the start date."""
    settings = registry.tenant_settings(read_table(spark, root, "crm_accounts"))
    return incremental.crm_watermarks(settings, _logs(spark, root))


DAILY_WINDOWS_SQL = """
WITH t AS (SELECT project_id, min(start_date) AS start_date FROM crm_accounts GROUP BY project_id),
m AS (SELECT project_id, max(date_modify) AS mx FROM deal_log GROUP BY project_id),
s AS (SELECT t.project_id, coalesce(m.mx, t.start_date) AS wm FROM t LEFT JOIN m USING (project_id)),
c AS (SELECT project_id, wm, TIMESTAMP '2024-12-31 21:00:00' AS cutoff,
             greatest(1, CAST(ceil(epoch_us(TIMESTAMP '2024-12-31 21:00:00' - wm) / 86400000000.0) AS BIGINT)) AS n
      FROM s WHERE wm IS NOT NULL)
SELECT project_id, CAST(k AS INTEGER) AS window_no, wm + k * INTERVAL 1 DAY AS window_start,
       least(wm + (k + 1) * INTERVAL 1 DAY, cutoff) AS window_end
FROM c, range(0, n) r(k)
"""


def daily_windows(spark: SparkSession, root: str) -> DataFrame:
    """One-day deal windows per tenant from its watermark to the cutoff."""
    settings = registry.tenant_settings(read_table(spark, root, "crm_accounts"))
    wm = incremental.crm_watermarks(settings, _logs(spark, root)).filter(F.col("table_name") == "fact_deals")
    return incremental.daily_windows(wm, AS_OF).select("project_id", "window_no", "window_start", "window_end")


def request_plan(accounts: DataFrame, logs: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Template tables each tenant still loads, with their daily windows.

    Dictionaries get one request; delta tables one per window from the
    watermark. Excluded tables are skipped.
    """
    settings = registry.tenant_settings(accounts)
    spark = accounts.sparkSession
    template = spark.createDataFrame(
        [(t.name, t.kind) for t in schemas.TEMPLATE], "table_name string, kind string"
    )
    wanted = settings.crossJoin(F.broadcast(template)).filter(
        ~F.coalesce(F.array_contains("exceptions", F.col("table_name")), F.lit(False))
    )
    wm = incremental.crm_watermarks(settings, logs).select("project_id", "table_name", "watermark")
    delta = incremental.daily_windows(
        wanted.filter(F.col("kind") == "delta").join(wm, ["project_id", "table_name"]), as_of
    ).select("project_id", "table_name", "kind", "window_no", "window_start", "window_end")
    dicts = wanted.filter(F.col("kind") == "dictionary").select(
        "project_id", "table_name", "kind", F.lit(0).alias("window_no"),
        F.lit(None).cast("timestamp_ntz").alias("window_start"),
        F.lit(None).cast("timestamp_ntz").alias("window_end"),
    )
    return delta.unionByName(dicts)


CRM_REQUEST_PLAN_SQL = """
WITH reg AS (SELECT DISTINCT project_id, start_date,
                    list_filter(string_split(replace(coalesce(exception_tables, ''), ' ', ''), ','), lambda x: x <> '') AS ex
             FROM crm_accounts),
t AS (SELECT project_id, min(start_date) AS start_date,
             list_reduce(list(ex), lambda a, b: list_intersect(a, b)) AS ex FROM reg GROUP BY project_id),
tpl(table_name, kind) AS (VALUES ('fact_deals', 'delta'), ('fact_leads', 'delta'), ('deals_stage_history', 'delta'),
                                 ('dim_status', 'dictionary'), ('dim_deals_categories', 'dictionary')),
w AS (SELECT t.project_id, tpl.table_name, tpl.kind, t.start_date FROM t, tpl WHERE NOT list_contains(t.ex, tpl.table_name)),
m AS (SELECT project_id, 'fact_deals' AS table_name, max(date_modify) AS mx FROM deal_log GROUP BY project_id
      UNION ALL SELECT project_id, 'fact_leads', max(date_modify) FROM lead_log GROUP BY project_id
      UNION ALL SELECT project_id, 'deals_stage_history', max(created_time) FROM stage_log GROUP BY project_id),
d AS (SELECT w.project_id, w.table_name, coalesce(m.mx, w.start_date) AS wm FROM w LEFT JOIN m USING (project_id, table_name)
      WHERE w.kind = 'delta'),
c AS (SELECT *, greatest(1, CAST(ceil(epoch_us(TIMESTAMP '2024-12-31 21:00:00' - wm) / 86400000000.0) AS BIGINT)) AS n
      FROM d WHERE wm IS NOT NULL)
SELECT project_id, table_name, 'delta' AS kind, CAST(k AS INTEGER) AS window_no, wm + k * INTERVAL 1 DAY AS window_start,
       least(wm + (k + 1) * INTERVAL 1 DAY, TIMESTAMP '2024-12-31 21:00:00') AS window_end
FROM c, range(0, n) r(k)
UNION ALL
SELECT project_id, table_name, 'dictionary', 0, NULL, NULL FROM w WHERE kind = 'dictionary'
"""


def crm_request_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which CRM tables each tenant still needs, and the windows to request."""
    return request_plan(read_table(spark, root, "crm_accounts"), _logs(spark, root), AS_OF)


def list_parameters(plan: DataFrame) -> DataFrame:
    """Filter and order parameters of each planned list call."""
    tables = (*schemas.TEMPLATE, schemas.LEADS_STAGE_HISTORY)

    def by_table(attribute: str) -> Column:
        pairs = [(F.lit(t.name), F.lit(getattr(t, attribute))) for t in tables if getattr(t, attribute)]
        return F.try_element_at(F.create_map(*chain.from_iterable(pairs)), F.col("table_name"))

    field, entity_type = by_table("delta_field"), by_table("entity_type_id")
    fmt = "yyyy-MM-dd HH:mm:ss"
    delta_params = F.map_from_arrays(
        F.array(
            F.concat(F.lit("filter[>="), field, F.lit("]")), F.concat(F.lit("filter[<="), field, F.lit("]")),
            F.concat(F.lit("order["), field, F.lit("]")), F.lit("order[ID]"),
        ),
        F.array(
            F.date_format("window_start", fmt), F.date_format("window_end", fmt), F.lit("ASC"), F.lit("ASC"),
        ),
    )
    empty = F.create_map().cast("map<string,string>")
    entity = F.when(entity_type.isNotNull(), F.create_map(F.lit("entityTypeId"), entity_type)).otherwise(empty)
    params = F.map_concat(F.when(F.col("kind") == "delta", delta_params).otherwise(empty), entity)
    return plan.select(
        "project_id", "table_name", "window_no",
        by_table("api_method").alias("api_method"), params.alias("params"),
    )


def request_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Parameters of every planned CRM list call."""
    return list_parameters(crm_request_plan(spark, root))
