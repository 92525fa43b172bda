"""The CRM sync: stage new versions, replace dictionaries, rebuild current
state and export per tenant, for every tenant in one run."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave.functions.convert import ntz
from syncweave import schemas
from syncweave.operators import crm
from syncweave.plans import crm_ingest, snapshots
from syncweave.session import prepare, run_dir
from syncweave.sources import files, registry
from syncweave.sources import pages as landed
from syncweave.sources.ledger import PageLedger
from syncweave.sources.tables import read_table, replace_dictionary

AS_OF = dt.datetime(2025, 1, 1)
FINAL_TABLES = ("fact_deals", "fact_leads", "deals_stage_history", "dim_status", "dim_deals_categories")


def rebuild(deal_log: DataFrame, lead_log: DataFrame, stage_log: DataFrame) -> dict[str, DataFrame]:
    """The three current-state tables from their staging logs."""
    return {
        "fact_deals": snapshots.current_deals(deal_log),
        "fact_leads": snapshots.current_leads(lead_log),
        "deals_stage_history": snapshots.current_stage_history(stage_log),
    }


def publish(tables: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Overwrite each table whole at ``out/<name>`` and return the stored tables."""
    stored = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        stored[name] = df.sparkSession.read.schema(df.schema).parquet(f"{out}/{name}")
    return stored


def tenant_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.groupBy("project_id").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "project_id", "row_count")


TABLE_REBUILD_SQL = f"""
WITH d AS ({snapshots.LATEST_DEALS_SQL}), l AS ({snapshots.LATEST_LEADS_SQL}), s AS ({snapshots.STAGE_HISTORY_DISTINCT_SQL})
SELECT 'fact_deals' AS table_name, project_id, count(*) AS row_count FROM d GROUP BY project_id
UNION ALL SELECT 'fact_leads', project_id, count(*) FROM l GROUP BY project_id
UNION ALL SELECT 'deals_stage_history', project_id, count(*) FROM s GROUP BY project_id
"""


def table_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild fact_deals, fact_leads and deals_stage_history whole and report
    their size per tenant."""
    tables = rebuild(*(read_table(spark, root, n) for n in ("deal_log", "lead_log", "stage_log")))
    stored = publish(tables, run_dir(spark, "table_rebuild"))
    return tenant_sizes(stored)


def export_targets(accounts: DataFrame, default_root: str = registry.DEFAULT_EXPORT_ROOT) -> DataFrame:
    """``target, project_id, folder``: where each tenant's files go. A tenant listed with
    several names or export roots has a folder for each; a missing name adds none."""
    folder = F.concat_ws("/", F.coalesce("export_directory", F.lit(default_root)), "project_name", "project_id")
    found = accounts.select("project_id", folder.alias("folder")).distinct().orderBy("project_id", "folder").collect()
    # One row per tenant, as in the registry.
    return accounts.sparkSession.createDataFrame([(i, *row) for i, row in enumerate(found)], "target int, project_id string, folder string")


def export_tenants(
    tables: dict[str, DataFrame], accounts: DataFrame, out: str,
    default_root: str = registry.DEFAULT_EXPORT_ROOT,
) -> DataFrame:
    """Export each tenant's final tables as ';' CSV files with a header.

    Returns one row per file: ``project_id, table_name, path, row_count``. The file of a
    path lies at ``out`` followed by the path. ``out`` must be new, so that it holds this
    export alone; a tenant without rows in a table has no file for it.

    One write per table covers all tenants, with one writer per file, since a file is
    written from its start to its end. The finished files are then moved to their paths.
    """
    spark = accounts.sparkSession
    targets = export_targets(accounts, default_root)
    folders = {row["target"]: row["folder"] for row in targets.collect()}
    writers, results = int(spark.conf.get("spark.sql.shuffle.partitions")), []
    for name, df in tables.items():
        rows = df.join(targets.drop("folder"), "project_id").select(*df.columns, "target").repartition(writers, "target")
        staged = f"{out}/staged/{name}"
        rows.write.options(**files.WRITE_OPTIONS).option("sep", ";").partitionBy("target").csv(staged)
        files.place_partitions(spark, staged, "target", {str(i): f"{out}{folder}/{name}.csv" for i, folder in folders.items()})
        sizes = df.groupBy("project_id").agg(F.count(F.lit(1)).alias("row_count"))
        results.append(targets.join(sizes, "project_id").select(
            "project_id", F.lit(name).alias("table_name"), F.concat("folder", F.lit(f"/{name}.csv")).alias("path"), "row_count"))
    return reduce(DataFrame.unionByName, results)


def final_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Final CRM tables from the stored logs and dictionaries."""
    prepare(spark)
    tables = rebuild(*(read_table(spark, root, n) for n in ("deal_log", "lead_log", "stage_log")))
    tables["dim_status"] = read_table(spark, root, "status_dict")
    pages = read_table(spark, root, "crm_pages")
    good = landed.one_fetch_per_page(landed.parsed_pages(pages, "dim_deals_categories")).filter("good")
    tables["dim_deals_categories"] = landed.explode_records(good, ["project_id"]).select(
        *crm.conform(F.col("record"), schemas.CATEGORY_COLUMNS, cut_dates=False), "project_id",
        ntz(AS_OF).alias("insert_date"),
    )
    return tables


TENANT_CSV_EXPORT_SQL = f"""
WITH d AS ({snapshots.LATEST_DEALS_SQL}), l AS ({snapshots.LATEST_LEADS_SQL}), h AS ({snapshots.STAGE_HISTORY_DISTINCT_SQL}),
c AS (SELECT * FROM (WITH {crm_ingest.good_records_sql("dim_deals_categories", "$.result.categories", one_fetch=True)}
                     SELECT project_id FROM e)),
n AS (SELECT 'fact_deals' AS table_name, project_id, count(*) AS row_count FROM d GROUP BY project_id
      UNION ALL SELECT 'fact_leads', project_id, count(*) FROM l GROUP BY project_id
      UNION ALL SELECT 'deals_stage_history', project_id, count(*) FROM h GROUP BY project_id
      UNION ALL SELECT 'dim_status', project_id, count(*) FROM status_dict GROUP BY project_id
      UNION ALL SELECT 'dim_deals_categories', project_id, count(*) FROM c GROUP BY project_id),
t AS (SELECT DISTINCT project_id, project_name, coalesce(export_directory, '/exports/default') AS export_root FROM crm_accounts)
SELECT t.project_id, n.table_name, concat_ws('/', t.export_root, t.project_name, t.project_id, n.table_name || '.csv') AS path, n.row_count
FROM t JOIN n ON n.project_id = t.project_id
"""


def tenant_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export each tenant's five final tables as ';' CSV files with a header."""
    out = run_dir(spark, "tenant_csv_export")
    # Materialise the final tables once: range partitioning samples its input
    # and the counts read it again, so exporting from a plan would rebuild it
    # three times.
    stored = publish(final_tables(spark, root), f"{out}/current")
    return export_tenants(stored, read_table(spark, root, "crm_accounts"), f"{out}/export")


@dataclass
class SyncResult:
    staged: dict[str, DataFrame]
    current: dict[str, DataFrame]
    exports: DataFrame
    export_folder: str


def _loading(settings: DataFrame, table: str) -> DataFrame:
    """Tenants that load ``table`` (not named in their exclusions)."""
    return settings.filter(
        ~F.coalesce(F.array_contains("exceptions", F.lit(table)), F.lit(False))
    ).select("project_id")


def sync(spark: SparkSession, root: str, out: str, as_of: dt.datetime = AS_OF, landed_table: str = "crm_pages") -> SyncResult:
    """One CRM sync over landed pages, for every tenant at once.

    1. Stage, stamped ``as_of``, the records of committed windows of each delta table,
       for registered tenants that don't exclude it; keep pages that can't be used.
    2. Replace status and category dictionaries of tenants whose fetch succeeded.
    3. Rebuild current deals, leads and stage history and publish them.
    4. Export every tenant's five tables, excluded ones included.

    ``out`` remembers what was staged and the categories, so the next run with the same
    folder goes on from there and making a run again stages nothing twice.
    """
    prepare(spark)
    accounts = read_table(spark, root, "crm_accounts")
    settings = registry.tenant_settings(accounts)
    pages = read_table(spark, root, landed_table)
    loaded = reduce(DataFrame.unionByName, [
        _loading(settings, table.name).withColumn("table_name", F.lit(table.pages_table)) for table in schemas.TEMPLATE])
    pages = pages.join(loaded, ["project_id", "table_name"], "left_semi").select(*pages.columns)

    ledger = PageLedger(f"{out}/ledger")
    run = f"{as_of:%Y-%m-%dT%H%M%S}"
    ledger.stage(pages, run, as_of)
    staged, logs = {}, []
    for table in schemas.DELTA_TABLES:
        base = read_table(spark, root, table.log_table)
        staged[table.name] = ledger.staged(spark, table)
        logs.append(base.unionByName(staged[table.name]))

    dictionaries = landed.parse_landed(pages.filter(F.col("table_name").isin("dim_status", "dim_deals_categories")))
    crm.quarantine_crm(dictionaries).write.mode("overwrite").parquet(f"{out}/quarantine/{run}")
    status_tenants, status_rows = crm.decode_status_dictionary(dictionaries, as_of)
    current = rebuild(*logs)
    current["dim_status"] = crm.replace_tenants(read_table(spark, root, "status_dict"), status_tenants, status_rows)
    current["dim_deals_categories"] = replace_dictionary(*crm.decode_categories(dictionaries, as_of), f"{out}/categories")
    stored = publish(current, f"{out}/current")
    folder = f"{out}/exports/{uuid.uuid4().hex}"
    return SyncResult(staged, stored, export_tenants(stored, accounts, folder), folder)


_DEAL_COLS = ", ".join(snapshots.DEAL_OUT + ["insert_date"])

CRM_SYNC_SQL = f"""
WITH reg AS (SELECT DISTINCT project_id,
                    list_filter(string_split(replace(coalesce(exception_tables, ''), ' ', ''), ','), lambda x: x <> '') AS ex
             FROM crm_accounts),
t AS (SELECT project_id, list_reduce(list(ex), lambda a, b: list_intersect(a, b)) AS ex FROM reg GROUP BY project_id),
staged AS (SELECT s.* FROM ({crm_ingest.DEAL_PAGE_INGEST_SQL}) s JOIN t ON t.project_id = s.project_id
           WHERE NOT list_contains(t.ex, 'fact_deals')),
versions AS (SELECT {_DEAL_COLS} FROM deal_log UNION ALL SELECT {_DEAL_COLS} FROM staged)
{snapshots.LATEST_DEALS_SQL.replace("FROM deal_log", "FROM versions")}
"""


def crm_sync(spark: SparkSession, root: str) -> DataFrame:
    """Run one CRM sync and return the current deals table after it."""
    result = sync(spark, root, run_dir(spark, "crm_sync"))
    return result.current["fact_deals"]
