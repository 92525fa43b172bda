"""Jobs over landed CRM pages: decoding, committing, staging, dictionaries,
tasks and custom fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncweave import schemas
from syncweave.operators import crm, reshape
from syncweave.operators.ads import ad_page_rejections
from syncweave.functions.records import is_date_like
from syncweave.operators.incremental import delta_order
from syncweave.sources import pages as landed
from syncweave.sources.tables import clustered, read_table
from syncweave.session import prepare, run_dir

AS_OF = dt.datetime(2025, 1, 1)
PAGE_KEY = ["request_id", "page_no", "fetched_at", "pos"]


def _pages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "crm_pages")


def append_staging(rows: DataFrame, log_path: str) -> DataFrame:
    """Append staged rows to a staging log (Parquet, partitioned by tenant) and
    return the log as stored. Empty input appends no data file."""
    clustered(rows, "project_id").write.mode("append").partitionBy("project_id").parquet(log_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(log_path).select(*rows.columns)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected pages, raw bodies included, for inspection."""
    rejected.write.mode("append").partitionBy("reason").parquet(path)


def crm_page_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every usable CRM list page, with its raw keys and values."""
    return crm.raw_page_records(_pages(spark, root))


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Deal records projected onto the deal columns, keys matched ignoring case,
    values still text."""
    recs = crm.page_records(_pages(spark, root), "fact_deals_tmp")
    return recs.select(
        *PAGE_KEY, *crm.conform(F.col("record"), schemas.DEAL_COLUMNS, cut_dates=False, typed=False)
    )


def truncate_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Date-like string fields of raw deal records cut to 19 characters."""
    return crm.date_fields(_pages(spark, root))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Task-history times (day-first) parsed into timestamps."""
    from syncweave.functions.convert import to_timestamp_day_first
    from syncweave.functions.records import get

    recs = crm.page_records(_pages(spark, root), "tasks_history_tmp")
    raw = get(F.col("record"), "createdDate")
    return recs.select(*PAGE_KEY, raw.alias("raw"), to_timestamp_day_first(raw).alias("created_date"))


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Raw deal values that do not convert to their column type."""
    return crm.conversion_failures(_pages(spark, root))


_CRM_LIST_PATH = ("CASE WHEN table_name = 'deals_stage_history_tmp' THEN '$.result.items' "
                  "WHEN table_name = 'dim_deals_categories' THEN '$.result.categories' ELSE '$.result' END")

PAGE_QUARANTINE_SQL = f"""
SELECT 'crm' AS source, request_id, page_no, fetched_at, status,
       CASE WHEN status <> 200 THEN 'status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable'
            WHEN table_name = 'custom_fields' THEN
                 CASE WHEN coalesce(json_type(body, '$.result'), '') = 'OBJECT' THEN NULL ELSE 'no_records' END
            WHEN coalesce(json_type(body, {_CRM_LIST_PATH}), '') <> 'ARRAY' THEN 'no_records' END AS reason
FROM crm_pages
WHERE status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
   OR (table_name = 'custom_fields' AND coalesce(json_type(body, '$.result'), '') <> 'OBJECT')
   OR (table_name <> 'custom_fields' AND coalesce(json_type(body, {_CRM_LIST_PATH}), '') <> 'ARRAY')
UNION ALL
SELECT 'ads', request_id, page_no, fetched_at, status, reason FROM (
  SELECT request_id, page_no, fetched_at, status,
         CASE WHEN status <> 200 THEN 'status'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'unparseable'
                WHEN platform NOT IN ('meta', 'google') THEN 'no_records'
              WHEN coalesce(json_type(body, CASE WHEN platform = 'meta' THEN '$.data' ELSE '$.results' END), '') <> 'ARRAY'
                   THEN 'no_records'
              WHEN json_array_length(body, CASE WHEN platform = 'meta' THEN '$.data' ELSE '$.results' END) = 0
                   THEN 'empty' END AS reason
  FROM ad_pages)
WHERE reason IS NOT NULL
"""


def page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed CRM and ad page that cannot be used, with the reason.

    The rejected pages, bodies included, are also kept in a quarantine table.
    """
    prepare(spark)
    cols = ["source", "request_id", "page_no", "fetched_at", "status", "reason"]
    crm_bad = crm.quarantine_crm(read_table(spark, root, "crm_pages")).withColumn("source", F.lit("crm"))
    ads_bad = ad_page_rejections(read_table(spark, root, "ad_pages")).withColumn("source", F.lit("ads"))
    out = run_dir(spark, "page_quarantine")
    write_quarantine(crm_bad.select(*cols, "body"), f"{out}/crm")
    write_quarantine(ads_bad.select(*cols, "body"), f"{out}/ads")
    schema = crm_bad.select(*cols, "body").schema
    stored = [spark.read.schema(schema).parquet(f"{out}/{part}").select(*cols) for part in ("crm", "ads")]
    return stored[0].unionByName(stored[1])


PAGE_DEDUP_SQL = """
SELECT project_id, table_name, api_method, request_id, task_id, window_start, window_end, page_no, status, fetched_at, body
FROM (SELECT *, row_number() OVER (PARTITION BY request_id, page_no
                                   ORDER BY (status = 200) DESC, fetched_at DESC, body ASC NULLS LAST,
                                            project_id ASC NULLS LAST, table_name ASC NULLS LAST) AS rn
      FROM crm_pages)
WHERE rn = 1
"""


def page_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One landed copy of each CRM page: a status-200 fetch if any, then the
    latest, then the smallest body."""
    pages = _pages(spark, root).withColumn("_ok", F.col("status") == 200)
    return landed.one_fetch_per_page(pages, "_ok", ["request_id", "page_no"]).drop("_ok")


def unknown_fields(spark: SparkSession, root: str) -> DataFrame:
    """Record fields the API sent that no column takes, per tenant and table."""
    return crm.unknown_fields(_pages(spark, root))


CRM_COMMIT_POINT_SQL = f"""
WITH p AS (
  SELECT project_id, table_name, request_id, page_no, window_start, window_end,
         status = 200 AND CASE WHEN json_valid(body) THEN coalesce(json_type(body, {_CRM_LIST_PATH}), '') = 'ARRAY'
                               ELSE false END AS ok
  FROM crm_pages WHERE table_name IN ('fact_deals_tmp', 'fact_leads_tmp', 'deals_stage_history_tmp')),
pg AS (SELECT project_id, table_name, request_id, page_no, min(window_start) AS ws, max(window_end) AS we, bool_or(ok) AS ok
       FROM p GROUP BY ALL),
r AS (SELECT project_id, table_name, request_id, min(ws) AS ws, max(we) AS we, bool_and(ok) AS good FROM pg GROUP BY ALL),
f AS (SELECT project_id, table_name, min(ws) FILTER (WHERE NOT good) AS ff FROM r GROUP BY ALL)
SELECT r.project_id, r.table_name,
       max(r.we) FILTER (WHERE r.good AND (f.ff IS NULL OR r.ws < f.ff)) AS committed_until,
       any_value(f.ff) AS first_failed_start,
       count(*) FILTER (WHERE r.good) AS good_windows, count(*) FILTER (WHERE NOT r.good) AS failed_windows
FROM r JOIN f ON f.project_id IS NOT DISTINCT FROM r.project_id AND f.table_name = r.table_name
GROUP BY r.project_id, r.table_name
"""


def crm_commit_point(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and delta table: how far landed pages can be committed."""
    return landed.crm_commit_point(_pages(spark, root))


_SQL_TYPES = {
    "bigint": "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END",
    "decimal(18,2)": "CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]{{0,2}})?|[.][0-9]{{1,2}})') "
                     "THEN TRY_CAST({v} AS DECIMAL(18, 2)) END",
    "timestamp_ntz": "CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                     "THEN TRY_CAST({v} AS TIMESTAMP) END",
    "string": "{v}",
}


def _field_sql(name: str, dtype: str) -> str:
    """The record value of ``name`` (key matched ignoring case, last match), typed."""
    key = f"list_filter(json_keys(el), lambda k: lower(k) = '{name}')[-1]"
    raw = f"json_extract_string(el, '$.\"' || {key} || '\"')"
    if is_date_like(name):
        raw = f"left({raw}, 19)"
    return f"{_SQL_TYPES[dtype].format(v=raw)} AS {name}"


def committed_records_sql(table: schemas.CrmTable) -> str:
    """CTEs ending in ``e(project_id, el)``: record objects of committed pages."""
    path = "$." + ".".join(table.record_path)
    return f"""
pg AS (SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN coalesce(json_type(body, '{path}'), '') = 'ARRAY'
                                       ELSE false END AS ok
       FROM crm_pages WHERE table_name = '{table.pages_table}'),
ch AS (SELECT * FROM pg QUALIFY row_number() OVER (PARTITION BY project_id, table_name, request_id, page_no
                                                    ORDER BY ok DESC, fetched_at DESC, body ASC NULLS LAST) = 1),
rq AS (SELECT project_id, table_name, request_id, min(window_start) AS ws, bool_and(ok) AS good FROM ch GROUP BY ALL),
ff AS (SELECT project_id, table_name, min(ws) FILTER (WHERE NOT good) AS ff FROM rq GROUP BY ALL),
cm AS (SELECT rq.* FROM rq JOIN ff ON ff.project_id IS NOT DISTINCT FROM rq.project_id AND ff.table_name = rq.table_name
       WHERE good AND (ff IS NULL OR ws < ff)),
cp AS (SELECT ch.* FROM ch JOIN cm ON cm.project_id IS NOT DISTINCT FROM ch.project_id AND cm.table_name = ch.table_name
       AND cm.request_id = ch.request_id),
e0 AS (SELECT cp.project_id, json_extract(body, '{path}[' || i || ']') AS el
       FROM cp, range(CAST(json_array_length(body, '{path}') AS BIGINT)) r(i)),
e AS (SELECT * FROM e0 WHERE json_type(el) = 'OBJECT')"""


def ingest_sql(table: schemas.CrmTable) -> str:
    cols = ", ".join(_field_sql(n, t) for n, t in table.columns)
    stamp = "TIMESTAMP '2025-01-01 00:00:00' AS insert_date"
    tail = f"{stamp}, project_id" if table is schemas.DEALS_STAGE_HISTORY else f"project_id, {stamp}"
    return f"WITH {committed_records_sql(table)}\nSELECT {cols}, {tail} FROM e"


DEAL_PAGE_INGEST_SQL = ingest_sql(schemas.FACT_DEALS)
LEAD_PAGE_INGEST_SQL = ingest_sql(schemas.FACT_LEADS)
STAGE_HISTORY_PAGE_INGEST_SQL = ingest_sql(schemas.DEALS_STAGE_HISTORY)


def _ingest_job(spark: SparkSession, root: str, table: schemas.CrmTable, job: str) -> DataFrame:
    pages = _pages(spark, root)
    rows = delta_order(crm.ingest(pages, table, AS_OF), table.delta_column)
    out = run_dir(spark, job)
    rejected = crm.quarantine_crm(pages.filter(F.col("table_name") == table.pages_table))
    write_quarantine(rejected, f"{out}/quarantine")
    return append_staging(rows, f"{out}/{table.log_table}")


def deal_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed deal staging rows from committed deal pages, appended to the log."""
    return _ingest_job(spark, root, schemas.FACT_DEALS, "deal_page_ingest")


def lead_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed lead staging rows from committed lead pages, appended to the log."""
    return _ingest_job(spark, root, schemas.FACT_LEADS, "lead_page_ingest")


def stage_history_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed stage-history staging rows from committed pages, appended to the log."""
    return _ingest_job(spark, root, schemas.DEALS_STAGE_HISTORY, "stage_history_page_ingest")


def dictionary_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace each tenant's status dictionary by its fresh fetch; tenants whose
    fetch failed or was not made keep their stored rows. Writes the result."""
    tenants, fresh = crm.decode_status_dictionary(_pages(spark, root), AS_OF)
    stored = read_table(spark, root, "status_dict")
    result = crm.replace_tenants(stored, tenants, fresh)
    out = run_dir(spark, "dictionary_replace")
    clustered(result, "project_id").write.mode("overwrite").partitionBy("project_id").parquet(out)
    return spark.read.schema(schemas.schema("status_dict")).parquet(out).select(*stored.columns)


def category_dictionary_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Freshly fetched deal funnels of tenants whose fetch succeeded. The
    category dictionary of those tenants is replaced by them."""
    tenants, fresh = crm.decode_categories(_pages(spark, root), AS_OF)
    out = run_dir(spark, "category_dictionary_refresh")
    clustered(fresh, "project_id").write.mode("overwrite").partitionBy("project_id").parquet(out)
    return spark.read.schema(fresh.schema).parquet(out).select(*fresh.columns)


def task_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Task-link staging rows from task pages, appended to the task log."""
    rows = crm.task_links_from_pages(_pages(spark, root), AS_OF)
    return append_staging(rows, f"{run_dir(spark, 'task_page_ingest')}/task_links")


def flatten_task_history(spark: SparkSession, root: str) -> DataFrame:
    """Landed task change events, one typed row per change."""
    return crm.task_history_events(_pages(spark, root))


def task_history_sync(spark: SparkSession, root: str) -> DataFrame:
    """New history events of still-open tasks, appended to task history."""
    events = crm.task_history_events(_pages(spark, root))
    tasks = read_table(spark, root, "task_log")
    changes = read_table(spark, root, "task_changes")
    new = reshape.new_task_events(events, tasks, changes)
    return append_staging(new, f"{run_dir(spark, 'task_history_sync')}/task_changes")


OPEN_TASKS_SQL = """
SELECT DISTINCT project_id, id FROM task_log t
WHERE NOT EXISTS (SELECT 1 FROM task_changes c WHERE c.project_id = t.project_id AND c.task_id = t.id
                  AND c.field_name = 'STATUS' AND c.value_after = '5')
"""


def open_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Tasks never completed, whose history must still be re-read."""
    return reshape.open_tasks(read_table(spark, root, "task_log"), read_table(spark, root, "task_changes"))


OPEN_TASK_LINKS_SQL = f"""
WITH o AS ({OPEN_TASKS_SQL}),
r AS (SELECT t.*, rank() OVER (PARTITION BY t.project_id, t.id ORDER BY changeddate DESC NULLS LAST, insert_date DESC NULLS LAST) AS rk
      FROM task_log t JOIN o ON o.project_id = t.project_id AND o.id = t.id),
l AS (SELECT DISTINCT project_id, id AS task_id, unnest(ufcrmtask) AS link FROM r WHERE rk = 1)
SELECT project_id, task_id, link,
       CASE WHEN position('_' IN link) = 0 THEN 'other'
            WHEN split_part(link, '_', 1) = 'D' THEN 'deal' WHEN split_part(link, '_', 1) = 'L' THEN 'lead'
            WHEN split_part(link, '_', 1) = 'C' THEN 'contact' ELSE 'other' END AS entity_type,
       CASE WHEN position('_' IN link) = 0 THEN link ELSE substr(link, position('_' IN link) + 1) END AS entity_id
FROM l
"""


def open_task_links(spark: SparkSession, root: str) -> DataFrame:
    """CRM items that open tasks currently point to."""
    return reshape.open_task_links(read_table(spark, root, "task_log"), read_table(spark, root, "task_changes"))


EXPLODE_TASK_LINKS_SQL = """
SELECT id, changeddate, unnest(ufcrmtask) AS ufcrmtask, project_id, insert_date FROM task_log
"""


def explode_task_links(spark: SparkSession, root: str) -> DataFrame:
    """One row per link from a staged task to a CRM item."""
    return reshape.explode_task_links(read_table(spark, root, "task_log"))


def unpivot_fields(spark: SparkSession, root: str) -> DataFrame:
    """Deal custom-field records as long field-value rows, non-empty values only."""
    return crm.custom_field_rows(_pages(spark, root))


def custom_field_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every non-empty custom field per deal."""
    return reshape.custom_field_latest(crm.custom_field_rows(_pages(spark, root)))


def enum_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The eight enumeration dimensions per tenant, from field metadata.
    Each dimension is published per tenant whose metadata fetch succeeded."""
    items = crm.custom_field_metadata(_pages(spark, root))
    dims = reshape.enum_dimensions(items, read_table(spark, root, "field_dims"))
    out = run_dir(spark, "enum_dimensions")
    clustered(dims, "dim_name", "source_id").write.mode("overwrite").partitionBy("dim_name", "source_id").parquet(out)
    # The items are few; recomputing them is cheaper than listing a folder
    # per dimension and tenant to read them back.
    return dims


def custom_field_labels(spark: SparkSession, root: str) -> DataFrame:
    """Current enumeration values of deals resolved to labels and dimensions."""
    pages = _pages(spark, root)
    field_map = read_table(spark, root, "field_dims")
    latest = reshape.custom_field_latest(crm.custom_field_rows(pages))
    dims = reshape.enum_dimensions(crm.custom_field_metadata(pages), field_map)
    return reshape.custom_field_labels(latest, dims, field_map)


def join_departments(spark: SparkSession, root: str) -> DataFrame:
    """List-valued CRM fields rendered as one comma-separated text, as user
    department lists are exported. Applied to the list values of deal
    custom fields, the list fields the landed pages carry."""
    from syncweave.functions.records import join_list

    rows = crm.custom_field_rows(_pages(spark, root)).filter(F.col("value").startswith("["))
    return rows.select(
        "project_id", "id", "field", "value", join_list(F.col("value")).alias("joined")
    )


# Reference SQL for the page-level jobs above, over the landed ``crm_pages``.

def good_records_sql(pages_table: str, path: str = "$.result", one_fetch: bool = False) -> str:
    """CTEs ending in ``e``: record objects (``el``, 0-based ``pos``) of good pages."""
    pick = ("QUALIFY row_number() OVER (PARTITION BY project_id, table_name, request_id, page_no "
            "ORDER BY fetched_at DESC, body ASC NULLS LAST) = 1") if one_fetch else ""
    return f"""
pg AS (SELECT * FROM crm_pages WHERE table_name = '{pages_table}' AND status = 200
       AND CASE WHEN json_valid(body) THEN coalesce(json_type(body, '{path}'), '') = 'ARRAY' ELSE false END {pick}),
e0 AS (SELECT pg.*, CAST(i AS INTEGER) AS pos, json_extract(body, '{path}[' || i || ']') AS el
       FROM pg, range(CAST(json_array_length(body, '{path}') AS BIGINT)) r(i)),
e AS (SELECT * FROM e0 WHERE json_type(el) = 'OBJECT')"""


def _value_sql(key: str) -> str:
    """Text of the record value whose key matches ``key`` ignoring case (last match)."""
    return f"json_extract_string(el, '$.\"' || list_filter(json_keys(el), lambda k: lower(k) = '{key}')[-1] || '\"')"


_DAY_FIRST_SQL = """CASE
  WHEN regexp_full_match({v}, '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') THEN TRY_CAST(
    regexp_extract({v}, '^[0-9]+[.][0-9]+[.]([0-9]+)', 1) || '-' || lpad(regexp_extract({v}, '^[0-9]+[.]([0-9]+)', 1), 2, '0')
    || '-' || lpad(regexp_extract({v}, '^([0-9]+)', 1), 2, '0') || 'T'
    || lpad(regexp_extract({v}, ' ([0-9]+):', 1), 2, '0') || ':' || lpad(regexp_extract({v}, ':([0-9]+):', 1), 2, '0')
    || ':' || lpad(regexp_extract({v}, ':([0-9]+)$', 1), 2, '0') AS TIMESTAMP)
  WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({v} AS TIMESTAMP)
  WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS TIMESTAMP) END"""

_PAGE_KEY_SQL = "request_id, page_no, fetched_at, pos"

CONFORM_COLUMNS_SQL = f"""
WITH {good_records_sql("fact_deals_tmp")}
SELECT {_PAGE_KEY_SQL}, {", ".join(f"{_value_sql(n)} AS {n}" for n, _ in schemas.DEAL_COLUMNS)} FROM e
"""

TRUNCATE_TIMESTAMPS_SQL = f"""
WITH {good_records_sql("fact_deals_tmp")},
k AS (SELECT {_PAGE_KEY_SQL}, el, unnest(list_distinct(json_keys(el))) AS field FROM e)
SELECT {_PAGE_KEY_SQL}, field, json_extract_string(el, '$."' || field || '"') AS raw,
       left(json_extract_string(el, '$."' || field || '"'), 19) AS value
FROM k
WHERE (lower(field) LIKE '%date%' OR lower(field) LIKE '%time%' OR lower(field) LIKE '%deadline%')
  AND json_type(el, '$."' || field || '"') = 'VARCHAR'
"""

PARSE_TIMESTAMPS_SQL = f"""
WITH {good_records_sql("tasks_history_tmp")}
SELECT {_PAGE_KEY_SQL}, json_extract_string(el, '$.createdDate') AS raw,
       {_DAY_FIRST_SQL.format(v="json_extract_string(el, '$.createdDate')")} AS created_date
FROM e
"""

COERCE_TYPES_SQL = f"""
WITH c AS ({CONFORM_COLUMNS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT {_PAGE_KEY_SQL}, '{n}' AS column_name, {n} AS raw FROM c WHERE {n} IS NOT NULL AND "
    f"({_SQL_TYPES[t].format(v=f'left({n}, 19)' if is_date_like(n) else n)}) IS NULL"
    for n, t in schemas.DEAL_COLUMNS if t != "string"
)

_KNOWN = {
    "fact_deals_tmp": schemas.names(schemas.DEAL_COLUMNS),
    "fact_leads_tmp": schemas.names(schemas.LEAD_COLUMNS),
}

UNKNOWN_FIELDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT project_id, table_name, field, count(*) AS records FROM (
  WITH {good_records_sql(t, one_fetch=True)}
  SELECT DISTINCT project_id, table_name, request_id, page_no, pos, lower(unnest(json_keys(el))) AS field FROM e)
WHERE field NOT IN ({", ".join(f"'{c}'" for c in cols)}) GROUP BY ALL"""
    for t, cols in _KNOWN.items()
)


def _dictionary_sql(pages_table: str, path: str, columns, tail: str) -> str:
    typed = ", ".join(_field_sql(n, t) for n, t in columns)
    return f"""
WITH ok AS (SELECT project_id FROM crm_pages WHERE table_name = '{pages_table}' GROUP BY project_id
            HAVING bool_and(status = 200 AND CASE WHEN json_valid(body)
                            THEN coalesce(json_type(body, '{path}'), '') = 'ARRAY' ELSE false END)),
{good_records_sql(pages_table, path, one_fetch=True).replace("WHERE table_name", "WHERE project_id IN (SELECT project_id FROM ok) AND table_name", 1)}
SELECT {typed}, {tail} FROM e"""


_FRESH_STATUS_SQL = _dictionary_sql("dim_status", "$.result", schemas.STATUS_COLUMNS,
                                    "TIMESTAMP '2025-01-01 00:00:00' AS insert_date, project_id")

DICTIONARY_REPLACE_SQL = f"""
SELECT * FROM ({_FRESH_STATUS_SQL})
UNION ALL
SELECT * FROM status_dict WHERE project_id NOT IN (
  SELECT project_id FROM crm_pages WHERE table_name = 'dim_status' GROUP BY project_id
  HAVING bool_and(status = 200 AND CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.result'), '') = 'ARRAY'
                  ELSE false END))
"""

CATEGORY_DICTIONARY_REFRESH_SQL = _dictionary_sql(
    "dim_deals_categories", "$.result.categories", schemas.CATEGORY_COLUMNS,
    "project_id, TIMESTAMP '2025-01-01 00:00:00' AS insert_date")

TASK_PAGE_INGEST_SQL = f"""
WITH {good_records_sql("tasks_tmp", one_fetch=True)},
l AS (SELECT *, list_filter(json_keys(el), lambda k: lower(k) = 'ufcrmtask')[-1] AS lk FROM e)
SELECT {_value_sql("id")} AS id,
       {_SQL_TYPES["timestamp_ntz"].format(v=f"left({_value_sql('changeddate')}, 19)")} AS changeddate,
       unnest(json_extract_string(json_extract(el, '$."' || lk || '"'), '$[*]')) AS ufcrmtask, project_id,
       TIMESTAMP '2025-01-01 00:00:00' AS insert_date
FROM l WHERE json_type(el, '$."' || lk || '"') = 'ARRAY' AND json_array_length(el, '$."' || lk || '"') > 0
"""

FLATTEN_TASK_HISTORY_SQL = f"""
WITH {good_records_sql("tasks_history_tmp")}
SELECT {_PAGE_KEY_SQL}, task_id, {_DAY_FIRST_SQL.format(v="json_extract_string(el, '$.createdDate')")} AS created_date,
       json_extract_string(el, '$.field') AS field_name, json_extract_string(el, '$.value.from') AS value_before,
       json_extract_string(el, '$.value.to') AS value_after, project_id
FROM e
"""

TASK_HISTORY_SYNC_SQL = f"""
WITH ev AS (SELECT DISTINCT task_id, created_date, field_name, value_before, value_after, project_id
            FROM ({FLATTEN_TASK_HISTORY_SQL}) WHERE created_date IS NOT NULL),
o AS ({OPEN_TASKS_SQL})
SELECT ev.* FROM ev JOIN o ON o.project_id = ev.project_id AND o.id = ev.task_id
EXCEPT
SELECT task_id, created_date, field_name, value_before, value_after, project_id FROM task_changes
"""

UNPIVOT_FIELDS_SQL = f"""
WITH {good_records_sql("deals_custom_fields_tmp")},
k AS (SELECT {_PAGE_KEY_SQL}, el, project_id, unnest(list_distinct(json_keys(el))) AS field FROM e),
v AS (SELECT *, json_type(el, '$."' || field || '"') AS t, json_extract(el, '$."' || field || '"') AS j,
             json_extract_string(el, '$."' || field || '"') AS value FROM k)
SELECT {_PAGE_KEY_SQL}, json_extract_string(el, '$.ID') AS id, field, value,
       {_SQL_TYPES["timestamp_ntz"].format(v="left(json_extract_string(el, '$.DATE_MODIFY'), 19)")} AS date_modify,
       project_id
FROM v
WHERE t <> 'NULL' AND NOT (t = 'VARCHAR' AND value = '') AND NOT (t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(value AS DOUBLE) = 0)
  AND NOT (t = 'BOOLEAN' AND value = 'false') AND NOT (t = 'ARRAY' AND json_array_length(j) = 0)
  AND NOT (t = 'OBJECT' AND len(json_keys(j)) = 0)
"""

CUSTOM_FIELD_LATEST_SQL = f"""
SELECT DISTINCT project_id, id, field, value, date_modify FROM (
  SELECT *, rank() OVER (PARTITION BY project_id, id, field ORDER BY date_modify DESC) AS r
  FROM ({UNPIVOT_FIELDS_SQL}) WHERE date_modify IS NOT NULL AND field NOT IN ('ID', 'DATE_MODIFY'))
WHERE r = 1
"""

ENUM_DIMENSIONS_SQL = """
WITH pg AS (SELECT * FROM crm_pages WHERE table_name = 'custom_fields' AND status = 200
            AND CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.result'), '') = 'OBJECT' ELSE false END
            QUALIFY row_number() OVER (PARTITION BY project_id, table_name, request_id, page_no
                                       ORDER BY fetched_at DESC, body ASC NULLS LAST) = 1),
f AS (SELECT project_id, body, unnest(json_keys(body, '$.result')) AS uf_id FROM pg),
it AS (SELECT project_id, uf_id, json_extract(body, '$.result."' || uf_id || '".items') AS items FROM f),
el AS (SELECT project_id, uf_id, json_extract(items, '$[' || i || ']') AS item
       FROM it, range(CAST(json_array_length(items) AS BIGINT)) r(i) WHERE json_type(items) = 'ARRAY'),
m AS (SELECT DISTINCT dim_name, uf_id FROM field_dims)
SELECT m.dim_name, el.uf_id, json_extract_string(item, '$.ID') AS id, json_extract_string(item, '$.VALUE') AS name,
       el.project_id AS source_id
FROM el JOIN m ON m.uf_id = el.uf_id WHERE json_type(item) = 'OBJECT'
"""

CUSTOM_FIELD_LABELS_SQL = f"""
WITH l AS ({CUSTOM_FIELD_LATEST_SQL}), d AS ({ENUM_DIMENSIONS_SQL}),
m AS (SELECT DISTINCT dim_name, uf_id FROM field_dims)
SELECT l.project_id, l.id, l.field, l.value, m.dim_name, d.name AS label
FROM l JOIN m ON m.uf_id = l.field
LEFT JOIN d ON d.dim_name = m.dim_name AND d.uf_id = l.field AND d.source_id = l.project_id AND d.id = l.value
"""
