"""Ad jobs: routing, request plans, history refreshes, the star schema and
stored CSV history."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncweave import schemas
from syncweave.operators import ads, incremental, star
from syncweave.operators.incremental import ACCOUNT_KEY
from syncweave.session import run_dir
from syncweave.sources import files, registry
from syncweave.sources.pages import commit_status
from syncweave.sources.tables import clustered, read_table

AS_OF = dt.date(2025, 1, 1)
DIMENSION_SPLIT = dt.date(2024, 7, 1)
HISTORY_COLUMNS = schemas.names(schemas.AD_HISTORY_COLUMNS)

ROUTED_SQL = """
SELECT DISTINCT project_name, source_id, account_id,
       CASE WHEN lower(source_name) = 'facebook' THEN 'meta' WHEN lower(source_name) = 'google' THEN 'google' END AS platform
FROM ad_accounts WHERE lower(source_name) IN ('facebook', 'google')
"""

ROUTE_ACCOUNTS_SQL = """
SELECT DISTINCT source_id, source_name, account_id, project_name,
       CASE WHEN lower(source_name) = 'facebook' THEN 'meta' WHEN lower(source_name) = 'google' THEN 'google' END AS platform
FROM ad_accounts
"""


def route_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each ad account with the platform job that loads it."""
    return registry.route_accounts(read_table(spark, root, "ad_accounts"))


def _routes(spark: SparkSession, root: str, platform: str | None = None) -> DataFrame:
    return registry.routed_accounts(read_table(spark, root, "ad_accounts"), platform)


ADS_WATERMARK_SQL = f"""
WITH a AS (SELECT DISTINCT project_name, source_id, account_id FROM ({ROUTED_SQL})),
m AS (SELECT project_name, source_id, account_id, max(date) AS last_date FROM ad_daily GROUP BY ALL)
SELECT a.project_name, a.source_id, a.account_id, m.last_date, coalesce(m.last_date, DATE '2022-01-01') AS start_date,
       m.last_date IS NOT NULL AS has_history
FROM a LEFT JOIN m USING (project_name, source_id, account_id)
"""


def ads_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Per routed account: last stored day, or the default start."""
    accounts = _routes(spark, root).select(*ACCOUNT_KEY).distinct()
    return incremental.ads_watermarks(accounts, read_table(spark, root, "ad_daily"))


WEEKLY_WINDOWS_SQL = f"""
WITH w AS ({ADS_WATERMARK_SQL.replace("IN ('facebook', 'google')", "= 'facebook'")})
SELECT project_name, source_id, account_id, CAST(k AS INTEGER) AS window_no,
       CAST(start_date + CAST(7 * k AS INTEGER) AS DATE) AS window_start, CAST(start_date + CAST(7 * k + 7 AS INTEGER) AS DATE) AS window_end
FROM w, range(0, CAST(floor((DATE '2025-01-01' - start_date) / 7) + 1 AS BIGINT)) r(k)
WHERE start_date <= DATE '2025-01-01'
"""


def weekly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping seven-day request ranges per Meta account."""
    accounts = _routes(spark, root, "meta").select(*ACCOUNT_KEY).distinct()
    starts = incremental.ads_watermarks(accounts, read_table(spark, root, "ad_daily"))
    return incremental.weekly_windows(starts, AS_OF).select(
        *ACCOUNT_KEY, "window_no", "window_start", "window_end"
    )


ADS_REQUEST_PLAN_SQL = f"""
WITH a AS ({ROUTED_SQL}),
m AS (SELECT project_name, source_id, account_id, max(date) AS last_date FROM ad_daily GROUP BY ALL),
s AS (SELECT a.*, coalesce(m.last_date, DATE '2022-01-01') AS st FROM a LEFT JOIN m USING (project_name, source_id, account_id))
SELECT project_name, source_id, account_id, platform, CAST(k AS INTEGER) AS window_no,
       CAST(st + CAST(7 * k AS INTEGER) AS DATE) AS window_start, CAST(st + CAST(7 * k + 7 AS INTEGER) AS DATE) AS window_end
FROM s, range(0, CAST(floor((DATE '2025-01-01' - st) / 7) + 1 AS BIGINT)) r(k)
WHERE platform = 'meta' AND st <= DATE '2025-01-01'
UNION ALL
SELECT project_name, source_id, account_id, platform, 0, st, DATE '2025-01-01' FROM s
WHERE platform = 'google' AND st <= DATE '2025-01-01'
"""


def ads_request_plan(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges to request per routed account: weekly for Meta, one range
    for Google."""
    routes = _routes(spark, root)
    starts = incremental.ads_watermarks(routes, read_table(spark, root, "ad_daily"))
    meta = incremental.weekly_windows(starts.filter(F.col("platform") == "meta"), AS_OF)
    google = incremental.single_window(starts.filter(F.col("platform") == "google"), AS_OF)
    cols = [*ACCOUNT_KEY, "platform", "window_no", "window_start", "window_end"]
    return meta.select(*cols).unionByName(google.select(*cols))


TRIM_LAST_DAY_SQL = """
SELECT h.* FROM ad_daily h
WHERE NOT EXISTS (SELECT 1 FROM (SELECT project_name, source_id, account_id, max(date) AS d FROM ad_daily
                                 WHERE source_id % 2 = 1 GROUP BY ALL) m
                  WHERE m.project_name = h.project_name AND m.source_id = h.source_id
                    AND m.account_id = h.account_id AND m.d = h.date)
"""


def trim_last_day(spark: SparkSession, root: str) -> DataFrame:
    """Remove the last stored day of every account with an odd source id."""
    history = read_table(spark, root, "ad_daily")
    accounts = history.filter(F.col("source_id") % 2 == 1).select(*ACCOUNT_KEY).distinct()
    return incremental.trim_last_day(history, accounts)


AD_HISTORY_DISTINCT_SQL = "SELECT DISTINCT * FROM ad_daily"


def ad_history_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Stored ad history with whole-row repeats removed."""
    return read_table(spark, root, "ad_daily").distinct()


_INT = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"
_DAY = "CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({v} AS DATE) END"
_NUM = "CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({v} AS DECIMAL(20, 6)) END"


def _elements_sql(platform: str, key: str) -> str:
    return f"""
p AS (SELECT * FROM ad_pages WHERE platform = '{platform}' AND status = 200 AND json_valid(body)
      AND coalesce(json_type(body, '$.{key}'), '') = 'ARRAY'),
e AS (SELECT p.*, CAST(i AS INTEGER) AS pos, json_extract(body, '$.{key}[' || i || ']') AS el
      FROM p, range(CAST(json_array_length(body, '$.{key}') AS BIGINT)) r(i))"""


def _s(path: str) -> str:
    return f"json_extract_string(el, '$.{path}')"


META_INSIGHT_ROWS_SQL = f"""
WITH {_elements_sql("meta", "data")}
SELECT request_id, page_no, fetched_at, pos, window_start,
       {_INT.format(v=_s("account_id"))} AS account_id, {_INT.format(v=_s("ad_id"))} AS ad_id,
       {_s("ad_name")} AS ad_name, {_INT.format(v=_s("campaign_id"))} AS campaign_id,
       {_s("campaign_name")} AS campaign_name, {_DAY.format(v=_s("date_start"))} AS date,
       {_INT.format(v=_s("impressions"))} AS impressions, {_INT.format(v=_s("reach"))} AS reach,
       {_INT.format(v=_s("clicks"))} AS clicks, {_NUM.format(v=_s("spend"))} AS spend, project_name, source_id
FROM e WHERE json_type(el) = 'OBJECT'
"""


def meta_insight_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed Meta insight pages decoded to typed rows."""
    return ads.meta_insight_rows(read_table(spark, root, "ad_pages"))


GOOGLE_REPORT_ROWS_SQL = f"""
WITH {_elements_sql("google", "results")},
g AS (SELECT request_id, page_no, fetched_at, pos, account_id, project_name, source_id,
             {_INT.format(v=_s("ad_group.id"))} AS ad_id, {_s("ad_group.name")} AS ad_name,
             {_INT.format(v=_s("campaign.id"))} AS campaign_id, {_s("campaign.name")} AS campaign_name,
             {_INT.format(v=_s("metrics.impressions"))} AS impressions, {_INT.format(v=_s("metrics.clicks"))} AS clicks,
             {_INT.format(v=_s("metrics.engagements"))} AS engagements,
             {_INT.format(v=_s("metrics.cost_micros"))} AS cost_micros, {_DAY.format(v=_s("segments.date"))} AS date
      FROM e WHERE json_type(el) = 'OBJECT')
SELECT request_id, page_no, fetched_at, pos, account_id, ad_id, ad_name, campaign_id, campaign_name, date,
       impressions, clicks, engagements, CAST(CAST(cost_micros AS DECIMAL(38, 6)) / 1000000 AS DECIMAL(20, 6)) AS spend,
       project_name, source_id
FROM g
WHERE ad_id IS NOT NULL AND campaign_id IS NOT NULL AND impressions IS NOT NULL AND clicks IS NOT NULL
  AND engagements IS NOT NULL AND cost_micros IS NOT NULL AND date IS NOT NULL
"""


def google_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed Google report pages flattened to typed rows."""
    return ads.google_report_rows(read_table(spark, root, "ad_pages")).select(
        "request_id", "page_no", "fetched_at", "pos", "account_id", "ad_id", "ad_name", "campaign_id",
        "campaign_name", "date", "impressions", "clicks", "engagements", "spend", "project_name", "source_id",
    )


MICROS_TO_CURRENCY_SQL = """
WITH p AS (SELECT * FROM ad_pages WHERE platform = 'google' AND status = 200 AND json_valid(body)
           AND coalesce(json_type(body, '$.results'), '') = 'ARRAY'),
e AS (SELECT request_id, page_no, fetched_at, i, json_extract(body, '$.results[' || i || ']') AS el
      FROM p, range(CAST(json_array_length(body, '$.results') AS BIGINT)) r(i)),
c AS (SELECT request_id, page_no, fetched_at, CAST(i AS INTEGER) AS pos,
             json_extract_string(el, '$.metrics.cost_micros') AS raw FROM e WHERE json_type(el) = 'OBJECT')
SELECT request_id, page_no, fetched_at, pos, cost_micros,
       CAST(CAST(cost_micros AS DECIMAL(38, 6)) / 1000000 AS DECIMAL(20, 6)) AS spend
FROM (SELECT *, CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS BIGINT) END AS cost_micros FROM c)
"""


def micros_to_currency(spark: SparkSession, root: str) -> DataFrame:
    """Google cost in micros converted to currency units exactly."""
    return ads.google_cost_rows(read_table(spark, root, "ad_pages"))


def _refreshes(spark: SparkSession, root: str) -> dict[str, ads.Refresh]:
    history = read_table(spark, root, "ad_daily")
    pages = read_table(spark, root, "ad_pages")
    return {
        "meta": ads.meta_refresh(_routes(spark, root, "meta"), history, pages),
        "google": ads.google_refresh(_routes(spark, root, "google"), history, pages),
    }


def store_history(history: DataFrame, platform: str, out: str) -> DataFrame:
    """Overwrite stored history per project and platform; return it as stored."""
    rows = history.withColumn("platform", F.lit(platform))
    parts = ["project_name", "platform"]
    files.write_csv(rows, out, parts)
    return files.read_csv(rows.sparkSession, out, files.written_schema(rows, parts)).select(*history.columns)


def _refresh_sql(platform: str, source: str, key: str, decoded: str, columns: str, committed_rule: str,
                 new_rows: str, finish: str) -> str:
    return f"""
WITH acc AS (SELECT DISTINCT project_name, source_id, account_id FROM ad_accounts WHERE lower(source_name) = '{source}'),
pg AS (SELECT a.project_name, a.source_id, a.account_id, a.request_id, a.window_start,
              a.status = 200 AND CASE WHEN json_valid(a.body) THEN coalesce(json_type(a.body, '$.{key}'), '') = 'ARRAY'
                                      ELSE false END AS ok
       FROM ad_pages a JOIN acc USING (project_name, source_id, account_id) WHERE a.platform = '{platform}'),
rq AS (SELECT project_name, source_id, account_id, request_id, min(window_start) AS ws, bool_and(ok) AS good
       FROM pg GROUP BY ALL),
ff AS (SELECT project_name, source_id, account_id, min(ws) FILTER (WHERE NOT good) AS ff FROM rq GROUP BY ALL),
cm AS (SELECT rq.* FROM rq JOIN ff USING (project_name, source_id, account_id) WHERE {committed_rule}),
d AS ({decoded}),
dec AS (SELECT d.* FROM d JOIN cm ON cm.request_id = d.request_id AND cm.project_name = d.project_name
        AND cm.source_id = d.source_id AND cm.account_id = d.page_account_id),
nw AS ({new_rows}),
hist AS (SELECT h.* FROM ad_daily h JOIN acc USING (project_name, source_id, account_id)),
last AS (SELECT project_name, source_id, account_id, max(date) AS d FROM hist GROUP BY ALL),
kept AS (SELECT h.* FROM hist h WHERE NOT EXISTS (
           SELECT 1 FROM last l JOIN (SELECT DISTINCT project_name, source_id, account_id FROM cm) c
             USING (project_name, source_id, account_id)
           WHERE l.project_name = h.project_name AND l.source_id = h.source_id AND l.account_id = h.account_id
             AND l.d = h.date))
{finish.format(columns=columns)}
"""


_META_DECODED = META_INSIGHT_ROWS_SQL.strip().removeprefix("WITH ").replace(
    "SELECT request_id, page_no, fetched_at, pos, window_start,",
    "SELECT request_id, page_no, fetched_at, pos, window_start, e.account_id AS page_account_id,",
)
_META_COLUMNS = "account_id, ad_id, ad_name, campaign_id, campaign_name, date, impressions, reach, clicks, spend, project_name, source_id"

META_REFRESH_SQL = _refresh_sql(
    "meta", "facebook", "data",
    decoded="SELECT * FROM (WITH " + _META_DECODED + ")",
    columns=_META_COLUMNS,
    committed_rule="good AND (ff IS NULL OR ws < ff)",
    new_rows="SELECT * FROM dec QUALIFY window_start = max(window_start) OVER "
             "(PARTITION BY project_name, source_id, account_id, ad_id, date)",
    finish="SELECT DISTINCT * FROM (SELECT {columns} FROM kept UNION ALL SELECT {columns} FROM nw)",
)

_GOOGLE_DECODED = GOOGLE_REPORT_ROWS_SQL.strip().removeprefix("WITH ").replace(
    "SELECT request_id, page_no, fetched_at, pos, account_id, ad_id,",
    "SELECT request_id, page_no, fetched_at, pos, account_id AS page_account_id, account_id, ad_id,",
)
_GOOGLE_COLUMNS = ("account_id, ad_id, ad_name, campaign_id, campaign_name, date, impressions, clicks, engagements, "
                   "spend, project_name, source_id")

GOOGLE_REFRESH_SQL = _refresh_sql(
    "google", "google", "results",
    decoded="SELECT * FROM (WITH " + _GOOGLE_DECODED + ")",
    columns=_GOOGLE_COLUMNS,
    committed_rule="good",
    new_rows="SELECT * FROM dec",
    finish="SELECT {columns} FROM kept UNION ALL SELECT {columns} FROM nw",
)


AD_PAGES_STREAM_HISTORY_SQL = f"""
SELECT DISTINCT {_META_COLUMNS} FROM (
  SELECT *, max(window_start) OVER (PARTITION BY project_name, source_id, account_id, ad_id, date) AS latest
  FROM ({META_INSIGHT_ROWS_SQL}))
WHERE window_start = latest
"""


def _count_sql(platform: str, source: str, refreshed: str, new_rows: str, combined: str) -> str:
    return f"""
SELECT a.project_name, a.source_id, a.account_id, '{platform}' AS platform,
       coalesce(x.n, 0) AS existing,
       coalesce(x.n, 0) - CASE WHEN rf.account_id IS NOT NULL THEN coalesce(x.last_n, 0) ELSE 0 END AS trimmed,
       coalesce(nw.n, 0) AS new_rows, coalesce(cb.n, 0) AS combined, coalesce(fp.n, 0) AS failed_pages
FROM (SELECT DISTINCT project_name, source_id, account_id FROM ad_accounts WHERE lower(source_name) = '{source}') a
LEFT JOIN (SELECT project_name, source_id, account_id, count(*) AS n, count(*) FILTER (WHERE date = last) AS last_n
           FROM (SELECT *, max(date) OVER (PARTITION BY project_name, source_id, account_id) AS last FROM ad_daily)
           GROUP BY ALL) x USING (project_name, source_id, account_id)
LEFT JOIN ({refreshed}) rf USING (project_name, source_id, account_id)
LEFT JOIN (SELECT project_name, source_id, account_id, count(*) AS n FROM ({new_rows}) GROUP BY ALL) nw
       USING (project_name, source_id, account_id)
LEFT JOIN (SELECT project_name, source_id, account_id, count(*) AS n FROM ({combined}) GROUP BY ALL) cb
       USING (project_name, source_id, account_id)
LEFT JOIN (SELECT project_name, source_id, account_id, count(*) AS n FROM ad_pages
           WHERE status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
              OR platform NOT IN ('meta', 'google')
              OR coalesce(json_type(body, CASE WHEN platform = 'meta' THEN '$.data' ELSE '$.results' END), '') <> 'ARRAY'
              OR json_array_length(body, CASE WHEN platform = 'meta' THEN '$.data' ELSE '$.results' END) = 0
           GROUP BY ALL) fp USING (project_name, source_id, account_id)
"""


def _refresh_part(platform: str, source: str, key: str, decoded: str, columns: str, rule: str, new_rows: str,
                  finish: str) -> str:
    return _refresh_sql(platform, source, key, decoded, columns, rule, new_rows, finish)


_META_ARGS = ("meta", "facebook", "data", "SELECT * FROM (WITH " + _META_DECODED + ")", _META_COLUMNS,
              "good AND (ff IS NULL OR ws < ff)",
              "SELECT * FROM dec QUALIFY window_start = max(window_start) OVER "
              "(PARTITION BY project_name, source_id, account_id, ad_id, date)")
_GOOGLE_ARGS = ("google", "google", "results", "SELECT * FROM (WITH " + _GOOGLE_DECODED + ")", _GOOGLE_COLUMNS,
                "good", "SELECT * FROM dec")

LOAD_COUNTS_SQL = "\nUNION ALL\n".join(
    _count_sql(
        args[0], args[1],
        refreshed=_refresh_part(*args, "SELECT DISTINCT project_name, source_id, account_id FROM cm"),
        new_rows=_refresh_part(*args, "SELECT {columns} FROM nw"),
        combined=combined,
    )
    for args, combined in ((_META_ARGS, META_REFRESH_SQL), (_GOOGLE_ARGS, GOOGLE_REFRESH_SQL))
)


def meta_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh stored Meta history from landed weekly pages and store it."""
    out = run_dir(spark, "meta_refresh")
    pages = read_table(spark, root, "ad_pages")
    ads.ad_page_rejections(pages.filter(F.col("platform") == "meta")).write.mode("overwrite").parquet(f"{out}/quarantine")
    refresh = ads.meta_refresh(_routes(spark, root, "meta"), read_table(spark, root, "ad_daily"), pages)
    return store_history(refresh.result, "meta", f"{out}/history")


def google_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh stored Google history from landed report pages and store it."""
    out = run_dir(spark, "google_refresh")
    pages = read_table(spark, root, "ad_pages")
    ads.ad_page_rejections(pages.filter(F.col("platform") == "google")).write.mode("overwrite").parquet(f"{out}/quarantine")
    refresh = ads.google_refresh(_routes(spark, root, "google"), read_table(spark, root, "ad_daily"), pages)
    return store_history(refresh.result, "google", f"{out}/history")


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of both refreshes per routed account, written as a run log."""
    rejected = ads.ad_page_rejections(read_table(spark, root, "ad_pages"))
    refreshes = _refreshes(spark, root)
    for r in refreshes.values():
        # Decoded rows and refreshed accounts feed several counts; keep them.
        r.new_rows = r.new_rows.cache()
        r.refreshed = r.refreshed.cache()
    counts = ads.load_counts(refreshes, rejected).withColumn("run_date", F.lit(AS_OF))
    out = run_dir(spark, "load_counts")
    counts.write.mode("append").parquet(out)
    for r in refreshes.values():
        r.new_rows.unpersist()
        r.refreshed.unpersist()
    return spark.read.schema(counts.schema).parquet(out).drop("run_date")


def ads_refresh_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stored ad metrics that a refresh reads again with other values."""
    history = read_table(spark, root, "ad_daily")
    meta, google = (ads.refresh_conflicts(history, refresh) for refresh in _refreshes(spark, root).values())
    return meta.unionByName(google)


def _routed_rows(spark: SparkSession, root: str) -> DataFrame:
    return star.routed_history(read_table(spark, root, "ad_daily"), _routes(spark, root))


AD_DIMENSION_SQL = f"""
WITH r AS (SELECT h.*, a.platform FROM ad_daily h JOIN ({ROUTED_SQL}) a USING (project_name, source_id, account_id)),
f AS (SELECT DISTINCT ON (project_name, source_id, account_id, ad_id, platform)
             project_name, source_id, account_id, ad_id, platform, date AS first_date, ad_name, campaign_name
      FROM r ORDER BY project_name, source_id, account_id, ad_id, platform, date, ad_name NULLS FIRST, campaign_name NULLS FIRST)
SELECT row_number() OVER (PARTITION BY project_name, platform ORDER BY first_date, account_id, ad_id, source_id) - 1 AS cons_ad_id,
       platform, ad_id, ad_name, campaign_name, project_name, source_id
FROM f
"""


def ad_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The published ad dimension with dense surrogate keys."""
    return star.publish_dimension(star.ad_dimension(_routed_rows(spark, root)))


AD_STAR_SQL = f"""
WITH r AS (SELECT h.*, a.platform FROM ad_daily h JOIN ({ROUTED_SQL}) a USING (project_name, source_id, account_id)),
f AS (SELECT DISTINCT ON (project_name, source_id, account_id, ad_id, platform)
             project_name, source_id, account_id, ad_id, platform, date AS first_date
      FROM r ORDER BY project_name, source_id, account_id, ad_id, platform, date, ad_name NULLS FIRST, campaign_name NULLS FIRST),
d AS (SELECT *, row_number() OVER (PARTITION BY project_name, platform ORDER BY first_date, account_id, ad_id, source_id) - 1 AS cons_ad_id FROM f)
SELECT d.cons_ad_id, r.platform, r.date, r.impressions, CASE WHEN r.platform = 'meta' THEN r.reach END AS reach,
       r.clicks, r.spend, r.project_name, r.source_id
FROM r JOIN d USING (project_name, source_id, account_id, ad_id, platform)
"""


def ad_star(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the ad star schema (dimension and fact, per project and
    platform); returns the fact as stored."""
    rows = _routed_rows(spark, root)
    dim = star.ad_dimension(rows)
    fact = star.marketing_fact(rows.withColumn("reach", F.when(F.col("platform") == "meta", F.col("reach"))), dim)
    out = run_dir(spark, "ad_star")
    clustered(star.publish_dimension(dim), "project_name", "platform").write.mode("overwrite").partitionBy("project_name", "platform").parquet(f"{out}/dim_ad")
    clustered(fact, "project_name", "platform").write.mode("overwrite").partitionBy("project_name", "platform").parquet(f"{out}/fact_marketing")
    stored = spark.read.schema(fact.schema).parquet(f"{out}/fact_marketing")
    return stored.select(*fact.columns)


def _dimension_before(spark: SparkSession, root: str, split: dt.date) -> DataFrame:
    rows = _routed_rows(spark, root)
    return star.ad_dimension(rows.filter(F.col("date") < F.lit(split)))


_FIRST_SEEN_SQL = """
SELECT DISTINCT ON (project_name, source_id, account_id, ad_id, platform)
       project_name, source_id, account_id, ad_id, platform, date AS first_date
FROM r {where}
ORDER BY project_name, source_id, account_id, ad_id, platform, date, ad_name NULLS FIRST, campaign_name NULLS FIRST
"""
_NUMBERED_SQL = "SELECT *, row_number() OVER (PARTITION BY project_name, platform ORDER BY first_date, account_id, ad_id, source_id) - 1 AS cons_ad_id FROM {src}"

AD_FACT_SQL = f"""
WITH r AS (SELECT h.*, a.platform FROM ad_daily h JOIN ({ROUTED_SQL}) a USING (project_name, source_id, account_id)),
f AS ({_FIRST_SEEN_SQL.format(where="WHERE date < DATE '2024-07-01'")}),
d AS ({_NUMBERED_SQL.format(src="f")})
SELECT d.cons_ad_id, r.date, r.impressions, r.reach, r.clicks, r.spend, r.project_name, r.source_id, r.ad_id
FROM r LEFT JOIN d ON r.account_id IS NOT DISTINCT FROM d.account_id AND r.ad_id IS NOT DISTINCT FROM d.ad_id
  AND r.source_id IS NOT DISTINCT FROM d.source_id AND r.project_name IS NOT DISTINCT FROM d.project_name
"""


def ad_fact(spark: SparkSession, root: str) -> DataFrame:
    """History rows with surrogate keys from a dimension built on the first
    half of 2024 and earlier; ads new since then keep a NULL key."""
    dim = _dimension_before(spark, root, DIMENSION_SPLIT)
    rows = _routed_rows(spark, root)
    return star.attach_keys(rows, dim).select(
        "cons_ad_id", "date", "impressions", "reach", "clicks", "spend", "project_name", "source_id", "ad_id"
    )


SURROGATE_KEYS_INCREMENTAL_SQL = f"""
WITH r AS (SELECT h.*, a.platform FROM ad_daily h JOIN ({ROUTED_SQL}) a USING (project_name, source_id, account_id)),
f_old AS ({_FIRST_SEEN_SQL.format(where="WHERE date < DATE '2024-07-01'")}),
d_old AS ({_NUMBERED_SQL.format(src="f_old")}),
f_new AS ({_FIRST_SEEN_SQL.format(where="")}),
j AS (SELECT f_new.*, d_old.cons_ad_id AS old_key FROM f_new
      LEFT JOIN d_old USING (project_name, source_id, account_id, ad_id, platform)),
mx AS (SELECT project_name, platform, max(cons_ad_id) + 1 AS nk FROM d_old GROUP BY ALL)
SELECT j.project_name, j.platform, j.source_id, j.account_id, j.ad_id,
       coalesce(old_key, coalesce(mx.nk, 0) + row_number() OVER (
         PARTITION BY j.project_name, j.platform, old_key IS NULL ORDER BY first_date, account_id, ad_id, source_id) - 1) AS cons_ad_id,
       old_key IS NULL AS is_new
FROM j LEFT JOIN mx ON mx.project_name = j.project_name AND mx.platform = j.platform
"""


def surrogate_keys_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Extend the dimension built before July 2024 with the ads of a full run."""
    existing = _dimension_before(spark, root, DIMENSION_SPLIT)
    ext = star.extend_dimension(existing, _routed_rows(spark, root))
    return ext.select("project_name", "platform", "source_id", "account_id", "ad_id", "cons_ad_id", "is_new")


HISTORY_CSV_WRITE_SQL = f"""
SELECT h.account_id, h.ad_id, h.ad_name, h.campaign_id, h.campaign_name, h.date, h.impressions, h.reach, h.clicks,
       h.spend, h.engagements, h.project_name, h.source_id, a.platform
FROM ad_daily h JOIN ({ROUTED_SQL}) a USING (project_name, source_id, account_id)
"""


def history_csv_write(spark: SparkSession, root: str) -> DataFrame:
    """Store routed history as comma CSV per project and platform and read it back."""
    rows = _routed_rows(spark, root).select(*HISTORY_COLUMNS, "platform")
    out = run_dir(spark, "history_csv_write")
    parts = ["project_name", "platform"]
    files.write_csv(rows, out, parts)
    return files.read_csv(spark, out, files.written_schema(rows, parts)).select(*HISTORY_COLUMNS, "platform")


def read_history(spark: SparkSession, base: str, projects: DataFrame | list[str] | None = None) -> DataFrame:
    """Read stored CSV history under ``base`` (one folder per project).

    ``projects`` limits the scan: a list of names is a filter on the
    partition column, so other folders are never listed or read; a DataFrame
    of names is semi-joined on it (Spark prunes folders dynamically when that
    pays). A requested project without a folder contributes no rows.
    """
    stored = spark.createDataFrame([], schemas.schema("ad_daily"))
    df = files.read_csv(spark, base, files.written_schema(stored, ["project_name"])).select(*HISTORY_COLUMNS)
    if projects is None:
        return df
    if isinstance(projects, list):
        return df.filter(F.col("project_name").isin(projects))
    return df.join(F.broadcast(projects.select("project_name").distinct()), "project_name", "left_semi")


HISTORY_CSV_SCAN_SQL = """
SELECT account_id, ad_id, ad_name, campaign_id, campaign_name, date, impressions, reach, clicks, spend, engagements,
       project_name, source_id
FROM ad_daily
"""


def history_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write all stored history as CSV per project, then scan the folders of
    every stored project plus one that has none."""
    history = read_table(spark, root, "ad_daily")
    out = run_dir(spark, "history_csv_scan")
    files.write_csv(history, out, ["project_name"])
    requested = history.select("project_name").distinct().unionByName(
        spark.createDataFrame([("p_missing",)], "project_name string")
    )
    return read_history(spark, out, requested).select(*HISTORY_COLUMNS)


REPLAY_SCHEMA = "project_name string, source_id bigint, account_id bigint, step int, date date"


def _replay_account(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apply one account's refreshes in order on the level of (step, date)
    pairs: each step drops every row of the current last day, then adds its
    own days. Returns the pairs that survive."""
    state: dict = {}
    for step, part in pdf.sort_values("step").groupby("step", sort=True):
        dated = [d for d in state if d is not None]
        if step > 0 and dated:
            del state[max(dated)]
        for d in part["date"]:
            if not pd.isna(d):
                state.setdefault(d, set()).add(step)
    key = pdf.iloc[0]
    rows = [(key.project_name, key.source_id, key.account_id, s, d) for d, steps in state.items() for s in steps]
    return pd.DataFrame(rows, columns=["project_name", "source_id", "account_id", "step", "date"])


def meta_week_replay(spark: SparkSession, root: str) -> DataFrame:
    """Apply Meta weekly batches one window at a time, as consecutive
    refreshes would, for all accounts at once.

    Whether a row survives depends only on its day and the step that added
    it, so the replay runs per account over distinct (step, day) pairs,
    which are bounded by the calendar, not by row counts; the rows then
    join back to the surviving pairs.
    """
    routes = _routes(spark, root, "meta").select(*ACCOUNT_KEY).distinct()
    history = read_table(spark, root, "ad_daily").join(routes, ACCOUNT_KEY, "left_semi")
    pages = read_table(spark, root, "ad_pages").filter(F.col("platform") == "meta").join(routes, ACCOUNT_KEY, "left_semi")
    status = commit_status(ads.ad_request_status(pages), ACCOUNT_KEY).filter("committed")
    steps = status.select(
        *ads.REQUEST,
        F.dense_rank().over(Window.partitionBy(*ACCOUNT_KEY).orderBy("window_start", "request_id")).alias("step"),
    )
    stepped = pages.join(steps, ads.REQUEST)
    new_rows = ads.meta_insight_rows(stepped, carry=["step"]).select(*ads.META_COLUMNS, "step")
    old_rows = history.select(*ads.META_COLUMNS).withColumn("step", F.lit(0))
    rows = old_rows.unionByName(new_rows)
    dated = rows.filter(F.col("date").isNotNull())
    # Every committed step takes part, even one whose pages hold no rows:
    # it still removes the account's last day.
    markers = steps.select(*ACCOUNT_KEY, "step", F.lit(None).cast("date").alias("date"))
    pairs = dated.select(*ACCOUNT_KEY, "step", "date").distinct().unionByName(markers)
    survivors = pairs.groupBy(*ACCOUNT_KEY).applyInPandas(_replay_account, REPLAY_SCHEMA)
    kept = dated.join(survivors, [*ACCOUNT_KEY, "step", "date"], "left_semi")
    # Rows without a readable day are never the last day, so they all stay.
    undated = rows.filter(F.col("date").isNull())
    return kept.unionByName(undated).select(*ads.META_COLUMNS).distinct()


META_FIELDS = ["account_id", "ad_id", "ad_name", "campaign_id", "campaign_name", "impressions", "reach", "clicks", "spend"]
GOOGLE_FIELDS = ["ad_group.id", "ad_group.name", "campaign.id", "campaign.name", "metrics.impressions",
                 "metrics.clicks", "metrics.engagements", "metrics.cost_micros", "segments.date"]


def ad_request_parameters(plan: DataFrame) -> DataFrame:
    """Request parameters of each planned ad window.

    Meta insights: a JSON ``time_range`` with both bounds, ad level, one row
    per day and the requested fields. Google: a report query over ad groups,
    one row per ad group and day, for the inclusive date range.
    """
    fmt = "yyyy-MM-dd"
    meta = F.create_map(
        F.lit("time_range"),
        F.to_json(F.struct(F.date_format("window_start", fmt).alias("since"),
                           F.date_format("window_end", fmt).alias("until"))),
        F.lit("level"), F.lit("ad"),
        F.lit("time_increment"), F.lit("1"),
        F.lit("fields"), F.lit(",".join(META_FIELDS)),
    )
    google = F.create_map(
        F.lit("query"),
        F.format_string(
            f"SELECT {', '.join(GOOGLE_FIELDS)} FROM ad_group WHERE segments.date BETWEEN '%s' AND '%s'",
            F.date_format("window_start", fmt), F.date_format("window_end", fmt),
        ),
    )
    params = F.when(F.col("platform") == "meta", meta).otherwise(google)
    return plan.select(*ACCOUNT_KEY, "platform", "window_no", params.alias("params"))


def ads_request_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Parameters of every planned Meta and Google request."""
    return ad_request_parameters(ads_request_plan(spark, root))
