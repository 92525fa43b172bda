"""Reports over stored history: sales funnel, open deals by day, time in stages, lead
conversion, campaign months, gaps in ad history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncweave.operators import star
from syncweave.operators.incremental import ACCOUNT_KEY
from syncweave.operators.numbering import dense_numbers, ordered_steps
from syncweave.plans.ad_jobs import ROUTED_SQL
from syncweave.plans.snapshots import LATEST_DEALS_SQL, LATEST_LEADS_SQL, current_deals, current_leads
from syncweave.sources import registry
from syncweave.sources.tables import read_table

DEAL = ["project_id", "owner_id"]


def deal_moments(stage_log: DataFrame) -> DataFrame:
    """A deal's stage events by time: whether they won or lost it, and its category.

    Events without deal or time are left out; repeated events change nothing.
    """
    return stage_log.where("owner_id is not null and created_time is not null").groupBy(*DEAL, "created_time").agg(
        F.coalesce(F.bool_or(F.col("stage_semantic_id") == "S"), F.lit(False)).alias("won"),
        F.coalesce(F.bool_or(F.col("stage_semantic_id") == "F"), F.lit(False)).alias("lost"),
        F.min("category_id").alias("category_id"))


SALES_FUNNEL_SQL = """
WITH e AS (SELECT project_id, owner_id, created_time, coalesce(bool_or(stage_semantic_id = 'S'), false) AS won,
                  coalesce(bool_or(stage_semantic_id = 'F'), false) AS lost, min(category_id) AS category_id
           FROM stage_log WHERE owner_id IS NOT NULL AND created_time IS NOT NULL GROUP BY ALL),
d AS (SELECT *, min(created_time) OVER deal AS first_time, row_number() OVER (deal ORDER BY created_time DESC) AS r
      FROM e WINDOW deal AS (PARTITION BY project_id, owner_id))
SELECT project_id, category_id, date_trunc('month', first_time)::DATE AS month, count(*) AS deals,
       count(*) FILTER (won) AS won, count(*) FILTER (lost AND NOT won) AS lost, count(*) FILTER (NOT won AND NOT lost) AS open_deals,
       (sum(epoch_us(created_time) - epoch_us(first_time)) FILTER (won))::DOUBLE / 1e6 / 86400.0 / nullif(count(*) FILTER (won), 0) AS avg_days_to_win
FROM d WHERE r = 1 GROUP BY ALL
"""


def sales_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Deals by tenant, category and month of their first event: won, lost or open by
    their last events, and the mean time that winning took."""
    deals = deal_moments(read_table(spark, root, "stage_log")).groupBy(*DEAL).agg(
        F.min("created_time").alias("first"), F.max_by(F.struct("created_time", "won", "lost", "category_id"), "created_time").alias("last"))
    won, lost = F.col("last.won"), F.col("last.lost")
    seconds = (F.col("last.created_time") - F.col("first")).cast("interval second").cast("decimal(18,6)")
    return deals.groupBy("project_id", F.col("last.category_id").alias("category_id"), F.trunc("first", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(won).alias("won"), F.count_if(lost & ~won).alias("lost"),
        F.count_if(~won & ~lost).alias("open_deals"),
        (F.sum(F.when(won, seconds)).cast("double") / 86400.0 / F.nullif(F.count_if(won), F.lit(0))).alias("avg_days_to_win"))


OPEN_DEALS_SQL = """
WITH m AS (SELECT project_id, owner_id, created_time,
                  NOT coalesce(bool_or(stage_semantic_id IN ('S', 'F')), false) AS is_open
           FROM stage_log WHERE owner_id IS NOT NULL AND created_time IS NOT NULL GROUP BY ALL),
v AS (SELECT project_id, id::VARCHAR AS owner_id, date_modify, opportunity FROM deal_log WHERE date_modify IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY project_id, id, date_modify ORDER BY insert_date DESC, opportunity DESC NULLS LAST) = 1),
days AS (SELECT project_id, unnest(generate_series(min(created_time)::DATE, DATE '2024-12-31', INTERVAL 1 DAY)) AS day FROM m GROUP BY project_id),
g AS (SELECT project_id, owner_id, day, day + INTERVAL 1 DAY AS day_end FROM days JOIN (SELECT DISTINCT project_id, owner_id FROM m) USING (project_id))
SELECT g.project_id, g.day::DATE AS day, count(*) FILTER (is_open) AS open_deals,
       coalesce(sum(opportunity) FILTER (is_open), 0)::DECIMAL(28,2) AS open_amount
FROM g ASOF LEFT JOIN m ON g.project_id = m.project_id AND g.owner_id = m.owner_id AND g.day_end > m.created_time
ASOF LEFT JOIN v ON g.project_id = v.project_id AND g.owner_id = v.owner_id AND g.day_end > v.date_modify
GROUP BY ALL
"""
LAST_DAY = dt.date(2024, 12, 31)


def open_deals(stage_log: DataFrame, deal_log: DataFrame, until: dt.date) -> DataFrame:
    """Number and value of each tenant's open deals at the end of every day, from its first
    stage event to ``until``.

    A day's state follows from what had changed by then, however late it was loaded. Each
    deal is first cut to one row for each day on which it changed; only the changes of the
    tenant's totals are summed, so no deal is repeated for the days between.
    """
    moments = deal_moments(stage_log)
    stages = moments.groupBy(*DEAL, F.to_date("created_time").alias("day")).agg(
        F.max_by(~F.col("won") & ~F.col("lost"), "created_time").alias("open"))
    latest = F.max(F.struct("date_modify", "insert_date", "opportunity")).getField("opportunity")
    values = deal_log.where("id is not null and date_modify is not null").groupBy(
        "project_id", F.col("id").cast("string").alias("owner_id"), F.to_date("date_modify").alias("day")).agg(
        F.coalesce(latest, F.lit(0)).cast("decimal(28,2)").alias("amount"))
    changes = stages.unionByName(values, allowMissingColumns=True).groupBy(*DEAL, "day").agg(F.max("open").alias("open"), F.max("amount").alias("amount"))

    by_day = Window.partitionBy(*DEAL).orderBy("day")
    is_open = F.coalesce(F.last("open", ignorenulls=True).over(by_day), F.lit(False))
    amount = F.coalesce(F.last("amount", ignorenulls=True).over(by_day), F.lit(0))
    states = changes.select("project_id", "owner_id", "day", is_open.cast("int").alias("n"), F.when(is_open, amount).otherwise(0).alias("value"))
    steps = states.select("project_id", "day", *[(F.col(c) - F.lag(c, 1, 0).over(by_day)).alias(c) for c in ("n", "value")])

    first = moments.groupBy("project_id").agg(F.to_date(F.min("created_time")).alias("first")).where(F.col("first") <= F.lit(until))
    days = first.select("project_id", F.explode(F.sequence("first", F.lit(until))).alias("day"))
    totals = days.join(steps.groupBy("project_id", "day").agg(F.sum("n").alias("n"), F.sum("value").alias("value")), ["project_id", "day"], "left")
    so_far = Window.partitionBy("project_id").orderBy("day")  # one row a day
    return totals.select("project_id", "day", F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("bigint").alias("open_deals"),
                         F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast("decimal(28,2)").alias("open_amount"))


def open_deals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's open deals and their value on every day up to the end of 2024."""
    return open_deals(read_table(spark, root, "stage_log"), read_table(spark, root, "deal_log"), LAST_DAY)


STAGE_TIME_SQL = """
WITH e AS (SELECT DISTINCT project_id, owner_id, created_time, id, category_id, stage_id FROM stage_log
           WHERE owner_id IS NOT NULL AND created_time IS NOT NULL),
c AS (SELECT *, row_number() OVER deal = 1 OR category_id IS DISTINCT FROM lag(category_id) OVER deal
                OR stage_id IS DISTINCT FROM lag(stage_id) OVER deal AS enters,
             row_number() OVER deal AS place
      FROM e WINDOW deal AS (PARTITION BY project_id, owner_id
                             ORDER BY created_time, id NULLS FIRST, category_id NULLS FIRST, stage_id NULLS FIRST)),
s AS (SELECT *, epoch_us(lead(created_time) OVER (PARTITION BY project_id, owner_id ORDER BY place)) - epoch_us(created_time) AS length
      FROM c WHERE enters)
SELECT project_id, category_id, stage_id, count(*) AS stays, count(length) AS ended,
       median(length) / 86400e6 AS median_days, max(length) / 86400e6 AS longest_days
FROM s GROUP BY ALL
"""


def stage_stays(stage_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(every stay of a deal in a stage, the stays that ended with their ``length`` in
    microseconds), each with ``stage``: tenant, category and stage.

    A stay goes on while events name the same category and stage. Events are numbered
    across tasks, so a deal with very many of them is not sorted in one.
    """
    order = ["created_time", "id", "category_id", "stage_id"]
    events = stage_log.where("owner_id is not null and created_time is not null").select(*DEAL, *order).distinct()
    events = events.withColumn("stage", F.struct("project_id", "category_id", "stage_id"))
    stays = ordered_steps(events, DEAL, order, "stage", previous="earlier").where(~F.col("stage").eqNullSafe(F.col("earlier")))
    stays = stays.drop("step", "earlier").withColumn("stay", F.struct("stage", "created_time"))
    followed = ordered_steps(stays, DEAL, order, "stay", previous="left").where("left is not null")
    seconds = (F.col("created_time") - F.col("left.created_time")).cast("interval second").cast("decimal(18,6)")
    return stays.select("stage"), followed.select("left.stage", (seconds * 1_000_000).cast("bigint").alias("length"))


def exact_median(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group, n, median, greatest`` of ``value``, from the middle rows of each group. They
    are found by numbering across tasks, as a group may hold most of the rows."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.max(value).alias("greatest"))
    middle = F.col("place").isin(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    return (dense_numbers(rows, [group], [value], "place").join(sizes, group).where(middle)
            .groupBy(group, "n", "greatest").agg(F.avg(value).alias("median")))


def stage_time_report(spark: SparkSession, root: str) -> DataFrame:
    """How often deals stayed in each stage, and how long these stays took."""
    stays, ended = stage_stays(read_table(spark, root, "stage_log"))
    lengths = exact_median(ended, "stage", "length")

    def days(length: str) -> Column:
        return F.col(length).cast("double") / F.lit(86_400e6)

    return stays.groupBy("stage").agg(F.count(F.lit(1)).alias("stays")).join(lengths, "stage", "left").select(
        "stage.*", "stays", F.coalesce("n", F.lit(0)).cast("bigint").alias("ended"), days("median").alias("median_days"), days("greatest").alias("longest_days"))


LEAD_CONVERSION_SQL = f"""
WITH l AS (SELECT project_id, id, min(date_create) AS date_create, min(nullif(lower(trim(utm_source, E' \\t\\r\\n')), '')) AS utm_source
           FROM ({LATEST_LEADS_SQL}) GROUP BY ALL),
d AS (SELECT project_id, id, min(lead_id) AS lead_id, max(opportunity) AS opportunity FROM ({LATEST_DEALS_SQL}) GROUP BY ALL),
e AS (SELECT project_id, owner_id, created_time, coalesce(bool_or(stage_semantic_id = 'S'), false) AS won
      FROM stage_log WHERE owner_id IS NOT NULL AND created_time IS NOT NULL GROUP BY ALL),
w AS (SELECT project_id, owner_id, arg_max(won, created_time) AS won FROM e GROUP BY ALL),
j AS (SELECT l.*, d.id AS deal, d.opportunity, coalesce(w.won, false) AS won FROM l
      LEFT JOIN d ON d.project_id = l.project_id AND d.lead_id = l.id
      LEFT JOIN w ON w.project_id = d.project_id AND w.owner_id = d.id::VARCHAR)
SELECT project_id, utm_source, date_trunc('month', date_create)::DATE AS month, count(DISTINCT id) AS leads,
       count(DISTINCT id) FILTER (deal IS NOT NULL) AS converted_leads, count(deal) AS deals, count(*) FILTER (won) AS won_deals,
       coalesce(sum(opportunity) FILTER (won), 0)::DECIMAL(28,2) AS won_amount
FROM j GROUP BY ALL
"""


def lead_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    """What became of the leads of each month and traffic source: deals, won deals and
    their value. Sources are compared without case and outer white space.

    Tied versions of a lead or deal count as one. Deals are summed by lead before they
    meet the leads, so a lead with very many deals moves as one row.
    """
    source = F.nullif(F.lower(F.btrim("utm_source", F.lit(" \t\r\n"))), F.lit(""))
    leads = current_leads(read_table(spark, root, "lead_log")).groupBy("project_id", "id").agg(
        F.min("date_create").alias("date_create"), F.min(source).alias("utm_source"))
    deals = current_deals(read_table(spark, root, "deal_log")).groupBy("project_id", "id").agg(
        F.min("lead_id").alias("lead_id"), F.max("opportunity").alias("opportunity")).where("lead_id is not null")
    won = deal_moments(read_table(spark, root, "stage_log")).groupBy(*DEAL).agg(F.max_by("won", "created_time").alias("won")).where("won")
    by_lead = deals.withColumn("owner_id", F.col("id").cast("string")).join(won, DEAL, "left").groupBy(
        "project_id", F.col("lead_id").alias("id")).agg(
        F.count(F.lit(1)).alias("deals"), F.count_if("won").alias("won_deals"), F.sum(F.when(F.col("won"), F.col("opportunity"))).alias("won_amount"))
    return leads.join(by_lead, ["project_id", "id"], "left").groupBy("project_id", "utm_source", F.trunc("date_create", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("leads"), F.count("deals").alias("converted_leads"), F.coalesce(F.sum("deals"), F.lit(0)).alias("deals"),
        F.coalesce(F.sum("won_deals"), F.lit(0)).alias("won_deals"), F.coalesce(F.sum("won_amount"), F.lit(0)).cast("decimal(28,2)").alias("won_amount"))


CAMPAIGN_MONTH_SQL = f"""
WITH h AS (SELECT h.*, a.platform FROM ad_daily h JOIN ({ROUTED_SQL}) a USING (project_name, source_id, account_id)),
r AS (SELECT DISTINCT * FROM h WHERE platform = 'meta' UNION ALL SELECT * FROM h WHERE platform = 'google')
SELECT project_name, platform, campaign_id, date_trunc('month', date)::DATE AS month,
       first(campaign_name ORDER BY date DESC, campaign_name) FILTER (campaign_name IS NOT NULL) AS campaign_name,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(spend)::DECIMAL(30,6) AS spend,
       sum(clicks)::DOUBLE / nullif(sum(impressions), 0) AS ctr, sum(spend)::DOUBLE / nullif(sum(clicks), 0) AS cpc
FROM r GROUP BY ALL
"""


def campaign_month_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost and response of every campaign, named as on its last day of the month.

    Repeated Meta rows are stored twice by mistake and count once; equal Google rows come
    from sibling ads and all count.
    """
    rows = star.routed_history(read_table(spark, root, "ad_daily"), registry.routed_accounts(read_table(spark, root, "ad_accounts")))
    rows = rows.where("platform = 'meta'").distinct().union(rows.where("platform = 'google'"))
    latest = F.when(F.col("campaign_name").isNotNull(), F.struct((-F.unix_date("date")).alias("age"), "campaign_name"))
    months = rows.groupBy("project_name", "platform", "campaign_id", F.trunc("date", "MM").alias("month")).agg(
        F.min(latest).getField("campaign_name").alias("campaign_name"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"))
    return (months.withColumn("ctr", F.col("clicks") / F.nullif("impressions", F.lit(0)))
            .withColumn("cpc", F.col("spend").cast("double") / F.nullif("clicks", F.lit(0))))


ADS_HISTORY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT project_name, source_id, account_id, date FROM ad_daily),
n AS (SELECT *, lead(date) OVER (PARTITION BY project_name, source_id, account_id ORDER BY date) AS following FROM d)
SELECT project_name, source_id, account_id, platform, date + 1 AS gap_start, following - 1 AS gap_end, (following - date - 1)::INTEGER AS days
FROM n JOIN ({ROUTED_SQL}) USING (project_name, source_id, account_id) WHERE following - date > 1
"""


def ads_history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days missing between an account's first and last stored day, as ranges to request.

    An account has one row a day here, so the calendar bounds its window.
    """
    days = read_table(spark, root, "ad_daily").select(*ACCOUNT_KEY, "date").distinct()
    missing = days.withColumn("following", F.lead("date").over(Window.partitionBy(*ACCOUNT_KEY).orderBy("date"))).withColumn(
        "days", F.date_diff("following", "date") - 1).where("days > 0")
    return missing.join(registry.routed_accounts(read_table(spark, root, "ad_accounts")), ACCOUNT_KEY).select(
        *ACCOUNT_KEY, "platform", F.date_add("date", 1).alias("gap_start"), F.date_sub("following", 1).alias("gap_end"), "days")
