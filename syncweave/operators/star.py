"""The ad star schema: an ad dimension with dense surrogate keys and a daily
marketing fact that refers to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.operators.incremental import ACCOUNT_KEY
from syncweave.operators.numbering import dense_numbers

AD_KEY = [*ACCOUNT_KEY, "ad_id"]
GROUP = ["project_name", "platform"]
KEY_ORDER = ["first_date", "account_id", "ad_id", "source_id"]


def routed_history(history: DataFrame, routes: DataFrame) -> DataFrame:
    """History rows of routed accounts with their ``platform``.

    ``routes`` holds distinct account keys with a platform; it is a
    registry-sized table, so the join broadcasts.
    """
    return history.join(routes.select(*ACCOUNT_KEY, "platform"), ACCOUNT_KEY)


def first_seen(rows: DataFrame) -> DataFrame:
    """One row per ad and platform with the values of its first row: the
    earliest by date, then ad name, then campaign name. ``min`` over a
    struct is a partial aggregate, so a hot ad is reduced on the map side."""
    first = F.min(F.struct("date", "ad_name", "campaign_name"))
    return rows.groupBy(*AD_KEY, "platform").agg(first.alias("_f")).select(
        *AD_KEY, "platform",
        F.col("_f.date").alias("first_date"),
        F.col("_f.ad_name").alias("ad_name"),
        F.col("_f.campaign_name").alias("campaign_name"),
    )


def number_ads(ads: DataFrame, offset: DataFrame | None = None) -> DataFrame:
    """Dense ``cons_ad_id`` per (project_name, platform) in first-seen order:
    first date, then account, ad and source id. With ``offset`` (per group
    ``next_key``) numbering continues from there instead of 0. Numbering is
    distributed: a project with most of the ads still spreads over tasks."""
    numbered = dense_numbers(ads, GROUP, KEY_ORDER, "_rn")
    if offset is None:
        return numbered.withColumn("cons_ad_id", F.col("_rn").cast("bigint")).drop("_rn")
    return (
        numbered.join(offset, GROUP, "left")
        .withColumn("cons_ad_id", (F.coalesce("next_key", F.lit(0)) + F.col("_rn")).cast("bigint"))
        .drop("_rn", "next_key")
    )


def ad_dimension(rows: DataFrame) -> DataFrame:
    """Working dimension: one row per ad with its account and surrogate key."""
    return number_ads(first_seen(rows))


def publish_dimension(dim: DataFrame) -> DataFrame:
    """Published dimension: the account id is not exposed."""
    return dim.select("cons_ad_id", "platform", "ad_id", "ad_name", "campaign_name",
                      "project_name", "source_id")


def extend_dimension(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """Extend an existing dimension: known ads keep their key, new ads are
    numbered on from the group's largest key."""
    ads = first_seen(rows)
    known = ads.join(
        existing.select(*AD_KEY, "platform", "cons_ad_id"), [*AD_KEY, "platform"], "left"
    )
    offset = existing.groupBy(*GROUP).agg((F.max("cons_ad_id") + 1).alias("next_key"))
    fresh = number_ads(known.filter(F.col("cons_ad_id").isNull()).drop("cons_ad_id"), offset)
    old = known.filter(F.col("cons_ad_id").isNotNull())
    return old.withColumn("is_new", F.lit(False)).unionByName(fresh.withColumn("is_new", F.lit(True)))


def attach_keys(rows: DataFrame, dim: DataFrame, null_safe: bool = True) -> DataFrame:
    """Left-join history rows to the dimension on the full ad key; rows whose
    ad is not in the dimension keep a NULL key. No aggregation."""
    d = dim.select(*[F.col(c).alias(f"_d_{c}") for c in AD_KEY], "cons_ad_id")
    cond = None
    for c in AD_KEY:
        eq = F.col(c).eqNullSafe(F.col(f"_d_{c}")) if null_safe else F.col(c) == F.col(f"_d_{c}")
        cond = eq if cond is None else cond & eq
    return rows.join(d, cond, "left").drop(*[f"_d_{c}" for c in AD_KEY])


def marketing_fact(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily fact rows (repeats kept) with their ad's surrogate key."""
    d = dim.select(*AD_KEY, "platform", "cons_ad_id")
    return rows.join(d, [*AD_KEY, "platform"], "left").select(
        "cons_ad_id", "platform", "date", "impressions", "reach", "clicks", "spend",
        "project_name", "source_id",
    )
