"""Account registries that drive every run: CRM tenants and ad accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_EXPORT_ROOT = "/exports/default"


def parse_exclusions(text: Column) -> Column:
    """Comma list of table names, spaces removed, empty parts dropped.

    NULL or blank gives an empty list; order is kept as written.
    """
    parts = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), " ", ""), ",")
    return F.filter(parts, lambda p: p != "")


def crm_registry(accounts: DataFrame, default_root: str = DEFAULT_EXPORT_ROOT) -> DataFrame:
    """Validated CRM tenant registry, identical repeats once.

    ``project_id`` stays text (``007`` keeps its zeros); ``project_name``
    loses edge white space.
    """
    return accounts.distinct().select(
        "project_id",
        F.regexp_replace("project_name", r"^\s+|\s+$", "").alias("project_name"),
        "url",
        "account_id",
        "start_date",
        parse_exclusions(F.col("exception_tables")).alias("exceptions"),
        F.coalesce(F.col("export_directory"), F.lit(default_root)).alias("export_root"),
    )


def conflicting_tenants(registry: DataFrame) -> DataFrame:
    """Tenants listed more than once with differing values."""
    return (
        registry.groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("listings"))
        .filter("listings > 1")
    )


def tenant_settings(accounts: DataFrame) -> DataFrame:
    """One row per tenant: earliest start date and the tables every listing of
    it excludes (a table is loaded if any listing asks for it)."""
    reg = accounts.distinct().select(
        "project_id", "start_date", parse_exclusions(F.col("exception_tables")).alias("exceptions")
    )
    return reg.groupBy("project_id").agg(
        F.min("start_date").alias("start_date"),
        F.reduce(
            F.collect_list("exceptions"),
            F.lit(None).cast("array<string>"),
            lambda acc, x: F.when(acc.isNull(), x).otherwise(F.array_intersect(acc, x)),
        ).alias("exceptions"),
    )


def platform_of(source_name: Column) -> Column:
    """Platform job that loads an account: 'meta' for source 'facebook',
    'google' for 'google' (case-insensitive, no trimming), else NULL."""
    lowered = F.lower(source_name)
    return F.when(lowered == "facebook", "meta").when(lowered == "google", "google")


def route_accounts(accounts: DataFrame) -> DataFrame:
    """Every distinct ad account row with the platform that loads it."""
    return accounts.distinct().withColumn("platform", platform_of(F.col("source_name")))


def routed_accounts(accounts: DataFrame, platform: str | None = None) -> DataFrame:
    """Distinct account keys ``(project_name, source_id, account_id, platform)``
    loaded by a platform job (both when ``platform`` is None)."""
    routed = accounts.select(
        "project_name", "source_id", "account_id", platform_of(F.col("source_name")).alias("platform")
    ).filter(F.col("platform").isNotNull())
    if platform is not None:
        routed = routed.filter(F.col("platform") == platform)
    return routed.distinct()
