"""Landed API response pages: validity, one copy per page, commit points.

Pages are landed once by the paged scan and then read many times, so every
job here is a plain DataFrame transformation over the landed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncweave.functions.records import list_at, parses
from syncweave.session import cut_lineage, prepare
from syncweave.schemas import RECORD_PATHS, record_path

CRM_PATH_TABLES = tuple(RECORD_PATHS)


def crm_records(pages: DataFrame) -> Column:
    """Record list of a CRM page, at the path its table uses.

    Each branch parses only the rows of its table.
    """
    col = None
    for table, path in RECORD_PATHS.items():
        cond, value = F.col("table_name") == table, list_at(F.col("body"), path)
        col = F.when(cond, value) if col is None else col.when(cond, value)
    return col.otherwise(list_at(F.col("body"), ("result",)))


def with_crm_records(pages: DataFrame, pages_table: str | None = None) -> DataFrame:
    """Adds ``records`` (array of record maps) and ``good`` (status 200 with a
    record list). Custom-field metadata pages hold an object, not a list;
    their ``good`` says whether ``result`` is an object. When all pages are
    of one known table, only that table's record path is parsed."""
    prepare(pages.sparkSession)
    meta = F.from_json(F.col("body"), "`result` map<string,string>").getField("result")
    if pages_table == "custom_fields":
        return pages.withColumn("records", F.lit(None).cast("array<map<string,string>>")).withColumn(
            "good", (F.col("status") == 200) & parses(F.col("body")) & meta.isNotNull()
        )
    if pages_table is not None:
        records = list_at(F.col("body"), record_path(pages_table))
        return pages.withColumn("records", records).withColumn(
            "good", (F.col("status") == 200) & parses(F.col("body")) & F.col("records").isNotNull()
        )
    records = crm_records(pages)
    return pages.withColumn("records", records).withColumn(
        "good",
        (F.col("status") == 200) & parses(F.col("body"))
        & F.when(F.col("table_name") == "custom_fields", meta.isNotNull()).otherwise(
            F.col("records").isNotNull()
        ),
    )


def parsed_pages(pages: DataFrame, pages_table: str) -> DataFrame:
    """Pages of one table parsed once, with the raw body replaced by a hash
    that breaks ties between fetches, so later shuffles move records only.
    Pages already parsed by :func:`parse_landed` are only filtered."""
    if "records" in pages.columns and "_tie" in pages.columns:
        return pages.filter(F.col("table_name") == pages_table).drop("body")
    tbl = with_crm_records(pages.filter(F.col("table_name") == pages_table), pages_table)
    return tbl.withColumn("_tie", F.xxhash64("body")).drop("body")


def parse_fetches(pages: DataFrame) -> DataFrame:
    """Every landed CRM page with its parsed ``records``, ``good``, the body hash
    ``_tie`` and a quarantine ``reason``. The raw body stays only on rejected pages,
    which are kept for inspection, and on field metadata."""
    meta = F.from_json(F.col("body"), "`result` map<string,string>").getField("result")
    tbl = with_crm_records(pages)
    has = F.when(F.col("table_name") == "custom_fields", meta.isNotNull()).otherwise(F.col("records").isNotNull())
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(~parses(F.col("body")), "unparseable")
        .when(~has, "no_records")
    )
    return (
        tbl.withColumn("reason", reason)
        .withColumn("_tie", F.xxhash64("body"))
        .withColumn("body", F.when(F.col("reason").isNotNull() | (F.col("table_name") == "custom_fields"), F.col("body")))
    )


def parse_landed(pages: DataFrame) -> DataFrame:
    """:func:`parse_fetches`, materialised: every decoding step of a sync then reads
    this table instead of parsing the bodies again."""
    return cut_lineage(parse_fetches(pages))


REQUEST_KEY = ["project_id", "table_name", "request_id"]


def one_fetch_per_page(pages: DataFrame, good: str = "good", keys: list[str] | None = None) -> DataFrame:
    """Keep one fetch of each page: a good one if any, then the latest
    ``fetched_at``, then the smallest body (or body hash). A page is
    identified by its tenant, table, request and number unless ``keys``
    says otherwise."""
    if keys is None:
        # Hash-partitioning by request satisfies this window and every later
        # join or aggregate on the request, so the pages move only once.
        keys = [*REQUEST_KEY, "page_no"]
        pages = pages.repartition(*REQUEST_KEY)
    tie = "_tie" if "_tie" in pages.columns else "body"
    order = [F.col(good).desc(), F.col("fetched_at").desc(), F.col(tie).asc_nulls_last(),
             F.col("project_id").asc_nulls_last(), F.col("table_name").asc_nulls_last()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return pages.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def request_outcomes(pages: DataFrame, good: str = "good") -> DataFrame:
    """One row per request: tenant, table, window and whether every page of it
    was fetched well at least once."""
    return pages.groupBy("project_id", "table_name", "request_id").agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.bool_and(good).alias("request_good"),
    )


def page_good_any_fetch(pages: DataFrame, good: str = "good") -> DataFrame:
    """Per page (request_id, page_no): good if any of its fetches is good."""
    return pages.groupBy("project_id", "table_name", "request_id", "page_no").agg(
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
        F.bool_or(good).alias(good),
    )


def commit_status(requests: DataFrame, scope: list[str]) -> DataFrame:
    """Mark each request committed or not.

    Within ``scope`` (a tenant and table, or an ad account), a request is
    committed when it is good and its window starts before the earliest
    failed request's window. Later windows wait for the failed one to be
    re-fetched, so the watermark never jumps over a gap.
    """
    first_failed = requests.groupBy(*scope).agg(
        F.min(F.when(~F.col("request_good"), F.col("window_start"))).alias("first_failed_start")
    )
    return requests.join(first_failed, scope, "left").withColumn(
        "committed",
        F.col("request_good")
        & (F.col("first_failed_start").isNull() | (F.col("window_start") < F.col("first_failed_start"))),
    )


def crm_commit_point(pages: DataFrame) -> DataFrame:
    """Per tenant and delta table: how far landed pages can be committed."""
    delta = pages.filter(
        F.col("table_name").isin("fact_deals_tmp", "fact_leads_tmp", "deals_stage_history_tmp")
    )
    per_page = page_good_any_fetch(with_crm_records(delta).drop("body", "records"))
    requests = request_outcomes(per_page)
    status = commit_status(requests, ["project_id", "table_name"])
    return status.groupBy("project_id", "table_name").agg(
        F.max(F.when(F.col("committed"), F.col("window_end"))).alias("committed_until"),
        F.first("first_failed_start").alias("first_failed_start"),
        F.count_if(F.col("request_good")).cast("bigint").alias("good_windows"),
        F.count_if(~F.col("request_good")).cast("bigint").alias("failed_windows"),
    )


def committed_pages(pages: DataFrame, pages_table: str) -> DataFrame:
    """Good pages (one fetch each) of the committed requests of one table,
    with their parsed ``records``."""
    chosen = one_fetch_per_page(parsed_pages(pages, pages_table))
    requests = request_outcomes(chosen)
    status = commit_status(requests, ["project_id", "table_name"]).filter("committed")
    return chosen.join(status.select(*REQUEST_KEY), REQUEST_KEY, "left_semi")


def explode_records(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per list element that is an object: ``keep`` columns, ``pos``
    (0-based place in the list) and ``record``."""
    return (
        pages.select(*keep, F.posexplode("records").alias("pos", "record"))
        .filter(F.col("record").isNotNull())
        .withColumn("pos", F.col("pos").cast("int"))
    )
