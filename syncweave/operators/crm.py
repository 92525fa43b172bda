"""Decoding landed CRM pages into typed staging rows and dictionaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncweave import schemas
from syncweave.functions.convert import convert, ntz, to_timestamp_day_first
from syncweave.functions.records import (
    TYPED_RECORD, cut19, date_like_key, fold_keys, get, is_date_like, json_type, list_at, list_texts, parses,
)
from syncweave.session import prepare
from syncweave.sources.pages import (
    committed_pages, explode_records, one_fetch_per_page, parsed_pages, with_crm_records,
)

PAGE_KEY = ["request_id", "page_no", "fetched_at", "pos"]


def conform(record: Column, columns: Sequence[tuple[str, str]], cut_dates: bool = True,
            typed: bool = True) -> list[Column]:
    """Project an open-keyed record onto ``columns``.

    Keys match column names ignoring case, the last spelling wins; missing
    keys give NULL, other keys are dropped. Values of date- or time-named
    columns keep their first 19 characters (the offset is dropped, not
    converted). With ``typed`` each value converts exactly to its column
    type or becomes NULL.
    """
    folded = fold_keys(record)
    out = []
    for name, dtype in columns:
        raw = get(folded, name)
        if cut_dates and is_date_like(name):
            raw = cut19(raw)
        out.append((convert(raw, dtype) if typed else raw).alias(name))
    return out


def page_records(pages: DataFrame, pages_table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Records of good pages of one table (every fetch, no commit rule)."""
    tbl = with_crm_records(pages.filter(F.col("table_name") == pages_table), pages_table).filter("good")
    return explode_records(tbl, [*PAGE_KEY[:3], "project_id", *keep])


def raw_page_records(pages: DataFrame) -> DataFrame:
    """Every record of every good CRM list page, keys as received."""
    tbl = with_crm_records(pages.filter(F.col("table_name") != "custom_fields")).filter("good")
    return explode_records(tbl, ["project_id", "table_name", *PAGE_KEY[:3]]).select(
        "project_id", "table_name", "request_id", "page_no", "fetched_at", "pos", "record"
    )


def ingest(pages: DataFrame, table: schemas.CrmTable, as_of: dt.datetime) -> DataFrame:
    """Typed staging rows of the committed requests of one delta table,
    stamped with the run's load time."""
    return staging_rows(committed_pages(pages, table.pages_table), table, as_of)


def staging_rows(pages: DataFrame, table: schemas.CrmTable, as_of: dt.datetime) -> DataFrame:
    """Every record of parsed pages as a row of the table's staging log."""
    records = explode_records(pages, ["project_id"])
    cols = conform(F.col("record"), table.columns)
    stamp = ntz(as_of).alias("insert_date")
    if table in (schemas.DEALS_STAGE_HISTORY, schemas.LEADS_STAGE_HISTORY):
        return records.select(*cols, stamp, "project_id")
    return records.select(*cols, "project_id", stamp)


def good_dictionary_fetches(pages: DataFrame, pages_table: str) -> tuple[DataFrame, DataFrame]:
    """(tenants whose dictionary fetch fully succeeded, their chosen pages)."""
    tbl = parsed_pages(pages, pages_table)
    tenants = tbl.groupBy("project_id").agg(F.bool_and("good").alias("ok")).filter("ok").select("project_id")
    chosen = one_fetch_per_page(tbl.join(tenants, "project_id", "left_semi"))
    return tenants, chosen


def decode_status_dictionary(pages: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(tenants refreshed, their freshly fetched status rows)."""
    tenants, chosen = good_dictionary_fetches(pages, "dim_status")
    rows = explode_records(chosen, ["project_id"]).select(
        *conform(F.col("record"), schemas.STATUS_COLUMNS, cut_dates=False),
        ntz(as_of).alias("insert_date"), "project_id",
    )
    return tenants, rows


def decode_categories(pages: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(tenants refreshed, their deal funnels). Sort and entity type are integers."""
    tenants, chosen = good_dictionary_fetches(pages, "dim_deals_categories")
    rows = explode_records(chosen, ["project_id"]).select(
        *conform(F.col("record"), schemas.CATEGORY_COLUMNS, cut_dates=False),
        "project_id", ntz(as_of).alias("insert_date"),
    )
    return tenants, rows


def replace_tenants(stored: DataFrame, refreshed_tenants: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace the rows of refreshed tenants; keep every other tenant's rows.

    A tenant whose fetch succeeded with an empty list ends with no rows.
    """
    kept = stored.join(refreshed_tenants, "project_id", "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def raw_deal_values(pages: DataFrame) -> DataFrame:
    """Deal records of good pages conformed to the deal columns as text."""
    recs = page_records(pages, "fact_deals_tmp")
    return recs.select(*PAGE_KEY, *conform(F.col("record"), schemas.DEAL_COLUMNS, cut_dates=False, typed=False))


def conversion_failures(pages: DataFrame) -> DataFrame:
    """Every raw deal value of a non-text column that does not convert exactly
    to its declared type (and so is staged as NULL)."""
    raw = raw_deal_values(pages)
    checks = []
    for name, dtype in schemas.DEAL_COLUMNS:
        if dtype == "string":
            continue
        text = cut19(F.col(name)) if is_date_like(name) else F.col(name)
        failed = F.col(name).isNotNull() & convert(text, dtype).isNull()
        checks.append(F.when(failed, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw"))))
    return raw.select(*PAGE_KEY, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f")).select(
        *PAGE_KEY, "f.column_name", "f.raw"
    )


def date_fields(pages: DataFrame) -> DataFrame:
    """String values of date-, time- or deadline-named keys of deal records,
    with their first 19 characters."""
    tbl = pages.filter((F.col("table_name") == "fact_deals_tmp") & (F.col("status") == 200))
    typed = tbl.select(
        *PAGE_KEY[:3],
        F.posexplode(list_at(F.col("body"), ("result",), TYPED_RECORD)).alias("pos", "rec"),
    ).filter(F.col("rec").isNotNull())
    return (
        typed.select(*PAGE_KEY[:3], F.col("pos").cast("int").alias("pos"), F.explode("rec").alias("field", "v"))
        .filter(date_like_key(F.col("field"), ("deadline",)) & (F.schema_of_variant("v") == "STRING"))
        .select(*PAGE_KEY, "field", F.col("v").cast("string").alias("raw"))
        .withColumn("value", cut19(F.col("raw")))
    )


def unknown_fields(pages: DataFrame) -> DataFrame:
    """Per tenant and table, record fields no column takes, and how many
    records hold them (one fetch per page counted)."""
    known = {
        "fact_deals_tmp": schemas.names(schemas.DEAL_COLUMNS),
        "fact_leads_tmp": schemas.names(schemas.LEAD_COLUMNS),
    }
    tbl = with_crm_records(pages.filter(F.col("table_name").isin(*known)))
    chosen = one_fetch_per_page(tbl.withColumn("_tie", F.xxhash64("body")).drop("body")).filter("good")
    recs = explode_records(chosen, ["project_id", "table_name", *PAGE_KEY[:2]])
    known_col = F.when(F.col("table_name") == "fact_deals_tmp", F.array(*map(F.lit, known["fact_deals_tmp"]))) \
        .otherwise(F.array(*map(F.lit, known["fact_leads_tmp"])))
    fields = recs.select(
        "project_id", "table_name", "request_id", "page_no", "pos",
        F.explode(F.array_distinct(F.transform(F.map_keys("record"), F.lower))).alias("field"),
        known_col.alias("_known"),
    ).filter(~F.array_contains(F.col("_known"), F.col("field")))
    return fields.groupBy("project_id", "table_name", "field").agg(F.count(F.lit(1)).alias("records"))


def quarantine_crm(pages: DataFrame) -> DataFrame:
    """CRM pages that cannot be used, with the first reason that applies."""
    if "reason" in pages.columns:
        return pages.filter(F.col("reason").isNotNull()).drop("records", "good", "_tie")
    meta = F.from_json(F.col("body"), "`result` map<string,string>").getField("result")
    tbl = with_crm_records(pages)
    has = F.when(F.col("table_name") == "custom_fields", meta.isNotNull()).otherwise(F.col("records").isNotNull())
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(~parses(F.col("body")), "unparseable")
        .when(~has, "no_records")
    )
    return tbl.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("records", "good")


def task_history_events(pages: DataFrame) -> DataFrame:
    """Task change events of good task-history pages, one row per record."""
    recs = page_records(pages, "tasks_history_tmp", keep=["task_id"])
    val = F.from_json(get(F.col("record"), "value"), "map<string,string>")
    return recs.select(
        *PAGE_KEY, "task_id",
        to_timestamp_day_first(get(F.col("record"), "createdDate")).alias("created_date"),
        get(F.col("record"), "field").alias("field_name"),
        get(val, "from").alias("value_before"),
        get(val, "to").alias("value_after"),
        "project_id",
    )


def task_links_from_pages(pages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Staged task-link rows from task pages: one per element of a non-empty
    ``ufCrmTask`` list (key matched ignoring case), one fetch per page."""
    pages = pages.withColumn("typed", list_at(F.col("body"), ("result",), TYPED_RECORD))
    chosen = one_fetch_per_page(parsed_pages(pages, "tasks_tmp")).filter("good")
    recs = chosen.select("project_id", F.explode(F.arrays_zip("records", "typed")).alias("task")).filter("task.records is not null")
    folded = fold_keys(F.col("task.records"))
    links = list_texts(get(fold_keys(F.col("task.typed")), "ufcrmtask"))
    return recs.select(
        get(folded, "id").alias("id"),
        convert(cut19(get(folded, "changeddate")), "timestamp_ntz").alias("changeddate"),
        F.explode(links).alias("ufcrmtask"),
        "project_id",
        ntz(as_of).alias("insert_date"),
    )


def custom_field_rows(pages: DataFrame, pages_table: str = "deals_custom_fields_tmp") -> DataFrame:
    """Long rows ``(id, field, value)`` of custom-field records, keeping
    only non-empty values: NULL, '', numeric zero, false, [] and {} are
    dropped; the string '0' stays. Value text is as received (compact JSON
    for non-strings)."""
    prepare(pages.sparkSession)
    tbl = pages.filter((F.col("table_name") == pages_table) & (F.col("status") == 200))
    both = tbl.select(
        *PAGE_KEY[:3], "project_id",
        F.arrays_zip(
            list_at(F.col("body"), ("result",)).alias("text"),
            list_at(F.col("body"), ("result",), TYPED_RECORD).alias("typed"),
        ).alias("recs"),
    )
    recs = both.select(*PAGE_KEY[:3], "project_id", F.posexplode("recs").alias("pos", "r")).filter(
        F.col("r.text").isNotNull()
    )
    recs = recs.select(
        *PAGE_KEY[:3], F.col("pos").cast("int").alias("pos"), "project_id",
        F.col("r.text").alias("text"), F.col("r.typed").alias("typed"),
        get(F.col("r.text"), "ID").alias("id"),
        convert(cut19(get(F.col("r.text"), "DATE_MODIFY")), "timestamp_ntz").alias("date_modify"),
    )
    typed_value = F.try_element_at(F.col("typed"), F.col("field"))
    fields = recs.select("*", F.explode("text").alias("field", "value")).withColumn(
        "_t", F.schema_of_variant(typed_value)
    )
    num = typed_value.try_cast("double")
    is_number = F.col("_t").startswith("BIGINT") | F.col("_t").startswith("DECIMAL") | \
        F.col("_t").startswith("DOUBLE") | F.col("_t").startswith("FLOAT") | F.col("_t").startswith("INT")
    empty = (
        F.col("value").isNull()
        | ((F.col("_t") == "STRING") & (F.col("value") == ""))
        | (is_number & (num == 0))
        | ((F.col("_t") == "BOOLEAN") & (F.col("value") == "false"))
        | (F.col("_t").startswith("ARRAY") & (F.col("value") == "[]"))
        | (F.col("_t").startswith("OBJECT") & (F.col("value") == "{}"))
    )
    return fields.filter(~empty).select(*PAGE_KEY, "id", "field", "value", "date_modify", "project_id")


def custom_field_metadata(pages: DataFrame) -> DataFrame:
    """Enumeration items of custom fields, from the tenants' field metadata:
    ``(project_id, uf_id, id, name)``, one fetch per page."""
    tbl = pages.filter(F.col("table_name") == "custom_fields")
    if "good" not in tbl.columns:
        tbl = with_crm_records(tbl, "custom_fields")
    chosen = one_fetch_per_page(tbl).filter("good")
    # Fields and items are read one by one, so an odd one takes no other with it.
    meta = F.from_json(F.col("body"), "`result` map<string, variant>").getField("result")
    fields = chosen.select("project_id", F.explode(meta).alias("uf_id", "meta"))
    items = fields.select("project_id", "uf_id", F.explode(F.try_variant_get("meta", "$.items", "array<variant>")).alias("item"))
    return items.filter(json_type(F.col("item")).startswith("OBJECT")).select(
        "project_id", "uf_id", F.try_variant_get("item", "$.ID", "string").alias("id"),
        F.try_variant_get("item", "$.VALUE", "string").alias("name"))
