"""Declared schemas of every table and the CRM table template.

Schemas are always declared, never inferred: a text tenant key such as
``007`` must stay text, and money must stay decimal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

# Deal columns of the current-state table, in order.
DEAL_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("stage_id", "string"),
    ("opportunity", "decimal(18,2)"),
    ("lead_id", "bigint"),
    ("date_create", "timestamp_ntz"),
    ("date_modify", "timestamp_ntz"),
    ("category_id", "string"),
    ("utm_source", "string"),
]

# Lead columns of the current-state table, in order (project_id follows).
LEAD_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("title", "string"),
    ("name", "string"),
    ("second_name", "string"),
    ("last_name", "string"),
    ("company_title", "string"),
    ("company_id", "string"),
    ("contact_id", "string"),
    ("is_return_customer", "string"),
    ("birthdate", "string"),
    ("status_id", "string"),
    ("status_description", "string"),
    ("comments", "string"),
    ("opportunity", "decimal(18,2)"),
    ("is_manual_opportunity", "string"),
    ("assigned_by_id", "bigint"),
    ("created_by_id", "bigint"),
    ("modify_by_id", "bigint"),
    ("date_create", "timestamp_ntz"),
    ("date_modify", "timestamp_ntz"),
    ("date_closed", "timestamp_ntz"),
    ("opened", "string"),
    ("utm_source", "string"),
    ("utm_medium", "string"),
    ("utm_campaign", "string"),
    ("utm_content", "string"),
    ("utm_term", "string"),
]

# Stage-change event columns, in order.
STAGE_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("type_id", "string"),
    ("owner_id", "string"),
    ("created_time", "timestamp_ntz"),
    ("category_id", "string"),
    ("stage_semantic_id", "string"),
    ("stage_id", "string"),
]

# Lead stage-change event columns, in order.
LEAD_STAGE_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("type_id", "string"),
    ("owner_id", "string"),
    ("created_time", "timestamp_ntz"),
    ("status_semantic_id", "string"),
    ("status_id", "string"),
]

STATUS_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("entity_id", "string"),
    ("status_id", "string"),
    ("name", "string"),
    ("sort", "string"),
    ("category_id", "string"),
]

CATEGORY_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("name", "string"),
    ("sort", "bigint"),
    ("entitytypeid", "bigint"),
]

AD_HISTORY_COLUMNS: list[tuple[str, str]] = [
    ("account_id", "bigint"),
    ("ad_id", "bigint"),
    ("ad_name", "string"),
    ("campaign_id", "bigint"),
    ("campaign_name", "string"),
    ("date", "date"),
    ("impressions", "bigint"),
    ("reach", "bigint"),
    ("clicks", "bigint"),
    ("spend", "decimal(20,6)"),
    ("engagements", "bigint"),
    ("project_name", "string"),
    ("source_id", "bigint"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]


PAGE_COLUMNS = (
    "project_id string, table_name string, api_method string, request_id bigint, task_id string, window_start timestamp_ntz, "
    "window_end timestamp_ntz, page_no int, status int, fetched_at timestamp_ntz, body string"
)

# Stored and landed tables, by name.
TABLES: dict[str, str] = {
    "crm_accounts": "project_id string, project_name string, url string, account_id string, "
    "start_date timestamp_ntz, exception_tables string, export_directory string",
    "ad_accounts": "source_id bigint, source_name string, account_id bigint, project_name string",
    "field_dims": "dim_name string, uf_id string",
    "status_dict": ddl(STATUS_COLUMNS) + ", insert_date timestamp_ntz, project_id string",
    "crm_pages": PAGE_COLUMNS,
    "crm_next_pages": PAGE_COLUMNS,
    "deal_log": ddl(DEAL_COLUMNS) + ", project_id string, insert_date timestamp_ntz",
    "lead_log": ddl(LEAD_COLUMNS) + ", project_id string, insert_date timestamp_ntz",
    "stage_log": ddl(STAGE_COLUMNS) + ", insert_date timestamp_ntz, project_id string",
    "lead_stage_log": ddl(LEAD_STAGE_COLUMNS) + ", insert_date timestamp_ntz, project_id string",
    "task_log": "id string, changeddate timestamp_ntz, ufcrmtask array<string>, "
    "project_id string, insert_date timestamp_ntz",
    "task_changes": "task_id string, created_date timestamp_ntz, field_name string, "
    "value_before string, value_after string, project_id string",
    "ad_daily": ddl(AD_HISTORY_COLUMNS),
    "ad_pages": "project_name string, source_id bigint, account_id bigint, platform string, "
    "window_start date, window_end date, request_id bigint, page_no int, status int, "
    "fetched_at timestamp_ntz, body string",
}


def schema(table: str) -> StructType:
    return StructType.fromDDL(TABLES[table])


@dataclass(frozen=True)
class CrmTable:
    """One entry of the CRM table template.

    ``pages_table`` is the ``table_name`` landed pages carry, ``record_path``
    where the record list sits in the response, ``delta_field`` the record
    key the API filters and orders on (``None`` for dictionaries that are
    reloaded whole) and ``delta_column`` the staged column holding it.
    """

    name: str
    pages_table: str
    api_method: str
    record_path: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]
    delta_field: str | None = None
    delta_column: str | None = None
    log_table: str | None = None
    entity_type_id: str | None = None

    @property
    def kind(self) -> str:
        return "delta" if self.delta_field else "dictionary"


FACT_DEALS = CrmTable(
    "fact_deals", "fact_deals_tmp", "crm.deal.list", ("result",), tuple(DEAL_COLUMNS),
    "DATE_MODIFY", "date_modify", "deal_log",
)
FACT_LEADS = CrmTable(
    "fact_leads", "fact_leads_tmp", "crm.lead.list", ("result",), tuple(LEAD_COLUMNS),
    "DATE_MODIFY", "date_modify", "lead_log",
)
DEALS_STAGE_HISTORY = CrmTable(
    "deals_stage_history", "deals_stage_history_tmp", "crm.stagehistory.list",
    ("result", "items"), tuple(STAGE_COLUMNS), "CREATED_TIME", "created_time", "stage_log", "2",
)
LEADS_STAGE_HISTORY = CrmTable(
    "leads_stage_history", "leads_stage_history_tmp", "crm.stagehistory.list",
    ("result", "items"), tuple(LEAD_STAGE_COLUMNS), "CREATED_TIME", "created_time", "lead_stage_log", "1",
)
DIM_STATUS = CrmTable(
    "dim_status", "dim_status", "crm.status.list", ("result",), tuple(STATUS_COLUMNS),
)
DIM_DEALS_CATEGORIES = CrmTable(
    "dim_deals_categories", "dim_deals_categories", "crm.category.list",
    ("result", "categories"), tuple(CATEGORY_COLUMNS), entity_type_id="2",
)

# The five tables every tenant syncs, in template order.
TEMPLATE: tuple[CrmTable, ...] = (
    FACT_DEALS, FACT_LEADS, DEALS_STAGE_HISTORY, DIM_STATUS, DIM_DEALS_CATEGORIES,
)
DELTA_TABLES = tuple(t for t in TEMPLATE if t.delta_field)

# Where the record list sits in a response, by landed table name; every
# other table keeps its records in a list at ``result``.
RECORD_PATHS: dict[str, tuple[str, ...]] = {
    "deals_stage_history_tmp": ("result", "items"),
    "leads_stage_history_tmp": ("result", "items"),
    "dim_deals_categories": ("result", "categories"),
}


def record_path(pages_table: str) -> tuple[str, ...]:
    return RECORD_PATHS.get(pages_table, ("result",))
