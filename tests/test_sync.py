"""The CRM sync and the per-tenant export."""

import datetime as dt
from collections import Counter

import pandas as pd
import pyarrow as pa

from syncweave import schemas
from syncweave.plans import crm_sync, snapshots
from syncweave.session import run_dir
from syncweave.sources import files
from syncweave.sources.tables import read_table
from tests import brute
from tests.util import assert_same, bag, collect


def _excluded(root):
    out = {}
    for a in brute.rows(root, "crm_accounts"):
        ex = {x for x in (a["exception_tables"] or "").replace(" ", "").split(",") if x}
        out[a["project_id"]] = out.get(a["project_id"], ex) & ex
    return out


def test_sync_returns_latest_over_log_and_committed_pages(spark, root, duck):
    excluded = _excluded(root)
    staged = [r for r in brute.deal_page_ingest(root) if r[8] in excluded and "fact_deals" not in excluded[r[8]]]
    cols = [*schemas.names(schemas.DEAL_COLUMNS), "project_id", "insert_date"]
    duck.register("staged_rows", pa.Table.from_pandas(pd.DataFrame(staged, columns=cols)))
    sql = snapshots.LATEST_DEALS_SQL.replace(
        "FROM deal_log", f"FROM (SELECT {', '.join(cols)} FROM deal_log UNION ALL SELECT {', '.join(cols)} FROM staged_rows)")
    expected = bag(duck.execute(sql).fetchall())
    first = collect(crm_sync.crm_sync(spark, root))
    assert_same(first, expected)
    assert_same(collect(crm_sync.crm_sync(spark, root)), first)


def test_a_second_sync_keeps_categories_and_adds_nothing_twice(spark, root):
    out = run_dir(spark, "sync-test")
    first = crm_sync.sync(spark, root, out)
    deals, categories = collect(first.current["fact_deals"]), collect(first.current["dim_deals_categories"])
    staged = {name: rows.count() for name, rows in first.staged.items()}
    again = crm_sync.sync(spark, root, out)
    assert {name: rows.count() for name, rows in again.staged.items()} == staged and staged["fact_deals"]
    assert collect(again.current["fact_deals"]) == deals
    # The next run's pages hold no categories: those of the first run stay.
    later = crm_sync.sync(spark, root, out, dt.datetime(2025, 1, 2), "crm_next_pages")
    assert categories and collect(later.current["dim_deals_categories"]) == categories
    assert later.staged["fact_deals"].count() > staged["fact_deals"]


def test_export_round_trips_every_tenant_table(spark, root):
    tables = crm_sync.final_tables(spark, root)
    accounts = read_table(spark, root, "crm_accounts")
    out = run_dir(spark, "export-test")
    written = crm_sync.export_tenants(tables, accounts, out).collect()
    folders = {}
    for a in brute.rows(root, "crm_accounts"):
        parts = [a["export_directory"] or "/exports/default", a["project_name"], a["project_id"]]
        folders.setdefault(a["project_id"], set()).add("/".join(p for p in parts if p is not None))
    for name, df in tables.items():
        place, rows = df.columns.index("project_id"), collect(df)
        expected = {}
        for row, n in rows.items():
            for folder in folders.get(row[place], ()):
                expected.setdefault(f"{folder}/{name}.csv", Counter())[row] += n
        assert {r["path"]: r["row_count"] for r in written if r["table_name"] == name} == {p: c.total() for p, c in expected.items()}
        back = files.read_csv(spark, [f"{out}{p}" for p in expected], df.schema, sep=";")
        assert_same(collect(back), sum(expected.values(), Counter()))
        path = max(expected)  # one file read on its own holds that tenant's rows
        assert_same(collect(files.read_csv(spark, f"{out}{path}", df.schema, sep=";")), expected[path])
