"""Requests over two runs: against plain Python, through interruptions, in any order."""

import datetime as dt
import json

import pytest

from syncweave import schemas
from syncweave.plans import crm_plan
from syncweave.sources.ledger import PageLedger
from syncweave.sources.tables import replace_dictionary
from tests.util import  collect
DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 12, 1)
AS_OF = dt.datetime(2025, 1, 1)


def landed(spark, *pages):
    """Deal pages (window, page, status, next page's offset, deal ids), fetched in the
    order of their windows; made up for the test."""
    rows = []
    for window, number, status, following, ids in pages:
        body = json.dumps({"result": [{"ID": i} for i in ids], "next": following} if status == 200 else {"error": "busy"})
        rows.append(("t", "fact_deals_tmp", "crm.deal.list", window, None, START + window * DAY, START + (window + 1) * DAY, number, status,
                     AS_OF + dt.timedelta(minutes=window, seconds=number + (30 if status == 200 else 0)), body))
    return spark.createDataFrame(rows, schemas.schema("crm_pages"))


def ids(frame):
    return sorted(r["id"] for r in frame.collect())


def test_runs_stage_once_and_survive_interruptions(spark, tmp_path, monkeypatch):
    ledger = PageLedger(str(tmp_path), (schemas.FACT_DEALS,))
    first = landed(spark, (0, 0, 200, None, [1, 1]), (1, 0, 200, 50, [2]), (1, 1, 500, None, []), (2, 0, 200, None, [3]))
    ledger.stage(first, "a", AS_OF)
    assert ids(ledger.staged(spark, schemas.FACT_DEALS)) == [1, 1]
    assert [r["reason"] for r in ledger.rejected(spark).collect()] == ["status"]

    retried = landed(spark, (1, 1, 200, None, [4]), (0, 0, 200, None, [1, 1]))
    with monkeypatch.context() as patched:  # stops before the run is committed
        patched.setattr(type(spark), "range", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger.stage(retried, "b", AS_OF)
    assert ids(ledger.staged(spark, schemas.FACT_DEALS)) == [1, 1]
    for _ in range(2):
        ledger.stage(retried, "b", AS_OF)
        assert ids(ledger.staged(spark, schemas.FACT_DEALS, "b")) == [2, 3, 4]
    ledger.stage(retried, "c", AS_OF)
    assert ids(ledger.staged(spark, schemas.FACT_DEALS)) == [1, 1, 2, 3, 4]
    assert ledger.commit_points(spark).first()["committed_until"] == START + 3 * DAY


def test_windows_after_a_gap_wait_for_later_pages(spark, tmp_path):
    ledger, patience = PageLedger(str(tmp_path), (schemas.FACT_DEALS,)), dt.timedelta(minutes=5)
    ledger.stage(landed(spark, (0, 0, 200, None, [1]), (2, 0, 200, None, [3])), "a", AS_OF, patience)
    assert ids(ledger.staged(spark, schemas.FACT_DEALS)) == []
    ledger.stage(landed(spark, (6, 0, 200, None, [7])), "b", AS_OF, patience)
    assert ids(ledger.staged(spark, schemas.FACT_DEALS)) == [1]
    ledger.stage(landed(spark, (1, 0, 200, None, [2])), "c", AS_OF, patience)
    assert ids(ledger.staged(spark, schemas.FACT_DEALS)) == [1, 2, 3]


def test_users_of_incomplete_tenants_stay(spark, tmp_path):
    schema = "id bigint, name string, project_id string"
    users = spark.createDataFrame([(1, "A", "x"), (2, "B", "y"), (3, "C", "z")], schema)
    tenants = users.select("project_id")
    assert replace_dictionary(tenants, users, str(tmp_path)).count() == 3
    fresh = spark.createDataFrame([(4, "D", "x")], schema)
    now = replace_dictionary(tenants.where("project_id <> 'z'"), fresh, str(tmp_path))
    assert sorted((r["project_id"], r["id"]) for r in now.collect()) == [("x", 4), ("z", 3)]


def test_parameters_of_planned_calls(spark):
    start, end = dt.datetime(2024, 12, 1, 5, 6, 7), dt.datetime(2024, 12, 2)
    rows = [("t", name, kind, 0, start, end) for name, kind in (
        ("fact_deals", "delta"), ("deals_stage_history", "delta"), ("leads_stage_history", "delta"), ("dim_deals_categories", "dictionary"), ("dim_status", "dictionary"))]
    plan = spark.createDataFrame(rows, "project_id string, table_name string, kind string, window_no int, window_start timestamp_ntz, window_end timestamp_ntz")
    found = {r["table_name"]: (r["api_method"], r["params"]) for r in crm_plan.list_parameters(plan).collect()}

    def changes(field, **more):
        return {f"filter[>={field}]": "2024-12-01 05:06:07", f"filter[<={field}]": "2024-12-02 00:00:00", f"order[{field}]": "ASC", "order[ID]": "ASC", **more}

    assert found == {
        "fact_deals": ("crm.deal.list", changes("DATE_MODIFY")),
        "deals_stage_history": ("crm.stagehistory.list", changes("CREATED_TIME", entityTypeId="2")),
        "leads_stage_history": ("crm.stagehistory.list", changes("CREATED_TIME", entityTypeId="1")),
        "dim_deals_categories": ("crm.category.list", {"entityTypeId": "2"}), "dim_status": ("crm.status.list", {})}
