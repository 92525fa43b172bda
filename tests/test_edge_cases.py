"""Hand-made edge cases. All rows here are invented for the tests."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from syncweave import schemas
from syncweave.functions.convert import to_timestamp_day_first
from syncweave.operators import ads, crm, incremental, snapshot, star
from syncweave.sources import files, registry
from syncweave.sources.pages import crm_commit_point
from syncweave.session import prepare

T = dt.datetime
D = dt.date
DEAL_OUT = [*schemas.names(schemas.DEAL_COLUMNS), "project_id"]


def deals(spark, rows):
    full = [(r.get("id"), r.get("stage_id", "NEW"), None, None, None, r.get("date_modify"), None, None,
             r["project_id"], r["insert_date"]) for r in rows]
    return spark.createDataFrame(full, schemas.schema("deal_log"))


def page(project, table, request, page_no, body, status=200, start=None, end=None, fetched=T(2025, 1, 1), task=None):
    return (project, table, "m", request, task, start, end, page_no, status, fetched,
            body if isinstance(body, str) else json.dumps(body))


def pages_df(spark, rows):
    prepare(spark)
    return spark.createDataFrame(rows, schemas.schema("crm_pages"))


def test_equal_ids_in_two_tenants_are_two_deals(spark):
    log = deals(spark, [dict(id=7, project_id="A", date_modify=T(2024, 1, 1), insert_date=T(2024, 1, 2)),
                        dict(id=7, project_id="B", date_modify=T(2024, 1, 1), insert_date=T(2024, 1, 2))])
    out = snapshot.latest_versions(log, ["project_id", "id"], DEAL_OUT).collect()
    assert sorted(r.project_id for r in out) == ["A", "B"]


def test_older_replay_never_displaces_newer(spark):
    log = deals(spark, [dict(id=1, project_id="A", stage_id="WON", date_modify=T(2024, 2, 1), insert_date=T(2024, 2, 2)),
                        dict(id=1, project_id="A", stage_id="NEW", date_modify=T(2024, 1, 1), insert_date=T(2024, 3, 1))])
    latest = snapshot.latest_versions(log, ["project_id", "id"], DEAL_OUT).collect()
    assert [r.stage_id for r in latest] == ["WON"]
    strict = snapshot.latest_versions_independent_max(log, ["id"], DEAL_OUT).collect()
    assert strict == []


def test_repeats_collapse_ties_stay_null_ids_drop(spark):
    base = dict(id=1, project_id="A", date_modify=T(2024, 1, 1), insert_date=T(2024, 1, 2))
    log = deals(spark, [base, base, {**base, "stage_id": "LOSE"}, {**base, "id": None}])
    out = snapshot.latest_versions(log, ["project_id", "id"], DEAL_OUT).collect()
    assert sorted(r.stage_id for r in out) == ["LOSE", "NEW"]


def test_upsert_equals_rebuild(spark):
    rows = [dict(id=i % 3, project_id="A", stage_id=f"S{i}", date_modify=T(2024, 1, 1 + i % 4),
                 insert_date=T(2024, 1, 1 + i)) for i in range(12)]
    log = deals(spark, rows)
    cols = [*DEAL_OUT, "insert_date"]
    early = snapshot.latest_versions(log.filter(F.col("insert_date") < T(2024, 1, 7)), ["project_id", "id"], cols)
    merged = snapshot.upsert_latest(early, log.filter(F.col("insert_date") >= T(2024, 1, 7)), ["project_id", "id"], DEAL_OUT)
    full = snapshot.latest_versions(log, ["project_id", "id"], DEAL_OUT)
    assert sorted(merged.select(*DEAL_OUT).collect()) == sorted(full.collect())


def test_failed_window_stops_later_windows(spark):
    good = {"result": [{"ID": "1", "DATE_MODIFY": "2024-03-01T10:15:30+03:00"}]}
    rows = [page("A", "fact_deals_tmp", 1, 0, good, start=T(2024, 3, 1), end=T(2024, 3, 2)),
            page("A", "fact_deals_tmp", 2, 0, "<html>", start=T(2024, 3, 2), end=T(2024, 3, 3)),
            page("A", "fact_deals_tmp", 3, 0, good, start=T(2024, 3, 3), end=T(2024, 3, 4))]
    pages = pages_df(spark, rows)
    staged = crm.ingest(pages, schemas.FACT_DEALS, T(2025, 1, 1)).collect()
    assert len(staged) == 1
    assert staged[0].date_modify == T(2024, 3, 1, 10, 15, 30)
    point = crm_commit_point(pages).collect()[0]
    assert (point.committed_until, point.first_failed_start, point.good_windows, point.failed_windows) == (
        T(2024, 3, 2), T(2024, 3, 2), 2, 1)


def test_window_with_two_pages_gives_both(spark):
    rows = [page("A", "fact_deals_tmp", 1, 0, {"result": [{"ID": "1"}], "next": 50}, start=T(2024, 3, 1)),
            page("A", "fact_deals_tmp", 1, 1, {"result": [{"ID": "2"}]}, start=T(2024, 3, 1))]
    staged = crm.ingest(pages_df(spark, rows), schemas.FACT_DEALS, T(2025, 1, 1)).collect()
    assert sorted(r.id for r in staged) == [1, 2]


def test_dictionary_failed_fetch_keeps_rows_empty_success_clears(spark):
    stored = spark.createDataFrame(
        [(1, "DEAL_STAGE", "NEW", "New", "10", None, T(2024, 1, 1), "A"),
         (1, "DEAL_STAGE", "NEW", "New", "10", None, T(2024, 1, 1), "B")], schemas.schema("status_dict"))
    rows = [page("A", "dim_status", 1, 0, '{"error":"x"}', status=503),
            page("B", "dim_status", 2, 0, {"result": []})]
    tenants, fresh = crm.decode_status_dictionary(pages_df(spark, rows), T(2025, 1, 1))
    out = crm.replace_tenants(stored, tenants, fresh).collect()
    assert [r.project_id for r in out] == ["A"]


def test_key_case_collision_last_wins_and_extras_drop(spark):
    rows = [page("A", "fact_deals_tmp", 1, 0, '{"result":[{"ID":"1","id":"2","X":3}]}')]
    recs = crm.page_records(pages_df(spark, rows), "fact_deals_tmp")
    out = recs.select(*crm.conform(F.col("record"), [("id", "string"), ("name", "string")], typed=False)).collect()
    assert [tuple(r) for r in out] == [("2", None)]


def test_offset_dropped_not_converted_and_empty_is_null(spark):
    rows = [page("A", "fact_deals_tmp", 1, 0,
                 {"result": [{"ID": "1", "DATE_MODIFY": "2024-03-01T10:15:30+03:00", "DATE_CREATE": "",
                              "OPPORTUNITY": "12.345", "LEAD_ID": "1.5"}]}, start=T(2024, 3, 1))]
    r = crm.ingest(pages_df(spark, rows), schemas.FACT_DEALS, T(2025, 1, 1)).collect()[0]
    assert r.date_modify == T(2024, 3, 1, 10, 15, 30)
    assert r.date_create is None and r.opportunity is None and r.lead_id is None


def test_unpivot_keeps_only_string_zero(spark):
    rec = {"ID": "5", "DATE_MODIFY": "2024-03-01T10:15:30+03:00", "A": None, "B": "", "C": 0, "D": False,
           "E": [], "F": {}, "G": "0", "H": 0.0, "I": ["3", "5"], "J": {"a": 1}, "K": True, "L": 7}
    rows = [page("A", "deals_custom_fields_tmp", 1, 0, {"result": [rec]})]
    out = {r.field: r.value for r in crm.custom_field_rows(pages_df(spark, rows)).collect()}
    assert out == {"ID": "5", "DATE_MODIFY": "2024-03-01T10:15:30+03:00", "G": "0", "I": '["3","5"]',
                   "J": '{"a":1}', "K": "true", "L": "7"}


def test_task_links_absent_false_empty_two(spark):
    recs = [{"id": "1"}, {"id": "2", "ufCrmTask": False}, {"id": "3", "ufCrmTask": []},
            {"id": "4", "ufCrmTask": ["D_7", "D_7"]}]
    rows = [page("A", "tasks_tmp", 1, 0, {"result": recs})]
    out = crm.task_links_from_pages(pages_df(spark, rows), T(2025, 1, 1)).collect()
    assert [(r.id, r.ufcrmtask) for r in out] == [("4", "D_7"), ("4", "D_7")]


def test_day_first_times(spark):
    df = spark.createDataFrame([("5.3.2024 9:08:07",), ("05.03.2024 09:08:07",), ("2024-03-05",),
                                ("2024-03-05T09:08:07+03:00",), ("31.02.2024 10:00:00",)], "s string")
    out = [r[0] for r in df.select(to_timestamp_day_first(F.col("s"))).collect()]
    assert out == [T(2024, 3, 5, 9, 8, 7), T(2024, 3, 5, 9, 8, 7), T(2024, 3, 5), None, None]


def test_daily_window_counts(spark):
    as_of = T(2025, 1, 1)
    cutoff = as_of - dt.timedelta(hours=3)
    spans = [(str(h), cutoff - dt.timedelta(hours=h)) for h in (-2, 0, 24, 48, 53)]
    df = spark.createDataFrame(spans, "project_id string, watermark timestamp_ntz")
    counts = {r.project_id: r["count"] for r in incremental.daily_windows(df, as_of).groupBy("project_id").count().collect()}
    assert counts == {"-2": 1, "0": 1, "24": 1, "48": 2, "53": 3}
    last = incremental.daily_windows(df, as_of).filter("project_id = '53' and window_no = 2").collect()[0]
    assert last.window_end == cutoff


def test_weekly_windows_overlap_and_pass_as_of(spark):
    df = spark.createDataFrame([("p", D(2024, 1, 1))], "project_name string, start_date date")
    out = [(r.window_start, r.window_end) for r in incremental.weekly_windows(df, D(2024, 1, 15)).orderBy("window_no").collect()]
    assert out == [(D(2024, 1, 1), D(2024, 1, 8)), (D(2024, 1, 8), D(2024, 1, 15)), (D(2024, 1, 15), D(2024, 1, 22))]


def _history(spark, rows):
    full = [(r.get("account_id", 1), r.get("ad_id", 10), r.get("ad_name", "a"), 5, "c", r["date"], 1, None,
             r.get("clicks", 1), Decimal("1.000000"), None, r.get("project_name", "p"), r.get("source_id", 1))
            for r in rows]
    return spark.createDataFrame(full, schemas.schema("ad_daily"))


def _ad_pages(spark, rows):
    return spark.createDataFrame(rows, schemas.schema("ad_pages"))


def test_meta_shared_day_keeps_latest_window(spark):
    def el(date, clicks):
        return {"account_id": "1", "ad_id": "10", "ad_name": "a", "campaign_id": "5", "campaign_name": "c",
                "date_start": date, "impressions": "1", "reach": "1", "clicks": str(clicks), "spend": "1.00"}
    pages = _ad_pages(spark, [
        ("p", 1, 1, "meta", D(2024, 1, 1), D(2024, 1, 8), 1, 0, 200, T(2025, 1, 1), json.dumps({"data": [el("2024-01-08", 10)]})),
        ("p", 1, 1, "meta", D(2024, 1, 8), D(2024, 1, 15), 2, 0, 200, T(2025, 1, 1), json.dumps({"data": [el("2024-01-08", 12)]})),
    ])
    accounts = spark.createDataFrame([("p", 1, 1)], "project_name string, source_id bigint, account_id bigint")
    history = _history(spark, [dict(date=D(2023, 12, 31))])
    out = ads.meta_refresh(accounts, history, pages).result.filter(F.col("date") == D(2024, 1, 8)).collect()
    assert [r.clicks for r in out] == [12]


def test_new_account_starts_at_default(spark):
    accounts = spark.createDataFrame([("p", 1, 1), ("p", 1, 2)], "project_name string, source_id bigint, account_id bigint")
    history = _history(spark, [dict(date=D(2024, 5, 1))])
    out = {r.account_id: r.start_date for r in incremental.ads_watermarks(accounts, history).collect()}
    assert out == {1: D(2024, 5, 1), 2: D(2022, 1, 1)}


def test_dimension_first_name_shared_id_and_stable_keys(spark):
    rows = _history(spark, [dict(date=D(2024, 1, 1), ad_name="old"), dict(date=D(2024, 1, 2), ad_name="new"),
                            dict(date=D(2024, 1, 3), account_id=2)]).withColumn("platform", F.lit("meta"))
    dim = star.ad_dimension(rows)
    got = {(r.account_id, r.ad_id): (r.cons_ad_id, r.ad_name) for r in dim.collect()}
    assert got == {(1, 10): (0, "old"), (2, 10): (1, "a")}
    later = rows.unionByName(_history(spark, [dict(date=D(2024, 2, 1), ad_id=11)]).withColumn("platform", F.lit("meta")))
    ext = {(r.account_id, r.ad_id): (r.cons_ad_id, r.is_new) for r in star.extend_dimension(dim, later).collect()}
    assert ext == {(1, 10): (0, False), (2, 10): (1, False), (1, 11): (2, True)}


def test_routing_is_case_insensitive_without_trimming(spark):
    df = spark.createDataFrame([(1, "FACEBOOK ", 1, "p"), (2, "GOOGLE", 2, "p"), (3, "Google Ads", 3, "p")],
                               schemas.schema("ad_accounts"))
    assert [r.platform for r in registry.route_accounts(df).orderBy("source_id").collect()] == [None, "google", None]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up text that exercises separators, quotes, new lines and edge spaces.
    texts = ["a;b", 'say "hi"', "line1\nline2", "Привет 🚗", "  edge  ", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, comments string")
    files.write_csv(df, str(tmp_path / "out"), sep=";")
    back = files.read_csv(spark, str(tmp_path / "out"), df.schema, sep=";")
    assert sorted(back.collect()) == sorted(df.collect())


def test_micros_to_currency_exact(spark):
    from syncweave.functions.convert import micros_to_currency
    df = spark.createDataFrame([(1234567,), (0,), (9_000_000_000_000_000_000,)], "m bigint")
    out = [r[0] for r in df.select(micros_to_currency(F.col("m"))).collect()]
    assert out == [Decimal("1.234567"), Decimal("0.000000"), Decimal("9000000000000.000000")]


def test_range_filter_is_inclusive_per_tenant(spark):
    rows = spark.createDataFrame([("A", T(2024, 1, 1)), ("A", T(2024, 1, 2)), ("A", T(2024, 1, 3)), ("B", T(2024, 1, 2))],
                                 "project_id string, date_modify timestamp_ntz")
    bounds = spark.createDataFrame([("A", T(2024, 1, 1), T(2024, 1, 2)), ("B", T(2024, 1, 3), T(2024, 1, 4))],
                                   "project_id string, window_start timestamp_ntz, window_end timestamp_ntz")
    out = sorted(tuple(r) for r in incremental.delta_range_filter(rows, bounds, "date_modify", ["project_id"]).collect())
    assert out == [("A", T(2024, 1, 1)), ("A", T(2024, 1, 2))]


def test_ad_request_parameters(spark):
    from syncweave.plans.ad_jobs import ad_request_parameters
    plan = spark.createDataFrame([("p", 1, 1, "meta", 0, D(2024, 1, 1), D(2024, 1, 8)),
                                  ("p", 2, 2, "google", 0, D(2024, 1, 1), D(2025, 1, 1))],
                                 "project_name string, source_id bigint, account_id bigint, platform string, "
                                 "window_no int, window_start date, window_end date")
    got = {r.platform: r.params for r in ad_request_parameters(plan).collect()}
    assert json.loads(got["meta"]["time_range"]) == {"since": "2024-01-01", "until": "2024-01-08"}
    assert got["meta"]["level"] == "ad" and got["meta"]["time_increment"] == "1"
    assert got["google"]["query"].endswith("BETWEEN '2024-01-01' AND '2025-01-01'")


def test_session_time_zone_does_not_shift_clock_values(spark):
    as_of = T(2025, 1, 1)
    df = spark.createDataFrame([("A", T(2024, 12, 30, 21, 0))], "project_id string, watermark timestamp_ntz")
    rows = [page("A", "fact_deals_tmp", 1, 0, {"result": [{"ID": "1", "DATE_MODIFY": "2024-03-10T02:30:00+03:00"}]},
                 start=T(2024, 3, 1))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        windows = [(r.window_start, r.window_end) for r in incremental.daily_windows(df, as_of).orderBy("window_no").collect()]
        staged = crm.ingest(pages_df(spark, rows), schemas.FACT_DEALS, as_of).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert windows == [(T(2024, 12, 30, 21), T(2024, 12, 31, 21))]
    assert staged.insert_date == as_of and staged.date_modify == T(2024, 3, 10, 2, 30)


def test_history_scan_of_missing_project_is_empty(spark, tmp_path):
    from syncweave.plans.ad_jobs import read_history
    history = _history(spark, [dict(date=D(2024, 1, 1)), dict(date=D(2024, 1, 2), project_name="q")])
    files.write_csv(history, str(tmp_path / "h"), ["project_name"])
    assert read_history(spark, str(tmp_path / "h"), ["p_missing"]).count() == 0
    assert read_history(spark, str(tmp_path / "h"), ["q", "p_missing"]).count() == 1
    assert read_history(spark, str(tmp_path / "nothing"), ["q"]).count() == 0


def test_registry_flags_tenants_listed_with_differing_values(spark):
    # Invented registry rows: tenant 7 twice with other start dates, tenant 8 twice identically.
    rows = [("7", "A ", None, None, T(2024, 1, 1), " fact_leads, ", None), ("7", "A", None, None, T(2024, 2, 1), None, None),
            ("8", "B", None, None, None, "", "/x"), ("8", "B", None, None, None, "", "/x")]
    reg = registry.crm_registry(spark.createDataFrame(rows, schemas.schema("crm_accounts")))
    assert [r.project_id for r in registry.conflicting_tenants(reg).collect()] == ["7"]
    got = sorted((r.project_id, r.project_name, tuple(r.exceptions), r.export_root) for r in reg.collect())
    assert got == [("7", "A", (), "/exports/default"), ("7", "A", ("fact_leads",), "/exports/default"), ("8", "B", (), "/x")]


def test_every_planned_ad_window_gets_parameters(spark):
    import os

    from syncweave.plans import ad_jobs
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = ad_jobs.ads_request_plan(spark, root)
    params = ad_jobs.ads_request_parameters(spark, root)
    keys = ["project_name", "source_id", "account_id", "window_no"]
    assert params.count() == plan.count() == params.select(*keys).distinct().count()


def _deal_page(spark, table, *records):
    body = f'{{"result":[{",".join(records)}]}}'
    row = ("t", table, "m", 1, None, dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 2), 0, 200, dt.datetime(2025, 1, 1), body)
    return prepare(spark).createDataFrame([row], schemas.schema("crm_pages"))


def test_numbers_keep_their_digits_beside_other_values(spark):
    """A list that also holds a text or a number is read element by element."""
    pages = _deal_page(spark, "fact_deals_tmp", '{"ID":7,"OPPORTUNITY":12345678.90}', '"odd"', "3", '{"ID":"8","OPPORTUNITY":"5.00"}')
    found = {r["id"]: r["opportunity"] for r in crm.ingest(pages, schemas.FACT_DEALS, dt.datetime(2025, 1, 1)).collect()}
    assert found == {7: Decimal("12345678.90"), 8: Decimal("5.00")}


def test_numbers_inside_lists_and_objects_are_written_out(spark):
    pages = _deal_page(spark, "deals_custom_fields_tmp", '{"ID":1,"DATE_MODIFY":"2024-12-01T00:00:00","A":{"a":12345678.9},"B":[0.00001],"C":"1.5E7","D":12345678.9}')
    found = {r["field"]: r["value"] for r in crm.custom_field_rows(pages).collect()}
    assert {k: found[k] for k in "ABCD"} == {"A": '{"a":12345678.9}', "B": "[0.00001]", "C": "1.5E7", "D": "12345678.9"}


def test_a_text_that_looks_like_a_list_links_nothing(spark):
    pages = _deal_page(spark, "tasks_tmp", '{"id":"1","ufCrmTask":"[\\"D_7\\"]"}', '{"id":"2","ufCrmTask":["D_7","L_8"]}', '{"id":"3","ufCrmTask":false}')
    rows = crm.task_links_from_pages(pages, dt.datetime(2025, 1, 1)).collect()
    assert [(r["id"], r["ufcrmtask"]) for r in rows] == [("2", "D_7"), ("2", "L_8")]
