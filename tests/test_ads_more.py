"""Run counts, the Meta page stream, the week replay and distinct-deal estimates."""

from decimal import Decimal

from syncweave.operators import ads
from syncweave.plans import ad_jobs, snapshots
from tests import brute
from tests.util import assert_same, bag, collect


def test_week_replay_matches_brute_force(spark, root):
    assert_same(collect(ad_jobs.meta_week_replay(spark, root)), bag(brute.meta_week_replay(root)))


def test_load_counts_add_up(spark, root):
    counts = {(r.project_name, r.source_id, r.account_id): r for r in ad_jobs.load_counts(spark, root).collect()}
    meta = brute.meta_refresh(root)
    combined = {}
    for row in meta:
        key = (row[10], row[11], row[0])
        combined[key] = combined.get(key, 0) + 1
    history = brute.rows(root, "ad_daily")
    for key, r in counts.items():
        existing = sum(1 for h in history if (h["project_name"], h["source_id"], h["account_id"]) == key)
        assert r.existing == existing
        assert r.trimmed <= r.existing
        if r.platform == "meta":
            assert r.combined == combined.get(key, 0)
        else:
            assert r.combined == r.trimmed + r.new_rows


def test_distinct_deal_estimate_within_five_percent(spark, root):
    rows = brute.rows(root, "deal_log")
    exact = {}
    for r in rows:
        if r["id"] is not None:
            exact.setdefault(r["project_id"], set()).add(r["id"])
    out = snapshots.approx_distinct_deals(spark, root).collect()
    assert sum(r.rows for r in out) == len(rows)
    for r in out:
        n = len(exact.get(r.project_id, ()))
        assert abs(r.est_deals - n) <= 0.05 * n


def test_google_costs_of_odd_elements(spark):
    # A made-up page: text and number costs, one unreadable, one missing, and an element that is no record.
    body = '''{"results": [{"metrics": {"cost_micros": "1234567"}}, {"metrics": {"cost_micros": 5}},
                           {"metrics": {"cost_micros": "x"}}, {"campaign": {}}, 7]}'''
    pages = spark.createDataFrame([("r", 0, "t", "google", 200, body), ("s", 0, "t", "google", 500, body), ("m", 0, "t", "meta", 200, body)],
                                  "request_id string, page_no int, fetched_at string, platform string, status int, body string")
    found = ads.google_cost_rows(pages).select("request_id", "pos", "cost_micros", "spend").collect()
    assert sorted(map(tuple, found)) == [("r", 0, 1234567, Decimal("1.234567")), ("r", 1, 5, Decimal("0.000005")),
                                         ("r", 2, None, None), ("r", 3, None, None)]
