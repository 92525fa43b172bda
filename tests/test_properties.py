"""Properties of the incremental operators, over generated logs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from syncweave import schemas
from syncweave.operators import incremental, snapshot

DEAL_OUT = [*schemas.names(schemas.DEAL_COLUMNS), "project_id"]
BASE = dt.datetime(2024, 1, 1)

version = st.tuples(
    st.sampled_from(["A", "B", "007"]),          # tenant
    st.integers(1, 4),                           # deal id
    st.sampled_from(["NEW", "WON", "LOSE"]),     # stage
    st.integers(0, 5),                           # change day
    st.integers(0, 9),                           # load day
)
logs = st.lists(version, min_size=1, max_size=25)
slow = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_log(spark, rows):
    full = [(i, s, None, None, None, BASE + dt.timedelta(days=c), None, None, p, BASE + dt.timedelta(days=ld))
            for p, i, s, c, ld in rows]
    return spark.createDataFrame(full, schemas.schema("deal_log"))


def latest(df):
    return sorted(snapshot.latest_versions(df, ["project_id", "id"], DEAL_OUT).collect())


@slow
@given(rows=logs, split=st.integers(0, 9))
def test_two_incremental_runs_equal_one_full_run(spark, rows, split):
    log = to_log(spark, rows)
    cut = F.col("insert_date") < BASE + dt.timedelta(days=split)
    current = snapshot.latest_versions(log.filter(cut), ["project_id", "id"], [*DEAL_OUT, "insert_date"])
    merged = snapshot.upsert_latest(current, log.filter(~cut), ["project_id", "id"], DEAL_OUT)
    assert sorted(merged.select(*DEAL_OUT).collect()) == latest(log)


@slow
@given(rows=logs)
def test_one_tenant_never_affects_another(spark, rows):
    log = to_log(spark, rows)
    together = latest(log)
    apart = sorted(r for p in ("A", "B", "007") for r in latest(log.filter(F.col("project_id") == p)))
    assert together == apart


@slow
@given(hours=st.lists(st.integers(-30, 24 * 40), min_size=1, max_size=5))
def test_daily_windows_cover_their_span(spark, hours):
    as_of = dt.datetime(2025, 1, 1)
    cutoff = as_of - dt.timedelta(hours=3)
    spans = [(str(i), cutoff - dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    df = spark.createDataFrame(spans, "project_id string, watermark timestamp_ntz")
    out = incremental.daily_windows(df, as_of).collect()
    for pid, wm in spans:
        ws = sorted((r.window_no, r.window_start, r.window_end) for r in out if r.project_id == pid)
        assert ws[0][1] == wm
        assert [w[0] for w in ws] == list(range(len(ws)))
        for a, b in zip(ws, ws[1:]):
            assert a[2] == b[1]
        if wm < cutoff:
            assert ws[-1][2] == cutoff


def test_results_do_not_depend_on_partition_count(spark, root):
    from syncweave.plans import ad_jobs, snapshots
    from tests.util import collect

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = (collect(snapshots.latest_deals(spark, root)), collect(ad_jobs.ad_dimension(spark, root)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = (collect(snapshots.latest_deals(spark, root)), collect(ad_jobs.ad_dimension(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
