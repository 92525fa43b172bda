"""Physical plan shape: one exchange for snapshots, pushed filters, no Python
in jobs that do not need it."""

import contextlib
import io

import pytest

from syncweave.plans import ad_jobs, crm_ingest, crm_plan, snapshots


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_latest_deals_limits_before_the_single_shuffle(spark, root):
    text = plan(snapshots.latest_deals(spark, root))
    assert "WindowGroupLimit" in text
    assert text.count("Exchange (") == 1


def test_tenant_filter_reaches_the_scan(spark, root):
    from pyspark.sql import functions as F

    df = snapshots.latest_deals(spark, root).filter(F.col("project_id") == "1001")
    pushed = [line for line in plan(df).splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(project_id,1001)" in line for line in pushed)


@pytest.mark.parametrize("job", [
    snapshots.latest_deals, snapshots.version_maxima, snapshots.deals_with_leads,
    crm_plan.crm_request_plan, crm_ingest.conform_columns, crm_ingest.unpivot_fields,
    ad_jobs.meta_insight_rows, ad_jobs.ad_dimension, ad_jobs.trim_last_day,
])
def test_no_python_in_plan(spark, root, job):
    text = plan(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, root):
    text = plan(crm_plan.crm_watermark(spark, root))
    assert "ReadSchema: struct<date_modify:timestamp_ntz,project_id:string>" in text
