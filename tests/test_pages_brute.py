"""Page-decoding jobs compared with a row-by-row Python restatement."""

import pytest

from syncweave.plans import ad_jobs, crm_ingest
from tests import brute
from tests.util import assert_same, bag, collect

CASES = {
    "conform_columns": (crm_ingest.conform_columns, brute.conform_columns),
    "crm_page_records": (crm_ingest.crm_page_records, brute.crm_page_records),
    "truncate_timestamps": (crm_ingest.truncate_timestamps, brute.truncate_timestamps),
    "parse_timestamps": (crm_ingest.parse_timestamps, brute.parse_timestamps),
    "coerce_types": (crm_ingest.coerce_types, brute.coerce_types),
    "page_dedup": (crm_ingest.page_dedup, brute.page_dedup),
    "deal_page_ingest": (crm_ingest.deal_page_ingest, brute.deal_page_ingest),
    "stage_history_page_ingest": (crm_ingest.stage_history_page_ingest, brute.stage_history_page_ingest),
    "crm_commit_point": (crm_ingest.crm_commit_point, brute.crm_commit_point),
    "meta_insight_rows": (ad_jobs.meta_insight_rows, brute.meta_insight_rows),
    "google_report_rows": (ad_jobs.google_report_rows, brute.google_report_rows),
    "unpivot_fields": (crm_ingest.unpivot_fields, brute.unpivot_fields),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_brute_force(spark, root, name):
    job, expected = CASES[name]
    assert_same(collect(job(spark, root)), bag(expected(root)))
