"""More page-based jobs compared with the row-by-row Python restatement."""

import pytest

from syncweave.plans import crm_ingest
from tests import brute
from tests.util import assert_same, bag, collect

CASES = {
    "lead_page_ingest": (crm_ingest.lead_page_ingest, brute.lead_page_ingest),
    "page_quarantine": (crm_ingest.page_quarantine, brute.page_quarantine),
    "unknown_fields": (crm_ingest.unknown_fields, brute.unknown_fields),
    "dictionary_replace": (crm_ingest.dictionary_replace, brute.dictionary_replace),
    "category_dictionary_refresh": (crm_ingest.category_dictionary_refresh, brute.category_dictionary_refresh),
    "task_history_sync": (crm_ingest.task_history_sync, brute.task_history_sync),
    "task_page_ingest": (crm_ingest.task_page_ingest, brute.task_page_ingest),
    "custom_field_latest": (crm_ingest.custom_field_latest, brute.custom_field_latest),
    "enum_dimensions": (crm_ingest.enum_dimensions, brute.enum_dimensions),
    "custom_field_labels": (crm_ingest.custom_field_labels, brute.custom_field_labels),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_brute_force(spark, root, name):
    job, expected = CASES[name]
    assert_same(collect(job(spark, root)), bag(expected(root)))


def test_flatten_task_history(spark, root):
    got = collect(crm_ingest.flatten_task_history(spark, root).drop("request_id", "page_no", "fetched_at", "pos")
                  .select("task_id", "created_date", "field_name", "value_before", "value_after", "project_id"))
    assert_same(got, bag(brute.task_history_events(root)))
