"""The paged scan against an API that this test makes up."""

import json

import pytest

from syncweave.sources import scan


def _answer(request, page_no, cursor):
    """Request n has n pages of one record each; request 3 fails on its second page."""
    if request["request_id"] == 3 and page_no == 1:
        return 503, None
    assert cursor == (page_no * 50 if page_no else None) and request["secret"] == "key"
    body = {"result": ["x" * 3_000_000 if request["request_id"] == 4 else page_no]}
    if page_no + 1 < request["request_id"]:
        body["next"] = (page_no + 1) * 50
    return 200, json.dumps(body)


@pytest.mark.parametrize("spread", [None, "project_id"])
def test_every_page_lands(spark, spread):
    requests = spark.createDataFrame([(f"t{i % 2}", i, "key") for i in (1, 2, 3, 4, 5)], "project_id string, request_id bigint, secret string")
    pages = scan.paged_scan(requests, _answer, partition_by=spread, private=["secret"])
    assert pages.columns == ["project_id", "request_id", "page_no", "status", "fetched_at", "body"]
    found = {(r["request_id"], r["page_no"]): r for r in pages.collect()}
    assert sorted(found) == [(1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (4, 0), (4, 1), (4, 2), (4, 3), *((5, i) for i in range(5))]
    for (request, page_no), row in found.items():
        status, body = _answer({"request_id": request, "secret": "key"}, page_no, page_no * 50 or None)
        assert (row["status"], row["body"], row["project_id"]) == (status, body, f"t{request % 2}")
    assert scan.paged_scan(requests.limit(0), _answer).isEmpty()


def test_a_cursor_that_comes_back_is_an_error():
    with pytest.raises(ValueError, match="repeats the cursor"):
        list(scan.scan_request({}, lambda *_: (200, '{"next": 50}')))
