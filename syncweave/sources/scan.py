"""The paged scan: fetch every page of each planned request and land the
raw responses.

Requests are rows of a DataFrame; ``fetch`` is supplied by the caller (it
holds credentials and the HTTP client, which never enter a DataFrame). The
scan runs in parallel across requests with ``mapInArrow``; pages of one
request are fetched in order because each needs the previous page's cursor.
Land the output once (write it) before reading it again: every action on an
unwritten scan would fetch again.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

Fetch = Callable[[dict, int, object], tuple[int, str]]

#: Pages are handed on together once their bodies have this many characters.
BATCH_CHARS = 1 << 22

PAGE_FIELDS = "page_no int, status int, fetched_at timestamp_ntz, body string"


def next_cursor(body: str) -> object:
    """Cursor of the following page, or None on the last page.

    CRM lists give ``next`` (an offset), Meta ``paging.next`` (a URL), Google
    ``next_page_token``.
    """
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    if doc.get("next") is not None:
        return doc["next"]
    paging = doc.get("paging")
    if isinstance(paging, dict) and paging.get("next"):
        return paging["next"]
    return doc.get("next_page_token") or None


def scan_request(request: dict, fetch: Fetch) -> Iterator[dict]:
    """All pages of one request as they arrive: page 0, then follow cursors until
    the last page or a failed one (a failed page is landed too, so the request is
    known to be incomplete). A cursor that comes back would never end: an error."""
    cursor, seen = None, set()
    for page_no in itertools.count():
        status, body = fetch(request, page_no, cursor)
        yield {**request, "page_no": page_no, "status": int(status),
               "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), "body": body}
        cursor = next_cursor(body) if status == 200 else None
        if cursor is None:
            return
        if str(cursor) in seen:
            raise ValueError(f"page {page_no} repeats the cursor {cursor!r}")
        seen.add(str(cursor))


def paged_scan(requests: DataFrame, fetch: Fetch, partition_by: str | None = None,
               partitions: int | None = None, private: Sequence[str] = ()) -> DataFrame:
    """Fetch all pages of every request; one output row per landed page with
    the request columns, ``page_no``, ``status``, ``fetched_at`` and ``body``.
    Columns named in ``private`` reach ``fetch`` only."""
    if partition_by is not None:
        requests = requests.repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism,
                                        partition_by)
    columns = [c for c in requests.columns if c not in private]
    schema = ", ".join(f"`{c}` {requests.schema[c].dataType.simpleString()}" for c in columns)
    landed = requests.sparkSession.createDataFrame([], f"{schema}, {PAGE_FIELDS}")
    fields = landed.toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, chars = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                for page in scan_request(batch.slice(i, 1).to_pylist()[0], fetch):
                    pages.append({name: page[name] for name in fields.names})
                    chars += len(page["body"] or "")
                    if chars >= BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(pages, schema=fields)
                        pages, chars = [], 0
        if pages:
            yield pa.RecordBatch.from_pylist(pages, schema=fields)

    return requests.mapInArrow(run, landed.schema)
