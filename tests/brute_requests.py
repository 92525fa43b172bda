"""Requests, their page chains and what may be staged from them, in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tests.brute import DEAL_TYPES, at, convert, date_like, folded, is_obj, parse, record_list, rows, text, to_bigint, to_ts

PATHS = {"deals_stage_history_tmp": ("result", "items"), "leads_stage_history_tmp": ("result", "items"),
         "dim_deals_categories": ("result", "categories")}
LOADED = dt.datetime(2025, 1, 2)


def good(page) -> bool:
    if page["status"] != 200:
        return False
    if page["table_name"] == "custom_fields":
        return is_obj(at(parse(page["body"]), ("result",)))
    return record_list(page["body"], PATHS.get(page["table_name"], ("result",))) is not None


def requests(pages) -> dict:
    """Per request: all fetches of each page, and the good one that counts."""
    found = defaultdict(lambda: defaultdict(list))
    for page in pages:
        found[page["project_id"], page["table_name"], page["request_id"]][page["page_no"]].append(page)
    out = {}
    for key, chain in found.items():
        counted = {}
        for number, fetches in chain.items():
            usable = [p for p in fetches if good(p)]
            counted[number] = max(usable, key=lambda p: p["fetched_at"]) if usable else None
        out[key] = chain, counted
    return out


def next_of(page):
    value = at(parse(page["body"]), ("next",))
    return None if value is None else int(value)


def whole(counted) -> bool:
    last = max(counted)
    return sorted(counted) == list(range(last + 1)) and all(counted.values()) and next_of(counted[last]) is None


def committed(pages) -> dict:
    """Good requests that start before the earliest failed one of their tenant and table."""
    found, failed = {}, {}
    for key, (chain, counted) in requests(pages).items():
        starts = [p["window_start"] for fetches in chain.values() for p in fetches if p["window_start"]]
        start = min(starts, default=dt.datetime.max)
        if whole(counted):
            found[key] = start, counted
        else:
            failed[key[:2]] = min(start, failed.get(key[:2], dt.datetime.max))
    return {key: counted for key, (start, counted) in found.items() if key[:2] not in failed or start < failed[key[:2]]}


def records(counted, table):
    for number in sorted(counted):
        for record in record_list(counted[number]["body"], PATHS.get(table, ("result",))):
            if is_obj(record):
                yield record


def both(root):
    return rows(root, "crm_pages") + rows(root, "crm_next_pages")


def crm_sync_resume(root):
    def deals(pages):
        return committed([p for p in pages if p["table_name"] == "fact_deals_tmp"])

    before, out = deals(rows(root, "crm_pages")), []
    for key, counted in deals(both(root)).items():
        if key not in before:
            for record in records(counted, key[1]):
                values = folded(record)
                cut = {c: v[:19] if v is not None and date_like(c) else v for c, v in values.items()}
                out.append((*[convert(cut.get(c), kind) for c, kind in DEAL_TYPES], key[0], LOADED))
    return out


def lead_stage_history(root):
    out = set()
    for key, counted in committed([p for p in rows(root, "crm_next_pages") if p["table_name"] == "leads_stage_history_tmp"]).items():
        for record in records(counted, key[1]):
            r = folded(record)
            out.add((r.get("id"), r.get("type_id"), r.get("owner_id"), to_ts((r.get("created_time") or "")[:19]), r.get("status_semantic_id"), r.get("status_id"), key[0]))
    return list(out)


def lead_custom_fields(root):
    best = {}
    for page in rows(root, "crm_next_pages"):
        if page["table_name"] != "leads_custom_fields_tmp" or not good(page):
            continue
        for record in filter(is_obj, record_list(page["body"])):
            values = dict(record[1])
            changed = to_ts((text(values.get("DATE_MODIFY")) or "")[:19])
            for field, value in values.items():
                empty = value is None or value is False or value in ("", []) or (is_obj(value) and not value[1]) or (type(value) in (int, float) and value == 0)
                if changed is None or empty or field in ("ID", "DATE_MODIFY"):
                    continue
                key = page["project_id"], text(values.get("ID")), field
                at_key = best.setdefault(key, {})
                at_key.setdefault(changed, set()).add(text(value))
    return [(*key, value, max(found)) for key, found in best.items() for value in found[max(found)]]


def user_dictionary_refresh(root):
    tenants = defaultdict(list)
    for key, (_, counted) in requests([p for p in rows(root, "crm_next_pages") if p["table_name"] == "users"]).items():
        tenants[key[0]].append(counted)
    out = []
    for tenant, found in tenants.items():
        if all(map(whole, found)):
            for counted in found:
                for record in records(counted, "users"):
                    r, typed = folded(record), {k.lower(): v for k, v in record[1]}
                    listed = typed.get("uf_department")
                    departments = ",".join(text(v) for v in listed if v is not None) if isinstance(listed, list) else None
                    out.append((to_bigint(r.get("id")), r.get("name"), r.get("last_name"), r.get("work_position"), departments or None, tenant, LOADED))
    return out


def crm_load_audit(root):
    out = []
    for key, (_, counted) in requests([p for p in both(root) if p["table_name"] != "custom_fields"]).items():
        usable = [p for p in counted.values() if p]
        totals = [t for p in usable if type(t := at(parse(p["body"]), ("total",))) is int]
        landed = sum(len(record_list(p["body"], PATHS.get(key[1], ("result",)))) for p in usable)
        out.append((*key, max(totals, default=None), landed, len(counted) - len(usable), whole(counted)))
    return out


def crm_retry_plan(root):
    out = []
    for key, (chain, counted) in requests(both(root)).items():
        number, start = 0, 0
        while start is not None and counted.get(number):
            start = next_of(counted[number])
            number += 1
        if start is None:
            continue
        fetches = [p for f in chain.values() for p in f]
        details = [min((p[c] for p in fetches if p[c] is not None), default=None) for c in ("task_id", "window_start", "window_end")]
        tried = chain.get(number, [])
        last = max(((p["fetched_at"], p["status"]) for p in tried), default=(None, None))[1]
        out.append((*key, *details, number, start, len({p["fetched_at"] for p in tried}), last))
    return out


def task_request_plan(root):
    cutoff, day = dt.datetime(2024, 12, 31, 21), dt.timedelta(days=1)
    starts, staged = defaultdict(list), defaultdict(list)
    for r in rows(root, "crm_accounts"):
        starts[r["project_id"]] += [r["start_date"]] if r["start_date"] else []
    for r in rows(root, "task_log"):
        staged[r["project_id"]] += [r["changeddate"]] if r["changeddate"] else []
    out = []
    for tenant, dates in starts.items():
        mark = max(staged[tenant]) if staged[tenant] else min(dates, default=None)
        if mark:
            for k in range(max(1, -((mark - cutoff) // day))):
                out.append((tenant, "tasks_tmp", None, k, mark + k * day, min(mark + (k + 1) * day, cutoff)))
    closed = {(r["project_id"], r["task_id"]) for r in rows(root, "task_changes") if r["field_name"] == "STATUS" and r["value_after"] == "5"}
    for tenant, task in {(r["project_id"], r["id"]) for r in rows(root, "task_log")} - closed:
        if tenant in starts:
            out.append((tenant, "tasks_history_tmp", task, 0, None, None))
    return out


def deals_missing_at_source(root):
    asked, failed, listed = defaultdict(list), defaultdict(list), set()
    for key, (chain, counted) in requests([p for p in both(root) if p["table_name"] == "fact_deals_tmp"]).items():
        fetches = [p for f in chain.values() for p in f]
        start, end = (pick((p[c] for p in fetches if p[c]), default=None) for pick, c in ((min, "window_start"), (max, "window_end")))
        (asked if whole(counted) else failed)[key[0]].append((start, end))
        listed |= {(key[0], to_bigint(folded(r).get("id"))) for r in records({n: p for n, p in counted.items() if p}, key[1])}
    latest = {}
    for r in rows(root, "deal_log"):
        if r["id"] is not None and r["date_modify"]:
            key = r["project_id"], r["id"]
            latest[key] = max(r["date_modify"], latest.get(key, r["date_modify"]))
    return [(*key, changed) for key, changed in latest.items() if key not in listed
            and any(start and end and start <= changed <= end for start, end in asked[key[0]])
            and not any(end is None or end >= changed for _, end in failed[key[0]])]
