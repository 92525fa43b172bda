"""Brute-force expectations computed row by row in plain Python.

They restate what each job must return, independently of Spark: bodies are
parsed with the standard ``json`` module, records are walked key by key.
Only for small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

AS_OF = dt.datetime(2025, 1, 1)
DEAL_TYPES = [("id", "bigint"), ("stage_id", "string"), ("opportunity", "money"), ("lead_id", "bigint"),
              ("date_create", "ts"), ("date_modify", "ts"), ("category_id", "string"), ("utm_source", "string")]


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def parse(body):
    """Parsed JSON with objects as ordered (key, value) pair lists, or None."""
    if body is None:
        return None
    try:
        return json.loads(body, object_pairs_hook=lambda pairs: ("obj", pairs))
    except ValueError:
        return None


def is_obj(v) -> bool:
    return isinstance(v, tuple) and len(v) == 2 and v[0] == "obj"


def plain(v):
    if is_obj(v):
        return {k: plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def text(v):
    """String as is, null as None, anything else as compact JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(plain(v), separators=(",", ":"), ensure_ascii=False)


def at(doc, path):
    cur = doc
    for key in path:
        if not is_obj(cur):
            return None
        found = None
        for k, v in cur[1]:
            if k == key:
                found = v
        cur = found
    return cur


def record_list(body, path=("result",)):
    lst = at(parse(body), path)
    return lst if isinstance(lst, list) else None


def record_map(obj) -> dict:
    out = {}
    for k, v in obj[1]:
        out[k] = text(v)
    return out


def folded(obj) -> dict:
    out = {}
    for k, v in obj[1]:
        out[k.lower()] = text(v)
    return out


def to_bigint(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def to_money(s, places=2, digits=18):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+([.][0-9]{0,%d})?|[.][0-9]{1,%d})" % (places, places), s):
        return None
    try:
        d = Decimal(s).quantize(Decimal(1).scaleb(-places))
    except InvalidOperation:
        return None
    return d if len(d.as_tuple().digits) <= digits else None


def to_ts(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def to_ts_day_first(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", s)
    try:
        if m:
            d, mo, y, h, mi, se = map(int, m.groups())
            return dt.datetime(y, mo, d, h, mi, se)
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", s):
            return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S")
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return dt.datetime.strptime(s, "%Y-%m-%d")
    except ValueError:
        return None
    return None


def convert(s, kind):
    if kind == "string":
        return s
    if kind == "bigint":
        return to_bigint(s)
    if kind == "money":
        return to_money(s)
    if kind == "ts":
        return to_ts(s)
    raise ValueError(kind)


def date_like(name: str) -> bool:
    n = name.lower()
    return "date" in n or "time" in n


def good_records(root, table, path=("result",)):
    """(page, pos, record object) of every object in status-200 pages of a table."""
    for p in rows(root, "crm_pages"):
        if p["table_name"] != table or p["status"] != 200:
            continue
        lst = record_list(p["body"], path)
        if lst is None:
            continue
        for i, rec in enumerate(lst):
            if is_obj(rec):
                yield p, i, rec


def conform_columns(root):
    out = []
    for p, i, rec in good_records(root, "fact_deals_tmp"):
        f = folded(rec)
        out.append((p["request_id"], p["page_no"], p["fetched_at"], i, *[f.get(c) for c, _ in DEAL_TYPES]))
    return out


def crm_page_records(root):
    out = []
    paths = {"deals_stage_history_tmp": ("result", "items"), "dim_deals_categories": ("result", "categories")}
    for p in rows(root, "crm_pages"):
        if p["status"] != 200 or p["table_name"] == "custom_fields":
            continue
        lst = record_list(p["body"], paths.get(p["table_name"], ("result",)))
        if lst is None:
            continue
        for i, rec in enumerate(lst):
            if is_obj(rec):
                out.append((p["project_id"], p["table_name"], p["request_id"], p["page_no"], p["fetched_at"], i,
                            tuple(sorted(record_map(rec).items(), key=lambda kv: kv[0]))))
    return out


def truncate_timestamps(root):
    out = []
    for p, i, rec in good_records(root, "fact_deals_tmp"):
        last = {}
        for k, v in rec[1]:
            last[k] = v
        for k, v in last.items():
            n = k.lower()
            if ("date" in n or "time" in n or "deadline" in n) and isinstance(v, str):
                out.append((p["request_id"], p["page_no"], p["fetched_at"], i, k, v, v[:19]))
    return out


def parse_timestamps(root):
    out = []
    for p, i, rec in good_records(root, "tasks_history_tmp"):
        raw = record_map(rec).get("createdDate")
        out.append((p["request_id"], p["page_no"], p["fetched_at"], i, raw, to_ts_day_first(raw)))
    return out


def coerce_types(root):
    out = []
    for r in conform_columns(root):
        vals = dict(zip([c for c, _ in DEAL_TYPES], r[4:]))
        for c, kind in DEAL_TYPES:
            if kind == "string" or vals[c] is None:
                continue
            s = vals[c][:19] if date_like(c) else vals[c]
            if convert(s, kind) is None:
                out.append((*r[:4], c, vals[c]))
    return out


def _best_fetches(pages, good, by_tenant=True):
    """One fetch per page: good first, then latest, then smallest body."""
    groups = {}
    for p in pages:
        key = (p["project_id"], p["table_name"]) if by_tenant else ()
        groups.setdefault((*key, p["request_id"], p["page_no"]), []).append(p)
    chosen = []
    for fetches in groups.values():
        fetches.sort(key=lambda p: (p["project_id"] is None, p["project_id"] or "", p["table_name"] or ""))
        fetches.sort(key=lambda p: (p["body"] is None, p["body"] or ""))
        fetches.sort(key=lambda p: p["fetched_at"], reverse=True)
        fetches.sort(key=lambda p: good(p), reverse=True)
        chosen.append(fetches[0])
    return chosen


def page_dedup(root):
    ps = rows(root, "crm_pages")
    return [tuple(p.values()) for p in _best_fetches(ps, lambda p: p["status"] == 200, by_tenant=False)]


def _committed(root, table, path=("result",)):
    ps = [p for p in rows(root, "crm_pages") if p["table_name"] == table]
    def good(p):
        return p["status"] == 200 and record_list(p["body"], path) is not None

    chosen = _best_fetches(ps, good)
    req = {}
    for p in chosen:
        r = req.setdefault((p["project_id"], p["request_id"]),
                           {"project_id": p["project_id"], "ws": p["window_start"], "good": True, "pages": []})
        if p["window_start"] is not None and (r["ws"] is None or p["window_start"] < r["ws"]):
            r["ws"] = p["window_start"]
        r["good"] = r["good"] and good(p)
        r["pages"].append(p)
    first_failed = {}
    for r in req.values():
        if not r["good"] and r["ws"] is not None:
            cur = first_failed.get(r["project_id"])
            if cur is None or r["ws"] < cur:
                first_failed[r["project_id"]] = r["ws"]
    out = []
    for r in req.values():
        ff = first_failed.get(r["project_id"])
        if r["good"] and (ff is None or (r["ws"] is not None and r["ws"] < ff)):
            out.extend(r["pages"])
    return out


def deal_page_ingest(root):
    out = []
    for p in _committed(root, "fact_deals_tmp"):
        for rec in record_list(p["body"]):
            if not is_obj(rec):
                continue
            f = folded(rec)
            vals = []
            for c, kind in DEAL_TYPES:
                s = f.get(c)
                if s is not None and date_like(c):
                    s = s[:19]
                vals.append(convert(s, kind))
            out.append((*vals, p["project_id"], AS_OF))
    return out


def stage_history_page_ingest(root):
    cols = ["id", "type_id", "owner_id", "created_time", "category_id", "stage_semantic_id", "stage_id"]
    out = []
    for p in _committed(root, "deals_stage_history_tmp", ("result", "items")):
        for rec in record_list(p["body"], ("result", "items")):
            if not is_obj(rec):
                continue
            f = folded(rec)
            vals = [f.get(c) for c in cols]
            vals[3] = to_ts(vals[3][:19]) if vals[3] is not None else None
            out.append((*vals, AS_OF, p["project_id"]))
    return out


def crm_commit_point(root):
    out = {}
    for table, path in (("fact_deals_tmp", ("result",)), ("fact_leads_tmp", ("result",)),
                        ("deals_stage_history_tmp", ("result", "items"))):
        ps = [p for p in rows(root, "crm_pages") if p["table_name"] == table]
        pages = {}
        for p in ps:
            k = (p["project_id"], p["request_id"], p["page_no"])
            ok = p["status"] == 200 and record_list(p["body"], path) is not None
            pages[k] = pages.get(k, False) or ok
        req = {}
        for p in ps:
            r = req.setdefault((p["project_id"], p["request_id"]), [p["project_id"], None, None, True])
            if p["window_start"] is not None and (r[1] is None or p["window_start"] < r[1]):
                r[1] = p["window_start"]
            if p["window_end"] is not None and (r[2] is None or p["window_end"] > r[2]):
                r[2] = p["window_end"]
            r[3] = r[3] and pages[(p["project_id"], p["request_id"], p["page_no"])]
        per = {}
        for rid, (proj, ws, we, good) in req.items():
            per.setdefault(proj, []).append((ws, we, good))
        for proj, reqs in per.items():
            failed = [ws for ws, we, g in reqs if not g and ws is not None]
            ff = min(failed) if failed else None
            ends = [we for ws, we, g in reqs
                    if g and we is not None and (ff is None or (ws is not None and ws < ff))]
            out[(proj, table)] = (proj, table, max(ends) if ends else None, ff,
                                  sum(1 for r in reqs if r[2]), sum(1 for r in reqs if not r[2]))
    return list(out.values())


def meta_insight_rows(root):
    out = []
    for p in rows(root, "ad_pages"):
        if p["platform"] != "meta" or p["status"] != 200:
            continue
        lst = at(parse(p["body"]), ("data",))
        if not isinstance(lst, list):
            continue
        for i, e in enumerate(lst):
            if not is_obj(e):
                continue
            f = {k: text(v) for k, v in e[1]}

            def d(s):
                try:
                    return dt.date.fromisoformat(s) if s and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s) else None
                except ValueError:
                    return None
            spend = f.get("spend")
            spend_v = None
            if spend is not None and re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", spend):
                spend_v = Decimal(spend).quantize(Decimal("0.000001"))
            out.append((p["request_id"], p["page_no"], p["fetched_at"], i, p["window_start"],
                        to_bigint(f.get("account_id")), to_bigint(f.get("ad_id")), f.get("ad_name"),
                        to_bigint(f.get("campaign_id")), f.get("campaign_name"), d(f.get("date_start")),
                        to_bigint(f.get("impressions")), to_bigint(f.get("reach")), to_bigint(f.get("clicks")),
                        spend_v, p["project_name"], p["source_id"]))
    return out


def google_report_rows(root):
    out = []
    for p in rows(root, "ad_pages"):
        if p["platform"] != "google" or p["status"] != 200:
            continue
        lst = at(parse(p["body"]), ("results",))
        if not isinstance(lst, list):
            continue
        for i, e in enumerate(lst):
            if not is_obj(e):
                continue
            def g(*path, e=e):
                v = at(e, path)
                return None if v is None else text(v)

            vals = dict(
                ad_id=to_bigint(g("ad_group", "id")), ad_name=g("ad_group", "name"),
                campaign_id=to_bigint(g("campaign", "id")), campaign_name=g("campaign", "name"),
                impressions=to_bigint(g("metrics", "impressions")), clicks=to_bigint(g("metrics", "clicks")),
                engagements=to_bigint(g("metrics", "engagements")), micros=to_bigint(g("metrics", "cost_micros")),
            )
            ds = g("segments", "date")
            try:
                date = dt.date.fromisoformat(ds) if ds and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", ds) else None
            except ValueError:
                date = None
            if None in (vals["ad_id"], vals["campaign_id"], vals["impressions"], vals["clicks"],
                        vals["engagements"], vals["micros"], date):
                continue
            spend = (Decimal(vals["micros"]) / Decimal(1000000)).quantize(Decimal("0.000001"))
            out.append((p["request_id"], p["page_no"], p["fetched_at"], i, p["account_id"], vals["ad_id"],
                        vals["ad_name"], vals["campaign_id"], vals["campaign_name"], date, vals["impressions"],
                        vals["clicks"], vals["engagements"], spend, p["project_name"], p["source_id"]))
    return out


def unpivot_fields(root):
    out = []
    for p, i, rec in good_records(root, "deals_custom_fields_tmp"):
        last = {}
        for k, v in rec[1]:
            last[k] = v
        rid = text(last.get("ID"))
        dm = text(last.get("DATE_MODIFY"))
        dmv = to_ts(dm[:19]) if dm is not None else None
        for k, v in last.items():
            if v is None or v == "" or v is False or v == [] or (is_obj(v) and not v[1]):
                continue
            if isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0:
                continue
            out.append((p["request_id"], p["page_no"], p["fetched_at"], i, rid, k, text(v), dmv, p["project_id"]))
    return out


def routed(root, name):
    keys = set()
    for a in rows(root, "ad_accounts"):
        if a["source_name"] is not None and a["source_name"].lower() == name:
            keys.add((a["project_name"], a["source_id"], a["account_id"]))
    return keys


def _ad_requests(root, platform, list_key):
    req = {}
    for p in rows(root, "ad_pages"):
        if p["platform"] != platform:
            continue
        k = (p["project_name"], p["source_id"], p["account_id"], p["request_id"])
        ok = p["status"] == 200 and isinstance(at(parse(p["body"]), (list_key,)), list)
        r = req.setdefault(k, {"ws": p["window_start"], "good": True, "pages": []})
        if p["window_start"] is not None and (r["ws"] is None or p["window_start"] < r["ws"]):
            r["ws"] = p["window_start"]
        r["good"] = r["good"] and ok
        r["pages"].append(p)
    return req


HISTORY_META = ["account_id", "ad_id", "ad_name", "campaign_id", "campaign_name", "date", "impressions", "reach",
                "clicks", "spend", "project_name", "source_id"]
HISTORY_GOOGLE = ["account_id", "ad_id", "ad_name", "campaign_id", "campaign_name", "date", "impressions", "clicks",
                  "engagements", "spend", "project_name", "source_id"]


def meta_new_rows(root):
    """(committed requests by key, decoded rows of their latest windows)"""
    accounts = routed(root, "facebook")
    req = {k: v for k, v in _ad_requests(root, "meta", "data").items() if k[:3] in accounts}
    first_failed = {}
    for k, r in req.items():
        if not r["good"] and r["ws"] is not None:
            first_failed[k[:3]] = min(first_failed.get(k[:3], r["ws"]), r["ws"])
    committed = {k: r for k, r in req.items()
                 if r["good"] and (k[:3] not in first_failed or (r["ws"] is not None and r["ws"] < first_failed[k[:3]]))}
    new = []
    # Decoded rows of committed pages, with the window they came from.
    by_page = {}
    for row in meta_insight_rows(root):
        by_page.setdefault((row[0], row[1], row[2]), []).append(row)
    committed_pages = set()
    for k, r in committed.items():
        for p in r["pages"]:
            if p["project_name"] == k[0]:
                committed_pages.add((p["request_id"], p["page_no"], p["fetched_at"], k))
    for rid, pno, fat, k in committed_pages:
        for row in by_page.get((rid, pno, fat), []):
            if (row[15], row[16]) == (k[0], k[1]):
                new.append(row)
    latest = {}
    for row in new:
        key = (row[15], row[16], row[5], row[6], row[10])
        latest[key] = max(latest.get(key, row[4]), row[4])
    return committed, [tuple(row[5:]) for row in new if row[4] == latest[(row[15], row[16], row[5], row[6], row[10])]]


def meta_refresh(root):
    accounts = routed(root, "facebook")
    committed, new_rows = meta_new_rows(root)
    refreshed = {k[:3] for k in committed}
    history = [h for h in rows(root, "ad_daily") if (h["project_name"], h["source_id"], h["account_id"]) in accounts]
    last = {}
    for h in history:
        k = (h["project_name"], h["source_id"], h["account_id"])
        last[k] = max(last.get(k, h["date"]), h["date"])
    kept = [tuple(h[c] for c in HISTORY_META) for h in history
            if not ((h["project_name"], h["source_id"], h["account_id"]) in refreshed
                    and h["date"] == last[(h["project_name"], h["source_id"], h["account_id"])])]
    return list(set(kept + new_rows))


def google_new_rows(root):
    """(good requests by key, decoded rows of them)"""
    accounts = routed(root, "google")
    req = {k: v for k, v in _ad_requests(root, "google", "results").items() if k[:3] in accounts and v["good"]}
    good_pages = {(p["project_name"], p["source_id"], p["account_id"], p["request_id"], p["page_no"], p["fetched_at"])
                  for k, r in req.items() for p in r["pages"]}
    return req, [(r[4], *r[5:]) for r in google_report_rows(root)
                 if (r[14], r[15], r[4], r[0], r[1], r[2]) in good_pages]


def google_refresh(root):
    accounts = routed(root, "google")
    req, new_rows = google_new_rows(root)
    refreshed = {k[:3] for k in req}
    history = [h for h in rows(root, "ad_daily") if (h["project_name"], h["source_id"], h["account_id"]) in accounts]
    last = {}
    for h in history:
        k = (h["project_name"], h["source_id"], h["account_id"])
        last[k] = max(last.get(k, h["date"]), h["date"])
    kept = [tuple(h[c] for c in HISTORY_GOOGLE) for h in history
            if not ((h["project_name"], h["source_id"], h["account_id"]) in refreshed
                    and h["date"] == last[(h["project_name"], h["source_id"], h["account_id"])])]
    return kept + new_rows


def ads_refresh_conflicts(root):
    """Every stored row against every new row of its ad and day."""
    metrics = ["impressions", "reach", "clicks", "spend", "engagements"]
    out = set()
    for (requests, new_rows), columns in ((meta_new_rows(root), HISTORY_META), (google_new_rows(root), HISTORY_GOOGLE)):
        spans = {}
        for key, request in requests.items():
            first = min(p["window_start"] for p in request["pages"])
            spans.setdefault(key[:3], []).append((first, max(p["window_end"] for p in request["pages"])))
        new = {}
        for row in (dict(zip(columns, r)) for r in new_rows):
            key = row["project_name"], row["source_id"], row["account_id"], row["date"], row["ad_id"]
            new.setdefault(key, set()).add(tuple(row.get(m) for m in metrics))
        for row in rows(root, "ad_daily"):
            key = row["project_name"], row["source_id"], row["account_id"], row["date"], row["ad_id"]
            values = tuple(row[m] for m in metrics)
            if any(a <= row["date"] <= b for a, b in spans.get(key[:3], [])) and values not in new.get(key, ()):
                out |= {(*key, *values, *other) for other in new.get(key, {(None,) * 5})}
    return list(out)


LEAD_TYPES = [("id", "bigint"), ("title", "string"), ("name", "string"), ("second_name", "string"),
              ("last_name", "string"), ("company_title", "string"), ("company_id", "string"),
              ("contact_id", "string"), ("is_return_customer", "string"), ("birthdate", "string"),
              ("status_id", "string"), ("status_description", "string"), ("comments", "string"),
              ("opportunity", "money"), ("is_manual_opportunity", "string"), ("assigned_by_id", "bigint"),
              ("created_by_id", "bigint"), ("modify_by_id", "bigint"), ("date_create", "ts"), ("date_modify", "ts"),
              ("date_closed", "ts"), ("opened", "string"), ("utm_source", "string"), ("utm_medium", "string"),
              ("utm_campaign", "string"), ("utm_content", "string"), ("utm_term", "string")]


def lead_page_ingest(root):
    out = []
    for p in _committed(root, "fact_leads_tmp"):
        for rec in record_list(p["body"]):
            if not is_obj(rec):
                continue
            f = folded(rec)
            vals = []
            for c, kind in LEAD_TYPES:
                s = f.get(c)
                if s is not None and date_like(c):
                    s = s[:19]
                vals.append(convert(s, kind))
            out.append((*vals, p["project_id"], AS_OF))
    return out


def page_quarantine(root):
    paths = {"deals_stage_history_tmp": ("result", "items"), "dim_deals_categories": ("result", "categories")}
    out = []
    for p in rows(root, "crm_pages"):
        doc = parse(p["body"])
        if p["status"] != 200:
            reason = "status"
        elif not is_obj(doc):
            reason = "unparseable"
        elif p["table_name"] == "custom_fields":
            reason = None if is_obj(at(doc, ("result",))) else "no_records"
        else:
            reason = None if isinstance(at(doc, paths.get(p["table_name"], ("result",))), list) else "no_records"
        if reason:
            out.append(("crm", p["request_id"], p["page_no"], p["fetched_at"], p["status"], reason))
    for p in rows(root, "ad_pages"):
        doc = parse(p["body"])
        lst = at(doc, ("data",) if p["platform"] == "meta" else ("results",))
        if p["status"] != 200:
            reason = "status"
        elif not is_obj(doc):
            reason = "unparseable"
        elif not isinstance(lst, list) or p["platform"] not in ("meta", "google"):
            reason = "no_records"
        elif not lst:
            reason = "empty"
        else:
            reason = None
        if reason:
            out.append(("ads", p["request_id"], p["page_no"], p["fetched_at"], p["status"], reason))
    return out


def unknown_fields(root):
    known = {"fact_deals_tmp": {c for c, _ in DEAL_TYPES}, "fact_leads_tmp": {c for c, _ in LEAD_TYPES}}
    ps = [p for p in rows(root, "crm_pages") if p["table_name"] in known]

    def good(p):
        return p["status"] == 200 and record_list(p["body"]) is not None

    counts = {}
    for p in _best_fetches(ps, good):
        if not good(p):
            continue
        for rec in record_list(p["body"]):
            if not is_obj(rec):
                continue
            for field in {k.lower() for k, _ in rec[1]} - known[p["table_name"]]:
                key = (p["project_id"], p["table_name"], field)
                counts[key] = counts.get(key, 0) + 1
    return [(*k, v) for k, v in counts.items()]


def _dictionary(root, table, path, columns, extra_last):
    ps = [p for p in rows(root, "crm_pages") if p["table_name"] == table]

    def good(p):
        return p["status"] == 200 and record_list(p["body"], path) is not None

    ok = {}
    for p in ps:
        ok[p["project_id"]] = ok.get(p["project_id"], True) and good(p)
    tenants = {t for t, v in ok.items() if v}
    out = []
    for p in _best_fetches([p for p in ps if p["project_id"] in tenants], good):
        for rec in record_list(p["body"], path):
            if is_obj(rec):
                f = folded(rec)
                vals = [convert(f.get(c), kind) for c, kind in columns]
                out.append((*vals, *extra_last(p)))
    return tenants, out


def dictionary_replace(root):
    cols = [("id", "bigint"), ("entity_id", "string"), ("status_id", "string"), ("name", "string"),
            ("sort", "string"), ("category_id", "string")]
    tenants, fresh = _dictionary(root, "dim_status", ("result",), cols, lambda p: (AS_OF, p["project_id"]))
    kept = [tuple(r.values()) for r in rows(root, "status_dict") if r["project_id"] not in tenants]
    return kept + fresh


def category_dictionary_refresh(root):
    cols = [("id", "string"), ("name", "string"), ("sort", "bigint"), ("entitytypeid", "bigint")]
    return _dictionary(root, "dim_deals_categories", ("result", "categories"), cols,
                       lambda p: (p["project_id"], AS_OF))[1]


def task_history_events(root):
    out = []
    for p, i, rec in good_records(root, "tasks_history_tmp"):
        m = record_map(rec)
        val = None
        for k, v in rec[1]:
            if k == "value":
                val = v
        vm = {k: text(v) for k, v in val[1]} if is_obj(val) else {}
        out.append((p["task_id"], to_ts_day_first(m.get("createdDate")), m.get("field"), vm.get("from"),
                    vm.get("to"), p["project_id"]))
    return out


def task_history_sync(root):
    closed = {(c["project_id"], c["task_id"]) for c in rows(root, "task_changes")
              if c["field_name"] == "STATUS" and c["value_after"] == "5"}
    opened = {(t["project_id"], t["id"]) for t in rows(root, "task_log")} - closed
    stored = {tuple(c[k] for k in ("task_id", "created_date", "field_name", "value_before", "value_after", "project_id"))
              for c in rows(root, "task_changes")}
    return list({e for e in task_history_events(root)
                 if e[1] is not None and (e[5], e[0]) in opened and e not in stored})


def task_page_ingest(root):
    ps = [p for p in rows(root, "crm_pages") if p["table_name"] == "tasks_tmp"]

    def good(p):
        return p["status"] == 200 and record_list(p["body"]) is not None

    out = []
    for p in _best_fetches(ps, good):
        if not good(p):
            continue
        for rec in record_list(p["body"]):
            if not is_obj(rec):
                continue
            raw = {}
            for k, v in rec[1]:
                raw[k.lower()] = v
            links = raw.get("ufcrmtask")
            if not isinstance(links, list) or not links:
                continue
            f = folded(rec)
            cd = f.get("changeddate")
            for link in links:
                out.append((f.get("id"), to_ts(cd[:19]) if cd is not None else None, text(link), p["project_id"], AS_OF))
    return out


def custom_field_latest(root):
    best = {}
    for r in unpivot_fields(root):
        _, _, _, _, rid, field, value, dm, proj = r
        if dm is None or field in ("ID", "DATE_MODIFY"):
            continue
        key = (proj, rid, field)
        if key not in best or dm > best[key][0]:
            best[key] = (dm, {value})
        elif dm == best[key][0]:
            best[key][1].add(value)
    return [(k[0], k[1], k[2], v, dm) for k, (dm, vals) in best.items() for v in vals]


def enum_items(root):
    ps = [p for p in rows(root, "crm_pages") if p["table_name"] == "custom_fields"]

    def good(p):
        return p["status"] == 200 and is_obj(at(parse(p["body"]), ("result",)))

    out = []
    for p in _best_fetches(ps, good):
        if not good(p):
            continue
        for uf, meta in at(parse(p["body"]), ("result",))[1]:
            items = at(meta, ("items",)) if is_obj(meta) else None
            if isinstance(items, list):
                for it in items:
                    if is_obj(it):
                        d = {k: text(v) for k, v in it[1]}
                        out.append((p["project_id"], uf, d.get("ID"), d.get("VALUE")))
    return out


def enum_dimensions(root):
    mapping = {(r["dim_name"], r["uf_id"]) for r in rows(root, "field_dims")}
    return [(dim, uf, i, n, proj) for proj, uf, i, n in enum_items(root) for dim, u in mapping if u == uf]


def custom_field_labels(root):
    mapping = {(r["dim_name"], r["uf_id"]) for r in rows(root, "field_dims")}
    dims = enum_dimensions(root)
    out = []
    for proj, rid, field, value, dm in custom_field_latest(root):
        for dim, uf in mapping:
            if uf != field:
                continue
            labels = [n for d, u, i, n, s in dims if d == dim and u == field and s == proj and i == value]
            for label in labels or [None]:
                out.append((proj, rid, field, value, dim, label))
    return out


def meta_stream_history(root):
    best = {}
    for r in meta_insight_rows(root):
        key = (r[15], r[16], r[5], r[6], r[10])
        if key not in best or r[4] > best[key][0]:
            best[key] = (r[4], set())
        if r[4] == best[key][0]:
            best[key][1].add(tuple(r[5:]))
    return list({row for _, rs in best.values() for row in rs})


def meta_week_replay(root):
    accounts = routed(root, "facebook")
    req = {k: v for k, v in _ad_requests(root, "meta", "data").items() if k[:3] in accounts}
    first_failed = {}
    for k, r in req.items():
        if not r["good"] and r["ws"] is not None:
            first_failed[k[:3]] = min(first_failed.get(k[:3], r["ws"]), r["ws"])
    committed = {k: r for k, r in req.items()
                 if r["good"] and (k[:3] not in first_failed or (r["ws"] is not None and r["ws"] < first_failed[k[:3]]))}
    by_page = {}
    for row in meta_insight_rows(root):
        by_page.setdefault((row[0], row[1], row[2], row[15], row[16]), []).append(tuple(row[5:]))
    state = {}
    for h in rows(root, "ad_daily"):
        k = (h["project_name"], h["source_id"], h["account_id"])
        if k in accounts:
            state.setdefault(k, []).append(tuple(h[c] for c in HISTORY_META))
    steps = {}
    for k, r in committed.items():
        steps.setdefault(k[:3], []).append((r["ws"], k[3], r["pages"]))
    for acc, reqs in steps.items():
        for ws, rid, pages in sorted(reqs, key=lambda x: (x[0], x[1])):
            cur = state.get(acc, [])
            dates = [row[5] for row in cur if row[5] is not None]
            if dates:
                last = max(dates)
                cur = [row for row in cur if row[5] != last]
            for p in pages:
                cur = cur + by_page.get((p["request_id"], p["page_no"], p["fetched_at"], acc[0], acc[1]), [])
            state[acc] = cur
    return list({row for rs in state.values() for row in rs})
