"""Plain-Python versions of queries, written row by row for small test inputs.

They follow the query descriptions literally (sequential scans, dictionaries)
so that the Spark plans can be checked against an independent reading.
"""

from __future__ import annotations

import json
import re

_INT = re.compile(r"^\s*[+-]?\d+\s*$")


def as_int(value):
    """Integer of a JSON leaf: a JSON integer or digit text, else None."""
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str) and _INT.match(value):
        return int(value)
    return None


def parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def canon(text):
    """Canonical JSON text: sorted keys, compact; invalid text kept as it is."""
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"),
                          ensure_ascii=False)
    except ValueError:
        return text


def as_text(value):
    """A JSON value as text the way a string leaf reads it (None for null)."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def array(text):
    v = parse(text) if isinstance(text, str) and text.lstrip().startswith("[") else None
    return v if isinstance(v, list) else None


def _nulls_last(v):
    return (v is None, v if v is not None else "")


def latest(rows, key, ts, tiebreak):
    """Newest row per key (None ts oldest), ties by smallest tiebreak, None last."""
    best = {}
    for r in rows:
        k = r[key]
        rank = (r[ts] is not None, r[ts]) if r[ts] is not None else (False, 0)
        cur = best.get(k)
        if cur is None:
            best[k] = r
            continue
        crank = (cur[ts] is not None, cur[ts]) if cur[ts] is not None else (False, 0)
        if rank > crank:
            best[k] = r
        elif rank == crank and [_nulls_last(r[c]) for c in tiebreak] < \
                [_nulls_last(cur[c]) for c in tiebreak]:
            best[k] = r
    return best


def feed_records(pages):
    out = []
    for p in pages:
        doc = parse(p["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for pos, rec in enumerate(doc["results"], 1):
            rec = rec if isinstance(rec, dict) else {}
            wp = rec.get("wp_in_academic_plan")
            out.append({"page_id": p["page_id"], "position": pos, "fetched_at": p["fetched_at"],
                        "id": as_int(rec.get("id")),
                        "academic_plan_in_field_of_study": as_text(rec.get("academic_plan_in_field_of_study")),
                        "wp_in_academic_plan": as_text(wp),
                        "disciplines": len(wp) if isinstance(wp, list) else None})
    return out


def load_plans(pages, history):
    incoming = {}
    for r in feed_records(pages):
        if r["id"] is None:
            continue
        cur = incoming.get(r["id"])
        rank = (r["fetched_at"], -r["page_id"], -r["position"])
        if cur is None or rank > (cur["fetched_at"], -cur["page_id"], -cur["position"]):
            incoming[r["id"]] = r
    stored = latest(history, "id", "update_ts",
                    ["academic_plan_in_field_of_study", "wp_in_academic_plan"])
    out = []
    for k, r in incoming.items():
        s = stored.get(k)
        if s is None or any(canon(r[c]) != canon(s[c]) for c in
                            ["academic_plan_in_field_of_study", "wp_in_academic_plan"]):
            out.append((k, canon(r["academic_plan_in_field_of_study"]),
                        canon(r["wp_in_academic_plan"]), r["fetched_at"]))
    return out


def unit_records(files):
    out = []
    for f in files:
        units = array(f["body"])
        if units is None:
            continue
        for pos, u in enumerate(units, 1):
            u = u if isinstance(u, dict) else {}
            wps = u.get("work_programs")
            editors = None
            if isinstance(wps, list):
                editors = sum(len(w.get("editors")) if isinstance(w, dict) and
                              isinstance(w.get("editors"), list) else 0 for w in wps)
            out.append({"file_name": f["file_name"], "position": pos,
                        "fetched_at": f["fetched_at"], "fak_id": as_int(u.get("id")),
                        "fak_title": as_text(u.get("title")), "wp_list": as_text(wps),
                        "disciplines": len(wps) if isinstance(wps, list) else None,
                        "editors": editors})
    return out


def load_units(files, history):
    incoming = {}
    for r in unit_records(files):
        if r["fak_id"] is None:
            continue
        cur = incoming.get(r["fak_id"])
        if cur is None or (r["fetched_at"], cur["file_name"], cur["position"]) > \
                (cur["fetched_at"], r["file_name"], r["position"]):
            incoming[r["fak_id"]] = r
    stored = latest(history, "fak_id", "update_ts", ["fak_title", "wp_list"])
    out = []
    for k, r in incoming.items():
        s = stored.get(k)
        if s is None or r["fak_title"] != s["fak_title"] or canon(r["wp_list"]) != canon(s["wp_list"]):
            out.append((k, r["fak_title"], canon(r["wp_list"]), r["fetched_at"]))
    return out


def detail_fields(doc_row):
    doc = parse(doc_row["body"])
    if not isinstance(doc, dict) or doc.get("id") is None:
        return None
    ap = as_int(doc.get("ap_isu_id"))
    lab = as_int(doc.get("laboriousness"))
    oc = as_text(doc.get("on_check"))
    arr = doc.get("academic_plan_in_field_of_study")
    return {"id": doc_row["plan_id"], "ap_isu_id": -1 if ap is None else ap,
            "on_check": "-1" if oc is None else oc, "laboriousness": -1 if lab is None else lab,
            "academic_plan_in_field_of_study": as_text(arr),
            "fetch_id": doc_row["fetch_id"], "fetched_at": doc_row["fetched_at"]}


DETAIL_PAYLOAD = ["ap_isu_id", "on_check", "laboriousness", "academic_plan_in_field_of_study"]


def _detail_key(r):
    return (r["ap_isu_id"], r["on_check"], r["laboriousness"],
            canon(r["academic_plan_in_field_of_study"]))


def load_plan_details(docs, plan_ids, history):
    chosen = {}
    for d in docs:
        if d["plan_id"] not in plan_ids:
            continue
        cur = chosen.get(d["plan_id"])
        if cur is None or (d["fetched_at"], d["fetch_id"]) > (cur["fetched_at"], cur["fetch_id"]):
            chosen[d["plan_id"]] = d
    stored = latest(history, "id", "update_ts", DETAIL_PAYLOAD)
    out = []
    for k, d in chosen.items():
        r = detail_fields(d)
        if r is None:
            continue
        s = stored.get(k)
        if s is None or _detail_key(r) != _detail_key(s):
            out.append((k, r["ap_isu_id"], r["on_check"], r["laboriousness"],
                        canon(r["academic_plan_in_field_of_study"]), r["fetched_at"]))
    return out


def stream_details(docs, plan_ids, history):
    """Sequential change capture of detail documents in fetch order."""
    stored = latest(history, "id", "update_ts", DETAIL_PAYLOAD)
    so_far = {k: _detail_key(v) for k, v in stored.items()}
    out = []
    for d in sorted(docs, key=lambda d: (d["fetched_at"], d["fetch_id"])):
        if d["plan_id"] not in plan_ids:
            continue
        r = detail_fields(d)
        if r is None:
            continue
        key = _detail_key(r)
        if so_far.get(r["id"], object()) != key:
            out.append((r["id"], r["ap_isu_id"], r["on_check"], r["laboriousness"],
                        canon(r["academic_plan_in_field_of_study"]), r["fetched_at"]))
            so_far[r["id"]] = key
    return out


def stream_plans(pages, history):
    stored = latest(history, "id", "update_ts",
                    ["academic_plan_in_field_of_study", "wp_in_academic_plan"])
    so_far = {k: (canon(v["academic_plan_in_field_of_study"]), canon(v["wp_in_academic_plan"]))
              for k, v in stored.items()}
    out = []
    recs = [r for r in feed_records(pages) if r["id"] is not None]
    for r in sorted(recs, key=lambda r: (r["fetched_at"], r["page_id"], r["position"])):
        key = (canon(r["academic_plan_in_field_of_study"]), canon(r["wp_in_academic_plan"]))
        if so_far.get(r["id"], object()) != key:
            out.append((r["id"], key[0], key[1], r["fetched_at"]))
            so_far[r["id"]] = key
    return out


def stream_units(files, history):
    stored = latest(history, "fak_id", "update_ts", ["fak_title", "wp_list"])
    so_far = {k: (v["fak_title"], canon(v["wp_list"])) for k, v in stored.items()}
    out = []
    recs = [r for r in unit_records(files) if r["fak_id"] is not None]
    for r in sorted(recs, key=lambda r: (r["fetched_at"], r["file_name"], r["position"])):
        key = (r["fak_title"], canon(r["wp_list"]))
        if so_far.get(r["fak_id"], object()) != key:
            out.append((r["fak_id"], key[0], key[1], r["fetched_at"]))
            so_far[r["fak_id"]] = key
    return out


DISCIPLINE_PAYLOAD = ["discipline_code", "title", "description", "status"]


def discipline_listings(plans):
    for p in plans:
        for e in array(p["wp_in_academic_plan"]) or []:
            e = e if isinstance(e, dict) else {}
            i = as_int(e.get("id"))
            if i is None:
                continue
            code, status = as_text(e.get("discipline_code")), as_text(e.get("status"))
            yield {"id": i, "discipline_code": code[:20] if code is not None else None,
                   "title": as_text(e.get("title")),
                   "description": as_text(e.get("description")),
                   "status": status[:20] if status is not None else None,
                   "update_ts": p["update_ts"]}


def load_disciplines(plans, history):
    cols = DISCIPLINE_PAYLOAD
    winners = latest(discipline_listings(plans), "id", "update_ts", cols)
    stored = latest(history, "id", "update_ts", cols)
    held = {(r["id"], *[r[c] for c in cols], r["update_ts"]) for r in history}
    out = []
    for k, w in winners.items():
        s = stored.get(k)
        row = (k, *[w[c] for c in cols], w["update_ts"])
        if (s is None or any(w[c] != s[c] for c in cols)) and row not in held:
            out.append(row)
    return out


def backfill_disciplines(plans):
    at = {}
    for r in discipline_listings(plans):
        if r["update_ts"] is not None:
            at.setdefault(r["id"], {}).setdefault(r["update_ts"], []).append([r[c] for c in DISCIPLINE_PAYLOAD])
    out = []
    for i, times in at.items():
        last = None
        for ts in sorted(times):
            state = min(times[ts], key=lambda v: [_nulls_last(x) for x in v])
            if state != last:
                out.append((i, *state, ts))
            last = state
    return out


def replay_runs(pages):
    dates = sorted({p["fetched_at"].date() for p in pages})
    records = [r for r in feed_records(pages) if r["id"] is not None]
    out = []
    for i in {r["id"] for r in records}:
        number, version, before = 0, None, None
        for n, day in enumerate(dates):
            seen = [r for r in records if r["id"] == i and r["fetched_at"].date() == day]
            latest_fetch = max((r["fetched_at"] for r in seen), default=None)
            seen = [r for r in seen if r["fetched_at"] == latest_fetch]
            r = min(seen, key=lambda r: (r["page_id"], r["position"])) if seen else None
            state = r and (canon(r["academic_plan_in_field_of_study"]), canon(r["wp_in_academic_plan"]))
            if version and state != before:
                out.append((*version, day, False, r is None))
                version = None
            if r and not version:
                number += 1
                version = (i, number, *state, r["disciplines"], day)
            before = state
        if version:
            out.append((*version, None, True, False))
    return out


def status_changes(pages):
    last = {}
    for r in sorted(feed_records(pages), key=lambda r: (r["fetched_at"], r["page_id"], r["position"])):
        for e in array(r["wp_in_academic_plan"]) or []:
            i = as_int(e.get("id")) if isinstance(e, dict) else None
            if i is not None:
                last.setdefault(i, {})[r["fetched_at"].date()] = as_text(e.get("status"))
    return [(i, day, days[before], days[day]) for i, days in last.items()
            for before, day in zip(sorted(days), sorted(days)[1:], strict=False) if days[before] != days[day]]


def prerequisite_gaps(current_plans, markup):
    needs, gives = {}, {}
    for m in markup:
        for column, found in (("prerequisites", needs), ("outcomes", gives)):
            for e in array(m[column]) or []:
                item = as_int(e.get("item_id")) if isinstance(e, dict) else None
                if item is not None:
                    found.setdefault(m["id"], set()).add(item)
    out = []
    for p in current_plans:
        ids = {as_int(e.get("id")) for e in array(p["wp_in_academic_plan"]) or [] if isinstance(e, dict)} - {None}
        for wp in ids:
            for item in needs.get(wp, ()):
                if not any(item in gives.get(other, ()) for other in ids if other != wp):
                    out.append((p["id"], wp, item, sum(item in g for d, g in gives.items() if d != wp)))
    return out


def spurious(plans):
    rows = {tuple(r[c] for c in ["id", "academic_plan_in_field_of_study", "wp_in_academic_plan",
                                 "update_ts"]) for r in plans if r["update_ts"] is not None}
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    out = []
    for k, versions in by_id.items():
        versions.sort(key=lambda r: (r[3], _nulls_last(r[1]), _nulls_last(r[2])))
        for n in range(1, len(versions)):
            a, b = versions[n - 1], versions[n]
            if canon(a[1]) == canon(b[1]) and canon(a[2]) == canon(b[2]):
                out.append((k, n + 1, b[3], a[3]))
    return out


def plan_groups(current_plans):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for p in current_plans:
        parent.setdefault(p["id"], p["id"])
    for p in current_plans:
        for e in array(p["wp_in_academic_plan"]) or []:
            d = as_int(e.get("id")) if isinstance(e, dict) else None
            if d is None:
                continue
            if d in owner:
                a, b = find(owner[d]), find(p["id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[d] = p["id"]
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    out = []
    for members in groups.values():
        for m in members:
            out.append((m, min(members), len(members)))
    return out


def prerequisite_stages(markup):
    def items(text):
        out = set()
        for e in array(text) or []:
            i = as_int(e.get("item_id")) if isinstance(e, dict) else None
            if i is not None:
                out.add(i)
        return out

    ids, needs, gives = set(), {}, {}
    for m in markup:
        ids.add(m["id"])
        needs.setdefault(m["id"], set()).update(items(m["prerequisites"]))
        gives.setdefault(m["id"], set()).update(items(m["outcomes"]))
    req = {b: {a for a in ids if a != b and needs[b] & gives[a]} for b in ids}
    stage = {b: 0 for b in ids if not req[b]}
    level = 0
    while True:
        level += 1
        new = {b for b in ids if b not in stage and any(stage.get(a) == level - 1 for a in req[b])}
        if not new:
            break
        for b in new:
            stage[b] = level
    return [(b, len(req[b]), stage.get(b)) for b in ids]


def feed_completeness(pages):
    groups = {}
    for p in pages:
        doc = parse(p["body"])
        doc = doc if isinstance(doc, dict) else {}
        count = as_int(doc.get("count"))
        results = doc.get("results") if isinstance(doc.get("results"), list) else []
        g = groups.setdefault(count, {"pages": 0, "empty": 0, "records": 0, "ids": set()})
        g["pages"] += 1
        g["empty"] += 0 if results else 1
        g["records"] += len(results)
        for r in results:
            i = as_int(r.get("id")) if isinstance(r, dict) else None
            if i is not None:
                g["ids"].add(i)
    return [(c, g["pages"], g["empty"], g["records"], len(g["ids"]), g["records"] - len(g["ids"]),
             None if c is None else c - len(g["ids"])) for c, g in groups.items()]


# ---------------------------------------------------------------- periods, reviews, study order

def _by_time(rows, payload):
    """{id: [rows in time order, the smallest of each time]}."""
    chosen = {}
    for r in rows:
        at = (r["id"], r["update_ts"])
        rank = tuple(_nulls_last(r[c]) for c in payload)
        if at not in chosen or rank < chosen[at][0]:
            chosen[at] = (rank, r)
    out = {}
    for at in sorted(chosen):
        out.setdefault(at[0], []).append(chosen[at][1])
    return out


def _elements(text):
    """{discipline id: its elements} of a JSON list."""
    found = {}
    for e in array(text) or []:
        if isinstance(e, dict) and as_int(e.get("id")) is not None:
            found.setdefault(as_int(e["id"]), []).append(e)
    return found


_PLAN_TEXTS = ["academic_plan_in_field_of_study", "wp_in_academic_plan"]


def discipline_periods(plans):
    told = [r for r in plans if r["update_ts"] is not None and array(r["wp_in_academic_plan"]) is not None]
    out = []
    for plan, versions in _by_time(told, _PLAN_TEXTS).items():
        since = {}
        for v in versions:
            listed = set(_elements(v["wp_in_academic_plan"]))
            for wp in [w for w in since if w not in listed]:
                out.append((plan, wp, since.pop(wp), v["update_ts"], False))
            for wp in listed:
                since.setdefault(wp, v["update_ts"])
        out += [(plan, wp, start, None, True) for wp, start in since.items()]
    return out


def verification_audit(details, plans):
    known = [r for r in details if r["update_ts"] is not None and r["on_check"] != "-1"]
    stored = _by_time([r for r in plans if r["update_ts"] is not None], _PLAN_TEXTS)
    out = []
    for plan, states in _by_time(known, ["ap_isu_id", "on_check", "laboriousness",
                                         "academic_plan_in_field_of_study"]).items():
        before = None
        for s in states:
            if s["on_check"] == "verified" and before != "verified":
                seen = [v for v in stored.get(plan, []) if v["update_ts"] <= s["update_ts"]]
                if seen:
                    listed = _elements(seen[-1]["wp_in_academic_plan"]).values()
                    out.append((plan, s["update_ts"], seen[-1]["update_ts"], len(listed),
                                sum(all(e.get("status") != "AC" for e in es) for es in listed),
                                sum(all(e.get("description") in (None, "") for e in es) for es in listed)))
                else:
                    out.append((plan, s["update_ts"], None, None, None, None))
            before = s["on_check"]
    return out


def study_order(current_plans, markup):
    needs, teaches = {}, {}
    for r in markup:
        for column, items in (("prerequisites", needs), ("outcomes", teaches)):
            found = {as_int(e.get("item_id")) for e in array(r[column]) or [] if isinstance(e, dict)}
            items.setdefault(r["id"], set()).update(found - {None})
    out = []
    for r in current_plans:
        wps = set(_elements(r["wp_in_academic_plan"]))
        direct = {b: {a for a in wps - {b} if needs.get(b, set()) & teaches.get(a, set())} for b in wps}
        reach = {b: {b} | direct[b] for b in wps}
        for k in wps:
            for b in wps:
                if k in reach[b]:
                    reach[b] = reach[b] | reach[k]
        block = {b: {a for a in reach[b] if b in reach[a]} for b in wps}

        def stage(b):
            outside = reach[b] - block[b]
            return 1 + max((stages[a] for a in outside), default=0)
        stages = {}
        for b in sorted(wps, key=lambda b: len(reach[b])):
            stages[b] = stage(b)
        out += [(r["id"], b, len(direct[b]), min(block[b]), len(block[b]), stages[b]) for b in wps]
    return out
