"""Brute-force reading of the landed feeds in plain Python, to check Spark against.

Written straight from the rules the jobs follow, one row at a time, with the
``json`` module; it shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import struct
from collections import defaultdict

import pyarrow.parquet as pq

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,7})?(Z|[+-]\d{2}:\d{2})$")


def iso(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    zone = "+00:00" if m.group(3) == "Z" else m.group(3)
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}.{frac}{zone}")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", float(x)))[0]


def pages(folder, table="feed_pages"):
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["page_id"] not in seen:
            seen.add(r["page_id"])
            out.append(r)
    return out


def is_json(body):
    try:
        json.loads(body)
        return True
    except ValueError:
        return False


def final_pages(all_pages, feed):
    by_page = defaultdict(list)
    for p in all_pages:
        if p["feed"] == feed:
            by_page[(p["seed_url"], p["page_no"])].append(p)
    out = []
    for rs in by_page.values():
        top = max(r["attempt"] for r in rs)
        last = [r for r in rs if r["attempt"] == top]
        if len(last) != 1 or last[0]["http_status"] >= 400 or not is_json(last[0]["body"]):
            raise ValueError("page not loaded")
        out.append(last[0])
    return out


def _project(item, fields):
    return {f: item.get(f) for f in fields}


def items(all_pages, feed, fields, id_field="id", scope_seed=False):
    """Typed items (projected on ``fields``), identical ones once, id clashes fail."""
    seen = {}
    for p in final_pages(all_pages, feed):
        for it in json.loads(p["body"]).get("value") or []:
            proj = _project(it, fields)
            scope = p["seed_url"] if scope_seed else None
            key = (scope, json.dumps(proj, sort_keys=True))
            seen[key] = (p, proj)
    out = list(seen.values())
    if id_field:
        ids = defaultdict(int)
        for _, proj in out:
            if proj[id_field] is not None:
                ids[proj[id_field]] += 1
        if any(n > 1 for n in ids.values()):
            raise ValueError("conflicting items")
    return out


USER_FIELDS = ["id", "employeeId", "userPrincipalName", "mail", "companyName", "surname", "displayName",
               "jobTitle", "accountEnabled", "userType", "onPremisesExtensionAttributes",
               "onPremisesSamAccountName", "signInActivity", "onPremisesSyncEnabled"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def users_flat(all_pages):
    out = []
    for _, u in items(all_pages, "users", USER_FIELDS):
        ext = u["onPremisesExtensionAttributes"] or {}
        sign = u["signInActivity"] or {}
        out.append((
            u["id"], u["userPrincipalName"], u["employeeId"], u["mail"], u["companyName"], u["surname"],
            u["displayName"], u["jobTitle"], u["accountEnabled"], u["userType"],
            ext.get("extensionAttribute8"), ext.get("extensionAttribute9"), ext.get("extensionAttribute10"),
            ext.get("extensionAttribute14"), ext.get("extensionAttribute15"), u["onPremisesSamAccountName"],
            iso(sign.get("lastSignInDateTime")), iso(sign.get("lastNonInteractiveSignInDateTime")),
            iso(sign.get("lastSuccessfulSignInDateTime")), _text(u["onPremisesSyncEnabled"]),
        ))
    return out


def primary_phones(all_pages):
    out = []
    for _, p in items(all_pages, "phones", ["id", "userPrincipalName", "telephoneNumbers"]):
        prim = [e for e in (p["telephoneNumbers"] or []) if e and e.get("assignmentCategory") == "primary"]
        if prim:
            out.append((p["id"], p["userPrincipalName"], prim[0].get("telephoneNumber")))
    return out


RISK_FIELDS = ["id", "riskState", "riskLevel", "riskDetail", "riskLastUpdatedDateTime"]


def risks_flat(all_pages):
    return [
        (r["id"], r["riskState"], r["riskLevel"], r["riskDetail"], iso(r["riskLastUpdatedDateTime"]))
        for _, r in items(all_pages, "risks", RISK_FIELDS)
    ]


def snapshot(all_pages):
    phones = {(p[0], p[1]): p[2] for p in primary_phones(all_pages)}
    risks = {r[0]: r[1:] for r in risks_flat(all_pages)}
    return [
        u + (phones.get((u[0], u[1])),) + tuple(risks.get(u[0], (None, None, None, None)))
        for u in users_flat(all_pages)
    ]


RESULT_FIELDS = ["isCompromised", "compromisedDateTime", "assignedTrainingsCount", "completedTrainingsCount",
                 "inProgressTrainingsCount", "reportedPhishDateTime", "simulationUser", "simulationEvents",
                 "trainingEvents"]


def campaign_results(all_pages):
    return [(p["parent_id"], r) for p, r in items(all_pages, "campaign_results", RESULT_FIELDS, None, True)]


def campaign_events_flat(all_pages):
    out = []
    for sim, r in campaign_results(all_pages):
        user = r["simulationUser"] or {}
        for i, e in enumerate(r["simulationEvents"] or []):
            out.append((sim, user.get("userId"), user.get("email"), i + 1, e.get("eventName"),
                        iso(e.get("eventDateTime")), e.get("ipAddress"), e.get("osPlatformDeviceDetails"),
                        e.get("browser")))
    return out


def training_events_flat(all_pages):
    out = []
    for sim, r in campaign_results(all_pages):
        user = r["simulationUser"] or {}
        for t in r["trainingEvents"] or []:
            a = t.get("trainingAssignedProperties")
            u = t.get("trainingUpdatedProperties")
            c = t.get("trainingCompletedProperties")
            impact = (c or {}).get("potentialScoreImpact")
            if impact is None:
                impact = (a or {}).get("potentialScoreImpact")
            out.append((sim, user.get("userId"), t.get("displayName"), t.get("latestTrainingStatus"),
                        iso((a or {}).get("contentDateTime")), iso((u or {}).get("contentDateTime")),
                        iso((c or {}).get("contentDateTime")), f32(impact)))
    return out


def feed_page_health(folder):
    rows = pq.read_table(f"{folder}/feed_pages.parquet").to_pylist()
    top = defaultdict(int)
    for r in rows:
        top[(r["seed_url"], r["page_no"])] = max(top[(r["seed_url"], r["page_no"])], r["attempt"])
    out = []
    for r in rows:
        body, status = r["body"], r["http_status"]
        if status == 429:
            cls = "throttled"
        elif not is_json(body):
            cls = "non_json"
        elif status >= 400:
            cls = "failed"
        else:
            cls = "ok"
        code = msg = None
        if cls in ("throttled", "failed") and is_json(body) and isinstance(json.loads(body), dict):
            err = json.loads(body).get("error")
            err = err if isinstance(err, dict) else {}
            code = _text(err.get("code")) or "UNKNOWN"
            msg = _text(err.get("message")) or body
        out.append((r["page_id"], r["feed"], r["seed_url"], r["page_no"], r["attempt"], status, cls, code, msg,
                    r["attempt"] == top[(r["seed_url"], r["page_no"])]))
    return out


def identity_clusters(all_pages):
    users = users_flat(all_pages)
    parent = {u[0]: u[0] for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for u in users:
        for kind, v in (("mail", u[3] and u[3].strip().lower()), ("employee_id", u[2] and u[2].strip()),
                        ("mifare_card", u[14] and u[14].strip().upper())):
            if v:
                if (kind, v) in owners:
                    a, b = find(owners[(kind, v)]), find(u[0])
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                else:
                    owners[(kind, v)] = u[0]
    groups = defaultdict(list)
    for u in users:
        groups[find(u[0])].append(u[0])
    return [(m, min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g]


STALE_AS_OF = dt.datetime(2025, 7, 19)


def stale_accounts(all_pages, days=90):
    out = []
    for u in users_flat(all_pages):
        t = u[18]
        if u[8] is True and (t is None or t < STALE_AS_OF - dt.timedelta(days=days)):
            idle = None if t is None else int((STALE_AS_OF - t).total_seconds() // 86400)
            out.append((u[0], u[1], u[12], u[9], t, idle))
    return out


def duplicate_account_identifiers(all_pages):
    holders = defaultdict(set)
    for u in users_flat(all_pages):
        for kind, v in (("mail", u[3] and u[3].strip().lower()), ("employee_id", u[2] and u[2].strip()),
                        ("mifare_card", u[14] and u[14].strip().upper()), ("arbor_unique_id", u[13] and u[13].strip())):
            if v:
                holders[(kind, v)].add(u[0])
    return [(k, v, len(ids), sorted(ids)) for (k, v), ids in holders.items() if len(ids) >= 2]


def sign_in_time_failures(all_pages):
    counts = defaultdict(lambda: [0, 0])
    for _, u in items(all_pages, "users", USER_FIELDS):
        for name in ("lastSignInDateTime", "lastNonInteractiveSignInDateTime", "lastSuccessfulSignInDateTime"):
            v = (u["signInActivity"] or {}).get(name)
            if v is not None:
                counts[name][0] += 1
                counts[name][1] += iso(v) is None
    for _, r in items(all_pages, "risks", RISK_FIELDS):
        v = r["riskLastUpdatedDateTime"]
        if v is not None:
            counts["riskLastUpdatedDateTime"][0] += 1
            counts["riskLastUpdatedDateTime"][1] += iso(v) is None
    return [(k, n, f) for k, (n, f) in counts.items()]


def campaign_outcomes(all_pages):
    names = {c["id"]: c["displayName"] for _, c in items(all_pages, "campaigns", ["id", "displayName"])}
    per = defaultdict(lambda: [0, 0, 0, 0])
    for sim, r in campaign_results(all_pages):
        p = per[sim]
        p[0] += 1
        p[1] += r["isCompromised"] is True
        p[2] += r["reportedPhishDateTime"] is not None
        p[3] += r["completedTrainingsCount"] or 0
    return [(s, names.get(s), t, c, rep, c / t, rep / t, done) for s, (t, c, rep, done) in per.items()]


SNAPSHOT_NAMES = [
    "user_id", "user_principal_name", "employee_id", "mail", "company_name", "surname", "display_name",
    "job_title", "account_enabled", "account_type", "primary_location", "ciphr_primary_id", "user_type",
    "arbor_unique_id", "mifare_card", "on_premise_sam_account_name", "last_sign_in_datetime",
    "last_non_interactive_sign_in_datetime", "last_successful_sign_in_datetime", "on_premise_sync_enabled",
    "primary_teams_number", "risk_state", "risk_level", "risk_detail", "risk_last_updated_datetime",
]


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def directory_changes(folder):
    history = {r["user_id"]: r for r in pq.read_table(f"{folder}/directory_history.parquet").to_pylist()}
    fresh = {row[0]: dict(zip(SNAPSHOT_NAMES, row)) for row in snapshot(pages(folder))}
    out = []
    for uid in set(history) | set(fresh):
        h, s = history.get(uid), fresh.get(uid)
        if h is None:
            out.append((uid, "new", []))
        elif s is None:
            out.append((uid, "still_deleted" if h["account_deleted"] else "tombstoned", []))
        elif h["account_deleted"]:
            out.append((uid, "revived", []))
        else:
            diff = [c for c in SNAPSHOT_NAMES if _naive(h[c]) != s[c]]
            out.append((uid, "changed" if diff else "unchanged", diff))
    return out


def outstanding_training(all_pages):
    enabled = {u[0]: u[1] for u in users_flat(all_pages) if u[8] is True}
    best = {}
    for sim, user, module, status, assigned, *_ in training_events_flat(all_pages):
        if status == "Completed" or user not in enabled:
            continue
        key = (user, sim, module)
        rank = (assigned is not None, assigned or dt.datetime.min, status is None, status or "")
        cur = best.get(key)
        # Latest assigned time wins, then the least status (NULL last).
        if cur is None or (rank[0], rank[1]) > (cur[0][0], cur[0][1]) or (
            (rank[0], rank[1]) == (cur[0][0], cur[0][1]) and (rank[2], rank[3]) < (cur[0][2], cur[0][3])
        ):
            best[key] = (rank, status, assigned)
    return [(u, s, m, enabled[u], st, a) for (u, s, m), (_, st, a) in best.items()]


def risky_enabled_accounts(all_pages):
    return [
        (r[0], r[1], r[7], r[10], r[21], r[22], r[23], r[24])
        for r in snapshot(all_pages)
        if r[8] is True and (r[22] == "high" or r[21] in ("atRisk", "confirmedCompromised"))
    ]


def _on_roll(folder, as_of):
    rows = pq.read_table(f"{folder}/enrolments.parquet").to_pylist()
    return rows, [
        e for e in rows
        if e["start_date"] is not None and e["start_date"] <= as_of and (e["end_date"] is None or e["end_date"] >= as_of)
    ]


def students_without_account(folder, as_of=dt.date(2025, 7, 18)):
    _, roll = _on_roll(folder, as_of)
    linked = {u[13] for u in users_flat(pages(folder)) if u[13] is not None}
    return list({(e["student_unique_id"], e["application_id"]) for e in roll if e["student_unique_id"] not in linked})


def accounts_for_departed_students(folder, as_of=dt.date(2025, 7, 18)):
    rows, roll = _on_roll(folder, as_of)
    on_roll = {e["student_unique_id"] for e in roll}
    ends = defaultdict(list)
    for e in rows:
        if e["end_date"] is not None:
            ends[e["student_unique_id"]].append(e["end_date"])
    return [
        (u[0], u[1], u[13], max(ends[u[13]]) if ends[u[13]] else None)
        for u in users_flat(pages(folder))
        if u[12] == "Student" and u[8] is True and u[13] is not None and u[13] not in on_roll
    ]


def campaign_results_by_role(all_pages):
    who = {u[0]: (u[7], u[10]) for u in users_flat(all_pages)}
    per = defaultdict(lambda: [0, 0, 0])
    for _, r in campaign_results(all_pages):
        uid = (r["simulationUser"] or {}).get("userId")
        p = per[who.get(uid, (None, None))]
        p[0] += 1
        p[1] += r["isCompromised"] is True
        p[2] += r["reportedPhishDateTime"] is not None
    return [(j, loc, t, c, rep, c / t) for (j, loc), (t, c, rep) in per.items()]


def repeat_compromised_users(all_pages):
    seen = defaultdict(lambda: [set(), set(), []])
    for sim, r in campaign_results(all_pages):
        uid = (r["simulationUser"] or {}).get("userId")
        if uid is None:
            continue
        s = seen[uid]
        s[0].add(sim)
        if r["isCompromised"] is True:
            s[1].add(sim)
        t = iso(r["compromisedDateTime"])
        if t is not None:
            s[2].append(t)
    return [(u, len(a), len(c), min(ts) if ts else None) for u, (a, c, ts) in seen.items() if len(c) >= 2]


def enabled_member_accounts(all_pages):
    return [u for u in users_flat(all_pages) if u[8] is True and u[9] == "Member"]


def phone_items_with_primary(all_pages):
    def element(e):
        e = e or {}
        return {"telephoneNumber": e.get("telephoneNumber"), "assignmentCategory": e.get("assignmentCategory")}

    return [
        (p["id"], p["userPrincipalName"], [element(e) for e in p["telephoneNumbers"]])
        for _, p in items(all_pages, "phones", ["id", "userPrincipalName", "telephoneNumbers"])
        if any(e and e.get("assignmentCategory") == "primary" for e in (p["telephoneNumbers"] or []))
    ]


CAMPAIGN_FIELDS = [
    "id", "displayName", "description", "attackType", "payloadDeliveryPlatform", "attackTechnique", "status",
    "createdDateTime", "lastModifiedDateTime", "launchDateTime", "completionDateTime", "isAutomated",
    "automationId", "durationInDays", "trainingSetting", "oAuthConsentAppDetail", "endUserNotificationSetting",
    "includedAccountTarget", "excludedAccountTarget", "createdBy", "lastModifiedBy",
]


def campaigns_typed(all_pages):
    def person(p):
        return None if p is None else {k: p.get(k) for k in ("email", "id", "displayName")}

    out = []
    for _, c in items(all_pages, "campaigns", CAMPAIGN_FIELDS):
        row = [c[f] for f in CAMPAIGN_FIELDS[:-2]] + [person(c["createdBy"]), person(c["lastModifiedBy"])]
        out.append(tuple(row))
    return out


def directory_headcount(folder):
    history = {r["user_id"]: r for r in pq.read_table(f"{folder}/directory_history.parquet").to_pylist()}
    fresh = {row[0]: dict(zip(SNAPSHOT_NAMES, row)) for row in snapshot(pages(folder))}
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for uid in set(history) | set(fresh):
        if uid in fresh:
            r, deleted, enabled = fresh[uid], False, fresh[uid]["account_enabled"] is True
        else:
            r, deleted, enabled = history[uid], True, False
        c = counts[(r["primary_location"], r["user_type"])]
        c[0] += 1
        c[1] += enabled and not deleted
        c[3] += deleted
        c[2] += not (enabled and not deleted) and not deleted
    return [(loc, kind, a, e, d, x) for (loc, kind), (a, e, d, x) in counts.items()]
