"""Plain-Python models of the event-line semantics, used as brute-force expectations.

They run over a handful of rows in the tests, never over real volumes.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def classify(line: str):
    """(status, object or None) for one raw line."""
    text = line.strip()
    if text == "":
        return "blank", None
    try:
        value = json.loads(text, object_pairs_hook=_no_dupes, parse_float=Decimal,
                           parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(value, dict):
        return "not_object", None
    return "valid", value


def to_ts(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text.replace("Z", "+00:00")
    frac = re.search(r"\.(\d+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    value = dt.datetime.fromisoformat(t)
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def typed(obj: dict) -> dict:
    def s(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None
    uid = obj.get("user_id")
    uid = uid if isinstance(uid, int) and not isinstance(uid, bool) and -2**63 <= uid < 2**63 else None
    amount = obj.get("amount")
    if isinstance(amount, bool) or not isinstance(amount, (int, Decimal)):
        amount = None
    else:
        amount = Decimal(amount).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    ts = to_ts(obj.get("ts"))
    return {"event": s("event"), "user_id": uid, "country": s("country"), "email": s("email"),
            "item_id": s("item_id"), "amount": amount, "ts": ts,
            "event_date": ts.date() if ts else None}


def valid_rows(rows):
    """rows: iterable of dicts with line_id, line (and optionally landed_at, source_file)."""
    out = []
    for r in rows:
        status, obj = classify(r["line"])
        if status == "valid":
            out.append({**r, **typed(obj), "obj": obj, "raw": r["line"].strip()})
    return out


def _earliest_key(e):
    return (e["ts"] is None, e["ts"] or dt.datetime.min, e["country"] is None, e["country"] or "")


def user_countries(events):
    best = {}
    for e in events:
        if e["event"] == "signup" and e["user_id"] is not None:
            k = _earliest_key(e)
            if e["user_id"] not in best or k < best[e["user_id"]][0]:
                best[e["user_id"]] = (k, e["country"])
    return {u: c for u, (_, c) in best.items()}


def sales_by_country(events):
    countries = user_countries(events)
    totals = defaultdict(Decimal)
    for e in events:
        if e["event"] == "purchase" and e["user_id"] is not None and e["amount"] is not None:
            c = countries.get(e["user_id"])
            if e["user_id"] in countries and c not in (None, ""):
                totals[c] += e["amount"]
    return {c: float(v) for c, v in totals.items()}


def event_activity(events):
    n = Counter(e["event"] for e in events)
    users = defaultdict(set)
    for e in events:
        if e["user_id"] is not None:
            users[e["event"]].add(e["user_id"])
    return {k: (v, len(users[k])) for k, v in n.items()}


def sequence_numbers(events):
    by_user = defaultdict(list)
    for e in events:
        if e["user_id"] is not None:
            by_user[e["user_id"]].append(e)
    out = {}
    for u, es in by_user.items():
        es.sort(key=lambda e: (e["ts"] is None, e["ts"] or dt.datetime.min, e["line_id"]))
        for i, e in enumerate(es):
            out[e["line_id"]] = (u, i)
    return out


def queue_states(messages, attempts):
    """messages: list of dicts (message_id, sent_at); attempts: delivery-log dicts."""
    seen = {}
    for a in attempts:
        seen[a["attempt_id"]] = a
    per = defaultdict(list)
    for a in seen.values():
        per[a["message_id"]].append(a)
    out = {}
    for m in messages:
        atts = sorted(per.get(m["message_id"], []),
                      key=lambda a: (a["receive_count"], a["received_at"], a["attempt_id"]))[:3]
        oks = [i for i, a in enumerate(atts) if a["outcome"] == "ok"]
        if oks:
            out[m["message_id"]] = ("done", oks[0] + 1, atts[oks[0]]["received_at"])
        elif len(atts) == 3:
            out[m["message_id"]] = ("dead", 3, atts[2]["received_at"])
        elif atts:
            out[m["message_id"]] = ("retrying", len(atts), None)
        else:
            out[m["message_id"]] = ("waiting", 0, None)
    return out
