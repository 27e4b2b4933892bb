"""Record-at-a-time model of the jobs, written independently of Spark.

It replays records one by one with plain dictionaries and lists, the way a
stream processor would, and serves as the expected answer for the Spark
queries in the tests. Only suitable for small tables.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

USER_FIELDS = ("id", "first_name", "last_name", "user_address")
LOCATION_FIELDS = ("id", "lat", "lng", "user_id")


def load(folder: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    for r in rows:
        for k, v in list(r.items()):
            if isinstance(v, datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(timezone.utc).replace(tzinfo=None)
    return rows


def dedupe(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        ident = (r["topic"], r["partition"], r["offset"])
        if ident not in seen:
            seen.add(ident)
            out.append(r)
    return out


def text(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", "replace")


class _Repeated(Exception):
    pass


def _pairs(pairs):
    names = [k for k, _ in pairs]
    if len(names) != len(set(names)):
        raise _Repeated()
    return dict(pairs)


def _pairs_last(pairs):
    return dict(pairs)


class Num:
    """A JSON number kept as its literal."""

    def __init__(self, literal: str, is_int: bool):
        self.literal, self.is_int = literal, is_int


def _lenient(s: str) -> str:
    # unquoted names and single-quoted strings, as some producers send
    s = re.sub(r"([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:", r'\1"\2":', s)
    return re.sub(r"'([^'\\]*)'", r'"\1"', s)


def parse(s: str, *, allow_repeats: bool = False):
    hook = _pairs_last if allow_repeats else _pairs
    kw = dict(
        object_pairs_hook=hook,
        parse_int=lambda x: Num(x, True),
        parse_float=lambda x: Num(x, False),
    )
    try:
        return json.loads(s, **kw)
    except _Repeated:
        raise
    except ValueError:
        return json.loads(_lenient(s), **kw)


def scalar(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        lit = v.literal
        if v.is_int:
            return str(int(lit))
        if "e" in lit.lower():
            return None  # not produced by the tables
        if "." in lit:
            lit = lit.rstrip("0").rstrip(".")
        return lit
    return v


def decode_flat(value: bytes | None, fields, key_field, *, tombstone: bool):
    """(reason, key, {field: text})."""
    if value is None:
        return ("tombstone" if tombstone else "null_value"), None, None
    s = text(value)
    try:
        o = parse(s)
    except _Repeated:
        return "repeated_name", None, None
    except ValueError:
        return "not_object", None, None
    if not isinstance(o, dict):
        return "not_object", None, None
    if key_field not in o:
        return "no_key", None, None
    if any(isinstance(o.get(f), (dict, list)) for f in fields):
        return "not_text", None, None
    vals = {f: scalar(o.get(f)) for f in fields}
    key = vals[key_field] if vals[key_field] is not None else "null"
    return None, key, vals


def decoded(folder: str, table: str, fields, key_field, tombstone):
    out = []
    for r in dedupe(load(folder, table)):
        reason, key, vals = decode_flat(r["value"], fields, key_field, tombstone=tombstone)
        out.append({**r, "reason": reason, "new_key": key, "fields": vals})
    return out


def users(folder: str):
    return decoded(folder, "user_records", USER_FIELDS, "id", False)


def locations(folder: str):
    return decoded(folder, "location_records", LOCATION_FIELDS, "user_id", True)


def good(rows):
    return [r for r in rows if r["reason"] is None]


def replay(folder: str):
    """Replay good users and locations in order; returns (joined, unmatched)."""
    us, ls = good(users(folder)), good(locations(folder))
    events = [(u["timestamp"], 0, u["partition"], u["offset"], u) for u in us]
    events += [(x["timestamp"], 1, x["partition"], x["offset"], x) for x in ls]
    events.sort(key=lambda e: e[:4])
    table, joined, unmatched = {}, [], []
    user_keys = {u["new_key"] for u in us}
    for _, side, _, _, r in events:
        if side == 0:
            table[r["new_key"]] = r["fields"]
            continue
        u = table.get(r["new_key"])
        if u is None:
            reason = "user_later" if r["new_key"] in user_keys else "no_user"
            unmatched.append((r["partition"], r["offset"], r["timestamp"], r["new_key"], reason))
        else:
            f = r["fields"]
            joined.append(
                (r["partition"], r["offset"], r["timestamp"], r["new_key"],
                 u["id"], u["first_name"], u["last_name"], u["user_address"],
                 f["id"], f["lat"], f["lng"], f["user_id"])
            )
    return joined, unmatched


def latest_by_key(folder: str, as_of: datetime | None = None):
    best = {}
    for u in good(users(folder)):
        if as_of is not None and u["timestamp"] > as_of:
            continue
        order = (u["timestamp"], u["partition"], u["offset"])
        k = u["new_key"]
        if k not in best or order > best[k][0]:
            best[k] = (order, u)
    return {
        k: (k, *[u["fields"][f] for f in USER_FIELDS], u["timestamp"], u["partition"], u["offset"])
        for k, (_, u) in best.items()
    }


def collect_locations(folder: str):
    ls = sorted(good(locations(folder)), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    lists = defaultdict(list)
    for r in ls:
        lst = lists[r["new_key"]]
        loc = tuple(r["fields"][f] for f in LOCATION_FIELDS)
        for i, e in enumerate(lst):
            if e[0] == loc[0]:
                del lst[i]
                break
        lst.append(loc)
    return dict(lists)


def interval_left_join(folder: str, within=timedelta(minutes=3)):
    def part(table):
        return [r for r in dedupe(load(folder, table)) if r["key"] is not None and r["value"] is not None]

    us, ls = part("user_records"), part("location_records")
    by_key = defaultdict(list)
    for x in ls:
        by_key[x["key"]].append(x)
    out = []
    for u in us:
        hits = [x for x in by_key.get(u["key"], []) if abs(x["timestamp"] - u["timestamp"]) <= within]
        if not hits:
            out.append((u["partition"], u["offset"], None, None, text(u["value"]) + "null"))
        for x in hits:
            out.append((u["partition"], u["offset"], x["partition"], x["offset"], text(u["value"]) + text(x["value"])))
    return out


def late_records(folder: str, lateness=timedelta(minutes=3)):
    rows = dedupe(load(folder, "user_records") + load(folder, "location_records"))
    by_part = defaultdict(list)
    for r in rows:
        by_part[(r["topic"], r["partition"])].append(r)
    out = []
    for (topic, p), rs in by_part.items():
        rs.sort(key=lambda r: r["offset"])
        best = None
        for r in rs:
            if best is not None and r["timestamp"] < best - lateness:
                out.append((topic, p, r["offset"], r["timestamp"], best,
                            (best - r["timestamp"]) // timedelta(milliseconds=1)))
            best = r["timestamp"] if best is None else max(best, r["timestamp"])
    return out


def decode_profile(value: bytes | None):
    """(status, fields, locations): status is None (good), 'null' or a reason."""
    if value is None:
        return "null", None, None
    try:
        o = parse(text(value), allow_repeats=True)
    except ValueError:
        return "not_object", None, None
    if not isinstance(o, dict):
        return "not_object", None, None
    if any(isinstance(o.get(f), (dict, list)) for f in USER_FIELDS):
        return "not_text", None, None
    fields = {f: scalar(o.get(f)) for f in USER_FIELDS}
    if "user_locations" not in o:
        return None, fields, []
    ul = o["user_locations"]
    if ul is None:
        return None, fields, None
    if not isinstance(ul, list):
        return "not_list", None, None
    locs = []
    for e in ul:
        if e is None:
            locs.append(None)
        elif not isinstance(e, dict):
            return "bad_element", None, None
        elif any(isinstance(e.get(f), (dict, list)) for f in LOCATION_FIELDS):
            return "not_text", None, None
        else:
            locs.append(tuple(scalar(e.get(f)) for f in LOCATION_FIELDS))
    return None, fields, locs


def profiles(folder: str):
    out = []
    for r in dedupe(load(folder, "profile_records")):
        status, fields, locs = decode_profile(r["value"])
        out.append({**r, "status": status, "fields": fields, "locations": locs})
    return out


def location_lists(folder: str):
    out = {}
    for r in dedupe(load(folder, "location_lists")):
        if r["value"] is None:
            continue
        try:
            o = parse(text(r["value"]), allow_repeats=True)
        except ValueError:
            continue
        if not isinstance(o, list):
            continue
        locs, ok = [], True
        for e in o:
            if e is None:
                locs.append(None)
            elif not isinstance(e, dict) or any(isinstance(e.get(f), (dict, list)) for f in LOCATION_FIELDS):
                ok = False
                break
            else:
                locs.append(tuple(scalar(e.get(f)) for f in LOCATION_FIELDS))
        if ok:
            out[(r["partition"], r["offset"])] = (text(r["key"]), locs)
    return out


def merge_profiles(folder: str):
    """Apply good users and locations to the stored profiles one record at a time."""
    rows = {}
    for r in load(folder, "profile_store"):
        lst = None if r["user_locations"] is None else [
            None if e is None else tuple(e[f] for f in LOCATION_FIELDS) for e in r["user_locations"]
        ]
        rows[r["id"]] = {**{f: r[f] for f in USER_FIELDS}, "user_locations": lst, "updated_at": r["updated_at"]}
    events = [((u["timestamp"], 0, u["partition"], u["offset"]), u) for u in good(users(folder))]
    events += [((x["timestamp"], 1, x["partition"], x["offset"]), x) for x in good(locations(folder))]
    events.sort(key=lambda e: e[0])
    for (ts, side, _, _), r in events:
        k = r["new_key"]
        if side == 0:
            row = rows.setdefault(k, {"id": k, "user_locations": []})
            for f in USER_FIELDS[1:]:
                row[f] = r["fields"][f]
            row["id"] = k
            row["updated_at"] = ts
        elif k in rows:
            row = rows[k]
            lst = list(row["user_locations"] or [])
            loc = tuple(r["fields"][f] for f in LOCATION_FIELDS)
            for i, e in enumerate(lst):
                if e is not None and e[0] == loc[0]:
                    del lst[i]
                    break
            lst.append(loc)
            row["user_locations"] = lst
            row["updated_at"] = ts
    return {
        k: (k, v.get("first_name"), v.get("last_name"), v.get("user_address"), v["user_locations"], v["updated_at"])
        for k, v in rows.items()
    }


def user_versions(folder: str):
    by_key = defaultdict(list)
    for u in good(users(folder)):
        by_key[u["new_key"]].append(u)
    out = []
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        for i, r in enumerate(rs):
            nxt = rs[i + 1]["timestamp"] if i + 1 < len(rs) else None
            out.append((k, i + 1, *[r["fields"][f] for f in USER_FIELDS], r["timestamp"], nxt,
                        r["partition"], r["offset"]))
    return out
