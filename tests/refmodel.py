"""Plain-Python statements of the rules, used as independent checks of the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

UINT32_MAX = 4294967295
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
LOCAL_RE = re.compile(r"[A-Za-z0-9._%+-]{1,64}")
LABEL_RE = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?")
SALE_FIELDS = ["sale_date", "customer_id", "seller_id", "product_id", "sale_quantity", "sale_total_price",
               "store_name", "store_location", "store_city", "store_state", "store_country", "store_phone",
               "store_email"]


def valid_email(e) -> bool:
    if not isinstance(e, str) or len(e) > 254 or e.count("@") != 1:
        return False
    local, domain = e.split("@")
    if not LOCAL_RE.fullmatch(local) or local.startswith(".") or local.endswith(".") or ".." in local:
        return False
    labels = domain.split(".")
    if len(labels) < 2 or not all(LABEL_RE.fullmatch(x) for x in labels):
        return False
    return re.fullmatch(r"[A-Za-z]{2,63}", labels[-1]) is not None


def normalize(e):
    if not valid_email(e):
        return None
    local, domain = e.split("@")
    return local + "@" + domain.lower()


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v == int(v) else None
    if isinstance(v, str):
        try:
            from decimal import Decimal
            d = Decimal(v.strip())
            return int(d) if d == d.to_integral_value() else None
        except Exception:
            return None
    return None


def as_number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def as_date(v):
    if not isinstance(v, str) or not DATE_RE.fullmatch(v):
        return None
    y, m, d = (int(x) for x in v.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def decode_value(value: bytes | None):
    """('tombstone'|'row'|'corrupt', fields or None)."""
    if value is None or len(value) == 0:
        return "tombstone", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "corrupt", None
    if text.strip() == "null":
        return "tombstone", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "corrupt", None
    if not isinstance(obj, dict):
        return "corrupt", None
    out = {}
    for f in ("customer_id", "seller_id", "product_id", "sale_quantity"):
        x = as_int(obj.get(f))
        if x is None or not 0 <= x <= UINT32_MAX:
            return "corrupt", None
        out[f] = x
    out["sale_total_price"] = as_number(obj.get("sale_total_price"))
    out["sale_date"] = as_date(obj.get("sale_date"))
    if out["sale_total_price"] is None or out["sale_date"] is None:
        return "corrupt", None
    for f in ("store_name", "store_location", "store_city", "store_country", "store_phone", "store_email"):
        if not isinstance(obj.get(f), str):
            return "corrupt", None
        out[f] = obj[f]
    st = obj.get("store_state")
    if st is not None and not isinstance(st, str):
        return "corrupt", None
    out["store_state"] = st
    if not valid_email(out["store_email"]):
        return "corrupt", None
    return "row", out


def replay(messages, as_of=dt.date(2025, 6, 30)):
    """messages: (sale_id, partition, offset, value).  Returns {sale_id: (fields, partition, offset)}."""
    state = {}
    for sale_id, part, off, value in sorted(messages, key=lambda m: (m[2], m[1])):
        kind, fields = decode_value(value)
        if kind == "corrupt" or (kind == "row" and fields["sale_date"] > as_of):
            continue
        if kind == "tombstone":
            state.pop(sale_id, None)
        else:
            state[sale_id] = (fields, part, off)
    return state


PERSON_MAX = {"first_name": 50, "last_name": 50, "country": 50, "postal_code": 20, "region": 200, "email": 120}


def person_body_reasons(target, op, body):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return ["json"]
    if not isinstance(obj, dict):
        return ["json"]
    fields = ["first_name", "last_name", "email", "country", "postal_code"]
    fields += ["age"] if target == "customer" else ["region"]
    reasons = set()
    for f in fields:
        v = obj.get(f)
        if op == "create" and f in ("first_name", "last_name", "email") and v is None:
            reasons.add("missing:" + f)
        if v is None:
            continue
        if f == "age":
            a = as_int(v)
            if a is None:
                reasons.add("type:age")
            elif not 0 <= a <= 120:
                reasons.add("range:age")
            continue
        if not isinstance(v, str):
            reasons.add("type:" + f)
            continue
        if len(v) > PERSON_MAX[f]:
            reasons.add("length:" + f)
        if f == "email" and not valid_email(v):
            reasons.add("email")
    return sorted(reasons)


def run_people(start, requests, target):
    """start: {id: dict of fields incl. email}; requests: dicts with seq, op,
    person_id, body.  Returns (accepted by seq, final people, created by seq)."""
    fields = ["first_name", "last_name", "email", "country", "postal_code"]
    fields += ["age"] if target == "customer" else ["region"]
    people = {i: dict(p) for i, p in start.items()}
    holders = {}
    for i, p in people.items():
        e = normalize(p["email"])
        if e is not None:
            holders.setdefault(e, set()).add(("p", i))
    created, accepted = {}, {}
    lookups, contested = {}, {}

    def note_holder(seq, others):
        kind, who = min(others)
        p = people[who] if kind == "p" else created[who]
        contested[seq] = (who if kind == "p" else None, who if kind == "c" else None, p["first_name"], p["last_name"])

    for r in sorted(requests, key=lambda r: r["seq"]):
        op, pid, seq = r["op"], r["person_id"], r["seq"]
        ok = False
        if op == "get":
            lookups[seq] = dict(people[pid]) if pid in people else None
        if op in ("create", "patch"):
            if person_body_reasons(target, op, r["body"]):
                accepted[seq] = False
                continue
            obj = json.loads(r["body"])
            e = normalize(obj.get("email")) if obj.get("email") is not None else None
            if op == "create":
                ok = not holders.get(e)
                if not ok:
                    note_holder(seq, holders[e])
                if ok:
                    holders.setdefault(e, set()).add(("c", seq))
                    created[seq] = {f: (e if f == "email" else (as_int(obj.get(f)) if f == "age" else obj.get(f)))
                                    for f in fields}
            else:
                others = holders.get(e, set()) - {("p", pid)} if e is not None else set()
                ok = pid in people and not others
                if pid in people and others:
                    note_holder(seq, others)
                if ok:
                    p = people[pid]
                    if e is not None:
                        old = normalize(p["email"])
                        if old is not None:
                            holders.get(old, set()).discard(("p", pid))
                        holders.setdefault(e, set()).add(("p", pid))
                    for f in fields:
                        v = obj.get(f)
                        if v is not None:
                            p[f] = e if f == "email" else (as_int(v) if f == "age" else v)
        elif op == "delete":
            ok = pid in people
            if ok:
                old = normalize(people.pop(pid)["email"])
                if old is not None:
                    holders.get(old, set()).discard(("p", pid))
        else:
            ok = pid in people
        accepted[seq] = ok
    run_people.lookups, run_people.contested = lookups, contested
    return accepted, people, created


def sale_body_reasons(op, path_id, body, as_of=dt.date(2025, 6, 30)):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return ["json"]
    if not isinstance(obj, dict):
        return ["json"]
    reasons = set()
    for f in ("sale_id", "customer_id", "seller_id", "product_id", "sale_quantity"):
        v = obj.get(f)
        if v is None:
            reasons.add("missing:" + f)
        elif as_int(v) is None:
            reasons.add("type:" + f)
        elif not 0 <= as_int(v) <= UINT32_MAX:
            reasons.add("range:" + f)
    v = obj.get("sale_total_price")
    if v is None:
        reasons.add("missing:sale_total_price")
    elif as_number(v) is None:
        reasons.add("type:sale_total_price")
    v = obj.get("sale_date")
    if v is None:
        reasons.add("missing:sale_date")
    elif as_date(v) is None:
        reasons.add("type:sale_date")
    elif as_date(v) > as_of:
        reasons.add("future_date")
    for f in ("store_name", "store_location", "store_city", "store_country", "store_phone", "store_email"):
        v = obj.get(f)
        if v is None:
            reasons.add("missing:" + f)
        elif not isinstance(v, str):
            reasons.add("type:" + f)
    if obj.get("store_state") is not None and not isinstance(obj.get("store_state"), str):
        reasons.add("type:store_state")
    if isinstance(obj.get("store_email"), str) and not valid_email(obj["store_email"]):
        reasons.add("email")
    body_id = as_int(obj.get("sale_id")) if obj.get("sale_id") is not None else None
    if op == "update" and body_id is not None and (path_id is None or body_id != path_id):
        reasons.add("id_mismatch")
    return sorted(reasons)


def run_sale_commands(live_ids, commands, current=None):
    """Accepted flag per command; with ``current`` ({id: fields}), also the sale
    each get sees (``run_sale_commands.lookups``: seq -> (date, total) or None)."""
    live = set(live_ids)
    state = {k: (v["sale_date"], v["sale_total_price"]) for k, v in (current or {}).items()}
    lookups = {}
    out = {}
    for c in sorted(commands, key=lambda c: c["seq"]):
        op, seq = c["op"], c["seq"]
        if op in ("create", "update") and sale_body_reasons(op, c["sale_id"], c["body"]):
            out[seq] = False
            continue
        if op == "create":
            body = json.loads(c["body"])
            sid = as_int(body["sale_id"])
            out[seq] = sid not in live
            if out[seq]:
                state[sid] = (as_date(body["sale_date"]), as_number(body["sale_total_price"]))
            live.add(sid)
        elif op == "delete":
            out[seq] = c["sale_id"] in live
            live.discard(c["sale_id"])
        elif op == "update":
            out[seq] = c["sale_id"] in live
            if out[seq]:
                body = json.loads(c["body"])
                state[c["sale_id"]] = (as_date(body["sale_date"]), as_number(body["sale_total_price"]))
        else:
            out[seq] = c["sale_id"] in live
            lookups[seq] = state.get(c["sale_id"]) if out[seq] else None
    run_sale_commands.lookups = lookups
    return out


PRODUCT_STR = ("title", "description", "brand", "material", "color", "supplier_name", "supplier_contact",
               "supplier_country")
PRODUCT_FIELDS = ("title", "description", "amount", "brand", "material", "color", "price", "supplier_id",
                  "supplier_name", "supplier_contact", "supplier_country")
HEX24 = re.compile(r"[0-9a-fA-F]{24}")


def product_reasons(op, path_id, body):
    reasons = set()
    if op != "create" and not (isinstance(path_id, str) and HEX24.fullmatch(path_id)):
        reasons.add("id")
    if op not in ("create", "update"):
        return sorted(reasons)
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return sorted(reasons | {"json"})
    for f in ("title", "price", "supplier_name"):
        if obj.get(f) is None:
            reasons.add("missing:" + f)
    for f in PRODUCT_STR:
        if obj.get(f) is not None and not isinstance(obj[f], str):
            reasons.add("type:" + f)
    if obj.get("price") is not None and as_number(obj["price"]) is None:
        reasons.add("type:price")
    for f in ("amount", "supplier_id"):
        if obj.get(f) is not None and as_int(obj[f]) is None:
            reasons.add("type:" + f)
    return sorted(reasons)


def run_products(catalog, requests):
    """catalog: {lower id: dict of fields}.  Returns (accepted by seq, final existing products)."""
    cat = {k: dict(v) for k, v in catalog.items()}
    existed = set(cat)
    accepted, lookups = {}, {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        op, seq = r["op"], r["seq"]
        reasons = product_reasons(op, r["product_id"], r["body"])
        pid = r["product_id"].lower() if isinstance(r["product_id"], str) else None
        if op == "create":
            accepted[seq] = not reasons
        elif op == "update":
            ok = not reasons and pid in cat and pid in existed
            if ok:
                obj = json.loads(r["body"])
                for f in PRODUCT_FIELDS:
                    if f in obj:
                        v = obj[f]
                        cat[pid][f] = (None if v is None else as_number(v) if f == "price"
                                       else as_int(v) if f in ("amount", "supplier_id") else v)
            accepted[seq] = ok
        elif op == "delete":
            ok = not reasons and pid in cat
            if ok:
                del cat[pid]
            accepted[seq] = ok
        else:
            accepted[seq] = not reasons and pid in cat
            lookups[seq] = dict(cat[pid]) if accepted[seq] else None
    run_products.lookups = lookups
    return accepted, cat
