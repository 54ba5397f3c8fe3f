"""Plain-Python statements of the landing rules, used as independent checks.

They read the same tables through pyarrow and apply the rules record by
record in plain Python.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
import string

import pyarrow.parquet as pq

TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
COLUMNS = {
    "products": [("product_id", "bigint"), ("product_name", "string"), ("category", "string"),
                 ("brand", "string"), ("price", "decimal"), ("stock_quantity", "int"), ("sku", "string")],
    "users": [("user_id", "bigint"), ("first_name", "string"), ("last_name", "string"),
              ("email", "string"), ("phone", "string"), ("age", "int"), ("gender", "string"),
              ("city", "string"), ("state", "string"), ("postal_code", "string"), ("country", "string")],
    "sales": [("sale_id", "bigint"), ("sale_date", "date"), ("store_id", "bigint"),
              ("product_id", "bigint"), ("customer_id", "bigint"), ("quantity", "int"),
              ("unit_price", "decimal"), ("total_amount", "decimal")],
}


def normalize(name: str) -> str:
    """Writes the name sign by sign, with an underscore before each capital that begins a word."""
    out, last = "", ""
    signs = ["_" if c == "-" else c for c in name if c != " "]
    for c, after in zip(signs, [*signs[1:], ""]):
        if c == last == "_":
            continue
        if "A" <= c <= "Z" and last and ("a" <= after <= "z" or last in string.ascii_lowercase + string.digits):
            out += "_"
        out, last = out + c, c
    return out.lower()


def cast(value, type_name):
    """(ok, typed value)"""
    if value is None or type_name == "string":
        return True, value
    if type_name in ("bigint", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return False, None
        n = int(value)
        limit = 2**63 if type_name == "bigint" else 2**31
        return (-limit <= n < limit), n
    if type_name == "decimal":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})", value):
            return False, None
        d = decimal.Decimal(value)
        return abs(d) < decimal.Decimal(10) ** 16, d
    if type_name == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False, None
        try:
            return True, dt.date.fromisoformat(value)
        except ValueError:
            return False, None
    raise ValueError(type_name)


def split_csv(body: str):
    """Records of fields, read character by character, or None if a quoted field never ends."""
    rows, row, at = [], [], 0
    while at < len(body):
        value = ""
        if body[at] == '"':
            end = body.find('"', at + 1)
            while end >= 0 and body[end + 1 : end + 2] == '"':
                end = body.find('"', end + 2)
            if end < 0:
                return None
            value, at = body[at + 1 : end].replace('""', '"'), end + 1
        while at < len(body) and body[at] not in ",\n" and body[at : at + 2] != "\r\n":
            value, at = value + body[at], at + 1
        row.append(value)
        more = body[at : at + 1] == ","
        at += 2 if body[at : at + 2] == "\r\n" else 1
        if not more:
            rows.append(row)
            row = []
        elif at >= len(body):
            rows.append([*row, ""])
    return [r for r in rows if r != [""]]


def parse_csv(body: str, code_column=None):
    """(ok, header, records) with tokens as None, but for NA in the column of codes."""
    rows = split_csv(body.removeprefix("\ufeff"))
    if rows is None:
        return False, [], []
    if not rows:
        return True, [], []
    header, data = rows[0], rows[1:]
    if any(len(r) > len(header) for r in data):
        return False, header, []
    codes = [code_column is not None and normalize(h) == code_column for h in header]
    return True, header, [[None if v in TOKENS and not (code and v == "NA") else v for v, code in zip(r, codes)] for r in data]


def single_json(body: str):
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def read(source_dir, name):
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def classify(source_dir, kinds=("object", "endpoint")):
    """object_id -> dict(report fields, typed rows)."""
    manifest = {m["source_name"]: m for m in read(source_dir, "source_manifest")}
    out = {}
    for o in read(source_dir, "raw_objects"):
        m = manifest.get(o["source_name"])
        if m is None or not m["enabled"] or m["kind"] not in kinds:
            continue
        loc = o["location"]
        fmt = "json" if m["kind"] == "endpoint" else "csv" if loc.endswith(".csv") else "json" if loc.endswith(".json") else None
        entry = {"object_id": o["object_id"], "source_name": o["source_name"],
                 "landing_table": m["landing_table"].lower(), "format": fmt, "rows": 0,
                 "typed": [], "doc": None}
        reason = None
        if not 200 <= o["http_status"] <= 299:
            reason = "http"
        elif fmt is None:
            reason = "format"
        elif fmt == "json":
            ok, doc = single_json(o["body"])
            reason = None if ok else "parse"
            entry["doc"] = doc
            entry["rows"] = 1
        else:
            ok, header, records = parse_csv(o["body"], "country")
            if not ok:
                reason = "parse"
            else:
                cols = COLUMNS[m["entity"]]
                names = [normalize(h) for h in header]
                landing = [n for n in names if n in dict(cols)]
                typed, bad = [], False
                for i, r in enumerate(records, start=1):
                    row = {"object_id": o["object_id"], "record_no": i}
                    for c, t in cols:
                        v = r[names.index(c)] if c in names and names.index(c) < len(r) else None
                        good, val = cast(v, t)
                        bad |= not good
                        row[c] = val
                    row["source_uri"] = loc
                    row["loaded_at"] = o["fetched_at"]
                    typed.append(row)
                if not landing or len(landing) != len(set(landing)):
                    reason = "columns"
                elif bad:
                    reason = "cast"
                entry["typed"] = typed
                entry["rows"] = len(records)
        entry["status"] = "rejected" if reason else "landed"
        entry["reason"] = reason
        if reason:
            entry["rows"] = 0
            entry["typed"] = []
        out[o["object_id"]] = entry
    return out


def exact_decimal(v):
    if v is None or isinstance(v, bool) or isinstance(v, (list, dict)):
        return None
    try:
        d = decimal.Decimal(str(v).strip()) if isinstance(v, str) else decimal.Decimal(repr(v) if isinstance(v, float) else str(v))
    except decimal.InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(decimal.Decimal("0.01"))
    return q if q == d and abs(q) < decimal.Decimal(10) ** 16 else None


def exact_int(v, bits=64):
    if v is None or isinstance(v, bool) or isinstance(v, (list, dict)):
        return None
    try:
        d = decimal.Decimal(str(v).strip()) if isinstance(v, str) else decimal.Decimal(repr(v) if isinstance(v, float) else str(v))
    except decimal.InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    n = int(d)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def flatten(entity, doc):
    """Typed records of one landed document, as (record_no, values...)."""
    if entity == "products":
        recs = doc.get("products") if isinstance(doc, dict) else doc if isinstance(doc, list) else None
    elif entity == "users":
        recs = doc.get("users") if isinstance(doc, dict) else None
    else:
        recs = doc if isinstance(doc, list) else None
    if not isinstance(recs, list):
        return []
    out = []
    for i, r in enumerate(recs):
        r = r if isinstance(r, dict) else {}
        if entity == "products":
            out.append((i, exact_int(r.get("id")), text(r.get("title")), text(r.get("category")),
                        text(r.get("brand")), exact_decimal(r.get("price")), exact_int(r.get("stock"), 32),
                        text(r.get("sku"))))
        elif entity == "users":
            a = r.get("address") if isinstance(r.get("address"), dict) else {}
            age = r.get("age")
            age = exact_int(age, 32) if isinstance(age, (int, float)) and not isinstance(age, bool) else None
            out.append((i, exact_int(r.get("id")), text(r.get("firstName")), text(r.get("lastName")),
                        text(r.get("email")), text(r.get("phone")), age, text(r.get("gender")),
                        text(a.get("city")), text(a.get("state")), text(a.get("postalCode")), text(a.get("country"))))
        else:
            day = r.get("sale_date")
            ok, day = cast(day, "date") if isinstance(day, str) else (True, None)
            out.append((i, exact_int(r.get("sale_id")), day if ok else None, exact_int(r.get("store_id")),
                        exact_int(r.get("product_id")), exact_int(r.get("customer_id")),
                        exact_int(r.get("quantity"), 32), exact_decimal(r.get("unit_price")),
                        exact_decimal(r.get("total_amount"))))
    return out
