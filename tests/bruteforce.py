"""Plain-Python statements of payload rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

BOM = "\ufeff"  # byte-order mark as decoded text


def distinct_records(tables_dir: str, stream: str | None = None) -> dict[tuple, dict]:
    t = pq.read_table(f"{tables_dir}/shard_records.parquet").to_pylist()
    out: dict[tuple, dict] = {}
    for r in t:
        if stream is None or r["stream_name"] == stream:
            out.setdefault((r["stream_name"], r["shard_id"], r["sequence_number"]), r)
    return out


def strict_text(data: bytes) -> str | None:
    try:
        return data.decode("utf-8", errors="strict")
    except UnicodeDecodeError:
        return None


def json_object(text: str | None):
    if text is None or text.startswith(BOM):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text(v):
    return v if isinstance(v, str) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def iso_utc(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def telemetry(data: bytes) -> dict:
    obj = json_object(strict_text(data))
    names = ["device_id", "event_ts", "counter", "temp_c", "rh_pct", "battery_v", "status", "site", "fw"]
    if obj is None:
        return {"parsed": False, **{n: None for n in names}}
    metrics = obj.get("metrics") if isinstance(obj.get("metrics"), dict) else {}
    return {
        "parsed": True,
        "device_id": _text(obj.get("device_id")),
        "event_ts": iso_utc(_text(obj.get("event_ts"))),
        "counter": _int(obj.get("counter")),
        "temp_c": _num(metrics.get("temp_c")),
        "rh_pct": _num(metrics.get("rh_pct")),
        "battery_v": _num(metrics.get("battery_v")),
        "status": _text(obj.get("status")),
        "site": _text(obj.get("site")),
        "fw": _text(obj.get("fw")),
    }


def csv_split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def strip_line_end(text: str) -> str:
    if text.endswith("\r\n"):
        return text[:-2]
    if text.endswith("\n"):
        return text[:-1]
    return text


def billing(data: bytes) -> dict:
    names = ["invoice_id", "account_id", "amount", "currency", "issued_at", "state"]
    text = strict_text(data)
    parts = csv_split(strip_line_end(text)) if text is not None else []
    if len(parts) != 6:
        return {"parsed": False, **{n: None for n in names}}
    try:
        amount = Decimal(parts[2].replace(",", "").strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if not amount.is_finite():
            amount = None
    except InvalidOperation:
        amount = None
    return {
        "parsed": True,
        "invoice_id": parts[0],
        "account_id": parts[1],
        "amount": amount,
        "currency": parts[3].upper(),
        "issued_at": iso_utc(parts[4]),
        "state": parts[5],
    }


def payload_problem(stream: str, data: bytes) -> str | None:
    if len(data) == 0:
        return "empty"
    text = strict_text(data)
    if text is None:
        return "not_utf8"
    if text.startswith(BOM):
        return "bom"
    if stream == "telemetry-ingest":
        obj = json_object(text)
        if obj is None:
            return "not_json"
        if not isinstance(obj.get("device_id"), str):
            return "missing_device"
    if stream == "billing-audit" and len(csv_split(strip_line_end(text))) != 6:
        return "bad_field_count"
    return None
