"""A plain-Python statement of the payload rules, row by row, to test the Spark jobs against."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import numpy as np

ALIASES = {
    "temperature": ["temperature", "temp", "Temp"],
    "heart_rate": ["heart_rate", "heartbeat", "hr", "HR", "bpm"],
    "spo2": ["spo2", "SpO2", "oxygen"],
    "respiratory_rate": ["respiratory_rate", "resp_rate", "RespRate", "rr"],
}
VITALS = list(ALIASES)
NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def chosen(obj: dict, keys: list[str]):
    for k in keys:
        if k in obj and obj[k] is not None and obj[k] != "":
            return obj[k]
    return None


def vital_value(v):
    if v is None:
        return 0.0, False
    if _is_num(v):
        return float(v), False
    if isinstance(v, str) and NUMBER.fullmatch(v):
        return float(v), False
    return None, True


def parse_time(v):
    if v is None:
        return None
    if _is_num(v):
        micros = math.floor(Decimal(repr(v)) * 1_000_000)
        return (EPOCH + timedelta(microseconds=micros)).replace(tzinfo=None)
    if isinstance(v, str):
        t = v.strip()
        if not ISO.fullmatch(t):
            return None
        m = re.match(r"(.*?)(\.\d+)?(Z|[+-]\d{2}:\d{2})?$", t)
        base, frac, zone = m.group(1), (m.group(2) or "")[:7], m.group(3) or "+00:00"
        if len(base) == 16:
            base += ":00"
        try:
            dt = datetime.fromisoformat(base.replace(" ", "T") + frac + ("+00:00" if zone == "Z" else zone))
        except ValueError:
            return None
        return dt.astimezone(timezone.utc).replace(tzinfo=None)
    return None


def truthy(v) -> bool:
    return bool(v)


def split_payload(body: str):
    """(verdict reason or None, current dict, kept history items)."""
    try:
        doc = json.loads(body)
    except ValueError:
        return "unparseable", None, []
    if isinstance(doc, dict):
        current = doc
    elif isinstance(doc, list):
        if not doc:
            return "empty_array", None, []
        current = doc[-1]
        if not isinstance(current, dict):
            return "current_not_object", None, []
    else:
        return "not_object", None, []
    hist = None
    for k in ("history", "readings", "sequence"):
        if truthy(current.get(k)):
            hist = current[k]
            break
    if hist is None:
        hist = doc[:-1] if isinstance(doc, list) else []
    items = [x for x in hist if isinstance(x, dict)] if isinstance(hist, list) else []
    for obj in [current, *items]:
        for keys in ALIASES.values():
            if vital_value(chosen(obj, keys))[1]:
                return "bad_value", current, items
    return None, current, items


def reading(obj: dict, received_at, device=None, patient=None) -> dict:
    out = {v: vital_value(chosen(obj, keys))[0] for v, keys in ALIASES.items()}
    dev = chosen(obj, ["device_id", "deviceId", "patient_device_id"])
    pat = chosen(obj, ["patient_id", "patientId"])
    out["device_id"] = str(dev) if dev is not None else (device or "device-unknown")
    out["patient_id"] = str(pat) if pat is not None else (patient or "patient-unknown")
    ts = parse_time(chosen(obj, ["timestamp", "time", "createdAt"]))
    out["ts"] = ts if ts is not None else received_at
    out["ts_fallback"] = ts is None
    return out


def device_features(rows) -> dict:
    """rows: (payload_id, received_at, body) once each. Features per accepted payload id."""
    series: dict[str, list] = {}
    out = {}
    for pid, received, body in sorted(rows, key=lambda r: (r[1], r[0])):
        reason, current, items = split_payload(body)
        if reason is not None:
            continue
        cur = reading(current, received)
        dev = cur["device_id"]
        s = series.setdefault(dev, [])
        for it in items:
            s.append([reading(it, received)[v] for v in VITALS])
        s.append([cur[v] for v in VITALS])
        arr = np.array(s, dtype=float)
        j = len(s) - 1
        win = arr[max(0, j - 11): j + 1]
        feats = {"device_id": dev, "n": len(s)}
        for k, v in enumerate(VITALS):
            feats[f"{v}_delta"] = arr[j, k] - arr[j - 1, k] if j > 0 else 0.0
            feats[f"{v}_mean_12"] = win[:, k].mean()
            feats[f"{v}_min_12"] = win[:, k].min()
            feats[f"{v}_max_12"] = win[:, k].max()
        if len(s) >= 12:
            d = np.vstack([np.zeros(4), np.diff(win, axis=0)])
            feats["sequence"] = np.hstack([win, d]).tolist()
        else:
            feats["sequence"] = []
        out[pid] = feats
    return out


def merged_histories(rows, limit: int = 120) -> dict[int, list[list[float]]]:
    """Per accepted payload: the last ``limit`` readings of its device before it, then its own."""
    series: dict[str, list] = {}
    out = {}
    for pid, received, body in sorted(rows, key=lambda r: (r[1], r[0])):
        reason, current, items = split_payload(body)
        if reason is not None:
            continue
        cur = reading(current, received)
        s = series.setdefault(cur["device_id"], [])
        for it in items:
            s.append([reading(it, received)[v] for v in VITALS])
        before = s[-limit:]
        s.append([cur[v] for v in VITALS])
        out[pid] = before + [s[-1]]
    return out
