"""Plain-Python versions of the feed rules, for checking the Spark jobs."""

from __future__ import annotations

import json

from pagewise.schemas import CLICK_SCHEMA, PAGE_ENTER_SCHEMA, PAGE_EVENT_SCHEMA, PAGE_TURN_SCHEMA

ROUTE = {
    "brochure_click": ("brochure_clicks", CLICK_SCHEMA),
    "PAGE_TURN": ("page_turns", PAGE_TURN_SCHEMA),
    "ENTER_VIEW": ("page_enters", PAGE_ENTER_SCHEMA),
    "EXIT_VIEW": ("page_exits", PAGE_TURN_SCHEMA),
}


def strip(text: str) -> str:
    if text.startswith("﻿"):
        text = text[1:]
    return text.strip(" \t\n\r\x0b\x0c")


def parse(text: str):
    try:
        obj = json.loads(strip(text))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def fits(dtype, value) -> bool:
    name = dtype.simpleString()
    if name == "string":
        return isinstance(value, str)
    if name == "bigint":
        return isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    if name == "double":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if name == "boolean":
        return isinstance(value, bool)
    raise TypeError(name)


def conform(text: str):
    obj = parse(text)
    if obj is None:
        return (True,) + (None,) * len(PAGE_EVENT_SCHEMA.fields)
    vals = []
    for f in PAGE_EVENT_SCHEMA.fields:
        v = obj.get(f.name)
        vals.append(v if v is not None and fits(f.dataType, v) else None)
    return (False, *vals)


def routes(rows):
    """rows: dicts with line_id, received_at and line; returns {line_id: (route, reason)}."""
    out, seen = {}, set()
    for r in sorted(rows, key=lambda r: (r["received_at"], r["line_id"])):
        obj = parse(r["line"])
        if obj is None:
            out[r["line_id"]] = ("quarantine", "malformed")
            continue
        ev = obj.get("event")
        if not isinstance(ev, str) or ev not in ROUTE:
            out[r["line_id"]] = ("quarantine", "unknown_event")
            continue
        if obj.get("brochure_click_uuid") is None:
            out[r["line_id"]] = ("quarantine", "missing_key")
            continue
        table, schema = ROUTE[ev]
        if any(obj.get(f.name) is not None and not fits(f.dataType, obj[f.name]) for f in schema.fields):
            out[r["line_id"]] = ("quarantine", "bad_type")
            continue
        text = strip(r["line"])
        if text in seen:
            out[r["line_id"]] = ("duplicate", None)
            continue
        seen.add(text)
        out[r["line_id"]] = (table, None)
    return out
