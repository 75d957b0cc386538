"""Small made-up click and event rows covering the awkward cases: several
clicks per user, a click without events, a null user, a repeated click, a
null key, idents differing only in case, unknown and null modes, an orphan
event and a repeated event."""

from __future__ import annotations

from pagewise.schemas import CLICK_SCHEMA, PAGE_ENTER_SCHEMA, PAGE_EXIT_SCHEMA, PAGE_TURN_SCHEMA

CLICKS = [
    ("c1", "u1"),
    ("c2", "u1"),
    ("c3", "u2"),
    ("c4", "u3"),
    ("c5", None),
    ("c6", "u4"),
    ("c6", "u4"),
    (None, "u5"),
    ("c7", "U1"),
]

EVENTS = [
    ("c1", "PAGE_TURN", "SINGLE_PAGE_MODE"),
    ("c1", "PAGE_TURN", "DOUBLE_PAGE_MODE"),
    ("c2", "PAGE_TURN", "DOUBLE_PAGE_MODE"),
    ("c3", "PAGE_TURN", "SCROLL_MODE"),
    ("c3", "PAGE_TURN", None),
    ("c5", "PAGE_TURN", "SINGLE_PAGE_MODE"),
    ("c6", "PAGE_TURN", "SINGLE_PAGE_MODE"),
    ("c9", "PAGE_TURN", "DOUBLE_PAGE_MODE"),
    (None, "PAGE_TURN", "SINGLE_PAGE_MODE"),
    ("c1", "ENTER_VIEW", "SINGLE_PAGE_MODE"),
    ("c2", "ENTER_VIEW", "DOUBLE_PAGE_MODE"),
    ("c3", "ENTER_VIEW", "SINGLE_PAGE_MODE"),
    ("c5", "ENTER_VIEW", "SINGLE_PAGE_MODE"),
    ("c7", "ENTER_VIEW", "SINGLE_PAGE_MODE"),
    ("c2", "EXIT_VIEW", "DOUBLE_PAGE_MODE"),
    ("c3", "EXIT_VIEW", "SINGLE_PAGE_MODE"),
    ("c3", "EXIT_VIEW", "SINGLE_PAGE_MODE"),
]

EXPECTED_SUMMARY = [
    (None, 1, 1, 0, 0),
    ("U1", 0, 1, 0, 0),
    ("u1", 5, 3, 2, 0),
    ("u2", 0, 1, 2, 0),
    ("u3", 0, 0, 0, 0),
    ("u4", 2, 0, 0, 0),
    ("u5", 0, 0, 0, 0),
]

KIND_TABLE = {"PAGE_TURN": "page_turns", "ENTER_VIEW": "page_enters", "EXIT_VIEW": "page_exits"}
SCHEMAS = {"page_turns": PAGE_TURN_SCHEMA, "page_enters": PAGE_ENTER_SCHEMA, "page_exits": PAGE_EXIT_SCHEMA}


def click_frame(spark, rows=CLICKS):
    full = []
    for i, (uuid, user) in enumerate(rows):
        rec = {f.name: None for f in CLICK_SCHEMA.fields}
        rec.update(
            brochure_click_id=100 + i,
            brochure_click_uuid=uuid,
            user_ident=user,
            date_time="2026-03-02 10:00:00.00",
            brochure_id=7,
        )
        full.append(tuple(rec[f.name] for f in CLICK_SCHEMA.fields))
    return spark.createDataFrame(full, CLICK_SCHEMA)


def log_frames(spark, rows=EVENTS):
    out = {}
    for table, schema in SCHEMAS.items():
        part = []
        for uuid, event, mode in rows:
            if KIND_TABLE[event] != table:
                continue
            rec = {f.name: None for f in schema.fields}
            rec.update(
                brochure_click_uuid=uuid,
                event=event,
                page_view_mode=mode,
                date_time="2026-03-02 10:01:00.0",
                page=1,
            )
            part.append(tuple(rec[f.name] for f in schema.fields))
        out[table] = spark.createDataFrame(part, schema)
    return out
