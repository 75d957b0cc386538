"""The raw collector feed: one JSON object per received line.

Lines are parsed into Spark's VARIANT type, which keeps each value's JSON
type.  That lets a field be read strictly (a page sent as text, or a number
where a string belongs, reads as null and is flagged) instead of being
converted the way a schema-driven JSON reader would.  Everything here is a
column expression, so parsing runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from pagewise.functions.columns import strip_line, utc_time
from pagewise.schemas import (
    BROCHURE_CLICK,
    CLICK_SCHEMA,
    ENTER_VIEW,
    EXIT_VIEW,
    PAGE_ENTER_SCHEMA,
    PAGE_EVENT_SCHEMA,
    PAGE_TURN,
    PAGE_TURN_SCHEMA,
)

# Which typed table each event value routes to, and that table's record.
EVENT_ROUTE = {
    BROCHURE_CLICK: "brochure_clicks",
    PAGE_TURN: "page_turns",
    ENTER_VIEW: "page_enters",
    EXIT_VIEW: "page_exits",
}
ROUTE_SCHEMA = {
    "brochure_clicks": CLICK_SCHEMA,
    "page_turns": PAGE_TURN_SCHEMA,
    "page_enters": PAGE_ENTER_SCHEMA,
    "page_exits": PAGE_TURN_SCHEMA,
}
QUARANTINE = "quarantine"
DUPLICATE = "duplicate"


def _is_one_value(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else.

    The parser stops after the first value and ignores what follows.  Text that goes on,
    or closes a bracket too many, breaks the list or the object that is put around it.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return in_list.isNotNull() & in_object.isNotNull()


def parse_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add `stripped` (text without BOM and surrounding blanks), `doc` (the
    parsed VARIANT, null when the text is not valid JSON), `is_object` and
    `types`: a map from each top-level field name to its JSON type (STRING,
    BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, OBJECT<..>, ARRAY<..>, or VOID for
    a JSON null), null unless the line is an object."""
    parsed = (
        lines.withColumn("stripped", strip_line(text))
        .withColumn("doc", F.when(_is_one_value(F.col("stripped")), F.try_parse_json(F.col("stripped"))))
        .withColumn("is_object", F.col("doc").isNotNull() & F.col("stripped").startswith("{"))
    )
    fields = F.expr("try_variant_get(doc, '$', 'map<string, variant>')")
    types = F.transform_values(fields, lambda k, v: F.schema_of_variant(v))
    return parsed.withColumn("types", F.when(F.col("is_object"), types))


def _type_class(dtype) -> str:
    for cls, name in ((StringType, "string"), (LongType, "long"), (DoubleType, "double"), (BooleanType, "boolean")):
        if isinstance(dtype, cls):
            return name
    raise TypeError(f"unsupported field type {dtype}")


def _fits(cls, t: Column) -> Column:
    """Whether a value of JSON type `t` is readable as type class `cls`
    without conversion: text only as a string, integers only as a long, any
    number as a double, true/false only as a boolean."""
    return (
        F.when(cls == "string", t == "STRING")
        .when(cls == "long", t == "BIGINT")
        .when(cls == "double", t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"))
        .when(cls == "boolean", t == "BOOLEAN")
        .otherwise(F.lit(False))
    )


def expected_types(schema: StructType) -> Column:
    """A literal map from each declared field to its type class."""
    return F.create_map(*[x for f in schema.fields for x in (F.lit(f.name), F.lit(_type_class(f.dataType)))])


def strict_field(name: str, dtype) -> Column:
    """The field read as `dtype` when its JSON type fits, else null."""
    value = F.expr(f"try_variant_get(doc, '$.{name}', '{dtype.simpleString()}')")
    t = F.col("types")[name]
    return F.when(_fits(F.lit(_type_class(dtype)), t), value).cast(dtype)


def has_wrong_type(expected: Column) -> Column:
    """True when some declared field holds a non-null value of a JSON type
    that does not fit its declared type."""
    return F.exists(
        F.map_entries(F.col("types")),
        lambda e: (e["value"] != "VOID")
        & expected[e["key"]].isNotNull()
        & ~_fits(expected[e["key"]], e["value"]),
    )


def record_columns(schema: StructType) -> list[Column]:
    """The declared record's fields read strictly from `doc`."""
    return [strict_field(f.name, f.dataType).alias(f.name) for f in schema.fields]


def conform_page_events(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Bind each line to the page-event record.

    One row per line: the columns `keep`, malformed (the text is not one JSON object)
    and the eight page-event fields, each null when absent, JSON null, or of
    the wrong JSON type.  A malformed line has every field null.
    """
    parsed = parse_lines(lines)
    fields = [
        F.when(F.col("is_object"), strict_field(f.name, f.dataType)).alias(f.name)
        for f in PAGE_EVENT_SCHEMA.fields
    ]
    return parsed.select(*keep, (~F.col("is_object")).alias("malformed"), *fields)


def route_lines(lines: DataFrame) -> DataFrame:
    """Route each line, before duplicate detection.

    Adds `event_value`, `route` (one of the four typed tables, or
    quarantine) and `reason` (malformed, unknown_event, missing_key,
    bad_type; null when routed), the rules applying in that order.  Keeps
    the input columns plus `stripped`, `doc` and `types`.
    """
    parsed = parse_lines(lines)
    ev = F.when(F.col("types")["event"] == "STRING", F.expr("try_variant_get(doc, '$.event', 'string')"))
    expected = F.lit(None).cast("map<string,string>")
    for event, table in EVENT_ROUTE.items():
        expected = F.when(F.col("event_value") == event, expected_types(ROUTE_SCHEMA[table])).otherwise(expected)
    key_t = F.col("types")["brochure_click_uuid"]
    reason = (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(~F.coalesce(F.col("event_value").isin(*EVENT_ROUTE), F.lit(False)), F.lit("unknown_event"))
        .when(key_t.isNull() | (key_t == "VOID"), F.lit("missing_key"))
        .when(has_wrong_type(F.col("__expected")), F.lit("bad_type"))
    )
    route_of = F.create_map(*[x for k, v in EVENT_ROUTE.items() for x in (F.lit(k), F.lit(v))])
    return (
        parsed.withColumn("event_value", ev)
        .withColumn("__expected", expected)
        .withColumn("reason", reason)
        .withColumn(
            "route",
            F.when(F.col("reason").isNotNull(), F.lit(QUARANTINE)).otherwise(route_of[F.col("event_value")]),
        )
        .drop("__expected")
    )


def mark_duplicates(routed: DataFrame) -> DataFrame:
    """Mark as duplicate every routed line whose stripped text equals that of a line
    received earlier (or at the same time, with a smaller line_id).

    Equal stripped text means equal route, so the first line per text is taken
    over all lines: that side of the plan needs only the stripped text
    (column pruning drops the parsing from it).  It is an aggregate,
    partially combined before its shuffle, joined back on the text, so a text
    repeated many times never lands in one window partition.
    """
    first = F.min_by("line_id", F.struct("received_at", "line_id"))
    firsts = routed.groupBy(F.col("stripped").alias("__text")).agg(first.alias("__first"))
    joined = routed.join(firsts, F.col("stripped") == F.col("__text"), "left")
    dup = (F.col("route") != QUARANTINE) & (F.col("line_id") != F.col("__first"))
    return joined.withColumn(
        "route", F.when(F.coalesce(dup, F.lit(False)), F.lit(DUPLICATE)).otherwise(F.col("route"))
    ).drop("__text", "__first")


def ingest_routes(lines: DataFrame) -> DataFrame:
    """line_id, route, reason for every line of the feed."""
    return mark_duplicates(route_lines(lines)).select("line_id", "route", "reason")


def typed_rows(routed: DataFrame, table: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The lines routed to `table`, bound to its record, with the columns `keep`."""
    schema = ROUTE_SCHEMA[table]
    return routed.where(F.col("route") == table).select(*keep, *record_columns(schema))


def late_tracking_lines(lines: DataFrame, hours: float = 48.0) -> DataFrame:
    """Lines received more than `hours` after the event they report.

    The event time is the line's date_time text read as UTC; malformed lines
    and lines without a readable date_time give no row.
    """
    conformed = conform_page_events(lines, ("line_id", "received_at"))
    timed = conformed.select("line_id", utc_time("date_time").alias("event_time"), "received_at").where(
        F.col("event_time").isNotNull()
    )
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return timed.where(delay_us > F.lit(int(hours * 3600 * 1_000_000))).select(
        "line_id", "event_time", "received_at", (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours")
    )


def tracking_field_coverage(lines: DataFrame) -> DataFrame:
    """Per event kind of the raw feed and top-level field: lines of that kind,
    and how many of them carry the field with a non-null value.

    kind is the `event` value as text (null when absent or null); lines that
    are not one JSON object are skipped.
    """
    parsed = parse_lines(lines).where(F.col("is_object"))
    kind = F.expr("try_variant_get(doc, '$.event', 'string')")
    # One entry without a name stands for the line itself, so lines and fields are counted together.
    line = F.struct(F.lit(None).cast("string").alias("key"), F.lit("").alias("value"))
    fields = parsed.select(kind.alias("kind"), F.inline(F.array_append(F.map_entries("types"), line)))
    present = fields.groupBy("kind", F.col("key").alias("field")).agg(F.count_if(F.col("value") != "VOID").alias("present"))
    # By now a kind has one row for each of its fields.
    lines_of_kind = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy("kind"))
    counted = present.withColumn("lines", lines_of_kind)
    return counted.where(F.col("field").isNotNull()).select("kind", "field", "lines", "present")
