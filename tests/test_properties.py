"""Laws the operators obey, and the shape of the flagship plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagewise.functions.columns import great_circle_km, page_weight, strip_line, utc_time
from pagewise.operators import summaries as S
from pagewise.sources.tables import load_inputs
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def inp(spark, sf001):
    return load_inputs(spark, sf001)


def test_repartitioning_changes_nothing(inp):
    base = rows_of(S.user_engagement(inp.clicks, inp.logs))
    shuffled = {k: v.repartition(7, "page") for k, v in inp.logs.items()}
    assert rows_of(S.user_engagement(inp.clicks.repartition(5, "brochure_id"), shuffled)) == base


def test_one_row_per_distinct_user(inp):
    summary = S.user_engagement(inp.clicks, inp.logs)
    assert summary.count() == summary.select("user_ident").distinct().count()
    assert summary.count() == inp.clicks.select("user_ident").distinct().count()


def test_merge_laws(inp):
    parts = S.partial_summaries(inp.clicks, inp.logs)
    a, b, c = (parts.where(F.col("log") == n).drop("log") for n in ("page_turns", "page_enters", "page_exits"))
    abc = rows_of(S.merge_summaries(a, b, c))
    assert rows_of(S.merge_summaries(c, a, b)) == abc
    assert rows_of(S.merge_summaries(S.merge_summaries(a, b), c)) == abc
    assert rows_of(S.merge_summaries(a, S.merge_summaries(b, c))) == abc
    assert rows_of(S.merge_summaries(S.merge_summaries(a, b, c), a, b, c)) == abc
    assert abc == rows_of(S.user_engagement(inp.clicks, inp.logs))


def test_joined_variant_is_summary_without_null_user(inp):
    known = {n: df.where(F.col("page_view_mode").isin("DOUBLE_PAGE_MODE", "SINGLE_PAGE_MODE", "None")) for n, df in inp.logs.items()}
    summary = S.user_engagement(inp.clicks, known).where(F.col("user_ident").isNotNull()).drop("total_undefined")
    assert rows_of(S.user_engagement_joined(inp.clicks, inp.logs)) == rows_of(summary)


def test_flagship_plan_shape(spark, inp):
    df = S.user_engagement(inp.clicks, inp.logs)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.split("\n") if "Join" in line]
    assert len(joins) == 1
    for table in ("brochure_clicks", "page_turns", "page_enters", "page_exits"):
        assert plan.count(f"{table}.parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_flagship_reads_only_two_columns_per_input(inp):
    import re

    df = S.user_engagement(inp.clicks, inp.logs)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = sorted(set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)))
    assert schemas == [
        "struct<brochure_click_uuid:string,page_view_mode:string>",
        "struct<brochure_click_uuid:string,user_ident:string>",
    ]
    assert plan.count("PushedFilters: [IsNotNull(brochure_click_uuid)]") == 3


def test_column_functions(spark):
    # Made-up modes, lines (with byte-order marks and stray blanks) and times.
    rows = [
        ("DOUBLE_PAGE_MODE", " ﻿x", "2026-03-02 10:00:00.5"),
        ("SINGLE_PAGE_MODE", "﻿ {\"a\": 1}\r\n", "2026-03-02 10:00:00.12"),
        ("single_page_mode", "", "2026-03-02 10:00:00"),
        ("None", "  ", "not a time"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "m string, line string, t string")
    got = df.select(page_weight("m").alias("w"), strip_line("line").alias("s"), utc_time("t").alias("ts")).collect()
    assert [r.w for r in got] == [2, 1, 0, 0, 0]
    assert [r.s for r in got] == ["﻿x", '{"a": 1}', "", "", None]
    assert got[0].ts.microsecond == 500000 and got[1].ts.microsecond == 120000 and got[3].ts is None
    d = spark.createDataFrame([(52.52, 13.405, 48.137, 11.575)], "a double, b double, c double, e double")
    km = d.select(great_circle_km("a", "b", "c", "e").alias("k")).first().k
    assert abs(km - 504.0) < 2.0
