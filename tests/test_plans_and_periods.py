"""The reach plan against a plain greedy choice, and stored catalogue periods that late records correct."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagewise.operators.advertising import ad_reach_plan
from pagewise.operators.catalogue import catalogue_periods
from pagewise.plans.upserts import upsert_catalogue_periods
from pagewise.sources.tables import read_table
from tests.conftest import rows_of


def test_reach_plan_is_the_greedy_one(spark, sf0001):
    viewings = read_table(spark, sf0001, "viewings")
    reach = {}
    for r in viewings.collect():
        if r.brochure_id is not None:
            reach.setdefault(r.brochure_id, set()).add(r.install_id)
    want, reached = [], set()
    for place in range(1, 11):
        best = max(reach, key=lambda b: (len(reach[b] - reached), -b))
        new = len(reach[best] - reached)
        if not new:
            break
        reached |= reach[best]
        want.append((place, best, new, len(reached)))
    assert [tuple(r) for r in ad_reach_plan(viewings).orderBy("place").collect()] == want
    few = viewings.where("brochure_id IS NOT NULL").orderBy("viewing_id").limit(2)
    assert 1 <= ad_reach_plan(few).count() <= 2
    assert ad_reach_plan(viewings.limit(0)).count() == 0


def test_late_catalogue_records_correct_stored_periods(spark, sf0001, tmp_path):
    history = read_table(spark, sf0001, "brochures")
    whole = rows_of(catalogue_periods(history))
    table, late = str(tmp_path / "periods"), F.pmod(F.xxhash64("id", "history_timestamp"), F.lit(3)) == 0
    upsert_catalogue_periods(spark, table, history.where(~late))
    assert rows_of(upsert_catalogue_periods(spark, table, history.where(late))) == whole
    assert rows_of(upsert_catalogue_periods(spark, table, history.where("id % 2 = 0"))) == whole
