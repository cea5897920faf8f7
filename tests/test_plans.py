"""Physical plans: JVM-side expressions, one parse, no shuffle in the record feeds."""

import pytest

from feedlens.plans import feeds, rollups, windows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [feeds.us_event_feed, feeds.programming_event_feed])
def test_feeds_parse_once_without_shuffle(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("from_json(") <= 3  # the document, its syntax, its fractional numbers
    assert "Exchange" not in plan


@pytest.mark.parametrize("fn", [windows.city_windows_by_arrival, rollups.distinct_groups_per_country,
                                feeds.us_event_messages, rollups.top_cities_per_hour])
def test_no_python_in_plans(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
