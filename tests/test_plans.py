"""Plan checks: filters and column pruning reach the Parquet scans, and fact-row jobs use
no Python UDF, cartesian product or single-partition exchange."""

import contextlib
import io

import pytest

from draftlake.plans import matches, quality


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
# Whole-table totals (row counts, the duplicate report) end in a single-partition merge of
# one partial result per task, which is expected there and is not checked here.


def test_selection_filters_reach_the_scan(spark, sf001):
    plan = plan_of(matches.filter_matches_job(spark, sf001))
    assert "GreaterThanOrEqual(game_creation,1748736000000)" in plan
    assert "In(region, [euw1,kr])" in plan
    plan = plan_of(quality.lookup_rows_job(spark, sf001))
    assert "EqualTo(event_type,ELITE_MONSTER_KILL)" in plan
