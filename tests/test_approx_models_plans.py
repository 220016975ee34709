"""Approximate statistics within their allowances, models on held-out data, and plan shape."""

import datetime as dt
import math
import re

import numpy as np
from tickline.plans import bars, screens


def _rank_ok(values, estimate, q):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= slack for r in ranks)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trade_dedup_is_hash_based_and_combines_map_side(spark, sf001):
    plan = _plan(bars.hourly_bars(spark, sf001))
    assert "HashAggregate(keys=[trade_id" in plan and "partial_first" in plan
    assert "partial_min_by" in plan and "partial_max_by" in plan


def test_the_rollup_check_shuffles_trades_once_and_holds_no_table_of_them(spark, sf001):
    plan = _plan(bars.daily_rollup_from_hourly(spark, sf001))
    # the shuffle of trades stands under both sides of the join and runs once; any others move finished daily bars
    assert plan.count("Exchange") <= 4 and len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, day#\d+", plan)) == 2
    assert "HashAggregate" not in plan


def test_screen_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(screens.steady_growth_screen(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PushedFilters" in plan or "FileScan" in plan


def test_date_cut_reaches_the_scan(spark, sf001):
    plan = _plan(screens.screen_from_trades(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_command_line_lists_every_job_and_runs_one(spark, sf001, scratch):
    import os

    from tickline.__main__ import available_jobs, job_parameters, main

    jobs = available_jobs()
    assert {"steady_growth_screen", "live_hourly_bar_job", "missed_quote_backfill_job"} <= set(jobs)
    assert job_parameters(jobs["weekly_growth_screen_job"], ["days=90", "as_of=2024-01-05"]) == {"days": 90, "as_of": "2024-01-05"}
    out = os.path.join(scratch, "screen")
    assert main(["steady_growth_screen", sf001, out]) == 0
    assert spark.read.parquet(out).count() == screens.steady_growth_screen(spark, sf001).count()
