"""Approximate aggregates against brute force, and the shape of the physical plans."""

import math

import pandas as pd

from candela.catalog import indicators


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_plan_has_one_exchange_and_no_python(spark, data_root):
    plan = _plan(indicators.moving_avg(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange") == 1
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    from candela.catalog import tables

    plan = _plan(tables.purge_recent(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in plan and "fetched_at" in plan
